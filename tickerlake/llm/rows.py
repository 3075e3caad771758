"""Keys that tell the rows of a table of documents apart, whatever their ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.session import scratch_dir

KEY = "_row_key"

#: Stands for a missing id among 64-bit integers.
NO_ID = np.iinfo(np.int64).min


def id_numbers(ids: pa.Array) -> np.ndarray:
    """A column of ids as integers."""
    return pc.fill_null(ids, NO_ID).to_numpy(zero_copy_only=False)


def id_column(numbers: np.ndarray) -> pa.Array:
    """The column that ``id_numbers`` was given."""
    return pa.array(numbers, pa.int64(), mask=numbers == NO_ID)


def with_row_keys(docs: DataFrame, order: Column) -> tuple[DataFrame, bool]:
    """``docs`` with a column ``KEY`` that no two rows share, and whether it differs from ``doc_id``.

    Where a ``doc_id`` is null or repeated, rows are numbered by ``order``, and stored,
    because numbers given anew could differ.
    """
    unclear = docs.groupBy("doc_id").count().where(F.col("doc_id").isNull() | (F.col("count") > 1))
    if unclear.isEmpty():
        return docs.withColumn(KEY, F.col("doc_id")), False
    folder = scratch_dir(docs.sparkSession, "rows")
    docs.orderBy(order, F.xxhash64("text")).withColumn(KEY, F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder), True
