"""Packing tokenised documents into fixed-length training sequences.

A sequence has three capacities: tokens, documents and attention cost (the sum of
squared piece lengths, which block-diagonal attention pays).  Pieces are placed
from the longest to the shortest, each into the open sequence where it fits under
every capacity and leaves the smallest weighted norm of what remains.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tokenizing import encode_column

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sequence number of each piece, by vector best-fit decreasing.

    ``capacity`` and ``weights`` are for tokens, documents and attention cost.  A piece
    that exceeds a capacity by itself still gets a sequence of its own.
    """
    numbers = np.zeros(len(lengths), np.int64)
    left = np.zeros((len(lengths), 3))  # of the open sequences, in columns of 1.0 = empty
    names = np.zeros(len(lengths), np.int64)
    opened = used = 0
    smallest = lengths.min() / capacity[0] if len(lengths) else 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2]) / capacity
        after = left[:opened] - need
        norm = np.where((after > -1e-12).all(1), (after * after) @ weights, np.inf)
        best = int(norm.argmin()) if opened else -1
        if best < 0 or norm[best] == np.inf:
            best, opened = opened, opened + 1
            names[best], left[best] = used, 1 - need
            used += 1
        else:
            left[best] = after[best]
        numbers[i] = names[best]
        if left[best, 0] < smallest - 1e-12 or left[best, 1] < 1 / capacity[1] - 1e-12:
            opened -= 1  # full: the last open sequence takes its row
            names[best], left[best] = names[opened], left[opened]
    return numbers


def pieces(docs: DataFrame, tokenizer: str, end: int, length: int) -> DataFrame:
    """Tokenise every document, append ``end`` and cut those over ``length`` tokens.

    Whole pieces lie at the end of a document, so only its first piece may be shorter.
    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the crc32 of the ids.  A null
    ``doc_id`` stays null, and every repeated row has pieces of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids_of = batch.column("doc_id").to_pylist()
            for at, ids, bounds in encode_column(batch.column("text"), tokenizer, end):
                data = memoryview(np.ascontiguousarray(ids, "<u4").tobytes())
                rows = []
                for i in range(len(bounds) - 1):
                    a, b = int(bounds[i]), int(bounds[i + 1])
                    cuts = [a, *range(b - (b - a - 1) // length * length, b + 1, length)]
                    rows += [
                        (ids_of[at + i], n, x - a, y - x, zlib.crc32(data[4 * x : 4 * y]))
                        for n, (x, y) in enumerate(zip(cuts, cuts[1:]))
                    ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _PIECES)


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 0, most_documents: int | None = None,
    most_attention: float | None = None, weights: tuple[float, float, float] = (1.0, 0.5, 0.5), together: int = 8192,
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``length`` tokens as best-fit finds.

    Each document is tokenised whole, with the id ``end`` appended (null and empty
    texts are that id alone).  Returns one row per piece: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, its place in
    the sequence.  ``most_documents`` and ``most_attention`` limit a sequence further;
    unset, neither ever binds.  ``weights`` say how much room left in tokens, documents and
    attention cost counts when a piece chooses among sequences.  Documents with a null ``doc_id`` are packed like all others
    and keep it; repeated rows are packed each.  Empty tables give no rows; other columns
    are ignored.

    Pieces are dealt by a hash of their document into groups of about ``together``
    documents, which are packed side by side; every group leaves at most a few
    sequences partly filled.
    """
    capacity = np.array([length, most_documents or length, most_attention or float(length) ** 2])
    groups = max(1, round(docs.count() / together))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table.column("length").to_numpy()
        numbers = best_fit(lengths, capacity, np.array(weights))
        order = np.argsort(numbers, kind="stable")
        upto = np.cumsum(lengths[order]) - lengths[order]
        first = np.searchsorted(numbers[order], np.arange(numbers.max() + 1))
        offsets = np.empty(len(lengths), np.int64)
        offsets[order] = upto - upto[first][numbers[order]]
        group = table.column("part")[0].as_py()
        return (
            table.drop_columns(["part"])
            .append_column("sequence_id", pa.array(numbers * groups + group))
            .append_column("offset", pa.array(offsets))
        )

    rows = pieces(docs, tokenizer, end, length).withColumn("part", F.pmod(F.xxhash64(F.coalesce("doc_id", "ids_crc32")), F.lit(groups)))
    return rows.groupBy("part").applyInArrow(run, f"{_PIECES}, sequence_id long, offset long")
