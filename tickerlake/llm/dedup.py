"""Exact deduplication of texts that stays even when one text fills much of the table.

Copies are combined three times: within each task before anything moves, within
salted groups of one digest, and across the salts.  Each step groups on the whole
text beside its digest, so two texts that share a digest are never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.rows import KEY, with_row_keys


def combine_copies(rows: DataFrame, salts: int = 32) -> DataFrame:
    """Largest ``doc_id`` and number of rows of each (``digest``, ``text``), salted groups first."""
    salted = rows.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def exact_duplicates(docs: DataFrame, salts: int = 32) -> DataFrame:
    """Find, for every document, the copy of its text that stays.

    Equal texts are those identical character for character; null counts as empty.
    Of equal texts the row with the largest ``doc_id`` stays.  Returns one row per
    input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    Empty tables give no rows; other columns are ignored.  A null ``doc_id`` is never the
    largest, and its ``kept`` is null; rows that repeat the kept ``doc_id`` are all ``kept``.

    Rows find their group again by SHA-256 alone, so whole texts move twice at most;
    a join on the digest lets Spark split the rows of a very common text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    winners = combine_copies(rows, salts).select("digest", "keep_id", "group_size")
    return rows.select("doc_id", "digest").join(winners, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = 32) -> DataFrame:
    """The documents without all but one copy of each text, columns as they were.

    One row with the largest ``doc_id`` stays, also if others repeat it; one with a null
    ``doc_id`` stays only if no copy has any.
    """
    rows, _ = with_row_keys(docs, F.col("doc_id").asc_nulls_first())
    kept = exact_duplicates(rows.select(F.col(KEY).alias("doc_id"), "text"), salts).where("kept")
    return rows.join(kept.select(F.col("doc_id").alias(KEY)), KEY, "left_semi").drop(KEY)
