"""One entry point per operator: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as
``<name>.parquet``.  Tokenizers are read from the folder in ``TOKENIZER_DIR``,
which every executor must have under the same path.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import tables
from tickerlake.llm import decontaminate, dedup, html, jaccard, katz, licences, packing, quality, signatures, token_files, warc

#: What ``exact_duplicates`` returns.
EXACT_DUPLICATES_SQL = files("tickerlake.llm").joinpath("dedup.sql").read_text()


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, d: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    return quality.score_quality(tables.load(spark, d, "documents"), tables.load(spark, d, "labels"))


def similar_documents(spark: SparkSession, d: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word runs."""
    return jaccard.similar_documents(tables.load(spark, d, "documents"), width=3, percent=90)


def page_text(spark: SparkSession, d: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract_text(tables.load(spark, d, "pages"))


def benchmark_contamination(spark: SparkSession, d: str) -> DataFrame:
    """Words of every document that lie inside 13-word passages of the benchmark."""
    found = decontaminate.contamination(tables.load(spark, d, "documents"), tables.load(spark, d, "benchmark"), width=13)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def exact_duplicates(spark: SparkSession, d: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return dedup.exact_duplicates(tables.load(spark, d, "documents"))


def page_archives(spark: SparkSession, d: str) -> DataFrame:
    """Every web page's record, read back from randomly readable WARC files."""
    return warc.archive_pages(tables.load(spark, d, "pages"), least_bytes=0)


def text_likelihood(spark: SparkSession, d: str) -> DataFrame:
    """Log-probability of every document under a backoff model of one to three words."""
    return katz.score_texts(tables.load(spark, d, "documents"))


def token_ids(spark: SparkSession, d: str) -> DataFrame:
    """Place and checksum of every document's token ids, read back from their files."""
    return token_files.store_token_ids(tables.load(spark, d, "documents"), tokenizer_file(), end=2)


def packed_sequences(spark: SparkSession, d: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack_documents(tables.load(spark, d, "documents"), tokenizer_file(), length=2048, end=0)


def benchmark_search(spark: SparkSession, d: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best."""
    return signatures.search(tables.load(spark, d, "documents"), tables.load(spark, d, "benchmark"), top=20)


def licence_notices(spark: SparkSession, d: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan_licences(tables.load(spark, d, "documents"))
