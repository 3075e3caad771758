"""Streaming jobs: current trusted statements, merged price history, archive
ingest and payload arrival counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.operators.latest import latest_per_key
from tickerlake.plans import filings, pipelines
from tickerlake.schemas import PRICE_COLUMNS
from tickerlake.sources import lake
from tickerlake.sources import payloads as payload_source

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modified", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])


def read_stream_files(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files landing under ``source``, a folder or a pattern, as a stream."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


def _merge_batches(stream: DataFrame, checkpoint: str, merge: Callable[[DataFrame, int], None], available_now: bool):
    """Give every micro-batch and its number to ``merge``, which must take a batch twice without harm."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")).start()
    if available_now:
        q.awaitTermination()
    return q


# ---- trusted statements ----------------------------------------------------

CANDIDATES = T.StructType([
    T.StructField("statement", T.StringType()), T.StructField("CNPJ_CIA", T.StringType()), T.StructField("DT_REFER", T.DateType()),
    T.StructField("CD_CONTA", T.StringType()), T.StructField("period_start", T.DateType()), T.StructField("VERSAO", T.LongType()),
    T.StructField("VL_CONTA", T.DoubleType()), T.StructField("ESCALA_MOEDA", T.StringType()), T.StructField("DS_CONTA", T.StringType()),
    T.StructField("CD_CVM", T.LongType()),
])


def candidate_table(spark: SparkSession, path: str) -> lake.MergedTable:
    """The latest row of every statement line so far, stored by company."""
    return lake.MergedTable(spark, path, CANDIDATES, "CNPJ_CIA")


def statement_stream_latest(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                            max_files: int | None = None, available_now: bool = True):
    """Keep the trusted statements at ``table_path`` current from appended raw statement files.

    Each batch rewrites the companies that it holds rows of.  A line keeps its latest row by the
    rule of the batch job, so a late lower version can never replace a higher one.
    """
    table = candidate_table(spark, table_path)

    def latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
        return latest_per_key(current.unionByName(incoming), filings.STATEMENT_KEY, filings.TRUSTED_ORDER, filings.STATEMENT_TIE_BREAK)

    def merge(batch: DataFrame, number: int) -> None:
        rows = filings.account_candidates(batch)
        table.merge(rows, rows.select("CNPJ_CIA"), latest, {})

    return _merge_batches(read_stream_files(spark, source, schemas.STATEMENTS, max_files), checkpoint, merge, available_now)


def current_trusted_statements(spark: SparkSession, table_path: str) -> DataFrame:
    return filings.finish_trusted_accounts(candidate_table(spark, table_path).read())


# ---- merged price history --------------------------------------------------

def price_payload_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True):
    """Merge landed payloads into the daily history at ``table_path`` as they arrive.

    Each batch goes through the batch merge, which skips payloads it has merged before
    and sets malformed ones aside as ``quarantine``.
    """
    def merge(batch: DataFrame, number: int) -> None:
        pipelines.price_history_upsert(spark, table_path, batch)

    return _merge_batches(read_stream_files(spark, source, PAYLOAD_SCHEMA, max_files), checkpoint, merge, available_now)


def current_price_history(spark: SparkSession, table_path: str) -> DataFrame:
    return pipelines.price_table(spark, table_path).read().select(*PRICE_COLUMNS, "fetched_at")


# ---- archive ingest --------------------------------------------------------

def archive_stream_ingest(spark: SparkSession, source: str, table_path: str, checkpoint: str, seed: DataFrame,
                          max_files: int | None = None, available_now: bool = True):
    """Merge landed itr archives into the statement table at ``table_path`` as they arrive.

    The table starts from ``seed``.  Each batch goes through the batch merge, which
    skips archives it has merged before, so a batch replayed after a stop adds nothing.
    """
    pipelines.filings_incremental_merge(spark, table_path, seed, spark.createDataFrame([], ARCHIVE_SCHEMA))

    def merge(batch: DataFrame, number: int) -> None:
        pipelines.filings_incremental_merge(spark, table_path, seed, batch)

    return _merge_batches(read_stream_files(spark, source, ARCHIVE_SCHEMA, max_files), checkpoint, merge, available_now)


# ---- payload arrival counts ------------------------------------------------

ARRIVALS = T.StructType([
    T.StructField("DAY", T.StringType()), T.StructField("STOCK", T.StringType()), T.StructField("batch", T.LongType()),
    T.StructField("n", T.LongType()), T.StructField("no_series", T.LongType()),
])


def arrival_table(spark: SparkSession, path: str) -> lake.MergedTable:
    """Payloads per ticker and batch, stored by the day they were fetched."""
    return lake.MergedTable(spark, path, ARRIVALS, "DAY")


def payload_arrival_counts(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                           max_files: int | None = None, available_now: bool = True):
    """Count payloads per one-day tumbling window of fetched_at (no time zone shift).

    Late payloads rewrite their own day.  Counts keep the number of their batch, so one
    that is run again after a stop replaces itself.
    """
    table = arrival_table(spark, table_path)

    def merge(batch: DataFrame, number: int) -> None:
        days = payload_source.parse_payloads(batch).groupBy(F.window("fetched_at", "1 day").alias("w"), "STOCK").agg(
            F.count(F.lit(1)).alias("n"), F.sum((~F.col("has_series")).cast("long")).alias("no_series"))
        rows = days.select(F.col("w.start").cast("date").cast("string").alias("DAY"), "STOCK", F.lit(number).cast("long").alias("batch"), "n", "no_series")
        touched = batch.select(F.col("fetched_at").cast("date").cast("string"))
        table.merge(rows, touched, lambda current, incoming: current.where(F.col("batch") != number).unionByName(incoming), {})

    return _merge_batches(read_stream_files(spark, source, PAYLOAD_SCHEMA, max_files), checkpoint, merge, available_now)


def current_arrival_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return arrival_table(spark, table_path).read().groupBy(F.col("DAY").cast("date").alias("DAY")).agg(
        F.sum("n").alias("N_PAYLOADS"), F.count_distinct("STOCK").alias("N_TICKERS"),
        F.sum("no_series").alias("N_NO_SERIES"),
    )


# ---- the same queries in DuckDB SQL, over views named after the input tables ----

def _sql():
    from tickerlake.plans import filings, prices

    return filings.TRUSTED_ACCOUNTS_SQL, prices.PRICE_HISTORY_UPSERT_SQL


STATEMENT_STREAM_LATEST_SQL, PRICE_PAYLOAD_STREAM_SQL = _sql()

PAYLOAD_ARRIVAL_COUNTS_SQL = """
WITH p AS (
  SELECT CAST(fetched_at AS DATE) AS DAY,
         upper(NULLIF(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^stock_price_(.*)\\.json$', 1), '')) AS STOCK,
         json_extract(payload, '$."Time Series (Daily)"') IS NULL AS no_series
  FROM price_payloads
)
SELECT DAY, count(*) AS N_PAYLOADS, count(DISTINCT STOCK) AS N_TICKERS,
       sum(CAST(no_series AS BIGINT)) AS N_NO_SERIES
FROM p GROUP BY DAY"""
