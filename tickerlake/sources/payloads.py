"""Landed daily-price payloads: JSON text keyed by trading date.

Each payload is parsed once, JVM-side, with ``from_json`` into a map of bars.
A payload that is no valid JSON, or in which any bar is no object, lacks a field or
holds anything but finite numbers, is malformed: it yields no bars and goes to quarantine with its path and reason.
A payload without a series (a rate-limit notice, say) is not malformed; it
simply yields no bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.text import ticker_from_path
from tickerlake.schemas import BAR_COLUMNS, BAR_FIELDS, SERIES_KEY

# A bar is a struct, as finding its fields in a map takes longer than the parse.
BAR = T.StructType([T.StructField(field, T.StringType()) for field, _ in BAR_FIELDS])
SERIES_SCHEMA = T.StructType([
    T.StructField(SERIES_KEY, T.MapType(T.StringType(), BAR), True),
    T.StructField("_corrupt_record", T.StringType(), True),
])
QUARANTINE = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("STOCK", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("reason", T.StringType()),
])
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
VOLUME_FIELD = "6. volume"


def read_landed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed payload files under ``folder`` as (path, fetched_at, payload) rows.

    The modification time stands in for the fetch time.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "stock_price_*.json")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return raw.select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.decode("content", "UTF-8").alias("payload"),
    )


def _field_type(column: str) -> str:
    return "bigint" if column == "volume" else "double"


def _missing(bar: Column) -> Column:
    cond = None
    for field, _ in BAR_FIELDS:
        c = bar[field].isNull()
        cond = c if cond is None else cond | c
    return cond


def _non_numeric(bar: Column) -> Column:
    cond = None
    for field, column in BAR_FIELDS:
        v = bar[field]
        n = v.try_cast(_field_type(column))
        c = v.isNotNull() & ~F.coalesce(F.abs(n) < float("inf"), F.lit(False))  # NaN is above every number
        cond = c if cond is None else cond | c
    return cond


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Payload-level rows: path, STOCK, fetched_at, has_series, malformed,
    reason and ``series`` (the parsed map of date -> bar fields)."""
    parsed = payloads.select(
        "path", "fetched_at", ticker_from_path("path").alias("STOCK"), F.from_json(F.col("payload"), SERIES_SCHEMA).alias("_json")
    ).select("path", "fetched_at", "STOCK", F.when(F.col("_json._corrupt_record").isNull(), F.col("_json")[SERIES_KEY]).alias("series"),
             F.col("_json._corrupt_record").isNotNull().alias("_corrupt"))
    bars = F.map_values("series")
    missing = F.exists(bars, _missing)
    non_numeric = F.exists(bars, _non_numeric)
    bad_date = F.exists(F.map_keys("series"), lambda k: ~k.rlike(ISO_DATE) | k.try_cast("date").isNull())
    return parsed.select(
        "path", "STOCK", "fetched_at", "series", "_corrupt",
        F.col("series").isNotNull().alias("has_series"),
    ).withColumns({
        "_missing": F.coalesce(missing, F.lit(False)),
        "_non_numeric": F.coalesce(non_numeric, F.lit(False)),
        "_bad_date": F.coalesce(bad_date, F.lit(False)),
    }).select(
        "path", "STOCK", "fetched_at", "has_series", "series",
        (F.col("_corrupt") | F.col("_missing") | F.col("_non_numeric") | F.col("_bad_date")).alias("malformed"),
        F.concat_ws(
            "; ",
            F.when(F.col("_corrupt"), F.lit("not a JSON object of bars")),
            F.when(F.col("_missing"), F.lit("bar with a missing field")),
            F.when(F.col("_non_numeric"), F.lit("bar with a non-numeric value")),
            F.when(F.col("_bad_date"), F.lit("date key that is not an ISO date")),
        ).alias("reason"),
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Malformed payloads: path, STOCK, fetched_at, reason."""
    return parsed.where(F.col("malformed")).select(*QUARANTINE.fieldNames())


def explode_bars(parsed: DataFrame, keep: tuple[str, ...] = ("path", "STOCK", "fetched_at")) -> DataFrame:
    """One typed row per bar of the non-malformed payloads.

    Malformed payloads explode nothing rather than being filtered out first: a
    filter on a column derived from the parse would be pushed below the
    projection and re-run ``from_json`` inside it, parsing every payload again.
    """
    series = F.when(~F.col("malformed"), F.col("series"))
    rows = parsed.select(*keep, F.explode(series).alias("_date", "_bar"))
    measures = [F.col("_bar")[field].try_cast(_field_type(c)).alias(c) for field, c in BAR_FIELDS]
    return rows.select(*keep, F.col("_date").try_cast("date").alias("date"), *measures)


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """One row per (path, date) of every well-formed payload:
    path, STOCK, date and the eight bar measures."""
    return flatten_parsed(parse_payloads(payloads))


def flatten_parsed(parsed: DataFrame) -> DataFrame:
    return explode_bars(parsed, ("path", "STOCK")).select("path", "STOCK", "date", *BAR_COLUMNS)


def newest_payloads(parsed: DataFrame) -> DataFrame:
    """Each ticker's newest well-formed payload (latest fetched_at, ties
    greatest path): STOCK, fetched_at, path, series.

    The choice is one aggregation carrying the winning payload's series along,
    so each payload is parsed once and only one payload per ticker and map task
    crosses the shuffle.  Malformed payloads get a null ordering value, which
    ``max_by`` skips; no filter touches the parse (see ``explode_bars``).
    """
    order = F.when(~F.col("malformed"), F.struct("fetched_at", "path"))
    winners = parsed.where(F.col("STOCK").isNotNull()).groupBy("STOCK").agg(
        F.max_by(F.struct("fetched_at", "path", "series"), order).alias("_w")
    ).where(F.col("_w").isNotNull())
    return winners.select("STOCK", "_w.fetched_at", "_w.path", "_w.series")


def newest_payload_bars(parsed: DataFrame) -> DataFrame:
    """Bars of each ticker's newest well-formed payload, all dates."""
    rows = newest_payloads(parsed).withColumn("malformed", F.lit(False))
    return explode_bars(rows, ("STOCK",))


def newest_payload_bars_or_marker(parsed: DataFrame) -> DataFrame:
    """Like ``newest_payload_bars``, but a ticker whose newest payload holds no
    bars yields one row with a null date and null measures (a marker that the
    ticker is now empty)."""
    win = newest_payloads(parsed)
    entries = F.map_entries("series")
    bar_type = parsed.schema["series"].dataType.valueType
    marker = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast(bar_type).alias("value")))
    rows = win.select("STOCK", F.explode(F.when(F.size(entries) > 0, entries).otherwise(marker)).alias("_e"))
    measures = [F.col("_e.value")[field].try_cast(_field_type(c)).alias(c) for field, c in BAR_FIELDS]
    return rows.select("STOCK", F.col("_e.key").try_cast("date").alias("date"), *measures)
