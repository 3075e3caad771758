"""Daily prices: merged histories, trusted bars, quarterly medians and checks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.calendar import next_quarter
from tickerlake.operators.latest import latest_per_key
from tickerlake.schemas import BAR_COLUMNS, PRICE_COLUMNS
from tickerlake.sources.payloads import explode_bars, newest_payload_bars, parse_payloads

MIN_YEAR = 2010


def min_year_filter(bars: DataFrame, min_year: int = MIN_YEAR, date_col: str = "date") -> DataFrame:
    """Bars dated on or after 1 January of ``min_year``; a date literal, so the
    predicate reaches the Parquet scan of stored bars."""
    return bars.where(F.col(date_col) >= F.lit(_dt.date(min_year, 1, 1)))


def listed_tickers(active: DataFrame) -> DataFrame:
    """Distinct upper-cased tickers of the active companies."""
    return active.select(F.upper("STOCK").alias("STOCK")).distinct()


def restrict_payloads(payloads: DataFrame, tickers: DataFrame) -> DataFrame:
    """Payloads whose file-name ticker is listed, before any JSON is parsed."""
    from tickerlake.functions.text import ticker_from_path

    keyed = payloads.withColumn("_ticker", ticker_from_path("path"))
    return keyed.join(tickers.select(F.col("STOCK").alias("_ticker")), "_ticker", "left_semi").drop("_ticker")


def trusted_prices(payloads: DataFrame, active: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Daily bars from ``min_year`` on for every active ticker, from the newest
    well-formed payload of each ticker."""
    return trusted_bars(parse_payloads(restrict_payloads(payloads, listed_tickers(active))), min_year)


def trusted_bars(parsed: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Bars from ``min_year`` on of each ticker's newest well-formed payload."""
    return min_year_filter(newest_payload_bars(parsed), min_year).select(*PRICE_COLUMNS)


def fetch_summary(parsed: DataFrame) -> DataFrame:
    """Each parsed payload with its KIND (malformed, empty or good) and its first and last date, without the bars."""
    days = F.map_keys("series")
    kind = F.when(F.col("malformed"), F.lit("malformed")).when(F.size(days) > 0, F.lit("good")).otherwise(F.lit("empty"))
    return parsed.select("path", "STOCK", "fetched_at", "malformed", "reason", kind.alias("KIND"),
                         *[F.when(kind == "good", day.try_cast("date")).alias(name) for name, day in (("FIRST", F.array_min(days)), ("LAST", F.array_max(days)))])


def price_fetch_status(summary: DataFrame, tickers: DataFrame) -> DataFrame:
    """Whether each listed ticker's landed prices are usable or must be fetched again.

    A good newest payload that starts later than an older good one is 'truncated': history would be lost.
    """
    known = summary.groupBy("STOCK").agg(
        F.max(F.struct("fetched_at", "path", "KIND", "FIRST")).alias("newest"),
        F.max(F.when(F.col("KIND") == "good", F.col("fetched_at"))).alias("LAST_GOOD"),
        F.min("FIRST").alias("FIRST_DATE"), F.max("LAST").alias("LAST_DATE"), F.count(F.when(F.col("malformed"), 1)).alias("N_MALFORMED"),
    )
    status = F.when(F.col("newest").isNull(), F.lit("missing")).when(F.col("newest.FIRST") > F.col("FIRST_DATE"), F.lit("truncated")).otherwise(F.col("newest.KIND"))
    return tickers.join(known, "STOCK", "left").select(
        "STOCK", status.alias("STATUS"), F.col("newest.fetched_at").alias("LAST_FETCH"), "LAST_GOOD", "FIRST_DATE", "LAST_DATE",
        F.coalesce("N_MALFORMED", F.lit(0)).alias("N_MALFORMED"),
    )


def payload_history(parsed: DataFrame) -> DataFrame:
    """Every bar of the well-formed payloads whose path names a ticker, with the payload it is from."""
    bars = explode_bars(parsed).where(F.col("STOCK").isNotNull())
    return bars.select(*PRICE_COLUMNS, "fetched_at", "path")


def _newest_bars(bars: DataFrame) -> DataFrame:
    return latest_per_key(bars, ["STOCK", "date"], ["fetched_at", "path"], carry=BAR_COLUMNS)


def merge_history(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """One bar per ticker and date, from the payload fetched last (ties greatest path)."""
    return _newest_bars(current.unionByName(incoming))


def merged_history(payloads: DataFrame) -> DataFrame:
    """One row per (STOCK, date) over all well-formed payloads, from the payload
    with the latest fetched_at holding that date (ties greatest path)."""
    return _newest_bars(payload_history(parse_payloads(payloads))).select(*PRICE_COLUMNS, "fetched_at")


def label_next_quarter(bars: DataFrame) -> DataFrame:
    y, q = next_quarter("date")
    return bars.withColumn("YEAR", y).withColumn("QUARTER", q)


def quarterly_median_price(bars: DataFrame) -> DataFrame:
    """Exact median adjusted close per ticker and labelled (following) quarter.

    A group is one ticker's bars of one calendar quarter, so its size is bounded
    by the trading days of a quarter however large the history grows.
    """
    labelled = label_next_quarter(bars.where(F.col("adjusted_close").isNotNull()))
    return labelled.groupBy("STOCK", "YEAR", "QUARTER").agg(F.median("adjusted_close").alias("PRICE"))


def approx_quarterly_price_quantiles(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per ticker and labelled quarter (rank error at most
    n / accuracy), with the exact count of non-null closes."""
    labelled = label_next_quarter(bars.where(F.col("adjusted_close").isNotNull()))
    q = F.percentile_approx("adjusted_close", [0.25, 0.5, 0.75], accuracy)
    return labelled.groupBy("STOCK", "YEAR", "QUARTER").agg(
        F.count("adjusted_close").alias("N"), q.alias("_q")
    ).select(
        "STOCK", "YEAR", "QUARTER", "N",
        F.col("_q")[0].alias("P25"), F.col("_q")[1].alias("P50"), F.col("_q")[2].alias("P75"),
    )


def daily_returns(history: DataFrame) -> DataFrame:
    """Adjusted-close return against the previous bar of the same ticker."""
    w = Window.partitionBy("STOCK").orderBy("date")
    prev = F.lag("adjusted_close").over(w)
    return history.select(
        "STOCK", "date", "adjusted_close",
        F.when(prev != 0, F.col("adjusted_close") / prev - 1).alias("RET"),
    )


def corporate_action_events(history: DataFrame) -> DataFrame:
    """Dividend and split days per ticker ('split' wins on a day with both)."""
    split = F.col("split_coefficient").isNotNull() & (F.col("split_coefficient") != 1)
    return history.where((F.col("dividend_amount") > 0) | split).select(
        "STOCK", "date", "dividend_amount", "split_coefficient",
        F.when(split, F.lit("split")).otherwise(F.lit("dividend")).alias("KIND"),
    )


def price_bar_validation(bars: DataFrame) -> DataFrame:
    """One row per (bar, broken rule); comparisons with a null operand do not fire."""
    o, h, lo, c, a = (F.col(x) for x in ("open", "high", "low", "close", "adjusted_close"))
    rules = [
        ("low_above_high", lo > h),
        ("open_outside_range", (o < lo) | (o > h)),
        ("close_outside_range", (c < lo) | (c > h)),
        ("non_positive_price", (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0) | (a <= 0)),
        ("negative_volume", F.col("volume") < 0),
        ("bad_split", F.col("split_coefficient") <= 0),
    ]
    fired = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return bars.select("path", "STOCK", "date", F.explode(fired).alias("RULE"))


# ---- the same queries in DuckDB SQL, over views named after the input tables ----

_BAR_FIELD_SQL = ",\n         ".join(
    f"bar['{field}'] AS s_{col}" for field, col in
    [("1. open", "open"), ("2. high", "high"), ("3. low", "low"), ("4. close", "close"),
     ("5. adjusted close", "adjusted_close"), ("6. volume", "volume"),
     ("7. dividend amount", "dividend_amount"), ("8. split coefficient", "split_coefficient")]
)
_COLS = ["open", "high", "low", "close", "adjusted_close", "volume", "dividend_amount", "split_coefficient"]
_BAD_SQL = " OR ".join(
    f"s_{c} IS NULL OR TRY_CAST(s_{c} AS {'BIGINT' if c == 'volume' else 'DOUBLE'}) IS NULL" for c in _COLS
)
_TYPED_SQL = ", ".join(f"CAST(s_{c} AS {'BIGINT' if c == 'volume' else 'DOUBLE'}) AS {c}" for c in _COLS)

PAYLOAD_BARS_CTE = f"""
payload_series AS (
  SELECT path, fetched_at,
         upper(NULLIF(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^stock_price_(.*)\\.json$', 1), '')) AS STOCK,
         CAST(json_extract(payload, '$."Time Series (Daily)"') AS MAP(VARCHAR, MAP(VARCHAR, VARCHAR))) AS series
  FROM price_payloads
),
payload_bar_text AS (
  SELECT path, fetched_at, STOCK, kv.key AS date_key,
         {_BAR_FIELD_SQL}
  FROM (SELECT path, fetched_at, STOCK, kv, kv.value AS bar
        FROM (SELECT path, fetched_at, STOCK, unnest(map_entries(series)) AS kv FROM payload_series))
),
payload_status AS (
  SELECT s.path, s.fetched_at, s.STOCK,
         coalesce(bool_or({_BAD_SQL} OR TRY_CAST(b.date_key AS DATE) IS NULL), false) AS malformed
  FROM payload_series s LEFT JOIN payload_bar_text b ON s.path = b.path
  GROUP BY s.path, s.fetched_at, s.STOCK
),
flat_bars AS (
  SELECT b.path, b.STOCK, b.fetched_at, CAST(b.date_key AS DATE) AS date, {_TYPED_SQL}
  FROM payload_bar_text b JOIN payload_status s ON b.path = s.path
  WHERE NOT s.malformed
)"""

PRICE_PAYLOAD_FLATTEN_SQL = "WITH " + PAYLOAD_BARS_CTE + (
    "\nSELECT path, STOCK, date, " + ", ".join(_COLS) + " FROM flat_bars")

MIN_YEAR_FILTER_SQL = PRICE_PAYLOAD_FLATTEN_SQL + " WHERE date >= DATE '2010-01-01'"

NEXT_QUARTER_SQL = "WITH " + PAYLOAD_BARS_CTE + """
SELECT path, STOCK, date, CAST(year(date + INTERVAL 3 MONTH) AS INTEGER) AS YEAR,
       CAST(quarter(date + INTERVAL 3 MONTH) AS INTEGER) AS QUARTER
FROM flat_bars"""

PRICE_HISTORY_CTE = PAYLOAD_BARS_CTE + """,
price_history AS (
  SELECT STOCK, date, """ + ", ".join(_COLS) + """, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY STOCK, date ORDER BY fetched_at DESC, path DESC) AS rn
        FROM flat_bars WHERE STOCK IS NOT NULL)
  WHERE rn = 1
)"""

PRICE_HISTORY_UPSERT_SQL = "WITH " + PRICE_HISTORY_CTE + "\nSELECT * FROM price_history"

DAILY_RETURNS_SQL = "WITH " + PRICE_HISTORY_CTE + """
SELECT STOCK, date, adjusted_close,
       CASE WHEN lag(adjusted_close) OVER w <> 0 THEN adjusted_close / lag(adjusted_close) OVER w - 1 END AS RET
FROM price_history WINDOW w AS (PARTITION BY STOCK ORDER BY date)"""

CORPORATE_ACTION_EVENTS_SQL = "WITH " + PRICE_HISTORY_CTE + """
SELECT STOCK, date, dividend_amount, split_coefficient,
       CASE WHEN split_coefficient IS NOT NULL AND split_coefficient <> 1 THEN 'split' ELSE 'dividend' END AS KIND
FROM price_history
WHERE dividend_amount > 0 OR (split_coefficient IS NOT NULL AND split_coefficient <> 1)"""

PRICE_BAR_VALIDATION_SQL = "WITH " + PAYLOAD_BARS_CTE + """
SELECT path, STOCK, date, RULE FROM (
  SELECT path, STOCK, date, 'low_above_high' AS RULE FROM flat_bars WHERE low > high
  UNION ALL SELECT path, STOCK, date, 'open_outside_range' FROM flat_bars WHERE open < low OR open > high
  UNION ALL SELECT path, STOCK, date, 'close_outside_range' FROM flat_bars WHERE close < low OR close > high
  UNION ALL SELECT path, STOCK, date, 'non_positive_price' FROM flat_bars
            WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adjusted_close <= 0
  UNION ALL SELECT path, STOCK, date, 'negative_volume' FROM flat_bars WHERE volume < 0
  UNION ALL SELECT path, STOCK, date, 'bad_split' FROM flat_bars WHERE split_coefficient <= 0
)"""


def _trusted_prices_cte() -> str:
    from tickerlake.plans import filings

    return filings.ACTIVE_COMPANIES_CTE + "," + PAYLOAD_BARS_CTE + """,
listed AS (SELECT DISTINCT upper(STOCK) AS STOCK FROM active_companies),
newest_payload AS (
  SELECT STOCK, path FROM (
    SELECT *, row_number() OVER (PARTITION BY STOCK ORDER BY fetched_at DESC, path DESC) AS rn
    FROM payload_status WHERE NOT malformed AND STOCK IN (SELECT STOCK FROM listed))
  WHERE rn = 1
),
trusted_prices AS (
  SELECT b.STOCK, b.date, """ + ", ".join(f"b.{c}" for c in _COLS) + """
  FROM flat_bars b JOIN newest_payload n ON b.path = n.path
  WHERE b.date >= DATE '2010-01-01'
),
quarterly_median_price AS (
  SELECT STOCK, CAST(year(date + INTERVAL 3 MONTH) AS INTEGER) AS YEAR,
         CAST(quarter(date + INTERVAL 3 MONTH) AS INTEGER) AS QUARTER, median(adjusted_close) AS PRICE
  FROM trusted_prices WHERE adjusted_close IS NOT NULL
  GROUP BY 1, 2, 3
)"""


TRUSTED_PRICES_CTE = _trusted_prices_cte()
TRUSTED_PRICES_SQL = "WITH " + TRUSTED_PRICES_CTE + "\nSELECT * FROM trusted_prices"
QUARTERLY_MEDIAN_PRICE_SQL = "WITH " + TRUSTED_PRICES_CTE + "\nSELECT * FROM quarterly_median_price"


def dividend_yield(history: DataFrame) -> DataFrame:
    """Trailing dividend yield per ticker and calendar quarter of the bars.

    DIVIDENDS sums the quarter's dividend amounts; TTM_DIVIDENDS sums those of
    the quarter and the three calendar quarters before it that have bars;
    MEDIAN_CLOSE is the quarter's exact median adjusted close; DIVIDEND_YIELD is
    TTM_DIVIDENDS / MEDIAN_CLOSE (null when the median is null or zero).  The
    window runs over one ticker's quarters, a group bounded by the calendar.
    """
    y, q = F.year("date"), F.quarter("date")
    per_q = history.groupBy("STOCK", y.alias("YEAR"), q.alias("QUARTER")).agg(
        F.sum(F.coalesce("dividend_amount", F.lit(0.0))).alias("DIVIDENDS"),
        F.median("adjusted_close").alias("MEDIAN_CLOSE"),
    )
    idx = F.col("YEAR") * 4 + F.col("QUARTER") - 1
    w = Window.partitionBy("STOCK").orderBy(idx).rangeBetween(-3, 0)
    ttm = F.sum("DIVIDENDS").over(w)
    return per_q.select(
        "STOCK", "YEAR", "QUARTER", "DIVIDENDS", ttm.alias("TTM_DIVIDENDS"), "MEDIAN_CLOSE",
        F.when(F.col("MEDIAN_CLOSE") != 0, ttm / F.col("MEDIAN_CLOSE")).alias("DIVIDEND_YIELD"),
    )


DIVIDEND_YIELD_SQL = "WITH " + PRICE_HISTORY_CTE + """,
per_q AS (
  SELECT STOCK, CAST(year(date) AS INTEGER) AS YEAR, CAST(quarter(date) AS INTEGER) AS QUARTER,
         sum(coalesce(dividend_amount, 0.0)) AS DIVIDENDS, median(adjusted_close) AS MEDIAN_CLOSE
  FROM price_history GROUP BY 1, 2, 3
)
SELECT STOCK, YEAR, QUARTER, DIVIDENDS,
       sum(DIVIDENDS) OVER (PARTITION BY STOCK ORDER BY YEAR * 4 + QUARTER - 1
                            RANGE BETWEEN 3 PRECEDING AND CURRENT ROW) AS TTM_DIVIDENDS,
       MEDIAN_CLOSE,
       CASE WHEN MEDIAN_CLOSE <> 0 THEN sum(DIVIDENDS) OVER (PARTITION BY STOCK ORDER BY YEAR * 4 + QUARTER - 1
                            RANGE BETWEEN 3 PRECEDING AND CURRENT ROW) / MEDIAN_CLOSE END AS DIVIDEND_YIELD
FROM per_q"""
