"""What holding a share would have earned: comparable closes, risk and a backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.rank import rank_within
from tickerlake.operators.selection import values_at_ranks
from tickerlake.plans import filings, panel, prices
from tickerlake.session import reliable_checkpoint

TRADING_DAYS = 252  # in a year
FILING_DEADLINE = 45  # days after the reference date
HOLDING_PERIOD = 90  # days


def readjusted_prices(history: DataFrame) -> DataFrame:
    """Closes made comparable over a ticker's whole history.

    Each close is multiplied by the factors of all later dividends and splits; the
    adjusted closes that came with the payloads are not used, as each fetch knew
    only the dividends and splits before it.
    """
    oldest_first = Window.partitionBy("STOCK").orderBy("date")
    later = Window.partitionBy("STOCK").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.lag("close").over(oldest_first)
    factor = F.when((before != 0) & (F.col("split_coefficient") != 0),
                    (1 - F.col("dividend_amount") / before) / F.col("split_coefficient"))
    return history.withColumn("_factor", F.when(factor > 0, factor).otherwise(1.0)).select(
        "STOCK", "date", "close",
        (F.col("close") * F.coalesce(F.product("_factor").over(later), F.lit(1.0))).alias("ADJ_CLOSE"),
    )


def segment_return_quantiles(bars: DataFrame, active: DataFrame) -> DataFrame:
    """Exact yearly median and value at risk of the daily returns of each listing segment's tickers."""
    before = F.lag("ADJ_CLOSE").over(Window.partitionBy("STOCK").orderBy("date"))
    returns = bars.where(F.col("ADJ_CLOSE") > 0).select("STOCK", F.year("date").alias("YEAR"), (F.col("ADJ_CLOSE") / before - 1).alias("RET"))
    segments = active.select(F.upper("STOCK").alias("STOCK"), "SEGMENTO").distinct()
    found = values_at_ranks(returns.join(segments, "STOCK"), ["SEGMENTO", "YEAR"], "RET", {
        "_low": lambda n: F.floor((n + 1) / 2), "_high": lambda n: F.floor((n + 2) / 2),
        "RISK_5": lambda n: F.ceil(n / 20), "RISK_1": lambda n: F.ceil(n / 100),
    })
    return found.select("SEGMENTO", "YEAR", F.col("N").alias("N_RETURNS"), ((F.col("_low") + F.col("_high")) / 2).alias("MEDIAN_RETURN"), "RISK_5", "RISK_1")


def ticker_risk_profile(bars: DataFrame) -> DataFrame:
    """Volatility, beta against the mean return of all tickers and deepest fall, per ticker and year."""
    by_date = Window.partitionBy("STOCK").orderBy("date")
    in_year = Window.partitionBy("STOCK", "YEAR").orderBy("date")
    returns = reliable_checkpoint(  # read twice: for the market and for each ticker
        bars.where(F.col("ADJ_CLOSE") > 0)
        .withColumn("YEAR", F.year("date"))
        .withColumn("RET", F.col("ADJ_CLOSE") / F.lag("ADJ_CLOSE").over(by_date) - 1)
        .withColumn("FALL", 1 - F.col("ADJ_CLOSE") / F.max("ADJ_CLOSE").over(in_year))
        .select("STOCK", "date", "YEAR", "RET", "FALL")
    )
    market = F.broadcast(returns.groupBy("date").agg(F.avg("RET").alias("MARKET")))  # one row a day
    own = F.when(F.col("RET").isNotNull(), F.col("MARKET"))
    return returns.join(market, "date").groupBy("STOCK", "YEAR").agg(
        F.count("RET").alias("N_RETURNS"), F.stddev_samp("RET").alias("_sd"),
        F.covar_samp("RET", own).alias("_cov"), F.var_samp(own).alias("_var"), F.max("FALL").alias("MAX_DRAWDOWN"),
    ).select(
        "STOCK", "YEAR", "N_RETURNS", (F.col("_sd") * TRADING_DAYS ** 0.5).alias("VOLATILITY"),
        F.when(F.col("_var") != 0, F.col("_cov") / F.col("_var")).alias("BETA"), "MAX_DRAWDOWN",
    )


def _trades(holdings: DataFrame, bars: DataFrame) -> DataFrame:
    """Each holding with its purchase close and its growth between the first and last bar it is held.

    Holdings meet bars by ticker and month, so each bar is compared with a few
    holdings only.
    """
    start, end = F.date_add("DT_REFER", FILING_DEADLINE), F.date_add("DT_REFER", FILING_DEADLINE + HOLDING_PERIOD)
    months = F.sequence(F.trunc(start, "month"), F.trunc(F.date_sub(end, 1), "month"), F.expr("interval 1 month"))
    held = holdings.withColumn("_month", F.explode(months)).join(
        bars.withColumn("_month", F.trunc("date", "month")), ["STOCK", "_month"]
    ).where((F.col("date") >= start) & (F.col("date") < end))
    bar = F.struct("close", "ADJ_CLOSE")
    return held.groupBy(*holdings.columns).agg(F.min_by(bar, "date").alias("_buy"), F.max_by(bar, "date").alias("_sell")).select(
        *holdings.columns, F.col("_buy.close").alias("_paid"),
        F.when(F.col("_buy.ADJ_CLOSE") != 0, F.col("_sell.ADJ_CLOSE") / F.col("_buy.ADJ_CLOSE")).alias("GROWTH"),
    )


def value_backtest(indicators: DataFrame, active: DataFrame, shares: DataFrame, bars: DataFrame) -> DataFrame:
    """Mean growth of shares held for a quarter after the filing deadline, in five groups by earnings yield."""
    following = F.lead("DT_REFER").over(Window.partitionBy("CNPJ").orderBy("DT_REFER"))
    counts = shares.select("CNPJ", F.col("DT_REFER").alias("_from"), following.alias("_until"), "TOTAL_STOCKS")
    known = indicators.select("CNPJ", "CD_CVM", "DT_REFER", "LUCRO").join(counts, "CNPJ").where(
        (F.col("DT_REFER") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("DT_REFER") < F.col("_until")))
    ).drop("_from", "_until")
    holdings = active.select("CNPJ", "STOCK").distinct().join(known, "CNPJ")
    value = F.col("_paid") * F.col("TOTAL_STOCKS")
    bought = _trades(holdings, bars).withColumn("YIELD", F.when(value != 0, F.col("LUCRO") / value)).select(
        "DT_REFER", "YIELD", "STOCK", "CNPJ", "CD_CVM", "GROWTH").dropna(subset=["YIELD", "GROWTH"])
    ranked = rank_within(bought, ["DT_REFER"], [F.desc("YIELD"), F.asc("STOCK"), F.asc("CNPJ"), F.asc("CD_CVM")])
    bucket = (1 + F.floor(5 * (F.col("RANK") - 1) / F.col("SIZE"))).cast("int")
    return ranked.groupBy("DT_REFER", bucket.alias("BUCKET")).agg(
        F.count(F.lit(1)).alias("N"), F.avg("YIELD").alias("MEAN_YIELD"), F.avg("GROWTH").alias("MEAN_GROWTH"))


# ---- the same queries in DuckDB SQL, over views named after the input tables ----

READJUSTED_PRICES_CTE = """,
price_factors AS (
  SELECT STOCK, date, close,
         (1 - dividend_amount / nullif(lag(close) OVER w, 0)) / nullif(split_coefficient, 0) AS factor
  FROM price_history WINDOW w AS (PARTITION BY STOCK ORDER BY date)
),
readjusted AS (
  SELECT STOCK, date, close,
         close * coalesce(product(CASE WHEN factor > 0 THEN factor ELSE 1 END) OVER (
           PARTITION BY STOCK ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS ADJ_CLOSE
  FROM price_factors
)"""
READJUSTED_PRICES_SQL = "WITH " + prices.PRICE_HISTORY_CTE + READJUSTED_PRICES_CTE + "\nSELECT * FROM readjusted"

TICKER_RISK_PROFILE_SQL = "WITH " + prices.PRICE_HISTORY_CTE + READJUSTED_PRICES_CTE + """,
ticker_returns AS (
  SELECT STOCK, date, year(date) AS YEAR, ADJ_CLOSE / lag(ADJ_CLOSE) OVER (PARTITION BY STOCK ORDER BY date) - 1 AS RET,
         1 - ADJ_CLOSE / max(ADJ_CLOSE) OVER (PARTITION BY STOCK, year(date) ORDER BY date) AS fall
  FROM readjusted WHERE ADJ_CLOSE > 0
),
market AS (SELECT date, avg(RET) AS MARKET FROM ticker_returns GROUP BY date)
SELECT STOCK, CAST(YEAR AS INTEGER) AS YEAR, count(RET) AS N_RETURNS, stddev_samp(RET) * sqrt(252) AS VOLATILITY,
       covar_samp(RET, MARKET) / nullif(var_samp(MARKET) FILTER (RET IS NOT NULL), 0) AS BETA, max(fall) AS MAX_DRAWDOWN
FROM ticker_returns JOIN market USING (date) GROUP BY STOCK, YEAR"""

VALUE_BACKTEST_SQL = (
    "WITH " + filings.ACTIVE_COMPANIES_CTE + "," + panel.SHARES_CHAIN_CTE.replace(filings.TRUSTED_ACCOUNTS_CTE + ",", "", 1)
    + "," + prices.PRICE_HISTORY_CTE + READJUSTED_PRICES_CTE + """,
holdings AS (
  SELECT i.DT_REFER, a.STOCK, i.CNPJ, i.CD_CVM, i.LUCRO,
         (SELECT arg_max(struct_pack(n := s.TOTAL_STOCKS), s.DT_REFER) FROM trusted_shares s
          WHERE s.CNPJ = i.CNPJ AND s.DT_REFER <= i.DT_REFER).n AS TOTAL_STOCKS
  FROM financial_indicators i JOIN (SELECT DISTINCT CNPJ, STOCK FROM active_companies) a ON a.CNPJ = i.CNPJ
),
trades AS (
  SELECT h.DT_REFER, h.STOCK, h.CNPJ, h.CD_CVM,
         any_value(LUCRO) / nullif(arg_min(close, date) * any_value(TOTAL_STOCKS), 0) AS YIELD,
         arg_max(ADJ_CLOSE, date) / nullif(arg_min(ADJ_CLOSE, date), 0) AS GROWTH
  FROM holdings h JOIN readjusted r ON r.STOCK = h.STOCK AND r.date >= h.DT_REFER + 45 AND r.date < h.DT_REFER + 135
  GROUP BY h.DT_REFER, h.STOCK, h.CNPJ, h.CD_CVM
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY DT_REFER ORDER BY YIELD DESC, STOCK, CNPJ, CD_CVM) AS r,
         count(*) OVER (PARTITION BY DT_REFER) AS n
  FROM trades WHERE YIELD IS NOT NULL AND GROWTH IS NOT NULL
)
SELECT DT_REFER, CAST(1 + (5 * (r - 1)) // n AS INTEGER) AS BUCKET, count(*) AS N,
       avg(YIELD) AS MEAN_YIELD, avg(GROWTH) AS MEAN_GROWTH
FROM ranked GROUP BY 1, 2""")
