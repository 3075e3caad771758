"""One nested document per actively traded company, for applications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.plans import panel

QUARTER_FIELDS = ["DT_REFER", "CD_CVM", "RECEITA", "LUCRO", "ATIVO_TOTAL", "PATRIMONIO_LIQUIDO", "TOTAL_STOCKS"]


def company_profiles(statements: DataFrame, active: DataFrame, with_shares: DataFrame, bars: DataFrame) -> DataFrame:
    """Name, tickers, quarterly figures (newest first) and latest closes of each active company.

    Lists are as long as a company has tickers or quarters; those without entries are empty.
    """
    listed = active.select("CNPJ", "STOCK").distinct()
    tickers = listed.groupBy("CNPJ").agg(F.sort_array(F.collect_set("STOCK")).alias("TICKERS"))
    latest = bars.groupBy("STOCK").agg(F.max(F.struct("date", "close")).alias("_bar"))
    closes = listed.join(latest, "STOCK").groupBy("CNPJ").agg(
        F.sort_array(F.collect_list(F.struct("STOCK", "_bar.date", "_bar.close"))).alias("PRICES"))
    names = statements.groupBy(F.col("CNPJ_CIA").alias("CNPJ")).agg(
        F.max(F.struct("DT_REFER", "VERSAO", "DENOM_CIA"))["DENOM_CIA"].alias("NAME"))
    newest_first = F.struct((-F.unix_date("DT_REFER")).alias("_age"), "CD_CVM", F.struct(*QUARTER_FIELDS).alias("_row"))
    quarters = with_shares.groupBy("CNPJ").agg(
        F.transform(F.sort_array(F.collect_list(newest_first)), lambda q: q["_row"]).alias("QUARTERS"))
    joined = tickers.join(names, "CNPJ", "left").join(quarters, "CNPJ", "left").join(closes, "CNPJ", "left")
    return joined.select("CNPJ", "NAME", "TICKERS", *(F.coalesce(c, F.array()).alias(c) for c in ("QUARTERS", "PRICES")))


def publish(profiles: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per line to a new folder and return what it holds."""
    profiles.write.json(path)
    return profiles.sparkSession.read.schema(profiles.schema).json(path)


# ---- the same query in DuckDB SQL, over views named after the input tables ----

COMPANY_PROFILES_SQL = "WITH " + panel.COMPANY_PANEL_CTE + """,
listed_pairs AS (SELECT DISTINCT CNPJ, STOCK FROM active_companies),
latest_bars AS (SELECT STOCK, max(date) AS date, arg_max(close, date) AS close FROM trusted_prices GROUP BY STOCK)
SELECT CNPJ,
       (SELECT DENOM_CIA FROM itr_statements s WHERE s.CNPJ_CIA = p.CNPJ
        ORDER BY DT_REFER DESC NULLS LAST, VERSAO DESC NULLS LAST, DENOM_CIA DESC NULLS LAST LIMIT 1) AS NAME,
       list(STOCK ORDER BY STOCK) AS TICKERS,
       coalesce((SELECT list((DT_REFER, CD_CVM, RECEITA, LUCRO, ATIVO_TOTAL, PATRIMONIO_LIQUIDO, TOTAL_STOCKS)
                             ORDER BY DT_REFER DESC, CD_CVM)
                 FROM indicators_with_shares i WHERE i.CNPJ = p.CNPJ), []) AS QUARTERS,
       coalesce((SELECT list((b.STOCK, b.date, b.close) ORDER BY b.STOCK)
                 FROM latest_bars b JOIN listed_pairs l ON l.STOCK = b.STOCK WHERE l.CNPJ = p.CNPJ), []) AS PRICES
FROM listed_pairs p GROUP BY CNPJ"""
