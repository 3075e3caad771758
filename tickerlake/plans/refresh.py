"""The company panel as a stored table, brought up to date company by company.

New archives and payloads name the companies and tickers that they can affect.  Only the
panel rows of those companies are computed again; all others stay as they are stored.
The rows of past archives and the quarterly medians of past payloads are kept beside the
panel, so no file is ever opened twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.operators.latest import latest_per_key
from tickerlake.plans import filings, panel, prices
from tickerlake.plans.pipelines import ARCHIVE_KEY, ARCHIVE_REPORTS, PAYLOAD_KEY
from tickerlake.schemas import BAR_FIELDS, PANEL_COLUMNS
from tickerlake.session import reliable_checkpoint
from tickerlake.sources import archives as archive_source
from tickerlake.sources import lake
from tickerlake.sources import payloads as payload_source

_PANEL_TYPES = {"DT_REFER": T.DateType(), "CD_CVM": T.LongType(), "QUARTER": T.IntegerType(), "YEAR": T.IntegerType(), "TOTAL_STOCKS": T.LongType()}
_PANEL_TYPES |= dict.fromkeys(("CNPJ", "STOCK", "SEGMENTO"), T.StringType())
PANEL = T.StructType([T.StructField(c, _PANEL_TYPES.get(c, T.DoubleType())) for c in PANEL_COLUMNS])
_MEDIAN = T.StructType([T.StructField("YEAR", T.IntegerType()), T.StructField("QUARTER", T.IntegerType()), T.StructField("PRICE", T.DoubleType())])
MEDIANS = T.StructType([
    T.StructField("STOCK", T.StringType()), *PAYLOAD_KEY.fields, T.StructField("medians", T.ArrayType(_MEDIAN)),
])
ADJUSTED_CLOSE = next(field for field, column in BAR_FIELDS if column == "adjusted_close")
#: The column that names the company in the raw rows of each document kind.
COMPANY = {"itr": "CNPJ_CIA", "fca": "CNPJ_Companhia", "fre": "CNPJ_Companhia"}


def panel_table(spark: SparkSession, path: str) -> lake.MergedTable:
    """The stored panel; a company without rows keeps one that is null but for its CNPJ."""
    return lake.MergedTable(spark, path, PANEL, "CNPJ")


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the stored panel."""
    return panel_table(spark, path).read().where(F.col("STOCK").isNotNull())


def payload_medians(payloads: DataFrame) -> DataFrame:
    """The quarterly median prices that each well-formed payload gives its ticker."""
    parsed = payload_source.parse_payloads(payloads)
    key = ["STOCK", "fetched_at", "path"]
    # A payload without bars keeps one row without a date.  Whether it is malformed is tested after
    # grouping, since a filter before it would parse every payload again.
    closes = parsed.where(F.col("STOCK").isNotNull()).select(*key, "malformed", F.explode_outer(F.when(~F.col("malformed"), F.col("series"))).alias("_date", "_bar"))
    bars = closes.select(*key, "malformed", F.col("_date").try_cast("date").alias("date"), F.col("_bar")[ADJUSTED_CLOSE].try_cast("double").alias("close"))
    kept = F.when(F.year("date") >= prices.MIN_YEAR, F.col("close"))
    medians = prices.label_next_quarter(bars).groupBy(*key, "YEAR", "QUARTER").agg(F.median(kept).alias("PRICE"), F.bool_or("malformed").alias("_bad"))
    price = F.when(F.col("PRICE").isNotNull(), F.struct("YEAR", "QUARTER", "PRICE"))
    return medians.groupBy(*key).agg(F.collect_list(price).alias("medians"), F.bool_or("_bad").alias("_bad")).where("NOT _bad").select(*MEDIANS.fieldNames())


def refresh_panel(spark: SparkSession, path: str, statements: DataFrame, securities: DataFrame, capital: DataFrame,
                  archives: DataFrame, payloads: DataFrame) -> DataFrame:
    """Bring the panel stored at ``path`` up to date with all archives and payloads that have landed.

    The first call builds it whole.  Returns the changed rows with CHANGE: 'added' or 'removed',
    as many times as a row's number changed.  ``statements``, ``securities`` and ``capital`` are the
    raw rows that the archives add to; they must stay the same.
    """
    table = panel_table(spark, path)
    first, before = table.state()[0] == 0, read_panel(spark, path)
    new_archives = archives.join(table.aside("archives", ARCHIVE_KEY), ARCHIVE_KEY.fieldNames(), "left_anti")
    new_payloads = payloads.join(table.aside("payloads", PAYLOAD_KEY), PAYLOAD_KEY.fieldNames(), "left_anti")

    given, landed, raw = dict(zip(COMPANY, (statements, securities, capital))), {}, {}
    for (kind, _), (_, reports, schema) in ARCHIVE_REPORTS.items():
        columns = schema.fieldNames()
        landed[kind] = reliable_checkpoint(archive_source.read_filings(new_archives, kind, reports, schema).select(*columns))
        raw[kind] = given[kind].select(*columns).unionByName(table.aside(kind, schema)).unionByName(landed[kind])
    medians = reliable_checkpoint(payload_medians(new_payloads))

    ticker = F.upper("Codigo_Negociacao").alias("STOCK")
    owners = raw["fca"].select(F.col(COMPANY["fca"]).alias("CNPJ"), ticker).join(medians, "STOCK", "left_semi").select("CNPJ")
    touched = [(raw if first else landed)[kind].select(F.col(company).alias("CNPJ")) for kind, company in COMPANY.items()]
    touched = reliable_checkpoint(reduce(DataFrame.unionByName, touched, owners).distinct())

    own = {kind: raw[kind].join(touched.withColumnRenamed("CNPJ", company), company, "left_semi") for kind, company in COMPANY.items()}
    accounts = reliable_checkpoint(filings.trusted_accounts(own["itr"]))
    active = filings.active_companies(accounts, filings.trusted_tickers(own["fca"]))
    with_shares = panel.indicators_with_shares(panel.financial_indicators(accounts), filings.trusted_shares(own["fre"]))
    newest = latest_per_key(table.aside("medians", MEDIANS).unionByName(medians), ["STOCK"], ["fetched_at", "path"], carry=["medians"])
    rows = panel.company_panel(active, with_shares, newest.select("STOCK", F.inline("medians")))
    emptied = touched.select("CNPJ", *[F.lit(None).cast(f.dataType).alias(f.name) for f in PANEL.fields[1:]])
    table.merge(rows.select(*PANEL.fieldNames()).unionByName(emptied), touched, lambda current, incoming: incoming, {
        **landed, "medians": medians, "archives": new_archives.select(*ARCHIVE_KEY.fieldNames()),
        "payloads": new_payloads.select(*PAYLOAD_KEY.fieldNames()),
    })
    return _changes(before.join(touched, "CNPJ", "left_semi"), read_panel(spark, path).join(touched, "CNPJ", "left_semi"))


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of which ``after`` holds more or fewer than ``before``, once for each."""
    sides = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    counted = sides.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    change = F.when(F.col("_n") > 0, F.lit("added")).otherwise(F.lit("removed"))
    return counted.select(F.explode(F.array_repeat(change, F.abs("_n").cast("int"))).alias("CHANGE"), *before.columns)
