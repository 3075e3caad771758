"""Zone-by-zone lake loads: filings (raw -> trusted -> refined) and prices.

Each load is a fixed sequence of tables.  Every stage reads its inputs from tables
built before it, and every table is built in a folder of its own that the root's
progress log names once it is complete.  So a load stopped at any point, even while
it replaces a filled lake, leaves complete tables, and resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.functions.text import statement_of_member, ticker_from_path
from tickerlake.operators.latest import latest_per_key
from tickerlake.plans import filings, prices
from tickerlake.sources import archives as archive_source
from tickerlake.sources import lake
from tickerlake.session import reliable_checkpoint
from tickerlake.sources import payloads as payload_source

STATEMENTS = ("bpa", "bpp", "dre")
# Reports read from the landed archives of each document kind, per raw table.
ARCHIVE_REPORTS = {
    ("itr", "statements"): ("itr", ["BPA", "BPP", "DRE"], schemas.STATEMENTS),
    ("fca", "valor_mobiliario"): ("fca", ["VALOR_MOBILIARIO"], schemas.SECURITIES),
    ("fre", "capital_social"): ("fre", ["CAPITAL_SOCIAL"], schemas.CAPITAL),
}


@dataclass(frozen=True)
class Stage:
    zone: str
    table: str
    build: Callable[[], DataFrame]
    partition_by: tuple[str, ...] = ()
    unique: bool = False
    inputs: str = ""


def run_stages(spark: SparkSession, root: str, stages: list[Stage], stop_after: int | None = None,
               overwrite: bool = False) -> None:
    """Build each stage's table unless the progress log says it is done with the same inputs.

    A lake filled from other inputs is left alone, with an error, unless ``overwrite``
    asks to build every such table anew.  ``stop_after`` ends the run after that many
    tables (for rehearsing restarts).
    """
    done = lake.ProgressLog(spark, root).done()
    names = {(st.zone.lower(), st.table.lower()): st.inputs for st in stages}
    if not overwrite and (old := sorted(k for k, v in names.items() if done.get(k, v) != v)):
        raise FileExistsError(f"{root} holds tables built from other inputs ({'/'.join(old[0])}, ...); overwrite replaces them")
    written = 0
    for st in stages:
        if done.get((st.zone.lower(), st.table.lower())) == st.inputs:
            continue
        if stop_after is not None and written >= stop_after:
            return
        lake.replace_table(st.build(), root, st.zone, st.table, st.inputs, st.partition_by, st.unique)
        written += 1


def raw_with_archives(given: DataFrame, archives: DataFrame, kind: str, reports: list[str], schema) -> DataFrame:
    """The given raw table unioned with the rows of its reports in every landed
    archive of its kind (all download batches), all reports read in one pass.
    The archives' rows are stored, so that however often the table is read they are unzipped once."""
    cols = schema.fieldNames()
    landed = reliable_checkpoint(archive_source.read_filings(archives, kind, reports, schema).select(*cols))
    return given.select(*cols).unionByName(landed)


def read_statements(spark: SparkSession, root: str, zone: str, statement: str | None = None) -> DataFrame:
    """A zone's statement table, or one statement's partition of it."""
    t = lake.read_table(spark, root, zone, "itr")
    if statement is not None:
        t = t.where(F.col("statement") == statement)
    return t.select(*schemas.ACCOUNT_COLUMNS)


def report_stages(spark: SparkSession, root: str, statements: DataFrame, securities: DataFrame,
                  capital: DataFrame, archives: DataFrame) -> list[Stage]:
    given = {("itr", "statements"): statements, ("fca", "valor_mobiliario"): securities,
             ("fre", "capital_social"): capital}

    def rd(zone, table):
        return lake.read_table(spark, root, zone, table)

    stages = []
    for (kind, table), (k, reports, schema) in ARCHIVE_REPORTS.items():
        stages.append(Stage("raw", f"{kind}/{table}",
                            lambda g=given[(kind, table)], k=k, r=reports, s=schema:
                            raw_with_archives(g, archives, k, r, s)))
    # One trusted and one refined statement table, each partitioned by statement
    # (trusted/itr/statement=bpa, ...): one pass over the raw rows writes all three.
    stages.append(Stage("trusted", "itr", lambda: filings.trusted_accounts(rd("raw", "itr/statements")),
                        partition_by=("statement",), unique=True))
    stages.append(Stage("trusted", "fca/valor_mobiliario",
                        lambda: filings.trusted_tickers(rd("raw", "fca/valor_mobiliario")), unique=True))
    stages.append(Stage("trusted", "fre/capital_social",
                        lambda: filings.trusted_shares(rd("raw", "fre/capital_social")), unique=True))
    stages.append(Stage("refined", "active_companies", lambda: filings.active_companies(
        read_statements(spark, root, "trusted", "bpa"), rd("trusted", "fca/valor_mobiliario")), unique=True))
    stages.append(Stage("refined", "itr", lambda: filings.refined_accounts(
        read_statements(spark, root, "trusted"), rd("refined", "active_companies")),
        partition_by=("statement",), unique=True))
    inputs = lake.fingerprint(statements, securities, capital, archives)
    return [replace(st, inputs=inputs) for st in stages]


def refined_statements(spark: SparkSession, root: str) -> DataFrame:
    return read_statements(spark, root, "refined")


def reports_lake_load(spark: SparkSession, root: str, statements: DataFrame, securities: DataFrame,
                      capital: DataFrame, archives: DataFrame, overwrite: bool = False) -> DataFrame:
    """Load raw, trusted and refined zones (resuming a stopped run) and return
    the refined statements.  New or changed inputs replace a filled lake only
    with ``overwrite``; the same inputs change nothing."""
    run_stages(spark, root, report_stages(spark, root, statements, securities, capital, archives), overwrite=overwrite)
    return refined_statements(spark, root)


def _report_tables(spark: SparkSession, root: str) -> dict[tuple[str, str], DataFrame]:
    """The tables of the filings load, with the statement tables still in one piece."""
    raw = lake.read_table(spark, root, "raw", "itr/statements")
    found = {("raw", "itr"): raw.withColumn("statement", statement_of_member("source_member"))}
    found |= {(zone, "itr"): lake.read_table(spark, root, zone, "itr") for zone in ("trusted", "refined")}
    others = [(z, t) for z in ("raw", "trusted") for t in ("fca/valor_mobiliario", "fre/capital_social")]
    return found | {(z, t): lake.read_table(spark, root, z, t) for z, t in [*others, ("refined", "active_companies")]}


def _row_changes(before: DataFrame, after: DataFrame, zone: str, table: str) -> DataFrame:
    """Rows before and after, added and removed, per table; repeats count.

    Rows are told apart by 96 bits of hashes, so that whole ones need not be shuffled.
    """
    # Hashes skip nulls, so which columns are null takes part too.
    cells = [c for name in before.columns for c in (F.col(name).isNull(), F.col(name))]
    name = F.concat(F.lit("itr/"), F.col("statement")) if table == "itr" else F.lit(table)
    key = [name.alias("TABLE_NAME"), F.xxhash64(*cells).alias("_long"), F.hash(*cells).alias("_short")]
    sides = before.select(*key, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(after.select(*key, F.lit(0).alias("_b"), F.lit(1).alias("_a")))
    rows = sides.groupBy("TABLE_NAME", "_long", "_short").agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
    more = F.col("_a") - F.col("_b")
    return rows.groupBy(F.lit(zone).alias("ZONE"), "TABLE_NAME").agg(
        F.sum("_b").alias("ROWS_BEFORE"), F.sum("_a").alias("ROWS_AFTER"),
        F.sum(F.greatest(more, F.lit(0))).alias("ROWS_ADDED"), F.sum(F.greatest(-more, F.lit(0))).alias("ROWS_REMOVED"))


def reports_lake_reload(spark: SparkSession, root: str, statements: DataFrame, securities: DataFrame,
                        capital: DataFrame, archives: DataFrame) -> DataFrame:
    """Rebuild a filled lake from new inputs and count, per table, the rows that came and went."""
    before = _report_tables(spark, root)
    reports_lake_load(spark, root, statements, securities, capital, archives, overwrite=True)
    after = _report_tables(spark, root)
    changes = reduce(DataFrame.unionByName, [_row_changes(before[k], after[k], *k) for k in before])
    names = [(z, n) for z, t in before for n in ([f"itr/{s}" for s in STATEMENTS] if t == "itr" else [t])]
    every = spark.createDataFrame(names, "ZONE string, TABLE_NAME string")
    return every.join(changes, ["ZONE", "TABLE_NAME"], "left").fillna(0)


def landing_to_panel(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Build every zone of the lake at ``root`` from the ZIP and JSON files under ``folder``; returns the panel."""
    given = [spark.createDataFrame([], s) for s in (schemas.STATEMENTS, schemas.SECURITIES, schemas.CAPITAL)]
    reports_lake_load(spark, root, *given, archive_source.read_landed_archives(spark, folder))
    prices_lake_load(spark, root, payload_source.read_landed_payloads(spark, folder))
    return panel_from_lake(spark, root)


def prices_lake_load(spark: SparkSession, root: str, payloads: DataFrame) -> DataFrame:
    """Load landed payloads of the active tickers (from the refined zone) into
    the raw per-ticker zone and the trusted price table; quarantine malformed
    payloads.  Returns the trusted prices."""
    active = lake.read_table(spark, root, "refined", "active_companies")
    tickers = prices.listed_tickers(active)
    # Read by the quarantine and by the raw zone.
    parsed = reliable_checkpoint(payload_source.parse_payloads(prices.restrict_payloads(payloads, tickers)))
    record_rejected(root, parsed)
    apply_payloads(spark, lake.table_path(root, "raw", "prices"), parsed)
    raw = read_raw_prices(spark, lake.table_path(root, "raw", "prices"))
    trusted = prices.min_year_filter(raw.join(tickers, "STOCK", "left_semi")).select(*schemas.PRICE_COLUMNS)
    return lake.replace_table(trusted, root, "trusted", "prices")


def record_rejected(root: str, parsed: DataFrame) -> None:
    """Add the malformed payloads to the lake's lasting record of them."""
    lake.record_new(payload_source.quarantine(parsed), lake.table_path(root, "quarantine", "price_payloads"), ["path", "fetched_at"])


def apply_payloads(spark: SparkSession, raw_path: str, parsed: DataFrame) -> None:
    """Apply parsed payloads to the raw per-ticker zone: each ticker's newest
    well-formed payload replaces that ticker's partition, other tickers are left
    alone.  A winning payload without bars empties its ticker: its partition
    then holds a single marker row with a null date, which readers skip."""
    rows = payload_source.newest_payload_bars_or_marker(parsed).select(*schemas.PRICE_COLUMNS)
    lake.write_partitions(rows, raw_path, ["STOCK"])


def read_raw_prices(spark: SparkSession, raw_path: str, ticker: str | None = None) -> DataFrame:
    """Raw bars of the per-ticker zone; one upper-cased ticker reads only its
    own partition."""
    raw = spark.read.schema(schemas.PRICES).parquet(raw_path)
    if ticker is not None:
        raw = raw.where(F.col("STOCK") == ticker.upper())
    return raw.where(F.col("date").isNotNull()).select(*schemas.PRICE_COLUMNS)


def union_tickers(raw: DataFrame, tickers: DataFrame) -> DataFrame:
    """Raw bars of each listed ticker (upper-cased), a ticker listed twice
    contributing twice; tickers without bars contribute nothing."""
    listed = tickers.select(F.upper("STOCK").alias("STOCK"))
    return raw.join(listed, "STOCK", "inner").select(*schemas.PRICE_COLUMNS)


# Columns identifying one filed statement line.
LINE_IDENTITY = ["source_member", "CNPJ_CIA", "DT_REFER", "VERSAO", "ORDEM_EXERC", "DT_INI_EXERC",
                 "DT_FIM_EXERC", "CD_CONTA"]
REQUIRED_STATEMENT_FIELDS = ["CNPJ_CIA", "DT_REFER", "CD_CONTA", "CD_CVM"]


# Where a merged statement line comes from; null for lines of the table it started from.
LINE_SOURCE = T.StructType([T.StructField("_path", T.StringType()), T.StructField("_modified", T.TimestampNTZType())])
ARCHIVE_KEY = T.StructType([T.StructField("path", T.StringType()), T.StructField("modified", T.TimestampNTZType())])
UNREADABLE_LINE = T.StructType([*ARCHIVE_KEY.fields, T.StructField("source_member", T.StringType()),
                                T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])
PAYLOAD_KEY = T.StructType([T.StructField("path", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType())])


def archive_statement_lines(archives: DataFrame) -> DataFrame:
    """Typed rows of every BPA, BPP and DRE member (consolidated and individual)
    of every itr archive, with the archive's modified time and path."""
    itr = archive_source.select_archives(archives, "itr")
    lines = archive_source.member_lines(itr, ["_BPA_", "_BPP_", "_DRE_"], "itr", every_member=True,
                                        columns=schemas.STATEMENTS.fieldNames())
    return archive_source.parse_member_lines(lines, schemas.STATEMENTS, keep_line=True)


def merge_statement_lines(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per filed-line identity: an archive line beats the table's, and
    among archives the latest modified (then greatest path) wins."""
    rest = [c for c in schemas.STATEMENTS.fieldNames() if c not in LINE_IDENTITY]
    return latest_per_key(current.unionByName(incoming), LINE_IDENTITY, ["_modified", "_path"], rest)


def statement_table(spark: SparkSession, path: str) -> lake.MergedTable:
    """The merged statements at ``path``; lines that could not be read are set aside as ``unreadable``."""
    return lake.MergedTable(spark, path, T.StructType([*schemas.STATEMENTS.fields, *LINE_SOURCE.fields]), "source_member")


def filings_incremental_merge(spark: SparkSession, table_path: str, seed: DataFrame,
                              archives: DataFrame) -> DataFrame:
    """Merge landed itr archives into the raw statement table at ``table_path``.

    The table starts from ``seed`` the first time.  Archives merged before are
    skipped, and only the members that new ones hold are rewritten.  Lines whose
    identity fields do not parse are set aside with their text.
    """
    table = statement_table(spark, table_path)
    new = archives.join(table.aside("archives", ARCHIVE_KEY), ARCHIVE_KEY.fieldNames(), "left_anti")
    readable = F.lit(True)
    for c in REQUIRED_STATEMENT_FIELDS:
        readable = readable & F.col(c).isNotNull()
    # The unzipped lines feed several writes; checkpoint them so archives are unzipped once.
    lines = reliable_checkpoint(archive_statement_lines(new).withColumn("_readable", readable))
    cols = schemas.STATEMENTS.fieldNames()
    incoming = lines.where("_readable").select(*cols, F.col("path").alias("_path"), F.col("modified").alias("_modified"))
    if table.state()[0] == 0:
        incoming = incoming.unionByName(seed.select(*cols), allowMissingColumns=True)
    table.merge(incoming, incoming.select("source_member"), merge_statement_lines, {
        "unreadable": lines.where("NOT _readable").select(*UNREADABLE_LINE.fieldNames()),
        "archives": new.select(*ARCHIVE_KEY.fieldNames()),
    })
    return table.read().select(*cols)


def price_table(spark: SparkSession, path: str) -> lake.MergedTable:
    """The merged daily history at ``path``; malformed payloads are set aside as ``quarantine``."""
    return lake.MergedTable(spark, path, schemas.PRICE_HISTORY, "STOCK")


def price_history_upsert(spark: SparkSession, table_path: str, payloads: DataFrame) -> DataFrame:
    """Merge landed payloads into the stored daily history at ``table_path``.

    Payloads merged before are skipped, and only the tickers of new ones are rewritten.
    """
    table = price_table(spark, table_path)
    new = payloads.join(table.aside("payloads", PAYLOAD_KEY), PAYLOAD_KEY.fieldNames(), "left_anti")
    # Read by the merge and by the quarantine.
    parsed = reliable_checkpoint(payload_source.parse_payloads(new))
    table.merge(prices.payload_history(parsed), new.select(ticker_from_path("path")), prices.merge_history, {
        "quarantine": payload_source.quarantine(parsed), "payloads": new.select(*PAYLOAD_KEY.fieldNames()),
    })
    return table.read().select(*schemas.PRICE_COLUMNS, "fetched_at")


# ---- the same queries in DuckDB SQL, over views named after the input tables ----

def _raw_zone_cte() -> str:
    from tickerlake.plans import prices

    cols = ", ".join(f"b.{c}" for c in schemas.BAR_COLUMNS)
    return prices.PAYLOAD_BARS_CTE + f""",
newest_any AS (
  SELECT STOCK, path FROM (
    SELECT *, row_number() OVER (PARTITION BY STOCK ORDER BY fetched_at DESC, path DESC) AS rn
    FROM payload_status WHERE NOT malformed AND STOCK IS NOT NULL)
  WHERE rn = 1
),
raw_zone AS (
  SELECT b.STOCK, b.date, {cols} FROM flat_bars b JOIN newest_any n ON b.path = n.path
)"""


RAW_ZONE_CTE = _raw_zone_cte()
PRICES_PARTITION_OVERWRITE_SQL = "WITH " + RAW_ZONE_CTE + "\nSELECT * FROM raw_zone"
PRICES_READ_TICKER_SQL = "WITH " + RAW_ZONE_CTE + "\nSELECT * FROM raw_zone WHERE STOCK = 'AGOG3'"


def _union_tickers_sql() -> str:
    from tickerlake.plans import filings

    return "WITH " + filings.ACTIVE_COMPANIES_CTE + "," + RAW_ZONE_CTE + """
SELECT r.* FROM raw_zone r JOIN active_companies a ON r.STOCK = upper(a.STOCK)"""


UNION_TICKERS_SQL = _union_tickers_sql()


def panel_from_lake(spark: SparkSession, root: str) -> DataFrame:
    """The company panel from the lake's zones: trusted statements (all three),
    trusted share counts, refined active companies and trusted prices, each
    read once from storage rather than recomputed from raw filings."""
    from tickerlake.plans import panel

    accounts = read_statements(spark, root, "trusted")
    shares = lake.read_table(spark, root, "trusted", "fre/capital_social")
    active = lake.read_table(spark, root, "refined", "active_companies")
    bars = lake.read_table(spark, root, "trusted", "prices")
    with_shares = panel.indicators_with_shares(panel.financial_indicators(accounts), shares)
    return panel.company_panel(active, with_shares, prices.quarterly_median_price(bars))
