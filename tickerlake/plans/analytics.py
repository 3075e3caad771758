"""Analytical checks over the filings: restatements, gaps, label consistency,
account trees, issuer identities and summary counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.text import normalize_label
from tickerlake.operators.components import connected_components
from tickerlake.operators.latest import latest_per_key
from tickerlake.plans.filings import consolidated_statements

LINE = ["statement", "CNPJ_CIA", "DT_REFER", "CD_CONTA", "ORDEM_EXERC", "DT_INI_EXERC"]
#: Statement rows that a task compares at most, about.
TASK_ROWS = 1_000_000


def restatement_changes(raw: DataFrame) -> DataFrame:
    """Consolidated lines whose value changed from one filed version to the next.

    Rows are hash-partitioned once by line; the per-version aggregate and the
    version-ordered window both reuse that partitioning, so there is a single
    shuffle.  A line holds one row per version, so window groups stay small.  Large
    tables are cut into more partitions than usual, so that no task's share grows with them.
    """
    con = consolidated_statements(raw).where(F.col("VERSAO").isNotNull()).select(*LINE, "VERSAO", "VL_CONTA")
    parts = con.count() // TASK_ROWS + 1
    usual = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = con.repartition(parts, *LINE) if parts > usual else con.repartition(*LINE)
    per_version = lines.groupBy(*LINE, "VERSAO").agg(F.max("VL_CONTA").alias("VL_CONTA"))
    w = Window.partitionBy(*LINE).orderBy("VERSAO")
    with_prev = per_version.select(
        *LINE, "VERSAO", "VL_CONTA",
        F.lag("VERSAO").over(w).alias("PREV_VERSAO"), F.lag("VL_CONTA").over(w).alias("PREV_VL_CONTA"),
    )
    return with_prev.where(
        F.col("PREV_VERSAO").isNotNull() & ~F.col("VL_CONTA").eqNullSafe(F.col("PREV_VL_CONTA"))
    ).select(*LINE, "VERSAO", "PREV_VERSAO", "VL_CONTA", "PREV_VL_CONTA")


# Months whose last day closes a quarterly filing period.
QUARTERLY_FILING_MONTHS = (3, 6, 9)


def filing_gaps(raw: DataFrame) -> DataFrame:
    """Quarter ends (31 March, 30 June, 30 September) strictly inside each
    company's span of consolidated filings for which it filed nothing.

    One aggregation per company gathers its distinct reference dates (combined
    map-side; bounded by the calendar days of its span); the expected quarter
    ends and the difference are array functions on that one row.
    """
    con = raw.where(F.col("source_member").contains("_con_") & F.col("DT_REFER").isNotNull())
    per = con.groupBy("CNPJ_CIA").agg(
        F.collect_set("DT_REFER").alias("filed"), F.min("DT_REFER").alias("lo"), F.max("DT_REFER").alias("hi")
    )
    months = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))
    ends = F.filter(
        F.transform(months, lambda m: F.last_day(m)),
        lambda d: F.month(d).isin(*QUARTERLY_FILING_MONTHS) & (d > F.col("lo")) & (d < F.col("hi")),
    )
    return per.select("CNPJ_CIA", F.explode(F.array_except(ends, F.col("filed"))).alias("DT_REFER"))


def ticker_history(securities: DataFrame) -> DataFrame:
    """Trading code of each company's security type as validity intervals."""
    key = ["CNPJ_Companhia", "Valor_Mobiliario"]
    dated = securities.where(F.col("Data_Referencia").isNotNull())
    per_date = latest_per_key(
        dated.select(*key, "Data_Referencia", "Versao", "Codigo_Negociacao"),
        [*key, "Data_Referencia"], ["Versao", "Codigo_Negociacao"],
    )
    w = Window.partitionBy(*key).orderBy("Data_Referencia")
    flagged = per_date.select(
        *key, "Data_Referencia", "Codigo_Negociacao",
        F.lag("Codigo_Negociacao").over(w).alias("_prev"), (F.row_number().over(w) == 1).alias("_first"),
    )
    starts = flagged.where(F.col("_first") | ~F.col("Codigo_Negociacao").eqNullSafe(F.col("_prev")))
    return starts.select(
        *key, "Codigo_Negociacao", F.col("Data_Referencia").alias("VALID_FROM"),
        F.lead("Data_Referencia").over(w).alias("VALID_TO"),
    )


def share_count_changes(shares: DataFrame) -> DataFrame:
    """Changes of paid-in share count between consecutive quarterly records."""
    w = Window.partitionBy("CNPJ").orderBy("DT_REFER")
    prev = F.lag("TOTAL_STOCKS").over(w)
    j = shares.select("CNPJ", "DT_REFER", "TOTAL_STOCKS", prev.alias("PREV_TOTAL"))
    return j.where(
        F.col("PREV_TOTAL").isNotNull() & F.col("TOTAL_STOCKS").isNotNull()
        & (F.col("PREV_TOTAL") != F.col("TOTAL_STOCKS"))
    ).select(
        "CNPJ", "DT_REFER", "PREV_TOTAL", "TOTAL_STOCKS",
        F.when(F.col("PREV_TOTAL") != 0, F.col("TOTAL_STOCKS") / F.col("PREV_TOTAL")).alias("RATIO"),
    )


def account_label_variants(raw: DataFrame) -> DataFrame:
    """How consistently each account code is labelled across consolidated filings.

    Counted in two levels: rows per (code, raw label) first, combined map-side,
    then per code over the distinct labels, so a very common code never moves
    its rows whole into one task.
    """
    con = consolidated_statements(raw).where(F.col("CD_CONTA").isNotNull())
    per_label = con.groupBy("statement", "CD_CONTA", "DS_CONTA").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("DS_CONTA").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("DS_CONTA"))))
    return per_label.groupBy("statement", "CD_CONTA").agg(
        F.sum("n").alias("N_ROWS"),
        F.count("DS_CONTA").alias("N_LABELS"),
        F.count_distinct(normalize_label("DS_CONTA")).alias("N_NORM_LABELS"),
        top["DS_CONTA"].alias("TOP_LABEL"),
    )


def pivot_count(raw: DataFrame) -> DataFrame:
    """Income-statement lines per company, calendar year and account code, in
    long form: combinations that do not occur give no row."""
    dre = raw.where(
        F.col("source_member").contains("_DRE_") & F.col("source_member").contains("_con_")
        & F.col("CD_CONTA").isNotNull()
    )
    return dre.groupBy("CNPJ_CIA", F.year("DT_REFER").alias("YEAR"), "CD_CONTA").agg(
        F.count(F.lit(1)).alias("N")
    )


def account_coverage(raw: DataFrame, cnpj: str) -> DataFrame:
    """One company's coverage sheet as CSV lines: ``line_no`` (0 for the header) and ``line``.

    A line per calendar year and a column per account code hold how many consolidated
    income-statement rows the company filed, exact repeats counted once; a cell without
    rows is empty.  The sheet is built from one row of counts, so it may have any number
    of columns; its size is bounded by one company's accounts and years.
    """
    dre = raw.where(
        (F.col("CNPJ_CIA") == F.lit(cnpj)) & F.col("source_member").contains("_DRE_") & F.col("source_member").contains("_con_")
    ).distinct().where(F.col("CD_CONTA").isNotNull() & F.col("DT_REFER").isNotNull())
    counts = dre.groupBy(F.year("DT_REFER").alias("year"), F.col("CD_CONTA").alias("code")).count()
    years = counts.groupBy("year").agg(F.map_from_entries(F.collect_list(F.struct("code", "count"))).alias("cells"))
    sheet = years.agg(
        F.sort_array(F.collect_list("year")).alias("years"),
        F.map_from_entries(F.collect_list(F.struct("year", "cells"))).alias("cells"),
    )
    codes = F.array_sort(F.array_distinct(F.flatten(F.transform("years", lambda y: F.map_keys(F.col("cells")[y])))))
    quoted = lambda c: F.when(c.rlike('[,"\\r\\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)
    line = lambda first, cells: F.array_join(F.concat(F.array(first), cells), ",")
    lines = F.concat(
        F.array(line(F.lit("YEAR"), F.transform("codes", quoted))),
        F.transform("years", lambda y: line(
            y.cast("string"), F.transform("codes", lambda c: F.coalesce(F.col("cells")[y][c].cast("string"), F.lit("")))
        )),
    )
    return sheet.withColumn("codes", codes).select(F.posexplode(lines).alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("long")
    )


def normalized_labels(raw: DataFrame) -> DataFrame:
    """Each distinct non-null DS_CONTA with its normalised form."""
    return raw.where(F.col("DS_CONTA").isNotNull()).select("DS_CONTA").distinct().select(
        "DS_CONTA", normalize_label("DS_CONTA").alias("label_norm")
    )


def _ancestors(code: str):
    """Every prefix A of ``code`` such that the code starts with A + '.'."""
    parts = F.split(F.col(code), r"\.", -1)
    n = F.size(parts)
    return F.when(
        n > 1, F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.array_join(F.slice(parts, 1, i), "."))
    ).otherwise(F.array().cast("array<string>"))


def account_tree_rollup(accounts: DataFrame) -> DataFrame:
    """Leaf values rolled up the dotted account-code tree, beside each filed parent.

    A linear plan over one read of the accounts, with two aggregations combined
    map-side and no joins or pairs of codes:

    1. each filed code is exploded to itself and to its ancestors (bounded by its
       depth); grouping by (filing, code) counts each code's filed descendants,
       so a filed code without any is a leaf;
    2. each filed code is exploded to itself and, if a leaf, to its ancestors;
       grouping by (filing, code) sums leaf values under every filed code.
    """
    k = ["statement", "CNPJ", "DT_REFER"]
    acc = accounts.select(*k, "CD_CONTA", "VL_CONTA")
    first = acc.select(*k, "VL_CONTA", F.explode(F.concat(
        F.array(F.struct(F.col("CD_CONTA").alias("code"), F.lit(True).alias("own"))),
        F.transform(_ancestors("CD_CONTA"), lambda a: F.struct(a.alias("code"), F.lit(False).alias("own"))),
    )).alias("_e"))
    nodes = first.groupBy(*k, F.col("_e.code").alias("CD_CONTA")).agg(
        F.max(F.col("_e.own").cast("int")).alias("filed"),
        F.max(F.when(F.col("_e.own"), F.col("VL_CONTA"))).alias("VL_CONTA"),
        F.count(F.when(~F.col("_e.own"), F.lit(1))).alias("descendants"),
    ).where(F.col("filed") == 1)
    leaf = F.col("descendants") == 0
    second = nodes.select(*k, "VL_CONTA", F.explode(F.concat(
        F.array(F.struct(F.col("CD_CONTA").alias("code"), F.lit(True).alias("own"))),
        F.when(leaf, F.transform(_ancestors("CD_CONTA"), lambda a: F.struct(a.alias("code"), F.lit(False).alias("own"))))
        .otherwise(F.array().cast("array<struct<code:string,own:boolean>>")),
    )).alias("_e"))
    rolled = second.groupBy(*k, F.col("_e.code").alias("CD_CONTA")).agg(
        F.max(F.col("_e.own").cast("int")).alias("filed"),
        F.max(F.when(F.col("_e.own"), F.col("VL_CONTA"))).alias("VL_CONTA"),
        F.sum(F.when(~F.col("_e.own"), F.col("VL_CONTA"))).alias("LEAF_SUM"),
        F.count(F.when(~F.col("_e.own"), F.lit(1))).alias("N_LEAVES"),
    )
    return rolled.where((F.col("filed") == 1) & (F.col("N_LEAVES") > 0)).select(
        *k, "CD_CONTA", "VL_CONTA", "LEAF_SUM", "N_LEAVES",
        F.size(F.split(F.col("CD_CONTA"), r"\.", -1)).alias("DEPTH"),
    )


def _ticker_root(code):
    t = F.upper(F.trim(code))
    return F.when(F.length(t).between(5, 6), F.substring(t, 1, 4))


def company_identity_components(raw: DataFrame, securities: DataFrame) -> DataFrame:
    """Issuers as connected components of tax ids, regulator codes and ticker roots.

    Node ids carry a type prefix ('C:' tax id, 'T:' ticker root, 'V:' regulator
    code); 'C:' sorts first, so a component's smallest id is its smallest tax id.
    """
    cnpj_cvm = raw.select(
        F.concat(F.lit("C:"), "CNPJ_CIA").alias("src"), F.concat(F.lit("V:"), F.col("CD_CVM").cast("string")).alias("dst")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    cnpj_root = securities.select(
        F.concat(F.lit("C:"), "CNPJ_Companhia").alias("src"),
        F.concat(F.lit("T:"), _ticker_root(F.col("Codigo_Negociacao"))).alias("dst"),
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    edges = cnpj_cvm.unionByName(cnpj_root)
    cnpj_nodes = (
        raw.select(F.col("CNPJ_CIA").alias("c")).unionByName(securities.select(F.col("CNPJ_Companhia").alias("c")))
        .where(F.col("c").isNotNull()).distinct().select(F.concat(F.lit("C:"), "c").alias("node"))
    )
    nodes = cnpj_nodes.unionByName(edges.select(F.col("dst").alias("node")))
    comp = connected_components(nodes, edges).where(F.col("node").startswith("C:"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("N_CNPJ"))
    return comp.join(sizes, "component").select(
        F.expr("substring(node, 3)").alias("CNPJ"), F.expr("substring(component, 3)").alias("COMPONENT"), "N_CNPJ"
    )


def approx_distinct_accounts(raw: DataFrame, method: str = "exact", lg_config_k: int = 12) -> DataFrame:
    """Distinct non-null account codes per company.

    ``exact`` (the default) counts in two aggregation levels - distinct
    (company, code) pairs first, combined map-side - which is within any error
    bound and cheap because a company files at most thousands of codes.
    ``sketch`` merges HyperLogLog sketches instead, for a bounded-memory estimate.
    """
    rows = raw.select("CNPJ_CIA", "CD_CONTA")
    if method == "exact":
        pairs = rows.distinct()
        return pairs.groupBy("CNPJ_CIA").agg(F.count("CD_CONTA").alias("N_CODES"))
    if method == "sketch":
        est = F.hll_sketch_estimate(F.hll_sketch_agg("CD_CONTA", lg_config_k))
        return rows.groupBy("CNPJ_CIA").agg(F.coalesce(est, F.lit(0)).cast("bigint").alias("N_CODES"))
    raise ValueError("method must be 'exact' or 'sketch'")


def approx_top_account_labels(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Normalised account labels making up at least ``share`` of the labelled rows.

    Counts are exact (one aggregation combined map-side); the total is a scalar
    subquery, so no row is ever paired with all others.
    """
    labels = raw.where(F.col("DS_CONTA").isNotNull()).select(normalize_label("DS_CONTA").alias("LABEL"))
    counts = labels.groupBy("LABEL").agg(F.count(F.lit(1)).alias("N"))
    total = counts.agg(F.sum("N")).scalar()
    return counts.where(F.col("N") >= F.lit(share) * total)


# ---- the same queries in DuckDB SQL, over views named after the input tables ----

def _sql_parts():
    from tickerlake.functions.text import EDGE_SPACE_PATTERN
    from tickerlake.plans import filings

    return filings.CONSOLIDATED_CTE, filings.TRUSTED_ACCOUNTS_CTE, filings.TRUSTED_SHARES_CTE, EDGE_SPACE_PATTERN


_CON, _TA, _TS, _WS = _sql_parts()

RESTATEMENT_CHANGES_SQL = "WITH " + _CON + """,
per_version AS (
  SELECT statement, CNPJ_CIA, DT_REFER, CD_CONTA, ORDEM_EXERC, DT_INI_EXERC, VERSAO, max(VL_CONTA) AS VL_CONTA
  FROM (SELECT DISTINCT * FROM consolidated WHERE statement IS NOT NULL AND VERSAO IS NOT NULL)
  GROUP BY ALL
),
with_prev AS (
  SELECT *, lag(VERSAO) OVER w AS PREV_VERSAO, lag(VL_CONTA) OVER w AS PREV_VL_CONTA
  FROM per_version
  WINDOW w AS (PARTITION BY statement, CNPJ_CIA, DT_REFER, CD_CONTA, ORDEM_EXERC, DT_INI_EXERC ORDER BY VERSAO)
)
SELECT statement, CNPJ_CIA, DT_REFER, CD_CONTA, ORDEM_EXERC, DT_INI_EXERC, VERSAO, PREV_VERSAO, VL_CONTA, PREV_VL_CONTA
FROM with_prev WHERE PREV_VERSAO IS NOT NULL AND VL_CONTA IS DISTINCT FROM PREV_VL_CONTA"""

FILING_GAPS_SQL = """
WITH filed AS (
  SELECT DISTINCT CNPJ_CIA, DT_REFER FROM itr_statements
  WHERE contains(source_member, '_con_') AND DT_REFER IS NOT NULL
),
span AS (SELECT CNPJ_CIA, min(DT_REFER) AS lo, max(DT_REFER) AS hi FROM filed GROUP BY 1),
ends AS (
  SELECT CNPJ_CIA, lo, hi, CAST(last_day(m) AS DATE) AS d
  FROM span, unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
                                    CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH)) AS t(m)
)
SELECT e.CNPJ_CIA, e.d AS DT_REFER FROM ends e
WHERE month(e.d) IN (3, 6, 9) AND e.d > e.lo AND e.d < e.hi
  AND NOT EXISTS (SELECT 1 FROM filed f WHERE f.CNPJ_CIA = e.CNPJ_CIA AND f.DT_REFER = e.d)"""

TICKER_HISTORY_SQL = """
WITH per_date AS (
  SELECT CNPJ_Companhia, Valor_Mobiliario, Data_Referencia, Codigo_Negociacao FROM (
    SELECT *, row_number() OVER (PARTITION BY CNPJ_Companhia, Valor_Mobiliario, Data_Referencia
                                 ORDER BY Versao DESC NULLS LAST, Codigo_Negociacao DESC NULLS LAST) AS rn
    FROM fca_securities WHERE Data_Referencia IS NOT NULL)
  WHERE rn = 1
),
flagged AS (
  SELECT *, CASE WHEN lag(Data_Referencia) OVER w IS NULL
                   OR Codigo_Negociacao IS DISTINCT FROM lag(Codigo_Negociacao) OVER w THEN 1 ELSE 0 END AS s
  FROM per_date WINDOW w AS (PARTITION BY CNPJ_Companhia, Valor_Mobiliario ORDER BY Data_Referencia)
),
grouped AS (
  SELECT *, sum(s) OVER (PARTITION BY CNPJ_Companhia, Valor_Mobiliario ORDER BY Data_Referencia
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM flagged
),
intervals AS (
  SELECT CNPJ_Companhia, Valor_Mobiliario, g, any_value(Codigo_Negociacao) AS Codigo_Negociacao,
         min(Data_Referencia) AS VALID_FROM
  FROM grouped GROUP BY 1, 2, 3
)
SELECT CNPJ_Companhia, Valor_Mobiliario, Codigo_Negociacao, VALID_FROM,
       lead(VALID_FROM) OVER (PARTITION BY CNPJ_Companhia, Valor_Mobiliario ORDER BY VALID_FROM) AS VALID_TO
FROM intervals"""

SHARE_COUNT_CHANGES_SQL = "WITH " + _TS + """,
with_prev AS (
  SELECT CNPJ, DT_REFER, TOTAL_STOCKS, lag(TOTAL_STOCKS) OVER (PARTITION BY CNPJ ORDER BY DT_REFER) AS PREV_TOTAL
  FROM trusted_shares
)
SELECT CNPJ, DT_REFER, PREV_TOTAL, TOTAL_STOCKS,
       CASE WHEN PREV_TOTAL <> 0 THEN TOTAL_STOCKS / PREV_TOTAL END AS RATIO
FROM with_prev WHERE PREV_TOTAL IS NOT NULL AND TOTAL_STOCKS IS NOT NULL AND PREV_TOTAL <> TOTAL_STOCKS"""

ACCOUNT_LABEL_VARIANTS_SQL = "WITH " + _CON + f""",
c AS (SELECT * FROM consolidated WHERE statement IS NOT NULL AND CD_CONTA IS NOT NULL),
lab AS (SELECT statement, CD_CONTA, DS_CONTA, count(*) AS n FROM c GROUP BY ALL),
top AS (
  SELECT statement, CD_CONTA, DS_CONTA AS TOP_LABEL FROM (
    SELECT *, row_number() OVER (PARTITION BY statement, CD_CONTA ORDER BY n DESC, DS_CONTA ASC) AS rn
    FROM lab WHERE DS_CONTA IS NOT NULL)
  WHERE rn = 1
),
counts AS (
  SELECT statement, CD_CONTA, count(*) AS N_ROWS, count(DISTINCT DS_CONTA) AS N_LABELS,
         count(DISTINCT lower(regexp_replace(DS_CONTA, '{_WS}', '', 'g'))) AS N_NORM_LABELS
  FROM c GROUP BY 1, 2
)
SELECT c.*, t.TOP_LABEL FROM counts c LEFT JOIN top t USING (statement, CD_CONTA)"""

PIVOT_COUNT_SQL = """
SELECT CNPJ_CIA, CAST(year(DT_REFER) AS INTEGER) AS YEAR, CD_CONTA, count(*) AS N
FROM itr_statements
WHERE contains(source_member, '_DRE_') AND contains(source_member, '_con_') AND CD_CONTA IS NOT NULL
GROUP BY 1, 2, 3"""

NORMALIZE_LABEL_SQL = f"""
SELECT DS_CONTA, lower(regexp_replace(DS_CONTA, '{_WS}', '', 'g')) AS label_norm
FROM (SELECT DISTINCT DS_CONTA FROM itr_statements WHERE DS_CONTA IS NOT NULL)"""

ACCOUNT_TREE_ROLLUP_SQL = "WITH " + _TA + """,
pairs AS (
  SELECT a.statement, a.CNPJ, a.DT_REFER, a.CD_CONTA AS parent, b.CD_CONTA AS child, b.VL_CONTA AS child_value
  FROM trusted_accounts a JOIN trusted_accounts b
    ON a.statement = b.statement AND a.CNPJ = b.CNPJ AND a.DT_REFER = b.DT_REFER
   AND starts_with(b.CD_CONTA, a.CD_CONTA || '.')
),
leaf_pairs AS (
  SELECT p.* FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM pairs q WHERE q.statement = p.statement AND q.CNPJ = p.CNPJ
                      AND q.DT_REFER = p.DT_REFER AND q.parent = p.child)
)
SELECT l.statement, l.CNPJ, l.DT_REFER, l.parent AS CD_CONTA, any_value(a.VL_CONTA) AS VL_CONTA,
       sum(l.child_value) AS LEAF_SUM, count(*) AS N_LEAVES,
       CAST(len(string_split(l.parent, '.')) AS INTEGER) AS DEPTH
FROM leaf_pairs l JOIN trusted_accounts a
  ON a.statement = l.statement AND a.CNPJ = l.CNPJ AND a.DT_REFER = l.DT_REFER AND a.CD_CONTA = l.parent
GROUP BY l.statement, l.CNPJ, l.DT_REFER, l.parent"""

APPROX_DISTINCT_ACCOUNTS_SQL = """
SELECT CNPJ_CIA, count(DISTINCT CD_CONTA) AS N_CODES FROM itr_statements GROUP BY 1"""

APPROX_TOP_ACCOUNT_LABELS_SQL = f"""
WITH labels AS (
  SELECT lower(regexp_replace(DS_CONTA, '{_WS}', '', 'g')) AS LABEL FROM itr_statements WHERE DS_CONTA IS NOT NULL
),
counts AS (SELECT LABEL, count(*) AS N FROM labels GROUP BY 1)
SELECT LABEL, N FROM counts WHERE N >= 0.01 * (SELECT count(*) FROM labels)"""
