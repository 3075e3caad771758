"""Indicators and the ticker-by-quarter panel.

Trusted account lines are tagged by fixed code and label rules, pivoted to seven
indicators per company and reference date, joined with paid-in share counts
(carried forward, then backward, per company) and with the median adjusted
close of the quarter before each statement's quarter.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.calendar import year_quarter
from tickerlake.functions.text import EDGE_SPACE_PATTERN, normalize_label
from tickerlake.operators.fill import backward_fill, fill_both_ways, forward_fill
from tickerlake.operators.pivot import pivot_exact
from tickerlake.operators.tagging import Rule, tag_rows
from tickerlake.schemas import ACCOUNT_COLUMNS, INDICATOR_SHARE_COLUMNS, INDICATORS, PANEL_COLUMNS
from tickerlake.session import reliable_checkpoint

# Indicator rules, in output column order: indicator, statement, column matched
# after normalisation (lower case, surrounding white space removed), accepted values.
INDICATOR_RULES = (
    Rule("RECEITA", "dre", "CD_CONTA", ("3.01",)),
    Rule("LUCRO", "dre", "DS_CONTA", (
        "lucro/prejuízo consolidado do período",
        "lucro ou prejuízo líquido consolidado do período",
        "lucro ou prejuízo líquido do período",
    )),
    Rule("ATIVO_TOTAL", "bpa", "CD_CONTA", ("1",)),
    Rule("ATIVO_CIRCULANTE", "bpa", "CD_CONTA", ("1.01",)),
    Rule("PASSIVO_TOTAL", "bpp", "CD_CONTA", ("2",)),
    Rule("PASSIVO_CIRCULANTE", "bpp", "CD_CONTA", ("2.01",)),
    Rule("PATRIMONIO_LIQUIDO", "bpp", "DS_CONTA", ("patrimônio líquido", "patrimônio líquido consolidado")),
)
CODE_RULES = tuple(r for r in INDICATOR_RULES if r.column == "CD_CONTA")
LABEL_RULES = tuple(r for r in INDICATOR_RULES if r.column == "DS_CONTA")

INDICATOR_KEY = ["DT_REFER", "CNPJ", "CD_CVM"]
FILL_ORDER = ["DT_REFER", "CD_CVM"]


def tag_accounts(accounts: DataFrame, rules=INDICATOR_RULES) -> DataFrame:
    """Trusted rows with the indicator name (CONTA) of every rule they match;
    exact repeats removed."""
    return tag_rows(accounts.select(*ACCOUNT_COLUMNS), rules, normalize_label).distinct()


def tag_accounts_by_code(accounts: DataFrame) -> DataFrame:
    return tag_accounts(accounts, CODE_RULES)


def tag_accounts_by_label(accounts: DataFrame) -> DataFrame:
    return tag_accounts(accounts, LABEL_RULES)


def pivot_indicators(tagged: DataFrame, on_conflict: str = "error") -> DataFrame:
    """Tagged lines, long to wide: one column per indicator, no aggregation."""
    return pivot_exact(tagged, INDICATOR_KEY, "CONTA", "VL_CONTA", INDICATORS, on_conflict=on_conflict)


def financial_indicators(accounts: DataFrame, rules=INDICATOR_RULES, on_conflict: str = "error") -> DataFrame:
    """Seven indicators per (DT_REFER, CNPJ, CD_CVM) from trusted account lines.

    Tagging and pivoting form a single projection plus one aggregation; the
    pivot merges equal repeated values and fails on two different ones.
    """
    tagged = tag_rows(accounts.select(*ACCOUNT_COLUMNS), rules, normalize_label)
    return pivot_indicators(tagged, on_conflict=on_conflict)


# How a label that the rules miss must begin, after normalisation; accents may be
# composed or follow their letter, and no further accent may change the last letter.
RECOVERY_LABELS = {
    "LUCRO": ("dre", r"^lucro(?!\p{M})"),
    "PATRIMONIO_LIQUIDO": ("bpp", r"^patrim(?:\x{F4}|o\x{302})nio l(?:\x{ED}|i\x{301})quido(?!\p{M})"),
}


def recovered_indicators(indicators: DataFrame, accounts: DataFrame) -> DataFrame:
    """Indicators with net income and equity filled where a company words the line its own way.

    A line counts when its code carries the indicator at any company and its label
    begins alike; a cell is filled only if such lines agree on one value.  RECOVERED
    names the filled cells.
    """
    codes = tag_accounts_by_label(accounts).select("CONTA", "CD_CONTA").distinct()
    label = normalize_label("DS_CONTA")
    tag = F.coalesce(*[F.when((F.col("statement") == statement) & label.rlike(start), F.lit(name))
                       for name, (statement, start) in RECOVERY_LABELS.items()])
    lines = accounts.withColumn("CONTA", tag).where(F.col("CONTA").isNotNull()).join(codes, ["CONTA", "CD_CONTA"], "left_semi")
    cells = [F.when(F.min(v) == F.max(v), F.min(v)).alias(f"_{name}")
             for name in RECOVERY_LABELS for v in [F.when(F.col("CONTA") == name, F.col("VL_CONTA"))]]
    joined = indicators.join(lines.groupBy(*INDICATOR_KEY).agg(*cells), INDICATOR_KEY, "left")
    filled = F.array_compact(F.array(*[
        F.when(F.col(name).isNull() & F.col(f"_{name}").isNotNull(), F.lit(name)) for name in RECOVERY_LABELS]))
    return joined.select(*INDICATOR_KEY, *[
        F.coalesce(name, f"_{name}").alias(name) if name in RECOVERY_LABELS else F.col(name) for name in INDICATORS
    ], filled.alias("RECOVERED"))


def _composed(labels: Column) -> Column:
    """Labels with each letter and its accents as one character."""
    @F.arrow_udf("string")
    def compose(texts: pa.Array) -> pa.Array:
        return pa.array([t and unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())

    return compose(labels)


def _trigrams(text: Column) -> Column:
    """The different sequences of three characters in a text."""
    return F.array_distinct(F.transform(F.sequence(F.lit(3), F.greatest(F.char_length(text), F.lit(3))), lambda end: F.substring(text, end - 2, 3)))


def indicator_label_candidates(accounts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Descriptions that the label rules miss although they resemble an accepted one.

    SIMILARITY is the share of three-character sequences in common with the closest accepted label.
    Only different descriptions are compared, each with the few labels of its statement's rule.
    N_ROWS counts their lines, N_GAPS the filings among them that have no value for the INDICATOR.
    """
    rule = {r.statement: r for r in LABEL_RULES}
    by_statement = lambda value: F.coalesce(*[F.when(F.col("statement") == s, value(r)) for s, r in rule.items()])
    missed = accounts.where(F.col("statement").isin(list(rule)) & F.col("DS_CONTA").isNotNull()).where(
        ~by_statement(lambda r: normalize_label("DS_CONTA").isin(list(r.values))))

    def closest(r: Rule) -> Column:
        accepted = [sorted({v[i : i + 3] for i in range(len(v) - 2)}) for v in r.values]
        own = F.filter(_trigrams(F.col("LABEL")), lambda t: F.char_length(t) == 3)
        share = lambda grams: F.greatest(*[F.size(F.array_intersect(grams, F.lit(a))) / F.size(F.array_union(grams, F.lit(a))) for a in accepted], F.lit(0.0))
        return F.transform(F.array(own), share)[0]  # so that a description is cut up once, not for each label

    # Stored, or the comparison would move below the distinct and run for every line.
    labels = reliable_checkpoint(missed.select("statement", "DS_CONTA").distinct()).withColumn("LABEL", normalize_label(_composed(F.col("DS_CONTA"))))
    close = labels.withColumns({"INDICATOR": by_statement(lambda r: F.lit(r.tag)), "SIMILARITY": by_statement(closest)})
    lines = missed.join(close.where(F.col("SIMILARITY") >= threshold), ["statement", "DS_CONTA"])
    known = F.explode(F.array_compact(F.array(*[F.when(F.col(r.tag).isNotNull(), F.lit(r.tag)) for r in rule.values()]))).alias("INDICATOR")
    filled = financial_indicators(accounts).select(*INDICATOR_KEY, known, F.lit(True).alias("filled"))
    filings = lines.groupBy("INDICATOR", "LABEL", "SIMILARITY", *INDICATOR_KEY).count().join(filled, [*INDICATOR_KEY, "INDICATOR"], "left")
    return filings.groupBy("INDICATOR", "LABEL", "SIMILARITY").agg(
        F.sum("count").alias("N_ROWS"), F.count(F.when(F.col("filled").isNull(), 1)).alias("N_GAPS"))


def _quarter_columns(df: DataFrame) -> DataFrame:
    y, q = year_quarter("DT_REFER")
    return df.withColumn("QUARTER", q).withColumn("YEAR", y)


def left_join_shares(indicators: DataFrame, shares: DataFrame) -> DataFrame:
    """Each indicator row with TOTAL_STOCKS filed in its calendar quarter, else null."""
    left = _quarter_columns(indicators)
    y, q = year_quarter("DT_REFER")
    right = shares.select("CNPJ", y.alias("YEAR"), q.alias("QUARTER"), "TOTAL_STOCKS")
    return left.join(right, ["CNPJ", "YEAR", "QUARTER"], "left").select(*INDICATOR_SHARE_COLUMNS)


def forward_fill_shares(joined: DataFrame) -> DataFrame:
    return forward_fill(joined, "TOTAL_STOCKS", ["CNPJ"], FILL_ORDER).select(*INDICATOR_SHARE_COLUMNS)


def backward_fill_shares(joined: DataFrame) -> DataFrame:
    return backward_fill(joined, "TOTAL_STOCKS", ["CNPJ"], FILL_ORDER).select(*INDICATOR_SHARE_COLUMNS)


def indicators_with_shares(indicators: DataFrame, shares: DataFrame) -> DataFrame:
    """Indicators with the quarter's share count, carried forward then backward
    within each company (ordered by reference date, then CD_CVM)."""
    joined = left_join_shares(indicators, shares)
    return fill_both_ways(joined, "TOTAL_STOCKS", ["CNPJ"], FILL_ORDER).select(*INDICATOR_SHARE_COLUMNS)


def company_tickers(active: DataFrame) -> DataFrame:
    """(CNPJ, STOCK, SEGMENTO) of the active companies, repeats kept."""
    return active.select("CNPJ", "STOCK", "SEGMENTO")


def join_quarter_prices(active: DataFrame, with_shares: DataFrame, quarter_prices: DataFrame) -> DataFrame:
    """Company-ticker indicator rows with the labelled quarter's median price;
    rows without a price are dropped."""
    left = company_tickers(active).join(with_shares, "CNPJ", "inner")
    return left.join(quarter_prices, ["STOCK", "YEAR", "QUARTER"], "inner").select(*PANEL_COLUMNS)


company_panel = join_quarter_prices


def _ratio(num: Column, den: Column) -> Column:
    """num / den, null when either is null or the divisor is zero."""
    return F.when(den != 0, num / den)


def valuation_ratios(panel: DataFrame) -> DataFrame:
    """Market value and simple valuation ratios per panel row."""
    mcap = F.col("PRICE") * F.col("TOTAL_STOCKS").cast("double")
    return panel.select(
        "CNPJ", "STOCK", "DT_REFER", "YEAR", "QUARTER",
        mcap.alias("MARKET_CAP"),
        _ratio(mcap, F.col("PATRIMONIO_LIQUIDO")).alias("PRICE_TO_BOOK"),
        _ratio(F.col("LUCRO"), mcap).alias("EARNINGS_YIELD"),
        _ratio(F.col("ATIVO_CIRCULANTE"), F.col("PASSIVO_CIRCULANTE")).alias("CURRENT_RATIO"),
    )


def segment_quarter_summary(panel: DataFrame) -> DataFrame:
    """Companies, tickers, revenue and median price per segment and labelled quarter.

    Revenue is summed once per (CNPJ, CD_CVM, DT_REFER) and the median taken once
    per ticker, so a company with several tickers is not counted twice.  Both
    sides aggregate to one row per group before a null-safe join.
    """
    g = ["SEGMENTO", "YEAR", "QUARTER"]
    firms = (
        panel.select(*g, "CNPJ", "CD_CVM", "DT_REFER", "RECEITA").distinct()
        .groupBy(*g).agg(F.count_distinct("CNPJ").alias("N_COMPANIES"), F.sum("RECEITA").alias("SUM_RECEITA"))
    )
    tickers = (
        panel.select(*g, "STOCK", "PRICE").distinct()
        .groupBy(*g).agg(F.count_distinct("STOCK").alias("N_TICKERS"), F.median("PRICE").alias("MEDIAN_PRICE"))
    )
    cond = [firms[c].eqNullSafe(tickers[c]) for c in g]
    return firms.join(tickers, cond, "inner").select(
        *[firms[c] for c in g], "N_COMPANIES", "N_TICKERS", "SUM_RECEITA", "MEDIAN_PRICE"
    )


def indicator_growth(indicators: DataFrame) -> DataFrame:
    """Year-over-year revenue and net income growth against the same month and
    day one year earlier.

    A window per company and (month, day), ordered by year with a frame of
    exactly the previous year: one read and one shuffle, and each window group
    holds one row per year.
    """
    from pyspark.sql import Window

    w = (Window.partitionBy("CNPJ", "CD_CVM", F.month("DT_REFER"), F.dayofmonth("DT_REFER"))
         .orderBy(F.year("DT_REFER")).rangeBetween(-1, -1))
    prev_r, prev_l = F.first("RECEITA").over(w), F.first("LUCRO").over(w)
    return indicators.select(
        *INDICATOR_KEY,
        (_ratio(F.col("RECEITA"), prev_r) - 1).alias("RECEITA_YOY"),
        (_ratio(F.col("LUCRO"), prev_l) - 1).alias("LUCRO_YOY"),
    )


def balance_sheet_identity_check(indicators: DataFrame) -> DataFrame:
    """Company quarters whose total assets differ from the liabilities-and-equity total."""
    a, p = F.col("ATIVO_TOTAL"), F.col("PASSIVO_TOTAL")
    return indicators.where(a.isNotNull() & p.isNotNull() & (a != p)).select(
        "CNPJ", "CD_CVM", "DT_REFER", "ATIVO_TOTAL", "PASSIVO_TOTAL", (a - p).alias("DIFF")
    )


# ---- the same queries in DuckDB SQL, over views named after the input tables ----

def _rule_values_sql(rules) -> str:
    rows = []
    for r in rules:
        for v in r.values:
            rows.append(f"('{r.tag}', '{r.statement}', '{r.column}', '{v}')")
    return ",\n    ".join(rows)


def _tagged_cte(name: str, rules) -> str:
    return f"""
{name} AS (
  SELECT DISTINCT a.*, r.CONTA
  FROM trusted_accounts a
  JOIN (VALUES
    {_rule_values_sql(rules)}
  ) r(CONTA, rule_statement, rule_column, rule_value)
    ON a.statement = r.rule_statement
   AND lower(regexp_replace(CASE WHEN r.rule_column = 'CD_CONTA' THEN a.CD_CONTA ELSE a.DS_CONTA END,
                            '{EDGE_SPACE_PATTERN}', '', 'g')) = r.rule_value
)"""


def _pivot_cte(name: str, source: str) -> str:
    cells = ",\n         ".join(f"max(CASE WHEN CONTA = '{n}' THEN VL_CONTA END) AS {n}" for n in INDICATORS)
    return f"""
{name} AS (
  SELECT DT_REFER, CNPJ, CD_CVM,
         {cells}
  FROM {source} GROUP BY DT_REFER, CNPJ, CD_CVM
)"""


def _sql_chain():
    from tickerlake.plans import filings

    return filings.TRUSTED_ACCOUNTS_CTE, filings.TRUSTED_SHARES_CTE, filings.ACTIVE_COMPANIES_CTE


_TA, _TS, _AC = _sql_chain()

FINANCIAL_INDICATORS_CTE = _TA + "," + _tagged_cte("tagged", INDICATOR_RULES) + "," + _pivot_cte(
    "financial_indicators", "tagged")

TAG_ACCOUNTS_BY_CODE_SQL = "WITH " + _TA + "," + _tagged_cte("tagged", CODE_RULES) + "\nSELECT * FROM tagged"
TAG_ACCOUNTS_BY_LABEL_SQL = "WITH " + _TA + "," + _tagged_cte("tagged", LABEL_RULES) + "\nSELECT * FROM tagged"
FINANCIAL_INDICATORS_SQL = "WITH " + FINANCIAL_INDICATORS_CTE + "\nSELECT * FROM financial_indicators"
PIVOT_INDICATORS_SQL = FINANCIAL_INDICATORS_SQL

_SHARE_COLS = ("DT_REFER, CNPJ, CD_CVM, " + ", ".join(INDICATORS) + ", QUARTER, YEAR, TOTAL_STOCKS")

SHARES_CHAIN_CTE = FINANCIAL_INDICATORS_CTE + "," + _TS + f""",
left_join_shares AS (
  SELECT f.*, CAST(quarter(f.DT_REFER) AS INTEGER) AS QUARTER, CAST(year(f.DT_REFER) AS INTEGER) AS YEAR,
         s.TOTAL_STOCKS
  FROM financial_indicators f
  LEFT JOIN trusted_shares s
    ON f.CNPJ = s.CNPJ AND year(f.DT_REFER) = year(s.DT_REFER) AND quarter(f.DT_REFER) = quarter(s.DT_REFER)
),
forward_filled AS (
  SELECT * REPLACE (last_value(TOTAL_STOCKS IGNORE NULLS) OVER (
           PARTITION BY CNPJ ORDER BY DT_REFER, CD_CVM
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS TOTAL_STOCKS)
  FROM left_join_shares
),
indicators_with_shares AS (
  SELECT * REPLACE (first_value(TOTAL_STOCKS IGNORE NULLS) OVER (
           PARTITION BY CNPJ ORDER BY DT_REFER, CD_CVM
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS TOTAL_STOCKS)
  FROM forward_filled
)"""

LEFT_JOIN_SHARES_SQL = "WITH " + SHARES_CHAIN_CTE + f"\nSELECT {_SHARE_COLS} FROM left_join_shares"
FORWARD_FILL_SHARES_SQL = "WITH " + SHARES_CHAIN_CTE + f"\nSELECT {_SHARE_COLS} FROM forward_filled"
BACKWARD_FILL_SHARES_SQL = "WITH " + SHARES_CHAIN_CTE + f"\nSELECT {_SHARE_COLS} FROM indicators_with_shares"
INDICATORS_WITH_SHARES_SQL = BACKWARD_FILL_SHARES_SQL

RECOVERED_INDICATORS_SQL = "WITH " + FINANCIAL_INDICATORS_CTE + f""",
candidates AS (
  SELECT DISTINCT t.CONTA, a.DT_REFER, a.CNPJ, a.CD_CVM, a.VL_CONTA
  FROM trusted_accounts a JOIN tagged t ON a.CD_CONTA = t.CD_CONTA
   AND ((t.CONTA = 'LUCRO' AND a.statement = 'dre'
         AND starts_with(lower(regexp_replace(nfc_normalize(a.DS_CONTA), '{EDGE_SPACE_PATTERN}', '', 'g')), 'lucro'))
     OR (t.CONTA = 'PATRIMONIO_LIQUIDO' AND a.statement = 'bpp'
         AND starts_with(lower(regexp_replace(nfc_normalize(a.DS_CONTA), '{EDGE_SPACE_PATTERN}', '', 'g')), 'patrimônio líquido')))
  WHERE a.VL_CONTA IS NOT NULL
),
single AS (
  SELECT CONTA, DT_REFER, CNPJ, CD_CVM, max(VL_CONTA) AS v FROM candidates
  GROUP BY ALL HAVING count(*) = 1
)
SELECT f.* REPLACE (coalesce(LUCRO, l.v) AS LUCRO, coalesce(PATRIMONIO_LIQUIDO, e.v) AS PATRIMONIO_LIQUIDO),
       list_filter([CASE WHEN LUCRO IS NULL AND l.v IS NOT NULL THEN 'LUCRO' END,
                    CASE WHEN PATRIMONIO_LIQUIDO IS NULL AND e.v IS NOT NULL THEN 'PATRIMONIO_LIQUIDO' END],
                   lambda x: x IS NOT NULL) AS RECOVERED
FROM financial_indicators f
LEFT JOIN single l ON l.CONTA = 'LUCRO' AND (l.DT_REFER, l.CNPJ, l.CD_CVM) = (f.DT_REFER, f.CNPJ, f.CD_CVM)
LEFT JOIN single e ON e.CONTA = 'PATRIMONIO_LIQUIDO' AND (e.DT_REFER, e.CNPJ, e.CD_CVM) = (f.DT_REFER, f.CNPJ, f.CD_CVM)"""

BALANCE_SHEET_IDENTITY_CHECK_SQL = "WITH " + FINANCIAL_INDICATORS_CTE + """
SELECT CNPJ, CD_CVM, DT_REFER, ATIVO_TOTAL, PASSIVO_TOTAL, ATIVO_TOTAL - PASSIVO_TOTAL AS DIFF
FROM financial_indicators
WHERE ATIVO_TOTAL IS NOT NULL AND PASSIVO_TOTAL IS NOT NULL AND ATIVO_TOTAL <> PASSIVO_TOTAL"""

INDICATOR_GROWTH_SQL = "WITH " + FINANCIAL_INDICATORS_CTE + """
SELECT c.DT_REFER, c.CNPJ, c.CD_CVM,
       CASE WHEN p.RECEITA <> 0 THEN c.RECEITA / p.RECEITA - 1 END AS RECEITA_YOY,
       CASE WHEN p.LUCRO <> 0 THEN c.LUCRO / p.LUCRO - 1 END AS LUCRO_YOY
FROM financial_indicators c
LEFT JOIN financial_indicators p
  ON c.CNPJ = p.CNPJ AND c.CD_CVM = p.CD_CVM
 AND year(p.DT_REFER) = year(c.DT_REFER) - 1 AND month(p.DT_REFER) = month(c.DT_REFER)
 AND day(p.DT_REFER) = day(c.DT_REFER)"""


def _panel_cte() -> str:
    from tickerlake.plans import prices

    # The price chain restates the active companies; reuse it and add the shares chain.
    shares_part = SHARES_CHAIN_CTE.replace(_TA + ",", "", 1)
    return prices.TRUSTED_PRICES_CTE + "," + shares_part + """,
company_panel AS (
  SELECT a.CNPJ, a.STOCK, a.SEGMENTO, i.DT_REFER, i.CD_CVM, """ + ", ".join(f"i.{n}" for n in INDICATORS) + """,
         i.QUARTER, i.YEAR, i.TOTAL_STOCKS, q.PRICE
  FROM active_companies a
  JOIN indicators_with_shares i ON a.CNPJ = i.CNPJ
  JOIN quarterly_median_price q ON q.STOCK = a.STOCK AND q.YEAR = i.YEAR AND q.QUARTER = i.QUARTER
)"""


COMPANY_PANEL_CTE = _panel_cte()
COMPANY_PANEL_SQL = "WITH " + COMPANY_PANEL_CTE + "\nSELECT * FROM company_panel"
JOIN_QUARTER_PRICES_SQL = COMPANY_PANEL_SQL

VALUATION_RATIOS_SQL = "WITH " + COMPANY_PANEL_CTE + """
SELECT CNPJ, STOCK, DT_REFER, YEAR, QUARTER, PRICE * TOTAL_STOCKS AS MARKET_CAP,
       CASE WHEN PATRIMONIO_LIQUIDO <> 0 THEN PRICE * TOTAL_STOCKS / PATRIMONIO_LIQUIDO END AS PRICE_TO_BOOK,
       CASE WHEN PRICE * TOTAL_STOCKS <> 0 THEN LUCRO / (PRICE * TOTAL_STOCKS) END AS EARNINGS_YIELD,
       CASE WHEN PASSIVO_CIRCULANTE <> 0 THEN ATIVO_CIRCULANTE / PASSIVO_CIRCULANTE END AS CURRENT_RATIO
FROM company_panel"""

SEGMENT_QUARTER_SUMMARY_SQL = "WITH " + COMPANY_PANEL_CTE + """,
p AS (SELECT DISTINCT * FROM company_panel),
firms AS (SELECT SEGMENTO, YEAR, QUARTER, count(DISTINCT CNPJ) AS N_COMPANIES, sum(RECEITA) AS SUM_RECEITA
          FROM (SELECT DISTINCT SEGMENTO, YEAR, QUARTER, CNPJ, CD_CVM, DT_REFER, RECEITA FROM p) GROUP BY 1, 2, 3),
tick AS (SELECT SEGMENTO, YEAR, QUARTER, count(DISTINCT STOCK) AS N_TICKERS, median(PRICE) AS MEDIAN_PRICE
         FROM (SELECT DISTINCT SEGMENTO, YEAR, QUARTER, STOCK, PRICE FROM p) GROUP BY 1, 2, 3)
SELECT f.SEGMENTO, f.YEAR, f.QUARTER, N_COMPANIES, N_TICKERS, SUM_RECEITA, MEDIAN_PRICE
FROM firms f JOIN tick t
  ON f.SEGMENTO IS NOT DISTINCT FROM t.SEGMENTO AND f.YEAR = t.YEAR AND f.QUARTER = t.QUARTER"""


def quarterly_price_returns(quarter_prices: DataFrame) -> DataFrame:
    """Change of each ticker's labelled-quarter median price against its previous
    labelled quarter with a price (gaps are not filled)."""
    from pyspark.sql import Window

    w = Window.partitionBy("STOCK").orderBy("YEAR", "QUARTER")
    prev = F.lag("PRICE").over(w)
    return quarter_prices.select(
        "STOCK", "YEAR", "QUARTER", "PRICE", prev.alias("PREV_PRICE"),
        F.when(prev != 0, F.col("PRICE") / prev - 1).alias("RET"),
    )


def panel_coverage(active: DataFrame, with_shares: DataFrame, quarter_prices: DataFrame,
                   panel_rows: DataFrame) -> DataFrame:
    """Per active ticker: labelled quarters with statements, with a price, and
    panel rows - where the panel loses rows.  Each side is aggregated to one row
    per ticker before the joins."""
    tickers = active.select("CNPJ", "STOCK").distinct()
    stmt_quarters = with_shares.select("CNPJ", "YEAR", "QUARTER").distinct()
    n_stmt = tickers.join(stmt_quarters, "CNPJ").groupBy("STOCK").agg(
        F.count(F.lit(1)).alias("N_STATEMENT_QUARTERS"))
    n_price = quarter_prices.groupBy("STOCK").agg(F.count(F.lit(1)).alias("N_PRICE_QUARTERS"))
    n_panel = panel_rows.groupBy("STOCK").agg(F.count(F.lit(1)).alias("N_PANEL_ROWS"))
    base = active.select("STOCK").distinct()
    out = base.join(n_stmt, "STOCK", "left").join(n_price, "STOCK", "left").join(n_panel, "STOCK", "left")
    return out.select("STOCK", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
                                 ("N_STATEMENT_QUARTERS", "N_PRICE_QUARTERS", "N_PANEL_ROWS")])


QUARTERLY_PRICE_RETURNS_SQL = "WITH " + COMPANY_PANEL_CTE + """
SELECT STOCK, YEAR, QUARTER, PRICE, lag(PRICE) OVER w AS PREV_PRICE,
       CASE WHEN lag(PRICE) OVER w <> 0 THEN PRICE / lag(PRICE) OVER w - 1 END AS RET
FROM quarterly_median_price WINDOW w AS (PARTITION BY STOCK ORDER BY YEAR, QUARTER)"""

PANEL_COVERAGE_SQL = "WITH " + COMPANY_PANEL_CTE + """,
t AS (SELECT DISTINCT CNPJ, STOCK FROM active_companies),
s AS (SELECT t.STOCK, count(*) AS n FROM t JOIN (SELECT DISTINCT CNPJ, YEAR, QUARTER FROM indicators_with_shares) i
        ON t.CNPJ = i.CNPJ GROUP BY t.STOCK),
p AS (SELECT STOCK, count(*) AS n FROM quarterly_median_price GROUP BY STOCK),
c AS (SELECT STOCK, count(*) AS n FROM company_panel GROUP BY STOCK)
SELECT b.STOCK, coalesce(s.n, 0) AS N_STATEMENT_QUARTERS, coalesce(p.n, 0) AS N_PRICE_QUARTERS,
       coalesce(c.n, 0) AS N_PANEL_ROWS
FROM (SELECT DISTINCT STOCK FROM active_companies) b
LEFT JOIN s USING (STOCK) LEFT JOIN p USING (STOCK) LEFT JOIN c USING (STOCK)"""
