"""Filings: from raw regulator rows to trusted statements, tickers and share counts.

Every "latest record" rule is one aggregation (see ``operators.latest``), so
restatements, repeated rows and comparative periods are resolved with one
shuffle per table and map-side combining, whatever the key skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.calendar import year_quarter
from tickerlake.functions.money import scale_currency
from tickerlake.functions.text import CONSOLIDATED_TAG, statement_of_member
from tickerlake.operators.latest import latest_per_key
from tickerlake.schemas import ACCOUNT_COLUMNS

# Security types kept as listed shares: substrings (case and accents matter),
# and one exact value.
EQUITY_TYPE_SUBSTRINGS = ("Ações", "Acoes", "ações", "acoes")
EQUITY_TYPE_EXACT = "Unit"
EXCHANGE_MARKET = "Bolsa"
PAID_IN_CAPITAL = "Capital Integralizado"
TICKER_LENGTHS = (5, 6)

STATEMENT_KEY = ["statement", "CNPJ_CIA", "DT_REFER", "CD_CONTA"]
STATEMENT_TIE_BREAK = ["VL_CONTA", "ESCALA_MOEDA", "DS_CONTA", "CD_CVM"]


def consolidated_statements(raw: DataFrame) -> DataFrame:
    """Consolidated rows of the three statements, with a ``statement`` column
    ('bpa', 'bpp' or 'dre') taken from the CSV member name."""
    return (
        raw.where(F.col("source_member").contains(CONSOLIDATED_TAG))
        .withColumn("statement", statement_of_member("source_member"))
        .where(F.col("statement").isNotNull())
    )


def scale_statement_values(raw: DataFrame) -> DataFrame:
    """Every row, with VL_CONTA in currency units (thousands scaled by 1000)."""
    return raw.withColumn("VL_CONTA", scale_currency("VL_CONTA", "ESCALA_MOEDA"))


TRUSTED_ORDER = ["period_start", "VERSAO"]


def account_candidates(raw: DataFrame, *more: Column) -> DataFrame:
    """Consolidated statement rows reduced to the key, the ordering columns, the
    values kept by ``trusted_accounts`` and ``more``."""
    con = consolidated_statements(raw)
    return con.select(
        *STATEMENT_KEY,
        F.when(F.col("statement") == "dre", F.col("DT_INI_EXERC")).alias("period_start"),
        "VERSAO", *STATEMENT_TIE_BREAK, *more,
    )


def has_winner() -> Column:
    """Whether a line's latest row has a version (and a period start in the income statement)."""
    return F.col("VERSAO").isNotNull() & ((F.col("statement") != "dre") | F.col("period_start").isNotNull())


def finish_trusted_accounts(kept: DataFrame) -> DataFrame:
    """Drop lines without a valid latest row and scale values to currency units."""
    return kept.where(has_winner()).select(
        "statement", "DT_REFER", F.col("CNPJ_CIA").alias("CNPJ"), "CD_CVM", "CD_CONTA", "DS_CONTA",
        scale_currency("VL_CONTA", "ESCALA_MOEDA").alias("VL_CONTA"),
    )


def trusted_accounts(raw: DataFrame) -> DataFrame:
    """Latest filed value per statement, company, reference date and account.

    Income-statement rows compete first on period start (the quarter beats the
    year to date), every statement then on filing version and on the remaining
    columns; all descending, nulls last.  Keys whose winner lacks a version (or a
    period start in the income statement) are dropped.  Values are scaled to
    currency units.
    """
    kept = latest_per_key(account_candidates(raw), STATEMENT_KEY, TRUSTED_ORDER, STATEMENT_TIE_BREAK)
    return finish_trusted_accounts(kept)


def statements_as_known(statements: DataFrame, landed: DataFrame) -> DataFrame:
    """Every trusted statement line as it was known on any day.

    ``statements`` was known from the start; the rows of ``landed`` (with the same columns)
    add to it, each at its time ``modified``.  A line is known from KNOWN_FROM (null: the
    start) until KNOWN_TO (null: still), when it was restated or dropped.

    The rows that arrive together are first reduced to one winner per line, so each
    line's history is as short as the number of times that it arrived.
    """
    rows = account_candidates(statements, F.lit(None).cast("timestamp_ntz").alias("KNOWN_FROM")).unionByName(
        account_candidates(landed, F.col("modified").alias("KNOWN_FROM"))
    )
    order = [*TRUSTED_ORDER, *STATEMENT_TIE_BREAK]
    arrived = rows.groupBy(*STATEMENT_KEY, "KNOWN_FROM").agg(F.max(F.struct(*order)).alias("best"))
    line = Window.partitionBy(*STATEMENT_KEY).orderBy(F.col("KNOWN_FROM").asc_nulls_first())
    best = arrived.withColumn("best", F.max("best").over(line)).select(*STATEMENT_KEY, "KNOWN_FROM", *[F.col("best")[c].alias(c) for c in order])
    known = best.withColumn("state", F.when(has_winner(), F.struct("CD_CVM", "DS_CONTA", scale_currency("VL_CONTA", "ESCALA_MOEDA").alias("VL_CONTA"))))
    changed = known.withColumn("same", (F.row_number().over(line) > 1) & F.col("state").eqNullSafe(F.lag("state").over(line))).where("NOT same")
    return changed.withColumn("KNOWN_TO", F.lead("KNOWN_FROM").over(line)).where("state IS NOT NULL").select(
        "statement", "DT_REFER", F.col("CNPJ_CIA").alias("CNPJ"), "state.CD_CVM", "CD_CONTA", "state.DS_CONTA", "state.VL_CONTA", "KNOWN_FROM", "KNOWN_TO"
    )


def known_on(history: DataFrame, day: Column) -> DataFrame:
    """The trusted lines as they were known at ``day``, a time or a column of ``history`` joined with other rows."""
    begun = F.col("KNOWN_FROM").isNull() | (F.col("KNOWN_FROM") <= day)
    return history.where(begun & (F.col("KNOWN_TO").isNull() | (F.col("KNOWN_TO") > day))).drop("KNOWN_FROM", "KNOWN_TO")


def latest_period_start(raw: DataFrame) -> DataFrame:
    """Income-statement rows: per company, date and account, the row whose period
    starts latest (then latest version and the other columns), unscaled."""
    dre = raw.where(F.col("source_member").contains("_DRE_") & F.col("source_member").contains(CONSOLIDATED_TAG))
    key = ["CNPJ_CIA", "DT_REFER", "CD_CONTA"]
    kept = latest_per_key(
        dre.select(*key, "DT_INI_EXERC", "VERSAO", *STATEMENT_TIE_BREAK),
        key, ["DT_INI_EXERC", "VERSAO"], STATEMENT_TIE_BREAK, require=["DT_INI_EXERC"],
    )
    return kept.select(*key, "DT_INI_EXERC", "VERSAO", "VL_CONTA")


def latest_version(raw: DataFrame) -> DataFrame:
    """Balance-sheet rows: per statement, company, date and account, the row of the
    latest filing version (ties by value, scale, label, code, period), unscaled."""
    con = consolidated_statements(raw).where(F.col("statement").isin("bpa", "bpp"))
    kept = latest_per_key(
        con.select(*STATEMENT_KEY, "VERSAO", *STATEMENT_TIE_BREAK, "ORDEM_EXERC"),
        STATEMENT_KEY, ["VERSAO"], [*STATEMENT_TIE_BREAK, "ORDEM_EXERC"], require=["VERSAO"],
    )
    return kept.select(*STATEMENT_KEY, "VERSAO", "ORDEM_EXERC", "VL_CONTA")


def with_year_quarter(df: DataFrame, date_col: str = "DT_REFER") -> DataFrame:
    """Adds calendar YEAR and QUARTER of ``date_col``."""
    y, q = year_quarter(date_col)
    return df.withColumn("YEAR", y).withColumn("QUARTER", q)


def equity_security_filter(securities: DataFrame) -> DataFrame:
    """Securities rows describing shares or units traded on the exchange."""
    vm = F.col("Valor_Mobiliario")
    is_equity = vm == F.lit(EQUITY_TYPE_EXACT)
    for s in EQUITY_TYPE_SUBSTRINGS:
        is_equity = is_equity | vm.contains(s)
    return securities.where(is_equity & (F.col("Mercado") == F.lit(EXCHANGE_MARKET)))


def still_listed_filter(securities: DataFrame) -> DataFrame:
    """Rows still traded and listed, with a ticker of five or six characters."""
    code = F.col("Codigo_Negociacao")
    return securities.where(
        F.col("Data_Fim_Negociacao").isNull()
        & F.col("Data_Fim_Listagem").isNull()
        & code.isNotNull()
        & F.length(code).between(*TICKER_LENGTHS)
    )


SECURITY_ORDER = ["Data_Referencia", "Codigo_Negociacao", "Segmento", "Data_Fim_Negociacao", "Data_Fim_Listagem"]


def latest_security(equity: DataFrame) -> DataFrame:
    """Most recent record per company and security type."""
    key = ["CNPJ_Companhia", "Valor_Mobiliario"]
    return latest_per_key(
        equity.select(*key, *SECURITY_ORDER), key, SECURITY_ORDER, require=["Data_Referencia"]
    )


def trusted_tickers(securities: DataFrame) -> DataFrame:
    """Listed share tickers each company still trades on the exchange.

    The listing test runs after picking the latest record per security type, so
    a delisted latest record removes the security even if older ones were open.
    """
    latest = latest_security(equity_security_filter(securities))
    return (
        still_listed_filter(latest)
        .select(
            F.col("CNPJ_Companhia").alias("CNPJ"), F.col("Data_Referencia").alias("DT_REFER"),
            F.col("Segmento").alias("SEGMENTO"), F.col("Codigo_Negociacao").alias("STOCK"),
        )
        .distinct()
    )


SHARE_COUNTS = ["Quantidade_Total_Acoes", "Quantidade_Acoes_Ordinarias", "Quantidade_Acoes_Preferenciais"]


def _capital_by_quarter(capital: DataFrame, extra_order: list[str]) -> DataFrame:
    y, q = year_quarter("Data_Referencia")
    rows = capital.select("CNPJ_Companhia", y.alias("YEAR"), q.alias("QUARTER"), "Data_Referencia",
                          *SHARE_COUNTS, *extra_order)
    return latest_per_key(
        rows, ["CNPJ_Companhia", "YEAR", "QUARTER"], ["Data_Referencia", *SHARE_COUNTS, *extra_order],
        require=["Data_Referencia"],
    )


def latest_capital_in_quarter(capital: DataFrame) -> DataFrame:
    """Last share-capital record of each company in every calendar quarter."""
    kept = _capital_by_quarter(capital, ["Tipo_Capital"])
    return kept.select(
        "CNPJ_Companhia", "YEAR", "QUARTER", "Data_Referencia", "Tipo_Capital",
        "Quantidade_Acoes_Ordinarias", "Quantidade_Acoes_Preferenciais", "Quantidade_Total_Acoes",
    )


def trusted_shares(capital: DataFrame) -> DataFrame:
    """Last paid-in share counts of each company per calendar quarter."""
    paid = capital.where(F.col("Tipo_Capital") == F.lit(PAID_IN_CAPITAL))
    kept = _capital_by_quarter(paid, [])
    return kept.select(
        F.col("CNPJ_Companhia").alias("CNPJ"), F.col("Data_Referencia").alias("DT_REFER"),
        F.col("Quantidade_Acoes_Ordinarias").alias("ON_STOCKS"),
        F.col("Quantidade_Acoes_Preferenciais").alias("PN_STOCKS"),
        F.col("Quantidade_Total_Acoes").alias("TOTAL_STOCKS"),
    )


def company_ticker_fanout(accounts: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each (CNPJ, CD_CVM) filing consolidated balance sheets, once per ticker."""
    pairs = accounts.where(F.col("statement") == "bpa").select("CNPJ", "CD_CVM").distinct()
    return pairs.join(tickers, "CNPJ", "inner").select("CNPJ", "CD_CVM", "DT_REFER", "SEGMENTO", "STOCK")


def active_companies(accounts: DataFrame, tickers: DataFrame) -> DataFrame:
    """Companies filing consolidated balance sheets, paired with their tickers."""
    return company_ticker_fanout(accounts, tickers).distinct()


def refined_accounts(accounts: DataFrame, active: DataFrame) -> DataFrame:
    """Trusted rows of actively traded companies, each exactly once."""
    return accounts.join(active.select("CNPJ"), "CNPJ", "left_semi").select(*ACCOUNT_COLUMNS)


def company_identities(raw: DataFrame) -> DataFrame:
    """Distinct (CNPJ_CIA, CD_CVM) pairs of the raw statements."""
    return raw.select("CNPJ_CIA", "CD_CVM").distinct()


# ---- the same queries in DuckDB SQL, over views named after the input tables ----
# Each constant states the query the way its definition reads: ranked windows
# with explicit null ordering, independent of the aggregation used above.

CONSOLIDATED_CTE = """
consolidated AS (
  SELECT *,
         CASE WHEN contains(source_member, '_BPA_') THEN 'bpa'
              WHEN contains(source_member, '_BPP_') THEN 'bpp'
              WHEN contains(source_member, '_DRE_') THEN 'dre' END AS statement
  FROM itr_statements
  WHERE contains(source_member, '_con_')
)"""

TRUSTED_ACCOUNTS_CTE = CONSOLIDATED_CTE + """,
ranked_accounts AS (
  SELECT *, row_number() OVER (
           PARTITION BY statement, CNPJ_CIA, DT_REFER, CD_CONTA
           ORDER BY period_start DESC NULLS LAST, VERSAO DESC NULLS LAST, VL_CONTA DESC NULLS LAST,
                    ESCALA_MOEDA DESC NULLS LAST, DS_CONTA DESC NULLS LAST, CD_CVM DESC NULLS LAST) AS rn
  FROM (SELECT *, CASE WHEN statement = 'dre' THEN DT_INI_EXERC END AS period_start
        FROM consolidated WHERE statement IS NOT NULL)
),
trusted_accounts AS (
  SELECT statement, DT_REFER, CNPJ_CIA AS CNPJ, CD_CVM, CD_CONTA, DS_CONTA,
         CASE WHEN ESCALA_MOEDA = 'MIL' THEN VL_CONTA * 1000.0 ELSE VL_CONTA END AS VL_CONTA
  FROM ranked_accounts
  WHERE rn = 1 AND VERSAO IS NOT NULL AND (statement <> 'dre' OR period_start IS NOT NULL)
)"""

TRUSTED_ACCOUNTS_SQL = "WITH " + TRUSTED_ACCOUNTS_CTE + "\nSELECT * FROM trusted_accounts"

SCALE_CURRENCY_SQL = """
SELECT * REPLACE (CASE WHEN ESCALA_MOEDA = 'MIL' THEN VL_CONTA * 1000.0 ELSE VL_CONTA END AS VL_CONTA)
FROM itr_statements"""

EQUITY_FILTER_CTE = """
equity_securities AS (
  SELECT * FROM fca_securities
  WHERE (contains(Valor_Mobiliario, 'Ações') OR contains(Valor_Mobiliario, 'Acoes')
         OR contains(Valor_Mobiliario, 'ações') OR contains(Valor_Mobiliario, 'acoes')
         OR Valor_Mobiliario = 'Unit')
    AND Mercado = 'Bolsa'
)"""

EQUITY_SECURITY_FILTER_SQL = "WITH " + EQUITY_FILTER_CTE + "\nSELECT * FROM equity_securities"

STILL_LISTED_FILTER_SQL = """
SELECT * FROM fca_securities
WHERE Data_Fim_Negociacao IS NULL AND Data_Fim_Listagem IS NULL
  AND Codigo_Negociacao IS NOT NULL AND length(Codigo_Negociacao) BETWEEN 5 AND 6"""

LATEST_SECURITY_CTE = EQUITY_FILTER_CTE + """,
latest_security AS (
  SELECT CNPJ_Companhia, Valor_Mobiliario, Data_Referencia, Codigo_Negociacao, Segmento,
         Data_Fim_Negociacao, Data_Fim_Listagem
  FROM (SELECT *, row_number() OVER (
                 PARTITION BY CNPJ_Companhia, Valor_Mobiliario
                 ORDER BY Data_Referencia DESC NULLS LAST, Codigo_Negociacao DESC NULLS LAST,
                          Segmento DESC NULLS LAST, Data_Fim_Negociacao DESC NULLS LAST,
                          Data_Fim_Listagem DESC NULLS LAST) AS rn
        FROM equity_securities)
  WHERE rn = 1 AND Data_Referencia IS NOT NULL
)"""

LATEST_SECURITY_SQL = "WITH " + LATEST_SECURITY_CTE + "\nSELECT * FROM latest_security"

TRUSTED_TICKERS_CTE = LATEST_SECURITY_CTE + """,
trusted_tickers AS (
  SELECT DISTINCT CNPJ_Companhia AS CNPJ, Data_Referencia AS DT_REFER, Segmento AS SEGMENTO,
         Codigo_Negociacao AS STOCK
  FROM latest_security
  WHERE Data_Fim_Negociacao IS NULL AND Data_Fim_Listagem IS NULL
    AND Codigo_Negociacao IS NOT NULL AND length(Codigo_Negociacao) BETWEEN 5 AND 6
)"""

TRUSTED_TICKERS_SQL = "WITH " + TRUSTED_TICKERS_CTE + "\nSELECT * FROM trusted_tickers"

TRUSTED_SHARES_CTE = """
trusted_shares AS (
  SELECT CNPJ_Companhia AS CNPJ, Data_Referencia AS DT_REFER,
         Quantidade_Acoes_Ordinarias AS ON_STOCKS, Quantidade_Acoes_Preferenciais AS PN_STOCKS,
         Quantidade_Total_Acoes AS TOTAL_STOCKS
  FROM (SELECT *, row_number() OVER (
                 PARTITION BY CNPJ_Companhia, year(Data_Referencia), quarter(Data_Referencia)
                 ORDER BY Data_Referencia DESC NULLS LAST, Quantidade_Total_Acoes DESC NULLS LAST,
                          Quantidade_Acoes_Ordinarias DESC NULLS LAST,
                          Quantidade_Acoes_Preferenciais DESC NULLS LAST) AS rn
        FROM fre_capital WHERE Tipo_Capital = 'Capital Integralizado')
  WHERE rn = 1 AND Data_Referencia IS NOT NULL
)"""

TRUSTED_SHARES_SQL = "WITH " + TRUSTED_SHARES_CTE + "\nSELECT * FROM trusted_shares"

LATEST_CAPITAL_IN_QUARTER_SQL = """
SELECT CNPJ_Companhia, CAST(year(Data_Referencia) AS INTEGER) AS YEAR,
       CAST(quarter(Data_Referencia) AS INTEGER) AS QUARTER, Data_Referencia, Tipo_Capital,
       Quantidade_Acoes_Ordinarias, Quantidade_Acoes_Preferenciais, Quantidade_Total_Acoes
FROM (SELECT *, row_number() OVER (
               PARTITION BY CNPJ_Companhia, year(Data_Referencia), quarter(Data_Referencia)
               ORDER BY Data_Referencia DESC NULLS LAST, Quantidade_Total_Acoes DESC NULLS LAST,
                        Quantidade_Acoes_Ordinarias DESC NULLS LAST,
                        Quantidade_Acoes_Preferenciais DESC NULLS LAST, Tipo_Capital DESC NULLS LAST) AS rn
      FROM fre_capital)
WHERE rn = 1 AND Data_Referencia IS NOT NULL"""

ACTIVE_COMPANIES_CTE = TRUSTED_ACCOUNTS_CTE + ",\n" + TRUSTED_TICKERS_CTE + """,
company_ticker_fanout AS (
  SELECT p.CNPJ, p.CD_CVM, t.DT_REFER, t.SEGMENTO, t.STOCK
  FROM (SELECT DISTINCT CNPJ, CD_CVM FROM trusted_accounts WHERE statement = 'bpa') p
  JOIN trusted_tickers t ON p.CNPJ = t.CNPJ
),
active_companies AS (SELECT DISTINCT * FROM company_ticker_fanout)"""

ACTIVE_COMPANIES_SQL = "WITH " + ACTIVE_COMPANIES_CTE + "\nSELECT * FROM active_companies"
COMPANY_TICKER_FANOUT_SQL = "WITH " + ACTIVE_COMPANIES_CTE + "\nSELECT * FROM company_ticker_fanout"

REFINED_ACCOUNTS_SQL = "WITH " + ACTIVE_COMPANIES_CTE + """
SELECT * FROM trusted_accounts WHERE CNPJ IN (SELECT CNPJ FROM active_companies)"""

LATEST_PERIOD_START_SQL = """
SELECT CNPJ_CIA, DT_REFER, CD_CONTA, DT_INI_EXERC, VERSAO, VL_CONTA
FROM (SELECT *, row_number() OVER (
               PARTITION BY CNPJ_CIA, DT_REFER, CD_CONTA
               ORDER BY DT_INI_EXERC DESC NULLS LAST, VERSAO DESC NULLS LAST, VL_CONTA DESC NULLS LAST,
                        ESCALA_MOEDA DESC NULLS LAST, DS_CONTA DESC NULLS LAST, CD_CVM DESC NULLS LAST) AS rn
      FROM itr_statements WHERE contains(source_member, '_DRE_') AND contains(source_member, '_con_'))
WHERE rn = 1 AND DT_INI_EXERC IS NOT NULL"""

LATEST_VERSION_SQL = "WITH " + CONSOLIDATED_CTE + """
SELECT statement, CNPJ_CIA, DT_REFER, CD_CONTA, VERSAO, ORDEM_EXERC, VL_CONTA
FROM (SELECT *, row_number() OVER (
               PARTITION BY statement, CNPJ_CIA, DT_REFER, CD_CONTA
               ORDER BY VERSAO DESC NULLS LAST, VL_CONTA DESC NULLS LAST, ESCALA_MOEDA DESC NULLS LAST,
                        DS_CONTA DESC NULLS LAST, CD_CVM DESC NULLS LAST, ORDEM_EXERC DESC NULLS LAST) AS rn
      FROM consolidated WHERE statement IN ('bpa', 'bpp'))
WHERE rn = 1 AND VERSAO IS NOT NULL"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT CNPJ_CIA, CD_CVM FROM itr_statements"

YEAR_QUARTER_SQL = "WITH " + TRUSTED_ACCOUNTS_CTE + """
SELECT *, CAST(year(DT_REFER) AS INTEGER) AS YEAR, CAST(quarter(DT_REFER) AS INTEGER) AS QUARTER
FROM trusted_accounts"""
