"""One entry point per published query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the input tables as ``<name>.parquet``.  Each job builds
its inputs from those tables with the library's own operators, so its work grows
with them.  Jobs that write lake zones take their root from
``spark.tickerlake.lake.root``, else a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas, tables
from tickerlake.functions.text import ticker_from_path
from tickerlake.plans import analytics, balance, filings, investing, models, panel, pipelines, prices, profiles
from tickerlake.session import lake_root, reliable_checkpoint, scratch_dir, stream_dir
from tickerlake.sources import archives as archive_source
from tickerlake.sources import lake, listings
from tickerlake.sources import payloads as payload_source
from tickerlake.streaming import jobs as streams

def _statements(spark: SparkSession, d: str) -> DataFrame:
    return tables.load(spark, d, tables.STATEMENTS)


def _securities(spark: SparkSession, d: str) -> DataFrame:
    return tables.load(spark, d, tables.SECURITIES)


def _capital(spark: SparkSession, d: str) -> DataFrame:
    return tables.load(spark, d, tables.CAPITAL)


def _payloads(spark: SparkSession, d: str) -> DataFrame:
    return tables.load(spark, d, tables.PAYLOADS)


# ---- filings -------------------------------------------------------------

def trusted_accounts(spark: SparkSession, d: str) -> DataFrame:
    """Latest filed value per statement, company, date and account of the consolidated statements, in currency units."""
    return filings.trusted_accounts(_statements(spark, d))


def statements_as_known(spark: SparkSession, d: str) -> DataFrame:
    """Every trusted statement line with the time from and until which it was known."""
    landed = archive_source.read_filings(_archives(spark, d), "itr", ["BPA", "BPP", "DRE"], schemas.STATEMENTS, with_time=True)
    return filings.statements_as_known(_statements(spark, d), landed)


def trusted_tickers(spark: SparkSession, d: str) -> DataFrame:
    """Listed share tickers each company still trades on the exchange, from its latest record per security type."""
    return filings.trusted_tickers(_securities(spark, d))


def trusted_shares(spark: SparkSession, d: str) -> DataFrame:
    """Each company's last paid-in share counts per calendar quarter."""
    return filings.trusted_shares(_capital(spark, d))


def active_companies(spark: SparkSession, d: str) -> DataFrame:
    """Companies filing consolidated balance sheets, paired with their traded tickers."""
    return filings.active_companies(trusted_accounts(spark, d), trusted_tickers(spark, d))


def company_ticker_fanout(spark: SparkSession, d: str) -> DataFrame:
    """Each company identity of the balance sheets repeated once per ticker."""
    return filings.company_ticker_fanout(trusted_accounts(spark, d), trusted_tickers(spark, d))


def refined_accounts(spark: SparkSession, d: str) -> DataFrame:
    """Trusted statement rows of actively traded companies."""
    return filings.refined_accounts(trusted_accounts(spark, d), active_companies(spark, d))


def scale_currency(spark: SparkSession, d: str) -> DataFrame:
    """Every raw statement row with values filed in thousands converted to units."""
    return filings.scale_statement_values(_statements(spark, d))


def equity_security_filter(spark: SparkSession, d: str) -> DataFrame:
    """Securities filings describing shares or units traded on the exchange."""
    return filings.equity_security_filter(_securities(spark, d))


def still_listed_filter(spark: SparkSession, d: str) -> DataFrame:
    """Securities rows still traded and listed, with a five- or six-character ticker."""
    return filings.still_listed_filter(_securities(spark, d))


def latest_security(spark: SparkSession, d: str) -> DataFrame:
    """Each company's most recent equity securities record per security type."""
    return filings.latest_security(filings.equity_security_filter(_securities(spark, d)))


def latest_capital_in_quarter(spark: SparkSession, d: str) -> DataFrame:
    """Each company's last share-capital record in every calendar quarter."""
    return filings.latest_capital_in_quarter(_capital(spark, d))


def latest_period_start(spark: SparkSession, d: str) -> DataFrame:
    """Income-statement rows whose period starts latest per company, date and account."""
    return filings.latest_period_start(_statements(spark, d))


def latest_version(spark: SparkSession, d: str) -> DataFrame:
    """Balance-sheet rows of the latest filing version per company, date and account."""
    return filings.latest_version(_statements(spark, d))


def distinct_rows(spark: SparkSession, d: str) -> DataFrame:
    """Distinct (CNPJ_CIA, CD_CVM) identities of the raw statements."""
    return filings.company_identities(_statements(spark, d))


def year_quarter(spark: SparkSession, d: str) -> DataFrame:
    """Trusted statements with the calendar year and quarter of their reference date."""
    return filings.with_year_quarter(trusted_accounts(spark, d))


# ---- indicators and panel ------------------------------------------------

def tag_accounts_by_code(spark: SparkSession, d: str) -> DataFrame:
    """Trusted lines labelled with an indicator by exact account code."""
    return panel.tag_accounts_by_code(trusted_accounts(spark, d))


def tag_accounts_by_label(spark: SparkSession, d: str) -> DataFrame:
    """Trusted lines labelled with an indicator by normalised description."""
    return panel.tag_accounts_by_label(trusted_accounts(spark, d))


def pivot_indicators(spark: SparkSession, d: str) -> DataFrame:
    """Code- and label-tagged lines pivoted to one column per indicator."""
    acc = trusted_accounts(spark, d)
    return panel.pivot_indicators(panel.tag_accounts_by_code(acc).unionByName(panel.tag_accounts_by_label(acc)))


def financial_indicators(spark: SparkSession, d: str) -> DataFrame:
    """Seven indicators per company and reference date from the trusted lines."""
    return panel.financial_indicators(trusted_accounts(spark, d))


def left_join_shares(spark: SparkSession, d: str) -> DataFrame:
    """Indicators with the share count filed in the same calendar quarter, before filling."""
    return panel.left_join_shares(financial_indicators(spark, d), trusted_shares(spark, d))


def forward_fill_shares(spark: SparkSession, d: str) -> DataFrame:
    """Share counts carried forward over later quarters without one."""
    return panel.forward_fill_shares(left_join_shares(spark, d))


def backward_fill_shares(spark: SparkSession, d: str) -> DataFrame:
    """Leading quarters without a count filled from the first later count."""
    return panel.backward_fill_shares(forward_fill_shares(spark, d))


def indicators_with_shares(spark: SparkSession, d: str) -> DataFrame:
    """Indicators with the quarter's share count carried forward, then backward."""
    return panel.indicators_with_shares(financial_indicators(spark, d), trusted_shares(spark, d))


def balance_sheet_identity_check(spark: SparkSession, d: str) -> DataFrame:
    """Company quarters whose total assets differ from the liabilities-side total."""
    return panel.balance_sheet_identity_check(financial_indicators(spark, d))


def indicator_growth(spark: SparkSession, d: str) -> DataFrame:
    """Year-over-year growth of revenue and net income."""
    return panel.indicator_growth(financial_indicators(spark, d))


def filled_balance_sheets(spark: SparkSession, d: str) -> DataFrame:
    """Amounts that balance sheets leave out although their other accounts determine them."""
    return balance.filled_balance_sheets(_statements(spark, d))


def indicator_label_candidates(spark: SparkSession, d: str) -> DataFrame:
    """Account descriptions that the indicator rules miss although they resemble an accepted wording."""
    return panel.indicator_label_candidates(reliable_checkpoint(trusted_accounts(spark, d)))


# ---- prices --------------------------------------------------------------

def _parsed(spark: SparkSession, payloads: DataFrame) -> DataFrame:
    """Parsed payloads, after the malformed ones are listed in the lake's quarantine."""
    parsed = reliable_checkpoint(payload_source.parse_payloads(payloads))
    pipelines.record_rejected(lake_root(spark), parsed)
    return parsed


def price_payload_flatten(spark: SparkSession, d: str) -> DataFrame:
    """Every well-formed landed payload flattened to one typed row per trading date."""
    return payload_source.flatten_parsed(_parsed(spark, _payloads(spark, d)))


def min_year_filter(spark: SparkSession, d: str) -> DataFrame:
    """Flattened bars dated from 2010 on."""
    return prices.min_year_filter(payload_source.flatten_payloads(_payloads(spark, d)))


def next_quarter(spark: SparkSession, d: str) -> DataFrame:
    """Each flattened bar labelled with the quarter after its own."""
    return prices.label_next_quarter(payload_source.flatten_payloads(_payloads(spark, d))).select(
        "path", "STOCK", "date", "YEAR", "QUARTER"
    )


def price_bar_validation(spark: SparkSession, d: str) -> DataFrame:
    """One row per flattened bar and broken price rule."""
    return prices.price_bar_validation(payload_source.flatten_payloads(_payloads(spark, d)))


def trusted_prices(spark: SparkSession, d: str) -> DataFrame:
    """Bars from 2010 on of every active ticker, from its newest well-formed payload."""
    tickers = prices.listed_tickers(active_companies(spark, d))
    return prices.trusted_bars(_parsed(spark, prices.restrict_payloads(_payloads(spark, d), tickers)))


def price_fetch_status(spark: SparkSession, d: str) -> DataFrame:
    """Which active tickers must be fetched again; malformed payloads of all tickers are recorded."""
    summary = reliable_checkpoint(prices.fetch_summary(payload_source.parse_payloads(_payloads(spark, d))))
    pipelines.record_rejected(lake_root(spark), summary)
    return prices.price_fetch_status(summary, prices.listed_tickers(active_companies(spark, d)))


def price_history_upsert(spark: SparkSession, d: str) -> DataFrame:
    """The stored daily history per ticker, brought up to date; the newest fetch wins per date."""
    return pipelines.price_history_upsert(spark, lake.table_path(lake_root(spark), "raw", "price_history"), _payloads(spark, d))


def quarterly_median_price(spark: SparkSession, d: str) -> DataFrame:
    """Median adjusted close per ticker and labelled (following) quarter."""
    return prices.quarterly_median_price(prices.trusted_prices(_payloads(spark, d), active_companies(spark, d)))


def approx_quarterly_price_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate quartiles of adjusted close per ticker and labelled quarter."""
    return prices.approx_quarterly_price_quantiles(prices.merged_history(_payloads(spark, d)))


def daily_returns(spark: SparkSession, d: str) -> DataFrame:
    """Daily adjusted-close return per ticker over the merged history."""
    return prices.daily_returns(prices.merged_history(_payloads(spark, d)))


def corporate_action_events(spark: SparkSession, d: str) -> DataFrame:
    """Dividend and split days per ticker from the merged history."""
    return prices.corporate_action_events(prices.merged_history(_payloads(spark, d)))


# ---- the panel -------------------------------------------------------------

def _panel_parts(spark: SparkSession, d: str):
    """Active companies, indicators with shares and quarterly medians.

    The trusted accounts feed the indicators and the active companies, and these
    the ticker side and the price side; both are checkpointed, so the raw filings
    are aggregated once.
    """
    acc = reliable_checkpoint(trusted_accounts(spark, d))
    active = reliable_checkpoint(filings.active_companies(acc, trusted_tickers(spark, d)))
    with_shares = panel.indicators_with_shares(panel.financial_indicators(acc), trusted_shares(spark, d))
    medians = prices.quarterly_median_price(prices.trusted_prices(_payloads(spark, d), active))
    return active, with_shares, medians


def company_panel(spark: SparkSession, d: str) -> DataFrame:
    """The flagship: ticker by quarter panel of indicators, shares and price."""
    return panel.company_panel(*_panel_parts(spark, d))


def join_quarter_prices(spark: SparkSession, d: str) -> DataFrame:
    """Company-ticker indicator rows with the labelled quarter's median price."""
    return panel.join_quarter_prices(*_panel_parts(spark, d))


def valuation_ratios(spark: SparkSession, d: str) -> DataFrame:
    """Market value, price-to-book, earnings yield and current ratio per panel row."""
    return panel.valuation_ratios(company_panel(spark, d))


def segment_quarter_summary(spark: SparkSession, d: str) -> DataFrame:
    """Companies, tickers, revenue and median price per segment and labelled quarter.

    The panel feeds two aggregations; it is checkpointed once (it is small next
    to the filings and payloads it comes from) instead of being rebuilt per branch.
    """
    return panel.segment_quarter_summary(reliable_checkpoint(company_panel(spark, d)))


# ---- analytics -------------------------------------------------------------


def restatement_changes(spark: SparkSession, d: str) -> DataFrame:
    """Consolidated lines whose value changed from one filed version to the next."""
    return analytics.restatement_changes(_statements(spark, d))


def filing_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Quarter ends missing inside each company's run of consolidated filings."""
    return analytics.filing_gaps(_statements(spark, d))


def ticker_history(spark: SparkSession, d: str) -> DataFrame:
    """Trading code of each company's security type as validity intervals."""
    return analytics.ticker_history(_securities(spark, d))


def share_count_changes(spark: SparkSession, d: str) -> DataFrame:
    """Changes of paid-in share count between consecutive quarterly records."""
    return analytics.share_count_changes(trusted_shares(spark, d))


def account_label_variants(spark: SparkSession, d: str) -> DataFrame:
    """How consistently each account code is labelled across consolidated filings."""
    return analytics.account_label_variants(_statements(spark, d))


def pivot_count(spark: SparkSession, d: str) -> DataFrame:
    """Income-statement line counts per company, year and account code (long form)."""
    return analytics.pivot_count(_statements(spark, d))


def normalize_label(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct account description with its normalised form."""
    return analytics.normalized_labels(_statements(spark, d))


def account_tree_rollup(spark: SparkSession, d: str) -> DataFrame:
    """Leaf values rolled up the account-code tree beside each filed parent value."""
    return analytics.account_tree_rollup(trusted_accounts(spark, d))


def company_identity_components(spark: SparkSession, d: str) -> DataFrame:
    """Issuers as connected components of tax ids, regulator codes and ticker roots."""
    return analytics.company_identity_components(_statements(spark, d), _securities(spark, d))


def approx_distinct_accounts(spark: SparkSession, d: str) -> DataFrame:
    """Distinct account codes filed per company."""
    return analytics.approx_distinct_accounts(_statements(spark, d))


def approx_top_account_labels(spark: SparkSession, d: str) -> DataFrame:
    """Normalised account labels making up at least one percent of the rows."""
    return analytics.approx_top_account_labels(_statements(spark, d))


# ---- listing pages and landed archives -------------------------------------


def _listings(spark: SparkSession, d: str) -> DataFrame:
    return tables.load(spark, d, tables.LISTINGS)


def _archives(spark: SparkSession, d: str) -> DataFrame:
    return tables.load(spark, d, tables.ARCHIVES)


def listing_links(spark: SparkSession, d: str, kind: str = "itr") -> DataFrame:
    """Archive links of one document kind on each crawled listing page, in page order."""
    return listings.listing_links(_listings(spark, d), kind)


def listing_manifest(spark: SparkSession, d: str, kind: str = "itr", year: str = "2024") -> DataFrame:
    """Download list (link, full URL, file name) of one document kind and year."""
    return listings.listing_manifest(_listings(spark, d), kind, year)


def listing_latest(spark: SparkSession, d: str, kind: str = "itr") -> DataFrame:
    """The last link of one document kind on each listing page."""
    return listings.listing_latest(_listings(spark, d), kind)


def landing_archive_select(spark: SparkSession, d: str, kind: str = "fre", year: str = "2025") -> DataFrame:
    """Landed archives of one kind and year, with their byte length."""
    return archive_source.landing_archive_select(_archives(spark, d), kind, year)


def archive_member_extract(spark: SparkSession, d: str, kind: str = "itr", report: str = "DRE") -> DataFrame:
    """Text lines of one report's member in each landed archive."""
    return archive_source.archive_member_extract(_archives(spark, d), kind, report)


def read_filings(spark: SparkSession, d: str, kind: str = "itr", report: str = "DRE") -> DataFrame:
    """One report's CSV members of the landed archives as raw typed statement rows."""
    return archive_source.read_filings(_archives(spark, d), kind, report, schemas.STATEMENTS)


def filing_csv_parse(spark: SparkSession, d: str) -> DataFrame:
    """Landed share-capital members parsed into typed rows by header name."""
    return archive_source.read_filings(_archives(spark, d), "fre", "CAPITAL_SOCIAL", schemas.CAPITAL)


# ---- lake loads and writers ------------------------------------------------


def lake_write_distinct(spark: SparkSession, d: str) -> DataFrame:
    """itr_statements written to zone RAW, table ITR/DRE_ALL (stored lower-cased)."""
    return lake.write_table(_statements(spark, d), lake_root(spark), "RAW", "ITR/DRE_ALL")


def reports_lake_load(spark: SparkSession, d: str) -> DataFrame:
    """Filings loaded into the raw, trusted and refined zones; returns the refined statements."""
    return pipelines.reports_lake_load(
        spark, lake_root(spark), _statements(spark, d), _securities(spark, d), _capital(spark, d),
        _archives(spark, d),
    )


def reports_lake_restart(spark: SparkSession, d: str) -> DataFrame:
    """Resume (or start) the filings load at the configured lake root."""
    return reports_lake_load(spark, d)


def prices_lake_load(spark: SparkSession, d: str) -> DataFrame:
    """Payloads of active tickers loaded into the raw and trusted price zones."""
    root = lake_root(spark)
    pipelines.reports_lake_load(spark, root, _statements(spark, d), _securities(spark, d),
                                _capital(spark, d), _archives(spark, d))
    return pipelines.prices_lake_load(spark, root, _payloads(spark, d))


def _raw_price_zone(spark: SparkSession, payloads: DataFrame) -> str:
    path = f"{scratch_dir(spark, 'raw-prices')}"
    pipelines.apply_payloads(spark, path, _parsed(spark, payloads))
    return path


def prices_partition_overwrite(spark: SparkSession, d: str) -> DataFrame:
    """The raw per-ticker zone after applying every landed payload in fetch order."""
    return pipelines.read_raw_prices(spark, _raw_price_zone(spark, _payloads(spark, d)))


def prices_read_ticker(spark: SparkSession, d: str, ticker: str = "agog3") -> DataFrame:
    """One ticker's raw bars, whatever the case of the requested symbol."""
    own = _payloads(spark, d).where(ticker_from_path("path") == ticker.upper())
    return pipelines.read_raw_prices(spark, _raw_price_zone(spark, own), ticker)


def union_tickers(spark: SparkSession, d: str) -> DataFrame:
    """Raw bars of the active companies' tickers, a ticker listed twice counted twice."""
    active = reliable_checkpoint(active_companies(spark, d))
    listed = prices.restrict_payloads(_payloads(spark, d), prices.listed_tickers(active))
    return pipelines.union_tickers(pipelines.read_raw_prices(spark, _raw_price_zone(spark, listed)), active)


def filings_incremental_merge(spark: SparkSession, d: str) -> DataFrame:
    """Landed itr archives merged into the raw statement table, newest archive winning."""
    path = lake.table_path(lake_root(spark), "raw", "itr/statements_merged")
    return pipelines.filings_incremental_merge(spark, path, _statements(spark, d), _archives(spark, d))


def csv_export(spark: SparkSession, d: str) -> DataFrame:
    """The indicators exported as one plain-notation CSV file; returns its numbered lines."""
    path = f"{scratch_dir(spark, 'csv-export')}/financial_indicators"
    order = [F.col("DT_REFER").asc_nulls_first(), F.col("CNPJ").asc_nulls_first(), F.col("CD_CVM").asc_nulls_first()]
    lake.export_csv(financial_indicators(spark, d), path, order)
    return lake.numbered_lines(spark, path)


def account_coverage(spark: SparkSession, d: str, cnpj: str = "01.999.999/0001-97") -> DataFrame:
    """One company's income-statement rows per year and account, exported as one CSV file; returns its numbered lines."""
    path = f"{scratch_dir(spark, 'account-coverage')}/sheet"
    lines = analytics.account_coverage(_statements(spark, d), cnpj)
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.text(path)
    return lake.numbered_lines(spark, path)


# ---- streams ----------------------------------------------------------------


def _table_files(d: str, name: str) -> str:
    """A pattern that matches one input table alone, whether it is a folder or a single file."""
    return f"{d.rstrip('/')}/{name}.parque[t]"


def statement_stream_latest(spark: SparkSession, d: str) -> DataFrame:
    """Run the statement stream over the landed raw statements and return the
    current trusted table."""
    base = stream_dir(spark, "statement-stream")
    streams.statement_stream_latest(spark, _table_files(d, tables.STATEMENTS), f"{base}/table", f"{base}/ckpt")
    return streams.current_trusted_statements(spark, f"{base}/table")


def price_payload_stream(spark: SparkSession, d: str) -> DataFrame:
    """The merged price history kept by a stream over the landed payload files."""
    base = stream_dir(spark, "payload-stream")
    streams.price_payload_stream(spark, _table_files(d, tables.PAYLOADS), f"{base}/table", f"{base}/ckpt")
    return streams.current_price_history(spark, f"{base}/table")


def archive_stream_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Landed archives ingested by a stream and merged into the raw statements."""
    base = stream_dir(spark, "archive-stream")
    streams.archive_stream_ingest(spark, _table_files(d, tables.ARCHIVES), f"{base}/table", f"{base}/ckpt",
                                  _statements(spark, d))
    return pipelines.statement_table(spark, f"{base}/table").read().select(*schemas.STATEMENTS.fieldNames())


def payload_arrival_counts(spark: SparkSession, d: str) -> DataFrame:
    """Payloads, tickers and series-less notices per fetch day, as a windowed stream."""
    base = stream_dir(spark, "arrival-counts")
    streams.payload_arrival_counts(spark, _table_files(d, tables.PAYLOADS), f"{base}/table", f"{base}/ckpt")
    return streams.current_arrival_counts(spark, f"{base}/table")


# ---- models -----------------------------------------------------------------


def revenue_forecast(spark: SparkSession, d: str) -> DataFrame:
    """Each company's revenue at its last filed quarter, forecast from earlier quarters."""
    return models.revenue_forecast(financial_indicators(spark, d))


def company_clusters(spark: SparkSession, d: str) -> DataFrame:
    """Peer clusters of companies by the shape of their filings."""
    return models.company_clusters(financial_indicators(spark, d))


def filing_anomaly_scores(spark: SparkSession, d: str) -> DataFrame:
    """How unusual each filing is against the company's history and its peers."""
    return models.filing_anomaly_scores(financial_indicators(spark, d))


def price_direction_model(spark: SparkSession, d: str) -> DataFrame:
    """Whether the labelled-quarter median price rises, predicted from the prior quarter."""
    return models.price_direction_model(company_panel(spark, d))


# ---- added views over the panel ------------------------------------------------

def quarterly_price_returns(spark: SparkSession, d: str) -> DataFrame:
    """Change of each ticker's labelled-quarter median price."""
    return panel.quarterly_price_returns(quarterly_median_price(spark, d))


def panel_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per active ticker, quarters with statements, with prices and in the panel.

    Its three inputs each feed two branches, so each is checkpointed once.
    """
    active, with_shares, medians = (reliable_checkpoint(x) for x in _panel_parts(spark, d))
    return panel.panel_coverage(active, with_shares, medians, panel.company_panel(active, with_shares, medians))


def lake_company_panel(spark: SparkSession, d: str) -> DataFrame:
    """Load the filings and price zones, then build the panel from the lake."""
    root = lake_root(spark)
    pipelines.reports_lake_load(spark, root, _statements(spark, d), _securities(spark, d),
                                _capital(spark, d), _archives(spark, d))
    pipelines.prices_lake_load(spark, root, _payloads(spark, d))
    return pipelines.panel_from_lake(spark, root)


def dividend_yield(spark: SparkSession, d: str) -> DataFrame:
    """Trailing four-quarter dividends over the quarter's median close, per ticker."""
    return prices.dividend_yield(prices.merged_history(_payloads(spark, d)))


def recovered_indicators(spark: SparkSession, d: str) -> DataFrame:
    """The indicators, with net income and equity filled in where a company words the line differently."""
    accounts = reliable_checkpoint(trusted_accounts(spark, d))
    return panel.recovered_indicators(panel.financial_indicators(accounts), accounts)


def company_profiles(spark: SparkSession, d: str) -> DataFrame:
    """One JSON document per active company: name, tickers, quarterly figures and latest closes."""
    accounts = reliable_checkpoint(trusted_accounts(spark, d))
    active = reliable_checkpoint(filings.active_companies(accounts, trusted_tickers(spark, d)))
    with_shares = panel.indicators_with_shares(panel.financial_indicators(accounts), trusted_shares(spark, d))
    found = profiles.company_profiles(_statements(spark, d), active, with_shares, prices.trusted_prices(_payloads(spark, d), active))
    return profiles.publish(found, f"{scratch_dir(spark, 'company-profiles')}/profiles")


# ---- holding shares ----------------------------------------------------------

def readjusted_prices(spark: SparkSession, d: str) -> DataFrame:
    """Closes of the merged history made comparable across dividends, splits and fetches."""
    return investing.readjusted_prices(prices.merged_history(_payloads(spark, d)))


def ticker_risk_profile(spark: SparkSession, d: str) -> DataFrame:
    """Yearly volatility, beta against the whole market and deepest fall of each ticker."""
    return investing.ticker_risk_profile(readjusted_prices(spark, d))


def segment_return_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Exact yearly median and value at risk of daily returns per listing segment."""
    return investing.segment_return_quantiles(readjusted_prices(spark, d), active_companies(spark, d))


def value_backtest_as_known(spark: SparkSession, d: str) -> DataFrame:
    """The same backtest on statements as they were known on the day of purchase, before later restatements."""
    bought = F.date_add("DT_REFER", investing.FILING_DEADLINE).cast("timestamp_ntz")
    return _backtest(spark, d, filings.known_on(statements_as_known(spark, d), bought))


def value_backtest(spark: SparkSession, d: str) -> DataFrame:
    """Growth of shares held for a quarter, grouped by earnings yield at purchase."""
    return _backtest(spark, d, trusted_accounts(spark, d))


def _backtest(spark: SparkSession, d: str, accounts: DataFrame) -> DataFrame:
    accounts = reliable_checkpoint(accounts)
    active = reliable_checkpoint(filings.active_companies(accounts, trusted_tickers(spark, d)))
    return investing.value_backtest(panel.financial_indicators(accounts), active, trusted_shares(spark, d), readjusted_prices(spark, d))
