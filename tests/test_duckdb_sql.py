"""Every query that has DuckDB SQL gives the same bag of rows in both engines."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same
from tickerlake import jobs
from tickerlake.plans import analytics, filings, investing, panel, pipelines, prices, profiles
from tickerlake.sources import archives, lake, listings
from tickerlake.streaming import jobs as streams

CASES = [
    ("trusted_accounts", jobs.trusted_accounts, filings.TRUSTED_ACCOUNTS_SQL),
    ("trusted_tickers", jobs.trusted_tickers, filings.TRUSTED_TICKERS_SQL),
    ("trusted_shares", jobs.trusted_shares, filings.TRUSTED_SHARES_SQL),
    ("active_companies", jobs.active_companies, filings.ACTIVE_COMPANIES_SQL),
    ("company_ticker_fanout", jobs.company_ticker_fanout, filings.COMPANY_TICKER_FANOUT_SQL),
    ("refined_accounts", jobs.refined_accounts, filings.REFINED_ACCOUNTS_SQL),
    ("scale_currency", jobs.scale_currency, filings.SCALE_CURRENCY_SQL),
    ("equity_security_filter", jobs.equity_security_filter, filings.EQUITY_SECURITY_FILTER_SQL),
    ("still_listed_filter", jobs.still_listed_filter, filings.STILL_LISTED_FILTER_SQL),
    ("latest_security", jobs.latest_security, filings.LATEST_SECURITY_SQL),
    ("latest_capital_in_quarter", jobs.latest_capital_in_quarter, filings.LATEST_CAPITAL_IN_QUARTER_SQL),
    ("latest_period_start", jobs.latest_period_start, filings.LATEST_PERIOD_START_SQL),
    ("latest_version", jobs.latest_version, filings.LATEST_VERSION_SQL),
    ("distinct_rows", jobs.distinct_rows, filings.DISTINCT_ROWS_SQL),
    ("year_quarter", jobs.year_quarter, filings.YEAR_QUARTER_SQL),
    ("tag_accounts_by_code", jobs.tag_accounts_by_code, panel.TAG_ACCOUNTS_BY_CODE_SQL),
    ("tag_accounts_by_label", jobs.tag_accounts_by_label, panel.TAG_ACCOUNTS_BY_LABEL_SQL),
    ("pivot_indicators", jobs.pivot_indicators, panel.PIVOT_INDICATORS_SQL),
    ("financial_indicators", jobs.financial_indicators, panel.FINANCIAL_INDICATORS_SQL),
    ("left_join_shares", jobs.left_join_shares, panel.LEFT_JOIN_SHARES_SQL),
    ("forward_fill_shares", jobs.forward_fill_shares, panel.FORWARD_FILL_SHARES_SQL),
    ("backward_fill_shares", jobs.backward_fill_shares, panel.BACKWARD_FILL_SHARES_SQL),
    ("indicators_with_shares", jobs.indicators_with_shares, panel.INDICATORS_WITH_SHARES_SQL),
    ("balance_sheet_identity_check", jobs.balance_sheet_identity_check, panel.BALANCE_SHEET_IDENTITY_CHECK_SQL),
    ("indicator_growth", jobs.indicator_growth, panel.INDICATOR_GROWTH_SQL),
    ("price_payload_flatten", jobs.price_payload_flatten, prices.PRICE_PAYLOAD_FLATTEN_SQL),
    ("min_year_filter", jobs.min_year_filter, prices.MIN_YEAR_FILTER_SQL),
    ("next_quarter", jobs.next_quarter, prices.NEXT_QUARTER_SQL),
    ("price_bar_validation", jobs.price_bar_validation, prices.PRICE_BAR_VALIDATION_SQL),
    ("trusted_prices", jobs.trusted_prices, prices.TRUSTED_PRICES_SQL),
    ("price_history_upsert", jobs.price_history_upsert, prices.PRICE_HISTORY_UPSERT_SQL),
    ("quarterly_median_price", jobs.quarterly_median_price, prices.QUARTERLY_MEDIAN_PRICE_SQL),
    ("daily_returns", jobs.daily_returns, prices.DAILY_RETURNS_SQL),
    ("corporate_action_events", jobs.corporate_action_events, prices.CORPORATE_ACTION_EVENTS_SQL),
    ("company_panel", jobs.company_panel, panel.COMPANY_PANEL_SQL),
    ("join_quarter_prices", jobs.join_quarter_prices, panel.JOIN_QUARTER_PRICES_SQL),
    ("valuation_ratios", jobs.valuation_ratios, panel.VALUATION_RATIOS_SQL),
    ("segment_quarter_summary", jobs.segment_quarter_summary, panel.SEGMENT_QUARTER_SUMMARY_SQL),
    ("restatement_changes", jobs.restatement_changes, analytics.RESTATEMENT_CHANGES_SQL),
    ("filing_gaps", jobs.filing_gaps, analytics.FILING_GAPS_SQL),
    ("ticker_history", jobs.ticker_history, analytics.TICKER_HISTORY_SQL),
    ("share_count_changes", jobs.share_count_changes, analytics.SHARE_COUNT_CHANGES_SQL),
    ("account_label_variants", jobs.account_label_variants, analytics.ACCOUNT_LABEL_VARIANTS_SQL),
    ("pivot_count", jobs.pivot_count, analytics.PIVOT_COUNT_SQL),
    ("normalize_label", jobs.normalize_label, analytics.NORMALIZE_LABEL_SQL),
    ("account_tree_rollup", jobs.account_tree_rollup, analytics.ACCOUNT_TREE_ROLLUP_SQL),
    ("approx_distinct_accounts", jobs.approx_distinct_accounts, analytics.APPROX_DISTINCT_ACCOUNTS_SQL),
    ("approx_top_account_labels", jobs.approx_top_account_labels, analytics.APPROX_TOP_ACCOUNT_LABELS_SQL),
    ("listing_links", jobs.listing_links, listings.LISTING_LINKS_SQL),
    ("listing_manifest", jobs.listing_manifest, listings.LISTING_MANIFEST_SQL),
    ("listing_latest", jobs.listing_latest, listings.LISTING_LATEST_SQL),
    ("landing_archive_select", jobs.landing_archive_select, archives.LANDING_ARCHIVE_SELECT_SQL),
    ("lake_write_distinct", jobs.lake_write_distinct, lake.LAKE_WRITE_DISTINCT_SQL),
    ("prices_partition_overwrite", jobs.prices_partition_overwrite, pipelines.PRICES_PARTITION_OVERWRITE_SQL),
    ("prices_read_ticker", jobs.prices_read_ticker, pipelines.PRICES_READ_TICKER_SQL),
    ("union_tickers", jobs.union_tickers, pipelines.UNION_TICKERS_SQL),
    ("statement_stream_latest", jobs.statement_stream_latest, streams.STATEMENT_STREAM_LATEST_SQL),
    ("price_payload_stream", jobs.price_payload_stream, streams.PRICE_PAYLOAD_STREAM_SQL),
    ("payload_arrival_counts", jobs.payload_arrival_counts, streams.PAYLOAD_ARRIVAL_COUNTS_SQL),
    ("quarterly_price_returns", jobs.quarterly_price_returns, panel.QUARTERLY_PRICE_RETURNS_SQL),
    ("panel_coverage", jobs.panel_coverage, panel.PANEL_COVERAGE_SQL),
    ("dividend_yield", jobs.dividend_yield, prices.DIVIDEND_YIELD_SQL),
    ("recovered_indicators", jobs.recovered_indicators, panel.RECOVERED_INDICATORS_SQL),
    ("company_profiles", jobs.company_profiles, profiles.COMPANY_PROFILES_SQL),
    ("readjusted_prices", jobs.readjusted_prices, investing.READJUSTED_PRICES_SQL),
    ("ticker_risk_profile", jobs.ticker_risk_profile, investing.TICKER_RISK_PROFILE_SQL),
    ("value_backtest", jobs.value_backtest, investing.VALUE_BACKTEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, medium_tables, name, job, sql):
    assert_same(job(spark, medium_tables), medium_tables, sql)


ODD_CASES = [c for c in CASES if c[0] in {
    "trusted_accounts", "trusted_tickers", "trusted_shares", "financial_indicators",
    "indicators_with_shares", "price_history_upsert", "company_panel", "restatement_changes",
    "ticker_history", "account_label_variants", "account_tree_rollup", "filing_gaps",
    "recovered_indicators", "company_profiles", "ticker_risk_profile", "value_backtest",
}]


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_duckdb_sql_on_odd_tables(spark, data_dir, name, job, sql):
    odd = f"{data_dir}/odd"
    assert_same(job(spark, odd), odd, sql)
