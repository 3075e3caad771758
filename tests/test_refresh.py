"""The stored panel, brought up to date, against a panel built from everything at once."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from tickerlake import jobs, schemas, tables
from tickerlake.plans import filings, investing, panel, pipelines, prices, refresh
from tickerlake.operators.selection import values_at_ranks


def _panel(spark, given, archives, payloads):
    raw = [pipelines.raw_with_archives(t, archives, k, r, s) for t, (k, r, s) in zip(given, pipelines.ARCHIVE_REPORTS.values())]
    accounts = filings.trusted_accounts(raw[0]).persist()
    active = filings.active_companies(accounts, filings.trusted_tickers(raw[1])).persist()
    with_shares = panel.indicators_with_shares(panel.financial_indicators(accounts), filings.trusted_shares(raw[2]))
    return bag(panel.company_panel(active, with_shares, prices.quarterly_median_price(prices.trusted_prices(payloads, active))).select(*refresh.PANEL.fieldNames()).collect())


def test_a_refreshed_panel_equals_a_new_one(spark, small_tables, scratch):
    given = [tables.load(spark, small_tables, t) for t in (tables.STATEMENTS, tables.SECURITIES, tables.CAPITAL)]
    archives, payloads = tables.load(spark, small_tables, tables.ARCHIVES), tables.load(spark, small_tables, tables.PAYLOADS)
    since = F.lit(dt.datetime(2025, 6, 1))
    early = archives.where(F.col("modified") < since), payloads.where(F.col("fetched_at") < since)
    stored = lambda: bag(refresh.read_panel(spark, scratch).collect())

    refresh.refresh_panel(spark, scratch, *given, *early)
    before = stored()
    assert before == _panel(spark, given, *early)
    changes = refresh.refresh_panel(spark, scratch, *given, archives, payloads).collect()
    after = stored()
    assert after == _panel(spark, given, archives, payloads) != before
    count = lambda kind: bag(tuple(r)[1:] for r in changes if r.CHANGE == kind)
    assert (count("added"), count("removed")) == (after - before, before - after)
    assert refresh.refresh_panel(spark, scratch, *given, archives, payloads).isEmpty()

    # A payload of one ticker leaves the stored rows of every other company where they are.
    slots = refresh.panel_table(spark, scratch).state()[1]
    ticker, owner = next((r.STOCK, r.CNPJ) for r in refresh.read_panel(spark, scratch).collect())
    late = payloads.where(F.upper("path").contains(ticker)).limit(1).withColumns({"path": F.lit(f"landing/z/stock_price_{ticker}.json"), "fetched_at": F.lit(dt.datetime(2025, 1, 1))})
    refresh.refresh_panel(spark, scratch, *given, archives, payloads.unionByName(late))
    now = refresh.panel_table(spark, scratch).state()[1]
    assert {c for c in now if now[c] != slots.get(c)} == {owner} and len(now) > 1


def test_payload_medians_parse_each_payload_once_and_store_no_bars(spark):
    bar = {f: "1" for f, _ in schemas.BAR_FIELDS}
    close = lambda value: bar | {refresh.ADJUSTED_CLOSE: value}
    # Made-up payloads: two quarters and a day before the first year, no bars, no series, a bad value, no ticker.
    series = {"stock_price_a3": {"2024-01-02": close("1"), "2024-01-03": close("4"), "2024-04-01": close("9"), "2009-12-31": close("5")},
              "stock_price_b3": {}, "stock_price_c3": None, "stock_price_d3": {"2024-01-02": bar, "2024-01-03": close("n/a")}, "other": {"2024-01-02": bar}}
    rows = [(f"landing/{name}.json", dt.datetime(2025, 1, 1), json.dumps({schemas.SERIES_KEY: s})) for name, s in series.items()]
    medians = refresh.payload_medians(spark.createDataFrame(rows, "path string, fetched_at timestamp_ntz, payload string"))
    found = {r.STOCK: sorted(tuple(m) for m in r.medians or []) for r in medians.collect()}
    assert found == {"A3": [(2024, 2, 2.5), (2024, 3, 9.0)], "B3": [], "C3": []}
    plan = medians._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_values_at_ranks(spark):
    rows = [(g, v) for g, values in {"a": [5.0, -1.0, 5.0, 5.0], None: [float(i % 700) ** 3 for i in range(5000)], "one": [0.1], "wide": [1e-300, -1e300, 0.0, 1e300, 3.0]}.items() for v in values]
    frame = spark.createDataFrame([*rows, ("none", None)], "g string, v double")
    found = {r.g: tuple(r)[1:] for r in values_at_ranks(frame, ["g"], "v", {"first": lambda n: F.lit(1), "middle": lambda n: F.ceil(n / 2), "last": lambda n: n}).collect()}
    for g in {g for g, _ in rows}:
        values = sorted(v for k, v in rows if k == g)
        assert found.pop(g) == (len(values), values[0], values[(len(values) + 1) // 2 - 1], values[-1])
    assert not found


def test_segment_quantiles(spark, medium_tables):
    bars, active = jobs.readjusted_prices(spark, medium_tables).persist(), jobs.active_companies(spark, medium_tables).persist()
    groups, last = {}, {}
    segments = {(r.STOCK.upper(), r.SEGMENTO) for r in active.collect()}
    for r in sorted(bars.where("ADJ_CLOSE > 0").collect(), key=lambda r: (r.STOCK, r.date)):
        if r.STOCK in last:
            for stock, segment in segments:
                if stock == r.STOCK:
                    groups.setdefault((segment, r.date.year), []).append(r.ADJ_CLOSE / last[r.STOCK] - 1)
        last[r.STOCK] = r.ADJ_CLOSE
    found = {(r.SEGMENTO, r.YEAR): tuple(r)[2:] for r in investing.segment_return_quantiles(bars, active).collect()}
    assert found.keys() == groups.keys()
    for key, values in groups.items():
        n, v = len(values), sorted(values)
        assert found[key] == pytest.approx((n, (v[(n - 1) // 2] + v[n // 2]) / 2, v[-(-n // 20) - 1], v[-(-n // 100) - 1]), rel=1e-12)


def test_fetch_status(spark):
    bar = {f: "1" for f, _ in schemas.BAR_FIELDS}
    def payload(ticker, day, *dates, **more):
        series = {d: bar | more for d in dates}
        return f"landing/{day}/stock_price_{ticker}.json", dt.datetime(2025, 1, day), json.dumps({schemas.SERIES_KEY: series})

    landed = [
        payload("good3", 1, "2024-01-02", "2024-01-03"), payload("good3", 2, "2024-01-01"), payload("cut4", 1, "2024-01-01"), payload("CUT4", 2, "2024-01-05"),
        payload("bad3", 1, "2024-01-01"), payload("bad3", 2, "2024-01-02", **{schemas.BAR_FIELDS[0][0]: "n/a"}), payload("void3", 1),
        ("landing/3/stock_price_void3.json", dt.datetime(2025, 1, 3), '{"Note": "limit"}'), payload("other3", 1, "no date"),
    ]
    frame = spark.createDataFrame(landed, "path string, fetched_at timestamp_ntz, payload string")
    from tickerlake.sources.payloads import parse_payloads

    summary = prices.fetch_summary(parse_payloads(frame))
    listed = spark.createDataFrame([("GOOD3",), ("CUT4",), ("BAD3",), ("VOID3",), ("NEW3",)], "STOCK string")
    found = {r.STOCK: (r.STATUS, r.LAST_FETCH and r.LAST_FETCH.day, r.LAST_GOOD and r.LAST_GOOD.day, r.FIRST_DATE and r.FIRST_DATE.day, r.LAST_DATE and r.LAST_DATE.day, r.N_MALFORMED)
             for r in prices.price_fetch_status(summary, listed).collect()}
    assert found == {"GOOD3": ("good", 2, 2, 1, 3, 0), "CUT4": ("truncated", 2, 2, 1, 5, 0), "BAD3": ("malformed", 2, 1, 1, 1, 1),
                     "VOID3": ("empty", 3, None, None, None, 0), "NEW3": ("missing", None, None, None, None, 0)}
