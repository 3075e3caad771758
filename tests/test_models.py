"""Approximate and model queries checked by their stated tolerances and laws."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from tests.test_operators import _union_find
from tickerlake import jobs, tables
from tickerlake.plans.models import company_clusters, price_direction_model


def test_quartiles_within_rank_tolerance(spark, medium_tables):
    hist = jobs.price_history_upsert(spark, medium_tables)
    from tickerlake.plans.prices import label_next_quarter

    groups = {}
    for r in label_next_quarter(hist).where("adjusted_close IS NOT NULL").select(
            "STOCK", "YEAR", "QUARTER", "adjusted_close").collect():
        groups.setdefault((r.STOCK, r.YEAR, r.QUARTER), []).append(r.adjusted_close)
    got = {(r.STOCK, r.YEAR, r.QUARTER): r for r in jobs.approx_quarterly_price_quantiles(spark, medium_tables).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r.N == n
        tol = max(1.0, 0.01 * n)
        for p, v in ((0.25, r.P25), (0.5, r.P50), (0.75, r.P75)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= tol + 1e-9


def test_distinct_accounts_and_top_labels_are_exact(spark, medium_tables):
    raw = tables.load(spark, medium_tables, tables.STATEMENTS)
    codes = {}
    for r in raw.select("CNPJ_CIA", "CD_CONTA").collect():
        codes.setdefault(r.CNPJ_CIA, set())
        if r.CD_CONTA is not None:
            codes[r.CNPJ_CIA].add(r.CD_CONTA)
    exact = {k: len(v) for k, v in codes.items()}
    got = {r.CNPJ_CIA: r.N_CODES for r in jobs.approx_distinct_accounts(spark, medium_tables).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.05 * exact[k] and (exact[k] >= 100 or v == exact[k])


def test_revenue_forecast_beats_naive(spark, data_dir):
    for sf in ("sf0.001", "sf0.01", "sf0.1"):
        d = f"{data_dir}/{sf}"
        ind = jobs.financial_indicators(spark, d).where("RECEITA IS NOT NULL").collect()
        hist = {}
        for r in ind:
            hist.setdefault((r.CNPJ, r.CD_CVM), []).append((r.DT_REFER, r.RECEITA))
        got = jobs.revenue_forecast(spark, d).collect()
        model, naive = [], []
        for r in got:
            earlier = sorted(x for x in hist[(r.CNPJ, r.CD_CVM)] if str(x[0]) < "2024-09-30")
            assert len(earlier) >= 8
            model.append(abs(r.FORECAST - r.ACTUAL) / abs(r.ACTUAL))
            naive.append(abs(earlier[-1][1] - r.ACTUAL) / abs(r.ACTUAL))
        assert got, sf
        assert statistics.median(model) <= statistics.median(naive), sf


def test_identity_components_match_union_find(spark, medium_tables):
    raw = tables.load(spark, medium_tables, tables.STATEMENTS).select("CNPJ_CIA", "CD_CVM").distinct().collect()
    sec = tables.load(spark, medium_tables, tables.SECURITIES).select("CNPJ_Companhia", "Codigo_Negociacao").collect()
    nodes, edges = set(), []
    for r in raw:
        nodes |= {"C:" + r.CNPJ_CIA, f"V:{r.CD_CVM}"}
        edges.append(("C:" + r.CNPJ_CIA, f"V:{r.CD_CVM}"))
    for r in sec:
        nodes.add("C:" + r.CNPJ_Companhia)
        code = (r.Codigo_Negociacao or "").strip(" ").upper()
        if 5 <= len(code) <= 6:
            nodes.add("T:" + code[:4])
            edges.append(("C:" + r.CNPJ_Companhia, "T:" + code[:4]))
    comp = _union_find(sorted(nodes), edges)
    sizes = {}
    for n, c in comp.items():
        if n.startswith("C:"):
            sizes[c] = sizes.get(c, 0) + 1
    expected = {n[2:]: (comp[n][2:], sizes[comp[n]]) for n in comp if n.startswith("C:")}
    got = {r.CNPJ: (r.COMPONENT, r.N_CNPJ) for r in jobs.company_identity_components(spark, medium_tables).collect()}
    assert got == expected


def test_clusters_scores_and_direction_are_well_formed(spark, data_dir):
    d = f"{data_dir}/sf0.1"
    clusters = jobs.company_clusters(spark, d).collect()
    assert clusters and all(r.CLUSTER is not None and r.DISTANCE >= 0 for r in clusters)
    scores = jobs.filing_anomaly_scores(spark, d)
    assert scores.count() == jobs.financial_indicators(spark, d).count()
    assert all(r.SCORE is None or (r.SCORE >= 0 and not math.isnan(r.SCORE)) for r in scores.collect())
    pred = jobs.price_direction_model(spark, d).collect()
    test = [r for r in pred if r.SPLIT == "test"]
    assert test and all(0.0 <= r.P_UP <= 1.0 for r in pred)


def test_one_company_is_one_cluster_and_two_tickers_give_no_repeats(spark, small_tables):
    indicators = jobs.financial_indicators(spark, small_tables)
    company = indicators.first().CNPJ
    found = company_clusters(indicators.where(indicators.CNPJ == company)).collect()
    assert [(r.CNPJ, r.CLUSTER, r.DISTANCE) for r in found] == [(company, 0, 0.0)]
    rows = price_direction_model(jobs.company_panel(spark, small_tables)).select("STOCK", "YEAR", "QUARTER")
    assert rows.count() == rows.distinct().count()


def test_planted_groups_are_found_whatever_the_number_of_companies(spark):
    columns = "CNPJ string, CD_CVM long, DT_REFER date, RECEITA double, LUCRO double, ATIVO_TOTAL double, ATIVO_CIRCULANTE double, PASSIVO_CIRCULANTE double, PATRIMONIO_LIQUIDO double"
    # Three invented kinds of company: indebted, rich in cash, and large with thin margins.
    kinds = [(100.0, 5.0, 1e3, 400.0, 900.0, 50.0), (100.0, 40.0, 1e3, 900.0, 100.0, 800.0), (1e6, 10.0, 1e7, 5e6, 4e6, 3e6)]
    for n in (1, 2, 3, 30):
        rows = [(str(i), i, dt.date(2020, 3, 31), *(v * (1 + i / 1000) for v in kinds[i % 3])) for i in range(n)]
        found = {r.CNPJ: r.CLUSTER for r in company_clusters(spark.createDataFrame(rows, columns), k=3).collect()}
        groups = {frozenset(c for c in found if found[c] == cluster) for cluster in found.values()}
        assert groups == {frozenset(str(i) for i in range(kind, n, 3)) for kind in range(min(n, 3))}
