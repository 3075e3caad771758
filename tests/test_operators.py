"""Generic operators against brute-force versions and stated laws."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerlake.functions.calendar import next_quarter
from tickerlake.functions.text import normalize_label
from tickerlake.operators.components import connected_components
from tickerlake.operators.fill import fill_both_ways, forward_fill
from tickerlake.operators.latest import latest_per_key
from tickerlake.operators.pivot import pivot_exact
from tickerlake.plans.analytics import account_coverage, account_tree_rollup
from tickerlake.plans.prices import quarterly_median_price

ROW = st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 3)),
                st.one_of(st.none(), st.sampled_from(["x", "y", "z"])))


def _brute_latest(rows):
    """Per key, the row with the greatest (v, s), each descending with nulls last."""
    best = {}
    for k, v, s in rows:
        rank = ((v is not None, v if v is not None else 0), (s is not None, s or ""))
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (k, v, s))
    return sorted((r for _, r in best.values()), key=repr)


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=30), st.integers(1, 4))
def test_latest_per_key_matches_brute_force_whatever_the_order(spark, rows, parts):
    shuffled = rows[:]
    random.Random(len(rows)).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "k string, v int, s string").repartition(parts)
    got = sorted((tuple(r) for r in latest_per_key(df, ["k"], ["v", "s"]).collect()), key=repr)
    assert got == _brute_latest(rows)


def test_latest_per_key_require_drops_null_winners(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "k string, v int")
    assert [tuple(r) for r in latest_per_key(df, ["k"], ["v"], require=["v"]).collect()] == [("b", 1)]


def test_fills_forward_then_backward(spark):
    rows = [("c", dt.date(2020, m, 1), v) for m, v in zip(range(1, 6), [None, 10, None, 20, None])]
    rows += [("d", dt.date(2020, 1, 1), None)]
    df = spark.createDataFrame(rows, "CNPJ string, DT_REFER date, TOTAL_STOCKS long").withColumn("CD_CVM", F.lit(1))
    out = fill_both_ways(df, "TOTAL_STOCKS", ["CNPJ"], ["DT_REFER", "CD_CVM"])
    got = [r.TOTAL_STOCKS for r in out.orderBy("CNPJ", "DT_REFER").collect()]
    assert got == [10, 10, 10, 20, 20, None]
    fwd = [r.TOTAL_STOCKS for r in forward_fill(df, "TOTAL_STOCKS", ["CNPJ"], ["DT_REFER", "CD_CVM"])
           .orderBy("CNPJ", "DT_REFER").collect()]
    assert fwd == [None, 10, 10, 20, 20, None]


def test_pivot_exact_merges_equal_values_and_fails_on_conflict(spark):
    df = spark.createDataFrame([("k", "A", 1.0), ("k", "A", 1.0), ("k", "B", 2.0)], "k string, n string, v double")
    row = pivot_exact(df, ["k"], "n", "v", ["A", "B", "C"]).collect()[0]
    assert (row.A, row.B, row.C) == (1.0, 2.0, None)
    bad = spark.createDataFrame([("k", "A", 1.0), ("k", "A", 3.0)], "k string, n string, v double")
    with pytest.raises(Exception, match="different values"):
        pivot_exact(bad, ["k"], "n", "v", ["A"]).collect()
    assert pivot_exact(bad, ["k"], "n", "v", ["A"], on_conflict="max").collect()[0].A == 3.0


def test_normalize_label_strips_unicode_space_and_keeps_accents(spark):
    df = spark.createDataFrame([(" \tPatrimônio Líquido Consolidado  ",), ("X  Y",)], "s string")
    got = [r.n for r in df.select(normalize_label("s").alias("n")).collect()]
    assert got == ["patrimônio líquido consolidado", "x  y"]


def test_next_quarter_and_exact_median(spark):
    rows = [("T", dt.date(2022, 10, 3), 1.0), ("T", dt.date(2022, 11, 1), 2.0),
            ("T", dt.date(2022, 12, 30), 4.0), ("T", dt.date(2022, 12, 31), 10.0), ("T", dt.date(2022, 12, 29), None)]
    df = spark.createDataFrame(rows, "STOCK string, date date, adjusted_close double")
    got = [tuple(r) for r in quarterly_median_price(df).collect()]
    assert got == [("T", 2023, 1, 3.0)]
    y, q = next_quarter(F.lit(dt.date(2023, 9, 30)))
    assert tuple(spark.range(1).select(y, q).first()) == (2023, 4)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:02d}" for i in range(40)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(30)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    ).collect()
    assert {r.node: r.component for r in got} == _union_find(nodes, edges)


def test_account_tree_rollup_sums_leaves_only(spark):
    rows = [("bpa", "C", dt.date(2024, 3, 31), code, v) for code, v in
            [("1", 100.0), ("1.01", 60.0), ("1.01.01", 25.0), ("1.01.02", None), ("1.02", 40.0), ("1.010", 7.0)]]
    df = spark.createDataFrame(rows, "statement string, CNPJ string, DT_REFER date, CD_CONTA string, VL_CONTA double")
    got = {r.CD_CONTA: (r.LEAF_SUM, r.N_LEAVES, r.DEPTH) for r in account_tree_rollup(df).collect()}
    assert got == {"1": (72.0, 4, 1), "1.01": (25.0, 2, 2)}


def test_account_coverage_counts_per_year_with_empty_cells_for_absent_codes(spark):
    rows = [("m_DRE_con_", "C", dt.date(2020, 3, 31), "3.01"), ("m_DRE_con_", "C", dt.date(2020, 6, 30), "3.01"),
            ("m_DRE_con_", "C", dt.date(2020, 6, 30), "3.01"), ("m_DRE_ind_", "C", dt.date(2020, 6, 30), "3.03"),
            ("m_DRE_con_", "C", dt.date(2021, 3, 31), "3,02"), ("m_BPA_con_", "C", dt.date(2021, 3, 31), "1"),
            ("m_DRE_con_", "D", dt.date(2021, 3, 31), "3.01")]
    df = spark.createDataFrame(rows, "source_member string, CNPJ_CIA string, DT_REFER date, CD_CONTA string")
    assert [tuple(r) for r in account_coverage(df, "C").collect()] == [(0, 'YEAR,"3,02",3.01'), (1, "2020,,2"), (2, "2021,1,")]
    assert [tuple(r) for r in account_coverage(df, "none").collect()] == [(0, "YEAR")]


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(1000).selectExpr("id AS src", "id + 1 AS dst")
    got = connected_components(spark.range(1002).withColumnRenamed("id", "node"), edges).collect()
    assert {r.node: r.component for r in got} == {i: 0 if i <= 1000 else i for i in range(1002)}


def test_sort_rows_puts_nulls_first(spark):
    from tickerlake.operators.sort import sort_rows

    df = spark.createDataFrame([(2,), (None,), (1,)], "k int")
    assert [r.k for r in sort_rows(df, "k").collect()] == [None, 1, 2]


@pytest.mark.parametrize("name", ["trusted_accounts", "financial_indicators", "indicators_with_shares",
                                  "price_history_upsert", "restatement_changes"])
def test_results_do_not_depend_on_partition_count(spark, small_tables, name):
    from tests.helpers import bag
    from tickerlake import jobs

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = bag(getattr(jobs, name)(spark, small_tables).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = bag(getattr(jobs, name)(spark, small_tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_ranks_inside_a_group_that_spans_many_ranges(spark):
    from pyspark.sql import functions as F

    from tickerlake.operators.rank import rank_within

    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, "hot").otherwise("cold").alias("g"), (F.col("id") * 7919 % 5000).alias("v"))
    found = rank_within(rows.repartition(8), ["g"], [F.desc("v")]).collect()
    for g in ("hot", "cold"):
        group = sorted((r for r in found if r.g == g), key=lambda r: -r.v)
        assert [r.RANK for r in group] == list(range(1, len(group) + 1))
        assert {r.SIZE for r in group} == {len(group)}
