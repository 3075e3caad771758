"""Physical-plan checks: the work stays JVM-side, partitioned, and pruned at the scan."""

from __future__ import annotations

import datetime as dt

import pytest

from tickerlake import jobs
from tickerlake.plans.prices import min_year_filter


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["company_panel", "trusted_accounts", "financial_indicators",
                                  "indicators_with_shares", "restatement_changes", "account_tree_rollup",
                                  "price_history_upsert", "ticker_history", "daily_returns"])
def test_no_python_stage_and_no_single_partition_exchange(spark, small_tables, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node
    assert "SinglePartition" not in plan


def test_min_year_predicate_reaches_the_parquet_scan(spark, scratch):
    rows = [("T", dt.date(2009, 12, 31), 1.0), ("T", dt.date(2010, 1, 1), 2.0)]
    spark.createDataFrame(rows, "STOCK string, date date, close double").write.parquet(f"{scratch}/bars")
    df = min_year_filter(spark.read.parquet(f"{scratch}/bars"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2010-01-01)]" in plan
    assert [str(r.date) for r in df.collect()] == ["2010-01-01"]


def test_panel_scan_reads_only_needed_columns(spark, small_tables):
    plan = _plan(jobs.financial_indicators(spark, small_tables))
    assert "DENOM_CIA" not in plan and "GRUPO_DFP" not in plan and "ST_CONTA_FIXA" not in plan


def test_hot_company_is_combined_before_the_shuffle(spark):
    """One company files a third of the rows, each key many times (rows made up for the test)."""
    from pyspark.sql import functions as F

    from tickerlake import schemas
    from tickerlake.plans import filings

    n = 3000
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("C"), (F.col("id") % 97).cast("string")))
        .alias("CNPJ_CIA"),
        (F.col("id") % 7).alias("k"), (F.col("id") % 5 + 1).alias("VERSAO"), F.col("id").cast("double").alias("VL_CONTA"),
    )
    raw = base.select(
        F.lit("itr_cia_aberta_BPA_con_2024.csv").alias("source_member"), "CNPJ_CIA",
        F.lit(dt.date(2024, 3, 31)).alias("DT_REFER"), "VERSAO", F.lit(None).cast("string").alias("DENOM_CIA"),
        F.lit(1).cast("bigint").alias("CD_CVM"), F.lit(None).cast("string").alias("GRUPO_DFP"),
        F.lit("REAL").alias("MOEDA"), F.lit("UNIDADE").alias("ESCALA_MOEDA"), F.lit("ÚLTIMO").alias("ORDEM_EXERC"),
        F.lit(None).cast("date").alias("DT_INI_EXERC"), F.lit(None).cast("date").alias("DT_FIM_EXERC"),
        F.concat(F.lit("1."), F.col("k").cast("string")).alias("CD_CONTA"), F.lit("Conta").alias("DS_CONTA"),
        "VL_CONTA", F.lit("S").alias("ST_CONTA_FIXA"),
    ).select(*schemas.STATEMENTS.fieldNames())
    out = filings.trusted_accounts(raw)
    assert "partial_max" in _plan(out)
    best = {}
    for r in base.collect():
        key = (r.CNPJ_CIA, f"1.{r.k}")
        cand = (r.VERSAO, r.VL_CONTA)
        if key not in best or cand > best[key]:
            best[key] = cand
    got = {(r.CNPJ, r.CD_CONTA): r.VL_CONTA for r in out.collect()}
    assert got == {k: v[1] for k, v in best.items()}
