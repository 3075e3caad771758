"""What keeps the work on large tables small: narrow shuffles, bounded tasks, no repeated comparisons."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from tickerlake.plans import analytics, panel, pipelines
from tickerlake.schemas import STATEMENTS
from tickerlake.sources import archives, lake


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("most", [0, 100])
def test_distinct_rows(spark, monkeypatch, most):
    monkeypatch.setattr(lake, "MOST_REPEATED", most)
    rows = [(None, "a", 0.0), ("a", None, 0.0), ("a", None, -0.0), ("b", "c", 1.5), ("b", "c", 1.5), ("d", "e", None)]
    found = lake.distinct_rows(spark.createDataFrame(rows, "x string, y string, z double").repartition(3))
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, {rows[0], rows[1], rows[3], rows[5]}))


def test_row_changes_shuffle_hashes_only(spark):
    make = lambda rows: spark.createDataFrame(rows, "x string, y string")
    before, after = make([(None, "a"), ("b", "c"), ("b", "c"), ("d", "e")]), make([("a", None), ("b", "c"), ("d", "e")])
    changes = pipelines._row_changes(before, after, "raw", "t")
    assert [tuple(r) for r in changes.collect()] == [("raw", "t", 4, 3, 1, 2)]
    exchanges = [line for line in executed(changes).splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("x#" in line or "y#" in line for line in exchanges)


def test_restatements_of_large_tables_take_more_tasks(spark, monkeypatch):
    blank = dict.fromkeys(STATEMENTS.fieldNames())
    rows = [{**blank, "source_member": "itr_cia_aberta_BPA_con_2020.csv", "CNPJ_CIA": str(i // 2), "VERSAO": i % 2, "VL_CONTA": float(i)} for i in range(40)]
    lines = spark.createDataFrame([tuple(r.values()) for r in rows], STATEMENTS)
    assert "REPARTITION_BY_NUM" not in executed(analytics.restatement_changes(lines))
    monkeypatch.setattr(analytics, "TASK_ROWS", 1)
    changes = analytics.restatement_changes(lines)
    assert "REPARTITION_BY_NUM" in executed(changes) and changes.count() == 20


def test_only_different_descriptions_are_compared(spark):
    rows = [("dre", None, str(i), i, "3.11", "Lucro ou Prejuízo do Período", 1.0) for i in range(5)]
    accounts = spark.createDataFrame(rows, "statement string, DT_REFER date, CNPJ string, CD_CVM long, CD_CONTA string, DS_CONTA string, VL_CONTA double")
    plan = panel.indicator_label_candidates(accounts)._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("ArrowEvalPython") :].splitlines()
    leaf = next(line for line in below if "LogicalRDD" in line or "Relation" in line)
    assert "DS_CONTA" in leaf and "VL_CONTA" not in leaf


def test_lines_of_one_archive_are_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_BYTES", 200)
    # Made-up share counts; a blank line and one without an end must keep their numbers.
    rows = ["CNPJ_Companhia;Versao", *[f'"{i};x";{i}' for i in range(300)], "", "last;7"]
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("fre_cia_aberta_capital_social_2025.csv", "\r\n".join(rows).encode("iso-8859-1"))
    landed = spark.createDataFrame([("a/fre_2025.zip", dt.datetime(2025, 1, 1), packed.getvalue())], "path string, modified timestamp_ntz, content binary")
    lines = archives.member_lines(landed, "CAPITAL_SOCIAL", "fre", columns=["Versao", "none", "CNPJ_Companhia"])
    found = lines.withColumn("task", F.spark_partition_id()).collect()
    assert [r.line for r in sorted(found, key=lambda r: r.line_no)] == rows and sorted(r.line_no for r in found) == list(range(len(rows)))
    assert {r.line_no: r.fields for r in found}[300] == ["299", None, "299;x"]
    assert "Exchange hashpartitioning(path" in executed(lines)


def test_distinct_rows_are_not_copied_first(spark, scratch):
    spark.range(20).selectExpr("id % 15 AS x").write.parquet(f"{scratch}/rows")
    found = lake.distinct_rows(spark.read.parquet(f"{scratch}/rows"))
    assert sorted(r.x for r in found.collect()) == list(range(15))
    assert {f.rsplit("/", 2)[1] for f in found.inputFiles()} == {"rows"} and all(scratch in f for f in found.inputFiles())


def test_fingerprints_add_up_the_hashes(spark):
    rows = spark.range(5000).selectExpr("id", "cast(id AS string) AS s")
    total = rows.agg(F.sum(F.xxhash64("id", "s").cast("decimal(38,0)"))).first()[0]
    assert lake.fingerprint(rows, rows.where("id < 0")) == f"5000:{total} 0:0"
