"""Statement lines as known over time, against the trusted lines of everything known by then."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.helpers import bag
from tickerlake import jobs, schemas, tables
from tickerlake.plans import filings
from tickerlake.sources import archives

ROW = dict.fromkeys(schemas.STATEMENTS.fieldNames())


def _lines(spark, n: int, seed: int):
    """Invented lines of two companies, restated, repeated and with missing versions, that landed on five days."""
    pick = random.Random(seed)
    rows = []
    for _ in range(n):
        kind = pick.choice(["DRE", "BPA"])
        rows.append((*{**ROW, "source_member": f"itr_cia_aberta_{kind}_con_2025.csv", "CNPJ_CIA": pick.choice("AB"), "DT_REFER": dt.date(2025, 3, 31),
                       "VERSAO": pick.choice([1, 2, 3, None]), "CD_CVM": 1, "CD_CONTA": pick.choice("123"), "DS_CONTA": pick.choice(["x", None]),
                       "VL_CONTA": pick.choice([1.0, 2.0, None]), "ESCALA_MOEDA": pick.choice(["MIL", "UNIDADE"]),
                       "DT_INI_EXERC": pick.choice([dt.date(2025, 1, 1), None]) if kind == "DRE" else None}.values(), dt.datetime(2025, 5, pick.randint(1, 5))))
    return spark.createDataFrame(rows, T.StructType([*schemas.STATEMENTS.fields, T.StructField("modified", T.TimestampNTZType())]))


def _check(history, statements, landed):
    found = history.collect()
    moments = sorted(r[0] for r in landed.select("modified").distinct().collect())
    for moment in [dt.datetime(1900, 1, 1), *moments]:
        by_then = statements.unionByName(landed.where(F.col("modified") <= F.lit(moment)).drop("modified"))
        assert bag(filings.known_on(history, F.lit(moment)).collect()) == bag(filings.trusted_accounts(by_then).collect())
    for r in found:
        assert r.KNOWN_TO is None or r.KNOWN_FROM is None or r.KNOWN_FROM < r.KNOWN_TO
    lines = defaultdict(list)
    for r in sorted(found, key=lambda r: r.KNOWN_FROM or dt.datetime.min):
        lines[r.statement, r.CNPJ, r.DT_REFER, r.CD_CONTA].append(r)
    for states in lines.values():
        for one, other in zip(states, states[1:]):
            assert one.KNOWN_TO < other.KNOWN_FROM or one[3:7] != other[3:7]


def test_a_late_restatement_is_not_known_before_it_lands(spark):
    for seed in (1, 2):
        rows = _lines(spark, 120, seed)
        first = rows.where("modified = TIMESTAMP_NTZ '2025-05-01'").drop("modified")
        landed = rows.where("modified > TIMESTAMP_NTZ '2025-05-01'")
        _check(filings.statements_as_known(first, landed), first, landed)


def test_landed_archives_give_the_history_of_the_tables(spark, small_tables):
    landed = archives.read_filings(tables.load(spark, small_tables, tables.ARCHIVES), "itr", ["BPA", "BPP", "DRE"], schemas.STATEMENTS, with_time=True)
    history = jobs.statements_as_known(spark, small_tables).persist()
    _check(history, tables.load(spark, small_tables, tables.STATEMENTS), landed.persist())
    assert history.where("KNOWN_TO IS NOT NULL").count() > 0
