"""Amounts and labels worked out from other filings, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from tickerlake import jobs, schemas, tables
from tickerlake.plans import balance, panel


def _agree(a, b):
    return abs(a - b) <= 0.001 * max(abs(a), abs(b))


def plain_fill(rows):
    """FILLED of every null account of every sheet, rule by rule."""
    sheets = defaultdict(dict)
    for r in rows:
        if "_con_" in r.source_member and ("_BPA_" in r.source_member or "_BPP_" in r.source_member):
            sheet = sheets[r.CNPJ_CIA, r.DT_REFER, r.VERSAO, r.ORDEM_EXERC]
            old = sheet.get(r.CD_CONTA)
            sheet[r.CD_CONTA] = r.VL_CONTA if old is None else old if r.VL_CONTA is None else max(old, r.VL_CONTA)
    rules, tally = {}, defaultdict(list)
    for key, sheet in sheets.items():
        parts = defaultdict(list)
        for code in sheet:
            if "." in code:
                parts[code.rsplit(".", 1)[0]].append(code)
        rules[key] = {c: p for c, p in parts.items() if c in sheet} | ({"=": ["2"]} if {"1", "2"} <= sheet.keys() else {})
        for total, p in rules[key].items():
            values = [sheet["1" if total == "=" else total], *(sheet[c] for c in p)]
            if None not in values:
                tally[key[0], total].append(_agree(values[0], sum(values[1:])))
    found = {}
    for key, sheet in sheets.items():
        null = [c for c, v in sheet.items() if v is None]
        while True:
            given = defaultdict(list)
            for total, p in rules[key].items():
                held, head = tally[key[0], total], "1" if total == "=" else total
                empty = [c for c in [head, *p] if sheet[c] is None]
                if held and 2 * sum(held) > len(held) and len(empty) == 1:
                    known = sum(sheet[c] for c in p if sheet[c] is not None)
                    given[empty[0]].append(known if empty[0] == head else sheet[head] - known)
            new = {c: sum(v) / len(v) for c, v in given.items() if all(_agree(a, b) for a in v for b in v)}
            if not new:
                break
            sheet.update(new)
        found |= {(*key, c): sheet[c] for c in null}
    return found


def _compare(rows, expected):
    found = {tuple(r)[:5]: r.FILLED for r in rows}
    assert len(found) == len(rows) and found.keys() == expected.keys()
    for key, value in expected.items():
        assert found[key] == (None if value is None else pytest.approx(value, rel=1e-9, abs=1e-6)), key


def test_totals_and_parts_fill_each_other(spark):
    pick, rows = random.Random(3), []
    none = dict.fromkeys(schemas.STATEMENTS.fieldNames())
    for company in "AB":
        for quarter in range(12):
            leaves = {f"{s}.{i}.{j}": float(pick.randint(1, 900)) for s in "12" for i in "12" for j in "123"}
            leaves["2.2.3"] += sum(v for c, v in leaves.items() if c[0] == "1") - sum(v for c, v in leaves.items() if c[0] == "2")
            sheet = {code: sum(v for c, v in leaves.items() if c.startswith(code)) for code in ["1", "2", "1.1", "1.2", "2.1", "2.2"]} | leaves
            if company == "B" and quarter % 2:
                sheet["1.1"] += 50  # a rule that holds in half of the sheets does not count
            for code in pick.sample(sorted(sheet), pick.choice([0, 0, 1, 2, 4])):
                sheet[code] = None
            for code, value in sheet.items():
                for _ in range(pick.choice([1, 1, 2])):
                    rows.append(tuple((none | {"source_member": f"itr_cia_aberta_{'BPA' if code[0] == '1' else 'BPP'}_con_2020.csv", "CNPJ_CIA": company,
                                               "DT_REFER": dt.date(2020, 1, quarter + 1), "VERSAO": None if quarter == 3 else 1, "CD_CONTA": code, "VL_CONTA": value}).values()))
    given = spark.createDataFrame(rows, schemas.STATEMENTS)
    expected = plain_fill(given.collect())
    assert sum(v is not None for v in expected.values()) > 10 and None in expected.values()
    _compare(balance.filled_balance_sheets(given).collect(), expected)


def test_filed_balance_sheets(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        rows = tables.load(spark, f"{data_dir}/{folder}", tables.STATEMENTS).collect()
        _compare(jobs.filled_balance_sheets(spark, f"{data_dir}/{folder}").collect(), plain_fill(rows))


def test_label_candidates_are_those_of_all_pairs(spark, data_dir):
    grams = lambda t: {t[i : i + 3] for i in range(len(t) - 2)}
    for folder, threshold in (("sf0.001", 0.5), ("odd", 0.2)):
        accounts = jobs.trusted_accounts(spark, f"{data_dir}/{folder}").persist()
        known = {(r.CNPJ, r.CD_CVM, r.DT_REFER): r for r in panel.financial_indicators(accounts).collect()}
        tidy = lambda t: t.strip(" \t\n\r\v\f ").lower()
        rows, gaps, best = Counter(), defaultdict(set), {}
        for r in accounts.collect():
            for rule in panel.LABEL_RULES:
                if r.statement == rule.statement and r.DS_CONTA is not None and tidy(r.DS_CONTA) not in rule.values:
                    label = tidy(unicodedata.normalize("NFC", r.DS_CONTA))
                    best[rule.tag, label] = max(len(grams(label) & grams(v)) / max(1, len(grams(label) | grams(v))) for v in rule.values)
                    rows[rule.tag, label] += 1
                    filing = known.get((r.CNPJ, r.CD_CVM, r.DT_REFER))
                    if filing is None or filing[rule.tag] is None:
                        gaps[rule.tag, label].add((r.CNPJ, r.CD_CVM, r.DT_REFER))
        found = panel.indicator_label_candidates(accounts, threshold).collect()
        assert {(r.INDICATOR, r.LABEL): (round(r.SIMILARITY, 9), r.N_ROWS, r.N_GAPS) for r in found} == {
            k: (round(s, 9), rows[k], len(gaps[k])) for k, s in best.items() if s >= threshold}
        assert found
