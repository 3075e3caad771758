"""Round trips and edge cases of the listing, archive, payload, lake and CSV code."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.plans import pipelines
from tickerlake.sources import archives, lake, listings, payloads


def _zip(members: list[tuple[str, str]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members:
            zf.writestr(name, text.encode("iso-8859-1"))
    return buf.getvalue()


HEADER = "CNPJ_CIA;DT_REFER;VERSAO;DENOM_CIA;CD_CVM;CD_CONTA;DS_CONTA;VL_CONTA;DT_INI_EXERC"


def _archive_df(spark, members, path="landing/filings/batch_000_0/itr_cia_aberta_2025.zip"):
    return spark.createDataFrame(
        [(path, dt.datetime(2025, 5, 20), _zip(members))], "path string, modified timestamp_ntz, content binary")


def test_read_filings_picks_first_consolidated_member_and_types_by_header(spark):
    good = "\n".join([
        HEADER,
        '01.234.567/0001-95;2025-03-31;1;"Ações; Cia";20000;3.10;Receita;100.5;2025-01-01',
        "01.234.567/0001-95;2025-03-31;2;X;20000;3.1;Receita;n/d;2025-01-01;surplus",
        "01.234.567/0001-95;2025-03-31",
    ]) + "\n"
    members = [("itr_cia_aberta_DRE_ind_2025.csv", HEADER + "\nZ;2025-03-31;1;Z;1;1;Z;1;2025-01-01\n"),
               ("itr_cia_aberta_DRE_con_2025.csv", good),
               ("itr_cia_aberta_DRE_con_2025_b.csv", HEADER + "\nY;2025-03-31;1;Y;1;1;Y;1;2025-01-01\n")]
    rows = archives.read_filings(_archive_df(spark, members), "itr", "DRE", schemas.STATEMENTS).collect()
    assert len(rows) == 3
    assert {r.source_member for r in rows} == {"itr_cia_aberta_DRE_con_2025.csv"}
    first, second, short = sorted(rows, key=lambda r: (r.VERSAO is None, r.VERSAO or 0))
    assert first.DENOM_CIA == "Ações; Cia" and first.CD_CONTA == "3.10" and first.VL_CONTA == 100.5
    assert first.DT_INI_EXERC == dt.date(2025, 1, 1) and first.ST_CONTA_FIXA is None
    assert second.CD_CONTA == "3.1" and second.VL_CONTA is None
    assert short.VERSAO is None and short.CD_CONTA is None and short.DT_REFER == dt.date(2025, 3, 31)


def test_archive_without_matching_member_is_an_error(spark):
    df = _archive_df(spark, [("itr_cia_aberta_DRE_ind_2025.csv", HEADER + "\n")])
    with pytest.raises(Exception, match="no member"):
        archives.read_filings(df, "itr", "DRE", schemas.STATEMENTS).collect()


def test_member_lines_split_at_line_feeds_only(spark):
    text = "h1;h2\r\na;b\n\nlast"
    df = _archive_df(spark, [("itr_cia_aberta_DRE_con_2025.csv", text)])
    rows = archives.archive_member_extract(df, "itr", "DRE").orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(0, "h1;h2"), (1, "a;b"), (2, ""), (3, "last")]


def test_landing_archive_select_by_kind_and_year(spark):
    rows = [("landing/x/fre_cia_aberta_2025.zip", dt.datetime(2025, 1, 1), b"12345"),
            ("landing/x/fre_cia_aberta_2024.zip", dt.datetime(2025, 1, 1), b"1"),
            ("landing/fre/itr_cia_aberta_2025.zip", dt.datetime(2025, 1, 1), b"1")]
    df = spark.createDataFrame(rows, "path string, modified timestamp_ntz, content binary")
    got = archives.landing_archive_select(df, "FRE", "2025").collect()
    assert [(r.path, r.length) for r in got] == [("landing/x/fre_cia_aberta_2025.zip", 5)]
    assert archives.landing_archive_select(df, "fre", "all").count() == 2


PAGE = """<html><body><pre><a href="../">../</a>
<a href="itr_cia_aberta_2023.zip">2023</a> <A HREF='itr_cia_aberta_2021.zip'>2021</A>
<a title="a>b" href=itr_bare_2022.zip>bare</a> <a href="">blank</a> <a name="x"></a>
<a href="?C=M&amp;O=D&amp;k=itr">sort</a> <abbr href="itr_not_a_link.zip">no</abbr>
</pre></body></html>"""


def test_listing_links_quotes_case_entities_and_order(spark):
    pages = spark.createDataFrame([("https://h/itr/", dt.datetime(2024, 1, 1), PAGE)],
                                  "url string, fetched_at timestamp_ntz, html string")
    got = [(r.pos, r.href) for r in listings.listing_links(pages, "ITR").orderBy("pos").collect()]
    assert got == [(1, "itr_cia_aberta_2023.zip"), (2, "itr_cia_aberta_2021.zip"), (3, "itr_bare_2022.zip"),
                   (4, "?C=M&O=D&k=itr")]
    latest = listings.listing_latest(pages, "itr").collect()
    assert [r.href for r in latest] == ["?C=M&O=D&k=itr"]
    man = listings.listing_manifest(pages, "itr", "2021").collect()
    assert [(r.download_url, r.file_name) for r in man] == [
        ("https://h/itr/itr_cia_aberta_2021.zip", "itr_cia_aberta_2021.zip")]


def _payload(series: dict | None) -> str:
    body = {"Meta Data": {"1. Information": "made up for the test"}}
    if series is not None:
        body["Time Series (Daily)"] = series
    return json.dumps(body)


def _bar(close="10.5", **drop):
    b = {"1. open": "10.0", "2. high": "11.0", "3. low": "9.5", "4. close": close,
         "5. adjusted close": "10.25", "6. volume": "1200", "7. dividend amount": "0.0",
         "8. split coefficient": "1.0"}
    for k in drop:
        b.pop(k.replace("_", " "), None)
    return b


def _payload_df(spark, rows):
    return spark.createDataFrame(rows, "path string, fetched_at timestamp_ntz, payload string")


def test_payload_flatten_quarantine_and_no_series(spark):
    t = dt.datetime(2025, 1, 1)
    df = _payload_df(spark, [
        ("p/stock_price_aaaa3.json", t, _payload({"2023-03-31": _bar(), "2009-12-31": _bar()})),
        ("p/stock_price_bbbb3.json", t, _payload(None)),
        ("p/stock_price_cccc3.json", t, _payload({"2023-03-31": _bar(close="None")})),
        ("p/stock_price_dddd3.json", t, _payload({"2023-03-31": {"1. open": "1"}})),
    ])
    bars = payloads.flatten_payloads(df).collect()
    assert sorted((r.STOCK, str(r.date)) for r in bars) == [("AAAA3", "2009-12-31"), ("AAAA3", "2023-03-31")]
    q = payloads.quarantine(payloads.parse_payloads(df)).collect()
    assert sorted(r.STOCK for r in q) == ["CCCC3", "DDDD3"]
    assert all(r.reason for r in q)


def test_partition_overwrite_replaces_only_its_ticker(spark, scratch):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    raw = f"{scratch}/raw"
    first = _payload_df(spark, [
        ("p/stock_price_aaaa3.json", t1, _payload({"2023-03-31": _bar()})),
        ("p/stock_price_BBBB3.json", t1, _payload({"2023-03-31": _bar(), "2023-04-03": _bar()})),
    ])
    pipelines.apply_payloads(spark, raw, payloads.parse_payloads(first))
    second = _payload_df(spark, [("p/stock_price_aaaa3.json", t2, _payload({"2024-01-02": _bar()}))])
    pipelines.apply_payloads(spark, raw, payloads.parse_payloads(second))
    got = sorted((r.STOCK, str(r.date)) for r in pipelines.read_raw_prices(spark, raw).collect())
    assert got == [("AAAA3", "2024-01-02"), ("BBBB3", "2023-03-31"), ("BBBB3", "2023-04-03")]
    assert pipelines.read_raw_prices(spark, raw, "bbbb3").count() == 2
    empty = _payload_df(spark, [("p/stock_price_aaaa3.json", dt.datetime(2025, 3, 1), _payload(None))])
    pipelines.apply_payloads(spark, raw, payloads.parse_payloads(empty))
    assert pipelines.read_raw_prices(spark, raw, "AAAA3").count() == 0


def test_lake_write_distinct_refuses_to_overwrite(spark, scratch):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    stored = lake.write_table(df, scratch, "RAW", "ITR/DRE_ALL")
    assert sorted(tuple(r) for r in stored.collect()) == [(1, None), (2, "x")]
    assert lake.table_path(scratch, "RAW", "ITR/DRE_ALL").endswith("/raw/itr/dre_all")
    with pytest.raises(Exception):
        lake.write_table(df, scratch, "raw", "itr/dre_all")
    again = lake.write_table(df.where("a = 2"), scratch, "raw", "itr/dre_all", overwrite=True)
    assert again.count() == 1


def test_csv_export_plain_numbers_and_quoting(spark, scratch):
    df = spark.createDataFrame([("a,b", 113840000000.0, dt.date(2024, 3, 31), 7), (None, 0.5, None, None)],
                               "label string, value double, d date, n bigint")
    path = f"{scratch}/out"
    lake.export_csv(df, path, [F.col("n").asc_nulls_first()])
    lines = [(r.line_no, r.line) for r in lake.numbered_lines(spark, path).orderBy("line_no").collect()]
    assert lines == [(0, "label,value,d,n"), (1, ",0.5,,"), (2, '"a,b",113840000000.0,2024-03-31,7')]


def test_links_of_odd_tags(spark):
    page = ('<!-- <a href="gone"> --><a title="see href=wrong" href="a&amp;b">x</a><a class="x"href=\'c\'><abbr href="no">'
            f'<a data-x="{"y" * 100_000}" HREF=d><a name="none">')
    assert listings.hrefs(page) == ["a&b", "c", "d", None]


def test_malformed_payloads_never_pass_as_notices(spark):
    bar = ", ".join(f'"{field}": "1"' for field, _ in schemas.BAR_FIELDS)
    good = f'{{"{schemas.SERIES_KEY}": {{"2020-01-02": {{{bar}}}}}}}'
    # Made-up payloads, most of them damaged on purpose.
    texts = {"good": good, "cut": good[:-9], "text bar": f'{{"{schemas.SERIES_KEY}": {{"2020-01-02": "x"}}}}', "nan": good.replace('"1"', '"NaN"', 1),
             "year": good.replace("2020-01-02", "2020"), "notice": '{"Note": "try again"}'}
    rows = spark.createDataFrame([(k, None, v) for k, v in texts.items()], "path string, fetched_at timestamp_ntz, payload string")
    found = {r.path: (r.malformed, r.has_series) for r in payloads.parse_payloads(rows).collect()}
    assert {k for k, v in found.items() if v[0]} == {"cut", "text bar", "nan", "year"}
    assert found["good"] == (False, True) and found["notice"] == (False, False)


def test_exported_text_is_left_as_it_is(spark, scratch):
    rows = [(i, t) for i, t in enumerate([" a ", "#x", "", "a,b", 'q"', None])]
    lake.export_csv(spark.createDataFrame(rows[::-1], "n int, t string").repartition(4), f"{scratch}/csv", ["n"])
    assert [r.line for r in lake.numbered_lines(spark, f"{scratch}/csv").orderBy("line_no").collect()] == [
        "n,t", "0, a ", "1,#x", "2,", '3,"a,b"', '4,"q"""', "5,"]


def test_odd_cells_do_not_fail_an_archive(spark):
    # Deliberately odd lines: a carriage return inside a cell, a very long cell, a year in place of a date.
    text = f"{HEADER}\nA;2025-03-31;1;x\ry;1;1;{'z' * 200_000};1;2025\n"
    row = archives.read_filings(_archive_df(spark, [("itr_DRE_con_2025.csv", text)]), "itr", "DRE", schemas.STATEMENTS).first()
    assert (row.DENOM_CIA, len(row.DS_CONTA), row.DT_INI_EXERC) == ("x\ry", 200_000, None)


def test_links_are_read_as_browsers_do():
    page = """<script>document.write('<a href="written.zip">')</script><a href=/it's.zip>1</a><p title="a > b"><A HREF='2.zip' href="no">2</A>
    <a data-href="no">3</a><!-- <a href="no"> --><a href = "4.zip?a=1&amp;b=2&copy=3&#233;">4</a><a/href="5.zip"/><abbr href="no"><a href="open.zip>6</a>
    <title><a href=no></title><a href>7</a><a href=8.zip"""
    assert listings.hrefs(page) == ["/it's.zip", "2.zip", None, "4.zip?a=1&b=2&copy=3\u00e9", "5.zip", "", "", "8.zip"]
    assert listings.hrefs("") == [] and listings.hrefs(None) is None


def test_lines_are_numbered_across_partitions(spark, scratch):
    text = [f"line {i}" for i in range(3000)]
    spark.createDataFrame([(t,) for t in text], "value string").coalesce(1).write.text(f"{scratch}/lines")
    bytes_before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = lake.numbered_lines(spark, f"{scratch}/lines")
        assert [r.line for r in sorted(found.collect(), key=lambda r: r.line_no)] == text
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", bytes_before)
