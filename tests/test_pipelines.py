"""Laws of the lake loads and the streams: restart, rerun and arrival order."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import zipfile
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from tickerlake import jobs, schemas, tables
from tickerlake.plans import filings, pipelines
from tickerlake.sources import lake
from tickerlake.sources import payloads as payload_source
from tickerlake.streaming import jobs as streams


def _inputs(spark, d):
    return (tables.load(spark, d, tables.STATEMENTS), tables.load(spark, d, tables.SECURITIES),
            tables.load(spark, d, tables.CAPITAL), tables.load(spark, d, tables.ARCHIVES))


def _zone_tables(spark, root):
    out = {}
    for zone, table in sorted(lake.ProgressLog(spark, root).done()):
        out[(zone, table)] = bag(lake.read_table(spark, root, zone, table).collect())
    return out


def test_reports_load_resumes_to_the_uninterrupted_result(spark, small_tables, scratch):
    inputs = _inputs(spark, small_tables)
    whole = f"{scratch}/whole"
    expected = bag(pipelines.reports_lake_load(spark, whole, *inputs).collect())
    resumed = f"{scratch}/resumed"
    for writes in (2, 2, 2):
        pipelines.run_stages(spark, resumed, pipelines.report_stages(spark, resumed, *inputs), stop_after=writes)
    assert len(lake.ProgressLog(spark, resumed).done()) == 6
    # A write stopped half way leaves files without a progress row; the resume replaces them.
    inputs[0].limit(5).write.parquet(lake.table_path(resumed, "refined", "active_companies"))
    got = bag(pipelines.reports_lake_load(spark, resumed, *inputs).collect())
    assert got == expected
    assert _zone_tables(spark, resumed) == _zone_tables(spark, whole)
    again = bag(pipelines.reports_lake_load(spark, resumed, *inputs).collect())
    assert again == expected
    for counts in _zone_tables(spark, whole).values():
        assert all(n == 1 for n in counts.values())


def test_incremental_merge_is_idempotent(spark, small_tables, scratch):
    st, _, _, arch = _inputs(spark, small_tables)
    path = f"{scratch}/raw_itr"
    first = bag(pipelines.filings_incremental_merge(spark, path, st, arch).collect())
    second = bag(pipelines.filings_incremental_merge(spark, path, st, arch).collect())
    assert first == second
    one_by_one = f"{scratch}/one_by_one"
    batches = sorted(r.path.split("/")[-2] for r in arch.select("path").collect())
    for b in sorted(set(batches)):
        pipelines.filings_incremental_merge(spark, one_by_one, st, arch.where(arch.path.contains(f"/{b}/")))
    merged = pipelines.statement_table(spark, one_by_one).read().select(*st.columns)
    assert bag(merged.collect()) == first


def _split_files(src: str, out_dir: str, parts: int, reverse: bool) -> None:
    t = pq.read_table(src)
    n = t.num_rows
    chunks = [t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    os.makedirs(out_dir, exist_ok=True)
    for i, c in enumerate(chunks):
        pq.write_table(c, f"{out_dir}/part-{i:03d}.parquet")


def test_statement_stream_equals_batch_whatever_the_arrival(spark, small_tables, scratch):
    expected = bag(filings.trusted_accounts(tables.load(spark, small_tables, tables.STATEMENTS)).collect())
    src = f"{small_tables}/itr_statements.parquet"
    for reverse in (False, True):
        base = f"{scratch}/s{int(reverse)}"
        _split_files(src, f"{base}/landing", 4, reverse)
        streams.statement_stream_latest(spark, f"{base}/landing", f"{base}/table", f"{base}/ckpt", max_files=1)
        assert bag(streams.current_trusted_statements(spark, f"{base}/table").collect()) == expected


def test_statement_stream_restarts_from_its_checkpoint(spark, small_tables, scratch):
    expected = bag(filings.trusted_accounts(tables.load(spark, small_tables, tables.STATEMENTS)).collect())
    src = f"{small_tables}/itr_statements.parquet"
    _split_files(src, f"{scratch}/all", 4, False)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    files = sorted(os.listdir(f"{scratch}/all"))
    for f in files[:2]:
        os.link(f"{scratch}/all/{f}", f"{landing}/{f}")
    streams.statement_stream_latest(spark, landing, f"{scratch}/table", f"{scratch}/ckpt", max_files=1)
    for f in files[2:]:
        os.link(f"{scratch}/all/{f}", f"{landing}/{f}")
    streams.statement_stream_latest(spark, landing, f"{scratch}/table", f"{scratch}/ckpt", max_files=1)
    assert bag(streams.current_trusted_statements(spark, f"{scratch}/table").collect()) == expected


def test_price_stream_equals_upsert(spark, small_tables, scratch):
    expected = bag(jobs.price_history_upsert(spark, small_tables).collect())
    _split_files(f"{small_tables}/price_payloads.parquet", f"{scratch}/landing", 3, True)
    streams.price_payload_stream(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt", max_files=1)
    assert bag(streams.current_price_history(spark, f"{scratch}/table").collect()) == expected


def test_a_batch_that_runs_again_is_counted_once(spark, scratch):
    landed = spark.createDataFrame([_payload("aaaa3", 2, "1"), _payload("BBBB4", 2, "1"), _payload("AAAA3", 3, "1")], streams.PAYLOAD_SCHEMA)
    counts = lambda: sorted((r.DAY.day, r.N_PAYLOADS, r.N_TICKERS) for r in streams.current_arrival_counts(spark, f"{scratch}/table").collect())
    landed.where("path LIKE '%BBBB4%'").write.parquet(f"{scratch}/landing")
    streams.payload_arrival_counts(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt")
    # Without its checkpoint the stream starts over with batch 0, which replaces itself.
    streams.payload_arrival_counts(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/other")
    assert counts() == [(2, 1, 1)]
    landed.where("path NOT LIKE '%BBBB4%'").write.mode("append").parquet(f"{scratch}/landing")
    streams.payload_arrival_counts(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt")
    assert counts() == [(2, 2, 2), (3, 1, 1)]


def test_a_filled_lake_takes_new_archives_only_when_asked(spark, small_tables, scratch):
    statements, securities, capital, archives = _inputs(spark, small_tables)
    root, fresh = f"{scratch}/root", f"{scratch}/fresh"
    pipelines.reports_lake_load(spark, root, statements, securities, capital, archives.limit(0))
    before = _zone_tables(spark, root)
    with pytest.raises(FileExistsError):
        pipelines.reports_lake_load(spark, root, statements, securities, capital, archives)
    assert _zone_tables(spark, root) == before
    changes = pipelines.reports_lake_reload(spark, root, statements, securities, capital, archives).collect()
    assert len(changes) == 14 and any(r.ROWS_ADDED for r in changes)
    assert all(r.ROWS_BEFORE + r.ROWS_ADDED - r.ROWS_REMOVED == r.ROWS_AFTER for r in changes)
    pipelines.reports_lake_load(spark, fresh, statements, securities, capital, archives)
    assert _zone_tables(spark, root) == _zone_tables(spark, fresh) != before


def _stop_inside(stages, zone, table):
    """The stages, of which one fails after it has written some of its rows."""
    def build(rows):
        last = F.when(F.col(rows.columns[0]).isNotNull(), F.raise_error(F.lit("stopped"))).cast("boolean")
        return rows.unionByName(rows.where(last.isNull()))

    return [replace(st, build=lambda st=st: build(st.build())) if (st.zone, st.table) == (zone, table) else st for st in stages]


def test_a_replacement_stopped_inside_a_write_leaves_whole_tables(spark, small_tables, scratch):
    statements, securities, capital, archives = _inputs(spark, small_tables)
    old, new = (statements, securities, capital, archives.limit(0)), (statements, securities, capital, archives)
    pipelines.reports_lake_load(spark, scratch, *old)
    before, refined = _zone_tables(spark, scratch), pipelines.refined_statements(spark, scratch)
    with pytest.raises(Exception, match="stopped"):
        pipelines.run_stages(spark, scratch, _stop_inside(pipelines.report_stages(spark, scratch, *new), "refined", "itr"), overwrite=True)
    stopped = _zone_tables(spark, scratch)
    assert stopped.keys() == before.keys() and stopped["refined", "itr"] == before["refined", "itr"]
    assert stopped["raw", "itr/statements"] != before["raw", "itr/statements"]
    pipelines.reports_lake_load(spark, scratch, *old, overwrite=True)
    assert _zone_tables(spark, scratch) == before
    assert bag(refined.collect()) == bag(pipelines.refined_statements(spark, scratch).collect())
    assert len(lake.ProgressLog(spark, scratch).replaced()) == 14


def test_rejected_payloads_are_recorded_once_and_stay(spark, scratch):
    bad = [_payload("aaaa3", 2, "1", "n/a"), _payload("BBBB4", 2, "n/a"), _payload("CCCC4", 2, "1")]
    every = spark.createDataFrame(bad, streams.PAYLOAD_SCHEMA)
    stored = lambda: sorted(r.path for r in spark.read.parquet(lake.table_path(scratch, "quarantine", "price_payloads")).collect())
    for rows in (every.where("path LIKE '%aaaa3%'"), every.where("path LIKE '%BBBB4%'"), every, every.limit(0)):
        pipelines.record_rejected(scratch, payload_source.parse_payloads(rows))
    assert stored() == sorted(b[0] for b in bad[:2])


def _archive(day: int, value: str, *more: str):
    """A landed statement archive made up for the test: one line with ``value``, then ``more`` lines."""
    text = "\n".join(["CNPJ_CIA;DT_REFER;CD_CVM;CD_CONTA;VL_CONTA", f"C1;2025-03-31;1;3.01;{value}", *more])
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        for report in ("BPA", "BPP", "DRE"):
            z.writestr(f"itr_cia_aberta_{report}_con_2025.csv", text if report == "DRE" else text.splitlines()[0])
    return f"landing/{day}/itr_cia_aberta_2025.zip", dt.datetime(2025, 5, day), packed.getvalue()


def _seed(spark):
    row = dict.fromkeys(schemas.STATEMENTS.fieldNames()) | {
        "source_member": "itr_cia_aberta_DRE_con_2025.csv", "CNPJ_CIA": "C1", "DT_REFER": dt.date(2025, 3, 31), "CD_CVM": 1,
        "CD_CONTA": "3.01", "VL_CONTA": 1.0}
    old = row | {"source_member": "itr_cia_aberta_DRE_con_2024.csv"}
    return spark.createDataFrame([tuple(row.values()), tuple(old.values())], schemas.STATEMENTS)


def _archives(spark, *rows):
    return spark.createDataFrame(list(rows), streams.ARCHIVE_SCHEMA)


def test_the_latest_archive_wins_and_unreadable_lines_stay(spark, scratch):
    first, second = _archive(2, "20", "C1;no date;1;3.02;5"), _archive(1, "10", "C1;2025-03-31;x;3.03;5")
    for archive in (first, second, first):
        merged = pipelines.filings_incremental_merge(spark, f"{scratch}/t", _seed(spark), _archives(spark, archive))
    assert sorted((r.source_member[-8:-4], r.VL_CONTA) for r in merged.collect()) == [("2024", 1.0), ("2025", 20.0)]
    table = pipelines.statement_table(spark, f"{scratch}/t")
    unreadable = table.aside("unreadable", pipelines.UNREADABLE_LINE).collect()
    assert sorted(r.line for r in unreadable) == ["C1;2025-03-31;x;3.03;5", "C1;no date;1;3.02;5"]


def test_a_merge_that_stopped_half_way_is_not_seen(spark, scratch):
    table = pipelines.statement_table(spark, f"{scratch}/t")
    before = bag(pipelines.filings_incremental_merge(spark, f"{scratch}/t", _seed(spark), _archives(spark, _archive(1, "10"))).collect())

    def fail(current, incoming):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.merge(table.read(), table.read().select("source_member"), fail, {})
    table.read().limit(1).write.parquet(f"{scratch}/t/unreadable/merge=2")
    assert bag(table.read().select(*schemas.STATEMENTS.fieldNames()).collect()) == before
    assert table.aside("unreadable", pipelines.UNREADABLE_LINE).count() == 0


def test_archives_arriving_as_a_stream_give_the_batch_result(spark, scratch):
    landed = [_archive(1, "10"), _archive(3, "30", "C2;;1;3.01;5"), _archive(2, "20", "C2;2025-03-31;1;3.01;7")]
    expected = pipelines.filings_incremental_merge(spark, f"{scratch}/batch", _seed(spark), _archives(spark, *landed))
    for n, archive in enumerate(landed):  # each start goes on from the checkpoint
        _archives(spark, archive).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        streams.archive_stream_ingest(spark, f"{scratch}/landing", f"{scratch}/stream", f"{scratch}/ckpt", _seed(spark))
    table = pipelines.statement_table(spark, f"{scratch}/stream")
    assert bag(table.read().select(*expected.columns).collect()) == bag(expected.collect())
    assert [r.line for r in table.aside("unreadable", pipelines.UNREADABLE_LINE).collect()] == ["C2;;1;3.01;5"]


def _payload(ticker: str, day: int, *closes: str):
    bars = {f"2024-01-{n:02d}": {f: c for f, _ in schemas.BAR_FIELDS} for n, c in enumerate(closes, 1)}
    return f"landing/{day}/stock_price_{ticker}.json", dt.datetime(2024, 2, day), json.dumps({schemas.SERIES_KEY: bars})


def test_a_new_payload_rewrites_only_its_ticker(spark, scratch):
    first = [_payload("aaaa3", 2, "1", "2"), _payload("BBBB4", 2, "5"), _payload("BBBB4", 3, "6", "n/a")]
    late = [_payload("AAAA3", 1, "7", "8", "9")]
    table = pipelines.price_table(spark, f"{scratch}/t")
    pipelines.price_history_upsert(spark, f"{scratch}/t", spark.createDataFrame(first, streams.PAYLOAD_SCHEMA))
    assert table.state() == (1, {"AAAA3": 0, "BBBB4": 0})
    both = spark.createDataFrame(first + late, streams.PAYLOAD_SCHEMA)
    got = pipelines.price_history_upsert(spark, f"{scratch}/t", both)
    assert table.state() == (2, {"AAAA3": 1, "BBBB4": 0})
    assert sorted((r.STOCK, r.date.day, r.close) for r in got.collect()) == [
        ("AAAA3", 1, 1.0), ("AAAA3", 2, 2.0), ("AAAA3", 3, 9.0), ("BBBB4", 1, 5.0)]
    assert [r.path for r in table.aside("quarantine", payload_source.QUARANTINE).collect()] == [first[2][0]]


def test_a_landing_folder_gives_the_panel_of_the_same_rows(spark, small_tables, scratch):
    archives, payloads = (tables.load(spark, small_tables, t) for t in (tables.ARCHIVES, tables.PAYLOADS))
    for row in [*archives.collect(), *payloads.collect()]:
        path, landed_at, content = row
        os.makedirs(os.path.dirname(f"{scratch}/landing/{path}"), exist_ok=True)
        with open(f"{scratch}/landing/{path}", "wb") as f:
            f.write(content if isinstance(content, (bytes, bytearray)) else content.encode())
        seconds = landed_at.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(f"{scratch}/landing/{path}", (seconds, seconds))
    nothing = [spark.createDataFrame([], s) for s in (schemas.STATEMENTS, schemas.SECURITIES, schemas.CAPITAL)]
    pipelines.reports_lake_load(spark, f"{scratch}/a", *nothing, archives)
    pipelines.prices_lake_load(spark, f"{scratch}/a", payloads)
    expected = bag(pipelines.panel_from_lake(spark, f"{scratch}/a").collect())
    assert expected
    assert bag(pipelines.landing_to_panel(spark, f"{scratch}/b", f"{scratch}/landing").collect()) == expected
