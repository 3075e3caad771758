"""Landed filing archives: ZIP files of ';'-separated ISO-8859-1 CSV members.

Unzipping is the one step Spark cannot express, so it runs in ``mapInArrow``:
each archive's chosen members are streamed and emitted in blocks of whole lines.
Inflating a member is quick but cannot be shared out; splitting its lines is slow, so
the blocks are dealt to all tasks first.  These split each line into fields with the
C ``csv`` module (cheaper there than a per-row JVM CSV parser) and send on the
fields of the wanted columns, matched by header name; cells are typed JVM-side.  The worker functions are built in closures so they ship by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.text import file_name

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("member", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
])
FIELD_SCHEMA = T.StructType(LINE_SCHEMA.fields + [
    T.StructField("modified", T.TimestampNTZType()), T.StructField("fields", T.ArrayType(T.StringType())),
])
# Whole lines of a member from ``first_line`` on, with the member's first line.
BLOCK_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modified", T.TimestampNTZType()), T.StructField("member", T.StringType()),
    T.StructField("place", T.LongType()), T.StructField("first_line", T.LongType()),
    T.StructField("header", T.BinaryType()), T.StructField("block", T.BinaryType()),
])
#: About how much text of a member one block holds.
BLOCK_BYTES = 1 << 20
# Document kinds whose statement members come consolidated and individual.
STATEMENT_KINDS = ("itr", "dfp")


def read_landed_archives(spark: SparkSession, folder: str, kind: str = "", year: str = "all") -> DataFrame:
    """Landed ZIP files under ``folder`` as (path, modified, content) rows."""
    glob = f"*{kind.lower()}*{'' if str(year) == 'all' else str(year) + '*'}.zip"
    raw = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true").load(folder)
    )
    return raw.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified"), "content")


def select_archives(archives: DataFrame, kind: str, year: str | int = "all") -> DataFrame:
    """Archives whose file name contains the lower-cased kind and, unless year
    is 'all', the year."""
    name = file_name("path")
    cond = name.contains(kind.lower())
    if year is not None and str(year) != "all":
        cond = cond & name.contains(str(year))
    return archives.where(cond)


def landing_archive_select(archives: DataFrame, kind: str, year: str | int = "all") -> DataFrame:
    """path, modified and byte length of the selected archives."""
    return select_archives(archives, kind, year).select(
        "path", "modified", F.length("content").cast("bigint").alias("length")
    )


def _blocks_fn(reports: Sequence[str], need_consolidated: bool, every_member: bool):
    wanted = [r.upper() for r in reports]

    def run(batches):
        import io
        import zipfile

        import pyarrow as pa

        for batch in batches:
            for i, path in enumerate(batch.column("path").to_pylist()):
                with zipfile.ZipFile(io.BytesIO(batch.column("content")[i].as_py())) as zf:
                    members = [m for m in zf.infolist() if not m.is_dir()
                               and (not need_consolidated or "_con_" in m.filename)]
                    if every_member:
                        chosen = [m for m in members if any(r in m.filename.upper() for r in wanted)]
                        if not chosen:
                            raise ValueError(f"archive {path} has no member for {'/'.join(wanted)}")
                    else:
                        chosen = []
                        for r in wanted:
                            first = next((m for m in members if r in m.filename.upper()), None)
                            if first is None:
                                raise ValueError(f"archive {path} has no member for {r}")
                            if first not in chosen:
                                chosen.append(first)
                    for place, m in enumerate(chosen):
                        with zf.open(m) as fh:
                            no, header = 0, None
                            while block := fh.read(BLOCK_BYTES):
                                block += fh.readline()  # the rest of the last line, or one more
                                header = block[:block.find(b"\n") + 1] or block if header is None else header
                                yield pa.RecordBatch.from_pydict({
                                    "path": [path], "modified": batch.column("modified").slice(i, 1), "member": [m.filename],
                                    "place": [place], "first_line": [no], "header": [header], "block": [block],
                                })
                                no += block.count(b"\n")

    return run


def _lines_fn(batch_lines: int, columns: Sequence[str] | None, keep_line: bool):
    def run(batches):
        import csv
        import io
        import sys

        import pyarrow as pa

        csv.field_size_limit(2**31 - 1)
        names = ["path", "member", "line_no", "line"] + (["modified", "fields"] if columns else [])
        types = [pa.string(), pa.string(), pa.int64(), pa.string()] + (
            [pa.timestamp("us"), pa.list_(pa.string())] if columns else [])
        schema = pa.schema(list(zip(names, types)))
        out = {n: [] for n in names}

        def text(raw):
            line = raw.decode("iso-8859-1")
            if line.endswith("\n"):
                line = line[:-1]
            return line[:-1] if line.endswith("\r") else line

        def split(line):
            # A carriage return inside a line is text; the placeholder cannot come from ISO-8859-1.
            row = next(csv.reader([line.replace("\r", "\ue000")], delimiter=";", quotechar='"', doublequote=True), [])
            return [v.replace("\ue000", "\r") if v != "" else None for v in row]

        def flush():
            batch = pa.RecordBatch.from_pydict(out, schema=schema)
            for v in out.values():
                v.clear()
            return batch

        for batch in batches:
            for i in range(batch.num_rows):
                path, member, modified, first, header, block = (
                    batch.column(n)[i].as_py() for n in ("path", "member", "modified", "first_line", "header", "block"))
                if columns:
                    fields = split(text(header))
                    places = [fields.index(c) if c in fields else sys.maxsize for c in columns]
                for no, raw in enumerate(io.BytesIO(block), first):
                    line = text(raw)
                    out["path"].append(path)
                    out["member"].append(member)
                    out["line_no"].append(no)
                    out["line"].append(line if keep_line else None)
                    if columns:
                        fields = split(line)
                        out["modified"].append(modified)
                        out["fields"].append([fields[p] if p < len(fields) else None for p in places])
                    if len(out["line"]) >= batch_lines:
                        yield flush()
        if out["line"]:
            yield flush()

    return run


def member_lines(
    archives: DataFrame, reports: str | Sequence[str], kind: str,
    every_member: bool = False, batch_lines: int = 8192, columns: Sequence[str] | None = None, keep_line: bool = True,
) -> DataFrame:
    """Text lines of the chosen member(s) of each archive: path, member, line_no
    (0 for the header) and line; with ``columns`` also the archive's modified time
    and the fields under those header names, split at ';' outside '"' quotes (a
    doubled quote standing for one), empty and missing fields as null.

    By default, for each report, the first member in archive order whose
    upper-cased name contains it (and '_con_' for statement kinds) is chosen, so
    several reports share one pass over each archive; an archive without such a
    member is an error.  ``every_member`` takes all matching members.
    """
    reports = [reports] if isinstance(reports, str) else list(reports)
    unzip = _blocks_fn(reports, kind.lower() in STATEMENT_KINDS and not every_member, every_member)
    blocks = archives.select("path", "modified", "content").mapInArrow(unzip, BLOCK_SCHEMA)
    spread = blocks.repartition("path", "place", "first_line")
    return spread.mapInArrow(_lines_fn(batch_lines, columns, keep_line), FIELD_SCHEMA if columns else LINE_SCHEMA)


def archive_member_extract(archives: DataFrame, kind: str, report: str) -> DataFrame:
    return member_lines(select_archives(archives, kind, "all"), report, kind)


def parse_member_lines(lines: DataFrame, schema: T.StructType, keep_line: bool = False) -> DataFrame:
    """Typed rows from member lines whose fields stand in the order of ``schema``.

    A column missing from a member's header is null; an empty or unparsable cell
    is null; surplus fields are dropped and short lines padded with nulls.
    ``source_member``, if in the schema, is the member name.
    """
    data = lines.where(F.col("line_no") > 0)
    cols = []
    for place, f in enumerate(schema.fields):
        if f.name == "source_member":
            cols.append(F.col("member").alias("source_member"))
            continue
        cell = F.col("fields")[place]
        if isinstance(f.dataType, T.DateType):  # a year alone is no date
            cell = F.when(cell.rlike(r"^\s*\d{4}-\d{2}-\d{2}\s*$"), cell)
        cols.append(cell.try_cast(f.dataType).alias(f.name))
    extra = [F.col(c) for c in ("path", "modified", "line_no", "line")] if keep_line else []
    return data.select(*cols, *extra)


# Columns a report's members carry that the raw table leaves out.
DROPPED_REPORT_COLUMNS = {"CAPITAL_SOCIAL": ("Prazo_Integralizacao",)}


def drop_report_columns(df: DataFrame, report: str) -> DataFrame:
    """Drop the columns a report leaves out of its raw table (for share capital,
    the paying-in deadline)."""
    return df.drop(*DROPPED_REPORT_COLUMNS.get(report.upper(), ()))


def read_filings(
    archives: DataFrame, kind: str, report: str | Sequence[str], schema: T.StructType, year: str | int = "all",
    with_time: bool = False,
) -> DataFrame:
    """The CSV members of one report (or several, read in one pass) of the
    selected archives as raw typed rows, all members unioned, repeats kept;
    ``with_time`` adds when each row's archive landed, as ``modified``."""
    reports = [report] if isinstance(report, str) else list(report)
    lines = member_lines(select_archives(archives, kind, year), reports, kind, columns=schema.fieldNames(), keep_line=False)
    out = parse_member_lines(lines, schema, keep_line=with_time).drop("path", "line_no", "line")
    for r in reports:
        out = drop_report_columns(out, r)
    return out


# ---- the same queries in DuckDB SQL, over views named after the input tables ----

LANDING_ARCHIVE_SELECT_SQL = """
SELECT path, modified, CAST(octet_length(content) AS BIGINT) AS length
FROM filing_archives
WHERE contains(regexp_extract(path, '([^/]*)$', 1), 'fre') AND contains(regexp_extract(path, '([^/]*)$', 1), '2025')"""
