"""A folder of landed filing archives as a Spark data source.

    spark.dataSource.register(ArchiveFolder)
    spark.read.format("filing_archives").option("kind", "itr").option("reports", "BPA,DRE").load("s3://landing")

Files are chosen by their names while the query is planned, so no other archive is opened, and
each report's member of each archive is a partition of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tickerlake.sources import archives


@dataclass
class Member(InputPartition):
    """One report's member of one archive."""

    path: str
    seconds: float
    report: str


class ArchiveFolder(DataSource):
    """Member lines as ``archives.member_lines`` gives them.

    Options: ``path`` (a folder that Arrow's file systems can read), ``kind``, ``reports`` and
    ``columns`` (both separated by commas) and ``year``, by default all.  ``modified`` is in UTC.
    """

    @classmethod
    def name(cls) -> str:
        return "filing_archives"

    def schema(self) -> T.StructType:
        return archives.FIELD_SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _Reader(dict(self.options))


class _Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder, self.kind, self.year = options["path"], options["kind"].lower(), options.get("year", "all")
        self.reports, self.columns = options["reports"].split(","), options["columns"].split(",")

    def partitions(self) -> Sequence[Member]:
        system, base = fs.FileSystem.from_uri(self.folder)
        chosen = [
            f for f in system.get_file_info(fs.FileSelector(base, recursive=True))
            if f.is_file and f.base_name.endswith(".zip") and self.kind in f.base_name and (self.year == "all" or self.year in f.base_name)
        ]
        return [Member(f.path, f.mtime.timestamp(), r) for f in chosen for r in self.reports]

    def read(self, member: Member | None) -> Iterator[pa.RecordBatch]:
        if member is None:  # Spark's way to read a source without partitions
            return
        system, _ = fs.FileSystem.from_uri(self.folder)
        with system.open_input_file(member.path) as source:
            content = source.read()
        modified = pa.array([int(member.seconds * 1e6)]).cast(pa.timestamp("us"))
        archive = pa.record_batch([pa.array([member.path]), modified, pa.array([content])], ["path", "modified", "content"])
        blocks = archives._blocks_fn([member.report], self.kind in archives.STATEMENT_KINDS, False)
        yield from archives._lines_fn(8192, self.columns, False)(blocks(iter([archive])))


def read_filing_folder(spark: SparkSession, folder: str, kind: str, report: str | Sequence[str], schema: T.StructType,
                       year: str | int = "all") -> DataFrame:
    """``archives.read_filings`` over the archives under ``folder``."""
    reports = [report] if isinstance(report, str) else list(report)
    spark.dataSource.register(ArchiveFolder)
    lines = spark.read.format(ArchiveFolder.name()).options(
        kind=kind, reports=",".join(reports), columns=",".join(schema.fieldNames()), year=str(year)).load(folder)
    out = archives.parse_member_lines(lines, schema)
    for r in reports:
        out = archives.drop_report_columns(out, r)
    return out
