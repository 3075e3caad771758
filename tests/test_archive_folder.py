"""Archives read from their folder against the same archives read from a table."""

from __future__ import annotations

import os

from tests.helpers import bag
from tickerlake import schemas, tables
from tickerlake.sources import archives
from tickerlake.sources.archive_folder import read_filing_folder


def test_a_folder_gives_the_rows_of_its_archives(spark, small_tables, scratch):
    table = tables.load(spark, small_tables, tables.ARCHIVES)
    for path, _, content in table.collect():
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        with open(f"{scratch}/{path}", "wb") as f:
            f.write(content)
    for name in ("itr_cia_aberta_2024.zip", "dfp_cia_aberta_2025.zip"):  # not archives at all: opening one would fail
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(b"broken")
    for kind, reports, schema in [("itr", ["BPA", "DRE"], schemas.STATEMENTS), ("fre", "CAPITAL_SOCIAL", schemas.CAPITAL)]:
        found = read_filing_folder(spark, scratch, kind, reports, schema, 2025)
        expected = archives.read_filings(table, kind, reports, schema, 2025)
        assert found.columns == expected.columns and bag(found.collect()) == bag(expected.collect())
    assert found.rdd.getNumPartitions() == table.where("path LIKE '%fre%'").count()
    assert read_filing_folder(spark, scratch, "itr", "DRE", schemas.STATEMENTS, 1999).count() == 0
