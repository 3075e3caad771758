"""Loading the input tables of a tables folder (one Parquet file or folder each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATEMENTS = "itr_statements"
SECURITIES = "fca_securities"
CAPITAL = "fre_capital"
PAYLOADS = "price_payloads"
ARCHIVES = "filing_archives"
LISTINGS = "listing_pages"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
