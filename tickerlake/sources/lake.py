"""The Parquet lake: zones of tables under one root, and its writers.

* ``write_table`` stores the distinct rows of a DataFrame under
  ``<root>/<zone>/<table>`` (names lower-cased) and refuses to replace a filled
  table unless asked.
* ``write_partitions`` replaces only the partitions present in the data
  (dynamic partition overwrite), used for the per-ticker price zone.
* ``replace_table`` builds a table in a fresh folder and then names that folder in
  the ``ProgressLog``, one appended row per build.  Readers follow the log, so they
  see the old table or the new one, whenever a build stops; a restarted load skips
  the tables it has finished.
* ``record_new`` adds only the rows that a table of records does not hold yet.
* ``MergedTable`` rewrites only the partitions that a merge touches, and readers
  never see a merge before it is complete.
* ``export_csv`` writes one readable CSV file with plain-notation numbers.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tickerlake.session import reliable_checkpoint

#: Most repeated hashes that are sent to every task.
MOST_REPEATED = 4_000_000


def table_path(root: str, zone: str, table: str) -> str:
    return f"{root.rstrip('/')}/{zone.lower()}/{table.lower()}"


def write_table(df: DataFrame, root: str, zone: str, table: str, overwrite: bool = False,
                partition_by: list[str] | None = None, unique: bool = False) -> DataFrame:
    """Write the distinct rows of ``df`` as Parquet and return the stored rows.

    ``unique`` declares rows already distinct by construction (one row per key),
    which skips the deduplicating shuffle.
    """
    path = table_path(root, zone, table)
    rows = df if unique else df.distinct()
    w = rows.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, root: str, zone: str, table: str) -> DataFrame:
    """The last finished build of a table."""
    build = ProgressLog(spark, root).builds().get((zone.lower(), table.lower()))
    return spark.read.parquet(f"{root.rstrip('/')}/{build[0]}" if build else table_path(root, zone, table))


def distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of a large table of which few are repeated.

    Only rows whose hash occurs again are shuffled and compared; all others stay where they are.
    ``df`` is read three times instead of being copied, so it should come from stored rows.
    """
    # Zero and negative zero are one value, as in any other distinct.
    numbers = {f.name: F.when(F.col(f.name) == 0, F.lit(0).cast(f.dataType)).otherwise(F.col(f.name))
               for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    rows = df.withColumns(numbers)
    hashed = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    repeated = reliable_checkpoint(hashed.groupBy("_hash").count().where("count > 1").select("_hash"))
    if repeated.count() > MOST_REPEATED:
        return rows.distinct()
    again = hashed.join(F.broadcast(repeated), "_hash", "left_semi").distinct()
    return hashed.join(F.broadcast(repeated), "_hash", "left_anti").unionByName(again).drop("_hash")


def replace_table(df: DataFrame, root: str, zone: str, table: str, inputs: str = "",
                  partition_by: Sequence[str] = (), unique: bool = False) -> DataFrame:
    """Write the distinct rows of ``df`` beside the table's earlier builds, make them current and return them.

    What readers took from an earlier build stays valid, since no build is ever changed.
    """
    spark, folder = df.sparkSession, f"{zone.lower()}/{table.lower()}/build-{uuid.uuid4().hex[:12]}"
    path = f"{root.rstrip('/')}/{folder}"
    (df if unique else distinct_rows(df)).write.partitionBy(*partition_by).parquet(path)
    stored = spark.read.parquet(path)
    ProgressLog(spark, root).record(zone, table, stored.count(), inputs, folder)
    return stored


def record_new(records: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the records whose ``keys`` the table at ``path`` lacks; all others stay as they are."""
    known = _try_read(records.sparkSession, path, records.schema)
    new = records.dropDuplicates(list(keys))
    (new if known is None else new.join(known, list(keys), "left_anti")).write.mode("append").parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions that ``df`` holds rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _try_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The rows under ``path``, or None if it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def fingerprint(*tables: DataFrame) -> str:
    """The number and a hash of the rows of each table, whatever their order."""
    def of(table: DataFrame) -> str:
        # Halves of the hashes add up in plain integers, in groups so small that they cannot overflow.
        hashed = table.select(F.xxhash64(*table.columns).alias("h"))
        sums = hashed.groupBy(F.col("h").bitwiseAND(F.lit(1023))).agg(
            F.count("*").alias("n"), F.sum(F.shiftright("h", 32)).alias("high"), F.sum(F.col("h").bitwiseAND(F.lit((1 << 32) - 1))).alias("low"))
        found = sums.collect()
        return f"{sum(r['n'] for r in found)}:{sum((r['high'] << 32) + r['low'] for r in found)}"

    return " ".join(map(of, tables))


class ProgressLog:
    """The finished builds of one lake's tables, one appended row each."""

    SCHEMA = T.StructType([
        T.StructField("zone", T.StringType()), T.StructField("table", T.StringType()),
        T.StructField("rows", T.LongType()), T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("inputs", T.StringType()), T.StructField("folder", T.StringType()),
    ])

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/_progress"

    def builds(self) -> dict[tuple[str, str], tuple[str, str]]:
        """The current folder of each finished table, and the fingerprint of the inputs it was built from."""
        log = _try_read(self.spark, self.path, self.SCHEMA)
        if log is None:
            return {}
        last = log.groupBy("zone", "table").agg(F.max_by(F.struct("folder", "inputs"), "finished_at").alias("last")).collect()
        return {(r["zone"], r["table"]): (r["last"]["folder"] or f"{r['zone']}/{r['table']}", r["last"]["inputs"]) for r in last}

    def done(self) -> dict[tuple[str, str], str]:
        """The finished tables, each with the fingerprint of its inputs."""
        return {table: inputs for table, (_, inputs) in self.builds().items()}

    def replaced(self) -> list[str]:
        """Folders of earlier builds, which may be deleted once nobody reads them."""
        log = _try_read(self.spark, self.path, self.SCHEMA)
        current = {folder for folder, _ in self.builds().values()}
        return [] if log is None else sorted({r[0] for r in log.select("folder").collect()} - current - {None})

    def record(self, zone: str, table: str, rows: int, inputs: str, folder: str) -> None:
        row = [(zone.lower(), table.lower(), int(rows), _dt.datetime.now(), inputs, folder)]
        self.spark.createDataFrame(row, self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


class MergedTable:
    """A table kept current by merges that rewrite only the partitions they touch.

    Every partition has two slots.  A merge writes a touched partition's new rows to
    its spare slot and then appends itself to a log; readers take the slots last
    logged, so a merge stopped half way is never seen and is simply run again.  What a
    reader got from ``read`` holds until the second merge after it.

    A merge can set further rows aside under a name; they count once it is logged.
    """

    LOG = T.StructType([
        T.StructField("merge", T.LongType()), T.StructField("partition", T.StringType()), T.StructField("slot", T.IntegerType()),
    ])

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition: str):
        self.spark, self.path, self.schema, self.partition = spark, path.rstrip("/"), schema, partition

    def state(self) -> tuple[int, dict[str, int]]:
        """The number of finished merges and the current slot of each partition."""
        log = _try_read(self.spark, f"{self.path}/_merges", self.LOG)
        if log is None:
            return 0, {}
        last = log.groupBy("partition").agg(F.max_by("slot", "merge").alias("slot"), F.max("merge").alias("merge")).collect()
        return max((r["merge"] for r in last), default=0), {r["partition"]: r["slot"] for r in last if r["partition"] is not None}

    def _read_slots(self, slots: dict[str, int]) -> DataFrame:
        if not slots:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("_slot", T.IntegerType())]))
        current = [(F.col("_slot") == slot) & F.col(self.partition).isin([k for k, v in slots.items() if v == slot]) for slot in (0, 1)]
        return stored.parquet(f"{self.path}/rows").where(current[0] | current[1]).select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        return self._read_slots(self.state()[1])

    def aside(self, name: str, schema: T.StructType) -> DataFrame:
        """The rows that finished merges set aside under ``name``."""
        found = _try_read(self.spark, f"{self.path}/{name}", T.StructType([*schema.fields, T.StructField("merge", T.LongType())]))
        if found is None:
            return self.spark.createDataFrame([], schema)
        return found.where(F.col("merge") <= self.state()[0]).select(*schema.fieldNames())

    def merge(self, incoming: DataFrame, touched: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame],
              aside: dict[str, DataFrame]) -> None:
        """Store ``combine(current, incoming)`` for the partitions that ``touched`` names.

        ``combine`` may change rows but must not empty a partition.
        """
        number, slots = self.state()
        names = [r[0] for r in touched.distinct().collect() if r[0] is not None]
        full = [n for n in names if slots.get(n) == 0]
        if names:
            rows = combine(self._read_slots({n: slots[n] for n in names if n in slots}), incoming)
            (rows.withColumn("_slot", F.when(F.col(self.partition).isin(full), 1).otherwise(0)).hint("rebalance", self.partition)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("_slot", self.partition).parquet(f"{self.path}/rows"))
        for name, rows in aside.items():
            rows.write.mode("overwrite").parquet(f"{self.path}/{name}/merge={number + 1}")
        log = [(number + 1, None, None), *((number + 1, n, int(n in set(full))) for n in names)]
        self.spark.createDataFrame(log, self.LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/_merges")


# Plain notation for doubles: at least one and at most ten decimals, no grouping.
PLAIN_DOUBLE_PATTERN = "0.0#########"


def plain_text_columns(df: DataFrame) -> DataFrame:
    """Doubles rendered in plain notation (113840000000.0, not 1.1384E11)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.expr(f"format_number(`{f.name}`, '{PLAIN_DOUBLE_PATTERN}')").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, order_by: list | None = None, single_file: bool = True) -> None:
    """UTF-8, comma-separated CSV with a header, ISO dates, plain doubles, empty
    nulls, and quotes only where a field holds a comma, quote or line break.

    ``single_file`` writes one part file (a one-task write, as a single file
    must be), sorted inside that task; else the sorted rows go to many files.
    """
    out = plain_text_columns(df)
    if single_file:
        out = out.repartition(1)
        out = out.sortWithinPartitions(*order_by) if order_by else out
    elif order_by:
        out = out.orderBy(*order_by)
    (out.write.mode("errorifexists")
     .option("header", "true").option("sep", ",").option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", "").option("comment", "\u0001")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("encoding", "UTF-8")
     .option("dateFormat", "yyyy-MM-dd").option("lineSep", "\n")
     .csv(path))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files under ``path`` with their position (from 0).

    Lines are numbered inside each partition of the scan and moved on by the sizes of
    the partitions before it.
    """
    number = F.monotonically_increasing_id()  # the partition in the upper bits, the line in the lower 33
    lines = spark.read.text(path).select(
        F.shiftright(number, 33).alias("part"), number.bitwiseAND(F.lit((1 << 33) - 1)).alias("inside"), F.col("value").alias("line"))
    sizes = lines.groupBy("part").count()
    before = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    return lines.join(before, "part").select((F.col("before") + F.col("inside")).alias("line_no"), "line")


# ---- the same queries in DuckDB SQL, over views named after the input tables ----

LAKE_WRITE_DISTINCT_SQL = "SELECT DISTINCT * FROM itr_statements"
