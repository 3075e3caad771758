"""A trie of conversations that were branched off one another.

A branch keeps the first turns of a base conversation and goes on with its own turns.
Its text is never put together.  Every run of turns has a fingerprint, a pair of its
length and a sum of powers, and two runs are joined by joining their fingerprints:

    (m, s) + (n, t) = (m + n, s + B**m * t)

Branches are grouped by the fingerprints of their first turns.  Each turn also refers to
its stored text, so a group is only accepted if all its members end with the same text.
As the sum without the last turn is then the same too, that proves all turns equal.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import scratch_dir

#: The sums are taken modulo these primes, so that products fit into 64 bits.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587, 2_147_483_579)
#: Turns, or conversation ids, that are put in order together.
BLOCK = 4096

SUMS = [f"sum{i}" for i in range(len(PRIMES))]


class Fingerprints:
    """Sums of powers of one random base for each prime."""

    def __init__(self, seed: int):
        pick = random.Random(seed)
        self.seed, self.bases = seed, [pick.randrange(1 << 20, p) for p in PRIMES]

    def power(self, i: int, n: Column, inverse: bool = False) -> Column:
        """Base ``i`` to the power ``n``, looked up byte by byte."""
        p, found = PRIMES[i], F.lit(1).cast("long")
        base = pow(self.bases[i], -1 if inverse else 1, p)
        for shift in range(0, 40, 8):
            step, table = pow(base, 1 << shift, p), [1]
            for _ in range(255):
                table.append(table[-1] * step % p)
            digit = F.shiftrightunsigned(n.cast("long"), shift).bitwiseAND(F.lit(255))
            found = found * F.get(F.expr(f"array({', '.join(f'{v}L' for v in table)})"), digit.cast("int")) % p
        return found

    def term(self, i: int, text_id: str, place: Column) -> Column:
        """What the turn at ``place`` (from 0) adds to sum ``i``."""
        return F.pmod(F.xxhash64(text_id, F.lit(self.seed + i)), F.lit(PRIMES[i])) * self.power(i, place) % PRIMES[i]


def _stored(frame: DataFrame, name: str) -> DataFrame:
    folder = scratch_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def store_turns(turns: DataFrame) -> DataFrame:
    """The turns in order, each with a number that stands for its role and text.

    Returns ``conv_id``, ``place`` (from 0), ``length`` (turns of the conversation),
    ``text_id`` and ``n_bytes``.  Turns are ordered by ``turn`` (nulls first), then role
    and text digest.  They are numbered in blocks, so a very long conversation is spread
    over many tasks.
    """
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
    digest = F.unhex(F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("digest")
    texts = _stored(
        rows.groupBy("role", "text").count().select(digest, F.octet_length("text").cast("long").alias("n_bytes"), F.monotonically_increasing_id().alias("text_id")), "turn-texts"
    )
    if not texts.groupBy("digest").count().where("count > 1").isEmpty():
        raise ValueError("two different turns have the same SHA-256")
    rows = rows.select("conv_id", "turn", "role", digest, F.floor(F.col("turn") / BLOCK).alias("block")).join(texts, "digest")
    inside = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "role", "digest")
    rows = rows.select("conv_id", "block", "text_id", "n_bytes", (F.row_number().over(inside) - 1).cast("long").alias("inside"))
    whole = Window.partitionBy("conv_id")
    blocks = rows.groupBy("conv_id", "block").count().select(
        "conv_id", F.col("block").alias("of_block"), F.sum("count").over(whole).alias("length"),
        (F.sum("count").over(whole.orderBy(F.col("block").asc_nulls_first())) - F.col("count")).alias("before"),
    )
    return rows.join(blocks.withColumnRenamed("conv_id", "of"), F.expr("conv_id = of AND block <=> of_block")).select(
        "conv_id", (F.col("before") + F.col("inside")).alias("place"), "length", "text_id", "n_bytes"
    )


def run_sums(turns: DataFrame, prints: Fingerprints) -> DataFrame:
    """``turns`` with ``n`` (turns up to this one), its bytes, and the sums and bytes of all up to it."""
    terms = {f"sum{i}": prints.term(i, "text_id", F.col("place")) for i in range(len(PRIMES))}
    block = F.floor(F.col("place") / BLOCK)
    rows = turns.select("conv_id", "place", "length", "text_id", block.alias("block"), "n_bytes", F.col("n_bytes").alias("last_bytes"), *[t.alias(c) for c, t in terms.items()])
    totals = [*SUMS, "n_bytes"]
    inside = Window.partitionBy("conv_id", "block").orderBy("place")
    rows = rows.select("conv_id", "place", "length", "text_id", "last_bytes", "block", *[F.sum(c).over(inside).alias(c) for c in totals])
    earlier = Window.partitionBy("of").orderBy("of_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(F.col("conv_id").alias("of"), F.col("block").alias("of_block")).agg(*[F.max(c).alias(c) for c in totals])
    reduced = lambda total, column: total % PRIMES[SUMS.index(column)] if column in SUMS else total
    sums = [reduced(F.coalesce(F.sum(reduced(F.col(c), c)).over(earlier), F.lit(0)), c).alias(f"before_{c}") for c in totals]
    return rows.join(blocks.select("of", "of_block", *sums), F.expr("conv_id = of AND block = of_block")).select(
        "conv_id", (F.col("place") + 1).alias("n"), "length", "text_id", "last_bytes", *[reduced(F.col(c) + F.col(f"before_{c}"), c).alias(c) for c in totals]
    )


def branch_prefixes(runs: DataFrame, branches: DataFrame, prints: Fingerprints) -> DataFrame:
    """One row for each branch and number of its first turns, from 0 to all of them.

    Returns ``conv_id``, ``depth``, ``text_id`` of the last turn, ``upto`` (bytes of all
    turns so far), ``before`` (without the last one), ``whole`` (whether the branch has no more turns) and the sums.
    """
    lengths = runs.where("n = 1").select("conv_id", "length")
    known = branches.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.max(F.struct("head", "base_id")).alias("from"))
    plan = lengths.join(known, "conv_id", "left").select(
        "conv_id", "length", F.col("from.base_id").cast("long").alias("base_id"),
        F.greatest(F.coalesce("from.head", F.lit(0)), F.lit(0)).cast("long").alias("head"),
    )
    bases = lengths.select(F.col("conv_id").alias("base_id"), F.col("length").alias("base_length"))
    plan = plan.join(bases, "base_id", "left").withColumn("kept", F.least("head", F.coalesce("base_length", F.lit(0))))

    totals = [*SUMS, "n_bytes"]
    at = lambda key, n, tag: runs.select(F.col("conv_id").alias(key), F.col("n").alias(n), *[F.col(c).alias(f"{tag}_{c}") for c in totals])
    plan = plan.join(at("base_id", "kept", "base"), ["base_id", "kept"], "left").join(at("conv_id", "head", "own"), ["conv_id", "head"], "left")
    plan = _stored(plan.fillna(0, [f"{tag}_{c}" for tag in ("base", "own") for c in totals]), "branches")

    no_more = (F.col("length") <= F.col("head")).alias("whole")
    root = plan.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("text_id"), F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("before"),
                       (no_more & (F.col("kept") == 0)).alias("whole"), *[F.lit(0).cast("long").alias(c) for c in SUMS])
    heads = plan.where("kept > 0").select("conv_id", "base_id", "kept", no_more.alias("ends")).join(
        runs.withColumnRenamed("conv_id", "base_id").drop("length"), "base_id"
    ).where("n <= kept").select("conv_id", F.col("n").alias("depth"), "text_id", F.col("n_bytes").alias("upto"), (F.col("n_bytes") - F.col("last_bytes")).alias("before"),
        (F.col("ends") & (F.col("n") == F.col("kept"))).alias("whole"), *SUMS)

    def joined(i: int) -> Column:
        p, own = PRIMES[i], F.col(SUMS[i]) - F.col(f"own_{SUMS[i]}") + PRIMES[i]
        return ((F.col(f"base_{SUMS[i]}") + own % p * prints.power(i, F.col("head") - F.col("kept"), inverse=True)) % p).alias(SUMS[i])

    added = F.col("n_bytes") - F.col("own_n_bytes") + F.col("base_n_bytes")
    owns = runs.drop("length").join(plan.drop("base_id"), "conv_id").where("n > head").select(
        "conv_id", (F.col("n") - F.col("head") + F.col("kept")).alias("depth"), "text_id",
        added.alias("upto"), (added - F.col("last_bytes")).alias("before"),
        (F.col("n") == F.col("length")).alias("whole"), *[joined(i) for i in range(len(PRIMES))],
    )
    return root.unionByName(heads).unionByName(owns)


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids, in ascending order with commas between, of each node in ``ends``.

    Ids are first joined in blocks of a bounded range; one pass over the sorted blocks then
    hashes them piece by piece, so not even a very common conversation is held in memory.
    """
    keys = ["depth", *SUMS]
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    blocks = ends.groupBy(*keys, F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(F.array_join(ids, ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        closed = lambda: {**dict(zip(keys, node)), "ends_sha256": digest.hexdigest()}
        for batch in batches:
            found = []
            for *key, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    digest.update(b",")
                else:
                    if node:
                        found.append(closed())
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pylist(found, schema)
        if node:
            yield pa.RecordBatch.from_pylist([closed()], schema)

    schema = pa.schema([(k, pa.int64()) for k in keys] + [("ends_sha256", pa.string())])
    return blocks.repartition(*keys).sortWithinPartitions(*keys, "block").mapInArrow(run, ", ".join(f"{k} long" for k in keys) + ", ends_sha256 string")


def prefix_trie(turns: DataFrame, branches: DataFrame, seed: int = 1) -> DataFrame:
    """Every distinct sequence of first turns of all branches, as a node of a trie.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``.  ``branches`` has ``conv_id``,
    ``base_id``, ``head``: the branch starts with the first ``head`` turns of the base (all, if
    it has fewer; none, if there is no such base) and goes on with its own turns after its first
    ``head``.  Conversations without a row in ``branches`` stay as they are; of several rows
    that with the largest ``head`` counts.

    Returns per node ``conv_id`` (the smallest branch that starts with it), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (bytes of turns that need not be kept twice, over the subtree) and
    ``ends_sha256`` (of the ids of the branches that have no more turns).

    Null roles and texts are empty; turns without a ``conv_id`` belong to no conversation;
    repeated rows stay turns of their own; other columns are ignored; an empty table has no
    nodes.  If different texts ever share a fingerprint, all starts again with another base.
    """
    stored = _stored(store_turns(turns), "turns")
    keys = ["depth", *SUMS]
    while True:
        prints = Fingerprints(seed)
        prefixes = _stored(branch_prefixes(_stored(run_sums(stored, prints), "runs"), branches, prints), "prefixes")
        nodes = _stored(prefixes.groupBy(*keys).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("text_id").alias("text_id"), F.max("text_id").alias("other_id"),
            F.count(F.when(F.col("whole"), 1)).alias("n_ends"),
        ), "nodes")
        if nodes.where("text_id != other_id").isEmpty():
            break
        seed += len(PRIMES)

    # A branch owns the nodes of which it is the smallest member: the last ones on its path.
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("owns_from"), F.max(F.col("n_convs") == F.col("n_ends")).alias("leaf"))
    paths = prefixes.join(owned, "conv_id", "left")
    with_others = F.col("owns_from").isNull() | (F.col("depth") < F.col("owns_from"))
    shared = paths.where(with_others).groupBy("conv_id").agg(F.max("upto").alias("shared"))
    new_below = ~F.col("whole") & (F.col("owns_from") <= F.col("depth") + 1)
    below = paths.join(shared, "conv_id", "left").groupBy(*keys).agg(
        F.count(F.when(new_below, 1)).alias("n_children"), F.count(F.when(F.col("leaf"), 1)).alias("n_leaves"),
        F.coalesce(F.sum(F.when(with_others, F.col("shared") - F.col("before"))), F.lit(0)).alias("saved_tokens"),
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(c).alias(f"parent_{c}") for c in SUMS], F.col("conv_id").alias("parent_conv_id"))
    without_last = [F.pmod(F.col(c) - prints.term(i, "text_id", F.col("depth") - 1), F.lit(p)).alias(f"parent_{c}") for i, (c, p) in enumerate(zip(SUMS, PRIMES))]
    return (
        nodes.select("*", *without_last).join(parents, ["depth", *[f"parent_{c}" for c in SUMS]], "left")
        .join(below, keys).join(_id_digests(prefixes.where("whole")), keys, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    )
