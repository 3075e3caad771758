"""Joining documents whose sets of word n-grams overlap by a given Jaccard similarity.

All n-grams of the corpus have one global order, from rare to frequent.  Two sets can
only be similar enough if they share one of their first n-grams in it, so documents
full of text of their own are never compared.  For the rest, the global order is cut
into fragments; a pair's overlap is counted in each fragment apart and summed.

Equal sets are one class, and a group of near copies is first compared with its most
typical member only.  Pairs that share a first n-gram and are still in different
components then follow, each of them, so no link that would join components is lost.

Links never leave a component.  To count them, all sets of a component are compared with
each other, in blocks that are dealt to many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.batches import REQUEST, Batch, each, ranges, requests, store_totals, token_batches, totals
from tickerlake.llm.rows import KEY, with_row_keys
from tickerlake.llm.words import mix
from tickerlake.operators.components import connected_components
from tickerlake.session import reliable_checkpoint, scratch_dir

#: Fragments of the global order: n-grams in at most so many documents, and all others.
PIVOTS = np.array([2, 4, 16, 256])
#: Most sets, and n-grams in them, that a block of a component holds, about.
BLOCK_SETS, BLOCK_GRAMS = 2048, 1_000_000
#: An n-gram in more sets of two blocks than this is compared as a column of a matrix.
OFTEN = 64

_SETS = "doc_id long, n_shingles long, high long, low long, own long, first array<long>, shared array<long>, cuts array<int>"


class _Sets:
    """The n-gram sets of one batch; ``keys`` are its distinct n-grams, ``grams`` places in them, text by text."""

    def __init__(self, batch: Batch, width: int):
        self.number, self.doc_ids = batch.number, batch.doc_ids
        hashes, lengths = batch.words[batch.tokens], batch.sizes - 1
        starts = np.cumsum(batch.sizes) - batch.sizes
        n = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        bounds = np.concatenate([[0], np.cumsum(n)])
        at = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], n)
        # A shorter text is one n-gram of all its words; their number takes part in the hash.
        used = np.repeat(np.minimum(lengths, width), n)
        grams = used.astype(np.uint64)
        for i in range(width):
            inside = i < used
            grams[inside] = mix(grams[inside] * np.uint64(0xD6E8FEB86659FD93) + hashes[at[inside] + i])
        sets = [np.unique(grams[a:b]) for a, b in zip(bounds, bounds[1:])]
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.keys, self.grams = np.unique(np.concatenate(sets), return_inverse=True)


def _describe(sets: _Sets, documents: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """One row per text; those that may have partners carry their shared n-grams in global order."""
    bounds = np.concatenate([[0], np.cumsum(sets.sizes)])
    counts = documents[sets.grams].astype(np.int64)
    alone = np.concatenate([[0], np.cumsum(counts == 1)])
    alone = alone[bounds[1:]] - alone[bounds[:-1]]
    prefix = np.where(sets.sizes > 0, sets.sizes - -(-percent * sets.sizes // 100) + 1, 0)
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(sets.keys ^ np.uint64(salt))[sets.grams])]) for salt in (0, 1)]
    digests = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
    first, shared, cuts = [], [], []
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if alone[i] >= prefix[i]:
            first.append(None), shared.append(None), cuts.append(None)
            continue
        grams, n = sets.keys[sets.grams[a:b]], counts[a:b]
        order = np.lexsort((grams, n))[alone[i] :]
        found = grams[order].view(np.int64)
        first.append(found[: prefix[i] - alone[i]]), shared.append(found)
        cuts.append(np.searchsorted(n[order], np.append(PIVOTS, np.iinfo(np.int64).max), "right").astype(np.int32))
    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    for at in range(0, len(first), 1024):
        part = slice(at, at + 1024)
        yield pa.RecordBatch.from_arrays([
            pa.array(sets.doc_ids[part]), pa.array(sets.sizes[part]), *(pa.array(d[part]) for d in digests), pa.array(alone[part]),
            pa.array(first[part], longs), pa.array(shared[part], longs), pa.array(cuts[part], ints),
        ], ["doc_id", "n_shingles", "high", "low", "own", "first", "shared", "cuts"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose overlap, summed over the fragments of the global order, is large enough."""
    fragments = sets.select("doc_id", "n_shingles", "shared", F.posexplode("cuts").alias("fragment", "end"), "cuts")
    start = F.when(F.col("fragment") == 0, 0).otherwise(F.element_at("cuts", F.greatest("fragment", F.lit(1))))
    fragments = fragments.withColumn("start", start).select(
        "doc_id", "n_shingles", "fragment", F.slice("shared", F.col("start") + 1, F.col("end") - F.col("start")).alias("grams")
    )
    one = fragments.select(F.col("doc_id").alias("src"), "fragment", F.col("grams").alias("a"), F.col("n_shingles").alias("n_a"))
    other = fragments.select(F.col("doc_id").alias("dst"), "fragment", F.col("grams").alias("b"), F.col("n_shingles").alias("n_b"))
    partial = pairs.join(one, "src").join(other, ["dst", "fragment"]).select(
        "src", "dst", (F.col("n_a") + F.col("n_b")).alias("total"), F.size(F.array_intersect("a", "b")).alias("both")
    )
    summed = partial.groupBy("src", "dst", "total").agg(F.sum("both").alias("both"))
    return summed.where(100 * F.col("both") >= percent * (F.col("total") - F.col("both"))).select("src", "dst")


def _named(rows: DataFrame, side: str) -> DataFrame:
    return rows.select("gram", *(F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != "gram"))


def _may_match(percent: int) -> Column:
    """Whether what follows a shared n-gram in both sets is enough, if it is the first one they share."""
    enough = percent * (F.col("n_shingles_a") + F.col("n_shingles_b"))
    left = F.least(F.col("n_shingles_a") - F.col("place_a"), F.col("n_shingles_b") - F.col("place_b"))
    return (100 + percent) * left >= enough


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.least("doc_id_a", "doc_id_b").alias("src"), F.greatest("doc_id_a", "doc_id_b").alias("dst")).distinct()


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set on the left shares with each on the right."""
    sizes, n = [len(s) for s in (*left, *right)], len(left)
    _, grams, counts = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    order = np.argsort(grams, kind="stable")
    rows, grams = np.repeat(np.arange(len(sizes)), sizes)[order], grams[order]
    both = np.zeros((n, len(right)), np.float32)
    often = counts > OFTEN
    common = often[grams]
    at, columns = rows[common], (np.cumsum(often) - 1)[grams[common]]
    for first in range(0, int(often.sum()), 4096):
        part = slice(*np.searchsorted(columns, [first, first + 4096]))
        matrix = np.zeros((len(sizes), 4096), np.float32)
        matrix[at[part], columns[part] - first] = 1
        both += matrix[:n] @ matrix[n:].T
    rows, grams = rows[~common], grams[~common]
    for apart in range(1, OFTEN):
        i = np.flatnonzero((grams[apart:] == grams[:-apart]) & (rows[:-apart] < n) & (rows[apart:] >= n))
        np.add.at(both, (rows[i], rows[i + apart] - n), 1)
    return both


def _count_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``class`` and ``linked``, the documents of other classes it is linked with, in components of three classes or more.

    ``members`` has ``class``, ``copies``, ``component`` and ``blocks``, into how many its component is cut.
    """

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        one, two = (k.as_py() for k in key[1:])
        table = table.sort_by("block")
        block, copies, n = (table.column(c).to_numpy() for c in ("block", "copies", "n_shingles"))
        flat = table.column("shared").combine_chunks()
        ends = np.cumsum(pc.list_value_length(flat).to_numpy())
        grams = np.split(flat.flatten().to_numpy(), ends[:-1])
        alone, split = one == two, int(np.searchsorted(block, one, "right"))
        left, right = (slice(0, None), slice(0, None)) if alone else (slice(0, split), slice(split, None))
        if not alone and split in (0, len(block)):  # the other block is empty
            return pa.table({"class": table.column("class")[:0], "linked": pa.array([], pa.int64())})
        both = _shared(grams[left], grams[right]).astype(np.int64)
        linked = 100 * both >= percent * (n[left, None] + n[None, right] - both)
        if alone:
            np.fill_diagonal(linked, False)
        found = linked @ copies[right]
        found = found if alone else np.concatenate([found, copies[left] @ linked])
        return pa.table({"class": table.column("class"), "linked": pa.array(found, pa.int64())})

    block = F.pmod(F.xxhash64("class"), F.col("blocks"))
    dealt = members.withColumn("block", block).join(sets.select(F.col("doc_id").alias("class"), "n_shingles", "shared"), "class")
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = dealt.groupBy("component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    return pairs.applyInArrow(run, "class long, linked long").groupBy("class").agg(F.sum("linked").alias("linked"))


def similar_documents(docs: DataFrame, width: int = 3, percent: int = 90, folder: str | None = None) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    A document's set holds its distinct runs of ``width`` words (between white space,
    ``A``-``Z`` in lower case); with fewer words all of them are one run.  Texts without
    words, null ones too, have an empty set and no links.  Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id``, the smallest ``doc_id`` that links
    lead to, or the document's own, and ``n_links``, the number of other rows it is linked
    with itself.  Rows with a null or repeated ``doc_id`` are documents of their own; a
    ``component_id`` is null if no document of the group has an id.  Empty tables give no
    rows; other columns are ignored.  ``folder`` for intermediate tables must be new and
    shared by the cluster.
    """
    rows, numbered = with_row_keys(docs.select("doc_id", "text"), F.col("doc_id").asc_nulls_last())
    sets, classes = _components(rows, width, percent, folder)
    classes = reliable_checkpoint(classes)
    crowds = classes.groupBy("component").agg(
        F.count("*").alias("classes"), F.sum("copies").alias("all"), F.sum("n_shingles").alias("grams")
    ).where("classes > 1")
    members = classes.join(crowds, "component")
    blocks = F.ceil(F.greatest(F.col("classes") / BLOCK_SETS, F.col("grams") / BLOCK_GRAMS))
    many = members.where("classes > 2").select("class", "copies", "component", blocks.alias("blocks"))
    # Two classes that are a component are linked.
    two = members.where("classes = 2").select("class", (F.col("all") - F.col("copies")).alias("linked"))
    linked = _count_links(many, sets, percent).unionByName(two)
    named = classes.join(linked, "class", "left").select(
        "high", "low", F.col("component").alias("component_id"), (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")
    )
    found = sets.select("doc_id", "n_shingles", "high", "low").join(named, ["high", "low"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    if not numbered:
        return found
    ids = rows.select(F.col(KEY).alias("key"), F.col("doc_id").cast("long").alias("id"))
    own, first = (ids.select(F.col("key").alias(c), F.col("id").alias(name)) for c, name in (("doc_id", "own"), ("component_id", "first")))
    return found.join(own, "doc_id").join(first, "component_id").select(
        F.col("own").alias("doc_id"), "n_shingles", F.col("first").alias("component_id"), "n_links"
    )


def _components(rows: DataFrame, width: int, percent: int, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The n-gram sets of all rows, which ``doc_id`` names by their keys, and the classes of equal sets.

    Classes have ``high`` and ``low``, the digests of their set, ``class``, their smallest
    key, ``copies``, ``n_shingles`` and ``component``, the smallest key that links lead to.
    """
    spark = rows.sparkSession
    folder = folder or scratch_dir(spark, "jaccard")
    stored = token_batches(rows.select(F.col(KEY).alias("doc_id"), "text", F.lit(False).alias("flag")), f"{folder}/tokens")
    parts = ranges(stored)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in each(batches):
            sets = _Sets(batch, width)
            yield from requests(1, sets.number, parts, sets.keys, np.bincount(sets.grams, minlength=len(sets.keys)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in each(batches):
            sets = _Sets(batch, width)
            documents = totals(f"{folder}/counts", 1, batch.number).sums
            yield from _describe(sets, documents, percent)

    store_totals(stored.mapInArrow(count, REQUEST), f"{folder}/counts")
    stored.mapInArrow(describe, _SETS).write.parquet(f"{folder}/sets")
    sets = spark.read.schema(_SETS).parquet(f"{folder}/sets")

    classes = sets.where("n_shingles > 0").groupBy("high", "low").agg(
        F.min("doc_id").alias("class"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles")
    )
    kept = sets.where("first is not null").join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi")
    index = reliable_checkpoint(
        kept.select("doc_id", "n_shingles", "own", F.posexplode("first").alias("at", "gram"))
        .select("doc_id", "n_shingles", (F.col("own") + F.col("at")).alias("place"), "gram")
    )

    # The most typical document of a gram has the fewest rarer ones before it.
    typical = index.groupBy("gram").agg(F.min(F.struct("place", "doc_id", "n_shingles")).alias("t"), F.count("*").alias("n")).where("n > 1")
    typical = typical.select("gram", *(F.col(f"t.{c}").alias(f"{c}_b") for c in ("place", "doc_id", "n_shingles")))
    stars = _named(index, "a").join(typical, "gram").where((F.col("doc_id_a") != F.col("doc_id_b")) & _may_match(percent))
    links = reliable_checkpoint(_similar(_pairs(stars), sets, percent))
    joined = reliable_checkpoint(connected_components(index.select(F.col("doc_id").alias("node")), links))

    placed = index.join(joined.withColumnRenamed("node", "doc_id"), "doc_id")
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_rows = reliable_checkpoint(placed.join(mixed.select("gram"), "gram", "left_semi"))
    apart = _named(open_rows, "a").join(_named(open_rows, "b"), "gram").where((F.col("component_a") < F.col("component_b")) & _may_match(percent))
    pairs = _pairs(apart)
    more = reliable_checkpoint(_similar(pairs.join(links, ["src", "dst"], "left_anti"), sets, percent))
    if not more.isEmpty():
        joined = connected_components(joined.select("node"), links.unionByName(more))

    moved = joined.where("node != component").select(F.col("node").alias("class"), "component")
    return sets, classes.join(moved, "class", "left").withColumn("component", F.coalesce("component", "class"))


def drop_similar(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """The documents without all but one of each linked group, columns as they were.

    The one with the smallest ``doc_id`` stays; one with a null ``doc_id`` only if no other has any.
    """
    rows, _ = with_row_keys(docs, F.col("doc_id").asc_nulls_last())
    sets, classes = _components(rows, width, percent)
    dropped = sets.select("doc_id", "high", "low").join(classes, ["high", "low"]).where("doc_id != component")
    return rows.join(dropped.select(F.col("doc_id").alias(KEY)), KEY, "left_anti").drop(KEY)
