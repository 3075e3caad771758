"""Ranked search of texts through bit-sliced signatures.

The index keeps documents of similar length in blocks.  A block has a table of bits with a
row for each bit of a signature and a column for each document, so one ``and`` of a few rows
tells for all documents at once whether they may hold a term.  Each term is entered once
for every level of ``LEVELS`` that its number of occurrences reaches.  Bits are only ever set
too often, so adding up the weights of the terms that seem present, level by level, gives
a score that no document exceeds.  Documents are scored exactly, from the counts stored
beside the bits, in the order of these bounds, until no other can reach the best ones.
Each block is a file of its own, so a task holds one at a time however many it searches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.storage import new_file, resolve
from tickerlake.llm.words import ALPHANUMERIC, mix, words
from tickerlake.session import scratch_dir

#: Occurrences from which a term is entered once more.
LEVELS = np.array([1, 2, 3, 5, 9, 17])
#: Rows of bits set for each entry, and bits of a signature for each entry of the longest document.
HASHES, SPARE = 3, 8
#: Documents in a block at most, bits in its table at most (a single document may have more), and terms read before blocks are closed.
BLOCK_DOCS, BLOCK_BITS, BATCH_TERMS = 2048, 1 << 26, 3_000_000
#: Documents scored exactly at a time, and items searched for together, about.
STEP, PIECE = 32, 10_000
#: Blocks that a task searches, and most tasks, which then search more.
TASK_BLOCKS, TASKS = 4, 10_000

INDEX = "file string, n_docs long, n_terms long"


def _entries(terms: np.ndarray, level: int) -> np.ndarray:
    """One row of hashes for each of the bits that ``terms`` set at a level."""
    seeds = np.arange(1, HASHES + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    return mix(terms[None, :] + seeds * np.uint64(level + 1))


def _block(ids: np.ndarray, known: np.ndarray, sizes: np.ndarray, docs: list[tuple[np.ndarray, np.ndarray]], width: int) -> dict:
    """The stored row of some documents, given the distinct terms of each and their counts."""
    starts = np.concatenate([[0], np.cumsum([len(t) for t, _ in docs])])
    terms, places = np.unique(np.concatenate([t for t, _ in docs]), return_inverse=True)
    counts, column = np.concatenate([c for _, c in docs]), np.repeat(np.arange(len(docs)), np.diff(starts))
    bits = np.zeros((width, len(docs)), bool)
    for level, least in enumerate(LEVELS):
        often = counts >= least
        for row in _entries(terms[places[often]], level) & np.uint64(width - 1):
            bits[row.astype(np.int64), column[often]] = True
    row = {"doc_ids": ids, "known": known, "sizes": sizes, "slices": np.packbits(bits, axis=1), "terms": terms, "held_by": np.bincount(places),
           "starts": starts, "places": places.astype(np.int32), "counts": counts.astype(np.int32)}
    return {k: v.tobytes() for k, v in row.items()} | {"width": width}


def _read_block(file: str, columns: list[str] | None = None) -> dict:
    system, path = resolve(file)
    table = pq.read_table(path, filesystem=system, partitioning=None, columns=columns)
    return {name: c[0].as_py() if name == "width" else c[0].as_buffer() for name, c in zip(table.column_names, table.columns)}


def _width(n_entries: int) -> int:
    return 1 << max(6, math.ceil(math.log2(max(1, n_entries) * SPARE)))


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Store the index of ``docs`` (``doc_id``, ``text``), and return a row for each block, which names its file."""

    def close(ids, known, sizes, docs) -> Iterator[pa.RecordBatch]:
        ids, known, sizes = map(np.concatenate, (ids, known, sizes))
        entries = np.array([sum(int((c >= least).sum()) for least in LEVELS) for _, c in docs])
        order, at = np.argsort(-entries, kind="stable"), 0
        while at < len(order):
            width = _width(int(entries[order[at]]))
            part = order[at : at + max(1, min(BLOCK_DOCS, BLOCK_BITS // width))]
            at += len(part)
            row = _block(ids[part], known[part], sizes[part], [docs[i] for i in part], width)
            with new_file(f"{folder}/blocks", ".parquet") as (out, path):
                pq.write_table(pa.table({k: [v] for k, v in row.items()}), out, compression="zstd", use_dictionary=False, write_statistics=False)
            yield pa.RecordBatch.from_pylist([{"file": path, "n_docs": int((sizes[part] > 0).sum()), "n_terms": int(sizes[part].sum())}])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, known, sizes, found, size = [], [], [], [], 0
        for batch in batches:
            column = batch.column("doc_id")
            all_ids, filled = pc.fill_null(column, 0).to_numpy(), column.is_valid().to_numpy(zero_copy_only=False)
            for block in words(batch.column("text"), ALPHANUMERIC):
                mine = slice(block.first, block.first + len(block.bounds) - 1)
                ids.append(all_ids[mine]), known.append(filled[mine]), sizes.append(np.diff(block.bounds))
                found += [np.unique(block.hashes[a:b], return_counts=True) for a, b in zip(block.bounds, block.bounds[1:])]
                size += len(block.hashes)
                if size >= BATCH_TERMS or len(found) >= 8 * BLOCK_DOCS:
                    yield from close(ids, known, sizes, found)
                    ids, known, sizes, found, size = [], [], [], [], 0
        if found:
            yield from close(ids, known, sizes, found)

    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    index = docs.sparkSession.read.parquet(f"{folder}/index")
    return index.repartitionByRange(min(TASKS, index.count() // TASK_BLOCKS + 1), "file")


class Queries:
    """Some of the searched items: their distinct terms, and for each item its terms and how often it has them."""

    def __init__(self, items: pa.Table):
        self.items = items.column("item").to_numpy()
        runs = [b.hashes[a:c] for b in words(items.column("text"), ALPHANUMERIC) for a, c in zip(b.bounds, b.bounds[1:])]
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *runs]))
        self.parts = [np.unique(np.searchsorted(self.terms, r), return_counts=True) for r in runs]

    def held_by(self, block: dict) -> tuple[np.ndarray, np.ndarray]:
        """How many documents of a block hold each of the terms, where any does: terms and numbers."""
        terms, counts = np.frombuffer(block["terms"], np.uint64), np.frombuffer(block["held_by"], np.int64)
        _, _, at = np.intersect1d(self.terms, terms, assume_unique=True, return_indices=True)
        return terms[at].view(np.int64), counts[at]


@cache
def _pieces(folder: str) -> list[list[str]]:
    """The stored items' files, in groups of about ``PIECE`` items."""
    system, base = resolve(folder)
    groups, size = [[]], 0
    for name in sorted(f.path for f in system.get_file_info(fs.FileSelector(base)) if f.path.endswith(".parquet")):
        if size >= PIECE:
            groups, size = [*groups, []], 0
        groups[-1].append(name)
        size += pq.read_metadata(name, filesystem=system).num_rows
    return [g for g in groups if g]


@lru_cache(maxsize=1)
def _queries(folder: str, piece: int) -> Queries:
    system, _ = resolve(folder)
    return Queries(pa.concat_tables(pq.read_table(name, filesystem=system, partitioning=None) for name in _pieces(folder)[piece]))


@lru_cache(maxsize=1)
def _weights(folder: str, held: str, piece: int, n_docs: int) -> np.ndarray:
    """The weight of each term of a piece, from the number of documents that hold it."""
    system, base = resolve(f"{held}/piece={piece}")
    terms, counts = _queries(folder, piece).terms, {}
    if system.get_file_info(base).type != fs.FileType.NotFound:
        counts = dict(zip(*(c.to_pylist() for c in pq.read_table(base, filesystem=system, partitioning=None, columns=["term", "n"]).columns)))
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(t, 0) + 1))) for t in terms.view(np.int64).tolist()], np.int64)


def _gain(often: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term that occurs ``often`` adds to a score, before its weight."""
    return 1_000_000_000 * often // (1000 * often + 12 * damping)


class Block:
    """A stored block, ready to be searched for some items."""

    def __init__(self, row: dict, terms: np.ndarray, n_docs: int, n_terms: int):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.doc_ids, self.known, self.sizes = read("doc_ids", np.int64), read("known", bool), read("sizes", np.int64)
        n = len(self.sizes)
        self.damping = np.array([75 + 25 * size * n_docs // max(1, n_terms) for size in self.sizes.tolist()], np.int64)
        slices = read("slices", np.uint8).reshape(row["width"], -1)
        present, most = [], [*(LEVELS[1:] - 1), np.iinfo(np.int64).max]
        for level in range(len(LEVELS)):
            rows = (_entries(terms, level) & np.uint64(row["width"] - 1)).astype(np.int64)
            present.append(np.bitwise_and.reduce(slices[rows]))
        self.present = np.stack(present)
        gains = np.array([_gain(np.minimum(self.sizes, m), self.damping) for m in most])
        self.steps = np.diff(gains, axis=0, prepend=0)

        held = read("terms", np.uint64)
        self.keys = np.repeat(np.arange(n), np.diff(read("starts", np.int64))) * len(held) + read("places", np.int32)
        self.counts, self.n_held = read("counts", np.int32), len(held)
        at = np.minimum(np.searchsorted(held, terms), max(0, len(held) - 1))
        self.places = np.where(held[at] == terms, at, -1) if len(held) else np.full(len(terms), -1)

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For every document, a score that it does not exceed."""
        sums = weights.astype(float) @ np.unpackbits(self.present[:, terms], axis=2, count=len(self.sizes))
        return (self.steps * sums.astype(np.int64)).sum(0)

    def scores(self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact scores of some documents."""
        places = self.places[terms]
        wanted = docs[:, None] * self.n_held + places[None, :]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        often = np.where((self.keys[at] == wanted) & (places >= 0), self.counts[at], 0).astype(np.int64)
        return (weights * _gain(often, self.damping[docs][:, None])).sum(1)

    def best(self, terms: np.ndarray, weights: np.ndarray, top: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the best, and their scores; ``top`` has the best scores so far, the lowest first."""
        bounds = self.bounds(terms, weights)
        left = np.flatnonzero(bounds >= max(1, top[0]))
        left = left[np.argsort(-bounds[left], kind="stable")]
        docs, scores = [left[:0]], [bounds[:0]]
        for at in range(0, len(left), STEP):
            some = left[at : at + STEP]
            if bounds[some[0]] < top[0]:
                break
            found = self.scores(some, terms, weights)
            good = found >= max(1, top[0])
            docs.append(some[good]), scores.append(found[good])
            top[:] = np.sort(np.concatenate([top, found[good]]))[-len(top) :]
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        return docs[scores >= top[0]], scores[scores >= top[0]]


def search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents for each item, by the terms that they share.

    ``docs`` has ``doc_id``, ``text``; ``items`` has ``item_id``, ``text``.  Terms are runs of
    letters and digits, ``A``-``Z`` in lower case.  Rare terms weigh more, repeated ones count less
    each time, and long documents count less; a term that an item repeats counts each time.  The
    score adds, for each of the item's terms, its weight times ``1e9 tf div (1000 tf + 12 m)``, where
    ``m`` is 75 and 25 times the document's length over the average length.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``: documents with a score above 0, equal
    scores by ascending ``doc_id`` (nulls last).  Null texts have no terms; every row is a document or an
    item of its own, also if it repeats another; other columns are ignored; empty tables give no rows.

    Tasks read the items in pieces from the shared checkpoint folder, so their number is not bound by memory.
    """
    spark = docs.sparkSession
    index, stored, held = build_index(docs, scratch_dir(spark, "signatures")), scratch_dir(spark, "items"), scratch_dir(spark, "held-by")
    items.select("item_id", "text", F.monotonically_increasing_id().alias("item")).write.option("maxRecordsPerFile", PIECE).parquet(stored)
    n_docs, n_terms = (int(n or 0) for n in index.agg(F.sum("n_docs"), F.sum("n_terms")).first())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                row = _read_block(file, ["terms", "held_by"])
                for piece in range(len(_pieces(stored))):
                    terms, n = _queries(stored, piece).held_by(row)
                    yield pa.record_batch([pa.array(np.full(len(n), piece)), pa.array(terms), pa.array(n)], ["piece", "term", "n"])

    index.mapInArrow(count, "piece long, term long, n long").groupBy("piece", "term").agg(
        F.sum("n").alias("n")
    ).write.partitionBy("piece").parquet(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops: dict[int, np.ndarray] = {}
        for batch in batches:
            for file in batch.column("file").to_pylist():
                row = _read_block(file)
                for piece in range(len(_pieces(stored))):
                    queries, weights = _queries(stored, piece), _weights(stored, held, piece, n_docs)
                    block = Block(row, queries.terms, n_docs, n_terms)
                    best = tops.setdefault(piece, np.zeros((len(queries.items), top), np.int64))
                    for item, (terms, repeats), so_far in zip(queries.items.tolist(), queries.parts, best):
                        found, scores = block.best(terms, weights[terms] * repeats, so_far)
                        if len(found):
                            ids = pa.array(block.doc_ids[found], mask=~block.known[found])
                            yield pa.record_batch([pa.array(np.full(len(found), item)), ids, pa.array(scores)], ["item", "doc_id", "score"])

    found = index.mapInArrow(run, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(spark.read.parquet(stored).select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
