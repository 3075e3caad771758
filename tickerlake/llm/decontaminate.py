"""Finding benchmark passages in training texts with an FM-index of each shard.

A shard's words become symbols, and a Burrows-Wheeler transform of their sequence,
held in a wavelet matrix, tells by ranks alone how often and where a phrase occurs.
All phrases are searched backwards at once; occurrences are located through sampled
suffix positions and merged into the spans to remove.

Only runs of words that the benchmark uses, as long as its shortest phrase at least,
enter the index: no phrase can occur anywhere else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import resolve
from tickerlake.llm.words import ALPHANUMERIC, words
from tickerlake.session import scratch_dir

#: Every so many-th position of a run keeps its place in the text.
SAMPLED = 8

#: A word, as ``ALPHANUMERIC`` has it.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit a level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            ones = (symbols >> shift & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((shift, before, len(symbols) - before[-1]))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        start = np.zeros_like(at)
        for shift, before, zeros in self.levels:
            one = (symbols >> shift & 1).astype(bool)
            at = np.where(one, zeros + before[at], at - before[at])
            start = np.where(one, zeros + before[start], start - before[start])
        return at - start


class FMIndex:
    """Full-text index of runs of symbols, each run closed by a 0; other symbols are positive."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        order = _suffixes(symbols)
        last = symbols[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.matrix = WaveletMatrix(last, max(1, int(symbols.max(initial=0)).bit_length()))
        self.last = last
        begins = np.append(True, symbols[:-1] == 0)
        place = np.arange(n) - np.maximum.accumulate(np.where(begins, np.arange(n), 0))
        self.sampled = (place % SAMPLED == 0)[order]
        self.order = np.where(self.sampled, order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; rows are filled up with -1 on the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for column in phrases.T[::-1]:
            live = np.flatnonzero((column >= 0) & (low < high))
            symbol = column[live]
            known = symbol < len(self.first) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.first[symbol] + self.matrix.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.matrix.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each suffix: steps back to a sampled one are counted."""
        rows, steps, places = rows.copy(), np.zeros(len(rows), np.int64), np.full(len(rows), -1)
        open_rows = np.arange(len(rows))
        while len(open_rows):
            at = rows[open_rows]
            done = self.sampled[at]
            places[open_rows[done]] = self.order[at[done]] + steps[open_rows[done]]
            open_rows, at = open_rows[~done], at[~done]
            symbol = self.last[at]
            rows[open_rows] = self.first[symbol] + self.matrix.rank(symbol, at)
            steps[open_rows] += 1
        return places


def _suffixes(symbols: np.ndarray) -> np.ndarray:
    """The suffix array by prefix doubling; every 0 is a symbol of its own, in order of position."""
    ends = np.cumsum(symbols == 0)
    rank = np.where(symbols == 0, ends - 1, symbols.astype(np.int64) + (ends[-1] if len(ends) else 0))
    order, length = np.argsort(rank, kind="stable"), 1
    rank_of = lambda keys: np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
    rank[order] = rank_of(rank[order])
    while len(order) and rank[order[-1]] < len(symbols) - 1:
        after = np.zeros(len(symbols), np.int64)
        after[:-length] = rank[length:] + 1
        keys = rank * (len(symbols) + 1) + after
        order = np.argsort(keys, kind="stable")
        rank[order] = rank_of(keys[order])
        length *= 2
    return order


class Phrases:
    """The windows of ``width`` words of some benchmark items, as rows of places in their sorted words."""

    def __init__(self, items: pa.Table, width: int):
        self.items = [str(x) for x in items.column("item_id").to_pylist()]
        runs: list[np.ndarray] = []
        for block in words(items.column("text"), ALPHANUMERIC):
            runs += [block.hashes[a:b] for a, b in zip(block.bounds, block.bounds[1:])]
        self.words = np.unique(np.concatenate(runs)) if runs else np.zeros(0, np.uint64)
        rows, owners = [np.zeros((0, width), np.int64)], [np.zeros(0, np.int64)]
        for item, run in enumerate(runs):
            if len(run):
                symbols = np.searchsorted(self.words, run) + 1
                filled = np.concatenate([np.full(max(0, width - len(run)), -1), symbols])
                windows = np.lib.stride_tricks.sliding_window_view(filled, width)
                rows.append(windows), owners.append(np.full(len(windows), item))
        self.rows, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        order = np.argsort(which, kind="stable")
        self.owners, self.bounds = np.concatenate(owners)[order], np.searchsorted(which[order], np.arange(len(self.rows) + 1))
        self.lengths = (self.rows >= 0).sum(1)

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, set[tuple[int, int]]]:
        """Which words of a shard lie inside an occurrence, and the pairs of text and item that occur."""
        hit = np.zeros(len(hashes) + 1, np.int64)
        if not len(self.rows) or not len(hashes):
            return hit[:-1] > 0, set()
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        opens = known & np.append(True, ~known[:-1] | (text[1:] != text[:-1]))
        closes = known & np.append(~known[1:] | (text[1:] != text[:-1]), True)
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        long = ends - starts >= self.lengths.min()
        starts, sizes = starts[long], (ends - starts)[long] + 1
        if not len(starts):
            return hit[:-1] > 0, set()
        upto = np.cumsum(sizes)
        places = np.arange(upto[-1]) + np.repeat(starts - (upto - sizes), sizes)
        symbols = at[np.minimum(places, len(at) - 1)] + 1
        symbols[upto - 1] = 0
        index = FMIndex(symbols)
        low, high = index.search(self.rows)
        found = np.repeat(np.arange(len(low)), high - low)
        ranks = np.arange(len(found)) + np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low)
        begin = places[index.locate(ranks)]
        np.add.at(hit, begin, 1)
        np.add.at(hit, begin + self.lengths[found], -1)
        pairs = np.unique(np.stack([text[begin], found]), axis=1).T if len(begin) else ()
        items = {(int(t), int(i)) for t, row in pairs for i in self.owners[self.bounds[row] : self.bounds[row + 1]]}
        return np.cumsum(hit[:-1]) > 0, items


@cache
def _pieces(folder: str) -> list[pq.ParquetFile]:
    system, base = resolve(folder)
    names = sorted(f.path for f in system.get_file_info(fs.FileSelector(base)) if f.path.endswith(".parquet"))
    return [pq.ParquetFile(name, filesystem=system) for name in names]


@cache
def _first(folder: str, width: int) -> Phrases:
    return Phrases(_pieces(folder)[0].read(), width)


def _phrases(folder: str, width: int) -> Iterator[Phrases]:
    """The stored benchmark, piece by piece; each Python worker keeps the first one ready."""
    for i, piece in enumerate(_pieces(folder)):
        yield Phrases(piece.read(), width) if i else _first(folder, width)


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """The characters of each run of hit words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)
    places = [m.span() for m in _WORD.finditer(text)]
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in edges.tolist()]


def benchmark_hits(benchmark: DataFrame, width: int = 13, piece: int = 20_000) -> Column:
    """What of the benchmark occurs in the column ``text``: ``n_words``, ``n_hit``, ``items``, ``spans``.

    ``spans`` are the merged passages, each with the characters where it starts and ends.

    Tasks read the benchmark from the shared checkpoint folder in pieces of ``piece``
    items, so its size is not bound by the driver's memory or a worker's.
    """
    folder = scratch_dir(benchmark.sparkSession, "phrases")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    items.coalesce(1).write.option("maxRecordsPerFile", piece).parquet(folder)

    @F.arrow_udf("n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            n_words, n_hit, items, spans = [], [], [], []
            for block in words(texts, ALPHANUMERIC):
                hit = np.zeros(len(block.hashes), bool)
                found: list[set[str]] = [set() for _ in block.bounds[1:]]
                for phrases in _phrases(folder, width):
                    inside, pairs = phrases.find(block.hashes, block.bounds)
                    hit |= inside
                    for text, item in pairs:
                        found[text].add(phrases.items[item])
                upto = np.concatenate([[0], np.cumsum(hit)])
                n_words += np.diff(block.bounds).tolist()
                n_hit += (upto[block.bounds[1:]] - upto[block.bounds[:-1]]).tolist()
                items += map(sorted, found)
                for i, (a, b) in enumerate(zip(block.bounds, block.bounds[1:])):
                    spans.append(_spans(texts[block.first + i].as_py(), hit[a:b]) if found[i] else [])
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
            columns = map(pa.array, (n_words, n_hit, items, spans), kinds)
            yield pa.StructArray.from_arrays(list(columns), ["n_words", "n_hit", "items", "spans"])

    return run(F.col("text"))


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """How much of every document lies inside passages of the benchmark.

    Words are runs of letters and digits, ``A``-``Z`` in lower case.  A passage is any
    ``width`` consecutive words of an item, or all words of a shorter one.  Returns one
    row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside a passage),
    ``items`` (ids, as sorted strings, of the items whose passages occur), ``spans`` (the
    characters of each run of hit words, ``start`` up to ``end``) and ``contaminated``: whether at least a twentieth of the words is hit.  Null and empty
    texts and items have no words; empty tables give no rows and no hits; repeated rows
    count each; other columns are ignored.
    """
    return docs.select("doc_id", benchmark_hits(benchmark, width).alias("hits")).select(
        "doc_id", "hits.*", _contaminated(F.col("hits")).alias("contaminated")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """The documents that are not contaminated, columns as they were."""
    return docs.where(~_contaminated(benchmark_hits(benchmark, width)))


def cut_passages(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """All documents without the passages of the benchmark, columns as they were.

    A text is changed only where a passage is cut out; null texts stay null.
    """
    rows = docs.withColumn("_spans", benchmark_hits(benchmark, width)["spans"])
    ends = F.concat(F.array(F.lit(0)), F.transform("_spans", lambda s: s["end"]))
    starts = F.concat(F.transform("_spans", lambda s: s["start"]), F.array(F.char_length("text")))
    parts = F.zip_with(ends, starts, lambda a, b: F.substr("text", a + 1, b - a))
    return rows.withColumn("text", F.when(F.size("_spans") > 0, F.array_join(parts, "")).otherwise(F.col("text"))).drop("_spans")


def _contaminated(hits: Column) -> Column:
    return (hits["n_hit"] > 0) & (20 * hits["n_hit"] >= hits["n_words"])
