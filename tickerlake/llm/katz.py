"""A Katz backoff model of runs of words in the corpus, and the score it gives to every text.

Counts are discounted after Good and Turing.  The mass this frees after some words goes
to the words never seen there, in proportion to their probability after one word less, and
so on down to single words; every conditional distribution sums to one over the known
words and one unknown word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.batches import END, REQUEST, Batch, Totals, each, ranges, requests, store_totals, tallies, tally, token_batches, totals
from tickerlake.llm.rows import id_column
from tickerlake.llm.words import distinct, mix
from tickerlake.session import scratch_dir

#: What a count loses no longer grows beyond this one.
LARGE = 5


def held_out() -> Column:
    """Whether a document is kept from learning: crc32 of its id as text leaves 2 when divided by 7."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


class _Runs(NamedTuple):
    """The distinct runs of some length in a batch, by sorted hash.

    ``at`` are the tokens that end one and ``run`` which they end; ``context`` is the run
    without its last word and ``suffix`` the run without its first, one word shorter each.
    """

    keys: np.ndarray
    at: np.ndarray
    run: np.ndarray
    context: np.ndarray | None = None
    suffix: np.ndarray | None = None


def _all_runs(b: Batch, order: int) -> list[_Runs]:
    """Runs of one word, two words and so on.  A text follows an end, and no run reaches beyond that."""
    n, end = len(b.tokens), np.int32(np.searchsorted(b.words, END))
    place = np.arange(n, dtype=np.int32) - np.repeat((np.cumsum(b.sizes) - b.sizes).astype(np.int32), b.sizes)
    found = [_Runs(b.words, np.arange(n, dtype=np.int32), b.tokens)]
    for length in range(2, order + 1):
        shorter = np.full(n, end, np.int32)
        shorter[found[-1].at] = found[-1].run
        at = np.flatnonzero(place >= length - 2).astype(np.int32)
        context = np.where(place[at] > 0, shorter[at - 1], end)
        keys, sample, run = distinct(mix(found[-1].keys[context] * np.uint64(0xD6E8FEB86659FD93) + b.words[b.tokens[at]]))
        found.append(_Runs(keys, at, run, context[sample], shorter[at[sample]]))
    return found


def _may_be_shared(runs: _Runs, shorter: Totals | None) -> np.ndarray:
    """Runs that other batches may have too: those have both shorter runs within as well."""
    if shorter is None:
        return np.ones(len(runs.keys), bool)
    return shorter.shared[runs.context] & shorter.shared[runs.suffix]


def _own_counts(b: Batch, runs: _Runs) -> np.ndarray:
    return np.bincount(runs.run, minlength=len(runs.keys)) * (not b.flag)


def _counts(folder: str, b: Batch, every: list[_Runs]) -> list[Totals]:
    """The stored counts of all runs, shortest first; what no other batch has is counted here."""
    found: list[Totals] = []
    for length, runs in enumerate(every, 1):
        n, sent = len(runs.keys), _may_be_shared(runs, found[-1] if found else None)
        mine = Totals(_own_counts(b, runs).astype(float), np.ones(n, bool), np.full(n, b.flag), np.zeros(n, bool))
        for all_runs, stored in zip(mine, totals(f"{folder}/counts-{length}", length, b.number)):
            all_runs[sent] = stored
        found.append(mine)
    return found


class Discount:
    """What Good and Turing's estimate leaves of each count, from how many keys have the counts 1, 2 and so on.

    The counts of counts are smoothed by the Yule-Simon law that has the same share of
    keys seen once.  So every count loses something and none loses all, however few are known.
    """

    def __init__(self, tally: list[float]):
        once = (tally[0] + 0.5) / (tally[-2] + 1)
        self.rho = once / (1 - once)
        few = np.array(tally[:LARGE])
        lost = self.loss(np.arange(1, LARGE + 1)) @ few + self.loss(LARGE) * (tally[-2] - few.sum())
        #: The probability of everything never seen.
        self.unseen = lost / tally[-1] if tally[-1] else 1.0

    def loss(self, counts: np.ndarray | int) -> np.ndarray:
        small = np.minimum(counts, LARGE)
        return small * self.rho / (small + 1 + self.rho)

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return counts - self.loss(counts)


class _Model:
    """How the stored counts and backoff sums become probabilities."""

    def __init__(self, folder: str, tally: list[list[float]]):
        self.folder, self.total, self.distinct = folder, tally[0][-1], tally[0][-2]
        self.discounts = [Discount(t) for t in tally]

    def words(self, counts: np.ndarray) -> np.ndarray:
        """The probability of each word by itself."""
        return np.where(counts > 0, self.discounts[0](counts) / max(self.total, 1), self.discounts[0].unseen)

    def seen(self, runs: _Runs, counts: list[Totals], length: int) -> np.ndarray:
        """For each distinct run that is known, the probability of its last word after the others."""
        return self.discounts[length - 1](counts[length - 1].sums) / np.maximum(counts[length - 2].sums, 1)[runs.context]

    def longer(self, b: Batch, runs: _Runs, counts: list[Totals], length: int, shorter: np.ndarray) -> np.ndarray:
        """The same for all runs, from the probabilities of those one word shorter."""
        found, known = self.seen(runs, counts, length), counts[length - 1].sums > 0
        if known.all():
            return found
        contexts = counts[length - 2].sums
        weights, asked = np.ones(len(contexts)), _open_contexts(runs, counts, length)
        if len(asked):
            kept, covered = totals(f"{self.folder}/backoff", -length, b.number, 2).sums.T
            weights[asked] = (1 - kept / contexts[asked]) / np.maximum(1 - covered, 1e-300)
        return np.where(known, found, weights[runs.context] * shorter[runs.suffix])


def _open_contexts(runs: _Runs, counts: list[Totals], length: int) -> np.ndarray:
    """Known contexts that have an unknown follower in the batch."""
    wanted = np.zeros(len(counts[length - 2].sums), bool)
    wanted[runs.context[counts[length - 1].sums == 0]] = True
    return np.flatnonzero(wanted & (counts[length - 2].sums > 0))


def score_texts(docs: DataFrame, order: int = 3, folder: str | None = None) -> DataFrame:
    """Learn the model from all documents that are not held out, and score every document.

    ``order`` is the number of words in the longest runs that are counted, 2 at least.
    Tokens are the words between white space, ``A``-``Z`` in lower case, and one end a
    text; null and empty texts are an end alone.  Returns one row per input row:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that were learned),
    ``train_tokens``, ``base_score`` (add-one unigram model) and ``score``, both log10
    probabilities of the whole text.  Empty tables give no rows; without any learned text
    every token is unknown.  Rows with a null ``doc_id`` keep it and are learned from; other
    columns are ignored.  The tables of counts and backoff
    weights are stored in ``folder``, which must be new and shared by the cluster.
    """
    spark = docs.sparkSession
    folder = folder or scratch_dir(spark, "katz")
    stored = token_batches(docs.select("doc_id", "text", F.coalesce(held_out(), F.lit(False)).alias("flag")), f"{folder}/tokens")
    parts = ranges(stored)

    def count(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in each(batches):
            *shorter, runs = _all_runs(b, length)
            sent = _may_be_shared(runs, _counts(folder, b, shorter)[-1] if shorter else None)
            counts = _own_counts(b, runs)
            yield from requests(length, b.number, parts, runs.keys[sent], counts[sent], tally(counts[~sent]))

    known = []
    for length in range(1, order + 1):
        store_totals(stored.mapInArrow(partial(count, length), REQUEST), f"{folder}/counts-{length}")
        known.append(tallies(spark, f"{folder}/counts-{length}", length)[-1])
    model = _Model(folder, known)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the known followers of each context keep of its count, and their probability after one word less."""
        for b in each(batches):
            every = _all_runs(b, order)
            counts = _counts(folder, b, every)
            shorter = model.words(counts[0].sums)
            for length in range(2, order + 1):
                runs, contexts = every[length - 1], every[length - 2].keys
                if b.flag:
                    asked = _open_contexts(runs, counts, length)
                    sums = np.zeros((len(asked), 2))
                else:  # all runs are known
                    mine = counts[length - 1].first & counts[length - 2].asked[runs.context]
                    asked, context = np.unique(runs.context[mine], return_inverse=True)
                    kept = model.discounts[length - 1](counts[length - 1].sums[mine])
                    sums = np.stack([np.bincount(context, w, len(asked)) for w in (kept, shorter[runs.suffix[mine]])], 1)
                    shorter = model.seen(runs, counts, length)
                yield from requests(-length, b.number, parts, contexts[asked], sums)

    store_totals(stored.mapInArrow(weigh, REQUEST), f"{folder}/backoff")

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in each(batches):
            every = _all_runs(b, order)
            counts = _counts(folder, b, every)
            alone, found, logs = counts[0].sums, model.words(counts[0].sums), np.zeros(len(b.tokens))
            for length in range(2, order + 1):  # the longest run that ends at a token counts
                runs = every[length - 1]
                found = model.longer(b, runs, counts, length, found)
                logs[runs.at] = np.log10(found)[runs.run]
            starts = np.cumsum(b.sizes) - b.sizes
            per_text = lambda values: np.add.reduceat(values, starts)
            base = np.log10((alone + 1) / (model.total + model.distinct + 1))
            yield pa.RecordBatch.from_pydict({
                "doc_id": id_column(b.doc_ids), "held_out": np.full(len(b.sizes), b.flag), "n_tokens": b.sizes,
                "n_known": per_text((alone > 0).astype(np.int64)[b.tokens]), "train_tokens": np.full(len(b.sizes), int(model.total)),
                "base_score": per_text(base[b.tokens]), "score": per_text(logs),
            })

    return stored.mapInArrow(
        evaluate, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
