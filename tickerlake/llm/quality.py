"""A text quality classifier: a small convolutional network over raw bytes, in numpy.

Each byte gets a learned vector; learned filters slide over overlapping chunks of
``2 * STEP`` bytes that cover the whole text; each filter keeps its strongest answer
anywhere in the text, and a logistic layer combines these into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.words import column, slices

STEP, WIDTH, FILTERS = 8, 8, 24


class Network(NamedTuple):
    """Learned weights; ``early`` and ``late`` are the two halves of every filter."""

    vectors: np.ndarray
    early: np.ndarray
    late: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def _padded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte codes (1 to 256, padding 0) of the texts, each filled up to whole steps and one empty step more."""
    lengths = np.diff(bounds)
    steps = -(-lengths // STEP) + 1
    first = np.concatenate([[0], np.cumsum(steps)])
    codes = np.zeros(first[-1] * STEP, np.int16)
    shift = np.repeat(first[:-1] * STEP - (bounds[:-1] - bounds[0]), lengths)
    codes[np.arange(len(shift)) + shift] = data[bounds[0] : bounds[-1]].astype(np.int16) + 1
    return codes.reshape(-1, STEP), first


def _answers(net: Network, codes: np.ndarray) -> np.ndarray:
    """Every filter's answer to the chunks that begin at each step but the last."""
    seen = net.vectors[codes].reshape(len(codes), STEP * WIDTH)
    return seen[:-1] @ net.early + seen[1:] @ net.late + net.bias


def _pooled(net: Network, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The strongest answer of each filter in each text, 0 at least."""
    if len(codes) < 2:
        return np.zeros((len(first) - 1, FILTERS), np.float32)
    answers = _answers(net, codes)
    answers[first[1:-1] - 1] = 0  # chunks that would reach into the next text
    return np.maximum(np.maximum.reduceat(np.vstack([answers, np.zeros_like(answers[:1])]), first[:-1]), 0)


def probabilities(net: Network, texts: pa.Array) -> np.ndarray:
    """The probability of good quality of each text; null texts count as empty."""
    data, bounds = column(texts)
    found = [np.zeros(0)]
    for at, end in slices(bounds):
        pooled = _pooled(net, *_padded(data, bounds[at : end + 1]))
        found.append(1 / (1 + np.exp(-(pooled @ net.weights + net.offset[0]).astype(np.float64))))
    return np.concatenate(found)


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 900, rate: float = 0.02, batch: int = 64, seed: int = 0) -> Network:
    """Learn the network from whole texts with labels 0 and 1 (both classes weigh the same).

    Without rows of both classes it gives the share of label 1 (0.5 without rows) for every text.
    """
    random = np.random.default_rng(seed)
    normal = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
    fan = (2 * STEP * WIDTH) ** -0.5
    parts = [normal(257, WIDTH, scale=1), normal(STEP * WIDTH, FILTERS, scale=fan), normal(STEP * WIDTH, FILTERS, scale=fan),
             np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float32), np.zeros(1, np.float32)]
    parts[0][0] = 0
    labels = np.asarray(labels, np.float32)
    if len(set(labels.tolist())) < 2:
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        parts[5][0] = np.log(share / (1 - share))
        return Network(*parts)
    parts[4] = normal(FILTERS, scale=0.3)
    class_weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    data, bounds = column(texts)
    rows = [_padded(data, bounds[i : i + 2])[0] for i in range(len(labels))]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parts]
    order = np.concatenate([random.permutation(len(rows)) for _ in range(steps * batch // len(rows) + 1)])
    for step in range(steps):
        chosen = order[step * batch : (step + 1) * batch]
        pace = rate * 0.5 * (1 + np.cos(np.pi * step / steps))
        codes = np.concatenate([rows[i] for i in chosen])
        first = np.concatenate([[0], np.cumsum([len(rows[i]) for i in chosen])])
        gradients = _gradients(Network(*parts), codes, first, labels[chosen], class_weight[chosen] / len(chosen))
        for p, g, (m, v) in zip(parts, gradients, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= pace * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(v / (1 - 0.99 ** (step + 1))) + 1e-7)
        parts[0][0] = 0
    return Network(*parts)


def _gradients(net: Network, codes: np.ndarray, first: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted log loss; only each filter's strongest chunk in a text takes part."""
    n = len(labels)
    answers = _answers(net, codes)
    best = np.zeros((n, FILTERS), np.int64)
    for i in range(n):
        if first[i + 1] - first[i] > 1:
            best[i] = first[i] + answers[first[i] : first[i + 1] - 1].argmax(0)
        else:
            best[i] = -1
    filters = np.arange(FILTERS)
    pooled = np.where(best >= 0, np.maximum(answers[best, filters], 0), 0)
    error = ((1 / (1 + np.exp(-(pooled @ net.weights + net.offset[0]))) - labels) * weight).astype(np.float32)
    back = np.where(pooled > 0, error[:, None] * net.weights, 0).astype(np.float32)
    chunk = np.maximum(best, 0)
    early, late = codes[chunk], codes[chunk + 1]  # texts x filters x STEP
    as_rows = lambda c: net.vectors[c].reshape(n, FILTERS, STEP * WIDTH)
    vectors = np.zeros_like(net.vectors)
    for part, filt in ((early, net.early), (late, net.late)):
        np.add.at(vectors, part.reshape(-1), (back[:, :, None] * filt.T).reshape(-1, WIDTH))
    return [
        vectors, np.einsum("nf,nfk->kf", back, as_rows(early)), np.einsum("nf,nfk->kf", back, as_rows(late)),
        back.sum(0), pooled.T.astype(np.float32) @ error, error.sum(keepdims=True),
    ]


def held_out() -> Column:
    """Whether a document is kept from learning: crc32 of its id as text leaves 1 when divided by 3."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, most: int = 1500) -> Network:
    """Fit the network on at most ``most`` labelled documents of each class that are not held out.

    The rows are those with the smallest hash of their id, whole texts, so the sample
    does not depend on row order; labels other than 0 and 1 are skipped.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = None
    for quality in (0, 1):
        part = known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    return fit(rows.column("text"), rows.column("quality").to_numpy())


def score(net: Network) -> Column:
    """The probability of good quality of the column ``text``, computed in Arrow batches."""

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(probabilities(net, texts))

    return run(F.col("text"))


def score_quality(docs: DataFrame, labels: DataFrame, most: int = 1500) -> DataFrame:
    """Score every document with a network learned from ``labels.quality``.

    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.5).  Only the text decides a score; null and
    empty texts get the score of a text without any signal, and equal texts get equal
    scores.  Other columns are ignored.
    """
    return docs.select("doc_id", held_out().alias("held_out"), score(train(docs, labels, most)).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, most: int = 1500) -> DataFrame:
    """The documents that the classifier accepts, columns as they were."""
    return docs.where(score(train(docs, labels, most)) >= 0.5)
