"""Batches of hashed tokens, and totals of their keys over the whole corpus.

Texts become batches of tokens, each in a file of its own, so that a task holds one at a
time however many it has to read.  A batch sends the keys it counts
(hashes of words, word pairs and the like), cut into ranges of the hash space, to
the tasks that add each range up over all batches, and finds its own totals in a
table partitioned by batch.  Neither the counts nor the texts ever meet in one place,
and a key that fills a tenth of the corpus costs no more than any other: a batch
sends it once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.rows import id_numbers
from tickerlake.llm.storage import new_file, resolve
from tickerlake.llm.words import SPACED, distinct, words

#: Tokens in one batch (a longer text makes a longer batch) and in one range of hashes, about.
BATCH_TOKENS, RANGE_TOKENS = 1_000_000, 2_000_000
#: Most tasks that the batches are dealt to.
TASKS = 10_000
#: Totals 1 to TALLIED are counted, to tell how many keys have them.
TALLIED = 6
#: Stands for the end of a text.
END = np.uint64(0)

_BATCH = "batch long, flag boolean, n_tokens long, file string"
REQUEST = "level int, part long, batch long, keys binary, values binary, tally array<double>"
REPLY = "level int, part long, batch long, totals binary, first binary, asked binary, shared binary, tally array<double>"
_TALLY = pa.list_(pa.float64())


def token_batches(docs: DataFrame, folder: str) -> DataFrame:
    """Store the tokens of all texts: words between white space, in lower case, and one end a text.

    ``docs`` has ``doc_id``, ``text`` and ``flag``.  Texts with and without the flag go to batches of their own.
    Returns a row for each batch, which names its file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting = {flag: ([], [], []) for flag in (False, True)}

        def close(flag: bool) -> pa.RecordBatch:
            doc_ids, sizes, hashes = (np.concatenate(kept) for kept in waiting[flag])
            for kept in waiting[flag]:
                kept.clear()
            found, _, tokens = distinct(hashes)
            row = {"doc_ids": doc_ids, "sizes": sizes, "words": found, "tokens": tokens}
            with new_file(f"{folder}/files", ".parquet") as (out, path):
                pq.write_table(pa.table({k: [v.tobytes()] for k, v in row.items()}), out, compression="zstd", use_dictionary=False, write_statistics=False)
            return pa.RecordBatch.from_pylist([{"batch": number, "flag": flag, "n_tokens": len(tokens), "file": path}])

        for batch in batches:
            ids = id_numbers(batch.column("doc_id"))
            flags = batch.column("flag").to_numpy(zero_copy_only=False).astype(bool)
            for block in words(batch.column("text"), SPACED):
                texts = slice(block.first, block.first + len(block.bounds) - 1)
                sizes, hashes = np.diff(block.bounds) + 1, np.insert(block.hashes, block.bounds[1:], END)
                for flag, kept in waiting.items():
                    mine = flags[texts] == flag
                    if mine.any():
                        for column, values in zip(kept, (ids[texts][mine], sizes[mine], hashes[np.repeat(mine, sizes)])):
                            column.append(values)
                    if sum(map(len, kept[2])) >= BATCH_TOKENS:
                        yield close(flag)
                        number += 1
        for flag, kept in waiting.items():
            if kept[0]:
                yield close(flag)
                number += 1

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "flag").mapInArrow(run, _BATCH)
    rows.write.parquet(f"{folder}/batches")
    stored = docs.sparkSession.read.parquet(f"{folder}/batches")
    return stored.repartitionByRange(min(TASKS, max(1, stored.count())), "batch")


class Batch:
    """The texts of one batch: ``tokens`` are places in the sorted, distinct hashes ``words``."""

    def __init__(self, number: int, flag: bool, file: str):
        system, path = resolve(file)
        table = pq.read_table(path, filesystem=system, partitioning=None)
        read = lambda name, kind: np.frombuffer(table.column(name)[0].as_buffer(), kind)
        self.number, self.flag = number, flag
        self.doc_ids, self.sizes = read("doc_ids", np.int64), read("sizes", np.int64)
        self.words, self.tokens = read("words", np.uint64), read("tokens", np.int32)


def each(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
    """The batches that rows of the stored table name, one at a time."""
    for batch in batches:
        for row in batch.to_pylist():
            yield Batch(row["batch"], row["flag"], row["file"])


def ranges(batches: DataFrame) -> int:
    """The number of ranges to cut the hash space into."""
    return int((batches.agg(F.sum("n_tokens")).first()[0] or 0) // RANGE_TOKENS + 1)


def tally(counts: np.ndarray) -> np.ndarray:
    """How many keys have the totals 1 to ``TALLIED``, how many have any, and the sum."""
    few = np.bincount(np.minimum(counts, TALLIED + 1).astype(np.int64), minlength=TALLIED + 2)
    return np.array([*few[1 : TALLIED + 1], few[1:].sum(), counts.sum()], np.float64)


def requests(level: int, batch: int, parts: int, keys: np.ndarray, values: np.ndarray, more: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Cut sorted keys and their rows of values into equal ranges of the hash space.

    Levels from 1 on are counts; those below 0 are for other sums.  ``more`` is the tally
    of keys that the batch need not send, as no other has them.
    """
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(keys)).tolist()
    schema = pa.schema([("level", pa.int32()), ("part", pa.int64()), ("batch", pa.int64()), ("keys", pa.binary()), ("values", pa.binary()), ("tally", _TALLY)])
    if more is not None:
        nothing = {"keys": b"", "values": _small(values[:0])}
        yield pa.RecordBatch.from_pylist([{"level": level, "part": batch % parts, "batch": batch, **nothing, "tally": more.tolist()}], schema)
    for at in range(0, len(edges) - 1, 1024):
        yield pa.RecordBatch.from_pylist([
            {"level": level, "part": int(part[a]), "batch": batch, "keys": _steps(keys[a:b]), "values": _small(values[a:b])}
            for a, b in zip(edges[at : at + 1024], edges[at + 1 : at + 1025])
        ], schema)


def _steps(keys: np.ndarray) -> bytes:
    """Sorted keys as steps from one to the next, all lowest bytes first: the highest are zeros, which compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _keys(steps: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(8, len(steps) // 8).T).view(np.uint64)[:, 0])


def _small(values: np.ndarray) -> bytes:
    """Values behind a byte that names their type, column by column, whole numbers in the fewest bytes."""
    if values.dtype.kind != "f":
        values = values.astype(np.min_scalar_type(values.max(initial=0)))
    return values.dtype.char.encode() + values.T.tobytes()


def _large(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.dtype(chr(data[0])), offset=1).astype(np.float64)


def _add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of each key of a range over all batches, given back to every batch that asked.

    ``first`` marks each key in one batch alone, one that counts it if any does, ``asked`` keys that some batch does not
    count itself but wants to know, ``shared`` those of several batches; ``tally`` has, once for each range, how
    many keys have the totals 1 to TALLIED, how many have any, and the sum.  Sums other than counts go only to
    batches that add nothing to them.
    """
    level, part = (k.as_py() for k in key)
    whole, rows, more = level > 0, [], np.zeros(TALLIED + 2)
    for b in batches:
        for number, steps, data, given in zip(*(b.column(c).to_pylist() for c in ("batch", "keys", "values", "tally"))):
            if given:
                more += given
            if steps:
                rows.append((number, _keys(steps), data, data.count(0, 1) < len(data) - 1))
    rows.sort(key=lambda r: not r[3])
    found, sample, which = distinct(np.concatenate([np.zeros(0, np.uint64), *(r[1] for r in rows)]))
    width = len(_large(rows[0][2])) // len(rows[0][1]) if rows else 1
    sums, asked, at = np.zeros((width, len(found))), np.zeros(len(found), bool), 0
    for _, keys, data, _ in rows:
        mine, values = which[at : (at := at + len(keys))], _large(data).reshape(width, -1)
        sums[:, mine] += values
        asked[mine] |= values[0] == 0
    first, shared = np.zeros(len(which), bool), np.bincount(which, minlength=len(found)) > 1
    first[sample] = True
    counted = (tally(sums[0]) + more).tolist() if whole else None
    schema = pa.schema([("level", pa.int32()), ("part", pa.int64()), ("batch", pa.int64()), *((c, pa.binary()) for c in ("totals", "first", "asked", "shared")), ("tally", _TALLY)])
    if whole:
        yield pa.RecordBatch.from_pylist([{"level": level, "part": part, "batch": -1, "totals": b"", "first": b"", "asked": b"", "shared": b"", "tally": counted}], schema)
    at = 0
    for number, keys, _, adds in rows:
        mine = slice(at, at := at + len(keys))
        if whole or not adds:
            totals = sums[:, which[mine]].T
            marks = {"first": first[mine], "asked": asked[which[mine]], "shared": shared[which[mine]]} if whole else {}
            yield pa.RecordBatch.from_pylist([{
                "level": level, "part": part, "batch": number, "totals": _small(totals.astype(np.int64) if whole else totals),
                **{name: np.packbits(bits).tobytes() for name, bits in marks.items()},
            }], schema)


def store_totals(asked: DataFrame, folder: str) -> None:
    """Add up all requests and store each batch's totals in a table partitioned by level and batch."""
    replies = asked.groupBy("level", "part").applyInArrow(_add_up, REPLY)
    replies.repartition("batch").write.partitionBy("level", "batch").parquet(folder)


class Totals(NamedTuple):
    """The totals of a batch's sorted keys, which of the keys it alone accounts for, which others ask for, and which others have too."""

    sums: np.ndarray
    first: np.ndarray
    asked: np.ndarray
    shared: np.ndarray


def totals(folder: str, level: int, batch: int, width: int = 1) -> Totals:
    """What ``store_totals`` found for the keys that a batch sent; a batch that sent none has none.  ``width`` values belong to a key."""
    system, base = resolve(f"{folder}/level={level}/batch={batch}")
    if system.get_file_info(base).type == fs.FileType.NotFound:
        return Totals(np.zeros(0) if width == 1 else np.zeros((0, width)), *[np.zeros(0, bool)] * 3)
    table = pq.read_table(base, filesystem=system, columns=["part", "totals", *Totals._fields[1:]], partitioning=None).sort_by("part")
    found = [_large(t).reshape(width, -1).T for t in table.column("totals").to_pylist()]
    marks = lambda name: np.concatenate([
        np.unpackbits(np.frombuffer(bits, np.uint8), count=len(t)) for bits, t in zip(table.column(name).to_pylist(), found)
    ]).astype(bool) if level > 0 else np.zeros(0, bool)
    sums = np.concatenate(found)
    return Totals(sums[:, 0] if width == 1 else sums, *map(marks, Totals._fields[1:]))


def tallies(spark, folder: str, levels: int) -> list[list[float]]:
    """For the levels from 1 on: how many keys have the totals 1 to TALLIED, how many have any, and the sum of all."""
    sums = [F.sum(F.col("tally")[i]) for i in range(TALLIED + 2)]
    stored = spark.read.schema(REPLY).parquet(folder).where("batch = -1")
    found = {r[0]: list(r[1:]) for r in stored.groupBy("level").agg(*sums).collect()}
    return [found.get(level, [0.0] * (TALLIED + 2)) for level in range(1, levels + 1)]
