"""Files of token ids in directly addressable codes.

The ids of many documents are cut into chunks of 8 bits.  Level 0 holds the lowest
chunk of every id, level 1 the next chunk of those ids that have one, and so on; a
bitmap on each level marks the ids that continue, and a rank directory beside it
counts the marks before every ``RANK_EVERY`` bits.  Any token can so be read alone.

A file holds, in little-endian order: the magic ``DACTOK01``; the number of levels,
of documents and of ids (u64 each); the document ids (i64); the bounds of the
documents (u64, one more than there are documents); and for every level the number
of its chunks (u64), the chunks, the bitmap (bits from the lowest, whole bytes) and
the rank directory (u64).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.rows import id_column, id_numbers
from tickerlake.llm.storage import new_file, open_random
from tickerlake.llm.tokenizing import encode_column
from tickerlake.session import scratch_dir

MAGIC = b"DACTOK01"
RANK_EVERY = 512
#: Ids gathered before a file is closed and the next begun.
MOST_IDS = 1 << 25


def encode_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(chunks, bitmap, rank directory) of each level of unsigned ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        counts = np.concatenate([[0], np.cumsum(more)])
        levels.append((rest.astype(np.uint8), np.packbits(more, bitorder="little"), counts[: len(rest) + 1 : RANK_EVERY].astype("<u8")))
        rest = rest[more] >> np.uint32(8)
    return levels


def write_ids(out, doc_ids: np.ndarray, bounds: np.ndarray, ids: np.ndarray) -> None:
    """Write one file of documents; ``ids[bounds[i]:bounds[i + 1]]`` are those of the i-th."""
    levels = encode_levels(ids)
    out.write(MAGIC + np.array([len(levels), len(doc_ids), len(ids)], "<u8").tobytes())
    out.write(np.asarray(doc_ids, "<i8").tobytes() + np.asarray(bounds, "<u8").tobytes())
    for chunks, bitmap, ranks in levels:
        out.write(np.array([len(chunks)], "<u8").tobytes() + chunks.tobytes() + bitmap.tobytes() + ranks.tobytes())


class TokenFile:
    """Random access to a file of token ids; only the directory is read at first."""

    def __init__(self, source):
        self.source = source
        if source.read_at(8, 0) != MAGIC:
            raise ValueError("not a file of token ids")
        self._at = 8
        levels, documents, self.n_ids = map(int, self._take("<u8", 3))
        self.doc_ids, self.bounds = self._take("<i8", documents), self._take("<u8", documents + 1).astype(np.int64)
        self.levels = []
        for _ in range(levels):
            (n,) = map(int, self._take("<u8", 1))
            chunks, self._at = self._at, self._at + n
            bitmap, self._at = self._at, self._at + -(-n // 8)
            self.levels.append((chunks, bitmap, self._take("<u8", n // RANK_EVERY + 1).astype(np.int64)))

    def _take(self, kind: str, n: int) -> np.ndarray:
        found = np.frombuffer(self.source.read_at(8 * n, self._at), kind)
        self._at += 8 * n
        return found

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids ``start`` to ``end`` of the file; reads about that many chunks on each level."""
        ids = np.zeros(max(end - start, 0), np.uint32)
        where = np.arange(len(ids))
        for level, (chunks, bitmap, ranks) in enumerate(self.levels):
            if start >= end:
                break
            ids[where] |= np.frombuffer(self.source.read_at(end - start, chunks + start), np.uint8).astype(np.uint32) << np.uint32(8 * level)
            known = start // RANK_EVERY * RANK_EVERY  # the bits from the last counted one on
            bits = np.unpackbits(np.frombuffer(self.source.read_at(-(-end // 8) - known // 8, bitmap + known // 8), np.uint8), bitorder="little")
            more = bits[start - known : end - known].astype(bool)
            where = where[more]
            start = int(ranks[known // RANK_EVERY] + bits[: start - known].sum())
            end = start + len(where)
        return ids

    def __getitem__(self, i: int) -> int:
        return int(self.read(i, i + 1)[0])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int) -> DataFrame:
    """Write the ids of all documents in ascending order of ``doc_id``; returns the list of files.

    Every text is encoded whole, null as empty, and the id ``end`` closes each document.
    The list (``part``, ``number``, ``path``, ``n_ids``) is stored in ``folder`` beside the
    files and names those of finished tasks only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, lengths, gathered, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(gathered)
            with new_file(folder, ".tokens") as (out, path):
                write_ids(out, np.concatenate(doc_ids), np.concatenate([[0], np.cumsum(np.concatenate(lengths))]), ids)
            for kept in (doc_ids, lengths, gathered):
                kept.clear()
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "path": path, "n_ids": len(ids)}])

        for batch in batches:
            names = id_numbers(batch.column("doc_id"))
            for at, ids, bounds in encode_column(batch.column("text"), tokenizer, end):
                doc_ids.append(names[at : at + len(bounds) - 1])
                lengths.append(np.diff(bounds))
                gathered.append(ids.astype(np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32))
                size += len(ids)
                if size >= MOST_IDS:
                    yield close()
                    number, size = number + 1, 0
        if size:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").orderBy("doc_id")
    ordered.mapInArrow(run, "part long, number long, path string, n_ids long").write.parquet(f"{folder}/_files")
    return docs.sparkSession.read.parquet(f"{folder}/_files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read every document back from the listed files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the crc32 of its ids as little-endian 32-bit integers.
    """
    listed = files.orderBy("part", "number").collect()  # one short row a file
    starts = [0, *accumulate(f["n_ids"] for f in listed)]
    spark = files.sparkSession
    rows = spark.createDataFrame([(f["path"], s) for f, s in zip(listed, starts)], "path string, start long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_random(row["path"]) as source:
                    tokens = TokenFile(source)
                    for at in range(0, len(tokens.doc_ids), 1024):
                        bounds = tokens.bounds[at : at + 1025]
                        data = memoryview(tokens.read(int(bounds[0]), int(bounds[-1])).astype("<u4").tobytes())
                        edges = (4 * (bounds - bounds[0])).tolist()
                        yield pa.RecordBatch.from_arrays([
                            id_column(tokens.doc_ids[at : at + 1024]), pa.array(bounds[:-1] + row["start"]), pa.array(np.diff(bounds)),
                            pa.array([zlib.crc32(data[a:b]) for a, b in zip(edges, edges[1:])], pa.int64()),
                        ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.repartition(max(1, len(listed))).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_token_ids(docs: DataFrame, tokenizer: str, end: int = 2, folder: str | None = None) -> DataFrame:
    """Write all documents' token ids to files and return what is read back from them.

    ``folder`` must be new and shared by the cluster; unset, one is made under the
    checkpoint folder.  Empty tables write no file and give no rows; repeated rows are
    stored as often as they occur; those with a null ``doc_id`` keep it and come first; other
    columns are ignored.
    """
    folder = folder or scratch_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, folder, tokenizer, end))
