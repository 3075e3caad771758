"""Token ids of whole texts, by a ``tokenizers`` file, several times faster than text by text.

A byte-level BPE with the usual word pattern never joins bytes across a space that
stands before a character other than white space.  Texts are cut there, and the
tokenizer only encodes pieces that a worker has not met before.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickerlake.llm.words import column, mix, run_hashes, slices

#: Pieces remembered by each Python worker; beyond it the memory starts anew.
MOST_PIECES = 3_000_000

_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)

#: Bytes that can follow a cut: no white space, nor the first bytes of white space beyond ASCII.
_FOLLOWS = np.ones(256, bool)
_FOLLOWS[:0x21] = _FOLLOWS[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


class TextEncoder:
    """Encodes texts exactly as the tokenizer does on the whole text, without special tokens."""

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.token_bytes[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts whose UTF-8 bytes are ``data[edges[i]:edges[i + 1]]``, and each text's bounds in them."""
        if len(self.hashes) > MOST_PIECES:
            self._forget()
        cut = np.zeros(len(data) + 1, bool)
        cut[: len(data) - 1] = (data[:-1] == 0x20) & _FOLLOWS[data[1:]] if len(data) else False
        cut[edges] = True
        starts = np.flatnonzero(cut)[:-1]
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes = run_hashes(_CODES[data], starts, ends)
        found, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, found)
        fresh = np.ones(len(found), bool)
        inside = at < len(self.hashes)
        fresh[inside] = self.hashes[at[inside]] != found[inside]
        if fresh.any():
            self._learn(data, starts[sample[fresh]], ends[sample[fresh]])
            new = np.arange(fresh.sum(), dtype=np.int32) + len(self.hashes)
            self.places = np.insert(self.places, at[fresh], new)
            self.hashes = np.insert(self.hashes, at[fresh], found[fresh])
            at = np.searchsorted(self.hashes, found)
        chosen = self.places[at][which]
        first = self.bounds[chosen]
        lengths = self.bounds[chosen + 1] - first
        total = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.arange(total[-1]) + np.repeat(first - total[:-1], lengths)], total[np.searchsorted(starts, edges)]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new pieces: those after a space as one text, the others each on its own."""
        spaced = data[starts] == 0x20
        order = np.argsort(~spaced, kind="stable")
        starts, ends, joined = starts[order], ends[order], int(spaced.sum())
        sizes = ends - starts
        upto = np.concatenate([[0], np.cumsum(sizes)])
        text = data[np.arange(upto[-1]) + np.repeat(starts - upto[:-1], sizes)].tobytes()
        parts = [text[: upto[joined]], *(text[a:b] for a, b in zip(upto[joined:-1], upto[joined + 1 :]))]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in parts], add_special_tokens=False)]
        flat = np.concatenate([np.asarray(x, np.int32) for x in ids])
        ends_at = np.searchsorted(np.cumsum(self.token_bytes[flat]), upto[1:]) + 1
        # Pieces keep their given order in the memory.
        lengths = np.diff(np.concatenate([[0], ends_at]))
        back = np.argsort(order)
        begin = np.concatenate([[0], ends_at])[:-1][back]
        lengths = lengths[back]
        total = np.concatenate([[0], np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, flat[np.arange(total[-1]) + np.repeat(begin - total[:-1], lengths)]])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + total[1:]])


@cache
def encoder(file: str) -> TextEncoder:
    """The encoder of a tokenizer file, one for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(file)


def encode_column(texts: pa.Array, file: str, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids of each text with ``end`` appended, a block of rows at a time: (first row, ids, bounds).

    Null texts count as empty and get the end alone.
    """
    data, bounds = column(texts)
    for at, stop in slices(bounds):
        ids, edges = encoder(file).encode(data[bounds[at] : bounds[stop]], bounds[at : stop + 1] - bounds[at])
        yield at, np.insert(ids, edges[1:], end), edges + np.arange(len(edges))
