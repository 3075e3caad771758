"""Vectorised word hashing over Arrow text columns.

Words are found and hashed on the UTF-8 bytes of a whole block of texts at once,
so no Python string is made per word.  A word's hash depends on its bytes alone,
never on the block it was read in.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; one longer text makes a longer block.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class Block(NamedTuple):
    """Words of the texts ``first`` to ``first + len(bounds) - 2`` of a column.

    ``bounds[i]:bounds[i + 1]`` are the words of the block's text ``i``.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes, where each occurs first, and which of them each given one is.

    Sorting numbers is several times faster than sorting their places, so the places stand
    in the lowest bits.  Hashes that differ there alone may end up in the wrong order; then
    the places are sorted after all.
    """
    low = np.uint64((1 << max(1, len(hashes).bit_length())) - 1)
    order = (np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)) & low).astype(np.int64)
    found = hashes[order]
    if (found[1:] < found[:-1]).any():
        order = np.argsort(hashes, kind="stable")
        found = hashes[order]
    new = np.ones(len(found), bool)
    np.not_equal(found[1:], found[:-1], out=new[1:])
    which = np.empty(len(found), np.int32)
    which[order] = np.cumsum(new, dtype=np.int32) - 1
    return found[new], order[new], which


def byte_codes(separators: bytes) -> np.ndarray:
    """A code per byte: 0 for separators, the same for ``A``-``Z`` as for ``a``-``z``."""
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


#: Words between white space: anything but space, tab, line breaks, vertical tab, form feed.
SPACED = byte_codes(b" \t\n\v\f\r")
#: Words of letters and digits: ASCII ones and every character beyond ASCII.
ALPHANUMERIC = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


def column(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the bounds of its rows; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), bounds


def slices(bounds: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of about ``most`` bytes, one row at least."""
    at = 0
    while at < len(bounds) - 1:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        yield at, end
        at = end


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        n = max(n, BLOCK_BYTES + 1)
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``codes[starts[i]:ends[i]]`` of byte codes."""
    up, down = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(texts: pa.Array, codes: np.ndarray) -> Iterator[Block]:
    """Hash every word of every text, in order, a block of rows at a time."""
    data, bounds = column(texts)
    for at, end in slices(bounds):
        part = codes[data[bounds[at] : bounds[end]]]
        edges = bounds[at : end + 1] - bounds[at]
        inside = part != 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = edges[1:-1][edges[1:-1] < len(part)]
        first[cuts] = inside[cuts]
        cuts = edges[1:-1][edges[1:-1] > 0] - 1
        last[cuts] = inside[cuts]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        yield Block(at, run_hashes(part, starts, ends), np.searchsorted(starts, edges))
