"""Texts of Arrow batches as byte arrays, and hashes of their words, shingles and byte windows.

Texts are handled in blocks of a few megabytes, so memory follows the block
and not the batch; a text longer than a block is a block of its own.  Words
are runs of bytes that are no separators.  Every separator used here is an
ASCII character, so cutting the UTF-8 bytes gives the same words as cutting
the characters.

Hashes are 64-bit polynomials over per-byte random values, mixed once more.
Two different words, shingles or windows share a hash with a probability of
about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


@dataclass(frozen=True)
class Block:
    """Consecutive texts of a batch: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a string column in order, null texts as empty ones."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        stop = int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1
        stop = min(max(stop, at + 1), len(column))
        low, high = offsets[at], offsets[stop]
        yield Block(at, data[low:high], offsets[at : stop + 1] - low)
        at = stop


def byte_table(members: bytes) -> np.ndarray:
    """Lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class _Powers:
    """Powers of the multiplier and of its inverse, grown on demand and kept per process."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = _powers(_MULTIPLIER, n)
            self.down = _powers(pow(_MULTIPLIER, -1, 1 << 64), n)
        return self.up[:n], self.down[:n]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out


_POWERS = _Powers()
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, _MASK, 256, np.uint64, endpoint=True)
_ORDER_VALUES = np.random.default_rng(20240301).integers(1, _MASK, 64, np.uint64) | np.uint64(1)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` reads the hash of any span."""
    up, _ = _POWERS.to(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=out[1:])
    return out


def span_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of every span ``[start, end)``; equal bytes give equal hashes wherever they stand."""
    _, down = _POWERS.to(len(running))
    return mix((running[end] - running[start]) * down[start])


def window_hash(running: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive bytes, never 0; fit for comparing with each other only."""
    _, down = _POWERS.to(len(running))
    out = running[size:] - running[:-size]
    out *= down[: len(out)]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out |= np.uint64(1)
    return out


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
    """``(start, end, first)`` of the words of a block; ``first[i]`` is text ``i``'s first word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]  # a word stops where its text stops
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    begins[joined] = True
    ends[joined] = True
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends), np.searchsorted(start, offsets)


def shingle_hash(word_hash: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, one for each first word."""
    n = len(word_hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += word_hash[k : k + n] * _ORDER_VALUES[k]
    return mix(total)


def text_shingles(block: Block, is_word: np.ndarray, size: int):
    """``(hash, first, n_words)``: the shingles of every text, in text order.

    A text of fewer words than ``size`` has its whole word sequence as its
    only shingle, a text without words has none.
    """
    start, end, first = words(block.data, block.offsets, is_word)
    hashed = span_hash(running_hash(block.data), start, end)
    n_words = np.diff(first)
    rolled = shingle_hash(hashed, size)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    at = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=at[1:])
    # Word index of each shingle: runs of consecutive words, one run for each text.
    index = np.arange(at[-1]) - np.repeat(at[:-1], counts) + np.repeat(first[:-1], counts)
    out = np.zeros(at[-1], np.uint64)
    whole = np.repeat(n_words >= size, counts)
    out[whole] = rolled[index[whole]]
    for i in np.flatnonzero((n_words > 0) & (n_words < size)):
        out[at[i]] = shingle_hash(hashed[first[i] : first[i + 1]], int(n_words[i]))[0]
    return out, at, n_words
