"""CRC-32 checksums of many byte strings at once, and of their concatenations.

The checksum is linear: the one of two strings in a row follows from theirs and the
second one's length, so runs of words need no second pass over their bytes.
"""

from __future__ import annotations

import zlib

import numpy as np

LONG = 64  # strings beyond this many bytes are handled one by one


def _tables() -> np.ndarray:
    """``tables[k, j, b]``: effect of ``2**k`` zero bytes on a register that holds ``b`` as byte ``j``."""
    single = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        single = (single >> np.uint32(1)) ^ (single & np.uint32(1)) * np.uint32(0xEDB88320)
    placed = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [single[placed & np.uint32(255)] ^ (placed >> np.uint32(8))]
    for _ in range(31):
        tables.append(_through(tables[-1], tables[-1]))
    return np.stack(tables)


def _through(table: np.ndarray, register: np.ndarray) -> np.ndarray:
    low = np.uint32(255)
    out = table[0][register & low]
    for j in range(1, 4):
        out ^= table[j][(register >> np.uint32(8 * j)) & low]
    return out


_ZEROS = _tables()


def joined(first: np.ndarray, second: np.ndarray, second_size: np.ndarray) -> np.ndarray:
    """Checksums of each string of ``first`` followed by the one of ``second``, which has the given size."""
    out = first.copy()
    for k in range(int(second_size.max(initial=0)).bit_length()):
        own = np.flatnonzero(second_size >> k & 1)
        out[own] = _through(_ZEROS[k], out[own])
    return out ^ second


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Checksum of every span ``[start, end)`` of ``data``."""
    sizes = end - start
    register = np.full(len(start), 0xFFFFFFFF, np.uint32)
    own = np.flatnonzero(sizes <= LONG)
    for k in range(LONG):
        own = own[sizes[own] > k]
        if not len(own):
            break
        held = register[own]
        register[own] = _ZEROS[0, 0][(held ^ data[start[own] + k]) & np.uint32(255)] ^ (held >> np.uint32(8))
    out = ~register
    for i in np.flatnonzero(sizes > LONG):
        out[i] = zlib.crc32(data[start[i] : end[i]])
    return out
