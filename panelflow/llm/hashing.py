"""Hashes of many runs of bytes at once, with numpy, for use inside tasks.

The hash of a run is a polynomial in an odd number modulo 2^64 over one random value per
byte, mixed at the end.  It depends only on the run's bytes, so equal words, lines or chunks
have equal hashes wherever they stand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
_rng = np.random.Generator(np.random.PCG64(0))
BYTE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
FOLDED = BYTE.copy()  # A-Z as a-z, and nothing for blanks
FOLDED[0x41:0x5B] = BYTE[0x61:0x7B]
FOLDED[BLANK] = 0
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(n, b, np.uint64) for b in (BASE, INVERSE))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def run_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray = BYTE) -> np.ndarray:
    """Hash of each run of `data` from one of `starts` to the next (the last to the end)."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(max(CHUNK, 1 << int(len(data)).bit_length()))
    return mix(np.add.reduceat(values[data] * up[: len(data)], starts) * down[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each begins (one more at the end); null as empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0]: at[-1]], at - at[0]


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, A-Z as a-z, and where each text's words begin (one more at the end).

    Words are what stands between blanks (space, tab, line feed and the like) in one text.
    """
    first = np.zeros(len(data) + 1, bool)
    first[at] = True
    blank = BLANK[data]
    begins = ~blank
    begins[1:] &= blank[:-1] | first[1:-1]
    starts = np.flatnonzero(begins)
    hashes, a = np.empty(len(starts), np.uint64), 0
    while a < len(starts):  # about CHUNK bytes at a time, whole words
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + CHUNK)))
        end = starts[b] if b < len(starts) else len(data)
        hashes[a:b] = run_hashes(data[starts[a]: end], starts[a:b] - starts[a], FOLDED)
        a = b
    return hashes, np.searchsorted(starts, at)
