"""An n-gram trie in compact levels: Elias-Fano sequences and quantised probabilities.

The first level holds the contexts, the second the words that follow them.  Both are rising
sequences of numbers.  A successor is written relative to its context: the context's rank, then
32 bits of the word's hash.  So all successors of all contexts together rise as well, and the
upper parts of the numbers are the pointers from one level to the next.  A word that doesn't
follow a context is taken for one of its n successors with a probability of n / 2^32.

An Elias-Fano sequence keeps the lower 32 bits of each number as they are and the upper ones
as gaps in a bit vector, about 34 bits a number in all.  A lookup goes to the numbers with
the same upper part and searches those few for the lower part.

A trie is one buffer.  `Trie(buffer)` reads it in place, whether it is bytes or a
memory-mapped file.
"""

from __future__ import annotations

import numpy as np

UNSEEN = 0xFFFF
STEPS = 2048  # steps of a quantised probability for each halving


def quantise(probability: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit codes on a logarithmic scale, to about 0.02 %."""
    return np.minimum(np.rint(-np.log2(probability) * STEPS), UNSEEN - 1).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    return np.where(codes == UNSEEN, 0.0, np.exp2(-codes.astype(np.float64) / STEPS))


def _zero_places(words: np.ndarray, before: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """Place of the n-th zero (from 0) in a bit vector; `before` counts the zeros ahead of each word."""
    word = np.searchsorted(before, nth, "right") - 1
    rest, bits, place = nth - before[word], ~words[word], np.zeros(len(nth), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
        skip = rest >= low
        rest, place = rest - low * skip, place + width * skip
        bits = np.where(skip, bits >> np.uint64(width), bits)
    return word * 64 + place


class EliasFano:
    """A rising sequence of 64-bit numbers, read from three arrays."""

    def __init__(self, low: np.ndarray, high: np.ndarray, before: np.ndarray):
        self.low, self.high, self.before = low, high, before

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        upper = (values >> np.uint64(32)).astype(np.int64)
        size = len(values) + (int(upper[-1]) if len(upper) else 0) + 2
        bits = np.zeros(-(-size // 64) * 64, np.uint8)
        bits[upper + np.arange(len(values))] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        zeros = 64 - np.bitwise_count(high).astype(np.int64)
        return [values.astype(np.uint32), high, np.concatenate([[0], np.cumsum(zeros)[:-1]])]

    def find(self, values: np.ndarray) -> np.ndarray:
        """Each value's place in the sequence, or -1."""
        upper, low = (values >> np.uint64(32)).astype(np.int64), values.astype(np.uint32)
        zeros = len(self.high) * 64 - len(self.low)
        within = upper < zeros
        upper = np.where(within, upper, 0)
        # Numbers with upper part u stand between the zeros u - 1 and u.
        end = _zero_places(self.high, self.before, upper) - upper
        start = np.where(upper > 0, _zero_places(self.high, self.before, np.maximum(upper - 1, 0)) - upper + 1, 0)
        stop = end
        while (start < end).any():  # first place whose lower part isn't smaller
            middle = (start + end) // 2
            smaller = (start < end) & (self.low[np.minimum(middle, len(self.low) - 1)] < low)
            start, end = np.where(smaller, middle + 1, start), np.where((start < end) & ~smaller, middle, end)
        found = within & (start < stop)
        return np.where(found & (self.low[np.where(found, start, 0)] == low) if len(self.low) else False, start, -1)


class Trie:
    """Contexts, their successors and the successors' probabilities."""

    def __init__(self, buffer):
        sizes = np.frombuffer(buffer, np.int64, 8)
        at, arrays = 64, []
        for size, kind in zip(sizes[:7], (np.uint32, np.uint64, np.int64) * 2 + (np.uint16,)):
            arrays.append(np.frombuffer(buffer, kind, size, at))
            at += -(-arrays[-1].nbytes // 8) * 8
        self.contexts, self.successors, self.codes = EliasFano(*arrays[:3]), EliasFano(*arrays[3:6]), arrays[6]
        self.shift = np.uint64(sizes[7])

    @staticmethod
    def build(contexts: np.ndarray, words: np.ndarray, probability: np.ndarray) -> bytes:
        """From distinct (context hash, word hash) pairs, sorted, and their probabilities."""
        first = np.concatenate([[True], contexts[1:] != contexts[:-1]])[: len(contexts)]
        shift = 32 - max(1, int(first.sum()).bit_length())
        rank = (np.cumsum(first) - 1).astype(np.uint64)
        relative = (rank << np.uint64(32)) | (words >> np.uint64(32))
        parts = [*EliasFano.encode(contexts[first] >> np.uint64(shift)), *EliasFano.encode(relative), quantise(probability)]
        header = np.array([*map(len, parts), shift], np.int64)
        return b"".join([header.tobytes(), *(p.tobytes() + b"\0" * (-p.nbytes % 8) for p in parts)])

    def lookup(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The code of each successor in its context; UNSEEN if the trie doesn't hold it."""
        rank = self.contexts.find(contexts >> self.shift)
        relative = (np.maximum(rank, 0).astype(np.uint64) << np.uint64(32)) | (words >> np.uint64(32))
        place = np.where(rank >= 0, self.successors.find(relative), -1)
        return np.where(place >= 0, self.codes[np.maximum(place, 0)] if len(self.codes) else UNSEEN, UNSEEN).astype(np.uint16)
