"""A compressed full-text index of word sequences that tells how often a passage occurs.

The index is an FM-index: the Burrows-Wheeler transform of the text, kept as a
wavelet tree of packed bits, in which a passage is found from its last word to
its first. Suffixes are sorted by their first 64 words, which is exact for
passages of up to 63 words.
"""

from __future__ import annotations

import numpy as np

LONGEST = 63


class RankedBits:
    """Packed bits that count the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1])).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & mask)


class WaveletTree:
    """A sequence of numbers below ``size`` that counts how often one occurs before any place."""

    def __init__(self, values: np.ndarray, size: int):
        self.levels = []
        for bit in range(max(1, int(size - 1).bit_length()) - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append((bit, RankedBits(ones), int(len(values) - ones.sum())))
            values = np.concatenate((values[~ones], values[ones]))
        self.first = self._follow(np.arange(size), np.zeros(size, np.int64))

    def _follow(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(value >> bit & 1, zeros + ones, at - ones)
        return at

    def count(self, value: np.ndarray, before: np.ndarray) -> np.ndarray:
        return self._follow(value, before) - self.first[value]


class FMIndex:
    """An index of passages of words; 0 stands for the end of a passage, words are numbers from 1 on."""

    def __init__(self, text: np.ndarray, n_words: int, window: int):
        """``window`` is the length of the passages that ``shorten`` gives up a word of."""
        rank = text.astype(np.int64)
        by_width = {1: rank}
        for width in (1, 2, 4, 8, 16, 32):
            following = np.concatenate((rank[width:], np.zeros(min(width, len(rank)), np.int64)))[: len(rank)]
            rank = np.unique(rank * (int(rank.max()) + 1) + following, return_inverse=True)[1]
            by_width[2 * width] = rank
        rows = np.argsort(rank, kind="stable")
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_words + 1))))
        self.tree = WaveletTree(text[rows - 1].astype(np.int64), n_words + 1)
        # Rows whose first window - 1 words agree form a block.
        same, done = np.ones(len(rows) - 1, bool), 0
        for width in sorted(by_width, reverse=True):
            while done + width <= window - 1:
                part = np.concatenate((by_width[width][done:], np.zeros(done, np.int64)))[rows]
                same &= part[1:] == part[:-1]
                done += width
        edge = np.flatnonzero(np.concatenate(([True], ~same, [True])))
        self.block_start = np.repeat(edge[:-1], np.diff(edge)).astype(np.int32)
        self.block_end = np.repeat(edge[1:], np.diff(edge)).astype(np.int32)

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of each passage with ``word`` put before it."""
        return self.starts[word] + self.tree.count(word, low), self.starts[word] + self.tree.count(word, high)

    def shorten(self, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of each passage of full length without its last word."""
        return self.block_start[low].astype(np.int64), self.block_end[low].astype(np.int64)


def repeated_windows(passages: list[np.ndarray], ask: np.ndarray, window: int) -> list[np.ndarray]:
    """For each passage with ``ask``, which of its windows occur at least twice in all ``passages``.

    The passages are streamed against the index from their ends: the last window
    is searched word by word, each further one follows from the one behind it.
    """
    sizes = np.array([len(p) for p in passages])
    words, numbers = np.unique(np.concatenate(passages), return_inverse=True)
    ends = np.cumsum(sizes + 1)
    text = np.zeros(ends[-1], np.int64)
    inner = np.ones(len(text), bool)
    inner[ends - 1] = False
    text[inner] = numbers + 1
    index = FMIndex(text, len(words), window)

    asked = np.flatnonzero(ask)
    asked = asked[np.argsort(-sizes[asked], kind="stable")]  # those that go on longest come first
    ends, counts = ends[asked] - 1, sizes[asked] - window + 1
    low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(text), np.int64)
    for back in range(1, window + 1):
        low, high = index.extend(text[ends - back], low, high)
    found = np.zeros(len(text), bool)
    found[ends - window] = high - low > 1
    for more in range(1, int(counts.max(initial=1))):
        live = int(np.searchsorted(-counts, -more))
        low, high = index.extend(text[ends[:live] - window - more], *index.shorten(low[:live]))
        found[ends[:live] - window - more] = high - low > 1
    out: list[np.ndarray] = [np.empty(0, bool)] * len(passages)
    for number, end, count in zip(asked.tolist(), ends.tolist(), counts.tolist()):
        start = end - window + 1 - count
        out[number] = found[start : start + count]
    return out
