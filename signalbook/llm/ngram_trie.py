"""A compact n-gram trie in one memory map.

Level one is the sorted vocabulary. Each further level lists the successors of the nodes above it as
one increasing Elias-Fano sequence of ``node * width + successor``; an Elias-Fano coded pointer tells
where a node's successors begin. From level three on a successor is numbered by its place among the
successors of the context's last word, which keeps the numbers small. Probabilities and back-off
weights are base-10 logarithms quantised to 256 values a level.
"""

from __future__ import annotations

import mmap

import numpy as np

#: Place of the k-th set bit (least significant first) in a byte; 8 where there is none.
ONE_AT = np.array([([i for i in range(8) if b >> i & 1] + [8] * 8)[:8] for b in range(256)], np.uint8)
ONES, TOPS, BYTE = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080), np.uint64(255)
PAIRS, QUADS, NIBBLES = np.uint64(0x5555555555555555), np.uint64(0x3333333333333333), np.uint64(0x0F0F0F0F0F0F0F0F)
MOST_LOW = 57  # low bits that a read of 64 bits from any byte on still holds whole


def nth_one(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Place of the n-th set bit, counted from 0, in each 64-bit word."""
    n = n.astype(np.uint64)
    sums = words - (words >> np.uint64(1) & PAIRS)
    sums = (sums & QUADS) + (sums >> np.uint64(2) & QUADS)
    sums = (sums + (sums >> np.uint64(4)) & NIBBLES) * ONES  # each byte: set bits up to its end
    shift = np.bitwise_count((n * ONES | TOPS) - sums & TOPS).astype(np.uint64) << np.uint64(3)
    before = sums << np.uint64(8) >> shift & BYTE
    return shift.astype(np.int64) + ONE_AT[words >> shift & BYTE, n - before]


def from_each_byte(data: np.ndarray) -> np.ndarray:
    """The 64 bits that begin at each byte, without a copy."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def elias_fano(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """Split increasing values into packed low bits and a bit string of the high parts in unary."""
    n, top = len(values), int(values[-1]) if len(values) else 0
    low = min(max(int(np.log2(max(top, 1) / max(n, 1))), 0), MOST_LOW) if n else 0
    ones = (values >> low) + np.arange(n)
    bits = np.zeros(-(-(n + (top >> low) + 2) // 64) * 64 + 64, np.uint8)  # ends in 64 zeros
    bits[ones] = 1
    high = np.packbits(bits, bitorder="little")
    zeros = 64 - np.bitwise_count(high.view(np.uint64)).astype(np.int64)
    parts = np.unpackbits(values.astype("<i8").view(np.uint8).reshape(n, 8), axis=1, count=low, bitorder="little")
    return {f"{name}.low": np.append(np.packbits(parts.ravel(), bitorder="little"), np.zeros(8, np.uint8)), f"{name}.high": high,
            f"{name}.zeros": np.concatenate([[0], np.cumsum(zeros)]), f"{name}.shape": np.array([n, low])}


class EliasFano:
    """Search and access, many values at a time."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.low, self.high, self.zeros = (arrays[f"{name}.{part}"] for part in ("low", "high", "zeros"))
        self.n, self.bits = map(int, arrays[f"{name}.shape"])
        self.ones = 64 * np.arange(len(self.zeros)) - self.zeros
        self.near = np.searchsorted(self.zeros, np.arange(0, self.zeros[-1] + 1, 32), side="right") - 1  # words with every 32nd zero
        self.words, self.high_from, self.low_from = self.high.view("<u8"), from_each_byte(self.high), from_each_byte(self.low)

    def _begin(self, high: np.ndarray) -> np.ndarray:
        """Place in the bit string where the values with this high part begin: after the ``high``-th zero."""
        nth = np.maximum(high - 1, 0)
        block = self.near[nth >> 5]
        block += self.zeros[block + 1] <= nth
        far = np.flatnonzero(self.zeros[block + 1] <= nth)
        block[far] = np.searchsorted(self.zeros, nth[far], side="right") - 1
        return np.where(high == 0, 0, block * 64 + nth_one(~self.words[block], nth - self.zeros[block]) + 1)

    def _bucket(self, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First value with this high part and the first one after them."""
        begin = self._begin(high)
        bits = self.high_from[np.minimum(begin >> 3, len(self.high_from) - 1)] >> (begin & 7).astype(np.uint64)
        ones = np.bitwise_count(bits ^ (bits + np.uint64(1))).astype(np.int64) - 1  # in a row from there on
        first = np.minimum(begin - high, self.n)
        end = first + ones
        long = np.flatnonzero(ones >= MOST_LOW)
        end[long] = self._begin(high[long] + 1) - high[long] - 1
        return first, end

    def _low(self, at: np.ndarray) -> np.ndarray:
        first = at * self.bits
        return (self.low_from[first >> 3] >> (first & 7).astype(np.uint64) & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, or -1."""
        out = np.full(len(values), -1, np.int64)
        if not self.n:
            return out
        at, end = self._bucket(np.minimum(values >> self.bits, self.zeros[-1] - 1))
        wanted, rows = values & ((1 << self.bits) - 1), np.flatnonzero(at < end)
        first, last, target = at[rows], end[rows], wanted[rows]
        while (open_rows := np.flatnonzero(first < last)).size:  # halve what is left of each bucket
            middle = (first[open_rows] + last[open_rows]) >> 1
            less = self._low(middle) < target[open_rows]
            first[open_rows[less]] = middle[less] + 1
            last[open_rows[~less]] = middle[~less]
        inside = first < end[rows]
        rows, first, target = rows[inside], first[inside], target[inside]
        hit = self._low(first) == target
        out[rows[hit]] = first[hit]
        return out

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The values at the given indexes."""
        if not len(at):
            return at
        block = np.searchsorted(self.ones, at, side="right") - 1
        place = block * 64 + nth_one(self.words[block], at - self.ones[block])
        return (place - at) << self.bits | self._low(at)


def quantised(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """Codes of one byte and the mean value of each code; codes hold about equally many values."""
    edges = np.unique(np.quantile(values, np.linspace(0, 1, 257)[1:-1])) if len(values) else np.zeros(0)
    codes = np.searchsorted(edges, values).astype(np.uint8)
    sizes = np.maximum(np.bincount(codes, minlength=256), 1)
    return {f"{name}.codes": codes, f"{name}.book": (np.bincount(codes, values, 256) / sizes)}


def build(vocabulary: np.ndarray, counts: np.ndarray, unigram: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
          backs: list[np.ndarray], discount: float = 0.75) -> dict[str, np.ndarray]:
    """Arrays of a trie with interpolated absolute discounting.

    ``vocabulary``: sorted word hashes with their ``counts`` and ``unigram`` probabilities. Each level
    gives (node, word, count) sorted by node and word, where node is a row of the level above. ``backs``
    holds, for each of these levels, the weight that every node above leaves to shorter contexts.
    """
    arrays = {"vocabulary": vocabulary, "levels": np.array([len(levels)])}
    above, lower, last_word, begins = counts, unigram, np.arange(len(vocabulary)), None
    for k, ((node, word, count), back) in enumerate(zip(levels, backs)):
        share = (count - discount) / above[node]
        if begins is None:
            successor, width, shorter = word, len(vocabulary), lower[word]
        else:  # the same word after the shorter context: a row of level two, then of each level above
            shorter_row = _rows(second, last_word[node], word)
            successor, width = shorter_row - begins[last_word[node]], int(np.diff(begins).max(initial=1))
            shorter = lower[shorter_row] if k == 1 else None
        chance = share + back[node] * shorter
        arrays |= elias_fano(node * width + successor, f"successors{k}") | {f"width{k}": np.array([width])}
        arrays |= quantised(np.log10(chance), f"chance{k}") | quantised(np.log10(back), f"back{k}")
        starts = np.searchsorted(node, np.arange(len(above) + 1))
        arrays |= elias_fano(starts, f"pointers{k}")
        if begins is None:
            begins, second = starts, (node, word)
        above, lower, last_word = count, chance, word
    return arrays


def _rows(level: tuple[np.ndarray, np.ndarray], node: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Rows of (node, word) in a level sorted by both."""
    return np.searchsorted(level[0].astype(np.int64) << 32 | level[1], node.astype(np.int64) << 32 | word)


def mapped(arrays: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The arrays side by side in one memory map, each at a multiple of 64 bytes."""
    sizes = [-(-a.nbytes // 64) * 64 for a in arrays.values()]
    memory, at, views = np.frombuffer(mmap.mmap(-1, sum(sizes) + 64), np.uint8), 0, {}
    for (name, a), size in zip(arrays.items(), sizes):
        views[name] = memory[at : at + a.nbytes].view(a.dtype)
        views[name][:] = a
        at += size
    return views


class NgramTrie:
    """Scores of words in context from the arrays of a trie."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.vocabulary, self.arrays, self.depth = arrays["vocabulary"], arrays, int(arrays["levels"][0])
        self.successors = [EliasFano(arrays, f"successors{k}") for k in range(self.depth)]
        self.pointers = [EliasFano(arrays, f"pointers{k}") for k in range(self.depth)]

    def word_ids(self, words: np.ndarray) -> np.ndarray:
        """Place of each word hash in the vocabulary, or -1."""
        if not len(self.vocabulary):
            return np.full(len(words), -1, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at, -1)

    def nodes(self, ids: np.ndarray, fresh: np.ndarray, levels: int) -> list[np.ndarray]:
        """For each position the row of the n-gram that ends there, level by level, or -1.

        ``fresh`` marks positions that begin a text: no n-gram reaches over them.
        """
        found, before = [ids], np.where(fresh, -1, np.concatenate([[-1], ids[:-1]]))
        for k in range(levels):
            context = np.where(fresh, -1, np.concatenate([[-1], found[-1][:-1]]))
            rows = np.flatnonzero((context >= 0) & (found[-1] >= 0))
            successor = ids[rows] if k == 0 else found[1][rows] - self.pointers[0][before[rows]]
            out = np.full(len(ids), -1, np.int64)
            out[rows] = self.successors[k].find(context[rows] * int(self.arrays[f"width{k}"][0]) + successor)
            found.append(out)
        return found

    def score(self, ids: np.ndarray, fresh: np.ndarray, unigram: np.ndarray) -> np.ndarray:
        """Log10 probability of each word, given by :meth:`word_ids`, after its predecessors.

        ``unigram`` holds those without context.
        """
        found, out = self.nodes(ids, fresh, self.depth), unigram
        for k in range(self.depth):
            chance, back = ((self.arrays[f"{name}{k}.codes"], self.arrays[f"{name}{k}.book"]) for name in ("chance", "back"))
            context, node = np.where(fresh, -1, np.concatenate([[-1], found[k][:-1]])), found[k + 1]
            out = out.copy()
            rows = np.flatnonzero(context >= 0)
            out[rows] += back[1][back[0][context[rows]]]
            rows = np.flatnonzero(node >= 0)
            out[rows] = chance[1][chance[0][node[rows]]]
        return out
