"""An n-gram trie in Elias-Fano levels: monotone pointers, successor ids and quantised probabilities."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd

_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)
#: For a byte and n, the place of its n-th set bit.
_PLACE = np.array([([i for i in range(8) if b >> i & 1] + [0] * 8)[:8] for b in range(256)], np.uint8)


class EliasFano:
    """A non-decreasing sequence: low bits side by side, high bits in unary.

    Takes about two bits more than the low bits for each value.  A value is read by a
    select among the ones of the unary part, and found by a select among its zeros; one counter
    for every 64 bits serves both.
    """

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, np.uint64)
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.low_bits = max(0, (top // max(self.size, 1)).bit_length() - 1)
        self.low = _pack(values, self.low_bits)
        high = (values >> np.uint64(self.low_bits)).view(np.int64)
        high += np.arange(self.size)
        bits = np.zeros((int(high[-1] if self.size else 0) // 64 + 2) * 64, bool)
        bits[high] = True
        del high
        self.high = np.packbits(bits, bitorder="little")
        self.ones = np.append(0, np.cumsum(_ONES[self.high].reshape(-1, 8).sum(1, dtype=np.int64))).astype(np.int64)
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    def _select(self, counters: np.ndarray, flip: int, index: np.ndarray) -> np.ndarray:
        """Place of the one (or, with ``flip`` of 255, the zero) that ``index`` others precede."""
        word = np.searchsorted(counters, index, side="right") - 1
        left, place = (index - counters[word]).astype(np.uint8), word * 8
        done = np.zeros(len(index), bool)
        for _ in range(7):
            ones = _ONES[self.high[place] ^ flip]
            done |= left < ones
            left -= np.where(done, 0, ones).astype(np.uint8)
            place += ~done
        return place * 8 + _PLACE[self.high[place] ^ flip, left]

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """Values at an array of indices."""
        index = np.asarray(index, np.int64)
        return ((self._select(self.ones, 0, index) - index) << self.low_bits) | _unpack(self.low, self.low_bits, index)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, or -1: two selects give the values with its high part, halving does the rest."""
        high, low = values >> self.low_bits, values & ((1 << self.low_bits) - 1)
        found = np.full(len(values), -1, np.int64)
        live = np.flatnonzero((high < self.zeros[-1]) & (self.size > 0))
        high, low = high[live], low[live]
        end = self._select(self.zeros, 255, high) - high
        first = np.where(high > 0, self._select(self.zeros, 255, np.maximum(high - 1, 0)) + 1 - high, 0)
        while len(live):
            there = first < end
            live, low, first, end = live[there], low[there], first[there], end[there]
            middle = (first + end) >> 1
            own = _unpack(self.low, self.low_bits, middle)
            same, less = own == low, own < low
            found[live[same]] = middle[same]
            first, end = np.where(less, middle + 1, first), np.where(less, end, np.where(same, first, middle))
        return found


def _pack(values: np.ndarray, width: int, step: int = 1 << 16) -> np.ndarray:
    """The low ``width`` bits of values one after the other, with room to read eight bytes anywhere.

    Bits take a byte each on the way, so only ``step`` values, a multiple of eight, are taken apart at a time."""
    packed = []
    for i in range(0, len(values) if width else 0, step):
        bits = np.unpackbits(values[i:i + step].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :(width + 7) // 8], axis=1, bitorder="little")
        packed.append(np.packbits(bits[:, :width].ravel(), bitorder="little"))
    return np.concatenate([*packed, np.zeros(8, np.uint8)])


def _unpack(packed: np.ndarray, width: int, index: np.ndarray) -> np.ndarray:
    if not width:
        return np.zeros(len(index), np.int64)
    at = index * width
    every = np.ndarray(len(packed) - 7, "<i8", packed, strides=(1,))  # eight bytes from every place on
    return (every[at >> 3] >> (at & 7)) & ((1 << width) - 1)


class Level:
    """Successors of a row of contexts.

    Each context has a range of the level, which begins where its pointer says.  Ids are
    stored on top of the context's own base, which makes the whole level increasing.
    """

    def __init__(self, contexts: int, context: np.ndarray, word: np.ndarray, words: int):
        self.words = max(words, 1)
        self.starts = EliasFano(np.searchsorted(context, np.arange(contexts + 1)))
        self.ids = EliasFano(context.astype(np.int64) * self.words + word)

    def find(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Index of each successor in the level, -1 where it never followed its context."""
        return self.ids.find(context * self.words + word)


class Codes:
    """Numbers as one byte each: the means of 256 equally filled bins."""

    def __init__(self, values: np.ndarray):
        order = np.sort(values)
        edges = order[np.linspace(0, len(order) - 1, 257).astype(int)[1:-1]] if len(order) else np.zeros(255)
        self.codes = np.searchsorted(edges, values).astype(np.uint8)
        counts = np.bincount(self.codes, minlength=256)
        self.means = np.bincount(self.codes, values, 256) / np.maximum(counts, 1)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return self.means[self.codes[index]]


def to_disk(parts: list, folder: str) -> None:
    """Move the arrays of levels and codes to files and map them into memory instead."""
    for part in parts:
        for name, value in vars(part).items():
            if isinstance(value, EliasFano):
                to_disk([value], folder)
            elif isinstance(value, np.ndarray) and value.nbytes > 4096:
                # The file is closed, or its space would stay taken after the folder is gone.
                with tempfile.NamedTemporaryFile(suffix=".npy", dir=folder, delete=False) as file:
                    np.save(file, value)
                setattr(part, name, np.load(file.name, mmap_mode="r"))


#: What is taken off every count of a pair and of a triple, the same for any part of a corpus.
PAIR_CUT, TRIPLE_CUT = 0.75, 0.85


class TrigramTrie:
    """Interpolated trigram probabilities of the words that follow a set of middle words.

    ``before``, ``middle`` and ``after`` are numbers of three neighbouring words.  The first
    level has the successors of each middle word, the second the words before it, and the
    third the successors of such pairs.  A successor of a pair is stored as its place among the
    middle word's own successors, a small number.  Absolute discounting gives every unseen
    successor its share of the shorter context, and at last of ``base``, the log10 probability of a
    word without context.  Words are numbered by their place in ``base``; a ``before`` of -1 is no
    word, so only the pair counts.

    ``wide`` tells of middle words whose texts lie in other tries too.  Its columns ``middle``,
    ``after``, ``n``, ``total`` and ``kinds`` have the count of each pair in all of them, and the
    count and number of successors of the middle word.
    """

    def __init__(self, before: np.ndarray, middle: np.ndarray, after: np.ndarray, base: np.ndarray, wide: pd.DataFrame):
        middle, words = middle.astype(np.int64), len(base)
        middles = befores = words
        learned = wide[wide["n"] > 0]
        own, far = middle * words + after, learned["middle"].to_numpy(np.int64) * words + learned["after"].to_numpy(np.int64)
        pairs = np.union1d(own, far)
        pair = np.searchsorted(pairs, own).astype(np.int32)
        del own  # arrays with a number for each token are what takes memory here
        pair_middle, pair_word = pairs // words, pairs % words
        self.next = Level(middles, pair_middle, pair_word, words)
        pair_count = np.bincount(pair, minlength=len(pairs))
        pair_count[np.searchsorted(pairs, far)] = learned["n"]
        cut = PAIR_CUT
        total, kinds = np.bincount(middle, minlength=middles), np.bincount(pair_middle, minlength=middles)
        total[wide["middle"]], kinds[wide["middle"]] = wide["total"], wide["kinds"]
        self.rest = np.where(total > 0, cut * kinds / np.maximum(total, 1), 1.0)
        chance = (pair_count - cut) / np.maximum(total[pair_middle], 1) + self.rest[pair_middle] * 10.0 ** base[pair_word]
        self.chance = Codes(np.log10(chance))
        first = np.searchsorted(pair_middle, np.arange(middles))
        del pairs, pair_middle, pair_word, pair_count

        deep = before >= 0
        before, middle, pair = before[deep], middle[deep], pair[deep]
        place = (pair - first[middle]).astype(np.int32)
        del pair
        head = middle * befores + before
        del deep, middle, before
        heads, head = np.unique(head, return_inverse=True)
        head = head.astype(np.int32)
        self.last = Level(middles, heads // befores, heads % befores, befores)
        width = int(place.max(initial=0)) + 1
        triples, count = np.unique(head.astype(np.int64) * width + place, return_counts=True)
        del place
        triple_head, triple_place = (triples // width).astype(np.int32), (triples % width).astype(np.int32)
        del triples
        self.follow = Level(len(heads), triple_head, triple_place, width)
        cut = TRIPLE_CUT
        total, kinds = np.bincount(head, minlength=len(heads)), np.bincount(triple_head, minlength=len(heads))
        head_rest = cut * kinds / np.maximum(total, 1)
        lower = chance[first[heads[triple_head] // befores] + triple_place]
        self.longer = Codes(np.log10((count - cut) / total[triple_head] + head_rest[triple_head] * lower))
        self.head_rest = Codes(np.log10(head_rest))

    def score(self, before: np.ndarray, middle: np.ndarray, after: np.ndarray, base: np.ndarray) -> np.ndarray:
        """log10 probability of ``after`` given the two words before it."""
        middle = middle.astype(np.int64)
        pair = self.next.find(middle, after)
        head = np.where(before >= 0, self.last.find(middle, np.maximum(before, 0)), -1)
        out = np.log10(self.rest[middle]) + base[after]
        out[pair >= 0] = self.chance[pair[pair >= 0]]
        known = np.flatnonzero(head >= 0)
        out[known] += self.head_rest[head[known]]
        both = known[pair[known] >= 0]
        triple = self.follow.find(head[both], pair[both] - self.next.starts[middle[both]])
        out[both[triple >= 0]] = self.longer[triple[triple >= 0]]
        return out
