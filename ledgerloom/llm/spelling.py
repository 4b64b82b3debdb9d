"""Probabilities of words by their spelling, for words that no count covers."""

from __future__ import annotations

import numpy as np

#: Rows of the table: hashed contexts of three bytes, then the 256 contexts of one byte.
HASHED_BITS = 13
ROWS = (1 << HASHED_BITS) + 256
TRUST = 5.0


def cells(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of the words and their ends: long and short table cell, and the word's number.

    The context of a byte are the bytes before it in its own word.
    """
    text = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[word]
    last = [np.where(place >= n, np.roll(text, n), 32) for n in (1, 2, 3)]
    mixed = (last[0] | last[1] << 8 | last[2] << 16) * np.uint32(2654435761)
    return ((mixed >> np.uint32(32 - HASHED_BITS)).astype(np.int64) * 256 + text,
            ((1 << HASHED_BITS) + last[0]).astype(np.int64) * 256 + text, word)


class Spelling:
    """Byte probabilities given three earlier bytes, smoothed by those given one.

    The table has a fixed size whatever the corpus, and the words' probabilities sum to one.
    """

    def __init__(self, counts: np.ndarray):
        table = counts.reshape(ROWS, 256).astype(np.float64)
        total = table.sum(1, keepdims=True)
        short = (table[1 << HASHED_BITS:] + 1 / 256) / (total[1 << HASHED_BITS:] + 1)
        self.short = short.astype(np.float32).ravel()
        self.seen, self.total = table[:1 << HASHED_BITS].astype(np.float32).ravel(), total[:1 << HASHED_BITS, 0].astype(np.float32)

    def logs(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word."""
        long, short, word = cells(words)
        back = self.short[short - (1 << HASHED_BITS) * 256]
        chance = (self.seen[long] + TRUST * back) / (self.total[long >> 8] + TRUST)
        return np.bincount(word, np.log10(chance), len(words))
