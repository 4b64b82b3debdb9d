"""Main text of web pages by a recurrent labeller over their text blocks."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.html_blocks import Block, blocks, features
from ledgerloom.llm.layouts import MARK, make_page

#: Most blocks, padding included, that pages labelled side by side may have; a longer page runs alone.
PADDED_BLOCKS = 1 << 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Lstm:
    """One direction of a long short-term memory layer over padded sequences (steps first)."""

    def __init__(self, rng: np.random.Generator, inputs: int, units: int):
        self.units = units
        self.w = (rng.standard_normal((inputs + units, 4 * units)) / np.sqrt(inputs + units)).astype(np.float32)
        self.b = np.repeat(np.array([0, 1, 0, 0], np.float32), units)

    def forward(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        h = c = np.zeros((x.shape[1], self.units), np.float32)
        out, past = np.empty((*x.shape[:2], self.units), np.float32), []
        for t, now in enumerate(x):
            joined = np.hstack([now, h])
            gates = joined @ self.w + self.b
            i, f, o = np.split(_sigmoid(gates[:, :3 * self.units]), 3, axis=1)
            g = np.tanh(gates[:, 3 * self.units:])
            before, c = c, f * c + i * g
            out[t] = h = o * np.tanh(c)
            if keep:
                past.append((joined, i, f, o, g, before, c))
        return out, past

    def backward(self, grads: np.ndarray, past: list) -> list[np.ndarray]:
        """Gradients of the weights and the bias for gradients of the outputs."""
        dw, db = np.zeros_like(self.w), np.zeros_like(self.b)
        dh = dc = np.zeros_like(grads[0])
        for t in range(len(past) - 1, -1, -1):
            joined, i, f, o, g, before, c = past[t]
            dh, bent = dh + grads[t], np.tanh(c)
            dc = dc + dh * o * (1 - bent**2)
            dgates = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)])
            dw += joined.T @ dgates
            db += dgates.sum(0)
            dh, dc = (dgates @ self.w.T)[:, -self.units:], dc * f
        return [dw, db]


class BlockLabeller:
    """Says for each block of a page whether it is article text, from the blocks before and after."""

    def __init__(self, inputs: int, units: int = 24, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Lstm(rng, inputs, units), Lstm(rng, inputs, units)
        self.out, self.bias = np.zeros(2 * units, np.float32), np.zeros(1, np.float32)

    @staticmethod
    def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pages side by side, and the order that turns each of them round within its own length."""
        sizes = np.array([len(p) for p in pages])
        x = np.zeros((sizes.max(), len(pages), pages[0].shape[1]), np.float32)
        for i, p in enumerate(pages):
            x[:len(p), i] = p
        steps = np.arange(len(x))[:, None]
        return x, np.where(steps < sizes, sizes - 1 - steps, steps)

    def _run(self, pages: list[np.ndarray], keep: bool = False) -> tuple:
        x, turned = self._pad(pages)
        column = np.arange(len(pages))
        ahead, past = self.ahead.forward(x, keep)
        back, past_back = self.back.forward(x[turned, column], keep)
        both = np.concatenate([ahead, back[turned, column]], axis=2)
        return _sigmoid(both @ self.out + self.bias), both, turned, past, past_back

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], passes: int = 12, batch: int = 50, rate: float = 0.01) -> None:
        """Train by back-propagation through time with Adam."""
        weights = [self.ahead.w, self.ahead.b, self.back.w, self.back.b, self.out, self.bias]
        mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        units, order = self.ahead.units, np.argsort([len(p) for p in pages], kind="stable")
        groups = [order[i:i + batch] for i in range(0, len(order), batch)]
        for turn in range(passes):
            for group in np.random.default_rng(turn).permutation(len(groups)):
                own = groups[group]
                guess, both, turned, past, past_back = self._run([pages[i] for i in own], keep=True)
                error = np.zeros_like(guess)
                for column, i in enumerate(own):
                    error[:len(labels[i]), column] = guess[:len(labels[i]), column] - labels[i]
                error /= sum(len(labels[i]) for i in own)
                spread = error[..., None] * self.out
                grads = [*self.ahead.backward(spread[..., :units], past),
                         *self.back.backward(spread[..., units:][turned, np.arange(len(own))], past_back),
                         np.einsum("tb,tbu->u", error, both), error.sum(keepdims=True)[0]]
                step += 1
                for w, g, m, s in zip(weights, grads, mean, square, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The probability of article text for each block; long and short pages run apart."""
        result = [np.zeros(0)] * len(pages)
        groups: list[list[int]] = [[]]
        for i in sorted(range(len(pages)), key=lambda i: len(pages[i])):
            if len(groups[-1]) == 64 or len(pages[i]) * (len(groups[-1]) + 1) > PADDED_BLOCKS:
                groups.append([])
            if len(pages[i]):
                groups[-1].append(i)
        for own in filter(None, groups):
            guess = self._run([pages[i] for i in own])[0]
            for column, i in enumerate(own):
                result[i] = guess[:len(pages[i]), column]
        return result


def train_labeller(words: list[str], pages: int = 1200, seed: int = 7) -> BlockLabeller:
    """Teach a labeller with made-up pages over the given words."""
    rng, inputs, labels = random.Random(seed), [], []
    for _ in range(pages):
        page = blocks(make_page(rng, words or ["word"]))
        labels.append(np.array([b.text.startswith(MARK) for b in page], np.float32))
        inputs.append(features([Block(b.text.lstrip(MARK), b.path, b.linked) for b in page]))
    model = BlockLabeller(inputs[0].shape[1])
    model.fit(inputs, labels)
    return model


def extract_main_text(pages: DataFrame, html: str = "html", *, sample: int = 200, words_a_page: int = 500) -> DataFrame:
    """Add ``main_text``: a page's article without menus, adverts, notices, forms and comments.

    A bidirectional LSTM reads each block's tag path and hashed words in the order of the
    page and labels all blocks.  Kept blocks are joined by one space; none are cut.  It is
    trained once on made-up layouts, whose vocabulary is the first ``words_a_page`` words of
    about ``sample`` pages of the table.
    Null, empty and textless pages give an empty text.  A column ``main_text`` is replaced.
    """
    count = pages.count()
    draw = F.pmod(F.xxhash64(html), F.lit(1 << 30)) < int(min(1.0, sample / max(count, 1)) * (1 << 30))
    words = F.slice(F.split(F.regexp_replace(html, "<[^>]*>", " "), r"\s+"), 1, words_a_page)
    seen = pages.where(draw).select(words.alias("words")).limit(2 * sample).collect()
    model = train_labeller(sorted({w for r in seen for w in r.words or [] if w and not set(w) & set("<>&")}))

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = []
            for at in range(0, len(batch), 256):
                parsed = [blocks(h or "") for h in batch.iloc[at:at + 256]]
                chosen = model.label([features(p) for p in parsed])
                texts += [" ".join(b.text for b, p in zip(page, own, strict=True) if p > 0.5)
                          for page, own in zip(parsed, chosen, strict=True)]
            yield pd.Series(texts, dtype=object)

    return pages.withColumn("main_text", run(html))
