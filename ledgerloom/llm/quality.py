"""Quality rules on texts: fixed limits, and an isolation forest over the rules' statistics."""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import cut_lineage

WINDOW = 5
#: What the rules count, and shares of a text that tell unusual ones apart.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("word_length", "symbols", "capitals", "signs", "stutters")
#: Shares are taken as if so much plain text came with each text, since those of short texts say little.
PLAIN_WORDS, PLAIN_LENGTH = 20, 5
BYTES = np.arange(256)
SPACE = np.isin(BYTES, list(b" \t\n\v\f\r"))
SYMBOL = np.isin(BYTES, list(b"#*$%&|<>"))
SIGN = (BYTES > 32) & (BYTES < 127) & ~np.isin(BYTES, [i for i in range(127) if chr(i).isalnum()])


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each different pair of numbers."""
    return np.unique(first * (int(second.max()) + 1) + second, return_inverse=True)[1]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five that the text holds twice or more."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(words) <= WINDOW or len(numbers) == len(words):
        return 0
    one = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    two = _ranks(one[:-1], one[1:])
    five = _ranks(_ranks(two[:-2], two[2:])[:-1], one[WINDOW - 1:])
    again = (np.bincount(five) > 1)[five].astype(np.int64)
    change = np.zeros(len(words) + 1, np.int64)
    change[:len(again)] += again
    change[WINDOW:] -= again
    return int((np.cumsum(change[:-1]) > 0).sum())


def statistics(text: str | None) -> tuple[float, ...]:
    """``COUNTS`` and ``SHARES`` of a whole text; a null text has no words.

    Words are what ASCII white space separates.  A line that holds a word and equals an
    earlier one is a duplicate.
    """
    raw = (text or "").encode()
    words, kinds = raw.split(), np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [line for line in raw.split(b"\n") if line.strip()] if kinds[10] else []
    counts = (len(words), len(text or "") - kinds[SPACE].sum(), kinds[SYMBOL].sum(), len(lines) - len(set(lines)), repeated_words(words))
    size, of = len(words) + PLAIN_WORDS, len(raw) + PLAIN_WORDS * (PLAIN_LENGTH + 1)
    return (*map(int, counts), (counts[1] + PLAIN_WORDS * PLAIN_LENGTH) / size, counts[2] / of, kinds[65:91].sum() / of,
            kinds[SIGN].sum() / of, sum(map(eq, words, words[1:])) / size)


class IsolationForest:
    """Random trees that need few splits to set an unusual row apart.

    Each tree splits ``size`` rows at random places of random columns, down to the depth where usual
    rows stay together.  Trees lie in arrays: the children of node i are 2i + 1 and 2i + 2.
    """

    def __init__(self, rows: np.ndarray, trees: int = 100, size: int = 256, seed: int = 11):
        rng, self.size = np.random.default_rng(seed), min(size, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(self.size, 2)))))
        nodes = 2 ** (self.depth + 1) - 1
        self.column, self.cut = np.zeros((trees, nodes), np.int8), np.full((trees, nodes), np.inf)
        self.length = np.zeros((trees, nodes))
        for tree in range(trees):
            self._grow(rng, tree, 0, 0, rows[rng.choice(len(rows), self.size, replace=False)])

    @staticmethod
    def usual(rows: int) -> float:
        """Mean number of splits that set one of ``rows`` usual rows apart."""
        return 0.0 if rows < 2 else 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows

    def _grow(self, rng: np.random.Generator, tree: int, node: int, depth: int, rows: np.ndarray) -> None:
        low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
        open_columns = np.flatnonzero(high > low)
        if depth == self.depth or not len(open_columns):
            while node < self.length.shape[1]:  # a leaf higher up sends its rows down the left
                self.length[tree, node] = depth + self.usual(len(rows))
                node = 2 * node + 1
            return
        column = rng.choice(open_columns)
        # Cuts beyond the rows seen leave an empty side, where only rows unlike any of them fall.
        room = high[column] - low[column]
        cut = rng.uniform(low[column] - room, high[column] + room)
        self.column[tree, node], self.cut[tree, node] = column, cut
        right = rows[:, column] > cut
        self._grow(rng, tree, 2 * node + 1, depth + 1, rows[~right])
        self._grow(rng, tree, 2 * node + 2, depth + 1, rows[right])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1: about 0.5 for usual rows, more for those that few splits set apart."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, cut, length in zip(self.column, self.cut, self.length, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, column[node]] > cut[node])
            total += length[node]
        return 2.0 ** (-total / len(self.cut) / max(self.usual(self.size), 1e-9))


def _usual_and_not(scored: DataFrame, bins: int = 1000) -> float:
    """The score that best parts good labelled rows from bad ones; 1 where a kind is missing.

    All labelled rows count.  Only their numbers by score, in ``bins`` steps, reach Spark's driver.
    """
    counts = np.zeros((2, bins + 1))
    for r in scored.groupBy(F.col("good").cast("int").alias("good"), F.floor(F.col("score") * bins).cast("int").alias("bin")).count().collect():
        counts[r.good, r.bin] += r["count"]
    if not counts.sum(1).all():
        return 1.0
    bad, good = np.cumsum(counts / counts.sum(1, keepdims=True), axis=1)
    wrong = np.round(bad + 1 - good, 9)  # bad rows kept, and good ones lost, if scores up to this bin stay
    best = np.flatnonzero(wrong == wrong.min())
    return float(best[len(best) // 2] + 1) / bins


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality", *,
                  least_words: int = 10, most_repeated: int = 20, sample: int = 20_000) -> DataFrame:
    """Count what quality rules look at in every text, and decide which texts stay.

    Returns ``key``, ``COUNTS`` (see ``statistics``), ``base_failed`` (fewer than ``least_words`` words, or
    more than ``most_repeated`` per cent of them in repeated windows), ``score`` and ``kept``.  An isolation
    forest learns how good texts look from up to ``sample`` rows that pass the fixed rules and whose
    label ``quality`` is 1; ``score`` grows with how few random splits set a text apart.  The limit is
    where all rows labelled 1 and 0 part best.  Without labels of both kinds only the fixed rules count.

    Null and empty texts have no words and fail.  Null keys carry no label.  Repeated rows are
    returned as they came; of labels that differ for a key the lower one counts.
    """
    @F.pandas_udf(", ".join([*(f"{c} long" for c in COUNTS), *(f"{c} double" for c in SHARES)]))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=[*COUNTS, *SHARES])

    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = cut_lineage(docs.select(F.col(key).alias("key"), count(F.col(text)).alias("found")).select("key", "found.*")
                       .withColumn("base_failed", failed))
    known = labels.where(F.col(quality).isNotNull()).groupBy(F.col(key).alias("key")).agg((F.min(quality) == 1).alias("good"))
    labelled = cut_lineage(rows.where("not base_failed").join(known, "key"))
    learn = labelled.where("good").select(*SHARES).orderBy(F.xxhash64("key"), *SHARES).limit(sample).toPandas().to_numpy()
    if not len(learn):
        score, limit = F.lit(0.0), 1.0
    else:
        forest = IsolationForest(learn)

        @F.pandas_udf("double")
        def run(*columns: pd.Series) -> pd.Series:
            return pd.Series(forest.score(np.column_stack(columns)))
        score = run(*SHARES)
        limit = _usual_and_not(labelled.select("good", score.alias("score")))
    return rows.select(F.col("key").alias(key), *COUNTS, "base_failed", score.alias("score")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") < limit))
