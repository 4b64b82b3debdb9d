"""Language labels by string kernels: presence of blended n-grams, Nystroem landmarks, kernel ridge."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 4
BITS = 15
LETTER = regex.compile(r"\p{L}")
#: ASCII signs and digits count as one space.
_PLAIN = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def grams(text: str) -> np.ndarray:
    """Sorted hash numbers of all byte n-grams of length 1 to 4 that a text holds."""
    codes = np.frombuffer(text.lower().encode().translate(_PLAIN), np.uint8).astype(np.uint32)
    seen, value = np.zeros(1 << BITS, bool), codes
    for n in range(1, LONGEST + 1):
        if n > 1:
            value = value[:-1] * np.uint32(256) + codes[n - 1:]
        seen[((value + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - BITS)] = True
    return np.flatnonzero(seen)


class LanguageModel:
    """One-versus-rest kernel ridge regression on a presence kernel.

    The kernel of two texts is the number of n-grams both hold, divided by the root of the
    product of the numbers each holds.  Landmark texts span the function space, so the
    kernel against all of them folds into one weight per n-gram and language.
    """

    def __init__(self, rows: list[np.ndarray], langs: list[str], landmarks: int = 256, ridge: float = 1e-2):
        self.langs = sorted(set(langs))
        x = np.zeros((len(rows), 1 << BITS), np.float32)
        for i, r in enumerate(rows):
            x[i, r] = 1 / np.sqrt(max(len(r), 1))
        marks = x[np.linspace(0, len(x) - 1, min(landmarks, len(x))).astype(int)]
        across, within = (x @ marks.T).astype(float), (marks @ marks.T).astype(float)
        goals = np.array([[1.0 if lang == k else -1.0 for k in self.langs] for lang in langs])
        system = across.T @ across + ridge * len(x) * within + 1e-6 * np.eye(len(marks))
        pull = np.linalg.solve(system, across.T @ (goals - goals.mean(0)))
        self.weights, self.base = (marks.T @ pull).astype(np.float32), goals.mean(0)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Languages and scores from 0 to 1; ``und`` and 0 for a text without a letter."""
        known = [i for i, t in enumerate(texts) if t and LETTER.search(t)]
        langs, scores = ["und"] * len(texts), np.zeros(len(texts))
        for at in range(0, len(known), 64):
            batch = known[at:at + 64]
            held = np.zeros((len(batch), 1 << BITS), np.float32)
            for row, i in zip(held, batch, strict=True):
                on = grams(texts[i])
                row[on] = 1 / np.sqrt(len(on))
            margins = held @ self.weights + self.base
            best = margins.argmax(1)
            for i, b, m in zip(batch, best, margins.max(1), strict=True):
                langs[i], scores[i] = self.langs[b], min(max((1 + m) / 2, 0.0), 1.0)
        return langs, scores


def fit(labelled: DataFrame, text: str, lang: str, per_language: int = 300) -> LanguageModel | None:
    """Fit on about ``per_language`` texts of each label, chosen by a hash of the text.

    Only the n-gram numbers of the sample, at most 4 KB a text, reach Spark's driver.
    Rows with a null label or a text without a letter teach nothing; None if none is left.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    share = {r.lang: min(1.0, per_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    if not share:
        return None

    @F.pandas_udf("binary")
    def held(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.packbits(np.isin(np.arange(1 << BITS), grams(t))).tobytes())

    chosen = F.element_at(F.create_map(*[F.lit(v) for kv in share.items() for v in kv]), F.col("lang"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < chosen).select("lang", held("text").alias("held"), draw.alias("draw")).collect()
    sample.sort(key=lambda r: (r.draw, r.lang))
    return LanguageModel([np.flatnonzero(np.unpackbits(np.frombuffer(r.held, np.uint8))) for r in sample],
                         [r.lang for r in sample]) if sample else None


def label_column(model: LanguageModel | None, text: str) -> Column:
    """A struct of ``lang`` and ``score`` for a text column."""
    if model is None:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = model.predict(texts.tolist())
            yield pd.DataFrame({"lang": langs, "score": scores})
    # So marked, Spark runs it once a row, also where a filter and a projection both use the result.
    return run.asNondeterministic()(F.col(text))


def label_documents(docs: DataFrame, learn: Column, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add ``predicted`` (struct of ``lang`` and ``score``) to every row of ``docs``.

    The labels of rows where ``learn`` holds teach the model; predictions use the text
    alone.  ``lang`` is one of the labels learned, or ``und`` with score 0 for a null text, a
    text without a letter, and every text when nothing could be learned.  A column named
    ``predicted`` is replaced; repeated rows and null labels are fine.
    """
    return docs.withColumn("predicted", label_column(fit(docs.where(learn), text, lang), text))
