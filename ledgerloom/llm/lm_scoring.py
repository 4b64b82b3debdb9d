"""Scores of texts under a trigram model of a corpus, with tries that no machine holds as a whole."""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import spelling
from ledgerloom.llm.common import cut_lineage
from ledgerloom.llm.ngram_trie import TrigramTrie, to_disk

WORDS, CELLS, TOKENS, STARTS = 0, 1, 2, 3
#: Stands before the first word of a text; no word has a space.
START = b" "
#: What is taken off the count of every single word and shared out by spelling.
WORD_CUT = 0.75
MIX = np.uint64(0x9E3779B97F4A7C15)
#: So many of the most frequent words, with their counts, are known to every task.
COMMON = 1 << 18


class _Numbers(dict):
    """Gives every new word the next number."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _read(batches: Iterator[pd.DataFrame], tokens: int) -> Iterator[tuple]:
    """Texts in portions of about ``tokens`` tokens: words, their numbers in each text, keys and learn flags."""
    numbers, texts, keys, learn, size = _Numbers(), [], [], [], 0
    for batch in batches:
        for key, text, teaches in zip(batch["key"], batch["text"], batch["learn"], strict=True):
            words = (text or "").encode("utf-8", "replace").lower().split()
            words = [START, *words, b""]
            texts.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            keys.append(None if pd.isna(key) else int(key))
            learn.append(bool(teaches))
            size += len(words)
            if size >= tokens:
                yield list(numbers), texts, keys, learn
                numbers, texts, keys, learn, size = _Numbers(), [], [], [], 0
    if texts:
        yield list(numbers), texts, keys, learn


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of the words (by hash) and of the spelling cells of the texts to learn from."""
    for words, texts, _, learn in _read(batches, 1 << 21):
        taught = [t for t, teaches in zip(texts, learn, strict=True) if teaches]
        counts = np.bincount(np.concatenate(taught), minlength=len(words)) if taught else np.zeros(len(words), int)
        start = words.index(START)
        yield pd.DataFrame({"kind": STARTS, "item": _hashes([START]).view(np.int64), "n": counts[start]})
        counts[start] = 0
        long, short, word = spelling.cells(words)
        table = np.bincount(np.concatenate([long, short]), np.tile(counts[word], 2), spelling.ROWS * 256)
        yield pd.DataFrame({"kind": TOKENS, "item": [0], "n": [sum(map(len, texts))]})
        yield pd.DataFrame({"kind": CELLS, "item": np.flatnonzero(table), "n": table[table > 0].astype(np.int64)})
        known = np.flatnonzero(counts)
        yield pd.DataFrame({"kind": WORDS, "item": _hashes(words).view(np.int64)[known], "n": counts[known]})


def _add(chance: np.ndarray, log: np.ndarray) -> np.ndarray:
    """log10 of the sum of a probability and one given by its log10."""
    with np.errstate(divide="ignore"):  # no chance at all leaves the other
        return np.logaddexp(np.log(chance), log * np.log(10)) / np.log(10)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)


def _planes(values: np.ndarray) -> np.ndarray:
    """Unsigned numbers as one row for each byte they need, which compresses far better."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T)


def _join(planes: np.ndarray) -> np.ndarray:
    """The numbers that ``_planes`` took apart."""
    return sum(p.astype(np.int64) << 8 * i for i, p in enumerate(planes))


def _places(order: np.ndarray) -> np.ndarray:
    """Where each element goes when an array is put in this order."""
    places = np.empty(len(order), np.uint32)
    places[order] = np.arange(len(order), dtype=np.uint32)
    return places


def _common(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the most frequent words, the most frequent first; at most ``most`` of them."""
    words = counts.where(F.col("kind").isin(WORDS, STARTS) & (F.col("n") > 0)).withColumn("size", F.floor(8 * F.log2("n")))
    sizes = sorted(((r["size"], r["count"]) for r in words.groupBy("size").count().collect()), reverse=True)
    kept = [size for (size, _), up_to in zip(sizes, np.cumsum([n for _, n in sizes]), strict=True) if up_to <= most]
    found = words.where(F.col("size") >= (kept[-1] if kept else 1 << 10)).select("item", "n").toPandas().sort_values(["n", "item"], ascending=[False, True])
    return found["item"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64)


def _among(common: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each hash among the common words, or their number if it isn't there."""
    if not len(common):
        return np.zeros(len(hashes), np.int64)
    order = np.argsort(common)
    at = order[np.minimum(np.searchsorted(common, hashes, sorter=order), len(common) - 1)]
    return np.where(common[at] == hashes, at, len(common))


def _deal(shards: int, parts: dict[int, int], base: spelling.Spelling, common: np.ndarray = np.zeros(0, np.uint64)):
    """Build the function that sends every token, with its neighbours, to the shard of its word.

    A frequent word has many shards, chosen by the word before it, or after it for the start of a
    text.  Their number grows with the word's share of all tokens, so no shard gets too much.
    """
    often, classes = np.array(sorted(parts), np.uint64), np.array([parts[k] for k in sorted(parts)], np.uint64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 33
        for words, texts, keys, learn in _read(batches, 1 << 22):
            hashes, logs = _hashes(words), base.logs(words)
            # Common words come first and have small numbers; the others ascend by hash.  Both pack well.
            place = _among(common, hashes)
            order = np.lexsort((hashes, place))
            hashes, logs, place, number = hashes[order], logs[order], place[order], _places(order)
            own, sizes = number[np.concatenate(texts)], np.fromiter(map(len, texts), np.int64, len(texts))
            text, ends = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes)
            split = np.ones(len(hashes), np.uint64)
            if len(often):
                at = np.minimum(np.searchsorted(often, hashes), len(often) - 1)
                split = np.where(often[at] == hashes, classes[at], split)
            follows = np.ones(len(own), bool)
            follows[ends - 1] = False
            before, after = np.roll(own, 1), np.roll(own, -1)
            beside = np.where(own == number[words.index(START)], after, before)
            part = (hashes[beside] * MIX >> np.uint64(40)) % split[own]
            shard = (((hashes[own] + part * MIX) * MIX >> np.uint64(32)) % np.uint64(shards)).astype(np.uint32)
            order = np.argsort(shard.astype(np.uint16) if shards <= 1 << 16 else shard, kind="stable")
            cuts = np.flatnonzero(np.diff(shard[order], prepend=shards + 1))
            for chosen in np.split(order, cuts[1:]):
                near, places = np.unique(np.concatenate([own[chosen], before[chosen], after[chosen]]), return_inverse=True)
                known = np.searchsorted(place[near], len(common))
                at_own, at_before, at_after = np.split(places, 3)
                there, of = np.unique(text[chosen], return_inverse=True)
                after_any = np.zeros(len(near), bool)  # only these words' own probabilities are ever asked for
                after_any[at_after[follows[chosen]]] = True
                block = {"common": _planes(np.diff(place[near[:known]], prepend=0)),
                         "words": _planes(np.diff(hashes[near[known:]], prepend=np.uint64(0))), "after_any": np.packbits(after_any),
                         "logs": _planes(logs[near[after_any]].astype(np.float32).view(np.uint32)), "own": _planes(at_own),
                         "before": _planes(at_before), "after": _planes(at_after), "follows": np.packbits(follows[chosen]),
                         "of": _planes(of), "rows": there, "batch": row,
                         "keys": [keys[i] for i in there], "learn": np.array(learn)[there]}
                yield pd.DataFrame({"shard": [int(shard[chosen[0]])], "wide": [bool((split[own[chosen]] > 1).any())],
                                    "block": [zstandard.compress(pickle.dumps(block, protocol=5), 1)]})
            row += len(texts)
    return run


def _words(block: dict, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words, common ones first, and which of them follow another."""
    words = np.concatenate([common[np.cumsum(_join(block["common"]))], np.cumsum(_join(block["words"]).view(np.uint64))])
    return words, np.unpackbits(block["after_any"], count=len(words)).astype(bool)


def _unpack(packed: bytes, common: np.ndarray) -> dict:
    """A block as ``_deal`` made it, with plain numbers."""
    block = pickle.loads(zstandard.decompress(packed))
    for name in ("of", "own", "before", "after"):
        block[name] = _join(block[name]).astype(np.int32)
    block["follows"] = np.unpackbits(block["follows"], count=len(block["own"])).astype(bool)
    block["words"], block["after_any"] = _words(block, common)
    block["logs"] = _join(block["logs"]).astype(np.uint32).view(np.float32)
    return block


def _ask_words(common: np.ndarray):
    """Build the function that names each word that follows another in a shard once, but for the common ones."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        after = []
        for packed in group["block"]:
            block = pickle.loads(zstandard.decompress(packed))
            words, follows = _words(block, common)
            follows[:block["common"].shape[1]] = False
            after.append(words[follows])
        return pd.DataFrame({"shard": group["shard"].iloc[0], "after": np.unique(np.concatenate(after)).view(np.int64)})
    return run


def _ask_pairs(often: dict[int, int], common: np.ndarray):
    """Build the function that counts, in the texts to learn from, each pair of a frequent word and the next one."""
    frequent = np.array(sorted(often), np.uint64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, packed in zip(batch["shard"][batch["wide"]], batch["block"][batch["wide"]], strict=True):
                b = _unpack(packed, common)
                words, on = b["words"].view(np.int64), b["follows"] & np.isin(b["words"], frequent)[b["own"]]
                pairs, pair = np.unique(b["own"][on].astype(np.int64) * len(words) + b["after"][on], return_inverse=True)
                counts = np.bincount(pair, b["learn"][b["of"][on]], len(pairs)).astype(np.int64)
                yield pd.DataFrame({"shard": shard, "middle": words[pairs // len(words)], "after": words[pairs % len(words)], "n": counts})
    return run


def _answers(dealt: DataFrame, counts: DataFrame, often: dict[int, int], common: np.ndarray) -> DataFrame:
    """For each shard what it must know of the whole corpus.

    That is the count of each word that follows another, left out for common words and where it is one, as it is for most words.
    For frequent words, whose texts lie in many shards, it is also the count of each pair with the next word.
    """
    words = counts.where(F.col("kind") == WORDS).select(F.col("item").alias("after"), "n")
    none = F.lit(0).cast("long")
    single = dealt.groupBy("shard").applyInPandas(_ask_words(common), "shard int, after long").join(words, "after", "left").select(
        "shard", F.lit(False).alias("wide"), none.alias("middle"), "after", F.coalesce("n", none).alias("n"),
        none.alias("total"), none.alias("kinds"), none.alias("here")).where("n != 1")
    if not often:
        return single
    # The count in the shard itself stays a column, so that both uses of the pairs read the same shuffled rows.
    wide = dealt.mapInPandas(_ask_pairs(often, common), "shard int, middle long, after long, n long").groupBy(
        "shard", "middle", "after").agg(F.sum("n").alias("here"))
    pairs = wide.groupBy("middle", "after").agg(F.sum("here").alias("n"))
    middles = pairs.where("n > 0").groupBy("middle").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    return single.unionByName(wide.join(pairs, ["middle", "after"]).join(F.broadcast(middles), "middle").withColumn("wide", F.lit(True)))


def _score_words(blocks: list[dict], scores: list[np.ndarray], mine: np.ndarray, base: np.ndarray, wide: pd.DataFrame) -> None:
    """Learn what follows the words ``mine`` and add its scores to those of the texts."""
    taught = [b["follows"] & mine[b["own"]] & b["learn"][b["of"]] for b in blocks]
    before, middle, after = (np.concatenate([b[name][t] for b, t in zip(blocks, taught, strict=True)])
                             for name in ("before", "own", "after"))
    del taught
    trie = TrigramTrie(before, middle, after, base, wide)
    del before, middle, after
    with tempfile.TemporaryDirectory() as folder:
        to_disk([trie.next, trie.last, trie.follow, trie.chance, trie.longer, trie.head_rest], folder)
        for b, score in zip(blocks, scores, strict=True):
            on = np.flatnonzero(b["follows"] & mine[b["own"]])
            # A trie answers faster when it is asked in the order of its levels.
            order = np.argsort(b["own"][on].astype(np.int64) * len(base) + b["after"][on])
            asked, values = on[order], np.empty(len(on))
            values[order] = trie.score(b["before"][asked], b["own"][asked], b["after"][asked], base)
            score += np.bincount(b["of"][on], values, len(score))


def _score_shard(tokens: int, distinct: int, often: dict[int, int], common: np.ndarray, uses: np.ndarray, turn_tokens: int = 1_000_000):
    """Build the function that learns from one shard and scores all its tokens, those of about ``turn_tokens`` at a time."""
    start = _hashes([START])[0]

    def run(group: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        blocks = [_unpack(b, common) for b in group["block"]]
        words = np.unique(np.concatenate([b["words"] for b in blocks]))
        base = np.zeros(len(words))
        place = lambda column: np.searchsorted(words, column.to_numpy(np.int64).view(np.uint64))
        for b in blocks:
            base[np.searchsorted(words, b["words"][b["after_any"]])] = b["logs"]
        single, wide = known[~known["wide"].astype(bool)], known[known["wide"].astype(bool)]
        wide = wide.assign(middle=place(wide["middle"]), after=place(wide["after"]))
        if tokens:
            everywhere, at = np.ones(len(words)), _among(common, words)
            everywhere[at < len(common)] = uses[at[at < len(common)]]
            everywhere[place(single["after"])] = single["n"]
            base = _add(np.maximum(everywhere - WORD_CUT, 0) / tokens, np.log10(WORD_CUT * distinct / tokens) + base)
        counts = np.zeros(len(words), np.int64)
        for b in blocks:
            here = np.searchsorted(words, b["words"]).astype(np.int32)
            for name in ("own", "before", "after"):
                b[name] = here[b[name]]
            b["first"] = words[b["own"]] == start
            b["before"][b["first"]] = -1
            del b["words"], b["after_any"], b["logs"]  # the shard's own numbers stand for them from here on
            counts += np.bincount(b["own"][b["learn"][b["of"]]], minlength=len(words))
        for word, n in often.items():  # their tokens lie in many shards
            here = np.searchsorted(words, np.uint64(word))
            if here < len(words) and words[here] == np.uint64(word):
                counts[here] = n
        # A trie takes far more memory while it is built than the tokens do, so large shards take their words in turns.
        size = sum(np.bincount(b["own"], minlength=len(words)) for b in blocks)
        turn = (np.cumsum(size) - size) // turn_tokens
        scores = [np.zeros(len(b["rows"])) for b in blocks]
        for now in np.unique(turn[size > 0]):
            mine = turn == now
            _score_words(blocks, scores, mine, base, wide[mine[wide["middle"].to_numpy(np.int64)]])
        plain, out = np.log10((counts + 0.5) / (tokens + 0.5 * (distinct + 1))), []
        for b, score in zip(blocks, scores, strict=True):
            word = ~b["first"]
            add = lambda values, b=b: np.bincount(b["of"], values, len(b["rows"]))
            sums = add(word), add(word & (counts[b["own"]] > 0)), add(word * plain[b["own"]]), score
            out.append((b["batch"], zstandard.compress(pickle.dumps((b["rows"], b["keys"], b["learn"], sums), protocol=5), 1)))
        return pd.DataFrame(out, columns=["batch", "sums"])
    return run


def _add_up(group: pd.DataFrame) -> pd.DataFrame:
    """Join what all shards say about the texts of one portion: one row a text."""
    parts = [pickle.loads(zstandard.decompress(p)) for p in group["sums"]]
    size = 1 + max(int(rows[-1]) for rows, *_ in parts)
    keys, learn, totals = np.full(size, None, object), np.zeros(size, bool), np.zeros((4, size))
    for rows, own, teaches, sums in parts:
        keys[rows], learn[rows] = own, teaches
        for total, values in zip(totals, sums, strict=True):
            total[rows] += values
    return pd.DataFrame({"key": pd.array(keys, "Int64"), "learn": learn, "n_tokens": totals[0].astype(np.int64),
                         "n_known": totals[1].astype(np.int64), "base_score": totals[2], "score": totals[3]})


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", *,
                shard_tokens: int = 3_000_000, common_words: int = COMMON) -> DataFrame:
    """Score every text under an n-gram model of the texts where ``learn`` holds.

    A-Z are lower-cased; tokens are the words between ASCII white space and one end a text.
    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in learning),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed single counts) and ``score``
    (log10 probability by the model).  Null and empty texts are one end token.  Null and repeated
    keys are returned row by row; a null condition counts as false.

    Every token travels once, in compressed blocks with its two neighbours, to the shard of its
    word.  Each shard is told the corpus-wide counts of the words that follow there, and of the
    pairs of words that lie in many shards, so scores do not depend on the shards.  There a trie of the learned trigrams around these words is built in Elias-Fano
    levels, mapped from disk, and asked for all the shard's tokens.  The number of shards
    follows the corpus, so none outgrows a task.  Every task knows the ``common_words`` most frequent words with
    their counts: blocks name them by place instead of hash, and no shard has to be told about them.  What reaches
    Spark's driver is these words and the spelling table, both of fixed size, and at most two words a shard.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = cut_lineage(rows.mapInPandas(_count, "kind int, item long, n long").groupBy("kind", "item").agg(F.sum("n").alias("n")))
    totals = {r.kind: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()}
    tokens, distinct = (totals[WORDS].n, totals[WORDS].distinct) if WORDS in totals else (0, 0)
    shards = -(-(totals[TOKENS].n if TOKENS in totals else 1) // shard_tokens)
    table = np.zeros(spelling.ROWS * 256)
    cells = counts.where(F.col("kind") == CELLS).select("item", "n").toPandas()
    table[cells["item"]] = cells["n"]
    often = {r.item % (1 << 64): r.n for r in counts.where(
        F.col("kind").isin(WORDS, STARTS) & (F.col("n") > 0) & (2 * shards * F.col("n") >= tokens)).collect()}
    parts = {word: 1 + 2 * shards * n // tokens for word, n in often.items()}
    common, uses = _common(counts, common_words)
    dealt = rows.mapInPandas(_deal(shards, parts, spelling.Spelling(table), common), "shard int, wide boolean, block binary").repartition("shard")
    scored = (dealt.groupBy("shard").cogroup(_answers(dealt, counts, often, common).groupBy("shard"))
              .applyInPandas(_score_shard(tokens, distinct, often, common, uses), "batch long, sums binary")
              .groupBy("batch").applyInPandas(_add_up, "key long, learn boolean, n_tokens long, n_known long, "
                                                       "base_score double, score double"))
    return (scored
            .select(F.col("key").alias(key), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                    F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"))
