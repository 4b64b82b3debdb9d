"""Which tokens of two tokenizers end together, over whole Arrow columns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tokens import CachedPieces, CachedTokenizer
from ledgerloom.session import scratch_path

#: Texts aligned at once, in characters; one longer text is a portion of its own.
PORTION = 1_000_000
#: Words remembered by each tokenizer; both lie in memory beside a portion.
WORDS = 200_000
#: One row a document, and one row a portion that counts its linked pairs of ids.
ALIGNED = pa.schema([("block", pa.int64()), ("key", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                     ("groups_sha256", pa.string()), ("places", pa.list_(pa.int32())), ("a", pa.list_(pa.int32())),
                     ("b", pa.list_(pa.int32())), ("n", pa.list_(pa.int64()))])


class Side:
    """One tokenizer: its ids for a text, the bytes of each id, and each id in decimal."""

    def __init__(self, tokenizer: CachedTokenizer | CachedPieces, last: str):
        self.encode = tokenizer.encode
        entries = tokenizer.entries()
        self.bytes = pa.array(entries, pa.large_binary())
        self.sizes = pa.array(map(len, entries), pa.int64())
        self.shown = [f"{i}{sign}" for sign in (",", last) for i in range(len(entries))]

    def tokens(self, texts: list[str]) -> pa.LargeListArray:
        """The ids of every text, as one list array."""
        coded = [self.encode(t) for t in texts]
        ends = np.cumsum([0, *map(len, coded)]) // 4
        return pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(coded), "<u4").astype(np.int32))

    def spells(self, tokens: pa.LargeListArray, texts: list[bytes]) -> np.ndarray:
        """For every text, whether the bytes of its tokens are its own."""
        joined = self.bytes.take(tokens.flatten())
        data, at = memoryview(joined.buffers()[2] or b"").cast("B"), np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)
        cuts = at[tokens.offsets.to_numpy()]
        return np.array([data[i:j] == t for i, j, t in zip(cuts, cuts[1:], texts, strict=False)], bool)

    def ends(self, tokens: pa.LargeListArray) -> pa.Table:
        """One row a token: where it ends (document and byte, as one key) and its place among all."""
        ids, parent = tokens.flatten(), pc.list_parent_indices(tokens).to_numpy()
        total = pc.cumulative_sum(self.sizes.take(ids)).to_numpy()
        before = np.concatenate([[0], total])[tokens.offsets.to_numpy()]
        return pa.table({"end": (parent << 40) + total - before[parent], "place": np.arange(len(ids))})


def _emptied(tokens: pa.LargeListArray, good: np.ndarray) -> pa.LargeListArray:
    """The same lists, with nothing left in those that are not good."""
    sizes = np.diff(tokens.offsets.to_numpy())
    return pa.LargeListArray.from_arrays(np.cumsum([0, *(sizes * good)]), tokens.flatten().filter(pa.array(np.repeat(good, sizes))))


def _digests(a: Side, b: Side, a_tokens: pa.LargeListArray, b_tokens: pa.LargeListArray, a_ends: np.ndarray,
             b_ends: np.ndarray, shown: pa.LargeBinaryArray) -> list[str]:
    """A hash of each document's groups, written as ``a1,a2|b1;a3|b2,b3``.

    A group's tokens of one side stand before those of the other, so a token moves on by the
    number of the other side's tokens in the groups before.
    """
    a_ids, b_ids = a_tokens.flatten().to_numpy(), b_tokens.flatten().to_numpy()
    a_last, b_last = np.zeros(len(a_ids), bool), np.zeros(len(b_ids), bool)
    a_last[a_ends], b_last[b_ends] = True, True
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    order = np.empty(len(a_ids) + len(b_ids), np.int64)
    order[np.arange(len(a_ids)) + np.concatenate([[0], b_ends + 1])[a_group]] = a_ids + a_last * len(a.bytes)
    order[np.arange(len(b_ids)) + a_ends[b_group] + 1] = 2 * len(a.bytes) + b_ids + b_last * len(b.bytes)
    text = shown.take(pa.array(order))
    data, at = memoryview(text.buffers()[2] or b""), np.frombuffer(text.buffers()[1], np.int64, len(text) + 1)
    cuts = at[a_tokens.offsets.to_numpy() + b_tokens.offsets.to_numpy()]
    return [hashlib.sha256(data[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(cuts, cuts[1:], strict=False)]


def _align(a: Side, b: Side, shown: pa.LargeBinaryArray, keys: list, texts: list[str | None], block: int) -> pa.RecordBatch:
    """Align one portion of texts; the last row counts its pairs."""
    spaced = [" " + t if t else "" for t in texts]
    plain = [t.encode() for t in spaced]
    a_tokens, b_tokens = a.tokens(spaced), b.tokens([t or "" for t in texts])
    good = a.spells(a_tokens, plain) & b.spells(b_tokens, plain) & np.array([bool(t) for t in texts])
    if not good.all():
        a_tokens, b_tokens = _emptied(a_tokens, good), _emptied(b_tokens, good)
    met = a.ends(a_tokens).join(b.ends(b_tokens), "end", join_type="inner", right_suffix="_b", use_threads=False)
    # Joined rows come in any order; written at their tokens' places they are in that of the texts.
    partner = np.full(len(a_tokens.flatten()), -1)
    partner[met["place"].to_numpy()] = met["place_b"].to_numpy()
    a_ends = np.flatnonzero(partner >= 0)
    b_ends = partner[a_ends]
    pairs = pc.dictionary_encode(pa.array((a_tokens.flatten().to_numpy()[a_ends].astype(np.int64) << 32)
                                          + b_tokens.flatten().to_numpy()[b_ends]))
    counts = pa.table({"pair": pairs.indices}).group_by("pair", use_threads=False).aggregate([([], "count_all")]).sort_by("pair")
    links = np.searchsorted(a_ends, a_tokens.offsets.to_numpy())
    codes, none, size = pairs.dictionary.to_numpy(), pa.nulls(len(keys), pa.list_(pa.int32())), pa.array([0, len(pairs.dictionary)], pa.int32())
    count = lambda tokens: np.diff(tokens.offsets.to_numpy())
    rows = pa.record_batch([pa.array([block] * len(keys)), pa.array(keys, pa.int64()), pa.array(count(a_tokens)), pa.array(count(b_tokens)),
                            pa.array(np.diff(links)), pa.array(_digests(a, b, a_tokens, b_tokens, a_ends, b_ends, shown), pa.string()),
                            pa.ListArray.from_arrays(pa.array(links, pa.int32()), pairs.indices), none, none,
                            pa.nulls(len(keys), pa.list_(pa.int64()))], schema=ALIGNED)
    tally = pa.record_batch([pa.array([block]), *[pa.nulls(1, f.type) for f in list(ALIGNED)[1:7]],
                             pa.ListArray.from_arrays(size, pa.array(codes >> 32, pa.int32())),
                             pa.ListArray.from_arrays(size, pa.array(codes & 0xFFFFFFFF, pa.int32())),
                             pa.ListArray.from_arrays(size, counts["count_all"].combine_chunks())], schema=ALIGNED)
    return pa.Table.from_batches([rows, tally]).combine_chunks().to_batches()[0]


def _weigh(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up what the whole corpus says about the links of one portion's documents."""
    total, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), bool)
    place = counts["place"].to_numpy()
    total[place], best[place] = counts["total"].to_numpy(), counts["best"].to_numpy()
    places = documents["places"].combine_chunks()
    of = places.flatten().to_numpy()
    links = pa.table({"row": pc.list_parent_indices(places), "best": best[of].astype(np.int64), "total": total[of]})
    sums = links.group_by("row", use_threads=False).aggregate([("best", "sum"), ("total", "sum")])
    n_best, count_sum = np.zeros((2, len(documents)), np.int64)
    row = sums["row"].to_numpy()
    n_best[row], count_sum[row] = sums["best_sum"].to_numpy(), sums["total_sum"].to_numpy()
    return documents.drop_columns(["block", "places"]).append_column("n_best", pa.array(n_best)).append_column(
        "count_sum", pa.array(count_sum))


def align_tokenizers(docs: DataFrame, byte_bpe: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare how two tokenizers cut every text, and how usual each of their links is.

    ``byte_bpe`` is the JSON file of a byte-level BPE tokenizer (A), which reads a space and the
    text; ``pieces`` is a SentencePiece BPE model (B), which adds that space itself.  Where tokens
    of both end at one byte they are linked, and the document is cut into groups.  An id pair
    counts in how many links of the whole corpus it stands.

    Returns ``key``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose
    pair counts most for its B id, ties included), ``count_sum`` (over the links) and
    ``groups_sha256`` (of the ids, as ``a1,a2|b1;a3|b2,b3``).  Null and empty texts, and texts whose
    bytes a tokenizer changes, have no tokens: zeros and an empty hash.  Null and repeated keys
    are returned row by row; an empty table gives no rows.

    Texts are encoded once, in portions of bounded size.  Each portion counts its pairs before
    Spark adds the counts up, and gets back those of its own pairs only.
    """
    spark = docs.sparkSession
    files = [spark.sparkContext.broadcast(open(path, "rb").read()) for path in (byte_bpe, pieces)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = Side(CachedTokenizer.shared(files[0].value.decode(), True, WORDS), "|")
        b = Side(CachedPieces.shared(files[1].value), ";")
        shown = pa.array(a.shown + b.shown, pa.large_binary())
        block, keys, texts, size = TaskContext.get().partitionId() << 33, [], [], 0
        for batch in batches:
            for k, t in zip(*batch.columns, strict=True):
                keys.append(k.as_py())
                texts.append(t.as_py())
                size += len(texts[-1] or "")
                if size >= PORTION:
                    yield _align(a, b, shown, keys, texts, block)
                    block, keys, texts, size = block + 1, [], [], 0
        if keys:
            yield _align(a, b, shown, keys, texts, block)
        pa.default_memory_pool().release_unused()  # the worker waits for its next task with it otherwise

    path = scratch_path(spark, "aligned-texts")
    docs.selectExpr(f"cast(`{key}` as long) key", f"`{text}` text").mapInArrow(
        run, "block long, key long, n_a long, n_b long, n_groups long, groups_sha256 string, places array<int>, a array<int>, "
             "b array<int>, n array<long>").write.parquet(path)
    written = spark.read.parquet(path)
    pairs = written.where("a is not null").select(F.col("block").alias("portion"), F.posexplode(F.arrays_zip("a", "b", "n")).alias("place", "pair")).select(
        "portion", "place", "pair.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    # At most one row for each id of B's vocabulary.
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    known = pairs.drop("n").join(totals, ["a", "b"]).join(F.broadcast(most), "b").select(
        "portion", "place", "total", (F.col("total") == F.col("most")).alias("best"))
    rows = written.where("a is null").select("block", "key", "n_a", "n_b", "n_groups", "groups_sha256", "places")
    weighed = rows.groupBy("block").cogroup(known.groupBy("portion")).applyInArrow(
        _weigh, "key long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long")
    return weighed.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
                          "groups_sha256")
