"""Near-duplicate groups by SimHash fingerprints and meet-in-the-middle ball hashing."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import cut_lineage
from ledgerloom.llm.components import connected_components
from ledgerloom.session import scratch_path, shuffle_width

SHINGLES_AT_ONCE = 1 << 16
#: Column that numbers the rows while one of each group is chosen.
ROW = "_row_number"


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased, words are separated by ASCII white space, and every shingle is
    hashed with XXH64 (UTF-8, seed 42), repeats included.  A bit is set if it is set in
    more than half of the hashes.  A text with fewer words than a shingle is one shingle; a
    null text or one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(42)))
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(rows), SHINGLES_AT_ONCE):
        ones += np.unpackbits(rows[at:at + SHINGLES_AT_ONCE], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(rows)).view(">i8")[0])


def fingerprint_column(text: str, shingle_words: int = 3) -> Column:
    """``fingerprint`` of a text column, over Arrow batches."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return run(F.col(text))


def _ball(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits set, as signed integers."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one column of distinct fingerprints.  Every fingerprint emits all
    variants within half the distance.  Two fingerprints within the distance meet in a
    variant, and any two that meet are within it, so linking each to the least one of its
    variant loses no connection and never lists all pairs.  ``max_bits`` must be even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: both sides emit variants within half of it")
    masks = F.array(*[F.lit(m) for m in _ball(max_bits // 2)])
    prints = prints.toDF("print")
    variants = prints.select("print", F.explode(F.transform(masks, lambda m: F.col("print").bitwiseXOR(m)))
                             .alias("variant"))
    met = variants.groupBy("variant").agg(F.min("print").alias("a"), F.max("print").alias("z")).where("a != z")
    near = met.select("a", F.explode(F.transform(masks, lambda m: F.col("variant").bitwiseXOR(m))).alias("print"))
    return (near.join(prints, "print").where(F.col("a") != F.col("print"))
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("print"))) <= max_bits)
            .select("a", F.col("print").alias("b")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", *, shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Return ``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest key whose text is reachable over fingerprints that
    differ in at most ``max_bits`` bits.  Rows with a null key take part and are returned;
    a group made only of them has a null component.  Empty and null texts share
    fingerprint 0.  Repeated rows are returned as often as they came.  Other columns are
    not read.
    """
    marked = cut_lineage(docs.select(F.col(key).alias("key"), fingerprint_column(text, shingle_words)
                                     .alias("print")))
    owners = cut_lineage(marked.groupBy("print").agg(F.min("key").alias("least")))
    # Few tasks hold the short table of fingerprints; their many variants need all of them.
    spread = owners.select("print").repartition(shuffle_width(docs.sparkSession), "print")
    groups = connected_components(link_fingerprints(spread, max_bits))
    placed = (owners.join(groups.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("component", F.coalesce("component", "print")))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    # Written out, so that Spark may split a fingerprint that very many texts share.
    known = cut_lineage(placed.join(least, "component").select("print", "component_id"))
    return marked.join(known, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """Keep exactly one row of every near-duplicate group: the first of those with the smallest key.

    All columns stay.  A row without a key stays only if its whole group has none.  The rows
    are written once with a number each, which tells repeated keys apart.
    """
    path = scratch_path(docs.sparkSession, "numbered-rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    order = F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"), F.col(ROW).alias("row"))
    groups = near_duplicates(rows.select(order.alias("place"), text), "place", text, **how)
    firsts = groups.where("place.row = component_id.row").select(F.col("place.row").alias(ROW))
    return rows.join(firsts, ROW, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
