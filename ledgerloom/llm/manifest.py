"""Merkle manifests of a dataset: one root hash, and versions of it for changed rows."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import cut_lineage
from ledgerloom.operators.keys import assign_gapless_keys

#: Nodes under one parent, and levels that one task builds over neighbouring nodes.
RUN, LEVELS = 3, 7


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values in turn, each as its UTF-8 length, a colon and itself; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Node(NamedTuple):
    """A node that never changes; versions of a tree share those they have in common."""

    digest: str
    children: tuple[Node, ...] = ()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(hashlib.sha256("".join(c.digest for c in children).encode()).hexdigest(), children)


def build(digests: list[str], levels: int) -> Node:
    """The tree over a block of neighbouring nodes, ``levels`` high."""
    nodes = [Node(d) for d in digests]
    for _ in range(levels):
        nodes = [parent(tuple(nodes[i:i + RUN])) for i in range(0, len(nodes), RUN)]
    return nodes[0]


def steps(place: int, levels: int) -> list[int]:
    """The child to take at each level, from the top, to reach a place in a block."""
    return [place // RUN**level % RUN for level in range(levels - 1, -1, -1)]


def with_leaf(node: Node, way: list[int], digest: str) -> Node:
    """A version of the tree with another leaf: the nodes above it are copied, all others shared."""
    if not way:
        return Node(digest)
    first, *rest = way
    changed = with_leaf(node.children[first], rest, digest)
    return parent((*node.children[:first], changed, *node.children[first + 1:]))


def siblings(node: Node, way: list[int]) -> list[list[str]]:
    """The other nodes of each run on the way, with None where the way goes on, from the leaf up."""
    found = []
    for child in way:
        found.append([None if i == child else c.digest for i, c in enumerate(node.children)])
        node = node.children[child]
    return found[::-1]


def fold(digest: str, above: list[list[str]]) -> str:
    """The top of the tree once a node has this digest, from the siblings above it."""
    for run in above:
        digest = hashlib.sha256("".join(digest if s is None else s for s in run).encode()).hexdigest()
    return digest


def _pack(above: list[list[str]]) -> str:
    return ";".join(",".join(s or "*" for s in run) for run in above)


def _unpack(packed: str) -> list[list[str | None]]:
    return [[None if s == "*" else s for s in run.split(",")] for run in packed.split(";")] if packed else []


def _tops(group: pd.DataFrame) -> pd.DataFrame:
    """One row for a block: the digest of its top node."""
    group = group.sort_values("place")
    levels = min(int(group["left"].iloc[0]), LEVELS)
    return pd.DataFrame({"tree": group["tree"].iloc[:1], "block": group["block"].iloc[:1], "left": group["left"].iloc[:1] - levels,
                         "digest": build(group["digest"].tolist(), levels).digest})


def _ways(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The way of each node of a block to the root: its own block's part and the one above."""
    group = group.sort_values("place")
    levels = min(int(group["left"].iloc[0]), LEVELS)
    block, upper = build(group["digest"].tolist(), levels), above["way"].iloc[0]
    ways = [";".join(filter(None, (_pack(siblings(block, steps(at, levels))), upper))) for at in range(len(group))]
    return pd.DataFrame({"tree": group["tree"], "place": group["place"], "way": ways})


def _proofs(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Proof and folded root of each leaf of a block.

    A changed leaf makes a version of the block; that version's top goes on upwards by the way
    of the block.
    """
    group = group.sort_values("place")
    levels = min(int(group["left"].iloc[0]), LEVELS)
    block, upper = build(group["digest"].tolist(), levels), _unpack(above["way"].iloc[0])
    beyond = "".join(s for run in upper for s in run if s)
    same, rows = fold(block.digest, upper), []
    for at, (leaf, other) in enumerate(zip(group["digest"], group["other"], strict=True)):
        way = steps(at, levels)
        own = "".join(s for run in siblings(block, way) for s in run if s)
        folded = same if other == leaf else fold(with_leaf(block, way, other).digest, upper)
        rows.append((hashlib.sha256((own + beyond).encode()).hexdigest(), folded))
    return pd.concat([group[["key", "digest"]].reset_index(drop=True), pd.DataFrame(rows, columns=["proof", "folded"])], axis=1).assign(
        tree=group["tree"].iloc[0])


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / RUN**LEVELS).cast("long"))


def _climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tops and ways of trees given by ``tree``, ``place``, ``left`` (levels to go) and ``digest``.

    Returns ``tree``, ``digest`` of each top and ``tree``, ``place``, ``way`` of each node.  Each round
    builds ``LEVELS`` levels in blocks of bounded size; the ways then come down again.
    """
    rounds = []
    while nodes.where("left > 0").limit(1).count():
        rounds.append(_blocks(nodes))
        nodes = cut_lineage(rounds[-1].groupBy("tree", "block").applyInPandas(_tops, "tree long, block long, left int, digest string")
                            .withColumnRenamed("block", "place"))
    ways = nodes.select("tree", "place", F.lit("").alias("way"))
    for level in reversed(rounds):
        upper = ways.withColumnRenamed("place", "block")
        ways = cut_lineage(level.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInPandas(
            _ways, "tree long, place long, way string"))
    return nodes.select("tree", "digest"), ways


def _height(count: Column) -> Column:
    """Levels above ``count`` nodes until one is left: how often it can be divided by the run length."""
    powers = [RUN**i for i in range(40) if RUN**i < 1 << 62]
    return F.size(F.filter(F.array(*[F.lit(p).cast("long") for p in powers]), lambda p: p < count))


def manifest(rows: DataFrame, key: str, source: str, leaf: str, other: str) -> DataFrame:
    """Hash all rows into one root, and fold every row's ``other`` leaf into a root of its own.

    ``leaf`` and ``other`` name columns of hex digests: a row as it should be and as it was found.
    The leaves of each source ascend by key and meet in runs of three, level by level, until one
    node is left, the source's ``subroot``; the subroots, by name with null first, meet likewise in
    ``root``.  Returns ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of the sibling digests
    from leaf to root), ``folded_root`` and ``verified`` (whether that is the root).  Null keys come first;
    rows that repeat a key are ordered by their leaves.  An empty table gives no rows.

    Trees are persistent: a changed leaf makes a version that copies the nodes above it in its
    block of 2,187 leaves and shares all others.  Blocks are built apart, their tops form the next
    blocks, and what lies above a block is handed down to it, so no task holds a whole source.
    """
    plain = cut_lineage(rows.select(F.col(source).alias("source"), F.col(key).cast("long").alias("key"), F.col(leaf).alias("digest"),
                                    F.col(other).alias("other")))
    placed = assign_gapless_keys(plain, [F.col(c).asc_nulls_first() for c in ("key", "digest", "other")], "place", group_by=["source"])
    sizes = placed.groupBy("source").agg(F.count("*").alias("rows"))
    trees = cut_lineage(assign_gapless_keys(sizes, [F.col("source").asc_nulls_first()], "tree").select(
        F.col("source").alias("name"), F.col("tree") - 1, _height(F.col("rows")).alias("left")).toDF("name", "tree", "left"))
    leaves = cut_lineage(_blocks(placed.withColumn("place", F.col("place") - 1).join(trees, F.col("source").eqNullSafe(F.col("name")))
                                 .drop("source", "name")))
    tops = cut_lineage(leaves.groupBy("tree", "block").applyInPandas(_tops, "tree long, block long, left int, digest string")
                       .withColumnRenamed("block", "place"))
    subroots, inside = _climb(tops)
    # The sources' tops are the leaves of one more tree.
    count = trees.count()
    roots, across = _climb(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                           _height(F.lit(count)).cast("int").alias("left"), "digest"))
    across = across.select(F.col("place").alias("tree"), F.col("way").alias("last"))
    above = inside.join(across, "tree").select("tree", F.col("place").alias("block"), F.array_join(F.filter(
        F.array("way", "last"), lambda w: w != ""), ";").alias("way"))
    proofs = leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(
        _proofs, "key long, digest string, proof string, folded string, tree long")
    root = roots.first()
    top = F.lit(root.digest if root else None)
    return (proofs.join(subroots.withColumnRenamed("digest", "subroot"), "tree")
            .select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", top.alias("root"),
                    F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"), (F.col("folded") == top).alias("verified")))
