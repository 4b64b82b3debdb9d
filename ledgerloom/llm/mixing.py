"""Mixing text sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents of a source are ranked within cells: eight size classes an octave, 64 hash
#: buckets each.  Cells keep every sort small, however large one source is.
CLASSES_PER_OCTAVE, BUCKETS = 8, 64


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in order of their names (code points, null last) take the weights in turn and
    divide ``share`` times the total size by them.  A target stops at ``most_repeats``
    times its source's size; the excess goes to the others by weight until none is above.
    """
    everything = Window.partitionBy()
    named = Window.orderBy(F.col("source").asc_nulls_last())
    fullest = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights) + 1
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("most", most_repeats * F.col("source_size"))
        .withColumn("ratio", F.col("most") / F.col("weight"))
        # With every earlier source at its limit, this one's share for each unit of weight.
        .withColumn("left", share * F.sum("source_size").over(everything)
                    - F.sum("most").over(fullest.rowsBetween(Window.unboundedPreceding, 0)) + F.col("most"))
        .withColumn("level", F.col("left") / F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("full", F.col("level") >= F.col("ratio"))
        .withColumn("common", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("common") * F.col("weight")))
        .select("source", "source_size", "target"))


def plan_mix(docs: DataFrame, key: str, source: str, size: str, *, weights: Sequence[float] = (3, 1, 2),
             share: float = 1.5, most_repeats: float = 2.0, seed: int = 0) -> DataFrame:
    """Decide how many copies of every document a mix takes.

    Returns all rows as ``document`` (a struct of the input's columns, so no name can
    clash), with ``source_size``, ``target`` and ``copies``.  A document is expected
    ``target / source_size`` times.  These expectations are summed along the source, one
    offset that depends only on ``seed`` and the source is added, and the document is taken
    once for each whole number crossed, so equal input gives equal output.  Null sources
    are a source of their own; a null size counts as 0, and a source of size 0 gives none.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                       F.col(source).alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                       F.col(key).alias("key"))
    rows = (rows.withColumn("unnamed", F.col("source").isNull()).withColumn("name", F.coalesce("source", F.lit("")))
            .withColumn("class", F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_OCTAVE))
            .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(BUCKETS))))
    cell = ["unnamed", "name", "class", "bucket"]
    cells = rows.groupBy(*cell).agg(F.count("*").alias("rows"), F.sum("size").alias("cell_size"))
    sizes = cells.groupBy("unnamed", "name").agg(F.sum("cell_size").alias("source_size")).withColumn(
        "source", F.when(~F.col("unnamed"), F.col("name")))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, most_repeats).withColumn(
        "unnamed", F.col("source").isNull()).withColumn("name", F.coalesce("source", F.lit(""))).drop("source")
    before = Window.partitionBy("unnamed", "name").orderBy("class", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cells.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0)))
              .join(targets, ["unnamed", "name"]).drop("rows", "cell_size"))
    rank = F.col("start") + F.row_number().over(Window.partitionBy(*cell).orderBy("size", "key"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "unnamed", "name"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (rows.join(starts, cell).withColumn("rank", rank).withColumn("each", each).withColumn("offset", offset)
            .withColumn("copies", (F.floor(F.expr("rank * each + offset")) - F.floor(F.expr("(rank - 1) * each + offset"))))
            .select("document", "size", "source_size", "target", "copies"))


def take_mix(docs: DataFrame, key: str, source: str, size: str, **how) -> DataFrame:
    """The mixed corpus itself: every document as often as ``plan_mix`` takes it."""
    plan = plan_mix(docs, key, source, size, **how)
    return plan.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")
