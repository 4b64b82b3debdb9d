"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two columns of one type, in any direction; repeated links and loops are
    harmless, rows with a null end are ignored.  Returns ``node`` and ``component``, one
    row per node; no links give an empty result.

    Each pass takes the least label among a node's neighbours and among its label's own
    label, so paths shorten by about half a pass.  Hot nodes are safe: labels are read
    back from a written table, so Spark can split a large join key, and the minimum is
    combined before the shuffle.
    """
    a, b = links.columns
    ends = links.select(F.col(a).alias("node"), F.col(b).alias("next")).where(
        "node is not null and next is not null")
    both = cut_lineage(
        ends.union(ends.select("next", "node")).union(ends.selectExpr("node", "node"))
        .union(ends.selectExpr("next", "next")).distinct())
    labels = cut_lineage(both.groupBy("node").agg(F.min("next").alias("component"))
                         .withColumn("moved", F.lit(True)))
    while labels.where("moved").limit(1).count():
        old = labels.select("node", "component")
        steps = both.union(old)
        reached = steps.join(old.toDF("next", "label"), "next").groupBy("node").agg(
            F.min("label").alias("least"))
        labels = cut_lineage(old.join(reached, "node").select(
            "node", F.col("least").alias("component"), (F.col("least") != F.col("component")).alias("moved")))
    return labels.select("node", "component")
