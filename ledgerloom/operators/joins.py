"""Skew-aware equi-joins and row repetition.

``lookup_join`` joins a large table to a table looked up by key.  Two ways to size the
looked-up side:

* ``size_check="count"`` (for stored dimension tables, cheap to count): the side is
  broadcast only after its row count is checked against a bound.  Otherwise the join
  shuffles with two precautions for skew: rows whose key is NULL never take part in the
  shuffle (they cannot match), and keys holding more rows than one task should handle are
  split off and joined with the matching lookup rows spread over several tasks by a
  deterministic salt.
* ``size_check="adaptive"`` (for sides derived from the large table, such as per-key
  aggregates, which cost a full evaluation to count): a shuffle join that adaptive query
  execution turns into a broadcast when the side's measured shuffle output is small, and
  whose skewed partitions it splits at run time.  Spark splits them only where each side is
  shuffled for the join alone, and a side grouped by the join key is not.  A digest of the
  key is therefore joined on as well, which sends the grouped rows through a shuffle of their own.

Every path is exact, so thresholds only change the plan, never the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import shuffle_width

# Looked-up sides with at most this many rows are broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000
# A key with more rows than this on the large side is treated as hot.
DEFAULT_ROWS_PER_TASK = 2_000_000


def _any_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def lookup_join(left: DataFrame, right: DataFrame, on: list[str] | str, how: str = "inner",
                size_check: str = "adaptive",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Join ``left`` to ``right`` on equal, non-NULL ``on`` columns.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.  Output columns are as
    for ``left.join(right, on, how)``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if size_check == "adaptive":
        for k in keys:  # equal values of different types have different digests
            types = {df.select(k).schema[0].dataType.simpleString() for df in (left, right)}
            if len(types) > 1:
                raise ValueError(f"column {k!r} has different types: {', '.join(sorted(types))}")
        digest = F.xxhash64(*keys)
        return (left.withColumn("_digest", digest)
                .join(right.withColumn("_digest", digest), [*keys, "_digest"], how).drop("_digest"))
    if size_check != "count":
        raise ValueError(f"unknown size check {size_check!r}")
    right_rows = right.count()
    if right_rows <= max_broadcast_rows:
        return left.join(F.broadcast(right), keys, how)

    spark = left.sparkSession
    width = shuffle_width(spark)
    null_keyed = left.filter(_any_null(keys))
    keyed = left.filter(~_any_null(keys))

    # Keys that would overload one task; at most (rows / rows_per_task) of them.
    hot = (keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
           .filter(F.col("_rows") > rows_per_task))
    hot = hot.checkpoint(eager=True)
    hot_count = hot.count()

    pieces = []
    if hot_count == 0:
        pieces.append(keyed.join(right, keys, how))
    else:
        largest = hot.agg(F.max("_rows")).first()[0]
        salts = int(min(width, -(-largest // rows_per_task)))
        hot_keys = F.broadcast(hot.select(*keys))
        cold_left = keyed.join(hot_keys, keys, "left_anti")
        hot_left = keyed.join(hot_keys, keys, "left_semi")
        pieces.append(cold_left.join(right, keys, how))
        hot_right = right.join(hot_keys, keys, "left_semi")
        if how in ("left_semi", "left_anti"):
            present = hot_right.select(*keys).distinct()
            pieces.append(hot_left.join(F.broadcast(present), keys, how))
        else:
            salted_left = hot_left.withColumn(
                "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in hot_left.columns]), F.lit(salts)))
            salted_right = hot_right.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
            pieces.append(salted_left.join(salted_right, keys + ["_salt"], how).drop("_salt"))

    if how in ("left", "left_anti"):
        if how == "left":
            extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields
                     if f.name not in keys]
            pieces.append(null_keyed.select("*", *extra))
        else:
            pieces.append(null_keyed)
    result = pieces[0]
    for piece in pieces[1:]:
        result = result.unionByName(piece)
    return result


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count below 1 vanish).

    Repeats are produced in two steps, chunks first and rows within a chunk second, with a
    shuffle between them, so a row repeated billions of times is spread over many tasks and
    no task ever builds an array larger than ``chunk``.
    """
    n = F.col(count_col)
    chunks = (df.filter(n > 0)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk)
                                                         .cast("bigint"))))
              .withColumn("_size", F.least(F.lit(chunk).cast("bigint"),
                                           n - F.col("_chunk") * chunk)))
    spread = chunks.repartition(shuffle_width(df.sparkSession))
    return (spread.withColumn("_rep", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                           F.col("_size"))))
            .drop("_chunk", "_size", "_rep"))


def sampled_hot_keys(df: DataFrame, keys: list[str], rows_per_task: int = DEFAULT_ROWS_PER_TASK,
                     fraction: float = 1e-3, seed: int = 17) -> DataFrame:
    """Key values that probably hold more than ``rows_per_task`` rows, found from a
    Bernoulli sample of the key columns only (column pruning keeps the scan narrow).

    A key is reported when its sampled count reaches half its expected count at the
    threshold, so the list has at most (sampled rows) / (that count) entries: a bound that
    does not grow with the number of distinct keys.  Which keys are reported only decides
    how rows are routed, never which rows come out, so the sample need not be exact.
    """
    needed = max(1, int(rows_per_task * fraction / 2))
    return (df.select(*keys).dropna().sample(fraction=fraction, seed=seed)
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("_hits"))
            .filter(F.col("_hits") >= needed).select(*keys))
