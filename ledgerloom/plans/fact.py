"""The sales fact: filter, enrich, deduplicate, number and price staged orders.

One fact row stands for one distinct tuple of raw (order_date, last_update, product_key,
order_id, quantity, price).  Deduplication comes before defaults, so NULL and 0 form
different rows that both print 0; product_id is not in the grain, so rows differing only
by unknown product codes collapse, while a code listed under two keys doubles its orders.
fs_key numbers the rows 1..n by that tuple (NULLs first), computed in a distributed way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import line_amount, zero_int, zero_long, zero_price
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.keys import assign_gapless_keys
from ledgerloom.schemas import FACT_GRAIN, SNAPSHOT_GRAIN
from ledgerloom.session import shuffle_width, tasks_for


def product_lookup(products: DataFrame) -> DataFrame:
    """(product_id, product_key) pairs; every listing counts, NULL codes never match."""
    return (products.select("product_id", F.col("product_key").cast("bigint"))
            .filter(F.col("product_id").isNotNull()))


def enrich(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows with product_key attached by exact product_id; unmatched rows kept with
    a NULL key, a code listed k times gives k rows."""
    return lookup_join(orders, product_lookup(products), ["product_id"], "left", size_check="count")


def fact_tuples(orders: DataFrame, products: DataFrame, keep: Column | None = None) -> DataFrame:
    """Raw fact tuples of the orders passing ``keep``, repeats included."""
    rows = orders if keep is None else orders.filter(keep)
    needed = rows.select("order_date", "last_update", "product_id", "order_id", "quantity",
                         "price")
    return enrich(needed, products).select(*FACT_GRAIN)


def fact_grain(orders: DataFrame, products: DataFrame, keep: Column | None = None) -> DataFrame:
    """Distinct raw fact tuples of the orders passing ``keep``."""
    return fact_tuples(orders, products, keep).distinct()


def grain_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in FACT_GRAIN]


def number_grain(tuples: DataFrame, per_day: bool = False, rows: int = 0) -> DataFrame:
    """fs_key 1..n over the distinct raw tuples in ascending tuple order, NULLs first; with
    ``per_day`` the numbering restarts for each calendar day of last_update.  ``rows``, about how
    many tuples there are, spreads large tables over more tasks."""
    width = tasks_for(tuples.sparkSession, rows)
    tuples = tuples.select(*FACT_GRAIN)
    if not per_day:
        return assign_gapless_keys(tuples, grain_order(), "fs_key", width, distinct=True)
    days = tuples.select(F.to_date("last_update").alias("_day"), "*")
    return assign_gapless_keys(days, grain_order(), "fs_key", width, ["_day"], distinct=True).drop("_day")


def priced(grain: DataFrame, with_key: bool = True) -> DataFrame:
    """Defaults and amount: NULL product key, order id, quantity and price print 0."""
    cols = [F.col("fs_key").cast("bigint").alias("fs_key")] if with_key else []
    return grain.select(
        *cols,
        "order_date",
        F.col("last_update").alias("load_time"),
        zero_long(F.col("product_key")).alias("product_key"),
        zero_long(F.col("order_id")).alias("order_id"),
        zero_int(F.col("quantity")).alias("quantity"),
        zero_price(F.col("price")).alias("price"),
        line_amount(F.col("quantity"), F.col("price")).alias("amount"))


def build_fact(orders: DataFrame, products: DataFrame, keep: Column | None = None,
               per_day: bool = False, rows: int = 0) -> DataFrame:
    """Fact rows with gapless fs_key for the orders passing ``keep``; with ``per_day``
    keys restart at 1 in each day's slice.  ``rows``: about how many orders there are."""
    return priced(number_grain(fact_tuples(orders, products, keep), per_day, rows))


def unkeyed_fact(orders: DataFrame, products: DataFrame, keep: Column | None = None) -> DataFrame:
    """Fact rows without fs_key, for reports that only total or count them."""
    return priced(fact_grain(orders, products, keep), with_key=False)


def snapshot_rows(orders: DataFrame, products: DataFrame, load_date: Column,
                  keep: Column | None = None, rows: int = 0) -> DataFrame:
    """Snapshot rows stamped ``load_date``: one per distinct raw (order_date, product_key,
    order_id, quantity, price); after defaults rows may repeat.

    ``load_date`` may depend on ``order_date`` and may explode into several days: equal orders are found
    before that.  ``rows``, about how many orders there are, spreads large tables over more tasks."""
    kept = orders if keep is None else orders.filter(keep)
    needed = kept.select("order_date", "product_id", "order_id", "quantity", "price")
    grain = enrich(needed, products).select(*SNAPSHOT_GRAIN)
    width = tasks_for(orders.sparkSession, rows)
    grain = (grain if width == shuffle_width(orders.sparkSession) else grain.repartition(width, *SNAPSHOT_GRAIN)).distinct()
    return grain.select(
        "order_date",
        load_date.alias("load_date"),
        zero_long(F.col("product_key")).alias("product_key"),
        zero_long(F.col("order_id")).alias("order_id"),
        zero_int(F.col("quantity")).alias("quantity"),
        zero_price(F.col("price")).alias("price"),
        line_amount(F.col("quantity"), F.col("price")).alias("amount"))
