"""Data-quality profiles of the staged orders and the product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.fact import product_lookup
from ledgerloom.schemas import ORDER_COLUMNS
from ledgerloom.sources.tables import read_orders, read_products


def staging_null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per order column: rows where it is NULL and all rows (one pass, six rows out)."""
    orders = read_orders(spark, sf_dir, "order_detail")
    counts = orders.agg(F.count(F.lit(1)).alias("_total"),
                        *[F.sum(F.col(c).isNull().cast("bigint")).alias(c) for c in ORDER_COLUMNS])
    stacked = counts.unpivot(["_total"], ORDER_COLUMNS, "column_name", "null_rows")
    return stacked.select("column_name",
                          F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
                          F.col("_total").cast("bigint").alias("total_rows"))


def exact_duplicate_order_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order rows staged two or more times with identical values, with their copies."""
    orders = read_orders(spark, sf_dir, "order_detail")
    return (orders.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def order_revision_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per order id: rows, distinct versions, first and last version time."""
    orders = read_orders(spark, sf_dir, "order_detail")
    return (orders.filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("last_update").alias("versions"),
                 F.min("last_update").alias("first_update"),
                 F.max("last_update").alias("last_update")))


def unknown_product_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order rows whose product code is not in the dimension, per product code."""
    orders = read_orders(spark, sf_dir, "order_detail")
    codes = product_lookup(read_products(spark, sf_dir)).select("product_id").distinct()
    unmatched = lookup_join(orders, codes, ["product_id"], "left_anti", size_check="count")
    return (unmatched.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("order_rows"),
                 F.count_distinct("order_id").alias("orders")))


def duplicate_product_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product codes listed more than once: rows and distinct keys among them."""
    products = read_products(spark, sf_dir)
    return (products.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("product_rows"),
                 F.count_distinct("product_key").alias("distinct_keys"))
            .filter(F.col("product_rows") > 1))
