"""Jobs over the sales fact and its reporting layers, computed without writing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import to_money
from ledgerloom.functions.time import as_date, date_lit, end_of_day, on_day, up_to
from ledgerloom.jobs.common import AS_OF, INCREMENT_DAY, SLICE_DAY, SNAPSHOT_DAY, new_warehouse
from ledgerloom.operators.layers import (build_datamart, build_report, build_summary, in_load_order,
                                         report_join_rows)
from ledgerloom.operators.versions import reconcile, union_positional
from ledgerloom.plans.fact import (build_fact, enrich, fact_tuples, number_grain, snapshot_rows,
                                   unkeyed_fact)
from ledgerloom.plans.warehouse import DAY, REPORT, daily_totals
from ledgerloom.schemas import FACT_COLUMNS, FACT_GRAIN, ORDER_COLUMNS
from ledgerloom.sources.tables import read_orders, read_products


def _inputs(spark: SparkSession, sf_dir: str):
    return read_orders(spark, sf_dir, "order_detail"), read_products(spark, sf_dir)


def _fact_as_of(spark, sf_dir, as_of):
    orders, products = _inputs(spark, sf_dir)
    return orders, build_fact(orders, products, up_to(F.col("last_update"), as_of), rows=orders.count())


def merged_for_day(base: DataFrame, changes: DataFrame, day: str) -> DataFrame:
    """The base after merging the changes whose last_update falls on ``day``."""
    return reconcile(base, changes.filter(on_day(F.col("last_update"), day)))


def enrich_with_product_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every staged order row with its product key (k listings give k rows, none gives
    one row with a NULL key)."""
    orders, products = _inputs(spark, sf_dir)
    return enrich(orders, products).select(*ORDER_COLUMNS, "product_key")


def assign_fs_keys(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Distinct raw fact tuples as of ``as_of`` with gapless fs_key, before defaults."""
    orders, products = _inputs(spark, sf_dir)
    tuples = fact_tuples(orders, products, up_to(F.col("last_update"), as_of))
    return number_grain(tuples, rows=orders.count()).select("fs_key", *FACT_GRAIN)


def initial_fact(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    return _fact_as_of(spark, sf_dir, as_of)[1]


def build_fact_day_slice(spark: SparkSession, sf_dir: str, day: str = SLICE_DAY) -> DataFrame:
    """Fact rows for orders whose last_update falls on ``day``, keys from 1 in the day."""
    orders, products = _inputs(spark, sf_dir)
    return build_fact(orders, products, on_day(F.col("last_update"), day))


def _summary(orders: DataFrame, fact: DataFrame) -> DataFrame:
    return build_summary(in_load_order(fact, orders.count()))


def build_summary_layer(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Summary layer of the initial fact: amount per fs_key, order date and load time."""
    return _summary(*_fact_as_of(spark, sf_dir, as_of))


def build_datamart_layer(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Datamart layer: summary sales per fs_key and load time."""
    return build_datamart(_summary(*_fact_as_of(spark, sf_dir, as_of)))


def build_report_layer(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Report measure per datamart key and load time, with the fan-out over staged orders
    of the same date kept in the numbers (computed in factored form)."""
    orders, fact = _fact_as_of(spark, sf_dir, as_of)
    summary = _summary(orders, fact).checkpoint(eager=True)
    return build_report(summary, build_datamart(in_load_order(summary, orders.count())), orders)


def report_join_size(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Row count of the literal report join, computed from per-date and per-time counts."""
    orders, products = _inputs(spark, sf_dir)
    fact = unkeyed_fact(orders, products, up_to(F.col("last_update"), as_of))
    rows = fact.select("order_date", "load_time", F.lit(1).alias("totalsale"))
    marts = fact.select("load_time", F.lit(1).alias("mrpsales"))
    return report_join_rows(rows, marts, orders)


def _increment_slice(spark, sf_dir, day):
    orders, products = _inputs(spark, sf_dir)
    changes = read_orders(spark, sf_dir, "order_changes")
    merged = merged_for_day(orders, changes, day)
    return merged, build_fact(merged, products, on_day(F.col("last_update"), day))


def incremental_slice(spark: SparkSession, sf_dir: str, day: str = INCREMENT_DAY) -> DataFrame:
    return _increment_slice(spark, sf_dir, day)[1]


def build_report_day_slice(spark: SparkSession, sf_dir: str, day: str = INCREMENT_DAY,
                           warehouse=None) -> DataFrame:
    """Replace one increment day's rows of the report table, fanned out over the merged base.
    Returns that day's rows; other days keep theirs."""
    wh = warehouse or new_warehouse(spark, "report_slice")
    merged, fact = _increment_slice(spark, sf_dir, day)
    summary = build_summary(fact).checkpoint(eager=True)
    rows = build_report(summary, build_datamart(summary), merged)
    table = wh.replace_partitions(REPORT, rows.withColumn(DAY, F.to_date("load_time")), DAY, [as_date(day)], "fs_key")
    return table.filter(F.col(DAY) == date_lit(day)).select(*rows.columns)


def delete_day_slice(spark: SparkSession, sf_dir: str, as_of: str = AS_OF,
                     day: str = SLICE_DAY) -> DataFrame:
    """The initial fact without the rows whose load time falls on ``day``; no renumbering."""
    fact = initial_fact(spark, sf_dir, as_of)
    lt = F.col("load_time")
    return fact.filter(lt.isNull() | ~on_day(lt, day))


def fact_after_increment_rows(spark: SparkSession, sf_dir: str, as_of: str = AS_OF,
                              day: str = INCREMENT_DAY) -> DataFrame:
    """Initial fact without ``day``'s rows plus the increment's slice for ``day``."""
    kept = delete_day_slice(spark, sf_dir, as_of, day)
    return kept.unionByName(incremental_slice(spark, sf_dir, day))


def incremental_vs_rebuild_drift(spark: SparkSession, sf_dir: str, as_of: str = AS_OF,
                                 day: str = INCREMENT_DAY) -> DataFrame:
    """Where the incrementally kept fact differs from a rebuild over the merged orders,
    as multisets of fact rows without fs_key."""
    orders, products = _inputs(spark, sf_dir)
    changes = read_orders(spark, sf_dir, "order_changes")
    merged = merged_for_day(orders, changes, day)
    lt = F.col("load_time")
    initial = unkeyed_fact(orders, products, up_to(F.col("last_update"), as_of))
    incremental = (initial.filter(lt.isNull() | ~on_day(lt, day))
                   .unionByName(unkeyed_fact(merged, products, on_day(F.col("last_update"), day))))
    rebuild = unkeyed_fact(merged, products, up_to(F.col("last_update"), end_of_day(day)))
    cols = [c for c in FACT_COLUMNS if c != "fs_key"]
    tagged = (incremental.select(*cols, F.lit(1).alias("_i"), F.lit(0).alias("_r"))
              .unionByName(rebuild.select(*cols, F.lit(0).alias("_i"), F.lit(1).alias("_r"))))
    return (tagged.groupBy(*cols)
            .agg(F.sum("_i").cast("bigint").alias("in_incremental"),
                 F.sum("_r").cast("bigint").alias("in_rebuild"))
            .filter(F.col("in_incremental") != F.col("in_rebuild")))


def fact_layer_totals_check(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per load day: fact, summary and datamart totals and whether they agree."""
    fact = initial_fact(spark, sf_dir, as_of)
    summary = build_summary(fact)
    datamart = build_datamart(summary)

    def per_day(df, measure, out):
        return (df.select(F.to_date("load_time").alias("load_day"), F.col(measure).alias("_v"),
                          F.lit(out).alias("_layer")))

    stacked = (per_day(fact, "amount", "fact").unionByName(per_day(summary, "totalsale", "summary"))
               .unionByName(per_day(datamart, "mrpsales", "datamart")))

    def total(layer):
        return to_money(F.sum(F.when(F.col("_layer") == layer, F.col("_v")))).alias(f"{layer}_total")

    totals = (stacked.groupBy("load_day").agg(total("fact"), total("summary"), total("datamart"))
              .filter(F.col("fact_total").isNotNull()))
    agree = (F.col("fact_total") == F.col("summary_total")) & \
            (F.col("summary_total") == F.col("datamart_total"))
    return totals.select("load_day", "fact_total", "summary_total", "datamart_total",
                         F.coalesce(agree, F.lit(False)).alias("agree"))


def sales_by_load_day(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Fact rows and total amount per calendar day of load time, as of ``as_of``."""
    orders, products = _inputs(spark, sf_dir)
    fact = unkeyed_fact(orders, products, up_to(F.col("last_update"), as_of))
    return (fact.groupBy(F.to_date("load_time").alias("load_day"))
            .agg(F.count(F.lit(1)).alias("fact_rows"), to_money(F.sum("amount")).alias("total_amount")))


def _product_totals(spark, sf_dir, as_of):
    orders, products = _inputs(spark, sf_dir)
    fact = unkeyed_fact(orders, products, up_to(F.col("last_update"), as_of))
    return (fact.groupBy("product_key")
            .agg(F.count(F.lit(1)).alias("fact_rows"), to_money(F.sum("amount")).alias("total_amount")))


def sales_by_product_as_of(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Fact rows and total amount per product key, unknown products under key 0."""
    return _product_totals(spark, sf_dir, as_of)


def top_products_by_sales(spark: SparkSession, sf_dir: str, as_of: str = AS_OF,
                          top: int = 10) -> DataFrame:
    """The ``top`` product keys by total amount (ties: smaller key first), ranked 1..n.

    The limit is the report itself; Spark plans it as a per-partition top-k and a merge.
    """
    totals = _product_totals(spark, sf_dir, as_of)
    order = [F.col("total_amount").desc(), F.col("product_key").asc()]
    best = totals.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("sales_rank"),
                       "product_key", "total_amount")


def staged_vs_fact_by_order_date(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Staged rows and fact rows per order date (NULL forms one group), 0 where absent."""
    orders, products = _inputs(spark, sf_dir)
    fact = unkeyed_fact(orders, products, up_to(F.col("last_update"), as_of))
    stacked = (orders.select("order_date", F.lit(1).alias("_s"), F.lit(0).alias("_f"))
               .unionByName(fact.select("order_date", F.lit(0).alias("_s"), F.lit(1).alias("_f"))))
    return (stacked.groupBy("order_date")
            .agg(F.sum("_s").cast("bigint").alias("staged_rows"),
                 F.sum("_f").cast("bigint").alias("fact_rows")))


def snapshot_daily_totals(spark: SparkSession, sf_dir: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Totals per order date of the snapshot one run for ``day`` would append."""
    orders, products = _inputs(spark, sf_dir)
    rows = snapshot_rows(orders, products, date_lit(day), F.col("order_date") <= date_lit(day))
    return daily_totals(rows)


def approx_distinct_orders_per_day(spark: SparkSession, sf_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct order ids per order date.

    Each task sends one sketch per date instead of shuffling (date, order id) pairs.  A
    0.5% standard error (2^16 registers, ~48 KB per date and task) keeps small dates, where
    a register collision costs a whole order, within a few percent.
    """
    orders = read_orders(spark, sf_dir, "order_detail")
    return (orders.filter(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_estimate")))


def approx_amount_quantiles_per_day(spark: SparkSession, sf_dir: str, as_of: str = AS_OF,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of fact amounts per order date."""
    orders, products = _inputs(spark, sf_dir)
    fact = unkeyed_fact(orders, products, up_to(F.col("last_update"), as_of))
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return (fact.filter(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(q.alias("_q"))
            .select("order_date", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p95")))


def load_volume_anomalies(spark: SparkSession, sf_dir: str, window_days: int = 28,
                          threshold: float = 3.0) -> DataFrame:
    """Flag load days whose staged row count or sales stray from the trailing days.

    Rows of staged and changed orders are grouped by the calendar day of last_update
    (one row per day, so the per-day series is small).  Each day is compared with the
    mean and standard deviation of the loads in the ``window_days`` calendar days before it; a
    z-score beyond ``threshold`` in rows or sales flags the day.  Where those loads were all
    alike there is no score, and any other value is flagged.  Days with fewer than 7 loads in
    the window are not judged.
    """
    orders = read_orders(spark, sf_dir, "order_detail")
    changes = read_orders(spark, sf_dir, "order_changes")
    rows = union_positional(orders, changes).filter(F.col("last_update").isNotNull())
    daily = (rows.groupBy(F.to_date("last_update").alias("load_day"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  to_money(F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("price")))
                  .alias("sales")))
    trailing = Window.orderBy(F.unix_date("load_day")).rangeBetween(-window_days, -1)
    feats = daily.select(
        "load_day", "rows", "sales",
        F.count("rows").over(trailing).alias("history_days"),
        F.avg("rows").over(trailing).alias("expected_rows"),
        F.stddev_samp("rows").over(trailing).alias("_sd_rows"),
        F.avg(F.col("sales").cast("double")).over(trailing).alias("expected_sales"),
        F.stddev_samp(F.col("sales").cast("double")).over(trailing).alias("_sd_sales"))

    def z(value, mean, sd):
        return F.when(F.col(sd) > 0, (value - F.col(mean)) / F.col(sd))

    def strays(value, mean, sd):
        return F.when(F.col(sd) > 0, F.abs(z(value, mean, sd)) > threshold).otherwise(value != F.col(mean))

    sales = F.col("sales").cast("double")
    scored = feats.select(
        "load_day", "rows", "sales", "expected_rows", "expected_sales",
        z(F.col("rows"), "expected_rows", "_sd_rows").alias("rows_z"),
        z(sales, "expected_sales", "_sd_sales").alias("sales_z"),
        ((F.col("history_days") >= 7)
         & (F.coalesce(strays(F.col("rows"), "expected_rows", "_sd_rows"), F.lit(False))
            | F.coalesce(strays(sales, "expected_sales", "_sd_sales"), F.lit(False)))).alias("anomaly"))
    return scored
