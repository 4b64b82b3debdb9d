"""Reporting layers over the sales fact: summary, datamart and report.

summary:  totalsale = sum(amount) per (fs_key, order_date, load_time)
datamart: mrpsales = sum(totalsale) per (fs_key, load_time)
report:   totalmrpsales = 2 * sum(totalsale + mrpsales) over summary rows inner-joined to
          the staged orders on order_date and to datamart rows on load_time, per
          (datamart fs_key, summary load_time).

The report join repeats every summary row once per staged order of its date and once per
datamart row of its load time: billions of rows at modest scale.  It is computed in the
factored form instead (aggregation pushed below the joins), which gives the same numbers
with only many-to-one joins:

    n(d)  = staged order rows with order_date d          (every row counts)
    A(t)  = sum over summary rows of time t of n(order_date) * totalsale
    W(t)  = sum over those rows of n(order_date) where totalsale is not NULL
    C, M  = count and sum of mrpsales per datamart (fs_key, load_time)
    totalmrpsales(k, t) = 2 * (A(t) * C + W(t) * M)

A load time whose summary rows all have dates without staged orders produces no row, as
the inner join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import to_money
from ledgerloom.operators.joins import lookup_join
from ledgerloom.session import checkpoint_dir, shuffle_width, tasks_for

_WIDE = "decimal(38,2)"


def in_load_order(rows: DataFrame, count: int = 0, few_days: bool = False) -> DataFrame:
    """Fact or summary rows in ranges of (load_time, fs_key), about ``count`` of them.

    All layers group by these columns, so one that is built on such ranges takes no further shuffle, and each range
    lies on neighbouring load days.  The small ranges of a ``few_days`` are joined by adaptive execution."""
    order, width = ("load_time", "fs_key"), tasks_for(rows.sparkSession, count)
    few = few_days and width == shuffle_width(rows.sparkSession)
    return rows.repartitionByRange(*order) if few else rows.repartitionByRange(width, *order)


def build_summary(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("fs_key", "order_date", "load_time")
            .agg(to_money(F.sum("amount")).alias("totalsale")))


def build_datamart(summary: DataFrame) -> DataFrame:
    return (summary.groupBy("fs_key", "load_time")
            .agg(to_money(F.sum("totalsale")).alias("mrpsales")))


def staged_rows_per_date(staged_orders: DataFrame) -> DataFrame:
    """n(d): staged rows per non-NULL order date (NULL dates never join).

    Orders that were counted before, which have a column ``_n``, are taken as they are."""
    if "_n" in staged_orders.columns:
        return staged_orders
    return (staged_orders.filter(F.col("order_date").isNotNull())
            .groupBy("order_date").agg(F.count(F.lit(1)).alias("_n")))


def fan_out_per_load_time(summary: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """A(t), W(t) and the summary-row count per load time after the date join.

    Counts with a column ``load_day`` hold for the load times of that day alone."""
    checkpoint_dir(summary.sparkSession)
    n = staged_rows_per_date(staged_orders)
    on = [c for c in ("load_day", "order_date") if c in n.columns]
    dated = summary.select("order_date", "load_time", "totalsale", F.to_date("load_time").alias("load_day"))
    # There is a row per date at most, so this side is small however many orders there are.
    joined = lookup_join(dated, n.checkpoint(eager=True), on, "inner", size_check="count")
    return (joined.groupBy("load_time")
            .agg(F.sum(F.col("_n").cast("decimal(20,0)") * F.col("totalsale").cast(_WIDE))
                 .cast(_WIDE).alias("_a"),
                 F.sum(F.when(F.col("totalsale").isNotNull(), F.col("_n"))).alias("_w"),
                 F.sum("_n").alias("_fan")))


def build_report(summary: DataFrame, datamart: DataFrame, staged_orders: DataFrame) -> DataFrame:
    per_time = fan_out_per_load_time(summary, staged_orders).select("load_time", "_a", "_w")
    marts = (datamart.groupBy("fs_key", "load_time")
             .agg(F.count("mrpsales").alias("_c"), F.sum("mrpsales").cast(_WIDE).alias("_m")))
    joined = lookup_join(marts, per_time, ["load_time"], "inner")
    a_c = F.coalesce(F.col("_a"), F.lit(0)) * F.col("_c").cast("decimal(20,0)")
    w_m = F.coalesce(F.col("_w"), F.lit(0)).cast("decimal(20,0)") * F.coalesce(F.col("_m"), F.lit(0))
    measure = (a_c.cast(_WIDE) + w_m.cast(_WIDE)) * F.lit(2)
    return joined.select("fs_key", "load_time", to_money(measure).alias("totalmrpsales"))


def report_join_rows(summary: DataFrame, datamart: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Rows the literal three-way report join would produce, computed without it:
    sum over load times t of (staged rows joined to t's summary rows) x (datamart rows of t)."""
    fan = fan_out_per_load_time(summary, staged_orders).select("load_time", "_fan")
    marts = datamart.groupBy("load_time").agg(F.count(F.lit(1)).alias("_marts"))
    joined = lookup_join(fan, marts, ["load_time"], "inner")
    return joined.agg(F.coalesce(F.sum(F.col("_fan") * F.col("_marts")), F.lit(0))
                      .cast("bigint").alias("join_rows"))
