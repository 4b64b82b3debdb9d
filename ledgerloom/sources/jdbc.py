"""JDBC imports: a whole table with one reader, or a table or query split into ranges.

``import_table`` copies a dimension with a single connection.  ``import_split`` reads a
table or a free-form query in parallel ranges of a split column: it asks the source for the
column's bounds, then gives Spark's JDBC reader one condition per partition.  Rows
with a NULL split value or outside the bounds are still read (the first and last ranges
are open), so the number of ranges never changes the rows.  Timestamps are read without a
time zone so that wall-clock values survive whatever zone the session uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.time import in_range, ntz


def _reader(spark: SparkSession, url: str, properties: dict | None):
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", True)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def import_table(spark: SparkSession, url: str, table: str,
                 properties: dict | None = None) -> DataFrame:
    """Copy a whole table over one connection."""
    return _reader(spark, url, properties).option("dbtable", table).load()


def split_bounds(spark: SparkSession, url: str, source: str, column: str,
                 properties: dict | None = None):
    """Smallest and largest non-NULL value of the split column, read from the source."""
    bounds_sql = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {source}) bounds"
    row = _reader(spark, url, properties).option("dbtable", bounds_sql).load().first()
    return (row[0], row[1]) if row is not None else (None, None)


def import_split(spark: SparkSession, url: str, source: str, split_by: str,
                 num_partitions: int, properties: dict | None = None,
                 type_overrides: dict[str, str] | None = None) -> DataFrame:
    """Read a table (or ``(query) alias``) in ``num_partitions`` ranges of ``split_by``.

    ``type_overrides`` forces column types on import, e.g. a date and a timestamp column.
    """
    lo, hi = split_bounds(spark, url, source, split_by, properties)
    df = _reader(spark, url, properties).jdbc(
        url, source, predicates=split_ranges(lo, hi, num_partitions, split_by), properties={})
    return override_types(df, type_overrides or {})


def override_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Force named columns to a type, e.g. ``{"order_date": "date"}``; others unchanged."""
    wanted = {k.lower(): v for k, v in types.items()}
    return df.select(*[F.col(c).cast(wanted[c.lower()]).alias(c) if c.lower() in wanted
                       else F.col(c) for c in df.columns])


def read_changes(df: DataFrame, version_column: str, since=None, until=None) -> DataFrame:
    """Rows whose version falls in [since, until); with no bounds, every row.

    The predicate is pushed into the JDBC range queries (or the Parquet scan), so only the
    changed rows leave the source.
    """
    return df.filter(in_range(F.col(version_column), since, until))


def split_ranges(lo, hi, parts: int, column: str, timestamp: str = "TIMESTAMP") -> list[str]:
    """SQL conditions that cut ``column`` into ``parts`` ranges between ``lo`` and ``hi``.

    The first range also takes NULL and everything below ``lo``, the last everything from its
    start up, so together they cover every row exactly once, rows outside the bounds included.
    ``timestamp`` is the source's keyword for a literal without a time zone.
    """
    if lo is None or hi is None or parts <= 1 or lo == hi:
        return ["1 = 1"]

    def literal(value) -> str:
        if isinstance(value, dt.datetime):
            return f"{timestamp} '{value.isoformat(sep=' ')}'"
        return f"DATE '{value.isoformat()}'" if isinstance(value, dt.date) else str(value)

    cuts = [literal(lo + (hi - lo) * i // parts) for i in range(1, parts)]
    return [f"{column} IS NULL OR {column} < {cuts[0]}",
            *[f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])],
            f"{column} >= {cuts[-1]}"]


def exact_ranges(lo, hi, parts: int) -> list[tuple]:
    """``parts`` ranges (number, start, end) of equal width between two instants, in whole microseconds.

    A range ends before the next one starts, the last one with ``hi``.  Without bounds there are none."""
    if lo is None or hi is None:
        return []
    starts = [lo + (hi - lo) * i // parts for i in range(parts)]
    return [(i + 1, start, end) for i, (start, end) in enumerate(zip(starts, [*starts[1:], hi]))]


def in_exact_range(column: str, ranges: list[tuple], number: int):
    """The condition for rows of one range; number 0 are rows without a value."""
    if number == 0:
        return F.col(column).isNull()
    _, start, end = ranges[number - 1]
    return (F.col(column) >= ntz(start)) & (F.col(column) <= ntz(end) if number == len(ranges) else F.col(column) < ntz(end))


def read_in_ranges(df: DataFrame, column: str, parts: int) -> DataFrame:
    """Read any source in ``parts`` ranges of ``column`` (one scan per range, each with its
    range predicate pushed into the source), as a split import does against a database."""
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    pieces = [df.filter(p) for p in split_ranges(bounds["lo"], bounds["hi"], parts, column, "TIMESTAMP_NTZ")]
    result = pieces[0]
    for piece in pieces[1:]:
        result = result.unionByName(piece)
    return result
