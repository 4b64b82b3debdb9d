"""Read the warehouse's input tables from a folder of Parquet tables or from the catalog.

Inputs are read with their stored schema and projected onto the column lists in
``ledgerloom.schemas``; nothing is inferred from values.  Because every reader returns a
lazy DataFrame, Catalyst pushes later filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import (APPLICATION_SCHEMA, LINE_SCHEMA, ORDER_SCHEMA,
                                PRODUCT_SCHEMA)


def conform(df: DataFrame, schema) -> DataFrame:
    """Project a DataFrame onto a schema by name, casting each column to its type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view, ``database.name`` allowed; one query may span databases."""
    return spark.table(name)


def read_orders(spark: SparkSession, folder: str, name: str = "order_detail") -> DataFrame:
    return conform(read_parquet_table(spark, folder, name), ORDER_SCHEMA)


def read_products(spark: SparkSession, folder: str, name: str = "products") -> DataFrame:
    return conform(read_parquet_table(spark, folder, name), PRODUCT_SCHEMA)


def read_applications(spark: SparkSession, folder: str, name: str = "applications") -> DataFrame:
    return conform(read_parquet_table(spark, folder, name), APPLICATION_SCHEMA)


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return conform(read_parquet_table(spark, folder, name), LINE_SCHEMA)
