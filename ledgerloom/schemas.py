"""Column lists and Spark types of the tables the warehouse reads and writes."""

from pyspark.sql import types as T

PRICE = T.DecimalType(20, 2)
MONEY = T.DecimalType(36, 2)

ORDER_COLUMNS = ["order_id", "order_date", "product_id", "quantity", "price", "last_update"]
ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", PRICE),
    T.StructField("last_update", T.TimestampNTZType()),
])

PRODUCT_COLUMNS = ["product_key", "product_id", "product_name", "description"]
PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("description", T.StringType()),
])

APPLICATION_COLUMNS = ["id", "app_version", "database_version", "last_updated",
                       "installation_platform"]
APPLICATION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("database_version", T.StringType()),
    T.StructField("last_updated", T.TimestampNTZType()),
    T.StructField("installation_platform", T.StringType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw_line", T.StringType()),
])

# One fact row per distinct tuple of these raw values; fs_key follows their order.
FACT_GRAIN = ["order_date", "last_update", "product_key", "order_id", "quantity", "price"]
FACT_COLUMNS = ["fs_key", "order_date", "load_time", "product_key", "order_id", "quantity",
                "price", "amount"]
SUMMARY_COLUMNS = ["fs_key", "order_date", "load_time", "totalsale"]
DATAMART_COLUMNS = ["fs_key", "load_time", "mrpsales"]
REPORT_COLUMNS = ["fs_key", "load_time", "totalmrpsales"]

# Snapshot rows leave last_update out of the grain, so versions with equal values collapse.
SNAPSHOT_GRAIN = ["order_date", "product_key", "order_id", "quantity", "price"]
SNAPSHOT_COLUMNS = ["order_date", "load_date", "product_key", "order_id", "quantity", "price",
                    "amount"]
SNAPSHOT_SUMMARY_COLUMNS = ["order_date", "load_date", "totalsale"]

REJECT_COLUMNS = ["source_file", "line_no", "raw_line", "reason", "field"]
