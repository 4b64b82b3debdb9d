import datetime as dt
import decimal

from ledgerloom.schemas import APPLICATION_SCHEMA, ORDER_SCHEMA, PRODUCT_SCHEMA

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def ts(day, hour, minute=0):
    return dt.datetime(day.year, day.month, day.day, hour, minute)


def money(text):
    return decimal.Decimal(text)


def orders(spark, rows):
    return spark.createDataFrame(
        [(o, d, p, q, None if pr is None else money(pr), lu) for o, d, p, q, pr, lu in rows],
        ORDER_SCHEMA)


def products(spark, rows=((10, "A", "anvil", "iron"), (20, "B", "bolt", "steel"))):
    return spark.createDataFrame(list(rows), PRODUCT_SCHEMA)


def apps(spark, rows):
    return spark.createDataFrame(list(rows), APPLICATION_SCHEMA)


def as_tuples(df, *cols):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
