"""Exact money arithmetic on decimals; doubles never touch a measure."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schemas import MONEY, PRICE


def to_money(c: Column) -> Column:
    """Narrow an exact decimal to DECIMAL(36,2), the type of every money measure."""
    return c.cast(MONEY)


def line_amount(quantity: Column, price: Column) -> Column:
    """quantity x price exactly, as DECIMAL(36,2); 0 when either side is NULL."""
    return F.coalesce(to_money(quantity.cast("decimal(10,0)") * price), F.lit(0).cast(MONEY))


def zero_price(price: Column) -> Column:
    return F.coalesce(price, F.lit(0).cast(PRICE))


def zero_long(c: Column) -> Column:
    return F.coalesce(c.cast("bigint"), F.lit(0).cast("bigint"))


def zero_int(c: Column) -> Column:
    return F.coalesce(c.cast("int"), F.lit(0).cast("int"))
