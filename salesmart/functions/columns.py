"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and aggregate partially before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import MONEY_SUM


def revenue(col: str = "sale_total_price") -> Column:
    """Sum of money as decimal(20,2); nulls skipped, null when nothing is summed."""
    return F.sum(col).cast(MONEY_SUM)


def units(col: str = "sale_quantity") -> Column:
    """Sum of an integer quantity as bigint; nulls skipped, null when nothing is summed."""
    return F.sum(col).cast("bigint")


def mean(col: str) -> Column:
    """Exact mean as double: the decimal sum divided by the count of non-null values."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def sales_totals() -> list[Column]:
    """sales_count, total_quantity and total_revenue of a group of wide rows."""
    return [
        F.count(F.lit(1)).alias("sales_count"),
        units("sale_quantity").alias("total_quantity"),
        revenue("sale_total_price").alias("total_revenue"),
    ]


def sale_year(col: str = "sale_date") -> Column:
    return F.year(col).cast("int")


def sale_month(col: str = "sale_date") -> Column:
    return F.month(col).cast("int")


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first k rows in the given order.

    Spark plans ``orderBy().limit()`` as TakeOrderedAndProject: every task keeps
    only its own k best rows, so at most k rows per task cross the shuffle.
    """
    return df.orderBy(*order).limit(k)


def tie_break(cols: list[str]) -> list[Column]:
    """Ascending, nulls last: makes top-k results deterministic on ties."""
    return [F.col(c).asc_nulls_last() for c in cols]
