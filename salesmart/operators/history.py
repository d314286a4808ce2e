"""Versions of customers over time, from the lines of their orders.

A customer's lines in date order tell when an attribute changed. They are looked at
day by day: the changes within one day first, then those from day to day. So a
customer's task holds one row per day at most, however many lines a day has, and
one address that stands for many buyers does not end in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from salesmart.schemas import CUSTOMER, PLACEHOLDER_DATES

VERSION_COLUMNS = [*CUSTOMER.dim_cols, "version_no", "valid_from", "valid_to"]


def dated_customer_lines(lines: DataFrame) -> DataFrame:
    """Order lines with a customer and a known date, in the customer dimension's column names."""
    known = F.col("customer_email").isNotNull() & ~F.coalesce(F.col("sale_date").isin(*PLACEHOLDER_DATES), F.lit(True))
    return lines.where(known).select(
        *[F.col(w).alias(d) for w, d in CUSTOMER.rename_map().items()], "sale_date", "line_id")


def customer_versions(lines: DataFrame) -> DataFrame:
    """Every version of every customer, with the dates between which it was valid.

    ``lines`` are those of :func:`dated_customer_lines`. In the order of sale_date and
    line_id, a version begins with a customer's first line and wherever an attribute
    differs from the line before; nulls equal each other. ``valid_to`` is the day on which
    the next version begins, null for the last one. ``first_line``, the line_id of a
    version's first line, tells versions apart across loads.
    """
    email, *others = CUSTOMER.dim_cols
    day = Window.partitionBy(email, "sale_date").orderBy("line_id")
    runs = (lines.select(email, "sale_date", "line_id", F.struct(*others).alias("state"))
            .withColumn("before", F.lag(F.struct("state")).over(day))
            .where(F.col("before").isNull() | ~F.col("before.state").eqNullSafe(F.col("state")))
            .withColumn("place", F.row_number().over(day)))
    days = runs.groupBy(email, "sale_date").agg(
        F.min_by("state", "line_id").alias("opening"), F.max_by("state", "line_id").alias("closing"),
        F.count("*").alias("runs"))
    past = Window.partitionBy(email).orderBy("sale_date")
    goes_on = F.coalesce(F.col("opening").eqNullSafe(F.col("last.closing")) & F.col("last").isNotNull(), F.lit(False))
    changes = (days.withColumn("last", F.lag(F.struct("closing")).over(past))
               .withColumn("goes_on", goes_on.cast("int"))
               .withColumn("opened", F.col("runs") - F.col("goes_on"))
               .withColumn("versions_before", F.sum("opened").over(past) - F.col("opened"))
               .withColumn("next_change", F.min(F.when(F.col("opened") > 0, F.col("sale_date"))).over(
                   Window.partitionBy(email).orderBy(F.desc("sale_date")).rowsBetween(Window.unboundedPreceding, -1)))
               .select(email, "sale_date", "runs", "goes_on", "versions_before", "next_change"))
    return (runs.join(changes, [email, "sale_date"]).where("place > goes_on")
            .select(email, *[F.col("state")[c].alias(c) for c in others],
                    (F.col("versions_before") + F.col("place") - F.col("goes_on")).cast("int").alias("version_no"),
                    F.col("sale_date").alias("valid_from"),
                    F.when(F.col("place") < F.col("runs"), F.col("sale_date")).otherwise(F.col("next_change"))
                    .alias("valid_to"), F.col("line_id").alias("first_line")))


# Reference SQL (DuckDB dialect): all versions over order_lines, without surrogate keys.
CUSTOMER_VERSIONS_SQL = """
WITH l AS (SELECT *, lag(line_id) OVER w AS before,
                  lag(struct_pack(a := customer_first_name, b := customer_last_name, c := customer_age,
                                  d := customer_country, e := customer_postal_code, f := customer_pet_type,
                                  g := customer_pet_name, h := customer_pet_breed)) OVER w AS was,
                  struct_pack(a := customer_first_name, b := customer_last_name, c := customer_age,
                              d := customer_country, e := customer_postal_code, f := customer_pet_type,
                              g := customer_pet_name, h := customer_pet_breed) AS now
           FROM order_lines
           WHERE customer_email IS NOT NULL AND sale_date NOT IN (DATE '1970-01-01', DATE '2099-12-31')
           WINDOW w AS (PARTITION BY customer_email ORDER BY sale_date, line_id))
SELECT customer_email, customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age,
       customer_country AS country, customer_postal_code AS postal_code, customer_pet_type AS pet_type,
       customer_pet_name AS pet_name, customer_pet_breed AS pet_breed,
       CAST(row_number() OVER v AS INT) AS version_no, sale_date AS valid_from, lead(sale_date) OVER v AS valid_to
FROM l WHERE before IS NULL OR was IS DISTINCT FROM now
WINDOW v AS (PARTITION BY customer_email ORDER BY sale_date, line_id)
"""
