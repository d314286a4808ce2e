"""Small wide tables built by the tests, with the awkward cases planted on purpose.

All names, emails and places here are made up for the tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from salesmart.schemas import WIDE_COLUMNS, WIDE_NAMES, WIDE_SCHEMA

# One non-null constant per column for the columns a case does not set.
_DEFAULTS = {}
for _name, _type, _ in WIDE_COLUMNS:
    kind = _type.simpleString()
    if kind == "int":
        _DEFAULTS[_name] = 7
    elif kind.startswith("decimal"):
        _DEFAULTS[_name] = Decimal("1.0")
    elif kind == "date":
        _DEFAULTS[_name] = datetime.date(2021, 6, 1)
    else:
        _DEFAULTS[_name] = f"const_{_name}"

# (id, customer_email, customer_last_name, customer_country, product_name, product_color,
#  product_weight, store_name, store_city, sale_date, sale_quantity, sale_total_price)
EDGE_ROWS = [
    ("e1", 1, "a@example.com", "Lee", "FR", "leash", "red", "1.00", "North", "Lyon",
     datetime.date(2021, 1, 5), 1, "10.00"),
    ("e2", 2, "a@example.com", "Lee", "DE", "bowl", "red", "1.00", "North", "Bonn",
     datetime.date(2021, 1, 20), 2, "20.00"),
    ("e3", 1, "b@example.com", None, None, "bowl", "red", "2.00", "South", "Oslo",
     datetime.date(2021, 3, 1), 3, "40.00"),
    ("e4", 1001, "c@example.com", "Kim", "", "leash", None, "1.00", "South", "Oslo",
     datetime.date(2021, 3, 2), 4, "80.00"),
    ("e5", 0, None, "Roy", "FR", "leash", "red", "1.00", "North", "Lyon",
     datetime.date(2022, 1, 1), 5, "160.00"),
    ("e6", None, None, "Fox", "FR", "toy", "red", "1.00", "North", "Lyon", None, 6, "320.00"),
    ("e7", 3, "d@example.com", "Ito", "DE", "toy", "red", "1.00", "West", "Rome",
     datetime.date(2022, 1, 15), None, None),
]

_EDGE_COLS = ["id", "customer_email", "customer_last_name", "customer_country", "product_name",
              "product_color", "product_weight", "store_name", "store_city", "sale_date",
              "sale_quantity", "sale_total_price"]


def edge_rows() -> list[tuple]:
    out = []
    for case in EDGE_ROWS:
        values = dict(_DEFAULTS)
        for col, v in zip(_EDGE_COLS, case[1:]):
            if col in ("product_weight", "sale_total_price") and v is not None:
                v = Decimal(v)
            values[col] = v
        out.append(tuple(values[n] for n in WIDE_NAMES))
    return out


def edge_wide(spark):
    """The seven-row edge table with the full wide schema."""
    return spark.createDataFrame(edge_rows(), WIDE_SCHEMA)


def built_facts(wide):
    """Facts of a star written from ``wide``, with what they matched."""
    from salesmart.plans import star_load
    from salesmart.session import scratch_path
    spark = wide.sparkSession
    return star_load.fact_sales_build(spark, wide, scratch_path(spark, "facts"))
