"""Schemas of the wide sale table, the star schema and the published reports.

The wide table is the export format of the shop's sales system: 50 columns in a
fixed order. CSV files are loaded by position, so the order below is part of the
format, not a presentation choice.
"""

from __future__ import annotations

import datetime

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 1)
MONEY_SUM = T.DecimalType(20, 2)

# The 50 wide columns in export order, each with its Spark type and, for text,
# the longest value in characters that the source schema accepts (None: unbounded).
WIDE_COLUMNS: list[tuple[str, T.DataType, int | None]] = [
    ("id", T.IntegerType(), None),
    ("customer_first_name", T.StringType(), 100),
    ("customer_last_name", T.StringType(), 100),
    ("customer_age", T.IntegerType(), None),
    ("customer_email", T.StringType(), 255),
    ("customer_country", T.StringType(), 100),
    ("customer_postal_code", T.StringType(), 50),
    ("customer_pet_type", T.StringType(), 50),
    ("customer_pet_name", T.StringType(), 100),
    ("customer_pet_breed", T.StringType(), 100),
    ("seller_first_name", T.StringType(), 100),
    ("seller_last_name", T.StringType(), 100),
    ("seller_email", T.StringType(), 255),
    ("seller_country", T.StringType(), 100),
    ("seller_postal_code", T.StringType(), 50),
    ("product_name", T.StringType(), 255),
    ("product_category", T.StringType(), 100),
    ("product_price", MONEY, None),
    ("product_quantity", T.IntegerType(), None),
    ("sale_date", T.DateType(), None),
    ("sale_customer_id", T.IntegerType(), None),
    ("sale_seller_id", T.IntegerType(), None),
    ("sale_product_id", T.IntegerType(), None),
    ("sale_quantity", T.IntegerType(), None),
    ("sale_total_price", MONEY, None),
    ("store_name", T.StringType(), 255),
    ("store_location", T.StringType(), 100),
    ("store_city", T.StringType(), 100),
    ("store_state", T.StringType(), 50),
    ("store_country", T.StringType(), 100),
    ("store_phone", T.StringType(), 50),
    ("store_email", T.StringType(), 255),
    ("pet_category", T.StringType(), 100),
    ("product_weight", MONEY, None),
    ("product_color", T.StringType(), 50),
    ("product_size", T.StringType(), 50),
    ("product_brand", T.StringType(), 100),
    ("product_material", T.StringType(), 100),
    ("product_description", T.StringType(), None),
    ("product_rating", RATING, None),
    ("product_reviews", T.IntegerType(), None),
    ("product_release_date", T.DateType(), None),
    ("product_expiry_date", T.DateType(), None),
    ("supplier_name", T.StringType(), 255),
    ("supplier_contact", T.StringType(), 255),
    ("supplier_email", T.StringType(), 255),
    ("supplier_phone", T.StringType(), 50),
    ("supplier_address", T.StringType(), 255),
    ("supplier_city", T.StringType(), 100),
    ("supplier_country", T.StringType(), 100),
]

WIDE_NAMES: list[str] = [name for name, _, _ in WIDE_COLUMNS]

WIDE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in WIDE_COLUMNS])


# Star schema. Each dimension is described by its natural key (None for products,
# which have no conflict rule), the wide columns it is built from and the names
# these columns take in the dimension table, in table order.
class DimSpec:
    def __init__(self, table: str, id_col: str, key: str | None,
                 wide_cols: list[str], dim_cols: list[str]):
        self.table = table
        self.id_col = id_col
        self.key = key
        self.wide_cols = wide_cols
        self.dim_cols = dim_cols

    @property
    def dim_key(self) -> str | None:
        if self.key is None:
            return None
        return self.dim_cols[self.wide_cols.index(self.key)]

    def rename_map(self) -> dict[str, str]:
        return dict(zip(self.wide_cols, self.dim_cols))


CUSTOMER = DimSpec(
    "dim_customer", "customer_id", "customer_email",
    ["customer_email", "customer_first_name", "customer_last_name", "customer_age",
     "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
     "customer_pet_breed"],
    ["customer_email", "first_name", "last_name", "age", "country", "postal_code",
     "pet_type", "pet_name", "pet_breed"],
)
SELLER = DimSpec(
    "dim_seller", "seller_id", "seller_email",
    ["seller_email", "seller_first_name", "seller_last_name", "seller_country",
     "seller_postal_code"],
    ["seller_email", "first_name", "last_name", "country", "postal_code"],
)
PRODUCT = DimSpec(
    "dim_product", "product_id", None,
    ["product_name", "product_brand", "product_price", "product_category", "product_weight",
     "product_color", "product_size", "product_material"],
    ["product_name", "product_brand", "product_price", "product_category", "product_weight",
     "product_color", "product_size", "product_material"],
)
STORE = DimSpec(
    "dim_store", "store_id", "store_name",
    ["store_name", "store_location", "store_city", "store_state", "store_country",
     "store_phone", "store_email"],
    ["store_name", "store_location", "store_city", "store_state", "store_country",
     "store_phone", "store_email"],
)
SUPPLIER = DimSpec(
    "dim_supplier", "supplier_id", "supplier_name",
    ["supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
     "supplier_address", "supplier_city", "supplier_country"],
    ["supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
     "supplier_address", "supplier_city", "supplier_country"],
)

# Dimensions in the order the star is written; the fact comes last.
DIMENSIONS: list[DimSpec] = [CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER]
KEYED_DIMENSIONS: list[DimSpec] = [CUSTOMER, SELLER, STORE, SUPPLIER]

# A sale matches a product on these columns; weight and material may differ,
# so one sale can match several product rows.
PRODUCT_MATCH_COLS = ["product_name", "product_brand", "product_price", "product_category",
                      "product_color", "product_size"]

FACT_TABLE = "fact_sales"
FACT_COLUMNS = ["sale_id", "customer_id", "seller_id", "product_id", "store_id", "supplier_id",
                "sale_date", "quantity", "total_amount"]
STAR_TABLES = [d.table for d in DIMENSIONS] + [FACT_TABLE]

# Dates that the exports store when the day of a sale is unknown.
PLACEHOLDER_DATES = (datetime.date(1970, 1, 1), datetime.date(2099, 12, 31))
