"""Star schema built from the wide sale table: five dimensions and one fact.

Customer, seller, store and supplier dimensions keep one attribute tuple per
non-null natural key and every distinct tuple whose key is null (null keys never
conflict). The kept tuple is the smallest one, so rebuilding from the same rows
gives the same dimension. Products have no natural key: every distinct tuple of
eight attributes is a product row.

The fact joins each sale to the dimensions on natural keys; products match on six
of their eight attributes, so a sale whose product exists in several weights or
materials yields several fact rows, and a sale with a null key yields none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.keys import with_surrogate_key
from salesmart.schemas import (
    CUSTOMER, DIMENSIONS, FACT_COLUMNS, KEYED_DIMENSIONS, PRODUCT, PRODUCT_MATCH_COLS, SELLER,
    STORE, SUPPLIER, DimSpec,
)

def dimension_tuples(wide: DataFrame, spec: DimSpec) -> DataFrame:
    """The distinct attribute tuples of one dimension, nulls counting as equal.

    ``distinct`` is a hash aggregation with a map-side combine, so hot customers
    or stores collapse inside each task before the shuffle.
    """
    return wide.select(*spec.wide_cols).distinct()


def one_tuple_per_key(tuples: DataFrame, key: str) -> DataFrame:
    """Keep the smallest tuple of each non-null key and every tuple with a null key.

    The group is (key, whole tuple when the key is null), so null-key tuples stay
    apart while non-null keys collapse to one group each. ``min`` of a struct picks
    one whole tuple (never a mix of rows) and aggregates partially.
    """
    others = [c for c in tuples.columns if c != key]
    tup = F.struct(*[F.col(c) for c in others])
    kept = tuples.groupBy(F.col(key), F.when(F.col(key).isNull(), tup).alias("_null_tuple")) \
        .agg(F.min(tup).alias("_t"))
    return kept.select(*[F.col(key) if c == key else F.col(f"_t.{c}") for c in tuples.columns])


def dimension_rows(wide: DataFrame, spec: DimSpec) -> DataFrame:
    """Dimension rows without surrogate keys, in the wide table's column names."""
    tuples = dimension_tuples(wide, spec)
    if spec.key is None:
        return tuples
    return one_tuple_per_key(tuples, spec.key)


def to_dimension_table(rows: DataFrame, spec: DimSpec, key_after=0) -> DataFrame:
    """Rename to the dimension's columns and prepend unique keys above ``key_after``.

    Keys have gaps and differ from build to build; only the written table gives them.
    """
    renamed = rows.select(*[F.col(w).alias(d) for w, d in spec.rename_map().items()])
    return with_surrogate_key(renamed, spec.id_col, key_after)


def build_dimension(wide: DataFrame, spec: DimSpec) -> DataFrame:
    """One dimension table with surrogate keys."""
    return to_dimension_table(dimension_rows(wide, spec), spec)


def dim_customer(wide: DataFrame) -> DataFrame:
    """Customer dimension: one tuple per non-null email, every distinct null-email tuple."""
    return build_dimension(wide, CUSTOMER)


def dim_seller(wide: DataFrame) -> DataFrame:
    """Seller dimension: one tuple per non-null email, every distinct null-email tuple."""
    return build_dimension(wide, SELLER)


def dim_product(wide: DataFrame) -> DataFrame:
    """Product dimension: every distinct tuple of the eight product attributes."""
    return build_dimension(wide, PRODUCT)


def dim_store(wide: DataFrame) -> DataFrame:
    """Store dimension: one tuple per non-null name, every distinct null-name tuple."""
    return build_dimension(wide, STORE)


def dim_supplier(wide: DataFrame) -> DataFrame:
    """Supplier dimension: one tuple per non-null name, every distinct null-name tuple."""
    return build_dimension(wide, SUPPLIER)


def match_dimensions(wide: DataFrame, dims: dict[str, DataFrame], carry: tuple[str, ...] = ()) -> DataFrame:
    """Join sales to stored dimensions (in dimension column names) on natural keys.

    ``carry`` names further columns of the sales to keep.

    Returns the sale's measures, every dimension's surrogate key and the matched
    natural keys and product attributes. Equality joins never match nulls, so a
    sale with a null key drops out; a key stored twice matches twice.

    The dimensions are stored tables, so Spark knows their size in bytes and
    broadcasts those below its limit; adaptive execution splits skewed partitions
    of the joins that do shuffle.
    """
    needed = list(dict.fromkeys(c for spec in DIMENSIONS for c in spec.wide_cols))
    out = wide.select(*needed, "sale_date", "sale_quantity", "sale_total_price", *carry)
    for spec in KEYED_DIMENSIONS:
        d = dims[spec.table]
        dkey = spec.dim_key
        out = out.join(d.select(spec.id_col, F.col(dkey).alias("_k")),
                       F.col(spec.key) == F.col("_k"), "inner").drop("_k")
    prod = dims[PRODUCT.table].select(
        PRODUCT.id_col, *[F.col(c).alias(f"_p_{c}") for c in PRODUCT.dim_cols])
    cond = [F.col(c) == F.col(f"_p_{c}") for c in PRODUCT_MATCH_COLS]
    out = out.drop("product_weight", "product_material").join(prod, cond, "inner")
    for c in PRODUCT_MATCH_COLS:
        out = out.drop(c)
    return out.withColumnsRenamed({f"_p_{c}": c for c in PRODUCT.dim_cols})


def fact_table(matched: DataFrame, key_after=0, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows with a fresh sale key, in the stored fact layout, followed by ``carry`` columns."""
    shaped = matched.select(
        "customer_id", "seller_id", "product_id", "store_id", "supplier_id", "sale_date",
        F.col("sale_quantity").alias("quantity"), F.col("sale_total_price").alias("total_amount"), *carry)
    return with_surrogate_key(shaped, "sale_id", key_after).select(*FACT_COLUMNS, *carry)


def product_match_counts(wide: DataFrame) -> DataFrame:
    """Per six-column product match key: how many distinct product tuples share it."""
    return (dimension_tuples(wide, PRODUCT)
            .groupBy(*PRODUCT_MATCH_COLS).agg(F.count(F.lit(1)).alias("match_count")))


def with_match_count(wide: DataFrame) -> DataFrame:
    """Each wide row with the number of fact rows the star load makes from it.

    Counting instead of joining keeps the audit linear in the wide table: the
    per-key counts are unique on the join key, so no row is multiplied. Rows with
    a null natural key or a null product match column match nothing, so they
    bypass the join with 0: null keys would otherwise all hash to one reducer.
    """
    counts = product_match_counts(wide)
    complete = F.lit(True)
    for c in [*[s.key for s in KEYED_DIMENSIONS], *PRODUCT_MATCH_COLS]:
        complete = complete & F.col(c).isNotNull()
    matched = (wide.where(complete).join(counts, PRODUCT_MATCH_COLS, "left")
               .withColumn("match_count",
                           F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint")))
    unmatched = wide.where(~complete).withColumn("match_count", F.lit(0).cast("bigint"))
    return matched.unionByName(unmatched)


def fact_match_audit(wide: DataFrame) -> DataFrame:
    """Wide rows and their revenue by how many fact rows each one yields."""
    return (with_match_count(wide).groupBy("match_count")
            .agg(F.count(F.lit(1)).alias("sales_count"),
                 F.sum("sale_total_price").cast("decimal(20,2)").alias("total_revenue"))
            .orderBy("match_count"))


def wide_star_reconciliation(wide: DataFrame) -> DataFrame:
    """Rows and revenue kept, dropped and repeated by the fact load, in one row."""
    mc = F.col("match_count")
    price = F.col("sale_total_price")
    totals = with_match_count(wide).agg(
        F.count(F.lit(1)).alias("wide_rows"),
        F.sum(price).cast("decimal(20,2)").alias("wide_revenue"),
        F.coalesce(F.sum(mc), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.sum(F.when(mc > 0, price * mc)).cast("decimal(20,2)").alias("fact_revenue"),
        F.count(F.when(mc == 0, 1)).alias("dropped_rows"),
        F.sum(F.when(mc == 0, price)).cast("decimal(20,2)").alias("dropped_revenue"),
    )
    return totals.withColumn(
        "repeated_rows",
        F.col("fact_rows") - (F.col("wide_rows") - F.col("dropped_rows")))


# Reference SQL (DuckDB dialect) for the fact-load audits.
_MATCH = """
WITH p AS (SELECT product_name, product_brand, product_price, product_category, product_color,
                  product_size, count(*) AS n
           FROM (SELECT DISTINCT product_name, product_brand, product_price, product_category,
                        product_weight, product_color, product_size, product_material
                 FROM sale_records)
           GROUP BY ALL),
w AS (SELECT s.sale_total_price,
             CASE WHEN s.customer_email IS NULL OR s.seller_email IS NULL OR s.store_name IS NULL
                       OR s.supplier_name IS NULL THEN 0 ELSE coalesce(p.n, 0) END AS match_count
      FROM sale_records s LEFT JOIN p
        ON s.product_name = p.product_name AND s.product_brand = p.product_brand
       AND s.product_price = p.product_price AND s.product_category = p.product_category
       AND s.product_color = p.product_color AND s.product_size = p.product_size)
"""

FACT_MATCH_AUDIT_SQL = _MATCH + """
SELECT CAST(match_count AS BIGINT) AS match_count, count(*) AS sales_count,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue
FROM w GROUP BY match_count ORDER BY match_count
"""

WIDE_STAR_RECONCILIATION_SQL = _MATCH + """
SELECT count(*) AS wide_rows, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS wide_revenue,
       CAST(coalesce(sum(match_count), 0) AS BIGINT) AS fact_rows,
       CAST(sum(CASE WHEN match_count > 0 THEN sale_total_price * match_count END) AS DECIMAL(20,2))
           AS fact_revenue,
       count(*) FILTER (WHERE match_count = 0) AS dropped_rows,
       CAST(sum(CASE WHEN match_count = 0 THEN sale_total_price END) AS DECIMAL(20,2)) AS dropped_revenue,
       CAST(coalesce(sum(match_count), 0) - (count(*) - count(*) FILTER (WHERE match_count = 0))
            AS BIGINT) AS repeated_rows
FROM w
"""

STAR_BUILD_SQL = """
SELECT 'dim_customer' AS table_name,
       (SELECT count(DISTINCT customer_email) FROM sale_records)
     + (SELECT count(*) FROM (SELECT DISTINCT customer_first_name, customer_last_name, customer_age,
              customer_country, customer_postal_code, customer_pet_type, customer_pet_name,
              customer_pet_breed FROM sale_records WHERE customer_email IS NULL)) AS row_count
UNION ALL
SELECT 'dim_seller', (SELECT count(DISTINCT seller_email) FROM sale_records)
     + (SELECT count(*) FROM (SELECT DISTINCT seller_first_name, seller_last_name, seller_country,
              seller_postal_code FROM sale_records WHERE seller_email IS NULL))
UNION ALL
SELECT 'dim_product', (SELECT count(*) FROM (SELECT DISTINCT product_name, product_brand,
              product_price, product_category, product_weight, product_color, product_size,
              product_material FROM sale_records))
UNION ALL
SELECT 'dim_store', (SELECT count(DISTINCT store_name) FROM sale_records)
     + (SELECT count(*) FROM (SELECT DISTINCT store_location, store_city, store_state, store_country,
              store_phone, store_email FROM sale_records WHERE store_name IS NULL))
UNION ALL
SELECT 'dim_supplier', (SELECT count(DISTINCT supplier_name) FROM sale_records)
     + (SELECT count(*) FROM (SELECT DISTINCT supplier_contact, supplier_email, supplier_phone,
              supplier_address, supplier_city, supplier_country FROM sale_records
              WHERE supplier_name IS NULL))
UNION ALL
SELECT 'fact_sales', (""" + _MATCH.strip() + """ SELECT CAST(coalesce(sum(match_count), 0) AS BIGINT) FROM w)
"""
