"""Products that customers have not bought yet, recommended from what all customers buy.

Purchases are implicit feedback: they are factorised into one short vector per customer
and one per product, whose product is high where customers of like taste bought. Vectors
of products are handed to the tasks in blocks of bounded size, and each task scores its
customers against one block at a time, so customers and products are never joined.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, functions as F

from salesmart.functions.ranking import values_below
from salesmart.session import checkpoint_root, stored

PRODUCTS_PER_BLOCK = 100_000
SCORES_AT_ONCE = 10_000_000
BEST = "array<struct<score:float,product_no:int>>"
BEST_ARROW = pa.list_(pa.struct([("score", pa.float32()), ("product_no", pa.int32())]))


def purchases(sales: DataFrame) -> DataFrame:
    """Every customer and product that occur together, with the number of purchases.

    Lines without an email, product name or category are left out. A returned product is
    no purchase, but still one that the customer knows.
    """
    product = F.struct("product_name", "product_category").alias("product")
    return (sales.dropna(subset=["customer_email", "product_name", "product_category"])
            .groupBy("customer_email", product).agg(F.count_if(F.col("sale_quantity") > 0).alias("times")))


def _numbered(rows: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column`` with numbers from 0, small enough for the factorisation."""
    number = f"{column.split('_')[0]}_no"
    return stored(values_below(rows.select(column).distinct(), column, number), "recommendations")


def _scorer(factors: np.ndarray, numbers: np.ndarray, count: int, spark) -> Callable[[Column, Column], Column]:
    """The ``count`` best products of one block for each customer, without those in ``known``."""
    shared = spark.sparkContext.broadcast((factors, numbers))

    @F.arrow_udf(BEST)
    def best(tastes: pa.Array, known: pa.Array) -> pa.Array:
        factors, numbers = shared.value
        found, step = [], max(1, SCORES_AT_ONCE // len(numbers))
        for begin in range(0, len(tastes), step):
            taste = np.array(tastes.slice(begin, step).to_pylist(), np.float32)
            scores = taste @ factors.T
            for row, mine in zip(scores, known.slice(begin, step)):
                mine = np.asarray(mine.values)
                at = np.minimum(np.searchsorted(numbers, mine), len(numbers) - 1)
                row[at[numbers[at] == mine]] = -np.inf
                top = np.argpartition(-row, count - 1)[:count] if count < len(row) else np.arange(len(row))
                found.append([{"score": row[i], "product_no": numbers[i]} for i in top.tolist() if row[i] > -np.inf])
        return pa.array(found, BEST_ARROW)

    return best


def product_recommendations(sales: DataFrame, count: int = 10, rank: int = 8, regularisation: float = 0.5,
                            trust: float = 1.0, iterations: int = 10, seed: int = 7,
                            block: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """The ``count`` best products that each customer has not bought, best first.

    Returns customer_email, position (from 1), product_name, product_category and score.
    ``trust`` says how much more a purchase tells than a product not bought. Customers who
    have bought nearly everything get fewer products; without sales there are no rows.
    """
    spark = sales.sparkSession
    checkpoint_root(spark)
    bought = stored(purchases(sales), "recommendations")
    customers, products = _numbered(bought, "customer_email"), _numbered(bought, "product")
    numbered = stored(bought.join(customers, "customer_email").join(products, "product")
                      .select("customer_no", "product_no", "times"), "recommendations")
    schema = "customer_email string, position int, product_name string, product_category string, score double"
    rated = numbered.where("times > 0").withColumn("times", F.log1p("times"))
    if rated.isEmpty():
        return spark.createDataFrame([], schema)
    spread = spark.sparkContext.defaultParallelism
    model = ALS(rank=rank, maxIter=iterations, regParam=regularisation, alpha=trust, implicitPrefs=True, seed=seed,
                numUserBlocks=spread, numItemBlocks=spread, userCol="customer_no", itemCol="product_no",
                ratingCol="times").fit(rated)
    vectors = stored(model.itemFactors, "recommendations")
    known = numbered.groupBy("customer_no").agg(F.collect_list(F.col("product_no").cast("int")).alias("known"))
    tastes = model.userFactors.join(known, F.col("id") == F.col("customer_no"))
    found = []
    for begin in range(0, products.count(), block):
        part = vectors.where(F.col("id").between(begin, begin + block - 1)).orderBy("id").toPandas()
        if len(part):
            best = _scorer(np.array(part["features"].tolist(), np.float32), part["id"].to_numpy(np.int32), count, spark)
            found.append(best(F.col("features"), F.col("known")))
    ranked = tastes.select("customer_no", F.slice(F.sort_array(F.concat(*found), asc=False), 1, count).alias("best"))
    return (ranked.select("customer_no", F.posexplode("best").alias("place", "one"))
            .select("customer_no", (F.col("place") + 1).alias("position"), "one.product_no", "one.score")
            .join(products, "product_no").join(customers, "customer_no")
            .select("customer_email", "position", "product.*", F.col("score").cast("double").alias("score")))
