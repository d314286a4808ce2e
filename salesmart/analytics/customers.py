"""Customer behaviour: recency, frequency and spend, scored and clustered.

Both segmentations start from one aggregation per customer email. Scores are
exact quintile-style ranks computed with one distributed prefix sum for all
three measures (see ``functions.ranking``); clusters come from Spark ML's
k-means on standardized, log-scaled features.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.ranking import values_below_many
from salesmart.schemas import PLACEHOLDER_DATES

AS_OF = datetime.date(2025, 1, 1)


def rfm_measures(wide: DataFrame, as_of: datetime.date = AS_OF) -> DataFrame:
    """Per customer email: days since the latest sale, number of sales and spend.

    Only rows with an email and a sale date on or before ``as_of`` count.
    """
    day = F.lit(as_of).cast("date")
    return (wide.where(F.col("customer_email").isNotNull() & F.col("sale_date").isNotNull()
                       & (F.col("sale_date") <= day))
            .groupBy("customer_email").agg(
                F.datediff(day, F.max("sale_date")).cast("int").alias("recency_days"),
                F.count(F.lit(1)).alias("frequency"),
                F.coalesce(F.sum("sale_total_price"), F.lit(0)).cast("decimal(20,2)")
                .alias("monetary")))


# The three measures, whether a larger value is worse, and their score columns.
RFM_MEASURES = [("recency_days", True, "r_score"), ("frequency", False, "f_score"),
                ("monetary", False, "m_score")]


def customer_rfm_segments(wide: DataFrame, as_of: datetime.date = AS_OF) -> DataFrame:
    """RFM scores 1-5 per customer and the three-digit segment 100r + 10f + m.

    score = 1 + floor(5 * (customers strictly worse) / N). Worse means a larger
    recency, a smaller frequency or a smaller spend; equal values share a score.
    The counts of worse customers for all three measures come from one
    distributed prefix sum over their distinct values, joined back per measure.
    """
    measures = rfm_measures(wide, as_of)
    n = measures.agg(F.count(F.lit(1)).alias("_total"))
    scored = measures.crossJoin(F.broadcast(n))
    below = values_below_many(measures, [(c, desc) for c, desc, _ in RFM_MEASURES])
    for i, (col, desc, name) in enumerate(RFM_MEASURES):
        value = F.col(col).cast("decimal(38,2)")
        worse = below.where(F.col("_m") == i).select(F.col("_v").alias("_key"),
                                                    F.col("below").alias("_worse"))
        scored = (scored.withColumn("_key", -value if desc else value)
                  .join(worse, "_key", "left")
                  .withColumn(name, (F.lit(1) + F.floor(F.lit(5) * F.col("_worse")
                                                        / F.col("_total"))).cast("int"))
                  .drop("_key", "_worse"))
    return scored.select(
        "customer_email", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int")
        .alias("segment"))


def customer_kmeans_segments(wide: DataFrame, k: int = 4, seed: int = 7,
                             as_of: datetime.date | None = None) -> DataFrame:
    """Behaviour clusters of customers from recency, frequency and spend.

    Features are recency in days and the logarithms of frequency and spend,
    standardized so no measure dominates by its unit. Clusters are numbered 0..k-1
    by ascending mean spend of their centre, so labels read as value tiers and do
    not depend on k-means' internal order. Recency counts back from ``as_of``, by
    default the newest known sale date. Only the k centres reach the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    wide = wide.where(~F.col("sale_date").isin(*PLACEHOLDER_DATES))
    as_of = as_of or wide.agg(F.max("sale_date")).first()[0] or AS_OF
    measures = rfm_measures(wide, as_of).select(
        "customer_email", "recency_days", "frequency", "monetary",
        F.col("recency_days").cast("double").alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m")
    ).checkpoint()
    # Fitting the scaler, the k-means iterations and the final assignment all read
    # the checkpointed per-customer measures instead of aggregating the sales again.
    out_cols = ["customer_email", "recency_days", "frequency", "monetary"]
    if not measures.limit(1).collect():
        return measures.select(*out_cols, F.lit(None).cast("int").alias("segment"))
    raw = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(measures)
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    scaled = scaler.fit(raw).transform(raw)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster",
                   maxIter=50).fit(scaled)
    centres = model.clusterCenters()
    order = sorted(range(len(centres)), key=lambda i: (float(centres[i][2]), i))
    relabel = F.create_map(*[x for new, old in enumerate(order)
                             for x in (F.lit(old), F.lit(new))])
    assigned = model.transform(scaled)
    return assigned.select(
        "customer_email", "recency_days", "frequency", "monetary",
        relabel[F.col("_cluster")].cast("int").alias("segment"))


def customer_cohort_retention(wide: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many return, what they spend.

    One row per cohort and month in which any of its customers bought. Sales without
    an email or with an unknown date do not count. Sales are summed per customer and
    month first, so a frequent customer is a few hundred rows at most.
    """
    monthly = (wide.where(F.col("customer_email").isNotNull() & ~F.col("sale_date").isin(*PLACEHOLDER_DATES))
               .groupBy("customer_email", F.trunc("sale_date", "month").alias("bought"))
               .agg(F.sum("sale_total_price").alias("revenue")))
    first = F.min("bought").over(Window.partitionBy("customer_email"))
    since = F.months_between("bought", "cohort_month").cast("int")
    cohorts = (monthly.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since"))
               .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(20,2)").alias("total_revenue")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "total_revenue")


CUSTOMER_COHORT_RETENTION_SQL = """
WITH s AS (SELECT customer_email AS e, CAST(date_trunc('month', sale_date) AS DATE) AS m, sale_total_price AS p
           FROM sale_records WHERE customer_email IS NOT NULL AND sale_date IS NOT NULL
             AND sale_date NOT IN (DATE '1970-01-01', DATE '2099-12-31')),
f AS (SELECT e, min(m) AS c FROM s GROUP BY e),
n AS (SELECT c, count(*) AS size FROM f GROUP BY c)
SELECT c AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since, size AS cohort_size,
       count(DISTINCT e) AS active_customers, count(DISTINCT e) / size AS retention,
       CAST(sum(p) AS DECIMAL(20,2)) AS total_revenue
FROM s JOIN f USING (e) JOIN n USING (c) GROUP BY c, m, size
"""

# Reference SQL (DuckDB dialect): the same scores from single-node window ranks.
CUSTOMER_RFM_SEGMENTS_SQL = """
WITH m AS (
  SELECT customer_email,
         CAST(DATE '2025-01-01' - max(sale_date) AS INTEGER) AS recency_days,
         count(*) AS frequency,
         CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(20,2)) AS monetary
  FROM sale_records
  WHERE customer_email IS NOT NULL AND sale_date IS NOT NULL AND sale_date <= DATE '2025-01-01'
  GROUP BY customer_email),
s AS (
  SELECT *, count(*) OVER () AS n,
         rank() OVER (ORDER BY recency_days DESC) - 1 AS rw,
         rank() OVER (ORDER BY frequency ASC) - 1 AS fw,
         rank() OVER (ORDER BY monetary ASC) - 1 AS mw
  FROM m),
t AS (
  SELECT customer_email, recency_days, frequency, monetary,
         CAST(1 + floor(5.0 * rw / n) AS INTEGER) AS r_score,
         CAST(1 + floor(5.0 * fw / n) AS INTEGER) AS f_score,
         CAST(1 + floor(5.0 * mw / n) AS INTEGER) AS m_score
  FROM s)
SELECT *, r_score * 100 + f_score * 10 + m_score AS segment FROM t
"""
