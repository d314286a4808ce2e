"""Customer emails tangled through shared source customer ids.

Every source id ties its emails to the smallest of them; the connected components
of these ties are the customers that the ids conflate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.components import connected_components
from salesmart.session import stored


def email_id_edges(wide: DataFrame) -> DataFrame:
    return (wide.where(F.col("customer_email").isNotNull() & F.col("sale_customer_id").isNotNull())
            .select("customer_email", "sale_customer_id").distinct())


def email_components(wide: DataFrame) -> DataFrame:
    """(customer_email, component, component_size) for every non-null email.

    ``component`` is the smallest email of the component in code-point order
    (Spark compares strings by their UTF-8 bytes, which orders code points).
    """
    edges = stored(email_id_edges(wide), "email-ids")
    first = edges.groupBy("sale_customer_id").agg(F.min("customer_email").alias("first"))
    found = connected_components(edges.join(first, "sale_customer_id"), "customer_email", "first")
    labels = (wide.where(F.col("customer_email").isNotNull()).select("customer_email").distinct()
              .join(found.withColumnRenamed("node", "customer_email"), "customer_email", "left")
              .select("customer_email", F.coalesce("component", "customer_email").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("customer_email", "component", "component_size")
