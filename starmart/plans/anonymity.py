"""Sales without personal data, in which no small group of buyers can be told apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.grouping import attach_group_total
from starmart.plans.analytics import month_of_key, year_of_key
from starmart.schemas import conform, spec
from starmart.session import materialize

#: What is told of a buyer, in the order in which it is kept longest.
TRAITS = ("country", "age_band", "pet_type")


def coarsened_customers(dim_customer: DataFrame, least: int = 10) -> DataFrame:
    """``customer_id`` and :data:`TRAITS`, of which each combination belongs to ``least`` customers or more.

    Customers who share all traits with too few lose the last one; among these alone,
    those who still share the rest with too few lose the next, and so on.  NULL counts as a value.
    """
    rest = dim_customer.select("customer_id", "country", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"),
                               "pet_type", F.lit(1).alias("one"))
    done = []
    for left in range(len(TRAITS), 0, -1):
        counted = materialize(attach_group_total(rest, TRAITS[:left], "one", "sharing"))
        done.append(counted.where(F.col("sharing") >= least).drop("sharing"))
        lost = TRAITS[left - 1]
        rest = counted.where(F.col("sharing") < least).drop("sharing").withColumn(
            lost, F.lit(None).cast(counted.schema[lost].dataType))
    for part in done:
        rest = rest.unionByName(part)
    return rest.drop("one")


def anonymised_sales(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, least: int = 10) -> DataFrame:
    """Every sale with its month, product category, amount and the coarsened traits of its buyer."""
    categories = dim_product.select("product_id", F.col("category").alias("product_category"))
    sales = fact.join(coarsened_customers(dim_customer, least), "customer_id", "left").join(
        categories, "product_id", "left")
    return conform(
        sales.withColumns({"year": year_of_key(F.col("date_key")), "month": month_of_key(F.col("date_key"))}),
        spec("year int, month int, product_category string, country string, age_band int, pet_type string, "
             "sale_quantity int, total_price decimal(12,2)"))
