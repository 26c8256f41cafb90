"""Returning customers, baskets and moving prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.rounding import ratio_half_even


def _month(date_key: str = "date_key") -> Column:
    """Months since year 0 of a yyyymmdd key."""
    return F.floor(F.col(date_key) / 10000) * 12 + F.floor(F.col(date_key) / 100) % 100 - 1


def customer_repeat_rate(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Share of customers with sales in two or more months, per country as the dimension has it.

    A customer without any dated sale counts as a customer who did not return.
    """
    months = (fact.where("customer_id is not null").select("customer_id", _month().alias("month"))
              .distinct().groupBy("customer_id").agg(F.count("month").alias("months")))
    countries = dim_customer.select("customer_id", F.col("country").alias("customer_country"))
    return months.join(countries, "customer_id", "left").groupBy("customer_country").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("months") > 1).alias("repeat_customers"),
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again each month after."""
    active = (fact.where("customer_id is not null and date_key is not null")
              .select("customer_id", _month().alias("month")).distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    counts = active.join(first, "customer_id").groupBy("cohort", "month").agg(F.count("*").alias("customers"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_customers"))
    return counts.join(sizes, "cohort").select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        "customers", "cohort_customers",
        (F.col("customers") / F.col("cohort_customers")).alias("retention"))


def product_price_drift(typed: DataFrame) -> DataFrame:
    """Products with several prices: the lowest and highest, and how many deliveries carry each.

    A delivery is the rows of one file and load time.
    """
    price = F.col("product_price_dec")
    prices = (typed.where(F.col("sale_product_id_int").isNotNull() & price.isNotNull())
              .select(F.col("sale_product_id_int").alias("product_id"), price.alias("price"),
                      "source_file", "loaded_at").distinct()
              .groupBy("product_id", "price").agg(F.count("*").alias("deliveries")))
    return prices.groupBy("product_id").agg(
        F.min("price").alias("lowest_price"), F.max("price").alias("highest_price"),
        F.min_by("deliveries", "price").alias("lowest_price_deliveries"),
        F.max_by("deliveries", "price").alias("highest_price_deliveries"),
    ).where("lowest_price < highest_price")


def monthly_basket_value(receipt_lines: DataFrame) -> DataFrame:
    """Receipts, revenue and mean receipt value per month (UTC) of a receipt's first line."""
    baskets = receipt_lines.groupBy("receipt_id").agg(
        F.min("sold_at").alias("sold_at"), F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    # Seconds since 1970 are the same in every session time zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("sold_at") / 86400).cast("int"))
    return baskets.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.count("*").alias("receipts"), F.sum("lines").alias("lines"),
        F.sum("amount").cast("decimal(22,2)").alias("revenue"),
    ).withColumn("avg_order_value", ratio_half_even(F.col("revenue"), F.col("receipts")).cast("decimal(23,2)"))
