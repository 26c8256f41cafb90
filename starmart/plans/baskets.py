"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def products_bought_together(receipt_lines: DataFrame, least_receipts: int = 5) -> DataFrame:
    """Pairs of products on at least ``least_receipts`` common receipts, with confidence and lift.

    A product on fewer receipts cannot be in such a pair, so it is left out before
    products are paired.  Repeated lines of a product count once per receipt.
    """
    items = materialize(receipt_lines.where("receipt_id is not null and product_id is not null")
                        .select("receipt_id", "product_id").distinct())
    receipts = items.agg(F.count_distinct("receipt_id")).first()[0]
    sold = items.groupBy("product_id").agg(F.count("*").alias("receipts")).where(
        F.col("receipts") >= least_receipts)
    common = items.join(sold, "product_id", "left_semi")
    a = common.withColumnRenamed("product_id", "product_a")
    b = common.withColumnRenamed("product_id", "product_b")
    pairs = (a.join(b, "receipt_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("receipts"))
             .where(F.col("receipts") >= least_receipts))
    together, with_a, with_b = F.col("receipts"), F.col("receipts_a"), F.col("receipts_b")
    return (pairs.join(sold.toDF("product_a", "receipts_a"), "product_a")
            .join(sold.toDF("product_b", "receipts_b"), "product_b")
            .select("product_a", "product_b", "receipts", "receipts_a", "receipts_b",
                    (together / with_a).alias("confidence_ab"), (together / with_b).alias("confidence_ba"),
                    (together.cast("double") * receipts / (with_a.cast("double") * with_b)).alias("lift")))
