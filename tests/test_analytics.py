"""Approximate summaries against exact answers computed from the same star tables."""

import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart import warehouse as wh
from starmart.plans import analytics


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_customers_within_five_percent(spark, folder):
    fact = wh.star(spark, folder)["fact_sales"]
    exact = {
        (r["y"], r["m"]): r["n"]
        for r in fact.where("date_key IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy((F.col("date_key") / 10000).cast("int").alias("y"),
                 ((F.col("date_key") / 100).cast("int") % 100).alias("m"))
        .agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    got = {(r["year"], r["month"]): r["customers"]
           for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_quantiles_rank_error(spark, folder):
    amounts = sorted(r[0] for r in wh.star(spark, folder)["fact_sales"]
                     .where("total_price IS NOT NULL").select("total_price").collect())
    n = len(amounts)
    rows = jobs.approx_sale_amount_quantiles(spark, folder).collect()
    assert [r["p"] for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert r["amount"] in amounts
        rank = sum(1 for a in amounts if a <= r["amount"])
        lowest = sum(1 for a in amounts if a < r["amount"]) + 1
        # Some rank of a copy of the value lies within the bound.
        assert lowest - 0.01 * n <= r["p"] * n <= rank + 0.01 * n


def test_heavy_products(spark, folder):
    counts = {r[0]: r[1] for r in wh.star(spark, folder)["fact_sales"]
              .where("product_id IS NOT NULL").groupBy("product_id").count().collect()}
    n = sum(counts.values())
    got = {r["product_id"]: r["lines"] for r in jobs.approx_top_products(spark, folder).collect()}
    for pid, c in counts.items():
        if c >= 0.02 * n:
            assert pid in got
        if c < 0.01 * n:
            assert pid not in got
    for pid, lines in got.items():
        assert abs(lines - counts[pid]) <= 0.005 * n


def test_segments_of_a_small_mart(spark):
    # Made-up mart rows: seven customers, one with no spend.
    rows = [(i, None if i == 7 else float(100 - i), i) for i in range(1, 8)]
    mart = spark.createDataFrame(rows, "customer_id int, total_spent double, orders_count bigint")
    mart = mart.withColumn("total_spent", F.col("total_spent").cast("decimal(22,2)"))
    got = {r["customer_id"]: r["segment"]
           for r in analytics.customer_spend_segments(mart).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 2, 5: 3, 6: 3, 7: 4}


def test_segment_sizes_differ_by_at_most_one(spark):
    # Made-up mart of 1001 customers with many tied spends.
    mart = spark.range(1, 1002).select(
        F.col("id").cast("int").alias("customer_id"),
        (F.col("id") % 37).cast("decimal(22,2)").alias("total_spent"),
        F.lit(1).cast("bigint").alias("orders_count"))
    got = analytics.customer_spend_segments(mart)
    sizes = {r["segment"]: r["count"] for r in got.groupBy("segment").count().collect()}
    assert sizes == {1: 251, 2: 250, 3: 250, 4: 250}
