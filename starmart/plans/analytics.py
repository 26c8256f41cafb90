"""Analytic reports over the star and the marts: category trends, spend segments,
seasonality, and the approximate summaries that stay cheap at any size.

Every builder is a declarative plan.  Fact-level reports aggregate the fact
table first (map-side partial aggregation, one shuffle of partial results) and
only then attach dimension attributes, so joins see one row per key, not one
per sale line.  Year and month come from the ``yyyymmdd`` date key itself, so
no report needs the date dimension.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.grouping import attach_group_total
from starmart.operators.ranking import row_positions
from starmart.plans.marts import mart_sql
from starmart.schemas import conform, spec

SEGMENTS = 4
# Relative standard deviation of the distinct-count sketch: the 5% error
# bound is five standard deviations away.
DISTINCT_RSD = 0.01
QUANTILES = (0.5, 0.9, 0.99)
# Rank error of the quantile sketch is 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.02


def year_of_key(date_key: F.Column) -> F.Column:
    return F.floor(date_key / 10000).cast("int")


def month_of_key(date_key: F.Column) -> F.Column:
    return (F.floor(date_key / 100) % 100).cast("int")


def category_monthly_revenue(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue and sale lines per (year, month, product category); NULL category is a group.

    The fact is reduced to (date, product) first; the product join then sees at
    most one row per product and day.
    """
    per_day = (fact.where(F.col("date_key").isNotNull())
               .groupBy("date_key", "product_id")
               .agg(F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("lines")))
    products = dim_product.select(
        F.col("product_id").alias("_pid"), F.col("category").alias("product_category"))
    joined = per_day.join(products, per_day["product_id"] == products["_pid"], "left")
    out = joined.groupBy(
        year_of_key(F.col("date_key")).alias("year"),
        month_of_key(F.col("date_key")).alias("month"),
        "product_category",
    ).agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
          F.sum("lines").alias("lines"))
    return conform(out, spec(
        "year int, month int, product_category string, revenue decimal(22,2), lines bigint"))


def store_monthly_revenue(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Revenue and sale lines per (year, month, store), with the store's name, city and country.

    Sale lines without a date are left out, as in the category trend; lines
    without a store key form one group with NULL attributes.  The fact is
    reduced to one row per store and month before the store join.
    """
    per_month = (fact.where(F.col("date_key").isNotNull())
                 .groupBy(year_of_key(F.col("date_key")).alias("year"),
                          month_of_key(F.col("date_key")).alias("month"), "store_key")
                 .agg(F.sum("total_price").cast("decimal(22,2)").alias("revenue"),
                      F.count(F.lit(1)).alias("lines")))
    stores = dim_store.select(F.col("store_key").alias("_sk"), F.col("name").alias("store_name"),
                              F.col("city").alias("store_city"),
                              F.col("country").alias("store_country"))
    out = per_month.join(stores, per_month["store_key"] == stores["_sk"], "left")
    return conform(out, spec(
        "year int, month int, store_key string, store_name string, store_city string, "
        "store_country string, revenue decimal(22,2), lines bigint"))


def supplier_category_mix(fact: DataFrame, dim_product: DataFrame,
                          dim_supplier: DataFrame) -> DataFrame:
    """Revenue and sale lines per (supplier, product category), with the supplier's share
    of the category's revenue: how much each category depends on each supplier.

    The fact is reduced to (supplier, product) first, so the product join sees
    one row per pair; the category totals are an aggregate joined back (NULL
    categories form one group), not a window that would put a large category
    into one task.  The share is NULL where the category's revenue is zero or
    unknown.
    """
    pairs = fact.groupBy("supplier_key", "product_id").agg(
        F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    products = dim_product.select(F.col("product_id").alias("_pid"),
                                  F.col("category").alias("product_category"))
    categorised = pairs.join(products, pairs["product_id"] == products["_pid"], "left")
    mix = categorised.groupBy("supplier_key", "product_category").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("lines").alias("lines"))
    mix = attach_group_total(mix, ["product_category"], "revenue", "_category_revenue")
    share = F.when(F.col("_category_revenue") != 0,
                   F.col("revenue").cast("double") / F.col("_category_revenue").cast("double"))
    suppliers = dim_supplier.select(F.col("supplier_key").alias("_sk"),
                                    F.col("name").alias("supplier_name"))
    out = (mix.withColumn("category_share", share)
           .join(suppliers, mix["supplier_key"] == suppliers["_sk"], "left"))
    return conform(out, spec(
        "supplier_key string, supplier_name string, product_category string, "
        "revenue decimal(22,2), lines bigint, category_share double"))


def customer_spend_segments(customer_totals: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Customers cut into ``segments`` equal-sized spend groups, top spenders in segment 1.

    ``customer_totals`` holds the customer sales mart's id, spend and sale-line
    columns: the mart itself, or its totals before ranking, which spare the
    rank this report does not use.

    The order is total spent (high first, NULL last), then customer id.  Group
    sizes differ by at most one, larger groups first, as ``ntile`` would cut
    them, but positions come from the range-partitioned numbering of
    :func:`starmart.operators.ranking.row_positions` rather than a window over
    one task.
    """
    customers = customer_totals.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "total_spent", "orders_count")
    n = customers.count()
    numbered = row_positions(
        customers, [("total_spent", "desc"), ("customer_id", "asc")], "_pos")
    size, extra = divmod(n, segments)
    big = extra * (size + 1)
    pos = F.col("_pos")
    segment = F.when(pos <= F.lit(big), F.floor((pos - 1) / F.lit(size + 1)) + 1)
    if size > 0:
        segment = segment.otherwise(F.lit(extra) + F.floor((pos - big - 1) / F.lit(size)) + 1)
    out = numbered.withColumn("segment", segment.cast("int"))
    return conform(out, spec(
        "customer_id int, total_spent decimal(22,2), orders_count bigint, segment int"))


def seasonality_index(mart_time_sales: DataFrame) -> DataFrame:
    """Per calendar month: 12 x its mean share of yearly revenue, over years with revenue.

    A month without sales in a year counts as a share of 0.  Every year is
    expanded to its twelve months before the join, so no cross join is needed.
    """
    monthly = mart_time_sales.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    yearly = (monthly.groupBy("year").agg(F.sum("total_revenue").alias("_year_revenue"))
              .where(F.col("_year_revenue") > 0))
    grid = yearly.select("year", "_year_revenue",
                         F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    shares = grid.join(monthly.select("year", "month", "total_revenue"), ["year", "month"], "left")
    share = F.coalesce(
        F.col("total_revenue").cast("double") / F.col("_year_revenue").cast("double"), F.lit(0.0))
    per_month = shares.groupBy("month").agg(
        (F.lit(12.0) * F.avg(share)).alias("index"), F.count(F.lit(1)).alias("years"))
    months = mart_time_sales.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    out = months.join(per_month, "month", "left").withColumn(
        "years", F.coalesce(F.col("years"), F.lit(0)))
    return conform(out, spec("month int, index double, years bigint"))


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per sale month.

    Each task keeps one fixed-size sketch per month and only sketches are
    shuffled, so memory and shuffle do not grow with the customer count.
    """
    rows = fact.where(F.col("date_key").isNotNull() & F.col("customer_id").isNotNull())
    out = rows.groupBy(
        year_of_key(F.col("date_key")).alias("year"),
        month_of_key(F.col("date_key")).alias("month"),
    ).agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"))
    return conform(out, spec("year int, month int, customers double"))


def approx_sale_amount_quantiles(
    fact: DataFrame, probabilities=QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of the paid amount per sale line, one row per probability.

    A Greenwald-Khanna summary per task, merged once: the result is a value from
    the data whose rank is within n / ``accuracy`` of p x n.
    """
    probs = [float(p) for p in probabilities]
    q = fact.where(F.col("total_price").isNotNull()).agg(
        F.percentile_approx("total_price", probs, accuracy).alias("_amounts"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                         F.col("_amounts").alias("amount"))
    out = q.select(F.explode(pairs).alias("_pair")).select("_pair.p", "_pair.amount")
    return conform(out, spec("p double, amount decimal(12,2)"))


def approx_top_products(fact: DataFrame, share: float = HEAVY_SHARE, tracked: int = 10_000) -> DataFrame:
    """Products with at least ``share`` of all sale lines, with their estimated line counts, in one pass.

    Each task keeps a summary of frequent items that counts up to ``tracked`` products at once, and the
    summaries are merged.  An estimate is off by less than ``4 / tracked`` of all lines.  The cut is made at three quarters
    of ``share``: every product with that share appears, and none with under half of it.
    """
    least = 0.75 * share
    summary = fact.where(F.col("product_id").isNotNull()).agg(
        F.expr(f"approx_top_k(product_id, {math.ceil(1 / least)}, {tracked})").alias("top"), F.count("*").alias("n"))
    counts = summary.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= least * F.col("n"))
    return conform(counts.select(F.col("t.item").alias("product_id"), F.col("t.count").alias("lines")),
                   spec("product_id int, lines bigint"))


# Reference SQL over the staging table (DuckDB) --------------------------------

CATEGORY_MONTHLY_REVENUE_SQL = mart_sql(
    "SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month, "
    "p.category AS product_category, CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue, "
    "count(*) AS lines FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id "
    "JOIN dim_date d ON f.date_key = d.date_key WHERE f.date_key IS NOT NULL "
    "GROUP BY 1, 2, 3")

STORE_MONTHLY_REVENUE_SQL = mart_sql(
    "SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month, f.store_key, "
    "s.name AS store_name, s.city AS store_city, s.country AS store_country, "
    "CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue, count(*) AS lines "
    "FROM fact_sales f LEFT JOIN dim_store s ON f.store_key = s.store_key "
    "JOIN dim_date d ON f.date_key = d.date_key WHERE f.date_key IS NOT NULL "
    "GROUP BY 1, 2, 3, 4, 5, 6")

SUPPLIER_CATEGORY_MIX_SQL = mart_sql(
    "SELECT supplier_key, supplier_name, product_category, revenue, lines, "
    "CASE WHEN sum(revenue) OVER (PARTITION BY product_category) <> 0 THEN "
    "CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY product_category) AS DOUBLE) "
    "END AS category_share FROM (SELECT f.supplier_key, s.name AS supplier_name, "
    "p.category AS product_category, CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue, "
    "count(*) AS lines FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id "
    "LEFT JOIN dim_supplier s ON f.supplier_key = s.supplier_key GROUP BY 1, 2, 3) mix")

CUSTOMER_SPEND_SEGMENTS_SQL = mart_sql(
    "SELECT customer_id, total_spent, orders_count, CAST(ntile(4) OVER ("
    "ORDER BY total_spent DESC NULLS LAST, customer_id ASC) AS INTEGER) AS segment "
    "FROM mart_customer_sales WHERE customer_id IS NOT NULL")

SEASONALITY_INDEX_SQL = mart_sql(
    "SELECT m.month, 12.0 * avg(CASE WHEN y.year IS NOT NULL THEN coalesce("
    "CAST(t.total_revenue AS DOUBLE) / CAST(y.yr AS DOUBLE), 0.0) END) AS index, count(y.year) AS years "
    "FROM (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m "
    "LEFT JOIN (SELECT year, sum(total_revenue) AS yr FROM mart_time_sales "
    "WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year HAVING sum(total_revenue) > 0) y "
    "ON TRUE LEFT JOIN mart_time_sales t ON t.year = y.year AND t.month = m.month "
    "GROUP BY m.month")
