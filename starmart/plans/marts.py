"""The six sales marts, built from the star schema.

Every mart is a left join from the fact table, so entities without sales do not
appear and fact rows with a NULL key form one group with NULL attributes.  The
fact is aggregated by the dimension key *before* the join (dimension keys are
unique, so this equals joining first and grouping by key and attributes): the
shuffle then carries one partial row per key and task instead of every sale
line with its text attributes, and a hot key is combined map-side.

Revenue is ``sum(total_price)``, units ``sum(sale_quantity)`` and the sale-line
count ``count(*)``, which counts repeats and lines with NULL amounts.  Averages
round half-even to cents; the supplier's mean product price is rounded half-up
to six places first.  Ranks are exact dense ranks over the whole mart
(:func:`starmart.operators.ranking.global_dense_rank`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.rounding import mean_from_sum, ratio_half_even
from starmart.operators.grouping import attach_group_total
from starmart.operators.ranking import global_dense_rank, global_dense_ranks
from starmart.schemas import MART_TABLES, conform
from starmart.session import materialize


#: The fact columns by which each mart groups sales before it looks at anything else.
SALE_KEYS: dict[str, tuple[str, ...]] = {
    "mart_product_sales": ("product_id",),
    "mart_customer_sales": ("customer_id",),
    "mart_time_sales": ("date_key",),
    "mart_store_sales": ("store_key",),
    "mart_supplier_sales": ("supplier_key", "product_id"),
    "mart_product_quality": ("product_id",),
}


def _revenue() -> Column:
    return F.sum("total_price").cast("decimal(22,2)")


def _lines(fact: DataFrame) -> Column:
    """Sale lines: the rows of the fact table, or what the rows of :func:`partial_sums` stand for."""
    return F.sum("lines") if "lines" in fact.columns else F.count(F.lit(1))


def partial_sums(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sales added up by ``keys``, in the columns of the fact table and ``lines``.

    Sums of sums are sums, so a mart can be built from these rows instead of the fact
    table, and the sums of several deliveries can be united and summed again.
    """
    return fact.groupBy(*keys).agg(
        _revenue().alias("total_price"), F.sum("sale_quantity").alias("sale_quantity"), _lines(fact).alias("lines"))


def _by_key(fact: DataFrame, keys: list[str]) -> DataFrame:
    return fact.groupBy(*keys).agg(
        _revenue().alias("total_revenue"), F.sum("sale_quantity").alias("total_units_sold"),
        _lines(fact).alias("lines"))


def _left_dimension(agg: DataFrame, dim: DataFrame, key: str, attrs: dict[str, str]) -> DataFrame:
    """Left-join dimension attributes (renamed dimension column -> output name) on ``key``."""
    d = dim.select(F.col(key).alias("_dim_key"), *[F.col(c).alias(o) for c, o in attrs.items()])
    return agg.join(d, agg[key] == d["_dim_key"], "left").drop("_dim_key")


def product_totals(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per fact product id: revenue, units, lines, with name, category, rating and reviews."""
    agg = _by_key(fact, ["product_id"])
    return _left_dimension(agg, dim_product, "product_id", {
        "name": "product_name", "category": "product_category",
        "rating": "product_rating", "reviews": "product_reviews"})


def _unranked(totals: DataFrame, mart: str) -> DataFrame:
    """The columns of ``mart`` that need no comparison between its rows."""
    return conform(totals, [(c, t) for c, t in MART_TABLES[mart] if c in totals.columns])


def mart_product_sales(fact: DataFrame, dim_product: DataFrame, ranked: bool = True) -> DataFrame:
    totals = product_totals(fact, dim_product).withColumnRenamed("lines", "sales_count")
    if not ranked:
        return _unranked(totals, "mart_product_sales")
    base = materialize(totals)
    out = global_dense_ranks(base, {
        "rank_by_units": [("total_units_sold", "desc"), ("total_revenue", "desc")],
        "rank_by_revenue": [("total_revenue", "desc"), ("total_units_sold", "desc")]})
    out = attach_group_total(
        out, ["product_category"], "total_revenue", "category_total_revenue")
    return conform(out, MART_TABLES["mart_product_sales"])


def mart_product_quality(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    totals = product_totals(fact, dim_product).withColumnRenamed("product_rating", "avg_rating")
    return conform(totals, MART_TABLES["mart_product_quality"])


def customer_totals(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per fact customer id: country, spend, sale lines and average check (no rank)."""
    agg = fact.groupBy("customer_id").agg(
        _revenue().alias("total_spent"), _lines(fact).alias("orders_count"))
    joined = _left_dimension(agg, dim_customer, "customer_id", {"country": "customer_country"})
    return joined.withColumn(
        "avg_check", ratio_half_even(F.col("total_spent"), F.col("orders_count")))


def mart_customer_sales(fact: DataFrame, dim_customer: DataFrame, ranked: bool = True) -> DataFrame:
    totals = customer_totals(fact, dim_customer)
    if not ranked:
        return _unranked(totals, "mart_customer_sales")
    base = materialize(totals)
    out = global_dense_rank(
        base, [("total_spent", "desc"), ("orders_count", "desc")], "rank_by_total_spent")
    return conform(out, MART_TABLES["mart_customer_sales"])


def mart_time_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    per_day = fact.groupBy("date_key").agg(
        _revenue().alias("total_revenue"), _lines(fact).alias("orders_count"))
    dated = _left_dimension(per_day, dim_date, "date_key", {"year": "year", "month": "month"})
    per_month = dated.groupBy("year", "month").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("orders_count").alias("orders_count"))
    out = per_month.withColumn(
        "total_revenue", F.col("total_revenue").cast("decimal(22,2)")
    ).withColumn(
        "avg_order_value", ratio_half_even(F.col("total_revenue"), F.col("orders_count")))
    return conform(out, MART_TABLES["mart_time_sales"])


def mart_store_sales(fact: DataFrame, dim_store: DataFrame, ranked: bool = True) -> DataFrame:
    agg = fact.groupBy("store_key").agg(
        _revenue().alias("total_revenue"), _lines(fact).alias("orders_count"))
    joined = _left_dimension(agg, dim_store, "store_key", {
        "name": "store_name", "city": "store_city", "country": "store_country"})
    totals = joined.withColumn(
        "avg_check", ratio_half_even(F.col("total_revenue"), F.col("orders_count")))
    if not ranked:
        return _unranked(totals, "mart_store_sales")
    base = materialize(totals)
    out = global_dense_rank(
        base, [("total_revenue", "desc"), ("orders_count", "desc")], "rank_by_revenue")
    return conform(out, MART_TABLES["mart_store_sales"])


def mart_supplier_sales(
    fact: DataFrame, dim_supplier: DataFrame, dim_product: DataFrame, ranked: bool = True
) -> DataFrame:
    """Per sale supplier: revenue, lines, mean dimension price over its lines, revenue rank.

    The mean price is one value per sale line, so the fact is first reduced to
    (supplier, product) line counts, priced once per pair, and summed per supplier.
    """
    pairs = fact.groupBy("supplier_key", "product_id").agg(
        _revenue().alias("total_revenue"), _lines(fact).alias("orders_count"))
    priced = _left_dimension(pairs, dim_product, "product_id", {"price": "price"})
    per_supplier = priced.groupBy("supplier_key").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("orders_count").alias("orders_count"),
        F.sum(F.col("price") * F.col("orders_count")).alias("_price_sum"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("orders_count"))).alias("_priced_lines"),
    )
    per_supplier = per_supplier.withColumn(
        "total_revenue", F.col("total_revenue").cast("decimal(22,2)")
    ).withColumn(
        "avg_product_price", mean_from_sum(F.col("_price_sum"), F.col("_priced_lines")))
    joined = _left_dimension(per_supplier, dim_supplier, "supplier_key", {
        "name": "supplier_name", "country": "supplier_country"})
    if not ranked:
        return _unranked(joined, "mart_supplier_sales")
    base = materialize(joined.drop("_price_sum", "_priced_lines"))
    out = global_dense_rank(
        base, [("total_revenue", "desc"), ("orders_count", "desc")], "rank_by_revenue")
    return conform(out, MART_TABLES["mart_supplier_sales"])


# Reference SQL (DuckDB) ------------------------------------------------------
# Each mart written the direct way: join first, group on key and attributes,
# windows without partitioning.  Exact half-even cents come from integer
# arithmetic (DuckDB would divide decimals in floating point).

def _mart_ctes() -> list[str]:
    from starmart.plans.sqltext import half_even_cents, mean_price_cents
    from starmart.plans.star import star_ctes

    def rank(a: str, b: str) -> str:
        return f"CAST(dense_rank() OVER (ORDER BY {a} DESC NULLS LAST, {b} DESC NULLS LAST) AS INTEGER)"

    product = (
        "mps_base AS (SELECT f.product_id, d.name AS product_name, d.category AS product_category, "
        "CAST(sum(f.total_price) AS DECIMAL(22,2)) AS total_revenue, "
        "CAST(sum(f.sale_quantity) AS BIGINT) AS total_units_sold, count(*) AS sales_count, "
        "d.rating AS product_rating, d.reviews AS product_reviews "
        "FROM fact_sales f LEFT JOIN dim_product d ON f.product_id = d.product_id "
        "GROUP BY f.product_id, d.name, d.category, d.rating, d.reviews), "
        "mart_product_sales AS (SELECT product_id, product_name, product_category, total_revenue, "
        "total_units_sold, sales_count, product_rating, product_reviews, "
        f"{rank('total_units_sold', 'total_revenue')} AS rank_by_units, "
        f"{rank('total_revenue', 'total_units_sold')} AS rank_by_revenue, "
        "CAST(sum(total_revenue) OVER (PARTITION BY product_category) AS DECIMAL(32,2)) "
        "AS category_total_revenue FROM mps_base)"
    )
    customer = (
        "mcs_base AS (SELECT f.customer_id, d.country AS customer_country, "
        "CAST(sum(f.total_price) AS DECIMAL(22,2)) AS total_spent, count(*) AS orders_count "
        "FROM fact_sales f LEFT JOIN dim_customer d ON f.customer_id = d.customer_id "
        "GROUP BY f.customer_id, d.country), "
        "mart_customer_sales AS (SELECT customer_id, customer_country, total_spent, orders_count, "
        f"CAST({half_even_cents('total_spent', 'orders_count')} AS DECIMAL(23,2)) AS avg_check, "
        f"{rank('total_spent', 'orders_count')} AS rank_by_total_spent FROM mcs_base)"
    )
    time = (
        "mts_base AS (SELECT d.year, d.month, CAST(sum(f.total_price) AS DECIMAL(22,2)) "
        "AS total_revenue, count(*) AS orders_count "
        "FROM fact_sales f LEFT JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.month), "
        "mart_time_sales AS (SELECT year, month, total_revenue, orders_count, "
        f"CAST({half_even_cents('total_revenue', 'orders_count')} AS DECIMAL(23,2)) "
        "AS avg_order_value FROM mts_base)"
    )
    store = (
        "mss_base AS (SELECT f.store_key, d.name AS store_name, d.city AS store_city, "
        "d.country AS store_country, CAST(sum(f.total_price) AS DECIMAL(22,2)) AS total_revenue, "
        "count(*) AS orders_count FROM fact_sales f LEFT JOIN dim_store d ON f.store_key = d.store_key "
        "GROUP BY f.store_key, d.name, d.city, d.country), "
        "mart_store_sales AS (SELECT store_key, store_name, store_city, store_country, total_revenue, "
        f"orders_count, CAST({half_even_cents('total_revenue', 'orders_count')} AS DECIMAL(23,2)) "
        f"AS avg_check, {rank('total_revenue', 'orders_count')} AS rank_by_revenue FROM mss_base)"
    )
    supplier = (
        "msu_base AS (SELECT f.supplier_key, s.name AS supplier_name, s.country AS supplier_country, "
        "CAST(sum(f.total_price) AS DECIMAL(22,2)) AS total_revenue, count(*) AS orders_count, "
        "sum(p.price) AS _price_sum, count(p.price) AS _priced "
        "FROM fact_sales f LEFT JOIN dim_supplier s ON f.supplier_key = s.supplier_key "
        "LEFT JOIN dim_product p ON f.product_id = p.product_id "
        "GROUP BY f.supplier_key, s.name, s.country), "
        "mart_supplier_sales AS (SELECT supplier_key, supplier_name, supplier_country, total_revenue, "
        f"orders_count, CAST({mean_price_cents('_price_sum', '_priced')} AS DECIMAL(13,2)) "
        f"AS avg_product_price, {rank('total_revenue', 'orders_count')} AS rank_by_revenue "
        "FROM msu_base)"
    )
    quality = (
        "mart_product_quality AS (SELECT f.product_id, d.name AS product_name, d.rating AS avg_rating, "
        "d.reviews AS product_reviews, CAST(sum(f.sale_quantity) AS BIGINT) AS total_units_sold, "
        "CAST(sum(f.total_price) AS DECIMAL(22,2)) AS total_revenue "
        "FROM fact_sales f LEFT JOIN dim_product d ON f.product_id = d.product_id "
        "GROUP BY f.product_id, d.name, d.rating, d.reviews)"
    )
    return [*star_ctes(), product, customer, time, store, supplier, quality]


MART_CTES: list[str] = _mart_ctes()


def mart_sql(body: str) -> str:
    """A statement over the star tables and marts, defined as CTEs over ``mock_data``."""
    from starmart.plans.sqltext import with_ctes

    return with_ctes(*MART_CTES, body=body)


MART_PRODUCT_SALES_SQL = mart_sql("SELECT * FROM mart_product_sales")
MART_CUSTOMER_SALES_SQL = mart_sql("SELECT * FROM mart_customer_sales")
MART_TIME_SALES_SQL = mart_sql("SELECT * FROM mart_time_sales")
MART_STORE_SALES_SQL = mart_sql("SELECT * FROM mart_store_sales")
MART_SUPPLIER_SALES_SQL = mart_sql("SELECT * FROM mart_supplier_sales")
MART_PRODUCT_QUALITY_SQL = mart_sql("SELECT * FROM mart_product_quality")
GLOBAL_DENSE_RANK_SQL = mart_sql(
    "SELECT product_id, CAST(dense_rank() OVER (ORDER BY total_units_sold DESC NULLS LAST, "
    "total_revenue DESC NULLS LAST) AS INTEGER) AS rank FROM mart_product_sales")
