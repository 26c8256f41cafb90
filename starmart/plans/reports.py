"""Business reports over the marts, and load checks over the whole warehouse.

Each report is a small ``DataFrame -> DataFrame`` function over one mart.  The
marts hold one row per entity, so reports are cheap; the rules that matter are
the exact ones: NULL-key rows are not entities, text groups compare exactly
(``'Peru'`` and ``'Peru '`` differ, NULL is a group of its own), and top-k lists
break ties by the mart's rank and then by key.

Grouped subtotals (month and year, city and country) come from one
``GROUPING SETS`` aggregate; ``grouping()`` tells a subtotal row from a real
NULL group, so a NULL city is never confused with the country total.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.rounding import pct_change
from starmart.operators.grouping import labelled_counts, top_k
from starmart.operators.ranking import ranked_up_to, row_positions, sort_exprs
from starmart.plans.marts import mart_sql
from starmart.schemas import MART_LINES_COLUMN, MART_REVENUE_COLUMN, SERVING_KEY, conform, spec
from starmart.session import materialize


def _entities(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull())


def _ranked_top(mart: DataFrame, key: str, order: list[tuple[str, str]], rank: str, k: int,
                with_ties: bool, columns: list[str]) -> DataFrame:
    """The first ``k`` entities by rank and key; ``with_ties``, all of rank 1 to ``k``.

    Only the head of the mart is ranked.  The mart's row without a key has a rank too
    but is no entity.
    """
    if with_ties:
        rows = _entities(ranked_up_to(materialize(mart), order, rank, k), key)
        head = row_positions(rows, [(rank, "asc"), (key, "asc")], "position")
    else:
        # At most one row has no key, so one row more is enough.
        rows = top_k(mart, [*order, (key, "asc")], k + 1, "_place")
        ranked = rows.withColumn(rank, F.dense_rank().over(Window.orderBy(*sort_exprs(order))))
        head = top_k(_entities(ranked, key), [("_place", "asc")], k)
    return head.select(F.col("position").cast("int").alias("position"), *columns)


def top_products(mart_product_sales: DataFrame, k: int = 10, with_ties: bool = False) -> DataFrame:
    """Best-selling products: first ``k`` by units, then revenue, then product id."""
    return _ranked_top(
        mart_product_sales, "product_id", [("total_units_sold", "desc"), ("total_revenue", "desc")],
        "rank_by_units", k, with_ties,
        ["product_id", "product_name", "product_category", "total_units_sold",
         "total_revenue", "rank_by_units"])


def top_customers(mart_customer_sales: DataFrame, k: int = 10, with_ties: bool = False) -> DataFrame:
    """Customers with the highest spend: first ``k`` by spend, then sale lines, then id."""
    return _ranked_top(
        mart_customer_sales, "customer_id", [("total_spent", "desc"), ("orders_count", "desc")],
        "rank_by_total_spent", k, with_ties,
        ["customer_id", "customer_country", "total_spent", "orders_count",
         "rank_by_total_spent"])


def top_stores(mart_store_sales: DataFrame, k: int = 5, with_ties: bool = False) -> DataFrame:
    """Stores with the highest revenue: first ``k`` by revenue, then sale lines, then key."""
    return _ranked_top(
        mart_store_sales, "store_key", [("total_revenue", "desc"), ("orders_count", "desc")],
        "rank_by_revenue", k, with_ties,
        ["store_key", "store_name", "store_city", "store_country", "total_revenue",
         "orders_count", "rank_by_revenue"])


def top_suppliers(mart_supplier_sales: DataFrame, k: int = 5, with_ties: bool = False) -> DataFrame:
    """Suppliers with the highest revenue: first ``k`` by revenue, then sale lines, then key."""
    return _ranked_top(
        mart_supplier_sales, "supplier_key", [("total_revenue", "desc"), ("orders_count", "desc")],
        "rank_by_revenue", k, with_ties,
        ["supplier_key", "supplier_name", "supplier_country", "total_revenue",
         "orders_count", "rank_by_revenue"])


def revenue_by_category(mart_product_sales: DataFrame) -> DataFrame:
    """Revenue and product count per category, summed from product rows (NULL-id row included)."""
    out = mart_product_sales.groupBy("product_category").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("products"))
    return conform(out, spec("product_category string, total_revenue decimal(32,2), products bigint"))


def product_rating_reviews(mart_product_sales: DataFrame) -> DataFrame:
    """Stated rating and review count of every product that sold."""
    return _entities(mart_product_sales, "product_id").select(
        "product_id", "product_name", "product_rating", "product_reviews")


def customers_by_country(mart_customer_sales: DataFrame) -> DataFrame:
    """Customers, their share of all customers, and their spend per country."""
    per_country = _entities(mart_customer_sales, "customer_id").groupBy("customer_country").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_spent").alias("total_spent"))
    # One row per country: the share's denominator is a sum over a small table.
    total = per_country.agg(F.sum("customers")).scalar()
    out = per_country.withColumn("share", F.col("customers") / total.cast("double"))
    return conform(out, spec(
        "customer_country string, customers bigint, share double, total_spent decimal(32,2)"))


def customer_avg_check(mart_customer_sales: DataFrame) -> DataFrame:
    """Average check of every customer."""
    return _entities(mart_customer_sales, "customer_id").select(
        "customer_id", "avg_check", "total_spent", "orders_count")


def _grouping_sets(
    df: DataFrame, fine: list[str], coarse: list[str], levels: tuple[str, str],
    sums: dict[str, str], counts: dict[str, str] | None = None,
) -> DataFrame:
    """Aggregate on ``fine`` and on ``coarse`` (a prefix of ``fine``) in one pass.

    ``levels`` labels the fine and the coarse rows; the grouping id, not a NULL
    value, decides which is which.
    """
    aggs = [F.sum(src).alias(out) for out, src in sums.items()]
    aggs += [F.count(F.lit(1)).alias(out) for out in (counts or {})]
    dropped = [c for c in fine if c not in coarse]
    grouped = df.groupingSets([fine, coarse], *fine).agg(
        *aggs, F.grouping(dropped[0]).alias("_coarse"))
    return grouped.withColumn(
        "level", F.when(F.col("_coarse") == 1, F.lit(levels[1])).otherwise(F.lit(levels[0])))


def sales_trends(mart_time_sales: DataFrame) -> DataFrame:
    """Revenue and sale lines per month and per year; year rows have level 'year'."""
    dated = mart_time_sales.where(F.col("year").isNotNull())
    out = _grouping_sets(
        dated, ["year", "month"], ["year"], ("month", "year"),
        {"total_revenue": "total_revenue", "orders_count": "orders_count"})
    return conform(out, spec(
        "level string, year int, month int, total_revenue decimal(32,2), orders_count bigint"))


def revenue_period_comparison(mart_time_sales: DataFrame) -> DataFrame:
    """Each month against the previous calendar month and the same month a year before.

    The comparison is by calendar position (``year * 12 + month``) with a range
    frame, so a missing month gives NULL instead of reaching back to an older one.
    The mart has one row per month, so the single ordered window is over a table
    of at most twelve rows per year.
    """
    months = mart_time_sales.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    idx = (F.col("year") * 12 + F.col("month")).cast("long")
    months = months.withColumn("_m", idx)
    w = Window.orderBy("_m")

    def back(n: int) -> Column:
        return F.max("total_revenue").over(w.rangeBetween(-n, -n))

    out = months.select(
        "year", "month", "total_revenue",
        back(1).alias("prev_month_revenue"), back(12).alias("year_ago_revenue"))
    out = out.withColumns({
        "prev_month_change": F.col("total_revenue") - F.col("prev_month_revenue"),
        "prev_month_pct": pct_change(F.col("total_revenue"), F.col("prev_month_revenue")),
        "year_ago_change": F.col("total_revenue") - F.col("year_ago_revenue"),
        "year_ago_pct": pct_change(F.col("total_revenue"), F.col("year_ago_revenue")),
    })
    return conform(out, spec(
        "year int, month int, total_revenue decimal(22,2), prev_month_revenue decimal(22,2), "
        "prev_month_change decimal(23,2), prev_month_pct double, "
        "year_ago_revenue decimal(22,2), year_ago_change decimal(23,2), year_ago_pct double"))


def monthly_avg_order(mart_time_sales: DataFrame) -> DataFrame:
    """Average order value per month, the undated row included."""
    return mart_time_sales.select("year", "month", "avg_order_value", "orders_count")


def sales_by_store_geography(mart_store_sales: DataFrame) -> DataFrame:
    """Revenue, sale lines and stores per (country, city) and per country."""
    out = _grouping_sets(
        mart_store_sales, ["store_country", "store_city"], ["store_country"], ("city", "country"),
        {"total_revenue": "total_revenue", "orders_count": "orders_count"}, {"stores": None})
    return conform(out, spec(
        "level string, store_country string, store_city string, total_revenue decimal(32,2), "
        "orders_count bigint, stores bigint"))


def store_avg_check(mart_store_sales: DataFrame) -> DataFrame:
    """Average check of every store."""
    return mart_store_sales.select("store_key", "store_name", "avg_check", "orders_count")


def supplier_avg_price(mart_supplier_sales: DataFrame) -> DataFrame:
    """Mean price of the products each supplier sold."""
    return mart_supplier_sales.select("supplier_key", "supplier_name", "avg_product_price")


def sales_by_supplier_country(mart_supplier_sales: DataFrame) -> DataFrame:
    """Revenue, sale lines and supplier count per supplier country."""
    out = mart_supplier_sales.groupBy("supplier_country").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("orders_count").alias("orders_count"),
        F.count(F.lit(1)).alias("suppliers"))
    return conform(out, spec(
        "supplier_country string, total_revenue decimal(32,2), orders_count bigint, "
        "suppliers bigint"))


def rating_extremes(mart_product_quality: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest- and ``k`` lowest-rated products that sold."""
    rated = _entities(mart_product_quality, "product_id").where(F.col("avg_rating").isNotNull())
    cols = ["product_id", "product_name", "avg_rating", "product_reviews", "total_units_sold"]
    parts = []
    for label, direction in (("highest", "desc"), ("lowest", "asc")):
        head = top_k(rated, [("avg_rating", direction), ("product_id", "asc")], k)
        parts.append(head.select(
            F.lit(label).alias("extreme"), F.col("position").cast("int").alias("position"), *cols))
    return parts[0].unionByName(parts[1])


def _corr(x: str, y: str) -> Column:
    """Sample Pearson correlation over rows where both are present; NULL if undefined."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv = F.when(both, F.col(x).cast("double"))
    yv = F.when(both, F.col(y).cast("double"))
    denom = F.stddev_samp(xv) * F.stddev_samp(yv)
    value = F.when(denom > 0, F.covar_samp(xv, yv) / denom)
    return F.round(value, 6)


def rating_sales_correlation(mart_product_quality: DataFrame) -> DataFrame:
    """Correlation of rating with units sold and with revenue, across products."""
    p = _entities(mart_product_quality, "product_id")
    both_units = F.col("avg_rating").isNotNull() & F.col("total_units_sold").isNotNull()
    both_rev = F.col("avg_rating").isNotNull() & F.col("total_revenue").isNotNull()
    out = p.agg(
        _corr("avg_rating", "total_units_sold").alias("units_corr"),
        F.count(F.when(both_units, 1)).alias("units_n"),
        _corr("avg_rating", "total_revenue").alias("revenue_corr"),
        F.count(F.when(both_rev, 1)).alias("revenue_n"),
    )
    return conform(out, spec(
        "units_corr double, units_n bigint, revenue_corr double, revenue_n bigint"))


def most_reviewed_products(mart_product_quality: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most reviews among those that sold."""
    head = top_k(
        _entities(mart_product_quality, "product_id"),
        [("product_reviews", "desc"), ("product_id", "asc")], k)
    return head.select(
        F.col("position").cast("int").alias("position"), "product_id", "product_name",
        "product_reviews", "avg_rating", "total_units_sold")


def stale_keys(served: DataFrame, fresh: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of a served copy whose key matches no non-NULL key of the fresh table.

    A left-anti join: both sides shuffle on the key (or AQE broadcasts the
    smaller when it measures it small); keys compare as the served type.
    """
    fresh_keys = fresh.select(F.col(key).cast(served.schema[key].dataType).alias(key)).where(
        F.col(key).isNotNull())
    return served.join(fresh_keys, [key], "left_anti").select(key, *columns)


def preview_rows(mart: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest non-NULL ``key``, all columns unchanged."""
    return _entities(mart, key).orderBy(F.col(key).asc()).limit(n)


def mart_entities(marts: dict[str, DataFrame]) -> DataFrame:
    """All rows of the six marts in common columns, to compare one state of the marts with another.

    ``entity`` is a row's key as text, a month being ``year * 100 + month``; measures
    that a mart lacks are NULL.
    """
    names = {
        "label": ("product_name", "customer_country", "store_name", "supplier_name"),
        "revenue": ("total_revenue", "total_spent"), "units": ("total_units_sold",),
        "lines": ("sales_count", "orders_count"), "average": ("avg_check", "avg_order_value", "avg_product_price"),
        "revenue_rank": ("rank_by_revenue", "rank_by_total_spent")}
    columns = spec("mart string, entity string, label string, revenue decimal(22,2), units bigint, lines bigint, "
                   "average decimal(23,2), revenue_rank int")
    parts = []
    for mart, df in marts.items():
        keys = SERVING_KEY[mart]
        entity = F.col(keys[0]) if len(keys) == 1 else F.col("year") * 100 + F.col("month")
        parts.append(conform(df.select(
            F.lit(mart).alias("mart"), entity.alias("entity"),
            *(next((F.col(c) for c in found if c in df.columns), F.lit(None)).alias(out)
              for out, found in names.items())), columns))
    return reduce(DataFrame.unionByName, parts)


def mart_row_counts(marts: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per mart."""
    return labelled_counts(marts, "mart", "row_count")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table (staging, star tables, marts)."""
    return labelled_counts(tables, "table_name", "row_count")


def mart_reconciliation(fact: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Per mart: its revenue and sale-line totals against the fact table's.

    The fact totals are one aggregate; each mart adds one more.  NULL-key groups
    are part of every mart, so a correct load balances everywhere.
    """
    fact_revenue = fact.agg(F.sum("total_price").cast("decimal(38,2)")).scalar()
    fact_rows = fact.agg(F.count(F.lit(1))).scalar()
    parts = []
    for name, mart in marts.items():
        lines = MART_LINES_COLUMN[name]
        parts.append(mart.agg(
            F.lit(name).alias("mart"),
            F.sum(MART_REVENUE_COLUMN[name]).cast("decimal(38,2)").alias("mart_revenue"),
            (F.sum(lines) if lines else F.lit(None)).cast("bigint").alias("mart_rows_counted"),
        ))
    per_mart = parts[0]
    for p in parts[1:]:
        per_mart = per_mart.unionByName(p)
    # The fact totals are scalar subqueries: Spark computes each once and merges
    # subqueries over the same scan.
    joined = per_mart.withColumns({"fact_revenue": fact_revenue, "fact_rows": fact_rows})
    balanced = F.coalesce(F.col("fact_revenue") == F.col("mart_revenue"),
                          F.col("fact_revenue").isNull() & F.col("mart_revenue").isNull()) & (
        F.col("mart_rows_counted").isNull() | (F.col("mart_rows_counted") == F.col("fact_rows")))
    out = joined.withColumn("balanced", balanced)
    return conform(out, spec(
        "mart string, fact_revenue decimal(38,2), mart_revenue decimal(38,2), fact_rows bigint, "
        "mart_rows_counted bigint, balanced boolean"))


# Reference SQL (DuckDB) ------------------------------------------------------
# Each report as a statement over the marts (defined as CTEs over mock_data).

def _top_sql(mart: str, key: str, rank: str, k: int, cols: str) -> str:
    return mart_sql(
        f"SELECT CAST(row_number() OVER (ORDER BY {rank}, {key}) AS INTEGER) AS position, {cols} "
        f"FROM {mart} WHERE {key} IS NOT NULL ORDER BY {rank}, {key} LIMIT {k}")


def _pct_sql(new: str, old: str) -> str:
    return (f"(CASE WHEN {old} IS NULL OR {old} = 0 THEN NULL ELSE "
            f"CAST({new} - {old} AS DOUBLE) * 100.0 / CAST({old} AS DOUBLE) END)")


def _corr_sql(x: str, y: str) -> str:
    xv = f"CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN CAST({x} AS DOUBLE) END"
    yv = f"CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN CAST({y} AS DOUBLE) END"
    denom = f"(stddev_samp({xv}) * stddev_samp({yv}))"
    return f"round(CASE WHEN {denom} > 0 THEN covar_samp({xv}, {yv}) / {denom} END, 6)"


TOP_PRODUCTS_SQL = _top_sql(
    "mart_product_sales", "product_id", "rank_by_units", 10,
    "product_id, product_name, product_category, total_units_sold, total_revenue, rank_by_units")
TOP_CUSTOMERS_SQL = _top_sql(
    "mart_customer_sales", "customer_id", "rank_by_total_spent", 10,
    "customer_id, customer_country, total_spent, orders_count, rank_by_total_spent")
TOP_STORES_SQL = _top_sql(
    "mart_store_sales", "store_key", "rank_by_revenue", 5,
    "store_key, store_name, store_city, store_country, total_revenue, orders_count, "
    "rank_by_revenue")
TOP_SUPPLIERS_SQL = _top_sql(
    "mart_supplier_sales", "supplier_key", "rank_by_revenue", 5,
    "supplier_key, supplier_name, supplier_country, total_revenue, orders_count, rank_by_revenue")
REVENUE_BY_CATEGORY_SQL = mart_sql(
    "SELECT product_category, CAST(sum(total_revenue) AS DECIMAL(32,2)) AS total_revenue, "
    "count(*) AS products FROM mart_product_sales GROUP BY product_category")
PRODUCT_RATING_REVIEWS_SQL = mart_sql(
    "SELECT product_id, product_name, product_rating, product_reviews FROM mart_product_sales "
    "WHERE product_id IS NOT NULL")
CUSTOMERS_BY_COUNTRY_SQL = mart_sql(
    "SELECT customer_country, count(*) AS customers, "
    "CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share, "
    "CAST(sum(total_spent) AS DECIMAL(32,2)) AS total_spent FROM mart_customer_sales "
    "WHERE customer_id IS NOT NULL GROUP BY customer_country")
CUSTOMER_AVG_CHECK_SQL = mart_sql(
    "SELECT customer_id, avg_check, total_spent, orders_count FROM mart_customer_sales "
    "WHERE customer_id IS NOT NULL")
SALES_TRENDS_SQL = mart_sql(
    "SELECT 'month' AS level, year, month, CAST(total_revenue AS DECIMAL(32,2)) AS total_revenue, "
    "orders_count FROM mart_time_sales WHERE year IS NOT NULL UNION ALL "
    "SELECT 'year', year, CAST(NULL AS INTEGER), CAST(sum(total_revenue) AS DECIMAL(32,2)), "
    "CAST(sum(orders_count) AS BIGINT) FROM mart_time_sales WHERE year IS NOT NULL GROUP BY year")
REVENUE_PERIOD_COMPARISON_SQL = mart_sql(
    "SELECT m.year, m.month, m.total_revenue, p.total_revenue AS prev_month_revenue, "
    "CAST(m.total_revenue - p.total_revenue AS DECIMAL(23,2)) AS prev_month_change, "
    f"{_pct_sql('m.total_revenue', 'p.total_revenue')} AS prev_month_pct, "
    "y.total_revenue AS year_ago_revenue, "
    "CAST(m.total_revenue - y.total_revenue AS DECIMAL(23,2)) AS year_ago_change, "
    f"{_pct_sql('m.total_revenue', 'y.total_revenue')} AS year_ago_pct "
    "FROM mart_time_sales m "
    "LEFT JOIN mart_time_sales p ON p.year * 12 + p.month = m.year * 12 + m.month - 1 "
    "LEFT JOIN mart_time_sales y ON y.year = m.year - 1 AND y.month = m.month "
    "WHERE m.year IS NOT NULL AND m.month IS NOT NULL")
MONTHLY_AVG_ORDER_SQL = mart_sql(
    "SELECT year, month, avg_order_value, orders_count FROM mart_time_sales")
SALES_BY_STORE_GEOGRAPHY_SQL = mart_sql(
    "SELECT 'city' AS level, store_country, store_city, "
    "CAST(sum(total_revenue) AS DECIMAL(32,2)) AS total_revenue, "
    "CAST(sum(orders_count) AS BIGINT) AS orders_count, count(*) AS stores "
    "FROM mart_store_sales GROUP BY store_country, store_city UNION ALL "
    "SELECT 'country', store_country, CAST(NULL AS VARCHAR), "
    "CAST(sum(total_revenue) AS DECIMAL(32,2)), CAST(sum(orders_count) AS BIGINT), count(*) "
    "FROM mart_store_sales GROUP BY store_country")
STORE_AVG_CHECK_SQL = mart_sql(
    "SELECT store_key, store_name, avg_check, orders_count FROM mart_store_sales")
SUPPLIER_AVG_PRICE_SQL = mart_sql(
    "SELECT supplier_key, supplier_name, avg_product_price FROM mart_supplier_sales")
SALES_BY_SUPPLIER_COUNTRY_SQL = mart_sql(
    "SELECT supplier_country, CAST(sum(total_revenue) AS DECIMAL(32,2)) AS total_revenue, "
    "CAST(sum(orders_count) AS BIGINT) AS orders_count, count(*) AS suppliers "
    "FROM mart_supplier_sales GROUP BY supplier_country")
RATING_EXTREMES_SQL = mart_sql(
    "SELECT * FROM (SELECT 'highest' AS extreme, "
    "CAST(row_number() OVER (ORDER BY avg_rating DESC, product_id) AS INTEGER) AS position, "
    "product_id, product_name, avg_rating, product_reviews, total_units_sold "
    "FROM mart_product_quality WHERE product_id IS NOT NULL AND avg_rating IS NOT NULL) "
    "WHERE position <= 10 UNION ALL "
    "SELECT * FROM (SELECT 'lowest' AS extreme, "
    "CAST(row_number() OVER (ORDER BY avg_rating ASC, product_id) AS INTEGER) AS position, "
    "product_id, product_name, avg_rating, product_reviews, total_units_sold "
    "FROM mart_product_quality WHERE product_id IS NOT NULL AND avg_rating IS NOT NULL) "
    "WHERE position <= 10")
RATING_SALES_CORRELATION_SQL = mart_sql(
    f"SELECT {_corr_sql('avg_rating', 'total_units_sold')} AS units_corr, "
    "count(CASE WHEN avg_rating IS NOT NULL AND total_units_sold IS NOT NULL THEN 1 END) AS units_n, "
    f"{_corr_sql('avg_rating', 'total_revenue')} AS revenue_corr, "
    "count(CASE WHEN avg_rating IS NOT NULL AND total_revenue IS NOT NULL THEN 1 END) AS revenue_n "
    "FROM mart_product_quality WHERE product_id IS NOT NULL")
MOST_REVIEWED_PRODUCTS_SQL = mart_sql(
    "SELECT CAST(row_number() OVER (ORDER BY product_reviews DESC NULLS LAST, product_id) "
    "AS INTEGER) AS position, product_id, product_name, product_reviews, avg_rating, "
    "total_units_sold FROM mart_product_quality WHERE product_id IS NOT NULL "
    "ORDER BY product_reviews DESC NULLS LAST, product_id LIMIT 10")
PREVIEW_ROWS_SQL = mart_sql(
    "SELECT * FROM mart_product_quality WHERE product_id IS NOT NULL ORDER BY product_id LIMIT 5")
_MART_LIST = ", ".join(f"('{n}', (SELECT count(*) FROM {n}))" for n in MART_REVENUE_COLUMN)
MART_ROW_COUNTS_SQL = mart_sql(
    f"SELECT mart, CAST(row_count AS BIGINT) AS row_count FROM (VALUES {_MART_LIST}) "
    "AS t(mart, row_count)")
_TABLE_NAMES = ("mock_data", "dim_customer", "dim_seller", "dim_supplier", "dim_store",
                "dim_product", "dim_date", "fact_sales", *MART_REVENUE_COLUMN)
TABLE_COUNTS_SQL = mart_sql(
    "SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (VALUES "
    + ", ".join(f"('{n}', (SELECT count(*) FROM {n}))" for n in _TABLE_NAMES)
    + ") AS t(table_name, row_count)")
MART_RECONCILIATION_SQL = mart_sql(
    "SELECT mart, fr AS fact_revenue, mr AS mart_revenue, fn AS fact_rows, "
    "mn AS mart_rows_counted, (fr IS NOT DISTINCT FROM mr) AND (mn IS NULL OR mn = fn) AS balanced "
    "FROM (VALUES "
    + ", ".join(
        f"('{n}', (SELECT CAST(sum({MART_REVENUE_COLUMN[n]}) AS DECIMAL(38,2)) FROM {n}), "
        + (f"(SELECT CAST(sum({MART_LINES_COLUMN[n]}) AS BIGINT) FROM {n}))"
           if MART_LINES_COLUMN[n] else "CAST(NULL AS BIGINT))")
        for n in MART_REVENUE_COLUMN)
    + ") AS t(mart, mr, mn), (SELECT CAST(sum(total_price) AS DECIMAL(38,2)) AS fr, "
    "count(*) AS fn FROM fact_sales)")

SERVED_STALE_KEYS_SQL = mart_sql(
    "SELECT product_id, product_name, total_revenue FROM served_product_sales WHERE product_id "
    "NOT IN (SELECT product_id FROM mart_product_sales WHERE product_id IS NOT NULL)")
