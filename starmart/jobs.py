"""Runnable jobs: each takes a session and the folder holding the source tables.

These are the entry points a scheduler calls.  Each one reads the staging table
(and, where named, the served mart copies) from the folder, builds what it
needs lazily, and returns the result DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import pipeline
from starmart import warehouse as wh
from starmart.operators.ranking import global_dense_rank as rank_whole_table
from starmart.plans import (analytics, anonymity, baskets, history, loyalty, matching, modeling, quality,
                            recommending, repair, reports, sequences)
from starmart.plans import marts as mart_plans
from starmart.schemas import MART_NAMES
from starmart.session import scratch_path
from starmart.sinks import stores
from starmart.sources.staging import read_table
from starmart.streaming.incremental import load_by_delivery


# Star tables ---------------------------------------------------------------

def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a table and return it as stored."""
    root = scratch_path(spark, "tables")
    pipeline.write_star_table(df, name, root)
    return spark.read.parquet(pipeline.table_folder(root, name))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "dim_customer", wh.star(spark, folder)["dim_customer"])


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "dim_seller", wh.star(spark, folder)["dim_seller"])


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "dim_supplier", wh.star(spark, folder)["dim_supplier"])


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "dim_store", wh.star(spark, folder)["dim_store"])


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "dim_product", wh.star(spark, folder)["dim_product"])


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "dim_date", wh.star(spark, folder)["dim_date"])


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "fact_sales", wh.star(spark, folder)["fact_sales"])


def dim_product_history(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "dim_product_history", history.dim_product_history(wh.typed(spark, folder)))


def replace_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "fact_sales", history.replace_redelivered_files(wh.typed(spark, folder)))


# Marts ---------------------------------------------------------------------

def mart_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return wh.mart(spark, folder, "mart_product_sales")


def mart_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    return wh.mart(spark, folder, "mart_customer_sales")


def mart_time_sales(spark: SparkSession, folder: str) -> DataFrame:
    return wh.mart(spark, folder, "mart_time_sales")


def mart_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    return wh.mart(spark, folder, "mart_store_sales")


def mart_supplier_sales(spark: SparkSession, folder: str) -> DataFrame:
    return wh.mart(spark, folder, "mart_supplier_sales")


def mart_product_quality(spark: SparkSession, folder: str) -> DataFrame:
    return wh.mart(spark, folder, "mart_product_quality")


def global_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of every product-mart row by units, then revenue, over the whole mart."""
    m = wh.mart(spark, folder, "mart_product_sales", ranked=False).select(
        "product_id", "total_units_sold", "total_revenue")
    ranked = rank_whole_table(
        m, [("total_units_sold", "desc"), ("total_revenue", "desc")], "rank")
    return ranked.select("product_id", "rank")


# Load checks ---------------------------------------------------------------

def mart_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mart_row_counts(
        wh.marts_of(wh.star(spark, folder, stored=True), ranked=False))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    star = wh.star(spark, folder, stored=True)
    return reports.mart_reconciliation(star["fact_sales"], wh.marts_of(star, ranked=False))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    star = wh.star(spark, folder, stored=True)
    tables = {"mock_data": wh.staging(spark, folder)}
    tables.update({name: star[name] for name in (
        "dim_customer", "dim_seller", "dim_supplier", "dim_store", "dim_product", "dim_date",
        "fact_sales")})
    tables.update(wh.marts_of(star, MART_NAMES, ranked=False))
    return reports.table_counts(tables)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.preview_rows(wh.mart(spark, folder, "mart_product_quality"), "product_id", 5)


# Reports -------------------------------------------------------------------

def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(wh.mart(spark, folder, "mart_product_sales", ranked=False), 10)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_category(wh.mart(spark, folder, "mart_product_sales", ranked=False))


def product_rating_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_rating_reviews(wh.mart(spark, folder, "mart_product_sales", ranked=False))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(wh.mart(spark, folder, "mart_customer_sales", ranked=False), 10)


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customers_by_country(wh.mart(spark, folder, "mart_customer_sales", ranked=False))


def customer_avg_check(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_avg_check(wh.mart(spark, folder, "mart_customer_sales", ranked=False))


def sales_trends(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_trends(wh.mart(spark, folder, "mart_time_sales"))


def revenue_period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_period_comparison(wh.mart(spark, folder, "mart_time_sales"))


def monthly_avg_order(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_avg_order(wh.mart(spark, folder, "mart_time_sales"))


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_stores(wh.mart(spark, folder, "mart_store_sales", ranked=False), 5)


def sales_by_store_geography(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_store_geography(wh.mart(spark, folder, "mart_store_sales", ranked=False))


def store_avg_check(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_avg_check(wh.mart(spark, folder, "mart_store_sales", ranked=False))


def top_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_suppliers(wh.mart(spark, folder, "mart_supplier_sales", ranked=False), 5)


def supplier_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.supplier_avg_price(wh.mart(spark, folder, "mart_supplier_sales", ranked=False))


def sales_by_supplier_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_supplier_country(wh.mart(spark, folder, "mart_supplier_sales", ranked=False))


def rating_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_extremes(wh.mart(spark, folder, "mart_product_quality"), 10)


def rating_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_sales_correlation(wh.mart(spark, folder, "mart_product_quality"))


def most_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_reviewed_products(wh.mart(spark, folder, "mart_product_quality"), 10)


# Load quality --------------------------------------------------------------

def cast_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count values that fail to parse, and set the rows with such a key or amount aside."""
    typed = wh.typed(spark, folder)
    _written(spark, "quarantine", quality.quarantine_rows(typed))
    return quality.cast_audit(typed)


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dimension_conflicts(wh.typed(spark, folder))


def duplicate_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_sale_rows(wh.typed(spark, folder))


def null_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_key_report(wh.typed(spark, folder))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_rows_report(wh.typed(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.redelivered_files(wh.staging(spark, folder))


# Load and publish ----------------------------------------------------------

def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven star tables to a fresh folder; return the fact table as stored."""
    root = scratch_path(spark, "star")
    pipeline.load_star_schema(wh.typed(spark, folder), root)
    return pipeline.read_star(spark, root)["fact_sales"]


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema, then build and publish the six marts; one row count per mart."""
    root = scratch_path(spark, "star")
    pipeline.load_star_schema(wh.typed(spark, folder), root)
    return pipeline.build_marts(pipeline.read_star(spark, root), scratch_path(spark, "stores"))


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    return stores.publish_marts(wh.marts(spark, folder), scratch_path(spark, "stores"))


def columnar_refresh_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Product sales mart in the columnar store, NULL product ids dropped, read back."""
    target = scratch_path(spark, "columnar-mart_product_sales")
    stores.columnar_refresh(wh.mart(spark, folder, "mart_product_sales"), target,
                            "mart_product_sales", drop_null_key=True)
    return spark.read.parquet(target)


def _upsert_served(spark: SparkSession, folder: str, mart: str, served: str) -> DataFrame:
    target = scratch_path(spark, f"wide-column-{mart}")
    current = read_table(spark, folder, served)
    stores.wide_column_upsert(wh.mart(spark, folder, mart), mart, target, current=current)
    return spark.read.parquet(target)


def keyed_upsert_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The served product table after upserting the fresh product sales mart."""
    return _upsert_served(spark, folder, "mart_product_sales", "served_product_sales")


def customer_mart_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The served customer table after upserting the fresh customer sales mart."""
    return _upsert_served(spark, folder, "mart_customer_sales", "served_customer_sales")


def document_overwrite_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Product sales mart as a document collection, read back."""
    target = scratch_path(spark, "documents-mart_product_sales")
    docs = stores.document_overwrite(wh.mart(spark, folder, "mart_product_sales"), target)
    return stores.read_documents(spark, target, docs.schema)


def wide_column_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return stores.normalize_wide_column(wh.mart(spark, folder, "mart_customer_sales"))


def document_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return stores.normalize_document(wh.mart(spark, folder, "mart_time_sales"))


def served_stale_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Served products whose id no longer appears in the fresh product sales mart."""
    served = read_table(spark, folder, "served_product_sales")
    fresh = wh.mart(spark, folder, "mart_product_sales", ranked=False)
    return reports.stale_keys(served, fresh, "product_id", ["product_name", "total_revenue"])


# Analytics -------------------------------------------------------------------

def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    star = wh.star(spark, folder)
    return analytics.category_monthly_revenue(star["fact_sales"], star["dim_product"])


def store_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    star = wh.star(spark, folder)
    return analytics.store_monthly_revenue(star["fact_sales"], star["dim_store"])


def supplier_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    star = wh.star(spark, folder)
    return analytics.supplier_category_mix(
        star["fact_sales"], star["dim_product"], star["dim_supplier"])


def customer_spend_segments(spark: SparkSession, folder: str) -> DataFrame:
    star = wh.star(spark, folder)
    return analytics.customer_spend_segments(
        mart_plans.customer_totals(star["fact_sales"], star["dim_customer"]))


def seasonality_index(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.seasonality_index(wh.mart(spark, folder, "mart_time_sales"))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_month(wh.star(spark, folder)["fact_sales"])


def approx_sale_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_sale_amount_quantiles(wh.star(spark, folder)["fact_sales"])


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_top_products(wh.star(spark, folder)["fact_sales"])


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers clustered by spend, sale lines and average check (k-means, k = 4)."""
    star = wh.star(spark, folder)
    return modeling.customer_kmeans_segments(
        mart_plans.customer_totals(star["fact_sales"], star["dim_customer"]))


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue forecast for the twelve months after the last month with sales."""
    return modeling.monthly_revenue_forecast(wh.mart(spark, folder, "mart_time_sales"))


def customer_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    star = wh.star(spark, folder)
    return loyalty.customer_repeat_rate(star["fact_sales"], star["dim_customer"])


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.customer_cohort_retention(wh.star(spark, folder)["fact_sales"])


def product_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.product_price_drift(wh.typed(spark, folder))


def monthly_basket_value(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.monthly_basket_value(read_table(spark, folder, "receipt_lines"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.products_bought_together(read_table(spark, folder, "receipt_lines"))


def store_supplier_matching(spark: SparkSession, folder: str) -> DataFrame:
    star = wh.star(spark, folder)
    return matching.store_supplier_matching(star["dim_store"], star["dim_supplier"], star["fact_sales"])


def receipt_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """What each till line charged against the list price valid when it was paid."""
    return history.receipt_price_check(read_table(spark, folder, "receipt_lines"), dim_product_history(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each customer that they have not bought yet."""
    star = wh.star(spark, folder)
    return recommending.product_recommendations(star["fact_sales"], star["dim_product"])


def next_purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.purchase_sequences(read_table(spark, folder, "receipt_lines"))


def repaired_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table with recovered dates and amounts; what stays unreadable is written aside."""
    typed = wh.typed(spark, folder)
    _written(spark, "unreadable", repair.unreadable_rows(typed))
    return _written(spark, "repaired_sales", repair.repaired_sales(typed))


def anonymised_sales(spark: SparkSession, folder: str) -> DataFrame:
    star = wh.star(spark, folder)
    return _written(spark, "anonymised_sales", anonymity.anonymised_sales(
        star["fact_sales"], star["dim_customer"], star["dim_product"]))


# Incremental loads -----------------------------------------------------------

def resume_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star delivery by delivery into a fresh state folder; return the final fact."""
    star = load_by_delivery(wh.staging(spark, folder), scratch_path(spark, "star-by-delivery"))
    return star.fact_sales()
