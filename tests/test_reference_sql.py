"""Every job against its reference SQL on DuckDB, over the small and the odd tables."""

import decimal
import glob
import math
import os

import duckdb
import pytest

from starmart import jobs
from starmart.plans import analytics as analytics_sql
from starmart.plans import marts as mart_sql
from starmart.plans import quality as quality_sql
from starmart.plans import reports as report_sql
from starmart.plans import star as star_sql
from starmart.sinks import stores as sink_sql

PAIRS = {
    "dim_customer": star_sql.DIM_CUSTOMER_SQL,
    "dim_seller": star_sql.DIM_SELLER_SQL,
    "dim_supplier": star_sql.DIM_SUPPLIER_SQL,
    "dim_store": star_sql.DIM_STORE_SQL,
    "dim_product": star_sql.DIM_PRODUCT_SQL,
    "dim_date": star_sql.DIM_DATE_SQL,
    "fact_sales": star_sql.FACT_SALES_SQL,
    "mart_product_sales": mart_sql.MART_PRODUCT_SALES_SQL,
    "mart_customer_sales": mart_sql.MART_CUSTOMER_SALES_SQL,
    "mart_time_sales": mart_sql.MART_TIME_SALES_SQL,
    "mart_store_sales": mart_sql.MART_STORE_SALES_SQL,
    "mart_supplier_sales": mart_sql.MART_SUPPLIER_SALES_SQL,
    "mart_product_quality": mart_sql.MART_PRODUCT_QUALITY_SQL,
    "global_dense_rank": mart_sql.GLOBAL_DENSE_RANK_SQL,
    "mart_row_counts": report_sql.MART_ROW_COUNTS_SQL,
    "mart_reconciliation": report_sql.MART_RECONCILIATION_SQL,
    "table_counts": report_sql.TABLE_COUNTS_SQL,
    "preview_rows": report_sql.PREVIEW_ROWS_SQL,
    "top_products": report_sql.TOP_PRODUCTS_SQL,
    "revenue_by_category": report_sql.REVENUE_BY_CATEGORY_SQL,
    "product_rating_reviews": report_sql.PRODUCT_RATING_REVIEWS_SQL,
    "top_customers": report_sql.TOP_CUSTOMERS_SQL,
    "customers_by_country": report_sql.CUSTOMERS_BY_COUNTRY_SQL,
    "customer_avg_check": report_sql.CUSTOMER_AVG_CHECK_SQL,
    "sales_trends": report_sql.SALES_TRENDS_SQL,
    "revenue_period_comparison": report_sql.REVENUE_PERIOD_COMPARISON_SQL,
    "monthly_avg_order": report_sql.MONTHLY_AVG_ORDER_SQL,
    "top_stores": report_sql.TOP_STORES_SQL,
    "sales_by_store_geography": report_sql.SALES_BY_STORE_GEOGRAPHY_SQL,
    "store_avg_check": report_sql.STORE_AVG_CHECK_SQL,
    "top_suppliers": report_sql.TOP_SUPPLIERS_SQL,
    "supplier_avg_price": report_sql.SUPPLIER_AVG_PRICE_SQL,
    "sales_by_supplier_country": report_sql.SALES_BY_SUPPLIER_COUNTRY_SQL,
    "rating_extremes": report_sql.RATING_EXTREMES_SQL,
    "rating_sales_correlation": report_sql.RATING_SALES_CORRELATION_SQL,
    "most_reviewed_products": report_sql.MOST_REVIEWED_PRODUCTS_SQL,
    "cast_audit": quality_sql.CAST_AUDIT_SQL,
    "dimension_conflicts": quality_sql.DIMENSION_CONFLICTS_SQL,
    "duplicate_sale_rows": quality_sql.DUPLICATE_SALE_ROWS_SQL,
    "null_key_report": quality_sql.NULL_KEY_REPORT_SQL,
    "late_rows_report": quality_sql.LATE_ROWS_REPORT_SQL,
    "redelivered_files": quality_sql.REDELIVERED_FILES_SQL,
    "served_stale_keys": report_sql.SERVED_STALE_KEYS_SQL,
    "load_star_schema": star_sql.FACT_SALES_SQL,
    "columnar_refresh_sink": sink_sql.COLUMNAR_REFRESH_SINK_SQL,
    "keyed_upsert_sink": sink_sql.KEYED_UPSERT_SINK_SQL,
    "customer_mart_upsert": sink_sql.CUSTOMER_MART_UPSERT_SQL,
    "document_overwrite_sink": sink_sql.DOCUMENT_OVERWRITE_SINK_SQL,
    "wide_column_normalize": sink_sql.WIDE_COLUMN_NORMALIZE_SQL,
    "document_normalize": sink_sql.DOCUMENT_NORMALIZE_SQL,
    "publish_marts": sink_sql.PUBLISH_MARTS_SQL,
    "build_marts": sink_sql.BUILD_MARTS_SQL,
    "category_monthly_revenue": analytics_sql.CATEGORY_MONTHLY_REVENUE_SQL,
    "store_monthly_revenue": analytics_sql.STORE_MONTHLY_REVENUE_SQL,
    "supplier_category_mix": analytics_sql.SUPPLIER_CATEGORY_MIX_SQL,
    "customer_spend_segments": analytics_sql.CUSTOMER_SPEND_SEGMENTS_SQL,
    "seasonality_index": analytics_sql.SEASONALITY_INDEX_SQL,
}
FOLDERS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _sorted(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables in {folder}")
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return folder, con


@pytest.mark.parametrize("name", list(PAIRS))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    got = _sorted(getattr(jobs, name)(spark, folder).collect())
    want = _sorted(con.execute(PAIRS[name]).fetchall())
    assert got == want
