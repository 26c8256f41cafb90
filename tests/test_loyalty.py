"""Loyalty, price and basket reports against answers worked out by hand; all rows are made up."""

import datetime as dt
from decimal import Decimal

from starmart.plans import loyalty
from starmart.plans.typed import typed_sales

from staging_rows import staging_frame


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repeat_rate_and_retention(spark):
    fact = spark.createDataFrame(
        [(1, 20201231), (1, 20210101), (1, 20210101), (2, 20210105), (2, 20210130), (3, None), (None, 20210101)],
        "customer_id int, date_key int")
    customers = spark.createDataFrame([(1, "Peru"), (2, "Peru"), (3, None)], "customer_id int, country string")
    assert _rows(loyalty.customer_repeat_rate(fact, customers)) == [("Peru", 2, 1, 0.5), (None, 1, 0, 0.0)]
    assert _rows(loyalty.customer_cohort_retention(fact)) == [
        (2020, 12, 0, 1, 1, 1.0), (2020, 12, 1, 1, 1, 1.0), (2021, 1, 0, 1, 1, 1.0)]


def test_price_drift_counts_deliveries(spark):
    rows = [{"sale_product_id": p, "product_price": price, "source_file": file} for p, price, file in [
        ("1", "5", "a"), ("1", "5.00", "a"), ("1", "7.5", "a"), ("1", "5", "b"), ("2", "3", "a"), ("2", "x", "b")]]
    assert _rows(loyalty.product_price_drift(typed_sales(staging_frame(spark, rows)))) == [
        (1, Decimal("5.00"), Decimal("7.50"), 2, 1)]


def test_basket_value_by_month_of_first_line(spark):
    utc = dt.timezone.utc
    lines = spark.createDataFrame([
        (1, dt.datetime(2021, 1, 31, 23, 59, tzinfo=utc), Decimal("4.00")),
        (1, dt.datetime(2021, 2, 1, 0, 1, tzinfo=utc), Decimal("-1.00")),
        (2, dt.datetime(2021, 1, 2, tzinfo=utc), None)], "receipt_id long, sold_at timestamp, amount decimal(12,2)")
    assert _rows(loyalty.monthly_basket_value(lines)) == [(2021, 1, 2, 3, Decimal("3.00"), Decimal("1.50"))]
