"""Seven dirty sale rows and the marts they must give.

The rows are made up for the test: junk, fractional and overflowing numbers, an
impossible date, conflicting attributes of one id, NULL against '', an exact
repeat, tied ranks and half-even rounding both ways.
"""

from decimal import Decimal as D

import pytest

from staging_rows import staging_frame
from starmart.plans.star import star_tables
from starmart.plans.typed import typed_sales
from starmart.warehouse import marts_of


def _row(i, date, cust, country, seller, prod, name, cat, price, rating, qty, total, store, sup):
    return {
        "id": i, "sale_date": date, "sale_customer_id": cust, "customer_country": country,
        "sale_seller_id": seller, "sale_product_id": prod, "product_name": name,
        "product_category": cat, "product_price": price, "product_rating": rating,
        "sale_quantity": qty, "sale_total_price": total, "store_name": store,
        "supplier_name": sup,
    }


ROWS = [
    _row("1", "1/3/2021", "1", "China", "1", "1", "Cat Toy", "Toy", "10.00", "4.25", "2", "2.66", "A", "X"),
    _row("2", "01/03/2021", "1", "China", "1", "1", "Cat Toy", "Toy", "10.00", "4.25", "3", "2.67", "A", "X"),
    _row("3", "2/1/2021", "2", "Peru", "1", "2", "Dog Food", "Food", "40.00", "100.0", "5", "5.33", "B", "X"),
    _row("4", "2/30/2021", "3", "Chile", "2", "3", "Bird Cage", "Toy", "5.00", "1.5", "3.7", "1.005", None, "Y"),
    _row("4", "2/30/2021", "3", "Chile", "2", "3", "Bird Cage", "Toy", "5.00", "1.5", "3.7", "1.005", None, "Y"),
    _row("5", "2/1/2021", "x", "Peru", None, None, None, None, None, None, None, None, "", "Y"),
    _row("6", "2/2/2021", "2", "Spain", "2", "3", "Bird Cage", "Toy", "7.00", "1.5", "1", "0.02", "B", "Y"),
]


@pytest.fixture(scope="module")
def built(spark):
    star = star_tables(typed_sales(staging_frame(spark, ROWS)))
    return star, marts_of(star)


def test_star_counts(built):
    star, _ = built
    fact = star["fact_sales"].collect()
    assert len(fact) == 7
    assert len({r.sale_row_id for r in fact}) == 6
    assert star["dim_store"].count() == 3
    dates = {r.date_key: r for r in star["dim_date"].collect()}
    assert sorted(dates) == [20210103, 20210201, 20210202]
    assert dates[20210103].day_of_week == 1


def test_product_mart(built):
    _, marts = built
    rows = {r.product_id: r for r in marts["mart_product_sales"].collect()}
    expect = {
        1: ("Toy", D("4.3"), D("5.33"), 5, 2, 2, 1, D("7.37")),
        2: ("Food", None, D("5.33"), 5, 1, 2, 1, D("5.33")),
        3: ("Toy", D("1.5"), D("2.04"), 7, 3, 1, 2, D("7.37")),
        None: (None, None, None, None, 1, 3, 3, None),
    }
    got = {
        k: (r.product_category, r.product_rating, r.total_revenue, r.total_units_sold,
            r.sales_count, r.rank_by_units, r.rank_by_revenue, r.category_total_revenue)
        for k, r in rows.items()
    }
    assert got == expect


def test_customer_time_store_supplier_marts(built):
    _, marts = built
    cust = {(r.customer_id, r.customer_country): (r.total_spent, r.orders_count, r.avg_check)
            for r in marts["mart_customer_sales"].collect()}
    assert cust == {
        (1, "China"): (D("5.33"), 2, D("2.66")),
        (2, "Peru"): (D("5.35"), 2, D("2.68")),
        (3, "Chile"): (D("2.02"), 2, D("1.01")),
        (None, None): (None, 1, None),
    }
    time = {(r.year, r.month): (r.total_revenue, r.orders_count, r.avg_order_value)
            for r in marts["mart_time_sales"].collect()}
    assert time == {
        (2021, 1): (D("5.33"), 2, D("2.66")),
        (2021, 2): (D("5.35"), 3, D("1.78")),
        (None, None): (D("2.02"), 2, D("1.01")),
    }
    store = {r.store_key[:8]: (r.total_revenue, r.orders_count, r.avg_check)
             for r in marts["mart_store_sales"].collect()}
    assert store == {
        "c3dbad81": (D("5.33"), 2, D("2.66")),
        "ee3fc820": (D("5.35"), 2, D("2.68")),
        "dcc86096": (D("2.02"), 3, D("0.67")),
    }
    sup = {r.supplier_name: (r.total_revenue, r.orders_count, r.avg_product_price)
           for r in marts["mart_supplier_sales"].collect()}
    assert sup == {"X": (D("10.66"), 3, D("20.00")), "Y": (D("2.04"), 4, D("7.00"))}


def test_empty_store_key(built):
    star, _ = built
    keys = {r.store_key for r in star["dim_store"].collect()}
    assert "dcc86096e9804ddc96c4be0b541384d709b12d90e97d9df04f07697c8bc87805" in keys


def test_product_quality_equals_product_sales(built):
    _, marts = built
    a = marts["mart_product_quality"].selectExpr(
        "product_id", "product_name", "avg_rating", "product_reviews", "total_units_sold",
        "total_revenue")
    b = marts["mart_product_sales"].selectExpr(
        "product_id", "product_name", "product_rating", "product_reviews", "total_units_sold",
        "total_revenue")
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)
