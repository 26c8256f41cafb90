"""Product versions, redelivered files, baskets and matched businesses, worked out by hand; all rows are made up."""

import datetime as dt
from decimal import Decimal

from starmart.plans import baskets, history, matching, star
from starmart.plans.quality import quarantine_rows
from starmart.plans.typed import typed_sales

from staging_rows import staging_frame

DAYS = [dt.datetime(2021, 3, day) for day in range(1, 6)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_returning_value_is_a_new_version(spark):
    prices = ["5", "5.00", "6", "5", None]
    rows = [{"sale_product_id": "1", "product_price": p, "loaded_at": day} for p, day in zip(prices, DAYS)]
    rows += [rows[0], {"sale_product_id": "x", "loaded_at": DAYS[0]}]
    found = history.dim_product_history(typed_sales(staging_frame(spark, rows))).select(
        "price", "valid_from", "valid_to", "is_current").orderBy("valid_from").collect()
    assert [tuple(r) for r in found] == [
        (Decimal("5.00"), DAYS[0], DAYS[2], False), (Decimal("6.00"), DAYS[2], DAYS[3], False),
        (Decimal("5.00"), DAYS[3], DAYS[4], False), (None, DAYS[4], None, True)]


def test_later_delivery_replaces_the_whole_file(spark):
    rows = [{"sale_total_price": p, "source_file": file, "loaded_at": day} for p, file, day in [
        ("1", "a", DAYS[0]), ("2", "a", DAYS[0]), ("3", "a", DAYS[1]), ("3", "a", DAYS[1]),
        ("4", "A", DAYS[0]), ("5", None, DAYS[0])]]
    out = history.replace_redelivered_files(typed_sales(staging_frame(spark, rows)))
    assert _rows(out.select("source_file", out.total_price.cast("int"))) == [
        ("A", 4), ("a", 3), ("a", 3), (None, 5)]


def test_pairs_on_enough_receipts(spark):
    lines = spark.createDataFrame(
        [(1, 10), (1, 10), (1, 20), (2, 10), (2, 20), (3, 10), (3, 30), (4, None), (5, 20), (6, 40)],
        "receipt_id long, product_id long")
    assert _rows(baskets.products_bought_together(lines, 2)) == [(10, 20, 2, 3, 3, 2 / 3, 2 / 3, 10 / 9)]
    assert _rows(baskets.products_bought_together(lines.limit(0))) == []


def test_businesses_are_linked_through_chains(spark):
    rows = [{"store_name": name, "store_email": email, "store_phone": phone, "sale_total_price": "2"}
            for name, email, phone in [
                ("a", " X@y ", None), ("b", "x@Y", "(1) 2-3"), ("c", "", "123"), ("d", "", "-"), ("e", None, "-")]]
    tables = star.star_tables(typed_sales(staging_frame(spark, rows)))
    names = {r.store_key: r.name for r in tables["dim_store"].collect()}
    found = [r for r in matching.store_supplier_matching(
        tables["dim_store"], tables["dim_supplier"], tables["fact_sales"]).collect() if r.kind == "store"]
    chain = min(key for key, name in names.items() if name in "abc")
    assert {names[r.record_key]: (r.business_key, r.records, r.total_revenue) for r in found} == {
        name: (chain, 3, Decimal("6.00")) if name in "abc" else (key, 1, Decimal("2.00"))
        for key, name in names.items()}


def test_quarantine_takes_empty_text(spark):
    rows = [{"sale_total_price": p, "sale_customer_id": "1"} for p in ("", "x", "1", None)]
    assert _rows(quarantine_rows(typed_sales(staging_frame(spark, rows))).select("sale_total_price")) == [("",), ("x",)]
