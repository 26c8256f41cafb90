"""Recovered dates and amounts, and sales without personal data."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from starmart.plans import anonymity, repair
from starmart.plans.typed import typed_sales

from staging_rows import staging_frame


def test_second_readings(spark):
    """Made-up texts with what a second reading makes of them; None where it gives nothing."""
    amounts = {"$12.50": "12.50", "-$3": "-3.00", "$-3": "-3.00", "$$3": None, "1,234.50": "1234.50", "1,234": "1234.00",
               "12,50": "12.50", "12,5": "12.50", "1,23,4": None, "1.234,50": None, " 7 \n": "7.00", "n/a": None, "": None,
               "99999999999": None, "$1,234,567.89": "1234567.89", None: None}
    dates = {"2021-03-04": dt.date(2021, 3, 4), "2021-3-4": dt.date(2021, 3, 4), " 3/4/2021": dt.date(2021, 3, 4),
             "2021-02-30": None, "21-3-4": None, "x": None, None: None}
    table = spark.createDataFrame([(a,) for a in amounts], "t string").select("t", repair.second_amount(repair.F.col("t")))
    assert dict(map(tuple, table.collect())) == {a: v and Decimal(v) for a, v in amounts.items()}
    table = spark.createDataFrame([(d,) for d in dates], "t string").select("t", repair.second_date(repair.F.col("t")))
    assert dict(map(tuple, table.collect())) == dates


def test_repaired_rows_keep_what_was_readable(spark):
    typed = typed_sales(staging_frame(spark, [
        {"sale_date": "3/4/2021", "sale_total_price": "5.00"}, {"sale_date": "2021-03-05", "sale_total_price": "$6"},
        {"sale_date": "soon", "sale_total_price": " "}]))
    rows = {(r.date_key, r.total_price, r.date_repaired, r.price_repaired) for r in repair.repaired_sales(typed).collect()}
    assert rows == {(20210304, Decimal("5.00"), False, False), (20210305, Decimal("6.00"), True, True),
                    (None, None, False, False)}
    assert [r.sale_date for r in repair.unreadable_rows(typed).collect()] == ["soon"]


def test_no_small_group_of_buyers_remains(spark):
    people = [(i, "Peru", 30 + i % 10, "cat") for i in range(12)]
    people += [(100 + i, "Peru", 35, "dog") for i in range(4)] + [(200 + i, "Peru", 38, "fish") for i in range(6)]
    people += [(300 + i, "Chile", 20 + 10 * (i % 4), None) for i in range(11)] + [(400, "Malta", None, "cat")]
    customers = spark.createDataFrame(people, "customer_id int, country string, age int, pet_type string")
    got = {r.customer_id: (r.country, r.age_band, r.pet_type) for r in anonymity.coarsened_customers(customers).collect()}
    assert Counter(got.values()) == {("Peru", 30, "cat"): 12, ("Peru", 30, None): 10, ("Chile", None, None): 11,
                                     (None, None, None): 1}
    assert len(got) == len(people)
