"""Lenient parsing of staging text: never raises, junk becomes NULL."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from starmart.functions.parsing import parse_date, parse_decimal, parse_int

INT_CASES = [
    ("12", 12), (" 12", 12), ("12 ", 12), ("+7", 7), ("-3", -3), ("3.7", 3), ("-3.7", -3),
    (".", 0), ("5.", 5), (".9", 0), ("x", None), ("n/a", None), ("", None), ("  ", None),
    (None, None), ("2147483647", 2147483647), ("2147483648", None), ("99999999999", None),
    ("1e2", None), ("1,5", None), ("\t4\n", 4),
]
DEC_CASES = [
    ("2.66", D("2.66")), ("1.005", D("1.01")), ("-4.50", D("-4.50")), ("$5.00", None),
    ("5,00", None), ("1e2", D("100.00")), ("12345678901.00", None), (" 3.10 ", D("3.10")),
    (None, None), ("", None), ("abc", None),
]
DATE_CASES = [
    ("1/3/2021", dt.date(2021, 1, 3)), ("01/03/2021", dt.date(2021, 1, 3)),
    ("2/30/2021", None), ("2021-03-04", None), (" 3/4/2021", None), ("", None), (None, None),
    ("12/31/2024", dt.date(2024, 12, 31)),
]


def _run(spark, cases, expr):
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_parse_int(spark):
    assert _run(spark, INT_CASES, parse_int) == [e for _, e in INT_CASES]


def test_parse_decimal(spark):
    assert _run(spark, DEC_CASES, lambda c: parse_decimal(c, 12, 2)) == [e for _, e in DEC_CASES]


def test_parse_rating_out_of_range(spark):
    cases = [("4.25", D("4.3")), ("100.0", None), ("1.5", D("1.5"))]
    assert _run(spark, cases, lambda c: parse_decimal(c, 3, 1)) == [e for _, e in cases]


def test_parse_date(spark):
    assert _run(spark, DATE_CASES, parse_date) == [e for _, e in DATE_CASES]
