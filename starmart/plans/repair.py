"""Sale dates and amounts read a second time, where the usual reading gives nothing.

The second reading knows other ways to write the same value: white space around it, a date
as year-month-day, a dollar sign, commas between thousands and a decimal comma.  Values that the usual
reading gives never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import date_key
from starmart.functions.parsing import parse_date, parse_decimal
from starmart.plans import star
from starmart.schemas import STAR_TABLES, conform


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")


def second_date(text: Column) -> Column:
    """A date as month/day/year or year-month-day, with a year of four digits."""
    return parse_date(F.regexp_replace(_trimmed(text), r"^(\d{4})-(\d{1,2})-(\d{1,2})\z", "$2/$3/$1"))


def second_amount(text: Column) -> Column:
    """An amount with a dollar sign, commas between thousands, or a comma for the decimal point."""
    bare = F.regexp_replace(_trimmed(text), r"^(?:\$([+-]?)|([+-]?)\$)", "$1$2")
    thousands = bare.rlike(r"^[+-]?\d{1,3}(,\d{3})+(\.\d*)?\z")
    point = F.regexp_replace(bare, r"^([^,.]*),(\d{1,2})\z", "$1.$2")
    return parse_decimal(F.when(thousands, F.replace(bare, F.lit(","), F.lit(""))).otherwise(point), 12, 2)


def _second_reading(typed: DataFrame) -> DataFrame:
    date, amount = F.col("sale_date_dt"), F.col("sale_total_price_dec")
    return typed.withColumns({
        "second_date": F.when(date.isNull(), second_date(F.col("sale_date"))),
        "second_amount": F.when(amount.isNull(), second_amount(F.col("sale_total_price")))})


def repaired_sales(typed: DataFrame) -> DataFrame:
    """The fact table with recovered dates and amounts, and which of them were recovered."""
    rows = _second_reading(typed)
    fact = star.fact_sales(rows, "second_date", "second_amount")
    return conform(fact.withColumns({
        "date_key": F.coalesce("date_key", date_key(F.col("second_date"))),
        "total_price": F.coalesce("total_price", "second_amount"),
        "date_repaired": F.col("second_date").isNotNull(), "price_repaired": F.col("second_amount").isNotNull()}),
        [*STAR_TABLES["fact_sales"], ("date_repaired", "boolean"), ("price_repaired", "boolean")])


def unreadable_rows(typed: DataFrame) -> DataFrame:
    """Rows whose date or amount is there but stays unreadable, with both as they were delivered."""
    def lost(text: str, first: str, second: str) -> Column:
        return (_trimmed(F.col(text)) != "") & F.col(first).isNull() & F.col(second).isNull()

    return _second_reading(typed).where(
        lost("sale_date", "sale_date_dt", "second_date")
        | lost("sale_total_price", "sale_total_price_dec", "second_amount")
    ).select("source_file", "loaded_at", "id", "sale_row_id", "sale_date", "sale_total_price")
