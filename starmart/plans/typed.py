"""Typed sale rows: the staging table plus parsed values and deterministic keys.

Every staging row is kept, none is changed.  Fifteen parsed columns are added,
suffixed ``_int``, ``_dec`` and ``_dt``, and three SHA-256 keys: ``store_key``,
``supplier_key`` and ``sale_row_id``.  The result is a lazy projection; Catalyst
prunes whatever a downstream table does not read (a fact-only plan never hashes
supplier contact fields it does not need, and so on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.functions.parsing import parse_date, parse_decimal, parse_int

# Staging columns parsed as 32-bit integers.
INT_COLUMNS = (
    "id", "customer_age", "product_quantity", "sale_customer_id", "sale_seller_id",
    "sale_product_id", "sale_quantity", "product_reviews",
)
# Staging columns parsed as decimals, with (precision, scale).
DECIMAL_COLUMNS = {
    "product_price": (12, 2),
    "sale_total_price": (12, 2),
    "product_weight": (12, 2),
    "product_rating": (3, 1),
}
# Staging columns parsed as M/d/yyyy dates.
DATE_COLUMNS = ("sale_date", "product_release_date", "product_expiry_date")


def parsed_columns() -> dict[str, tuple[str, str]]:
    """Parsed column name -> (staging column, parsed type), in audit order."""
    out: dict[str, tuple[str, str]] = {}
    for c in INT_COLUMNS:
        out[f"{c}_int"] = (c, "int")
    for c, (p, s) in DECIMAL_COLUMNS.items():
        out[f"{c}_dec"] = (c, f"decimal({p},{s})")
    for c in DATE_COLUMNS:
        out[f"{c}_dt"] = (c, "date")
    return out


def typed_sales(staging: DataFrame) -> DataFrame:
    """Staging rows with parsed values, ``store_key``, ``supplier_key`` and ``sale_row_id``."""
    parsed = {}
    for c in INT_COLUMNS:
        parsed[f"{c}_int"] = parse_int(F.col(c))
    for c, (p, s) in DECIMAL_COLUMNS.items():
        parsed[f"{c}_dec"] = parse_decimal(F.col(c), p, s)
    for c in DATE_COLUMNS:
        parsed[f"{c}_dt"] = parse_date(F.col(c))
    parsed["store_key"] = keys.store_key()
    parsed["supplier_key"] = keys.supplier_key()
    return staging.withColumns(parsed).withColumn("sale_row_id", keys.sale_row_id())
