"""Deterministic keys and calendar parts.

Stores and suppliers have no id in the source, so they are keyed by a SHA-256
of their identifying text; a sale line is keyed by a SHA-256 of its raw text.
Fields are joined with two pipes after replacing NULL by the empty string, so
NULL and ``''`` give the same key and each field keeps its position.  Keys are
case- and space-sensitive and never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"

# Identifying fields of a store, in hashing order.
STORE_KEY_FIELDS = (
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
)
# Identifying fields of a supplier, in hashing order (contact and address are not part of it).
SUPPLIER_KEY_FIELDS = (
    "supplier_name", "supplier_email", "supplier_phone", "supplier_city", "supplier_country",
)
# Fields of a sale line, in hashing order; store_key and supplier_key are the derived keys.
SALE_ROW_FIELDS = (
    "id", "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id",
    "store_key", "supplier_key", "sale_quantity", "sale_total_price",
)


def null_safe_concat(*cols: Column) -> Column:
    """Join text fields with ``||``, NULL counting as ``''``."""
    return F.concat_ws(SEPARATOR, *[F.coalesce(c, F.lit("")) for c in cols])


def hash_key(*cols: Column) -> Column:
    """Lower-case hex SHA-256 of :func:`null_safe_concat` of the fields."""
    return F.sha2(null_safe_concat(*cols), 256)


def store_key() -> Column:
    return hash_key(*[F.col(c) for c in STORE_KEY_FIELDS])


def supplier_key() -> Column:
    return hash_key(*[F.col(c) for c in SUPPLIER_KEY_FIELDS])


def sale_row_id() -> Column:
    """Key of a sale line; needs ``store_key`` and ``supplier_key`` already present."""
    return hash_key(*[F.col(c) for c in SALE_ROW_FIELDS])


def date_key(d: Column) -> Column:
    """Date to the integer ``yyyymmdd``."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_parts(d: Column) -> dict[str, Column]:
    """Day of month, month, year, quarter and weekday (1 = Sunday ... 7 = Saturday)."""
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
        "quarter": F.quarter(d),
        "day_of_week": F.dayofweek(d),
    }


def year_of_key(key: Column) -> Column:
    """Year of a ``yyyymmdd`` date key."""
    return (key / 10000).cast("int")


def month_of_key(key: Column) -> Column:
    """Month of a ``yyyymmdd`` date key."""
    return (F.floor(key / 100) % 100).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
