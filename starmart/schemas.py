"""Column names and declared types of every table the warehouse reads or writes.

The staging table is the flat export of the shop system: one sale line per row,
fifty nullable text columns, plus two lineage columns added by the loader.  The
star schema and the marts have fixed column orders and types; every builder ends
with :func:`conform`, so a table's schema never depends on how Spark happened to
derive intermediate types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fifty staging columns, in the staging table's declared order.
RAW_COLUMNS: tuple[str, ...] = (
    "id",
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
    "product_name", "product_category", "product_price", "product_quantity",
    "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id",
    "sale_quantity", "sale_total_price",
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
    "pet_category",
    "product_weight", "product_color", "product_size", "product_brand", "product_material",
    "product_description", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date",
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Lineage columns: the delivery file a row came from and when it was loaded.
LINEAGE_COLUMNS: tuple[str, ...] = ("source_file", "loaded_at")

STAGING_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [T.StructField("source_file", T.StringType(), True),
       T.StructField("loaded_at", T.TimestampType(), True)]
)


def spec(text: str) -> list[tuple[str, str]]:
    """Parse ``"a int, b string"`` into ``[("a", "int"), ("b", "string")]``."""
    out = []
    depth = 0
    token = ""
    for ch in text:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(token)
            token = ""
        else:
            token += ch
    out.append(token)
    pairs = []
    for item in out:
        name, dtype = item.strip().split(None, 1)
        pairs.append((name, dtype.strip()))
    return pairs


STAR_TABLES: dict[str, list[tuple[str, str]]] = {
    "dim_customer": spec(
        "customer_id int, first_name string, last_name string, age int, email string, "
        "country string, postal_code string, pet_type string, pet_name string, pet_breed string"),
    "dim_seller": spec(
        "seller_id int, first_name string, last_name string, email string, country string, "
        "postal_code string"),
    "dim_supplier": spec(
        "supplier_key string, name string, contact string, email string, phone string, "
        "address string, city string, country string"),
    "dim_store": spec(
        "store_key string, name string, location string, city string, state string, "
        "country string, phone string, email string"),
    "dim_product": spec(
        "product_id int, name string, category string, pet_category string, "
        "price decimal(12,2), quantity_in_stock int, weight decimal(12,2), color string, "
        "size string, brand string, material string, description string, "
        "rating decimal(3,1), reviews int, release_date date, expiry_date date, "
        "supplier_key string"),
    "dim_date": spec(
        "date_key int, full_date date, day int, month int, year int, quarter int, "
        "day_of_week int"),
    "fact_sales": spec(
        "sale_row_id string, customer_id int, seller_id int, product_id int, "
        "store_key string, supplier_key string, date_key int, sale_quantity int, "
        "total_price decimal(12,2)"),
}

# Key column(s) of each star table; the fact table has none.
STAR_KEYS: dict[str, tuple[str, ...]] = {
    "dim_customer": ("customer_id",),
    "dim_seller": ("seller_id",),
    "dim_supplier": ("supplier_key",),
    "dim_store": ("store_key",),
    "dim_product": ("product_id",),
    "dim_date": ("date_key",),
    "fact_sales": (),
}

MART_TABLES: dict[str, list[tuple[str, str]]] = {
    "mart_product_sales": spec(
        "product_id int, product_name string, product_category string, "
        "total_revenue decimal(22,2), total_units_sold bigint, sales_count bigint, "
        "product_rating decimal(3,1), product_reviews int, rank_by_units int, "
        "rank_by_revenue int, category_total_revenue decimal(32,2)"),
    "mart_customer_sales": spec(
        "customer_id int, customer_country string, total_spent decimal(22,2), "
        "orders_count bigint, avg_check decimal(23,2), rank_by_total_spent int"),
    "mart_time_sales": spec(
        "year int, month int, total_revenue decimal(22,2), orders_count bigint, "
        "avg_order_value decimal(23,2)"),
    "mart_store_sales": spec(
        "store_key string, store_name string, store_city string, store_country string, "
        "total_revenue decimal(22,2), orders_count bigint, avg_check decimal(23,2), "
        "rank_by_revenue int"),
    "mart_supplier_sales": spec(
        "supplier_key string, supplier_name string, supplier_country string, "
        "total_revenue decimal(22,2), orders_count bigint, avg_product_price decimal(13,2), "
        "rank_by_revenue int"),
    "mart_product_quality": spec(
        "product_id int, product_name string, avg_rating decimal(3,1), product_reviews int, "
        "total_units_sold bigint, total_revenue decimal(22,2)"),
}

MART_NAMES: tuple[str, ...] = tuple(MART_TABLES)

# Serving keys of each mart: the sort order of the columnar copy and the
# primary key of the wide-column copy (partition key first).
SERVING_SORT: dict[str, tuple[str, ...]] = {
    "mart_product_sales": ("product_category", "product_id"),
    "mart_customer_sales": ("customer_country", "customer_id"),
    "mart_time_sales": ("year", "month"),
    "mart_store_sales": ("store_country", "store_city", "store_key"),
    "mart_supplier_sales": ("supplier_country", "supplier_key"),
    "mart_product_quality": ("product_id",),
}
SERVING_KEY: dict[str, tuple[str, ...]] = {
    "mart_product_sales": ("product_id",),
    "mart_customer_sales": ("customer_id",),
    "mart_time_sales": ("year", "month"),
    "mart_store_sales": ("store_key",),
    "mart_supplier_sales": ("supplier_key",),
    "mart_product_quality": ("product_id",),
}

# Column of each mart that holds revenue, and the one that counts sale lines.
MART_REVENUE_COLUMN: dict[str, str] = {
    "mart_product_sales": "total_revenue",
    "mart_customer_sales": "total_spent",
    "mart_time_sales": "total_revenue",
    "mart_store_sales": "total_revenue",
    "mart_supplier_sales": "total_revenue",
    "mart_product_quality": "total_revenue",
}
MART_LINES_COLUMN: dict[str, str | None] = {
    "mart_product_sales": "sales_count",
    "mart_customer_sales": "orders_count",
    "mart_time_sales": "orders_count",
    "mart_store_sales": "orders_count",
    "mart_supplier_sales": "orders_count",
    "mart_product_quality": None,
}


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def _parse_type(text: str) -> T.DataType:
    """A declared type name (``int``, ``decimal(12,2)``, ...) as a Spark type."""
    t = text.strip().lower()
    if t in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[t]
    if t.startswith("decimal(") and t.endswith(")"):
        precision, scale = (int(x) for x in t[len("decimal("):-1].split(","))
        return T.DecimalType(precision, scale)
    raise ValueError(f"unsupported declared type {text!r}")


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` in order, cast to their declared types.

    Columns that already have their declared type are selected as they are, so
    the plan carries no no-op casts; a frame that already conforms is returned
    unchanged.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    wanted = [(name, _parse_type(dtype) if isinstance(dtype, str) else dtype)
              for name, dtype in columns]
    if [f.name for f in df.schema.fields] == [n for n, _ in wanted] and all(
            have[n] == t for n, t in wanted):
        return df
    return df.select(*[
        F.col(name) if have.get(name) == dtype else F.col(name).cast(dtype).alias(name)
        for name, dtype in wanted])


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """Declared columns as a Spark struct type."""
    return T.StructType([T.StructField(n, _parse_type(t)) for n, t in columns])


def ddl(columns: list[tuple[str, str]]) -> str:
    """Declared columns as a DDL schema string, as accepted by ``spark.read.schema``."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)


def columns_of(columns: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in columns]


def col_list(names) -> list[Column]:
    return [F.col(n) for n in names]
