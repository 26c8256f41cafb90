"""Star schema: six dimensions and the sales fact, built from typed sale rows.

Each dimension keeps one row per key.  When rows of a key disagree, the
survivor is the key's row with the earliest sale date (undated rows last), then
the smallest ``sale_row_id``, then the smallest output values in column order.
Customer, seller and product keys are the parsed ids (rows whose id does not
parse are left out); store and supplier keys are hashes and never NULL.

The fact table is a projection: one row per staging row, repeats kept, no
shuffle.  ``dim_date`` lists only dates that occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import calendar_parts, date_key
from starmart.operators.survivor import earliest_first, keep_survivor
from starmart.schemas import STAR_TABLES, conform

# For each dimension: the key (output name, typed column) and the attributes
# (output name, typed column), in output column order.
DIMENSIONS: dict[str, dict] = {
    "dim_customer": {
        "key": ("customer_id", "sale_customer_id_int"),
        "attributes": [
            ("first_name", "customer_first_name"), ("last_name", "customer_last_name"),
            ("age", "customer_age_int"), ("email", "customer_email"),
            ("country", "customer_country"), ("postal_code", "customer_postal_code"),
            ("pet_type", "customer_pet_type"), ("pet_name", "customer_pet_name"),
            ("pet_breed", "customer_pet_breed"),
        ],
    },
    "dim_seller": {
        "key": ("seller_id", "sale_seller_id_int"),
        "attributes": [
            ("first_name", "seller_first_name"), ("last_name", "seller_last_name"),
            ("email", "seller_email"), ("country", "seller_country"),
            ("postal_code", "seller_postal_code"),
        ],
    },
    "dim_supplier": {
        "key": ("supplier_key", "supplier_key"),
        "attributes": [
            ("name", "supplier_name"), ("contact", "supplier_contact"),
            ("email", "supplier_email"), ("phone", "supplier_phone"),
            ("address", "supplier_address"), ("city", "supplier_city"),
            ("country", "supplier_country"),
        ],
    },
    "dim_store": {
        "key": ("store_key", "store_key"),
        "attributes": [
            ("name", "store_name"), ("location", "store_location"), ("city", "store_city"),
            ("state", "store_state"), ("country", "store_country"), ("phone", "store_phone"),
            ("email", "store_email"),
        ],
    },
    "dim_product": {
        "key": ("product_id", "sale_product_id_int"),
        "attributes": [
            ("name", "product_name"), ("category", "product_category"),
            ("pet_category", "pet_category"), ("price", "product_price_dec"),
            ("quantity_in_stock", "product_quantity_int"), ("weight", "product_weight_dec"),
            ("color", "product_color"), ("size", "product_size"), ("brand", "product_brand"),
            ("material", "product_material"), ("description", "product_description"),
            ("rating", "product_rating_dec"), ("reviews", "product_reviews_int"),
            ("release_date", "product_release_date_dt"),
            ("expiry_date", "product_expiry_date_dt"), ("supplier_key", "supplier_key"),
        ],
    },
}

DIMENSION_NAMES = ("dim_customer", "dim_seller", "dim_supplier", "dim_store", "dim_product")
STAR_TABLE_NAMES = (*DIMENSION_NAMES, "dim_date", "fact_sales")

# Survivor ordering fields carried next to a dimension's attributes.
ORDER_DATE = "_sale_date"
ORDER_ROW = "_sale_row_id"


def source_columns(typed: DataFrame) -> DataFrame:
    """The columns of typed sale rows that the star tables are made of."""
    used = {source for spec in DIMENSIONS.values() for _, source in (spec["key"], *spec["attributes"])}
    used |= {"sale_row_id", "sale_date_dt", "sale_quantity_int", "sale_total_price_dec"}
    return typed.select(*(c for c in typed.columns if c in used))


def dimension_candidates(typed: DataFrame, name: str, *carried: str) -> DataFrame:
    """Rows of one dimension before survivor selection: key, attributes, ordering and ``carried`` fields."""
    spec = DIMENSIONS[name]
    key_out, key_in = spec["key"]
    cols = [F.col(key_in).alias(key_out)]
    cols += [F.col(src).alias(out) for out, src in spec["attributes"]]
    cols += [F.col("sale_date_dt").alias(ORDER_DATE), F.col("sale_row_id").alias(ORDER_ROW)]
    return typed.select(*cols, *carried).where(F.col(key_out).isNotNull())


def select_survivors(candidates: DataFrame, name: str, keep_order: bool = False) -> DataFrame:
    """One survivor row per key of dimension ``name`` from its candidate rows."""
    spec = DIMENSIONS[name]
    key_out = spec["key"][0]
    values = [out for out, _ in spec["attributes"]]
    if keep_order:
        values = values + [ORDER_DATE, ORDER_ROW]
    out = keep_survivor(candidates, [key_out], earliest_first(ORDER_DATE, ORDER_ROW), values)
    if keep_order:
        return out
    return conform(out, STAR_TABLES[name])


def dimension(typed: DataFrame, name: str) -> DataFrame:
    """Dimension table ``name`` (one of :data:`DIMENSION_NAMES`)."""
    return select_survivors(dimension_candidates(typed, name), name)


def dim_customer(typed: DataFrame) -> DataFrame:
    return dimension(typed, "dim_customer")


def dim_seller(typed: DataFrame) -> DataFrame:
    return dimension(typed, "dim_seller")


def dim_supplier(typed: DataFrame) -> DataFrame:
    return dimension(typed, "dim_supplier")


def dim_store(typed: DataFrame) -> DataFrame:
    return dimension(typed, "dim_store")


def dim_product(typed: DataFrame) -> DataFrame:
    return dimension(typed, "dim_product")


def dim_date(typed: DataFrame) -> DataFrame:
    """One row per distinct parsed sale date, with its key and calendar parts."""
    dates = typed.select(F.col("sale_date_dt").alias("full_date")).where(
        F.col("full_date").isNotNull()).distinct()
    d = F.col("full_date")
    return conform(
        dates.withColumns({"date_key": date_key(d), **calendar_parts(d)}),
        STAR_TABLES["dim_date"])


def fact_sales(typed: DataFrame, *carried: str) -> DataFrame:
    """One row per staging row: ``carried`` columns, sale key, six foreign keys, quantity and paid amount."""
    return conform(
        typed.select(
            *carried,
            "sale_row_id",
            F.col("sale_customer_id_int").alias("customer_id"),
            F.col("sale_seller_id_int").alias("seller_id"),
            F.col("sale_product_id_int").alias("product_id"),
            "store_key",
            "supplier_key",
            date_key(F.col("sale_date_dt")).alias("date_key"),
            F.col("sale_quantity_int").alias("sale_quantity"),
            F.col("sale_total_price_dec").alias("total_price"),
        ),
        [*((c, typed.schema[c].dataType) for c in carried), *STAR_TABLES["fact_sales"]])


def star_table(typed: DataFrame, name: str) -> DataFrame:
    """One star table by name."""
    if name in DIMENSIONS:
        return dimension(typed, name)
    if name == "dim_date":
        return dim_date(typed)
    if name == "fact_sales":
        return fact_sales(typed)
    raise KeyError(name)


def star_tables(typed: DataFrame) -> dict[str, DataFrame]:
    """All seven star tables, lazily, keyed by table name."""
    out = {name: dimension(typed, name) for name in DIMENSION_NAMES}
    out["dim_date"] = dim_date(typed)
    out["fact_sales"] = fact_sales(typed)
    return out


# Reference SQL (DuckDB) ------------------------------------------------------
# The same tables written as plain SQL over the staging view ``mock_data``:
# survivors by ``row_number()`` over the full sort order instead of a ``min``
# aggregate.  Tests run these on DuckDB and compare with the Spark builders.

def _dimension_cte(name: str) -> str:
    spec = DIMENSIONS[name]
    key_out, key_in = spec["key"]
    attrs = [(out, src) for out, src in spec["attributes"]]
    picked = ", ".join(f"{src} AS {out}" for out, src in attrs)
    order = ", ".join(
        ["sale_date_dt ASC NULLS LAST", "sale_row_id ASC"]
        + [f"{src} ASC NULLS FIRST" for _, src in attrs])
    casts = ", ".join(f"CAST({c} AS {_duck(t)}) AS {c}" for c, t in STAR_TABLES[name])
    return (
        f"{name} AS (SELECT {casts} FROM (SELECT {key_in} AS {key_out}, {picked}, "
        f"row_number() OVER (PARTITION BY {key_in} ORDER BY {order}) AS _rn "
        f"FROM typed WHERE {key_in} IS NOT NULL) WHERE _rn = 1)"
    )


def _duck(spark_type: str) -> str:
    """DuckDB spelling of a declared column type."""
    t = spark_type.lower()
    return {"string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "date": "DATE",
            "double": "DOUBLE", "boolean": "BOOLEAN", "timestamp": "TIMESTAMP"}.get(
        t, t.upper())


DIM_DATE_CTE = (
    "dim_date AS (SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, "
    "d AS full_date, CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, "
    "CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, "
    "CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week "
    "FROM (SELECT DISTINCT sale_date_dt AS d FROM typed WHERE sale_date_dt IS NOT NULL))"
)

FACT_SALES_CTE = (
    "fact_sales AS (SELECT sale_row_id, sale_customer_id_int AS customer_id, "
    "sale_seller_id_int AS seller_id, sale_product_id_int AS product_id, store_key, supplier_key, "
    "CAST(year(sale_date_dt) * 10000 + month(sale_date_dt) * 100 + day(sale_date_dt) AS INTEGER) "
    "AS date_key, sale_quantity_int AS sale_quantity, sale_total_price_dec AS total_price "
    "FROM typed)"
)


def star_ctes() -> list[str]:
    """CTE texts defining ``typed`` and the seven star tables."""
    from starmart.plans.sqltext import typed_cte

    return [typed_cte(), *[_dimension_cte(n) for n in DIMENSION_NAMES], DIM_DATE_CTE,
            FACT_SALES_CTE]


def _star_sql(name: str) -> str:
    from starmart.plans.sqltext import with_ctes

    return with_ctes(*star_ctes(), body=f"SELECT * FROM {name}")


DIM_CUSTOMER_SQL = _star_sql("dim_customer")
DIM_SELLER_SQL = _star_sql("dim_seller")
DIM_SUPPLIER_SQL = _star_sql("dim_supplier")
DIM_STORE_SQL = _star_sql("dim_store")
DIM_PRODUCT_SQL = _star_sql("dim_product")
DIM_DATE_SQL = _star_sql("dim_date")
FACT_SALES_SQL = _star_sql("fact_sales")
