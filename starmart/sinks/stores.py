"""Publishing marts to the serving stores, each with its own write mode.

Three kinds of store receive every mart:

* the columnar store (a sorted analytical table): all rows are replaced, and
  storage is ordered by the mart's serving sort key;
* the wide-column store (a keyed serving table): rows are upserted by primary
  key, so keys that vanish from the mart stay as they were;
* the document store: the collection is replaced, one document per row, with
  NULL fields written explicitly.

Relational tables are written over JDBC (truncate and append, schema and
table created if missing).  The columnar store is a database reached over JDBC
(:mod:`starmart.sinks.columnar`) or, like the other two, written in file form:
Parquet for the columnar and keyed tables, JSON lines for documents.  The file
forms give each store's write semantics without a running service.

Before anything is cleared, the mart is computed in full and stored (see
:func:`starmart.session.materialize`): a failing mart never leaves a store
empty, and one stored mart feeds every sink without being recomputed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.grouping import decimals_to_double, drop_null_keys
from starmart.schemas import MART_TABLES, SERVING_KEY, SERVING_SORT
from starmart.session import materialize
from starmart.sinks import jdbc
from starmart.sinks.columnar import ColumnarStore
from starmart.sinks.serving import ServingTable

SINKS = ("columnar", "wide_column", "document")

# Money columns of the marts: the decimals the document store holds as doubles.
# Ratings are not money and stay decimal there.
MONEY_COLUMNS = (
    "total_revenue", "category_total_revenue", "total_spent", "avg_check",
    "avg_order_value", "avg_product_price",
)


class NullKeyError(ValueError):
    """A keyed write met rows whose key columns are NULL."""


# Type conversions ------------------------------------------------------------

def normalize_wide_column(df: DataFrame) -> DataFrame:
    """Wide-column store types: every decimal to the nearest double, all else unchanged.

    The rule follows the data type only; a column's name (``customer_country``
    contains ``count``) never changes how it is stored.
    """
    return decimals_to_double(df)


def normalize_document(df: DataFrame) -> DataFrame:
    """Document store types: money decimals to the nearest double; counts, ranks, ratings kept."""
    return df.select(*[
        F.col(f.name).cast("double").alias(f.name)
        if f.name in MONEY_COLUMNS and isinstance(f.dataType, T.DecimalType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


# Keys --------------------------------------------------------------------------

def checked_keys(df: DataFrame, keys: Sequence[str], drop: bool = False) -> DataFrame:
    """``df`` ready for a keyed write: NULL-key rows dropped, or refused with an error.

    Refusing runs one count over the (already stored) frame.
    """
    if drop:
        return drop_null_keys(df, keys)
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    bad = df.where(cond).limit(1).count()
    if bad:
        raise NullKeyError(f"rows with NULL in key columns {list(keys)}")
    return df


def upsert_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keyed table after writing ``new`` into ``old``: new rows win, other old rows stay.

    A left-anti join on the keys drops the old rows that ``new`` replaces; both
    sides shuffle on the keys (or the smaller one is broadcast when adaptive
    execution measures it small), so the merge scales with the table.
    The table's definition wins: new rows are cast to the stored column types.
    """
    new_aligned = new.select(*[F.col(c).cast(old.schema[c].dataType).alias(c)
                               for c in old.columns])
    kept = old.join(new_aligned.select(*keys), list(keys), "left_anti")
    return kept.unionByName(new_aligned)


# Writers -------------------------------------------------------------------------

def write_sorted(df: DataFrame, path: str, sort_keys: Sequence[str]) -> None:
    """Replace the Parquet table at ``path`` with ``df`` range-partitioned and sorted by the keys."""
    n = df.sparkSession.sparkContext.defaultParallelism
    (df.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
       .write.mode("overwrite").parquet(path))


def write_jdbc_truncate(df: DataFrame, url: str, table: str,
                        properties: Mapping[str, str]) -> None:
    """Replace a relational table's rows, keeping its definition (truncate, then append).

    A missing table is created from ``df``'s schema.  Each task appends its
    partition over its own connection, in batches.
    """
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
       .option("truncate", "true").options(**properties).mode("overwrite").save())


def replace_relational_table(df: DataFrame, url: str, schema: str, table: str,
                             properties: Mapping[str, str]) -> None:
    """Make ``schema.table`` hold exactly ``df``'s rows: schema created if missing,
    table created if missing, otherwise truncated and appended to."""
    jdbc.ensure_schema(df.sparkSession, url, properties, schema)
    write_jdbc_truncate(df, url, f"{schema}.{table}", properties)


def write_documents(df: DataFrame, path: str) -> None:
    """Replace the document collection at ``path``: one JSON document per row, NULLs written."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A document collection read back with the schema it was written with."""
    return spark.read.schema(schema).json(path)


# Per-mart sinks -------------------------------------------------------------------

def columnar_refresh(df: DataFrame, path: str, mart: str,
                     drop_null_key: bool = False) -> DataFrame:
    """Replace the columnar copy of ``mart`` at ``path``; returns the rows sent.

    The mart is stored first, so a failure while computing it leaves the old
    table in place; with ``drop_null_key`` rows with a NULL serving key are left
    out instead of being stored under a NULL sort key.
    """
    stored = materialize(df)
    if drop_null_key:
        stored = drop_null_keys(stored, SERVING_KEY[mart])
    write_sorted(stored, path, SERVING_SORT[mart])
    return stored


def wide_column_upsert(df: DataFrame, mart: str, target: str,
                       current: DataFrame | None = None,
                       drop_null_key: bool = True) -> DataFrame:
    """Upsert ``mart`` into the keyed table: write the merged table to ``target``.

    ``current`` is the keyed table as it stands (None: the table is new); it is
    read while the merged table is written, so ``target`` must be a new path
    (a keyed store would apply the rows in place instead).  NULL
    keys are dropped (or, with ``drop_null_key=False``, refused) before writing,
    since a keyed store cannot hold them.  Returns the rows sent.
    """
    keys = SERVING_KEY[mart]
    sent = checked_keys(normalize_wide_column(df), keys, drop=drop_null_key)
    merged = sent if current is None else upsert_by_key(current, sent, keys)
    merged.write.mode("overwrite").parquet(target)
    return sent


def document_overwrite(df: DataFrame, path: str, stored: bool = False) -> DataFrame:
    """Replace the document collection at ``path`` with ``df`` in document types.

    A ``stored`` frame is written as it is; any other is computed in full first.
    """
    docs = normalize_document(df) if stored else materialize(normalize_document(df))
    write_documents(docs, path)
    return docs


def publish_marts(marts: Mapping[str, DataFrame], root: str,
                  wide_column: bool = True, document: bool = True,
                  columnar: ColumnarStore | None = None) -> DataFrame:
    """Send every mart to every enabled store under ``root``; report rows each received.

    Each mart is computed once and stored, then written to the columnar store
    (all rows; the database ``columnar`` if given), the wide-column store (non-NULL keys only, upserted by key: rows
    of keys that no longer occur stay) and the document store (all rows).  The report has one row per (mart, sink) with the rows
    sent, counted from the stored frames.
    """
    base = root.rstrip("/")
    sent: dict[tuple[str, str], DataFrame] = {}
    for name, df in marts.items():
        if columnar is None:
            stored = columnar_refresh(df, f"{base}/columnar/{name}", name)
        else:
            stored = materialize(df)
            columnar.refresh(stored, name)
        sent[(name, "columnar")] = stored
        if wide_column:
            keys = SERVING_KEY[name]
            rows = checked_keys(normalize_wide_column(stored), keys, drop=True)
            ServingTable(df.sparkSession, f"{base}/wide_column/{name}", keys).upsert(rows)
            sent[(name, "wide_column")] = rows
        if document:
            sent[(name, "document")] = document_overwrite(stored, f"{base}/document/{name}", stored=True)
    report = [
        df.agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(m).alias("mart"), F.lit(s).alias("sink"), "rows_written")
        for (m, s), df in sent.items()
    ]
    out = report[0]
    for part in report[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB) ------------------------------------------------------
# What each store holds after a write, stated over the marts and served tables.

def _sinks_sql():
    from starmart.plans.marts import mart_sql

    product_cols = (
        "CAST(product_id AS BIGINT) AS product_id, product_name, product_category, "
        "CAST(total_revenue AS DOUBLE) AS total_revenue, total_units_sold, sales_count, "
        "CAST(product_rating AS DOUBLE) AS product_rating, product_reviews, rank_by_units, "
        "rank_by_revenue, CAST(category_total_revenue AS DOUBLE) AS category_total_revenue")
    customer_cols = (
        "CAST(customer_id AS BIGINT) AS customer_id, customer_country, "
        "CAST(total_spent AS DOUBLE) AS total_spent, orders_count, "
        "CAST(avg_check AS DOUBLE) AS avg_check, rank_by_total_spent")

    def upsert(mart: str, served: str, key: str, cols: str) -> str:
        return mart_sql(
            f"SELECT {cols} FROM {mart} WHERE {key} IS NOT NULL UNION ALL "
            f"SELECT * FROM {served} WHERE {key} NOT IN "
            f"(SELECT {key} FROM {mart} WHERE {key} IS NOT NULL)")

    counts = " UNION ALL ".join(
        f"SELECT '{m}' AS mart, '{sink}' AS sink, count(*) AS rows_written FROM {m}"
        + (" WHERE " + " AND ".join(f"{k} IS NOT NULL" for k in SERVING_KEY[m])
           if sink == "wide_column" else "")
        for m in MART_TABLES for sink in SINKS)
    return {
        "columnar": mart_sql("SELECT * FROM mart_product_sales WHERE product_id IS NOT NULL"),
        "product_upsert": upsert("mart_product_sales", "served_product_sales", "product_id",
                                 product_cols),
        "customer_upsert": upsert("mart_customer_sales", "served_customer_sales",
                                  "customer_id", customer_cols),
        "documents": mart_sql(
            "SELECT product_id, product_name, product_category, "
            "CAST(total_revenue AS DOUBLE) AS total_revenue, total_units_sold, sales_count, "
            "product_rating, product_reviews, rank_by_units, rank_by_revenue, "
            "CAST(category_total_revenue AS DOUBLE) AS category_total_revenue "
            "FROM mart_product_sales"),
        "wide_column_types": mart_sql(
            "SELECT customer_id, customer_country, CAST(total_spent AS DOUBLE) AS total_spent, "
            "orders_count, CAST(avg_check AS DOUBLE) AS avg_check, rank_by_total_spent "
            "FROM mart_customer_sales"),
        "document_types": mart_sql(
            "SELECT year, month, CAST(total_revenue AS DOUBLE) AS total_revenue, orders_count, "
            "CAST(avg_order_value AS DOUBLE) AS avg_order_value FROM mart_time_sales"),
        "publish": mart_sql(counts),
        "build": mart_sql(" UNION ALL ".join(
            f"SELECT '{m}' AS mart, count(*) AS row_count FROM {m}" for m in MART_TABLES)),
    }


_SQL = _sinks_sql()
COLUMNAR_REFRESH_SINK_SQL = _SQL["columnar"]
KEYED_UPSERT_SINK_SQL = _SQL["product_upsert"]
CUSTOMER_MART_UPSERT_SQL = _SQL["customer_upsert"]
DOCUMENT_OVERWRITE_SINK_SQL = _SQL["documents"]
WIDE_COLUMN_NORMALIZE_SQL = _SQL["wide_column_types"]
DOCUMENT_NORMALIZE_SQL = _SQL["document_types"]
PUBLISH_MARTS_SQL = _SQL["publish"]
BUILD_MARTS_SQL = _SQL["build"]
