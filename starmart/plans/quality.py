"""Load-quality reports over the staging table and its typed rows.

These run before or beside a load to catch bad deliveries: values that do not
parse, dimension keys whose rows disagree, repeated sale lines, fact rows
without keys, late rows and redelivered files.  Each report is one or two
aggregates: Spark combines partial counts in every task before the shuffle, so
a hot key or a file that holds a third of all rows costs no more than any
other, and nothing is collected to the driver.

Fixed-row reports (one row per audited column or bucket) are computed as one
global aggregate with a conditional count per row, then unpivoted with
``inline``; a row with no matching data still appears, with zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import utc_date
from starmart.functions.parsing import is_blank
from starmart.plans.star import DIMENSIONS
from starmart.plans.typed import parsed_columns
from starmart.schemas import conform

# Dimension table -> label used in the conflict report.
DIMENSION_LABELS = {
    "dim_customer": "customer",
    "dim_seller": "seller",
    "dim_product": "product",
    "dim_supplier": "supplier",
    "dim_store": "store",
}

# Fact column -> (typed column it comes from, raw staging text behind it).
FACT_SOURCES = {
    "customer_id": ("sale_customer_id_int", "sale_customer_id"),
    "seller_id": ("sale_seller_id_int", "sale_seller_id"),
    "product_id": ("sale_product_id_int", "sale_product_id"),
    "date_key": ("sale_date_dt", "sale_date"),
    "sale_quantity": ("sale_quantity_int", "sale_quantity"),
    "total_price": ("sale_total_price_dec", "sale_total_price"),
}

# Delivery-lag buckets in report order: label, smallest and largest gap in days
# (None: unbounded).  'undated' holds rows whose sale date does not parse.
LAG_BUCKETS = (
    ("future", None, -1),
    ("0-1", 0, 1),
    ("2-30", 2, 30),
    ("31-365", 31, 365),
    ("over_365", 366, None),
)


def _stack(label: str, rows: list[tuple[str, dict[str, Column]]]) -> Column:
    """``inline`` argument that turns one aggregate row into one row per label."""
    return F.inline(F.array(*[
        F.struct(F.lit(name).alias(label), *[c.alias(k) for k, c in cols.items()])
        for name, cols in rows
    ]))


def cast_audit(typed: DataFrame) -> DataFrame:
    """Per parsed staging column: present values, parsed values and the failures between."""
    rows = []
    for parsed, (raw, _) in parsed_columns().items():
        rows.append((raw, {
            "present": F.count(F.col(raw)),
            "parsed": F.count(F.col(parsed)),
        }))
    counts = typed.agg(*[
        c.alias(f"{name}__{k}") for name, cols in rows for k, c in cols.items()])
    stacked = counts.select(_stack("column_name", [
        (name, {k: F.col(f"{name}__{k}") for k in cols}) for name, cols in rows]))
    return conform(
        stacked.withColumn("failed", F.col("present") - F.col("parsed")),
        [("column_name", "string"), ("present", "bigint"), ("parsed", "bigint"),
         ("failed", "bigint")])


def unparseable_fields(typed: DataFrame) -> Column:
    """Names of a row's fact keys and measures that are present, if only as empty text, but do not parse."""
    flags = [
        F.when(F.col(raw).isNotNull() & F.col(parsed).isNull(), F.lit(name))
        for name, (parsed, raw) in FACT_SOURCES.items()
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def quarantine_rows(typed: DataFrame) -> DataFrame:
    """Staging rows with a present but unparseable key or amount, and which fields failed.

    The load keeps these rows (their keys are NULL in the fact table); this is
    the side table a data steward reviews and the source system corrects.
    """
    return (typed.withColumn("failed_fields", unparseable_fields(typed))
            .where(F.size("failed_fields") > 0))


def _attribute_state(col: str) -> list[Column]:
    """Per-key aggregates that tell whether a key's rows hold two values of ``col``."""
    return [
        F.min(col).alias(f"{col}__min"),
        F.max(col).alias(f"{col}__max"),
        F.max(F.col(col).isNull()).alias(f"{col}__null"),
        F.max(F.col(col).isNotNull()).alias(f"{col}__value"),
    ]


def _conflict(col: str) -> Column:
    """Two distinct values (NULL is a value of its own): min and max differ, or NULL and a value."""
    return (F.col(f"{col}__min") != F.col(f"{col}__max")) | (
        F.col(f"{col}__null") & F.col(f"{col}__value"))


def dimension_conflicts(typed: DataFrame) -> DataFrame:
    """Per dimension attribute: how many keys there are and how many carry two or more values.

    One aggregate per dimension on its key (min, max and NULL flags of every
    attribute, partially combined before the shuffle), then one global count
    over the per-key rows.  Text compares exactly, typed values by value.
    """
    parts = []
    for table, label in DIMENSION_LABELS.items():
        spec = DIMENSIONS[table]
        key_in = spec["key"][1]
        attrs = [(out, f"_a{i}") for i, (out, _) in enumerate(spec["attributes"])]
        rows = typed.select(
            F.col(key_in).alias("_key"),
            *[F.col(src).alias(alias)
              for (_, alias), (_, src) in zip(attrs, spec["attributes"])],
        ).where(F.col("_key").isNotNull())
        per_key = rows.groupBy("_key").agg(
            *[a for _, alias in attrs for a in _attribute_state(alias)])
        totals = per_key.agg(
            F.count(F.lit(1)).alias("keys"),
            *[F.count(F.when(_conflict(alias), 1)).alias(alias) for _, alias in attrs])
        parts.append(totals.select(
            F.lit(label).alias("dimension"),
            _stack("attribute", [
                (out, {"keys": F.col("keys"), "conflicting_keys": F.col(alias)})
                for out, alias in attrs])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, [("dimension", "string"), ("attribute", "string"),
                         ("keys", "bigint"), ("conflicting_keys", "bigint")])


def duplicate_sale_rows(typed: DataFrame) -> DataFrame:
    """Sale lines whose key occurs on two or more rows: copies and distinct deliveries.

    Counted per (line, delivery) first, then per line, so both steps are plain
    partial aggregates.
    """
    per_delivery = typed.groupBy("sale_row_id", "source_file", "loaded_at").agg(
        F.count(F.lit(1)).alias("_rows"))
    per_line = per_delivery.groupBy("sale_row_id").agg(
        F.sum("_rows").alias("copies"), F.count(F.lit(1)).alias("deliveries"))
    return conform(per_line.where(F.col("copies") >= 2),
                   [("sale_row_id", "string"), ("copies", "bigint"), ("deliveries", "bigint")])


def null_key_report(typed: DataFrame) -> DataFrame:
    """Per fact key or measure: NULL rows, split into missing and unparseable text, and share."""
    rows = []
    for name, (parsed, raw) in FACT_SOURCES.items():
        is_null = F.col(parsed).isNull()
        rows.append((name, {
            "null_rows": F.count(F.when(is_null, 1)),
            "missing": F.count(F.when(is_null & is_blank(F.col(raw)), 1)),
        }))
    counts = typed.agg(
        F.count(F.lit(1)).alias("_all"),
        *[c.alias(f"{name}__{k}") for name, cols in rows for k, c in cols.items()])
    stacked = counts.select(
        F.col("_all"),
        _stack("column_name", [(name, {k: F.col(f"{name}__{k}") for k in cols})
                               for name, cols in rows]))
    return conform(
        stacked.withColumns({
            "unparseable": F.col("null_rows") - F.col("missing"),
            "share": F.when(F.col("_all") > 0,
                            F.col("null_rows").cast("double") / F.col("_all")),
        }),
        [("column_name", "string"), ("null_rows", "bigint"), ("missing", "bigint"),
         ("unparseable", "bigint"), ("share", "double")])


def lag_bucket(gap: Column) -> Column:
    """Bucket label of a gap in days between sale and delivery (NULL gap: 'undated')."""
    out = F.when(gap.isNull(), F.lit("undated"))
    for name, low, high in LAG_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (gap >= low)
        if high is not None:
            cond = cond & (gap <= high)
        out = out.when(cond, F.lit(name))
    return out


def late_rows_report(typed: DataFrame) -> DataFrame:
    """Rows and revenue by the days between a row's sale date and its delivery (UTC) date."""
    labels = ["undated", *[name for name, _, _ in LAG_BUCKETS]]
    gap = F.date_diff(utc_date(F.col("loaded_at")), F.col("sale_date_dt"))
    bucketed = typed.select(
        lag_bucket(gap).alias("_bucket"), F.col("sale_total_price_dec").alias("_amount"))
    counts = bucketed.agg(*[
        agg for b in labels for agg in (
            F.count(F.when(F.col("_bucket") == b, 1)).alias(f"{b}__rows"),
            F.sum(F.when(F.col("_bucket") == b, F.col("_amount"))).alias(f"{b}__revenue"),
        )])
    stacked = counts.select(_stack("bucket", [
        (b, {"rows": F.col(f"{b}__rows"), "revenue": F.col(f"{b}__revenue")}) for b in labels]))
    return conform(stacked, [("bucket", "string"), ("rows", "bigint"),
                             ("revenue", "decimal(22,2)")])


def redelivered_files(staging: DataFrame) -> DataFrame:
    """Delivery files loaded at two or more times: deliveries, rows, first and last load."""
    per_load = staging.groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).alias("_rows"))
    per_file = per_load.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("_rows").alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return conform(per_file.where(F.col("deliveries") >= 2), [
        ("source_file", "string"), ("deliveries", "bigint"), ("rows", "bigint"),
        ("first_loaded_at", "timestamp"), ("last_loaded_at", "timestamp")])


# Reference SQL (DuckDB) ------------------------------------------------------
# The same reports counted directly: distinct values per key with count(DISTINCT),
# buckets joined to a list of labels, one UNION ALL branch per audited column.

def _sql_body_cast_audit() -> str:
    branches = [
        f"SELECT '{raw}' AS column_name, count({raw}) AS present, count({parsed}) AS parsed "
        f"FROM typed"
        for parsed, (raw, _) in parsed_columns().items()]
    return ("SELECT column_name, present, parsed, present - parsed AS failed FROM ("
            + " UNION ALL ".join(branches) + ")")


def _sql_body_dimension_conflicts() -> str:
    ctes, branches = [], []
    for table, label in DIMENSION_LABELS.items():
        spec = DIMENSIONS[table]
        key_in = spec["key"][1]
        counts = ", ".join(
            f"count(DISTINCT {src}) + max(CASE WHEN {src} IS NULL THEN 1 ELSE 0 END) AS n_{out}"
            for out, src in spec["attributes"])
        ctes.append(f"dc_{label} AS (SELECT {key_in} AS k, {counts} FROM typed "
                    f"WHERE {key_in} IS NOT NULL GROUP BY {key_in})")
        for out, _ in spec["attributes"]:
            branches.append(
                f"SELECT '{label}' AS dimension, '{out}' AS attribute, count(*) AS keys, "
                f"count(*) FILTER (WHERE n_{out} >= 2) AS conflicting_keys FROM dc_{label}")
    return ", ".join(ctes), " UNION ALL ".join(branches)


def _sql_body_null_key_report() -> str:
    from starmart.plans.sqltext import blank_sql

    branches = [
        f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {parsed} IS NULL) AS null_rows, "
        f"count(*) FILTER (WHERE {parsed} IS NULL AND {blank_sql(raw)}) AS missing, "
        f"count(*) AS all_rows FROM typed"
        for name, (parsed, raw) in FACT_SOURCES.items()]
    return ("SELECT column_name, null_rows, missing, null_rows - missing AS unparseable, "
            "CAST(null_rows AS DOUBLE) / NULLIF(all_rows, 0) AS share FROM ("
            + " UNION ALL ".join(branches) + ")")


LATE_ROWS_BODY = (
    "SELECT b.bucket, count(r.bucket) AS rows, sum(r.amount) AS revenue FROM "
    "(VALUES ('undated'), ('future'), ('0-1'), ('2-30'), ('31-365'), ('over_365')) b(bucket) "
    "LEFT JOIN (SELECT CASE WHEN gap IS NULL THEN 'undated' WHEN gap < 0 THEN 'future' "
    "WHEN gap <= 1 THEN '0-1' WHEN gap <= 30 THEN '2-30' WHEN gap <= 365 THEN '31-365' "
    "ELSE 'over_365' END AS bucket, amount FROM (SELECT "
    "CAST(timezone('UTC', loaded_at) AS DATE) - sale_date_dt AS gap, "
    "sale_total_price_dec AS amount FROM typed)) r ON b.bucket = r.bucket GROUP BY b.bucket"
)

REDELIVERED_FILES_SQL = (
    "SELECT source_file, count(DISTINCT loaded_at) AS deliveries, count(*) AS rows, "
    "timezone('UTC', min(loaded_at)) AS first_loaded_at, "
    "timezone('UTC', max(loaded_at)) AS last_loaded_at "
    "FROM mock_data GROUP BY source_file HAVING count(DISTINCT loaded_at) >= 2"
)


def _typed_sql(body: str, *extra_ctes: str) -> str:
    from starmart.plans.sqltext import typed_cte, with_ctes

    return with_ctes(typed_cte(), *[c for c in extra_ctes if c], body=body)


CAST_AUDIT_SQL = _typed_sql(_sql_body_cast_audit())
DIMENSION_CONFLICTS_SQL = _typed_sql(
    _sql_body_dimension_conflicts()[1], _sql_body_dimension_conflicts()[0])
DUPLICATE_SALE_ROWS_SQL = _typed_sql(
    "SELECT sale_row_id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS deliveries FROM "
    "(SELECT sale_row_id, source_file, loaded_at, count(*) AS c FROM typed "
    "GROUP BY sale_row_id, source_file, loaded_at) GROUP BY sale_row_id HAVING sum(c) >= 2")
NULL_KEY_REPORT_SQL = _typed_sql(_sql_body_null_key_report())
LATE_ROWS_REPORT_SQL = _typed_sql(LATE_ROWS_BODY)
