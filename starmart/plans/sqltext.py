"""SQL text (DuckDB dialect) for the reference queries that test the Spark jobs.

Each plan module keeps, beside its Spark builder, a SQL constant that computes the
same table straight from the staging rows with plain joins, groups and windows
(no pre-aggregation, no range numbering).  Tests run those statements on DuckDB
over the same Parquet files and compare.  The helpers here spell the parsing and
rounding rules in SQL; :func:`with_views` prefixes the shared table definitions.
"""

from __future__ import annotations

# Characters ignored around numbers: ASCII control characters and space.
_EDGE = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def trimmed(col: str) -> str:
    return f"regexp_replace({col}, {_EDGE}, '', 'g')"


def int_sql(col: str) -> str:
    """Lenient integer parse: optional sign, digits, truncated fraction; NULL otherwise."""
    t = trimmed(col)
    whole = f"regexp_extract({t}, '^([+-]?[0-9]*)', 1)"
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]*([.][0-9]*)?$') "
        f"AND {t} NOT IN ('', '+', '-') THEN "
        f"CASE WHEN {whole} IN ('', '+', '-') THEN 0 ELSE TRY_CAST({whole} AS INTEGER) END END)"
    )


def decimal_sql(col: str, precision: int, scale: int) -> str:
    """Decimal parse, half-up to ``scale``, NULL on junk or overflow."""
    t = trimmed(col)
    shape = r"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
    return (
        f"(CASE WHEN regexp_matches({t}, {shape}) THEN "
        f"TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,10)), {scale}) "
        f"AS DECIMAL({precision},{scale})) END)"
    )


def date_sql(col: str) -> str:
    """``M/d/yyyy`` parse with optional padding; NULL for impossible days or other text."""
    shape = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$'"

    def part(i: int) -> str:
        return f"TRY_CAST(regexp_extract({col}, {shape}, {i}) AS BIGINT)"

    return (
        f"(CASE WHEN regexp_matches({col}, {shape}) THEN "
        f"TRY_CAST(printf('%04d-%02d-%02d', {part(3)}, {part(1)}, {part(2)}) AS DATE) END)"
    )


def half_even_cents(amount: str, count: str) -> str:
    """``amount / count`` for a 2-place ``amount``, rounded half-even to cents, as DECIMAL(38,2)."""
    a = f"abs(CAST(round({amount} * 100) AS HUGEINT))"
    n = f"CAST({count} AS HUGEINT)"
    q = f"({a} // {n})"
    r = f"({a} % {n})"
    cents = f"(CASE WHEN 2 * {r} > {n} OR (2 * {r} = {n} AND {q} % 2 = 1) THEN {q} + 1 ELSE {q} END)"
    return f"(CAST(sign({amount}) * {cents} AS DECIMAL(38,0)) * 0.01)"


def mean_price_cents(amount_sum: str, count: str) -> str:
    """Mean of 2-place values from their sum and count: half-up to 6 places, then half-even to cents."""
    a = f"abs(CAST(round({amount_sum} * 100) AS HUGEINT))"
    n = f"CAST({count} AS HUGEINT)"
    micro = f"((2 * {a} * 10000 + {n}) // (2 * {n}))"
    q = f"({micro} // 10000)"
    r = f"({micro} % 10000)"
    cents = f"(CASE WHEN 2 * {r} > 10000 OR (2 * {r} = 10000 AND {q} % 2 = 1) THEN {q} + 1 ELSE {q} END)"
    return f"(CASE WHEN {n} > 0 THEN CAST(sign({amount_sum}) * {cents} AS DECIMAL(38,0)) * 0.01 END)"


def hash_sql(cols) -> str:
    """SHA-256 hex of the fields joined by ``||``, NULL as ``''``."""
    return "sha256(concat_ws('||', " + ", ".join(f"coalesce({c}, '')" for c in cols) + "))"


def blank_sql(col: str) -> str:
    """True when the text is NULL or only white space."""
    return f"({col} IS NULL OR regexp_matches({col}, '^\\s*$'))"


def typed_cte() -> str:
    """``typed``: staging rows with parsed columns and the three hash keys."""
    from starmart.functions.keys import SALE_ROW_FIELDS, STORE_KEY_FIELDS, SUPPLIER_KEY_FIELDS
    from starmart.plans.typed import DATE_COLUMNS, DECIMAL_COLUMNS, INT_COLUMNS

    parsed = [f"{int_sql(c)} AS {c}_int" for c in INT_COLUMNS]
    parsed += [f"{decimal_sql(c, p, s)} AS {c}_dec" for c, (p, s) in DECIMAL_COLUMNS.items()]
    parsed += [f"{date_sql(c)} AS {c}_dt" for c in DATE_COLUMNS]
    parsed += [f"{hash_sql(STORE_KEY_FIELDS)} AS store_key",
               f"{hash_sql(SUPPLIER_KEY_FIELDS)} AS supplier_key"]
    return (
        "typed0 AS (SELECT *, " + ", ".join(parsed) + " FROM mock_data), "
        f"typed AS (SELECT *, {hash_sql(SALE_ROW_FIELDS)} AS sale_row_id FROM typed0)"
    )


def with_ctes(*ctes: str, body: str) -> str:
    """One statement: ``WITH`` the given CTE texts, then ``body``."""
    return "WITH " + ", ".join(ctes) + " " + body
