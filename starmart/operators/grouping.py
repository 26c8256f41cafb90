"""Group totals, top-k lists, labelled counts and serving-type conversions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.ranking import sort_exprs


def attach_group_total(
    df: DataFrame, group: Sequence[str], value: str, out: str
) -> DataFrame:
    """Repeat ``sum(value)`` of each group on its rows (NULL group keys form one group).

    Written as an aggregate joined back instead of ``sum().over(partitionBy)``:
    the window would put a hot group into one task, while the aggregate combines
    before the shuffle and the join is planned by adaptive execution on the
    measured size of the totals.
    """
    totals = df.groupBy(*group).agg(F.sum(value).alias(out))
    renamed = totals.select(
        *[F.col(g).alias(f"_group{i}") for i, g in enumerate(group)], F.col(out))
    cond = [df[g].eqNullSafe(renamed[f"_group{i}"]) for i, g in enumerate(group)]
    return df.join(renamed, cond, "left").drop(*[f"_group{i}" for i in range(len(group))])


def top_k(
    df: DataFrame,
    order: Sequence[tuple[str, str]],
    k: int,
    position_col: str = "position",
) -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at most
    ``k`` rows per task; only those ``k`` rows are numbered.
    """
    sort = sort_exprs(order)
    head = df.orderBy(*sort).limit(k)
    return head.withColumn(position_col, F.row_number().over(Window.orderBy(*sort)))


def labelled_counts(tables: dict[str, DataFrame], label: str, count_col: str) -> DataFrame:
    """One row per named table with its row count, stacked in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_col))
        .select(F.lit(name).alias(label), F.col(count_col))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Every decimal column to the nearest double; every other column unchanged."""
    return df.select(*[
        F.col(f.name).cast("double").alias(f.name)
        if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
        for f in df.schema.fields
    ])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all present."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)
