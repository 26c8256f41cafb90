"""Exact dense rank over a whole table, at any size and skew.

``dense_rank().over(Window.orderBy(...))`` has no partition key, so Spark moves
every row into one task.  That is fine for a few hundred thousand rows and
breaks down far earlier than a mart of all customers.  This operator ranks
without a single-task step over the data:

1. Reduce the table to its distinct sort keys (a hash aggregate: ties, however
   many, collapse before the shuffle).  Among distinct keys the dense rank is the
   row number.
2. These are range-partitioned by the sort order (Spark samples the boundaries;
   equal keys always land in one range), sorted within each range and numbered with
   ``monotonically_increasing_id``, whose upper bits are the range and lower bits
   the position in it.  The numbered table is stored once, so every read sees the
   same numbering.  Range sizes (one row per range) give each range its offset, and
   rank = offset + position + 1.
3. The ranks are joined back on the sort keys with NULL-safe equality; adaptive
   execution broadcasts them where their measured size allows it, and splits the
   join where one key value carries many rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

_POSITION_BITS = 33


def sort_exprs(order: Sequence[tuple[str, str]], prefix: str = "") -> list[Column]:
    out = []
    for name, direction in order:
        c = F.col(prefix + name)
        if direction == "desc":
            out.append(c.desc_nulls_last())
        elif direction == "asc":
            out.append(c.asc_nulls_first())
        else:
            raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
    return out


def rank_distinct_keys(keys: DataFrame, order: Sequence[tuple[str, str]], rank_col: str,
                       ranges: int | None = None) -> DataFrame:
    """Number rows of a table whose sort keys are unique, 1..n in ``order``.

    ``ranges`` is the number of parallel ranges, by default the session's number of
    shuffle partitions, of which adaptive execution merges the small ones.
    """
    sort = sort_exprs(order)
    ranged = keys.repartitionByRange(ranges, *sort) if ranges else keys.repartitionByRange(*sort)
    numbered = materialize(
        ranged.sortWithinPartitions(*sort)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright("_row", _POSITION_BITS))
        .withColumn("_local", F.col("_row").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
    )
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per range, so the broadcast is bounded by the range count.
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("int"))
        .drop("_row", "_range", "_local", "_offset")
    )


def global_dense_ranks(df: DataFrame, orders: Mapping[str, Sequence[tuple[str, str]]],
                       ranges: int | None = None) -> DataFrame:
    """Add the dense rank of each row over the whole table, for several orders of the same columns.

    ``orders`` maps each rank column to a list of ``(column, 'asc' | 'desc')``; descending
    puts NULL last and ascending NULL first.  Rows tie only when every sort column ties.
    The distinct keys are taken, and the ranks joined back, once for all orders.
    """
    names = sorted({name for order in orders.values() for name, _ in order})
    if any(sorted(name for name, _ in order) != names for order in orders.values()):
        raise ValueError("all orders must sort by the same columns")
    ranked = df.select(*names).distinct()
    for rank_col, order in orders.items():
        ranked = rank_distinct_keys(ranked, order, rank_col, ranges)
    renamed = ranked.select(*[F.col(c).alias(f"_rank_key{i}") for i, c in enumerate(names)], *orders)
    cond = [df[c].eqNullSafe(renamed[f"_rank_key{i}"]) for i, c in enumerate(names)]
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_rank_key{i}" for i in range(len(names))])


def global_dense_rank(df: DataFrame, order: Sequence[tuple[str, str]], rank_col: str,
                      ranges: int | None = None) -> DataFrame:
    """Add ``rank_col``: the dense rank of each row by ``order`` over the whole table."""
    return global_dense_ranks(df, {rank_col: order}, ranges)


def ranked_up_to(df: DataFrame, order: Sequence[tuple[str, str]], rank_col: str, k: int) -> DataFrame:
    """The rows of dense rank 1 to ``k``, however many tie, without ranking the others.

    The ``k`` best distinct keys give the threshold; their few rows are broadcast and
    find everything that ties with them.
    """
    names = [name for name, _ in order]
    best = df.select(*names).distinct().orderBy(*sort_exprs(order)).limit(k)
    numbered = best.select(*[F.col(c).alias(f"_rank_key{i}") for i, c in enumerate(names)],
                           F.row_number().over(Window.orderBy(*sort_exprs(order))).alias(rank_col))
    cond = [df[c].eqNullSafe(numbered[f"_rank_key{i}"]) for i, c in enumerate(names)]
    return df.join(F.broadcast(numbered), cond).drop(*[f"_rank_key{i}" for i in range(len(names))])


def row_positions(df: DataFrame, order: Sequence[tuple[str, str]], position_col: str,
                  ranges: int | None = None) -> DataFrame:
    """Add 1-based positions over the whole table; ``order`` must make rows unique."""
    return rank_distinct_keys(df, order, position_col, ranges)
