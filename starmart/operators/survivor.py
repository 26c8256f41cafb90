"""Keep one deterministic row per key.

A dimension holds one row per key, but the sale rows of one key can disagree
(a changed price, a country with a trailing space).  The surviving row is the
smallest by an explicit order: the caller's ordering fields, then the output
values themselves in column order (NULL first, text by code point).  The order is
total, so the survivor does not depend on input order or partitioning.

The survivor is found with ``groupBy(key).agg(min(struct(...)))``.  That is an
ordinary aggregate: each task reduces its rows to one per key before the shuffle,
so a key that sits on a third of all rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_survivor(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per ``keys`` with ``values`` from the smallest ``(order..., values...)`` row.

    ``order`` are ascending sort fields; struct comparison puts NULL first, so a
    field that must sort NULL last should be preceded by its ``isNull()`` flag.
    """
    packed = F.struct(
        *[o.alias(f"_order{i}") for i, o in enumerate(order)],
        *[F.col(v).alias(v) for v in values],
    )
    best = df.groupBy(*keys).agg(F.min(packed).alias("_survivor"))
    return best.select(*keys, *[F.col(f"_survivor.{v}").alias(v) for v in values])


def earliest_first(date_col: str, *tie_breakers: str) -> list[Column]:
    """Order fields: earliest ``date_col`` with NULL last, then ``tie_breakers`` ascending."""
    return [F.col(date_col).isNull(), F.col(date_col), *[F.col(t) for t in tie_breakers]]
