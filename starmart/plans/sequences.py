"""Products that customers buy one after another, on later and later visits."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schemas import conform, spec
from starmart.session import materialize


def purchase_sequences(lines: DataFrame, least_share: float = 0.005, least_customers: int = 5) -> DataFrame:
    """Sequences of two or more products that enough customers follow, however long.

    ``lines`` are till lines.  Sequences grow by one product a round.  For each customer and
    sequence only the earliest visit that completes it is kept: whoever can go on from a later one
    can go on from there.  A longer sequence has no more customers than the one without its last product,
    or without its first, so only sequences for which both are frequent are looked at.
    """
    visits = materialize(lines.where("customer_id is not null and product_id is not null")
                         .select("customer_id", F.col("product_id").alias("next_product"), "sold_at").distinct())
    everyone = visits.select("customer_id").distinct().count()
    least = max(least_customers, math.ceil(Decimal(str(least_share)) * everyone))

    def frequent(ends: DataFrame) -> DataFrame:
        return materialize(ends.groupBy("sequence").agg(F.count("*").alias("customers")).where(
            F.col("customers") >= least))

    ends = visits.groupBy("customer_id", F.array("next_product").alias("sequence")).agg(F.min("sold_at").alias("end"))
    known = frequent(ends)
    visits = materialize(visits.join(known.select(F.col("sequence")[0].alias("next_product")), "next_product"))
    found = []
    while not known.isEmpty():
        ends = materialize(ends.join(known, "sequence"))
        # What may follow: the last products of sequences that begin where this one's second product is.
        tails = known.select(F.slice("sequence", 1, F.size("sequence") - 1).alias("middle"),
                             F.element_at("sequence", -1).alias("next_product"))
        starts = ends.select("customer_id", "sequence", "end", F.col("customers").alias("before"), F.slice(
            "sequence", 2, F.greatest(F.size("sequence") - 1, F.lit(0))).alias("middle"))
        longer = starts.join(visits, "customer_id").where("sold_at > end").join(
            tails, ["middle", "next_product"], "left_semi").groupBy(
            "customer_id", F.concat("sequence", F.array("next_product")).alias("sequence"), "before").agg(
            F.min("sold_at").alias("end"))
        ends = materialize(longer)
        known = frequent(ends)
        found.append(known.join(ends.select("sequence", "before").distinct(), "sequence"))
        ends = ends.drop("before")
    columns = spec("sequence string, next_product bigint, length int, customers bigint, support double, "
                   "confidence double")
    if not found:
        return lines.sparkSession.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns))
    return conform(reduce(DataFrame.union, found).select(
        F.array_join(F.col("sequence").cast("array<string>"), " > ").alias("sequence"),
        F.element_at("sequence", -1).alias("next_product"), F.size("sequence").alias("length"), "customers",
        (F.col("customers") / F.lit(everyone)).alias("support"), (F.col("customers") / F.col("before")).alias("confidence"),
    ), columns)
