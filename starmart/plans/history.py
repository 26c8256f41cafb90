"""Tables that follow deliveries over time: product versions, and files delivered again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.survivor import earliest_first, keep_survivor
from starmart.plans import star
from starmart.schemas import conform, spec

#: A change of any of these starts a new version of a product.
VERSIONED = ("name", "category", "price", "rating")


def dim_product_history(typed: DataFrame) -> DataFrame:
    """One row per version of a product, with the load times between which it was valid.

    Each load gives a product one state, chosen as for the product dimension.  Equal
    neighbouring states are one version; a value that returns later is a new one.
    """
    attributes = [name for name, _ in star.DIMENSIONS["dim_product"]["attributes"]]
    states = keep_survivor(
        star.dimension_candidates(typed, "dim_product", "loaded_at"), ["product_id", "loaded_at"],
        earliest_first(star.ORDER_DATE, star.ORDER_ROW), attributes)
    # One row per product and load, however many sales there are.
    by_load = Window.partitionBy("product_id").orderBy("loaded_at")
    state = F.struct(*VERSIONED)
    versions = states.withColumn("same", state.eqNullSafe(F.lag(state).over(by_load))).where("not same")
    return versions.select(
        "product_id", *VERSIONED, F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(by_load).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def _month(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def receipt_price_check(receipts: DataFrame, versions: DataFrame) -> DataFrame:
    """Each receipt line with the list price of its product at the time, and the discount given.

    ``versions`` is the product history.  A version is listed once for each month in which it
    is valid and receipts were written; lines meet it by product and month.  A product that is on a
    third of all lines is thus spread over its months, and no line meets versions of other times.

    The monthly list is many times larger than the stored history, by whose size Spark would judge
    it, so the join is a sorted one: no task and no driver ever holds the list.
    """
    sold = receipts.agg(F.min("sold_at").alias("first"), F.max("sold_at").alias("last")).first()
    ends = F.least(F.coalesce(_month(F.col("valid_to")), _month(F.lit(sold.last))), _month(F.lit(sold.last)))
    begins = F.greatest(_month(F.col("valid_from")), _month(F.lit(sold.first)))
    monthly = versions.where(begins <= ends).select(
        F.col("product_id").alias("_product"), F.col("price").alias("list_price"), "valid_from", "valid_to",
        F.explode(F.sequence(begins, ends)).alias("_month")).hint("merge")
    valid = (F.col("valid_from") <= F.col("sold_at")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("sold_at")))
    priced = receipts.withColumn("_sold_month", _month(F.col("sold_at"))).join(
        monthly, (F.col("product_id") == F.col("_product")) & (F.col("_sold_month") == F.col("_month")) & valid, "left")
    listed = F.col("list_price") * F.col("quantity")
    return conform(
        priced.withColumns({"list_amount": listed, "discount": listed - F.col("amount")}),
        spec("receipt_id bigint, line_no int, product_id bigint, quantity int, amount decimal(12,2), "
             "list_price decimal(12,2), list_amount decimal(23,2), discount decimal(24,2)"))


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """The rows of each file's latest load; earlier loads of the file are replaced whole."""
    latest = rows.groupBy(F.col("source_file").alias("_file")).agg(F.max("loaded_at").alias("_latest"))
    return rows.join(latest, F.col("source_file").eqNullSafe(F.col("_file"))
                     & F.col("loaded_at").eqNullSafe(F.col("_latest")), "left_semi")


def replace_redelivered_files(typed: DataFrame) -> DataFrame:
    """Fact rows, with their file, in which a file delivered again replaces its earlier rows."""
    return star.fact_sales(latest_deliveries(typed), "source_file")
