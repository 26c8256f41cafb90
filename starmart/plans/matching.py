"""Records of one business under several keys, found by shared contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.session import materialize


def _records(dimension: DataFrame, fact: DataFrame, kind: str) -> DataFrame:
    """Key, contact details and revenue of each store or supplier."""
    key = f"{kind}_key"
    revenue = fact.groupBy(key).agg(F.sum("total_price").alias("revenue"))
    return dimension.select(key, "email", "phone").join(revenue, key, "left").select(
        F.lit(kind).alias("kind"), F.col(key).alias("record_key"), "email", "phone", "revenue")


def store_supplier_matching(dim_store: DataFrame, dim_supplier: DataFrame, fact: DataFrame) -> DataFrame:
    """The business of each store and supplier record, with all its records and revenue.

    Records of one kind that share an e-mail (case and edge spaces aside) or the digits
    of a phone number are one business, also through a chain of such links.  Each
    record is linked to the smallest one with the same detail, never to all of them.
    """
    records = materialize(_records(dim_store, fact, "store").union(_records(dim_supplier, fact, "supplier"))
                          .withColumn("node", F.concat_ws(":", "kind", "record_key")))
    details = records.select("kind", "node", F.explode(F.array(
        F.struct(F.lit("email").alias("type"), F.lower(F.trim("email")).alias("value")),
        F.struct(F.lit("phone").alias("type"), F.regexp_replace("phone", "[^0-9]", "").alias("value")),
    )).alias("detail")).select("kind", "node", "detail.*").where("value != ''")
    shared = ["kind", "type", "value"]
    links = details.join(details.groupBy(shared).agg(F.min("node").alias("smallest")), shared)
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("smallest").alias("b")))
    placed = materialize(records.join(groups, "node", "left").select(
        "kind", "record_key", "revenue", F.coalesce("component", "node").alias("business")))
    businesses = placed.groupBy("business").agg(
        F.min("record_key").alias("business_key"), F.count("*").alias("records"),
        F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"))
    return placed.join(businesses, "business").select(
        "kind", "record_key", "business_key", "records", "total_revenue")
