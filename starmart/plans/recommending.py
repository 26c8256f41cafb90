"""Products that a customer has not bought yet but is likely to, learned from what all customers bought."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.schemas import conform, spec
from starmart.session import materialize

#: Products with the longest vectors, which every customer is compared with first.
LEADING = 4_096
#: Customers and products that are compared at once, about.
CUSTOMERS, PRODUCTS = 2_048, 4_096
#: Customers whose scores a task holds at a time.
_SCORED = 256
#: Blocks in a stored file, so that tasks can share them evenly.
_FILE_BLOCKS = 4


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _new_scores(customers: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The score of each product (``ids`` ascend) for each customer; minus infinity for those they bought."""
    scores = _matrix(customers["features"]) @ vectors.T
    bought = customers["bought"].flatten().to_numpy()
    owner = np.repeat(np.arange(len(customers)), customers["bought"].value_lengths().to_numpy())
    place = np.minimum(np.searchsorted(ids, bought), len(ids) - 1)
    here = ids[place] == bought
    scores[owner[here], place[here]] = -np.inf
    return scores


def _with_floor(customers: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """``customers`` with a score that their ``k`` best reach (``floor``), and how long a product's vector must be for it."""
    leading = products.orderBy(F.desc("length"), "product_id").limit(LEADING).toArrow().sort_by("product_id")
    ids, vectors = leading["product_id"].to_numpy(), _matrix(leading["features"].combine_chunks())
    longest = float(np.linalg.norm(vectors, axis=1).max())
    # The best of each of many small groups: k of them are as good as the last of these k.
    size = max(1, len(ids) // (16 * k))

    def compare(batches):
        for batch in batches:
            for part in (batch.slice(i, _SCORED) for i in range(0, len(batch), _SCORED)):
                scores = _new_scores(part, ids, vectors)
                best = scores[:, :len(ids) // size * size].reshape(len(part), -1, size).max(axis=2)
                last = np.partition(best, -k, axis=1)[:, -k] if best.shape[1] >= k else np.full(len(part), -np.inf)
                length = np.linalg.norm(_matrix(part["features"]), axis=1)
                # Scores are rounded differently each time that they are computed.
                floor = last - 1e-5 * longest * length
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(floor, pa.float64()), pa.array(floor / np.maximum(length, 1e-30), pa.float64())],
                    [*part.schema.names, "floor", "needed"])

    columns = "customer_id int, features array<float>, bought array<int>"
    return customers.select("customer_id", "features", "bought").mapInArrow(
        compare, f"{columns}, floor double, needed double")


def _blocks(rows: DataFrame, size: int, order, key: str, name: str, *bound) -> DataFrame:
    """Rows next to each other in ``order``, about ``size`` in a row, as an array that ascends by ``key``."""
    dealt = rows.repartitionByRange(-(-rows.count() // size) or 1, order, key)
    return materialize(dealt.groupBy(F.spark_partition_id().alias("block")).agg(
        F.sort_array(F.collect_list(F.struct(key, *(c for c in rows.columns if c != key)))).alias(name), *bound), _FILE_BLOCKS)


def best_new_products(customers: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """``customer_id``, ``product_id`` and ``score`` of at least the ``k`` best products that each customer has not bought.

    ``customers`` have a vector (``features``) and the products they ``bought``; a score is the product of two vectors.
    It is at most the product of their lengths.  A first look at the products with the longest vectors
    gives each customer a score to beat, and only products long enough for it are compared afterwards, a block
    of customers with a block of products at a time.  No product that could be among the best is left out.
    """
    products = materialize(products.select("product_id", "features", F.sqrt(F.aggregate(
        "features", F.lit(0.0), lambda total, x: total + x * x)).alias("length")))
    customers = materialize(_with_floor(customers, products, k))
    pairs = _blocks(customers, CUSTOMERS, F.col("needed"), "customer_id", "customers", F.min("needed").alias("needed")).join(
        _blocks(products, PRODUCTS, F.desc("length"), "product_id", "products", F.max("length").alias("length")),
        F.col("length") >= F.col("needed"))

    def compare(batches):
        for batch in batches:
            for row in range(len(batch)):
                there, here = (pa.RecordBatch.from_struct_array(batch[c][row].values) for c in ("products", "customers"))
                ids, vectors = there["product_id"].to_numpy(), _matrix(there["features"])
                for part in (here.slice(i, _SCORED) for i in range(0, len(here), _SCORED)):
                    scores = _new_scores(part, ids, vectors)
                    # Above minus infinity, so that nothing bought is found.
                    floor = np.maximum(part["floor"].to_numpy(), np.finfo(np.float32).min).astype(np.float32)
                    owner, place = np.divmod(np.flatnonzero(scores >= floor[:, None]), len(ids))
                    found = scores[owner, place]
                    order = np.lexsort((place, -found, owner))
                    first = order[np.arange(len(order)) - np.searchsorted(owner, owner) < k]
                    yield pa.RecordBatch.from_arrays(
                        [part["customer_id"].take(pa.array(owner[first])), pa.array(ids[place[first]]),
                         pa.array(found[first])], ["customer_id", "product_id", "score"])

    return pairs.select("customers", "products").mapInArrow(compare, "customer_id int, product_id int, score float")


def product_recommendations(fact: DataFrame, dim_product: DataFrame, k: int = 10, factors: int = 16,
                            rounds: int = 10, weight: float = 10.0, seed: int = 1) -> DataFrame:
    """The ``k`` best new products of every customer with their position and score.

    Purchases are implicit feedback: how many sale lines a customer has of a product says how
    sure it is that they want it (``weight``), not how much they like it.  The matrix of customers and products is
    factorised by alternating least squares, and :func:`best_new_products` finds the best of all products.
    Customers who bought every product get no row.
    """
    bought = materialize(fact.where("customer_id is not null and product_id is not null")
                         .groupBy("customer_id", "product_id").agg(F.count("*").cast("float").alias("lines")))
    columns = spec("customer_id int, position int, product_id int, product_name string, score double")
    if bought.isEmpty():
        return conform(bought.select("customer_id", "product_id", *(
            F.lit(None).alias(c) for c in ("position", "product_name", "score"))), columns)
    model = ALS(userCol="customer_id", itemCol="product_id", ratingCol="lines", implicitPrefs=True, rank=factors,
                maxIter=rounds, alpha=weight, regParam=0.1, seed=seed).fit(bought)
    customers = model.userFactors.withColumnRenamed("id", "customer_id").join(
        bought.groupBy("customer_id").agg(F.collect_list("product_id").alias("bought")), "customer_id")
    scored = best_new_products(customers, model.itemFactors.withColumnRenamed("id", "product_id"), k)
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    new = scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    names = dim_product.select("product_id", F.col("name").alias("product_name"))
    return conform(new.join(names, "product_id", "left"), columns)
