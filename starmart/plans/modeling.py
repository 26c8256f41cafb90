"""Models over the marts: customer behaviour segments and a monthly revenue forecast.

Both run as Spark jobs over the marts, which the fact table feeds through one
aggregation each, so their work grows with the sales and not with the driver.
Segments come from MLlib's distributed k-means (each iteration one aggregation
of per-task partial sums); the forecast fits a linear trend with SQL regression
aggregates and a seasonal factor per calendar month with one group-by.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schemas import conform, spec, struct_of
from starmart.session import materialize

SEGMENT_FEATURES = ("total_spent", "orders_count", "avg_check")
KMEANS_K = 4
KMEANS_MAX_ITER = 1000
KMEANS_TOL = 1e-6
KMEANS_SEED = 7
FORECAST_HORIZON = 12
SEGMENT_COLUMNS = spec(
    "customer_id int, total_spent decimal(22,2), orders_count bigint, "
    "avg_check decimal(23,2), segment int")


def customer_features(customer_totals: DataFrame) -> DataFrame:
    """One row per customer id with spend, sale lines and average check as doubles.

    A customer whose every amount is missing has no spend; it counts as 0 so
    the customer is still placed in a segment.
    """
    rows = customer_totals.where(F.col("customer_id").isNotNull())
    return rows.select(
        "customer_id", "total_spent", "orders_count", "avg_check",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_{c}")
          for c in SEGMENT_FEATURES])


def fit_customer_segments(features: DataFrame, k: int = KMEANS_K, seed: int = KMEANS_SEED,
                          max_iter: int = KMEANS_MAX_ITER, tol: float = KMEANS_TOL):
    """Standardise the three features and run k-means until centres move less than ``tol``.

    Standardising keeps spend (money) from drowning out line counts.  Returns
    the fitted pipeline model.
    """
    assembler = VectorAssembler(inputCols=[f"_{c}" for c in SEGMENT_FEATURES],
                                outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_features",
                    predictionCol="_cluster", initMode="k-means||")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    if model.stages[2].summary.numIter >= max_iter:
        raise RuntimeError(f"k-means did not settle within {max_iter} iterations")
    return model


def customer_kmeans_segments(customer_totals: DataFrame, k: int = KMEANS_K,
                             seed: int = KMEANS_SEED) -> DataFrame:
    """Each customer with its behaviour segment, 1 being the cluster of highest mean spend.

    ``customer_totals`` holds the customer sales mart's id, spend, sale-line
    and average-check columns (the mart itself, or its totals before ranking).
    The features are stored once: the scaler fit, the k-means iterations and
    the final assignment all read them instead of re-aggregating the sales.
    Cluster ids from k-means are arbitrary; they are renumbered by the
    centres' spend (high first), so segment 1 always means top spenders.  The
    centres are ``k`` small vectors, the only values that reach the driver.
    """
    features = materialize(customer_features(customer_totals))
    if len(features.take(2)) < 2:
        # One customer has nothing to be told apart from.
        return conform(features.withColumn("segment", F.lit(1)), SEGMENT_COLUMNS)
    model = fit_customer_segments(features, k, seed)
    scaler, kmeans = model.stages[1], model.stages[2]
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    spend_of = {i: float(c[0]) * (std[0] or 1.0) + mean[0]
                for i, c in enumerate(kmeans.clusterCenters())}
    order = sorted(spend_of, key=lambda i: (-spend_of[i], i))
    relabel = F.create_map(*[x for new, old in enumerate(order, 1)
                             for x in (F.lit(old), F.lit(new))])
    out = model.transform(features).withColumn("segment", relabel[F.col("_cluster")])
    return conform(out, SEGMENT_COLUMNS)


def month_index(year: F.Column, month: F.Column) -> F.Column:
    """Months since year 0, so consecutive months differ by one across years."""
    return year * 12 + (month - 1)


def monthly_revenue_forecast(mart_time_sales: DataFrame,
                             horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Revenue forecast for the ``horizon`` months after the last month with sales.

    Model: a least-squares linear trend over the month index, times a seasonal
    factor per calendar month (the mean ratio of actual to trend revenue in
    that month over the history; 1 when the month never occurred or the trend
    is not positive).  A history of one month is a flat trend at its revenue.
    """
    history = (mart_time_sales
               .where(F.col("year").isNotNull() & F.col("month").isNotNull()
                      & F.col("total_revenue").isNotNull())
               .select(month_index(F.col("year"), F.col("month")).alias("t"), "month",
                       F.col("total_revenue").cast("double").alias("revenue")))
    fit = history.agg(
        F.regr_slope("revenue", "t").alias("slope"),
        F.regr_intercept("revenue", "t").alias("intercept"),
        F.avg("revenue").alias("mean"),
        F.max("t").alias("last")).first()
    out_spec = spec("year int, month int, forecast_revenue decimal(22,2), "
                    "trend double, seasonal_factor double")
    spark = mart_time_sales.sparkSession
    if fit["last"] is None:
        return spark.createDataFrame([], struct_of(out_spec))
    slope = fit["slope"] if fit["slope"] is not None else 0.0
    intercept = fit["intercept"] if fit["intercept"] is not None else fit["mean"]

    def trend(t: F.Column) -> F.Column:
        return F.lit(intercept) + F.lit(slope) * t

    seasonal = (history.where(trend(F.col("t")) > 0)
                .groupBy("month")
                .agg(F.avg(F.col("revenue") / trend(F.col("t"))).alias("seasonal_factor")))
    ahead = spark.range(1, horizon + 1).select((F.lit(fit["last"]) + F.col("id")).alias("t"))
    ahead = ahead.select(
        "t", F.floor(F.col("t") / 12).cast("int").alias("year"),
        (F.col("t") % 12 + 1).cast("int").alias("month"))
    out = (ahead.join(seasonal, "month", "left")
           .withColumn("seasonal_factor", F.coalesce(F.col("seasonal_factor"), F.lit(1.0)))
           .withColumn("trend", trend(F.col("t")))
           .withColumn("forecast_revenue", F.greatest(F.col("trend") * F.col("seasonal_factor"),
                                                      F.lit(0.0)))
           .orderBy("t"))
    return conform(out, out_spec)
