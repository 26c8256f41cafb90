"""Customer segments and the revenue forecast, checked by brute force on small frames."""

import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart import warehouse as wh
from starmart.plans import modeling
from starmart.schemas import MART_TABLES, struct_of


def customer_mart(spark, rows):
    return spark.createDataFrame(rows, struct_of(MART_TABLES["mart_customer_sales"]))


def time_mart(spark, rows):
    return spark.createDataFrame(rows, struct_of(MART_TABLES["mart_time_sales"]))


def test_segments_recover_separated_groups(spark):
    rows = []
    # Three made-up behaviour groups, far apart in spend and line count.
    for i in range(20):
        rows.append((100 + i, "A", Decimal(90000 + 50 * i), 90 + i % 3, Decimal(1000 + i), 1))
        rows.append((200 + i, "B", Decimal(30000 + 50 * i), 30 + i % 3, Decimal(1000 + i), 1))
        rows.append((300 + i, "C", Decimal(1000 + 10 * i), 2 + i % 2, Decimal(500 + i), 1))
    # Odd rows: a NULL customer id group, and a customer with no known spend.
    rows.append((None, "X", Decimal(5), 1, Decimal(5), 1))
    rows.append((400, "C", None, 2, None, 1))
    out = modeling.customer_kmeans_segments(customer_mart(spark, rows), k=3).collect()
    seg = {r["customer_id"]: r["segment"] for r in out}
    assert len(out) == len(seg) == 61
    assert None not in seg
    assert {seg[100 + i] for i in range(20)} == {1}
    assert {seg[200 + i] for i in range(20)} == {2}
    assert {seg[300 + i] for i in range(20)} | {seg[400]} == {3}


def test_segments_are_nearest_centres(spark, data_dir):
    mart = wh.mart(spark, os.path.join(data_dir, "sf0.001"), "mart_customer_sales")
    features = modeling.customer_features(mart)
    model = modeling.fit_customer_segments(features)
    scaler, kmeans = model.stages[1], model.stages[2]
    centres = np.array(kmeans.clusterCenters())
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    rows = model.transform(features).select(
        "_total_spent", "_orders_count", "_avg_check", "_cluster").collect()
    for r in rows:
        x = (np.array([r[0], r[1], r[2]]) - mean) / np.where(std > 0, std, 1.0)
        d = ((centres - x) ** 2).sum(axis=1)
        assert d[r["_cluster"]] <= d.min() + 1e-9
    segments = jobs.customer_kmeans_segments(spark, os.path.join(data_dir, "sf0.001"))
    assert segments.count() == mart.where("customer_id IS NOT NULL").count()
    assert {r[0] for r in segments.select("segment").distinct().collect()} <= {1, 2, 3, 4}


def test_forecast_matches_least_squares(spark):
    season = [1.2, 0.8, 1.0, 1.1, 0.9, 1.0, 1.3, 0.7, 1.0, 1.0, 1.05, 0.95]
    rows, ts, revenue = [], [], []
    for year in (2021, 2022):
        for month in range(1, 13):
            t = year * 12 + month - 1
            value = (1000.0 + 10.0 * (t - 2021 * 12)) * season[month - 1]
            rows.append((year, month, Decimal(f"{value:.2f}"), 10, Decimal("1.00")))
            ts.append(t)
            revenue.append(float(f"{value:.2f}"))
    # Odd rows: a NULL month group, which is not history.
    rows.append((None, None, Decimal("99999.00"), 1, Decimal("1.00")))
    slope, intercept = np.polyfit(ts, revenue, 1)
    factor = {}
    for t, v in zip(ts, revenue):
        factor.setdefault(t % 12 + 1, []).append(v / (intercept + slope * t))
    out = modeling.monthly_revenue_forecast(time_mart(spark, rows), horizon=14).collect()
    assert [(r["year"], r["month"]) for r in out] == (
        [(2023, m) for m in range(1, 13)] + [(2024, 1), (2024, 2)])
    for r in out:
        t = r["year"] * 12 + r["month"] - 1
        want = (intercept + slope * t) * np.mean(factor[r["month"]])
        assert r["trend"] == pytest.approx(intercept + slope * t, rel=1e-9)
        assert float(r["forecast_revenue"]) == pytest.approx(want, abs=0.01)


def test_forecast_single_month_and_empty(spark):
    one = modeling.monthly_revenue_forecast(
        time_mart(spark, [(2020, 5, Decimal("300.00"), 3, Decimal("100.00"))]), horizon=2).collect()
    assert [(r["year"], r["month"], float(r["forecast_revenue"])) for r in one] == [
        (2020, 6, 300.0), (2020, 7, 300.0)]
    empty = modeling.monthly_revenue_forecast(time_mart(spark, []))
    assert empty.count() == 0
    assert empty.columns == ["year", "month", "forecast_revenue", "trend", "seasonal_factor"]
