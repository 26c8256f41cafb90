"""The whole-table dense rank equals the single-window dense rank, however many ranges it takes."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.ranking import global_dense_rank, global_dense_ranks, ranked_up_to, row_positions


def _table(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        a = None if i % 97 == 0 else rnd.randint(0, 40)
        b = None if i % 89 == 0 else rnd.randint(0, 5)
        rows.append((i, a, b))
    return spark.createDataFrame(rows, "id int, a int, b int").repartition(7)


def _expected(df, order):
    w = Window.orderBy(*[F.col(c).desc_nulls_last() for c, _ in order])
    return {r.id: r.r for r in df.select("id", F.dense_rank().over(w).alias("r")).collect()}


def test_dense_rank_in_any_number_of_ranges(spark):
    df = _table(spark)
    order = [("a", "desc"), ("b", "desc")]
    for ranges in (None, 1, 17):
        assert {r.id: r.r for r in global_dense_rank(df, order, "r", ranges).collect()} == _expected(df, order)


def test_no_window_over_all_rows(spark):
    df = _table(spark)
    ranked = global_dense_rank(df, [("id", "desc")], "r", 9)
    # The only single-task step counts ranges, of which there are nine at most.
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "dense_rank" not in plan and "row_number" not in plan


def test_row_positions(spark):
    df = _table(spark).select("id")
    got = {r.id: r.pos for r in row_positions(df, [("id", "desc")], "pos", 30).collect()}
    assert got == {i: 3000 - i for i in range(3000)}


def test_head_with_ties_equals_the_whole_rank(spark):
    df = _table(spark)
    order = [("a", "desc"), ("b", "desc")]
    want = {i: r for i, r in _expected(df, order).items() if r <= 5}
    head = ranked_up_to(df, order, "r", 5)
    assert {r.id: r.r for r in head.collect()} == want and len(want) > 5


def test_ranks_in_two_orders_of_the_same_columns(spark):
    df = _table(spark)
    orders = {"x": [("a", "desc"), ("b", "desc")], "y": [("b", "desc"), ("a", "desc")]}
    rows = global_dense_ranks(df, orders).collect()
    for name, order in orders.items():
        assert {r.id: r[name] for r in rows} == _expected(df, order)
