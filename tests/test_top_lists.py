"""Top lists, which rank only the head of a mart, against the ranks of the whole mart."""

import pytest

from starmart.operators.ranking import global_dense_rank
from starmart.plans import reports

# Made up: equal sales at the border of the list, and sales without a product id among the best.
ROWS = [(None, 90, 9), (1, 90, 9), (2, 95, 1), (3, 80, 5), (4, 80, 5), (5, 80, 5), (6, 80, None), (7, None, 3), (8, 10, 1)]


@pytest.mark.parametrize("k", [1, 2, 3, 4, 8, 20])
def test_top_products_follow_the_rank_of_the_mart(spark, k):
    mart = spark.createDataFrame(ROWS, "product_id int, total_units_sold long, total_revenue int").selectExpr(
        "*", "'n' as product_name", "'c' as product_category")
    ranked = global_dense_rank(mart, [("total_units_sold", "desc"), ("total_revenue", "desc")], "rank_by_units")
    whole = sorted((r.rank_by_units, r.product_id) for r in ranked.where("product_id is not null").collect())
    for with_ties, want in ((False, whole[:k]), (True, [x for x in whole if x[0] <= k])):
        rows = reports.top_products(mart, k, with_ties).orderBy("position").collect()
        assert [(r.rank_by_units, r.product_id) for r in rows] == want
        assert [r.position for r in rows] == list(range(1, len(want) + 1))
