"""Jobs over till receipts, against plain loops on made-up lines."""

import datetime as dt
import os
import random
from itertools import product

from starmart.plans.history import receipt_price_check
from starmart.plans.sequences import purchase_sequences

START = dt.datetime(2021, 1, 30)
LINES = "receipt_id long, line_no int, product_id long, quantity int, amount decimal(12,2), sold_at timestamp"


def test_prices_valid_when_paid(spark):
    rnd, day = random.Random(5), dt.timedelta(days=1)
    versions = []
    for item in range(6):
        at = START + rnd.randint(0, 40) * day
        for _ in range(rnd.randint(1, 5)):
            end = at + rnd.randint(1, 60) * day
            versions.append((item, rnd.choice([None, 100, 250]), at, end))
            at = end
        versions[-1] = (*versions[-1][:3], None)
    sales = [(i, 1, rnd.choice([None, 7, *[0] * 5, *range(6)]), rnd.choice([None, 1, 3]), rnd.choice([None, 200]),
              START + rnd.randint(0, 400) * day / 2) for i in range(400)]
    sales += [sales[0], (999, 1, versions[0][0], 1, 5, versions[0][2])]
    history = spark.createDataFrame(
        versions, "product_id int, price int, valid_from timestamp, valid_to timestamp").selectExpr(
        "product_id", "cast(price as decimal(12,2)) price", "valid_from", "valid_to")
    table = spark.createDataFrame(sales, LINES.replace("decimal(12,2)", "int")).selectExpr(
        "*", "cast(amount as decimal(12,2)) paid").drop("amount").withColumnRenamed("paid", "amount")
    want = []
    for receipt, _, item, quantity, amount, at in sales:
        price = next((p for i, p, a, b in versions if i == item and a <= at and (b is None or b > at)), None)
        listed = None if price is None or quantity is None else price * quantity
        want.append((receipt, price, listed, None if listed is None or amount is None else listed - amount))
    got = [(r.receipt_id, *(None if v is None else int(v) for v in (r.list_price, r.list_amount, r.discount)))
           for r in receipt_price_check(table, history).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_sequences_match_a_search_through_all_of_them(spark):
    rnd = random.Random(2)
    visits = [(customer, rnd.choice([None, 1, 1, 2, 3, 4]), START + dt.timedelta(days=rnd.randint(0, 5)))
              for customer in [*range(25), None] for _ in range(rnd.randint(1, 9))]
    table = spark.createDataFrame(visits, "customer_id long, product_id long, sold_at timestamp")
    bought = {}
    for customer, item, at in visits:
        if customer is not None and item is not None:
            bought.setdefault(customer, []).append((at, item))

    def followers(sequence):
        def follows(lines):
            at = None
            for item in sequence:
                at = min((t for t, x in lines if x == item and (at is None or t > at)), default=None)
                if at is None:
                    return False
            return True
        return sum(map(follows, bought.values()))

    want = {}
    for length in range(2, 7):
        for sequence in product((1, 2, 3, 4), repeat=length):
            if (n := followers(sequence)) >= 5:
                want[" > ".join(map(str, sequence))] = (n, round(n / followers(sequence[:-1]), 9), length, sequence[-1])
    got = {r.sequence: (r.customers, round(r.confidence, 9), r.length, r.next_product)
           for r in purchase_sequences(table).collect()}
    assert got == want and max(v[2] for v in want.values()) > 2
    assert purchase_sequences(table.limit(0)).count() == 0


def test_the_monthly_price_list_is_never_sent_to_every_task(spark):
    """However small the stored history is: a version stands in the list once for each month."""
    history = spark.createDataFrame([(1, START, None)], "product_id int, valid_from timestamp, valid_to timestamp")
    lines = spark.createDataFrame([(i, 1, 1, 2, None, START + dt.timedelta(days=40 * i)) for i in range(50)], LINES)
    checked = receipt_price_check(lines, history.selectExpr("*", "cast(3 as decimal(12,2)) price"))
    assert "Broadcast" not in checked._jdf.queryExecution().executedPlan().toString()
    assert [int(r.list_amount) for r in checked.collect()] == [6] * 50
