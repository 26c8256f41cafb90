"""Relational reads and table replacement over an embedded in-memory Derby database."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from starmart.sinks import jdbc, stores

from staging_rows import staging_frame

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def fresh_url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:12]};create=true"


def odd_staging(spark):
    rows = [
        {"id": "1", "customer_first_name": "Zoë", "product_name": "  spaced  "},
        {"id": "1", "customer_first_name": "Zoë", "product_name": "  spaced  "},
        {"id": "2", "customer_first_name": "", "customer_last_name": None},
        {"id": "3", "customer_first_name": "MiXeD", "store_city": "São Paulo"},
    ]
    early = staging_frame(spark, rows[:2], loaded_at=dt.datetime(2021, 1, 1))
    late = staging_frame(spark, rows[2:], source_file="b.csv",
                         loaded_at=dt.datetime(2021, 6, 1, 8, 30))
    return early.unionByName(late)


def test_replace_keeps_table_definition(spark):
    url = fresh_url()
    jdbc.ensure_schema(spark, url, DERBY, "dw")
    jdbc.ensure_schema(spark, url, DERBY, "dw")
    jdbc.run_statements(spark, url, DERBY,
                        ['CREATE TABLE dw.t ("k" INT, "v" VARCHAR(40))'])
    old = spark.createDataFrame([(1, "old"), (2, "gone")], "k int, v string")
    new = spark.createDataFrame([(1, "new"), (3, "added")], "k int, v string")
    stores.replace_relational_table(old, url, "dw", "t", DERBY)
    stores.replace_relational_table(new, url, "dw", "t", DERBY)
    back = spark.read.format("jdbc").option("url", url).option("dbtable", "dw.t") \
        .options(**DERBY).load()
    assert sorted(tuple(r) for r in back.collect()) == [(1, "new"), (3, "added")]
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        cols = conn.getMetaData().getColumns(None, "DW", "T", "v")
        assert cols.next()
        assert cols.getString("TYPE_NAME") == "VARCHAR"
    finally:
        conn.close()
