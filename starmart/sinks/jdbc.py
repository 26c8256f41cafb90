"""Statements and catalogue look-ups over one JDBC connection of Spark's driver."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def _connection(spark: SparkSession, url: str, properties: Mapping[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        # Drivers register themselves when their class is loaded.
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        yield connection
    finally:
        connection.close()


def run_statements(spark: SparkSession, url: str, properties: Mapping[str, str],
                   statements: Sequence[str]) -> None:
    """Run statements, all or none of them where the database has transactions."""
    with _connection(spark, url, properties) as connection:
        together = connection.getMetaData().supportsTransactions()
        if together:
            connection.setAutoCommit(False)
        try:
            statement = connection.createStatement()
            for text in statements:
                statement.execute(text)
            statement.close()
            if together:
                connection.commit()
        except Exception:
            if together:
                connection.rollback()
            raise


def _names(found, column: str) -> set[str]:
    names = set()
    while found.next():
        names.add(found.getString(column).lower())
    found.close()
    return names


def ensure_schema(spark: SparkSession, url: str, properties: Mapping[str, str], schema: str) -> None:
    """Create the relational schema ``schema`` unless the database already has it.

    The check reads the driver's schema list, so it works on databases without
    ``CREATE SCHEMA IF NOT EXISTS``; names compare case-insensitively, as
    unquoted SQL names do.
    """
    with _connection(spark, url, properties) as connection:
        exists = schema.lower() in _names(connection.getMetaData().getSchemas(), "TABLE_SCHEM")
    if not exists:
        run_statements(spark, url, properties, [f"CREATE SCHEMA {schema}"])


def has_table(spark: SparkSession, url: str, properties: Mapping[str, str], schema: str, table: str) -> bool:
    """Whether the schema has a table of that name, in any case."""
    with _connection(spark, url, properties) as connection:
        data = connection.getMetaData()
        for name in (schema, schema.upper()):
            if table.lower() in _names(data.getTables(None, name, "%", None), "TABLE_NAME"):
                return True
    return False
