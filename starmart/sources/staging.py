"""Reading the staging table and the served copies of the marts.

Staging is stored as Parquet with the fifty text columns and two lineage
columns.  Reads select the declared columns by name, so a wider file does not
change the job, and Catalyst prunes what a job does not use down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import STAGING_SCHEMA, conform


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``name.parquet`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_staging(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Staging rows at ``path``: the fifty text columns, ``source_file`` and ``loaded_at``.

    ``partitions`` spreads a table that was written as a few large row groups, which
    only as many tasks can read.
    """
    df = spark.read.parquet(path)
    rows = conform(df, [(f.name, f.dataType) for f in STAGING_SCHEMA.fields])
    return rows if partitions is None else rows.repartition(partitions)
