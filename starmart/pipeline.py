"""The two batch jobs of the warehouse: load the star schema, then build and publish the marts.

``load_star_schema`` types every staging row and writes the six dimensions and
the fact table, replacing each table's rows; a rerun after a stop or a success
leaves the same seven tables.  ``build_marts`` reads the star tables back,
builds the six marts and sends each to the serving stores.

Tables go to a folder of Parquet tables (one sub-folder per table), or over JDBC
to a relational schema when connection options are given: the schema is
created if missing and each table is truncated and appended, so its definition
(keys, grants, indexes) survives the refresh.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import star as star_plans
from starmart.plans.typed import typed_sales
from starmart.session import materialize
from starmart.sinks import stores
from starmart.sources.intake import Intake
from starmart.sources.staging import read_staging
from starmart.warehouse import marts_of

# Relational schema the star tables are written to over JDBC.
STAR_SCHEMA = "dw"


def table_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_star_table(df: DataFrame, name: str, root: str | None = None,
                     jdbc: Mapping[str, str] | None = None) -> None:
    """Replace one star table's rows, in the folder ``root`` or over JDBC.

    ``jdbc`` holds ``url`` and the connection properties (``user``,
    ``password``, ``driver``); the table goes to :data:`STAR_SCHEMA`.
    """
    if jdbc:
        props = {k: v for k, v in jdbc.items() if k != "url"}
        stores.replace_relational_table(df, jdbc["url"], STAR_SCHEMA, name, props)
    else:
        df.write.mode("overwrite").parquet(table_folder(root, name))


def load_star_schema(typed: DataFrame, root: str | None = None,
                     jdbc: Mapping[str, str] | None = None) -> None:
    """Build and write the seven star tables of the typed sale rows.

    The parsed rows are stored once, so no table parses or hashes staging again.  Each
    table is its own plan over them; Catalyst prunes every scan to the columns that table
    needs, and the dimensions shuffle once each on their key, after a map-side survivor pass.
    """
    typed = materialize(star_plans.source_columns(typed))
    for name in star_plans.STAR_TABLE_NAMES:
        write_star_table(star_plans.star_table(typed, name), name, root, jdbc)


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven star tables written by :func:`load_star_schema` to ``root``."""
    return {name: spark.read.parquet(table_folder(root, name))
            for name in star_plans.STAR_TABLE_NAMES}


def build_marts(star: Mapping[str, DataFrame], stores_root: str,
                wide_column: bool = True, document: bool = True) -> DataFrame:
    """Build the six marts from the star tables and publish each; one row per mart built.

    Returns ``mart`` and ``row_count``: the rows of each mart, NULL-key groups
    included, as counted from the columnar copy's input.
    """
    report = stores.publish_marts(marts_of(star), stores_root, wide_column, document)
    return (report.where(report.sink == "columnar")
            .select("mart", report.rows_written.alias("row_count")))


def full_refresh(spark: SparkSession, staging_path: str, deliveries_path: str,
                 intake_root: str, star_root: str, stores_root: str) -> DataFrame:
    """Take new CSV deliveries into staging, reload the star schema, rebuild the marts.

    Staging is the table at ``staging_path`` and what the intake at ``intake_root`` has
    taken in (see :mod:`starmart.sources.intake`), so a run after a stop adds nothing
    twice; files with a malformed record are rejected whole.  The
    star tables are written under ``star_root`` and read back from there, so
    the marts are built from what was stored and the mart build does not
    recompute the load.  Returns :func:`build_marts`' row count per mart.
    """
    intake = Intake(spark, intake_root)
    intake.add(deliveries_path)
    staging = read_staging(spark, staging_path).unionByName(intake.rows())
    load_star_schema(typed_sales(staging), star_root)
    return build_marts(read_star(spark, star_root), stores_root)
