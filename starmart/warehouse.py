"""The warehouse as a chain of lazy DataFrames: staging -> typed rows -> star -> marts.

Each call adds to a logical plan, and only the tables a caller reads are computed;
marts with ranks store their totals first, which runs a job.  Callers that read one intermediate several times
materialise it themselves (see :func:`starmart.session.materialize`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import marts as mart_plans
from starmart.plans import star as star_plans
from starmart.plans.typed import typed_sales
from starmart.session import materialize
from starmart.sources.staging import read_staging, table_path

STAGING_TABLE = "mock_data"


def staging(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table stored in ``folder``."""
    return read_staging(spark, table_path(folder, STAGING_TABLE))


def typed(spark: SparkSession, folder: str) -> DataFrame:
    return typed_sales(staging(spark, folder))


class StarTables(Mapping):
    """The seven star tables of one typed frame, each built when first read.

    A job that needs only the fact table never defines the dimensions; with
    ``stored``, the parsed rows and each table are computed once and kept (see
    :func:`starmart.session.materialize`), for jobs that read the star several
    times: the fact is nine narrow columns, the dimensions one row per key.
    """

    def __init__(self, typed_rows: DataFrame, stored: bool = False):
        self._typed = materialize(star_plans.source_columns(typed_rows)) if stored else typed_rows
        self._stored = stored
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            if name not in star_plans.STAR_TABLE_NAMES:
                raise KeyError(name)
            df = star_plans.star_table(self._typed, name)
            self._built[name] = materialize(df) if self._stored else df
        return self._built[name]

    def __iter__(self):
        return iter(star_plans.STAR_TABLE_NAMES)

    def __len__(self) -> int:
        return len(star_plans.STAR_TABLE_NAMES)


def star(spark: SparkSession, folder: str, stored: bool = False) -> StarTables:
    """The seven star tables over the staging table in ``folder``."""
    return StarTables(typed(spark, folder), stored)


def marts_of(star_tables: Mapping[str, DataFrame], names=None,
             ranked: bool = True, sales: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Marts built from star tables; ``names`` limits which (default all six).

    ``sales`` gives each mart its sales as partial sums, in place of the fact table.  Without ``ranked`` they lack their ranks and group totals, which cost a sort of
    the whole mart each; the other columns and the rows are the same.
    """
    s = star_tables

    def fact(name: str) -> DataFrame:
        return s["fact_sales"] if sales is None else sales[name]

    builders = {
        "mart_product_sales": lambda: mart_plans.mart_product_sales(
            fact("mart_product_sales"), s["dim_product"], ranked),
        "mart_customer_sales": lambda: mart_plans.mart_customer_sales(
            fact("mart_customer_sales"), s["dim_customer"], ranked),
        "mart_time_sales": lambda: mart_plans.mart_time_sales(fact("mart_time_sales"), s["dim_date"]),
        "mart_store_sales": lambda: mart_plans.mart_store_sales(fact("mart_store_sales"), s["dim_store"], ranked),
        "mart_supplier_sales": lambda: mart_plans.mart_supplier_sales(
            fact("mart_supplier_sales"), s["dim_supplier"], s["dim_product"], ranked),
        "mart_product_quality": lambda: mart_plans.mart_product_quality(
            fact("mart_product_quality"), s["dim_product"]),
    }
    wanted = list(builders) if names is None else list(names)
    return {n: builders[n]() for n in wanted}


def mart(spark: SparkSession, folder: str, name: str, ranked: bool = True) -> DataFrame:
    """One mart over the staging table in ``folder``."""
    return marts_of(star(spark, folder), [name], ranked)[name]


def marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return marts_of(star(spark, folder, stored=True))
