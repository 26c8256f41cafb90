"""CSV deliveries taken into staging exactly once.

An intake keeps what it took in as numbered loads under one folder: the rows of a
load in ``rows/load=<n>`` and its list of files in ``files/load=<n>``.  The list is
written last and makes the load count, so rows and list appear together.  A run that stops
before leaves nothing to be seen, and the next run takes the same files in again under the
same number, over what the stopped one left.

A delivery is known by its file's name, size and time of change: a file that arrives
again with another content or at another time is a new delivery.  Runs on one folder must
follow each other.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import RAW_COLUMNS, STAGING_SCHEMA, conform
from starmart.session import materialize
from starmart.sinks.serving import read_if_stored
from starmart.sources import deliveries

IDENTITY = ("file_name", "size", "changed_at")
FILES_SCHEMA = ("file_name string, size long, changed_at timestamp, records long, bad_records long, "
                "first_bad_record long, reason string, load int")


def delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and identity of every file in a folder; the files themselves are not read."""
    return spark.read.format("binaryFile").load(path).select(
        "path", F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").alias("size"), F.col("modificationTime").alias("changed_at"))


class Intake:
    """Deliveries taken in so far under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def files(self) -> DataFrame:
        """Every file that was looked at: ``reason`` says why it was rejected and is NULL for accepted ones."""
        stored = read_if_stored(self.spark, f"{self.root}/files")
        return self.spark.createDataFrame([], FILES_SCHEMA) if stored is None else stored

    def rows(self) -> DataFrame:
        """The rows of all accepted files, in the staging columns."""
        loads = self.files().agg(F.max("load")).first()[0]
        stored = None if loads is None else read_if_stored(self.spark, f"{self.root}/rows")
        if stored is None:
            return self.spark.createDataFrame([], STAGING_SCHEMA)
        return conform(stored.where(F.col("load") <= loads), [(f.name, f.dataType) for f in STAGING_SCHEMA.fields])

    def add(self, path: str) -> DataFrame:
        """Take in the files under ``path`` that are new, and return them as :meth:`files` lists them.

        A file with a record of another number of fields is rejected whole.
        """
        known = self.files()
        load = (known.agg(F.max("load")).first()[0] or 0) + 1
        new = materialize(delivered_files(self.spark, path).join(known, list(IDENTITY), "left_anti"))
        # The reader keeps the paths of its files on Spark's driver as well.
        paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", row.path) for row in new.select("path").toLocalIterator()]
        if not paths:
            return known.limit(0)
        parsed = materialize(deliveries.parse_deliveries(self.spark, paths))
        rows = deliveries.accepted_rows(parsed).withColumn("loaded_at", F.current_timestamp())
        rows.write.mode("overwrite").parquet(f"{self.root}/rows/load={load}")
        counts = deliveries.records_by_file(parsed).withColumnRenamed("source_file", "file_name")
        reason = F.format_string(f"%d of %d records have not {len(RAW_COLUMNS)} fields, the first of them is record %d",
                                 "bad_records", "records", "first_bad_record")
        new.join(counts, "file_name", "left").select(
            *IDENTITY, F.coalesce("records", F.lit(0)).alias("records"),
            F.coalesce("bad_records", F.lit(0)).alias("bad_records"), "first_bad_record",
            F.when(F.col("bad_records") > 0, reason).alias("reason"),
        ).write.mode("overwrite").parquet(f"{self.root}/files/load={load}")
        return self.files().where(F.col("load") == load)
