"""Stored intermediate results: one folder per session, on storage every executor can reach.

Results that are read more than once, or that end an iteration, are written as
Parquet and read back: they are computed once, the lineage is cut, and a lost
executor loses nothing.  The files go to the folder named by
``spark.checkpoint.dir``, or to ``spark.sql.warehouse.dir`` where that is unset.
All files of a session share one folder, which :func:`release` deletes once the
results built on them have been read.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Scratch folder of each running application, made on first use.
_folders: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The folder shared by all executors under which intermediates are stored."""
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        set_in_context = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = (set_in_context.get() if set_in_context.isDefined()
                  else spark.conf.get("spark.sql.warehouse.dir"))
    # Hadoop writes local addresses with one slash, other readers expect three.
    return re.sub("^file:/(?!/)", "file:///", folder.rstrip("/"))


def run_folder(spark: SparkSession) -> str:
    """This session's own folder for intermediates; the name is new for every run."""
    app = spark.sparkContext.applicationId
    if app not in _folders:
        _folders[app] = f"{shared_root(spark)}/starmart-{uuid.uuid4().hex}"
    return _folders[app]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path inside the session's folder, for a job that stages files."""
    return f"{run_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, file_rows: int | None = None) -> DataFrame:
    """Compute ``df`` once and return a frame that reads the stored result.

    Parquet is read some thousand rows of a file at a time.  Where rows hold megabytes each,
    ``file_rows`` keeps files, and so what a task holds, small.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stored")
    writer = df.write.option("maxRecordsPerFile", file_rows) if file_rows else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release(spark: SparkSession) -> None:
    """Delete the intermediates this session stored; frames that read them end here."""
    folder = _folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
