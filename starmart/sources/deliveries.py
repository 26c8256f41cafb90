"""Reading raw CSV delivery files into the all-text staging layout.

A delivery is a CSV file with a header line and one sale line per record, in
the fifty staging columns.  Every value is kept as written: the fixed all-text
schema is declared (no inference), fields map by position (the header's names
are not checked), nothing is trimmed, cast or case-folded.  ``"`` quotes and
escapes by doubling; quoted fields keep commas, quotes and line breaks; an empty
unquoted field is NULL while ``""`` is the empty string.

A file is accepted or rejected whole: one record whose field count is not fifty
rejects the file, so a half-written or mis-exported delivery never half-loads.

Each file is parsed by one task (quoted line breaks make a file unsplittable),
and many files are read by many tasks.  The parse is stored once (see
:func:`starmart.session.materialize`) and feeds both the accepted rows and the
reject list, so no file is parsed twice and a lost executor does not re-parse.
The reject list is one row per bad file, so the anti-join that drops rejected
files' rows is broadcast by adaptive execution once the list is measured small,
and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import RAW_COLUMNS
from starmart.session import materialize

MALFORMED = "_malformed_record"
_POSITION = "_record_position"

DELIVERY_COLUMNS: tuple[str, ...] = RAW_COLUMNS + ("source_file",)

PARSE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
    + [T.StructField(MALFORMED, T.StringType(), True)])


def _file_name() -> F.Column:
    """The delivery's own file name: Spark reports it URI-encoded ("A%20(1).csv").

    ``+`` is protected first, since URI paths keep it literal while URL decoding
    would read it as a space.
    """
    encoded = F.col("_metadata.file_name")
    return F.url_decode(F.regexp_replace(encoded, r"\+", "%2B"))


def parse_deliveries(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every record of every CSV file under ``path``, with its file and malformed marker.

    Columns: the fifty staging columns, ``source_file``, the raw text of a
    record whose field count is not fifty (else NULL), and an id that increases
    with the record's position inside its file.  A carriage return at the very end of a
    record belongs to its line end, also where quotes enclose it.
    """
    reader = (
        spark.read.schema(PARSE_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("multiLine", "true")
        # Files may mix LF and CR LF; the CR of the latter is taken off below.
        .option("lineSep", "\n")
        # A record with far too many fields rejects its file, not the whole load.
        .option("maxColumns", "1000000")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED)
        # Only an empty unquoted field is NULL; "" stays the empty string.
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    # A line that holds only a CR is blank, like an empty LF line.
    df = reader.csv(path).where(
        F.col(MALFORMED).isNull() | ~F.col(RAW_COLUMNS[0]).eqNullSafe("\r"))
    last = F.regexp_replace(RAW_COLUMNS[-1], "\r$", "")
    return df.select(
        *RAW_COLUMNS[:-1],
        # An empty last field before CR LF arrives as the CR alone: it is NULL.
        F.when(F.col(RAW_COLUMNS[-1]) != "\r", last).alias(RAW_COLUMNS[-1]),
        _file_name().alias("source_file"),
        F.col(MALFORMED),
        # A file is read whole by one task, in order, so ids rise with position.
        F.monotonically_increasing_id().alias(_POSITION),
    )


def records_by_file(parsed: DataFrame) -> DataFrame:
    """Per file: its records, how many are malformed, and the first one's position.

    Positions are 1-based and count records after the header.  ``parsed`` is a
    stored parse: Spark refuses to read the malformed marker alone from raw files.
    """
    first_bad = F.min(F.when(F.col(MALFORMED).isNotNull(), F.col(_POSITION)))
    return parsed.groupBy("source_file").agg(
        F.count("*").alias("records"), F.count(F.col(MALFORMED)).alias("bad_records"),
        (first_bad - F.min(_POSITION) + 1).cast("bigint").alias("first_bad_record"))


def rejected_files(parsed: DataFrame) -> DataFrame:
    """One row per file with a malformed record: how many, and the first one's position."""
    return records_by_file(parsed).where(F.col("bad_records") > 0).select(
        F.col("source_file").alias("file_name"), "bad_records", "first_bad_record")


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Records of files without a malformed record, in the staging columns plus ``source_file``."""
    bad = rejected_files(parsed).select(F.col("file_name").alias("source_file"))
    return parsed.join(bad, "source_file", "left_anti").select(*DELIVERY_COLUMNS)


def read_deliveries(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Accepted rows and rejected files of the CSV deliveries under ``path``."""
    parsed = materialize(parse_deliveries(spark, path))
    return accepted_rows(parsed), rejected_files(parsed)


def stack_with_staging(staging: DataFrame, delivered: DataFrame) -> DataFrame:
    """Staging rows and delivered rows as one bag, matched by column name, repeats kept."""
    return staging.select(*DELIVERY_COLUMNS).unionByName(delivered.select(*DELIVERY_COLUMNS))
