"""Lossless storage of reports as directories of CSV part files.

Fields follow RFC 4180. Null is an empty field and an empty string is ``""``. Part files have no
header by default, so the reader supplies the schema.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType, StructType

from tillscope.sources.filesystem import SUCCESS_MARKER_OPTIONS, Location

HISTOGRAM_SCHEMA = "metric string, bin bigint, lo double, hi double, num_days bigint"

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _has_string_columns(schema: StructType) -> bool:
    return any(isinstance(field.dataType, StringType) for field in schema)


def write_report_csv(report_df: DataFrame, path: str, header: bool = False) -> None:
    """Write a report to a new directory. If the directory exists, fail without modifying it."""
    if len(report_df.columns) == 1:
        # A single-column null row would be a blank line, which CSV drops, so write it as "".
        # That reads back as null for every type except string.
        column = report_df.columns[0]
        report_df = report_df.select(
            coalesce(col(column).cast("string"), lit("")).alias(column)
        )
    writer = report_df.write.options(**_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS)
    writer.csv(str(path), mode="errorifexists", header=header)


def read_report_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = False
) -> DataFrame:
    """Read a report's ``.csv`` part files as one DataFrame. A malformed row fails the job."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, columnPruning=False)
    if _has_string_columns(schema):
        # Strings can span lines. Spark also reads "" as null unless nullValue is overridden,
        # so use a sentinel that no report contains; an empty field is still read as null.
        reader = reader.options(multiLine=True, nullValue=uuid.uuid4().hex)
    return reader.csv(
        Location(spark, path).pattern,
        header=header,
        mode="FAILFAST",
        pathGlobFilter="*.csv",
    )


def verify_report(report_df: DataFrame) -> None:
    """Parse every field of a stored report. A query alone only validates the fields it uses."""
    report_df.write.format("noop").mode("append").save()


def write_histogram(histogram_df: DataFrame, path: str) -> None:
    """Write histograms as a CSV report, preserving the full precision of bin edges."""
    write_report_csv(
        histogram_df.select(*StructType.fromDDL(HISTOGRAM_SCHEMA).fieldNames()), path
    )


def read_histogram(spark: SparkSession, path: str) -> DataFrame:
    """Read histograms written by :func:`write_histogram`."""
    return read_report_csv(spark, path, HISTOGRAM_SCHEMA)
