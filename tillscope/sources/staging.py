"""Stage gzip-compressed logs as plain text.

Gzip is not splittable, so each file must be read by a single task. Staging decompresses all files
once, in parallel and without a shuffle, into part files that the whole cluster can read.
Lines are never parsed, so blank and malformed lines are preserved.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    isnull,
    lit,
    octet_length,
    raise_error,
    when,
)

from tillscope.operators.prepare import union_batches
from tillscope.session import run_concurrently
from tillscope.sources.filesystem import SUCCESS_MARKER_OPTIONS, Location
from tillscope.sources.text_logs import (
    HEADER_SIDECAR_FILE,
    LineReader,
    row_index_in_partition,
)

LINES_PER_PART = 4_000_000


def _insert_headers(lines_df: DataFrame, header: str, lines_per_part: int) -> DataFrame:
    """Insert the header at the start of each partition, then every ``lines_per_part`` lines."""
    is_part_start = col("position") % lines_per_part == 0
    output = when(is_part_start, array(lit(header), "line")).otherwise(array("line"))
    return lines_df.withColumn("position", row_index_in_partition()).select(
        explode(output).alias("line")
    )


def write_log(
    lines_df: DataFrame,
    header: str,
    path: str,
    lines_per_part: int = LINES_PER_PART,
    compression: str = "none",
) -> None:
    """Write the ``line`` column to a new directory as part files that each start with the header.

    The header is also written to a sidecar file so that readers need not inspect every part.
    """
    # Spark's first task always writes a file. Giving it only the header keeps that file valid
    # and preserves the header of a log with no data lines.
    header_df = lines_df.sparkSession.range(1, numPartitions=1).select(
        lit(header).alias("line")
    )
    output_df = header_df.union(_insert_headers(lines_df, header, lines_per_part))
    writer = output_df.write.options(
        maxRecordsPerFile=lines_per_part + 1, **SUCCESS_MARKER_OPTIONS
    )
    writer.text(str(path), compression)
    output_dir = Location(lines_df.sparkSession, path)
    temp_file = output_dir / f"{HEADER_SIDECAR_FILE}-draft"
    temp_file.create(header)
    temp_file.rename(output_dir / HEADER_SIDECAR_FILE)


def _read_header(log: Location) -> str:
    if log.is_folder() and (log / "_temporary").exists():
        raise FileNotFoundError(f"{log} is still being written")
    if not log.exists():
        raise FileNotFoundError(str(log))
    return (log.any_child() if log.is_folder() else log).first_line()


def _read_data_lines(reader: LineReader, log: Location, header: str) -> DataFrame:
    """Read non-header lines. Tasks fail on a file that is not ``.gz`` or has a different header."""
    file = col("file")
    error = raise_error(
        format_string("%s is no .gz file with the header of its log", file)
    )
    is_valid_file = file.endswith(".gz") & (col("line") == header)
    is_data_line = (
        when(~col("is_header"), True).when(is_valid_file, False).otherwise(error)
    )
    return reader.read([log.pattern]).filter(is_data_line).select("line")


def stage_gzip_csv(
    spark: SparkSession,
    logs: Sequence[str],
    staging_dir: str,
    lines_per_part: int = LINES_PER_PART,
    resume: bool = False,
) -> DataFrame:
    """Decompress each log to ``staging_dir/<log name without .gz>``.

    Fails if a log is already staged, unless ``resume`` is set: then complete logs are skipped
    and incomplete ones are restaged. Returns :func:`describe_logs` for the staged files.
    """
    reader = LineReader(spark)

    def stage_log(path: str) -> str:
        log = Location(spark, path)
        target = Location(spark, f"{staging_dir}/{log.name.removesuffix('.gz')}")
        if resume:
            if target.is_complete():
                return str(target)
            target.set_aside()
        header = _read_header(log)
        write_log(
            _read_data_lines(reader, log, header), header, str(target), lines_per_part
        )
        return str(target)

    return describe_logs(spark, run_concurrently(spark, stage_log, logs))


def describe_logs(spark: SparkSession, logs: Sequence[str]) -> DataFrame:
    """Return each log's name and header, and the count and UTF-8 size of its data lines."""
    reader = LineReader(spark)
    is_header = col("is_header")

    def read_lines(path: str) -> DataFrame:
        log = Location(spark, path)
        return reader.read([log.pattern]).withColumn("file_name", lit(log.name))

    # Group by the header first, since aggregating strings would force a sort-based aggregation.
    is_data_line = isnull("header")
    return (
        union_batches(run_concurrently(spark, read_lines, logs))
        .groupBy("file_name", when(is_header, col("line")).alias("header"))
        .agg(count("*").alias("lines"), F.sum(octet_length("line")).alias("bytes"))
        .groupBy("file_name")
        .agg(
            F.min("header").alias("header"),
            F.sum(when(is_data_line, col("lines")).otherwise(0)).alias("num_lines"),
            F.sum(when(is_data_line, col("bytes")).otherwise(0)).alias("num_bytes"),
        )
    )
