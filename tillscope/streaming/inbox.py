"""Stream events from Parquet files as they arrive in an input directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lpad, monotonically_increasing_id
from pyspark.sql.types import StructType

from tillscope.sources.filesystem import SUCCESS_MARKER_OPTIONS, Location
from tillscope.streaming.job import StreamJob


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a directory's files, oldest first. By default, each batch reads all new files."""
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def backfill_job(job: StreamJob, raw_df: DataFrame, batches: int = 3) -> DataFrame:
    """Backfill a job from a stored table, in row order and in about ``batches`` batches.

    The job's source columns are first staged in one directory per batch. Each directory is moved
    to the job's inbox only after the previous one has been processed, so ordering doesn't depend
    on file modification times. An interrupted backfill resumes from the remaining staged
    directories. Returns the job's result.
    """
    replay_dir = Location(job.spark, f"{job.folder}/replay")
    staging_dir = next(
        (attempt for attempt in replay_dir.children() if attempt.is_complete()), None
    )
    if staging_dir is None:
        staging_dir = replay_dir / uuid.uuid4().hex
        _write_batch_folders(
            raw_df.select(*job.source_schema.fieldNames()), batches, staging_dir
        )

    inbox_dir = Location(job.spark, f"{job.folder}/inbox")
    stream_df = read_file_stream(job.spark, f"{inbox_dir.pattern}/*", job.source_schema)
    query = job.start(stream_df, "50 milliseconds")
    try:
        query.processAllAvailable()
        for batch_dir in staging_dir.children():
            batch_dir.rename(inbox_dir / uuid.uuid4().hex)
            query.processAllAvailable()
    finally:
        query.stop()
    return job.result()


def _write_batch_folders(raw_df: DataFrame, batches: int, output_dir: Location) -> None:
    """Write contiguous batches of similar size to directories whose names sort in row order."""
    indexed_df = raw_df.withColumn("place", monotonically_increasing_id())
    boundaries = indexed_df.approxQuantile(
        "place", [n / batches for n in range(batches)], 0.001
    )[1:]
    batch_index = sum(
        ((col("place") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    batched_df = indexed_df.withColumn(
        "delivery", lpad(batch_index.cast("string"), 6, "0")
    )
    writer = batched_df.drop("place").write.options(**SUCCESS_MARKER_OPTIONS)
    writer.partitionBy("delivery").parquet(str(output_dir))
