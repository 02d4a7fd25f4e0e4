"""SparkSession setup and concurrent job execution."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes partitions by compressed bytes, but events expand more than 10x in a hash table or
# sort. With the 128 MB and 64 MB defaults, a task that buffers all its rows needs gigabytes.
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
}


def build_session(
    app_name: str = "tillscope", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session, leaving master, memory and parallelism to the cluster."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, leaving the original unchanged."""
    cloned_session = spark.newSession()
    inherited_conf = cloned_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            cloned_session.conf.set(key, value)
    return cloned_session


def build_small_task_session(
    spark: SparkSession, min_partitions: int = 1
) -> SparkSession:
    """Clone a session with capped input and shuffle partition sizes, keeping any finer settings."""
    to_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    settings = {
        key: str(min(to_bytes(spark.conf.get(key)), max_bytes))
        for key, max_bytes in _SMALL_TASK_BYTES.items()
    }
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), min_partitions
    )
    return clone_session(
        spark, {**settings, "spark.sql.shuffle.partitions": str(num_partitions)}
    )


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a batch or streaming DataFrame to ``spark`` from a session in the same application."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently so that small jobs don't leave cores idle.

    Actions inherit the caller's job group and scheduler pool. Results are returned in input
    order, and the first failure in that order is raised after all actions have finished.
    """
    max_workers = min(max(spark.sparkContext.defaultParallelism, 4), 256)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
