"""Materialize intermediate results in the cluster's shared checkpoint directory.

DataFrames that are reused or feed the next iteration of a loop are written there as Parquet. This
truncates their lineage, protects against executor loss, and gives the planner accurate size
statistics, so they are broadcast only if they are actually small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillscope.session import rebind_to_session, build_small_task_session
from tillscope.sources.filesystem import TemporaryFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


class Workspace(TemporaryFolder):
    """A temporary directory for one job, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(
            spark, _scope.get() or shared_folder(spark), f"tillscope-{purpose}"
        )

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to this workspace as Parquet and return a DataFrame that reads it back."""
        output_path = self / uuid.uuid4().hex
        df.write.parquet(str(output_path))
        return self._spark.read.schema(df.schema).parquet(output_path.pattern)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all intermediate results that this thread created within the block."""
    with Workspace(spark, "scope") as workspace:
        token = _scope.set(str(workspace))
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and retain it until its :func:`scratch_scope` or the application ends."""
    return Workspace(df.sparkSession, "table").save(df)


def with_small_shuffle_partitions(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a cloned session tuned for small tasks.

    The session's shuffle partition count is at least the partition count of ``df``.
    """
    small_task_session = build_small_task_session(spark, df.rdd.getNumPartitions())
    # Add a no-op filter: rebinding the original DataFrame would uncache it if the caller cached it.
    return rebind_to_session(small_task_session, df.filter(lit(True)))


def materialize_in_small_tasks(
    transform: Callable[[DataFrame], DataFrame], df: DataFrame
) -> DataFrame:
    """Materialize ``transform(df)`` so that task count, not task size, scales with the input.

    Intended for high-cardinality aggregations with nearly as many groups as rows. Shuffles use at
    least as many partitions as ``df`` has, and only small partitions are coalesced. The caller's
    session config is unchanged.
    """
    spark = df.sparkSession
    return Workspace(spark, "table").save(
        transform(with_small_shuffle_partitions(spark, df))
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused shared storage path with the same lifetime as a materialized DataFrame."""
    return str(Workspace(spark, "scratch") / name)
