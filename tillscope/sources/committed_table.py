"""Parquet tables with atomic, idempotent batch writes.

Plain ``append`` and ``overwrite`` can't atomically record that a batch has been applied, so a
job that fails at the wrong moment loses or duplicates rows. Here each batch is written to a
new segment directory, which becomes visible only once a small commit file references it::

    data/segment=<id>/<partition>=<value>/part-*.parquet
    commits/0000000003.json

Files are immutable, and superseded files are retained for an hour to protect active readers.
Concurrent writers are not supported.
"""

import json
import time
from collections import deque
from collections.abc import Callable, Collection, Sequence
from itertools import count
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillscope.functions.columns import any_of, null_safe_isin
from tillscope.functions.time import HOUR
from tillscope.sources.filesystem import Location, ManagedFolder

RETENTION_SECONDS = HOUR
SEGMENTS_PER_MERGE = 6
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Batch(NamedTuple):
    """A write's idempotency key: a file name, or a stream and its increasing batch number."""

    source: str
    number: int = 0


class _Segment(NamedTuple):
    """Metadata for one write's directory. The lists hold key column values as strings."""

    id: str
    holds: list | None = None  # None if the segment may contain any key value
    superseded: Sequence = ()
    merges: int = 0  # Compaction level: the number of times its rows have been merged

    def without(self, key_values: Collection) -> "_Segment":
        if self.holds is None:
            return self._replace(superseded=list({*self.superseded, *key_values}))
        removed = set(self.holds).intersection(key_values)
        remaining = list(set(self.holds) - removed)
        return self._replace(holds=remaining, superseded=[*self.superseded, *removed])


class _Commit(NamedTuple):
    version: int
    applied: dict[str, int]  # Last applied batch number for each source
    segments: list[_Segment]


def _to_string_set(values: Collection) -> set[str | None]:
    return {None if value is None else str(value) for value in values}


class CommittedTable:
    """A table with an explicit schema and a commit log. It is empty until its first commit.

    Writes that specify a ``batch`` are no-ops if that batch has already been applied. Rows can
    be read and replaced by ``key``, a low-cardinality column such as a date. It defaults to
    the first partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        key: str | None = None,
        max_file_rows: int | None = None,
    ):
        self._spark = spark
        self._write_options = (
            {"maxRecordsPerFile": max_file_rows} if max_file_rows else {}
        )
        self._data = Location(spark, f"{path}/data")
        self._commits = Location(spark, f"{path}/commits")
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)
        self._key = key or next(iter(partition_by), None)
        self._seen = _Commit(0, {}, [])
        self._own_folders: dict[str, ManagedFolder] = {}
        self._recent_writes: deque[tuple[float, _Commit, ManagedFolder]] = deque()

    @staticmethod
    def exists_at(location: Location) -> bool:
        """Return whether a table exists at ``location``."""
        return (location / "commits").exists()

    def sources(self) -> list[str]:
        """Return the sources with at least one applied batch."""
        return list(self._latest().applied)

    def has_applied(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and self._latest().applied.get(batch.source, -1) >= batch.number
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't change the returned DataFrame."""
        return self._scan(self._latest().segments).to(self._schema)

    def read_with_origin(self) -> DataFrame:
        """Read the current snapshot with each row's ``file_path`` and in-file ``row_index``."""
        return self._scan(self._latest().segments)

    def on(self, key_values: Collection) -> DataFrame:
        """Read the rows with the given key values, pruning segments before listing files."""
        key_values = _to_string_set(key_values)
        segments = [
            s
            for s in self._latest().segments
            if s.holds is None or key_values & set(s.holds)
        ]
        return (
            self._scan(segments)
            .filter(null_safe_isin(self._key, key_values))
            .to(self._schema)
        )

    def last_written(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self._scan(self._latest().segments[-1:]).to(self._schema)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df`` to the table."""
        self.replace_partitions(df, [], batch)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(df, batch, kept=[])

    def replace_partitions(
        self, df: DataFrame, key_values: Collection, batch: Batch | None = None
    ) -> None:
        """Atomically delete the rows with the given key values and append ``df``."""
        trimmed = (
            segment.without(_to_string_set(key_values))
            for segment in self._latest().segments
        )
        self._write(
            df, batch, kept=[segment for segment in trimmed if segment.holds != []]
        )

    def compact(self) -> None:
        """Rewrite the current snapshot as one segment."""
        self.replace(self.read())

    def expire(self, retention_seconds: float = 0) -> None:
        """Delete this instance's files that were superseded at least ``retention_seconds`` ago.

        Runs after every write with ``RETENTION_SECONDS``. Files from earlier runs are never
        deleted; see :meth:`unused_folders`.
        """
        cutoff = time.monotonic() - retention_seconds
        cutoff_commit = None
        while self._recent_writes and self._recent_writes[0][0] <= cutoff:
            _, cutoff_commit, segment_dir = self._recent_writes.popleft()
            self._own_folders[segment_dir.name] = segment_dir
        for name in (
            self._unused(self._own_folders, cutoff_commit) if cutoff_commit else ()
        ):
            segment, _, partition = name.partition("/")
            if partition:
                self._own_folders[segment].discard_child(partition)
            else:
                self._own_folders.pop(segment).discard()

    def unused_folders(self) -> list[str]:
        """List unreferenced directories left by earlier versions and uncommitted writes.

        A retention policy may delete them once no reader or writer is using them.
        """
        return [
            f"{self._data}/{name}"
            for name in self._unused(self._data.names(), self._latest())
        ]

    def _unused(self, segment_dirs: Collection[str], commit: _Commit) -> list[str]:
        """Return the segment or partition directories that ``commit`` does not reference."""
        active = {
            f"segment={segment.id}": segment.superseded for segment in commit.segments
        }
        unused = [name for name in segment_dirs if name not in active]
        for name in filter(active.get, segment_dirs):
            superseded = {
                f"{self._key}={value or _NULL_PARTITION}" for value in active[name]
            }
            partitions = (self._data / name).names()
            unused += [
                f"{name}/{part}" for part in partitions if unquote(part) in superseded
            ]
        return unused

    def _commit_file(self, version: int) -> Location:
        return self._commits / f"{version:010d}.json"

    def _latest(self) -> _Commit:
        """Return the latest commit, probing from the cached version to avoid relisting the log."""
        commit_files = [] if self._seen.version else self._commits.names()
        version = (
            int(commit_files[-1].removesuffix(".json"))
            if commit_files
            else self._seen.version
        )
        while self._commit_file(version + 1).exists():
            version += 1
        if version > self._seen.version:
            commit = _Commit(**json.loads(self._commit_file(version).first_line()))
            self._seen = commit._replace(
                segments=[_Segment(*fields) for fields in commit.segments]
            )
        return self._seen

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        scan_schema = (
            StructType([*self._schema])
            .add("file_path", "string")
            .add("row_index", "long")
        )
        if not segments:
            return self._spark.range(0).select().to(scan_schema).limit(0)
        df = (
            self._spark.read.schema(
                StructType([*self._schema]).add("segment", "string")
            )
            .option("basePath", str(self._data))
            .parquet(
                *(f"{self._data.pattern}/segment={segment.id}" for segment in segments)
            )
        )
        is_superseded = any_of(
            (col("segment") == segment.id)
            & null_safe_isin(self._key, segment.superseded)
            for segment in segments
            if segment.superseded
        )
        metadata_columns = "_metadata.file_path", "_metadata.row_index"
        return df.filter(~is_superseded).select(
            *self._schema.fieldNames(), *metadata_columns
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged. Subclasses can override this to control the file layout."""
        return df

    def _write(
        self, df: DataFrame, batch: Batch | None, kept: list[_Segment], merges: int = 0
    ) -> None:
        if self.has_applied(batch):
            return
        base_commit = self._latest()
        segment_dir = ManagedFolder(self._spark, str(self._data), "segment=")
        df = self._arrange(df).select(*self._schema.fieldNames()).to(self._schema)
        writer = df.write.options(**self._write_options)
        writer.partitionBy(self._partition_by).parquet(str(segment_dir), mode="append")
        segment = _Segment(segment_dir.name.removeprefix("segment="), merges=merges)
        if self._key:
            key_rows = self._scan([segment]).select(self._key).distinct().collect()
            segment = segment._replace(
                holds=list(_to_string_set([value for (value,) in key_rows]))
            )

        applied = base_commit.applied | ({batch.source: batch.number} if batch else {})
        commit = _Commit(base_commit.version + 1, applied, [*kept, segment])
        temp_file = self._commits / f"_draft-{segment.id}"
        temp_file.create(json.dumps(commit._asdict()))
        temp_file.rename(self._commit_file(commit.version))
        self._recent_writes.append((time.monotonic(), commit, segment_dir))
        self.expire(RETENTION_SECONDS)


class AutoCompactingTable(CommittedTable):
    """A table with automatic tiered compaction, for an unbounded sequence of small batches.

    Segments at the same compaction level are merged once there are ``SEGMENTS_PER_MERGE`` of them,
    so the active segment count and write amplification grow logarithmically with the batch count.
    ``fold`` optionally aggregates the rows being merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        key: str | None = None,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, path, schema, partition_by, key)
        self._fold = fold or (lambda df: df)

    def replace_partitions(
        self, df: DataFrame, key_values: Collection, batch: Batch | None = None
    ) -> None:
        # Compact first so that the latest commit always corresponds to the latest batch.
        if not self.has_applied(batch):
            self._merge_peers()
            super().replace_partitions(df, key_values, batch)

    def _merge_peers(self) -> None:
        for level in count():
            segments = self._latest().segments
            level_segments = [
                segment for segment in segments if segment.merges == level
            ]
            if len(level_segments) < SEGMENTS_PER_MERGE:
                return
            other_segments = [
                segment for segment in segments if segment.merges != level
            ]
            merged_df = self._fold(self._scan(level_segments).to(self._schema))
            self._write(
                merged_df.hint("rebalance", *self._partition_by),
                None,
                other_segments,
                level + 1,
            )
