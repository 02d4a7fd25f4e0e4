"""Read logs as lines of text.

A log is a file, or a directory of part files that each start with a header. Planning opens at most
one file per log, regardless of part count; part files are listed by Spark and read only in tasks.
"""

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, monotonically_increasing_id

from tillscope.session import rebind_to_session, run_concurrently, clone_session
from tillscope.sources.filesystem import Location

# Sidecar file in a log's directory that stores the header shared by all its part files.
HEADER_SIDECAR_FILE = "_header"


class HeaderGroup(NamedTuple):
    """Paths that belong to one log and share the same header."""

    header: str
    paths: list[str]
    in_folder: bool


def list_logs(spark: SparkSession, logs_dir: str) -> list[str]:
    """Return the paths of all logs in a directory."""
    logs = [str(log) for log in Location(spark, logs_dir).children()]
    if not logs:
        raise FileNotFoundError(f"no logs in {logs_dir}")
    return logs


def row_index_in_partition() -> Column:
    """Return the zero-based row index in a partition: the lower 33 bits of the monotonic ID."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


class LineReader:
    """A text reader that distinguishes each file's header from identical lines later in the file.

    Spark exposes no line numbers, only row indices within a partition, so scans run in a cloned
    session that never packs two files into one partition.
    """

    def __init__(self, spark: SparkSession):
        split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
        scan_conf = {
            "spark.sql.files.openCostInBytes": split_size,
            "spark.sql.files.maxPartitionNum": str(2**31 - 1),
            "spark.sql.sources.useV1SourceList": "text",
        }
        self._spark = spark
        self._scanner = clone_session(spark, scan_conf)

    def read(self, paths: Sequence[str]) -> DataFrame:
        """Read each raw ``line`` with its source ``file`` URI and an ``is_header`` flag."""
        is_header = (row_index_in_partition() == 0) & (
            col("_metadata.file_block_start") == 0
        )
        lines_df = self._scanner.read.text(list(paths))
        lines_df = lines_df.select("value", "_metadata.file_path", is_header)
        return rebind_to_session(
            self._spark, lines_df.toDF("line", "file", "is_header")
        )

    def headers(self, logs: Sequence[str]) -> list[HeaderGroup]:
        """Group each log's files by header.

        A directory without a header sidecar is scanned for first lines. This costs an extra pass
        over its text, though without parsing; staged logs don't need it.
        """
        groups_per_log = run_concurrently(self._spark, self._headers_of, logs)
        return [group for log_groups in groups_per_log for group in log_groups]

    def _headers_of(self, path: str) -> list[HeaderGroup]:
        log = Location(self._spark, path)
        if not log.exists():
            raise FileNotFoundError(str(log))
        if not log.is_folder():
            return [HeaderGroup(log.first_line(), [log.pattern], in_folder=False)]
        if (log / "_temporary").exists():
            raise FileNotFoundError(f"{log} is still being written")
        if (sidecar := log / HEADER_SIDECAR_FILE).exists():
            return [HeaderGroup(sidecar.first_line(), [log.pattern], in_folder=True)]

        # Only headers and file names are collected, and Spark has already listed those files.
        headers_df = self.read([log.pattern]).filter("is_header")
        files_by_header = dict(
            headers_df.groupBy("line").agg(collect_list("file")).collect()
        )
        if not files_by_header:
            raise FileNotFoundError(f"{log} is empty")
        if len(files_by_header) == 1:
            return [HeaderGroup(*files_by_header, [log.pattern], in_folder=True)]
        return [
            HeaderGroup(
                header, [Location.escape(unquote(uri)) for uri in uris], in_folder=True
            )
            for header, uris in files_by_header.items()
        ]
