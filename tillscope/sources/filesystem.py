"""File metadata and small-file I/O for any file system that Spark can access.

PySpark has no file API, so these helpers use the session's Hadoop client. They work the same way
on local paths, HDFS and object stores.
"""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Location.is_complete relies on the _SUCCESS marker, which some clusters disable.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


class Location:
    """A file or directory. ``str(location)`` is its fully qualified path."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(self._conf)
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    @property
    def name(self) -> str:
        return self._text.rsplit("/", 1)[-1]

    @staticmethod
    def escape(path: str) -> str:
        """Escape glob characters, since Spark's readers treat every path as a glob pattern."""
        return "".join(f"\\{c}" if c in "\\*?[]{}" else c for c in path)

    @property
    def pattern(self) -> str:
        return self.escape(self._text)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def is_complete(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark's readers treat as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def children(self) -> list[Location]:
        return [self / name for name in self.names()]

    def any_child(self) -> Location:
        """Return the first non-hidden entry found, without iterating over the rest."""
        statuses = self._fs.listStatus(self._path)
        for index in range(len(statuses)):
            if not (name := statuses[index].getPath().getName()).startswith(("_", ".")):
                return self / name
        raise FileNotFoundError(f"{self} is empty")

    def first_line(self) -> str:
        """Read the first line of a UTF-8 file, inferring any compression from its extension."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._conf)
        codec = codec_factory.getCodec(self._path)
        stream = self._fs.open(self._path)
        if codec is not None:
            stream = codec.createInputStream(stream)
        with closing(
            self._java("java.io.InputStreamReader")(stream, "UTF-8")
        ) as reader:
            line = self._java("java.io.BufferedReader")(reader).readLine()
        return (line or "").removeprefix("\N{BYTE ORDER MARK}")

    def create(self, text: str) -> None:
        """Write a small new file; fail if it exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def rename(self, target: Location) -> None:
        """Move this path to ``target``; fail if the target exists."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def set_aside(self) -> None:
        """Move any partial output at this path to the sibling ``_unfinished`` directory."""
        if self.exists():
            parent = Location(self._spark, self._path.getParent().toString())
            self.rename(parent / f"_unfinished/{self.name}-{uuid.uuid4().hex}")


class ManagedFolder(Location):
    """A new, uniquely named directory under ``parent``; the only deletable kind of location."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)

    def discard_child(self, name: str) -> None:
        """Delete the named entry from this directory, if it exists."""
        for status in self._fs.listStatus(self._path):
            if status.getPath().getName() == name:
                self._fs.delete(status.getPath(), True)


class TemporaryFolder(ManagedFolder):
    """A directory that is deleted by :meth:`discard`, or otherwise on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, f"{prefix}-")
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        super().discard()
        self._fs.cancelDeleteOnExit(self._path)
