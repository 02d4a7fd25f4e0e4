"""Helpers for fault injection and file access tracking."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

from tillscope.sources.filesystem import Location


@contextmanager
def stop_at_commit(commit_number):
    """Fail the n-th table commit (1-based) after its data has been written."""
    commit_counter = count(1)
    original_rename = Location.rename

    def failing_rename(source, target):
        if target.name.endswith(".json") and next(commit_counter) == commit_number:
            raise OSError("stopped by the test")
        original_rename(source, target)

    with mock.patch.object(Location, "rename", failing_rename):
        yield


@contextmanager
def counting_file_visits():
    """Yield a list that records the paths accessed outside of Spark jobs."""
    accessed_paths = []
    original_init = Location.__init__

    def record_access(location, spark, path):
        accessed_paths.append(path)
        original_init(location, spark, path)

    with mock.patch.object(Location, "__init__", record_access):
        yield accessed_paths
