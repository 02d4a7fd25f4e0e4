"""Tests for staging gzip-compressed logs, using synthetic and deliberately malformed lines."""

import gzip
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tests.compare import collect_sorted_rows
from tests.faults import counting_file_visits
from tillscope.sources.event_csv import read_event_csv
from tillscope.sources.staging import stage_gzip_csv
from tillscope.sources.text_logs import list_logs

HEADER = "user_id,brand"
LINES = [HEADER, "", "  ", '1,"open', "2,caf\xe9", "2,caf\xe9", HEADER, "3,a,b,c", ""]


def archive(path, header, lines):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        gzip.compress("".join(f"{line}\n" for line in [header, *lines]).encode())
    )
    return str(path)


def read_part_files(folder):
    return [part.read_text("utf-8").splitlines() for part in folder.glob("part-*")]


@pytest.mark.parametrize("lines_per_piece", [1, 3, 4, 100])
def test_stages_all_lines_with_header_in_each_part_file(
    spark, tmp_path, lines_per_piece
):
    log = archive(tmp_path / "oct.csv.gz", HEADER, LINES)
    summary_df = stage_gzip_csv(spark, [log], str(tmp_path / "data"), lines_per_piece)

    assert collect_sorted_rows(summary_df) == [
        ("oct.csv", HEADER, len(LINES), len("".join(LINES).encode()))
    ]
    parts = read_part_files(tmp_path / "data" / "oct.csv")
    assert all(part[0] == HEADER and len(part) <= lines_per_piece + 1 for part in parts)
    assert Counter(line for part in parts for line in part[1:]) == Counter(LINES)


def test_preserves_header_per_log_including_empty_logs(spark, tmp_path):
    archive(tmp_path / "in" / "empty.csv.gz", "a,b", [])
    archive(tmp_path / "in" / "split.csv" / "1.gz", "user_id", ["1"])
    archive(tmp_path / "in" / "split.csv" / "2.gz", "user_id", ["22"])
    summary_df = stage_gzip_csv(
        spark, list_logs(spark, f"{tmp_path}/in"), f"{tmp_path}/data"
    )

    assert collect_sorted_rows(summary_df) == [
        ("empty.csv", "a,b", 0, 0),
        ("split.csv", "user_id", 2, 3),
    ]
    events = read_event_csv(spark, list_logs(spark, f"{tmp_path}/data"))
    assert collect_sorted_rows(events, "file_name", "user_id") == [
        ("split.csv", 1),
        ("split.csv", 22),
    ]


def test_does_not_overwrite_staged_log(spark, tmp_path):
    log = archive(tmp_path / "oct.csv.gz", HEADER, LINES)
    stage_gzip_csv(spark, [log], str(tmp_path / "data"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        stage_gzip_csv(spark, [log], str(tmp_path / "data"))


def test_partially_staged_log_is_unreadable_until_resumed(spark, tmp_path):
    data_dir = tmp_path / "data"
    logs = [archive(tmp_path / f"{user}.csv.gz", "user_id", [user]) for user in (1, 2)]
    stage_gzip_csv(spark, logs[:1], str(data_dir))
    (data_dir / "2.csv" / "_temporary").mkdir(parents=True)
    (data_dir / "2.csv" / "part-0").write_text("user_id\n2\n")
    with pytest.raises(FileNotFoundError, match="still being written"):
        read_event_csv(spark, list_logs(spark, str(data_dir)))

    stage_gzip_csv(spark, logs, str(data_dir), resume=True)
    assert collect_sorted_rows(
        read_event_csv(spark, list_logs(spark, str(data_dir))), "user_id"
    ) == [(1,), (2,)]


def test_part_files_are_opened_only_on_executors(spark, tmp_path):
    def count_file_accesses(num_parts):
        for n in range(num_parts):
            archive(tmp_path / f"{num_parts}.csv" / f"{n}.gz", "user_id", ["7"])
        with counting_file_visits() as accesses:
            summary_df = stage_gzip_csv(
                spark, [f"{tmp_path}/{num_parts}.csv"], f"{tmp_path}/data"
            )
            assert (
                read_event_csv(spark, f"{tmp_path}/data/{num_parts}.csv").count()
                == num_parts
            )
        assert collect_sorted_rows(summary_df) == [
            (f"{num_parts}.csv", "user_id", num_parts, num_parts)
        ]
        return len(accesses)

    assert count_file_accesses(10) == count_file_accesses(100)


def test_fails_on_header_mismatch_between_part_files(spark, tmp_path):
    archive(tmp_path / "oct.csv" / "1.gz", "user_id", ["1"])
    archive(tmp_path / "oct.csv" / "2.gz", "product_id", ["2"])
    with pytest.raises(Exception, match="header of its log"):
        stage_gzip_csv(spark, [f"{tmp_path}/oct.csv"], f"{tmp_path}/data")
