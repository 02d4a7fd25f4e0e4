"""Tests for writing and reading CSV reports."""

import csv
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.logs import EDGE_CASE_TEXTS
from tillscope.sources.report_csv import (
    HISTOGRAM_SCHEMA,
    read_histogram,
    read_report_csv,
    verify_report,
    write_histogram,
    write_report_csv,
)


@pytest.fixture
def path(tmp_path):
    return tmp_path / "report [1]"


def round_trip_csv(spark, path, rows, schema, **options):
    write_report_csv(spark.createDataFrame(rows, schema), str(path), **options)
    return read_report_csv(spark, str(path), schema, **options)


@pytest.mark.parametrize("header", [False, True])
def test_round_trip_preserves_arbitrary_text(spark, path, header):
    rng = random.Random(7)
    random_texts = [
        "".join(rng.choices('",\\ \t\n\r#a', k=rng.randrange(6))) for _ in range(3000)
    ]
    texts = EDGE_CASE_TEXTS + random_texts
    rows = [(None, None), ("", ""), *zip(texts, reversed(texts))]
    assert_same_rows(
        round_trip_csv(spark, path, rows, "a string, b string", header=header), rows
    )


def test_round_trip_preserves_numbers_dates_and_nulls(spark, path):
    rows = [
        (Decimal("12345678901234567.89"), 2**63 - 1, date(1, 1, 1)),
        (None, None, None),
    ]
    assert (
        collect_sorted_rows(
            round_trip_csv(spark, path, rows, "a decimal(38,2), b long, c date")
        )
        == rows
    )


def test_round_trip_preserves_single_column_null_row(spark, path):
    assert collect_sorted_rows(
        round_trip_csv(spark, path, [(None,)], "turnover decimal(38,2)")
    ) == [(None,)]


def test_part_files_are_readable_by_standard_csv_reader(spark, path):
    round_trip_csv(spark, path, [(1, 'say "a,b"\\', None)], "a long, b string, c date")
    lines = [
        line for part in path.glob("*.csv") for line in part.read_text().splitlines()
    ]
    assert list(csv.reader(lines)) == [["1", 'say "a,b"\\', ""]]


def test_existing_report_is_not_overwritten(spark, path):
    original = round_trip_csv(spark, path, [(1, 2)], "a long, b long")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        round_trip_csv(spark, path, [(3, 4)], "a long, b long")
    assert collect_sorted_rows(original) == [(1, 2)]


def test_reads_only_csv_part_files(spark, tmp_path):
    for name, text in {
        "a.csv": "1,2\n",
        "b.csv": "",
        "c.csv": "3,\n",
        "d.csv.bak": "x",
    }.items():
        (tmp_path / name).write_text(text)
    assert collect_sorted_rows(
        read_report_csv(spark, str(tmp_path), "a long, b long")
    ) == [(1, 2), (3, None)]


@pytest.mark.parametrize("schema", ["a long, b long", "a string, b long"])
@pytest.mark.parametrize("line", ["1,many", "1", "1,2,3"])
def test_malformed_part_file_fails_verification(spark, tmp_path, schema, line):
    (tmp_path / "part.csv").write_text(f"1,2\n{line}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        verify_report(read_report_csv(spark, str(tmp_path), schema))


def test_round_trip_preserves_histogram_edge_precision(spark, path):
    rows = [("turnover", 0, 0.1 + 0.2, 1e7 / 3, 0), ("turnover", 1, 1e7 / 3, 1e22, 4)]
    write_histogram(spark.createDataFrame(rows, HISTOGRAM_SCHEMA), str(path))
    assert collect_sorted_rows(read_histogram(spark, str(path))) == rows
