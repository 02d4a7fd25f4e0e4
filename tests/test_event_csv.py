"""Tests for reading CSV logs. All lines are synthetic, including the malformed ones."""

import csv
import gzip
import random
from decimal import Decimal

import pytest

from tests.compare import collect_as_dict, assert_same_rows, collect_sorted_rows
from tests.faults import counting_file_visits
from tillscope.schema import REPORT_COLUMNS
from tillscope.sources.event_csv import (
    read_event_csv,
    read_event_lines,
    read_all_columns,
)
from tillscope.sources.text_logs import list_logs

HEADER = ",".join(REPORT_COLUMNS)


@pytest.fixture(params=[read_event_csv, read_event_lines])
def read(request, spark, tmp_path):
    return lambda: request.param(spark, list_logs(spark, str(tmp_path)))


def test_each_non_blank_line_yields_one_event(read, tmp_path):
    null_row = (None,) * 7
    expected_by_line = {
        "t,view,1,c,b,1.005,2": ("t", "view", 1, "c", "b", Decimal("1.01"), 2),
        " t , view , 1 ,\\, b , 3 , 2 ": (
            " t ",
            " view ",
            1,
            "\\",
            " b ",
            Decimal(3),
            2,
        ),
        't,"",sku-1,"a,b","""q""","12,50",1.0': (
            "t",
            None,
            None,
            "a,b",
            '"q"',
            None,
            None,
        ),
        "t,view,9223372036854775808,null,,NaN,2": (
            "t",
            "view",
            None,
            "null",
            None,
            None,
            2,
        ),
        "t,view,1,c,b,3,2,surplus": ("t", "view", 1, "c", "b", Decimal(3), 2),
        "#cut,vi": ("#cut", "vi", *null_row[2:]),
        ",,,,,,": null_row,
        '""': null_row,
        HEADER: (
            "event_time",
            "event_type",
            None,
            "category_code",
            "brand",
            None,
            None,
        ),
    }
    (tmp_path / "log.csv").write_text(
        "\n".join([HEADER, *expected_by_line, "", " \t ", *expected_by_line])
    )
    assert_same_rows(read().select(*REPORT_COLUMNS), [*expected_by_line.values()] * 2)
    assert read().count() == 2 * len(expected_by_line)


def test_parses_long_lines_and_control_characters(read, tmp_path):
    control_char_lines = ["\f", "\x1a", "\0\0\0"]
    long_lines = [
        "a,1e-2" + "," * 100_000,
        '"b",1e-2d' + ',""' * 100_000,
        '"' + 'c""' * 100_000 + '"',
    ]
    (tmp_path / "log.csv").write_text(
        "\n".join(["event_time,price", *control_char_lines, *long_lines])
    )
    expected = [
        *((line, None) for line in [*control_char_lines, "b", 'c"' * 100_000]),
        ("a", Decimal("0.01")),
    ]
    assert_same_rows(read().select("event_time", "price"), expected)


def test_planning_cost_is_independent_of_file_count(spark, tmp_path):
    def measure_planning_cost(num_files):
        log_dir = tmp_path / f"log of {num_files}"
        log_dir.mkdir()
        for n in range(num_files):
            text = f"user_id\n{n}\nuser_id\n" if n % 2 else f"brand,user_id\nb,{n}\n"
            (log_dir / f"piece [{n}]").write_text(text)
        with counting_file_visits() as file_accesses:
            events_df = read_event_csv(spark, str(log_dir))
        users = [
            user for (user,) in collect_sorted_rows(events_df.coalesce(4), "user_id")
        ]
        assert users == [*range(num_files), *[None] * (num_files // 2)]
        return len(
            file_accesses
        ), events_df._jdf.queryExecution().sparkPlan().toString().count("FileScan")

    assert measure_planning_cost(10) == measure_planning_cost(1000)


def test_extra_columns_are_preserved_and_renamed_on_collision(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "category_id,user_session,a.b,BRAND,log_file\n 7,s,x,y,z\n"
    )
    (tmp_path / "b.csv").write_text('user_session,channel,\n"",web,nameless\n')
    events_df = read_all_columns(spark, list_logs(spark, str(tmp_path)))
    assert events_df.columns[9:] == [
        "BRAND_",
        "a.b",
        "channel",
        "log_file_",
        "log_file",
    ]
    assert [(row[3], *row[8:]) for row in collect_sorted_rows(events_df)] == [
        (7, "s", "y", "x", None, "z", "a.csv"),
        (None, None, None, None, "web", None, "b.csv"),
    ]


def test_columns_are_matched_by_exact_name_in_each_header(read, tmp_path):
    (tmp_path / "a.csv").write_text("product_id,user_id\n1,2\n")
    (tmp_path / "b.csv").write_text(
        '\N{BYTE ORDER MARK}user_id,"a,b","product_id"\r\n4,x,3\r\n'
    )
    (tmp_path / "c.csv").write_text("PRODUCT_ID, user_id\n5,6\n")
    (tmp_path / "d.csv").write_text("\n7,8\n")
    (tmp_path / "e.csv").write_text("product_id,user_id\n")
    (tmp_path / "f.csv.gz").write_bytes(gzip.compress(b"user_id\n9\n"))
    (tmp_path / "g.csv").write_text("_metadata,,user_id,user_id,USER_ID\n1,2,3,4,5\n")
    assert collect_as_dict(read(), "file_name", "product_id", "user_id") == {
        "a.csv": (1, 2),
        "b.csv": (3, 4),
        "c.csv": (None, None),
        "d.csv": (None, None),
        "f.csv.gz": (None, 9),
        "g.csv": (None, 3),
    }


@pytest.mark.parametrize(
    "name", ["two words+1.csv", "100%25 [x]{y}*.csv", "m\xe4rz.csv"]
)
def test_reads_file_and_directory_paths_with_special_characters(read, tmp_path, name):
    (tmp_path / name).write_text("user_id\n1\n")
    log_dir = tmp_path / f"pieces {name}"
    log_dir.mkdir()
    (log_dir / "one").write_text("user_id\n2\n")
    (log_dir / "two").write_text("brand,user_id\nb,3\n")
    (log_dir / "_SUCCESS").touch()
    assert collect_as_dict(read(), "user_id", "file_name") == {
        1: name,
        2: log_dir.name,
        3: log_dir.name,
    }


def test_quoting_matches_csv_module_across_splits(read, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "8000"})
    rng = random.Random(5)

    def generate_field():
        return (
            "".join(rng.choices("\",\\ \t'#a\N{SHOPPING TROLLEY}", k=rng.randrange(6)))
            or None
        )

    rows = [(generate_field(), generate_field(), generate_field()) for _ in range(6000)]
    columns = ("event_time", "brand", "category_code")
    with (tmp_path / "log.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([columns, *rows[:3000]])
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(rows[3000:])
    assert_same_rows(read().select(*columns), rows)


def test_preserves_raw_lines_and_checks_field_count_against_header(spark, tmp_path):
    expected_by_line = {
        "1,a": True,
        "1,": True,
        ' 1,"a,b"': True,
        "1": False,
        "1,a,": False,
        '"1,a"': False,
    }
    (tmp_path / "log.csv").write_text("\n".join(["user_id,brand", *expected_by_line]))
    lines_df = read_event_lines(spark, str(tmp_path / "log.csv"))
    assert collect_as_dict(lines_df, "line", "fits_header") == expected_by_line


def test_missing_logs_raise_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_logs(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_event_csv(spark, str(tmp_path / "absent.csv"))
