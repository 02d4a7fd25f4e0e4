"""End-to-end CLI tests, from staging synthetic archives to reporting findings."""

import gzip
import subprocess
import sys
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

import tillscope
from tests.compare import collect_as_dict, collect_sorted_rows
from tests.logs import event, write_rows
from tillscope import cli

LOGS = {
    "2019-Oct.csv": "event_time,event_type,product_id,price,user_id\n"
    "2019-10-01 08:00:00 UTC,purchase,7,1.50,1\n"
    "2019-11-01 09:00:00 UTC,view,7,1.50,2\n",
    "2019-Nov.csv": "user_id,price,product_id,event_type,event_time\n"
    "2,4.00,7,purchase,2019-11-01 10:00:00 UTC\n"
    "damaged\n",
}


@pytest.fixture
def run(spark):
    return lambda *argv: cli.run(spark, [str(arg) for arg in argv])


@pytest.fixture
def logs(run, tmp_path):
    (tmp_path / "archives").mkdir()
    for name, text in LOGS.items():
        (tmp_path / "archives" / f"{name}.gz").write_bytes(gzip.compress(text.encode()))
    staged_df = run("stage", tmp_path / "archives", tmp_path / "logs")
    assert collect_as_dict(staged_df, "file_name", "num_lines") == dict.fromkeys(
        LOGS, 2
    )
    return tmp_path / "logs"


def test_run_all_and_findings_end_to_end(run, logs, tmp_path):
    reports_dir = tmp_path / "reports"
    manifest = collect_as_dict(
        run("run-all", logs, reports_dir), "report", "num_rows", "control_total"
    )
    assert len(manifest) == 21
    assert manifest["events_by_day"] == (3, 3)
    assert manifest["turnover_by_month"] == (2, Decimal("5.50"))
    assert manifest["popular_brands"] == (0, 0)

    with pytest.raises(FileExistsError):
        run("run-all", logs, reports_dir)
    assert (
        collect_sorted_rows(run("run-all", logs, reports_dir, "--resume"), "action")
        == [("kept",)] * 21
    )

    findings = collect_sorted_rows(run("findings", reports_dir))
    assert ("always_ranked", 7, None, None) in findings
    assert ("spending_record", 2, date(2019, 11, 1), 4) in findings


def test_resume_writes_only_missing_reports(run, tables_of, tmp_path):
    tables_dir = tables_of([event(0, "purchase")])
    assert run("reports", tables_dir, tmp_path, "--only", "events").count() == 7
    actions = collect_sorted_rows(
        run("reports", tables_dir, tmp_path, "--resume"), "action"
    )
    assert actions == [("kept",)] * 7 + [("written",)] * 14


def test_analyse_and_sql_end_to_end(run, tmp_path):
    logs_dir, tables_dir, reports_dir = (
        tmp_path / name for name in ("logs", "tables", "reports")
    )
    logs_dir.mkdir()
    time = "2019-10-31 23:59:59 UTC"
    (logs_dir / "a.csv").write_text(
        f"event_time,event_type,product_id,user_session\n{time},view,7,s\n"
    )
    header = "user_session,channel,product_id,event_type,event_time"
    (logs_dir / "b.csv").write_text(f"{header}\ns,app,7,cart,{time}\ndamaged\n")

    manifest_df = run(
        "analyse",
        tables_dir,
        reports_dir,
        "--logs",
        logs_dir,
        "--run",
        "conversion_funnel",
    )
    assert collect_sorted_rows(manifest_df) == [("conversion_funnel", 1, 2.0)]
    (part_file,) = (reports_dir / "conversion_funnel").glob("*.csv")
    assert part_file.read_text() == "2019-10-31,1,1,0,0,1.0,0.0\n"

    (logs_dir / "a.csv").write_text("")
    assert collect_sorted_rows(
        run("analyse", tables_dir, reports_dir, "--run", "register_events")
    )[0][1:] == (3, 3.0)
    statement = "SELECT event_type FROM log WHERE channel = 'app'"
    assert collect_sorted_rows(run("sql", tables_dir, statement, "--view", "log")) == [
        ("cart",)
    ]
    with pytest.raises(FileExistsError, match="conversion_funnel"):
        run("analyse", tables_dir, reports_dir)


def test_load_and_update(run, logs, tmp_path):
    statuses = collect_sorted_rows(run("load", logs, tmp_path / "events"), "status")
    assert statuses == [("bad_shape",), ("loaded",), ("loaded",), ("loaded",)]
    for _ in range(2):
        totals_df = run("update", logs, tmp_path / "users", "--summary", "user-totals")
        assert collect_as_dict(totals_df, "user_id", "num_events") == {
            1: 1,
            2: 2,
            None: 0,
        }


def test_loaded_table_can_be_queried(run, tmp_path):
    (tmp_path / "logs").mkdir()
    lines = [
        f"2019-10-01 08:00:00 UTC,{event_type},7,1.5,1,s"
        for event_type in ("view", "cart", "like")
    ]
    header = "event_time,event_type,product_id,price,user_id,user_session"
    (tmp_path / "logs" / "a.csv").write_text("\n".join([header, *lines]))
    run("load", tmp_path / "logs", tmp_path / "events")
    funnel_df = run("query", tmp_path / "events", "conversion_funnel")
    assert collect_sorted_rows(funnel_df, "date", "viewed", "carted") == [
        (date(2019, 10, 1), 1, 1)
    ]
    audit_df = run("query", tmp_path / "events", "duplicate_audit")
    assert collect_sorted_rows(audit_df, "month", "num_rows") == [("2019-10", 2)]
    assert collect_sorted_rows(
        run("sql", tmp_path / "events", "SELECT sum(price) FROM shop_log")
    ) == [(3,)]


def test_archive_and_stream(run, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    write_rows(input_dir / "export.parquet", [event(0)])
    write_rows(input_dir / "late.parquet", [event(0), event(1)])

    assert collect_sorted_rows(
        run("archive", input_dir / "export.parquet", tmp_path / "all")
    ) == [("2020-01", 1)]
    merge_stats_df = run(
        "archive", input_dir / "late.parquet", tmp_path / "all", "--late"
    )
    assert collect_sorted_rows(merge_stats_df, "rows_added", "rows_after") == [(1, 2)]
    assert collect_sorted_rows(run("compact", tmp_path / "all")) == [("2020-01", 2, 2)]
    hourly_df = run("stream", input_dir, tmp_path / "hours", "--job", "hourly-activity")
    assert collect_sorted_rows(hourly_df, "num_views") == [(3,)]


def test_query_writes_output_to_csv(run, tables_of, tmp_path):
    run(
        "query",
        tables_of([event(0, "purchase")]),
        "turnover_by_day",
        "--output",
        tmp_path / "out",
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_text() == "turnover,date\n10.0,2020-01-01\n"


def test_help_lists_queries():
    command = [sys.executable, "-m", "tillscope", "query", "--help"]
    output = subprocess.check_output(
        command, cwd=Path(tillscope.__file__).parent.parent, text=True
    )
    assert "events_by_day: Views, carts" in output
