"""Tests for loading, merging and upserting. The malformed lines are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.compare import collect_as_dict, assert_matches_sql, collect_sorted_rows
from tests.faults import stop_at_commit
from tests.logs import event
from tillscope.functions.time import DAY
from tillscope.plans.incremental import DailyReport, UserTotals
from tillscope.plans.late_events import EventArchive
from tillscope.plans.loading import EventWarehouse
from tillscope.queries import upkeep
from tillscope.queries.common import cast_amounts_to_double
from tillscope.queries.upkeep import MERGE_MONTHLY_BATCHES_SQL, UPSERT_USER_TOTALS_SQL
from tillscope.sources.tables import load_events

HEADER = "event_time,event_type,product_id,price,user_id"
JANUARY = "2020-01-05 10:00:00 UTC"
FEBRUARY = "2020-02-05 10:00:00 UTC"


def log(path, *lines):
    path.write_text("\n".join([HEADER, *lines]))
    return str(path)


def test_quarantines_invalid_lines_with_first_validation_error(spark, tmp_path):
    expected_statuses = {
        "never,view,1,1": "bad_shape",
        f"{JANUARY},view,1,1,1,1": "bad_shape",
        f"{JANUARY},view,1,1,1{',' * 100_000}": "bad_shape",
        **dict.fromkeys(["\f", "\x1a", "\0\0"], "bad_shape"),
        "never,like,,,": "bad_time",
        HEADER: "bad_time",
        f"{JANUARY},,,,": "bad_type",
        f"{JANUARY},View,1,1,1": "bad_type",
        f"{JANUARY},view,1,-1,guest": "bad_id",
        f"{JANUARY},view,1,-0.005,1": "bad_price",
        f'{JANUARY},view,1,"1,50",1': "bad_price",
    }
    warehouse = EventWarehouse(spark, str(tmp_path / "warehouse"))
    warehouse.load(
        [log(tmp_path / "a.csv", *expected_statuses, f"{JANUARY},cart,7,-0.004,8")]
    )

    assert (
        collect_as_dict(warehouse.quarantine(), "line", "status") == expected_statuses
    )
    assert collect_sorted_rows(
        warehouse.events().drop("category_id", "user_session")
    ) == [
        (
            datetime(2020, 1, 5, 10),
            "cart",
            7,
            None,
            None,
            Decimal(0),
            8,
            "a.csv",
            "2020-01",
        )
    ]


def test_reloading_a_file_replaces_its_rows_in_every_month(spark, tmp_path):
    warehouse = EventWarehouse(spark, str(tmp_path / "warehouse"))
    original_log = log(tmp_path / "a b.csv", f"{JANUARY},view,1,1,1", "broken")
    warehouse.load([original_log, log(tmp_path / "c.csv", f"{JANUARY},view,1,1,2")])
    initial_summary = collect_sorted_rows(warehouse.summary())

    warehouse.load([original_log])
    assert collect_sorted_rows(warehouse.summary()) == initial_summary

    corrected_log = log(tmp_path / "a b.csv", f"{FEBRUARY},view,1,1,3")
    with stop_at_commit(1), pytest.raises(OSError):
        warehouse.load([corrected_log])
    assert collect_sorted_rows(warehouse.summary()) == initial_summary

    warehouse.load([corrected_log])
    assert collect_sorted_rows(warehouse.summary()) == [
        ("a b.csv", "2020-02", "loaded", 1),
        ("c.csv", "2020-01", "loaded", 1),
    ]


@pytest.mark.parametrize(
    "summary, sql",
    [(DailyReport, MERGE_MONTHLY_BATCHES_SQL), (UserTotals, UPSERT_USER_TOTALS_SQL)],
    ids=["daily_report", "user_totals"],
)
def test_merges_out_of_order_batches_exactly_once_across_restart(
    spark, awkward_tables, tmp_path, summary, sql
):
    events = load_events(spark, awkward_tables)
    last_batch = events.filter("log_file = 'b/c d.csv'")
    assert summary(spark, str(tmp_path)).merge("b/c d.csv", last_batch)
    with stop_at_commit(2), pytest.raises(OSError):
        summary(spark, str(tmp_path)).catch_up(events)

    restarted = summary(spark, str(tmp_path))
    assert restarted.catch_up(events) == ["a.csv"]
    assert not restarted.merge("b/c d.csv", last_batch)
    assert_matches_sql(cast_amounts_to_double(restarted.read()), sql, awkward_tables)


def test_merge_deduplicates_late_events_and_keeps_existing_duplicates(
    spark, raw_of, tmp_path
):
    existing_event = event(0, "purchase", user=None, price=1.001)
    new_event = {**existing_event, "price": 1.002}
    archive = EventArchive(spark, str(tmp_path))
    archive.add_export("january", raw_of([existing_event, existing_event]))
    late_df = raw_of([existing_event, new_event, new_event])
    late_df = late_df.select(*reversed(late_df.columns))

    assert collect_sorted_rows(archive.merge_late(late_df)) == [
        ("2020-01", 2, 3, 1, 3, Decimal(1))
    ]
    assert collect_sorted_rows(archive.merge_late(late_df)) == [
        ("2020-01", 3, 3, 0, 3, None)
    ]
    assert collect_sorted_rows(archive.read(), "price") == [
        (1.001,),
        (1.001,),
        (1.002,),
    ]


def test_merge_writes_only_users_in_batch(spark, events_of, tmp_path):
    totals = UserTotals(spark, str(tmp_path))
    totals.merge("many", events_of([event(user=user) for user in range(50)]))
    totals.merge("few", events_of([event(user=1), event(DAY, user=1), event(user=99)]))
    assert spark.read.parquet(f"{tmp_path}/data").count() == 52
    assert collect_as_dict(totals.read(), "user_id", "num_events", "active_days")[
        1
    ] == (3, 2)


@pytest.mark.parametrize("tables", ["shop_tables", "awkward_tables"])
def test_compaction_preserves_rows_and_reduces_file_count(spark, request, tables):
    folder = request.getfixturevalue(tables)
    summary_df = upkeep.compact_event_table(spark, folder)
    content_df = summary_df.drop("files_before", "files_after")
    assert_matches_sql(content_df, upkeep.ARCHIVED_MONTHS_SQL, folder)
    before, after = zip(*collect_sorted_rows(summary_df, "files_before", "files_after"))
    assert max(before) > 2 >= max(after)


def test_compaction_rewrites_only_fragmented_months_and_recovers_from_failure(
    spark, raw_of, tmp_path
):
    def list_files(month="*"):
        return set(tmp_path.glob(f"data/*/month={month}/*.parquet"))

    archive = EventArchive(spark, str(tmp_path), max_file_rows=10)
    archive.add_export("tidy", raw_of([event(40 * DAY)] * 15))
    for name in "abcdefg":
        archive.add_export(name, raw_of([event(0)] * 4 + [event("never")]))
    expected_rows = collect_sorted_rows(archive.read())
    february_files = list_files("2020-02")
    with stop_at_commit(1), pytest.raises(OSError):
        archive.compact()
    assert collect_sorted_rows(archive.read()) == expected_rows
    uncommitted_folders = archive.unused_folders()

    counts = collect_as_dict(archive.compact(), "month", "files_before", "files_after")
    assert (
        counts["2020-02"] == (2, 2)
        and counts[None] == (7, 1)
        and counts["2020-01"][1] <= 6
    )
    assert (
        collect_sorted_rows(archive.read()) == expected_rows
        and list_files("2020-02") == february_files
    )
    assert archive.unused_folders() == uncommitted_folders

    compacted_files = list_files()
    archive.compact()
    assert list_files() == compacted_files
