"""Tests for streaming jobs: multiple micro-batches, late data and failure recovery."""

import os
import shutil
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import collect_as_dict, assert_matches_sql, collect_sorted_rows
from tests.faults import stop_at_commit
from tests.logs import START, event, write_rows
from tillscope.functions.time import DAY
from tillscope.queries import streams
from tillscope.queries.common import cast_amounts_to_double
from tillscope.sources.committed_table import Batch
from tillscope.sources.tables import read_late_events, read_shop_events
from tillscope.streaming.burst_alerts import BurstAlerts
from tillscope.streaming.cart_matches import CartMatches
from tillscope.streaming.hourly_activity import HourlyActivity
from tillscope.streaming.inbox import read_file_stream, backfill_job
from tillscope.streaming.late_feed import LateEventsJob
from tillscope.streaming.popular_products import PopularProductsJob

EXPECTED_SQL = {
    HourlyActivity: streams.STREAM_HOURLY_ACTIVITY_SQL,
    PopularProductsJob: streams.STREAM_POPULAR_PRODUCTS_SQL,
    BurstAlerts: streams.STREAM_BURST_ALERTS_SQL,
    CartMatches: streams.STREAM_CART_TO_PURCHASE_SQL,
    LateEventsJob: streams.STREAM_LATE_FEED_SQL,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new input file and runs a job on pending files."""
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()

    def write_and_process(job, rows):
        write_rows(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            rows,
            job.source_schema,
        )
        return job.catch_up(read_file_stream(spark, str(input_dir), job.source_schema))

    return write_and_process


@pytest.mark.parametrize(
    "job, commit",
    [(HourlyActivity, 2), (PopularProductsJob, 2)]
    + [
        (job, commit)
        for job in (BurstAlerts, CartMatches, LateEventsJob)
        for commit in (3, 4)
    ],
)
def test_recovery_from_mid_batch_failure_is_exactly_once(
    spark, awkward_tables, tmp_path, job, commit
):
    raw_df = (read_late_events if job is LateEventsJob else read_shop_events)(
        spark, awkward_tables
    )
    with stop_at_commit(commit), pytest.raises(
        StreamingQueryException, match="by the test"
    ):
        backfill_job(job(spark, str(tmp_path)), raw_df)
    result = backfill_job(job(spark, str(tmp_path)), raw_df)
    assert_matches_sql(
        cast_amounts_to_double(result), EXPECTED_SQL[job], awkward_tables
    )


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_failure_after_batch_write_creates_no_duplicates(
    spark, awkward_tables, tmp_path, job
):
    class FailingJob(job):
        def store(self, df, batch):
            super().store(df, batch)
            raise OSError("stopped by the test")

    raw_df = (read_late_events if job is LateEventsJob else read_shop_events)(
        spark, awkward_tables
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        backfill_job(FailingJob(spark, str(tmp_path)), raw_df, batches=2)
    result = backfill_job(job(spark, str(tmp_path)), raw_df, batches=2)
    assert_matches_sql(
        cast_amounts_to_double(result), EXPECTED_SQL[job], awkward_tables
    )


def test_restart_fails_when_checkpoint_is_missing(spark, tmp_path, deliver):
    deliver(HourlyActivity(spark, f"{tmp_path}/job"), [event()])
    shutil.copytree(tmp_path / "job" / "hours", tmp_path / "restored" / "hours")
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        deliver(HourlyActivity(spark, f"{tmp_path}/restored"), [event()])


def test_running_job_processes_new_files_with_old_mtime(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = HourlyActivity(spark, f"{tmp_path}/job")
    input_dir.mkdir()
    query = job.start(
        read_file_stream(spark, str(input_dir), job.source_schema), "100 milliseconds"
    )
    try:
        for count, mtime in enumerate([2_000_000_000, 1_000_000_000], 1):
            temp_file = tmp_path / "draft"
            write_rows(temp_file, [event()])
            os.utime(temp_file, (mtime, mtime))
            temp_file.rename(input_dir / f"{count}.parquet")
            query.processAllAvailable()
            assert collect_sorted_rows(job.result(), "num_views") == [(count,)]
    finally:
        query.stop()


def test_state_partitions_ignore_session_shuffle_partitions(
    spark, configure, tmp_path, deliver
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    job = HourlyActivity(spark, str(tmp_path))
    with mock.patch.object(spark.conf, "set", side_effect=AssertionError):
        deliver(job, [event()])
    assert (
        len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == job.state_partitions()
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_product_reenters_top_k_with_cumulative_count(spark, tmp_path, deliver):
    job = PopularProductsJob(spark, str(tmp_path), k=1)

    def process_purchases(*products):
        result = deliver(
            job, [event(0, "purchase", product=product) for product in products]
        )
        return collect_as_dict(result, "product_id", "purchase_count")

    assert process_purchases(1) == {1: 1}
    assert process_purchases(2, 2) == {2: 2}
    assert process_purchases(1) == {1: 2, 2: 2}


def test_very_late_events_trigger_and_update_alert(spark, tmp_path, deliver):
    job = BurstAlerts(spark, str(tmp_path))
    assert (
        collect_sorted_rows(
            deliver(job, [event(second) for second in (*range(29), 60, 90 * DAY)])
        )
        == []
    )
    assert collect_sorted_rows(deliver(job, [event(59)])) == [(1, START, 30, 0)]
    assert collect_sorted_rows(deliver(job, [event(1, "purchase")])) == [
        (1, START, 31, 1)
    ]


def test_late_cart_event_updates_match_across_midnight(spark, tmp_path, deliver):
    job = CartMatches(spark, str(tmp_path))

    def process_and_get_delays(*rows):
        return [
            delay
            for (delay,) in collect_sorted_rows(
                deliver(job, rows), "seconds_to_purchase"
            )
        ]

    assert process_and_get_delays(
        event(600, "purchase"), event(-3001, "cart"), event(601, "cart")
    ) == [None]
    assert process_and_get_delays(event(-3000, "cart")) == [3600]
    assert process_and_get_delays(event(-1, "cart"), event(600, "purchase")) == [601]
    assert process_and_get_delays(event(DAY, "cart")) == [601]


def test_detects_duplicates_regardless_of_arrival_gap(spark, tmp_path, deliver):
    job = LateEventsJob(spark, str(tmp_path))
    early, on_time, too_late = (START + timedelta(days) for days in (-90, 7, 8))
    deliver(job, [event(0, received_at=early)] * 2)
    deliver(job, [event(0, received_at=on_time), event(0, received_at=too_late)])
    assert collect_sorted_rows(job.accepted(), "received_at") == [(early,)]
    assert collect_as_dict(job.quarantine(), "received_at", "status") == {
        early: "duplicate",
        on_time: "duplicate",
        too_late: "too_late",
    }


def test_backfill_preserves_input_order(spark, awkward_tables, tmp_path):
    batches = []

    class RecordingJob(LateEventsJob):
        def store(self, df, batch):
            batches.append(collect_sorted_rows(df, "received_at"))

    late_df = read_late_events(spark, awkward_tables)
    backfill_job(
        RecordingJob(spark, str(tmp_path)), late_df.orderBy("received_at"), batches=12
    )
    assert len(batches) == 12 and sum(batches, []) == collect_sorted_rows(
        late_df, "received_at"
    )


@pytest.mark.parametrize("job", [BurstAlerts, CartMatches])
def test_batch_rewrites_only_changed_date_partitions(spark, raw_of, tmp_path, job):
    def apply_batch_and_list_files(batch_id, rows):
        stream.store(stream.changes(raw_of(rows)), Batch("stream", batch_id))
        return set(collect_sorted_rows(stream.result().selectExpr("input_file_name()")))

    stream = job(spark, str(tmp_path))
    before = apply_batch_and_list_files(
        0, [event(day * DAY + 9, "purchase") for day in (0, 40)] * 30
    )
    assert apply_batch_and_list_files(1, [event(40 * DAY + 70, "cart")]) == before
    after = apply_batch_and_list_files(2, [event(40 * DAY, "cart")])
    assert (
        len(before & after) == len(after - before) == 1 and stream.result().count() == 2
    )
