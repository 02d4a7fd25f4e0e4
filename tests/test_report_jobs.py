"""Tests for writing, resuming and analyzing the standard reports."""

import shutil
from unittest import mock

import pytest

from tests.compare import collect_as_dict, assert_matches_sql, collect_sorted_rows
from tillscope.plans import reports, study
from tillscope.queries.common import cast_amounts_to_double
from tillscope.queries.reports import FULL_MANIFEST_SQL, REPORT_CONTENT_SQL
from tillscope.sources.tables import load_events
from tillscope.workspace import Workspace


@pytest.fixture(scope="module")
def events(spark, awkward_tables):
    return load_events(spark, awkward_tables)


@pytest.fixture(scope="module")
def finished_run(events, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reports")
    reports.write_reports(events, str(output_dir))
    return output_dir


def copy_reports(source_dir, target_dir, reports_to_copy):
    for report in reports_to_copy:
        shutil.copytree(source_dir / report.name, target_dir / report.name)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("report", reports.ALL_REPORTS, ids=lambda report: report.name)
def test_stored_report_matches_equivalent_sql(
    spark, finished_run, awkward_tables, report
):
    report_df = cast_amounts_to_double(report.read(spark, str(finished_run)))
    assert_matches_sql(report_df, REPORT_CONTENT_SQL[report.name], awkward_tables)


def test_single_pass_writes_same_reports_without_materializing_raw_events(
    events, finished_run, tmp_path
):
    with mock.patch.object(
        Workspace, "save", autospec=True, side_effect=Workspace.save
    ) as save:
        reports.write_reports(events, str(tmp_path), read_once=True)
    assert not any("event_time" in call.args[1].columns for call in save.call_args_list)
    for report in reports.ALL_REPORTS:
        output_dirs = map(str, (tmp_path, finished_run))
        single_pass, multi_pass = (
            collect_sorted_rows(report.read(events.sparkSession, d))
            for d in output_dirs
        )
        assert single_pass == multi_pass


def test_nothing_is_written_if_any_report_exists(events, tmp_path):
    (tmp_path / "popular_brands").mkdir()
    with pytest.raises(FileExistsError, match="popular_brands"):
        reports.purchase_reports(events, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["popular_brands"]


def test_resume_writes_only_missing_or_incomplete_reports(
    events, finished_run, awkward_tables, tmp_path
):
    copy_reports(finished_run, tmp_path, reports.EVENT_REPORTS)
    initial_mtimes = get_file_mtimes(tmp_path)
    (tmp_path / "turnover_by_day").mkdir()
    (tmp_path / "turnover_by_day" / "part-0.csv").write_text(
        "999.00,2020-01-05\n1.50,20"
    )

    manifest = reports.resume_reports(events, str(tmp_path))
    assert_matches_sql(
        cast_amounts_to_double(manifest.drop("action")),
        FULL_MANIFEST_SQL,
        awkward_tables,
    )
    assert collect_as_dict(manifest, "report", "action") == {
        report.name: "kept" if report in reports.EVENT_REPORTS else "written"
        for report in reports.ALL_REPORTS
    }
    resumed_mtimes = get_file_mtimes(tmp_path)
    assert initial_mtimes.items() <= resumed_mtimes.items()

    rerun_manifest = reports.resume_reports(events, str(tmp_path))
    assert set(collect_as_dict(rerun_manifest, "report", "action").values()) == {"kept"}
    assert get_file_mtimes(tmp_path) == resumed_mtimes


def test_report_findings_fails_on_malformed_value_in_unused_column(
    spark, finished_run, tmp_path
):
    copy_reports(finished_run, tmp_path, study.STUDY_REPORTS)
    (tmp_path / "popular_products_by_month" / "bad.csv").write_text(
        "many,1,1,2020-01\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        study.report_findings(spark, str(tmp_path))


def test_report_findings_rejects_incomplete_report(spark, finished_run, tmp_path):
    copy_reports(finished_run, tmp_path, study.STUDY_REPORTS[1:])
    (tmp_path / study.STUDY_REPORTS[0].name).mkdir()
    with pytest.raises(FileNotFoundError, match="unfinished"):
        study.report_findings(spark, str(tmp_path))
