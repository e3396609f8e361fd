"""Tests for the scheduled reports entry point."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pestle.errors import RunActiveError, SchemaError
from pestle.plans.scheduled import SCHEDULED_REPORTS, scheduled_reports_run
from pestle.settings import AS_OF
from pestle.sinks.outputs import Outputs
from tests.support import collect_sorted_rows

REPORTS = ["order_report", "item_sales_report"]


@pytest.fixture
def jobs(spark, monkeypatch) -> list[Mock]:
    """Replace both report jobs with fast mocks that each return three rows."""
    mock_jobs = [Mock(return_value=spark.range(3)) for _ in REPORTS]
    for name, job in zip(REPORTS, mock_jobs, strict=True):
        monkeypatch.setitem(SCHEDULED_REPORTS, name, (job, ()))
    return mock_jobs


def collect_outcomes(run_log_df) -> list[tuple]:
    return collect_sorted_rows(run_log_df.select("report", "row_count", "outcome"))


def test_failed_report_is_logged_and_retried_on_next_run(
    spark, empty_dir, output_dir, jobs, caplog
):
    jobs[0].side_effect = OSError("made to fail")
    run_log_df = scheduled_reports_run(spark, empty_dir, output_dir, reports=REPORTS)
    assert collect_outcomes(run_log_df) == [
        ("item_sales_report", 3, "published"),
        ("order_report", None, "failed"),
    ]
    assert "made to fail" in caplog.text

    jobs[0].side_effect = None
    run_log_df = scheduled_reports_run(spark, empty_dir, output_dir, reports=REPORTS)
    assert collect_outcomes(run_log_df) == [
        ("item_sales_report", 3, "published"),
        ("order_report", 3, "published"),
    ]
    assert [job.call_count for job in jobs] == [2, 1]


def test_failed_shared_step_is_logged_without_blocking_reports(
    spark, empty_dir, output_dir, jobs, monkeypatch, caplog
):
    monkeypatch.setattr(
        "pestle.plans.scheduled.store_confirmation_log",
        Mock(side_effect=OSError("made to fail")),
    )
    run_log_df = scheduled_reports_run(spark, empty_dir, output_dir, reports=REPORTS)
    assert collect_outcomes(run_log_df) == [
        ("item_sales_report", 3, "published"),
        ("order_report", 3, "published"),
    ]
    assert "made to fail" in caplog.text


def test_restart_runs_only_unfinished_reports(spark, empty_dir, output_dir, jobs):
    jobs[1].side_effect = SystemExit
    with pytest.raises(SystemExit):
        scheduled_reports_run(
            spark, empty_dir, output_dir, reports=REPORTS, concurrency=1
        )

    jobs[1].side_effect = None
    run_log_df = scheduled_reports_run(spark, empty_dir, output_dir, reports=REPORTS)
    assert collect_outcomes(run_log_df) == [
        ("item_sales_report", 3, "published"),
        ("order_report", 3, "published"),
    ]
    assert [job.call_count for job in jobs] == [1, 2]


def test_later_as_of_time_starts_new_run(spark, empty_dir, output_dir, jobs):
    for as_of in (AS_OF, AS_OF + timedelta(hours=1)):
        run_log_df = scheduled_reports_run(
            spark, empty_dir, output_dir, as_of=as_of, reports=REPORTS[:1]
        )
        assert collect_sorted_rows(run_log_df) == [
            ("order_report", as_of, 3, "published")
        ]
        jobs[0].assert_called_with(spark, empty_dir, output_dir, as_of=as_of)


def test_concurrent_run_is_rejected(spark, empty_dir, output_dir, jobs):
    with Outputs(spark, output_dir, "scheduled_reports_run").lock(), pytest.raises(
        RunActiveError
    ):
        scheduled_reports_run(spark, empty_dir, output_dir, reports=REPORTS)
    assert not any(job.called for job in jobs)


def test_invalid_input_is_rejected_before_any_write(spark, tmp_path, output_dir):
    with pytest.raises(SchemaError, match="table line_items is missing"):
        scheduled_reports_run(spark, str(tmp_path), output_dir)
    with pytest.raises(ValueError, match="weather_report"):
        scheduled_reports_run(
            spark, str(tmp_path), output_dir, reports=["weather_report"]
        )
    assert not Path(output_dir).exists()
