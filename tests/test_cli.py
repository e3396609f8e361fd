"""Tests for the command-line interface."""

from datetime import date, datetime, timedelta
from unittest.mock import Mock

import pytest

from pestle.cli import build_parser, main
from pestle.plans.scheduled import SCHEDULED_REPORTS
from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import publish

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("order_report in", {}),
        (
            "order_report in --oldest-first --dashboards a b",
            {"oldest_first": True, "dashboards": ["a", "b"]},
        ),
        (
            "order_report in --as-of 2025-03-01T00:00+05:30",
            {"as_of": datetime(2025, 2, 28, 18, 30)},
        ),
        ("listed_article_sales in --variant-list ids.csv", {"variant_list": "ids.csv"}),
        ("new_order_alerts in --look-back 1.5h", {"look_back": timedelta(minutes=90)}),
        (
            "stores_not_synced in --day 2025-01-02 --expected-ids 4 5",
            {"day": date(2025, 1, 2), "expected_ids": [4, 5]},
        ),
    ],
)
def test_options_are_parsed_by_parameter_type(line, expected):
    options = vars(build_parser().parse_args(line.split()))
    assert {
        name: options[name]
        for name in options.keys() - {"job", "data_dir", "output_dir", "csv"}
    } == expected


def test_cli_publishes_result_of_job_without_targets(spark, unruly_dir, output_dir):
    assert (
        main(["agent_wallets", unruly_dir, output_dir, "--csv", "--role", "senior"])
        == 0
    )
    assert Outputs(spark, output_dir, "agent_wallets").csv().read().count() > 0


def test_superseded_command_lists_old_versions(unruly_dir, output_dir, capsys):
    for _ in range(2):
        main(["store_panel", unruly_dir, output_dir])
    assert main(["superseded", output_dir]) == 0
    assert capsys.readouterr().out == f"{output_dir}/store_panel/table/v000001\n"


def test_current_command_prints_latest_version_path(spark, output_dir, capsys):
    assert main(["current", f"{output_dir}/job/table"]) == 1
    for num_rows in (1, 2):
        publish(spark.range(num_rows), Outputs(spark, output_dir, "job").table())
    assert main(["current", f"{output_dir}/job/table"]) == 0
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 2


def test_prints_rows_when_output_dir_is_omitted(unruly_dir, capsys):
    assert main(["funnel_from_orders", unruly_dir]) == 0
    assert "order_placed" in capsys.readouterr().out


def test_skipped_run_exits_with_zero_status(spark, unruly_dir, output_dir, caplog):
    with Outputs(spark, output_dir, "item_sales_report").lock():
        assert main(["item_sales_report", unruly_dir, output_dir]) == 0
    assert "skipped" in caplog.text


def test_failed_run_exits_with_nonzero_status(
    tmp_path, empty_dir, output_dir, monkeypatch
):
    assert main(["order_report", str(tmp_path), output_dir]) == 1
    monkeypatch.setitem(
        SCHEDULED_REPORTS, "order_report", (Mock(side_effect=OSError), ())
    )
    assert (
        main(
            [
                "scheduled_reports_run",
                empty_dir,
                output_dir,
                "--reports",
                "order_report",
            ]
        )
        == 1
    )
