"""Tests that sharing materialized intermediate results reduces scans without changing report output."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from pestle.periods import local_month_start
from pestle.plans.orders.report import publish_order_report
from pestle.plans.scheduled import SCHEDULED_REPORTS, scheduled_reports_run
from pestle.plans.stock.shortages import publish_bounced_items
from pestle.plans.upkeep.results import published_results_catalogue
from pestle.sinks.outputs import Outputs
from pestle.sources.extract import Extract
from pestle.storage import Folder, get_checkpoint_root
from tests.events import recorded
from tests.support import (
    assert_matches,
    configured,
    make_log_row,
    read_csv_lines,
    read_parquet_rows,
    write_extract,
)

OCTOBER = datetime(2024, 10, 5)
DECEMBER = datetime(2024, 12, 5)
FEBRUARY = datetime(2025, 2, 10)
# The first two run times span a local month boundary; the last two span a UTC day boundary.
RUN_TIMES = (
    datetime(2025, 2, 28, 18),
    datetime(2025, 2, 28, 20),
    datetime(2025, 3, 1, 1),
)
MARCH = RUN_TIMES[1] - timedelta(hours=1)


@pytest.fixture(autouse=True)
def whole_paths_in_plans(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write test orders with late and repeated confirmations, null keys, duplicate IDs, a purged order and a cart."""
    confirmed = [
        (1, FEBRUARY),
        (3, DECEMBER),
        (4, MARCH),
        (4, MARCH),
        (5, FEBRUARY),
        (9, FEBRUARY),
        (None, FEBRUARY),
    ]
    log_rows = [
        make_log_row(order_id, 3, timestamp, channel=1)
        for order_id, timestamp in confirmed
    ]
    log_rows += [
        make_log_row(5, 3, timestamp, channel=4) for timestamp in (OCTOBER, DECEMBER)
    ]
    log_rows += [
        make_log_row(2, 3, DECEMBER, logged_at=MARCH),
        make_log_row(1, 3, MARCH),
        make_log_row(1, 4, FEBRUARY, logged_at=MARCH),
    ]
    log_rows += [
        make_log_row(6, 3, FEBRUARY, logged_at=None),
        make_log_row(6, 3, None, logged_at=FEBRUARY),
    ]
    order_users = [
        (1, 1),
        (2, 1),
        (3, None),
        (4, 2),
        (4, 2),
        (5, 3),
        (5, 4),
        (6, 4),
        (None, 1),
    ]
    registrations = [
        (1, OCTOBER),
        (2, datetime(2024, 2, 29)),
        (3, OCTOBER),
        (3, OCTOBER),
        (4, OCTOBER),
        (None, None),
    ]
    items = [
        {"order_id": order_id, "variant_id": variant_id}
        for order_id, _ in order_users
        for variant_id in (1, None)
    ]
    orders = [
        {"id": order_id, "user_id": user_id, "state": 3, "city_id": 13}
        for order_id, user_id in order_users
    ]
    return write_extract(
        tmp_path_factory.mktemp("shared"),
        order_status_logs=[*log_rows, make_log_row(7, 0, FEBRUARY, channel=1)],
        pharmacy_orders=[
            *orders,
            {"id": 7, "state": 0, "city_id": 13, "created_at": FEBRUARY},
        ],
        app_users=[
            {"id": user_id, "created_at": timestamp}
            for user_id, timestamp in registrations
        ],
        line_items=[item | {"quantity": 2} for item in items[2:]],
        order_deficit_logs=items,
        product_variants=[
            {"id": 1, "sku": "SK-1", "brand_lists": ["generic", "own_brand"]}
        ],
    )


def test_catalogue_scans_log_twice_per_run_and_reuses_bounced_items(
    spark, data_dir, tmp_path, output_dir
):
    checkpoint_root = Folder(spark, get_checkpoint_root(spark))
    entries_before = set(checkpoint_root.names())
    with recorded(spark, tmp_path) as events:
        published_results_catalogue(
            spark, data_dir, output_dir, run_times=RUN_TIMES[:2]
        )
    assert len(events.scans("order_status_logs")) == 4
    assert [
        len(events.scans(table))
        for table in ("line_items", "order_deficit_logs", "product_variants")
    ] == [1] * 3
    assert set(checkpoint_root.names()) == entries_before

    with recorded(spark, tmp_path) as events:
        published_results_catalogue(
            spark, data_dir, output_dir, run_times=RUN_TIMES[:2]
        )
    assert events.scans("order_status_logs") == []


def test_catalogue_runs_match_standalone_output(spark, data_dir, tmp_path, output_dir):
    published_results_catalogue(
        spark, data_dir, output_dir, run_times=RUN_TIMES, keep_runs=3
    )
    entries = map(
        json.loads,
        Path(output_dir, "published_results_catalogue/catalogue.json")
        .read_text()
        .splitlines(),
    )
    locations = {
        (entry["report"], datetime.fromisoformat(entry["run_at"])): entry["location"]
        for entry in entries
    }
    standalone_outputs = Outputs(spark, str(tmp_path), "alone")
    for run_at in RUN_TIMES:
        extract = Extract(spark, data_dir).as_seen_at(run_at)
        orders_df = publish_order_report(
            extract, [standalone_outputs.table()], run_at, local_month_start(run_at)
        )
        assert_matches(orders_df, read_parquet_rows(locations["order_report", run_at]))
        publish_bounced_items(
            extract,
            [standalone_outputs.csv()],
            local_month_start(run_at, months_back=2),
        )
        expected_lines = sorted(
            read_csv_lines(standalone_outputs.csv().current_folder())
        )
        assert (
            sorted(read_csv_lines(locations["bounced_items_report", run_at]))
            == expected_lines
        )
        assert not orders_df.isEmpty() and len(expected_lines) > 1


def test_scheduled_reports_compute_confirmations_and_first_orders_once(
    spark, data_dir, tmp_path
):
    shared_dir = tmp_path / "together"
    standalone_dir = tmp_path / "alone"
    with recorded(spark, tmp_path) as shared_events:
        scheduled_reports_run(spark, data_dir, str(shared_dir))
    full_scan_filters, *other_filters = (
        scan["PushedFilters"] for scan in shared_events.scans("order_status_logs")
    )
    assert "EqualTo(to_state,3)" in full_scan_filters
    assert all(
        "GreaterThanOrEqual(order_id," in pushed and "EqualTo(to_state,3)" not in pushed
        for pushed in other_filters
    )

    with recorded(spark, tmp_path) as standalone_events:
        for job, _ in SCHEDULED_REPORTS.values():
            job(spark, data_dir, str(standalone_dir))
    assert len(shared_events.scans("pharmacy_orders")) < len(
        standalone_events.scans("pharmacy_orders")
    )
    versions = [
        folder.relative_to(standalone_dir)
        for folder in standalone_dir.glob("*/*/v000001")
    ]
    assert {version.parts[0] for version in versions} == set(SCHEDULED_REPORTS)
    for version in versions:
        if version.parent.name.endswith("csv"):
            assert sorted(read_csv_lines(shared_dir / version)) == sorted(
                read_csv_lines(standalone_dir / version)
            )
        else:
            assert_matches(
                read_parquet_rows(shared_dir / version),
                read_parquet_rows(standalone_dir / version),
            )
