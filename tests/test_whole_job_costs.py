"""End-to-end tests of each job's table scans, shuffle volume and task skew."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pestle.catalog import JOBS
from pestle.plans.orders.report import order_report
from pestle.sinks.outputs import Outputs
from pestle.storage import Folder, get_checkpoint_root
from tests.events import recorded
from tests.support import append_rows, configured, make_log_row, write_extract

FEBRUARY = datetime(2025, 2, 10)
NUM_PARTITIONS = 6


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with configured(spark, settings):
        yield


def count_rows_per_file(spark, data_dir, output_dir) -> list[int]:
    order_report(spark, data_dir, output_dir, dashboards=["summary"])
    table_dir = Path(
        Outputs(spark, output_dir, "order_report").table("summary").current_folder()
    )
    return [pq.read_metadata(file).num_rows for file in table_dir.glob("*.parquet")]


def is_in_id_range(scan: dict[str, str]) -> bool:
    return "GreaterThanOrEqual(order_id," in scan["PushedFilters"]


def make_log_with_duplicates(order_id: int, num_copies: int) -> list[dict]:
    return [
        make_log_row(order_id, state, FEBRUARY)
        for state in (3, *(4, 5, 6, 7) * num_copies)
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_high_fanout_order_is_distributed_across_tasks(
    spark, tmp_path, output_dir, broadcast_limit
):
    data_dir = write_extract(
        tmp_path / "data",
        order_status_logs=make_log_with_duplicates(1, 25)
        + make_log_with_duplicates(2, 1),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        row_counts = count_rows_per_file(spark, data_dir, output_dir)
    assert sum(row_counts) == 25**4 + 1
    assert max(row_counts) < 2 * sum(row_counts) / NUM_PARTITIONS


def test_skew_handling_accounts_for_phone_and_store_response_fanout(
    spark, tmp_path, output_dir
):
    store_responses = [
        {"action": action, "created_at": FEBRUARY}
        for action in ("accept", "reject", "time_out") * 20
    ]
    data_dir = write_extract(
        tmp_path / "data",
        order_status_logs=make_log_with_duplicates(1, 1),
        pharmacy_orders=[{"id": 1, "user_id": 7, "assignments": store_responses}],
        app_users=[
            {"id": 7, "phones": [{"number": str(number)} for number in range(20)]}
        ],
    )
    row_counts = count_rows_per_file(spark, data_dir, output_dir)
    assert sum(row_counts) == 20**4
    assert max(row_counts) < 2 * sum(row_counts) / NUM_PARTITIONS


def test_skew_handling_supports_more_than_1000_orders(spark, tmp_path, output_dir):
    log_rows = [
        row for order_id in range(1001) for row in make_log_with_duplicates(order_id, 6)
    ] + make_log_with_duplicates(1001, 25)
    row_counts = count_rows_per_file(
        spark, write_extract(tmp_path / "data", order_status_logs=log_rows), output_dir
    )
    assert sum(row_counts) == 1001 * 6**4 + 25**4
    assert max(row_counts) < 1.5 * sum(row_counts) / NUM_PARTITIONS


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("order_report", 3),
        ("order_report_coupons", 3),
        ("order_report_deduplicated", 3),
        ("order_detail_report", 2),
    ],
)
def test_order_reports_scan_full_log_only_once(
    spark, unruly_dir, tmp_path, name, scans
):
    with recorded(spark, tmp_path) as events:
        JOBS[name](spark, unruly_dir).toArrow()
    assert list(map(is_in_id_range, events.scans("order_status_logs"))) == [False] + [
        True
    ] * (scans - 1)
    assert set(map(is_in_id_range, events.scans("invoices"))) == {True}


def test_funnel_pushes_cohort_id_range_down_to_log_scans(spark, unruly_dir, tmp_path):
    with recorded(spark, tmp_path) as events:
        JOBS["marketing_funnel"](spark, unruly_dir)
    assert set(map(is_in_id_range, events.scans("order_status_logs"))) == {True}


def test_published_report_cleans_up_scratch_tables(spark, unruly_dir, output_dir):
    checkpoint_root = Folder(spark, get_checkpoint_root(spark))
    entries_before = set(checkpoint_root.names())
    order_report(spark, unruly_dir, output_dir)
    assert set(checkpoint_root.names()) == entries_before


@pytest.mark.parametrize(
    ("name", "state"),
    [("stream_open_carts", 0), ("stream_bounced_items", 3), ("stream_item_sales", 3)],
)
def test_micro_batch_shuffles_only_rows_of_updated_and_new_orders(
    spark, tmp_path, output_dir, name, state
):
    num_orders = 100_000
    data_dir = write_extract(
        tmp_path / "data",
        order_status_logs=[
            make_log_row(order_id, state, FEBRUARY, channel=1)
            for order_id in range(num_orders)
        ],
        pharmacy_orders=[
            {"id": order_id, "city_id": 13} for order_id in range(num_orders + 1)
        ],
        **dict.fromkeys(
            ["line_items", "order_deficit_logs"],
            [{"order_id": order_id} for order_id in range(num_orders + 1)],
        ),
    )
    JOBS[name](spark, data_dir, output_dir)
    next_day = FEBRUARY + timedelta(days=1)
    append_rows(
        data_dir,
        "order_status_logs",
        [
            make_log_row(order_id, state, next_day, channel=1)
            for order_id in (0, num_orders)
        ],
    )
    with recorded(spark, tmp_path) as events:
        result_df = JOBS[name](spark, data_dir, output_dir)
    assert 0 < events.shuffled_rows() < 100
    assert result_df.select(result_df.columns[0]).distinct().count() == num_orders + 1
