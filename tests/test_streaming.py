"""Tests that streaming jobs produce the same output regardless of batching, input order and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pestle.catalog import JOBS, get_expected_sql
from pestle.sinks.outputs import Outputs
from pestle.sinks.versions import VersionStore
from pestle.streaming.months import stream_month_rollover
from pestle.streaming.orders import (
    stream_new_order_alerts,
    stream_open_carts,
    stream_order_report_refresh,
)
from pestle.streaming.runner import STATE_STORE_SETTINGS
from pestle.streaming.totals import stream_wallet_totals
from tests.support import (
    append_rows,
    assert_matches,
    make_log_row,
    query_duckdb,
    collect_rows,
    collect_sorted_rows,
    write_extract,
)
from tests.unruly import generate_dirty_tables

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
STREAMED_TABLES = (
    "order_status_logs",
    "order_deficit_logs",
    "wallet_transactions",
    "sync_services",
)
NUM_FILES = 4
CREDIT = {
    "user_id": 1,
    "transaction_type": "credit",
    "points": 5,
    "created_at": datetime(2025, 1, 1),
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_output_is_unaffected_by_out_of_order_input_and_crashes(
    spark, tmp_path, output_dir, monkeypatch, name
):
    tables = generate_dirty_tables(seed=2)
    stream_inputs = {table: tables.pop(table) for table in STREAMED_TABLES}
    for rows in stream_inputs.values():
        random.Random(0).shuffle(rows)
    data_dir = write_extract(
        tmp_path / "data",
        **tables,
        **{table: rows[::NUM_FILES] for table, rows in stream_inputs.items()},
    )
    job = JOBS[name]
    original_commit = VersionStore.commit

    def crash_before_commit(version_store, manifest):
        raise OSError("made to fail")

    def crash_after_commit(version_store, manifest):
        original_commit(version_store, manifest)
        raise OSError("made to fail")

    assert_matches(
        job(spark, data_dir, output_dir), query_duckdb(data_dir, get_expected_sql(job))
    )

    for file_index in range(1, NUM_FILES):
        for table, rows in stream_inputs.items():
            append_rows(data_dir, table, rows[file_index::NUM_FILES])
    for failing_commit in (crash_before_commit, crash_after_commit):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made to fail"
        ):
            patch.setattr(VersionStore, "commit", failing_commit)
            job(spark, data_dir, output_dir, files_per_batch=2)

    assert_matches(
        job(spark, data_dir, output_dir, files_per_batch=2),
        query_duckdb(data_dir, get_expected_sql(job)),
    )


def test_closed_cart_is_removed_and_not_reopened_by_late_event(
    spark, tmp_path, output_dir
):
    open_event, edit_event, late_event = (
        make_log_row(1, 0, datetime(2025, 2, day), channel=1) for day in (1, 3, 2)
    )
    data_dir = write_extract(tmp_path / "data", order_status_logs=[open_event])

    def ingest_and_collect_touches(*rows):
        append_rows(data_dir, "order_status_logs", list(rows))
        return collect_rows(
            stream_open_carts(spark, data_dir, output_dir).select("touches")
        )

    assert ingest_and_collect_touches() == [(1,)]
    assert ingest_and_collect_touches(open_event, edit_event) == [(2,)]
    assert ingest_and_collect_touches(make_log_row(1, 1, datetime(2025, 2, 4))) == []
    assert ingest_and_collect_touches(late_event) == []


def test_cancellation_retracts_alert_only_in_same_15_minute_window(
    spark, tmp_path, output_dir
):
    confirmations = [
        make_log_row(order_id, 3, datetime(2025, 2, 1, 9), from_state=2)
        for order_id in (1, 2)
    ]
    data_dir = write_extract(
        tmp_path / "data",
        order_status_logs=confirmations,
        pharmacy_orders=[{"id": 1}, {"id": 2}],
    )
    assert stream_new_order_alerts(spark, data_dir, output_dir).count() == 2

    cancellations = [
        make_log_row(1, 7, datetime(2025, 2, 1, 9, 14, 59)),
        make_log_row(2, 7, datetime(2025, 2, 1, 9, 15)),
    ]
    append_rows(data_dir, "order_status_logs", cancellations)
    assert collect_rows(
        stream_new_order_alerts(spark, data_dir, output_dir).select("order_id")
    ) == [(2,)]


def test_order_report_refresh_isolates_reporting_windows(spark, tmp_path, output_dir):
    data_dir = write_extract(
        tmp_path / "data", order_status_logs=[make_log_row(1, 3, datetime(2025, 2, 10))]
    )
    assert collect_rows(
        stream_order_report_refresh(spark, data_dir, output_dir).select("order_id")
    ) == [(1,)]
    append_rows(
        data_dir, "order_status_logs", [make_log_row(2, 3, datetime(2025, 3, 10))]
    )
    march_df = stream_order_report_refresh(
        spark, data_dir, output_dir, window_start=datetime(2025, 2, 28, 18, 30)
    )
    assert collect_rows(march_df.select("order_id")) == [(2,)]


def test_rollover_advances_current_table_and_applies_late_updates_to_past_months(
    spark, tmp_path, output_dir
):
    data_dir = write_extract(
        tmp_path / "data", order_status_logs=[make_log_row(1, 3, datetime(2025, 2, 10))]
    )
    current_table = Outputs(spark, output_dir, "stream_month_rollover").keyed(
        ["order_id"], "current"
    )
    stream_month_rollover(spark, data_dir, output_dir)
    assert collect_rows(current_table.read().select("order_id")) == [(1,)]

    append_rows(
        data_dir, "order_status_logs", [make_log_row(2, 3, datetime(2025, 2, 28, 19))]
    )
    append_rows(
        data_dir, "order_status_logs", [make_log_row(1, 4, datetime(2025, 2, 11))]
    )
    months_df = stream_month_rollover(spark, data_dir, output_dir, files_per_batch=1)
    assert collect_rows(current_table.read().select("order_id")) == [(2,)]
    shipped_at = datetime(2025, 2, 11, 5, 30)
    assert collect_sorted_rows(
        months_df.select("order_id", "is_current", "shipped")
    ) == [(1, False, shipped_at), (2, True, None)]


def test_file_is_processed_regardless_of_modification_time(spark, tmp_path, output_dir):
    data_dir = write_extract(
        tmp_path / "data", wallet_transactions=[{"id": 1, **CREDIT}]
    )
    stream_wallet_totals(spark, data_dir, output_dir)
    append_rows(data_dir, "wallet_transactions", [{"id": 2, **CREDIT}])
    one_year_ago = time.time() - timedelta(days=365).total_seconds()
    os.utime(
        f"{data_dir}/wallet_transactions.parquet/part-00001.parquet",
        (one_year_ago, one_year_ago),
    )
    assert collect_rows(
        stream_wallet_totals(spark, data_dir, output_dir).select("balance")
    ) == [(10,)]


def test_existing_table_without_checkpoint_is_rejected(spark, empty_dir, output_dir):
    Outputs(spark, output_dir, "stream_wallet_totals").keyed(["id"]).upsert(
        spark.range(1), position=5
    )
    with pytest.raises(FileNotFoundError, match="lost its _checkpoint"):
        stream_wallet_totals(spark, empty_dir, output_dir)


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path, output_dir):
    data_dir = write_extract(
        tmp_path / "data", wallet_transactions=[{"id": 1, **CREDIT}]
    )
    table = Outputs(spark, output_dir, "stream_wallet_totals").keyed(["user_id"])

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 60
        while not table.has_reached(batch_id):
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_wallet_totals,
            spark,
            data_dir,
            output_dir,
            poll_every=timedelta(milliseconds=200),
        )
        try:
            wait_for_batch(0)
            append_rows(data_dir, "wallet_transactions", [{"id": 2, **CREDIT}])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(future.result().select("balance")) == [(10,)]
    assert all(
        spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS
    ), "the session is left as it was"
