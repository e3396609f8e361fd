"""Tests for day-partitioned tables and the catalogue of published results."""

import json
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from pestle.catalog import JOBS, get_expected_sql, read_job_sql
from pestle.errors import BackdatedRowsError
from pestle.plans.upkeep.load_by_day import extract_load_by_day
from pestle.plans.upkeep.results import published_results_catalogue
from pestle.sinks.catalogue import Catalogue
from pestle.sinks.outputs import list_superseded_versions
from pestle.sinks.versions import VersionStore
from pestle.sources.extract import (
    DAY_PARTITION_COLUMN,
    PARTITION_SOURCE_COLUMNS,
    Extract,
)
from pestle.storage import Folder
from tests.support import (
    append_rows,
    assert_matches,
    make_log_row,
    query_duckdb,
    collect_sorted_rows,
    read_parquet_rows,
    write_extract,
)


@pytest.fixture(scope="module")
def by_day(spark, unruly_dir, tmp_path_factory):
    """Copy the dirty extract, partitioning its log and sync tables by day, and return its path and the load summary."""
    extract_dir = str(tmp_path_factory.mktemp("by_day") / "extract")
    shutil.copytree(
        unruly_dir,
        extract_dir,
        ignore=shutil.ignore_patterns(
            *(f"{name}.parquet" for name in PARTITION_SOURCE_COLUMNS)
        ),
    )
    return extract_dir, extract_load_by_day(spark, unruly_dir, extract_dir)


def test_partitioned_tables_match_sources(spark, unruly_dir, by_day):
    extract_dir, summary_df = by_day
    assert_matches(
        summary_df,
        query_duckdb(unruly_dir, read_job_sql(extract_load_by_day, "rows_per_day")),
    )
    for name in PARTITION_SOURCE_COLUMNS:
        assert_matches(
            Extract(spark, extract_dir).table(name).drop(DAY_PARTITION_COLUMN),
            query_duckdb(unruly_dir, f"FROM {name}"),
        )


@pytest.mark.parametrize(
    "name", ["schema_inventory", "source_integrity_check", "stream_sync_failures"]
)
def test_day_partitioning_does_not_affect_downstream_jobs(
    spark, unruly_dir, by_day, name
):
    assert_matches(
        JOBS[name](spark, by_day[0]),
        query_duckdb(unruly_dir, get_expected_sql(JOBS[name])),
    )


def test_incremental_load_recovers_from_crashes_and_preserves_other_partitions(
    spark, tmp_path, output_dir, monkeypatch
):
    log_rows = [make_log_row(1, 0, datetime(2025, 1, day)) for day in (1, 2)]
    data_dir = write_extract(tmp_path / "data", order_status_logs=log_rows)
    extract_load_by_day(spark, data_dir, output_dir)
    first_partition_dir = Path(
        output_dir, "order_status_logs.parquet", "utc_day=2025-01-01"
    )
    files_before = set(first_partition_dir.iterdir())

    late_event = make_log_row(
        2, 0, datetime(2025, 1, 2), logged_at=datetime(2025, 1, 9)
    )
    append_rows(data_dir, "order_status_logs", [late_event, late_event])
    for cls, method_name in ((VersionStore, "commit"), (Folder, "take_in")):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(cls, method_name, Mock(side_effect=InterruptedError))
            extract_load_by_day(spark, data_dir, output_dir)
    for _ in range(2):
        summary_df = extract_load_by_day(spark, data_dir, output_dir).select(
            "day", "row_count", "last_load"
        )
        assert collect_sorted_rows(summary_df) == [
            (date(2025, 1, 1), 1, 1),
            (date(2025, 1, 2), 3, 2),
        ]
    assert set(first_partition_dir.iterdir()) == files_before

    append_rows(data_dir, "order_status_logs", [late_event])
    with pytest.raises(BackdatedRowsError):
        extract_load_by_day(spark, data_dir, output_dir)


def test_catalogue_lists_locations_of_retained_runs(spark, tmp_path, output_dir):
    confirmation_times = [datetime(2025, 2, 28, hour) for hour in (9, 10)]
    log_rows = [
        make_log_row(timestamp.hour, 3, timestamp) for timestamp in confirmation_times
    ]
    data_dir = write_extract(tmp_path / "data", order_status_logs=log_rows)
    first_local, last_local = (
        timestamp + timedelta(minutes=330) for timestamp in confirmation_times
    )
    runs = [
        (confirmation_times[0], False, 1, 1, first_local, first_local),
        (confirmation_times[1], True, 2, 2, first_local, last_local),
    ]
    expected = [("bounced_items_report", 1, *run[:2], 0, 0, None, None) for run in runs]
    expected += [
        ("order_report", copy_number, *run) for copy_number in (1, 2, 3) for run in runs
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                published_results_catalogue(spark, data_dir, output_dir)
            )
            == expected
        )

    catalogue_dir = Path(output_dir, "published_results_catalogue")
    assert len(list(catalogue_dir.glob("copies-*"))) == 2
    entries = map(
        json.loads, (catalogue_dir / "catalogue.json").read_text().splitlines()
    )
    current_locations = [
        entry["location"]
        for entry in entries
        if entry["is_current"] and entry["file_format"] == "parquet"
    ]
    assert [
        read_parquet_rows(location)["order_id"].to_pylist()
        for location in current_locations
    ] == [[10, 9]] * 3


def test_catalogue_ignores_failed_run_and_lists_previous_application_files_as_superseded(
    spark, output_dir
):
    def publish(folder):
        Path(folder).mkdir(parents=True)
        return [{"location": folder}]

    Catalogue(spark, f"{output_dir}/job").add_run(
        datetime(2025, 1, 1), publish, keep_runs=1
    )
    catalogue = Catalogue(spark, f"{output_dir}/job")
    (first_entry,) = catalogue.entries()
    with pytest.raises(InterruptedError):
        catalogue.add_run(
            datetime(2025, 1, 2), Mock(side_effect=InterruptedError), keep_runs=1
        )
    assert catalogue.entries() == [first_entry]

    catalogue.add_run(datetime(2025, 1, 2), publish, keep_runs=1)
    assert list_superseded_versions(spark, output_dir) == [first_entry["location"]]
