"""Tests for published reports: output targets, row order, and state after reruns or failures."""

from collections import Counter
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pytest

from pestle.catalog import JOBS
from pestle.errors import NotPublishedError, RunActiveError, SchemaError
from pestle.plans.carts.abandoned import cart_abandoned_monthly_upsert
from pestle.plans.marketing.funnel import marketing_funnel, marketing_funnel_backfill
from pestle.plans.orders import timeline
from pestle.plans.orders.report import (
    REPORT_COLUMNS,
    order_report,
    order_report_coupons,
)
from pestle.plans.quality.duplicates import order_duplicate_audit
from pestle.plans.quality.schema import schema_inventory
from pestle.plans.sales.items import (
    brand_list_sales,
    item_sales_report,
    monthly_sales_csv,
)
from pestle.plans.sales.listed import listed_article_sales
from pestle.plans.stock.inventory import warehouse_stock_export
from pestle.sinks.outputs import Outputs
from pestle.sources.extract import Extract
from pestle.sources.loads import IncrementalLoad
from pestle.sources.schemas import SCHEMAS
from pestle.storage import Folder
from tests.support import (
    add_file_atomically,
    append_rows,
    assert_matches,
    configured,
    make_log_row,
    collect_rows,
    collect_sorted_rows,
    read_csv_lines,
    read_parquet_rows,
    write_extract,
)


@pytest.fixture(autouse=True)
def several_files(spark):
    """Disable AQE coalescing so small results span multiple files, as large ones do."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def published(spark, output_dir, job, target="table") -> pa.Table:
    return read_parquet_rows(
        Outputs(spark, output_dir, job).table(target).current_folder()
    )


def is_sorted(table: pa.Table, column: str, descending: bool = False) -> bool:
    values = table[column].to_pylist()
    return len(values) > 1 and values == sorted(values, reverse=descending)


def test_order_report_is_identical_across_dashboards_and_sorted_descending(
    spark, unruly_dir, output_dir
):
    result = order_report(spark, unruly_dir, output_dir)
    summary_table, *other_tables = (
        published(spark, output_dir, "order_report", name)
        for name in ("summary", "call_centre", "operations")
    )
    assert other_tables == [summary_table, summary_table]
    assert tuple(summary_table.column_names) == REPORT_COLUMNS
    assert is_sorted(summary_table, "confirmed_on", descending=True)
    assert_matches(result, summary_table)


def test_order_report_fails_before_writing_on_invalid_schema(
    spark, tmp_path, output_dir
):
    add_file_atomically(tmp_path / "data", "invoices", pa.table({"id": [1]}))
    with pytest.raises(SchemaError, match="invoices.amount_paise is missing"):
        order_report(spark, str(tmp_path / "data"), output_dir)
    assert not Path(output_dir).exists()


def test_duplicate_audit_matches_published_coupon_report_row_counts(
    spark, unruly_dir, output_dir
):
    coupon_usage = order_report_coupons(spark, unruly_dir, output_dir)
    report = published(spark, output_dir, "order_report_coupons", "reorders")
    assert report == published(spark, output_dir, "order_report_coupons", "coupons")
    assert tuple(report.column_names) == (
        *REPORT_COLUMNS,
        "promotion_id",
        "coupon_code",
    )
    assert is_sorted(report, "confirmed_on")

    common_columns = [
        name for name in coupon_usage.columns if name in report.column_names
    ]
    assert set(collect_rows(report.select(common_columns))) == set(
        collect_rows(coupon_usage.select(*common_columns))
    )
    duplicate_counts = {
        order_id: n
        for order_id, n in Counter(report["order_id"].to_pylist()).items()
        if n > 1
    }
    assert (
        dict(
            collect_rows(
                order_duplicate_audit(spark, unruly_dir).select(
                    "order_id", "report_rows"
                )
            )
        )
        == duplicate_counts
    )


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        ("item_sales_report", "confirmed_on", True),
        ("cart_abandoned_report", "cart_created_at", True),
        ("promotion_list_publish", "recency_rank", False),
    ],
)
def test_published_rows_are_sorted(
    spark, unruly_dir, output_dir, job, column, descending
):
    JOBS[job](spark, unruly_dir, output_dir)
    assert is_sorted(published(spark, output_dir, job), column, descending)


@pytest.mark.parametrize(
    "job", ["bounced_items_report", "invoice_items_export", "user_directory_export"]
)
def test_csv_export_matches_job_result(spark, unruly_dir, output_dir, job):
    result = JOBS[job](spark, unruly_dir, output_dir)
    export = Outputs(spark, output_dir, job).csv()
    assert read_csv_lines(export.current_folder())[0] == ",".join(result.columns)
    assert_matches(export.read(), result.replace("", None).toArrow())


def test_each_brand_list_has_its_own_table_and_export(spark, unruly_dir, output_dir):
    brand_list_sales(
        spark, unruly_dir, output_dir, brand_lists=["seasonal", "generic", "unheard_of"]
    )
    outputs = Outputs(spark, output_dir, "brand_list_sales")
    for name in ("seasonal", "generic"):
        table = published(spark, output_dir, "brand_list_sales", name)
        assert set(table["brand_list"].to_pylist()) == {name}
        assert is_sorted(table, "confirmed_on", descending=True)
        assert outputs.csv(f"{name}_csv").read().count() == table.num_rows
    assert outputs.table("unheard_of").read().isEmpty()


def test_item_sales_report_is_skipped_while_lock_is_held(spark, unruly_dir, output_dir):
    outputs = Outputs(spark, output_dir, "item_sales_report")
    with outputs.lock(), pytest.raises(RunActiveError):
        item_sales_report(spark, unruly_dir, output_dir)
    with pytest.raises(NotPublishedError):
        outputs.table().read()


def test_funnel_is_exported_in_step_order(spark, unruly_dir, output_dir):
    marketing_funnel(spark, unruly_dir, output_dir)
    lines = read_csv_lines(
        Outputs(spark, output_dir, "marketing_funnel").csv().current_folder()
    )
    steps = ("OTP_requested", "OTP_Verified", "Added_to_Cart", "Placed_Order")
    expected = [
        f"{source}_{step}" for source in ("Mobile", "Website") for step in steps
    ]
    assert [line.split(",")[0] for line in lines] == ["step", *expected]


def test_funnel_backfill_overwrites_only_requested_month(spark, tmp_path, output_dir):
    def write_user_extract(name, *months):
        users = [
            {
                "id": user_id,
                "registration_source": 1,
                "created_at": ts,
                "phones": [{"otp_requested_at": ts}],
            }
            for user_id, ts in enumerate(datetime(2024, month, 15) for month in months)
        ]
        return write_extract(tmp_path / name, app_users=users)

    marketing_funnel_backfill(spark, write_user_extract("before", 1, 2), output_dir)
    history = marketing_funnel_backfill(
        spark,
        write_user_extract("after", 1, 1, 2, 2),
        output_dir,
        month=date(2024, 2, 20),
    )
    assert collect_sorted_rows(history.select("month", "otp_requested")) == [
        (date(2024, 1, 1), 1),
        (date(2024, 2, 1), 2),
    ]


def test_stock_export_overwrites_only_requested_warehouse(spark, tmp_path, output_dir):
    def write_stock_extract(quantity):
        stock = [
            {"warehouse_id": store, "variant_id": 9, "available_quantity": quantity}
            for store in (1, 2)
        ]
        return write_extract(tmp_path / str(quantity), warehouse_variants=stock)

    warehouse_stock_export(spark, write_stock_extract(5), output_dir)
    manifest = warehouse_stock_export(
        spark, write_stock_extract(7), output_dir, warehouse_ids=[2]
    )
    assert collect_sorted_rows(manifest.select("warehouse_id", "total_quantity")) == [
        (1, 5),
        (2, 7),
    ]

    export = Outputs(spark, output_dir, "warehouse_stock_export").partitioned(
        "warehouse", "csv"
    )
    header = "variant_id,warehouse_id,available_quantity,last_synced_at"
    assert [read_csv_lines(export.current_folder(store)) for store in (1, 2)] == [
        [header, "9,1,5,"],
        [header, "9,2,7,"],
    ]


def test_cart_upsert_retains_checked_out_carts_until_monthly_reset(
    spark, tmp_path, output_dir
):
    created_at_by_cart = {
        1: datetime(2025, 1, 10),
        2: datetime(2025, 1, 20),
        3: datetime(2025, 2, 1, 1),
    }
    data_dir = write_extract(
        tmp_path / "data",
        pharmacy_orders=[
            {"id": cart_id, "city_id": 13, "created_at": ts}
            for cart_id, ts in created_at_by_cart.items()
        ],
        order_status_logs=[
            *(
                make_log_row(cart_id, 0, ts, channel=1)
                for cart_id, ts in created_at_by_cart.items()
            ),
            make_log_row(1, 2, datetime(2025, 1, 18)),
        ],
    )
    mid_month = datetime(2025, 1, 15)
    month_end = datetime(2025, 1, 31)
    next_month_start = datetime(2025, 2, 1, 4)

    def run_upsert(run_time):
        carts = cart_abandoned_monthly_upsert(
            spark, data_dir, output_dir, run_times=[run_time]
        )
        return dict(collect_rows(carts.select("order_id", "listed_at")))

    assert run_upsert(mid_month) == {1: mid_month}
    assert (
        run_upsert(month_end) == run_upsert(month_end) == {1: mid_month, 2: month_end}
    )
    assert (
        run_upsert(next_month_start) == run_upsert(month_end) == {3: next_month_start}
    )


def test_timeline_resumes_from_first_incomplete_load(
    spark, unruly_dir, output_dir, monkeypatch
):
    original_merge_load = timeline.merge_load

    def fail_on_third_load(table, load):
        if load.number == 3:
            raise InterruptedError
        original_merge_load(table, load)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(timeline, "merge_load", fail_on_third_load)
        timeline.order_timeline_merge(spark, unruly_dir, output_dir)
    assert (
        Outputs(spark, output_dir, "order_timeline_merge").keyed(["order_id"]).position
        == 2
    )

    resumed_df = timeline.order_timeline_merge(spark, unruly_dir, output_dir)
    single_load_df = timeline.order_timeline_merge(
        spark, unruly_dir, load_boundaries=[]
    )
    assert_matches(
        resumed_df.drop("first_load", "last_load"),
        single_load_df.drop("first_load", "last_load").toArrow(),
    )


def test_out_of_order_load_is_rejected(spark, empty_dir, output_dir):
    table = Outputs(spark, output_dir, "order_timeline_merge").keyed(["order_id"])
    with pytest.raises(ValueError, match="load 1 must be merged before load 2"):
        timeline.merge_load(
            table, IncrementalLoad(2, Extract(spark, empty_dir).log, {})
        )


@pytest.mark.parametrize("first_arrival", [datetime(2025, 1, 5), datetime(2025, 3, 5)])
def test_timeline_merges_new_and_late_arriving_rows(
    spark, tmp_path, output_dir, first_arrival
):
    data_dir = write_extract(
        tmp_path / "data", order_status_logs=[make_log_row(1, 3, first_arrival)]
    )

    def append_and_merge(*rows):
        append_rows(data_dir, "order_status_logs", list(rows))
        merged_df = timeline.order_timeline_merge(spark, data_dir, output_dir)
        return collect_sorted_rows(
            merged_df.select("order_id", "last_state", "log_rows")
        )

    later = first_arrival.replace(day=9)
    backdated = first_arrival.replace(day=7)
    assert append_and_merge() == [(1, 3, 1)]
    assert (
        append_and_merge(make_log_row(1, 6, later), make_log_row(2, 0, later))
        == append_and_merge()
        == [(1, 6, 2), (2, 0, 1)]
    )
    assert append_and_merge(make_log_row(1, 4, backdated)) == [(1, 6, 3), (2, 0, 1)]
    with pytest.raises(ValueError, match="inside a finished load"):
        timeline.order_timeline_merge(
            spark, data_dir, output_dir, load_boundaries=[backdated]
        )


@pytest.mark.parametrize(
    "name", ["order_report", "order_report_coupons", "brand_list_sales"]
)
def test_multi_target_publish_is_atomic_when_control_file_write_fails(
    spark, empty_dir, output_dir, monkeypatch, name
):
    original_create_text = Folder.create_text

    def run_with_write_failure(failure_index: int) -> bool:
        write_counter = count()

        def create_or_fail(folder, file, text):
            if next(write_counter) == failure_index:
                raise InterruptedError
            original_create_text(folder, file, text)

        monkeypatch.setattr(Folder, "create_text", create_or_fail)
        try:
            JOBS[name](spark, empty_dir, output_dir)
        except InterruptedError:
            return False
        return True

    def get_current_versions() -> set[str]:
        return {
            Path(Outputs(spark, output_dir, name).table(target).current_folder()).name
            for target in targets
        }

    assert run_with_write_failure(-1)
    targets = [folder.name for folder in Path(output_dir, name).glob("[!_]*")]
    for failure_index in range(len(targets) + 1):
        assert not run_with_write_failure(failure_index)
        assert get_current_versions() == {"v000001"}
    assert run_with_write_failure(len(targets) + 1)
    assert get_current_versions() == {f"v{len(targets) + 3:06d}"}


def test_variant_list_accepts_csv_or_parquet(spark, tmp_path):
    data_dir = write_extract(
        tmp_path / "data",
        product_variants=[{"id": 1}, {"id": 2}],
        pharmacy_orders=[{"id": 1, "city_id": 13}],
        order_status_logs=[
            make_log_row(1, 3, datetime(2025, 1, day)) for day in (1, 2)
        ],
        line_items=[
            {"order_id": 1, "variant_id": variant_id, "quantity": 2}
            for variant_id in (1, 1, 3, 4)
        ],
    )
    (tmp_path / "ids.csv").write_text("note,variant_id\na,1\nb,1\nc,\nd,2\ne,3\n")
    add_file_atomically(tmp_path, "ids", pa.table({"variant_id": [1, 1, None, 2, 3]}))
    for source in ("ids.csv", "ids.parquet"):
        summary = listed_article_sales(
            spark, data_dir, variant_list=str(tmp_path / source)
        )
        result = summary.select(
            "variant_id", "times_listed", "is_known", "order_count", "quantity"
        )
        assert collect_sorted_rows(result) == [
            (1, 2, True, 1, 4),
            (2, 1, True, 0, 0),
            (3, 1, False, 1, 2),
        ]
    export = monthly_sales_csv(spark, data_dir, variant_list=str(tmp_path / "ids.csv"))
    assert Counter(collect_rows(export.select("variant_id"))) == {(1,): 4, (3,): 2}


def test_schema_inventory_reports_actual_file_schemas(spark, tmp_path, output_dir):
    for name in SCHEMAS:
        add_file_atomically(
            tmp_path / "data", name, pa.table({"z": [1], "a": [[{"inner": 1}]]})
        )
    schema_inventory(spark, str(tmp_path / "data"), output_dir)

    outputs = Outputs(spark, output_dir, "schema_inventory")
    lines = [
        line
        for line in read_csv_lines(outputs.csv().current_folder())
        if not line.startswith("table_name,")
    ]
    assert lines == [
        f"{name},{column}" for name in sorted(SCHEMAS) for column in ("z,1", "a,2")
    ]
    assert dict(collect_rows(outputs.table("column_lists").read())) == dict.fromkeys(
        SCHEMAS, ["z", "a"]
    )
