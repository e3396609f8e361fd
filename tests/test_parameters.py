"""Tests for non-default job parameters and edge cases that generated data rarely covers."""

import re
from datetime import date, datetime

import pytest

from pestle.catalog import JOBS
from pestle.plans.alerts.new_orders import new_order_alert_digest, new_order_alerts
from pestle.plans.customers.contacts import registered_not_ordered
from pestle.plans.customers.segments import user_segments
from pestle.plans.sales.invoices import shipped_quantity
from pestle.plans.stock.sync import stores_not_synced
from pestle.settings import AS_OF
from tests.support import make_log_row, collect_rows, collect_sorted_rows, write_extract

NOVEMBER = datetime(2024, 11, 15, 12)
MARCH_END = datetime(2024, 3, 31, 18, 30)


def test_alerts_are_sorted_by_store(spark, unruly_dir):
    stores = [store for _, store in collect_rows(new_order_alerts(spark, unruly_dir))]
    assert stores == sorted(stores, key=lambda store: (store is None, store))


def test_alert_digest_batches_orders_into_messages(spark, tmp_path):
    # The phone numbers are synthetic.
    store_by_order = {10: 1, 9: 1, 11: 1, 12: 2, 13: None}
    data_dir = write_extract(
        tmp_path,
        pharmacy_orders=[
            {"id": order, "store_id": store} for order, store in store_by_order.items()
        ],
        order_status_logs=[
            make_log_row(order, 3, AS_OF, from_state=2) for order in store_by_order
        ],
        warehouses=[
            {"id": 1, "store_name": "Park", "alert_number": "003"},
            {"id": 2, "alert_number": "001"},
        ],
    )
    messages = new_order_alert_digest(
        spark, data_dir, prefix="New:", administrators=["001"], orders_per_message=2
    )
    assert collect_sorted_rows(messages) == [
        (1, 1, "New: 9 Park,10 Park", ["001", "003"]),
        (1, 2, "New: 11 Park", ["001", "003"]),
        (2, 1, "New: 12 None", ["001"]),
        (None, 1, "New: 13 None", ["001"]),
    ]


def test_registered_not_ordered_is_empty_when_confirmer_is_null(spark, tmp_path):
    user = {
        "id": 1,
        "registration_source": 1,
        "created_at": datetime(2024, 11, 1),
        "phones": [{"number": "001"}],
    }
    for confirmer_id, expected in [(2, [(1, "001")]), (1, []), (None, [])]:
        log_rows = [make_log_row(5, 3, AS_OF, modified_by_id=confirmer_id)]
        data_dir = write_extract(
            tmp_path / str(confirmer_id), app_users=[user], order_status_logs=log_rows
        )
        assert collect_rows(registered_not_ordered(spark, data_dir)) == expected


def test_average_order_value_of_exactly_500_does_not_qualify_for_silver(
    spark, tmp_path
):
    # Buyer 1's monthly averages include thirds of a paisa that cancel out; buyer 2 spends one paisa more.
    offsets_paise = {1: [1, 1, -2], 2: [1, 1, -1]}
    orders = [
        {
            "user_id": buyer,
            "order_total_paise": 50_000 + offset,
            "created_at": datetime(2024, month, 15),
        }
        for buyer, monthly_offsets in offsets_paise.items()
        for month, month_offset in enumerate(monthly_offsets, 1)
        for offset in (month_offset, 0, 0)
    ]
    data_dir = write_extract(
        tmp_path,
        pharmacy_orders=[
            {"id": order_id, **order} for order_id, order in enumerate(orders)
        ],
        order_status_logs=[
            make_log_row(order_id, 3, order["created_at"])
            for order_id, order in enumerate(orders)
        ],
    )
    segments = user_segments(spark, data_dir).select("user_id", "user_category")
    assert collect_sorted_rows(segments) == [(1, "Others"), (2, "Silver")]


def test_rows_with_colliding_display_keys_are_not_merged(spark, tmp_path):
    invoices = [
        {
            "id": order,
            "order_id": order,
            "created_at": AS_OF,
            "invoice_items": [{"sku": sku, "quantity": 1}],
        }
        for order, sku in [(1, "23"), (12, "3")]
    ]
    result = shipped_quantity(spark, write_extract(tmp_path, invoices=invoices))
    assert collect_sorted_rows(result) == [
        (1, "23", "123", 1, None),
        (12, "3", "123", 1, None),
    ]


def test_stores_not_synced_accepts_explicit_and_unknown_store_ids(spark, tmp_path):
    data_dir = write_extract(
        tmp_path,
        warehouses=[
            {"id": store, "code": str(store), "erp_code": "shared"}
            for store in (1, 2, 3)
        ],
        warehouse_variants=[
            {"warehouse_id": store, "variant_id": 1, "last_synced_at": NOVEMBER}
            for store in (1, 2)
        ],
    )
    result = stores_not_synced(
        spark, data_dir, day=NOVEMBER.date(), expected_ids=[1, 2, 99, 99]
    )
    assert collect_sorted_rows(result) == [(1, "1", None), (99, None, None)]
