"""Edge-case tests for the order fill rate."""

from datetime import date, datetime

from pestle.plans.stock.shortages import order_fill_rate
from tests.support import collect_sorted_rows, write_extract


def make_invoice(order_id: int | None, *items: tuple[str | None, int | None]) -> dict:
    return {
        "order_id": order_id,
        "invoice_items": [
            {"sku": sku, "shipped_qty": quantity} for sku, quantity in items
        ],
    }


def test_only_exact_sku_matches_count_as_shipped(spark, tmp_path):
    variants = (7, -7, 2**63 - 1)
    # These SKUs are synthetic and intentionally malformed.
    invalid_skus = (
        "SK-07",
        "SK-+7",
        "SK- 7",
        "SK-7 ",
        "SK-7.0",
        "sk-7",
        "XX-7",
        "7",
        "SK-",
        f"SK-{2**63}",
        "",
        None,
    )
    data_dir = write_extract(
        tmp_path,
        pharmacy_orders=[{"id": 1}],
        line_items=[
            {"order_id": 1, "variant_id": variant, "quantity": 2}
            for variant in variants
        ],
        invoices=[
            make_invoice(
                1,
                *((f"SK-{variant}", 1) for variant in variants),
                *((sku, 100) for sku in invalid_skus),
            )
        ],
    )
    assert collect_sorted_rows(order_fill_rate(spark, data_dir)) == [
        (None, None, 3, 3, 6, 3, 0, 0.5)
    ]


def test_nulls_count_as_zero_and_duplicate_order_counts_twice(spark, tmp_path):
    created_at = datetime(2025, 2, 3)
    lines = [(1, 1, 2), (1, 1, 2), (1, None, 9), (2, 1, None), (3, 1, 9), (None, 1, 9)]
    data_dir = write_extract(
        tmp_path,
        pharmacy_orders=[
            {"id": key, "store_id": key, "created_at": created_at}
            for key in (1, 1, 2, 3, None)
        ],
        line_items=[
            {"order_id": key, "variant_id": variant, "quantity": quantity}
            for key, variant, quantity in lines
        ],
        invoices=[
            {"order_id": 1},
            make_invoice(2),
            make_invoice(2, ("SK-1", None), ("SK-2", 9)),
            make_invoice(None, ("SK-1", 9)),
        ],
        order_deficit_logs=[
            {"order_id": 1, "variant_id": variant, "deficit_quantity": 1}
            for variant in (1, 2, None)
        ],
    )
    month = date(2025, 2, 1)
    expected = [(1, month, 2, 2, 8, 0, 2, 0.0), (2, month, 1, 0, 0, 0, 0, None)]
    assert collect_sorted_rows(order_fill_rate(spark, data_dir)) == expected
