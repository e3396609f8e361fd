"""Minimal input extracts with hand-computed expected results. All people and numbers are fictitious.

Each expected result is a header followed by rows in any order, with ``|`` as the delimiter and ``-`` for null.
"""

from datetime import date, datetime

from tests.support import make_log_row

EXAMPLES: dict[str, tuple[str, dict]] = {}
at = datetime.fromisoformat


def example(job_name: str, expected: str, **tables: list[dict]) -> None:
    EXAMPLES[job_name] = (expected, tables)


def rows(columns: str, *values: tuple, **common_fields: object) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in values
    ]


def log(*changes: tuple, **common_fields: object) -> list[dict]:
    """Build order status log rows from (order id, state, UTC timestamp) tuples."""
    return [
        make_log_row(order_id, state, at(changed_at), **common_fields)
        for order_id, state, changed_at in changes
    ]


def user(user_id: int, *phone_numbers: str | None, **fields: object) -> dict:
    return {
        "id": user_id,
        "phones": [{"number": number} for number in phone_numbers],
    } | fields


def wallet(user_id: int, points: int | None, updated: str = "2025-01-01") -> dict:
    return user(
        user_id,
        registration_source=1,
        wallet={"available_points": points, "updated_at": at(updated)},
    )


def make_variant(variant_id: int, *properties: tuple) -> dict:
    return {
        "id": variant_id,
        "properties": rows("property_id property_value", *properties),
    }


def postings(*values: tuple, moment: str = "2024-12-10") -> list[dict]:
    return rows(
        "id user_id transaction_type points summary", *values, created_at=at(moment)
    )


def make_action_rows(*actions: str) -> list[dict]:
    return [{"action": action, "created_at": at("2025-02-02")} for action in actions]


CLASSIFIED_VARIANTS = [
    make_variant(1, (1352, "Chronic")),
    make_variant(2, (1352, "Acute")),
    make_variant(3, (1352, "chronic")),
]
SHIPPED_TWICE = {
    "pharmacy_orders": rows("id user_id", (1, 7), (2, 7)),
    "order_status_logs": log(
        (1, 3, "2025-02-02"),
        (1, 4, "2025-02-03"),
        (1, 4, "2025-02-04"),
        (2, 3, "2025-02-05"),
    ),
}
SYNCED_STOCK = {
    "warehouses": rows(
        "id erp_code code",
        (1, "A", "001"),
        (2, "A", "002"),
        (3, "B", "003"),
        (4, "C", "004"),
    ),
    "warehouse_variants": rows(
        "warehouse_id last_synced_at",
        (1, at("2025-02-28")),
        (2, at("2025-02-20")),
        (3, None),
        variant_id=1,
    ),
}

example(
    "order_report_deduplicated",
    """order_id|new_flag|shipped|invoiced_amt|number
    1|1st Order|2025-02-04 05:30:00|3.00|22
    2|Not First Order|-|-|22""",
    app_users=[user(7, "11", "22", created_at=at("2025-01-01"))],
    invoices=rows("id order_id amount_paise", (1, 1, 150), (2, 1, 199)),
    **SHIPPED_TWICE,
)
# Numbering is per row rather than per order, so the two rows for order 1 get different flags.
example(
    "order_detail_report",
    """order_id|shipped|nth_order|new_flag
    1|2025-02-03 05:30:00|1|1st Order
    1|2025-02-04 05:30:00|2|Not First Order
    2|-|3|Not First Order""",
    **SHIPPED_TWICE,
)
example(
    "store_response_rates",
    """store_id|month|order_count|accepted|rejected|timeout|pending|acceptance_rate
    5|2025-02-01|3|1|1|0|1|0.5""",
    pharmacy_orders=rows(
        "id assignments",
        (1, make_action_rows("accept")),
        (2, make_action_rows("reject", "accept")),
        (3, []),
        (4, []),
        store_id=5,
    ),
    order_status_logs=log(
        (1, 3, "2025-01-31T19:00"),
        (2, 3, "2025-02-02"),
        (2, 3, "2025-02-03"),
        (3, 3, "2025-02-02"),
    ),
)
# Order 1 ships only after cancellation, order 2 both before and after, and order 3 at the same timestamp.
example(
    "cancellation_reasons",
    """month|reason|order_count|after_shipping|order_value
    2025-02-01|late|3|2|1.50""",
    pharmacy_orders=[{"id": 1, "order_total_paise": 150}],
    order_status_logs=log((1, 7, "2025-02-02"), (2, 7, "2025-02-02"), reason=" Late")
    + log((3, 7, "2025-02-02"), reason="late")
    + log(
        (1, 4, "2025-02-05"),
        (2, 4, "2025-02-01"),
        (2, 4, "2025-02-05"),
        (3, 4, "2025-02-02"),
    ),
)
example(
    "delivery_slot_adherence",
    """order_count|undelivered|early|delayed|between_slot|avg_delay_minutes
    4|1|1|1|1|90.0""",
    pharmacy_orders=rows(
        "id",
        (1,),
        (2,),
        (3,),
        (4,),
        slot_date=date(2025, 2, 3),
        slot_description="10-12",
    ),
    order_status_logs=log(*((order_id, 3, "2025-02-02") for order_id in (1, 2, 3, 4)))
    + log(
        (1, 6, "2025-02-03T04:29"),
        (2, 6, "2025-02-03T06:30"),
        (3, 6, "2025-02-03T08:00"),
    ),
)
example(
    "orders_csv_round_trip",
    """id|pincode|delivery_remarks|created_at
    1|007|say "hi", \\ twice|2025-01-01 00:00:00.000001
    2|NA|-|2025-01-01 00:00:00.000001""",
    pharmacy_orders=rows(
        "id pincode delivery_remarks",
        (1, "007", 'say "hi", \\ twice'),
        (2, "NA", ""),
        created_at=at("2025-01-01T00:00:00.000001"),
    ),
)
example(
    "order_summary_by_channel",
    """agg_channel|order_count|delivered_value|cancel_count|order_val|delivery_percent
    Assisted CC|4|3.00|1|5.00|0.75""",
    app_users=[user(7)],
    pharmacy_orders=rows(
        "id state user_id order_total_paise",
        *((1, 6, 7, 199), (2, 7, 7, 250), (3, 6, 8, 900)),
        city_id=13,
        delivery_remarks="via AgentDesk",
    ),
    order_status_logs=log(
        *((order_id, 3, "2024-05-10") for order_id in (1, 1, 1, 2, 3)), channel=0
    ),
)
example(
    "order_backlog_history",
    """day|state|open_orders|open_value
    2025-02-23|3|1|2.00
    2025-02-24|3|1|2.00
    2025-02-27|17|1|2.00""",
    pharmacy_orders=[{"id": 1, "order_total_paise": 200}],
    order_status_logs=log(
        (1, 2, "2025-02-20"),
        (1, 3, "2025-02-22T19:00"),
        (1, 7, "2025-02-25"),
        (1, 17, "2025-02-27"),
    )
    + log((2, 3, "2025-02-27T18:30")),
)
example(
    "purchaser_list",
    """user_id|cust_name|cust_number
    7|Ana|9
    8|-|-
    -|-|-""",
    app_users=[user(7, "10", "9", name="Ana")],
    pharmacy_orders=rows("id user_id", (1, 7), (2, 8), (3, 9)),
    order_status_logs=log(
        (1, 3, "2024-02-02"),
        (2, 3, "2024-02-02"),
        (3, 3, "2023-12-31T18:30"),
        (4, 3, "2024-02-02"),
    ),
)
example(
    "linked_accounts",
    """user_id|group_id|group_size|promo_accounts
    1|1|3|1
    2|1|3|1
    3|1|3|1""",
    app_users=[
        user(3, "11"),
        user(2, "11", "22"),
        user(1, "22", "000"),
        user(4, "000", "44", "44"),
    ],
    pharmacy_orders=rows("id user_id state", (1, 2, 6), (2, 2, 6), (3, 3, 7)),
    order_promotions=rows(
        "order_id", (1,), (2,), (3,), promotion_id=1, campaign="first_order"
    ),
)
# User 8's first order predates the reporting window, and their second order does not count as a first order.
example(
    "first_orders",
    """user_id|order_id|confirmed_on|registered_recently
    7|2|2025-01-05 05:30:00|False""",
    app_users=[
        user(7, created_at=at("2024-06-01")),
        user(8, created_at=at("2024-06-01")),
    ],
    pharmacy_orders=rows("id user_id", (1, 7), (2, 7), (3, 8), (4, 8)),
    order_status_logs=log(
        (1, 3, "2025-01-01"), (1, 3, "2025-01-09"), (2, 3, "2025-01-05")
    )
    + log((3, 3, "2024-07-01"), (4, 3, "2025-01-05")),
)
example(
    "new_user_first_order_lines",
    """ord_id|order_variant_id|channel|channel2|total_price
    1|130|Mobile|Assisted App|1.25
    1|1|Mobile|Assisted App|-""",
    app_users=[user(7, created_at=at("2024-06-01"), registration_source=1)],
    pharmacy_orders=rows(
        "id",
        (1,),
        (2,),
        user_id=7,
        created_by_id=7,
        customer_id=3,
        state=6,
        city_id=13,
        created_at=at("2024-06-02"),
    ),
    order_status_logs=log((1, 3, "2024-06-03"), (2, 3, "2024-06-03"), channel=1),
    line_items=rows(
        "order_id variant_id total_paise", (1, 30, 125), (1, None, None), (2, 31, 100)
    ),
)
example(
    "new_user_order_counts",
    """ord_id|order_logs|order_logs_sum|order_count|number
    2|1|6|2|11
    2|2|6|2|11
    1|3|6|3|11""",
    app_users=[
        user(user_id, "11", created_at=at("2024-06-01"), registration_source=0)
        for user_id in (7, 8)
    ],
    pharmacy_orders=rows(
        "id created_by_id",
        (1, 7),
        (2, 8),
        user_id=7,
        state=3,
        city_id=13,
        created_at=at("2024-06-02"),
    ),
    order_status_logs=log((2, 3, "2024-06-03"), (2, 3, "2024-06-04")),
)
example(
    "acute_chronic_master",
    """user_id|acute_chronic
    7|Chronic
    8|Acute""",
    product_variants=CLASSIFIED_VARIANTS,
    pharmacy_orders=rows(
        "id user_id city_id", (1, 7, 13), (2, 8, 13), (3, 8, 12), (4, 9, 13)
    ),
    order_status_logs=log(
        (1, 3, "2024-06-03"), (2, 3, "2024-06-03"), (3, 3, "2024-06-03")
    ),
    line_items=rows(
        "order_id variant_id", (1, 1), (1, 2), (2, 2), (2, 3), (3, 1), (4, 1)
    ),
)
example(
    "chronic_customers",
    """user_id|property_value
    7|Chronic""",
    product_variants=CLASSIFIED_VARIANTS,
    app_users=[user(7, None), user(8), user(9, "11")],
    pharmacy_orders=rows("id user_id", (1, 7), (2, 8), (3, 9)),
    line_items=rows("order_id variant_id", (1, 1), (1, 1), (2, 1), (3, 3)),
)
example(
    "chronic_refill_due",
    """user_id|variant_id|purchase_days|last_purchase|usual_gap_days|due_on
    7|1|3|2025-01-22|10|2025-02-01""",
    product_variants=CLASSIFIED_VARIANTS,
    pharmacy_orders=rows("id user_id", (1, 7), (2, 7), (3, 7), (4, 8), (5, 8), state=6),
    order_status_logs=log(
        (1, 3, "2025-01-01"), (2, 3, "2025-01-05"), (3, 3, "2025-01-21T20:00")
    )
    + log((4, 3, "2025-02-08"), (5, 3, "2025-02-18")),
    line_items=rows("order_id", (1,), (2,), (3,), (4,), (5,), variant_id=1),
)
example(
    "disease_profile_users",
    """user_id|disease_profile|number
    7|Diabetic|11
    7|Diabetic|-""",
    product_variants=[make_variant(1, (1351, "Diabetic"), (1351, "Skin"))],
    app_users=[user(7, "11", "11", None), user(8)],
    pharmacy_orders=rows("id user_id", (1, 7), (2, 8)),
    line_items=rows("order_id", (1,), (1,), (2,), variant_id=1),
)
example(
    "disease_profile_counts",
    """disease_profile|line_count|profile_rank
    Diabetic|2|1
    Skin|2|1
    Eye|0|3""",
    product_variants=[
        make_variant(1, (1351, "Diabetic"), (1351, "Skin")),
        make_variant(2, (1351, "Eye")),
    ],
    pharmacy_orders=rows("id user_id", (1, 7), (2, None), city_id=13),
    line_items=rows("order_id variant_id", (1, 1), (1, 1), (2, 2)),
)
example(
    "campaign_orders",
    """order_id|status|channel|confirmed_on
    1|Delivered|4|2025-01-02 05:30:00
    2|In-Progress|-|-""",
    pharmacy_orders=rows("id state", (1, 6), (2, 3), (3, 2)),
    order_promotions=rows(
        "order_id", (1,), (2,), (3,), promotion_id=1, campaign="festival"
    ),
    order_status_logs=log((1, 3, "2025-01-01"), channel=4)
    + log((1, 3, "2025-01-02"), channel=1),
)
example(
    "coupon_performance",
    """promotion_id|order_count|buyers|delivered_count|cancelled_count|order_value|discount|cashback
    5|2|1|1|1|20.00|0.75|0.00""",
    pharmacy_orders=rows(
        "id state", (1, 6), (2, 7), (3, 6), user_id=7, order_total_paise=1000
    ),
    order_promotions=rows(
        "order_id promotion_total_paise",
        (1, 10),
        (1, 50),
        (2, 25),
        (3, 99),
        promotion_id=5,
    ),
    order_status_logs=log(
        (1, 3, "2025-01-01"), (1, 3, "2025-01-02"), (2, 3, "2025-01-01")
    ),
)
example(
    "wallet_balance_export",
    """user_id|earned_points|available_points
    1|-|5""",
    app_users=[wallet(1, 5), wallet(2, 0), wallet(3, -1), wallet(4, None), user(5)],
)
example(
    "first_order_promotion_wallets",
    """user_id|available_points
    1|-""",
    app_users=[wallet(1, None), user(2), wallet(3, 5)],
    pharmacy_orders=rows("id user_id", (1, 1), (2, 1), (3, 2), (4, 3)),
    order_promotions=rows(
        "order_id", (1,), (2,), (3,), (9,), promotion_id=1, campaign="first_order"
    ),
)
example(
    "wallet_credit_debit",
    """user_id|total_credit_points|total_debit_points|available_points|credit_transaction_summary
    1|30|7|23|gift, gift
    2|0|0|-|-""",
    app_users=[wallet(1, 23), wallet(2, 4, updated="2023-01-01")],
    wallet_transactions=postings(
        *(
            (1, 1, "credit", 10, "gift"),
            (2, 1, "credit", 20, "gift"),
            (3, 1, "debit", 3, "a"),
            (4, 1, "debit", 4, "b"),
        ),
        *(
            (5, 1, "Credit", 99, "c"),
            (6, 2, "credit", None, None),
            (7, 3, "debit", 1, "d"),
        ),
    ),
)
example(
    "wallet_reconciliation",
    """user_id|credited|debited|difference|finding
    2|0|4|9|mismatch
    3|0|0|-|no_balance
    4|0|0|-|no_wallet""",
    app_users=[wallet(1, 10), wallet(2, 5), wallet(3, None), user(5)],
    wallet_transactions=postings(
        (1, 1, "credit", 10, ""), (2, 2, "debit", 4, ""), (3, 4, "hold", 1, "")
    ),
)
example(
    "gift_wallet_debits",
    """transaction_id|user_id|points
    1|1|3""",
    wallet_transactions=postings(
        *(
            (1, 1, "debit", 3, None),
            (2, 1, "credit", 9, "A New year gift"),
            (3, 1, "hold", 9, "Special Offer Gift"),
        ),
        *((4, 2, "credit", 9, "new year gift"), (5, 2, "debit", 3, None)),
    ),
)
example(
    "welcome_credits",
    """transaction_id|registration_source|available_points
    1|1|8
    2|-|-""",
    app_users=[wallet(1, 8), user(2, registration_source=4)],
    wallet_transactions=postings(
        (1, 1, "credit", 9, "Welcome Credit!"),
        (2, 2, "hold", 9, "Welcome Credit"),
        (3, 1, "credit", 9, "welcome credit"),
    )
    + postings((4, 1, "credit", 9, "Welcome Credit"), moment="2024-12-19T18:30"),
)
# User 2 has already received the cashback. User 3 also has a cashback transaction, but no wallet.
example(
    "second_order_cashback",
    """user_id|count_orders
    1|2
    3|2""",
    app_users=[wallet(1, 0), wallet(2, 0)],
    pharmacy_orders=rows("id user_id", (1, 1), (2, 2), (3, 3), (4, 4)),
    order_promotions=rows(
        "order_id", (1,), (2,), (3,), (4,), promotion_id=1, campaign="first_order"
    ),
    order_status_logs=log(
        *((order_id, 6, "2025-01-01") for order_id in (1, 1, 2, 2, 3, 3, 4))
    ),
    wallet_transactions=postings(
        (1, 1, "credit", 1, "2ND ORDER CASHBACK"),
        (2, 2, "credit", 1, "2nd Order cashback"),
        (3, 3, "credit", 1, "2nd Order cashback"),
    ),
)
example(
    "wallet_double_count_audit",
    """user_id|credited|debited|paired_credited|paired_debited
    1|10|7|20|7""",
    wallet_transactions=postings(
        *((1, 1, "credit", 10, ""), (2, 1, "debit", 3, ""), (3, 1, "debit", 4, "")),
        *(
            (4, 2, "credit", 10, ""),
            (5, 2, "debit", 3, ""),
            (6, 3, "credit", 1, ""),
            (7, 3, "credit", 2, ""),
        ),
    ),
)
example(
    "wallet_duplicate_postings",
    """transaction_id|copies|excess_points
    2|3|20""",
    wallet_transactions=postings(
        *((transaction_id, 1, "credit", 10, None) for transaction_id in (4, 2, 3)),
        *((5, 1, "debit", 10, None), (6, 1, "hold", 1, None), (7, 1, "hold", 1, None)),
    ),
)
example(
    "inventory_dump",
    """sku|warehouse|available_quantity|item_code
    SK-1|501|0|a
    SK-1|501|0|b
    SK-2|501|0|-""",
    product_variants=[make_variant(1, (1184, "a"), (1184, "b"), (1190, "c"))],
    warehouses=rows("id code", (1, "501"), (2, "020")),
    warehouse_variants=rows(
        "warehouse_id variant_id", (1, 1), (1, 2), (2, 1), available_quantity=0
    ),
)
example(
    "variant_property_table",
    """variant_id|item_code|qty_per_pack|conflicting
    1|-|9|True
    2|a|-|False
    3|-|-|False""",
    product_variants=[
        make_variant(1, (1190, "10"), (1190, "9")),
        make_variant(2, (1184, "a"), (1184, "a"), (1184, None)),
        make_variant(3),
    ],
)
example(
    "variant_property_entries",
    """variant_id|property_id|property_value
    1|1184|a
    1|1184|a
    1|1190|-""",
    product_variants=[
        make_variant(1, (1184, "a"), (1184, "a"), (1190, None), (1351, "Skin")),
        make_variant(2),
    ],
)
example(
    "area_warehouse_mapping",
    """pincode|level|area_name|warehouse_id
    007|1|-|4""",
    warehouses=[
        {
            "id": 4,
            "service_areas": rows(
                "city_id",
                (13,),
                (None,),
                pincode="007",
                name="",
                fulfillment_center_level=1,
            ),
        }
    ],
)
example(
    "order_fill_rate",
    """month|articles|short_articles|ordered_qty|shipped_qty|bounced_qty|fill_rate
    2025-02-01|2|1|8|6|2|0.75""",
    pharmacy_orders=rows("id", (1,), (2,), created_at=at("2025-01-31T20:00")),
    line_items=rows(
        "order_id variant_id quantity", (1, 1, 2), (1, 1, 3), (1, 2, 3), (2, 1, 9)
    ),
    invoices=[
        {
            "id": 1,
            "order_id": 1,
            "invoice_items": rows(
                "sku shipped_qty", ("SK-1", 3), ("SK-2", 3), ("SK-9", 5)
            ),
        }
    ],
    order_deficit_logs=rows(
        "variant_id deficit_quantity", (1, 1), (1, 1), (9, 4), order_id=1
    ),
)
example(
    "stock_sync_status",
    """erp_code|dc_code|last_synced_date|synced_today
    A|002|2025-02-28 00:00:00|True
    B|003|-|False""",
    **SYNCED_STOCK,
)
example(
    "stores_synced_today",
    """erp_code|dc_code|last_synced_date
    A|001|2025-02-28 00:00:00""",
    **SYNCED_STOCK,
)
example(
    "source_integrity_check",
    """check_name|checked|failed
    log_without_order|3|1
    log_repeated|3|1
    confirmation_without_user|2|2
    order_without_buyer|2|1
    state_behind_log|1|1
    slot_unreadable|2|1
    line_without_variant|2|1""",
    app_users=[user(7)],
    product_variants=[make_variant(1)],
    pharmacy_orders=rows(
        "id user_id slot_description",
        (1, 7, "9-13"),
        (2, 8, "Express"),
        state=2,
        slot_date=date.max,
    ),
    order_status_logs=log(
        (1, 3, "2025-01-01"), (1, 3, "2025-01-01"), (9, 0, "2025-01-01")
    ),
    line_items=rows("variant_id", (1,), (None,), order_id=1),
)
example(
    "stream_item_sales",
    """ord_id|confirmed_on|total_price
    1|2025-01-01 05:30:00|1.25
    1|2025-01-02 05:30:00|1.25""",
    pharmacy_orders=rows("id city_id", (1, 13), (2, 12)),
    order_status_logs=log(
        (1, 3, "2025-01-01"),
        (1, 3, "2025-01-01"),
        (1, 3, "2025-01-02"),
        (2, 3, "2025-01-01"),
    ),
    line_items=rows("order_id", (1,), (2,), total_paise=125),
)
example(
    "stream_bounced_items",
    """order_id|variant_id|bounces|deficit_quantity|confirmed_on
    1|5|2|4|2025-01-01 05:30:00
    1|-|1|-|2025-01-01 05:30:00""",
    order_deficit_logs=rows(
        "order_id variant_id deficit_quantity",
        (1, 5, 2),
        (1, 5, 2),
        (1, None, None),
        (2, 5, 1),
    ),
    order_status_logs=log((1, 3, "2025-01-02"), (1, 3, "2025-01-01")),
)
example(
    "stream_order_report_refresh",
    """order_id|channel_name|confirmed_on|delivered_date|delivery_flag
    1|Mobile|2025-02-02 05:30:00|2025-01-20 05:30:00|Between Slot""",
    order_status_logs=log(
        (1, 3, "2025-01-10"),
        (1, 6, "2025-01-20"),
        (2, 3, "2025-01-31T18:30"),
        channel=4,
    )
    + log((1, 3, "2025-02-02"), channel=1),
)
example(
    "stream_month_rollover",
    """month|order_id|is_current|confirmed_on|shipped
    2025-01-01|1|False|2025-02-01 00:00:00|2025-03-05 05:30:00
    2025-02-01|1|True|2025-02-02 05:30:00|2025-03-05 05:30:00""",
    order_status_logs=log(
        (1, 3, "2025-01-31T18:30"),
        (1, 3, "2025-02-02"),
        (1, 4, "2025-03-05"),
        (2, 4, "2025-03-05"),
    ),
)
example(
    "stream_sync_failures",
    """day|type|calls|pending|success|failure|failed_retries|last_failure_at
    2025-02-27|Erp|4|1|0|2|3|2025-02-27 23:00:00""",
    sync_services=rows(
        "type status retry_counts",
        *(("Erp", 2, 3), ("Erp", 2, None), ("Erp", 0, 5), ("Erp", 3, 1), ("erp", 2, 1)),
        updated_at=at("2025-02-27T23:00"),
    ),
)
