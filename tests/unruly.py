"""Generate a synthetic extract with a high proportion of edge cases.

All names, numbers and texts are fictitious, and many are deliberately malformed. Only the source
table constraints are enforced: ids are unique and non-nullable columns are populated.
"""

import random
from datetime import datetime, timedelta

USERS = 500
ORDERS = 2500
VARIANTS = 40
WAREHOUSES = 16
PURGED_ORDERS = 100

# Boundaries of the jobs' default time windows. Timestamps are sampled at, adjacent to and near them.
BOUNDS = [
    datetime.fromisoformat(text)
    for text in (
        "2022-12-31 18:30",
        "2023-03-31 00:00",
        "2023-03-31 18:30",
        "2023-12-31 13:00",
        "2023-12-31 18:30",
        "2023-12-31 18:31",
        "2024-01-31 00:00",
        "2024-01-31 18:30",
        "2024-02-28 00:00",
        "2024-02-29 18:30",
        "2024-03-10 02:30",
        "2024-03-31 18:30",
        "2024-04-30 18:30",
        "2024-05-27 18:30",
        "2024-06-30 18:30",
        "2024-07-31 18:30",
        "2024-08-31 18:30",
        "2024-10-31 18:30",
        "2024-10-31 18:31",
        "2024-11-01 18:31",
        "2024-11-30 13:00",
        "2024-11-30 18:30",
        "2024-12-19 18:30",
        "2024-12-28 00:00",
        "2024-12-31 18:30",
        "2025-01-31 18:30",
        "2025-02-01 00:00",
        "2025-02-01 04:00",
        "2025-02-14 04:00",
        "2025-02-27 00:00",
        "2025-02-27 16:30",
        "2025-02-28 00:00",
        "2025-02-28 09:45",
        "2025-02-28 10:00",
    )
]
SIGN_UP_BOUNDS = [
    bound for bound in BOUNDS if datetime(2024, 10, 1) < bound < datetime(2025, 1, 1)
]
LAST_MONTH_BOUNDS = [bound for bound in BOUNDS if bound > datetime(2025, 1, 31)]
LAST_DAY_BOUNDS = [bound for bound in BOUNDS if bound >= datetime(2025, 2, 27)]

EDGE_CASE_TEXTS = [
    "",
    " padded ",
    "NA",
    "null",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "ঘণ্টা 🙏",
    "￮",
    "#",
]
SLOTS = [
    "08:00-12:00",
    "12:00 - 16:00",
    "9-13",
    "0-0",
    "0:00-23:59",
    "Express",
    "9-",
    "-13",
    "24-25",
    "9:5-10",
]
SLOTS += ["1-2-3", "9-13\n", "\t9-13", "٩-13", "009-13", "9:60-13:00:00", ""]
REMARKS = [
    "AGENTDESK",
    "via AGENTDESK ",
    "AgentDesk",
    "agentdes\N{KELVIN SIGN}",
    *EDGE_CASE_TEXTS,
]
ROLES = [
    "customer",
    "customer,agent",
    "senior_agent",
    "Agent",
    "staff,ecom_desk",
    "service,dispatch",
    "",
]
PROPERTY_VALUES = {
    1184: ["E1", "E2", ""],
    1190: ["10", "9"],
    1351: [
        "Diabetic",
        "Hypertension",
        "CNS disorder",
        "Gastro Intestinal Disorder",
        "diabetic",
        " Diabetic",
        "",
    ],
    1352: ["Acute", "Acute", "Chronic", "Chronic", "chronic", "Acute "],
    1400: ["Chronic", "Diabetic"],
}
SUMMARIES = [
    "Welcome Credit",
    "Welcome Credit for joining",
    "welcome credit",
    "New year gift",
    "a Special Offer Gift!",
]
SUMMARIES += [
    "2nd Order cashback",
    "2nd order  cashback",
    "2ND ORDER CASHBACK",
    *EDGE_CASE_TEXTS,
]
REQUESTS = [
    "store: 077020\nitem_code: E0000001",
    "item_code: E00000017 077020",
    "itemXcode: E0000001 077020",
    "077020",
]


class EdgeCaseRandom(random.Random):
    """Random generator biased towards nulls, duplicates and boundary values."""

    def maybe(self, value, null_probability=0.1):
        return None if self.random() < null_probability else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def id_up_to(self, max_id):
        """Return a random id that occasionally exceeds ``max_id``, producing an orphaned foreign key."""
        return self.randint(1, max_id + max(1, max_id // 20))

    def skewed_id(self, max_id):
        """Like :meth:`id_up_to`, but return one of a few hot keys half of the time."""
        return self.choice(
            [
                1,
                self.randint(2, max_id // 10),
                self.id_up_to(max_id),
                self.id_up_to(max_id),
            ]
        )

    def time(self, bounds=BOUNDS):
        tick = timedelta(microseconds=1)
        return self.choice(bounds) + self.choice(
            [0 * tick, tick, -tick, timedelta(minutes=self.randint(-900, 900))]
        )

    def paise(self):
        return self.pick([0, 99, 199, -199, 50_000, 50_001, 123_456, 200_000])

    def entries(self, make_entry):
        """Return a list that may be null or empty and may contain null or duplicate entries."""
        entries = [
            self.maybe(make_entry(), 0.05) for _ in range(self.choice([0, 1, 1, 2, 4]))
        ]
        return self.maybe(self.with_repeats(entries))

    def with_repeats(self, rows):
        return rows + [row for row in rows if self.random() < 0.1]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve source tables, keyed by table name."""
    rng = EdgeCaseRandom(seed)
    orders = [
        _make_order(rng, order_id) for order_id in range(1, ORDERS + PURGED_ORDERS + 1)
    ]
    transactions = rng.with_repeats(
        [_make_wallet_transaction(rng) for _ in range(4 * USERS)]
    )
    return {
        "pharmacy_orders": orders[:ORDERS],
        "order_status_logs": rng.with_repeats(
            [row for order in orders for row in _make_log_rows(rng, order)]
        ),
        "line_items": rng.with_repeats(
            [_make_line_item(rng, rng.choice(orders)) for _ in range(3 * ORDERS)]
        ),
        "order_deficit_logs": rng.with_repeats(
            [_make_shortage(rng) for _ in range(ORDERS)]
        ),
        "order_promotions": rng.with_repeats(
            [_make_promotion(rng) for _ in range(ORDERS)]
        ),
        "invoices": [_make_invoice(rng, invoice_id) for invoice_id in range(1, ORDERS)],
        "app_users": [_make_user(rng, user_id) for user_id in range(1, USERS + 1)],
        "wallet_transactions": [
            {"id": transaction_id, **row}
            for transaction_id, row in enumerate(transactions, 1)
        ],
        "product_variants": [
            _make_variant(rng, variant_id) for variant_id in range(1, VARIANTS + 1)
        ],
        "warehouse_variants": rng.with_repeats([_make_stock(rng) for _ in range(300)]),
        "warehouses": [
            _make_warehouse(rng, warehouse_id)
            for warehouse_id in range(1, WAREHOUSES + 1)
        ],
        "sync_services": [_make_sync_call(rng, sync_id) for sync_id in range(1, 500)],
    }


def _make_order(rng: EdgeCaseRandom, order_id: int) -> dict:
    user_id = rng.skewed_id(USERS)
    # Buyers with even ids order only during a short period and then churn.
    active_bounds = BOUNDS[user_id % len(BOUNDS) :][:2]
    created_at = rng.time(
        rng.choice([BOUNDS, LAST_MONTH_BOUNDS]) if user_id % 2 else active_bounds
    )
    return {
        "id": order_id,
        "user_id": rng.maybe(user_id),
        "created_by_id": rng.maybe(rng.id_up_to(30)),
        "customer_id": rng.maybe(7, 0.5),
        "state": rng.pick([0, 0, 1, 2, 3, 4, 5, 6, 6, 6, 6, 7, 9, 14, 17]),
        "city_id": rng.pick([13, 13, 13, 13, 7]),
        "store_id": rng.maybe(rng.id_up_to(WAREHOUSES)),
        "fulfillment_center_id": rng.maybe(rng.id_up_to(WAREHOUSES)),
        "slot_date": rng.maybe((created_at + timedelta(hours=6)).date()),
        "slot_description": rng.pick(SLOTS),
        "pincode": rng.pick(["007001", "700001", ""]),
        "delivery_remarks": rng.pick(REMARKS),
        "payment_method": rng.pick(["cod", "COD", "upi", "barter"]),
        "auto_completed": rng.pick([True, False]),
        "order_total_paise": rng.paise(),
        "shipping_total_paise": rng.paise(),
        "doctor_names": rng.pick(EDGE_CASE_TEXTS),
        "created_at": created_at,
        "assignments": rng.entries(
            lambda: {
                "action": rng.pick(["accept", "reject", "time_out"]),
                "created_at": rng.maybe(created_at, 0.3),
            }
        ),
    }


def _make_log_rows(rng: EdgeCaseRandom, order: dict) -> list[dict]:
    rows = []
    states = (
        [0]
        if rng.random() < (0.7 if order["state"] == 0 else 0.1)
        else [0, 2, 3, 3, 3, 4, 5, 6, 6, 7, 12]
    )
    for to_state in rng.choices(states, k=rng.randint(0, 7)):
        changed_at = rng.time(BOUNDS if rng.random() < 0.15 else [order["created_at"]])
        # A single recent confirmation with a null modified_by_id would empty the list of sign-ups without an order.
        requires_modified_by = to_state == 3 and changed_at > datetime(
            2024, 10, 31, 18, 31
        )
        rows.append(
            {
                "order_id": order["id"],
                "from_state": rng.pick([max(to_state - 1, 0)] * 3 + [17]),
                "to_state": to_state,
                "state_changed_on": changed_at,
                "channel": rng.pick([0, 0, 1, 1, 2, 4]),
                "modified_by_id": rng.maybe(
                    rng.id_up_to(USERS // 2), 0 if requires_modified_by else 0.1
                ),
                "reason": rng.pick(EDGE_CASE_TEXTS),
                "remarks": rng.pick(EDGE_CASE_TEXTS),
                "logged_at": rng.choice(
                    [changed_at, changed_at, rng.time(LAST_MONTH_BOUNDS)]
                ),
            }
        )
    return rows


def _make_line_item(rng: EdgeCaseRandom, order: dict) -> dict:
    preferred_variant_id = (order["user_id"] or 0) % VARIANTS + 1
    return {
        "order_id": order["id"],
        "variant_id": rng.pick([preferred_variant_id, rng.skewed_id(VARIANTS)]),
        "quantity": rng.pick([0, 1, 2, 5]),
        **{
            column: rng.paise()
            for column in (
                "mrp_paise",
                "sales_price_paise",
                "total_paise",
                "discount_amount_paise",
            )
        },
    }


def _make_shortage(rng: EdgeCaseRandom) -> dict:
    return {
        "order_id": rng.id_up_to(ORDERS),
        "variant_id": rng.maybe(rng.skewed_id(VARIANTS)),
        "deficit_quantity": rng.pick([0, 1, 3, 10]),
        "warehouse_id": rng.maybe(rng.id_up_to(WAREHOUSES)),
        "pincode": rng.pick(["007002", ""]),
    }


def _make_promotion(rng: EdgeCaseRandom) -> dict:
    return {
        "order_id": rng.id_up_to(ORDERS),
        "promotion_id": rng.randint(1, 4),
        "promotion_total_paise": rng.paise(),
        "cash_back_total_paise": rng.paise(),
        "promo_name": rng.pick(["Spring", ""]),
        "coupon_code": rng.pick(["SAVE", "save", "🙏", "￮"]),
        "campaign": rng.pick(
            ["first_order", "first_order", "festival", "Festival", "refill"]
        ),
        **{
            column: rng.pick(BOUNDS[:3])
            for column in ("starts_at", "expires_at", "promo_updated_at")
        },
    }


def _make_invoice(rng: EdgeCaseRandom, invoice_id: int) -> dict:
    return {
        "id": invoice_id,
        "order_id": rng.id_up_to(ORDERS),
        "number": rng.maybe(f"INV-{invoice_id}"),
        "amount_paise": rng.paise(),
        "wallet_amount": rng.pick([0, 50]),
        "invoiced_at": rng.maybe(rng.time()),
        "created_at": rng.time(),
        "invoice_items": rng.entries(
            lambda: {
                "sku": rng.pick(
                    [f"SK-{rng.skewed_id(VARIANTS)}"] * 5 + ["SK-01", "sk-1", "1", ""]
                ),
                "quantity": rng.pick([1, 2]),
                "shipped_qty": rng.pick([0, 1, 5]),
                "created_at": rng.maybe(rng.time()),
            }
        ),
    }


def _make_user(rng: EdgeCaseRandom, user_id: int) -> dict:
    created_at = rng.time(rng.choice([BOUNDS, SIGN_UP_BOUNDS]))
    balances = {
        field: rng.pick([0, 50, -50, 100])
        for field in ("earned_points", "spent_points", "available_points")
    }
    return {
        "id": user_id,
        "name": rng.pick([f"User {user_id}", rng.choice(EDGE_CASE_TEXTS)]),
        "email": rng.maybe(f"user{user_id}@example.com"),
        "registration_source": rng.pick([0, 1, 1, 4, 4, 9]),
        "created_at": created_at,
        "roles": rng.pick(ROLES),
        "is_agent": rng.pick([True, False]),
        "managed_warehouse_id": rng.maybe(rng.id_up_to(WAREHOUSES), 0.7),
        "phones": rng.entries(
            lambda: {
                "number": rng.pick(
                    [f"{rng.randint(1, 2 * USERS):012d}"] * 8
                    + ["000000000000", "0", ""]
                ),
                "otp_requested_at": rng.pick([created_at, rng.time()]),
                "otp_verified_at": rng.pick([created_at, rng.time()]),
                "deleted_at": rng.maybe(rng.time(), 0.7),
            }
        ),
        "wallet": rng.pick(
            [{**balances, "updated_at": rng.maybe(rng.time())}] * 6 + [{}]
        ),
    }


def _make_wallet_transaction(rng: EdgeCaseRandom) -> dict:
    return {
        "user_id": rng.skewed_id(USERS),
        "transaction_type": rng.pick(
            ["credit", "credit", "debit", "debit", "Credit", "hold"]
        ),
        "points": rng.pick([0, 50, 100]),
        "summary": rng.pick(SUMMARIES),
        "created_at": rng.time(rng.choice([BOUNDS, SIGN_UP_BOUNDS])),
    }


def _make_variant(rng: EdgeCaseRandom, variant_id: int) -> dict:
    properties = [
        rng.maybe(
            {
                "property_id": rng.maybe(property_id, 0.05),
                "property_value": rng.pick(values),
            },
            0.05,
        )
        for property_id, values in PROPERTY_VALUES.items()
        for _ in range(rng.choice([0, 1, 2, 2]))
    ]
    return {
        "id": variant_id,
        "sku": rng.pick([f"SK-{variant_id}"] * 4 + ["SK-1", f"OLD-{variant_id}"]),
        "name": rng.pick([f"Pack {variant_id}", ""]),
        "product_name": rng.pick(EDGE_CASE_TEXTS),
        "category": rng.pick(EDGE_CASE_TEXTS),
        "properties": rng.maybe(rng.with_repeats(properties)),
        "brand_lists": rng.entries(
            lambda: rng.choice(["own_brand", "generic", "Generic", "seasonal"])
        ),
    }


def _make_stock(rng: EdgeCaseRandom) -> dict:
    return {
        "warehouse_id": rng.id_up_to(WAREHOUSES),
        "variant_id": rng.id_up_to(VARIANTS),
        "available_quantity": rng.pick([-3, 0, 1, 4, 20]),
        "last_synced_at": rng.maybe(rng.time()),
    }


def _make_warehouse(rng: EdgeCaseRandom, warehouse_id: int) -> dict:
    return {
        "id": warehouse_id,
        "code": rng.pick(["501", "502", "020", "501 ", f"{warehouse_id:03d}"]),
        "store_name": rng.pick(EDGE_CASE_TEXTS),
        "erp_code": rng.pick(["077020", "077021", "077022", ""]),
        "dc_code": rng.pick(["DC1", ""]),
        "alert_number": rng.pick(["000000000002", "000000000099", ""]),
        "must_sync": rng.pick([True, True, False]),
        "service_areas": rng.entries(
            lambda: {
                "pincode": rng.pick(["007001", "700001", ""]),
                "city_id": rng.pick([13, 13, 7]),
                "name": rng.pick(EDGE_CASE_TEXTS),
                "fulfillment_center_level": rng.pick([1, 2]),
                "delivery_tat": rng.pick([24, 48]),
            }
        ),
    }


def _make_sync_call(rng: EdgeCaseRandom, sync_id: int) -> dict:
    return {
        "id": sync_id,
        "type": rng.pick(["Erp", "Wms", "Courier", "Sms", "erp"]),
        "type_order_id": rng.pick(["0042", ""]),
        "status": rng.pick([0, 1, 2, 3]),
        "order_id": rng.maybe(rng.id_up_to(40)),
        "type_of_api": rng.pick(["order_create", "stock_update"]),
        "created_at": rng.time(),
        "updated_at": rng.time(LAST_DAY_BOUNDS),
        "error_message": rng.pick(EDGE_CASE_TEXTS),
        "retry_counts": rng.pick([0, 3]),
        "parameters": rng.pick([*REQUESTS, "x" * 30_000 + REQUESTS[0]]),
    }
