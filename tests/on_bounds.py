"""Generate an extract that tests whether each time window's bounds are inclusive or exclusive.

The extract repeats one synthetic scenario: a user signs up, orders a chronic medicine and has it
delivered. Each variant puts exactly one timestamp on a boundary, so that timestamp alone
determines whether the rows are included.
"""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product

from pestle.settings import UTC_OFFSET
from tests.support import make_log_row
from tests.unruly import BOUNDS

EVENTS = (
    "signed_up",
    "creator_signed_up",
    "code",
    "created",
    "logged",
    "confirmed",
    "delivered",
    "synced",
)
FOLLOW_UP_EVENTS = (None, "second order", "second confirmation")
ALL_BOUNDS = [
    datetime(2015, 12, 31, 18, 30),
    datetime(2025, 2, 27, 18, 30),
    datetime(2025, 2, 28, 4),
    *BOUNDS,
]
RECENT_TIME = datetime(2025, 2, 20)
DAY = timedelta(days=1)


def make_boundary_tables() -> dict[str, list[dict]]:
    """Return the rows for all boundary scenarios, keyed by table name."""
    tables = defaultdict(list)
    tables["product_variants"].append(
        {"id": 1, "properties": [{"property_id": 1352, "property_value": "Chronic"}]}
    )
    scenarios = [
        (dict.fromkeys((*EVENTS, "sequel"), default_time) | {event: bound}, follow_up)
        for bound, event, follow_up in product(ALL_BOUNDS, EVENTS, FOLLOW_UP_EVENTS)
        for default_time in (bound - DAY, bound + DAY, RECENT_TIME)
    ]
    for i, (timestamps, follow_up) in enumerate(scenarios):
        for name, rows in _make_scenario(2 * i, timestamps, follow_up).items():
            tables[name].extend(rows)
    return tables


def _make_scenario(
    first_id: int, timestamps: dict[str, datetime], follow_up: str | None
) -> dict[str, list[dict]]:
    second_id = first_id + 1
    phone = {
        "number": f"{first_id:012d}",
        "otp_requested_at": timestamps["code"],
        "otp_verified_at": timestamps["code"],
    }
    order = {
        "user_id": first_id,
        "created_by_id": second_id,
        "created_at": timestamps["created"],
        "state": 6,
        "city_id": 13,
        "slot_date": (timestamps["delivered"] + UTC_OFFSET).date(),
        "slot_description": "0-0",
    }
    order_ids = [first_id, second_id] if follow_up == "second order" else [first_id]
    # These rows arrive after the last run, so every cart list run still sees an open cart.
    late_arrival = datetime(2025, 3, 31)
    status_logs = [
        make_log_row(
            first_id,
            0,
            timestamps["created"],
            from_state=0,
            channel=1,
            logged_at=timestamps["logged"],
        ),
        make_log_row(
            first_id,
            3,
            timestamps["confirmed"],
            from_state=2,
            channel=1,
            modified_by_id=second_id,
            logged_at=late_arrival,
        ),
        make_log_row(first_id, 6, timestamps["delivered"], logged_at=late_arrival),
    ]
    if follow_up:
        status_logs.append(
            make_log_row(
                order_ids[-1],
                3,
                timestamps["sequel"],
                channel=1,
                modified_by_id=second_id,
                logged_at=late_arrival,
            )
        )
    return {
        "app_users": [
            {
                "id": first_id,
                "created_at": timestamps["signed_up"],
                "registration_source": 1,
                "phones": [phone],
            },
            {"id": second_id, "created_at": timestamps["creator_signed_up"]},
        ],
        "pharmacy_orders": [{"id": order_id, **order} for order_id in order_ids],
        "line_items": [
            {"order_id": order_id, "variant_id": 1} for order_id in order_ids
        ],
        "order_status_logs": status_logs,
        "warehouses": [{"id": first_id, "erp_code": str(first_id), "must_sync": True}],
        "warehouse_variants": [
            {
                "warehouse_id": first_id,
                "variant_id": 1,
                "last_synced_at": timestamps["synced"],
            }
        ],
    }
