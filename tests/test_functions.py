"""Tests for column expressions and date arithmetic."""

from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pestle import periods
from pestle.functions import labels
from pestle.functions.lists import entry_count, active_phone_numbers
from pestle.functions.money import paise_to_rupees, paise_to_whole_rupees
from pestle.functions.slots import delivery_flag, slot_end, slot_start
from pestle.functions.text import (
    contains_all,
    contains_any,
    contains_ignore_case,
    concat_display_key,
    variant_id_to_sku,
)
from pestle.functions.times import (
    at,
    local_day,
    local_month,
    seconds_between,
    to_local,
    in_time_range,
)
from tests.support import make_df, collect_rows

LOCAL_MIDNIGHT = datetime(2025, 1, 31, 18, 30)
ONE_MICROSECOND = timedelta(microseconds=1)


def test_time_range_inclusive_and_exclusive_bounds(spark):
    df = make_df(
        spark,
        "t timestamp_ntz",
        (LOCAL_MIDNIGHT - ONE_MICROSECOND,),
        (LOCAL_MIDNIGHT,),
        (LOCAL_MIDNIGHT + ONE_MICROSECOND,),
    )
    predicates = [
        in_time_range("t", **{bound: LOCAL_MIDNIGHT})
        for bound in ("after", "since", "before", "through")
    ]
    assert collect_rows(df.select(*predicates)) == [
        (False, False, True, True),
        (False, True, False, True),
        (True, True, False, False),
    ]


def test_local_day_and_month_roll_over_at_1830_utc(spark):
    df = make_df(
        spark, "t timestamp_ntz", (LOCAL_MIDNIGHT - ONE_MICROSECOND,), (LOCAL_MIDNIGHT,)
    )
    assert collect_rows(
        df.select(local_day("t"), local_month("t"), to_local("t", timedelta(hours=5)))
    ) == [
        (
            date(2025, 1, 31),
            date(2025, 1, 1),
            datetime(2025, 1, 31, 23, 30) - ONE_MICROSECOND,
        ),
        (date(2025, 2, 1), date(2025, 2, 1), datetime(2025, 1, 31, 23, 30)),
    ]


def test_seconds_between_ignores_session_timezone_dst(spark):
    start = datetime(2024, 3, 10, 1)
    end = datetime(2024, 3, 10, 4) + ONE_MICROSECOND
    assert spark.range(1).select(seconds_between(at(start), at(end))).first()[
        0
    ] == Decimal("10800.000001")


def test_timezone_aware_datetime_is_rejected():
    with pytest.raises(ValueError, match="without a zone"):
        at(datetime(2025, 1, 1, tzinfo=UTC))


def test_rupees_are_exact_and_whole_rupees_truncate_toward_zero(spark):
    df = make_df(
        spark, "p bigint", (199,), (200,), (-199,), (None,), (999_999_999_999_999_999,)
    )
    assert collect_rows(
        df.select(paise_to_rupees("p"), paise_to_whole_rupees("p"))
    ) == [
        (Decimal("1.99"), 1),
        (Decimal("2.00"), 2),
        (Decimal("-1.99"), -1),
        (None, None),
        (Decimal("9999999999999999.99"), 9_999_999_999_999_999),
    ]


def test_unknown_and_null_codes_get_the_default_label(spark):
    df = make_df(spark, "state int, channel int", (4, 0), (14, 4), (9, 2), (None, None))
    result = df.select(
        labels.status(),
        labels.detailed_status(),
        labels.outcome(),
        labels.channel_name(),
    )
    assert collect_rows(result) == [
        ("In-Progress", "shipped", "in_progress", "Call Center"),
        ("Return_completed", "Return_completed", "rto", "Website"),
        ("In-Progress", "In-Progress", "in_progress", "Website"),
        ("In-Progress", "In-Progress", "in_progress", "Website"),
    ]


def test_sales_channel_rules_apply_in_order(spark):
    cases = [
        (1, None, "AGENTDESK", "ecom_desk", "Mobile"),
        (1, 7, None, None, "Assisted App"),
        (0, 7, "via AGENTDESK", "staff,ecom_desk", "Assisted"),
        (0, None, "agentdesk", "staff,ecom_desk", "Ecom_CC"),
        (0, None, None, None, "Call Center"),
        (4, 7, "AGENTDESK", "ecom_desk", "Website"),
        (None, None, None, None, "Website"),
    ]
    schema = "channel int, customer_id bigint, delivery_remarks string, confirmer_roles string, expected string"
    assert collect_rows(
        make_df(spark, schema, *cases).select(labels.sales_channel())
    ) == [case[-1:] for case in cases]


def test_slot_start_and_end_are_parsed_independently(spark):
    day = date(2024, 3, 10)
    slots = {
        "08:00-12:00": (time(8), time(12)),
        " 2:30 - 23:59 ": (time(2, 30), time(23, 59)),
        "9-13-17": (time(9), time(13)),
        "9": (time(9), None),
        "-13": (None, time(13)),
        "20-24": (time(20), None),
        "9:5-10:60": (None, None),
        "\t9-13\n": (None, None),
        "Express": (None, None),
        None: (None, None),
    }
    orders = make_df(
        spark,
        "slot_date date, slot_description string",
        *((day, text) for text in slots),
    )
    assert collect_rows(orders.select(slot_start(), slot_end())) == [
        tuple(bound and datetime.combine(day, bound) for bound in bounds)
        for bounds in slots.values()
    ]


def test_delivery_on_slot_boundary_or_without_slot_is_on_time(spark):
    start = datetime(2025, 1, 1, 9)
    end = datetime(2025, 1, 1, 13)
    cases = [
        (None, start, end, "Undelivered"),
        (start - ONE_MICROSECOND, start, end, "Early"),
        (start, start, end, "Between Slot"),
        (end, start, end, "Between Slot"),
        (end + ONE_MICROSECOND, None, end, "Delay"),
        (end + ONE_MICROSECOND, None, None, "Between Slot"),
    ]
    deliveries = make_df(
        spark,
        "d timestamp_ntz, s timestamp_ntz, e timestamp_ntz, expected string",
        *cases,
    )
    assert collect_rows(deliveries.select(delivery_flag("d", "s", "e"))) == [
        case[-1:] for case in cases
    ]


def test_substring_search_treats_wildcards_as_literals(spark):
    df = make_df(spark, "t string", ("a_b 5%",), ("aXb 50",), ("a_b",), (None,))
    match_counts = [
        df.filter(search("t", ["5%", "a_b"])).count()
        for search in (contains_all, contains_any)
    ]
    assert match_counts == [1, 2]


def test_case_insensitive_match_is_ascii_only(spark):
    df = make_df(spark, "t string", ("a DeSk.",), ("des\N{KELVIN SIGN}.",), ("desks",))
    assert collect_rows(df.select(contains_ignore_case("t", "desk."))) == [
        (True,),
        (False,),
        (False,),
    ]


def test_display_key_skips_nulls_and_sku_propagates_them(spark):
    df = make_df(spark, "a bigint, b bigint", (1, 23), (12, None))
    assert collect_rows(
        df.select(concat_display_key("a", "b"), variant_id_to_sku("b"))
    ) == [("123", "SK-23"), ("12", None)]


def test_null_phone_entry_is_active_and_null_array_has_zero_entries(spark):
    phones = [{"number": "01"}, {"number": "02", "deleted_at": LOCAL_MIDNIGHT}, None]
    users = make_df(
        spark,
        "phones array<struct<number: string, deleted_at: timestamp_ntz>>",
        (phones,),
        (None,),
    )
    assert collect_rows(
        users.select(active_phone_numbers(), entry_count(F.col("phones")))
    ) == [(["01", None], 3), (None, 0)]


@pytest.mark.parametrize(
    ("as_of", "month_start", "year_start"),
    [
        (
            datetime(2025, 2, 28, 10),
            datetime(2025, 1, 31, 18, 30),
            datetime(2024, 3, 31, 18, 30),
        ),
        (
            datetime(2025, 3, 31, 18, 29),
            datetime(2025, 2, 28, 18, 30),
            datetime(2024, 3, 31, 18, 30),
        ),
        (
            datetime(2025, 3, 31, 18, 30),
            datetime(2025, 3, 31, 18, 30),
            datetime(2025, 3, 31, 18, 30),
        ),
    ],
)
def test_months_and_financial_years_start_at_local_midnight(
    as_of, month_start, year_start
):
    assert periods.local_month_start(as_of) == month_start
    assert periods.financial_year_start(as_of) == year_start


def test_add_months_clamps_to_month_end():
    assert periods.add_months(datetime(2024, 2, 29, 5), -12) == datetime(2023, 2, 28, 5)
    assert periods.add_months(datetime(2024, 12, 31), 2) == datetime(2025, 2, 28)
