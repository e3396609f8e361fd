"""Tests for physical plan properties that only matter at scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pestle.catalog import JOBS
from pestle.operators.joins import (
    KeySet,
    having_match,
    lacking_match,
    lookup,
    summarise,
)
from pestle.plans.sales.items import build_item_sales
from pestle.sinks.incremental import KeyedTable
from pestle.sources.extract import Extract
from tests.support import configured

WINDOW_START = datetime(2025, 1, 31, 18, 30)
ORDER_TABLES = {"order_status_logs", "pharmacy_orders", "line_items", "invoices"}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Simulate large inputs by disabling automatic broadcast joins and lowering the AQE skew threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def scans(plan: str) -> list[tuple[str, str]]:
    """Return the table name and pushed filters for each file scan in the plan."""
    return re.findall(
        r"FileScan .*/(\w+)\.parquet\].*PushedFilters: (.*), ReadSchema", plan
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df, ids_df: df.join(
            lookup(ids_df, "key", found=F.lit(True)), "key", "left"
        ),
        lambda df, ids_df: df.join(summarise(df, "key", F.max("payload")), "key"),
        lambda df, ids_df: having_match(
            df, ids_df.select((F.col("id") % 100).alias("key")), "key"
        ),
        lambda df, ids_df: lacking_match(
            df, ids_df.select((F.col("id") % 100).alias("key")), "key"
        ),
    ],
    ids=["lookup", "summarise", "having_match", "lacking_match"],
)
def test_hot_key_triggers_skew_join_optimization(spark, plan_of, join):
    ids_df = spark.range(60_000, numPartitions=8)
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    joined_df = join(
        ids_df.select(skewed_key.alias("key"), F.xxhash64("id").alias("payload")),
        ids_df,
    )
    joined_df.toArrow()
    assert "skew=true" in plan_of(joined_df)


def test_line_items_are_filtered_by_variant_before_other_joins(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["disease_profile_sales"](spark, sample_dir))
    joins_above_scan = re.findall(
        r"Join \[(\w+)#.*, (\w+)$",
        plan[: plan.index("line_items.parquet")],
        re.MULTILINE,
    )
    assert joins_above_scan[-1] == ("variant_id", "LeftSemi")


def test_order_id_range_is_pushed_down_to_all_order_scans(spark, sample_dir, plan_of):
    sales_df = build_item_sales(Extract(spark, sample_dir), WINDOW_START, city_id=13)
    filters = [
        pushed for table, pushed in scans(plan_of(sales_df)) if table in ORDER_TABLES
    ]
    assert len(filters) >= 4
    assert all(
        re.search(r"GreaterThanOrEqual\((order_)?id,", pushed) for pushed in filters
    )


def test_fill_rate_does_not_shuffle_skus_or_timestamps(spark, sample_dir, capsys):
    JOBS["order_fill_rate"](spark, sample_dir).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any(
        re.search("sku|created_at", columns) for columns in shuffle_inputs
    )


def test_key_range_is_pushed_down_to_all_keyed_table_layers(spark, output_dir, plan_of):
    table = KeyedTable(spark, output_dir, ["id"])
    for position in range(3):
        table.upsert(spark.range(100), position)
    filters = re.findall(
        "PushedFilters: (.*), ReadSchema",
        plan_of(table.read(KeySet(spark.range(40, 50), "id"))),
    )
    assert len(filters) >= 3
    assert all(
        "GreaterThanOrEqual(id,40), LessThanOrEqual(id,49)" in pushed
        for pushed in filters
    )


@pytest.mark.parametrize(
    "name",
    [
        "order_timeline",
        "daily_order_dashboard",
        "churned_customers",
        "reorder_cohorts",
        "approx_active_buyers",
    ],
)
def test_status_log_is_scanned_once(spark, sample_dir, plan_of, name):
    assert [table for table, _ in scans(plan_of(JOBS[name](spark, sample_dir)))].count(
        "order_status_logs"
    ) == 1


@pytest.mark.parametrize(
    "name",
    [
        "registered_not_ordered",
        "approx_best_sellers",
        "bounced_stock_cover",
        "disease_profile_sales",
    ],
)
def test_plan_has_no_forced_broadcast_or_cartesian_product(
    spark, sample_dir, plan_of, name
):
    assert not re.search(
        "Broadcast|CartesianProduct", plan_of(JOBS[name](spark, sample_dir))
    )
