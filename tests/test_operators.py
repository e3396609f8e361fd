"""Test shared operators against reference implementations in plain Python or SQL."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from pestle.errors import SchemaError
from pestle.operators import components
from pestle.operators.confirmations import confirmed_orders
from pestle.operators.fan_out import CELL_COLUMN, fan_out
from pestle.operators.frames import report_columns
from pestle.operators.groups import (
    SLICE_COLUMN,
    first_per_key,
    assign_range_slices,
    sort_with_salt,
    with_descending_rank,
    with_row_number,
    with_running_totals,
)
from pestle.operators.joins import (
    KeySet,
    having_match,
    in_key_range,
    lacking_match,
    add_key_range_filter,
    not_in,
)
from tests.support import (
    assert_matches,
    configured,
    make_df,
    collect_rows,
    collect_sorted_rows,
)

NUM_SLICES = 12


@pytest.fixture
def many_slices(spark):
    """Disable AQE coalescing so small inputs span many shuffle partitions, as large ones would."""
    settings = {
        "spark.sql.shuffle.partitions": str(NUM_SLICES),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


def test_running_totals_continue_across_slices(spark, many_slices):
    rng = random.Random(0)
    rows = [
        (rng.choice([1, 1, None, rng.randint(2, 50)]), step, rng.choice([None, -5, 3]))
        for step in range(2000)
    ]
    expected, totals = [], Counter()
    for key, step, amount in rows:
        totals[key] += amount or 0
        expected.append((key, step, amount, totals[key]))
    rng.shuffle(rows)

    df = make_df(spark, "key int, step int, amount int", *rows)
    result = with_running_totals(df, "key", ["step"], {"total": F.col("amount")})
    assert collect_rows(result.orderBy("step")) == expected


def test_duplicates_get_distinct_row_numbers_across_slices(spark, many_slices):
    duplicates = spark.range(3000, numPartitions=10).select(
        F.lit(1).alias("key"), (F.col("id") % 2).alias("step")
    )
    numbered_rows = collect_rows(
        with_row_number(duplicates, "key", [F.desc("step")], "n").orderBy("n")
    )
    assert numbered_rows == [(1, 1 if n <= 1500 else 0, n) for n in range(1, 3001)]


def test_hot_key_is_distributed_across_slices(spark, many_slices):
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    sizes = [
        size
        for _, size in collect_rows(
            assign_range_slices(df, "key", "id").groupBy(SLICE_COLUMN).count()
        )
    ]
    assert max(sizes) < 2 * 30_000 / NUM_SLICES


def test_salted_sort_balances_partitions_and_preserves_order(spark, many_slices):
    df = spark.range(30_000, numPartitions=24).select((F.col("id") % 2).alias("key"))
    result = collect_rows(
        sort_with_salt(df, F.desc("key")).withColumn("task", F.spark_partition_id())
    )
    assert [key for key, _ in result] == [1] * 15_000 + [0] * 15_000
    assert (
        max(Counter(partition_id for _, partition_id in result).values())
        < 2 * 30_000 / NUM_SLICES
    )


def test_descending_rank_puts_nulls_first_and_gives_ties_equal_rank(spark, many_slices):
    df = make_df(spark, "value int", (5,), (None,), (9,), (5,), (None,), (1,))
    ranked_df = with_descending_rank(df, "value", "rank")
    assert collect_sorted_rows(ranked_df) == [
        (1, 6),
        (5, 4),
        (5, 4),
        (9, 3),
        (None, 1),
        (None, 1),
    ]


def test_first_per_key_keeps_a_whole_row(spark):
    df = make_df(
        spark,
        "key int, note string, step int, id int",
        (1, "a", 2, 1),
        (1, "z", 1, 2),
        (1, None, 1, 3),
    )
    assert collect_rows(
        first_per_key(df, "key", ["step", "id"]).select("id", "note")
    ) == [(2, "z")]


def test_confirmed_orders_takes_max_of_each_column_independently(spark):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    status_log = make_df(
        spark,
        "order_id int, to_state int, state_changed_on timestamp_ntz, channel int, modified_by_id int",
        (1, 3, early, 4, 10),
        (1, 3, early, 0, 20),
        (1, 3, late, None, None),
        (1, 4, datetime(2025, 1, 3), 9, 99),
    )
    assert collect_rows(confirmed_orders(status_log)) == [(1, late, 4, 20)]


def test_semi_and_anti_joins_are_complementary(spark):
    left_df = make_df(spark, "key int", (1,), (1,), (2,), (None,))
    right_df = make_df(spark, "key int", (1,), (1,), (1,), (None,))
    assert collect_sorted_rows(having_match(left_df, right_df, "key")) == [(1,), (1,)]
    assert collect_sorted_rows(lacking_match(left_df, right_df, "key")) == [
        (2,),
        (None,),
    ]


@pytest.mark.parametrize("keys", [[], [1, 1], [1, None], [None]])
def test_not_in_matches_sql_semantics(spark, keys):
    left_df = make_df(spark, "key int", (1,), (2,), (2,), (None,))
    right_df = make_df(spark, "key int", *((key,) for key in keys))
    expected = spark.sql(
        "SELECT * FROM {rows} WHERE key NOT IN (SELECT key FROM {others})",
        rows=left_df,
        others=right_df,
    )
    assert collect_sorted_rows(not_in(left_df, right_df, "key")) == collect_sorted_rows(
        expected
    )


@pytest.mark.parametrize("keys", [["id"], ["id", "part"]])
@pytest.mark.parametrize("rows_per_cell", [1, 30, 10**6])
def test_fan_out_matches_plain_left_joins_and_explode(spark, keys, rows_per_cell):
    rng = random.Random(0)

    def make_random_df(column):
        ids = [
            rng.choice([1, None, rng.randint(2, 30), rng.randint(2, 30)])
            for _ in range(40)
        ]
        rows = [
            (key, rng.choice(["a", "b", None]), rng.choice([0, 1, None])) for key in ids
        ]
        return make_df(spark, f"id bigint, part string, {column} int", *rows).select(
            *keys, column
        )

    df = make_random_df("x")
    first_df = make_random_df("y")
    second_df = make_random_df("z")
    entries = F.array_repeat("x", F.col("x") * 5)
    expected = (
        df.join(first_df, keys, "left")
        .join(second_df, keys, "left")
        .withColumn("entry", F.explode_outer(entries))
    )
    result = fan_out(
        df,
        keys,
        first_df,
        second_df,
        lists={"entry": entries},
        rows_per_cell=rows_per_cell,
    )
    assert_matches(result.drop(CELL_COLUMN), expected.toArrow())


def test_fan_out_splits_any_number_of_hot_keys(spark):
    right_df = spark.range(1500 * 40).select((F.col("id") % 1500).alias("id"))
    cell_counts = (
        fan_out(spark.range(1500), ["id"], right_df, rows_per_cell=10)
        .groupBy("id")
        .agg(F.count_distinct(CELL_COLUMN))
    )
    assert [count > 1 for _, count in collect_rows(cell_counts)] == [True] * 1500


@pytest.mark.parametrize(
    "keys", [[], [7], [-3, 0, 9_999], [*range(0, 9_000, 7), 2**62]]
)
def test_key_set_filters_to_exact_key_matches(spark, keys):
    key_set = KeySet(make_df(spark, "id long", *((key,) for key in keys * 2)), "id")
    assert collect_sorted_rows(key_set.pick(spark.range(-5, 10_000))) == [
        (key,) for key in keys if key < 10_000
    ]


def test_fan_out_distributes_duplicate_matches_across_partitions(spark, many_slices):
    duplicates = spark.range(30_000, numPartitions=60).select(
        (F.col("id") * 0).alias("id")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = fan_out(spark.range(10), ["id"], duplicates, rows_per_cell=100)
        partition_sizes = Counter(
            collect_rows(joined_df.select(F.spark_partition_id()))
        )
    assert partition_sizes.total() == 30_009
    assert max(partition_sizes.values()) < 3 * 30_000 / NUM_SLICES


def test_key_range_filter_keeps_rows_between_min_and_max_keys(spark):
    df = spark.range(10)
    assert add_key_range_filter(df, "id").count() == 10
    assert collect_rows(df.filter(in_key_range(df.filter("id IN (3, 5)"), "id"))) == [
        (3,),
        (4,),
        (5,),
    ]
    assert df.filter(in_key_range(df.limit(0), "id")).isEmpty()


def test_schema_error_lists_missing_report_columns(spark):
    with pytest.raises(SchemaError, match="lacks status, pincode"):
        report_columns(spark.range(1), ["id", "status", "pincode"])


def collect_groups(components_df) -> set[frozenset]:
    members = defaultdict(list)
    for node, component in collect_rows(components_df):
        members[component].append(node)
    assert all(
        len(nodes) == len(set(nodes)) and component in nodes
        for component, nodes in members.items()
    )
    return set(map(frozenset, members.values()))


def test_connected_components_match_brute_force_result(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(600), rng.randrange(600)) for _ in range(300)] + [
        (-1, leaf) for leaf in range(700, 900)
    ]
    expected = set()
    for edge in edges:
        overlapping_groups = {group for group in expected if group & set(edge)}
        expected = (expected - overlapping_groups) | {
            frozenset(edge).union(*overlapping_groups)
        }

    dirty_edges = [(1000, 1000), (1001, None), (None, None), *edges[:20]]
    components_df = components.connected_components(
        make_df(spark, "x bigint, y bigint", *edges, *dirty_edges)
    )
    assert collect_groups(components_df) == {
        group for group in expected if len(group) > 1
    }


def test_connected_components_converge_quickly_on_long_chain(spark, monkeypatch):
    contract_spy = Mock(wraps=components._contract)
    monkeypatch.setattr(components, "_contract", contract_spy)
    components_df = components.connected_components(
        spark.range(2000).select("id", F.col("id") + 1)
    )
    assert collect_groups(components_df) == {frozenset(range(2001))}
    assert contract_spy.call_count <= 15
