"""Tests for uniformly shuffling rows into exactly sized shards."""

from collections import Counter
from math import comb

import numpy as np
import pytest

from pestle.llm import sharding
from pestle.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    make_edge_case_rows,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, read_parquet_rows


@pytest.mark.parametrize("largest_urn", [sharding.LARGEST_URN, 3])
def test_matrix_follows_hypergeometric_distribution(monkeypatch, largest_urn):
    monkeypatch.setattr(sharding, "LARGEST_URN", largest_urn)
    rng = np.random.default_rng(0)
    frequencies = Counter(
        sample_communication_matrix(np.array([4, 8]), 3, rng)[0, 1] for _ in range(4000)
    )
    for count in range(5):
        assert frequencies[count] / 4000 == pytest.approx(
            comb(4, count) * comb(8, 4 - count) / comb(12, 4), abs=0.025
        )


def test_matrix_has_exact_marginals_for_tens_of_billions_of_rows():
    sizes = np.append(np.full(100_000, 300_007), 5)
    matrix = sample_communication_matrix(sizes, 8, np.random.default_rng(0))
    assert (matrix >= 0).all() and (matrix.sum(axis=1) == sizes).all()
    assert np.ptp(matrix.sum(axis=0)) == 1


def test_shuffle_is_uncorrelated_with_input_and_deterministic_per_seed(spark):
    df = spark.range(6001, numPartitions=5)
    first_run, same_seed, other_seed = (
        np.array(collect_sorted_rows(shuffle_into_shards(df, 4, seed=seed)))
        for seed in (1, 1, 2)
    )
    ids, shard, slot = first_run.T
    assert [sorted(slot[shard == shard_id]) for shard_id in range(4)] == [
        list(range(n)) for n in (1501, 1500, 1500, 1500)
    ]
    assert (
        abs(np.corrcoef(ids, shard)[0, 1]) < 0.05
        and abs(np.corrcoef(ids, slot)[0, 1]) < 0.05
    )
    assert np.mean(shard[1:] == shard[:-1]) == pytest.approx(0.25, abs=0.03)
    assert (first_run == same_seed).all() and (first_run != other_seed).any()


@pytest.mark.parametrize("matrix_entries", [5, 15, sharding.MAX_MATRIX_ENTRIES])
def test_shards_sharing_matrix_column_are_exactly_sized_and_shuffled(
    spark, monkeypatch, matrix_entries
):
    monkeypatch.setattr(sharding, "MAX_MATRIX_ENTRIES", matrix_entries)
    ids, shard, slot = np.array(
        collect_sorted_rows(shuffle_into_shards(spark.range(5506, numPartitions=5), 11))
    ).T
    assert list(ids) == list(range(5506))
    assert sorted(slot * 11 + shard) == list(range(5506))
    assert (
        abs(np.corrcoef(ids, shard)[0, 1]) < 0.05
        and abs(np.corrcoef(ids, slot)[0, 1]) < 0.05
    )
    assert np.mean(shard[1:] == shard[:-1]) == pytest.approx(1 / 11, abs=0.02)


def test_assigns_slots_to_edge_case_rows_with_more_shards_than_rows(spark):
    result = collect_dicts(
        shuffle_into_shards(
            with_conflicting_columns(documents(spark, make_edge_case_rows())), 20
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        make_edge_case_rows()
    )
    assert sorted((row["shard"], row["slot"]) for row in result) == [
        (shard, 0) for shard in range(len(result))
    ]
    assert_other_columns_unchanged(result, "shard", "slot")


def test_shards_are_written_in_slot_order(spark, output_dir):
    write_shards(shuffle_into_shards(spark.range(100), 2), output_dir)
    assert read_parquet_rows(f"{output_dir}/shard=1")["slot"].to_pylist() == list(
        range(50)
    )


def test_empty_input(spark):
    assert collect_dicts(shuffle_into_shards(documents(spark, []), 8)) == []
