"""Validate approximate aggregates against exact results, and models against held-out outcomes."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from pestle.catalog import read_job_sql
from pestle.models.cancellation import cancellation_risk_model
from pestle.models.churn import churn_risk_model
from pestle.models.clusters import RFM_COLUMNS, customer_clusters
from pestle.plans.customers.segments import approx_active_buyers
from pestle.plans.orders.delivery import approx_delivery_percentiles
from tests.support import (
    assert_matches,
    make_log_row,
    query_duckdb,
    collect_rows,
    write_extract,
)
from tests.unruly import generate_dirty_tables

ACTIVE_BUYERS_SQL = read_job_sql(approx_active_buyers, "exact_active_buyers")
LEAD_TIMES_SQL = read_job_sql(approx_delivery_percentiles, "sorted_lead_times")
CHURN_OUTCOMES_SQL = read_job_sql(churn_risk_model, "churn_outcomes")
CANCELLATION_OUTCOMES_SQL = read_job_sql(
    cancellation_risk_model, "cancellation_outcomes"
)
BUYER_MEASURES_SQL = read_job_sql(customer_clusters, "buyer_measures")
MODELS = [
    (churn_risk_model, CHURN_OUTCOMES_SQL, "churn_score", 1),
    (cancellation_risk_model, CANCELLATION_OUTCOMES_SQL, "cancel_score", 1),
    (customer_clusters, BUYER_MEASURES_SQL, "cluster", 4),
]


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("extract", ["large_dir", "unruly_dir"])
def test_approx_active_buyers_are_within_tolerance(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    estimated = sorted(collect_rows(approx_active_buyers(spark, data_dir)))
    exact = sorted(collect_rows(query_duckdb(data_dir, ACTIVE_BUYERS_SQL)))
    assert estimated == [
        (*row[:3], pytest.approx(row[3], rel=0.03, abs=1)) for row in exact
    ]


@pytest.mark.parametrize("extract", ["large_dir", "unruly_dir"])
def test_approx_delivery_percentiles_are_within_rank_tolerance(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    lead_times = dict(collect_rows(query_duckdb(data_dir, LEAD_TIMES_SQL)))
    for centre, count, *estimates in collect_rows(
        approx_delivery_percentiles(spark, data_dir)
    ):
        hours = lead_times.pop(centre)
        assert count == len(hours)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = math.ceil((quantile + 0.002) * count)
            assert hours[min_rank - 1] - 1e-9 <= estimate <= hours[max_rank - 1] + 1e-9
    assert not lead_times


def test_churn_scores_are_calibrated_and_beat_recency_baseline(spark, large_dir):
    buyers = churn_risk_model(spark, large_dir).toArrow().to_pandas()
    baseline_auc = area_under_roc(
        buyers["last_purchase_at"].rank(ascending=False), buyers["churned"]
    )
    assert area_under_roc(buyers["churn_score"], buyers["churned"]) > baseline_auc
    assert buyers["churn_score"].mean() == pytest.approx(
        buyers["churned"].mean(), abs=0.05
    )


def test_cancellation_scores_beat_shortage_baseline(spark, large_dir):
    orders = cancellation_risk_model(spark, large_dir).toArrow().to_pandas()
    has_shortage = orders["order_id"].isin(
        query_duckdb(large_dir, "SELECT order_id FROM order_deficit_logs")[
            0
        ].to_pylist()
    )
    baseline_auc = area_under_roc(has_shortage, orders["cancelled"])
    assert (
        area_under_roc(orders["cancel_score"], orders["cancelled"])
        > baseline_auc + 0.05
    )


def test_clusters_explain_most_of_the_variance(spark, large_dir):
    buyers = customer_clusters(spark, large_dir).toArrow().to_pandas()
    features = np.log1p(buyers[list(RFM_COLUMNS)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(buyers["cluster"]).transform("mean")
    assert set(buyers["cluster"]) == set(range(5))
    assert (residuals**2).to_numpy().sum() < 0.3 * (features**2).to_numpy().sum()


@pytest.mark.parametrize(
    ("model", "facts", "output", "highest"), MODELS, ids=[row[2] for row in MODELS]
)
@pytest.mark.parametrize("extract", ["unruly_dir", "on_bounds_dir"])
def test_models_match_reference_sql_and_score_all_edge_cases(
    spark, request, extract, model, facts, output, highest
):
    data_dir = request.getfixturevalue(extract)
    result = model(spark, data_dir)
    assert_matches(result.drop(output), query_duckdb(data_dir, facts))
    assert all(
        0 <= value <= highest for (value,) in collect_rows(result.select(output))
    )


@pytest.mark.parametrize(
    "job",
    [approx_active_buyers, approx_delivery_percentiles, *(row[0] for row in MODELS)],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("model", "output", "confirmed_at", "expected"),
    [
        (churn_risk_model, "churn_score", datetime(2024, 6, 1), 0.5),
        (cancellation_risk_model, "cancel_score", datetime(2025, 1, 1), 0.5),
        (customer_clusters, "cluster", datetime(2025, 1, 1), 0),
    ],
)
def test_models_return_defaults_with_insufficient_training_data(
    spark, tmp_path, model, output, confirmed_at, expected
):
    data_dir = write_extract(
        tmp_path,
        pharmacy_orders=[{"id": 1, "user_id": 1}, {"id": 2, "user_id": 2}],
        order_status_logs=[
            make_log_row(1, 3, confirmed_at),
            make_log_row(2, 3, confirmed_at),
        ],
    )
    assert collect_rows(model(spark, data_dir).select(output)) == [(expected,)] * 2


@pytest.mark.parametrize(
    ("model", "outcome", "state", "cut_off"),
    [
        (churn_risk_model, "churned", 3, datetime(2024, 8, 31, 18, 30)),
        (cancellation_risk_model, "cancelled", 7, datetime(2024, 11, 30, 18, 30)),
    ],
)
def test_scores_have_no_target_leakage(spark, tmp_path, model, outcome, state, cut_off):
    tables = generate_dirty_tables(seed=3)
    with_outcomes = model(spark, write_extract(tmp_path / "all", **tables)).drop(
        outcome
    )
    tables["order_status_logs"] = [
        row
        for row in tables["order_status_logs"]
        if row["to_state"] != state or row["state_changed_on"] < cut_off
    ]
    tables["pharmacy_orders"] = [
        {**order, "state": None, "assignments": None}
        for order in tables["pharmacy_orders"]
    ]
    without_outcomes = model(spark, write_extract(tmp_path / "past", **tables)).drop(
        outcome
    )
    assert_matches(without_outcomes, with_outcomes.toArrow())


def test_churn_model_rejects_label_horizon_past_scoring_time(spark, empty_dir):
    with pytest.raises(ValueError, match="known by score_at"):
        churn_risk_model(spark, empty_dir, horizon=timedelta(days=365))
