"""Tests for the reports and the pipeline on the sample corpus."""

from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pestle.catalog import get_expected_sql
from pestle.llm import reports
from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    make_edge_case_rows,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import assert_matches


def query_expected_contamination(corpus_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return conn.sql(get_expected_sql(reports.contamination_report)).to_arrow_table()


def test_contamination_report_matches_reference_sql(spark, sample_dir):
    assert_matches(
        reports.contamination_report(spark, sample_dir),
        query_expected_contamination(sample_dir),
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels = reports.read_table(spark, large_dir, "labels")
    predictions = (
        reports.toxicity_report(spark, large_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = Counter(
        (row["toxic"], row["predicted"]) for row in collect_dicts(predictions)
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.8
    )


def test_repeated_passage_report_uses_byte_threshold_and_includes_input_length(
    spark, tmp_path
):
    # Two synthetic 80-word passages, one of 399 bytes and one of 400.
    short = " ".join(f"a{i:03}" for i in range(80))
    long = short.replace("a", "b") + "."
    texts = [f"<{long}>", f"é[{long}]", f"<{short}>", f"[{short}]", None]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = collect_dicts(
        reports.repeated_passage_report(spark, str(tmp_path)).orderBy("doc_id")
    )
    counts = [(row["n_bytes"], row["n_removed"], row["n_spans"]) for row in result]
    assert counts == [(402, 400, 1), (404, 400, 1), (401, 0, 0), (401, 0, 0), (0, 0, 0)]
    expected_texts = ["<>", "é[]", texts[2], texts[3], ""]
    assert [row["kept_sha256"] for row in result] == [
        sha256(text.encode()).hexdigest() for text in expected_texts
    ]


def test_pipeline_produces_full_shards_of_deduplicated_uncontaminated_documents(
    spark, sample_dir
):
    result = collect_dicts(corpus_pipeline.run(spark, sample_dir))
    assert sorted(row["slot"] * 8 + row["shard"] for row in result) == list(
        range(len(result))
    )
    copies_per_doc = Counter(row["doc_id"] for row in result)
    assert len(copies_per_doc) == len({row["text"] for row in result}) > 400
    assert 1 < max(copies_per_doc.values()) <= 3
    contaminated_ids = {
        row["doc_id"]
        for row in query_expected_contamination(sample_dir).to_pylist()
        if row["contaminated"]
    }
    assert contaminated_ids and contaminated_ids.isdisjoint(copies_per_doc)
    assert sum(" idiot " in row["text"] for row in result) <= 2


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    unlabelled_rows = [
        (doc_id and -doc_id, text) for doc_id, text in make_edge_case_rows()
    ]
    docs = with_conflicting_columns(
        documents(spark, unlabelled_rows).withColumn(
            "source", F.lit(None).cast("string")
        )
    )
    result = collect_dicts(stage(spark, docs, sample_dir))
    assert len(result) == (9 if name == "near_duplicates" else len(unlabelled_rows))
    assert_other_columns_unchanged(
        result, *(("shard", "slot") if name == "sharding" else ())
    )
    empty_result = stage(spark, docs.limit(0), sample_dir)
    assert set(empty_result.columns) == set(docs.columns) and empty_result.isEmpty()
