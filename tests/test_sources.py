"""Tests for reading extracts and CSV files."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pestle.errors import SchemaError
from pestle.sinks.targets import Target, publish
from pestle.sources.csv_files import read_csv
from pestle.sources.extract import Extract
from pestle.sources.schemas import SCHEMAS
from tests.support import (
    add_file_atomically,
    append_rows,
    make_df,
    collect_rows,
    collect_sorted_rows,
)

# Synthetic strings that exercise CSV parsing edge cases.
EDGE_CASE_TEXT_STRATEGY = st.text(
    ",\"\\\n\r\t #'aN\0\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}ঘ🙏", max_size=6
)


def test_valid_extract_passes_validation(spark, sample_dir):
    Extract(spark, sample_dir).validate(*SCHEMAS)


def test_validation_reports_all_schema_errors(spark, tmp_path):
    add_file_atomically(
        tmp_path,
        "warehouse_variants",
        pa.table({"warehouse_id": [1], "variant_id": ["1"], "extra": [0]}),
    )
    with pytest.raises(SchemaError) as exc_info:
        Extract(spark, str(tmp_path)).validate("warehouse_variants", "invoices")
    assert str(exc_info.value).split("; ") == [
        "column warehouse_variants.variant_id is string, expected bigint",
        "column warehouse_variants.available_quantity is missing",
        "column warehouse_variants.last_synced_at is missing",
        f"table invoices is missing or unreadable in {tmp_path}",
    ]


def test_missing_column_raises_instead_of_reading_nulls(spark, tmp_path):
    add_file_atomically(tmp_path, "line_items", pa.table({"order_id": [1]}))
    with pytest.raises(SchemaError, match="line_items.quantity is missing"):
        Extract(spark, str(tmp_path)).table("line_items")


def test_extract_ignores_files_added_after_first_read(spark, tmp_path):
    append_rows(tmp_path, "line_items", [{"order_id": 1}, {"order_id": 2}])
    extract = Extract(spark, str(tmp_path))
    assert extract.lines.count() == 2
    append_rows(tmp_path, "line_items", [{"order_id": 2}])
    assert (
        extract.where_order(F.col("order_id") == 2).lines.count(),
        extract.lines.count(),
    ) == (1, 2)


def test_stream_fails_fast_on_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="table sync_services is missing"):
        Extract(spark, str(tmp_path)).stream("sync_services")


def test_stream_accepts_empty_directory_but_rejects_schema_mismatch(spark, tmp_path):
    (tmp_path / "sync_services.parquet").mkdir()
    assert Extract(spark, str(tmp_path)).stream("sync_services").isStreaming
    add_file_atomically(tmp_path, "sync_services", pa.table({"id": [1]}))
    with pytest.raises(SchemaError, match="sync_services.status is missing"):
        Extract(spark, str(tmp_path)).stream("sync_services")


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT_STRATEGY, st.none() | EDGE_CASE_TEXT_STRATEGY),
        min_size=100,
        max_size=200,
    )
)
@example(
    [
        ("a\r\nb", "a\rb"),
        ("NA", "null"),
        ('""', "\\"),
        (None, None),
        (" ", "x" * 100_000),
        ("a", "b"),
    ]
)
def test_csv_round_trip_preserves_non_empty_strings(spark, tmp_path_factory, rows):
    target = Target(spark, str(tmp_path_factory.mktemp("csv")), "csv")
    result_df = publish(make_df(spark, "a string, b string", *rows).coalesce(1), target)
    assert collect_rows(result_df) == [(a or None, b or None) for a, b in rows]


def test_csv_round_trip_preserves_typed_values(spark, output_dir):
    row = (
        "007001",
        Decimal("-0.05"),
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30, 0, 1),
        False,
        2**63 - 1,
    )
    df = make_df(
        spark,
        "a string, b decimal(18,2), c date, d timestamp_ntz, e boolean, f bigint",
        row,
        (None,) * 6,
    )
    assert collect_sorted_rows(publish(df, Target(spark, output_dir, "csv"))) == [
        row,
        (None,) * 6,
    ]


def test_read_csv_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("note,pincode,id\nhello,007001,4\n")
    assert collect_rows(
        read_csv(spark, str(tmp_path), StructType.fromDDL("id bigint, pincode string"))
    ) == [(4, "007001")]


def test_read_csv_reports_column_missing_from_header(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("id,zip\n4,007001\n")
    with pytest.raises(SchemaError, match="lacks pincode"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("id bigint, pincode string"))


@pytest.mark.parametrize(
    ("second_file", "message"),
    [
        ("state,id\n6,5\n", "does not conform"),
        ("id,state\n5,six\n", "MALFORMED_RECORD"),
    ],
)
def test_read_csv_fails_on_header_mismatch_or_malformed_record(
    spark, tmp_path, second_file, message
):
    (tmp_path / "a.csv").write_text("id,state\n4,6\n")
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(Exception, match=message):
        read_csv(
            spark, str(tmp_path), StructType.fromDDL("id bigint, state int")
        ).collect()
