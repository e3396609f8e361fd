"""Test helpers for building small extracts and comparing results against DuckDB."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from pestle.sources.schemas import SCHEMAS


def make_df(spark: SparkSession, ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_log_row(order_id: int, to_state: int, moment: datetime, **fields) -> dict:
    """Build a status log row whose `logged_at` defaults to the event time."""
    return {
        "order_id": order_id,
        "to_state": to_state,
        "state_changed_on": moment,
        "logged_at": moment,
    } | fields


def write_extract(data_dir: Path, **tables: list[dict]) -> str:
    """Write all twelve source tables. Omitted tables are empty and omitted fields are null."""
    for table_name, rows in (dict.fromkeys(SCHEMAS, []) | tables).items():
        append_rows(data_dir, table_name, rows)
    return str(data_dir)


def append_rows(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file with the declared schema."""
    add_file_atomically(
        data_dir,
        table_name,
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])),
    )


def add_file_atomically(data_dir: Path | str, table_name: str, table: pa.Table) -> None:
    """Add a Parquet file to a table's directory, keeping it hidden from readers until fully written."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    final_path = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    pq.write_table(table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(final_path)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an extract."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last. The sort ignores floats because their rounding may differ."""
    return sorted(
        collect_rows(result),
        key=lambda row: [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ],
    )


def assert_matches(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    actual_schema = _schema_string(table)
    expected_schema = _schema_string(expected)
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    actual_rows = collect_sorted_rows(table)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        approx_row = tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} != {expected_row}"


def read_parquet_rows(directory: str) -> pa.Table:
    """Read a directory's Parquet files into one table, in filename order."""
    return pa.concat_tables(
        pq.read_table(path) for path in sorted(Path(directory).glob("*.parquet"))
    )


def read_csv_lines(directory: str | Path) -> list[str]:
    """Read the lines of a directory's CSV files, in filename order."""
    return [
        line
        for path in sorted(Path(directory).glob("*.csv"))
        for line in path.read_text("utf-8").splitlines()
    ]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()
