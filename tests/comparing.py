"""Helpers for comparing query results with each other and with their SQL specs."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from dispense_recon.sources.schemas import SOURCE_TABLES
from dispense_recon.specs import load_spec_sql


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in a source directory."""
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            path = Path(source_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_spec(name: str, source_dir: str) -> pa.Table:
    """Run the named SQL spec against a source directory and return the expected rows."""
    return run_sql(load_spec_sql(name), source_dir)


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples of the given columns, or of all columns by default."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = (table[column].to_pylist() for column in columns or table.column_names)
    return sorted(zip(*values, strict=True), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and float rounding errors."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    for got, wanted in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=False
    ):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
