"""Compare a Spark result with the SQL definition of the same job."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.definitions import load_definition


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_glob}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_definition(
    result_df: DataFrame, job: str, data_dir: str, may_be_empty: bool = False
) -> None:
    expected = run_sql(load_definition(job), data_dir)
    assert may_be_empty or expected.num_rows, "the input gives this job nothing to find"
    assert_same_table(result_df.toArrow(), expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert [_normalise_type(t) for t in actual.schema.types] == [
        _normalise_type(t) for t in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _normalise_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{data_type.value_type}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    float_mask = [pa.types.is_floating(column.type) for column in columns]

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            value
            for value, is_float in zip(row, float_mask, strict=True)
            if not is_float
        ]
        return repr(non_floats), [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    rows = zip(*[column.to_pylist() for column in columns], strict=True)
    return sorted(rows, key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
