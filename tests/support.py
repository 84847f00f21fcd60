"""Test helpers for writing small input datasets and comparing results regardless of row order."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.inputs import ALL_INPUTS


def make_timestamp(**offset):
    """Return a timestamp at the given offset from midnight UTC on Monday, 2 December 2024."""
    return datetime(2024, 12, 2, tzinfo=UTC) + timedelta(**offset)


def write_input(input_spec, path, rows):
    """Write dicts to one Parquet file with the schema of `input_spec`; missing keys become null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(input_spec.schema))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def read_input(input_spec, data_dir):
    return pq.read_table(input_spec.path_in(data_dir)).to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    tuples = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))), key=_order
    )
    return tuples if len(columns) > 1 else [value for (value,) in tuples]


def list_files(path):
    return sorted(str(file) for file in Path(path).rglob("*"))


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for input_spec in ALL_INPUTS:
            connection.execute(
                f"CREATE VIEW {input_spec.name} AS FROM '{input_spec.path_in(data_dir)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert expected.num_rows
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order), strict=True
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"


def _order(value):
    if isinstance(value, dict):
        return 1, [_order(value[name]) for name in sorted(value)]
    if isinstance(value, list | tuple):
        return 1, [_order(element) for element in value]
    if isinstance(value, float):
        return 1, round(value + math.pi * 1e-7, 5)
    return (0, 0) if value is None else (1, value)


def _values_match(got, wanted):
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _values_match(got[k], wanted[k]) for k in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
