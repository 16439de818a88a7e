"""Helpers for comparing a job's output with the output of its SQL definition."""

from collections.abc import Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yearloom.definitions import load_sql_definition


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(load_sql_definition(name)).to_arrow_table()


def assert_same_rows(
    actual: pa.Table,
    expected: pa.Table,
    tolerances: Mapping[str, tuple[float, float]] | None = None,
) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats default to a relative and absolute tolerance of 1e-9."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    column_tolerances = {
        field.name: (1e-9, 1e-9)
        for field in actual.schema
        if pa.types.is_floating(field.type)
    }
    column_tolerances.update(tolerances or {})
    sort_keys = [
        (name, "ascending")
        for name in sorted(
            actual.column_names, key=lambda name: name in column_tolerances
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        matches = _compare_values(
            actual[name], expected[name], column_tolerances.get(name)
        )
        mismatch_indices = np.flatnonzero(~matches)
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows, for example\n"
            f"{actual.take(mismatch_indices[:2]).to_pylist()}\n{expected.take(mismatch_indices[:2]).to_pylist()}"
        )


def _compare_values(
    left: pa.ChunkedArray, right: pa.ChunkedArray, tolerance: tuple[float, float] | None
):
    nulls_match = pc.equal(pc.is_null(left), pc.is_null(right)).to_numpy()
    if tolerance is None:
        return nulls_match & pc.fill_null(pc.equal(left, right), True).to_numpy()
    return nulls_match & np.isclose(
        left.to_numpy(), right.to_numpy(), *tolerance, equal_nan=True
    )
