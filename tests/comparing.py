"""Helpers for running DuckDB SQL on a dataset and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name} differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_timestamp(actual.type):
        assert actual.cast(pa.int64()).equals(expected.cast(pa.int64())), name
    else:
        assert actual.type == expected.type, name
        left, right = (
            values.to_numpy(zero_copy_only=False) for values in (actual, expected)
        )
        if actual.type == pa.float64():
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-10, err_msg=name)
        else:
            np.testing.assert_array_equal(left, right, err_msg=name)


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match. Only doubles are compared with a tolerance."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def as_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def align_by_cell_id(df: DataFrame, cell_ids: list[str]) -> pd.DataFrame:
    """Assert that there is exactly one row per cell, and return the rows in `cell_ids` order."""
    pandas_df = df.toArrow().to_pandas()
    assert sorted(pandas_df["cell_id"]) == sorted(cell_ids)
    return pandas_df.set_index("cell_id").loc[cell_ids]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
