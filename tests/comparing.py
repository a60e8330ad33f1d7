"""Test helpers for order-insensitive table comparison and running SQL over Parquet files."""

import contextlib
import io
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbline.queries.folder import TABLE_NAMES


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows in any order, comparing doubles to eight significant digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _normalized_schema(actual) == _normalized_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        mismatches = {
            name: value
            for name, value in expected_row.items()
            if not _values_match(actual_row[name], value)
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"


def _normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> Iterable[dict]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=2e-9)
    return actual == expected


def to_pandas(df: DataFrame, *index_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index_columns)).sort_index() if index_columns else pdf


def read_csv(output_dir: Path) -> pd.DataFrame:
    """Read the CSV part files in a job's output directory into one pandas DataFrame."""
    parts = [pd.read_csv(path) for path in sorted(output_dir.glob("*.csv"))]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC by brute-force comparison of all positive/negative pairs."""
    score_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
