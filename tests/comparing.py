"""Helpers for comparing results with DuckDB, each other, and brute-force reference values."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE TABLE {path.stem} AS FROM '{files}'")
        result = conn.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame matches the query result, checking column but not row order."""
    expected_columns, expected_rows = run_sql(data_dir, query)
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates, within a float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for found, wanted in zip(actual, expected, strict=True):
        assert _is_close(found, wanted), f"{found!r:.600} instead of {wanted!r:.600}"


def load_report(output_dir: str, name: str) -> dict[str, Any]:
    """Load a JSON report from a job's output directory."""
    return json.loads(Path(output_dir, "reports", f"{name}.json").read_text())


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC AUC by brute force, as the fraction of correctly ranked (late, on-time) pairs."""
    scores = np.asarray(scores, float)
    is_late = np.asarray(labels) == 1
    return float((np.sign(scores[is_late, None] - scores[~is_late]).mean() + 1) / 2)


def quantile(values: Sequence[int], p: float) -> int | None:
    """Return the nearest-rank quantile (the ceil(p * n)-th smallest value), or None if empty."""
    return sorted(values)[max(math.ceil(p * len(values)), 1) - 1] if values else None


def is_near_quantile(
    estimate: int | None, values: Sequence[int], p: float, error: float
) -> bool:
    """Return whether the estimate is one of the values and within the rank error of quantile p."""
    if not values:
        return estimate is None
    sorted_values, n = sorted(values), len(values)
    min_rank = max(math.floor((p - error) * n), 1)
    max_rank = min(math.ceil((p + error) * n), n)
    return estimate in sorted_values[min_rank - 1 : max_rank]


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with exact values before floats, so rounding cannot misalign rows."""
    exact = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact, [value for value in row if isinstance(value, float)]


def _is_close(found: Any, wanted: Any) -> bool:
    if type(found) is not type(wanted):
        return False
    if isinstance(found, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
