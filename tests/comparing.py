"""Helpers for comparing a job's output with the result of its reference SQL."""

from __future__ import annotations

import math
import traceback
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from nightmart.jobs.index import all_jobs
from nightmart.jobs.sql import get_reference_sql
from tests.sessions import make_large_scale_session, start_session

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}

# (job name, extract directory, whether to use the large-table query plans)
Comparison = tuple[str, Path, bool]


def compare_jobs(
    comparisons: list[Comparison], home: Path
) -> dict[Comparison, str | None]:
    """Run comparisons concurrently in a dedicated session. Map each to its traceback, or None if it passed."""
    spark = start_session(home)
    sessions = {False: spark, True: make_large_scale_session(spark)}

    def run_comparison(comparison: Comparison) -> str | None:
        job_name, extract_dir, large_plans = comparison
        try:
            assert_matches_sql(
                all_jobs()[job_name](sessions[large_plans], str(extract_dir)),
                job_name,
                extract_dir,
            )
        except Exception:
            return traceback.format_exc()
        return None

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(comparisons, pool.map(run_comparison, comparisons)))


def run_sql(
    job_name: str, extract_dir: Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a job's reference SQL on an extract and return its (column, Spark type) pairs and rows."""
    return run_query(get_reference_sql(job_name), extract_dir)


def run_query(sql: str, extract_dir: Path) -> tuple[list[tuple[str, str]], list[tuple]]:
    with duckdb.connect() as conn:
        for table_path in Path(extract_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.read_parquet(str(file_pattern)).create_view(table_path.stem)
        result = conn.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, job_name: str, extract_dir: Path) -> None:
    expected_dtypes, expected_rows = run_sql(job_name, extract_dir)
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df, expected_rows)


def assert_same_rows(actual_df: DataFrame, expected_rows: list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floating-point sums."""
    actual_counts = Counter(map(tuple, actual_df.collect()))
    expected_counts = Counter(map(tuple, expected_rows))
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    rows_match = len(extra) == len(missing) and all(map(_is_close, extra, missing))
    assert (
        rows_match
    ), f"{len(extra)} extra rows: {extra[:5]}\n{len(missing)} missing rows: {missing[:5]}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(row: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(row, other, strict=True)
    )
