"""Helpers for comparing a job's output with its reference SQL, run by DuckDB on the same files."""

import math
import os
from collections import Counter
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmart.sources.extracts import source_path
from shelfmart.sources.schemas import SOURCE_TABLES


def run_sql(source_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SOURCE_TABLES:
            path = source_path(source_dir, name)
            files = f"{path}/**/*.parquet" if os.path.isdir(path) else path
            conn.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        return conn.sql(query).to_arrow_table()


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _close(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order, with a float tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual_counts = Counter(_rows(actual))
    expected_counts = Counter(_rows(expected))
    unexpected = sorted((actual_counts - expected_counts).elements(), key=non_float_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=non_float_key)
    assert len(unexpected) == len(missing) and all(map(_close, unexpected, missing)), (
        f"{len(unexpected)} rows too many, such as {unexpected[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_cases_concurrently(
    run_case: Callable, cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Return a completed future per case. Cases run concurrently, as small jobs are mostly idle."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {case: pool.submit(run_case, case) for case in cases}
