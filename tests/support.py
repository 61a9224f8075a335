"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import inspect
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from fleetmend.columns import FEATURES, LABEL
from fleetmend.definitions import build_sql_definition
from fleetmend.sources.schemas import SCHEMAS, declared_schema
from fleetmend.sources.writers import literal_table

DATA_SETS = ("sample", "awkward", "empty")

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "DOUBLE[]": "array<double>"}


@dataclass(frozen=True)
class JobOutcome:
    """The collected result of a job run, with its input and output directories."""

    dtypes: list[tuple[str, str]]
    rows: list[Row]
    data: str
    out: str

    @classmethod
    def of(
        cls, spark: SparkSession, job: Callable, data_dir: str, output_dir: str
    ) -> JobOutcome:
        job_kwargs = (
            {"out": output_dir} if "out" in inspect.signature(job).parameters else {}
        )
        result = job(spark, data_dir, **job_kwargs)
        return cls(result.dtypes, result.collect(), data_dir, output_dir)

    def collect(self) -> list[Row]:
        return self.rows

    def frame(self) -> pd.DataFrame:
        return pd.DataFrame(self.rows, columns=[name for name, _ in self.dtypes])


def parametrize_outcomes(
    job: str, data_sets: Sequence[str] = ("sample", "awkward")
) -> pytest.MarkDecorator:
    """Parametrize a test with the job's ``outcome`` on each dataset."""
    cases = [pytest.param(name, marks=pytest.mark.job(job, name)) for name in data_sets]
    return pytest.mark.parametrize("outcome", cases, indirect=True)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from rows. ``schema`` is a DDL string or an input table name."""
    schema = declared_schema(schema) if schema in SCHEMAS else schema
    column_names = [column.split()[0] for column in schema.split(", ")]
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return literal_table(spark, records, schema)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if ``df`` has been collected."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def write_tables(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write every input table to ``data_dir``. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_multi_file_tables(
    data_dir: Path, n_files: int, **tables: Sequence[Sequence]
) -> str:
    """Write each table as a directory of Parquet files, distributing its rows round-robin."""
    for name, rows in tables.items():
        for i in range(n_files):
            write_rows(
                data_dir / f"{name}.parquet" / f"{i}.parquet", name, rows[i::n_files]
            )
    return str(data_dir)


def write_rows(path: Path, table: str, rows: Sequence[Sequence]) -> None:
    """Write input table rows to one Parquet file. Values must follow the declared column order."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with duckdb.connect() as conn:
        conn.sql(f"CREATE TABLE t ({declared_schema(table).replace('_ntz', '')})")
        if rows:
            columns = ", ".join(["unnest(?)"] * len(SCHEMAS[table]))
            conn.execute(
                f"INSERT INTO t SELECT {columns}", [list(c) for c in zip(*rows)]
            )
        conn.sql(f"COPY t TO '{path}' (FORMAT parquet)")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
    return conn


def run_reference_sql(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named reference SQL query in DuckDB and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as conn:
        result = conn.sql(build_sql_definition(name))
        return pd.DataFrame(result.fetchall(), columns=result.columns)


def assert_matches_reference(
    actual: DataFrame | JobOutcome, data_dir: str, name: str
) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the reference SQL result."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(build_sql_definition(name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_same_rows(actual.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and tolerating floating-point rounding error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"


def assert_valid_split_candidates(candidates: Sequence[Row], df: pd.DataFrame) -> None:
    """Assert exact counts and gains, with balanced bins or one bin per value at low cardinality."""

    def weighted_gini(labels: pd.Series) -> float:
        return 2 * labels.sum() * (1 - labels.mean()) / len(df)

    assert sorted(candidate.feature for candidate in candidates) == sorted(FEATURES)
    for feature, row_count, thresholds, *split_stats in candidates:
        values = sorted(set(df[feature]))
        assert row_count == len(df) and len(thresholds) < 32
        assert thresholds == [
            v for v in values[:-1] if v in thresholds or len(values) <= 32
        ]
        for _, bin_values in df[feature].groupby(
            pd.Series(thresholds).searchsorted(df[feature])
        ):
            assert bin_values.nunique() == 1 or len(bin_values) <= 0.08 * len(df) + 1
        for threshold, negatives, positives, gain in zip(
            thresholds, *split_stats, strict=True
        ):
            left, right = (
                df[LABEL][(df[feature] > threshold) == side] for side in (0, 1)
            )
            assert (negatives + positives, positives) == (len(left), left.sum())
            assert gain == pytest.approx(
                weighted_gini(df[LABEL]) - weighted_gini(left) - weighted_gini(right)
            )


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    null_mask = [value is None for value in row]
    return non_floats, null_mask, [value for value in row if isinstance(value, float)]
