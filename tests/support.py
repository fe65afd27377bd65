"""Test helpers for comparing query results with reference SQL and expected rows."""

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.sources.storage import HadoopStorage
from wattledger.sources.warehouse import SCHEMAS
from wattledger.specs import prepend_shared_views


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_files(root: Path, contents_by_path: dict[str, str]) -> str:
    """Write text files under `root`, preserving line endings, and return the root path."""
    for relative_path, text in contents_by_path.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(text.encode())
    return str(root)


def collect_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting a subset of columns."""
    arrow_table = df.toArrow() if isinstance(df, DataFrame) else df
    arrow_table = arrow_table.select(list(columns)) if columns else arrow_table
    return sort_rows(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows that may contain nulls. Floats are compared last so rounding cannot reorder rows."""

    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            (0,) if v is None or isinstance(v, float) else (1, v) for v in row
        ]
        return non_float_keys, [
            f"{v + 0.0:.6e}" if isinstance(v, float) else "" for v in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two results have the same rows in any order, within floating-point tolerance."""
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=False
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB with the warehouse tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a SQL query that may reference the shared views and return its sorted rows."""
    return collect_rows(run_sql(prepend_shared_views(sql), data_dir))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the SQL query's result."""
    expected = run_sql(sql, data_dir)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    # Fast path: most results match exactly, which Arrow checks much faster than Python.
    sort_keys = [
        (name, "ascending")
        for name, dtype in expected_dtypes
        if not dtype.startswith("array")
    ]
    actual = result_df.toArrow().cast(expected.schema)
    if not actual.sort_by(sort_keys).equals(expected.sort_by(sort_keys)):
        assert_same_rows(collect_rows(actual), collect_rows(expected))


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df: DataFrame) -> list[float]:
    """Run a query and return each shuffle stage's row count, to three significant digits."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue())
    return list(map(float, counts))


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def stop_at_commit(number: int = 1, after_publishing: bool = False) -> Iterator[None]:
    """Simulate a crash once the nth commit's data is written, just before or after publishing."""
    original_create = HadoopStorage.create
    call_counter = count(1)

    def create_with_crash(storage: HadoopStorage, path: str, text: str) -> None:
        should_crash = next(call_counter) == number
        if after_publishing or not should_crash:
            original_create(storage, path, text)
        if should_crash:
            raise SimulatedCrash("simulated stop")

    with patch.object(HadoopStorage, "create", create_with_crash), pytest.raises(
        Exception, match="simulated"
    ):
        yield


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
