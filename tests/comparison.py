"""Compare Spark results against reference SQL run by DuckDB on the same tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockpulse.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pyarrow.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            if Path(table_path(data_dir, table_name)).exists():
                conn.read_parquet(table_path(data_dir, table_name)).create_view(
                    table_name
                )
        return pyarrow.table(conn.sql(sql))


def to_arrow(result: DataFrame) -> pyarrow.Table:
    """Convert a DataFrame to Arrow with naive UTC timestamps, regardless of the session or system time zone."""
    table = result.toArrow()
    fields = [
        (
            f.name,
            pyarrow.timestamp("us") if pyarrow.types.is_timestamp(f.type) else f.type,
        )
        for f in table.schema
    ]
    return table.cast(pyarrow.schema(fields))


def rows_of(result: DataFrame | pyarrow.Table) -> list[tuple]:
    table = to_arrow(result) if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    return exact_values, [
        -math.inf if value is None else round(value, 6)
        for value in row
        if isinstance(value, float | None)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-10)
    return actual == expected


def assert_rows(
    result: DataFrame | pyarrow.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that ``result`` has exactly the expected rows, ignoring order and within floating-point tolerance."""
    actual = sorted(rows_of(result), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"surplus {actual[len(expected) :][:3]}, lacking {expected[len(actual) :][:3]}"


def assert_matches_sql(actual: pyarrow.Table, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the SQL result."""
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(actual, rows_of(expected))


def executed_plan(result: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def rows_scanned(spark: SparkSession, query: StreamingQuery) -> list[int]:
    """Wait for the query to terminate and return the input record count of each stage that read files or a cache."""
    query.awaitTermination()
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = tracker.getJobIdsForGroup(query.runId)
    stage_ids = sorted(
        {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
    )
    return [
        count
        for stage_id in stage_ids
        if (count := jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords())
    ]
