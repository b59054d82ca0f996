"""Test helpers for comparing results and inspecting query plans."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_METRIC = re.compile(r"(\d+) -> ([\d,]+)(?:;|$)")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for every Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{table}/*.parquet" if table.is_dir() else str(table)
        ).create_view(table.stem)
    return connection


def sql_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).df()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats within a relative or absolute tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:3]}, {expected[:3]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def scans_of(spark: SparkSession, path: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the row count of each scan under `path` run within the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId()
            if store.executionsCount()
            else -1
        )

    rows_read: list[int] = []
    first_execution_id = get_last_execution_id() + 1
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield rows_read
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        if store.execution(execution_id).isEmpty():
            continue
        metric_values = {
            int(key): value
            for key, value in _METRIC.findall(
                store.executionMetrics(execution_id).mkString(";")
            )
        }
        for node in as_list(store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan") and path in node.desc():
                metric_ids = [
                    metric.accumulatorId()
                    for metric in as_list(node.metrics())
                    if "output rows" in metric.name()
                ]
                rows_read += [
                    n
                    for key in metric_ids
                    if (n := int(metric_values.get(key, "0").replace(",", "")))
                ]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
