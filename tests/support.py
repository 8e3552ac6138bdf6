"""Test helpers for Spark sessions, sample extracts and result comparison."""

import math
import os
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from fleetwatt.session import build_session
from fleetwatt.streaming.runner import Pace
from fleetwatt.warehouse import Table, Warehouse

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def start_session() -> SparkSession:
    """Start a local session. Its time zone observes daylight saving, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    spark = build_session("fleetwatt-tests", "local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def failing_table(name: str) -> Iterator[None]:
    """Make every load of the named table fail just before it is published."""
    original_publish = Table._publish

    def publish_or_fail(table: Table, folders: list[str]) -> None:
        if table.spec.name == name:
            raise OSError("simulated stop")
        original_publish(table, folders)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_publish", publish_or_fail)
        yield


def write_inbox_batches(source, name: str, *batches: list[dict]) -> None:
    """Write one inbox file per batch, with increasing modification times so the stream reads them in order."""
    for rows in batches:
        file_index = len(list(source.folder.iterdir()))
        source.add(name, rows, f"{file_index}.parquet")
        os.utime(source.path(f"{file_index}.parquet"), (time.time() + file_index,) * 2)


@contextmanager
def crash_after_storing(table_name: str):
    """Crash a stream after it writes to the table, but before Spark commits the micro-batch."""
    original_log = Warehouse.log

    def log_then_crash(warehouse, name, *args, **kwargs):
        original_log(warehouse, name, *args, **kwargs)
        if name == table_name:
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(Warehouse, "log", log_then_crash)
        yield


def lose_shuffle_output(spark: SparkSession) -> None:
    """Simulate executor loss so that the next action must recompute its shuffle output."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def make_shuffle_session(spark: SparkSession) -> SparkSession:
    """Create a session with AQE and automatic broadcast joins disabled, so plans show how rows are partitioned."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def explain_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_max_input_rows(df: DataFrame, operator: str) -> int:
    """Execute ``df`` and return the largest input row count of any physical operator named ``operator``."""

    def get_children(node) -> list:
        if node.nodeName() == "AdaptiveSparkPlan":
            return [node.executedPlan()]
        if node.nodeName().endswith("QueryStage"):
            return [node.plan()]
        return [node.children().apply(index) for index in range(node.children().size())]

    def count_output_rows(node) -> int:
        metric = node.metrics().get("numOutputRows")
        return (
            metric.get().value()
            if metric.isDefined()
            else sum(map(count_output_rows, get_children(node)))
        )

    def get_max_input(node) -> int:
        children = get_children(node)
        return max(
            [
                (
                    sum(map(count_output_rows, children))
                    if node.nodeName() == operator
                    else 0
                ),
                *map(get_max_input, children),
            ]
        )

    df.collect()
    return get_max_input(df._jdf.queryExecution().executedPlan())


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def get_sample_data_dir(name: str) -> str:
    """Return the path of the named sample extract directory."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each extract in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def _normalize_value(value):
    return float(value) if isinstance(value, Decimal) else value


def _sort_key(row: Sequence) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(
        float(f"{value:.9g}") if isinstance(value, float) else 0 for value in row
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-7)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats within a tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted((tuple(map(_normalize_value, row)) for row in side), key=_sort_key)
        for side in (rows, expected)
    )
    mismatches = [
        (a, e)
        for a, e in zip(actual_rows, expected_rows, strict=False)
        if len(a) != len(e) or not all(map(_values_equal, a, e))
    ]
    assert len(actual_rows) == len(expected_rows) and not mismatches, (
        f"{len(actual_rows)} rows for {len(expected_rows)} expected, {len(mismatches)} differing. "
        f"First (got, expected): {mismatches[:2] or (actual_rows[len(expected_rows) :][:2], expected_rows[len(actual_rows) :][:2])}"
    )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of running ``sql`` in DuckDB over the same extracts."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types, strict=True)), (
        result_df.dtypes,
        expected.columns,
        types,
    )
    assert_rows(result_df, expected.fetchall())
