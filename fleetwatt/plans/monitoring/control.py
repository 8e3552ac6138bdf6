"""Control table that tracks the latest run of each process."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from fleetwatt.functions.times import to_instant
from fleetwatt.operators.ordering import keep_last
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.warehouse import Table, TableSpec, Warehouse


def build_control_table_spec(
    runs: DataFrame, name: str = "process_control"
) -> TableSpec:
    """Build the control table spec, taking the ``process`` column type (string or numeric) from ``runs``."""
    process_type = dict(runs.dtypes)["process"]
    schema = f"process {process_type}, last_run_at timestamp_ntz, last_run_id bigint, failed boolean"
    return TableSpec(name, schema, day="last_run_at")


def normalize_run_log(run_log: DataFrame) -> DataFrame:
    """Convert a warehouse run log to the ``runs`` schema, using epoch microseconds as the run ID."""
    return run_log.select(
        unix_micros(to_instant("logged_at")).alias("run_id"),
        "process",
        col("table_name").alias("table_id"),
        col("logged_at").alias("ran_at"),
        col("error").isNotNull().alias("failed"),
    )


def upsert_latest_runs(control_table: Table, runs: DataFrame) -> None:
    """Upsert the latest run per process. Existing rows are ranked too, so late or duplicate runs are safe."""
    updates = runs.dropna(subset=["process", "ran_at"]).selectExpr(
        "process",
        "ran_at AS last_run_at",
        "run_id AS last_run_id",
        "failed IS TRUE AS failed",
    )
    control_table.replace(
        keep_last(
            union_by_name([control_table.read(), updates]),
            ["process"],
            ["last_run_at", "last_run_id", "failed"],
        )
    )


def record_last_run(warehouse: Warehouse) -> None:
    """Record the warehouse's current run in the control table, including whether any load failed."""
    has_failures = any(record.error for record in warehouse.records)
    runs = (
        normalize_run_log(warehouse.this_run())
        .withColumn("failed", lit(has_failures))
        .coalesce(1)
    )
    # All processes share this table. On a write conflict, retry the upsert against the newly committed version.
    for retries_left in reversed(range(5)):
        try:
            return upsert_latest_runs(
                warehouse.table(build_control_table_spec(runs)), runs
            )
        except FileExistsError:
            if not retries_left:
                raise


def last_process_runs(
    spark: SparkSession, runs: DataFrame, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of runs into the control table, keyed by process.

    ``runs`` must contain ``run_id``, ``process``, ``ran_at`` and ``failed``.
    """
    with Warehouse(spark, warehouse_dir).load(
        build_control_table_spec(runs, "last_process_runs")
    ) as control_table:
        upsert_latest_runs(control_table, runs)
    return control_table.read()
