"""Spark session setup and shared storage for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fleetwatt import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maximum number of independent job steps submitted to Spark concurrently.
MAX_CONCURRENT_STEPS = 6


def build_session(
    name: str = "fleetwatt", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            # Recording the Python call site of every column expression makes plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Reuse compiled code across queries and tasks.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> None:
    """Apply the execution settings the jobs are tuned for, unless already set on the session.

    These settings do not affect results.
    """
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        # Split skewed join partitions even if that adds a shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        # Discover day partitions with one task per core rather than one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # Limit each key to its top N rows before the shuffle, even when N is in the thousands.
        "spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1),
        # Merge a flapping key's session windows before they are shuffled.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which is accessible to all executors."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetwatt-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Use this when several branches need the same expensive result: unlike a cache, the copy survives
    executor loss and truncates the lineage. It also helps when a small aggregate is joined back to
    its large input: with accurate size statistics, Spark avoids shuffling the large side.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "step"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`materialize` for large results that are only read inside the block.

    Results are written to a temporary directory that is created on entry and deleted on exit.
    """
    scratch_dir = new_scratch_path(spark, "scratch")
    fs, path = storage.hadoop_path(spark, scratch_dir)
    fs.mkdirs(path)
    try:
        yield lambda df: _write_and_reload(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        fs.delete(path, True)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(storage.literal_path(path))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list[Future]:
    """Run independent steps concurrently, so that small steps can use the cores a large one leaves idle.

    Blocks until all steps finish. Each future holds its step's result or exception.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        return [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module does not have to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
