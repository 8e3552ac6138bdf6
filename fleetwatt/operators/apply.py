"""Operators that apply user-defined Python functions to a DataFrame.

Use these for logic that column expressions cannot express. Rows are transferred to Python in Arrow
batches, and only the specified columns are serialized.
"""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udtf,
    from_json,
    pandas_udf,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwatt.operators.conform import column_types


def map_rows(
    df: DataFrame,
    func: Callable[..., pd.Series],
    input_cols: Sequence[str],
    output: str,
) -> DataFrame:
    """Add the column ``output`` (``"name type"``) by calling ``func`` with one Series per input column."""
    ((name, data_type),) = column_types(output).items()

    def apply_batch(*columns: pd.Series) -> pd.Series:
        return func(*columns)

    return df.withColumn(name, pandas_udf(apply_batch, data_type)(*input_cols))


def map_to_columns(
    df: DataFrame,
    func: Callable[..., pd.DataFrame],
    input_cols: Sequence[str],
    outputs: str,
) -> DataFrame:
    """Add multiple columns using ``func``, which returns a pandas DataFrame with the ``outputs`` schema."""

    def apply_batch(*columns: pd.Series) -> pd.DataFrame:
        return func(*columns)

    result_df = df.withColumn(
        "_result", pandas_udf(apply_batch, f"struct<{outputs}>")(*input_cols)
    )
    return result_df.select("*", "_result.*").drop("_result")


def _with_serialized_key(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return ``df`` with its keys serialized to a JSON column, and a function that restores them.

    This avoids precision loss, since pandas converts 64-bit IDs to floats in columns that contain nulls.
    """
    key_schema = df.select(*keys).schema
    options = {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    }

    def deserialize_key(result_df: DataFrame) -> DataFrame:
        return (
            result_df.withColumn("_key", from_json("_key", key_schema, options))
            .select("_key.*", "*")
            .drop("_key")
        )

    return (
        df.withColumn("_key", to_json(struct(*keys), options)).drop(*keys),
        deserialize_key,
    )


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    summarize: Callable[[pd.DataFrame], dict],
    combine: Callable[[pd.DataFrame], dict],
    outputs: str,
    fan_in: int = 64,
) -> DataFrame:
    """Apply a custom aggregation to groups of any size, returning the key and ``outputs`` columns.

    ``summarize`` computes a partial aggregate from a subset of a group's rows, before any shuffle.
    ``combine`` merges partial aggregates into one with the same schema. It runs in two stages, the first
    over ``fan_in`` input partitions at a time, so no task receives all partial aggregates of a hot key.
    """
    keyed_df, deserialize_key = _with_serialized_key(df, keys)
    output_cols = list(column_types(outputs))
    agg_schema = f"_key string, _tier int, {outputs}"

    def summarize_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = batch.groupby([batch.pop("_key"), batch.pop("_tier")], sort=False)
            yield pd.DataFrame(
                [
                    {"_key": key, "_tier": bucket, **summarize(group)}
                    for (key, bucket), group in groups
                ]
            )

    def combine_group(partials: pd.DataFrame) -> pd.DataFrame:
        if len(partials) == 1:
            return partials
        return pd.DataFrame(
            [
                {
                    "_key": partials["_key"].iloc[0],
                    "_tier": 0,
                    **combine(partials[output_cols]),
                }
            ]
        )

    bucket = (spark_partition_id() / fan_in).cast("int")
    agg_df = (
        keyed_df.sortWithinPartitions("_key")
        .withColumn("_tier", bucket)
        .mapInPandas(summarize_batches, agg_schema)
    )
    for group_cols in (["_key", "_tier"], ["_key"]):
        agg_df = agg_df.groupBy(*group_cols).applyInPandas(combine_group, agg_schema)
    return deserialize_key(agg_df.drop("_tier"))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    outputs: str,
) -> DataFrame:
    """Apply ``func`` to each group's non-key columns, returning the key and ``outputs`` columns.

    Each group is loaded fully into memory, so pre-aggregate or include a time period in the key. For
    unbounded groups use :func:`reduce_groups`, or :func:`stream_groups` if order matters.
    """
    keyed_df, deserialize_key = _with_serialized_key(df, keys)

    def apply_group(group: pd.DataFrame) -> pd.DataFrame:
        key = group.pop("_key").iloc[0]
        return func(group).assign(_key=key)

    return deserialize_key(
        keyed_df.groupBy("_key").applyInPandas(apply_group, f"_key string, {outputs}")
    )


def stream_groups[State](
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    process_batch: Callable[[State | None, pa.RecordBatch], tuple[State, dict | None]],
    outputs: str,
    finalize: Callable[[State], dict | None] = lambda state: None,
) -> DataFrame:
    """Apply a stateful function to groups of any size, in batches sorted ascending by ``order_by``.

    ``process_batch`` takes the state (initially None) and the next batch of the group's non-key columns.
    It returns the new state and any rows to emit, as one sequence per column in ``outputs``. ``finalize``
    may emit more rows at the end of the group. The result has the key and output columns; null keys are
    grouped like any other value.

    Spark sorts the groups, spilling to disk if needed, and a worker holds one batch and one state. A group's
    batches are processed sequentially in one task. For logic that needs only sums and latest values, prefer
    ``scan``, which also parallelizes a single group across tasks.
    """
    keys, output_schema = list(keys), StructType.fromDDL(outputs)
    result_schema = StructType([*df.select(*keys).schema, *output_schema]).toNullable()
    arrow_output_schema = to_arrow_schema(output_schema)
    arrow_schema = to_arrow_schema(result_schema)

    @arrow_udtf(returnType=result_schema)
    class Group:
        key = state = None

        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            self.key = [batch[name][0] for name in keys]
            self.state, output_data = process_batch(
                self.state, batch.drop_columns(keys)
            )
            return self.with_key(output_data)

        def terminate(self) -> Iterator[pa.Table]:
            return self.with_key(None if self.key is None else finalize(self.state))

        def with_key(self, output_data: dict | None) -> Iterator[pa.Table]:
            if output_data and len(table := pa.table(output_data, arrow_output_schema)):
                yield pa.table(
                    [*(pa.repeat(val, len(table)) for val in self.key), *table.columns],
                    schema=arrow_schema,
                )

    return Group(df.asTable().partitionBy(*keys).orderBy(*order_by))
