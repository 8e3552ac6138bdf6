"""Row selection for incremental loads.

A batch may contain any number of extracts or runs. Each function produces the same result in one pass
as loading them sequentially would, so backfilling a year takes one job rather than 365.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit

from fleetwatt.operators.ordering import deduplicate_by_batch
from fleetwatt.operators.temporal import explode_date_range
from fleetwatt.session import materialize
from fleetwatt.sources.tables import literal_table


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys_df = right_df.select(*(col(key).alias(f"_other_{key}") for key in keys))
    return left_df.join(
        right_keys_df, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )


def unseen(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows with new keys. The join is null-safe, so null keys are also loaded only once."""
    return _null_safe_join(incoming_df, existing_df, keys, "left_anti")


def get_superseded_rows(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return existing rows whose key appears in ``incoming_df``, using null-safe equality."""
    return _null_safe_join(existing_df, incoming_df, keys, "left_semi")


def filter_new_keys_pruned(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the same rows as :func:`unseen`, at a cost that scales with the batch rather than the table.

    The incoming key range is pushed down to the scan, which skips loads outside that range. The
    remaining keys are semi-joined to the incoming keys before any shuffle, provided the batch is small
    enough to broadcast. Materializing the batch gives Spark the size statistics to decide.
    """
    batch_df = materialize(incoming_df)
    key_ranges = batch_df.agg(
        *(array(F.min(key), F.max(key)).cast("array<string>") for key in keys)
    ).first()
    for key, bounds in zip(keys, key_ranges, strict=True):
        lower, upper = (
            lit(bound).cast(batch_df.schema[key].dataType) for bound in bounds
        )
        existing_df = existing_df.filter(
            col(key).isNull() | col(key).between(lower, upper)
        )
    return unseen(
        batch_df, get_superseded_rows(existing_df.select(*keys), batch_df, keys), keys
    )


def filter_after_watermark(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    series_col: str,
    day: str,
    extract_col: str,
    default_watermark: date,
) -> DataFrame:
    """Return rows dated after their series' watermark: the latest date in existing data or earlier extracts.

    ``default_watermark`` is the minimum watermark, and the one used for series with no data yet.
    """
    preceding_window = (
        Window.partitionBy(series_col)
        .orderBy(extract_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks_df = (
        incoming_df.groupBy(series_col, extract_col)
        .agg(F.max(day).alias("_pulled"))
        .join(
            existing_df.groupBy(series_col).agg(F.max(day).alias("_stored")),
            series_col,
            "left",
        )
        .select(
            series_col,
            extract_col,
            greatest(
                F.max("_pulled").over(preceding_window),
                "_stored",
                lit(default_watermark),
            ).alias("_mark"),
        )
    )
    return (
        incoming_df.join(watermarks_df, [series_col, extract_col])
        .filter(col(day) > col("_mark"))
        .drop("_mark")
    )


def apply_restatements(
    incoming_df: DataFrame,
    day: str,
    run_col: str,
    run_dates: Sequence[date],
    window_days: int,
) -> DataFrame:
    """Return the rows that remain after each run deletes its lookback window and inserts missing days.

    A run's rows for a day are retained unless the next run's window covers that day. If several runs
    retain rows for a day, the earliest takes precedence. ``run_dates`` must include runs that produced
    no rows, because they also delete their window.
    """
    cutoffs = [
        (run_date, next_run_date - timedelta(window_days))
        for run_date, next_run_date in pairwise(sorted(run_dates))
    ]
    cutoffs_df = literal_table(
        incoming_df.sparkSession, f"{run_col} date, _cleared_from date", cutoffs
    )
    retained_df = incoming_df.join(cutoffs_df, run_col, "left").filter(
        f"_cleared_from IS NULL OR {day} < _cleared_from"
    )
    return deduplicate_by_batch(retained_df.drop("_cleared_from"), [day], [run_col])


def find_missing_days(
    existing_df: DataFrame, ranges_df: DataFrame, key_col: str
) -> DataFrame:
    """Return each key's days from ``first_day`` to ``last_day`` in ``ranges_df`` that are not in ``existing_df``."""
    expected_df = explode_date_range(ranges_df, "first_day", "last_day").select(
        key_col, "day"
    )
    return expected_df.join(
        existing_df.select(key_col, "day").distinct(), [key_col, "day"], "left_anti"
    )
