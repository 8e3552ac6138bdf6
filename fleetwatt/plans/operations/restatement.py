"""Incremental loading for logs that arrive as full snapshots and receive corrections for several weeks."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fleetwatt.operators.increments import apply_restatements
from fleetwatt.session import materialize
from fleetwatt.sources.responses import is_json_list
from fleetwatt.warehouse import Table


def restate_from_fetches(
    table: Table,
    files: DataFrame,
    records: Callable[[DataFrame], DataFrame],
    window_days: int,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Apply snapshots fetched on or after the table's high-water mark, reprocessing the last applied one.

    Each fetch date with a well-formed file is one run. A run deletes existing days from ``window_days``
    before its date onward, then inserts its records for days missing from the table. Older days are final.
    ``records`` parses files into rows with ``day`` and ``fetched_at`` columns. ``enrich`` receives only the
    rows to be written, with their run date in ``loaded_on``.
    """
    if table.batch > 0:
        files = files.filter(
            col("fetched_at")
            >= lit(date.fromordinal(table.batch)).cast("timestamp_ntz")
        )
    run_date = col("fetched_at").cast("date")
    run_dates = sorted(
        day
        for (day,) in files.filter(is_json_list()).select(run_date).distinct().collect()
    )
    if not run_dates:
        return
    snapshot_rows = materialize(records(files).withColumn("loaded_on", run_date))
    restated_rows = apply_restatements(
        snapshot_rows, "day", "loaded_on", run_dates, window_days
    )
    table.batch = run_dates[-1].toordinal()
    table.restate(
        enrich(restated_rows),
        clear=lambda day: day >= run_dates[0] - timedelta(window_days),
    )
