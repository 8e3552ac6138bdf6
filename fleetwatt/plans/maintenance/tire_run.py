"""End-to-end tire pipeline that loads paginated downloads into per-site records and the durability table.

A *download* is one feed's pages for one site and day, and is a full snapshot of that feed for the site.
A *run* is all of a site's downloads for one day. All runs are processed in a single pass, with the same
result as processing them day by day.
"""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lit, struct

from fleetwatt.operators.increments import unseen
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.skew import salted_join
from fleetwatt.plans.maintenance import tires
from fleetwatt.session import materialize, run_concurrently
from fleetwatt.sources.pages import MALFORMED_PAGE
from fleetwatt.sources.responses import parse_page_records, read_feed
from fleetwatt.warehouse import TableSpec, Warehouse
from fleetwatt.warehouse.rejects import get_rejects_spec

# Wrapping the site in a struct makes the join key null-safe, so pages with a null site are treated as one site.
_RUN_KEY = ["depot", "day"]
_RUN_COLUMNS = "depot struct<site: string>, day date"

SITE_MOVES = TableSpec(
    "site_tire_moves", f"{_RUN_COLUMNS}, {tires.TIRE_MOVES.columns}", day="day"
)
SITE_TIRES = TableSpec(
    "site_tires", f"{_RUN_COLUMNS}, {tires.TIRES.columns}", day="day"
)
_FEEDS = {
    "tire_moves": (SITE_MOVES, tires.tire_moves),
    "tires": (SITE_TIRES, tires.tire_register),
}

TIRE_RUNS = TableSpec(
    "tire_runs",
    """site string, day date, pages bigint, bad_pages bigint, moves_failed boolean, tires_failed boolean,
    move_rows bigint, tire_rows bigint, rated_tires bigint, error string""",
    day="day",
)


class ValidDownloads(NamedTuple):
    """The row counts (``rows``) and records of a feed's valid downloads, both stored and new."""

    sizes: DataFrame
    records: DataFrame

    def newest_records(self) -> DataFrame:
        """Return the records of each site's latest download. A site has none if that download was empty."""
        latest_df = self.sizes.groupBy("depot").agg(F.max("day").alias("day"))
        return salted_join(self.records, latest_df, _RUN_KEY, "left_semi")


def validate_pages(pages_df: DataFrame) -> DataFrame:
    """Return each page's run key, ``feed`` and ``file_path``, with ``is_bad`` flagging malformed pages."""
    return pages_df.select(
        *_RUN_KEY,
        "feed",
        "file_path",
        parse_page_records("codigo string", "results").isNull().alias("is_bad"),
    )


def merge_valid_downloads(
    pages_df: DataFrame,
    page_status_df: DataFrame,
    stored_df: DataFrame,
    parse: Callable,
) -> ValidDownloads:
    """Merge a feed's downloads that have no malformed pages with the stored ones, replacing any of the same run."""
    valid_runs_df = (
        page_status_df.groupBy(*_RUN_KEY)
        .agg(bool_or("is_bad").alias("failed"))
        .filter("NOT failed")
        .select(*_RUN_KEY)
    )
    new_df = parse(pages_df, _RUN_KEY).join(valid_runs_df, _RUN_KEY, "left_semi")
    records_df = materialize(
        union_by_name([new_df, unseen(stored_df, valid_runs_df, _RUN_KEY)])
    )
    counts_df = union_by_name(
        [
            records_df.groupBy(*_RUN_KEY).count(),
            valid_runs_df.withColumn("count", lit(0)),
        ]
    )
    return ValidDownloads(
        materialize(counts_df.groupBy(*_RUN_KEY).agg(F.sum("count").alias("rows"))),
        records_df,
    )


def _with_last_valid_download(
    runs_df: DataFrame, row_counts_df: DataFrame, output_col: str
) -> DataFrame:
    """Return the day and row count of the site's latest valid download as of each run.

    Window partitions stay small, as a site has only one or two rows per day.
    """
    cumulative_window = Window.partitionBy("depot").orderBy("day")
    timeline_df = union_by_name(
        [
            runs_df.select(*_RUN_KEY),
            row_counts_df.select(*_RUN_KEY, struct("day", "rows").alias("download")),
        ]
    )
    return (
        timeline_df.withColumn(output_col, F.max("download").over(cumulative_window))
        .filter("download IS NULL")
        .drop("download")
    )


def summarize_runs(
    page_status_df: DataFrame, moves: ValidDownloads, register: ValidDownloads
) -> DataFrame:
    """Return each run's page counts and failures, with the site's record and rated tire counts after the run."""
    is_bad = col("is_bad")
    runs_df = page_status_df.groupBy(*_RUN_KEY).agg(
        F.count("*").alias("pages"),
        count_if(is_bad).alias("bad_pages"),
        bool_or(is_bad & (col("feed") == "tire_moves")).alias("moves_failed"),
        bool_or(is_bad & (col("feed") == "tires")).alias("tires_failed"),
        expr(
            "concat(count_if(is_bad), ' broken, the first being ', min(IF(is_bad, file_path, NULL))) AS error"
        ),
    )
    dfs = (
        runs_df,
        _with_last_valid_download(runs_df, moves.sizes, "moves"),
        _with_last_valid_download(runs_df, register.sizes, "register"),
    )
    run_states_df = materialize(
        reduce(lambda left, right: left.join(right, _RUN_KEY), dfs)
    )

    def get_tires_per_run(records_df: DataFrame, download_col: str) -> DataFrame:
        download_tires_df = records_df.select(
            "depot", col("day").alias("loaded_on"), "tire"
        ).distinct()
        run_downloads_df = run_states_df.select(
            *_RUN_KEY, col(download_col)["day"].alias("loaded_on")
        )
        return download_tires_df.join(run_downloads_df, ["depot", "loaded_on"])

    rated_tires_df = get_tires_per_run(
        tires.filter_first_life_records(moves.records), "moves"
    ).join(
        get_tires_per_run(
            register.records.filter("scrapped_on IS NOT NULL"), "register"
        ),
        [*_RUN_KEY, "tire"],
        "left_anti",
    )
    return run_states_df.join(
        rated_tires_df.groupBy(*_RUN_KEY).count(), _RUN_KEY, "left"
    ).selectExpr(
        "depot.site",
        "*",
        "coalesce(moves.rows, 0) AS move_rows",
        "coalesce(register.rows, 0) AS tire_rows",
        "coalesce(count, 0) AS rated_tires",
    )


def tire_daily_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: date | None = None,
) -> DataFrame:
    """Overwrite each site's tire records with its latest valid download, rebuild durability, and summarize the runs.

    One malformed page fails the entire download, and the site keeps its existing records for that feed.
    Failures appear in the run log and the result, and all malformed pages in ``tire_pages_rejected_files``.
    Pages fetched before ``start`` are skipped; the stored records are used instead.
    """
    warehouse = Warehouse(spark, warehouse_dir, "tire_daily_run")

    def read_pages(feed: str) -> DataFrame:
        run_cols = {"depot": struct("site"), "day": col("fetched_at").cast("date")}
        return (
            read_feed(spark, source_dir, feed)
            .withColumns(run_cols)
            .filter(col("day") >= start if start else "true")
        )

    def load_feed(feed: str) -> ValidDownloads:
        spec, parse = _FEEDS[feed]
        with warehouse.load(spec) as table:
            downloads = merge_valid_downloads(
                read_pages(feed),
                page_status_df.filter(col("feed") == feed),
                table.read(),
                parse,
            )
            table.replace(downloads.newest_records())
        return downloads

    def report_rejected_pages() -> None:
        rejects_spec = get_rejects_spec("tire_pages")
        bad_pages_df = page_status_df.filter("is_bad")
        warehouse.table(rejects_spec).replace(
            bad_pages_df.withColumn("reason", lit(MALFORMED_PAGE))
        )
        for feed, count, first_path in (
            bad_pages_df.groupBy("feed").agg(F.count("*"), F.min("file_path")).collect()
        ):
            warehouse.log(
                _FEEDS[feed][0].name,
                error=f"{count} broken, the first being {first_path}; see {rejects_spec.name}",
            )

    with warehouse.logging_failure(*(spec.name for spec, _ in _FEEDS.values())):
        page_status_df = materialize(
            validate_pages(union_by_name(map(read_pages, _FEEDS)))
        )
    futures = run_concurrently(
        spark, report_rejected_pages, *(partial(load_feed, feed) for feed in _FEEDS)
    )
    _, moves, register = (future.result() for future in futures)
    stored_dfs = [warehouse.read(spec) for spec, _ in _FEEDS.values()]
    warehouse.load_all(
        {
            tires.TIRE_DURABILITY: lambda table: table.replace(
                tires.compute_distance_by_axle(*stored_dfs)
            ),
            TIRE_RUNS: lambda table: table.upsert(
                summarize_runs(page_status_df, moves, register), ["site", "day"]
            ),
        }
    )
    return warehouse.read(TIRE_RUNS)
