"""Compute ridership per stop from the passenger counts that buses estimate when their doors close."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, hour

from fleetwatt.operators.temporal import asof_join
from fleetwatt.plans.telemetry.activity import build_timeline, read_activity_fragments
from fleetwatt.plans.telemetry.frames import (
    list_frame_files,
    read_frame_files,
    parse_frames,
)
from fleetwatt.sources.files import list_dated_files, file_day, is_parquet
from fleetwatt.warehouse import TableSpec, Warehouse
from fleetwatt.warehouse.ledger import FileLedger
from fleetwatt.warehouse.rejects import filter_readable_files

DOOR_EVENT = "EV1"
PASSENGER_COUNT_COLUMNS = ["aboard", "alighting", "boarding"]

DOOR_EVENTS = TableSpec(
    "door_events",
    "frame_type string, vehicle string, day date, read_at timestamp_ntz, aboard int, alighting int, boarding int",
    day="day",
    by_day=True,
    gather=False,
)
STOP_RIDERSHIP = TableSpec(
    "stop_ridership",
    """day date, hour int, line string, line_name string, direction string, stop string, stop_name string,
    mean_aboard double, mean_alighting double, mean_boarding double""",
    day="day",
    by_day=True,
)


def compute_hourly_ridership(frames: DataFrame, timeline: DataFrame) -> DataFrame:
    """Average passenger counts by hour, line, direction and stop, matching door events to the most recent arrival.

    Labels such as ``[40110]: BM701`` and ``123A45_Main Street`` are split into code and name.
    """
    stop_keys = ["line", "direction", "stop"]
    door_events = (
        frames.filter(col("frame_type") == DOOR_EVENT)
        .select("vehicle", "day", "read_at", *PASSENGER_COUNT_COLUMNS)
        .dropna()
    )
    return (
        asof_join(
            door_events,
            timeline,
            ["vehicle"],
            "read_at",
            "arrived_at",
            stop_keys,
            how="inner",
        )
        .dropna(subset=stop_keys)
        .groupBy("day", hour("read_at").alias("hour"), *stop_keys)
        .agg(
            *(avg(column).alias(f"mean_{column}") for column in PASSENGER_COUNT_COLUMNS)
        )
        .withColumns(
            {
                "line": expr("substr(line, 2, 5)"),
                "line_name": expr("substr(line, 10)"),
                "stop": expr("substr(stop, 1, 6)"),
                "stop_name": expr("substr(stop, 8)"),
            }
        )
    )


def stop_ridership(
    spark: SparkSession,
    frames_dir: str,
    activity_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Incrementally load the mean passengers aboard, alighting and boarding per stop and hour.

    Loaded days are never reprocessed, so a day with an unreadable file is deferred until the file is
    repaired. A frame file may contain late-arriving events for any earlier day, so each file is
    ingested once into ``door_events``, which is partitioned by day.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load(STOP_RIDERSHIP) as table:
        door_events_table = warehouse.table(DOOR_EVENTS)
        ledger = FileLedger(warehouse, door_events_table, frames_dir)
        candidate_files = {
            "frames": ledger.unloaded(
                list_frame_files(spark, frames_dir, start, end, [DOOR_EVENT])
            ),
            "activity": list_dated_files(
                spark, activity_dir, start, end, skip=table.days()
            ),
        }
        valid_files = {
            source: filter_readable_files(warehouse, source, paths)
            for source, paths in candidate_files.items()
        }
        ledger.append(
            valid_files["frames"],
            parse_frames(read_frame_files(spark, valid_files["frames"])),
        )

        rejected_paths = (
            path
            for source, paths in candidate_files.items()
            for path in set(paths) - set(valid_files[source])
        )
        deferred_days = {
            file_day(path) for path in rejected_paths if not is_parquet(spark, path)
        }
        activity_paths = [
            path
            for path in valid_files["activity"]
            if file_day(path) not in deferred_days
        ]
        frames = door_events_table.read().filter(
            col("day").isin(sorted(set(map(file_day, activity_paths))))
        )
        table.append_new_days(
            compute_hourly_ridership(
                frames, build_timeline(read_activity_fragments(spark, activity_paths))
            )
        )
    return table.read()
