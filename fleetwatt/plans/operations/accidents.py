"""Road accidents, enriched with severity and the last scheduled stop as an approximate location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from fleetwatt.functions.rules import decode, is_true
from fleetwatt.functions.times import (
    add_seconds_to_date,
    combine_date_and_time,
    clock_seconds,
    iso_day,
)
from fleetwatt.operators.temporal import asof_join
from fleetwatt.plans.operations.restatement import restate_from_fetches
from fleetwatt.session import materialize
from fleetwatt.sources.responses import parse_json_records, read_feed_lists
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

RECORD_COLUMNS = """id bigint, fecha string, hora string, codigo string, codigo_operador bigint,
    tipo_evento string, causalidad string"""

# Non-accident event types in the same log. The second has a trailing space in the source data.
NON_ACCIDENT_TYPES = ("TM18 - Vandalismo", "Seguridad y convivencia ")

# Lookups by event type prefix: severity, penalty points, and whether a lawyer attends.
SEVERITIES = {"TM01": "Simple", "TM02": "Lesionados", "TM16": "Victima Mortal"}
POINTS = {"TM01": 1, "TM02": 3, "TM16": 16}
LEGAL_CODES = ("TM02", "TM16")

ACCIDENTS = TableSpec(
    "accident_locations",
    """id bigint, day date, vehicle string, severity string, points int, legal_attends boolean,
    third_party boolean, stop string""",
    day="day",
    by_day=True,
)


def parse_accident_records(files: DataFrame, bus_activity: DataFrame) -> DataFrame:
    """Parse accidents involving a driver, keeping only days with the arrival data needed to locate them."""
    event_type = col("tipo_evento")
    event_code = substring("tipo_evento", 1, 4)
    accidents = (
        parse_json_records(files, RECORD_COLUMNS)
        .filter(
            ~is_true(col("codigo_operador") == 0)
            & ~is_true(event_type.isin(*NON_ACCIDENT_TYPES))
        )
        .withColumn("day", iso_day("fecha"))
        .select(
            "fetched_at",
            "id",
            "day",
            add_seconds_to_date("day", clock_seconds("hora")).alias("occurred_at"),
            col("codigo").alias("vehicle"),
            decode(event_code, SEVERITIES).alias("severity"),
            decode(event_code, POINTS).alias("points"),
            is_true(event_code.isin(*LEGAL_CODES)).alias("legal_attends"),
            is_true(col("causalidad").endswith("TERCERO")).alias("third_party"),
        )
    )
    return accidents.join(
        bus_activity.selectExpr("fecha AS day").distinct(), "day", "left_semi"
    )


def locate_accidents(accidents: DataFrame, bus_activity: DataFrame) -> DataFrame:
    """Add the bus's last scheduled ``stop`` that day as of the accident time."""
    timetable = bus_activity.select(
        col("codigo_bus").alias("vehicle"),
        col("fecha").alias("day"),
        combine_date_and_time("fecha", "hora_referencia").alias("scheduled_at"),
        col("descripcion").alias("stop"),
    )
    # Few (vehicle, day) pairs have an accident, so a semi join prunes most arrivals before the shuffle.
    timetable = timetable.join(
        accidents.select("vehicle", "day").distinct(), ["vehicle", "day"], "left_semi"
    )
    return asof_join(
        accidents, timetable, ["vehicle"], "occurred_at", "scheduled_at", ["stop"]
    )


def accident_locations(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    window_days: int = 30
) -> DataFrame:
    """Incrementally load accidents, restating a lookback window because investigations may revise recent records."""
    with Warehouse(spark, warehouse_dir).load(ACCIDENTS) as table:
        bus_activity = read_table(spark, source_dir, "bus_activity")
        restate_from_fetches(
            table,
            read_feed_lists(spark, source_dir, "accidents").files,
            records=lambda files: parse_accident_records(files, bus_activity),
            window_days=window_days,
            enrich=lambda accidents: locate_accidents(
                materialize(accidents), bus_activity
            ),
        )
    return table.read()
