"""Bus outages and downtime."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from fleetwatt.functions.rules import Rules, classify_by_rules
from fleetwatt.functions.times import (
    SECONDS_PER_DAY,
    add_seconds_to_date,
    elapsed_seconds,
    iso_time,
    operating_day,
)
from fleetwatt.operators.conform import column_types
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.temporal import explode_date_range
from fleetwatt.sources.responses import FILE_COLUMNS, parse_json_records, read_feed
from fleetwatt.warehouse import TableSpec, Warehouse

# At 05:30 the depots count the buses available for the day's service.
CUTOFF_SECOND = 5 * 3600 + 30 * 60

# Any issue containing an accident code is classified as an accident.
ISSUE_RULES: Rules = (("TM[01]", "Accidente"),)

RECORD_COLUMNS = """id bigint, vehicle_plate string, system_name string, issue_type_det string,
    date_created string, issue_date_closed string"""

OUTAGES = TableSpec(
    "outages",
    """outage_id bigint, plate string, system string, issue string, opened_at timestamp_ntz,
    closed_at timestamp_ntz, total_seconds bigint, first_cutoff_day date, last_cutoff_day date""",
    day="opened_at",
)
OUTAGE_CUTOFFS = TableSpec(
    "outage_cutoffs",
    """outage_id bigint, plate string, issue string, total_seconds bigint, cutoff_at timestamp_ntz,
    position string, cutoff_seconds bigint""",
    day="cutoff_at",
)


def read_outages(files: DataFrame) -> DataFrame:
    """Parse and deduplicate outages, adding the dates of the first and last daily cutoffs each one spans."""
    records = (
        parse_json_records(files, RECORD_COLUMNS, "data").drop(*FILE_COLUMNS).distinct()
    )
    outages = records.filter("system_name IS DISTINCT FROM ''").select(
        col("id").alias("outage_id"),
        col("vehicle_plate").alias("plate"),
        col("system_name").alias("system"),
        classify_by_rules(
            "issue_type_det", ISSUE_RULES, default=col("issue_type_det")
        ).alias("issue"),
        iso_time("date_created").alias("opened_at"),
        iso_time("issue_date_closed").alias("closed_at"),
    )
    return outages.filter("opened_at IS NOT NULL").withColumns(
        {
            "total_seconds": elapsed_seconds("opened_at", "closed_at"),
            "first_cutoff_day": operating_day("opened_at", CUTOFF_SECOND + 1) + 1,
            "last_cutoff_day": operating_day("closed_at", CUTOFF_SECOND),
        }
    )


def split_at_cutoffs(outages: DataFrame) -> DataFrame:
    """Explode each outage into one row per cutoff it spans, with the time elapsed since the previous cutoff.

    The first segment starts at ``opened_at`` and the last extends to ``closed_at``, so the segment
    durations sum to the total outage duration.
    """
    is_first = expr("day = first_cutoff_day")
    is_last = expr("day = last_cutoff_day")
    segment_start = when(is_first, col("opened_at")).otherwise(
        add_seconds_to_date("day", lit(CUTOFF_SECOND - SECONDS_PER_DAY))
    )
    segment_end = when(is_last, col("closed_at")).otherwise(col("cutoff_at"))
    return (
        explode_date_range(outages, "first_cutoff_day", "last_cutoff_day")
        .withColumn("cutoff_at", add_seconds_to_date("day", lit(CUTOFF_SECOND)))
        .withColumn(
            "position",
            when(is_first, "first").when(is_last, "last").otherwise("middle"),
        )
        .withColumn("cutoff_seconds", elapsed_seconds(segment_start, segment_end))
    )


def fleet_downtime(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the outages table and its breakdown by daily cutoff.

    Returns the cutoff rows, plus one row with a null cutoff for each outage that is open or spans no cutoff.
    """
    warehouse = Warehouse(spark, warehouse_dir, "fleet_downtime")
    with warehouse.load(OUTAGES) as outages_table:
        outages_table.replace(read_outages(read_feed(spark, source_dir, "outages")))
    with warehouse.load(OUTAGE_CUTOFFS) as cutoffs_table:
        cutoffs_table.replace(split_at_cutoffs(outages_table.read()))
    unsplit_outages = outages_table.read().filter(
        "(first_cutoff_day <= last_cutoff_day) IS NOT TRUE"
    )
    return union_by_name([cutoffs_table.read(), unsplit_outages]).select(
        *column_types(OUTAGE_CUTOFFS.columns)
    )
