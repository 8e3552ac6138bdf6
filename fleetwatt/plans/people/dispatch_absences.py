"""Driver absences from the dispatch system, delivered as one JSON response per year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, replace, trim

from fleetwatt.functions.numbers import plain_number, whole_number
from fleetwatt.functions.text import title_case
from fleetwatt.sources.responses import parse_json_records, read_feed_lists
from fleetwatt.warehouse import TableSpec, Warehouse
from fleetwatt.warehouse.rejects import get_rejects_spec

FEED = "driver_absences"
RECORD_COLUMNS = """identificacion string, codigo_tm string, nombres string, apellidos string, empresa string,
    desde string, hasta string, dias int"""

# When a person is rehired, the dispatch system appends this suffix to the ID on their previous record.
REHIRE_MARKER = "OLD"

DRIVER_ABSENCES = TableSpec(
    "driver_absences",
    "person bigint, driver bigint, name string, company string, starts_on date, ends_on date, days int",
    day="starts_on",
)


def parse_reported_absences(files: DataFrame) -> DataFrame:
    """Parse absence records with numeric IDs and title-cased names. Reversed and open-ended date ranges are kept."""
    return parse_json_records(files, RECORD_COLUMNS).select(
        plain_number(replace("identificacion", lit(REHIRE_MARKER)), "bigint").alias(
            "person"
        ),
        whole_number(trim("codigo_tm")).alias("driver"),
        title_case(concat("nombres", lit(" "), "apellidos")).alias("name"),
        col("empresa").alias("company"),
        col("desde").try_cast("date").alias("starts_on"),
        col("hasta").try_cast("date").alias("ends_on"),
        col("dias").alias("days"),
    )


def driver_absences_load(
    spark: SparkSession, responses_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload driver absences from the dispatch system's responses for all years.

    Responses come from the ``driver_absences`` feed, with no size limit on standalone files. Responses that
    are not a complete JSON array are skipped and recorded in ``driver_absences_rejected_files``.
    """
    warehouse = Warehouse(spark, warehouse_dir, "driver_absences_load")
    with warehouse.logging_failure(DRIVER_ABSENCES.name):
        files, malformed = read_feed_lists(spark, responses_dir, FEED)
    warehouse.replace_all(
        {
            DRIVER_ABSENCES: lambda: parse_reported_absences(files),
            get_rejects_spec(FEED): lambda: malformed,
        }
    )
    return warehouse.read(DRIVER_ABSENCES)
