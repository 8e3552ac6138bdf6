"""Charger error messages and the incidents derived from them."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, substring, translate, when

from fleetwatt.functions.text import null_if, squish
from fleetwatt.functions.times import elapsed_seconds
from fleetwatt.operators.ordering import keep_first
from fleetwatt.operators.sessions import summarize_sessions
from fleetwatt.operators.skew import lookup_join
from fleetwatt.plans.fleet import get_chargers
from fleetwatt.session import materialize
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import Table, TableSpec, Warehouse

# A charger repeats an error message until the fault is fixed. A gap longer than this ends the incident.
INCIDENT_GAP_SECONDS = 3600
FAULT_KEY = ["charger", "connector_id", "description"]

ERROR_LOG = TableSpec(
    "charger_error_log",
    """id string, day date, occurred_at timestamp_ntz, connector string, vendor_code int, description string,
    company string, canopy double, charger string, connector_id bigint, error_code string, alarm string,
    source string""",
    day="day",
    by_day=True,
)
CHARGER_INCIDENTS = TableSpec(
    "charger_incidents",
    """charger string, connector_id bigint, description string, started_at timestamp_ntz, incident_id string,
    ended_at timestamp_ntz, downtime_seconds bigint, messages bigint, vendor_code int, alarm string,
    source string, company string""",
    day="started_at",
)
FAULT_ACTIONS = TableSpec(
    "charger_fault_actions",
    """charger string, connector_id bigint, description string, started_at timestamp_ntz, downtime_seconds bigint,
    company string, vendor_code int, severity string, action string""",
    day="started_at",
)


def parse_errors(errors: DataFrame) -> DataFrame:
    """Map messages to the error log's columns, dropping those without a timestamp. Also works on a stream."""
    return errors.filter("error_timestamp IS NOT NULL").selectExpr(
        "id",
        "CAST(error_timestamp AS date) AS day",
        "error_timestamp AS occurred_at",
        "charge_box_alias AS charger",
        "connector_id",
        "concat(charge_box_alias, '-', connector_id) AS connector",
        "error_code",
        "coalesce(vendor_error_code, 0) AS vendor_code",
        "error_description AS description",
        "error_alarm AS alarm",
        "error_source AS source",
    )


def group_incidents(
    error_log: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS
) -> DataFrame:
    """Sessionize messages for the same fault and connector into one row per incident."""
    detail_cols = ["vendor_code", "alarm", "source", "company"]

    def with_sort_key(name: str) -> Column:
        return when(
            col(name).isNotNull(), struct("occurred_at", "id", col(name).alias("value"))
        )

    messages = (
        error_log.dropna(subset=FAULT_KEY)
        .select("id", "occurred_at", *FAULT_KEY, *detail_cols)
        .distinct()
    )
    incidents = summarize_sessions(
        messages,
        FAULT_KEY,
        "occurred_at",
        gap_seconds,
        least={name: with_sort_key(name) for name in detail_cols},
    )
    start_digits = translate(
        substring(col("started_at").cast("string"), 1, 19), "- :", ""
    )
    return incidents.withColumnRenamed("events", "messages").withColumns(
        {
            "incident_id": concat(
                start_digits, "charger", lit("-"), col("connector_id").cast("string")
            ),
            "downtime_seconds": elapsed_seconds("started_at", "ended_at"),
            **{name: col(name)["value"] for name in detail_cols},
        }
    )


def with_fault_actions(incidents: DataFrame, fault_codes: DataFrame) -> DataFrame:
    """Add ``severity`` and ``action`` from the vendor's fault code table, joining on ``vendor_code``.

    Both sides use 0 for a message without a code. Unmatched codes and blank strings yield null.
    """
    code_lookup = fault_codes.select(
        col("code").alias("vendor_code"),
        null_if(squish("severity"), "").alias("severity"),
        null_if(squish("suggested_action"), "").alias("action"),
    )
    return lookup_join(
        incidents,
        keep_first(code_lookup, ["vendor_code"], ["severity"]),
        ["vendor_code"],
    )


def with_charger_details(errors: DataFrame, assets: DataFrame) -> DataFrame:
    """Add the ``company`` and ``canopy`` of each message's charger. Messages from unknown chargers are kept."""
    return lookup_join(errors, get_chargers(assets), ["charger"])


def _update_log(warehouse: Warehouse, source_dir: str, end: date | None) -> Table:
    with warehouse.load(ERROR_LOG) as log_table:
        errors, assets = (
            read_table(warehouse.spark, source_dir, name)
            for name in ("charger_errors", "assets")
        )
        is_missing_day = ~col("day").isin(sorted(log_table.days())) & (
            col("day") <= (end or date.max)
        )
        log_table.append(
            with_charger_details(parse_errors(errors).filter(is_missing_day), assets)
        )
    return log_table


def charger_error_log(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    end: date | None = None,
) -> DataFrame:
    """Append missing days to the permanent error log, since the charging system does not retain old messages.

    A loaded day is never rewritten. If the extract includes a day that is still in progress, pass
    the last complete day as ``end``.
    """
    error_log = _update_log(Warehouse(spark, warehouse_dir), source_dir, end).read()
    return error_log.select(
        "id",
        "day",
        "occurred_at",
        "connector",
        "vendor_code",
        "description",
        "company",
        "canopy",
    )


def charger_incidents(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Update the error log through ``end``, and append incidents that started before the day preceding ``as_of``.

    Later incidents may still be open, and a published incident is never updated. Only incidents from
    ``start`` onward are detected, and older log partitions are pruned. ``start`` defaults to the day of
    the latest stored incident, or to an earlier day that has since been backfilled into the log.
    """
    warehouse = Warehouse(spark, warehouse_dir, "charger_incidents")
    log_table = _update_log(warehouse, source_dir, end)
    messages = log_table.read()
    incident_day = col("started_at").cast("date")
    in_range = incident_day < as_of - timedelta(days=1)
    with warehouse.load(CHARGER_INCIDENTS) as table:
        if not start:
            latest_day = table.read().agg(F.max(incident_day)).first()[0]
            start, table.batch = (
                latest_day
                and min({latest_day, *log_table.days(after_version=table.batch)}),
                log_table.version,
            )
        if start:
            # Look back one day to detect whether the first messages continue an earlier incident.
            messages, in_range = messages.filter(
                col("day") >= lit(start) - 1
            ), in_range & (incident_day >= start)
        table.append_new_keys(
            group_incidents(messages).filter(in_range), [*FAULT_KEY, "started_at"]
        )
    return table.read()


def charger_fault_actions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the technicians' list of all incidents, including open ones, with severity and suggested action."""
    with Warehouse(spark, warehouse_dir).load(FAULT_ACTIONS) as table:
        errors, assets = (
            read_table(spark, source_dir, name) for name in ("charger_errors", "assets")
        )
        incidents = materialize(
            group_incidents(with_charger_details(parse_errors(errors), assets))
        )
        table.replace(
            with_fault_actions(
                incidents, read_table(spark, source_dir, "charger_fault_codes")
            )
        )
    return table.read()
