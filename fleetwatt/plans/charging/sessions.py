"""Load charging sessions, match them to buses and compute the next charge limits."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    expr,
    length,
    lit,
    lower,
    substring,
    trim,
    when,
)

from fleetwatt.functions.numbers import (
    EXACT_DECIMAL_TYPE,
    exact_difference,
    plain_number,
)
from fleetwatt.functions.rules import decode, is_true
from fleetwatt.functions.text import null_if
from fleetwatt.functions.times import elapsed_seconds, utc_to_local
from fleetwatt.operators.conform import column_types
from fleetwatt.operators.ordering import keep_first
from fleetwatt.operators.reshape import with_columns_evaluated_once, union_by_name
from fleetwatt.plans.fleet import get_buses
from fleetwatt.settings import DEFAULT_AS_OF, LOCAL_ZONE
from fleetwatt.sources.files import SOURCE_FILE_COLUMNS, list_dated_files
from fleetwatt.sources.pages import MALFORMED_PAGE, ParsedPages, read_json_pages
from fleetwatt.sources.tables import SCHEMAS, read_table
from fleetwatt.warehouse import TableSpec, Warehouse
from fleetwatt.warehouse.rejects import record_rejected_files

# kWh per percentage point of state of charge (SoC), by bus class.
KWH_PER_PERCENT = {"BUSETON": Decimal("2.82"), "PADRON": Decimal("3.7")}

# Length of the serial number prefix that identifies a charging module.
MODULE_CODE_LENGTH = 12


@dataclass(frozen=True)
class ChargePolicy:
    """Charge to ``partial_soc`` to reduce battery wear, with a full charge every ``full_every_days`` days."""

    partial_soc: int
    full_every_days: int


OWN_POLICY = ChargePolicy(partial_soc=92, full_every_days=4)
GUEST_POLICY = ChargePolicy(partial_soc=90, full_every_days=5)
GUEST_PREFIX = "LM"

CHARGING_SESSIONS = TableSpec(
    "charging_sessions",
    """transaction_id bigint, day date, charger string, connector string, start_at timestamp_ntz,
    end_at timestamp_ntz, seconds bigint, start_soc double, end_soc double, soc_gain double, kwh int,
    module string, vehicle string""",
    day="day",
)
MODULE_VEHICLES = TableSpec(
    "module_vehicles",
    "code string, assetnum string, matched_by string, bus_class string",
)


def deduplicate_transactions(transactions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate transactions by ``id``, keeping the earliest pull. Pass ``columns`` to shuffle only those."""
    projected = (
        transactions.select("id", "pulled_on", *columns) if columns else transactions
    )
    return keep_first(projected, ["id"], ["pulled_on"])


def parse_sessions(transactions: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Return one typed row per transaction, in local time. Unparseable values become null and the row is kept."""
    sessions = deduplicate_transactions(transactions).select(
        col("id").alias("transaction_id"),
        "pulled_on",
        col("charge_box_name").alias("charger"),
        col("connector_name").alias("connector"),
        utc_to_local("start_event_timestamp", time_zone).alias("start_at"),
        utc_to_local("stop_event_timestamp", time_zone).alias("end_at"),
        plain_number("start_value").alias("start_soc"),
        plain_number("stop_value").alias("end_soc"),
        col("total_value").alias("kwh"),
        col("moduleid").alias("module"),
        null_if("vehicle_info", "UNKNOWN").alias("vehicle"),
    )
    return sessions.withColumns(
        {
            "day": col("start_at").cast("date"),
            "seconds": elapsed_seconds("start_at", "end_at"),
            "soc_gain": exact_difference("end_soc", "start_soc"),
        }
    )


def build_bus_code_lookup(assets: DataFrame) -> DataFrame:
    """Build a lookup that maps each code a charger may report to exactly one bus.

    Module serials take precedence over license plates, and ties are broken by the lowest ``assetnum``.
    Deduplicating the join key here lets sessions be matched in a single join without fan-out.
    """
    buses = get_buses(assets)
    modules = buses.select(
        "assetnum", "bus_class", explode("modules").alias("code")
    ).withColumns(
        {"code": substring("code", 1, MODULE_CODE_LENGTH), "matched_by": lit("module")}
    )
    plates = buses.selectExpr(
        "assetnum", "bus_class", "lower(assetnum) AS code", "'plate' AS matched_by"
    )
    candidates = union_by_name([modules, plates]).filter("code NOT IN ('', '-')")
    return keep_first(candidates, ["code"], [expr("matched_by = 'plate'"), "assetnum"])


def match_buses(sessions: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Join sessions with a positive SoC gain to known buses. If the meter reports 0 kWh, impute it from the gain."""
    kwh_per_percent = decode("bus_class", KWH_PER_PERCENT)
    is_imputed = is_true((col("kwh") == 0) & kwh_per_percent.isNotNull())
    estimated_kwh = (
        col("soc_gain").try_cast(EXACT_DECIMAL_TYPE) * kwh_per_percent
    ).cast("double")
    return (
        sessions.filter("start_at IS NOT NULL AND soc_gain > 0")
        .withColumn("code", substring(lower(trim("module")), 1, MODULE_CODE_LENGTH))
        .join(code_lookup, "code")
        .withColumns(
            {
                "kwh": when(is_imputed, estimated_kwh).otherwise(col("kwh")),
                "imputed": is_imputed,
            }
        )
        .select(
            "transaction_id",
            "assetnum",
            "matched_by",
            "bus_class",
            "start_at",
            "soc_gain",
            "kwh",
            "imputed",
        )
    )


def build_bus_sessions(transactions: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Deduplicate raw transactions and apply :func:`match_buses`, shuffling only the required columns."""
    sessions = with_columns_evaluated_once(
        deduplicate_transactions(
            transactions,
            "start_event_timestamp",
            "start_value",
            "stop_value",
            "total_value",
            "moduleid",
        ),
        start_at=utc_to_local("start_event_timestamp", LOCAL_ZONE),
        soc_gain=exact_difference(
            plain_number("stop_value"), plain_number("start_value")
        ),
    )
    column_mapping = {
        "id": "transaction_id",
        "total_value": "kwh",
        "moduleid": "module",
    }
    return match_buses(sessions.withColumnsRenamed(column_mapping), code_lookup)


def read_bus_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the ``charge_transactions`` and ``assets`` extracts and apply :func:`build_bus_sessions`."""
    code_lookup = build_bus_code_lookup(read_table(spark, source_dir, "assets"))
    return build_bus_sessions(
        read_table(spark, source_dir, "charge_transactions"), code_lookup
    )


def compute_limits_from_sessions(
    sessions: DataFrame,
    as_of: date,
    own_policy: ChargePolicy = OWN_POLICY,
    guest_policy: ChargePolicy = GUEST_POLICY,
) -> DataFrame:
    """For each vehicle with a full charge on record, compute the days since, tonight's limit and an overdue flag."""
    vehicle = col("vehicle")
    days_since = col("days_since")
    fleet = when(vehicle.startswith(GUEST_PREFIX), "guest").when(
        length(vehicle) == 6, "own"
    )
    partial_soc_by_fleet = {
        name: when(days_since < policy.full_every_days, policy.partial_soc)
        for name, policy in (("own", own_policy), ("guest", guest_policy))
    }
    return (
        sessions.filter("end_soc = 100")
        .groupBy(vehicle, fleet.alias("fleet"))
        .agg(F.max("start_at").cast("date").alias("last_full_day"))
        .dropna()
        .withColumn("days_since", datediff(lit(as_of), "last_full_day"))
        .withColumn(
            "target_soc", coalesce(decode("fleet", partial_soc_by_fleet), lit(100))
        )
        .withColumn(
            "overdue",
            (col("fleet") == "own") & (days_since > own_policy.full_every_days),
        )
    )


def compute_charge_limits(transactions: DataFrame, as_of: date) -> DataFrame:
    """Deduplicate raw transactions and apply :func:`compute_limits_from_sessions`, shuffling only the required columns."""
    sessions = deduplicate_transactions(
        transactions, "vehicle_info", "stop_value", "start_event_timestamp"
    ).select(
        col("vehicle_info").alias("vehicle"),
        plain_number("stop_value").alias("end_soc"),
        utc_to_local("start_event_timestamp", LOCAL_ZONE).alias("start_at"),
    )
    return compute_limits_from_sessions(sessions, as_of)


def read_transaction_pages(
    spark: SparkSession, pulls_dir: str, paths: Sequence[str]
) -> ParsedPages:
    """Read the given JSON pages from ``pulls_dir`` using the schema of the ``charge_transactions`` extract."""
    records, malformed_pages = read_json_pages(
        spark, pulls_dir, paths, SCHEMAS["charge_transactions"], "data"
    )
    return ParsedPages(
        records.withColumn("pulled_on", col("file_day")).drop(
            *column_types(SOURCE_FILE_COLUMNS)
        ),
        malformed_pages,
    )


def charging_sessions_load(
    spark: SparkSession,
    pulls_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: date | None = None
) -> DataFrame:
    """Append new transactions from the pulls dated ``start`` or later.

    A pull consists of the pages ``<pulls_dir>/<yyyyMMdd>*.json``, each with its records under ``data``.
    Pulls overlap on purpose to capture late-arriving sessions; the earliest version of each is kept.
    Malformed pages are recorded in ``pulls_rejected_files``, and the remaining pages are loaded.
    """
    warehouse = Warehouse(spark, warehouse_dir, "charging_sessions_load")
    with warehouse.load(CHARGING_SESSIONS) as table:
        pages = read_transaction_pages(
            spark, pulls_dir, list_dated_files(spark, pulls_dir, start, suffix=".json")
        )
        record_rejected_files(warehouse, "pulls", pages.broken, MALFORMED_PAGE)
        table.append_new_keys(parse_sessions(pages.records), ["transaction_id"])
    return table.read()


def session_bus_energy(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the module-to-vehicle lookup table and return the matched sessions with their bus and energy."""
    with Warehouse(spark, warehouse_dir, "session_bus_energy").load(
        MODULE_VEHICLES
    ) as lookup_table:
        lookup_table.replace(
            build_bus_code_lookup(read_table(spark, source_dir, "assets"))
        )
    return build_bus_sessions(
        read_table(spark, source_dir, "charge_transactions"), lookup_table.read()
    )


def charge_targets(
    spark: SparkSession, source_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each vehicle's charge limit for tonight. Cells need a full charge every few days to stay balanced."""
    return compute_charge_limits(
        read_table(spark, source_dir, "charge_transactions"), as_of
    )
