"""Asset register jobs: bus and charger dimensions, meter readings and the maintenance forecast."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    expr,
    get,
    greatest,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from fleetwatt.functions.numbers import (
    comma_decimal,
    exact_difference,
    exact_sum,
    format_plain_decimal,
    round_ratio,
    whole_number,
)
from fleetwatt.functions.text import digits, squish
from fleetwatt.functions.times import add_days
from fleetwatt.operators.reshape import entries, union_by_name
from fleetwatt.plans.extracts.plain import LoadSpec
from fleetwatt.plans.fleet import BUS, CHARGER, get_attribute_specs
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

# Maps each dimension column to its attribute ID in the asset register.
ATTRIBUTES = {
    "bus_class": "TIPO",
    "model": "MODELO",
    "capacity": "CAPACIDAD",
    "battery": "BATERIA",
    "canopy": "CANOPI",
}
WARRANTY_YEARS = 5

_DIMENSION_COLUMNS = """assetnum string, kind string, vehicle bigint, company string, warranty_end date,
    bus_class string, model string, capacity string, battery string, canopy string, spec_conflict boolean"""
BUS_DIMENSION = TableSpec("buses", _DIMENSION_COLUMNS)
CHARGER_DIMENSION = TableSpec("chargers", _DIMENSION_COLUMNS)
DUPLICATE_ATTRIBUTES = TableSpec(
    "doubled_attributes", "assetnum string, attribute string, listed bigint"
)

METER_READINGS = LoadSpec(
    "meter_readings_load",
    "assetnum string, company string, meter string, unit string, read_at timestamp_ntz, reading double, delta double",
    {
        "siteid": "company",
        "metername": "meter",
        "measureunitid": "unit",
        "readingdate": "read_at",
    },
    dated_by="read_at",
)
METER_STATUS = TableSpec(
    "meter_status",
    """assetnum string, meter string, readings bigint, last_read_at timestamp_ntz, last_reading double,
    life_to_date double, daily_average double""",
    day="last_read_at",
)
MAINTENANCE_FORECAST = TableSpec(
    "maintenance_forecast",
    "assetnum string, pmnum string, description string, last_reading double, units_to_go double, due_on date",
)


def build_asset_dimension(assets: DataFrame) -> DataFrame:
    """Pivot bus and charger attributes into columns. Duplicate attributes are set to null and flagged."""
    asset_type = col("assettype")
    vehicle = when(asset_type == BUS, whole_number(digits("description")))
    is_charger = (asset_type == CHARGER) & col("serialnum").isNotNull()
    assets_with_specs = assets.select(
        "assetnum",
        when(vehicle.isNotNull(), "bus").when(is_charger, "charger").alias("kind"),
        vehicle.alias("vehicle"),
        col("siteid").alias("company"),
        add_months("installdate", 12 * WARRANTY_YEARS).alias("warranty_end"),
        *(
            get_attribute_specs(attribute).alias(name)
            for name, attribute in ATTRIBUTES.items()
        ),
    ).filter("kind IS NOT NULL")
    unique_specs = {name: when(size(name) == 1, get(name, 0)) for name in ATTRIBUTES}
    values = {
        name: coalesce(spec["alnvalue"], format_plain_decimal(spec["numvalue"]))
        for name, spec in unique_specs.items()
    }
    return assets_with_specs.withColumns(
        values | {"spec_conflict": greatest(lit(0), *map(size, ATTRIBUTES)) > 1}
    )


def doubled_attributes(assets: DataFrame) -> DataFrame:
    """Find attributes that occur more than once per asset, so the register's maintainers can fix them."""
    specs = (
        entries(assets, "specs", "assetnum")
        .selectExpr("assetnum", "assetattrid AS attribute")
        .dropna()
    )
    return (
        specs.groupBy("assetnum", "attribute")
        .agg(count("*").alias("listed"))
        .filter("listed > 1")
    )


def extract_meter_readings(assets: DataFrame, as_of: date) -> DataFrame:
    """Extract the raw meter readings for all assets."""
    return METER_READINGS.apply(
        entries(assets, "readings", "assetnum", "siteid"), as_of
    )


def compute_meter_status(assets: DataFrame) -> DataFrame:
    """Compute the latest reading, life-to-date usage and average daily usage per asset and meter.

    Life-to-date usage includes entries with a null date or reading. The average uses only dated entries
    and excludes the first entry's delta, because that usage predates the period they cover.
    """
    has_date = col("readingdate").isNotNull()
    meter_stats = (
        entries(assets, "readings", "assetnum")
        .groupBy("assetnum", col("metername").alias("meter"))
        .agg(
            count("*").alias("readings"),
            exact_sum("delta").alias("life_to_date"),
            exact_sum(when(has_date, col("delta"))).alias("dated_use"),
            F.min(when(has_date, struct("readingdate", "delta"))).alias("first"),
            F.max("readingdate").alias("last_entry_at"),
            F.max(
                when(
                    has_date & col("reading").isNotNull(),
                    struct("readingdate", "reading"),
                )
            ).alias("last"),
        )
    )
    elapsed_days = datediff(
        col("last_entry_at").cast("date"), col("first.readingdate").cast("date")
    )
    return meter_stats.withColumns(
        {
            "last_read_at": col("last.readingdate"),
            "last_reading": col("last.reading"),
            "daily_average": try_divide(
                expr("dated_use - coalesce(first.delta, 0)"), elapsed_days
            ),
        }
    )


def forecast_maintenance(assets: DataFrame, as_of: date) -> DataFrame:
    """Compute each preventive plan's remaining distance and forecast its due date from average daily usage."""
    return (
        entries(assets, "plans", "assetnum")
        .withColumn("description", squish("description"))
        .withColumn("last_reading", coalesce(comma_decimal("lastreading"), lit(0.0)))
        .withColumn("units_to_go", exact_difference("readingatnextwo", "last_reading"))
        .withColumn("days_to_go", round_ratio("units_to_go", "average"))
        .withColumn("due_on", add_days(lit(as_of), "days_to_go"))
    )


def fleet_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the bus and charger dimensions and return their union. Write conflicts to ``doubled_attributes``."""
    warehouse = Warehouse(spark, warehouse_dir, "fleet_dimension")
    with warehouse.logging_failure(BUS_DIMENSION.name, CHARGER_DIMENSION.name):
        assets = read_table(spark, source_dir, "assets")
    asset_dimension = build_asset_dimension(assets)
    warehouse.replace_all(
        {
            BUS_DIMENSION: lambda: asset_dimension.filter("kind = 'bus'"),
            CHARGER_DIMENSION: lambda: asset_dimension.filter("kind = 'charger'"),
            DUPLICATE_ATTRIBUTES: lambda: doubled_attributes(assets),
        }
    )
    return union_by_name(
        [warehouse.read(BUS_DIMENSION), warehouse.read(CHARGER_DIMENSION)]
    )


def meter_readings_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reload the meter readings of all assets."""
    with Warehouse(spark, warehouse_dir).load(METER_READINGS.spec) as table:
        table.replace(
            extract_meter_readings(read_table(spark, source_dir, "assets"), as_of)
        )
    return table.read()


def meter_status(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the latest reading and usage statistics for each asset and meter."""
    with Warehouse(spark, warehouse_dir).load(METER_STATUS) as table:
        table.replace(compute_meter_status(read_table(spark, source_dir, "assets")))
    return table.read()


def maintenance_forecast(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reload the preventive maintenance forecast. Overdue services have a due date in the past."""
    with Warehouse(spark, warehouse_dir).load(MAINTENANCE_FORECAST) as table:
        table.replace(
            forecast_maintenance(read_table(spark, source_dir, "assets"), as_of)
        )
    return table.read()
