"""Tire mounting history, durability and retread metrics."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from fleetwatt.functions.numbers import number_list, round_ratio
from fleetwatt.functions.rules import decode
from fleetwatt.functions.times import date_key, iso_day, iso_time, truncate_to_month
from fleetwatt.operators.scan import OrderedScan, previous_row
from fleetwatt.operators.skew import salted_join
from fleetwatt.session import materialize
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.sources.responses import parse_json_records, read_feed
from fleetwatt.warehouse import TableSpec, Warehouse

MOVE_COLUMNS = """id bigint, codigo string, vida int, tipo_eje string, tipo_inspeccion string,
    posicion_montaje int, posicion_final int, fecha_ultima_inspeccion string, km_recorrido_inspeccion bigint,
    km_recorrido_acumulado_total bigint"""
TIRE_COLUMNS = "codigo string, historico_vidas string, fecha_desecho string"

# Record types. Rotations use the final position; the other two fall back to it if the mounting position is null.
ROTATION = "Rotación Vehículo"
MOUNT_OR_INSPECTION = ("Montaje", "Inspección")

# Axle types, the label for a tire used on two types, and the code prefix of tires excluded from durability metrics.
STEER = "Direccional"
DRIVE = "Traccion"
MIXED = "Mixta"
UNTRACKED_PREFIX = "B"

_RECORD_ORDER = ["inspected_at", "move_id", "total_km", "axle"]

TIRE_MOVES = TableSpec(
    "tire_moves",
    """move_id bigint, tire string, kind string, inspected_at timestamp_ntz, date_key int, position int, km bigint,
    life int, axle string, total_km bigint""",
    day="date_key",
)
TIRES = TableSpec(
    "tires", "tire string, lives int, scrapped_on date", day="scrapped_on"
)
TIRE_DURABILITY = TableSpec(
    "tire_durability",
    """tire string, last_at timestamp_ntz, total_km bigint, steer_km bigint, drive_km bigint, steer_share double,
    axle string""",
    day="last_at",
)
TIRE_RENEWAL = TableSpec(
    "tire_renewal",
    "month date, tires bigint, retreaded bigint, retreaded_pct double, change_pct double",
    day="month",
)


def tire_moves(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse mountings, rotations and inspections from the pages and resolve each record's wheel position."""
    kind = col("tipo_inspeccion")
    mount_position = col("posicion_montaje")
    use_final_position = (kind == ROTATION) | (
        kind.isin(*MOUNT_OR_INSPECTION) & mount_position.isNull()
    )
    moves_df = parse_json_records(pages, MOVE_COLUMNS, "results", keep).select(
        *keep,
        col("id").alias("move_id"),
        col("codigo").alias("tire"),
        kind.alias("kind"),
        iso_time("fecha_ultima_inspeccion").alias("inspected_at"),
        when(use_final_position, col("posicion_final"))
        .otherwise(mount_position)
        .alias("position"),
        coalesce("km_recorrido_inspeccion", lit(0)).alias("km"),
        col("vida").alias("life"),
        decode("tipo_eje", {"Tracción": DRIVE}, default=col("tipo_eje")).alias("axle"),
        col("km_recorrido_acumulado_total").alias("total_km"),
    )
    return moves_df.withColumn("date_key", date_key("inspected_at"))


def tire_register(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse tires from the pages, with each tire's retread count and scrap date."""
    return parse_json_records(pages, TIRE_COLUMNS, "results", keep).select(
        *keep,
        col("codigo").alias("tire"),
        array_max(number_list("historico_vidas")).alias("lives"),
        iso_day("fecha_desecho").alias("scrapped_on"),
    )


def filter_first_life_records(moves_df: DataFrame) -> DataFrame:
    """Return the records of tracked tires before any retread, dropping rows with nulls in required columns."""
    tracked_df = moves_df.filter(
        (col("life") == 0) & ~col("tire").startswith(UNTRACKED_PREFIX)
    )
    return tracked_df.dropna(subset=["tire", *_RECORD_ORDER])


def compute_distance_by_axle(moves_df: DataFrame, tires_df: DataFrame) -> DataFrame:
    """Compute the first-life distance on steer and drive axles for each tire that has not been scrapped.

    The distance since the previous record is attributed to the current record's axle. These deltas sum to
    the distance of each consecutive period on one axle, so no gaps-and-islands step is needed.
    """
    records_df = (
        filter_first_life_records(moves_df)
        .select("tire", *_RECORD_ORDER)
        .distinct()
        .join(
            tires_df.filter("scrapped_on IS NOT NULL").select("tire").distinct(),
            "tire",
            "left_anti",
        )
    )
    delta_km = expr("total_km - coalesce(previous.total_km, 0)")
    axle = col("axle")
    per_axle_df = (
        OrderedScan.over(records_df, ["tire"], _RECORD_ORDER)
        .running({"previous": previous_row("total_km")})
        .rows()
        .groupBy("tire", "axle")
        .agg(F.sum(delta_km).alias("km"), F.max(struct(*_RECORD_ORDER)).alias("last"))
    )
    per_tire_df = per_axle_df.groupBy("tire").agg(
        F.max("last")["inspected_at"].alias("last_at"),
        F.max("last")["total_km"].alias("total_km"),
        F.sum(when(axle == STEER, col("km")).otherwise(0)).alias("steer_km"),
        F.sum(when(axle == DRIVE, col("km")).otherwise(0)).alias("drive_km"),
        when(count("*") == 2, MIXED).otherwise(F.max("last")["axle"]).alias("axle"),
    )
    return per_tire_df.withColumn(
        "steer_share", coalesce(round_ratio("steer_km", "total_km", 4), lit(0.0))
    )


def compute_retreaded_share(
    moves_df: DataFrame, tires_df: DataFrame, end_date: date
) -> DataFrame:
    """Compute the tires in use, the retreaded percentage and its change for each month up to ``end_date``.

    A tire is in use from the month of its first record through the month in which it is scrapped, and
    retreaded from its first record with ``life > 0``. These events are aggregated into monthly deltas, so
    the unpartitioned window sorts only one row per month.
    """
    month = truncate_to_month("inspected_at")
    scrapped_df = tires_df.groupBy("tire").agg(
        add_months(truncate_to_month(F.min("scrapped_on")), 1).alias("gone")
    )
    deltas_df = materialize(
        moves_df.dropna(subset=["tire", "inspected_at"])
        .groupBy("tire")
        .agg(
            F.min(month).alias("mounted"),
            F.min(when(col("life") > 0, month)).alias("renewed"),
        )
        .join(scrapped_df, "tire", "left")
        .selectExpr("""stack(4, mounted, 1, 0, IF(gone < mounted, mounted, gone), -1, 0,
                renewed, 0, 1, IF(gone < renewed, renewed, IF(renewed IS NULL, NULL, gone)), 0, -1)
                AS (month, tires, retreaded)""")
        .filter("month IS NOT NULL")
        .groupBy("month")
        .agg(*(F.sum(name).alias(name) for name in ("tires", "retreaded")))
    )
    start = F.min("month")
    end = lit(end_date)
    month_window = Window.orderBy("month")
    months_df = deltas_df.select(
        when(start <= end, sequence(start, end, expr("INTERVAL '1' MONTH"))).alias(
            "all"
        )
    )
    return (
        months_df.select(explode("all").alias("month"))
        .join(deltas_df, "month", "left")
        .withColumns(
            {name: F.sum(name).over(month_window) for name in ("tires", "retreaded")}
        )
        .withColumn("retreaded_pct", expr("try_divide(100 * retreaded, tires)"))
        .withColumn(
            "change_pct", col("retreaded_pct") - lag("retreaded_pct").over(month_window)
        )
    )


def tire_records_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload one table per tire feed, and return every move with its tire's retread count (``lives``)."""
    warehouse = Warehouse(spark, warehouse_dir, "tire_records_load")
    warehouse.replace_all(
        {
            TIRE_MOVES: lambda: tire_moves(read_feed(spark, source_dir, "tire_moves")),
            TIRES: lambda: tire_register(read_feed(spark, source_dir, "tires")),
        }
    )
    lives_df = warehouse.read(TIRES).groupBy("tire").agg(F.max("lives").alias("lives"))
    moves_df = salted_join(warehouse.read(TIRE_MOVES), lives_df, ["tire"], "left")
    return moves_df.select(
        "move_id", "tire", "kind", "inspected_at", "date_key", "position", "km", "lives"
    )


def tire_durability(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of first-life tire distance by axle, used to compare tire brands."""
    with Warehouse(spark, warehouse_dir).load(TIRE_DURABILITY) as table:
        moves_df = tire_moves(read_feed(spark, source_dir, "tire_moves"))
        table.replace(
            compute_distance_by_axle(
                moves_df, tire_register(read_feed(spark, source_dir, "tires"))
            )
        )
    return table.read()


def tire_renewal(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild the monthly share of retreaded tires among those in use."""
    with Warehouse(spark, warehouse_dir).load(TIRE_RENEWAL) as table:
        moves_df = tire_moves(read_feed(spark, source_dir, "tire_moves"))
        tires_df = tire_register(read_feed(spark, source_dir, "tires"))
        table.replace(
            compute_retreaded_share(moves_df, tires_df, as_of - timedelta(days=1))
        )
    return table.read()
