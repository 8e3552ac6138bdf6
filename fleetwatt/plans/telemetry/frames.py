"""Parse raw telemetry files of all frame types into a single typed table."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from fleetwatt import storage
from fleetwatt.functions.numbers import plain_number
from fleetwatt.functions.times import day_first_time, to_epoch_seconds
from fleetwatt.operators.conform import cast_to_schema
from fleetwatt.operators.reshape import with_columns_evaluated_once
from fleetwatt.sources.files import list_dated_files, read_parquet_files
from fleetwatt.sources.tables import SCHEMAS, read_table
from fleetwatt.warehouse import TableSpec, Warehouse
from fleetwatt.warehouse.rejects import filter_readable_files

# Periodic frame types: position every 20 seconds and vehicle status every minute.
POSITION_FRAME = "P20"
MINUTE_FRAME = "P60"

COMMON_COLUMNS = """frame_type string, vehicle string, route string, day date, read_at timestamp_ntz,
    sent_at timestamp_ntz, latitude double, longitude double"""

STAGED_FRAMES = TableSpec(
    "staged_frames",
    f"""{COMMON_COLUMNS}, event_code string, alarm_code string, alarm_level string, behaviour_code int,
    aboard int, alighting int, boarding int, acceleration double, speed double, brake_pad double, soc double""",
    day="day",
    by_day=True,
    gather=False,
)
INVALID_TIMESTAMP_FRAMES = TableSpec(
    "untimed_frames", SCHEMAS["telemetry_frames"], day="fecha_archivo"
)


def list_frame_files(
    spark: SparkSession,
    frames_dir: str,
    start: date | None,
    end: date | None,
    frame_types: Collection[str] = (),
) -> list[str]:
    """List ``<frames_dir>/<frame type>/<yyyyMMdd>*.parquet`` files in a date range, optionally filtered by type."""
    folders = [
        name
        for name in storage.list_names(spark, str(frames_dir))
        if not frame_types or name in frame_types
    ]
    return [
        path
        for name in folders
        for path in list_dated_files(spark, f"{frames_dir}/{name}", start, end)
    ]


def find_valid_frame_files(
    warehouse: Warehouse,
    frames_dir: str,
    start: date | None,
    end: date | None,
    frame_types: Collection[str] = (),
) -> list[str]:
    """List frame files that contain rows. Empty and unreadable files are recorded in ``frames_rejected_files``."""
    return filter_readable_files(
        warehouse,
        "frames",
        list_frame_files(warehouse.spark, frames_dir, start, end, frame_types),
    )


def read_frame_files(
    spark: SparkSession, paths: Sequence[str], frame_types: Collection[str] = ()
) -> DataFrame:
    """Read raw frames from ``paths``, optionally filtered by type. Each file has only its frame type's columns."""
    selected_paths = [
        path for path in paths if not frame_types or path.split("/")[-2] in frame_types
    ]
    return read_parquet_files(
        spark, selected_paths, SCHEMAS["telemetry_frames"]
    ).withColumns(
        {
            "tipo_trama": coalesce("tipo_trama", "folder_name"),
            "fecha_archivo": coalesce("fecha_archivo", "file_day"),
        }
    )


def _parse_read_time() -> Column:
    return day_first_time("fecha_hora_lectura_dato", fraction=True)


def parse_frames(raw_frames: DataFrame) -> DataFrame:
    """Parse timestamps and coordinates, dropping frames without a valid read timestamp."""
    valid_frames = with_columns_evaluated_once(
        raw_frames, read_at=_parse_read_time()
    ).filter("read_at IS NOT NULL")
    return valid_frames.withColumns(
        {
            "sent_at": day_first_time("fecha_hora_envio_dato", fraction=True),
            "latitude": plain_number("localizacion_vehiculo.latitud"),
            "longitude": plain_number("localizacion_vehiculo.longitud"),
        }
    ).selectExpr(
        "tipo_trama AS frame_type",
        "id_vehiculo AS vehicle",
        "id_ruta AS route",
        "CAST(read_at AS date) AS day",
        "read_at",
        "sent_at",
        "latitude",
        "longitude",
        "codigo_evento AS event_code",
        "codigo_alarma AS alarm_code",
        "nivel_alarma AS alarm_level",
        "codigo_comportamiento_anomalo AS behaviour_code",
        "estimacion_ocupacion_abordo AS aboard",
        "estimacion_ocupacion_bajan AS alighting",
        "estimacion_ocupacion_suben AS boarding",
        "aceleracion_vehiculo AS acceleration",
        "velocidad_vehiculo AS speed",
        "estado_desgaste_frenos AS brake_pad",
        "nivel_restante_energia AS soc",
    )


def read_frames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and parse the ``telemetry_frames`` extract."""
    return parse_frames(read_table(spark, source_dir, "telemetry_frames"))


def transmission_delay() -> Column:
    """Return send time minus read time, both truncated to seconds. A bus clock error can make this negative."""
    return to_epoch_seconds("sent_at") - to_epoch_seconds("read_at")


def telemetry_staging(
    spark: SparkSession,
    frames_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Stage the raw frame files for a date range into one typed table, partitioned by read date.

    Frames without a valid read timestamp cannot be assigned to a partition, so they are quarantined
    unchanged in ``untimed_frames``. Returns the columns common to all frame types.
    """
    warehouse = Warehouse(spark, warehouse_dir, "telemetry_staging")
    with warehouse.logging_failure(STAGED_FRAMES.name):
        raw_frames = read_frame_files(
            spark, find_valid_frame_files(warehouse, frames_dir, start, end)
        )
    warehouse.replace_all(
        {
            STAGED_FRAMES: lambda: parse_frames(raw_frames),
            INVALID_TIMESTAMP_FRAMES: lambda: raw_frames.filter(
                _parse_read_time().isNull()
            ),
        }
    )
    return cast_to_schema(warehouse.read(STAGED_FRAMES), COMMON_COLUMNS)
