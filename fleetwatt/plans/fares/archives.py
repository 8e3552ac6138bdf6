"""Ingestion of the transit authority's daily ZIP archives of fare files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, explode

from fleetwatt.functions.numbers import exact_sum
from fleetwatt.functions.text import first_digits, null_if
from fleetwatt.plans.fares.taps import TAP_COLUMNS
from fleetwatt.sources.archives import list_csv_members, read_zipped_csv
from fleetwatt.sources.files import list_files
from fleetwatt.sources.responses import links, read_feed
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse
from fleetwatt.warehouse.ledger import FileLedger
from fleetwatt.warehouse.rejects import record_rejected_files

ARCHIVED_TAPS = TableSpec(
    "archived_taps",
    f"archive string, archive_day date, {TAP_COLUMNS}",
    day="archive_day",
    by_day=True,
    gather=False,
)


def find_pending_links(
    pages: DataFrame, taps: DataFrame, suffix: str = ".zip"
) -> DataFrame:
    """Return the archive links on each system's download pages for dates on which it has no loaded taps."""
    available_links = (
        pages.select(
            col("site").alias("system"), explode(links(col("body"))).alias("href")
        )
        .filter(col("href").endswith(suffix))
        .distinct()
        .withColumn("file_date", first_digits("href"))
        .dropna()
    )
    files = taps.selectExpr("sistema AS system", "archivo").distinct()
    loaded_files = files.withColumn("file_date", first_digits("archivo"))
    return available_links.join(
        loaded_files, ["system", "file_date"], "left_anti"
    ).select("system", "href", "file_date")


def compute_file_totals(taps: DataFrame) -> DataFrame:
    """Compute the tap count, total fares, first and last tap times and distinct stop count per ingested file."""
    return taps.groupBy(col("archivo").alias("file_name"), "archive_day").agg(
        count("*").alias("taps"),
        exact_sum("valor").alias("fares"),
        F.min("fecha_transaccion").alias("first_tap"),
        F.max("fecha_transaccion").alias("last_tap"),
        count_distinct(null_if("estacion_parada", "")).alias("stops"),
    )


def pending_archive_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the fare archives linked from the saved download pages that have not been loaded yet."""
    return find_pending_links(
        read_feed(spark, source_dir, "listing"),
        read_table(spark, source_dir, "fare_taps"),
    )


def zipped_taps_ingest(
    spark: SparkSession, archives_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest new archives into a typed table partitioned by archive day, and return totals for every file in it.

    A late-arriving volume is appended to its archive's rows. Downloads that are truncated or contain no CSV
    file are recorded in ``fare_archives_rejected_files`` and retried on the next run.
    """
    warehouse = Warehouse(spark, warehouse_dir, "zipped_taps_ingest")
    with warehouse.load(ARCHIVED_TAPS) as table:
        ledger = FileLedger(warehouse, table, archives_dir)
        paths = ledger.unloaded(list_files(spark, archives_dir, ".zip"))
        members = list_csv_members(spark, paths)
        valid_paths = {row.path for row in members.select("path").distinct().collect()}
        taps = read_zipped_csv(members, TAP_COLUMNS).withColumn(
            "archivo", coalesce("archivo", "member")
        )
        ledger.append(sorted(valid_paths), taps)
    record_rejected_files(
        warehouse,
        "fare_archives",
        [path for path in paths if path not in valid_paths],
        "empty or unreadable",
    )
    return compute_file_totals(table.read())
