"""File completeness and referential integrity checks for source data."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    regexp_count,
    replace,
    substr,
    substring_index,
    when,
)

from fleetwatt.functions.rules import is_true
from fleetwatt.functions.text import digits
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.plans.fleet import get_buses, get_chargers
from fleetwatt.sources.responses import is_json, is_xml
from fleetwatt.sources.tables import read_table

# Telemetry frames identify a bus by this prefix followed by its number.
UNIT_PREFIX = "Z"

# A comma followed by a space is treated as free text (e.g. an error message), not as a delimiter.
_FIELD_SEPARATOR = r"[;\t]|,(?! )"


class ForeignKey(NamedTuple):
    """An extract column that references ``target``. ``key`` derives the join key that jobs use."""

    extract: str
    column: str
    target: str
    key: Callable[[Column], Column] = lambda value: value


def _parse_unit_number(unit: Column) -> Column:
    """Extract the bus number from a unit ID. The exact prefix is required because telemetry jobs match full IDs."""
    return when(unit.startswith(UNIT_PREFIX), substr(unit, lit(len(UNIT_PREFIX) + 1)))


FOREIGN_KEYS = (
    ForeignKey("telemetry_frames", "id_vehiculo", "bus", _parse_unit_number),
    ForeignKey(
        "bus_activity",
        "codigo_bus",
        "bus",
        lambda code: _parse_unit_number(replace(code, lit("-"))),
    ),
    ForeignKey("bus_activity", "conductor", "employee"),
    ForeignKey("trip_details", "vehiculo", "bus", digits),
    ForeignKey("fare_taps", "id_vehiculo", "bus"),
    ForeignKey("charge_transactions", "charge_box_name", "charger"),
    ForeignKey("charger_errors", "charge_box_alias", "charger"),
    ForeignKey("work_orders", "assetnum", "asset"),
    ForeignKey("work_orders", "parent", "work order"),
)


def _is_complete_delimited() -> Column:
    """Check that the body is delimited text, is not an error page, and ends with a newline or a complete row."""
    body = col("body")
    first_row_delimiters, last_row_delimiters = (
        regexp_count(substring_index(body, "\n", index), lit(_FIELD_SEPARATOR))
        for index in (1, -1)
    )
    is_last_row_complete = body.endswith("\n") | (
        last_row_delimiters >= greatest(first_row_delimiters, lit(1))
    )
    return (
        body.rlike(_FIELD_SEPARATOR) & ~body.rlike(r"\A\s*[<{]") & is_last_row_complete
    )


def _is_complete_html() -> Column:
    """Check that the body has a closing ``</html>`` tag and that its title is not an HTTP error status."""
    return col("body").rlike(r"(?i)</html\s*>") & ~col("body").rlike(
        r"(?i)<title>\s*(error )?[45]\d\d\b"
    )


def _is_complete_file() -> Column:
    extension = substring_index("file_path", ".", -1)
    # ZIP archives, including XLSX files, end with an end-of-central-directory (EOCD) record with this signature.
    has_zip_eocd = expr(
        "contains(substring(content, -least(length(content), 65557)), X'504B0506')"
    )
    return is_true(
        when(extension == "json", is_json())
        .when(extension == "xml", is_xml())
        .when(extension.isin("xlsx", "zip"), has_zip_eocd)
        .when(extension.isin("html", "htm"), _is_complete_html())
        .when(extension == "csv", _is_complete_delimited())
        .otherwise(col("body") != "")
    )


def summarize_downloads(files: DataFrame) -> DataFrame:
    """Return the file count, failure count and first failed path per feed and fetch date."""
    validated_files = files.select(
        "feed",
        "file_path",
        col("fetched_at").cast("date").alias("day"),
        _is_complete_file().alias("ok"),
    )
    return validated_files.groupBy("feed", "day").agg(
        count("*").alias("files"),
        expr("count_if(NOT ok) AS failed"),
        expr("min(IF(ok, NULL, file_path)) AS first_failed"),
    )


def check_referential_integrity(
    child_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Count all child rows and those whose foreign key is null, is orphaned or matches multiple parents.

    ``child_keys`` holds each raw ``value``, its row count (``rows``) and its derived join ``key``.
    ``parent_keys`` has one ``key`` per row. A non-null value with no derivable key counts as orphaned.
    """
    parent_counts = parent_keys.groupBy("key").agg(count("*").alias("matches"))
    return child_keys.join(parent_counts, "key", "left").selectExpr(
        "coalesce(sum(`rows`), 0) AS row_count",
        "coalesce(sum(`rows`) FILTER (WHERE value IS NULL), 0) AS missing",
        "coalesce(sum(`rows`) FILTER (WHERE value IS NOT NULL AND matches IS NULL), 0) AS dangling",
        "coalesce(sum(`rows`) FILTER (WHERE matches > 1), 0) AS ambiguous",
    )


def failed_downloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count landed files that are empty, truncated or error responses. Loads skip these, so they need refetching."""
    return summarize_downloads(read_table(spark, source_dir, "landed_files"))


def foreign_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many rows a join on each foreign key would drop or duplicate."""
    assets = read_table(spark, source_dir, "assets")
    keys_by_target = {
        "bus": get_buses(assets).select("vehicle"),
        "charger": get_chargers(assets).select("charger"),
        "asset": assets.select("assetnum"),
        "employee": read_table(spark, source_dir, "employees").select("cod_inte"),
        "work order": read_table(spark, source_dir, "work_orders").select("wonum"),
    }
    results = []
    for extract, column, target, key_fn in FOREIGN_KEYS:
        value_counts = (
            read_table(spark, source_dir, extract)
            .groupBy(column)
            .count()
            .toDF("value", "rows")
        )
        child_keys = value_counts.withColumn("key", key_fn(col("value")))
        label_cols = lit(f"{extract}.{column}").alias("link"), lit(target).alias(
            "target"
        )
        results.append(
            check_referential_integrity(
                child_keys, keys_by_target[target].toDF("key")
            ).select(*label_cols, "*")
        )
    return union_by_name(results)
