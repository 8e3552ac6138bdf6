"""Schema and helpers for fare files, which are named ``<yyyyMMdd>_<system>.csv``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, substring_index

from fleetwatt.operators.conform import column_types
from fleetwatt.sources.tables import SCHEMAS

TAP_COLUMNS = SCHEMAS["fare_taps"]


def with_file_metadata(raw_taps: DataFrame) -> DataFrame:
    """Add ``source_file`` to rows read from fare files.

    ``archivo`` and ``sistema`` are also derived from the file name, unless already populated, as they
    are in re-exported files.
    """
    return raw_taps.withColumns(
        {
            "archivo": coalesce("archivo", "file_name"),
            "sistema": coalesce(
                "sistema",
                substring_index(substring_index("file_name", "_", -1), ".csv", 1),
            ),
        }
    ).selectExpr(*column_types(TAP_COLUMNS), "file_name AS source_file")


def deduplicate_taps(taps: DataFrame) -> DataFrame:
    """Deduplicate on all columns, since card validators resend taps. ``copies`` holds each row's occurrence count."""
    return taps.groupBy(*taps.columns).agg(count("*").alias("copies"))
