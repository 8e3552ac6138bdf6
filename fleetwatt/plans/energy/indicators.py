"""Load the economic indicators used to index contracts and loans."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_date,
    posexplode,
    regexp_extract,
    trim,
    when,
)

from fleetwatt.functions.numbers import comma_decimal, plain_number
from fleetwatt.functions.times import compact_day, parse_spanish_month
from fleetwatt.operators.ordering import keep_first
from fleetwatt.operators.reshape import entries, union_by_name, attach_column_headers
from fleetwatt.plans.energy.prices import parse_published_day
from fleetwatt.plans.workbook_loads import WorkbookFeed, load_workbooks
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import Table, TableSpec, Warehouse

# Exchange rate, indexed unit of account, interbank rate and consumer price index.
CATEGORIES = ("TRM", "UVR", "IBR", "IPC")

# Labels of the month header row and the value row in the consumer price report.
REPORT_MONTH_LABEL = "Mes"
REPORT_VALUE_LABEL = "Total IPC"

# A report's file name starts with its pull date and the year it covers.
PRICE_REPORTS = WorkbookFeed("price_report", "Reporte")
_REPORT_NAME_PATTERN = r"/(\d{8})_(\d{4})[^/]*\z"

PRICE_SERIES = TableSpec(
    "price_report_series",
    "pulled_on date, label string, month date, value double",
    day="month",
)
MACRO_INDICATORS = TableSpec(
    "macro_indicators",
    "category string, day date, value double, loaded_on date",
    day="day",
)


class EmptySourceError(RuntimeError):
    """Raised when a source has no data, which indicates a failed download."""


def parse_indicators(market_series: DataFrame) -> DataFrame:
    """Parse the four indicators, dropping unparseable rows. Repeated pulls are not deduplicated."""
    return (
        market_series.filter(col("serie").isin(*CATEGORIES))
        .select(
            col("serie").alias("category"),
            parse_published_day().alias("day"),
            comma_decimal("valor").alias("value"),
            col("pulled_on").alias("loaded_on"),
        )
        .dropna()
    )


def _extract_monthly_cells(
    cells: DataFrame, keys: list[str], year: Column
) -> DataFrame:
    """Filter to report cells whose column header is a month name and add the parsed ``month``."""
    month = when(year > 0, make_date(year, parse_spanish_month("heading"), lit(1)))
    return (
        attach_column_headers(cells, keys, REPORT_MONTH_LABEL)
        .withColumn("month", month)
        .filter("month IS NOT NULL")
    )


def parse_price_index(report: DataFrame, year: int, loaded_on: date) -> DataFrame:
    """Parse the consumer price index from a wide report with a label column followed by one column per month."""
    label_col, *value_cols = (report[name].cast("string") for name in report.columns)
    cells = report.select(
        trim(label_col).alias("label"),
        posexplode(array(*value_cols)).alias("column", "text"),
    )
    monthly_cells = _extract_monthly_cells(cells, [], lit(year)).filter(
        col("label") == REPORT_VALUE_LABEL
    )
    return monthly_cells.select(
        lit("IPC").alias("category"),
        col("month").alias("day"),
        coalesce(plain_number("text"), comma_decimal("text")).alias("value"),
        lit(loaded_on).alias("loaded_on"),
    ).dropna()


def reported_series(reports: DataFrame) -> DataFrame:
    """Unpivot the numeric cells of workbooks read as forms into one row per pull, label and month."""
    row_window = Window.partitionBy("file_path", regexp_extract("name", r"\d+", 0))
    cells = (
        entries(reports, "cells", "file_path")
        .withColumn("column", regexp_extract("name", "[A-Z]+", 0))
        .withColumn(
            "label", F.max(when(col("column") == "A", trim("text"))).over(row_window)
        )
    )
    pulled_on, year = (
        regexp_extract("file_path", _REPORT_NAME_PATTERN, group) for group in (1, 2)
    )
    return (
        _extract_monthly_cells(cells, ["file_path"], year.try_cast("int"))
        .filter("number IS NOT NULL")
        .groupBy(compact_day(pulled_on).alias("pulled_on"), "label", "month")
        .agg(F.max("number").alias("value"))
    )


def _append_new_days(table: Table, indicators: DataFrame) -> None:
    keys = ["category", "day"]
    table.append_new_keys(
        keep_first(indicators, keys, ["loaded_on", -col("value")]), keys
    )


def price_report_series(
    spark: SparkSession, reports_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Unpivot workbook reports with one column per month into one time series per labelled row.

    Reports come from the ``price_report`` feed and are named ``<yyyyMMdd>_<year>.xlsx``. New months of
    the consumer price index are also appended to ``macro_indicators``, where revisions are ignored.
    """
    warehouse = Warehouse(spark, warehouse_dir, "price_report_series")
    series = load_workbooks(
        warehouse, reports_dir, PRICE_REPORTS, PRICE_SERIES, reported_series
    )
    with warehouse.load(MACRO_INDICATORS) as table:
        price_index = series.filter(
            col("label") == REPORT_VALUE_LABEL
        ).withColumnRenamed("pulled_on", "loaded_on")
        _append_new_days(
            table,
            price_index.selectExpr(
                "'IPC' AS category", "month AS day", "value", "loaded_on"
            ),
        )
    return series


def macro_indicators_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    price_report: DataFrame | None = None,
    report_year: int | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Append indicator values for days not yet stored. Late-arriving values fill gaps; revisions are ignored.

    The price index can also be supplied as a ``price_report`` for ``report_year``, which defaults to the
    year of ``as_of``. Nothing is written if any of the four indicators has no values.
    """
    with Warehouse(spark, warehouse_dir, "macro_indicators_load").load(
        MACRO_INDICATORS
    ) as table:
        indicators = parse_indicators(read_table(spark, source_dir, "market_series"))
        if price_report is not None:
            indicators = union_by_name(
                [
                    indicators,
                    parse_price_index(price_report, report_year or as_of.year, as_of),
                ]
            )
        present = {
            category
            for (category,) in indicators.select("category").distinct().collect()
        }
        if missing := [category for category in CATEGORIES if category not in present]:
            raise EmptySourceError(f"No values for {', '.join(missing)}")
        _append_new_days(table, indicators)
    return table.read()
