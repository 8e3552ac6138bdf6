"""Laboratory results for oil samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, regexp_extract, trim

from fleetwatt.functions.rules import decode
from fleetwatt.functions.text import pascal_case
from fleetwatt.functions.times import from_excel_serial_date
from fleetwatt.operators.reshape import entries
from fleetwatt.plans.workbook_loads import WorkbookFeed, load_workbooks
from fleetwatt.sources.workbooks import get_cell
from fleetwatt.warehouse import TableSpec, Warehouse

FEED = WorkbookFeed("oil", "Muestras", header_row=1)

# Sample metadata headers. Every other column is an analyte.
SAMPLE, PLATE, SAMPLED_ON = SAMPLE_HEADERS = (
    "Id Muestra",
    "Componente",
    "Fecha Muestreo",
)

# Chemical symbols by category: wear, contaminant or additive. All other analytes are oil properties.
ELEMENTS = {
    "Desgaste": ("AG", "AL", "CD", "CR", "CU", "FE", "MO", "NI", "PB", "SN", "TI"),
    "Contaminante": ("K", "NA", "SI"),
    "Aditivo": ("B", "BA", "CA", "MG", "P", "ZN"),
}
OIL_PROPERTY = "Lubricante"

# Numeric encoding of the laboratory's binary test results.
DETECTION = {"NotDetected": 0.0, "Detected": 1.0, "Detectado": 1.0}

OIL_ANALYSIS = TableSpec(
    "oil_analysis",
    "sample string, plate string, sampled_on date, analyte string, category string, value double",
    day="sampled_on",
)


def analyte_results(samples: DataFrame) -> DataFrame:
    """Unpivot each workbook's analyte columns into one row per sample and analyte, including empty cells."""
    parsed_samples = samples.select(
        get_cell(SAMPLE)["text"].alias("sample"),
        get_cell(PLATE)["text"].alias("plate"),
        get_cell(SAMPLED_ON)["number"].alias("day_number"),
        "cells",
    )
    category_by_symbol = {
        symbol: category for category, symbols in ELEMENTS.items() for symbol in symbols
    }
    return (
        entries(parsed_samples, "cells", "sample", "plate", "day_number")
        .filter(~trim("name").isin(*SAMPLE_HEADERS))
        .withColumn("symbol", regexp_extract("name", r"\(([^()]*)\)", 1))
        .withColumns(
            {
                "sampled_on": from_excel_serial_date("day_number"),
                "analyte": pascal_case("name"),
                "category": decode("symbol", category_by_symbol, OIL_PROPERTY),
                "value": coalesce("number", decode("text", DETECTION)),
            }
        )
    )


def oil_analysis(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the oil results as one row per sample and analyte. Analyte columns may vary between workbooks."""
    warehouse = Warehouse(spark, warehouse_dir, "oil_analysis")
    return load_workbooks(warehouse, source_dir, FEED, OIL_ANALYSIS, analyte_results)
