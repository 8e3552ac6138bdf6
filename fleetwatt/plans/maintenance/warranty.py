"""Load warranty claims from Excel forms named ``<yyyyMMdd>_<n>_OT<work order>_form.xlsx``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, lit, replace, when

from fleetwatt.functions.numbers import plain_number
from fleetwatt.functions.text import first_digits, first_match
from fleetwatt.functions.times import compact_day, iso_day, from_excel_serial_date
from fleetwatt.plans.workbook_loads import WorkbookFeed, load_workbooks
from fleetwatt.sources.workbooks import get_cell
from fleetwatt.warehouse import TableSpec, Warehouse

FEED = WorkbookFeed("warranty", "Warranty Request")

# Cell reference for each form field.
FORM_CELLS = {
    "vehicle": "E7",
    "odometer": "C10",
    "date": "E10",
    "system": "C12",
    "fault": "A16",
    "request": "A18",
}

# Old forms are reused as templates, so a date more than this many days before the file date is considered stale.
FILING_DAYS = 5

WARRANTY_CLAIMS = TableSpec(
    "warranty_claims",
    """file_path string, claim_day date, vehicle string, work_order string, system string, odometer double,
    fault string, request string""",
    day="claim_day",
)


def read_claims(forms: DataFrame) -> DataFrame:
    """Parse one claim per form, falling back to the date in the file path if the form date is null or out of range."""
    fields_df = forms.select(
        "file_path",
        *(get_cell(cell_ref).alias(name) for name, cell_ref in FORM_CELLS.items()),
    ).withColumns(
        {
            "file_day": compact_day(first_match("file_path", "[0-9]{8}")),
            "form_day": coalesce(
                from_excel_serial_date("date.number"), iso_day("date.text")
            ),
        }
    )
    is_invalid_date = col("form_day").isNull() | ~datediff(
        "file_day", "form_day"
    ).between(0, FILING_DAYS)
    return fields_df.select(
        "file_path",
        when(is_invalid_date, col("file_day"))
        .otherwise(col("form_day"))
        .alias("claim_day"),
        first_digits(replace("vehicle.text", lit("-"))).alias("vehicle"),
        first_match("file_path", "(?<=_OT)[0-9]+").alias("work_order"),
        coalesce("odometer.number", plain_number("odometer.text")).alias("odometer"),
        *(col(name)["text"].alias(name) for name in ("system", "fault", "request")),
    )


def warranty_claims(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the warranty claims table from the submitted forms."""
    warehouse = Warehouse(spark, warehouse_dir, "warranty_claims")
    return load_workbooks(warehouse, source_dir, FEED, WARRANTY_CLAIMS, read_claims)
