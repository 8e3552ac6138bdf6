"""Load the tire workshop feeds: repairs, scrapped tires and wheel alignments."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetwatt.functions.text import null_if, title_case
from fleetwatt.operators.conform import cast_to_schema, snake_case
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.plans.extracts.plain import LoadSpec
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.sources.files import list_files
from fleetwatt.sources.pages import read_json_pages
from fleetwatt.warehouse import Warehouse

RECORDS_FIELD = "items"

# Source field to target column mappings for each feed.
_COMMON_FIELDS = {"Nro. Soporte": "order_no", "Placa": "plate"}
FIELDS = {
    "repairs": _COMMON_FIELDS | {"Fecha Trabajo": "day", "Precio": "cost"},
    "scrap": _COMMON_FIELDS
    | {"Fecha de Desecho": "day", "causa": "cause", "motivo": "reason"},
    "alignments": _COMMON_FIELDS
    | {
        "Fecha de Trabajo": "day",
        "Medicion": "odometer",
        "Fecha Proximo Trabajo": "next_on",
    },
}

_RESULT_COLUMNS = """feed string, order_no bigint, plate string, day date, date_key int, cost double, cause string,
    reason string, odometer double, next_on date"""


def _build_load_spec(
    feed: str, table_name: str, extra_schema: str, **options
) -> LoadSpec:
    renames = {snake_case(field): column for field, column in FIELDS[feed].items()}
    return LoadSpec(
        table_name,
        f"order_no bigint, plate string, day date, {extra_schema}",
        renames,
        **options,
    )


# A price of 0 means that no price was entered.
LOADS = {
    "repairs": _build_load_spec(
        "repairs",
        "tire_repairs",
        "cost double",
        tidy={"cost": lambda text: null_if(text.try_cast("double"), 0)},
        dated_by="day",
    ),
    "scrap": _build_load_spec(
        "scrap",
        "scrapped_tires",
        "cause string, reason string",
        tidy={"cause": title_case, "reason": title_case},
        dated_by="day",
    ),
    "alignments": _build_load_spec(
        "alignments", "wheel_alignments", "odometer double, next_on date"
    ),
}


def read_workshop_feed(
    spark: SparkSession, pages_dir: str, feed: str, as_of: date
) -> DataFrame:
    """Read all pages of a feed and conform the records to its declared schema. Missing fields are null.

    A malformed page raises an error. So does a folder with no pages, since an empty feed still sends an empty list.
    """
    feed_dir = f"{pages_dir}/{feed}"
    fields = [f"`{field}`" for field in FIELDS[feed]]
    if not (paths := list_files(spark, feed_dir, ".json")):
        raise FileNotFoundError(f"No pages in {feed_dir}")
    pages = read_json_pages(
        spark,
        feed_dir,
        paths,
        ", ".join(f"{field} string" for field in fields),
        RECORDS_FIELD,
    )
    return LOADS[feed].apply(pages.complete().select(*fields), as_of)


def tire_workshop_load(
    spark: SparkSession,
    pages_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Reload tire repairs, scrapped tires and wheel alignments from their JSON pages, and return their union.

    Pages are read from the ``repairs``, ``scrap`` and ``alignments`` folders. If a feed fails, even on a single
    malformed page, the failure is logged and its existing rows are kept; the other feeds are still loaded.
    """
    warehouse = Warehouse(spark, warehouse_dir, "tire_workshop_load")
    readers = {
        load.spec: partial(read_workshop_feed, spark, pages_dir, feed, as_of)
        for feed, load in LOADS.items()
    }
    warehouse.replace_all(readers, raise_failures=False)
    stored_dfs = (
        warehouse.read(load.spec).withColumn("feed", lit(feed))
        for feed, load in LOADS.items()
    )
    return cast_to_schema(union_by_name(stored_dfs), _RESULT_COLUMNS)
