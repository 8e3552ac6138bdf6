"""Parse the control room's free-text breakdown notes.

A typical note is ``No enciende / Ruta BN758 / Tabla 21 / Viaje 6 / Cra 96 con 36 / Op. 100464 /``,
but fields may be missing or spelled inconsistently.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower, regexp_replace

from fleetwatt.functions.rules import Rules, classify_by_rules
from fleetwatt.functions.text import first_digits, first_match, squish, strip_accents
from fleetwatt.plans.people.addresses import (
    COORDINATES,
    normalize_address,
    with_coordinates,
)
from fleetwatt.plans.quality.cases import BREAKDOWNS, CASE_COLUMNS, read_cases
from fleetwatt.session import materialize
from fleetwatt.warehouse import TableSpec, Warehouse

# Case-insensitive prefix pattern for each note field. The detail is the first field on a line.
NOTE_FIELD_PATTERNS = {
    "detail": r"(?<![^\r\n])",
    "route": "ruta",
    "duty": "tabla",
    "trip": "via",
    "address": "av|calle|carre|trans|tv|cll|cra",
    "driver": "op",
}

# Keywords for each fault category, including common misspellings.
FAULT_RULES: Rules = (
    ("rutero|ruterro|ruteo", "Rutero"),
    ("camara|camera", "Camaras"),
    ("timbre", "Timbres"),
    ("puerta", "Puertas"),
    ("vidrio", "Vidrios"),
)

BREAKDOWN_DETAILS = TableSpec(
    "breakdown_details",
    f"""{CASE_COLUMNS}, note string, detail string, route string, duty string, trip string, address string,
    driver string, fault string, place string, latitude double, longitude double""",
    day="occurred_at",
)
PENDING_BREAKDOWN_ADDRESSES = TableSpec("pending_breakdown_addresses", "address string")


def _part(prefix_pattern: str) -> Column:
    return squish(first_match("parts", rf"(?i)(?:{prefix_pattern})[^\r\n]+?(?=/)"))


def extract_details(cases: DataFrame, fault_rules: Rules = FAULT_RULES) -> DataFrame:
    """Parse each ``note`` into fields and classify its ``fault``, falling back to ``detail`` if no rule matches."""
    # Fields end with a slash. Strip the text after each line's last slash so matching stays linear-time on long notes.
    delimited_text = regexp_replace("plain", r"(?<![^/\r\n])[^/\r\n]++(?!/)", "")
    return (
        cases.withColumn("plain", strip_accents("note"))
        .withColumn("parts", delimited_text)
        .withColumns(
            {
                name: _part(prefix_pattern)
                for name, prefix_pattern in NOTE_FIELD_PATTERNS.items()
            }
        )
        .withColumn("driver", first_digits("driver"))
        .withColumn(
            "fault",
            classify_by_rules(lower("plain"), fault_rules, default=col("detail")),
        )
        .drop("plain", "parts")
    )


def breakdown_details(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store every breakdown case with the fault, route, duty, trip, address and driver parsed from its note.

    The stored table also includes address coordinates. Addresses without coordinates are written to
    ``pending_breakdown_addresses``.
    """
    warehouse = Warehouse(spark, warehouse_dir, "breakdown_details")
    with warehouse.load(BREAKDOWN_DETAILS) as table:
        details = extract_details(read_cases(spark, source_dir, BREAKDOWNS))
        normalized_details = materialize(
            details.withColumn("place", normalize_address("address"))
        )
        table.replace(
            with_coordinates(normalized_details, "place", warehouse.read(COORDINATES))
        )
    with warehouse.load(PENDING_BREAKDOWN_ADDRESSES) as pending_table:
        pending_table.replace(
            table.read()
            .filter("latitude IS NULL")
            .selectExpr("place AS address")
            .dropna()
            .distinct()
        )
    return table.read().select("case_id", *NOTE_FIELD_PATTERNS, "fault")
