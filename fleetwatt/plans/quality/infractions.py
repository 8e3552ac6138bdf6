"""Classify infractions into driver training categories."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from fleetwatt.functions.rules import Rules, decode, classify_by_rules
from fleetwatt.plans.quality.cases import INFRACTIONS, read_cases
from fleetwatt.warehouse import TableSpec, Warehouse

# Infraction codes that map directly to a category.
CODE_LABELS = {
    "I5006": "Aseo",
    "I5007": "Mantenimiento",
    "I5014": "Mantenimiento",
    "I5016": "Mantenimiento",
    "I5017": "Mantenimiento",
    "I8007": "Autorregulacion",
}

# Fallback for unmapped codes: case-sensitive patterns matched against the inspector's description.
TEXT_RULES: Rules = (
    ("sin validar pasaje", "Ingreso de forma irregular"),
    ("omite parada", "No cumplir con las paradas"),
    ("consume alimentos", "Consumir alimentos"),
    ("rutero|[Ii]nformador", "Rutero"),
    ("fumando", "Fumar en recorrido"),
)

INFRACTION_LABELS = TableSpec(
    "infraction_labels",
    "case_id bigint, code string, points int, label string, decided_by string, keyword string",
)


def label_infractions(
    cases: DataFrame,
    code_labels: Mapping[str, str] = CODE_LABELS,
    text_rules: Rules = TEXT_RULES,
) -> DataFrame:
    """Add ``label`` from the code, falling back to the first matching text rule. ``decided_by`` records the source."""
    return (
        cases.withColumn("by_code", decode("code", code_labels).cast("string"))
        .withColumn("label", coalesce("by_code", classify_by_rules("note", text_rules)))
        .withColumn(
            "decided_by", expr("nvl2(label, nvl2(by_code, 'code', 'text'), NULL)")
        )
        .drop("by_code")
    )


def infraction_labels(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    code_labels: Mapping[str, str] = CODE_LABELS,
    text_rules: Rules = TEXT_RULES,
    keywords: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild the table of infraction cases and their categories.

    ``keywords`` maps infraction codes to short names, which are stored with each case.
    """
    with Warehouse(spark, warehouse_dir).load(INFRACTION_LABELS) as table:
        labelled = label_infractions(
            read_cases(spark, source_dir, INFRACTIONS), code_labels, text_rules
        )
        table.replace(labelled.withColumn("keyword", decode("code", keywords or {})))
    return table.read().drop("keyword")
