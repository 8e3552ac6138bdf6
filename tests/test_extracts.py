"""Tests for plain table loads and database copies. All personal names are fictitious."""

import pytest

from fleetwatt.operators.conform import column_types
from fleetwatt.plans.extracts import plain
from fleetwatt.sources.tables import literal_table
from tests.inputs import at, day
from tests.support import assert_rows


@pytest.mark.parametrize("load", plain.LOAD_SPECS.values(), ids=plain.LOAD_SPECS)
def test_load_spec_references_only_declared_columns(spark, load):
    referenced = {
        *load.renames.values(),
        *load.tidy,
        *load.required,
        *load.unique_by,
        load.dated_by,
    } - {None}
    assert referenced <= set(column_types(load.columns))


@pytest.mark.parametrize("load", plain.LOAD_SPECS.values(), ids=plain.LOAD_SPECS)
def test_load_spec_handles_unparseable_values(spark, load):
    headers = {
        *load.renames,
        *(
            name
            for name in column_types(load.columns)
            if name not in load.renames.values()
        ),
    }
    source_df = spark.range(1).selectExpr(
        *(f"'n/a 7' AS `{header}`" for header in headers)
    )
    (row,) = load.apply(source_df, day("2024-04-02")).collect()
    assert set(row.asDict()) == set(column_types(load.spec_for(source_df).columns))


def test_sources_are_renamed_normalized_cast_and_timestamped(spark, warehouse):
    hours_rows = [
        ("1/03/2024", "OLD 77", " ana  pérez", "7.5"),
        ("45353", None, None, "n/a"),
        ("soon", "8", None, None),
    ]
    code_rows = [(1, "sick leave ", 2.5), (1, "SICK LEAVE", 3.0)]
    sources = {
        "working_hours": spark.createDataFrame(
            hours_rows, ["Fecha", "Identificación", "Nombre", "Diurnas"]
        ),
        "absence_codes": literal_table(
            spark, "COD_CONC int, NOM_CONC string, `2nd Rate` double", code_rows
        ),
    }
    for _ in range(2):
        summary_df = plain.plain_table_loads(
            spark, sources, warehouse.root, as_of=day("2024-04-02")
        )
        assert_rows(
            summary_df,
            [("working_hours", 3, day("2024-03-02")), ("absence_codes", 1, None)],
        )
    stored_df = warehouse.read("working_hours").select(
        "date_key", "person", "name", "day_hours"
    )
    assert_rows(
        stored_df,
        [
            (20240301, 77, "Ana Pérez", 7.5),
            (20240302, None, None, None),
            (None, 8, None, None),
        ],
    )
    assert_rows(
        warehouse.read("absence_codes"), [(1, "Sick Leave", at("2024-04-02"), 2.5)]
    )
