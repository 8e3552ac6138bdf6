"""Tests for warehouse load modes, the run log and the shared checkpoint directory."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from fleetwatt import storage
from fleetwatt.session import CHECKPOINT_SETTING, materialize, scratch
from fleetwatt.sources.tables import literal_table
from fleetwatt.warehouse import LoadsFailed, TableSpec
from tests.inputs import day
from tests.support import assert_rows

UNPARTITIONED_SPEC = TableSpec("plain", "day date, n int", day="day")
PARTITIONED_SPEC = TableSpec("daily", "day date, n int", day="day", by_day=True)
FIRST, SECOND, THIRD = (day(f"2024-03-0{day_num}") for day_num in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *values: literal_table(spark, UNPARTITIONED_SPEC.columns, values)


def test_failed_load_preserves_existing_rows_and_is_logged(spark, warehouse, rows):
    with warehouse.load(UNPARTITIONED_SPEC) as table:
        table.replace(rows((FIRST, 1), (SECOND, 2)))
    failing_df = spark.range(8).selectExpr(
        "current_date() AS day", "IF(id = 7, raise_error('disk full'), id) AS n"
    )
    with pytest.raises(Exception, match="disk full"), warehouse.load(
        UNPARTITIONED_SPEC
    ) as table:
        table.replace(failing_df)
    assert_rows(warehouse.read("plain"), [(FIRST, 1), (SECOND, 2)])
    log_df = warehouse.run_log().select(
        "row_count", "max_day", col("error").contains("disk full")
    )
    assert_rows(
        log_df.filter("logged_at IS NOT NULL"), [(2, SECOND, None), (None, None, True)]
    )


def test_replacing_table_from_itself_preserves_reader_snapshot(warehouse, rows):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.replace(rows((FIRST, 1)))
    snapshot_df = table.read()
    old_folders = table.folders()
    table.replace(snapshot_df.withColumn("n", col("n") + 1))
    assert_rows(snapshot_df, [(FIRST, 1)])
    assert_rows(table.read(), [(FIRST, 2)])
    assert table.superseded() == old_folders


def test_keyed_loads_do_not_duplicate_keys_including_null(warehouse, rows):
    for value in (1, 2):
        warehouse.table(UNPARTITIONED_SPEC).append_new_keys(
            rows((FIRST, value), (None, value)), ["day"]
        )
    warehouse.table(UNPARTITIONED_SPEC).upsert(rows((FIRST, 3), (SECOND, 3)), ["day"])
    assert_rows(
        warehouse.read(UNPARTITIONED_SPEC), [(FIRST, 3), (SECOND, 3), (None, 1)]
    )


def test_existing_partitions_are_preserved_unless_cleared(warehouse, rows):
    warehouse.table(PARTITIONED_SPEC).append_new_days(
        rows((FIRST, 1), (SECOND, 1), (None, 1))
    )
    warehouse.table(PARTITIONED_SPEC).append_new_days(
        rows((FIRST, 2), (THIRD, 2), (None, 2))
    )
    assert_rows(
        warehouse.read(PARTITIONED_SPEC),
        [(FIRST, 1), (SECOND, 1), (None, 1), (THIRD, 2)],
    )
    warehouse.table(PARTITIONED_SPEC).restate(
        rows((FIRST, 3), (THIRD, 3)), clear=lambda date: date >= SECOND
    )
    assert_rows(warehouse.read(PARTITIONED_SPEC), [(FIRST, 1), (None, 1), (THIRD, 3)])
    assert warehouse.table(PARTITIONED_SPEC).days() == {FIRST, THIRD, None}


def test_compaction_merges_all_appends_into_one_file(warehouse, rows):
    for i in range(9):
        warehouse.table(UNPARTITIONED_SPEC).append(rows((FIRST, i)))
    warehouse.table(UNPARTITIONED_SPEC).compact()
    assert len(warehouse.read(UNPARTITIONED_SPEC).inputFiles()) == 1
    assert_rows(warehouse.read(UNPARTITIONED_SPEC), [(FIRST, i) for i in range(9)])


def test_concurrent_write_is_rejected(warehouse, rows):
    first_writer = warehouse.table(UNPARTITIONED_SPEC)
    second_writer = warehouse.table(UNPARTITIONED_SPEC)
    first_writer.append(rows((FIRST, 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(rows((FIRST, 2)))
    assert_rows(warehouse.read(UNPARTITIONED_SPEC), [(FIRST, 1)])


def test_replace_all_continues_after_failed_load(spark, warehouse, rows):
    with pytest.raises(LoadsFailed, match="plain"):
        warehouse.replace_all(
            {
                UNPARTITIONED_SPEC: lambda: spark.range(1),
                PARTITIONED_SPEC: lambda: rows((FIRST, 1)),
            }
        )
    assert warehouse.table_names() == ["daily"]
    assert_rows(
        warehouse.run_log().selectExpr("table_name", "error IS NULL"),
        [("plain", False), ("daily", True)],
    )


def test_exports_never_overwrite(warehouse, rows):
    folders = [
        warehouse.export_csv("copy", rows((FIRST, value)).coalesce(1))
        for value in (1, 2)
    ]
    csv_contents = [
        next(Path(folder).glob("*.csv")).read_text() for folder in sorted(folders)
    ]
    assert csv_contents == ["day,n\n2024-03-01,1\n", "day,n\n2024-03-01,2\n"]


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_deletes_only_its_own_files_on_exit(spark):
    with scratch(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        materialized_df = materialize(temp_df)
        temp_files = temp_df.inputFiles()
    assert temp_files and not any(storage.exists(spark, file) for file in temp_files)
    assert materialized_df.count() == 3


def test_upsert_rewrites_only_folders_with_matching_keys(spark, warehouse):
    table = warehouse.table(TableSpec("keyed", "id long, version int"))
    for start_id in (0, 10, 20):
        table.append(
            spark.range(start_id, start_id + 10).selectExpr(
                "nullif(id, 15) AS id", "1 AS version"
            )
        )
    oldest_folder, _, newest_folder = table.folders()
    table.upsert(
        spark.sql("SELECT explode(array(NULL, 12, 99)) AS id, 2 AS version"), ["id"]
    )
    assert (table.folders()[:2], table.rows_written) == (
        [oldest_folder, newest_folder],
        30 + 11,
    )
    assert_rows(
        table.read(),
        [
            (None, 2),
            (12, 2),
            (99, 2),
            *((n, 1) for n in range(30) if n not in (12, 15)),
        ],
    )
