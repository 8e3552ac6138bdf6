"""Compare the parallel prefix scan with Spark window functions on skewed data where one key has half the rows."""

import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lag, last, lead, lit, struct

from fleetwatt.operators.scan import (
    RunningMax,
    NearestNonNull,
    OrderedScan,
    Total,
    forward_fill,
    mark_changes,
    next_row,
    row_number,
    running_sum,
)
from fleetwatt.plans.telemetry.frames import parse_frames
from fleetwatt.plans.telemetry.trace import aggregate_charge_by_route, build_state_trace
from tests.inputs import day, make_extract_df, frame
from tests.support import (
    assert_rows,
    get_max_partition_share,
    lose_shuffle_output,
    explain_plan,
    make_shuffle_session,
)


def cumulative_window():
    return (
        Window.partitionBy("k")
        .orderBy("t", "id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with null keys and times, tied times, a column null across whole partitions, and long label runs."""
    return (
        make_shuffle_session(spark)
        .range(0, 20_000, numPartitions=3)
        .selectExpr(
            "id",
            "IF(id % 2 = 0, 'hot', IF(id % 3 = 0, NULL, string(id % 50))) AS k",
            "nullif(pmod(hash(id), 900), 0) AS t",
            "nullif(pmod(hash(id, 1), 7), 0) AS x",
            "IF(id % 2500 = 0, id, NULL) AS rare",
            "nullif(pmod(hash(id), 900) DIV 70 % 3, 0) AS label",
        )
    )


def test_running_sum_distributes_hot_key_and_survives_executor_loss(spark, rows):
    result_df = running_sum(
        rows, ["k"], ["t", "id"], {"total": "x", "rare_total": col("rare") * 2}
    )
    expected_df = rows.select(
        "*",
        F.sum("x").over(cumulative_window()),
        F.sum(col("rare") * 2).over(cumulative_window()),
    )
    for _ in range(2):
        assert_rows(result_df, expected_df.collect())
        lose_shuffle_output(spark)
    assert get_max_partition_share(expected_df.filter(expected_df[-2] > 0)) > 0.5
    assert get_max_partition_share(result_df.filter("total > 0")) < 0.3


def test_forward_fill_propagates_across_all_null_partitions(rows):
    expected_df = rows.withColumns(
        {name: last(name, True).over(cumulative_window()) for name in ("x", "rare")}
    )
    assert_rows(
        forward_fill(rows, ["k"], ["t", "id"], ["x", "rare"]), expected_df.collect()
    )


def test_running_max_propagates_across_hot_key_partitions(rows):
    steps = {"top": RunningMax("rare"), "before": RunningMax("id", exclusive=True)}
    result_df = OrderedScan.over(rows, ["k"], ["t", "id"]).running(steps).rows()
    preceding_window = cumulative_window().rowsBetween(Window.unboundedPreceding, -1)
    assert_rows(
        result_df,
        rows.select(
            "*",
            F.max("rare").over(cumulative_window()),
            F.max("id").over(preceding_window),
        ).collect(),
    )
    assert get_max_partition_share(result_df.filter("before > 0")) < 0.3


def test_changes_are_marked_and_runs_continue_across_partitions(rows):
    window = Window.partitionBy("k").orderBy("t", "id")
    changed = (F.row_number().over(window) == 1) | ~col("label").eqNullSafe(
        lag("label").over(window)
    )
    expected_df = rows.withColumn("changed", changed).withColumn(
        "run", count_if("changed").over(cumulative_window())
    )
    assert_rows(
        mark_changes(rows, ["k"], ["t", "id"], ["label"], "changed", "run"),
        expected_df.collect(),
    )


def test_backward_steps_cross_partitions_and_share_shuffle_with_forward_steps(rows):
    desc_window = Window.partitionBy("k").orderBy(desc("t"), desc("id"))
    next_label = lead(struct("label")).over(Window.partitionBy("k").orderBy("t", "id"))
    expected_cols = (
        F.sum("x").over(desc_window),
        last("rare", True).over(desc_window),
        next_label,
        F.sum("x").over(cumulative_window()),
    )
    steps = {
        "left": Total("x", backward=True),
        "next": NearestNonNull("rare", backward=True),
        "after": next_row("label"),
    }
    result_df = (
        OrderedScan.over(rows, ["k"], ["t", "id"])
        .running(steps | {"total": Total("x")})
        .rows()
    )
    assert (
        explain_plan(result_df).count("hashpartitioning"),
        explain_plan(result_df).count(") Sort"),
    ) == (1, 2)
    assert_rows(result_df, rows.select("*", *expected_cols).collect())
    assert get_max_partition_share(result_df.filter("left > 0")) < 0.3


def test_row_number_distributes_identical_unkeyed_rows_in_one_shuffle(rows):
    scan = OrderedScan.over(rows.select(lit(1).alias("same")), [], ["same"]).running(
        {"n": row_number()}
    )
    result_df = scan.running(
        {
            "before": Total("n", exclusive=True),
            "last": NearestNonNull("n", exclusive=True),
        }
    ).rows()
    assert_rows(
        result_df,
        [(1, n, n * (n - 1) // 2 or None, n - 1 or None) for n in range(1, 20_001)],
    )
    assert get_max_partition_share(result_df.filter("n > 0")) < 0.3
    assert (
        explain_plan(result_df).count("hashpartitioning"),
        explain_plan(result_df).count(") Sort"),
    ) == (1, 1)


def test_planning_stays_fast_with_thousands_of_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8000")
    start_time = time.monotonic()
    result_df = running_sum(session.range(1000), [], ["id"], {"total": "id"})
    assert_rows(result_df, [(n, n * (n + 1) // 2) for n in range(1000)])
    assert time.monotonic() - start_time < 120


def test_running_sum_handles_empty_input(rows):
    assert (
        running_sum(rows.filter("id < 0"), ["k"], ["t"], {"total": "x"}).collect() == []
    )


def test_trace_sums_only_soc_drops_and_counts_every_route_change(spark):
    readings = [
        (None, None),
        (None, 80.0),
        ("A", None),
        ("A", 70.5),
        (None, 90.0),
        ("a", 89.0),
    ]
    frames = [
        frame(
            "P60",
            f"2024-03-0{day_num} 08:00",
            id_ruta=route,
            nivel_restante_energia=soc,
        )
        for day_num, (route, soc) in enumerate(readings, start=1)
    ]
    frames += [
        frames[-1],
        frame("P60", None),
        frame("P60", "2024-03-01 08:00", vehicle=None),
    ]
    trace_df = build_state_trace(
        parse_frames(make_extract_df(spark, "telemetry_frames", frames))
    )
    expected = [
        (1, None, 0.0, True, 1),
        (2, 80.0, 0.0, False, 1),
        (3, 80.0, 0.0, True, 2),
        (4, 70.5, 9.5, False, 2),
    ]
    expected += [
        (5, 90.0, 9.5, True, 3),
        (6, 89.0, 10.5, True, 4),
        (7, 89.0, 10.5, False, 4),
    ]
    assert_rows(
        trace_df.select("seq", "soc", "soc_used", "route_changed", "route_run"),
        expected,
    )


def test_soc_drop_is_prorated_by_time_on_each_route(spark):
    readings = [
        ("07:00", "A", None),
        ("08:00", "A", 80.0),
        ("08:15", "B", None),
        ("08:45", None, None),
    ]
    readings += [
        ("09:00", "B", 72.0),
        ("09:30", "B", 72.0),
        ("10:00", "C", 90.0),
        ("11:01", "C", 50.0),
    ]
    frames = [
        frame("P60", f"2024-03-01 {hhmm}", id_ruta=route, nivel_restante_energia=soc)
        for hhmm, route, soc in readings
    ]
    usage_df = aggregate_charge_by_route(
        parse_frames(make_extract_df(spark, "telemetry_frames", frames * 2))
    )
    expected = [("A", 0.25, 2.0, 8.0), ("B", 1.0, 4.0, 4.0), (None, 0.25, 2.0, 8.0)]
    assert_rows(
        usage_df,
        [(route, day("2024-03-01"), 1, *metrics) for route, *metrics in expected],
    )
