"""Check table operators against brute-force results on random rows with a hot key, ties and nulls."""

import random
import statistics
from datetime import timedelta
from itertools import groupby

import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, to_date

from fleetwatt.operators import (
    apply,
    conform,
    hierarchy,
    increments,
    ordering,
    reshape,
    robust,
    sessions,
    temporal,
)
from fleetwatt.operators.skew import salted_join
from fleetwatt.sources.tables import literal_table
from tests.inputs import at, day
from tests.support import (
    assert_rows,
    get_max_partition_share,
    lose_shuffle_output,
    make_shuffle_session,
)

START = at("2024-03-01")


def make_timestamped_rows(
    seed: int, count: int, step_seconds: float, num_steps: int
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.choice("aaaabc"),
            START + timedelta(seconds=step_seconds * rng.randrange(num_steps)),
            row_id,
        )
        for row_id in range(count)
    ]


def table(spark, schema, rows):
    return literal_table(spark, schema, rows).repartition(3)


@pytest.mark.parametrize(
    ("same_day", "how", "slot_seconds"),
    [(True, "left", 1800), (False, "left", 86400), (False, "inner", 7000)],
)
def test_asof_join(spark, same_day, how, slot_seconds):
    events = [
        *make_timestamped_rows(1, 300, 3 * 3600, 160),
        (None, START, -1),
        ("a", None, -2),
        ("z", START, -3),
    ]
    states = [
        (key, time, row_id if row_id % 3 else None)
        for key, time, row_id in make_timestamped_rows(2, 40, 6 * 3600, 60)
    ]
    expected = []
    for key, time, row_id in events:
        prior_states = [
            (t, v is not None, v)
            for k, t, v in states
            if k == key and time and t <= time
        ]
        prior_states = [
            state
            for state in prior_states
            if not same_day or state[0].date() == time.date()
        ]
        if prior_states or how == "left":
            expected.append(
                (key, time, row_id, max(prior_states)[2] if prior_states else None)
            )
    joined = temporal.asof_join(
        table(spark, "k string, t timestamp_ntz, n int", events),
        table(
            spark,
            "k string, since timestamp_ntz, v int",
            [*states, (None, START, 1), ("a", None, 1)],
        ),
        ["k"],
        "t",
        "since",
        ["v"],
        how=how,
        same_day=same_day,
        slot_seconds=slot_seconds,
    )
    assert_rows(joined, expected)


def test_interval_join_is_inclusive_and_matches_all_overlapping_intervals(spark):
    points = make_timestamped_rows(3, 100, 900, 200)
    intervals = [
        (key, time, time + timedelta(minutes=15 * (n - 3)))
        for key, time, n in make_timestamped_rows(4, 20, 900, 200)
    ]
    joined = temporal.interval_join(
        table(spark, "k string, t timestamp_ntz, n int", points),
        table(spark, "k string, first timestamp_ntz, last timestamp_ntz", intervals),
        ["k"],
        "t",
        "first",
        "last",
    )
    assert_rows(
        joined,
        [
            (*p, start, end)
            for p in points
            for key, start, end in intervals
            if key == p[0] and start <= p[1] <= end
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_duplicates_and_null_keys_from_one_partition(
    spark, how
):
    session = make_shuffle_session(spark)
    left = session.range(0, 9000, 1, 1).selectExpr(
        "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN int(id) END AS k"
    )
    right = session.range(0, 9000, 2).selectExpr("id AS k", "explode(array(1, 2)) AS v")
    joined = salted_join(left, right, ["k"], how)
    assert_rows(joined, left.join(right, "k", how).collect())
    assert (
        get_max_partition_share(joined)
        < 0.33
        < get_max_partition_share(left.join(right, "k", how))
    )


def test_salted_join_survives_lost_shuffle_output(spark):
    session = make_shuffle_session(spark)
    left = session.range(0, 6000, 1, 1).selectExpr("IF(id % 2 = 0, 8, id) AS k", "id")
    joined = salted_join(
        left, session.range(6000).selectExpr("id AS k", "-id AS v"), ["k"], "inner"
    )
    with_partition_id = joined.withColumn("task", spark_partition_id())
    rows_before_loss = with_partition_id.collect()
    lose_shuffle_output(spark)
    assert len(rows_before_loss) == 6000
    assert len({row.task for row in rows_before_loss if row.k == 8}) > 4
    assert_rows(with_partition_id, rows_before_loss)


def test_salting_is_independent_of_input_row_order(spark):
    session = make_shuffle_session(spark)
    right = session.range(10).selectExpr("id AS k")
    partition_assignments = [
        salted_join(ids.selectExpr("8L AS k", "id % 50 AS v"), right, ["k"], "inner")
        .withColumn("task", spark_partition_id())
        .collect()
        for ids in (session.range(0, 2000, 1, 1), session.range(1999, -1, -1, 1))
    ]
    assert_rows(*partition_assignments)


def test_asof_join_avoids_row_explosion_on_mistyped_years(spark):
    outlier_states_sql = "stack(2, TIMESTAMP_NTZ '0024-03-01', 1, TIMESTAMP_NTZ '9024-03-01', 2) AS (s, v)"
    states = spark.range(500).selectExpr("id AS k", outlier_states_sql)
    events = spark.range(500).selectExpr("id AS k", "TIMESTAMP_NTZ '2024-03-01' AS t")
    joined = temporal.asof_join(events, states, ["k"], "t", "s", ["v"], same_day=False)
    assert_rows(joined.groupBy("v").count(), [(1, 500)])


def test_interval_join_distributes_hot_time_bucket_from_one_partition(spark):
    session = make_shuffle_session(spark)
    timestamp_sql = "TIMESTAMP_NTZ '2024-03-01 08:00'"
    points = session.range(0, 6000, 1, 1).selectExpr(
        "IF(id % 2 = 0, 8, id) AS k", f"{timestamp_sql} AS t"
    )
    intervals = session.range(6000).selectExpr(
        "id AS k", f"{timestamp_sql} AS first", f"{timestamp_sql} AS last"
    )
    joined = temporal.interval_join(points, intervals, ["k"], "t", "first", "last")
    assert joined.count() == 6000
    assert get_max_partition_share(joined) < 0.3


def test_explode_date_range_skips_reversed_and_open_ended_intervals(spark):
    intervals = [
        (day("2024-01-31"), day("2024-02-01")),
        (day("2024-02-01"), day("2024-01-30")),
        (day("2024-01-01"), None),
    ]
    days = temporal.explode_date_range(
        table(spark, "a date, b date", intervals), "a", "b"
    ).select("day")
    assert_rows(days, [(day("2024-01-31"),), (day("2024-02-01"),)])


def test_assign_session_numbers(spark):
    events = make_timestamped_rows(5, 300, 0.5, 1800)
    gaps = {"a": 5, "b": 10}
    expected = []
    for key, rows in groupby(sorted(events), key=lambda row: row[0]):
        session_number, previous_second = 0, None
        for _, time, row_id in rows:
            second = int((time - START).total_seconds())
            session_number += (
                previous_second is None or second - previous_second >= gaps.get(key, 0)
            )
            previous_second = second
            expected.append(
                (key, time, row_id, session_number if key in gaps else None)
            )
    gap = expr("CASE k WHEN 'a' THEN 5 WHEN 'b' THEN 10 END")
    rows = table(spark, "k string, t timestamp_ntz, n int", events)
    assert_rows(
        sessions.assign_session_numbers(rows, ["k"], "t", gap, "burst"), expected
    )


def test_summarize_sessions(spark):
    events = make_timestamped_rows(6, 400, 0.5, 4000)
    expected = []
    for key, time, row_id in sorted(events):
        if (
            expected
            and expected[-1][0] == key
            and time - expected[-1][2] <= timedelta(seconds=6)
        ):
            _, session_start, _, count, min_row_id = expected.pop()
            expected.append(
                (key, session_start, time, count + 1, min(min_row_id, row_id))
            )
        else:
            expected.append((key, time, time, 1, row_id))
    df = table(spark, "k string, t timestamp_ntz, n int", events)
    assert_rows(
        sessions.summarize_sessions(df, ["k"], "t", 6, {"least": col("n")}), expected
    )


def test_with_lag_crosses_bucket_boundaries(spark):
    events = [
        (key, time, n, n if n % 4 else None)
        for key, time, n in sorted(make_timestamped_rows(7, 120, 7200, 300))
    ]
    lagged = [(None,) * 4, *events]
    expected = [
        (*row, prev[3] if prev[0] == row[0] else None)
        for prev, row in zip(lagged, events, strict=False)
    ]
    df = table(spark, "k string, t timestamp_ntz, n int, v int", events)
    assert_rows(
        ordering.with_lag(df, ["k"], ["t", "n"], "v", "previous", to_date("t")),
        expected,
    )


def test_keep_first_and_keep_last_return_whole_rows(spark):
    df = table(
        spark,
        "k int, v string, o int",
        [(1, "x", None), (1, None, 2), (1, "y", 1), (None, "z", 0)],
    )
    assert_rows(ordering.keep_first(df, ["k"], ["o"]), [(1, "x", None), (None, "z", 0)])
    assert_rows(ordering.keep_last(df, ["k"], ["o"]), [(1, None, 2), (None, "z", 0)])


def test_rank_by_count_gives_ties_the_same_rank(spark):
    df = table(spark, "k int, n int", [(1, 5), (1, 5), (1, 3), (1, 0), (2, 1)])
    ranked = ordering.rank_by_count(df, ["k"], col("n"), "place")
    assert_rows(ranked, [(1, 5, 1), (1, 5, 1), (1, 3, 3), (1, 0, 4), (2, 1, 1)])


def test_exact_median_applies_frequency_weights(spark):
    rows = [
        ("a", 1.0, 3),
        ("a", 5.0, 2),
        ("a", 9.0, 1),
        ("b", 1.0, 1),
        ("b", 2.0, 1),
        ("b", 7.0, 31),
        ("b", None, 40),
    ]
    medians = robust.exact_median(
        table(spark, "k string, v double, n int", rows), ["k"], "v", repeats="n"
    )
    assert_rows(medians, [("a", 3.0), ("b", 7.0)])


def test_exact_median_of_small_large_and_heavily_tied_groups(spark):
    rng = random.Random(8)
    groups = {
        size: [rng.random() for _ in range(size)]
        for size in (1, 2, 3, 10, 6667, 90_000, 90_001)
    }
    groups[-1] = [1.0] * 30_000 + [5.0] * 30_000
    df = table(
        spark,
        "k int, v double",
        [(key, value) for key in groups for value in [*groups[key], None]],
    )
    medians = dict(robust.exact_median(df, ["k"], "v").collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}
    global_median = statistics.median(
        value for values in groups.values() for value in values
    )
    assert robust.exact_median(df, [], "v").first()[0] == global_median


def test_inlier_threshold_is_inclusive(spark):
    inliers = [("a", v) for v in (1.0, 2.0, 3.0, 4.0)] + [
        ("b", v) for v in (0.2, 0.3, 0.4, 0.5, 0.6)
    ]
    non_inliers = [("a", 100.0), ("a", None), (None, 1.0)]
    flagged = robust.flag_inliers(
        table(spark, "k string, v double", inliers + non_inliers), ["k"], "v", "inlier"
    )
    assert_rows(flagged, [(*row, row in inliers) for row in inliers + non_inliers])


def test_find_roots_handles_deep_chains_and_cycles(spark):
    chain = [(0, None)] + [(node, node - 1) for node in range(1, 70)]
    orphan = [(100, 999), (101, 100)]
    cycles = [(200, 200), (300, 301), (301, 302), (302, 300), (303, 302)]
    roots = hierarchy.find_roots(
        table(spark, "id bigint, up bigint", chain + orphan + cycles), "id", "up"
    )
    expected = [(node, 0, node) for node, _ in chain] + [(100, 100, 0), (101, 100, 1)]
    assert_rows(roots, expected + [(node, None, None) for node, _ in cycles])


def make_random_pulls(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    start_date = day("2024-01-01")
    pull_dates = [start_date + timedelta(7 * rng.randrange(1, 9)) for _ in range(120)]
    return [
        (rng.choice("ab"), pull_date - timedelta(rng.randrange(-3, 40)), pull_date)
        for pull_date in pull_dates
    ]


def test_batch_watermark_filter_matches_incremental_loads(spark):
    rows = make_random_pulls(9)
    stored = [("a", day("2024-01-20"))]
    default_watermark = day("2023-12-25")
    expected = []
    for pull_date in sorted({row[2] for row in rows}):
        watermarks = {
            key: max(
                [default_watermark]
                + [row[1] for row in stored + expected if row[0] == key]
            )
            for key in "ab"
        }
        expected += [
            row for row in rows if row[2] == pull_date and row[1] > watermarks[row[0]]
        ]
    incoming_df = table(spark, "s string, d date, p date", rows)
    stored_df = table(spark, "s string, d date", stored)
    assert_rows(
        increments.filter_after_watermark(
            incoming_df, stored_df, "s", "d", "p", default_watermark
        ).select("s", "d", "p"),
        expected,
    )


def test_batch_restatement_matches_sequential_runs(spark):
    rows, expected = make_random_pulls(10), []
    run_dates = sorted(
        {row[2] for row in rows} | {day("2024-01-24"), day("2024-03-01")}
    )
    for run_date in run_dates:
        expected = [row for row in expected if row[1] < run_date - timedelta(10)]
        retained_dates = {row[1] for row in expected}
        expected += [
            row for row in rows if row[2] == run_date and row[1] not in retained_dates
        ]
    restated = increments.apply_restatements(
        table(spark, "s string, d date, p date", rows), "d", "p", run_dates, 10
    )
    assert_rows(restated.select("s", "d", "p"), expected)


def test_entries_skips_null_arrays_and_null_elements(spark):
    df = spark.sql(
        "VALUES (1, array(NULL, struct(7 AS x), struct(int(NULL) AS x))), (2, NULL) t(id, list)"
    )
    assert_rows(
        reshape.entries(df, "list", "id", position="place"), [(1, 1, 7), (1, 2, None)]
    )


def test_conform_handles_schema_drift(spark):
    df = spark.sql(
        "SELECT 'x' AS `Km. Día`, '3' AS `idVehículo`, 1 AS extra, '' AS blank"
    )
    cleaned = conform.drop_empty_columns(conform.normalize_headers(df))
    assert cleaned.columns == ["km_dia", "id_vehiculo", "extra"]
    assert_rows(
        conform.conform_to_schema(
            cleaned, "bus int, km_dia double, day date", {"id_vehiculo": "bus"}
        ),
        [(3, None, None)],
    )


def test_udfs_preserve_large_and_null_keys(spark):
    large_key = 2**62 + 1
    df = table(
        spark,
        "k bigint, x double",
        [(large_key, 1.0), (large_key, 2.0), (large_key, 6.0), (None, 4.0)],
    )
    doubled = apply.map_rows(df, lambda x: 2 * x, ["x"], "y double")
    expanded = apply.map_to_columns(
        doubled,
        lambda y: pd.DataFrame({"a": y + 1, "b": -y}),
        ["y"],
        "a double, b double",
    )
    assert_rows(expanded.where("k IS NULL"), [(None, 4.0, 8.0, 9.0, -8.0)])

    def sum_x(pdf):
        return {"x": pdf["x"].sum()}

    assert_rows(
        apply.reduce_groups(df, ["k"], sum_x, sum_x, "x double", fan_in=2),
        [(large_key, 9.0), (None, 4.0)],
    )
    centred = apply.map_groups(
        df, ["k"], lambda group: group - group.mean(), "x double"
    )
    assert_rows(
        centred, [(large_key, -2.0), (large_key, -1.0), (large_key, 3.0), (None, 0.0)]
    )
