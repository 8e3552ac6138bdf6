"""Tests for the query plan properties that keep jobs fast on large and skewed data."""

import re

import pytest

from fleetwatt.operators import skew
from fleetwatt.operators.increments import filter_new_keys_pruned
from fleetwatt.plans.charging import errors, sessions
from fleetwatt.plans.fleet import get_chargers
from fleetwatt.plans.operations import running_times
from fleetwatt.plans.people import addresses, attendance
from fleetwatt.plans.quality import code_model, indices
from fleetwatt.plans.telemetry import activity, frames, latency, route_signs, safety
from fleetwatt.session import materialize
from fleetwatt.sources.tables import read_table
from tests.support import (
    assert_rows,
    get_sample_data_dir,
    get_max_partition_share,
    explain_plan,
    make_shuffle_session,
)


@pytest.fixture(scope="module")
def plans(spark):
    """Return query plans with auto-broadcast disabled, as if no table were small enough to broadcast."""
    session = spark.newSession()
    data_dir = get_sample_data_dir("sf0.001")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    frames_df = frames.read_frames(session, data_dir)
    activity_df = read_table(session, data_dir, "bus_activity")
    errors_df = errors.parse_errors(read_table(session, data_dir, "charger_errors"))
    queries = {
        "latency": latency.compute_daily_latency(frames_df),
        "shadows": latency.filter_late_positions(frames_df),
        "safety": safety.detect_unsafe_events(
            frames_df, activity.build_timeline(activity_df)
        ),
        "signs": route_signs.find_route_sign_mismatches(frames_df, activity_df),
        "sessions": sessions.read_bus_sessions(session, data_dir),
        "incidents": errors.group_incidents(
            errors_df.join(
                get_chargers(read_table(session, data_dir, "assets")), "charger"
            )
        ),
        "indices": indices.quality_indices(session, data_dir),
        "attendance": attendance.build_daily_attendance(
            read_table(session, data_dir, "employees"), attendance.DEFAULT_AS_OF
        ),
    }
    return {name: explain_plan(df) for name, df in queries.items()}


def test_plans_avoid_cross_joins_forced_broadcasts_single_partitions_and_python_udfs(
    plans,
):
    for name, plan in plans.items():
        assert not re.search(
            "Cartesian|NestedLoop|Broadcast|SinglePartition|Python|Pandas", plan
        ), name


def test_latency_reads_three_columns_and_shuffles_once(plans):
    read_schema = (
        "tipo_trama:string,fecha_hora_lectura_dato:string,fecha_hora_envio_dato:string"
    )
    assert f"ReadSchema: struct<{read_schema}>" in plans["latency"]
    assert plans["latency"].count("hashpartitioning") == 1


def test_frame_type_filter_is_pushed_down(plans):
    assert "EqualTo(tipo_trama,P20)" in plans["shadows"]


def test_no_shuffle_partitions_by_vehicle_alone(plans):
    for name in ("safety", "signs"):
        assert not re.search(
            r"hashpartitioning\(\w*vehicle#\d+, \d+\)", plans[name]
        ), name


def test_word_weight_join_distributes_hot_word_across_partitions(spark):
    cases = (
        make_shuffle_session(spark)
        .range(3000)
        .selectExpr("id AS case_id", "'A' AS code", "'la w' || id AS note")
    )
    weighted_words = code_model.join_word_weights(
        cases, materialize(code_model.fit_code_model(cases))
    )
    assert weighted_words.count() == 6000
    assert get_max_partition_share(weighted_words) < 0.3


def test_trips_are_not_partitioned_by_weekday_or_hour_alone(spark):
    columns = (
        "string(id % 300) AS route",
        "'I' AS direction",
        "7 AS start_hour",
        "DATE '2024-03-01' AS day",
    )
    trips = (
        make_shuffle_session(spark)
        .range(3000)
        .selectExpr(*columns, "60 AS planned_seconds", "90 AS actual_seconds")
    )
    predicted = running_times.predict_durations(trips, running_times.fit_factors(trips))
    assert all(
        "route" in keys
        for keys in re.findall(r"hashpartitioning\((.*)\)", explain_plan(predicted))
    )
    assert get_max_partition_share(predicted) < 0.3


def test_null_addresses_do_not_cause_partition_skew(spark):
    ids = make_shuffle_session(spark).range(3000)
    coordinates = ids.selectExpr(
        "string(id) AS address", "1D AS latitude", "1D AS longitude"
    )
    geocoded = addresses.geocode_home_addresses(
        ids.selectExpr("IF(id % 3 = 0, string(id), NULL) AS dir_resi"), coordinates
    )
    assert get_max_partition_share(geocoded) < 0.35


def test_stored_keys_are_not_shuffled_for_a_small_batch(spark):
    stored_keys = materialize(spark.range(3_000_000))
    new_keys = filter_new_keys_pruned(
        spark.range(2_999_998, 3_000_002), stored_keys, ["id"]
    )
    assert_rows(new_keys, [(3_000_000,), (3_000_001,)])
    final_plan = (
        new_keys._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", final_plan)
    assert "GreaterThanOrEqual(id,2999998)" in explain_plan(new_keys)


@pytest.mark.parametrize("limit", [0, skew.LOOKUP_BYTES])
def test_lookup_join_broadcasts_within_size_limit_and_salts_above_it(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(skew, "LOOKUP_BYTES", limit)
    lookup_df = spark.range(3).selectExpr("id AS code", "-id AS label")
    joined = skew.lookup_join(
        spark.range(900).selectExpr("IF(id < 5, id, 1) AS code"), lookup_df, ["code"]
    )
    has_broadcast_hint = (
        "broadcast" in joined._jdf.queryExecution().analyzed().toString()
    )
    assert (has_broadcast_hint, "_salt" in explain_plan(joined)) == (
        bool(limit),
        not limit,
    )
    assert_rows(joined, [(0, 0), (2, -2), (3, None), (4, None), *[(1, -1)] * 896])
