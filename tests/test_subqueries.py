"""Tests for NOT IN and EXISTS against nested-loop references, and for the driver eligibility audit that uses them."""

import random
import re
from datetime import timedelta

import pytest

from fleetwatt.operators.subqueries import exists_period, merge_periods, not_in
from fleetwatt.plans.people.eligibility import driver_eligibility_audit
from fleetwatt.sources.tables import literal_table
from tests.inputs import day
from tests.support import (
    assert_rows,
    get_max_partition_share,
    explain_plan,
    make_shuffle_session,
)

BROADCAST_OR_CROSS_JOIN_PATTERN = "Broadcast|NestedLoop|Cartesian"


def test_not_in_follows_three_valued_logic_in_each_group(spark):
    session = make_shuffle_session(spark)
    left = [
        (group, value)
        for group in ("plain", "with null", "empty", None)
        for value in (1, 2, None)
    ] * 2
    right = [
        ("plain", 1),
        ("plain", 1),
        ("with null", 1),
        ("with null", None),
        (None, 1),
        (None, None),
    ]
    left_df, right_df = (
        literal_table(session, "g string, v int", side) for side in (left, right)
    )
    result_df = not_in(left_df, right_df, "v", by=["g"])
    expected = [
        (g, v)
        for g, v in left
        if all(None not in (v, w) and v != w for h, w in right if g and g == h)
    ]
    assert_rows(result_df, expected)
    assert not re.search(BROADCAST_OR_CROSS_JOIN_PATTERN, explain_plan(result_df))

    for group, values in {"plain": [2], "with null": [], "empty": [1, 2, None]}.items():
        result_df = not_in(left_df, right_df.filter(right_df.g == group), "v")
        assert_rows(result_df, [row for row in left if row[1] in values])
        assert not re.search(BROADCAST_OR_CROSS_JOIN_PATTERN, explain_plan(result_df))


@pytest.mark.parametrize(("first", "last"), [("a", "b"), (None, "b"), ("a", None)])
def test_exists_period_matches_nested_loop_reference(spark, first, last):
    rng = random.Random(1)
    session = make_shuffle_session(spark)

    def random_date(offset: int) -> object:
        return (
            None
            if rng.random() < 0.04
            else day("2024-01-01") + timedelta(offset + rng.randrange(-1, 4))
        )

    def has_matching_period(row: tuple) -> bool:
        key, date = row
        bounds = (
            (first and a or date, last and b or date)
            for right_key, a, b in right
            if key and right_key == key
        )
        return bool(date) and any(start <= date <= end for start, end in bounds)

    left = [
        (rng.choice([*"hhhhabcdz", None]), random_date(rng.randrange(90)))
        for _ in range(600)
    ]
    right = [
        (rng.choice([*"hhabcd", None]), random_date(n), random_date(n + 1))
        for n in rng.choices(range(90), k=60)
    ]
    left_df = literal_table(session, "k string, d date", left)
    periods_df = literal_table(session, "k string, a date, b date", right)
    for negate, join_type in ((False, "LeftSemi"), (True, "LeftAnti")):
        df = exists_period(left_df, periods_df, ["k"], "d", first, last, negate=negate)
        assert_rows(df, [row for row in left if has_matching_period(row) != negate])
        assert join_type in explain_plan(df) and not re.search(
            BROADCAST_OR_CROSS_JOIN_PATTERN, explain_plan(df)
        )


def test_hot_key_on_both_sides_avoids_join_explosion(spark):
    ids_df = make_shuffle_session(spark).range(300_000)
    days_df = ids_df.selectExpr(
        "id", "id DIV 999999 AS k", "DATE '2020-01-01' + int(id % 999) AS d"
    )
    periods_df = days_df.selectExpr("k", "d AS a", "d AS b").filter("a > '2020-01-01'")
    assert merge_periods(periods_df, ["k"], "a", "b").count() == 1
    matched_df = exists_period(days_df, periods_df, ["k"], "d", "a", "b")
    assert (
        matched_df.count() == 300_000 - 301
        and get_max_partition_share(matched_df) < 0.3
    )


def test_driver_eligibility_audit_reports_violations(spark, source):
    activity_date = day("2024-03-05")
    previous_date = day("2024-03-04")

    def make_employee(
        employee_id: str | None, company: str, contract_end=None, **overrides
    ) -> dict:
        contracts = [
            {"cod_empr": company, "fec_cont": previous_date, "fec_venc": contract_end},
            None,
        ]
        return {
            "cod_inte": employee_id,
            "contracts": contracts,
            "licences": [{"fec_venc": activity_date}],
        } | overrides

    absences = [{"fec_desd": activity_date, "fec_hast": activity_date}] * 2
    source.add(
        "employees",
        [
            make_employee(
                "1",
                "OPA",
                absences=[{"fec_desd": previous_date}],
                licences=[{"num_docu": "no expiry"}],
            ),
            make_employee(
                "2",
                "OPA",
                previous_date,
                absences=absences,
                licences=[{"fec_venc": previous_date}, None],
            ),
            make_employee(None, "OPB"),
        ],
    )
    assignments = [
        ("1", "OPA"),
        ("1", "OPB"),
        ("1", "OPC"),
        ("2", "OPA"),
        ("2", "OPA"),
        ("01", "OPA"),
        ("x", "OPA"),
    ]
    source.add(
        "bus_activity",
        [
            {"conductor": driver, "fragmento": company, "fecha": activity_date}
            for driver, company in assignments
        ],
    )
    expected = [("1", "OPC", activity_date, "not on staff", 1)]
    expected += [
        ("2", "OPA", activity_date, finding, 2)
        for finding in ("no contract", "no licence", "absent")
    ]
    expected += [
        ("01", "OPA", activity_date, finding, 1)
        for finding in ("not on staff", "no contract", "no licence")
    ]
    assert_rows(driver_eligibility_audit(spark, source.dir), expected)
