"""Tests for the top-k, distinct count and group streaming operators, and the jobs that use them."""

import random
import resource
from decimal import Decimal
from itertools import groupby

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import desc

from fleetwatt.operators.apply import stream_groups
from fleetwatt.operators.groups import top_k, with_distinct_count
from fleetwatt.plans.crosscheck import load_crosscheck_sql
from fleetwatt.plans.fares.stops import rank_stops
from fleetwatt.plans.maintenance.valuation import Movement, Position, stock_ledger
from fleetwatt.sources.tables import literal_table
from tests.inputs import at, make_extract_df
from tests.support import (
    assert_rows,
    get_sample_data_dir,
    connect_duckdb,
    get_max_partition_share,
    explain_plan,
    make_shuffle_session,
)

RNG = random.Random(1)
ROWS = [
    (RNG.choice([*"hhhhab", None]), RNG.randrange(9), RNG.randrange(400) or None)
    for _ in range(3000)
]


@pytest.fixture(scope="module")
def rows(spark):
    return literal_table(
        make_shuffle_session(spark), "k string, score int, v int", ROWS
    ).repartition(5)


@pytest.mark.parametrize("k", [1, 7, 1500])
def test_top_k_breaks_ties_deterministically_and_limits_before_shuffle(rows, k):
    def get_expected_top_k(group: list[tuple]) -> list[tuple]:
        ranked = sorted(group, key=lambda row: (-row[1], row[0] or "", row[2] or 0))
        return [(*row, rank) for rank, row in enumerate(ranked[:k], start=1)]

    global_df = top_k(rows, [desc("score")], k)
    per_key_df = top_k(rows, [desc("score")], k, ["k"])
    assert_rows(global_df, get_expected_top_k(ROWS))
    assert_rows(
        per_key_df,
        [
            row
            for key in (*"hab", None)
            for row in get_expected_top_k([row for row in ROWS if row[0] == key])
        ],
    )
    assert "TakeOrderedAndProject" in explain_plan(global_df)
    assert "WindowGroupLimit" in explain_plan(
        per_key_df
    ) and f"{k}, Partial" in explain_plan(per_key_df)


def test_distinct_count_ignores_null_values_keeps_null_keys_and_avoids_collect_set(
    rows,
):
    null_value_row = ("only null", 0, None)
    counts_df = with_distinct_count(
        rows.union(rows.sparkSession.createDataFrame([null_value_row], rows.schema)),
        ["k"],
        "v",
        "n",
    )
    expected_counts = {
        key: len({v for k, _, v in ROWS if k == key} - {None})
        for key in (*"hab", None, "only null")
    }
    assert_rows(
        counts_df, [(*row, expected_counts[row[0]]) for row in [*ROWS, null_value_row]]
    )
    assert (
        "collect_" not in explain_plan(counts_df)
        and get_max_partition_share(counts_df.filter("n > 0")) < 0.35
    )


def test_stops_are_ranked_by_distinct_taps(spark):
    taps = [
        ("L1", "A", "c1", 1),
        ("L1", "A", "c1", 1),
        ("L1", "A", "c1", 2),
        ("L1", "B", "c2", 1),
    ]
    taps += [("L1", "B", None, 1), ("L1", None, "c3", 1), ("L1", None, "c4", 1)]
    taps += [("L0", "", None, 1), (None, "A", "c5", 1)]
    fields = "linea", "estacion_parada", "numero_tarjeta", "valor"
    ranked_df = rank_stops(
        make_extract_df(
            spark, "fare_taps", [dict(zip(fields, tap, strict=True)) for tap in taps]
        ),
        2,
        1,
    )
    expected = [("network", "L1", "A", 1, 2, 0.25), ("network", "L1", "B", 2, 2, 0.25)]
    expected += [("line", "L1", "A", 1, 2, 0.25), ("line", "L0", "", 1, 1, None)]
    assert_rows(
        ranked_df.select("scope", "line", "stop", "place", "taps", "card_share"),
        expected,
    )


def test_stream_groups_processes_gigabyte_group_in_order_with_bounded_memory(spark):
    def get_peak_rss_mb() -> int:
        return resource.getrusage(resource.RUSAGE_SELF).ru_maxrss >> 10

    def process_batch(state, batch):
        last_id, total_bytes, baseline_mb = state or (-1, 0, get_peak_rss_mb())
        ids = batch["id"].to_pylist()
        assert [last_id, *ids] == sorted([last_id, *ids])
        return (
            ids[-1],
            total_bytes + pc.sum(pc.binary_length(batch["load"])).as_py(),
            baseline_mb,
        ), None

    def finalize_group(state):
        return {
            "megabytes": [state[1] // 10**6],
            "stayed_small": [get_peak_rss_mb() - state[2] < 400],
        }

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    input_df = session.range(100_300).selectExpr(
        "CASE id DIV 100 WHEN 0 THEN NULL WHEN 1 THEN 9007199254740993 WHEN 2 THEN 2 ELSE 1 END AS k",
        "pmod(id * 7919, 100300) AS id",
        "repeat(string(id % 10), 10000) AS load",
    )
    result_df = stream_groups(
        input_df,
        ["k"],
        ["id"],
        process_batch,
        "megabytes long, stayed_small boolean",
        finalize_group,
    )
    assert_rows(
        result_df,
        [(None, 1, True), (9007199254740993, 1, True), (2, 1, True), (1, 1000, True)],
    )
    assert (
        stream_groups(
            input_df.limit(0),
            ["k"],
            ["id"],
            process_batch,
            "megabytes long",
            finalize_group,
        ).collect()
        == []
    )


def test_ledger_matches_sequential_replay_across_batch_boundaries(spark):
    data_dir = get_sample_data_dir("sf0.01")
    session = spark.newSession()
    expected = []
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    movements = sorted(
        connect_duckdb(data_dir).sql(load_crosscheck_sql("stock_balances")).fetchall()
    )
    for _, item_movements in groupby(movements, lambda row: row[0]):
        avg_cost = None
        for *row, change, balance, price in item_movements:
            if change > 0 and price is not None:
                on_hand = float(max(balance - change, 0)) if avg_cost is not None else 0
                avg_cost = (on_hand * (avg_cost or 0) + float(change) * price) / (
                    on_hand + float(change)
                )
            expected.append((*row, change, balance, avg_cost))
    assert_rows(stock_ledger(session, data_dir), expected)


def test_exact_zero_balance_resets_cost_and_custom_rule_keeps_state(spark, source):
    def apply_max_price(position: Position, movement: Movement) -> Position:
        prices = [*(position.memory or []), movement.price or 0.0]
        return Position(position.balance + movement.change, max(prices), prices)

    def make_order_line(
        line_id: int, price: float | None, quantity: float, **fields
    ) -> dict:
        receipt = {
            "issuetype": "RECIBO",
            "actualdate": at(f"2024-03-0{line_id}"),
            "quantity": quantity,
        } | fields
        return {
            "polineid": line_id,
            "itemnum": "A",
            "unitcost": price,
            "receipts": [receipt, receipt],
        }

    issue = {
        "kind": "MATERIAL",
        "itemnum": "A",
        "quantity": 0.15,
        "actualdate": at("2024-03-03"),
    }
    source.add(
        "purchase_order_lines",
        [
            make_order_line(1, 40.0, 0.1),
            make_order_line(2, 10.0, 0.3, rejectqty=0.1),
            make_order_line(4, 5.0, 1.0),
        ],
    )
    source.add(
        "work_orders",
        [{"wonum": 9, "cost_lines": [issue, issue, issue | {"kind": "LABOR"}]}],
    )
    balances = map(Decimal, ["0.1", "0.3", "0.15", "0", "1"])
    ledger_df = stock_ledger(spark, source.dir).select("seq", "balance", "average_cost")
    assert_rows(
        ledger_df,
        zip(range(1, 6), balances, [40.0, 20.0, 20.0, 20.0, 5.0], strict=True),
    )
    assert ledger_df.filter("seq = 4").first().balance == 0
    assert_rows(
        stock_ledger(spark, source.dir, rule=apply_max_price).select("average_cost"),
        [(40.0,)] * 5,
    )
