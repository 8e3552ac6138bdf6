"""Test FIFO allocation, cycle counting and trip chaining against sequential references. One key has half the rows."""

import random
from collections import Counter, defaultdict, deque
from itertools import groupby, pairwise

import pytest

from fleetwatt.operators.allocation import allocate_fifo
from fleetwatt.operators.cycles import count_cycles
from fleetwatt.operators.scan import OrderedScan
from fleetwatt.plans.charging.cycle_depths import (
    battery_cycle_depths,
    summarize_cycle_depths,
)
from fleetwatt.plans.crosscheck import load_crosscheck_sql
from fleetwatt.plans.fares.flows import passenger_flows
from fleetwatt.plans.maintenance.lots import stock_lot_usage
from fleetwatt.plans.telemetry.frames import parse_frames
from fleetwatt.sources.tables import literal_table
from tests.inputs import at, make_extract_df, frame
from tests.support import (
    assert_rows,
    get_sample_data_dir,
    connect_duckdb,
    get_max_partition_share,
    lose_shuffle_output,
    make_shuffle_session,
)

COLUMNS = "k string, t long, x double"


def make_random_rows(values: list) -> list[tuple]:
    rng = random.Random(5)
    return [
        (rng.choice([*"hhhhabc", None]), i, rng.choice(values)) for i in range(12_000)
    ]


def group_by_key(rows: list[tuple]) -> dict:
    grouped = defaultdict(list)
    for key, *rest in rows:
        grouped[key].append(tuple(rest))
    return grouped


def test_fifo_allocation_matches_per_unit_queue(spark):
    rows = make_random_rows([None, 0.0, 0.1, 0.2, 0.3, 2.5, -0.1, -0.3, -0.7, -2.0])
    expected = Counter()
    for key, key_rows in group_by_key(rows).items():
        supply, demand = deque(), deque()
        for time, amount in key_rows:
            (supply if (amount or 0) > 0 else demand).extend(
                [time] * round(abs(amount or 0) * 10)
            )
        while supply or demand:
            expected[
                key, *(queue.popleft() if queue else None for queue in (supply, demand))
            ] += 1

    df = literal_table(make_shuffle_session(spark), COLUMNS, [*rows, ("h", -1, -1e300)])
    allocations_df = allocate_fifo(df, ["k"], ["t"], "x").select(
        "k", "supply.t", "demand.t", "quantity"
    )
    for _ in range(2):
        assert_rows(
            allocations_df,
            [
                ("h", None, -1, 1e300),
                *((*pair, units / 10) for pair, units in expected.items()),
            ],
        )
        lose_shuffle_output(spark)
    assert get_max_partition_share(allocations_df) < 0.3


def test_issues_use_fifo_costing_and_remaining_stock_is_aged(spark, source):
    def make_order_line(line_id: int, item: str, price: float, quantity: float) -> dict:
        receipt = {
            "issuetype": "RECIBO",
            "actualdate": at(f"2024-03-0{line_id}"),
            "quantity": quantity,
        }
        return {
            "polineid": line_id,
            "itemnum": item,
            "unitcost": price,
            "receipts": [receipt],
        }

    issue = {"kind": "MATERIAL", "quantity": 5.0, "actualdate": at("2024-03-05")}
    source.add(
        "purchase_order_lines",
        [
            make_order_line(1, "A", 10.0, 4.0),
            make_order_line(2, "A", 20.0, 3.0),
            make_order_line(7, "B", 1.0, 2.0),
        ],
    )
    source.add(
        "work_orders",
        [{"wonum": 9, "cost_lines": [issue | {"itemnum": item} for item in "AB"]}],
    )
    usage_df = stock_lot_usage(spark, source.dir)
    expected = [("A", "used", 1, 9, 4.0, 40.0, 4), ("A", "used", 2, 9, 1.0, 20.0, 3)]
    expected += [
        ("A", "in stock", 2, None, 2.0, 40.0, 30),
        ("B", "taken before its receipt", 7, 9, 2.0, 2.0, -2),
    ]
    expected += [("B", "never received", None, 9, 3.0, None, None)]
    assert_rows(
        usage_df.drop("received_at", "receipt_source", "issued_at", "issue_source"),
        expected,
    )


def reference_rainflow_cycles(levels: list[float]) -> Counter:
    """Count rainflow cycles by repeatedly removing the smallest range that exceeds neither adjacent range."""
    levels, cycles = [level for level, _ in groupby(levels)], Counter()
    triples = zip([None, *levels], levels, [*levels[1:], None], strict=False)
    reversals = [
        curr
        for prev, curr, nxt in triples
        if None in (prev, nxt) or (prev < curr) == (nxt < curr)
    ]
    while True:
        ranges = [round(abs(a - b), 9) for a, b in pairwise(reversals)]
        candidates = [
            (ranges[i], i)
            for i in range(1, len(ranges) - 1)
            if ranges[i] <= min(ranges[i - 1], ranges[i + 1])
        ]
        if not candidates:
            break
        _, index = min(candidates)
        cycles[*sorted(reversals[index : index + 2])] += 1.0
        del reversals[index : index + 2]
    for bounds in pairwise(reversals):
        cycles[*sorted(bounds)] += 0.5
    return cycles


def test_cycle_counts_are_independent_of_partition_and_batch_boundaries(spark):
    session, rows = (
        make_shuffle_session(spark),
        make_random_rows([None, *map(float, range(40))])[:4000],
    )
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rows += [
        ("flat", 1, 5.0),
        ("flat", 2, 5.0),
        *(("rising", n, float(n)) for n in range(900)),
    ]
    expected = [
        (key, *bounds, cycles)
        for key, key_rows in group_by_key(rows).items()
        for bounds, cycles in reference_rainflow_cycles(
            [level for _, level in key_rows if level is not None]
        ).items()
    ]
    df = literal_table(session, COLUMNS, rows + rows[:100])
    assert_rows(count_cycles(df, ["k"], ["t"], "x"), expected)
    assert (
        OrderedScan.over(df, ["k"], ["t"])
        .rows(piece="piece")
        .filter("k = 'h' AND piece >= 8")
        .count()
        > 0
    )
    assert count_cycles(df.limit(0), ["k"], ["t"], "x").collect() == []


def test_partial_recharge_counts_as_shallow_cycle_within_deep_cycle(spark):
    soc_levels = [100.0, 80.0, 60.0, 0.0, 75.0, 30.0, 140.0, 100.0]
    frames = [
        frame("P60", f"2024-03-01 1{hour}:00", nivel_restante_energia=soc)
        for hour, soc in enumerate(soc_levels)
    ]
    depths_df = summarize_cycle_depths(
        parse_frames(make_extract_df(spark, "telemetry_frames", frames))
    ).drop("vehicle")
    assert_rows(depths_df, [(10, 1.0, 0.15, 67.5, 60.0), (70, 1.0, 0.7, 65.0, 30.0)])


def test_sample_bus_cycles_account_for_all_soc_changes(spark):
    folder = get_sample_data_dir("sf0.01")
    sql = f"""SELECT id_vehiculo, nivel_restante_energia AS soc FROM (\n{load_crosscheck_sql("typed_frames")})
        WHERE id_vehiculo IS NOT NULL AND soc > 0 AND soc <= 100 ORDER BY read_at, soc"""
    actual = group_by_key(
        battery_cycle_depths(spark, folder)
        .select("vehicle", "cycles", "full_cycles")
        .collect()
    )
    for vehicle, readings in group_by_key(
        connect_duckdb(folder).sql(sql).fetchall()
    ).items():
        levels = [soc for (soc,) in readings]
        total_variation = sum(abs(a - b) for a, b in pairwise(levels))
        assert (
            sum(cycles for cycles, _ in actual[vehicle])
            == reference_rainflow_cycles(levels).total()
        )
        assert sum(full_cycles for _, full_cycles in actual[vehicle]) == pytest.approx(
            total_variation / 200
        )


def test_trip_destination_is_next_line_boarded_with_same_card_that_day(spark, source):
    taps = [
        ("a", "01 07:00", "1"),
        ("a", "01 08:50", "2"),
        ("a", "01 18:00", "1"),
        ("a", "02 07:00", "3"),
    ]
    taps += [
        ("b", "01 07:00", "1"),
        ("b", "01 08:51", "2"),
        ("c", "01 07:00", "1"),
        ("c", "01 07:30", "3"),
    ]
    taps += [
        taps[0],
        (None, "01 07:00", "1"),
        (None, "01 07:05", "1"),
        ("c", "01 07:10", None),
    ]
    rows = [
        {
            "numero_tarjeta": card,
            "fecha_transaccion": at(f"2024-03-{time}"),
            "linea": line,
        }
        for card, time, line in taps
    ]
    source.add("fare_taps", rows)
    line_1_flows = [
        ("1", "2", 1, 2, 1, 2, 2 / 3, 4.0),
        ("1", "3", 2, 1, 1, 1, 1 / 3, 2.0),
    ]
    assert_rows(
        passenger_flows(spark, source.dir),
        [*line_1_flows, ("2", "1", 1, 1, 0, 1, 1.0, 2.0)],
    )
