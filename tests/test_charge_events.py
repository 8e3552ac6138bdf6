"""Tests for overnight charge events across timeouts, micro-batches, crashes and replays."""

import random
from datetime import timedelta
from itertools import groupby

from fleetwatt.plans.charging.night import derive_charge_states, filter_night_readings
from fleetwatt.plans.charging.readings import merge_readings
from fleetwatt.streaming.charge_events import stream_charge_events
from fleetwatt.streaming.runner import Pace
from tests.inputs import at, make_bus, make_charge_poll, make_extract_df, make_response
from tests.support import assert_rows, crash_after_storing, write_inbox_batches


def test_timeouts_emit_silent_event_and_evict_state_in_the_morning(
    spark, source, warehouse
):
    fleet_df = make_extract_df(spark, "assets", [make_bus("AAA111", batery_max_cap=92)])

    def process_batch(*files: dict):
        write_inbox_batches(source, "landed_files", files)
        return stream_charge_events(spark, source.dir, fleet_df, warehouse.root).select(
            "event", "happened_at", "soc"
        )

    def count_state_rows() -> int:
        return (
            spark.read.format("statestore")
            .load(f"{warehouse.root}/_checkpoints/charge_events")
            .count()
        )

    first_poll = make_charge_poll("2024-03-01 20:00", "Charging", 50)
    assert_rows(
        process_batch(
            *first_poll, make_response("vehicle_poll", None, "2024-03-01 21:30")
        ),
        [],
    )
    with crash_after_storing("charge_events"):
        process_batch(make_response("vehicle_poll", None, "2024-03-01 21:30:01"))
    expected = [("Silent", at("2024-03-01 21:30"), 50.0)]
    assert_rows(process_batch(), expected)
    assert count_state_rows() == 1

    resumed_polls = make_charge_poll(
        "2024-03-02 04:00", "Finishing", 60
    ) + make_charge_poll("2024-03-02 05:00", "Charging", 70)
    expected += [
        ("Failed", at("2024-03-02 04:00"), 60.0),
        ("Unfinished", at("2024-03-02 06:00"), 70.0),
    ]
    assert_rows(
        process_batch(
            *resumed_polls, *make_charge_poll("2024-03-02 09:00", "Finishing", 95)
        ),
        expected,
    )
    assert count_state_rows() == 0


def make_random_poll(rng: random.Random, fetched_at: str) -> list[dict]:
    """Build vehicle and connector responses with bus readings missing, duplicated, or newer or older than charger readings."""

    def pick_read_time() -> str | None:
        return rng.choice([None, "01/03/2024 10:00:00", "01/03/2024 11:00:00"])

    vehicle_readings = [
        {
            "idVehiculo": f"Z10000{n}",
            "nivelRestanteEnergia": rng.choice([None, 50, 60, 92]),
        }
        | {"fechaHoraLecturaDato": pick_read_time()}
        for n in rng.choices(range(8), k=9)
    ]
    connectors = [
        {
            "placa": f"10000{n}",
            "status": rng.choice([None, "Finishing", *["Charging"] * 5]),
        }
        | {
            "soc": rng.choice(["70", "95"]),
            "max_timestamp": pick_read_time(),
            "connector_alias": rng.choice("AB"),
        }
        for n in rng.choices(range(8), k=20)
    ]
    return [
        make_response(
            "vehicle_poll", {"status": 1, "periodic_60": vehicle_readings}, fetched_at
        ),
        make_response(
            "connectors",
            {"fuunit": [{"chgr_details": [{"connectors": connectors}]}]},
            fetched_at,
        ),
    ]


def test_stream_events_match_batch_states_regardless_of_micro_batch_size(spark, source):
    rng = random.Random(1)
    poll_times = [
        at("2024-03-01 17:00") + timedelta(hours=hours) for hours in range(32)
    ]
    poll_responses = [make_random_poll(rng, str(poll_time)) for poll_time in poll_times]
    write_inbox_batches(source, "landed_files", *poll_responses)
    fleet_df = make_extract_df(
        spark,
        "assets",
        [
            make_bus(f"A{n}", description=f"10000{n}", batery_max_cap=92)
            for n in range(7)
        ],
    )
    feed_dfs = (
        make_extract_df(spark, "landed_files", files)
        for files in zip(*poll_responses, strict=True)
    )
    states = (
        derive_charge_states(filter_night_readings(merge_readings(*feed_dfs, fleet_df)))
        .orderBy("vehicle", "polled_at")
        .collect()
    )

    expected = []
    for key, group in groupby(states, lambda row: (row.vehicle, row.night)):
        polls = list(group)
        night_end = at(str(key[1])) + timedelta(hours=30)
        for previous_poll, poll, next_poll in zip(
            [None, *polls], polls, [*polls[1:], None], strict=False
        ):
            timeout_at = min(poll.polled_at + timedelta(minutes=90), night_end)
            if poll.state in ("Finished", "Failed") and poll.state != (
                previous_poll and previous_poll.state
            ):
                expected.append(
                    (*key, poll.state, poll.polled_at, poll.soc, poll.dispenser)
                )
            if (
                poll.state == "Charging"
                and (next_poll.polled_at if next_poll else poll_times[-1]) > timeout_at
            ):
                expected.append(
                    (
                        *key,
                        "Silent" if timeout_at < night_end else "Unfinished",
                        timeout_at,
                        poll.soc,
                        poll.dispenser,
                    )
                )
    assert {row[2] for row in expected} == {
        "Finished",
        "Failed",
        "Silent",
        "Unfinished",
    }
    for trigger_config in (Pace(), Pace(files_per_batch=9)):
        assert_rows(
            stream_charge_events(spark, source.dir, fleet_df, pace=trigger_config),
            expected,
        )
