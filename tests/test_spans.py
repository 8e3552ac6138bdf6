"""Test interval merging against a sequential reference, and the reliability metrics built on it."""

import random

from pyspark.sql.functions import count

from fleetwatt.operators.spans import merge_intervals
from fleetwatt.plans.maintenance.reliability import fleet_reliability
from tests.inputs import day, make_response
from tests.support import assert_rows


def reference_merged_spans(key: str | None, spans: list[tuple]) -> list[list]:
    merged = []
    for start, end in sorted(
        span[1:] for span in spans if span[0] == key and None not in span[1:]
    ):
        prev_end = merged[-1][2] if merged else None
        if start > end:
            continue
        if prev_end is not None and start <= prev_end:
            merged[-1][2:4] = max(prev_end, end), merged[-1][3] + 1
        else:
            merged.append([key, start, end, 1, prev_end])
    return merged


def test_merge_intervals_matches_reference_when_span_crosses_many_partitions(spark):
    rng, keys = random.Random(5), ["hot", "a", None]
    starts = [rng.randrange(30_000) for _ in range(6000)]
    spans = [
        (*rng.choices(keys, [8, 1, 1]), start, start + rng.randrange(-1, 9))
        for start in starts
    ]
    spans += [
        *spans[:50],
        ("hot", 9000, 19_000),
        ("hot", None, 5),
        ("a", 5, None),
        *[("hot", 25_000, 25_001)] * 2000,
    ]
    df = spark.createDataFrame(spans, "k string, since int, until int")
    merged_df = merge_intervals(df, ["k"], "since", "until", count("*"))
    assert_rows(
        merged_df, [span for key in keys for span in reference_merged_spans(key, spans)]
    )
    assert merge_intervals(df.filter("false"), [], "since", "until").collect() == []


def test_overlapping_outages_merge_and_open_outage_ends_at_as_of_date(spark, source):
    def make_outage(
        outage_id: int,
        opened_day: int,
        closed_day: int | None,
        plate: str | None = "AAA111",
    ) -> dict:
        opened_at, closed_at = (
            n and f"2024-03-{n:02} 00:00:00" for n in (opened_day, closed_day)
        )
        return {
            "id": outage_id,
            "vehicle_plate": plate,
            "date_created": opened_at,
            "issue_date_closed": closed_at,
        }

    included = [
        make_outage(1, 1, None),
        make_outage(1, 1, 4),
        make_outage(2, 2, 3),
        make_outage(3, 4, 5),
        make_outage(4, 8, 10),
    ]
    excluded = [
        make_outage(6, 12, 11),
        make_outage(7, 1, 2, plate=None),
        make_outage(8, 21, 22),
    ]
    source.land(
        make_response(
            "outages", {"data": [*included, make_outage(5, 19, None), *excluded] * 2}
        )
    )
    metrics_df = fleet_reliability(spark, source.dir, as_of=day("2024-03-21"))
    assert_rows(
        metrics_df, [("AAA111", 5, 3, 1, True, 8 * 24.0, 3 * 24.0, 6 * 24.0, 0.6)]
    )
