"""Compare byte-range reads of JSON lists with whole-file parsing. Responses are synthetic, some deliberately malformed."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwatt.plans.operations.incidents import driver_incident_refresh
from fleetwatt.sources.byte_ranges import (
    RANGE_BYTES_SETTING,
    ByteRange,
    build_file_listing,
)
from fleetwatt.sources.json_lists import (
    cut_lists,
    range_changes,
    read_list_chunks,
    state_after,
)
from fleetwatt.sources.responses import parse_json_records, read_feed_lists
from tests.inputs import make_response
from tests.support import assert_rows, get_max_partition_share

TEXTS = st.text('a"\\,[]{}é🙂\n', max_size=6)
VALUES = st.recursive(
    st.none() | st.integers() | TEXTS,
    lambda inner: st.lists(inner) | st.dictionaries(TEXTS, inner),
)
INVALID_JSON_LISTS = [
    "[1,,2]",
    "[1,]",
    "[,1]",
    "[1,2",
    '[1,"a]',
    "[1,2}",
    "[1,2][3,4]",
    "[1] x",
    "]",
    " ",
    '{"a": 1, "b": [2]}',
]


def parse_whole_list(text: str | None) -> list | None:
    try:
        parsed = json.loads(text or "")
    except ValueError:
        return None
    return parsed if isinstance(parsed, list) else None


def split_into_chunks(text: str, range_bytes: int) -> list[str | None]:
    file, state, chunks = pa.BufferReader(text.encode()), 0, []
    for start in range(0, file.size(), range_bytes):
        byte_range = ByteRange(
            file, start, min(start + range_bytes, file.size()), state
        )
        state = state_after(range_changes(byte_range), state)
        chunks += [
            batch["body"][0].as_py()
            for batch in cut_lists(byte_range._replace(last_state=state))
        ]
    return chunks


def parse_in_ranges(text: str, range_bytes: int) -> list | None:
    parsed_chunks = [
        parse_whole_list(chunk) for chunk in split_into_chunks(text, range_bytes)
    ]
    return (
        None
        if None in parsed_chunks
        else [entry for entries in parsed_chunks for entry in entries]
    )


@pytest.fixture
def session(spark):
    small_range_session = spark.newSession()
    small_range_session.conf.set(RANGE_BYTES_SETTING, "997")
    return small_range_session


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(VALUES, max_size=5),
    st.sampled_from([None, 1]),
    st.integers(1, 40),
    st.data(),
)
def test_range_parsing_matches_full_parse_for_valid_and_corrupted_lists(
    entries, indent, range_bytes, data
):
    text = json.dumps(entries, ensure_ascii=False, indent=indent)
    assert parse_in_ranges(f"\ufeff {text}\n", range_bytes) == entries
    index = data.draw(st.integers(0, len(text) - 1))
    for corrupted in (
        text[: index + 1],
        text[:index] + data.draw(st.sampled_from('"\\,[]{} ')) + text[index + 1 :],
    ):
        assert parse_in_ranges(corrupted, range_bytes) == parse_whole_list(corrupted)


@pytest.mark.parametrize("text", INVALID_JSON_LISTS)
def test_invalid_list_is_rejected_for_every_range_size(text):
    assert all(
        parse_in_ranges(text, range_bytes) is None
        for range_bytes in range(1, len(text) + 1)
    )


def test_entries_spanning_ranges_stay_intact_and_chunk_size_is_bounded():
    entries = [1, "\\" * 40_000 + '",', {"deep": [[2, 3]] * 9000}, 4]
    assert parse_in_ranges(json.dumps(entries), 20_001) == entries
    chunks = split_into_chunks(json.dumps(list(range(900_000))), 1 << 25)
    assert (
        max(map(len, chunks)) < 1.1e6
        and sum(len(parse_whole_list(chunk)) for chunk in chunks) == 900_000
    )


def test_response_is_split_across_tasks_and_fully_rejected_if_malformed(
    session, source
):
    records = [
        {"n": number, "note": f'"}}, {{"n": {number}\\'} for number in range(2000)
    ]
    text = json.dumps(records)
    bodies = {
        "sound": text,
        "none": "[]",
        "cut": text[:-1],
        "flawed": text.replace(": 777,", ": 7 7,"),
        "error": "502",
    }
    for name, body in bodies.items():
        source.land(make_response("log", body, name=f"S1/{name}"))
        source.write(f"loose/log/S1/{name}", body)
    for data_dir in (source.dir, f"{source.dir}/loose"):
        feed_lists = read_feed_lists(session, data_dir, "log")
        assert_rows(
            parse_json_records(feed_lists.files, "n int, note string", keep=[]),
            [record.values() for record in records],
        )
        assert_rows(
            feed_lists.malformed,
            [(f"log/S1/{name}", "malformed") for name in ("cut", "flawed", "error")],
        )
    assert (
        get_max_partition_share(
            read_list_chunks(
                build_file_listing(session, [f"{source.dir}/loose/log/S1/sound"])
            )
        )
        < 0.6
    )


def test_truncated_full_log_fetch_does_not_overwrite_incidents(
    session, source, warehouse
):
    entry = {
        "fecha": "2024-03-30",
        "tipo_novedad": "Ausentismo",
        "operador": "100001 ANA",
        "puntos_pm_conciliados": 2,
    }
    text = json.dumps(
        [entry | {"idNovedad": incident_id} for incident_id in range(300)]
    )
    source.land(make_response("driver_log", text))
    source.write("loose/driver_log/S1/sound", text)
    source.write(
        "loose/driver_log/S2/cut", text.replace("Ausentismo", "Infracciones")[:-9]
    )
    expected = driver_incident_refresh(session, source.dir).drop("loaded_on").collect()
    assert expected
    assert_rows(
        driver_incident_refresh(session, f"{source.dir}/loose", warehouse.root).drop(
            "loaded_on"
        ),
        expected,
    )
