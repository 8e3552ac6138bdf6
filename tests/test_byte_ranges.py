"""Tests that byte-range reads match whole-file reads. All files, including the corrupt ones, are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwatt.plans.energy.meters import NO_DATE, NO_HOUR, hourly_meter_load
from fleetwatt.plans.operations.duty_days import driver_duty_days
from fleetwatt.plans.operations.schedules import schedule_load
from fleetwatt.plans.quality.history import case_review_history
from fleetwatt.sources import delimited, xml_records
from fleetwatt.sources.byte_ranges import (
    RANGE_BYTES_SETTING,
    CorruptFileError,
    ByteRange,
)
from fleetwatt.sources.delimited import Dialect
from fleetwatt.sources.files import read_delimited
from fleetwatt.sources.pages import BrokenPages, read_json_pages
from fleetwatt.sources.responses import read_feed_envelopes, read_feed_lines
from fleetwatt.sources.tables import empty_table
from tests.inputs import at, day, make_response
from tests.support import assert_rows, get_max_partition_share

# In UTF-16, the last five characters contain quote and line feed bytes, within a character or spanning two.
EDGE_CASE_CHARS = 'a ;"\n\r\x00#\\é🙂\ufeff\uffff\u0a22\u2200\u0100\u0a0a\u220a'
ENCODINGS = st.sampled_from(["UTF-8", "UTF-16LE", "UTF-16BE"])
NAMES = ["a", "b", "c"]


def parse_in_ranges(data: bytes, split_size: int, get_end_states, parse) -> list[tuple]:
    state, rows = 0, []
    for start in range(0, len(data), split_size):
        byte_range = ByteRange(
            pa.BufferReader(data), start, min(start + split_size, len(data)), state
        )
        state = get_end_states(byte_range)[state] if byte_range.end < len(data) else 0
        rows += [
            tuple(row.values())
            for batch in parse(byte_range._replace(last_state=state))
            for row in batch.to_pylist()
        ]
    return rows


def parse_csv_rows(text: str, split_size: int, dialect: Dialect) -> list[tuple]:
    return parse_in_ranges(
        text.encode(dialect.encoding),
        split_size,
        lambda byte_range: delimited.range_endings(dialect, byte_range),
        lambda byte_range: delimited.parse_range(dialect, NAMES, byte_range),
    )


def line_of(values) -> str:
    return (
        ";".join(
            "" if value is None else '"' + str(value).replace('"', '""') + '"'
            for value in values
        )
        + "\r\n"
    )


def session_with_split_size(spark, split_size: int):
    session = spark.newSession()
    session.conf.set(RANGE_BYTES_SETTING, str(split_size))
    return session


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text(EDGE_CASE_CHARS, max_size=40)] * 3), max_size=6
    ),
    ENCODINGS,
    st.integers(5, 90),
)
def test_values_round_trip_for_any_split_size(rows, encoding, split_size):
    text = "\ufeff" + "".join(map(line_of, [("A\n", "b", "c"), *rows]))
    assert_rows(parse_csv_rows(text, split_size, Dialect(";", encoding)), rows)


def test_long_values_with_nul_characters_round_trip():
    rows = [
        (
            "x" * (40 + n) + '\x00"' + "y" * n + ";\n",
            "z" * (90 + n) + "\x00",
            "w" * 20_000,
        )
        for n in range(40)
    ]
    assert (
        parse_csv_rows("".join(map(line_of, [NAMES, *rows])), 70_001, Dialect(";"))
        == rows
    )
    rows = [row[:2] + ("w",) for row in rows] * 400
    assert (
        parse_csv_rows("".join(map(line_of, [NAMES, *rows])), 1 << 25, Dialect(";"))
        == rows
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text('x;""\n\ufeff', max_size=40),
    ENCODINGS,
    st.integers(1, 12),
    st.booleans(),
    st.booleans(),
)
def test_stray_quotes_and_ragged_rows_parse_identically_for_any_split_size(
    text, encoding, split_size, header, quoted
):
    text = f"a;b;c\n{text}"
    dialect = Dialect(";", encoding, header, quoted)
    assert_rows(
        parse_csv_rows(text, split_size, dialect), parse_csv_rows(text, 1000, dialect)
    )


def test_rejects_encoding_without_byte_order():
    with pytest.raises(ValueError, match="byte order"):
        Dialect(encoding="UTF-16")


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16LE"])
def test_large_csv_is_split_across_tasks_and_matches_single_task_read(
    spark, source, encoding
):
    rows = [
        (str(n), f'note {n};\n"{n}";"\u0a22\u0100"\n' * (n % 5 + 1))
        for n in range(4000)
    ]
    path = source.write(
        "bulk.csv", "".join(map(line_of, [("id", "note"), *rows])).encode(encoding)
    )
    split_df = read_delimited(
        session_with_split_size(spark, 9001),
        [path],
        "id string, note string",
        ";",
        encoding,
    )
    unsplit_df = spark.read.csv(
        path, sep=";", header=True, escape='"', multiLine=True, encoding=encoding
    )
    assert_rows(split_df.select("id", "note"), unsplit_df.collect())
    assert (
        get_max_partition_share(unsplit_df) == 1
        and get_max_partition_share(split_df) < 0.2
    )


def test_feed_lines_match_between_raw_files_and_extract(spark, source):
    body = '1;"open;x;surplus\r\n\r\n2\r3;;\u0a0a\n' * 50
    source.write("loose/meter/S1/a.txt", f"\ufeff{body}".encode("utf-16-le") + b"\x00")
    source.land(make_response("meter", body, name="S1/a.txt"))
    expected_lines = [
        ("1", '"open', "x"),
        ("2", None, None),
        ("3", None, "\u0a0a"),
    ] * 50
    for data_dir in (source.dir, f"{source.dir}/loose"):
        empty_df = empty_table(
            session := session_with_split_size(spark, 101), "file_path string"
        )
        lines_df = read_feed_lines(
            session, data_dir, "meter", NAMES, ";", "UTF-16LE", skip=empty_df
        )
        assert_rows(lines_df, [(*line, "meter/S1/a.txt") for line in expected_lines])


def test_case_history_tracks_cases_across_both_exports(spark, source, warehouse):
    header = "Fila", "Familia", "Etapa", "Exportado", "Id Caso", "Estado", "Descripción"
    pending_rows = [
        (9, "DPV", 0, "2024-03-01", 1, None, "🙂\n"),
        (2, "DPV", 1, "2024-03-03", 1, "", None),
    ]
    pending_rows += [
        (1, "DPV", 1, "2024-03-03", 1, None, ""),
        (3, "ICO", 0, "2024-03-01", 1, "", None),
    ]
    final_rows = [
        (4, "DPV", 4, "2024-03-09", 1, "Cerrado", 'a;"b"\r\n'),
        (5, "DPV", 4, "2024-03-09", None, "x", "x"),
    ]
    paths = [
        source.write(
            f"{encoding}.csv", "".join(map(line_of, [header, *rows])).encode(encoding)
        )
        for encoding, rows in {"UTF-8": final_rows, "UTF-16LE": pending_rows}.items()
    ]
    first_seen, opened, closed = map(day, ["2024-03-01", "2024-03-03", "2024-03-09"])
    expected = [
        ("DPV", 1, 4, first_seen, opened, closed, 8, 2, "Cerrado", 'a;"b"\r\n', 9)
    ]
    expected.append(("ICO", 1, 1, first_seen, None, None, None, 0, "", None, 0))
    assert_rows(
        case_review_history(session_with_split_size(spark, 37), *paths, warehouse.root),
        expected,
    )

    for index, invalid_body in enumerate(["", "502 Bad Gateway"]):
        with pytest.raises(CorruptFileError):
            case_review_history(
                spark,
                paths[0],
                source.write(f"{index}.csv", invalid_body),
                warehouse.root,
            )
    assert_rows(warehouse.read("case_review_history"), expected)
    assert warehouse.run_log().filter("error LIKE '%not a case export'").count() == 2


RECORDS = [
    "<Task><A>é &amp; b</A></Task>",
    "<s:Task id='>'\n><A><![CDATA[</Task><!--]]></A></s:Task >",
    "<Task/>",
    "<Task><!-- <Task> --><TaskName>x</TaskName></Task>",
]
OTHER_MARKUP = [
    "<Tasks>\n",
    "<Block>-->]]></Block>",
    "<!-- <Task>old</Task> <![CDATA[ -->",
    "<![CDATA[<Task><!--]]>",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(RECORDS + OTHER_MARKUP), max_size=12), st.integers(1, 60)
)
def test_xml_records_are_read_exactly_once_for_any_split_size(fragments, split_size):
    data = "".join(fragments).encode()
    records = parse_in_ranges(
        data,
        split_size,
        xml_records.range_endings,
        lambda byte_range: xml_records.cut_records(["Task"], byte_range),
    )
    assert [text for _, text in records] == [
        fragment for fragment in fragments if fragment in RECORDS
    ]
    assert all(data.startswith(text.encode(), offset) for offset, text in records)


def test_large_xml_is_split_across_tasks_and_malformed_records_are_isolated(
    spark, source
):
    records = [
        f"<s:Task><s:N>{n}</s:N><Note>{'x' * (50_000 if n == 7 else 9)}</Note></s:Task>"
        for n in range(3000)
    ]
    malformed = {
        5: "<Task><N>5</Task>",
        900: "<Task><N>900</N>",
        901: "<Task><N>a & b</N></Task>",
        2999: "<Task><N>29",
    }
    path = source.write(
        "big.xml",
        "<Envelope><Body>"
        + "".join(malformed.get(n, text) for n, text in enumerate(records)),
    )
    records_df = xml_records.read_xml_records(
        session_with_split_size(spark, 5000), [path], "Task", "N int"
    )
    assert_rows(
        records_df.filter("NOT malformed").select("N"),
        [(n,) for n in range(3000) if n not in malformed],
    )
    assert_rows(
        records_df.filter("malformed").select("xml"),
        [(text,) for text in malformed.values()],
    )
    assert get_max_partition_share(records_df) < 0.3
    assert (
        xml_records.read_xml_records(spark, [], "Task", "N int").columns
        == records_df.columns
    )


def test_duty_days_count_overlaps_and_report_invalid_tasks(spark, source, warehouse):
    def make_task(
        start: str, end: str, date: str = "01/03/2024", driver: str = "7"
    ) -> str:
        times = f"<StartTime>{start}</StartTime><EndTime>{end}</EndTime>"
        return (
            f"<Task><Date>{date}</Date><CodeDriver>{driver}</CodeDriver>{times}</Task>"
        )

    tasks = [
        make_task("PT4H", "PT8H"),
        make_task("PT240M", "PT8H"),
        make_task("PT5H", "PT7H"),
        make_task("PT6H", "PT9H"),
    ]
    tasks += [
        make_task("PT23H", "P1DT2H"),
        make_task("PT1H", "PT2H", "02/03/2024"),
        make_task("PT2H", "PT3H", "02/03/2024"),
    ]
    invalid_tasks = {
        "no driver": make_task("PT1H", "PT2H", driver=""),
        "unreadable date": make_task("PT1H", "PT2H", "31/02/2024"),
        "unreadable time": make_task("1:00", "PT2H"),
        "does not end after its start": make_task("PT2H", "PT2H"),
        "malformed": make_task("PT1H", "PT2H").replace("</Date>", ""),
    }
    path = source.write(
        "schedule.xml",
        f"<Envelope><Body>{''.join([*invalid_tasks.values(), *tasks])}</Body></Envelope>",
    )
    expected = [
        (
            "7",
            day("2024-03-01"),
            4,
            at("2024-03-01 04:00"),
            at("2024-03-02 02:00"),
            8 * 3600,
            3 * 3600,
            None,
        )
    ]
    expected += [
        (
            "7",
            day("2024-03-02"),
            2,
            at("2024-03-02 01:00"),
            at("2024-03-02 03:00"),
            7200,
            0,
            -3600,
        )
    ]
    assert_rows(driver_duty_days(spark, path, warehouse.root), expected)
    assert_rows(
        warehouse.read("rejected_tasks").select("reason", "xml"), invalid_tasks.items()
    )

    for index, invalid_body in enumerate(
        ["", "<html>502 Bad Gateway</html>", f"<Envelope><Body>{tasks[0]}"]
    ):
        with pytest.raises(CorruptFileError):
            driver_duty_days(
                spark, source.write(f"{index}.xml", invalid_body), warehouse.root
            )
    assert_rows(warehouse.read("driver_duty_days"), expected)
    assert warehouse.run_log().filter("error LIKE '%not a whole response'").count() == 3


def test_raw_schedule_files_are_read_in_ranges_and_match_landed_extract(
    spark, source, warehouse
):
    template = "<s:{0}><Date>01/03/2024</Date><Service>é &amp; {1}</Service><StartTime>PT{1}M</StartTime></s:{0}>"
    records = "".join(
        template.format(tag, n)
        for n in range(200)
        for tag in ("Task", "Block", "Summary")
    )
    valid_xml = f'<?xml version="1.0"?><s:Envelope xmlns:s="urn:s"><s:Body>{records}</s:Body></s:Envelope>\n'
    bodies = {
        "whole": valid_xml,
        "none": "<Envelope/>",
        "cut": valid_xml[:-24],
        "flawed": valid_xml.replace("&amp; 77", "& 77"),
    }
    for name, body in bodies.items():
        source.land(make_response("schedule", body, name=name))
        source.write(f"loose/schedule/S1/{name}", body)

    session = session_with_split_size(spark, 3000)
    raw_dir = f"{source.dir}/loose"
    expected = schedule_load(spark, source.dir).collect()
    assert len(expected) == 200 * 5
    assert_rows(schedule_load(session, raw_dir, warehouse.root), expected)
    rejected_df = warehouse.read("schedule_rejected_files")
    assert_rows(
        rejected_df,
        [(f"schedule/S1/{name}", "malformed") for name in ("cut", "flawed")],
    )
    assert (
        get_max_partition_share(
            read_feed_envelopes(session, raw_dir, "schedule", ["Task"])
        )
        < 0.25
    )


def test_raw_meter_files_are_read_in_ranges_and_rejected_on_any_invalid_reading(
    spark, source, warehouse
):
    def make_reading(n: int) -> str:
        hours = "".join(f"<hora{hour}>{n}.{hour}</hora{hour}>" for hour in range(24))
        return f"<reading><fecha>2024-03-{n:02}</fecha><funcion>principal</funcion><canal>kWhD</canal>{hours}</reading>"

    valid_xml = f"<response>{''.join(map(make_reading, range(1, 31)))}</response>"
    missing_hour_xml = valid_xml.replace(">2.5<", "><")
    for site, body in {
        "A": valid_xml,
        "B": missing_hour_xml,
        "C": missing_hour_xml.replace("03-29", "03-99"),
        "D": missing_hour_xml[:-11],
    }.items():
        source.land(make_response("hourly_meter", body, site=site))
        source.write(f"loose/hourly_meter/{site}/march", body)

    expected = [
        ("A", day(f"2024-03-{n:02}"), "kWhD", h, float(f"{n}.{h}"))
        for n in range(1, 31)
        for h in range(24)
    ]
    assert_rows(hourly_meter_load(spark, source.dir), expected)
    assert_rows(
        hourly_meter_load(
            session_with_split_size(spark, 1500), f"{source.dir}/loose", warehouse.root
        ),
        expected,
    )
    reasons = {"B": NO_HOUR, "C": NO_DATE, "D": "malformed"}
    rejected_df = warehouse.read("hourly_meter_rejected_files")
    assert_rows(
        rejected_df,
        [(f"hourly_meter/{site}/march", reason) for site, reason in reasons.items()],
    )


def test_distinguishes_invalid_json_pages_from_empty_pages(spark, source):
    valid_bodies = {
        "a [1]+é.json": '\ufeff{"items": [{"n": 1},\n {"n": "x"}, null]}',
        "b.json": '{"items": []}',
    }
    invalid_bodies = [
        "",
        "502 Bad Gateway",
        '{"items": [{"n": 2}], "pa',
        '{"error": 1}',
        "[]",
    ]
    invalid_bodies += ['{"items": null}', '{"items": {}}']
    bodies = valid_bodies | {
        f"x{index}.json": body for index, body in enumerate(invalid_bodies)
    }
    paths = [source.write(name, body) for name, body in bodies.items()]
    pages = read_json_pages(spark, source.dir, paths, "n int", "items")
    assert pages.broken == paths[2:]
    assert_rows(pages.records.select("n"), [(1,), (None,)])
    with pytest.raises(BrokenPages, match="7 broken"):
        pages.complete()
