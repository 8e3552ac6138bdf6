"""Tests for column expression helpers."""

from fractions import Fraction

import pytest
from pyspark.sql.functions import array

from fleetwatt.functions import numbers, rules, text, times
from fleetwatt.sources.tables import literal_table
from tests.inputs import at, parse_clock_time, day

PARSER_CASES = {
    "squish": (text.squish, {" a \t b\r\nc ": "a b c", "  ": ""}),
    "title_case": (
        text.title_case,
        {"oPERADOR/a  de d'ñu": "Operador/A  De D'Ñu", " 3er-x ": " 3Er-X ", "": ""},
    ),
    "sentence_case": (text.sentence_case, {"éSTE Bus": "Éste bus"}),
    "strip_accents": (
        text.strip_accents,
        {"Ñandú Çà e\u0301 ǘ": "Nandu Ca e u", "й°": "й°"},
    ),
    "pascal_case": (
        text.pascal_case,
        {"NÍQUEL (NI)": "NiquelNi", "VISCOSIDAD A 40 °C": "ViscosidadA40C"},
    ),
    "digits": (text.digits, {"Z10-0123": "100123", "none": None}),
    "first_digits": (text.first_digits, {"Op. 007 x 8": "007", "none": None}),
    "second_word": (
        lambda c: text.nth_word(c, 2),
        {" 40110  BM701 extra": "BM701", "40000 ": None},
    ),
    "replace_words": (
        lambda c: text.replace_words(c, {"AV": "A$"}),
        {"AV AV AVE NAV": "A$ A$ AVE NAV"},
    ),
    "plain_number": (
        numbers.plain_number,
        {"-7.50": -7.5, "1e3": None, " 1": None, "1\n": None, "1.": None},
    ),
    "whole_number": (
        numbers.whole_number,
        {"9" * 18: int("9" * 18), "1" * 19: None, "-1": None, "": None},
    ),
    "comma_decimal": (
        numbers.comma_decimal,
        {"1.234,56": 1234.56, "n.d.": None, "1,2,3": None},
    ),
    "measured_number": (
        numbers.measured_number,
        {"15,873 m": 15873.0, "1.204.5": None, "-": None},
    ),
    "number_list": (
        numbers.number_list,
        {"2, 10,x,1 2,,1234567890, 3 ": [2, 10, 3], "": []},
    ),
    "iso_day": (
        times.iso_day,
        {"2024-02-29": day("2024-02-29"), "2023-02-29": None, "2024-2-9": None},
    ),
    "iso_time": (
        times.iso_time,
        {"2024-03-10 02:30:00": at("2024-03-10 02:30"), "2024-03-10 24:00:00": None},
    ),
    "day_first_day": (
        times.day_first_day,
        {"01/03/2024": day("2024-03-01"), "1/03/2024": None, "01/01/0000": None},
    ),
    "short_day": (
        lambda c: times.day_first_day(c, True),
        {"1/03/2024": day("2024-03-01"), "1/3/2024": None},
    ),
    "day_first_time": (
        lambda c: times.day_first_time(c, fraction=True),
        {
            "01/03/2024 06:38:15.25": at("2024-03-01 06:38:15.250"),
            "01/03/2024 06:38:15": None,
        },
    ),
    "fixed_offset": (
        lambda c: times.utc_to_local(c, "-05:00"),
        {"2024-01-01T03:00:00.000Z": at("2023-12-31 22:00")},
    ),
    "named_zone": (
        lambda c: times.utc_to_local(c, "CET"),
        {"2024-07-01T03:00:00.000Z": at("2024-07-01 05:00")},
    ),
    "compact_day": (
        times.compact_day,
        {"20240301": day("2024-03-01"), "20241301": None, "202403011": None},
    ),
    "spanish_day": (
        times.spanish_day,
        {"03 dic. 2023": day("2023-12-03"), "31 feb. 2023": None, "03 dec. 2023": None},
    ),
    "timetable_seconds": (
        times.timetable_seconds,
        {"25:10:00": 90600, "6:19:07": 22747, "6:60:00": None},
    ),
    "clock_seconds": (times.clock_seconds, {"23:59:59": 86399, "24:00:00": None}),
    "twelve_hours": (
        times.twelve_hour_seconds,
        {"12:00:01 a. m.": 1, "12:00:00 p. m.": 43200, "13:00:00 p. m.": None},
    ),
    "span_seconds": (
        times.span_seconds,
        {"P1DT1H5M": 90300, "PT0S": 0, "PT90M7S": 5407, "P1D": None},
    ),
    "yes_no": (rules.yes_no, {"SI": True, "NO": False, "si": None}),
}


def evaluate(spark, schema: str, rows: list, expression) -> list:
    return [
        value
        for (value,) in literal_table(spark, schema, rows).select(expression).collect()
    ]


@pytest.mark.parametrize("name", PARSER_CASES)
def test_text_is_parsed_strictly(spark, name):
    parser, cases = PARSER_CASES[name]
    cases = cases | {None: None}
    assert evaluate(
        spark, "text string", [(case,) for case in cases], parser("text")
    ) == list(cases.values())


@pytest.mark.parametrize("places", [0, 2, 3])
def test_round_ratio_matches_exact_fraction_rounding(spark, places):
    pairs = [
        (n / 10, d / 10)
        for n in range(-75, 75)
        for d in (-16, 2, 4, 6, 14, 16, 80, 560, 2000)
    ]
    expected = [
        float(round(Fraction(str(n)) / Fraction(str(d)), places)) for n, d in pairs
    ]
    rounded = evaluate(
        spark,
        "n double, d double",
        [*pairs, (1.0, 0.0)],
        numbers.round_ratio("n", "d", places),
    )
    assert rounded == [*expected, None]


def test_exact_sum_avoids_float_error_and_preserves_large_values(spark):
    sum_expr = numbers.exact_sum("x")
    assert evaluate(
        spark, "x double", [(0.1,), (0.2,), (-0.3,), (None,)], sum_expr
    ) == [0.0]
    assert evaluate(spark, "x double", [(1e300,), (1.0,)], sum_expr) == [1e300]


def test_doubles_are_formatted_without_scientific_notation(spark):
    rows = [(282.0,), (281.5,), (1e21,), (1e-7,), (-0.0,)]
    expected = ["282", "281.5", "1" + "0" * 21, "0.0000001", "0"]
    assert (
        evaluate(spark, "x double", rows, numbers.format_plain_decimal("x")) == expected
    )


def test_epoch_seconds_delta_differs_from_elapsed_seconds(spark):
    # These timestamps fall in the session time zone's DST gap, which must not affect the result.
    rows = [(at("2024-03-10 02:00:00.900"), at("2024-03-10 03:00:00.100"))]
    durations = array(
        times.to_epoch_seconds("b") - times.to_epoch_seconds("a"),
        times.elapsed_seconds("a", "b"),
    )
    assert evaluate(spark, "a timestamp_ntz, b timestamp_ntz", rows, durations) == [
        [3600, 3599]
    ]


def test_timestamp_ntz_round_trips_through_instant(spark):
    timestamps = [at("2024-03-10 02:30:00.000001"), parse_clock_time("00:00:00.5")]
    round_trip = times.from_instant(times.to_instant("t"))
    assert (
        evaluate(
            spark,
            "t timestamp_ntz",
            [(timestamp,) for timestamp in timestamps],
            round_trip,
        )
        == timestamps
    )


def test_out_of_range_excel_serial_dates_are_null(spark):
    rows = [(45352.9,), (3e6,), (-1e18,)]
    assert evaluate(spark, "n double", rows, times.from_excel_serial_date("n")) == [
        day("2024-03-01"),
        None,
        None,
    ]


def test_rule_order_takes_precedence_over_match_position(spark):
    label = rules.classify_by_rules(
        "text", [("door", "first"), ("glass", "second")], default="none"
    )
    assert evaluate(spark, "text string", [("glass door",), ("Door",)], label) == [
        "first",
        "none",
    ]


def test_rule_matching_empty_string_is_rejected():
    with pytest.raises(ValueError, match="matches empty text"):
        rules.classify_by_rules("text", [("door||glass", "label")])
