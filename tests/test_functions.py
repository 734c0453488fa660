"""Column functions on edge values. All junk and broken text here is made up for the tests."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from hearthlake.functions import arrays, dates, geo, json_values, numbers, text
from tests.support import evaluate_column_function, instant, settings

CASES = {
    text.clean_text: {
        "  a\t b \n": "a b",
        "a\v\fb\r\nc": "a b c",
        " N/A ": None,
        "NA": None,
        "None": None,
        "": None,
        "   ": None,
        "\t": "",
        "\tnull": "null",
        "nan": "nan",
        "a\u00a0\u00a0b\u200b": "a\u00a0\u00a0b\u200b",
        "long  " * 20_000: " ".join(["long"] * 20_000),
    },
    text.remove_space: {"http://a b\t/c": "http://ab/c", "a\u00a0b": "a\u00a0b"},
    text.tighten_commas: {"a , b ,c": "a, b,c", ", a": ", a"},
    text.replace_line_break_tags: {
        "<br/>a<BR>b<br />c<p>d": " a<BR>b c<p>d",
        "a <br> <br > b<br>": "a b ",
        "<br/ >": "<br/ >",
        "<br>" * 10_000: " ",
    },
    text.title_case: {
        "SEMI-FURNISHED": "Semi-furnished",
        "north - east": "North - East",
        "ÉLAN a,b": "Élan A,b",
        "": "",
    },
    numbers.to_integer: {
        **{
            "3": 3,
            "5.7": 5,
            "-1.5": -1,
            ".5": 0,
            "-.5": 0,
            "5.": 5,
            "+12": 12,
            "007": 7,
            "0" * 50 + "1": 1,
        },
        **{
            "9007199254740993": 2**53 + 1,
            "9007199254740993.0": 2**53 + 1,
            "4.99999999999999999999": 4,
        },
        **{"-9223372036854775808": -(2**63), "9223372036854775807.9": 2**63 - 1},
        **dict.fromkeys(
            [
                "5+",
                "Ground",
                "1e3",
                "1,200",
                "",
                ".",
                "-",
                "1.2.3",
                "5\n",
                "٣",
                "9223372036854775808",
            ]
        ),
    },
    numbers.to_number: {
        "850": 850.0,
        " 12.5 ": 12.5,
        "-3": -3.0,
        **dict.fromkeys(["1,150", "NaN", "inf", "12d", ""]),
    },
    dates.parse_instant: {
        "2024": instant(),
        "2024-02": instant(31),
        "2024-02-29": instant(59),
        "2024-01-01 03:04:05": instant(hours=3, minutes=4, seconds=5),
        "2024-01-01T05:30:00+05:30": instant(),
        "2023-12-31 16:00:00-08:00": instant(),
        "2024-03-10T02:30:00": instant(69, hours=2.5),
        "2024-01-01T00:00:00.1234569Z": instant(microseconds=123456),
        **dict.fromkeys(
            [
                "",
                "now",
                "epoch",
                "12:30:00",
                "05-03-2024",
                "1709251200",
                "2023-02-29",
                "2024-01-01 junk",
            ]
        ),
        **dict.fromkeys(
            ["2024-01-01 25:00:00", "2024-01-01T00:00:00Zx", "20240101", "2024-13"]
        ),
    },
    dates.parse_month_label: {
        "Dec '26": date(2026, 12, 1),
        "JAN '00": date(2000, 1, 1),
        "may '99": date(2099, 5, 1),
        **dict.fromkeys(
            [
                "Immediately",
                "2025-03",
                "December '26",
                "Dec '2026",
                "Dec 26",
                "Foo '26",
                " Dec '26",
            ]
        ),
    },
    arrays.parse_text_list: {
        "[]": [],
        '["a","a "," b","null",null,1,"A"]': ["a", "b", "1", "A"],
        '["", "NA", "\\t"]': [""],
        '[true,{"k": 1}]': ["true", '{"k":1}'],
        **{
            value: [value]
            for value in (
                "Lift, Park",
                '{"a":1}',
                '"x"',
                "123",
                "[1,2",
                '["Lift","Gar',
                '["a",b]',
            )
        },
        "": [],
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_edge_case_values(spark, function, ansi):
    cases = {**CASES[function], None: None}
    with settings(spark, ansi_enabled=ansi):
        assert (
            dict(zip(cases, evaluate_column_function(spark, function, cases))) == cases
        )


def test_edit_labels_are_parsed_relative_to_file_utc_date(spark):
    cases = {
        "Today": instant(60),
        "YESTERDAY": instant(59),
        "jan 05, '24": instant(4),
        "Feb '24": instant(31),
        "2024-01-02 06:00:00": instant(1.25),
        **dict.fromkeys(
            ["Jan 5, '24", "Feb 30, '24", "Jan 00, '24", "3 days ago", "", None]
        ),
    }
    parsed = evaluate_column_function(
        spark,
        lambda label: dates.parse_edit_label(label, lit(instant(60, hours=1))),
        cases,
    )
    assert dict(zip(cases, parsed)) == cases


def test_utc_date_handles_midnight_and_pre_epoch_timestamps(spark):
    timestamps = [instant(), instant(microseconds=-1), instant(-30_000, hours=1)]
    assert evaluate_column_function(spark, dates.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_is_valid_json_requires_single_strict_value(spark):
    valid = ['{"a":1}', " [1]\n", "null", "3", '"x"', '{"a":1,"a":2}']
    invalid = [
        "",
        " ",
        '{"a":1} x',
        '{"a":1}]',
        "{},{}",
        "{}{}",
        "{'a':1}",
        '{"a":NaN}',
        "[1,]",
        '{"a":',
        "<html>",
        None,
    ]
    assert (
        evaluate_column_function(spark, json_values.is_valid_json, valid + invalid)
        == [True] * 6 + [False] * 12
    )


def test_band_lower_bounds_are_inclusive(spark):
    labels = evaluate_column_function(
        spark,
        lambda n: numbers.band(n, "low", {5: "mid", 20: "top"}),
        [4, 5, 19, 20, None],
        "int",
    )
    assert labels == ["low", "mid", "mid", "top", None]


def test_percentages_round_exact_ties_away_from_zero(spark):
    amounts = [2000.1, 1999.9, 2000.0, None]
    actual = evaluate_column_function(
        spark,
        lambda amount: numbers.percent_above(amount, lit(2000.0)),
        amounts,
        "double",
    )
    assert actual == [0.01, -0.01, 0, None]
    assert evaluate_column_function(
        spark, lambda base: numbers.percent_above(lit(1), base), [0, -5], "int"
    ) == [None, None]


def test_text_set_drops_nulls_empty_strings_and_duplicates(spark):
    lists = [["a", None, "", "a", " "], [], None]
    assert evaluate_column_function(spark, arrays.text_set, lists, "array<string>") == [
        ["a", " "],
        [],
        [],
    ]


def test_validates_coordinates(spark):
    cases = {
        (0.0, 5.0): True,
        (90.0, -180.0): True,
        (0.0, 0.0): False,
        (91.0, 5.0): False,
        (None, 5.0): False,
    }
    actual = evaluate_column_function(
        spark,
        lambda p: geo.is_usable_position(p.y, p.x),
        cases,
        "struct<y: double, x: double>",
    )
    assert actual == list(cases.values())
