"""Tests for CSV line, field and weather response parsing against pure-Python parsers. Corrupt inputs are synthetic."""

import itertools
import json
import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from frostline.functions.csv_text import parse_field, split_fields, split_lines
from frostline.runtime import create_small_dataframe
from frostline.schemas import DATE, DOUBLE, LONG, TEXT, build_schema


def apply_to_texts(spark, column_fn, texts):
    df = create_small_dataframe(
        spark, [(text,) for text in texts], build_schema(text=TEXT)
    ).repartition(2)
    return dict(df.select("text", column_fn(col("text"))).collect())


def reference_split_fields(line):
    """Split a CSV line into fields one character at a time. Return None if the quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"':
            if state == "bare":
                return None
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare" if state == "start" else state
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a ,"', repeat=length)
    ]
    assert apply_to_texts(spark, split_fields, lines) == {
        line: reference_split_fields(line) for line in lines
    }


def test_split_fields_handles_very_long_fields_and_lines(spark):
    long_field = '"' + 'say ""hi"", ' * 50_000 + '"'
    many_fields = '"a",' * 50_000
    actual = apply_to_texts(spark, split_fields, [long_field, many_fields])
    assert actual == {
        long_field: ['say "hi", ' * 50_000],
        many_fields: ["a"] * 50_000 + [""],
    }


def test_split_lines_splits_only_on_line_feeds_and_drops_empty_lines(spark):
    expected = {
        "\N{BOM}a\r\n\r\nb\n\nc": ["a", "b", "c"],
        "a\rb\r\r\n \n": ["a\rb\r", " "],
        "a\n\N{BOM}b": ["a", "\N{BOM}b"],
        "\N{BOM}": [],
        None: [],
    }
    assert apply_to_texts(spark, split_lines, expected) == expected


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            DOUBLE,
            {" 1.5 ": 1.5, "-.5": -0.5, "+5.": 5.0, "1E-2": 0.01, "1e-999": 0.0},
            [
                "",
                " ",
                "NaN",
                "inf",
                "1e999",
                "21,5",
                "1d",
                "0x1p3",
                "1_0",
                ".",
                "e5",
                "\t1",
                "1\n",
            ],
        ),
        (
            LONG,
            {" +07 ": 7, str(-(2**63)): -(2**63)},
            ["1.0", "1e3", str(2**63), "-", "7L"],
        ),
        (
            DATE,
            {" 2024-02-29 ": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-1", "2025-01", "2025-01-01 08:00"],
        ),
        (TEXT, {" Padded ": " Padded ", "null": "null"}, [""]),
    ],
)
def test_parse_field_accepts_only_strict_formats(spark, kind, accepted, refused):
    expected = accepted | dict.fromkeys(refused)
    assert (
        apply_to_texts(spark, lambda text: parse_field(text, kind), expected)
        == expected
    )


def reference_parse_reading(body):
    try:
        daily = json.loads(body)["daily"]
        series = [daily["temperature_2m_mean"], daily["relative_humidity_2m_mean"]]
        first_values = tuple(values[0] for values in series)
    except (ValueError, LookupError, TypeError, RecursionError):
        return None, None
    all_finite_numbers = all(
        type(value) in (int, float) and math.isfinite(value) for value in first_values
    )
    return tuple(map(float, first_values)) if all_finite_numbers else (None, None)
