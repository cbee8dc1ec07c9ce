"""Tests for the cleaning rules, using hand-picked cases and an exact-arithmetic reference."""

from __future__ import annotations

import math
import re
from datetime import date
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import expr

from tests.support.comparison import assert_same_rows, to_tuples
from transitloom.functions.clocks import (
    time_to_seconds,
    seconds_to_minutes,
    format_time_of_day,
    to_date,
)
from transitloom.functions.values import (
    NULL_TOKENS,
    zero_pad_time,
    to_integer,
    to_real,
    to_text,
)
from transitloom.model import TABLES
from transitloom.operators.cleaning import align_columns, clean_table
from transitloom.sources.opening import open_raw


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: str | Column, texts) -> dict:
        column = expr(expression) if isinstance(expression, str) else expression
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(to_tuples(df.select("text", column)))

    return evaluate_expression


def test_null_tokens_match_exactly(evaluate):
    unchanged = ["na", "none", " NA", "NA ", "007", " "]
    expected = dict.fromkeys([*NULL_TOKENS, None]) | {text: text for text in unchanged}
    assert evaluate(to_text("text"), expected) == expected


def test_to_integer_parses_only_exact_64_bit_integers(evaluate):
    expected = {
        **dict.fromkeys(
            ["3", "+3", "3 ", " 3", "3.0", "3.", "003", "0.3e1", "300E-2"], 3
        ),
        **dict.fromkeys(["3.5", "abc", "1d", "0x10", "inf", "3\n", "3\t"]),
        **dict.fromkeys(["٣", ".", "1e", "", None]),
        **dict.fromkeys(
            ["1e999", "1e-999999999", "1e999999999", f"3.{'0' * 50}1", str(2**63)]
        ),
        **dict.fromkeys(["-0", ".0", "0e999999999999"], 0),
        "9007199254740993.0": 9007199254740993,
        str(-(2**63)): -(2**63),
        f"{2**63 - 1}.00": 2**63 - 1,
        f"1{'0' * 50}e-50": 1,
    }
    assert evaluate(to_integer("text"), expected) == expected


def test_to_real_parses_only_finite_decimals(evaluate):
    expected = {"3.5": 3.5, " -1e2 ": -100.0, ".5": 0.5, "1e-999": 0.0}
    expected |= dict.fromkeys(
        ["1,5", "1d", "1f", "inf", "Infinity", "NaN", "1e999", "0x1p3"]
    )
    assert evaluate(to_real("text"), expected) == expected


def test_numeric_parsing_matches_exact_arithmetic(evaluate):
    rng = Random(0)
    fragments = [*"0000123456789..-+ ", "00000", "922337203685", "e1", "e-2", "E+17"]
    texts = {"".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(6_000)}
    texts = {text for text in texts if not re.search(r"[eE][+-]?\d{4}", text)}
    integers = evaluate(to_integer("text"), texts)
    reals = evaluate(to_real("text"), texts)
    for text in texts:
        try:
            exact, nearest = Fraction(text), float(text)
        except ValueError:
            assert (integers[text], reals[text]) == (None, None), text
            continue
        is_int64 = exact.denominator == 1 and -(2**63) <= exact < 2**63
        assert integers[text] == (int(exact) if is_int64 else None), text
        assert reals[text] == (nearest if math.isfinite(nearest) else None), text


def test_zero_pad_time_normalises_only_the_hour(evaluate):
    unchanged = [
        "25:10:00",
        "100:00:00",
        "6:00",
        "1:2:3:4",
        "noon",
        f"{'9' * 30}:00:00",
    ]
    expected = {text: text for text in unchanged} | {
        "6:00:00": "06:00:00",
        "006:00:00": "06:00:00",
        "6:5:3": "06:5:3",
        "6::": "06::",
        " +7 :10:00": "07:10:00",
        "-0:10:00": "00:10:00",
        "-05:10:00": "-5:10:00",
        **dict.fromkeys(
            ["ab:00:00", ":00:00", "+-1:00:00", "6.0:00:00", "", "N/A", None]
        ),
    }
    assert evaluate(zero_pad_time("text"), expected) == expected


def test_time_to_seconds_parses_only_well_formed_times(evaluate):
    expected = {"00:00:00": 0, "25:10:05": 90_605, "999:59:59": 3_599_999}
    expected |= dict.fromkeys(
        ["06:75:00", "06:00", "1000:00:00", "06:00:00 ", "06:00:00\n", "-1:00:00"]
    )
    assert evaluate(time_to_seconds("text"), expected) == expected
    assert evaluate(format_time_of_day("bigint(text)"), ["90605"]) == {
        "90605": "01:10:05"
    }


def test_to_date_parses_only_valid_dates(evaluate):
    expected = {
        "20240229": date(2024, 2, 29),
        "00010101": date.min,
        "15821010": date(1582, 10, 10),
    }
    expected |= dict.fromkeys(
        ["20250229", "00000101", "2025-06-11", "2025611", "20251301", None]
    )
    assert evaluate(to_date("text"), expected) == expected


def test_seconds_to_minutes_rounds_half_away_from_zero(evaluate):
    expected = {
        "615": 10.3,
        "609": 10.2,
        "-615": -10.3,
        "608": 10.1,
        "-2": 0.0,
        None: None,
    }
    assert evaluate(seconds_to_minutes("bigint(text)"), expected) == expected


def test_align_columns_adds_drops_and_reorders_by_exact_name(spark):
    df = spark.createDataFrame(
        [("x", "Wrong", "a")], "extra string, Agency_Name string, agency_id string"
    )
    aligned = align_columns(df, TABLES["agency"].raw_schema)
    assert aligned.columns == TABLES["agency"].raw_schema.names
    assert to_tuples(aligned) == [(None, "a", None, None, None, None, None)]


@pytest.mark.parametrize("name", TABLES)
def test_cleaning_keeps_all_rows_and_is_idempotent(spark, awkward, name):
    table = TABLES[name]
    raw = open_raw(spark, awkward).table(name)
    cleaned_once = clean_table(raw, table)
    cleaned_twice = clean_table(align_columns(cleaned_once, table.raw_schema), table)
    assert cleaned_once.schema.simpleString() == table.schema.simpleString()
    assert cleaned_once.count() == raw.count()
    assert_same_rows(cleaned_twice.toArrow(), cleaned_once.toArrow())
