"""Tests for string parsing against pure Python references. All malformed inputs are synthetic."""

import math
import re
from datetime import date
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from fleetmend.functions import parsing
from tests.small_fleet import EDGE_CASE_DATES, EDGE_CASE_NUMBERS
from tests.support import settings, make_dataframe

DATE_PATTERN = "([0-9]{4})-([0-9]{2})-([0-9]{2})"


def reference_parse_number(text):
    is_decimal = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def reference_parse_date(text, pattern=f" *{DATE_PATTERN}(?:[ T].*)?"):
    match = re.fullmatch(pattern, text or "", re.DOTALL)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def single_edit_variants(text):
    """Return variants of ``text`` with one character deleted, replaced or inserted."""
    edits = product(range(len(text) + 1), ["", *" T-+09x\t\n"], (0, 1))
    return [
        text[:pos] + char + text[pos + num_deleted :]
        for pos, char, num_deleted in edits
    ]


def evaluate(spark, texts, *functions):
    df = make_dataframe(
        spark, "given string, text string", [(text, text) for text in texts]
    )
    for function in functions:
        df = df.withColumn("text", function("text"))
    return dict(df.collect())


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def any_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_finite_number_parses_only_finite_decimals(any_mode):
    short_texts = map("".join, product(["", *"01.+-eEdfxp \t"], repeat=4))
    texts = {
        *EDGE_CASE_NUMBERS,
        *short_texts,
        *single_edit_variants("0x1p1"),
        *single_edit_variants("-1.5e+10"),
    }
    assert evaluate(any_mode, texts, parsing.finite_number) == {
        t: reference_parse_number(t) for t in texts
    }


def test_leading_day_parses_only_valid_date_prefixes(any_mode):
    texts = {
        *EDGE_CASE_DATES,
        *single_edit_variants("2024-02-29"),
        *single_edit_variants(" 2023-12-01T10:00"),
    }
    expected = {text: reference_parse_date(text) for text in texts}
    assert evaluate(any_mode, texts, parsing.leading_day) == expected
    assert (
        evaluate(any_mode, texts, parsing.without_time, parsing.leading_day) == expected
    )


def test_request_day_accepts_unpadded_dates_and_rejects_surrounding_text(any_mode):
    texts = {
        *EDGE_CASE_DATES,
        *single_edit_variants("2024-02-09"),
        *single_edit_variants("2023-2-29"),
    }
    expected = {
        text: reference_parse_date(text, DATE_PATTERN.replace("{2}", "{1,2}"))
        for text in texts
    }
    assert evaluate(any_mode, texts, parsing.request_day) == expected


def test_date_formats_normalize_to_same_grouping_key(spark):
    texts = ["2024-02-03", "  2024-02-03 ", "2024-02-03T10:00", "2024-02-03 10:00:00.5"]
    assert set(evaluate(spark, texts, parsing.without_time).values()) == {"2024-02-03"}


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats().map(repr) | st.text("0123456789.e+- "), min_size=30))
def test_numbers_are_parsed_without_precision_loss(spark, texts):
    assert evaluate(spark, texts, parsing.finite_number) == {
        t: reference_parse_number(t) for t in texts
    }


def test_aircraft_id_is_extracted_from_end_of_file_stem(spark):
    cases = {
        "9-XA-AAA.csv": "XA-AAA",
        "XA-AAA_2.txt": "-AAA_2",
        "É.csv": "É",
        "csv": "",
    }
    assert evaluate(spark, cases, parsing.aircraft_of_file) == cases


def test_semicolon_fields_strips_only_enclosing_quotes(spark):
    cases = {'"a";b;""': ["a", "b", ""], ";": ["", ""], 'a"b";" c"': ['a"b"', " c"]}
    assert evaluate(spark, cases, parsing.semicolon_fields) == cases
