"""Tests for the shared column expressions."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

import pytest

from stallworks.functions.dates import (
    calendar_days,
    elapsed_hours,
    utc_date,
    utc_hour,
    utc_month,
)
from stallworks.functions.geo import EARTH_RADIUS_KM, great_circle_km
from stallworks.functions.text import fold_name, title_case, words
from tests.support import assert_same_rows, utc_timestamp


def to_nfd(text: str) -> str:
    return unicodedata.normalize("NFD", text)


def assert_maps(spark, column_fn, expected: dict) -> None:
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.select("text", column_fn("text")).collect()) == expected


def test_title_case_capitalizes_after_punctuation_but_not_apostrophes_or_digits(spark):
    expected = {
        "ÁGUAS d'ouro-sul": "Águas D'ouro-Sul",
        "SÃO  luz do éden ": "São  Luz Do Éden ",
        "x/y&z(2a)": "X/Y&Z(2a)",
        "a\tb\nc": "A\tB\nC",
        "a\N{NO-BREAK SPACE}b=c": "A\N{NO-BREAK SPACE}b=c",
        to_nfd("ÉVORA"): to_nfd("Évora"),
        "ǆa ßa ÿa": "Ǆa SSa Ÿa",
        "İZMIR": "İzmir",
        "новый город": "Новый Город",
        "": "",
        None: None,
    }
    assert_maps(spark, title_case, expected)


def test_fold_name_normalizes_accents_case_and_punctuation(spark):
    expected = {
        " São-Luz  2. ": "sao luz 2",
        to_nfd("SÃO"): "sao",
        "--": "",
        None: None,
    }
    assert_maps(spark, fold_name, expected)


def test_tokenization_preserves_accents_and_does_not_truncate_long_text(spark):
    expected = {
        to_nfd("ÓTIMO") + ", bom_2x 😀": ["ótimo", "bom", "x"],
        "a " * 20_000 + "fim": ["a"] * 20_000 + ["fim"],
        None: [],
    }
    assert_maps(spark, words, expected)


def test_date_functions_use_utc_regardless_of_session_time_zone(spark):
    intervals_df = spark.createDataFrame(
        [
            (
                utc_timestamp("2018-01-31 23:59:59"),
                utc_timestamp("2018-02-01 00:29:59"),
            ),
            (
                utc_timestamp("1969-12-31 23:30:00"),
                utc_timestamp("1969-12-30 23:30:00"),
            ),
        ],
        "start timestamp, end timestamp",
    )
    actual_df = intervals_df.select(
        utc_date("start"),
        utc_month("start"),
        utc_hour("start"),
        calendar_days("start", "end"),
        elapsed_hours("start", "end"),
    )
    assert_same_rows(
        actual_df,
        [
            (
                dt.date(2018, 1, 31),
                dt.date(2018, 1, 1),
                utc_timestamp("2018-01-31 23:00"),
                1,
                0.5,
            ),
            (
                dt.date(1969, 12, 31),
                dt.date(1969, 12, 1),
                utc_timestamp("1969-12-31 23:00"),
                -1,
                -24.0,
            ),
        ],
    )


def test_great_circle_distance(spark):
    half_circumference_km = math.pi * EARTH_RADIUS_KM
    expected = {
        (-21.3, -47.1, -21.3, -47.1): 0,
        (0.0, 179.5, 0.0, -179.5): pytest.approx(half_circumference_km / 180),
        (-21.0, -47.0, 21.0, 133.0): pytest.approx(half_circumference_km),
        (None, 0.0, 0.0, 0.0): None,
    }
    coordinates_df = spark.createDataFrame(
        list(expected), "a double, b double, c double, d double"
    )
    actual = coordinates_df.select("*", great_circle_km(*"abcd")).collect()
    assert {row[:4]: row[4] for row in actual} == expected
