"""Tests for column expressions, using hand-picked edge cases and generated text."""

import random
from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filmlake.functions import parsing, times, titles
from filmlake.functions.aggregates import (
    argmax_label,
    pearson_correlation,
    rounded_mean,
)
from filmlake.functions.scales import blend, parse_site_rating
from filmlake.operators.relational import create_literal_df
from filmlake.session import settings
from tests.datasets import INVALID_NUMBERS, INVALID_TIMESTAMPS
from tests.support import evaluate_expressions

# Raw title -> (loose title, loose year, strict title, strict year).
TITLE_CASES = {
    "Alpha (1995)": ("Alpha", 1995, "Alpha", 1995),
    "Beta (Le Beta) (2001)": ("Beta (Le Beta)", 2001, "Beta (Le Beta)", 2001),
    "Gamma (2017) ": ("Gamma", 2017, "Gamma", 2017),
    "\u00a0Gamma\u2003(2017)\u00a0\n": ("Gamma", 2017, "Gamma", 2017),
    "Delta": ("Delt", None, "Delta", None),
    "Reel 🎬🎬": ("Reel 🎬", None, "Reel 🎬🎬", None),
    "Epsilon (Uncut)": ("Epsilon", None, "Epsilon (Uncut)", None),
    "Zeta (2006-2007)": ("Zeta", None, "Zeta (2006-2007)", None),
    "1984": ("198", 198, "1984", None),
    "Eta (12)": ("Eta", 12, "Eta (12)", None),
    "Eta (99999999999)": ("Eta", None, "Eta (99999999999)", None),
    "Eta (٢٠١٧)": ("Eta", None, "Eta (٢٠١٧)", None),
    "Theta (1999": ("Theta", 199, "Theta (1999", None),
    "Theta) (1999": ("Theta)", None, "Theta) (1999", None),
    "(500) Iotas": ("", 500, "(500) Iotas", None),
    "Kappa (1990))": ("Kappa", None, "Kappa (1990))", None),
    "Nu (1999) II": ("Nu", 1999, "Nu (1999) II", None),
    "": ("", None, "", None),
    None: (None, None, None, None),
}

# (catalogue mean, catalogue votes, site mean, site votes) -> (blended rating, blended rating with one_scale=True).
BLEND_CASES = {
    (8.0, 6, 4.5, 2): (8.3, 8.3),
    (6.95, 6, None, None): (7.0, 7.0),
    (6.949999999999999, 6, None, None): (6.9, 6.9),
    (7.0, 0, None, None): (7.0, 7.0),
    (None, None, 4.25, 2): (4.3, 8.5),
    (7.0, 9, None, 1): (None, None),
    (7.0, None, 4.0, 1): (None, None),
    (None, 9, 4.0, 1): (None, None),
    (7.0, None, None, None): (None, None),
    (7.0, -1, 4.0, 1): (None, None),
    (7.0, 2**31 - 1, 4.0, 2**31 - 1): (7.5, 7.5),
    (None, None, None, None): (None, None),
}
BLEND_SCHEMA = (
    "catalogue_mean double, catalogue_votes int, site_mean double, site_votes int"
)


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_loose_and_strict_parsers_extract_title_and_year(spark, any_ansi_mode):
    parsers = [
        titles.loose_title,
        titles.loose_year,
        titles.strict_title,
        titles.strict_year,
    ]
    assert evaluate_expressions(
        spark, list(TITLE_CASES), *[parser("text") for parser in parsers]
    ) == list(TITLE_CASES.values())


def test_title_match_key_ignores_case_articles_and_parentheses(spark):
    raw_titles = [
        " The Mill ",
        "Mill, The (Le Moulin) (1995)",
        "A MILL",
        "Theatre",
        "The A Mill",
        None,
    ]
    match_keys = [
        key
        for (key,) in evaluate_expressions(
            spark, raw_titles, titles.title_match_key("text")
        )
    ]
    assert match_keys == ["mill", "mill", "mill", "theatre", "a mill", None]


def test_number_parsers_accept_only_decimal_strings(spark, any_ansi_mode):
    expected = {
        "4": 4.0,
        "3.5": 3.5,
        "3.50": 3.5,
        " -1.5e1 ": -15.0,
        "+.5": 0.5,
        "5.": 5.0,
        ".": None,
        "1e": None,
    }
    expected |= dict.fromkeys(INVALID_NUMBERS)
    parsed = evaluate_expressions(
        spark, list(expected), parsing.number("text"), parse_site_rating("text")
    )
    assert parsed == [(value, value) for value in expected.values()]


def test_parse_int_accepts_only_32_bit_integers(spark, any_ansi_mode):
    expected = {
        "12": 12,
        " -7 ": -7,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "12.7": None,
        "1,204": None,
    }
    assert evaluate_expressions(spark, list(expected), parsing.parse_int("text")) == [
        (value,) for value in expected.values()
    ]


def test_parse_epoch_seconds_accepts_one_to_ten_digits(spark, any_ansi_mode):
    expected = {
        "0": 0,
        "0000000007": 7,
        "9999999999": 9_999_999_999,
        "+5": None,
        "1.5": None,
        "00000000007": None,
    }
    expected |= dict.fromkeys(INVALID_TIMESTAMPS)
    assert evaluate_expressions(
        spark, list(expected), times.parse_epoch_seconds("text")
    ) == [(value,) for value in expected.values()]


def test_date_truncation_uses_utc(spark):
    seconds = times.parse_epoch_seconds("text")
    periods = times.utc_day(seconds), times.utc_week(seconds), times.utc_month(seconds)
    assert evaluate_expressions(spark, ["1538351999", "1538352000", "0"], *periods) == [
        (date(2018, 9, 30), date(2018, 9, 24), date(2018, 9, 1)),
        (date(2018, 10, 1), date(2018, 10, 1), date(2018, 10, 1)),
        (date(1970, 1, 1), date(1969, 12, 29), date(1970, 1, 1)),
    ]


@hypothesis_settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.text("0179|,tn. \n\\٤é🎬", max_size=12), min_size=20, max_size=40)
)
def test_digits_keeps_ascii_digits_and_split_list_round_trips(spark, texts):
    digits_col = parsing.digits("text")
    results = evaluate_expressions(
        spark,
        texts,
        digits_col,
        parsing.digits(digits_col),
        parsing.split_list("text", "|"),
    )
    for text, (digits, reparsed_digits, items) in zip(texts, results):
        assert list(digits) == [
            character for character in text if "0" <= character <= "9"
        ]
        assert reparsed_digits == digits
        assert "|".join(items) == text and len(items) == text.count("|") + 1


def test_blend_requires_both_mean_and_votes_per_source(spark, any_ansi_mode):
    df = create_literal_df(spark, list(BLEND_CASES), BLEND_SCHEMA)
    input_cols = [df[name] for name in df.columns]
    df = df.select(*input_cols, blend(*input_cols), blend(*input_cols, one_scale=True))
    assert {tuple(row[:4]): tuple(row[4:]) for row in df.collect()} == BLEND_CASES


def test_blend_is_bounded_by_source_means(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.uniform(1, 10),
            rng.randint(0, 99),
            rng.uniform(0.5, 5),
            rng.randint(1, 99),
        )
        for _ in range(500)
    ]
    df = create_literal_df(spark, rows, BLEND_SCHEMA)
    for catalogue_mean, _, site_mean, _, blended in df.select(
        "*", blend(*map(F.col, df.columns))
    ).collect():
        assert (
            min(catalogue_mean, 2 * site_mean) - 0.05
            <= blended
            <= max(catalogue_mean, 2 * site_mean) + 0.05
        )


@pytest.mark.parametrize(
    ("ratings", "mean"),
    [
        ([8.1, 8.2, 8.2, 8.2], 8.18),
        ([1.1, 1.2, 1.2, 1.2, None], 1.18),
        ([None], None),
        ([3e15, 1e15], 2e15),
    ],
)
def test_rounded_mean_rounds_half_up(spark, ratings, mean):
    df = create_literal_df(spark, [(rating,) for rating in ratings], "rating double")
    assert df.agg(rounded_mean("rating")).first()[0] == mean


def test_correlation_with_constant_is_null_and_argmax_breaks_ties_by_smallest_label(
    spark,
):
    df = create_literal_df(
        spark,
        [("b", 2.0, 0.1), ("a", 2.0, 0.1), ("c", 1.0, 0.1)],
        "label string, x double, y double",
    )
    result = df.agg(
        pearson_correlation("x", "y"),
        pearson_correlation("x", "x"),
        argmax_label("label", "x"),
    ).first()
    assert tuple(result) == (None, pytest.approx(1), "a")
