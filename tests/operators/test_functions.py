"""Tests for column functions on edge cases, and for tail probabilities against published tables."""

import math
from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr, lit, unix_seconds

from tallyfit.functions import numeric, parsing, special, text
from tallyfit.functions.columns import finite, literal
from tallyfit.functions.draws import standard_normal, uniform
from tallyfit.functions.families import FAMILIES
from tests import brute_force as bf
from tests.brute_force import assert_close

SPECIAL_CHARS_NAME = "odd. `name` <x>"


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, inputs, dtype="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"x {dtype}").toDF(
            SPECIAL_CHARS_NAME
        )
        return [value for (value,) in df.select(expression).collect()]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_outputs(expression, cases, dtype="string"):
        assert evaluate(expression, list(cases), dtype) == list(cases.values())

    return assert_outputs


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's",
        "\\' OR 1=1 --",
        "${env:HOME}",
        "é🙂",
        "",
        -(2**63),
        1e-320,
        -math.inf,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_parses_numeric_strings(check):
    invalid = dict.fromkeys(
        [" 1", "1\n", "1d", "0x1p3", "NaN", "1e999", "1,5", ".", "", None]
    )
    check(
        parsing.parse_number(SPECIAL_CHARS_NAME),
        {"1.": 1, "-.5": -0.5, "+2E-1": 0.2, **invalid},
    )
    check(
        parsing.parse_percent(SPECIAL_CHARS_NAME),
        {" 95 %": 95, "92,5%": 0, "%": 0, None: 0},
    )
    check(
        parsing.parse_amount(SPECIAL_CHARS_NAME),
        {" -£12,495.50 ": 12495.5, "POA": None, "£-": None},
    )
    check(
        parsing.parse_count(SPECIAL_CHARS_NAME),
        {"31,500": 31500, "9 miles": 0, "9" * 19: 0, None: 0},
    )


def test_dates_are_utc_in_any_session_time_zone(check, evaluate):
    def epoch_seconds(*parts):
        return datetime(*parts, tzinfo=timezone.utc).timestamp()

    parsed = parsing.parse_datetime(SPECIAL_CHARS_NAME)
    invalid = dict.fromkeys(
        ["2019-02-29", "31/12/2019", "0000-01-01", "2019-4-8", "", None]
    )
    valid = {
        "4/8/2019": epoch_seconds(2019, 4, 8),
        "2020-03-08 02:30:00": epoch_seconds(2020, 3, 8, 2, 30),
    }
    check(unix_seconds(parsed), valid | invalid)
    check(parsing.to_utc_date(parsed), {"1969-12-31 23:59:59": date(1969, 12, 31)})
    check(
        parsing.tenure_years(parsed, int(epoch_seconds(2020, 1, 3))),
        {"2020-01-01 00:00:01": 1 / 365},
    )
    with pytest.raises(SparkRuntimeException, match="not a date: soon"):
        evaluate(
            parsing.parse_datetime(SPECIAL_CHARS_NAME, strict=True),
            ["2019-04-08", None, "soon"],
        )


def test_text_functions(check):
    check(
        text.text_after(SPECIAL_CHARS_NAME, ". "),
        {"a. b. c": "b. c", "abc": "abc", "a. ": "", None: None},
    )
    check(
        text.match_offsets(SPECIAL_CHARS_NAME, "aa"),
        {"🙂aaa": [1, 2], "aa": [0], "a": [], "": [], None: None},
    )
    check(text.replace_text(SPECIAL_CHARS_NAME, "."), {"a.b.": "ab", None: None})
    check(
        text.split_text(SPECIAL_CHARS_NAME, "|"),
        {"a||b|": ["a", "", "b", ""], "": [""], None: None},
    )
    check(
        text.join_text(text.split_text(SPECIAL_CHARS_NAME, "."), "."),
        {".a..b": ".a..b"},
    )


def test_match_offsets_finds_all_matches_in_long_text(evaluate):
    assert evaluate(text.match_offsets(SPECIAL_CHARS_NAME, "éé"), ["é" * 200_000]) == [
        list(range(199_999))
    ]


def test_undefined_arithmetic_returns_null(check):
    check(
        finite(SPECIAL_CHARS_NAME),
        {1.0: 1, math.nan: None, -math.inf: None, None: None},
        "double",
    )
    check(
        numeric.clip(SPECIAL_CHARS_NAME, 0, 5),
        {-1.0: 0, 3.0: 3, 9.0: 5, math.nan: None, None: None},
        "double",
    )
    check(
        numeric.safe_ratio(SPECIAL_CHARS_NAME, SPECIAL_CHARS_NAME, offset=1),
        {1.0: 0.5, -1.0: None},
        "double",
    )
    check(
        numeric.row_mean(SPECIAL_CHARS_NAME, lit(None), lit(4)),
        {2.0: 3, None: 4},
        "double",
    )
    check(numeric.row_mean(SPECIAL_CHARS_NAME), {None: None}, "double")
    for transform, cases in {
        "sqrt": {4.0: 2, -1.0: None},
        "neg_inv": {4.0: -0.25, 0.0: None},
        "neg_log": {1.0: 0, 0.0: None},
        "log1p": {0.0: 0, -1.0: None},
        "round_half_even": {2.5: 2, 3.5: 4},
    }.items():
        check(
            expr(numeric.transform_sql(transform, SPECIAL_CHARS_NAME)), cases, "double"
        )


def test_binning_and_recoding(check):
    out_of_range = dict.fromkeys([0.0, 5.5, math.nan, None])
    check(
        numeric.bin_label(SPECIAL_CHARS_NAME, [0, 2, 5]),
        {2.0: "(0,2]", 5.0: "(2,5]", **out_of_range},
        "double",
    )
    check(
        numeric.bin_label(SPECIAL_CHARS_NAME, [0, 2], ["low"], include_lowest=True),
        {0.0: "low"},
        "double",
    )
    check(
        numeric.collapse_tail(SPECIAL_CHARS_NAME, 13, "old"),
        {13.0: "old", 13.9: "13", None: "old"},
        "double",
    )
    check(
        numeric.recode(SPECIAL_CHARS_NAME, {"<1": 0, "it's": 1}),
        {"it's": 1, "<1 ": None, None: None},
    )


def test_random_samples_follow_expected_distributions(spark):
    samples_df = spark.range(20_000).select(
        uniform("id", seed=1), standard_normal("id", seed=1)
    )
    uniform_samples, normal_samples = np.array(samples_df.collect()).T
    empirical_cdf = np.arange(20_000) / 20_000
    assert np.abs(np.sort(uniform_samples) - empirical_cdf).max() < 0.015
    assert (
        np.abs(special.normal_cdf(np.sort(normal_samples)) - empirical_cdf).max()
        < 0.015
    )
    assert abs(np.corrcoef(uniform_samples, normal_samples)[0, 1]) < 0.03


def test_tail_probabilities():
    assert_close(
        special.t_critical(0.05, [1, 8, 1e12]), [12.7062047, 2.3060041, 1.9599640]
    )
    t = np.array([0, 0.3, 1, 2, 6])
    for dof in (1, 2, 7.5, 300):
        assert_close(
            special.t_two_sided_p_value(t, dof) / [bf.t_tail(x, dof) for x in t], 1
        )
    assert_close(
        special.t_two_sided_p_value(t, 1e11) / (2 * special.normal_cdf(-t)), 1, 1e-5
    )
    assert_close(special.f_survival(3.3258345, 5, 10), 0.05)
    assert_close(special.kolmogorov_survival([0, 1.3580986]), [1, 0.05])
    assert np.isnan(special.t_two_sided_p_value([np.nan, 1], [5, np.nan])).all()


def test_sample_sizes_match_published_tables():
    sizes = special.t_test_sample_size(
        [0.2, -0.5, 0.8, 2, 50, np.nan], alpha=0.05, power=0.8
    )
    assert_close(sizes, [394, 64, 26, 6, 2, np.nan])
    cohens_h = 2 * math.asin(math.sqrt(0.12)) - 2 * math.asin(math.sqrt(0.09))
    assert (
        math.ceil(2 * (special.min_detectable_effect(0.05, 0.8) / cohens_h) ** 2)
        == 1632
    )


def test_large_sample_sizes_are_minimal_for_target_power():
    effect_sizes = np.linspace(0.008, 0.0125, 40)
    n = special.t_test_sample_size(effect_sizes, 0.05, 0.8)
    assert (special.t_test_power(effect_sizes, n, 0.05) >= 0.8).all()
    assert (special.t_test_power(effect_sizes, n - 1, 0.05) < 0.8).all()


@pytest.mark.parametrize("name", FAMILIES)
def test_cdf_is_integral_of_density(name):
    family = FAMILIES[name]
    with np.errstate(all="ignore"):
        for initial_shapes in family.starts:
            shapes = [0.15 + 1.1 * shape for shape in initial_shapes]
            z = np.sinh(np.linspace(-9, 9, 720))
            z = z[(z > family.support[0]) & (z < family.support[1])]
            cdf_derivative = (
                family.cdf(z + 1e-5, *shapes) - family.cdf(z - 1e-5, *shapes)
            ) / 2e-5
            assert_close(
                cdf_derivative,
                np.nan_to_num(np.exp(family.log_density(z, *shapes))),
                1e-5,
            )
            assert_close(
                family.cdf(np.clip([-1e4, 1e4], *family.support), *shapes), [0, 1], 1e-4
            )
