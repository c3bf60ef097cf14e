"""Test column expressions against hand-picked cases and Python's exact arithmetic."""

import json
import random
import re
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmart.functions import dates, documents, measures, numeric, text
from tests.support import to_epoch, make_df, collect_rows, settings

few_examples = example_settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def apply(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"n bigint, value {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_rows(
            df.select("n", column_fn("value").alias("result"))
        )
    ]


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_bigint(spark, ansi):
    valid_cases = {
        "0042": 42,
        " 42.0\t": 42,
        "4.2e1": 42,
        "+5.": 5,
        "-0.0": 0,
        "0e99": 0,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    unrepresentable = [
        "42.5",
        "1e-30",
        "42." + "0" * 30 + "1",
        "9223372036854775808",
        "1e999999999",
    ]
    malformed = ["tt42", "1d", "7,5", "NaN", "٤٢", "1_0", ".", "", None]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_cases(
            spark,
            numeric.parse_bigint,
            valid_cases | dict.fromkeys(unrepresentable + malformed),
        )


@few_examples
@given(
    st.lists(
        st.from_regex(
            re.compile(r" ?[+-]?\d{1,21}(\.[05]{0,22})?(e-?\d{1,2})?", re.ASCII),
            fullmatch=True,
        ),
        min_size=40,
    )
)
def test_parse_bigint_matches_python_fraction(spark, texts):
    exact = [Fraction(value) for value in texts]
    expected = [
        int(x) if x.denominator == 1 and -(2**63) <= x < 2**63 else None for x in exact
    ]
    assert apply(spark, numeric.parse_bigint, texts) == expected


def test_parse_double(spark):
    invalid_cases = dict.fromkeys(
        ["NaN", "inf", "1e999", "1d", "0x1p3", "7,5", "", None]
    )
    assert_cases(
        spark,
        numeric.parse_double,
        {" 7.5 ": 7.5, ".5": 0.5, "-1e2": -100.0} | invalid_cases,
    )


def test_primary_genre(spark):
    cases = {
        "Drama|War": "Drama",
        "\xa0war\t|X": "war",
        "|War": None,
        " ": None,
        "A,B": "A,B",
    }
    unknown = dict.fromkeys([None, "", "(no genres listed)"], "Unknown")
    assert_cases(spark, text.primary_genre, cases | unknown)


def test_extract_title_year_requires_trailing_year(spark):
    undated = [
        "A (1995) ",
        "A (1995)\n",
        "A (2006-2007)",
        "A (١٩٩٥)",
        "A 1995",
        "",
        None,
    ]
    assert_cases(
        spark,
        text.extract_title_year,
        {"A (1984) (1995)": 1995, "(0001)": 1} | dict.fromkeys(undated),
    )


def test_format_title_key_pads_without_truncating(spark):
    assert_cases(
        spark,
        text.format_title_key,
        {42: "tt0000042", 12345678: "tt12345678", None: None},
        "bigint",
    )


def test_first_entry_prefers_comma_delimiter(spark):
    cases = {"a|b,c": "a|b", " a |b": "a", ",a": "", "\xa0\t": None, None: None}
    assert_cases(spark, text.first_entry, cases)


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Pacific/Kiritimati"])
def test_month_key_uses_utc_regardless_of_session_time_zone(spark, zone):
    cases = {
        -1: 196912,
        to_epoch("2000-01-01") - 1: 199912,
        to_epoch("2000-01-01"): 200001,
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_cases(
            spark, dates.month_key, cases | {to_epoch("2100-12-31"): 210012}, "bigint"
        )


def test_year_of_iso_date_returns_null_for_invalid_dates(spark):
    invalid_dates = [
        "2001-02-29",
        "2006-5-4",
        "1966",
        "2006-05-04\n",
        "0000-01-01",
        "",
        None,
    ]
    assert_cases(
        spark,
        dates.year_of_iso_date,
        {"2000-02-29": 2000} | dict.fromkeys(invalid_dates),
    )


def test_is_json_object_matches_strict_parser(spark):
    # Fuzz test: apply random mutations to synthetic JSON.
    rng = random.Random(0)
    valid_json = '{"a": [1, {"b": "x\\n", "b": 2}], "unread": -1.5e3, "c": {"d": null}}'
    texts = [
        valid_json,
        " {} ",
        valid_json + valid_json,
        "{'a': 1}",
        '{"a": 1},"seal":0}',
        "[{}]",
        "null",
        "",
    ]
    for _ in range(400):
        pos = rng.randrange(len(valid_json) + 1)
        replacement = rng.choice(["", *'{}[]",:\\ 0e\t'])
        texts.append(
            valid_json[:pos] + replacement + valid_json[pos + rng.randrange(2) :]
        )

    def is_object(candidate):
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    assert_cases(
        spark,
        documents.is_json_object,
        {None: False} | {t: is_object(t) for t in texts},
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_rounded_mean_is_exact_and_rounds_half_to_even(spark, partitions):
    rng = random.Random(1)
    value_pool = ["0.5", "3", "3.7", "1.1", "4.35", "-1", "2.00005"]
    groups = [
        rng.choices(value_pool, k=rng.choice([1, 3, 16, 32, 160])) for _ in range(200)
    ]
    groups.append(["3"] * 31 + ["4"])
    rows = [
        (key, float(value)) for key, values in enumerate(groups) for value in values
    ]
    means_df = (
        make_df(spark, "key bigint, value double", rows)
        .repartition(partitions)
        .groupBy("key")
        .agg(
            F.sum(measures.to_micros("value")).alias("micros"), F.count("*").alias("n")
        )
        .select("key", measures.rounded_mean("micros", "n"))
    )
    expected = [
        float(round(sum(map(Fraction, group)) / len(group), 4)) for group in groups
    ]
    assert expected[-1] == 3.0312
    assert collect_rows(means_df) == list(enumerate(expected))
