"""Tests for column expressions using hand-picked inputs."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hazelot.functions import air_quality, cars, dates, hyperlinks, numbers
from hazelot.operators.links import extract_links
from tests import brute_force
from tests.support import evaluate_column_function, create_df, collect_sorted_rows, utc


def assert_function_results(spark, function, sql_type, expected):
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, sql_type, list(expected)),
            )
        )
        == expected
    )


def test_parse_number_accepts_only_plain_ascii_numbers(spark):
    valid = {
        "1": 1.0,
        "-1.5": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "2E-2": 0.02,
        "1e999": math.inf,
    }
    invalid = [
        None,
        "",
        ".",
        "-",
        " 1",
        "1\n",
        "1d",
        "0x10",
        "1e",
        "1,5",
        "1_0",
        "Infinity",
        "NaN",
        "๑",
    ]
    assert_function_results(
        spark, numbers.parse_number, "string", valid | dict.fromkeys(invalid)
    )


def test_parses_integers_exactly_in_decimal_and_scientific_notation(spark):
    mantissas = [
        "0",
        "0.0",
        "4",
        "004.00",
        ".40",
        "4.5",
        "120",
        "9223372036854775807",
        "922337203685477580.8",
        "x",
    ]
    exponents = ["", "e0", "E1", "e-1", "e+2", "e-2", "e18", "e19", "e400", "e-400"]
    texts = [
        sign + mantissa + exponent
        for sign in ("", "+", "-")
        for mantissa in mantissas
        for exponent in exponents
    ]
    edge_cases = {
        "1e99999999999999999999": None,
        "0e99999999999999999999": 0,
        None: None,
    }
    assert_function_results(
        spark,
        numbers.parse_whole,
        "string",
        {text: brute_force.parse_integer(text) for text in texts} | edge_cases,
    )


def test_parse_date_rejects_malformed_invalid_and_out_of_range_dates(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "2024-1-5": date(2024, 1, 5),
        "1677-09-22": dates.FIRST_DAY,
        "2262-04-11": dates.LAST_DAY,
    }
    invalid = ["05/01/2024", "2024-01-05 10:00", "2024", "", "2024-01-05\n", None]
    invalid += ["2024-02-30", "2567-01-05", "1677-09-21"]
    assert_function_results(
        spark, dates.parse_date, "string", valid | dict.fromkeys(invalid)
    )


def test_parse_timestamp_defaults_to_utc(spark):
    valid = {
        "2025-02-03": utc("2025-02-03"),
        "2025-02-03 04:05": utc("2025-02-03 04:05"),
        "2025-02-03T04:05:06.000007": utc("2025-02-03 04:05:06.000007"),
        "2025-02-03 07:00:00+07:00": utc("2025-02-03"),
    }
    invalid = ["now", "2025", "10:00", "2025-02-30 00:00:00"]
    assert_function_results(
        spark, dates.parse_timestamp, "string", valid | dict.fromkeys(invalid)
    )


def test_formatted_timestamps_round_trip(spark):
    timestamps = [
        utc(text)
        for text in (
            "0001-01-01",
            "1969-12-31 23:59:59.999999",
            "9999-12-31 23:59:59.000001",
        )
    ]
    formatted = evaluate_column_function(
        spark, dates.format_timestamp, "timestamp", timestamps
    )
    assert (
        evaluate_column_function(spark, dates.parse_timestamp, "string", formatted)
        == timestamps
    )


def test_maps_color_codes_to_pm25_categories(spark):
    colors = [-1, 1, 2, 2.9, 3, 4, 5, None, math.nan]
    expected = [
        "Very Low",
        "Very Low",
        "Moderate",
        "Moderate",
        "High",
        *["Very High"] * 4,
    ]
    assert (
        evaluate_column_function(spark, air_quality.pm25_category, "double", colors)
        == expected
    )
    assert_function_results(
        spark,
        lambda color: air_quality.pm25_category(color, None),
        "bigint",
        {None: None, 4: "Very High"},
    )


def test_computes_derived_car_features(spark):
    cases = {
        (2020, 60000, 12000): (0.2, 5, 10000.0, 15),
        (2025, 0, 30000): (math.inf, 0, 0.0, 20),
        (2025, 0, 0): (math.nan, 0, 0.0, 20),
        (2026, 10, -30000): (-3000.0, -1, math.inf, 21),
        (2018, 1, 500): (500.0, 7, 0.12, 13),
        (1986, 23, 460): (20.0, 39, 0.57, 0),
        (None, 0, None): (None, None, None, None),
    }
    age = cars.car_age(col("year"))
    mileage = col("mileage")
    features_df = create_df(
        spark, "year bigint, mileage bigint, price bigint", list(cases)
    ).select(
        cars.price_per_mile(col("price"), mileage),
        age,
        cars.mileage_per_year(mileage, age),
        cars.remaining_useful_life(age),
    )
    assert repr([tuple(row) for row in features_df.collect()]) == repr(
        list(cases.values())
    )


def test_round_half_even_matches_numpy(spark):
    quotients = (np.arange(1, 4000)[:, None] / np.array([8, 16, 24, 40])).ravel()
    rounded = evaluate_column_function(
        spark,
        lambda value: numbers.round_half_even(value, 2),
        "double",
        quotients.tolist(),
    )
    assert rounded == quotients.round(2).tolist()


def test_extracts_file_names_from_links(spark):
    expected = {
        "https://h/pm_data_hourly-2024.csv": "2024.csv",
        "h/\t\xa0pm_data_hourly-a pm_data_hourly-.csv\u3000": "a .csv",
        "pm_data_hourly- b.csv": " b.csv",
        "h/": "",
    }
    assert_function_results(spark, hyperlinks.link_file_name, "string", expected)


def test_resolves_links_against_page_url(spark):
    expected = {
        "../a b.csv": "https://h/a b.csv",
        "//other/x.csv": "https://other/x.csv",
        "?f=x.csv": "https://h/d/page?f=x.csv",
        "http://[broken/x.csv": "http://[broken/x.csv",
    }
    assert_function_results(
        spark,
        lambda href: hyperlinks.resolve_url(lit("https://h/d/page"), href),
        "string",
        expected,
    )


@pytest.mark.parametrize(
    ("page", "hrefs"),
    [
        (
            "<a href='1' href='2'><a href><a/href=3><a title='x'href=4><a hreflang=en>",
            ["1", "", "3", "4"],
        ),
        (
            '<a href="?a=1&region=2&amp;b=&#47;&sol;&nope;">',
            ["?a=1&region=2&b=//&nope;"],
        ),
        ("<a href=a=b'c><a href=\"'x'\"><a href=' y\n'>", ["a=b'c", "'x'", " y\n"]),
        ("<!--><a href=1><!-- <a href=2> --!><a href=3><!-- <a href=4>", ["1", "3"]),
        (
            "<SCRIPT src='>'><a href=1></scripts></Script ><a href=2><style><a href=3>",
            ["2"],
        ),
        ("<p title='<!--'><a href=1><script-tag><a href=2><a href='3", ["1", "2"]),
        ("<a " * 50_000, []),
    ],
    ids=[
        "attributes",
        "entities",
        "quotes",
        "comments",
        "scripts",
        "look-alikes",
        "never closed",
    ],
)
def test_extract_links_follows_html_parsing_rules(spark, page, hrefs):
    links_df = extract_links(create_df(spark, "body binary", [(page.encode(),)]))
    assert collect_sorted_rows(links_df) == list(enumerate(hrefs))
