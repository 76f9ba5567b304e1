"""Tests for string parsing, label mapping, null-safe arithmetic and the map projection."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from permitscape.functions import labels, numeric, parsing, projection
from tests.helpers import make_df

INF, NAN = float("inf"), float("nan")


def assert_expression_results(spark, data_type, expression, expected):
    """Assert that an expression over column ``v`` maps each key of ``expected`` to its value."""
    df = make_df(spark, f"v {data_type}", [(value,) for value in expected])
    assert (
        dict(zip(expected, (row[0] for row in df.select(expression).collect())))
        == expected
    )


def test_read_number_accepts_only_finite_decimals(spark):
    valid = {"-2": -2.0, ".5": 0.5, "5.": 5.0, "8.5e5": 850000.0, " +1E-2\t\x0b": 0.01}
    invalid = [
        "1,234",
        "12d",
        "1f",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "0x1p3",
        "1 2",
        ".",
        "1e",
    ]
    invalid += ["--1", "١٢", "\xa01", "1\x00", "", " ", None]
    assert_expression_results(
        spark, "string", parsing.read_number("v"), valid | dict.fromkeys(invalid)
    )


def test_read_whole_parses_unsigned_integers_without_precision_loss(spark):
    valid = {
        "00303": 303,
        "303.0": 303,
        "\t7 \n": 7,
        "9223372036854775807.000": 2**63 - 1,
    }
    invalid = [
        "9223372036854775808",
        "-3",
        "+3",
        "3.5",
        "3e2",
        ".0",
        "3A",
        "3 ",
        "",
        None,
    ]
    assert_expression_results(
        spark, "string", parsing.read_whole("v"), valid | dict.fromkeys(invalid)
    )


def test_read_date_accepts_only_valid_dates_in_range(spark):
    leap_day = date(2020, 2, 29)
    variants = [
        "2020-02-29 ",
        "\t2020-02-29\n",
        "2020-02-29T00:00:00.000",
        "2020-02-29 a\nb",
    ]
    valid = dict.fromkeys([*variants, "2020-02-29T"], leap_day)
    valid |= {"1678-01-01": date(1678, 1, 1), "2261-12-31": date(2261, 12, 31)}
    invalid = [
        "2019-02-29",
        "2018-6-4",
        "9999-12-31",
        "1677-12-31",
        "2262-01-01",
        "2020-02-291",
    ]
    invalid += ["2020-02-29\tx", "02/29/2020", "2020", "", None]
    assert_expression_results(
        spark, "string", parsing.read_date("v"), valid | dict.fromkeys(invalid)
    )


def test_read_number_returns_null_on_overflow_in_plain_and_scientific_notation(spark):
    expected = {"9" * 308: 1e308, "1" + "0" * 308: 1e308, "0" * 400 + "7": 7.0}
    invalid = ["9" * 309, "-" + "9" * 309, "1E999", "-2e308"]
    assert_expression_results(
        spark, "string", parsing.read_number("v"), expected | dict.fromkeys(invalid)
    )


def test_read_date_applies_year_range_to_padded_dates(spark):
    expected = {" 1678-01-01": date(1678, 1, 1), "\t2261-12-31T1": date(2261, 12, 31)}
    invalid = [" 1677-12-31", "\n2262-01-01", "2262-01-01T1"]
    assert_expression_results(
        spark, "string", parsing.read_date("v"), expected | dict.fromkeys(invalid)
    )


def test_read_text_converts_only_empty_strings_to_null(spark):
    assert_expression_results(
        spark,
        "string",
        parsing.read_text("v"),
        {"": None, " ": " ", "a ": "a ", None: None},
    )


def test_normalize_borough_leaves_unknown_names_unchanged(spark):
    expected = {
        " bk\t": "Brooklyn",
        "STATEN ISLAND": "Staten Island",
        " Narnia ": " Narnia ",
    }
    assert_expression_results(
        spark, "string", labels.normalize_borough("v"), expected | {None: None}
    )


def test_borough_codes_are_truncated_to_integers(spark):
    expected = {"1": "Manhattan", " 3.0": "Brooklyn", "5.9": "Staten Island"}
    invalid = ["0", "6", "-1", "BK", "1e300", "4294967297", None]
    assert_expression_results(
        spark, "string", labels.decoded_borough("v"), expected | dict.fromkeys(invalid)
    )


def test_unknown_land_use_codes_map_to_other(spark):
    expected = {
        1: "One/Two Family",
        11: "Vacant Land",
        0: "Other",
        2**32 + 1: "Other",
        None: "Other",
    }
    assert_expression_results(
        spark, "bigint", labels.land_use_label(col("v")), expected
    )


def test_district_keys_are_zero_padded_without_truncation(spark):
    assert_expression_results(
        spark, "bigint", labels.district_key("v"), {7: "007", 3104: "3104", None: None}
    )


def test_clipping_preserves_nulls(spark):
    assert_expression_results(
        spark, "int", numeric.clip_lower(col("v"), 0), {-3: 0, 4: 4, None: None}
    )
    assert_expression_results(
        spark,
        "double",
        numeric.clip_upper(col("v"), 2.5),
        {3.0: 2.5, 1.0: 1.0, None: None},
    )


def test_non_finite_values_become_null(spark):
    assert_expression_results(
        spark,
        "double",
        numeric.finite_or_null("v"),
        {1.5: 1.5, INF: None, -INF: None, NAN: None},
    )


def test_band_upper_bounds_are_inclusive(spark):
    band = numeric.band_number(col("v"), [400.0, 800.0, INF])
    assert_expression_results(
        spark, "double", band, {0.0: 1, 400.0: 1, 400.1: 2, 1e9: 3, None: None}
    )


def test_round_half_even_breaks_ties_after_scaling(spark):
    expected = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01}
    assert_expression_results(
        spark, "double", numeric.round_half_even(col("v"), 2), expected
    )


def test_projection_reproduces_known_points(spark):
    lat_lons = [
        (40.75, -73.99),
        (40.755, -73.98),
        (40 + 10 / 60, -74.0),
        (0.0, 0.0),
        (-89.0, 180.0),
    ]
    points_df = make_df(spark, "latitude double, longitude double", lat_lons)
    coords_ft = (
        points_df.withColumns(projection.plane_coordinates()).select("x", "y").collect()
    )
    coords_m = [(x * 1200 / 3937, y * 1200 / 3937) for x, y in coords_ft]
    assert coords_m[0] == pytest.approx((300844.520, 64776.849), abs=1e-3)
    assert math.dist(coords_m[0], coords_m[1]) == pytest.approx(1010.671, abs=1e-3)
    assert coords_m[2] == pytest.approx((300000, 0), abs=1e-6)
    for lat_lon, point in zip(lat_lons, coords_ft):
        assert projection.project_point(*lat_lon) == pytest.approx(
            tuple(point), rel=1e-9, abs=1e-6
        )
