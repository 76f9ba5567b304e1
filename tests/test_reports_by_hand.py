"""Tests for reports on a small synthetic dataset, with all expected rows calculated by hand.

District 301 (block 1) has two vacant lots of equal size near a station, and 1, 2 and 1 permits in
2020, 2021 and 2023. District 302 (block 2) has a high-value lot 1.1 km away, and 2 and 1 permits
in 2020 and 2021. Atlantis is an unknown borough with no lots or sales, and has 1 and 2 permits in
those years.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from permitscape import city
from permitscape.cli import discover_jobs
from permitscape.plans import panel_reports
from tests.helpers import assert_same_rows, make_df, write_source

NEAR, _, FAR, _ = city.DISTANCE_BANDS
HIGH, LOW = "High Development", "Low Development"

SECOND_DISTRICT = {"community_board": "302", "block": "2"}
UNKNOWN_BOROUGH = {"borough": "Atlantis", "community_board": "999", "block": None}
FILED_IN_2021 = {"filing_date": "2021-01-01", "issuance_date": "2021-01-04"}
SAMPLE_TABLES = {
    "building_permits": [
        {},
        {"bin__": "1", "issuance_date": "2020-05-01", "community_board": None},
        *[{"bin__": None, "filing_date": None, "issuance_date": None}] * 2,
        SECOND_DISTRICT,
        SECOND_DISTRICT | {"permit_type": "A1"},
        UNKNOWN_BOROUGH,
        {"community_board": None, "permit_type": None, "block": "9"},
        *[FILED_IN_2021, UNKNOWN_BOROUGH | FILED_IN_2021] * 2,
        SECOND_DISTRICT | FILED_IN_2021,
        {"filing_date": "2023-01-01", "issuance_date": None},
        {"borough": None},
    ],
    "tax_lots": [
        {"landuse": "11"},
        {"landuse": "11.0", "lot": "2"},
        {"block": "2", "cd": "302", "latitude": "40.71", "assesstot": "200000"},
        {"borough": "", "block": "3", "cd": None},
    ],
    "subway_stations": [{}, {}, {"gtfs_latitude": "40.5", "gtfs_longitude": "-74.2"}],
    "property_sales": [
        {},
        {},
        {"sale_price": "100000"},
        {
            "sale_price": "300000",
            "sale_date": "2021-01-01",
            "block": "2",
            "gross_square_feet": "0",
        },
        {"sale_price": "200000", "sale_date": "2021-01-01", "block": None},
        {"borough": None},
    ],
}

EXPECTED = {
    "annual_by_borough": [
        ("Brooklyn", 2020, 4),
        ("Brooklyn", 2021, 3),
        ("Brooklyn", 2023, 1),
        ("Atlantis", 2020, 1),
        ("Atlantis", 2021, 2),
    ],
    "annual_by_type": [
        (2020, "NB", 3),
        (2020, "A1", 1),
        (2021, "NB", 5),
        (2023, "NB", 1),
    ],
    "duplicate_permit_groups": [
        (1, 1, date(2020, 4, 6), "NB", 2, 2, 1),
        (3, None, None, "NB", 2, 0, 1),
    ],
    "unmapped_boroughs": [
        ("building_permits", "Atlantis", 3),
        ("building_permits", "", 1),
        ("tax_lots", "", 1),
        ("property_sales", "", 1),
    ],
    "station_catchments": [
        (40.7, -73.951, 2, 3, 2, 4e3, 1.5),
        (40.5, -74.2, 1, 0, 0, 0.0, None),
    ],
    "permit_trend_by_transit": [
        (2020, NEAR, 1, 1, 9.0),
        (2020, FAR, 2, 1, 9.0),
        (2020, "unknown", 2, 1, 9.0),
        (2021, NEAR, 2, 2, 3.0),
        (2021, FAR, 1, 1, 3.0),
        (2021, "unknown", 2, 2, 3.0),
        (2023, NEAR, 1, 1, None),
    ],
    "sale_prices_by_transit": [
        ("Brooklyn", NEAR, 3, 5e5, 500.0),
        ("Brooklyn", FAR, 1, 3e5, None),
        ("Brooklyn", "unknown", 1, 2e5, 200.0),
    ],
    "median_price_trend": [
        ("Brooklyn", 2020, 3, 5e5, 0.5),
        ("Brooklyn", 2021, 2, 2.5e5, 0.25),
    ],
    "vacancy_by_borough": [("Brooklyn", 3, 2, 2 / 3)],
    "vacant_sites_near_transit": [
        ("Brooklyn", "301", 1, 1, 2e3),
        ("Brooklyn", "301", 2, 2, 2e3),
    ],
    "lot_cap_report": [
        ("assesstot", 4, 1.97e5, 1, 2e5),
        ("value_per_sqft", 4, 98.5, 1, 100.0),
        ("bldgarea", 4, 3e3, 0, 3e3),
        ("far_proxy", 4, 1.5, 0, 1.5),
    ],
    "flag_summary": [
        ("is_vacant", 4, 2, 0.5),
        ("within_800m_subway", 4, 3, 0.75),
        ("high_development", 7, 4, 4 / 7),
    ],
    "class_balance": [(0, LOW, 3, 300 / 7), (1, HIGH, 4, 400 / 7)],
    "target_rate_by_borough": [
        ("Brooklyn", 5, 3, 60.0, 1),
        ("Atlantis", 2, 1, 50.0, 2),
    ],
    "borough_comparison": [
        ("total_permits", "Atlantis", 1.5, 1),
        ("total_permits", "Brooklyn", 1.4, 2),
        ("pct_vacant", "Atlantis", 1.0, 1),
        ("pct_vacant", "Brooklyn", 0.6, 2),
        ("avg_assessed_value", "Brooklyn", 138_800.0, 1),
        ("avg_assessed_value", "Atlantis", 1e5, 2),
        ("pct_within_800m_subway", "Atlantis", 1.0, 1),
        ("pct_within_800m_subway", "Brooklyn", 0.6, 2),
    ],
    "persistence_baseline": [
        (2021, 0, 1, 2, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
        (2023, 0, 0, 0, 1, 1.0, 1.0, 1.0, 1.0, None),
    ],
    "panel_column_types": [
        ("string", 7, 2, 0),
        ("int", 7, 2, 0),
        ("bigint", 7, 4, 2),
        ("double", 7, 16, 4),
    ],
    "block_year_panel": [
        (1, 2020, 1, None, 1.0, 2, 1e5, 0),
        (1, 2021, 2, 1.0, 1.5, 2, 1e5, 1),
        (1, 2023, 1, -0.5, 4 / 3, 2, 1e5, 1),
        (2, 2020, 2, None, 2.0, 1, 1.97e5, 1),
        (2, 2021, 1, -0.5, 1.5, 1, 1.97e5, 0),
        (9, 2020, 0, None, 0.0, 0, None, 0),
    ],
    "panel_null_report": [
        ("borough_median_price", 2, 2, None, 1, True),
        ("borough_num_sales", 2, 2, None, 2, True),
        ("borough_price_appreciation", 2, 2, None, 3, True),
        ("permit_growth_yoy", 3, 0, 0.25, 4, True),
        ("avg_assessed_value", 2, 0, 1e5, 5, True),
        ("avg_approval_lag", 1, 0, 6.0, 16, False),
    ],
    "scatter_series": [
        ("distance", "301", "Brooklyn", 84, 2),
        ("distance", "302", "Brooklyn", 1113, 1),
        ("appreciation", "301", HIGH, -1, 2),
        ("appreciation", "302", LOW, -1, 1),
    ],
    "prepare_features": [
        ("borough_Atlantis", 1.0, True),
        ("borough_Brooklyn", 0.0, True),
        ("borough_median_price", 2.5e5, True),
        ("borough_price_appreciation", -0.5, True),
        ("borough_num_sales", 2.0, True),
        ("total_permits", 1.0, False),
    ],
}

# Long or wide reports are only checked in part: (filter condition, *select expressions).
EXPECTED_SUBSETS = {
    "vacant_sites_near_transit": ("true", "* EXCEPT (dist_to_subway_m)"),
    "block_year_panel": (
        "borough = 'Brooklyn'",
        *"block permit_year total_permits permit_growth_yoy permits_3yr_avg".split(),
        *"num_lots avg_assessed_value high_development".split(),
    ),
    "panel_null_report": ("row_rank <= 5 OR nulls_before = 1", "*"),
    "scatter_series": (
        "permit_year = 2021",
        "chart",
        "community_board",
        "series",
        "floor(x)",
        "y",
    ),
    "prepare_features": (
        "borough = 'Atlantis' AND permit_year = 2020 AND feature RLIKE '^(borough|total)'",
        *"feature feature_value no_leakage".split(),
    ),
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    source = write_source(tmp_path_factory.mktemp("town"), **SAMPLE_TABLES)
    jobs = discover_jobs()

    def collect_report(name):
        condition, *columns = EXPECTED_SUBSETS.get(name, ("true", "*"))
        return (
            jobs[name](spark, source).filter(condition).selectExpr(*columns).collect()
        )

    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(collect_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    assert_same_rows(reports[name].result(), EXPECTED[name])


def test_target_correlations_break_ties_by_name_and_exclude_nulls(spark):
    correlations = {"b": 0.5, "a": 0.5, "c": -0.2, "d": None}
    rows = [
        ("b", "a", 0.9),
        *(("high_development", *pair) for pair in correlations.items()),
    ]
    matrix_df = make_df(
        spark, "column_a string, column_b string, correlation double", rows
    )
    expected = [("lowest", 1, "c", -0.2), ("lowest", 2, "a", 0.5)]
    expected += [("highest", 1, "a", 0.5), ("highest", 2, "b", 0.5)]
    assert_same_rows(
        panel_reports.target_correlations(matrix_df, per_side=2).collect(), expected
    )
