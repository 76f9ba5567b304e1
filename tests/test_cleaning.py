"""Edge-case tests for each cleaning rule and each transformation from clean tables to the panel."""

import pytest

from permitscape.jobs.inputs import CityData
from permitscape.operators.cleaning import InvalidValuesError
from permitscape.plans import lots, panel_reports, permits, sales, transit
from permitscape.settings import PrepareSettings
from permitscape.sources.schemas import LOTS, PERMITS, SALES, STATIONS
from tests.helpers import assert_same_rows, column, make_df, make_raw_df, write_source


def test_permits_are_deduplicated_after_parsing(spark):
    raw_df = make_raw_df(
        spark,
        PERMITS,
        {"bin__": "7", "borough": ""},
        {"bin__": "7", "issuance_date": None},
        {"bin__": "007.0", "filing_date": "2020-04-06T00:00:00.000"},
        {"bin__": "7", "permit_type": "nb", "issuance_date": "2019-01-01"},
        {"bin__": "?", "filing_date": "soon", "permit_type": ""},
        {"bin__": None, "filing_date": None, "permit_type": None},
        {"bin__": "8"},
    )
    clean_df = permits.clean_permits(raw_df).select(
        "row_id", "approval_lag_days", "is_new_building"
    )
    assert_same_rows(
        clean_df.collect(), [(2, None, 1), (4, 0, 0), (5, None, 0), (7, 9, 1)]
    )


def test_development_label_includes_ties_at_upper_quartile(spark):
    rows = [(2020, n) for n in (1, 2, 3, 10)] + [(2021, 1)] * 4
    labelled_df = permits.with_development_label(
        make_df(spark, "permit_year int, total_permits long", rows)
    )
    expected = [(2020, n, 4.75, int(n == 10)) for n in (1, 2, 3, 10)] + [
        (2021, 1, 1.0, 1)
    ] * 4
    assert_same_rows(labelled_df.collect(), expected)


def test_lot_bounds_are_exclusive_but_bounding_box_is_inclusive(spark):
    invalid_rows = [
        {"yearbuilt": "1800"},
        {"lotarea": "0"},
        {"latitude": "40.39"},
        {"bbl": "x"},
    ]
    valid_rows = [
        {"yearbuilt": "1801"},
        {"latitude": "40.4", "longitude": "-73.6"},
        {"yearbuilt": "2040"},
    ]
    clean_df = lots.clean_lots(
        make_raw_df(spark, LOTS, *valid_rows, *invalid_rows),
        PrepareSettings(as_of_year=2030),
    )
    assert column(clean_df, "building_age", "row_id") == [229, 80, 0]


def test_lot_ratios_use_uncapped_values(spark):
    values = [("1", "1"), ("2", "1"), ("3", "1"), ("10", "100"), (None, "1")]
    raw_df = make_raw_df(
        spark, LOTS, *({"assesstot": value, "lotarea": area} for value, area in values)
    )
    clean_df = lots.clean_lots(raw_df, PrepareSettings())
    assert column(clean_df, "assesstot", "row_id") == [
        1,
        2,
        3,
        pytest.approx(9.79),
        None,
    ]
    assert column(clean_df, "value_per_sqft", "row_id") == [
        1,
        2,
        pytest.approx(2.97),
        0.1,
        None,
    ]


def test_price_outlier_threshold_includes_sales_filtered_later(spark):
    raw_df = make_raw_df(
        spark,
        SALES,
        {"sale_price": "1"},
        {"sale_price": "2", "gross_square_feet": "0"},
        {"sale_price": "5000", "borough": "1.0"},
        {"sale_price": "9000", "neighborhood": ""},
    )
    clean_df = sales.clean_sales(sales.screen_sales(raw_df, strict=True))
    expected = [("Brooklyn", 2.0, None), ("Manhattan", 5000.0, 5.0)]
    assert_same_rows(
        clean_df.select("borough", "sale_price", "price_per_sqft").collect(), expected
    )


def test_unknown_sale_boroughs_are_rejected_or_raise_in_strict_mode(spark):
    raw_df = make_raw_df(
        spark,
        SALES,
        {},
        {"borough": "6"},
        {"borough": None},
        {"borough": "BK", "sale_price": "0"},
    )
    rejected_df = sales.screen_sales(raw_df).stopped_by("borough")
    assert column(rejected_df, "borough_code", "borough_code") == [None, "6"]
    with pytest.raises(InvalidValuesError, match=r"None, '6'$"):
        sales.screen_sales(raw_df, strict=True)


def test_station_distance_uses_first_row_of_duplicate_lots(spark):
    raw_df = make_raw_df(
        spark,
        LOTS,
        {"bbl": "1"},
        {"bbl": "1", "latitude": "40.9"},
        {"latitude": "40.9"},
    )
    clean_df = lots.uncapped_lots(lots.parse_lots(raw_df), PrepareSettings())
    raw_stations_df = make_raw_df(
        spark, STATIONS, {}, {}, {"gtfs_latitude": "90"}, {"gtfs_latitude": "?"}
    )
    stations_df = transit.validate_stations(raw_stations_df).passed()
    distances_df = transit.with_lot_station_distance(
        clean_df, stations_df, radius_m=800
    )
    assert column(distances_df, "dist_to_subway_m", "row_id") == pytest.approx(
        [84.5, 84.5, 22210], rel=1e-3
    )
    assert column(distances_df, "within_800m_subway", "row_id") == [1, 1, 0]
    assert set(
        column(
            transit.with_lot_station_distance(clean_df, stations_df, radius_m=80),
            "within_800m_subway",
        )
    ) == {0}
    no_station_df = transit.with_lot_station_distance(
        clean_df, stations_df.filter("latitude = 90"), radius_m=800
    )
    assert set(
        no_station_df.select("dist_to_subway_m", "within_800m_subway").collect()
    ) == {(None, 0)}


def test_panel_fills_missing_values_with_later_prices_and_feature_medians(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        building_permits=[
            {"filing_date": "2015-03-01"},
            {"filing_date": "2018-03-01", "community_board": "7"},
            {"filing_date": "2018-03-01", "borough": "Narnia"},
            {"community_board": None},
        ],
        tax_lots=[{"lotarea": "100"}, {"lotarea": "300", "cd": "7.0"}, {"cd": "555"}],
        property_sales=[
            {"sale_date": "2017-01-01", "sale_price": "100"},
            {"sale_date": "2018-01-01", "sale_price": "110"},
            *[
                {
                    "sale_date": "2019-01-01",
                    "sale_price": "500",
                    "neighborhood": "RENAMED",
                }
            ]
            * 2,
        ],
    )
    panel = CityData(spark, source).panel()
    key_cols = ["borough", "community_board", "permit_year"]
    price_cols = [
        "borough_median_price",
        "borough_price_appreciation",
        "borough_num_sales",
    ]
    expected = [
        ("Brooklyn", "301", 2015, 100.0, None, 500.0, 0.1, 2),
        ("Brooklyn", "007", 2018, 300.0, None, 110.0, 0.1, 1),
        ("Narnia", "301", 2018, 200.0, None, None, None, None),
    ]
    rows = panel.select(
        *key_cols, "avg_lot_area", "avg_dist_to_subway_m", *price_cols
    ).collect()
    assert_same_rows(rows, expected)


def test_transit_flag_requires_majority_of_lots_near_station(spark):
    shares_df = make_df(
        spark, "pct_within_800m_subway double", [(None,), (0.5,), (0.51,)]
    )
    assert column(panel_reports.with_transit_flag(shares_df), "within_800m_subway") == [
        0,
        0,
        1,
    ]


def test_distance_bands_exclude_zero_and_keep_empty_bands(spark):
    rows = [(0.0, 9), (None, 9), (400.0, 2), (400.1, 4)]
    bands_df = panel_reports.permits_by_distance(
        make_df(spark, "avg_dist_to_subway_m double, total_permits long", rows)
    )
    assert column(bands_df, "n_rows", "band_no") == [1, 1, 0, 0]
    assert column(bands_df, "avg_permits", "band_no") == [2, 4, None, None]


def test_correlation_matrix_skips_missing_columns(panel):
    assert (
        panel_reports.correlation_matrix(panel.drop("avg_floors")).count()
        == 16 * 15 // 2
    )
