"""Tests that historical panels share a single read of the raw tables."""

from permitscape.jobs.inputs import CityData
from tests.helpers import column, write_source


def test_sales_are_read_once_for_all_years(spark, tmp_path, monkeypatch):
    source = write_source(
        tmp_path,
        building_permits=[{"borough": "MN", "filing_date": "2018-05-01"}],
        tax_lots=[{}],
        subway_stations=[{}],
        property_sales=[
            {"borough": "1", "sale_price": "500000", "sale_date": "2019-12-31"},
            *[{"borough": "1", "sale_price": "700000", "sale_date": "2020-01-01"}] * 2,
        ],
    )
    original_raw, tables_read = CityData.raw, []

    def spy_raw(data, table):
        tables_read.append(table.name)
        return original_raw(data, table)

    monkeypatch.setattr(CityData, "raw", spy_raw)
    _, panel_before = CityData(spark, source).history()
    prices = [
        column(panel_before(year), "borough_median_price") for year in (2020, 2021)
    ]
    assert prices == [[500_000], [700_000]]
    assert tables_read.count("property_sales") == 1
