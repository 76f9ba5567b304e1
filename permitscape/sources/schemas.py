"""Raw table schemas, including the logical type of each string column."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class RawTable:
    """The schema of a source table.

    ``fields`` maps each string column to its logical type (text, number, whole or date), and
    ``identifiers`` maps each already typed column to its Spark type. ``optional`` fields may be
    missing from the source.
    """

    name: str
    fields: Mapping[str, str]
    identifiers: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """The Spark type of every column, in order."""
        return {**self.identifiers, **dict.fromkeys(self.fields, "string")}

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def only(self, *field_names: str) -> "RawTable":
        """Return a copy with only the given fields. Identifier columns are kept."""
        return replace(self, fields={name: self.fields[name] for name in field_names})


PERMITS = RawTable(
    "building_permits",
    identifiers={"row_id": "bigint"},
    fields={
        "borough": "text",
        "bin__": "whole",
        "block": "whole",
        "lot": "whole",
        "community_board": "whole",
        "filing_date": "date",
        "issuance_date": "date",
        "permit_type": "text",
        "permit_subtype": "text",
        "job_type": "text",
    },
    optional=("permit_subtype",),
)

LOTS = RawTable(
    "tax_lots",
    identifiers={"row_id": "bigint"},
    fields={
        "bbl": "whole",
        "borough": "text",
        "block": "whole",
        "lot": "whole",
        "cd": "whole",
        "zonedist1": "text",
        "landuse": "whole",
        "lotarea": "number",
        "bldgarea": "number",
        "numfloors": "number",
        "yearbuilt": "number",
        "assesstot": "number",
        "latitude": "number",
        "longitude": "number",
    },
)

STATIONS = RawTable(
    "subway_stations",
    fields={
        "stop_name": "text",
        "line": "text",
        "borough": "text",
        "gtfs_latitude": "number",
        "gtfs_longitude": "number",
    },
)

SALES = RawTable(
    "property_sales",
    fields={
        "borough": "text",
        "neighborhood": "text",
        "building_class_category": "text",
        "tax_class_at_present": "text",
        "block": "whole",
        "lot": "whole",
        "zip_code": "text",
        "residential_units": "whole",
        "commercial_units": "whole",
        "total_units": "whole",
        "land_square_feet": "number",
        "gross_square_feet": "number",
        "year_built": "number",
        "sale_price": "number",
        "sale_date": "date",
    },
)

SOURCE_TABLES = (PERMITS, LOTS, STATIONS, SALES)

PERMIT_PAGES = RawTable(
    "permit_pages",
    identifiers={"page_id": "bigint", "fetched_at": "timestamp"},
    fields={"body": "text"},
)

SALE_FILES = RawTable(
    "sale_files",
    identifiers={"file_id": "bigint", "fetched_at": "timestamp"},
    fields={"body": "text"},
)

LOT_UPDATES = RawTable(
    "lot_updates",
    identifiers={"update_id": "bigint", "released_at": "timestamp"},
    fields=LOTS.fields,
)

# Schema of a saved panel, declared here because CSV does not preserve column types.
PANEL_TYPES = {
    "borough": "string",
    "community_board": "string",
    "permit_year": "int",
    "total_permits": "bigint",
    "new_buildings": "bigint",
    "major_alterations": "bigint",
    "avg_approval_lag": "double",
    "permit_growth_yoy": "double",
    "permits_3yr_avg": "double",
    "avg_lot_area": "double",
    "avg_bldg_area": "double",
    "avg_floors": "double",
    "avg_building_age": "double",
    "pct_vacant": "double",
    "avg_assessed_value": "double",
    "avg_value_per_sqft": "double",
    "avg_far_proxy": "double",
    "avg_dist_to_subway_m": "double",
    "pct_within_800m_subway": "double",
    "num_lots": "double",
    "borough_median_price": "double",
    "borough_price_appreciation": "double",
    "borough_num_sales": "bigint",
    "high_development": "int",
}
