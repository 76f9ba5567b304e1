"""City reference data: boroughs, land-use codes, geographic bounds and transit conventions."""

# Borough names keyed by the codes used in sale records.
BOROUGHS = {1: "Manhattan", 2: "Bronx", 3: "Brooklyn", 4: "Queens", 5: "Staten Island"}

# Abbreviations that appear in permit and lot records in addition to the full names.
BOROUGH_ABBREVIATIONS = {
    "MN": "Manhattan",
    "BX": "Bronx",
    "BK": "Brooklyn",
    "QN": "Queens",
    "SI": "Staten Island",
}

# The tax roll's land-use codes and their labels.
LAND_USES = {
    1: "One/Two Family",
    2: "Multi-Family Walkup",
    3: "Multi-Family Elevator",
    4: "Mixed Residential/Commercial",
    5: "Commercial/Office",
    6: "Industrial",
    7: "Transportation",
    8: "Public Facilities",
    9: "Open Space",
    10: "Parking",
    11: "Vacant Land",
}
VACANT_LAND = 11
OTHER_LAND_USE = "Other"

# Permit types.
NEW_BUILDING = "NB"
MAJOR_ALTERATION = "A1"

# The city's bounding box in degrees (inclusive).
LATITUDE_RANGE = (40.4, 41.0)
LONGITUDE_RANGE = (-74.3, -73.6)

# Walking-distance bands and their upper bounds in metres.
DISTANCE_BANDS = {
    "<400m": 400.0,
    "400–800m": 800.0,
    "800–1500m": 1500.0,
    ">1500m": float("inf"),
}

# Display names for the development label and transit-oriented development (TOD) zones.
DEVELOPMENT_LABELS = {0: "Low Development", 1: "High Development"}
TRANSIT_LABELS = {0: "Outside 800m (Non-TOD)", 1: "Within 800m (TOD Zone)"}
