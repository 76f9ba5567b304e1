"""Normalize source codes and spelling variants to canonical labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    greatest,
    length,
    lit,
    lpad,
    map_from_arrays,
    try_element_at,
    upper,
)

from permitscape import city
from permitscape.functions.parsing import WHITE_SPACE, read_number


def look_up(key: Column, labels: Mapping) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    return try_element_at(
        map_from_arrays(lit(list(labels)), lit(list(labels.values()))), key
    )


def known_borough(column: str) -> Column:
    """Map a name or abbreviation to its borough, ignoring case and padding; null if unknown."""
    aliases = {
        name.upper(): name for name in city.BOROUGHS.values()
    } | city.BOROUGH_ABBREVIATIONS
    return look_up(upper(btrim(column, lit(WHITE_SPACE))), aliases)


def normalize_borough(column: str) -> Column:
    """Return the canonical borough name, leaving unrecognized values unchanged."""
    return coalesce(known_borough(column), col(column))


def decoded_borough(column: str) -> Column:
    """Map a numeric code such as ``3`` or ``3.0`` to its borough name; null if unknown."""
    return look_up(read_number(column).try_cast("int"), city.BOROUGHS)


def land_use_label(code: Column) -> Column:
    """Map a land-use code to its label, using ``OTHER_LAND_USE`` for unknown and null codes."""
    return coalesce(
        look_up(code.try_cast("int"), city.LAND_USES), lit(city.OTHER_LAND_USE)
    )


def district_key(column: str) -> Column:
    """Cast a district code to string and zero-pad it to three digits without truncating."""
    text = col(column).cast("string")
    return lpad(text, greatest(length(text), lit(3)), "0")
