"""Display labels of a location: full text, short summary and a coordinate pair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_SPECIFIED = "Location not specified"
SUMMARY_ADDRESS_CHARS = 50


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _filled(x: Column) -> Column:
    return x.isNotNull() & (x != "")


def full_location(address="address", district="district", province="province") -> Column:
    """Non-empty address, district and province joined with ', '."""
    parts = [F.nullif(_c(p), F.lit("")) for p in (address, district, province)]
    joined = F.concat_ws(", ", *parts)
    return F.when(joined != "", joined).otherwise(F.lit(NOT_SPECIFIED))


def location_summary(address="address", district="district", province="province") -> Column:
    """'<district>, <province>', else the district, else the address cut to 50 characters."""
    a, d, p = _c(address), _c(district), _c(province)
    short_address = F.when(
        F.char_length(a) > SUMMARY_ADDRESS_CHARS,
        F.concat(F.substring(a, 1, SUMMARY_ADDRESS_CHARS), F.lit("...")),
    ).otherwise(a)
    return (
        F.when(_filled(d) & _filled(p), F.concat(d, F.lit(", "), p))
        .when(_filled(d), d)
        .when(_filled(a), short_address)
        .otherwise(F.lit(NOT_SPECIFIED))
    )


def coordinates(latitude="latitude", longitude="longitude") -> Column:
    """struct(latitude, longitude), NULL unless both are present (0 is a value)."""
    lat, lng = _c(latitude), _c(longitude)
    return F.when(
        lat.isNotNull() & lng.isNotNull(),
        F.struct(lat.alias("latitude"), lng.alias("longitude")),
    )


def has_coordinates(latitude="latitude", longitude="longitude") -> Column:
    return _c(latitude).isNotNull() & _c(longitude).isNotNull()
