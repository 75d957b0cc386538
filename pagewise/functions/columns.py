"""Scalar column expressions.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagewise.schemas import DOUBLE_PAGE_MODE, NO_MODE, SINGLE_PAGE_MODE

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def page_weight(mode="page_view_mode") -> Column:
    """Pages on screen: 2 for double-page mode, 1 for single-page, else 0.

    The comparison is exact, so nulls, other spellings and other letter case
    weigh 0.
    """
    m = _col(mode)
    return (
        F.when(m == DOUBLE_PAGE_MODE, F.lit(2))
        .when(m == SINGLE_PAGE_MODE, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def is_known_mode(mode="page_view_mode") -> Column:
    """True for the modes the strict weighting accepts: double, single, None."""
    return _col(mode).isin(DOUBLE_PAGE_MODE, SINGLE_PAGE_MODE, NO_MODE) & _col(mode).isNotNull()


def strict_page_weight(mode="page_view_mode") -> Column:
    """Weight that knows only double (2), single (1) and the text None (0).

    Any other value, null included, raises an error naming the mode when the
    row is produced.
    """
    m = _col(mode)
    return (
        F.when(m == DOUBLE_PAGE_MODE, F.lit(2))
        .when(m == SINGLE_PAGE_MODE, F.lit(1))
        .when(m == NO_MODE, F.lit(0))
        .otherwise(
            F.raise_error(F.concat(F.lit("unknown page_view_mode: "), F.coalesce(m, F.lit("null"))))
        )
        .cast("int")
    )


def utc_time(text="date_time") -> Column:
    """Read a zone-less `yyyy-MM-dd HH:mm:ss[.f]` text as a UTC timestamp.

    The zone is attached to the text, so the result does not depend on the
    session time zone.  Unreadable text gives null.
    """
    return F.try_to_timestamp(
        F.concat(_col(text), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] Z")
    )


def click_day(text="date_time") -> Column:
    """The calendar date in the first ten characters of a time text."""
    return F.try_to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")


def great_circle_km(lat1, lng1, lat2, lng2) -> Column:
    """Haversine distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def strip_line(text="line") -> Column:
    """Drop a leading byte-order mark, then surrounding white space."""
    no_bom = F.regexp_replace(_col(text), r"^\x{FEFF}", "")
    return F.regexp_replace(no_bom, r"^\s+|\s+$", "")


HOUR_US = 3_600_000_000


def hour_start(ts) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(HOUR_US)))


def utc_hour_of_day(ts) -> Column:
    """Hour of the day (0-23) in UTC, whatever the session time zone."""
    return (F.floor(F.pmod(F.unix_micros(_col(ts)), F.lit(24 * HOUR_US)) / F.lit(HOUR_US))).cast("int")


def utc_weekday(ts) -> Column:
    """Day of the week in UTC, 1 for Sunday to 7 for Saturday."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(24 * HOUR_US))
    return (F.pmod(days + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def utc_day(ts) -> Column:
    """The UTC date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(24 * HOUR_US)).cast("int"))
