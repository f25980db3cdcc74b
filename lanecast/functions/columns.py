"""Column expressions for derived load features and for reading submitted text.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanecast.schema import DISTANCE_BIN_EDGES, EARTH_RADIUS_MILES


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


# ---------------------------------------------------------------- calendar


def month(date) -> Column:
    return F.month(_c(date))


def day_of_week(date) -> Column:
    """Monday = 0 through Sunday = 6."""
    return F.weekday(_c(date))


def day_of_month(date) -> Column:
    return F.dayofmonth(_c(date))


def week_of_year(date) -> Column:
    """ISO-8601 week number (2025-12-29 is week 1)."""
    return F.weekofyear(_c(date))


def quarter(date) -> Column:
    return F.quarter(_c(date))


CALENDAR_FIELDS = {
    "month": month,
    "day_of_week": day_of_week,
    "day_of_month": day_of_month,
    "week_of_year": week_of_year,
    "quarter": quarter,
}


def calendar_columns(date="date") -> list[Column]:
    return [fn(date).cast("int").alias(name) for name, fn in CALENDAR_FIELDS.items()]


# ------------------------------------------------------------- geography


def haversine_miles(lat1="pickup_lat", lon1="pickup_lon", lat2="delivery_lat", lon2="delivery_lon") -> Column:
    """Great-circle miles between two points given in degrees; null if any input is null."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = F.radians(_c(lat2) - _c(lat1))
    dlon = F.radians(_c(lon2) - _c(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(EARTH_RADIUS_MILES) * 2 * F.asin(F.sqrt(a))


def route_key(pickup="pickup", delivery="delivery") -> Column:
    """Directed lane text; a missing side is written as 'nan'."""
    return F.concat(F.coalesce(_c(pickup), F.lit("nan")), F.lit("->"), F.coalesce(_c(delivery), F.lit("nan")))


# --------------------------------------------------------------- distance


def log_distance(distance="distance") -> Column:
    """ln(max(distance, 1)); null stays null."""
    d = _c(distance)
    return F.when(d.isNull(), F.lit(None).cast("double")).otherwise(F.log(F.greatest(d, F.lit(1.0))))


def distance_bin(distance="distance", edges=DISTANCE_BIN_EDGES) -> Column:
    """Right-closed band index as a double; null outside [edges[0], edges[-1]]."""
    d = _c(distance)
    expr = F.when(d.isNull() | (d < edges[0]) | (d > edges[-1]), F.lit(None).cast("double"))
    expr = expr.when(d <= edges[1], F.lit(0.0))
    for i in range(2, len(edges)):
        expr = expr.when(d <= edges[i], F.lit(float(i - 1)))
    return expr


def weight_per_mile(weight="weight", distance="distance") -> Column:
    """Weight over distance; null when distance is zero or null."""
    return F.try_divide(_c(weight), F.when(_c(distance) != 0, _c(distance)))


# ------------------------------------------------------------------- text

# A decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Infinity as a written number.
INFINITY_PATTERN = r"^[+-]?(inf|infinity)$"
# Tokens a CSV reader treats as a missing value.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "null")
# A calendar day written YYYY-MM-DD.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip(text) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(_c(text), r"^\s+|\s+$", "")


def parse_rate(text="predicted_rate") -> Column:
    """Trimmed decimal or scientific text as a double; null when it is not a finite number."""
    t = strip(text)
    v = t.try_cast("double")
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(t.rlike(DECIMAL_PATTERN) & finite, v)


def is_number_or_infinity(text="predicted_rate") -> Column:
    """True when the trimmed text is a decimal, scientific or infinite number (not NaN)."""
    t = strip(text)
    return F.coalesce(t.rlike(DECIMAL_PATTERN) | F.lower(t).rlike(INFINITY_PATTERN), F.lit(False))


def parse_day(text="date") -> Column:
    """Trimmed YYYY-MM-DD text as a date; null unless it names a real calendar day."""
    t = strip(text)
    return F.when(t.rlike(DAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def is_close(a, b, rtol: float = 1e-5, atol: float = 1e-8) -> Column:
    """|a - b| <= atol + rtol * |b|; false when either side is null."""
    a, b = _c(a), _c(b)
    return F.coalesce(F.abs(a - b) <= F.lit(atol) + F.lit(rtol) * F.abs(b), F.lit(False))
