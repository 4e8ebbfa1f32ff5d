"""Scalar column expressions.

Everything here is a composition of built-in functions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# ISO-8601 date-time text: date, 'T', hours and minutes, optional seconds and
# fraction, optional 'Z' or numeric offset.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

# Tier thresholds on lifetime spend, highest first.
TIER_THRESHOLDS = [(5000, "platinum"), (1000, "gold"), (200, "silver")]
LOWEST_TIER = "bronze"


def ts_literal(value: str | dt.datetime) -> Column:
    """A UTC timestamp literal (the session time zone is UTC)."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(value))


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object; false for broken or other JSON."""
    return F.json_object_keys(text).isNotNull()


def iso_or_null(text: Column) -> Column:
    """Instant of an ISO-8601 date-time text, null when the text is anything else."""
    return F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp"))


def epoch_ms_or_null(text: Column) -> Column:
    """Text read as a decimal number of milliseconds since the epoch, fraction dropped."""
    millis = text.try_cast("decimal(38,6)").cast("bigint")
    # Keep to the range of representable timestamps so that ANSI mode never raises.
    return F.when(millis.between(-62135596800000, 253402300799999), F.timestamp_millis(millis))


def iso_or_zero(text: Column) -> Column:
    return F.coalesce(iso_or_null(text), F.lit(EPOCH).cast("timestamp"))


def epoch_ms_or_zero(text: Column) -> Column:
    return F.coalesce(epoch_ms_or_null(text), F.lit(EPOCH).cast("timestamp"))


def parse_ts_or_null(text: Column) -> Column:
    """ISO-8601 text, else epoch-millisecond text, else null."""
    return F.coalesce(iso_or_null(text), epoch_ms_or_null(text))


def as_money_double(amount: Column) -> Column:
    """Exact decimal amount to a double, done once in the outermost projection."""
    return amount.cast("double")


def cents(amount: Column) -> Column:
    """A DECIMAL(10,2) amount as exact integer cents (a long).

    Sums of longs stay in the fast fixed-width aggregation path, where sums of
    wide decimals fall back to arbitrary-precision arithmetic.
    """
    return (amount * F.lit(100)).cast("long")


def from_cents(total: Column) -> Column:
    """Integer cents to dollars as a double: the same double as converting the
    exact decimal amount, since both are one correctly rounded division."""
    return total.cast("double") / F.lit(100.0)


def floor_div(numerator: Column, divisor: int) -> Column:
    """Exact floor division of a long by a positive constant."""
    return ((numerator - F.pmod(numerator, F.lit(divisor))) / F.lit(divisor)).cast("long")


def bucket_of_cents(total_cents: Column, width: int = 50) -> Column:
    """Lower edge, in dollars, of the ``width``-dollar bucket of an amount in cents."""
    return (floor_div(total_cents, width * 100) * F.lit(width)).cast("double")


def rounded_ratio(scaled: Column, denominator: Column, scale: int) -> Column:
    """``scaled / denominator`` rounded half away from zero, divided by ``scale``.

    ``scaled`` is a whole number already multiplied by ``scale`` (cents for money
    to two decimals, count x 1000 for a percentage to one decimal); the rounding
    is exact integer arithmetic, so a mean is never rounded twice.
    """
    top = F.abs(scaled).cast("long") * 2 + denominator.cast("long")
    bottom = denominator.cast("long") * 2
    magnitude = (top - F.pmod(top, bottom)) / bottom
    return F.when(denominator > 0, F.signum(scaled) * magnitude / F.lit(float(scale)))


def sunday_weekday(ts: Column) -> Column:
    """Weekday 0=Sunday .. 6=Saturday."""
    return (F.dayofweek(ts) - 1).cast("int")


def iso_weekday(ts: Column) -> Column:
    """ISO weekday 1=Monday .. 7=Sunday."""
    return (F.weekday(ts) + 1).cast("int")


def month_start(ts: Column) -> Column:
    return F.date_trunc("month", ts)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def computed_tier(spend_cents: Column) -> Column:
    """Tier from lifetime spend in cents."""
    expr = None
    for threshold, name in TIER_THRESHOLDS:
        limit = threshold * 100
        expr = F.when(spend_cents >= limit, name) if expr is None else expr.when(spend_cents >= limit, name)
    return expr.otherwise(LOWEST_TIER)
