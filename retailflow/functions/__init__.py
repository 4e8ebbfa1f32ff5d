"""Column expressions shared by the builders; all are built-in Spark functions."""

from retailflow.functions.columns import (
    EPOCH, as_money_double, bucket_of_cents, cents, computed_tier, epoch_ms_or_null,
    epoch_ms_or_zero, floor_div, from_cents, iso_or_null, iso_or_zero, is_json_object, iso_weekday,
    month_start, parse_ts_or_null, rounded_ratio, sunday_weekday,
    ts_literal, utc_date,
)

__all__ = [
    "EPOCH", "as_money_double", "bucket_of_cents", "cents", "computed_tier",
    "epoch_ms_or_null", "epoch_ms_or_zero", "floor_div", "from_cents", "iso_or_null", "iso_or_zero",
    "is_json_object", "iso_weekday", "month_start", "parse_ts_or_null",
    "rounded_ratio", "sunday_weekday", "ts_literal", "utc_date",
]
