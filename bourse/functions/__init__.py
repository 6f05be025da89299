"""Column builders: parsing, traded value, volume split, margins and ages."""

from bourse.functions.columns import (
    BROKER_FEE,
    SALES_TAX,
    HISTORY_FILE_PATTERN,
    ORDER_FILE_PATTERN,
    as_date,
    as_timestamp,
    calendar_date,
    decimal_number,
    expected_daily_profit,
    fails_parse,
    feed_time,
    high_volume,
    iso_timestamp,
    item_id_from_filename,
    limiting_volume,
    low_volume,
    margin_after_fees,
    margin_ratio,
    minutes_since,
    snapshot_time,
    spread,
    traded_value,
    trimmed,
    utc_naive,
    whole_number,
)

__all__ = [
    "BROKER_FEE",
    "SALES_TAX",
    "HISTORY_FILE_PATTERN",
    "ORDER_FILE_PATTERN",
    "as_date",
    "as_timestamp",
    "calendar_date",
    "decimal_number",
    "expected_daily_profit",
    "fails_parse",
    "feed_time",
    "high_volume",
    "iso_timestamp",
    "item_id_from_filename",
    "limiting_volume",
    "low_volume",
    "margin_after_fees",
    "margin_ratio",
    "minutes_since",
    "snapshot_time",
    "spread",
    "traded_value",
    "trimmed",
    "utc_naive",
    "whole_number",
]
