"""Column expressions used by the loads: parsing, dates, money."""

from starload.functions.columns import (
    PLAIN_DECIMAL,
    SERIAL_EPOCH,
    add_years,
    calendar_parts,
    date_of_serial,
    first_missing,
    line_usd,
    member_name,
    month_name,
    month_start,
    null_default,
    parse_plain_decimal,
    parse_rate,
    parse_sheet_date,
    period_label,
    round_cents,
    to_colones,
    truncate_to_int,
)

__all__ = [
    "PLAIN_DECIMAL", "SERIAL_EPOCH", "add_years", "calendar_parts", "date_of_serial", "first_missing", "line_usd",
    "month_name", "month_start", "null_default", "parse_plain_decimal", "parse_rate",
    "parse_sheet_date", "round_cents", "to_colones", "truncate_to_int", "member_name", "period_label",
]
