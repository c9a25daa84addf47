"""Column expressions: cleaning, time parsing and display helpers (all JVM-side)."""

from stationlake.functions.values import (
    display_value,
    exact_mean,
    finite_or_null,
    format_time,
    plain_number,
    parse_hour,
    parse_utc,
    scale_to_range,
    threshold_band,
)

__all__ = [
    "display_value",
    "exact_mean",
    "finite_or_null",
    "format_time",
    "plain_number",
    "parse_hour",
    "parse_utc",
    "scale_to_range",
    "threshold_band",
]
