"""Scalar column functions: codes, counts, dates. All are built-in expressions."""

from epilake.functions.codes import (COUNTY_FIPS_RANGE, STATE_FIPS_RANGE, in_range,
                                     lenient_int, parse_count, parse_double,
                                     text_code_to_int, zero_pad)
from epilake.functions.dates import (compact_to_iso_text, forecast_calendar, format_iso_date,
                                     parse_check_time, parse_compact_date, parse_iso_date,
                                     parse_report_time, try_parse_iso_date)

__all__ = [
    "COUNTY_FIPS_RANGE", "STATE_FIPS_RANGE", "in_range", "lenient_int", "parse_count",
    "parse_double", "text_code_to_int", "zero_pad", "compact_to_iso_text", "forecast_calendar",
    "format_iso_date", "parse_check_time", "parse_compact_date", "parse_iso_date",
    "parse_report_time", "try_parse_iso_date", "to_int64",
]


def to_int64(c):
    """Truncate a floating total to a 64-bit integer."""
    from pyspark.sql import functions as F
    return (F.col(c) if isinstance(c, str) else c).cast("bigint")
