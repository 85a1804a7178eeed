"""Column functions for the date layouts found in the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts of the place feed's update time, one per reporting period.
REPORT_TIME_LAYOUTS = ("MM/dd/yyyy HH:mm", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss")
# The last two at full width, up to the very end of the text.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_month(c: str) -> Column:
    """``yyyyMM`` of a compact date; all that are no dates share -1, so junk makes no partitions of its own."""
    return F.when(parse_compact_date(c).isNull(), F.lit(-1)).otherwise(F.floor(F.col(c) / 100))


def parse_compact_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` number or text as a date.

    Valid only when the value is exactly eight decimal digits forming a real
    calendar date (20200229 yes; 20200431 and 2020030 no); otherwise NULL.
    """
    text = _col(c).cast("string")
    parsed = F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date")
    return F.when(text.rlike(r"^[0-9]{8}$"), parsed)


def format_iso_date(c: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def compact_to_iso_text(c: Column | str) -> Column:
    """``20210307`` to the text ``2021-03-07``; NULL when not a real date."""
    return format_iso_date(parse_compact_date(c))


def parse_iso_date(c: Column | str, name: str = "date") -> Column:
    """Parse ``yyyy-MM-dd`` text; a malformed non-NULL value fails the job.

    The failure is explicit, so it does not depend on the session's ANSI
    setting.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date")
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {name}: "), c))).otherwise(parsed)


def try_parse_iso_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text, NULL when unreadable."""
    return F.try_to_timestamp(_col(c), F.lit("yyyy-MM-dd")).cast("date")


def parse_report_time(c: Column | str) -> Column:
    """The place feed's update time in any of its three layouts, else NULL.

    Each value is parsed once, with the one layout its separators allow: a
    value with '/' can only match the first, one with 'T' only the second,
    any other only the third. A plain cast reads ISO times several times
    faster than a layout does, and reads those of full width the same way.
    """
    c = _col(c)
    us, iso_t, iso_space = (F.try_to_timestamp(c, F.lit(f)) for f in REPORT_TIME_LAYOUTS)
    return F.when(c.rlike(ISO_TIME), c.try_cast("timestamp")) \
        .when(c.contains("/"), us).when(c.contains("T"), iso_t).otherwise(iso_space)


def parse_check_time(c: Column | str) -> Column:
    """An ISO-8601 instant such as ``2020-03-01T21:00:00Z``, NULL when unreadable."""
    return F.try_to_timestamp(_col(c))


def forecast_calendar(last_date: Column | str, steps: int) -> Column:
    """An array of ``steps`` structs (step, date), the days after ``last_date``.

    Explode it to get one row per forecast step.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    return F.transform(F.sequence(F.lit(1), F.lit(steps)),
                       lambda h: F.struct(h.alias("step"),
                                          F.date_add(_col(last_date), h).alias("date")))
