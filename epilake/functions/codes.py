"""Column functions for numeric codes held as text or numbers.

Geographic codes arrive as '01001', '1001', '1001.0', ' 1001 ', 'n/a' or
NULL. All of these are read by one rule and turned back into fixed-width
text, so that leading zeros survive every later step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer text with an optional decimal tail: the tail is truncated away.
DECIMAL_TEXT = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"
# Plain integer text: optional sign and digits, nothing else.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"

COUNTY_FIPS_RANGE = (1000, 56045)
STATE_FIPS_RANGE = (1, 56)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str, pattern: str = DECIMAL_TEXT, dtype: str = "bigint") -> Column:
    """Read a code as an integer, giving NULL for anything unreadable.

    Text is trimmed and must be an optional sign and digits, optionally with
    a dot and more digits; the integer part is kept ('1001.9' gives 1001).
    Numeric input is cast without any rounding. Never raises, whatever the
    session's ANSI setting.
    """
    c = _col(c)
    digits = F.regexp_extract(c, pattern, 1)
    return F.when(c.rlike(pattern), digits.try_cast(dtype)).cast(dtype)


def text_code_to_int(c: Column | str) -> Column:
    """``lenient_int`` for a string column; the reader of text codes."""
    return lenient_int(c, DECIMAL_TEXT, "bigint")


def parse_count(c: Column | str) -> Column:
    """A count written as text: trimmed sign and digits, else NULL."""
    return lenient_int(c, INTEGER_TEXT, "bigint")


def zero_pad(c: Column | str, width: int) -> Column:
    """Left-pad an integer with zeros to ``width`` characters, never truncating.

    The sign counts towards the width, so -5 at width 5 is '-0005'. NULL
    stays NULL rather than becoming the text 'null'.
    """
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string(f"%0{width}d", c.cast("bigint")))


def in_range(c: Column | str, low: int, high: int) -> Column:
    """True when an integer code lies in ``low..high`` inclusive.

    NULL for a NULL code, which a filter drops; kept as a bare range test so
    that on a stored numeric column it is pushed into the file scan.
    """
    return _col(c).between(low, high)


def parse_double(c: Column | str) -> Column:
    """Text to double, NULL for '' or unreadable text."""
    c = _col(c)
    return F.trim(c).try_cast(T.DoubleType())
