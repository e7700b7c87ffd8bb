"""Parsing numbers from text slots, tolerant of dirty input under ANSI mode.

The checks use ``translate`` and ``try_cast`` rather than regular
expressions: they run once per coordinate of every wire, the hottest
per-row work of the inspection.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = "0123456789"
# Characters a plain decimal number may contain (sign, point, exponent, blanks).
_DECIMAL_CHARS = _DIGITS + ".+-eE \t"


def _only(text: Column, allowed: str) -> Column:
    """True when ``text`` holds no character outside ``allowed``."""
    return F.translate(text, allowed, "") == ""


def integer_part(text: Column) -> Column:
    """Integer part of text such as '7', ' 7 ', '7.0' or '-7.9'; null otherwise.

    Accepts an optional sign, digits and optionally a dot followed by at least
    one digit, with surrounding spaces.
    """
    t = F.trim(text)
    dot = F.instr(t, ".")
    whole = F.when(dot > 0, F.substring_index(t, ".", 1)).otherwise(t)
    fraction = F.when(dot > 0, F.substring(t, dot + 1, 1 << 30))
    fraction_ok = fraction.isNull() | ((F.length(fraction) > 0) & _only(fraction, _DIGITS))
    # try_cast accepts exactly an optional sign and digits here.
    return F.when(fraction_ok, whole.try_cast("int"))


def decimal_number(text: Column) -> Column:
    """Text read as a double when it is a plain decimal number, else null.

    Words such as 'N/A', 'NaN' or 'Infinity', hexadecimal and type suffixes
    contain a character outside the decimal alphabet and are rejected before
    the cast; malformed digit strings make the cast itself return null.
    """
    return F.when(_only(text, _DECIMAL_CHARS), text.try_cast("double"))


def distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance between two points; null when any coordinate is."""
    dx = x2 - x1
    dy = y2 - y1
    return F.sqrt(dx * dx + dy * dy)
