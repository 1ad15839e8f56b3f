"""Text cleaning and strict number recognition for record lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a delivered line: space, tab, CR,
# LF, vertical tab and form feed.  A byte-order mark is not white space.
_EDGE_SPACE = " \t\r\n\x0b\f"

# A number field: optional spaces, then a signed decimal with an optional
# exponent, a signed inf/infinity or an unsigned nan, then optional spaces.
# Case is ignored.  Spellings such as 1d, 0x1p3, 1_0 and -nan do not match,
# and only the space character pads a field (``\z`` so that a trailing CR
# is not taken for the end of the text).
NUMBER_PATTERN = (
    r"(?i)^ *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan) *\z"
)


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing white space (not other characters)."""
    return F.btrim(col, F.lit(_EDGE_SPACE))


def is_number_text(col: Column) -> Column:
    """True when the text is a number spelling the record format accepts."""
    return col.rlike(NUMBER_PATTERN)


def is_finite(col: Column) -> Column:
    """True for a finite double, false for NaN or an infinity, NULL for NULL.

    Spark orders NaN above every other value, so one comparison covers
    NaN, +inf and -inf.
    """
    return F.abs(col) < F.lit(float("inf"))
