"""Parsing of rating lines received as text.

Every field is trimmed of spaces first. An id is an optional sign and digits
that fit a signed 32-bit integer; a rating is a decimal number written with a
dot (the text ``NaN`` is NaN); an event time is digits, read as epoch seconds.
Anything else, the empty string included, does not parse and becomes NULL.

Jobs name a parsed field several times, and Spark then parses it as often. So each
parser matches one pattern and leaves ranges to the cast where it can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_PATTERN = r"\A[+-]?[0-9]+\z"
RATING_PATTERN = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
EPOCH_PATTERN = r"\A[0-9]+\z"

# Latest epoch second a TIMESTAMP can hold: 64-bit microseconds.
MAX_EPOCH_SECONDS = 9223372036854


def _text(c: str | Column) -> Column:
    return F.trim(F.col(c) if isinstance(c, str) else c)


def parse_id(c: str | Column) -> Column:
    """Signed 32-bit id as BIGINT, or NULL when the text does not parse."""
    t = _text(c)
    return F.when(t.rlike(ID_PATTERN), t.try_cast("int").cast("bigint"))


def parse_rating(c: str | Column) -> Column:
    """Decimal rating as FLOAT (``NaN`` stays NaN), or NULL when it does not parse."""
    t = _text(c)
    return (
        F.when(t == "NaN", F.lit(float("nan")).cast("float"))
        .when(t.rlike(RATING_PATTERN), t.try_cast("double").cast("float"))
    )


def parse_epoch_seconds(c: str | Column) -> Column:
    """Epoch seconds as a TIMESTAMP, or NULL when the text does not parse."""
    t = _text(c)
    seconds = F.when(t.rlike(EPOCH_PATTERN), t.try_cast("bigint"))
    return F.when(seconds <= MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds))
