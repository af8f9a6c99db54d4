"""Lenient parsers for the raw text columns.

Both parsers first check the text against a strict pattern and only then cast,
so that Spark's permissive casts (which accept ``12d``, ``0x1p3`` or
``2026-1-5``) cannot let malformed values through. Unparseable text becomes
null; the row is never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corridorlens.functions.text import null_if_missing_token, strip_ws

# A stage time: date, then optionally a space or 'T', a time of day with an
# optional fraction of one to six digits, and an optional trailing 'Z'.
STAGE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?)?$"

# An amount: optional sign, digits with an optional fraction (or a fraction
# alone) and an optional exponent; or an infinity spelled inf or infinity.
AMOUNT_PATTERN = r"^[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?$"
INFINITY_PATTERN = r"(?i)^[+-]?inf(inity)?$"


def stage_time_of(text: Column) -> Column:
    """Parse already cleaned stage-time text (tokens nulled, trimmed) to ``timestamp_ntz``.

    Once the strict pattern matched, the only 'T' is the date-time separator and
    the only 'Z' is the trailing one, so they are mapped away without regexes.
    """
    canonical = F.rtrim(F.translate(text, "T", " "), F.lit("Z"))
    return F.when(text.rlike(STAGE_TIME_PATTERN), canonical.try_cast("timestamp_ntz"))


def amount_of(text: Column) -> Column:
    """Parse already cleaned amount text to a double; infinities are kept, anything else odd is null."""
    return F.when(text.rlike(AMOUNT_PATTERN) | text.rlike(INFINITY_PATTERN), text.try_cast("double"))


def parse_stage_time(raw: Column) -> Column:
    """Parse a raw stage time text to ``timestamp_ntz`` (wall clock, no zone shift).

    Impossible dates or times (month 13, 31 February, hour 24) give null.
    """
    return stage_time_of(strip_ws(null_if_missing_token(raw)))


def parse_amount(raw: Column) -> Column:
    """Parse a raw amount text to a double; infinities are kept, anything else odd is null."""
    return amount_of(strip_ws(null_if_missing_token(raw)))


def amount_is_valid(amount: Column, low: float = 0.01, high: float = 1_000_000.0) -> Column:
    """True exactly when the amount is present and within [low, high]; never null."""
    return F.coalesce(amount.between(F.lit(low), F.lit(high)), F.lit(False))


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a ``timestamp_ntz`` wall-clock time.

    Built from the date, hour, minute and second fields, which Spark reads
    from a wall-clock time without any time zone; ``timestamp_diff`` and
    ``date_format`` would convert through the session time zone and shift
    times that fall in a daylight-saving gap.
    """
    seconds = F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400) + F.hour(ts) * F.lit(3_600) + F.minute(ts) * F.lit(60)
    fraction = (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    return seconds * F.lit(1_000_000) + fraction


def hour_of(ts: Column) -> Column:
    """A ``timestamp_ntz`` wall-clock time cut to the hour, without any time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
