"""Text cleaning expressions: missing-value tokens, white-space trimming, placeholders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default missing-value tokens of common CSV readers. A raw value equal to one of
# these, exactly and before any trimming, is treated as missing.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every white-space character: ASCII controls \t \n \v \f \r, the separators
# \x1c-\x1f, space, NEL, no-break space, and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The ASCII part of WHITESPACE; trimming these alone is much cheaper.
ASCII_WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "

# Category values that mean "not given" once trimmed; they become 'unknown'.
PLACEHOLDERS = ("", "nan", "None", "NaN")

UNKNOWN = "unknown"


def null_if_missing_token(col: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null when the raw text equals a missing-value token, else the text unchanged."""
    return F.when(~col.isin(*tokens), col)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces).

    ASCII white space is trimmed first; the full Unicode set is applied only to
    values that contain a non-ASCII character (byte length differs from
    character length), which keeps the common case fast.
    """
    ascii_trimmed = F.btrim(col, F.lit(ASCII_WHITESPACE))
    plain = F.octet_length(ascii_trimmed) == F.char_length(ascii_trimmed)
    return F.when(plain, ascii_trimmed).otherwise(F.btrim(ascii_trimmed, F.lit(WHITESPACE)))


def clean_text(col: Column, tokens=MISSING_TOKENS) -> Column:
    """Raw text with missing-value tokens nulled, then trimmed of white space."""
    return strip_ws(null_if_missing_token(col, tokens))


def unknown_if_blank(trimmed: Column) -> Column:
    """Map null and placeholder spellings of already trimmed text to 'unknown'. Case is kept."""
    return F.when(trimmed.isNull() | trimmed.isin(*PLACEHOLDERS), F.lit(UNKNOWN)).otherwise(trimmed)


def blank_to_unknown(col: Column) -> Column:
    """Trim, then map null and placeholder spellings to 'unknown'. Case is kept."""
    return unknown_if_blank(strip_ws(col))
