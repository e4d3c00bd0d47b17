"""String normalization for ids, tickers and display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    initcap,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

from quotelake.functions.columns import as_column, reused

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# Sentinel strings written by the legacy loader for JSON nulls and missing fields.
NULL_MARKERS = ("None", "nan")

# Word delimiters: whitespace and ASCII punctuation, except apostrophe, equals sign and backtick.
_WORD_BREAK = r"[\p{IsWhite_Space}\p{Punct}&&[^'=`]]"


def ends_with_char_in_range(text: Column, low: str, high: str) -> Column:
    """Return whether the last character is in an ASCII range, using bytes to avoid a scan."""
    last_byte = substring(text.cast("binary"), -1, 1)
    return last_byte.between(lit(low.encode()), lit(high.encode()))


@reused
def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    text = as_column(text)
    # Most values start and end with visible ASCII, and checking that is much cheaper than trimming.
    is_trimmed = text.between("!", "~") & ends_with_char_in_range(text, "!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def clean_id(text: Column | str) -> Column:
    """Normalize an id for comparison by trimming and lowercasing it."""
    return lower(trimmed(text))


def clean_symbol(text: Column | str) -> Column:
    """Trim and uppercase a ticker symbol."""
    return upper(trimmed(text))


def is_missing(text: Column | str) -> Column:
    """Return whether a value is null, blank or a null marker. The result is never null."""
    return coalesce(trimmed(text).isin("", *NULL_MARKERS), lit(True))


@reused
def title_case(text: Column | str) -> Column:
    """Convert a string to title case, e.g. ``gate.io`` becomes ``Gate.Io``."""
    text = as_column(text)
    # Spark's initcap splits only on spaces, so temporarily insert one after each delimiter.
    padded = regexp_replace(text, _WORD_BREAK, "$0 ")
    ascii_title = regexp_replace(initcap(padded), f"({_WORD_BREAK}) ", "$1")
    # initcap uses Unicode title case, which can differ from uppercase for non-ASCII letters.
    words = transform(
        split(text, f"(?<={_WORD_BREAK})"),
        lambda word: concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2)))),
    )
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, ascii_title).otherwise(array_join(words, ""))


@reused
def name_from_id(identifier: Column | str) -> Column:
    """Derive a fallback display name from an id, e.g. ``my-venue_x`` becomes ``My Venue X``."""
    return title_case(translate(identifier, "-_", "  "))
