"""Text cleaning expressions for titles, header cells and count cells.

Every function maps Column -> Column and stays inside Spark's JVM expressions (no Python per
row), so it runs in whole-stage code generation wherever it is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from the edges of titles, cells and headers: every character for which
# Python's str.isspace() is true - tab, line feed, vertical tab, form feed, carriage return,
# the separators \x1c to \x1f, space, next line (\x85), no-break space (\xa0), ogham space
# mark, the spaces   to  , line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    "           "
    "    　"
)

# The same set as the body of a regular-expression character class, written with \x{..}
# escapes that both Java regular expressions and RE2 understand.
WHITESPACE_CLASS_BODY = "".join("\\x{%X}" % ord(ch) for ch in WHITESPACE)

# Cells that mean "no value" when a feed is read: the empty cell and these exact tokens.
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Title given to records whose title is missing or cleans to nothing.
NO_DATA = "no data"

# Header that the feed uses for the first related-title column.
RELATED_HEADER = "top related titles"

# Characters kept in a cleaned title: ASCII letters, ASCII digits and whitespace.
SYMBOLS_PATTERN = "[^a-zA-Z0-9" + WHITESPACE_CLASS_BODY + "]"

# A whole decimal number with an optional sign.
WHOLE_NUMBER_PATTERN = "^[+-]?[0-9]+$"

# A decimal number: digits, optional sign, optional point and optional exponent.
DECIMAL_NUMBER_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(c) -> Column:
    """Remove leading and trailing whitespace (the full WHITESPACE set)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def na_to_null(c) -> Column:
    """Null for a missing cell, an empty cell or an NA token; other cells unchanged."""
    c = _col(c)
    return F.when(~c.isin(NA_TOKENS), c)


def normalize_text(c) -> Column:
    """Lower-case, then strip edge whitespace."""
    return trim_whitespace(F.lower(_col(c)))


def strip_symbols(c) -> Column:
    """Delete every character that is not an ASCII letter, ASCII digit or whitespace."""
    return F.regexp_replace(_col(c), SYMBOLS_PATTERN, "")


def is_blank(c) -> Column:
    """True for null, empty or whitespace-only text."""
    c = _col(c)
    return c.isNull() | (trim_whitespace(c) == "")


def default_if_blank(c, value: str = NO_DATA) -> Column:
    """Replace null, empty and whitespace-only text with ``value``; other text passes as is."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(value)).otherwise(c)


def clean_title(c) -> Column:
    """The title key staging merges on.

    Lower-case, strip edge whitespace, delete symbols, and map the blank result (or a null
    input) to 'no data'. There is no second trim and inner spaces are not collapsed, so
    'C++ / Java Dev' becomes 'c  java dev'.
    """
    return default_if_blank(strip_symbols(normalize_text(c)))


def clean_related(c) -> Column:
    """A related-title cell: null when missing/empty/NA, else trimmed and lower-cased.

    Punctuation and inner spaces stay; a whitespace-only cell becomes ''.
    """
    return normalize_text(na_to_null(c))


def parse_whole_number(c) -> Column:
    """A trimmed whole decimal number with optional sign as bigint; null otherwise or on overflow."""
    t = trim_whitespace(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))


def is_whole_number(c) -> Column:
    """True when the trimmed text is a whole decimal number that fits 64 bits."""
    return parse_whole_number(c).isNotNull()


def is_decimal_number(c) -> Column:
    """True when the trimmed text is a decimal number (sign, point and exponent allowed)."""
    return trim_whitespace(_col(c)).rlike(DECIMAL_NUMBER_PATTERN)


def header_key(c) -> Column:
    """A header cell as a column name: trimmed, spaces to '_', lower-cased."""
    return F.lower(F.replace(trim_whitespace(_col(c)), F.lit(" "), F.lit("_")))


def header_name(c, position) -> Column:
    """Normalised column name of a header cell at a 0-based position.

    An empty cell or the related-title header becomes 'column_<position>'; any other cell is
    trimmed, has each space replaced by '_' and is lower-cased.
    """
    c = _col(c)
    unnamed = (c == "") | (c == RELATED_HEADER)
    return F.when(unnamed, F.concat(F.lit("column_"), _col(position).cast("string"))).otherwise(header_key(c))


def is_tail_header(c) -> Column:
    """True for header cells whose column belongs to the related-title tail.

    That is an empty cell, the exact related-title header, or any cell whose name contains
    'column_' (so 'my column name' joins the tail).
    """
    c = _col(c)
    return (c == "") | (c == RELATED_HEADER) | F.contains(header_key(c), F.lit("column_"))


def is_title_header(c) -> Column:
    """True for the header cell that names the title column."""
    return F.lower(trim_whitespace(_col(c))) == "title"


def is_count_header(c) -> Column:
    """True for the header cell that names the head-count column."""
    return header_key(c) == "pdl_count"


def staging_table_name(file_name) -> Column:
    """Staging table fed by a file: the text before the first dot, trimmed, lower-cased, with
    every character other than a-z, 0-9 and '_' replaced by '_'."""
    stem = F.substring_index(_col(file_name), ".", 1)
    return F.regexp_replace(F.lower(trim_whitespace(stem)), "[^a-z0-9_]", "_")


def has_non_ascii_letter_or_digit(c) -> Column:
    """True when the text holds a non-ASCII character Unicode classes as a letter or digit."""
    return F.regexp_replace(_col(c), "[\\x{0}-\\x{7F}]", "").rlike("[\\p{L}\\p{Nd}]")
