"""Text cleansing: trim whitespace and convert empty strings to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters and the separators U+001C to U+001F.
WHITESPACE_CHARS = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace; Spark's ``trim`` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def clean(text: Column | str) -> Column:
    """Trim whitespace and convert an empty result to null."""
    return F.nullif(strip(text), F.lit(""))


def clean_line(line_col: str) -> Column:
    """Apply ``clean`` to a JSON line.

    Trimming scans the whole line, so it is skipped for lines that start and end with braces.
    """
    is_trimmed_object = F.startswith(line_col, F.lit("{")) & F.endswith(
        line_col, F.lit("}")
    )
    return F.when(is_trimmed_object, F.col(line_col)).otherwise(clean(line_col))


def clean_lower(text: Column | str) -> Column:
    """Clean the text and convert it to lowercase."""
    return F.lower(clean(text))


def join_and_clean(items: Column) -> Column:
    """Join the non-null elements of an array with spaces, then clean the result."""
    return clean(F.array_join(items, " "))


def first_non_blank(items: Column) -> Column:
    """Return the first array element that is neither null nor blank, without trimming it."""
    return F.get(F.filter(items, lambda item: strip(item) != ""), 0)


def digits(text: Column | str) -> Column:
    """Extract the digits 0-9 from the text, in order; null if there are none."""
    return F.nullif(F.regexp_replace(text, "[^0-9]", ""), F.lit(""))
