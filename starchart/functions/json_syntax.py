"""Strict JSON validation and syntax error classification.

``from_json`` ignores anything after the first value, so the input is parsed as the first element
of an array whose second element is a random sentinel token. The input is exactly one JSON value
if and only if the parser returns the sentinel as the second element.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from starchart.functions.text import WHITESPACE_CHARS

SENTINEL_TOKEN = secrets.token_hex(8)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Patterns for a JSON string literal, without and with its enclosing quotes.
STRING_BODY_PATTERN = r'(?:[^"\\]++|\\(?s:.))*+'
STRING_PATTERN = f'"{STRING_BODY_PATTERN}"'


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one strict JSON value; false for null."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{SENTINEL_TOKEN}"]'))
    elements = F.from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS)
    return F.get(elements, 1).eqNullSafe(SENTINEL_TOKEN)


def classify_json_error(text: Column) -> Column:
    """Return the first matching error category for a trimmed line that is not strict JSON."""
    # Mask each string literal with a single letter so that its punctuation is ignored. An
    # unterminated string consumes the rest of the line and keeps its opening quote.
    masked = F.regexp_replace(text, f'(?s){STRING_PATTERN}|(").*', "s$1")
    open_count, close_count = (
        F.regexp_count(masked, F.lit(pattern)) for pattern in (r"[{\[]", r"[}\]]")
    )
    has_valid_prefix = F.when(
        text.startswith("["),
        F.from_json(text, "array<string>", STRICT_JSON_OPTIONS).isNotNull(),
    ).otherwise(
        F.from_json(
            text,
            "fault string",
            {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
        )
        .getField("fault")
        .isNull()
    )
    return (
        F.when(~text.rlike(r"\A[{\[]"), "no document")
        .when(has_valid_prefix, "trailing text")
        .when(masked.contains("'"), "single quotes")
        .when(masked.contains('"') | (open_count > close_count), "cut off")
        .when(masked.rlike(f":[{WHITESPACE_CHARS}]*+[,}}]"), "missing value")
        .when(masked.rlike(rf",[{WHITESPACE_CHARS}]*+[}}\]]"), "trailing comma")
        .otherwise("other")
    )
