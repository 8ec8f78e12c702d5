"""Regex-based repairs for slightly malformed JSON. No repair adds or alters a value.

Patterns match and preserve whole string literals first, so they never apply inside one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starchart.functions.json_syntax import STRING_PATTERN, is_json


def requote(text: Column) -> Column:
    """Turn the single quotes that delimit strings into double quotes; apostrophes stay."""
    delimiter_pattern = r"(?<=[{\[,:] ?)'|'(?= ?[:,}\]])"
    is_single_quoted = text.rlike(r"\A\{\s*'") & ~text.contains('"')
    return F.when(
        is_single_quoted, F.regexp_replace(text, delimiter_pattern, '"')
    ).otherwise(text)


def drop_keys_without_value(text: Column) -> Column:
    """Remove each key that has a colon but no value."""
    key_pattern = rf"{STRING_PATTERN}\s*:\s*"
    return F.regexp_replace(
        text, rf"{key_pattern},|,?\s*{key_pattern}(?=\}})|({STRING_PATTERN})", "$1"
    )


def drop_trailing_commas(text: Column) -> Column:
    """Remove commas that directly precede a closing brace or bracket."""
    return F.regexp_replace(text, rf"({STRING_PATTERN})|,\s*(?=[}}\]])", "$1")


def drop_trailing_text(text: Column) -> Column:
    """Remove text after a complete document, unless it could be part of another document.

    Text after a nested object's closing brace, such as a comma, is kept because it shows that
    the line was truncated.
    """
    document = F.regexp_replace(text, r'\}[^{}\[\]"]++\z', "}")
    return F.when(is_json(document), document).otherwise(text)


def split_documents(text: Column) -> Column:
    """Split concatenated JSON objects into an array; any other line becomes a single element."""
    documents = F.regexp_extract_all(
        text, F.lit(rf"(?s)\{{(?:{STRING_PATTERN}|[^}}]|\}}(?!\s*\{{))*+\}}?"), 0
    )
    return F.when(text.startswith("{"), documents).otherwise(F.array(text))


# Repairs are applied in this order.
JSON_REPAIRS = {
    "single quotes": requote,
    "key without value": drop_keys_without_value,
    "trailing comma": drop_trailing_commas,
    "trailing text": drop_trailing_text,
}
