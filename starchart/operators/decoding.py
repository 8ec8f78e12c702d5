"""Strict JSON decoding against a declared schema.

``from_json`` reports type mismatches and syntax errors in the same way, and discards a whole array
if one element is bad. Lines it marks as corrupt are therefore validated with ``is_json`` and, if
valid, decoded again one array at a time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from starchart.functions.json_syntax import (
    STRING_BODY_PATTERN,
    STRICT_JSON_OPTIONS,
    STRING_PATTERN,
    SENTINEL_TOKEN,
    is_json,
)


def decode_json(df: DataFrame, text_col: str, fields: Mapping[str, str]) -> DataFrame:
    """Add ``doc``, the text parsed into a struct of ``fields``, one of which must be a string.

    ``doc`` is null if and only if the text is not a single strict JSON value; a non-object value
    yields all-null fields. Extra keys are ignored, and an array or object that does not match the
    schema becomes null without affecting its siblings. Only lines that fail to parse are reparsed.
    """
    text = F.col(text_col)
    schema_ddl = "struct<{}>".format(
        ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
    )
    sentinel_field = next(
        name for name, data_type in fields.items() if data_type == "string"
    )
    parse_attempt = F.from_json(
        F.concat(
            F.lit('{"items":['),
            text,
            F.lit(f',{{"{sentinel_field}":"{SENTINEL_TOKEN}"}}]}}'),
        ),
        f"items array<{schema_ddl}>, fault string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )
    record, sentinel = (F.get("_attempt.items", index) for index in (0, 1))
    parse_succeeded = (
        F.isnull("_attempt.fault")
        & record.isNotNull()
        & (sentinel[sentinel_field] == SENTINEL_TOKEN)
    )
    doc = F.when(parse_succeeded, record).when(
        is_json(text), _decode_lenient(text_col, schema_ddl)
    )
    return evaluate_once(df.withColumn("_attempt", parse_attempt), "doc", doc).drop(
        "_attempt"
    )


def evaluate_once(df: DataFrame, output_col: str, expression: Column) -> DataFrame:
    """Add a column while preventing Spark from re-evaluating its expensive expression.

    Predicate pushdown through a projection inlines the expression wherever the filter references
    the column. Wrapping it in a generator blocks that pushdown.
    """
    return df.withColumn(output_col, F.explode(F.array(expression)))


def _decode_lenient(text_col: str, schema_ddl: str) -> Column:
    """Decode valid JSON into a ``schema_ddl`` struct, nulling parts that do not match the schema.

    As array elements, an object and a string containing that object's JSON decode to the same text.
    To distinguish them, an *outline* (the JSON with all string values emptied) is decoded as well.
    """
    text_sql = f"if(regexp_like(`{text_col}`, r'\\A\\s*[{{]'), `{text_col}`, '{{}}')"
    outline_sql = f"""regexp_replace({text_sql}, r'({STRING_PATTERN}\\s*:)|("){STRING_BODY_PATTERN}(")', '$1$2$3')"""
    decoded_sql = _decode_objects_sql(
        f"array({text_sql})", f"array({outline_sql})", StructType.fromDDL(schema_ddl)
    )
    return F.expr(f"{decoded_sql}[0]")


def _decode_objects_sql(texts_sql: str, outlines_sql: str, schema: StructType) -> str:
    """Build SQL that decodes an array of JSON strings into structs, with null for non-objects."""
    raw_ddl = _raw_type_ddl(schema)
    parsed_sql = f"""zip_with({texts_sql}, {outlines_sql}, (text, outline) -> if(startswith(outline, '{{'),
        array(from_json(text, '{raw_ddl}'), from_json(outline, '{raw_ddl}')), NULL))"""
    struct_sql = _decode_arrays_sql("parts[0]", "parts[1]", schema)
    return f"transform({parsed_sql}, parts -> {struct_sql})"


def _raw_type_ddl(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = (
            f"{field.name}:{_raw_type_ddl(field.dataType)}" for field in data_type
        )
        return f"struct<{','.join(fields)}>"
    return "array<string>" if isinstance(data_type, ArrayType) else "string"


def _decode_arrays_sql(value_sql: str, outline_sql: str, data_type: DataType) -> str:
    if _raw_type_ddl(data_type) == data_type.simpleString():
        return value_sql
    if isinstance(data_type, ArrayType):
        return _decode_objects_sql(value_sql, outline_sql, data_type.elementType)
    fields = (
        f"'{name}', {_decode_arrays_sql(f'{value_sql}.{name}', f'{outline_sql}.{name}', field.dataType)}"
        for name, field in zip(data_type.names, data_type)
    )
    return f"if({value_sql} IS NULL, NULL, named_struct({', '.join(fields)}))"
