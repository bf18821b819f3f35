"""Strict JSON parsing for untrusted, possibly malformed payloads."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from flightloom.schemas import BOOLEAN, STRING, record

# Spark accepts single quotes and NaN by default, but neither is valid JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRING_MARKER = "_"

# Last key of the envelope in `parse_json_object`. Randomized so a payload cannot forge it and close the envelope early.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex[:12]}"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_json_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse `text` with `schema`, returning null unless it is exactly one complete JSON object.

    A type mismatch nulls only the affected field. `from_json` ignores trailing content after the first
    value, so the text is wrapped in an envelope whose sentinel key is reached only if the text is
    complete. The parser can also skip invalid syntax while recovering from a type mismatch, so the few
    records flagged as corrupt are parsed again without `schema` to validate their syntax.

    The result is a single-row generator expression: select it at the top level, with an alias. Using a generator
    prevents the optimizer from duplicating the parse in every filter that references one of its fields.
    """
    envelope = F.concat(
        F.lit('{"values":['), text, F.lit(f'],"{_SENTINEL_KEY}":true}}')
    )
    sentinel_field = {_SENTINEL_KEY: BOOLEAN}
    parsed = F.from_json(
        envelope,
        record(values=ArrayType(schema), problem=STRING, **sentinel_field),
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "problem"},
    )
    has_valid_syntax = F.from_json(
        envelope, record(**sentinel_field), STRICT_JSON_OPTIONS
    )[_SENTINEL_KEY]

    def unwrap(result: Column) -> Column:
        is_complete = result[_SENTINEL_KEY] & (F.size(result["values"]) == 1)
        value = F.get(result["values"], 0)
        value = (
            _nullify_invalid_strings(value, text, schema)
            if isinstance(schema, StructType)
            else value
        )
        return F.when(
            is_complete & (result["problem"].isNull() | has_valid_syntax), value
        )

    return F.explode(F.transform(F.array(parsed), unwrap))


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string, including keys, with `STRING_MARKER`.

    Spark reads non-string values into string fields as JSON text. The marker distinguishes them from actual
    strings without using VARIANT, which fails on duplicate keys in nested objects.
    """
    return F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+)"', f'"{STRING_MARKER}$1"')


def json_type(marked_value: Column) -> Column:
    """Classify a `mark_strings` value that was read as text: string, number, boolean, array, object or null."""
    first_char = F.substring(marked_value, 1, 1)
    return (
        F.when(marked_value.isNull(), "null")
        .when(first_char == STRING_MARKER, "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _nullify_invalid_strings(value: Column, text: Column, schema: StructType) -> Column:
    """Null out string fields that hold a JSON array, object or boolean. Only rows that appear to have one are reparsed."""
    string_fields = [field.name for field in schema if field.dataType == STRING]
    if not string_fields:
        return value
    marked = F.from_json(
        mark_strings(text),
        record(**{STRING_MARKER + name: STRING for name in string_fields}),
        STRICT_JSON_OPTIONS,
    )

    def nullify_fields(marked_struct: Column) -> Column:
        fields = {name: value[name] for name in schema.names}
        fields |= {
            name: F.when(
                ~marked_struct[STRING_MARKER + name].rlike("^[\\[{tf]"), value[name]
            )
            for name in string_fields
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    joined_values = F.concat_ws(
        "\n", F.lit(""), *(value[name] for name in string_fields)
    )
    return F.when(
        joined_values.rlike("\n(?:[\\[{]|true|false)"),
        F.transform(F.array(marked), nullify_fields)[0],
    ).otherwise(value)
