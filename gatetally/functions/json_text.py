"""Strict JSON parsing and fixed-format JSON serialisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_RECORD_COLUMN = "_parse_problem"

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Wire format: UTC timestamps with millisecond precision, and null fields omitted.
_JSON_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "ignoreNullFields": "true",
}

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_UNESCAPED_CHARS = r'[^"\\\x00-\x1f]*+'
_VALID_STRING_CONTENT = (
    rf'{_UNESCAPED_CHARS}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED_CHARS})*+'
)


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` using ``schema`` extended with a ``CORRUPT_RECORD_COLUMN`` field.

    That field is set when the text is not a JSON object or a member has the wrong type.
    Null or blank text yields a null struct.
    """
    parse_schema = StructType(
        [*schema.fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    return F.from_json(
        text,
        parse_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN},
    )


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is a well-formed JSON object. The result is never null."""
    parsed = parse_json_object(text, StructType())
    return parsed.eqNullSafe(
        F.struct(F.lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN))
    )


def to_wire_json(record: Column) -> Column:
    """Serialise a struct to the JSON wire format used by topics."""
    return F.to_json(record, _JSON_WRITE_OPTIONS)


def normalise_json_shape(text: Column) -> Column:
    """Reduce ``text`` to its shape by emptying string values and truncating numbers.

    Keys, types and syntax errors are preserved, and an entire topic has few distinct shapes.
    """
    key_pattern = rf'("{_VALID_STRING_CONTENT}"\s*+:)'
    value_pattern = rf'("){_VALID_STRING_CONTENT}(")'
    return F.regexp_replace(
        text, rf"{key_pattern}|{value_pattern}|([1-9])\d++", "$1$2$3$4"
    )


def member_types(text: Column) -> Column:
    """Return the top-level members of a JSON object as an array of ``(name, json_type)``.

    ``"7"`` and ``7`` are indistinguishable once parsed as strings, so every string literal is
    first tagged with a leading ``s``, which no other JSON value can start with.
    """
    tagged = F.regexp_replace(text, _STRING_LITERAL, '"s$1"')
    members = F.map_entries(
        F.from_json(tagged, "map<string,string>", _STRICT_JSON_OPTIONS)
    )
    return F.transform(
        members,
        lambda member: F.struct(
            F.substr(member["key"], F.lit(2)).alias("name"),
            _infer_tagged_type(member["value"]).alias("json_type"),
        ),
    )


def extract_member_values(text: Column) -> Column:
    """Return the top-level values parsed as strings, in the same order as :func:`member_types`."""
    return F.map_values(F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS))


def _infer_tagged_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+\z"), "integer")
        .otherwise("number")
    )
