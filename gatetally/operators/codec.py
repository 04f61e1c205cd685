"""Serialisation and deserialisation between message envelopes and typed rows.

Decoding never fails on malformed input. A field with the wrong type becomes null without affecting
other fields, and a value that is not a JSON object decodes to all nulls. Field names are
case-sensitive, fields outside the schema are ignored, and numbers and booleans in string fields
are coerced to strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from gatetally.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    is_json_object,
    parse_json_object,
    to_wire_json,
)
from gatetally.functions.times import from_iso_text


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Predicate pushdown inlines a column's expression at every reference in a filter. Wrapping the
    value in a one-element ``explode`` prevents this, as the filter cannot move below the generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def with_payload(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add ``payload``: the value parsed with ``schema``, or null if it is not a JSON object."""
    text = F.col("msg_value").cast("string")
    parsed = F.col("_parsed")
    # Reparse only corrupt records, to distinguish type mismatches from malformed JSON.
    is_object = parsed.isNotNull() & (
        parsed[CORRUPT_RECORD_COLUMN].isNull() | is_json_object(text)
    )
    # JSON parsing disables codegen for its projection, so convert types in a separate one.
    df = messages.withColumn("_parsed", parse_json_object(text, _to_wire_type(schema)))
    df = df.withColumn("_parsed", F.when(is_object, parsed))
    return with_column_once(df, "payload", _cast_to_declared_type(parsed, schema)).drop(
        "_parsed"
    )


def decode(
    messages: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each message into the ``keep`` columns, a string ``key`` and the payload fields.

    If the schema declares its own ``key`` field, that field replaces the message key.
    """
    key_columns = (
        [] if "key" in schema.names else [F.col("msg_key").cast("string").alias("key")]
    )
    return with_payload(messages, schema).select(*keep, *key_columns, "payload.*")


def encode(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialise rows to ``msg_key`` and ``msg_value``, passing the ``keep`` columns through.

    The ``key`` column becomes the message key. The JSON value contains every column not listed
    in ``keep``, including ``key``.
    """
    if "key" not in df.columns:
        raise ValueError("rows need a 'key' column to be published")
    payload_columns = [
        "`" + name.replace("`", "``") + "`" for name in df.columns if name not in keep
    ]
    return df.select(
        *keep,
        F.col("key").cast("string").cast("binary").alias("msg_key"),
        to_wire_json(F.struct(*payload_columns)).cast("binary").alias("msg_value"),
    )


def decode_for_display(messages: DataFrame) -> DataFrame:
    """Decode messages to readable text, with each value's byte length. Invalid UTF-8 is null."""
    return messages.select(
        "topic",
        "partition_no",
        "msg_offset",
        F.try_validate_utf8(F.col("msg_key").cast("string")).alias("key_text"),
        F.try_validate_utf8(F.col("msg_value").cast("string")).alias("value_text"),
        F.octet_length("msg_value").cast("bigint").alias("value_bytes"),
        is_json_object(F.col("msg_value").cast("string")).alias("is_object"),
    )


def _to_wire_type(data_type: DataType) -> DataType:
    """Replace timestamp types with strings, as the JSON reader parses timestamps too leniently."""
    match data_type:
        case TimestampType():
            return StringType()
        case StructType():
            return StructType(
                [StructField(f.name, _to_wire_type(f.dataType)) for f in data_type]
            )
        case ArrayType():
            return ArrayType(_to_wire_type(data_type.elementType))
        case MapType():
            return MapType(data_type.keyType, _to_wire_type(data_type.valueType))
    return data_type


def _cast_to_declared_type(value: Column, data_type: DataType) -> Column:
    """Convert a value parsed as ``_to_wire_type(data_type)`` to ``data_type``."""
    match data_type:
        case TimestampType():
            return from_iso_text(value)
        case StructType():
            fields = [
                _cast_to_declared_type(value[f.name], f.dataType).alias(f.name)
                for f in data_type
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
        case ArrayType() if _to_wire_type(data_type) != data_type:
            return F.transform(
                value, lambda item: _cast_to_declared_type(item, data_type.elementType)
            )
        case MapType() if _to_wire_type(data_type) != data_type:
            return F.transform_values(
                value, lambda _, item: _cast_to_declared_type(item, data_type.valueType)
            )
    return value
