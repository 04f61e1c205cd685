"""Message schemas, stored as files in Spark's JSON schema format.

A schema location is a local path, a URI on any Hadoop file system, or ``bundled:`` followed by
the name of a file in this package.
"""

import json
from collections.abc import Sequence
from importlib import resources
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from gatetally.sources import files

_BUNDLED_PREFIX = "bundled:"

RAW_LOGIN = "bundled:raw_login.json"
RAW_LOGIN_WIDENED = "bundled:raw_login_widened.json"
CLEAN_LOGIN = "bundled:clean_login.json"
STATS_RECORD = "bundled:stats_record.json"
CLIENT_DETAILS = "bundled:client_details.json"


def load_schema(location: str, fields: Sequence[str] | None = None) -> StructType:
    """Load the schema at ``location``, pruned to ``fields`` if provided.

    Spark parses every declared JSON field even if it is unused, so jobs should request only the
    fields they need.
    """
    if location.startswith(_BUNDLED_PREFIX):
        text = (
            resources.files(__name__)
            .joinpath(location.removeprefix(_BUNDLED_PREFIX))
            .read_text()
        )
    elif ":/" in location:
        text = files.read_text(SparkSession.active(), location)
    else:
        text = Path(location).read_text(encoding="utf-8")
    schema = StructType.fromJson(json.loads(text))
    if fields is None:
        return schema
    if missing_fields := [name for name in fields if name not in schema.names]:
        raise ValueError(
            f"schema {location} does not declare: {', '.join(missing_fields)}"
        )
    return StructType([schema[name] for name in fields])


def find_breaking_changes(old: StructType, new: StructType) -> list[str]:
    """Return the fields of ``old``, including nested ones, that ``new`` drops or changes in type."""
    changes = []
    for field in old:
        new_type = new[field.name].dataType if field.name in new.names else None
        if isinstance(new_type, StructType) and isinstance(field.dataType, StructType):
            changes += [
                f"{field.name}.{name}"
                for name in find_breaking_changes(field.dataType, new_type)
            ]
        elif new_type != field.dataType:
            changes.append(field.name)
    return changes
