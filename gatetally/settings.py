"""Load job settings from a JSON file with one section per job.

Each job is a dataclass whose fields are its settings, so the same loader works for every job.
"""

import dataclasses
import json
import types
import typing
from pathlib import Path

Job = typing.TypeVar("Job")


class SettingsError(ValueError):
    """Raised when job settings are unreadable, missing or invalid."""


def read_sections(path: str) -> dict[str, dict]:
    """Read a settings file and return its sections, keyed by name."""
    try:
        sections = json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as exc:
        raise SettingsError(f"cannot read settings from {path}: {exc}") from exc
    if not isinstance(sections, dict) or not all(
        isinstance(s, dict) for s in sections.values()
    ):
        raise SettingsError(f"{path} must hold one JSON object per job")
    return sections


def load_job(job_type: type[Job], path: str, section: str) -> Job:
    """Build a job from ``section``; raise ``SettingsError`` on missing, unknown or invalid settings."""
    sections = read_sections(path)
    if section not in sections:
        raise SettingsError(f"{path} has no section '{section}'")
    settings = {
        name: value
        for name, value in sections[section].items()
        if value not in (None, "")
    }
    fields = {field.name: field for field in dataclasses.fields(job_type)}

    errors = [f"unknown setting '{name}'" for name in settings if name not in fields]
    for name, field in fields.items():
        if name in settings and not _matches_type(settings[name], field.type):
            errors.append(f"setting '{name}' has the wrong type")
        elif (
            name not in settings
            and field.default is field.default_factory is dataclasses.MISSING
        ):
            errors.append(f"missing setting '{name}'")
    try:
        if errors:
            raise ValueError("; ".join(errors))
        return job_type(**settings)
    except ValueError as exc:
        raise SettingsError(f"section '{section}' of {path}: {exc}") from None


def require_one_of(name: str, value: object, *allowed: object) -> None:
    """Raise ``ValueError`` if ``value`` is not in ``allowed``."""
    if value not in allowed:
        choices = ", ".join(str(choice) for choice in allowed if choice is not None)
        raise ValueError(f"{name} must be one of: {choices}")


def require_positive(name: str, value: float | None) -> None:
    """Raise ``ValueError`` if ``value`` is zero or negative. ``None`` is allowed."""
    if value is not None and value <= 0:
        raise ValueError(f"{name} must be positive")


def _matches_type(value: object, expected_type: type) -> bool:
    origin = typing.get_origin(expected_type)
    type_args = typing.get_args(expected_type)
    if origin is types.UnionType:
        return any(_matches_type(value, type_arg) for type_arg in type_args)
    if origin is not None:
        items = value.values() if isinstance(value, dict) else value
        is_container = isinstance(value, list | dict) and isinstance(value, origin)
        return is_container and all(
            _matches_type(item, type_args[-1]) for item in items
        )
    return type(value) is expected_type or (
        expected_type is float and type(value) is int
    )
