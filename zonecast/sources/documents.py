"""I/O for settings, specifications and other small JSON or YAML documents."""

import json
import posixpath
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from zonecast.errors import SettingsError
from zonecast.settings import Settings
from zonecast.sources import files
from zonecast.specification import DEFAULT_SPECIFICATION, Specification

try:
    import yaml
except ImportError:
    yaml = None


def read_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a mapping from a YAML file (`.yml`, `.yaml`) or a JSON file (any other extension)."""
    if not files.exists(spark, path):
        raise SettingsError(f"no such file: {path}")
    text = files.read_text(spark, path)
    if not str(path).endswith((".yml", ".yaml")):
        document = json.loads(text)
    elif yaml is None:
        raise SettingsError(f"reading {path} needs PyYAML; JSON files work without it")
    else:
        document = yaml.safe_load(text) or {}
    if not isinstance(document, dict):
        raise SettingsError(f"{path} must hold a mapping of names to values")
    return document


def write_document(spark: SparkSession, path: str, document: Mapping[str, Any]) -> None:
    """Write a mapping as JSON, preserving key order."""
    files.write_text(spark, path, json.dumps(document, indent=2) + "\n")


def read_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a completion manifest, returning an empty dict if it is missing or truncated."""
    try:
        return read_document(spark, path) if files.exists(spark, path) else {}
    except json.JSONDecodeError:
        return {}


def load_specification(spark: SparkSession, path: str) -> Specification:
    """Read a model specification with its `coeffs` and `field_map` sections."""
    return Specification.from_document(read_document(spark, path))


def load_settings(spark: SparkSession, path: str) -> Settings:
    """Read a settings file.

    `specification` can be "default", an inline definition or a path relative to the settings file.
    """
    document = read_document(spark, path)
    spec = document.get("specification")
    if spec == "default":
        document["specification"] = DEFAULT_SPECIFICATION
    elif isinstance(spec, str):
        spec_path = files.resolve_path(posixpath.dirname(path), spec)
        document["specification"] = load_specification(spark, spec_path)
    return Settings.from_document(document)
