"""Track provenance so that stored results are never extended with different settings or inputs."""

from collections.abc import Iterable, Sequence
from dataclasses import fields
from typing import Any

from zonecast.errors import SettingsError
from zonecast.plans.study import Study
from zonecast.settings import Settings
from zonecast.sources import files
from zonecast.sources.documents import read_manifest, write_document

_NON_RESULT_SETTINGS = ("files_per_batch", "outputs")
RESULT_SETTINGS = tuple(
    f.name for f in fields(Settings) if f.name not in _NON_RESULT_SETTINGS
)


def basis(
    study: Study, setting_names: Iterable[str], paths: Sequence[str]
) -> dict[str, Any]:
    """Return the values of the named settings and a fingerprint of the files at `paths`."""
    values = {name: repr(getattr(study.settings, name)) for name in setting_names}
    return {**values, "input files": files.fingerprint_files(study.spark, paths)}


def pin_provenance(study: Study, folder: str, *tables: str) -> None:
    """Record a new store's settings and input `tables`, or raise if they have since changed.

    Without this check, an incremental store could silently mix results from two models.
    """
    path = files.child(folder, "basis.json")
    setting_names = [
        s for s in RESULT_SETTINGS if s not in ("single_files", "compression")
    ]
    current = basis(study, setting_names, study.inputs.paths(*tables))
    if not (recorded := read_manifest(study.spark, path)):
        write_document(study.spark, path, current)
    elif changed := [name for name in current if current[name] != recorded.get(name)]:
        raise SettingsError(
            f"{folder} was started with other {changed}; use a new output folder"
        )
