"""Model run settings, validated on construction."""

from __future__ import annotations

import posixpath
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import astuple, dataclass, field, fields, replace
from itertools import pairwise
from numbers import Real
from typing import Any

from zonecast.errors import SettingsError
from zonecast.modes import MODES, ROAD, TRANSIT, Metric
from zonecast.specification import DEFAULT_SPECIFICATION, Specification

# All other keys are required in a settings file, so that no run silently relies on a default.
OPTIONAL_CONFIG_KEYS = frozenset(
    {
        "files",
        "outputs",
        "single_files",
        "compression",
        "core_names",
        "composite_names",
        "column_types",
        "missing_times",
        "direction",
        "extra_columns",
        "zone_from",
        "totals_columns",
        "files_per_batch",
    }
)


@dataclass(frozen=True)
class OutputFiles:
    """Output file names, relative to a run's output directory.

    Composites are written as CSV if their names end in `.csv`, as dense tiles if they end
    in `.tiles`, and as Parquet otherwise.
    """

    road_composite: str = "road_composite.parquet"
    transit_composite: str = "transit_composite.parquet"
    accessibility: str = "employment_accessibility.csv"
    density: str = "activity_density.csv"
    streets: str = "intersection_density.csv"
    model_inputs: str = "model_inputs.csv"
    results: str = "household_results.csv"
    totals: str = "zone_totals.csv"
    receipt: str = "receipt.csv"

    def __post_init__(self) -> None:
        names = astuple(self)
        all_valid = all(isinstance(name, str) and name.strip("./") for name in names)
        if not all_valid or len(set(names)) < len(names):
            raise SettingsError("every output needs a name of its own")

    def of_forecast(self, forecast: str) -> OutputFiles:
        """Return the file names for one of several forecasts that share an output directory.

        For population-dependent outputs, `forecast` replaces the "{forecast}" placeholder, or is
        added as a prefix if there is none.
        """

        def format_name(name: str) -> str:
            template = name if "{forecast}" in name else "{forecast}_" + name
            return template.replace("{forecast}", forecast)

        keys = ("density", "model_inputs", "results", "totals")
        return replace(self, **{key: format_name(getattr(self, key)) for key in keys})


# Each household takes over 500 bytes uncompressed, nearly all of it repeated in adjacent rows.
MAX_UNCOMPRESSED_HOUSEHOLDS = 100_000

_COLUMN_TYPES = ("int", "bigint", "double", "string", "boolean")
_HOUSEHOLD_OUTPUTS = ("model_inputs", "results")
_CHOICES = {
    "single_files": ("zones", "all", "none"),
    "compression": ("auto", "gzip", "none"),
    "missing_times": ("zero", "propagate"),
    "direction": ("inbound", "outbound"),
    "zone_from": ("household", "crosswalk"),
}
_VALUE_TYPES = {
    "scenario": str,
    "region": str,
    "state": int,
    "files": Mapping,
    "outputs": OutputFiles,
    "core_names": Mapping,
    "composite_names": Mapping,
    "column_types": Mapping,
    "low_income_cutoff": Real,
    "specification": Specification,
    "split_factor": str,
    "aggregate": bool,
    "totals_key": str,
    "files_per_batch": int,
}
_ITEM_TYPES = {
    "road_thresholds": Real,
    "transit_thresholds": Real,
    "extra_columns": str,
    "size_flags": str,
    "worker_flags": str,
    "income_flags": str,
    "income_breaks": Real,
    "vehicle_flags": str,
    "totals_columns": str,
}


@dataclass(frozen=True)
class Settings:
    """Configuration for a model run, excluding its input and output directories.

    Attributes:
        scenario: Network scenario whose skims are used.
        region: Planning region (`zones.rpa`) to model.
        state: State (`block_groups.sfips`) whose street statistics are used.
        files: Path overrides for inputs not stored under their table name. A mode's skims may
            also be given per peak (`road_am`, `road_pm`) or precomputed (`road_composite`).
        outputs: Output file names.
        single_files: Which CSV outputs are merged into one uncompressed file instead of a
            directory of part files: "zones" (zone and block group outputs), "all", or "none".
            Merging the part files is a serial copy.
        compression: Codec for the part files of the model inputs and household results, "gzip"
            or "none". "auto" compresses only above `MAX_UNCOMPRESSED_HOUSEHOLDS`.
            Also applies to CSV composites, based on the number of zone pairs in the region.
        core_names: Header overrides for skim cores, such as `congtime`, in the input files.
        composite_names: Header overrides for composite columns, whether written or precomputed.
        column_types: Type overrides for input columns, such as "double" for fractional job counts
            or "string" for non-numeric IDs.
        missing_times: How to average a missing peak time: "zero" treats it as 0, and
            "propagate" makes the cell null.
        road_thresholds: Travel time threshold in minutes for each road accessibility measure.
        transit_thresholds: Travel time threshold in minutes for each transit accessibility measure.
        direction: "inbound" counts jobs in the zones that can reach a zone; "outbound" counts
            jobs in the zones reachable from it.
        extra_columns: Additional person file columns to pass through to the model inputs.
        size_flags: Flag column names for 1, 2, ... persons; the last is open-ended.
        worker_flags: Flag column names for 0, 1, ... workers; the last is open-ended.
        income_flags: Flag column name for each income band.
        income_breaks: Exclusive upper bound of each band; the first band starts at 0.
        low_income_cutoff: Incomes below this set `dum_income`.
        specification: The Poisson model used to score households.
        vehicle_flags: Flag column names for 0, 1, ... vehicles; the last is open-ended.
        split_factor: Crosswalk column holding each piece's share of its block.
        zone_from: Which zone a household fragment is allocated to: "household" uses the zone of
            its whole block, and "crosswalk" uses the zone of the block piece.
        aggregate: Whether a model run also writes totals.
        totals_key: Geography column that the totals are grouped by.
        totals_columns: Columns to weight and sum; all category flags if empty.
        files_per_batch: Maximum files per streaming micro-batch; the rest wait for the next one.
    """

    scenario: str = "base"
    region: str = "METRO"
    state: int = 25
    files: Mapping[str, str] = field(default_factory=dict)
    outputs: OutputFiles = OutputFiles()
    single_files: str = "zones"
    compression: str = "auto"
    core_names: Mapping[str, str] = field(default_factory=dict)
    composite_names: Mapping[str, str] = field(default_factory=dict)
    column_types: Mapping[str, str] = field(default_factory=dict)

    missing_times: str = "zero"
    road_thresholds: tuple[float, ...] = (10, 30)
    transit_thresholds: tuple[float, ...] = (30,)
    direction: str = "inbound"

    extra_columns: tuple[str, ...] = ()
    size_flags: tuple[str, ...] = tuple(f"hhsize_cat{size}" for size in range(1, 6))
    worker_flags: tuple[str, ...] = tuple(f"employed_cat{count}" for count in range(4))
    income_flags: tuple[str, ...] = tuple(f"hhinc_cat{band}" for band in range(1, 5))
    income_breaks: tuple[float, ...] = (35000, 75000, 125000, 9999999)
    low_income_cutoff: float = 35000

    specification: Specification = DEFAULT_SPECIFICATION
    vehicle_flags: tuple[str, ...] = ("hh_veh0", "hh_veh1", "hh_veh2", "hh_veh3p")

    split_factor: str = "area_fct"
    zone_from: str = "household"
    aggregate: bool = True
    totals_key: str = "taz"
    totals_columns: tuple[str, ...] = ()

    files_per_batch: int = 1000

    def __post_init__(self) -> None:
        if errors := list(self._type_problems()) or list(self._value_problems()):
            raise SettingsError("; ".join(errors))

    @classmethod
    def from_document(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from a parsed config file, reporting all missing and unknown keys."""
        known_keys = {setting.name for setting in fields(cls)}
        provided = {name: value for name, value in config.items() if value is not None}
        invalid_keys = {
            "missing": sorted(known_keys - OPTIONAL_CONFIG_KEYS - provided.keys()),
            "unknown": sorted(config.keys() - known_keys),
        }
        if errors := [
            f"{kind} settings: {keys}" for kind, keys in invalid_keys.items() if keys
        ]:
            raise SettingsError("; ".join(errors))
        values = {
            k: tuple(v) if isinstance(v, list) else v for k, v in provided.items()
        }
        if isinstance(values["specification"], Mapping):
            values["specification"] = Specification.from_document(
                values["specification"]
            )
        if isinstance(outputs := values.get("outputs"), Mapping):
            if unknown_keys := sorted(
                outputs.keys() - {f.name for f in fields(OutputFiles)}
            ):
                raise SettingsError(f"unknown outputs: {unknown_keys}")
            values["outputs"] = OutputFiles(**outputs)
        return cls(**values)

    @property
    def metrics(self) -> list[Metric]:
        """The road accessibility metrics, followed by the transit metrics."""
        road_metrics = [Metric(ROAD, minutes) for minutes in self.road_thresholds]
        return road_metrics + [
            Metric(TRANSIT, minutes) for minutes in self.transit_thresholds
        ]

    @property
    def flag_groups(self) -> list[tuple[str, ...]]:
        """The size, worker, income and vehicle flags, mutually exclusive within each group."""
        return [
            self.size_flags,
            self.worker_flags,
            self.income_flags,
            self.vehicle_flags,
        ]

    @property
    def counted_columns(self) -> list[str]:
        """The columns that are weighted during allocation and summed in the totals."""
        return list(self.totals_columns) or [
            flag for group in self.flag_groups for flag in group
        ]

    @property
    def top_vehicle_class(self) -> int:
        """The minimum vehicle count of the last, open-ended class."""
        return len(self.vehicle_flags) - 1

    @property
    def tiled(self) -> Settings:
        """A copy of these settings that writes both composites as dense tiles."""
        keys = [mode.composite_file for mode in MODES]
        names = {
            k: posixpath.splitext(getattr(self.outputs, k))[0] + ".tiles" for k in keys
        }
        return replace(self, outputs=replace(self.outputs, **names))

    def is_one_file(self, output: str) -> bool:
        """Return whether `output`, an `OutputFiles` field, is a single uncompressed CSV file."""
        single_file_modes = (
            ("all",) if output in _HOUSEHOLD_OUTPUTS else ("all", "zones")
        )
        return output == "receipt" or self.single_files in single_file_modes

    def compresses(self, record_count: int) -> bool:
        """Return whether to gzip the part files for this number of households or zone pairs."""
        if self.compression == "auto":
            return record_count > MAX_UNCOMPRESSED_HOUSEHOLDS
        return self.compression == "gzip"

    def retyped(self, columns: Mapping[str, str]) -> dict[str, str]:
        """Apply the `column_types` overrides to the declared columns."""
        return {
            name: self.column_types.get(name, dtype) for name, dtype in columns.items()
        }

    def _type_problems(self) -> Iterator[str]:
        for name, choices in _CHOICES.items():
            if getattr(self, name) not in choices:
                yield f"{name} must be one of {choices}"
        for name, value_type in _VALUE_TYPES.items():
            if not isinstance(getattr(self, name), value_type):
                yield f"{name} is missing or not of type {value_type.__name__}"
        for name, item_type in _ITEM_TYPES.items():
            items = getattr(self, name)
            if not isinstance(items, (list, tuple)) or not all(
                isinstance(i, item_type) for i in items
            ):
                yield f"{name} is missing or not a list of {item_type.__name__}"

    def _value_problems(self) -> Iterator[str]:
        if not all(dtype in _COLUMN_TYPES for dtype in self.column_types.values()):
            yield f"column_types must be among {_COLUMN_TYPES}"
        if not self.metrics:
            yield "road_thresholds and transit_thresholds are both empty"
        if not all(self.flag_groups):
            yield "size_flags, worker_flags, income_flags and vehicle_flags each need a name"
        if len(self.income_breaks) != len(self.income_flags):
            yield "income_breaks needs one upper edge for each of income_flags"
        if not all(low < high for low, high in pairwise((0, *self.income_breaks))):
            yield "income_breaks must be positive and ascending"
        name_counts = Counter(
            flag.lower() for group in self.flag_groups for flag in group
        )
        name_counts.update(metric.name for metric in self.metrics)
        if duplicates := [name for name, count in name_counts.items() if count > 1]:
            yield f"column names are used more than once: {duplicates}"


DEFAULT_SETTINGS = Settings()
