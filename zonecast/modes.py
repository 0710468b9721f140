"""Travel modes, peak periods and naming conventions for travel-time matrices ("skims")."""

from dataclasses import dataclass

MATRIX_KEYS = ("scenario", "peak")
OD_KEYS = ("origin", "destination")
PEAKS = ("AM", "PM")


@dataclass(frozen=True)
class Mode:
    """A travel mode.

    Attributes:
        name: Label used in reports.
        table: Input table that holds the mode's matrix cells.
        cores: Stored time columns; their sum is the travel time in one peak.
        time: Name of the peak-averaged travel time column.
        suffix: Last letter of the mode's accessibility columns.
    """

    name: str
    table: str
    cores: tuple[str, ...]
    time: str
    suffix: str

    @property
    def peak_files(self) -> dict[str, str]:
        """Mapping from each peak to the key of its file in the `files` setting."""
        return {peak: f"{self.name}_{peak.lower()}" for peak in PEAKS}

    @property
    def composite_file(self) -> str:
        """The name of the mode's composite skim, used for both input and output."""
        return f"{self.name}_composite"

    @property
    def peak_columns(self) -> dict[str, tuple[str, str]]:
        """Mapping from each per-peak composite column, such as `am_ivtt`, to its peak and core."""
        return {
            f"{peak.lower()}_{core.removeprefix('total_')}": (peak, core)
            for peak in PEAKS
            for core in self.cores
        }


ROAD = Mode("road", "road_skims", ("congtime",), "congtime", "a")
TRANSIT = Mode(
    "transit", "transit_skims", ("total_ivtt", "total_ovtt"), "totaltime", "t"
)
MODES = (ROAD, TRANSIT)


@dataclass(frozen=True)
class Metric:
    """An accessibility metric: the jobs reachable within `minutes` by `mode`."""

    mode: Mode
    minutes: float

    @property
    def name(self) -> str:
        """The metric's column name, such as `pctemp30t`."""
        return f"pctemp{self.minutes:g}{self.mode.suffix}"
