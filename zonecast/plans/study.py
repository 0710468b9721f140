"""Lazily evaluated pipeline steps for one set of inputs and settings."""

from __future__ import annotations

import threading
from dataclasses import replace
from functools import cached_property, partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.errors import SettingsError
from zonecast.functions.basics import column, total
from zonecast.functions.landuse import INTERSECTION_KINDS
from zonecast.modes import MODES, OD_KEYS, Mode
from zonecast.operators import (
    accessibility,
    allocation,
    households,
    landuse,
    scoring,
    skims,
)
from zonecast.operators.households import COHORT_SIZE, LOCATION_KEYS
from zonecast.operators.joins import (
    MATCHED,
    SaltCounts,
    find_skewed_keys,
    salted_join,
    skew_join,
)
from zonecast.operators.key_filter import BloomFilter
from zonecast.operators.relational import collect_bounded, union_by_name
from zonecast.operators.updates import apply_updates, winning_updates
from zonecast.session import run_concurrently
from zonecast.settings import DEFAULT_SETTINGS, Settings
from zonecast.sources import skim_files
from zonecast.sources.inputs import InputFolder
from zonecast.sources.model_inputs import model_input_types
from zonecast.sources.schemas import PERSON
from zonecast.sources.scratch import materialize

MAX_BROADCAST_ZONES = 1_000_000
STREET_COLUMNS = ("geoid10", "sfips", *INTERSECTION_KINDS)


class step(cached_property):
    """A thread-safe cached property that builds a pipeline step once per study."""

    def __get__(self, study: Study | None, owner: type | None = None) -> Any:
        if study is None:
            return self
        with study._building.setdefault(self.attrname, threading.Lock()):
            return super().__get__(study, owner)


class Study:
    """A pipeline of operators whose steps are DataFrames built on first access.

    Only the inputs required by the accessed steps are opened. Override steps with `using` to
    resume a run from stored results or to evaluate a different population.
    """

    def __init__(
        self, inputs: InputFolder, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = inputs.spark
        self.inputs = inputs
        self.settings = settings
        self._replaced: dict[str, Any] = {}
        self._building: dict[str, threading.Lock] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Study:
        """Create a study from the input tables in `data_dir`."""
        if not isinstance(settings, Settings):
            raise SettingsError(
                "settings are missing; make them with Settings or load_settings"
            )
        return cls(InputFolder(spark, data_dir, settings), settings)

    def using(self, **overrides: Any) -> Study:
        """Return a new study with the named steps overridden, including for downstream steps."""
        for name in overrides:
            if not isinstance(getattr(Study, name, None), step):
                raise TypeError(f"{name!r} is not a step of a study")
        study = Study(self.inputs, self.settings)
        study._replaced = {**self._replaced, **overrides}
        vars(study).update(study._replaced)
        return study

    def replaces(self, *steps: str) -> bool:
        """Return whether any of the named steps was overridden with `using`."""
        return not self._replaced.keys().isdisjoint(steps)

    def build(self, *steps: str) -> dict[str, Any]:
        """Build the named steps concurrently, which also opens and validates their inputs."""
        results = run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in steps)
        )
        return dict(zip(steps, results))

    def require_model_columns(self) -> None:
        """Validate that preprocessing produces every column the specification requires."""
        self.settings.specification.require_columns(model_input_types(self.settings))

    def stream(self, table: str, *columns: str) -> DataFrame:
        """Read an input table as a streaming file source."""
        return self.inputs.stream(
            table, *columns, files_per_batch=self.settings.files_per_batch
        )

    # Zones and blocks

    def zones(self, *columns: str) -> DataFrame:
        """Read all zones with the given columns, renaming `id` to `taz`."""
        return self.inputs.read("zones", "id", *columns).withColumnRenamed("id", "taz")

    @step
    def region(self) -> DataFrame:
        """The zones in the study region."""
        return skims.region_zones(
            self.inputs.read("zones", "id", "rpa"), self.settings.region
        )

    @step
    def employment(self) -> DataFrame:
        """Raw job counts (`emp`) per zone."""
        return self.inputs.zone_values("employment", "emp")

    @step
    def jobs(self) -> DataFrame:
        """Job counts (`emp`) for every zone in the region."""
        return accessibility.zone_jobs(self.region, self.employment)

    @step
    def group_quarters(self) -> DataFrame:
        """Group-quarters (non-household) population (`gq_pop`) per zone."""
        return self.inputs.zone_values("group_quarters", "gq_pop")

    @step
    def lookup(self) -> DataFrame:
        """The lookup table that maps each block to a single zone."""
        return self.inputs.read("block_lookup")

    @step
    def crosswalk(self) -> DataFrame:
        """The block-to-zone crosswalk, with the configured split factor renamed to `area_fct`."""
        df = self.inputs.read(
            "block_crosswalk", "block_id", "taz", self.settings.split_factor
        )
        return df.toDF("block_id", "taz", "area_fct")

    # Travel times and accessibility

    def cells(self, *modes: Mode) -> DataFrame:
        """Read the skim cells of the given modes for all scenarios and peak periods."""
        return union_by_name(
            skim_files.read_cells(self.inputs, m, self.settings) for m in modes
        )

    def scenario_cells(self, *modes: Mode) -> DataFrame:
        """Read the skim cells of the given modes for the configured scenario."""
        return self.cells(*modes).filter(F.col("scenario") == self.settings.scenario)

    def scenario_names(self) -> list[str]:
        """Return the sorted, distinct network scenario names found in the skims."""
        names_df = self.cells(*MODES).select("scenario").dropna().distinct()
        return sorted(row.scenario for row in collect_bounded(names_df, "scenarios"))

    def average_times(self, *modes: Mode) -> DataFrame:
        """Return peak-averaged travel times between all zones for the given modes."""
        return skims.composite(
            self.scenario_cells(*modes), modes, self.settings.missing_times
        )

    @step
    def zone_count(self) -> int:
        """The number of zones in the region."""
        return self.region.count()

    @step
    def region_is_small(self) -> bool:
        """Whether the region is small enough to broadcast its zone IDs."""
        return self.zone_count <= MAX_BROADCAST_ZONES

    @step
    def region_filter(self) -> BloomFilter:
        """A Bloom filter of the region's zone IDs, used when there are too many to broadcast."""
        return skims.build_zone_bloom_filter(self.region)

    def composite(self, *modes: Mode) -> DataFrame:
        """Return peak-averaged travel times within the region.

        For a small region, cells are filtered exactly during the scan. For a large one, a Bloom
        filter drops nearly all out-of-region cells during the scan, and the exact joins run on the
        smaller averaged result. Both paths return the same rows. A precomputed composite, if
        configured, is used instead of the peak skims.
        """
        if any(mode.composite_file in self.settings.files for mode in modes):
            if len(modes) > 1:
                full_outer_join = partial(DataFrame.join, on=list(OD_KEYS), how="full")
                return reduce(full_outer_join, map(self.composite, modes))
            path = self.inputs.path(modes[0].composite_file)
            precomputed_df = skim_files.read_composite(
                self.spark, path, modes[0], self.settings
            )
            return self._cut_exactly(self._cut_while_reading(precomputed_df))
        cells_df = self._cut_while_reading(self.scenario_cells(*modes))
        return self._cut_exactly(
            skims.composite(cells_df, modes, self.settings.missing_times)
        )

    def counted_composite(self, mode: Mode) -> DataFrame:
        """Return peak `composite` rows flagged as `MATCHED`, plus count rows for the rest."""
        cells_df = self.scenario_cells(mode)
        region_df = self.region.select("taz").distinct()
        average = partial(
            skims.counted_composite, mode=mode, missing=self.settings.missing_times
        )
        if self.region_is_small:
            df = average(
                skims.flag_within_zones(cells_df, F.broadcast(region_df)),
                F.col(MATCHED),
            )
            return df.withColumn(MATCHED, F.when(F.isnotnull(OD_KEYS[0]), True))
        df = average(
            cells_df, skims.might_be_within_zones(cells_df, self.region_filter)
        )
        return skims.flag_within_zones(df, region_df)

    def _cut_while_reading(self, df: DataFrame) -> DataFrame:
        if self.region_is_small:
            return skims.filter_within_zones(df, F.broadcast(self.region))
        return skims.prefilter_within_zones(df, self.region_filter)

    def _cut_exactly(self, df: DataFrame) -> DataFrame:
        return (
            df if self.region_is_small else skims.filter_within_zones(df, self.region)
        )

    @step
    def travel_times(self) -> DataFrame:
        """The in-region travel times used to compute accessibility."""
        return self.composite(*MODES)

    @step
    def accessibility(self) -> DataFrame:
        """The share of regional jobs within each travel time threshold, per zone in the region."""
        return accessibility.employment_accessibility(
            self.travel_times, self.jobs, self.settings.metrics, self.settings.direction
        )

    # Land use

    def households_with(self, *columns: str) -> DataFrame:
        """Read households from the person file, with additional columns from person 1."""
        column_names = (*PERSON, *self.settings.extra_columns, *columns)
        householders_df = self.inputs.read(
            "person_records", *column_names, person_num=1
        )
        return households.household_records(householders_df)

    @step
    def households(self) -> DataFrame:
        """One row per household record, statewide."""
        return self.households_with()

    def households_in(self, person_file: str) -> DataFrame:
        """Read households from another person file, given its path or input name."""
        files = {**self.settings.files, "person_records": person_file}
        study = Study.open(
            self.spark, self.inputs.folder, replace(self.settings, files=files)
        )
        return study.households

    def households_after(self, predicate: Column) -> DataFrame:
        """Deduplicate households, apply the updates matching `predicate`, and materialize."""
        updates_df = self.inputs.read("household_updates").filter(predicate)
        merged_df = apply_updates(
            households.deduplicate_households(self.households),
            winning_updates(updates_df),
        )
        return materialize(merged_df.drop("last_update_id"), compact=True)

    @step
    def surveyed(self) -> DataFrame:
        """Deduplicated households that reported `survey_vehicles`."""
        surveyed_df = self.households_with("survey_vehicles").filter(
            households.is_surveyed()
        )
        return households.deduplicate_households(surveyed_df)

    @step
    def person_files(self) -> DataFrame:
        """The raw person files added by a growth forecast."""
        return self.inputs.read("person_files", "file_id", "file_name", "csv_text")

    @step
    def homes(self) -> DataFrame:
        """Household, person and worker counts per home location (block and block group).

        Materialized on first access, so one scan yields the population, the inhabited zones and
        the skewed keys.
        """
        return materialize(landuse.aggregate_population(self.households, LOCATION_KEYS))

    @step
    def household_count(self) -> int:
        """The number of household records."""
        return self.homes.agg(total("households")).first()[0]

    def unstored(self, df: DataFrame) -> Study:
        """Return a single-use study of the households in `df` without materializing them."""
        homes_df, blocks_df = (
            landuse.aggregate_population(df, keys)
            for keys in (LOCATION_KEYS, ["block_id"])
        )
        return self.using(households=df, homes=homes_df, blocks=blocks_df)

    @step
    def blocks(self) -> DataFrame:
        """Household, person and worker counts per block."""
        return landuse.block_population(self.homes)

    @step
    def population(self) -> DataFrame:
        """Household, person and worker counts per zone."""
        return landuse.zone_population(self.blocks, self.crosswalk)

    @step
    def zone_attributes(self) -> DataFrame:
        """Jobs, group-quarters population and land area per zone."""
        land_area_df = self.inputs.land_area()
        return landuse.zone_attributes(
            self.employment, self.group_quarters, land_area_df
        )

    @step
    def zone_activity(self) -> DataFrame:
        """The inner join of zone population and zone attributes."""
        return self.population.join(self.zone_attributes, "taz")

    @step
    def density(self) -> DataFrame:
        """Activity density and job-population balance per zone."""
        return landuse.with_density(self.zone_activity).select(
            "taz", "actden", "jobpop"
        )

    @step
    def block_groups(self) -> DataFrame:
        """Block group street statistics for the configured state."""
        state = self.settings.state
        columns = STREET_COLUMNS
        return landuse.filter_by_state(
            self.inputs.read("block_groups", *columns, sfips=state), state
        )

    @step
    def streets(self) -> DataFrame:
        """Street connectivity per block group."""
        return landuse.intersection_density(self.block_groups)

    @step
    def zone_measures(self) -> DataFrame:
        """Accessibility and density for each zone in the region.

        Both are small but require scanning large inputs, so they are materialized concurrently.
        """
        accessibility_df, density_df = run_concurrently(
            self.spark,
            lambda: materialize(self.accessibility),
            lambda: materialize(self.density),
        )
        return accessibility_df.join(density_df, "taz", "left")

    # Model inputs, scores and totals

    @step
    def crowded(self) -> SaltCounts:
        """Salt counts for the skewed location keys in household joins."""
        return find_skewed_keys(
            self.homes, households.location_key(), F.col("households")
        )

    def crowded_by(self, join_key: str) -> SaltCounts:
        """Return salt counts for a household join on block or block group alone."""
        return find_skewed_keys(self.homes, join_key, F.col("households"))

    @step
    def places(self) -> DataFrame:
        """Every inhabited location in the region, with its zone and all location measures."""
        self.build("zone_measures", "crowded", "streets", "lookup")
        homes_df = households.with_street_measures(
            self.homes.select(*LOCATION_KEYS), self.streets
        )
        return skew_join(
            households.with_zone(homes_df, self.lookup), self.zone_measures, "taz"
        )

    def place(self, df: DataFrame, zones_df: DataFrame) -> DataFrame:
        """Inner-join the households in `df` to `zones_df` through the block lookup."""
        blocks_df = skew_join(self.lookup, zones_df, "taz")
        return salted_join(df, blocks_df, "block_id", self.crowded_by("block_id"))

    def locate(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Build model inputs for the in-region rows of `df`, a subset of `households`."""
        return households.locate(df, self.places, self.settings, self.crowded, how)

    def score(self, df: DataFrame) -> DataFrame:
        """Score the in-region rows of `df`, a subset of `households`."""
        return scoring.score(self.locate(df), self.settings)

    @step
    def blank_rows(self) -> DataFrame:
        """Placeholder rows with the measures of in-region zones that have no households."""
        return households.find_empty_zones(self.zone_measures, self.homes, self.lookup)

    @step
    def features(self) -> DataFrame:
        """The model inputs: in-region households plus a placeholder row per empty zone."""
        return union_by_name([self.locate(self.households), self.blank_rows])

    @step
    def scored(self) -> DataFrame:
        """The zero-filled model inputs with predicted vehicle counts."""
        return scoring.score(self.features, self.settings)

    @step
    def has_block_zero(self) -> bool:
        """Whether the crosswalk has block ID 0, which zero-filled placeholder rows would match.

        This is rare, and ruling it out lets the allocation skip the search for empty zones.
        """
        return not self.crosswalk.filter(F.col("block_id") == "0").isEmpty()

    def fragments(self, crosswalk_df: DataFrame) -> DataFrame:
        """Return the scored rows, exploded to one row per block piece in `crosswalk_df`.

        The pieces are joined to the home locations to avoid an extra join on the households.
        """
        self.build("places", "has_block_zero")
        pieces_df = allocation.pack_pieces(crosswalk_df, self.settings.zone_from)
        locations_df = skew_join(self.places, pieces_df, "block_id")
        df = households.locate(
            self.households, locations_df, self.settings, self.crowded
        )
        if self.has_block_zero:
            block_zero = F.lit(0).cast(pieces_df.schema["block_id"].dataType)
            placeholder_df = self.blank_rows.withColumn("block_id", block_zero)
            df = union_by_name(
                [df, skew_join(materialize(placeholder_df), pieces_df, "block_id")]
            )
        return allocation.unpack_pieces(scoring.score(df, self.settings))

    def for_splitting(self, rule: scoring.ScoringRule) -> Study:
        """Return a study whose model inputs include their block pieces, if `rule` preserves them.

        The pieces are joined to the home locations, so `split` avoids a second household shuffle.
        """
        if not scoring.is_row_formula(rule):
            return self
        self.build("places", "has_block_zero")
        zone_from = self.settings.zone_from
        placeholder_df = self.blank_rows
        if self.has_block_zero:
            null_block_id = F.lit(None).cast(self.places.schema["block_id"].dataType)
            filled_df = scoring.fill_missing(
                placeholder_df.withColumn("block_id", null_block_id)
            )
            placeholder_df = allocation.with_pieces(
                materialize(filled_df), self.crosswalk, zone_from
            )
        locations_df = allocation.with_pieces(self.places, self.crosswalk, zone_from)
        return self.using(
            places=locations_df, blank_rows=placeholder_df, crowded=self.crowded
        )

    @step
    def results(self) -> DataFrame:
        """The household results: scored model inputs, allocated by area."""
        return allocation.apply_area_weights(
            self.fragments(self.crosswalk), self.settings.counted_columns
        )

    def split(
        self,
        scored_df: DataFrame,
        salt_counts: SaltCounts | None = None,
        how: str = "inner",
        widen: allocation.Widen | None = None,
    ) -> DataFrame:
        """Allocate any scored rows by area, salting the skewed blocks in `salt_counts`."""
        zone_from = self.settings.zone_from
        df = allocation.fragments(
            scored_df, self.crosswalk, zone_from, salt_counts, how, widen
        )
        return allocation.apply_area_weights(df, self.settings.counted_columns)

    # Totals computed from household cohorts

    @step
    def cohorts(self) -> DataFrame:
        """Counts of households with identical model features, materialized on first access."""
        return materialize(households.cohorts(self.households, self.settings))

    @step
    def cohort_homes(self) -> DataFrame:
        """The equivalent of `homes`, aggregated from the cohorts."""
        return landuse.aggregate_population(
            self.cohorts, LOCATION_KEYS, F.col(COHORT_SIZE)
        )

    @step
    def grouped(self) -> Study:
        """This study with cohorts in place of households, to avoid rescanning person records."""
        return _CohortStudy(self)

    @step
    def weighted(self) -> DataFrame:
        """Scored cohorts, where `area_fct` is the number of households allocated to the zone."""
        keys = (
            ["block_id", "taz"]
            if self.settings.zone_from == "crosswalk"
            else ["block_id"]
        )
        fragments_df = self.grouped.fragments(
            allocation.sum_area_factors(self.crosswalk, keys)
        )
        return fragments_df.withColumn("area_fct", F.col("area_fct") * _cohort_size())

    @property
    def block_keys(self) -> list[str]:
        """The grouping keys for aggregating before allocation: block ID and the totals key."""
        return list(dict.fromkeys(["block_id", self.settings.totals_key]))

    def block_sums(
        self, df: DataFrame, *extra_columns: str, times: str | None = None
    ) -> DataFrame:
        """Sum the counted columns and `extra_columns` of scored rows, grouped by `block_keys`."""
        measures = [*self.settings.counted_columns, *extra_columns]
        return allocation.sum_by(df, self.block_keys, measures, times)

    def spread(self, block_sums_df: DataFrame) -> DataFrame:
        """Allocate block sums by area and aggregate them into unrounded totals."""
        key = self.settings.totals_key
        measures = self.settings.counted_columns
        return allocation.sum_by(self.split(block_sums_df), [key], measures)

    def add_up(self, scored_df: DataFrame) -> DataFrame:
        """Compute unrounded totals of scored rows, pre-aggregating by block before allocation."""
        return self.spread(self.block_sums(scored_df))

    @step
    def scored_cohorts(self) -> DataFrame:
        """Scored model inputs that can contribute to totals, each with a `COHORT_SIZE` weight."""
        study = self.grouped
        study.build("places", "has_block_zero")
        scored_df = study.scored if study.has_block_zero else study.score(self.cohorts)
        return scored_df.withColumn(COHORT_SIZE, _cohort_size())

    @step
    def sums(self) -> DataFrame:
        """The unrounded totals."""
        return self.spread(self.block_sums(self.scored_cohorts, times=COHORT_SIZE))

    @step
    def totals(self) -> DataFrame:
        """Rounded household counts by size, workers, income and vehicles."""
        return allocation.round_totals(self.sums, self.settings.counted_columns)


class _CohortStudy(Study):
    """A study that uses its parent's cohorts as household records."""

    def __init__(self, parent: Study) -> None:
        super().__init__(parent.inputs, parent.settings)
        self._single = parent
        class_attrs = vars(_CohortStudy)
        vars(self).update(
            {k: v for k, v in parent._replaced.items() if k not in class_attrs}
        )

    def using(self, **overrides: Any) -> Study:
        return self._single.using(**overrides).grouped

    @step
    def households(self) -> DataFrame:
        return self._single.cohorts

    @step
    def homes(self) -> DataFrame:
        return self._single.cohort_homes

    @step
    def blocks(self) -> DataFrame:
        if self._single.replaces("cohort_homes"):
            return landuse.block_population(self.homes)
        return landuse.aggregate_population(
            self.households, ["block_id"], F.col(COHORT_SIZE)
        )

    @step
    def crowded(self) -> SaltCounts:
        """Salt counts for skewed location keys.

        A location has few cohorts unless the model uses a raw value such as income.
        """
        if households.get_cohort_key_columns(self.households, self.settings):
            return find_skewed_keys(self.households, households.location_key())
        return {}


def _cohort_size() -> Column:
    """Return the cohort size, or 1 for placeholder rows. Negative sizes retract households."""
    return F.when(F.col(COHORT_SIZE) != 0, F.col(COHORT_SIZE)).otherwise(1)
