"""Incrementally aggregated totals that are independent of batch boundaries."""

from functools import partial

from pyspark.sql import DataFrame

from zonecast.errors import SettingsError
from zonecast.operators import allocation
from zonecast.operators.joins import skew_join
from zonecast.operators.relational import replace_rows, union_by_name
from zonecast.plans.study import Study
from zonecast.sources.snapshots import Snapshot

TOTALS = "zone_totals"
SUMS = "running_sums"

_BLOCKS = "open_block_sums"


def accumulate_block_totals(
    study: Study,
    scored_df: DataFrame,
    previous: Snapshot | None,
    draft: Snapshot,
    times: str | None = None,
) -> None:
    """Add a batch of scored rows, weighted by `times`, and write `SUMS` (unrounded) and `TOTALS`.

    Allocating each batch by area and adding the results would introduce rounding error per batch,
    which could flip a total on a .5 boundary. Instead, the per-block `compute_partial_sums` output
    is appended to a log and the affected totals are reallocated from scratch. The result is
    bit-identical to a single run over all households, even for fractional measures such as income.
    """
    if previous and not previous.layers(_BLOCKS):
        raise SettingsError(
            f"{previous.folder} has no sums per block; use a new output folder"
        )
    settings = study.settings
    columns = {"keys": study.block_keys, "measures": settings.counted_columns}
    deltas = draft.write(
        _BLOCKS, allocation.compute_partial_sums(scored_df, **columns, times=times)
    )
    draft.append(_BLOCKS, deltas, partial(allocation.merged_sums, **columns))
    if previous is None:
        sums = study.spread(allocation.merge_partial_sums(deltas, **columns))
    else:
        key = settings.totals_key
        changed_keys = draft.write(
            "changed_totals", study.split(deltas).select(key).dropna().distinct()
        )
        partial_sums = _filter_contributing_blocks(
            study, changed_keys, union_by_name(draft.layers(_BLOCKS))
        )
        block_sums = allocation.merge_partial_sums(partial_sums, **columns)
        updated_sums = study.spread(block_sums).join(changed_keys, key, "left_semi")
        sums = replace_rows(previous.read(SUMS), updated_sums, changed_keys)
    draft.write(
        TOTALS,
        allocation.round_totals(draft.write(SUMS, sums), settings.counted_columns),
    )


def _filter_contributing_blocks(
    study: Study, keys: DataFrame, block_sums: DataFrame
) -> DataFrame:
    """Return the rows of `block_sums` that contribute to the totals for `keys`."""
    key = study.settings.totals_key
    if (key, study.settings.zone_from) != ("taz", "crosswalk"):
        return block_sums.join(keys, key, "left_semi")
    matched_crosswalk = skew_join(study.crosswalk, keys, "taz", "left_semi")
    return block_sums.join(matched_crosswalk, "block_id", "left_semi")
