"""Allocate scored households by area share, then aggregate and round the totals."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.errors import SettingsError
from zonecast.functions.basics import (
    NUM_EXACT_PARTS,
    column,
    exact_parts,
    exact_total,
    flag,
    nan_to_null,
    quoted,
    total_from_parts,
    totals,
)
from zonecast.operators.crosswalk import compute_zone_shares
from zonecast.operators.joins import MATCHED, SaltCounts, salted_join, skew_join
from zonecast.operators.ranking import with_row_number, with_running_total
from zonecast.operators.relational import explode_records

_PIECES_COLUMN = "_pieces"
_POSITION_COLUMN = "_place"
_RANKS_PER_PAGE = 1024
_UNITS_PER_BLOCK = 2.0**52

# Expands compact scored rows to their full schema, passing any extra columns through.
Widen = Callable[[DataFrame], DataFrame]


def sum_area_factors(crosswalk: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Group crosswalk pieces by `group_cols` and sum their area factors."""
    return crosswalk.groupBy(*group_cols).agg(exact_total("area_fct"))


def pack_pieces(crosswalk: DataFrame, zone_from: str = "household") -> DataFrame:
    """Pack each block piece's allocation fields into a struct, which zero-filling skips.

    With `zone_from="household"` a fragment stays in the household's whole-block zone; with
    `"crosswalk"` it is assigned to the zone of its piece. Factors are never rescaled.
    """
    zone_cols = ["taz"] if zone_from == "crosswalk" else []
    piece = F.struct(*zone_cols, nan_to_null("area_fct").alias("area_fct"))
    return crosswalk.select("block_id", piece.alias("_piece"))


def with_pieces(
    df: DataFrame, crosswalk: DataFrame, zone_from: str = "household"
) -> DataFrame:
    """Add an array of the block's `pack_pieces` structs to each row, for `fragments` to explode."""
    pieces = pack_pieces(crosswalk, zone_from)
    pieces_by_block = pieces.groupBy("block_id").agg(
        F.collect_list("_piece").alias(_PIECES_COLUMN)
    )
    return skew_join(df, pieces_by_block, "block_id", "left")


def has_pieces(df: DataFrame) -> bool:
    """Return whether `df` has the array column added by `with_pieces`."""
    return _PIECES_COLUMN in df.columns


def unpack_pieces(df: DataFrame) -> DataFrame:
    """Flatten the `pack_pieces` struct into `area_fct` and, if present, `taz`."""
    fields = df.schema["_piece"].dataType.names
    return df.withColumns({name: F.col("_piece")[name] for name in fields}).drop(
        "_piece"
    )


def fragments(
    scored: DataFrame,
    crosswalk: DataFrame,
    zone_from: str = "household",
    salt_counts: SaltCounts | None = None,
    how: str = "inner",
    widen: Widen | None = None,
) -> DataFrame:
    """Return one row per household and piece of its block, with the piece's `area_fct`.

    If `widen` is given, households arrive in a compact form and are expanded after the shuffle.
    Input prepared by `with_pieces` is exploded within its partitions, without a shuffle.
    """
    if has_pieces(scored):
        return unpack_pieces(_explode_pieces(widen(scored) if widen else scored, how))
    pieces = pack_pieces(crosswalk, zone_from)
    joined = salted_join(scored, pieces, "block_id", salt_counts, how)
    return unpack_pieces(widen(joined) if widen else joined)


def _explode_pieces(df: DataFrame, how: str) -> DataFrame:
    """Explode the pieces array with the semantics of an inner, left or marked join."""
    if how == "marked":
        df = df.withColumn(MATCHED, F.when(F.isnotnull(_PIECES_COLUMN), True))
    explode_fn = F.explode if how == "inner" else F.explode_outer
    return df.withColumn("_piece", explode_fn(_PIECES_COLUMN)).drop(_PIECES_COLUMN)


def apply_area_weights(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Multiply the measures by `area_fct`, leaving other columns unchanged."""
    require_columns(df, measures)
    factor = F.col("area_fct")
    return df.withColumns({name: column(name) * factor for name in measures})


def sum_by(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    times: str | None = None,
) -> DataFrame:
    """Sum the measures by key without rounding, skipping null and NaN. Null keys are dropped.

    The sums are doubles and are bitwise identical regardless of row order or partitioning.
    `times` names a frequency weight column: the number of identical rows each row represents.
    """
    require_columns(df, [*keys, *measures])
    integer_cols = _get_integer_columns(df)
    weight_sql = f" * {quoted(times)}" if times else ""

    def build_sum(name: str) -> Column:
        if name not in integer_cols:
            return exact_total(name, times)
        return F.expr(
            f"coalesce(sum(double({quoted(name)}){weight_sql}), 0) AS {quoted(name)}"
        )

    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*map(build_sum, measures))


def compute_partial_sums(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    times: str | None = None,
) -> DataFrame:
    """Compute partial `sum_by` aggregates that can be merged later without rounding error.

    Each key has one row for the integer part and, if any measure is fractional, one for each
    additional digit.
    """
    require_columns(df, [*keys, *measures])
    if _get_integer_columns(df).issuperset(measures):
        return sum_by(df, keys, measures, times).withColumn(_POSITION_COLUMN, F.lit(0))
    exploded = df.dropna(subset=list(keys)).withColumn(
        _POSITION_COLUMN, F.explode(F.lit([*range(NUM_EXACT_PARTS)]))
    )
    parts = exploded.withColumns(
        {name: F.get(exact_parts(name, times), _POSITION_COLUMN) for name in measures}
    )
    return merged_sums(parts, keys, measures)


def merged_sums(
    sums: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Combine `compute_partial_sums` results into a single set of partial sums."""
    return sums.groupBy(*keys, _POSITION_COLUMN).agg(*totals(measures))


def merge_partial_sums(
    sums: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Merge `compute_partial_sums` results into final totals, equal to `sum_by` over all inputs."""
    return sums.groupBy(*keys).agg(
        *(total_from_parts(name, _POSITION_COLUMN) for name in measures)
    )


def _get_integer_columns(df: DataFrame) -> set[str]:
    return {name for name, dtype in df.dtypes if dtype.endswith("int")}


def round_totals(sums: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Round each sum independently, using half-even rounding."""
    return sums.withColumns({name: F.bround(column(name)) for name in measures})


def controlled_rounding(
    sums: DataFrame, key: str, groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Round with the largest remainder method, preserving each column group's rounded total."""
    cells = explode_records(
        {
            "group": group,
            "category": category,
            "flag_name": name,
            "unrounded": column(name),
        }
        for group, names in enumerate(groups)
        for category, name in enumerate(names)
    )
    window = Window.partitionBy(key, "group")
    floored = F.floor("unrounded")
    shortfall = F.bround(F.sum("unrounded").over(window)) - F.sum(floored).over(window)
    remainder_rank = F.row_number().over(
        window.orderBy((F.col("unrounded") - floored).desc(), "category")
    )
    return sums.select(key, cells).select(
        key,
        "flag_name",
        "unrounded",
        (floored + flag(remainder_rank <= shortfall)).alias("households"),
    )


def allocate_whole_households(households: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Assign each household to a single zone, in proportion to its block's area shares.

    Households are ranked by `hid` within each block, and each zone gets a contiguous range of
    ranks. Households are joined to ranges on block and rank page (a fixed-size bucket of ranks),
    which spreads a skewed block across many tasks.
    """
    household_blocks = households.select("hid", "block_id").dropna().distinct()
    ranked = with_row_number(household_blocks, order=["hid"], by=["block_id"])
    block_sizes = ranked.groupBy("block_id").agg(F.count("*").alias("group_size"))

    def get_page(rank_col: str) -> Column:
        return F.floor(F.col(rank_col) / _RANKS_PER_PAGE)

    rank_ranges = _compute_rank_ranges(compute_zone_shares(crosswalk), block_sizes)
    ranges_by_page = rank_ranges.withColumn(
        "page", F.explode(F.sequence(get_page("first"), get_page("last")))
    )
    return (
        ranked.withColumn("page", get_page("rank"))
        .join(ranges_by_page, ["block_id", "page"])
        .filter(F.col("rank").between(F.col("first"), F.col("last")))
        .select("hid", "block_id", "taz")
    )


def _compute_rank_ranges(shares: DataFrame, block_sizes: DataFrame) -> DataFrame:
    """Compute the `first` and `last` household rank per block and zone, dropping empty ranges.

    Shares are scaled by a power of two and rounded to integers. Their sums are then exact, so
    consecutive ranges have no gaps or overlaps.
    """
    block_totals = shares.groupBy("block_id").agg(F.sum("area_share").alias("covered"))
    scale = F.pow(2.0, F.ceil(F.log2("covered")))
    scaled_shares = skew_join(
        shares, block_totals.join(block_sizes, "block_id"), "block_id"
    ).withColumn(
        "units", F.rint(F.col("area_share") / scale * _UNITS_PER_BLOCK).cast("bigint")
    )

    def units_to_rank(units: Column) -> Column:
        return F.floor(
            units.cast("double") * F.col("group_size") / F.col("group_total") + 0.5
        )

    return (
        with_running_total(scaled_shares, "units", order=["taz"], by=["block_id"])
        .withColumn("first", units_to_rank(F.col("running") - F.col("units")) + 1)
        .withColumn("last", units_to_rank(F.col("running")))
        .filter(F.col("first") <= F.col("last"))
        .select("block_id", "taz", "first", "last")
    )


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise `SettingsError` if any key or measure column is missing from the scored households."""
    if missing := [name for name in names if name not in df.columns]:
        raise SettingsError(f"the scored households lack the columns {missing}")
