"""Impute missing road matrix cells from routes through intermediate zones."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.basics import is_positive, nan_to_null
from zonecast.modes import MATRIX_KEYS, OD_KEYS
from zonecast.operators.joins import skew_join
from zonecast.operators.relational import union_by_name
from zonecast.sources.scratch import materialize

_CELL_KEYS = [*MATRIX_KEYS, *OD_KEYS]
_LEG_JOIN_KEYS = {"first": ("origin", "via"), "second": ("via", "destination")}


def fill_gaps(road_times: DataFrame) -> DataFrame:
    """Return one row per gap: an off-diagonal cell whose time is null, NaN or negative.

    Each gap is imputed with the minimum time over two known legs that share an intermediate zone.
    Imputed cells count as known in the next iteration, and the loop stops when an iteration fills
    nothing. `fill_round` is the iteration that filled the gap; both it and `congtime` are null
    for unfilled gaps.
    """
    time = nan_to_null("congtime")
    cells = road_times.filter(
        (F.col("origin") != F.col("destination"))
        & (time.isNull() | (time < 0) | is_positive(time))
    ).select(*_CELL_KEYS, F.when(time > 0, time).alias("congtime"))
    gaps = materialize(_with_search_direction(cells))

    routes = materialize(_prune_routes(_find_candidate_routes(gaps, cells)))
    filled_dfs = []
    for fill_round in count(1):
        newly_filled = materialize(
            routes.dropna(subset=list(_LEG_JOIN_KEYS))
            .groupBy(*_CELL_KEYS)
            .agg(F.min(F.col("first") + F.col("second")).alias("congtime"))
        )
        filled_dfs.append(newly_filled.withColumn("fill_round", F.lit(fill_round)))
        if newly_filled.isEmpty():
            break
        routes = materialize(_update_pending_routes(routes, newly_filled))
    return gaps.select(*_CELL_KEYS).join(union_by_name(filled_dfs), _CELL_KEYS, "left")


def _with_search_direction(cells: DataFrame) -> DataFrame:
    """Return the gaps, flagging those whose origin has no more cells than their destination."""
    gaps = cells.filter(F.col("congtime").isNull())
    for od_key in OD_KEYS:
        degrees = cells.groupBy(*MATRIX_KEYS, od_key).agg(
            F.count("*").alias(f"{od_key}_cells")
        )
        gaps = skew_join(gaps, degrees, [*MATRIX_KEYS, od_key])
    from_origin = F.col("origin_cells") <= F.col("destination_cells")
    return gaps.select(*_CELL_KEYS, from_origin.alias("from_origin"))


def _find_candidate_routes(gaps: DataFrame, cells: DataFrame) -> DataFrame:
    """Find all two-leg routes over stored cells for each gap. A leg that is itself a gap is null.

    The search starts from the endpoint with fewer cells to limit join fan-out. A hub zone that
    connects to all others is then only probed, rather than expanded for each of its gaps.
    """
    first, second = (_select_as_leg(cells, leg) for leg in _LEG_JOIN_KEYS)
    forward = skew_join(first, gaps.filter("from_origin"), [*MATRIX_KEYS, "origin"])
    backward = skew_join(
        second, gaps.filter(~F.col("from_origin")), [*MATRIX_KEYS, "destination"]
    )
    route_dfs = [
        skew_join(forward, second, [*MATRIX_KEYS, *_LEG_JOIN_KEYS["second"]]),
        skew_join(backward, first, [*MATRIX_KEYS, *_LEG_JOIN_KEYS["first"]]),
    ]
    return union_by_name(route_dfs).drop("from_origin")


def _prune_routes(routes: DataFrame) -> DataFrame:
    """Keep routes with a missing leg and reduce each gap's complete routes to the minimum time."""
    total_time = F.col("first") + F.col("second")
    is_pending = total_time.isNull()
    return routes.groupBy(
        *_CELL_KEYS, F.when(is_pending, F.col("via")).alias("via")
    ).agg(
        F.min(F.coalesce(total_time, "first")).alias("first"),
        F.min(F.when(is_pending, F.col("second")).otherwise(0)).alias("second"),
    )


def _update_pending_routes(routes: DataFrame, newly_filled: DataFrame) -> DataFrame:
    """Drop the routes of filled gaps and update the rest with the newly imputed leg times."""
    routes = skew_join(routes, newly_filled, _CELL_KEYS, "left_anti")
    for leg, join_keys in _LEG_JOIN_KEYS.items():
        leg_updates = _select_as_leg(newly_filled, leg).withColumnRenamed(leg, "learnt")
        routes = skew_join(routes, leg_updates, [*MATRIX_KEYS, *join_keys], "left")
        routes = routes.withColumn(leg, F.coalesce(leg, "learnt")).drop("learnt")
    return routes


def _select_as_leg(cells: DataFrame, leg: str) -> DataFrame:
    return cells.select(*_CELL_KEYS, "congtime").toDF(
        *MATRIX_KEYS, *_LEG_JOIN_KEYS[leg], leg
    )
