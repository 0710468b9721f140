"""Validate and repair the tables that map census blocks to zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.basics import holds, is_positive, nan_to_null, or_zero, total
from zonecast.operators.joins import skew_join
from zonecast.operators.relational import union_by_name

FACTOR_SUM_TOLERANCE = 0.000001


def compute_zone_shares(crosswalk: DataFrame) -> DataFrame:
    """Compute `area_share` per block and zone from pieces with a zone and a positive factor."""
    return (
        crosswalk.filter(F.col("taz").isNotNull() & is_positive("area_fct"))
        .groupBy("block_id", "taz")
        .agg(F.sum("area_fct").alias("area_share"))
    )


def find_dominant_zones(crosswalk: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the zone with the largest share of each block, and whether the lookup `agrees`."""
    share_window = Window.partitionBy("block_id").orderBy(F.desc("area_share"), "taz")
    return (
        compute_zone_shares(crosswalk)
        .withColumn("place", F.row_number().over(share_window))
        .filter(F.col("place") == 1)
        .drop("place")
        .join(lookup.withColumnRenamed("taz", "lookup_taz"), "block_id", "left")
        .withColumn("agrees", holds(F.col("taz") == F.col("lookup_taz")))
    )


def audit_blocks(
    crosswalk: DataFrame, lookup: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Report the first failed check and the household count for every block in any input.

    `blocks` holds the number of `households` per block.
    """
    is_valid = holds(F.col("taz").isNotNull() & F.col("area_fct").between(0, 1))
    mappings = union_by_name(
        [
            crosswalk.withColumns({"pieces": F.lit(1), "faulty": ~is_valid}),
            lookup.withColumn("looked_up", F.col("taz").isNotNull()),
        ]
    )
    per_zone = mappings.groupBy("block_id", "taz").agg(
        F.sum("pieces").alias("pieces"),
        F.sum(nan_to_null("area_fct")).alias("factor_sum"),
        F.bool_or("faulty").alias("faulty"),
        F.bool_or("looked_up").alias("looked_up"),
    )
    has_piece = F.col("pieces").isNotNull()
    per_block = per_zone.groupBy("block_id").agg(
        F.sum("pieces").alias("pieces"),
        F.count(F.when(has_piece, F.col("taz"))).alias("zone_count"),
        total("factor_sum").alias("factor_sum"),
        F.bool_or("faulty").alias("faulty"),
        F.bool_or("looked_up").alias("looked_up"),
        F.bool_or(has_piece & F.col("looked_up")).alias("consistent"),
    )
    status = (
        F.when(~has_piece, "no_split")
        .when(F.col("faulty"), "bad_piece")
        .when(F.abs(F.col("factor_sum") - 1) > FACTOR_SUM_TOLERANCE, "bad_sum")
        .when(~holds(F.col("looked_up")), "no_lookup")
        .when(~holds(F.col("consistent")), "zone_conflict")
        .otherwise("ok")
    )
    numeric_cols = ("pieces", "zone_count", "factor_sum", "households")
    return per_block.join(blocks, "block_id", "full").select(
        "block_id",
        *(or_zero(name).alias(name) for name in numeric_cols),
        status.alias("status")
    )


def validate_pieces(crosswalk: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each piece; null for valid pieces."""
    known_zones = zones.select("taz", F.lit(True).alias("known"))
    reason = (
        F.when(F.col("taz").isNull(), "no_zone")
        .when(F.col("known").isNull(), "unknown_zone")
        .when(~holds(is_positive("area_fct")), "bad_factor")
    )
    return (
        skew_join(crosswalk, known_zones, "taz", "left")
        .withColumn("reason", reason)
        .drop("known")
    )


def repair_crosswalk(
    validated: DataFrame, lookup: DataFrame, zones: DataFrame
) -> DataFrame:
    """Build a crosswalk whose factors sum to 1 per block from the output of `validate_pieces`.

    Valid pieces are deduplicated, merged per zone and normalized. A block with no valid pieces is
    assigned entirely to its lookup zone, if that zone is in `zones`.
    """
    shares = compute_zone_shares(
        validated.filter(F.col("reason").isNull()).drop("reason").distinct()
    )
    block_totals = shares.groupBy("block_id").agg(F.sum("area_share").alias("covered"))
    normalized = skew_join(shares, block_totals, "block_id").select(
        "block_id",
        "taz",
        (F.col("area_share") / F.col("covered")).alias("area_fct"),
        F.lit(False).alias("from_lookup"),
    )
    fallback_blocks = skew_join(
        lookup.join(block_totals, "block_id", "left_anti"), zones, "taz", "left_semi"
    )
    return normalized.unionByName(
        fallback_blocks.withColumns(
            {"area_fct": F.lit(1.0), "from_lookup": F.lit(True)}
        )
    )
