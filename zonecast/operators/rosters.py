"""Audit and rebuild households from member rosters, and report attrition from the zone totals.

Rows with the same `hid` and `person_num` are treated as duplicates.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.basics import nan_to_null, total
from zonecast.operators.joins import skew_join
from zonecast.sources.schemas import HOUSEHOLD_VALUES
from zonecast.sources.scratch import materialize

_ROSTER_CHECKS = ("no_head", "size_mismatch", "worker_mismatch", "values_differ")


def audit_rosters(persons: DataFrame) -> DataFrame:
    """Return households that filtering to person 1 would drop, duplicate or misrepresent."""
    is_head = F.col("person_num") == 1
    min_inputs = {f"lowest_{name}": F.col(name) for name in HOUSEHOLD_VALUES}
    max_inputs = {
        **{f"highest_{name}": F.col(name) for name in HOUSEHOLD_VALUES},
        **{f"lacks_{name}": F.isnull(name) for name in HOUSEHOLD_VALUES},
        "has_head": is_head,
        "stated_members": F.when(is_head, F.col("persons")),
        "stated_working": F.when(is_head, F.col("workers")),
    }
    bitmaps = _build_member_bitmaps(
        persons,
        F.count("*").alias("rows"),
        *(F.min(expr).alias(name) for name, expr in min_inputs.items()),
        *(F.max(expr).alias(name) for name, expr in max_inputs.items()),
    )

    def has_count_mismatch(name: str) -> Column:
        return F.max("has_head") & ~F.max(f"stated_{name}").eqNullSafe(
            _count_set_bits(name)
        )

    def has_conflicting_values(name: str) -> Column:
        min_value = F.min(f"lowest_{name}")
        max_value = F.max(f"highest_{name}")
        return max_value.isNotNull() & (
            F.max(f"lacks_{name}") | (min_value != max_value)
        )

    return (
        bitmaps.groupBy("hid")
        .agg(
            _count_set_bits("members").alias("members"),
            (F.sum("rows") - _count_set_bits("members")).alias("repeated_rows"),
            (~F.max("has_head")).alias("no_head"),
            has_count_mismatch("members").alias("size_mismatch"),
            has_count_mismatch("working").alias("worker_mismatch"),
            reduce(or_, map(has_conflicting_values, HOUSEHOLD_VALUES)).alias(
                "values_differ"
            ),
        )
        .filter(reduce(or_, map(F.col, _ROSTER_CHECKS), F.col("repeated_rows") > 0))
    )


def rebuild_households(persons: DataFrame) -> DataFrame:
    """Build one record per household, counting its distinct members and workers.

    Location and income come from the lowest-numbered member with a non-null `block_id` and
    `hh_inc`, respectively.
    """
    order_by = {
        "knows_home": F.when(F.isnotnull("block_id"), F.col("person_num")),
        "knows_income": F.when(F.isnotnull("hh_inc"), F.col("person_num")),
    }
    order_keys = {
        "blockgroup_id": "knows_home",
        "block_id": "knows_home",
        "hh_inc": "knows_income",
    }
    bitmaps = _build_member_bitmaps(
        persons,
        *(F.min(person_num).alias(key) for key, person_num in order_by.items()),
        *(
            F.min_by(name, order_by[key]).alias(name)
            for name, key in order_keys.items()
        ),
    )
    return (
        bitmaps.groupBy("hid")
        .agg(
            _count_set_bits("members").cast("int").alias("persons"),
            _count_set_bits("working").cast("int").alias("workers"),
            *(F.min_by(name, key).alias(name) for name, key in order_keys.items()),
        )
        .select("hid", *HOUSEHOLD_VALUES)
    )


def summarize_attrition(
    households: DataFrame,
    lookup: DataFrame,
    zones: DataFrame,
    crosswalk: DataFrame,
    region: str,
) -> DataFrame:
    """Count the households and people included in the zone totals, and those dropped by reason.

    The outcome depends only on the block, so households are aggregated by block before joining.
    """
    blocks = households.groupBy("block_id").agg(
        F.count("*").alias("households"), total("persons").alias("people")
    )
    match_flag = F.lit(True)
    block_zones = skew_join(
        lookup, zones.withColumn("in_zones", match_flag), "taz", "left"
    )
    crosswalk_blocks = crosswalk.select(
        "block_id", match_flag.alias("in_crosswalk")
    ).distinct()
    outcome = (
        F.when(F.col("block_id").isNull(), "no_block")
        .when(F.col("in_lookup").isNull(), "not_in_lookup")
        .when(F.col("taz").isNull(), "no_zone")
        .when(F.col("in_zones").isNull(), "unknown_zone")
        .when(~F.col("rpa").eqNullSafe(region), "outside_region")
        .when(F.col("in_crosswalk").isNull(), "not_in_crosswalk")
        .otherwise("kept")
    )
    outcomes = materialize(
        blocks.join(block_zones.withColumn("in_lookup", match_flag), "block_id", "left")
        .join(crosswalk_blocks, "block_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(F.sum("households").alias("households"), F.sum("people").alias("people"))
    )
    total_households = outcomes.select(F.sum("households")).scalar()
    return outcomes.withColumn("share", F.col("households") / total_households)


def _build_member_bitmaps(persons: DataFrame, *aggregates: Column) -> DataFrame:
    """Build `members` and `working` bitmaps per household and bucket of 64 person numbers.

    Bitwise OR ignores duplicates, so rows can be partially aggregated before the shuffle. A
    distinct count would shuffle every person.
    """
    member_bit = F.expr("shiftleft(1L, person_num & 63)")
    return (
        persons.withColumn("hh_inc", nan_to_null("hh_inc"))
        .groupBy("hid", F.shiftright("person_num", 6).alias("page"))
        .agg(
            F.bit_or(member_bit).alias("members"),
            F.bit_or(F.when(F.col("is_worker"), member_bit)).alias("working"),
            *aggregates,
        )
    )


def _count_set_bits(bitmap_col: str) -> Column:
    return total(F.bit_count(bitmap_col))
