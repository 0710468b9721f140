"""Change data capture for households: deduplicate, apply and summarize updates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.basics import nan_to_null, totals
from zonecast.operators.joins import skew_join
from zonecast.operators.relational import union_by_name
from zonecast.sources.schemas import HOUSEHOLD, HOUSEHOLD_VALUES

REVISION_COLUMNS = ("update_id", "changed_at", "removed", *HOUSEHOLD)

_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def winning_updates(updates: DataFrame) -> DataFrame:
    """Return each household's latest update by `changed_at`, breaking ties by highest `update_id`.

    Deletes are kept as tombstones so that an older, late-arriving update cannot restore the
    household. Spark deduplicates within each task before the shuffle.
    """
    latest_first = Window.partitionBy("hid").orderBy(
        F.desc("changed_at"), F.desc("update_id")
    )
    return (
        updates.withColumn("place", F.row_number().over(latest_first))
        .filter(F.col("place") == 1)
        .select(*REVISION_COLUMNS)
        .withColumn("hh_inc", nan_to_null("hh_inc"))
    )


def apply_updates(households: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the households, setting `last_update_id` on upserted rows."""
    upserts = latest_updates.filter(~F.col("removed")).select(
        *HOUSEHOLD, F.col("update_id").alias("last_update_id")
    )
    return union_by_name([households.join(latest_updates, "hid", "left_anti"), upserts])


def build_household_changelog(
    households: DataFrame, prior_updates: DataFrame, new_updates: DataFrame
) -> DataFrame:
    """Return retractions (`sign` -1) and inserts (1) as `new_updates` supersede `prior_updates`."""
    changed_ids = new_updates.select("hid")
    retractions = apply_updates(
        households.join(changed_ids, "hid", "left_semi"),
        prior_updates.join(changed_ids, "hid", "left_semi"),
    )
    inserts = new_updates.filter(~F.col("removed")).select(*HOUSEHOLD)
    return union_by_name(
        df.withColumn("sign", F.lit(sign))
        for df, sign in ((retractions.drop("last_update_id"), -1), (inserts, 1))
    )


def classify_changes(
    households: DataFrame, latest_updates: DataFrame, zone_lookup: DataFrame
) -> DataFrame:
    """Label each updated `hid` with the first matching change type, as `cause`.

    In order of precedence: "added", "removed", "moved" (zone changed), "revised" (any other value
    changed) or "unchanged". Households without an update are omitted and implicitly unchanged.
    """

    def build_row_image(df: DataFrame, name: str) -> DataFrame:
        with_zone = skew_join(df, zone_lookup, "block_id", "left")
        return with_zone.select("hid", F.struct("taz", *HOUSEHOLD_VALUES).alias(name))

    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(~before["taz"].eqNullSafe(after["taz"]), "moved")
        .when(before != after, "revised")
        .otherwise("unchanged")
    )
    pre_image = build_row_image(
        households.join(latest_updates, "hid", "left_semi"), "before"
    )
    post_image = build_row_image(latest_updates.filter(~F.col("removed")), "after")
    return pre_image.join(post_image, "hid", "full").select(
        "hid", change_type.alias("cause")
    )


def summarize_fleet_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare household and vehicle counts per zone and `cause` between two scored tables."""

    def aggregate_fleet(scored: DataFrame, suffix: str) -> DataFrame:
        return scored.groupBy("taz", "cause").agg(
            F.count("*").alias(f"households_{suffix}"),
            F.sum("vehicles").alias(f"fleet_{suffix}"),
        )

    measures = ["households_before", "households_after", "fleet_before", "fleet_after"]
    combined = union_by_name(
        [aggregate_fleet(before, "before"), aggregate_fleet(after, "after")]
    )
    sums = combined.groupBy("taz", "cause").agg(*totals(measures))
    return sums.withColumn("fleet_change", F.col("fleet_after") - F.col("fleet_before"))


def daily_counts(updates: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Count updates, deletes, late arrivals and upserts without a zone per UTC change date.

    Dates and delays are derived from epoch time, so they do not depend on the session time zone.
    """
    changed_micros = F.unix_micros("changed_at")
    received_micros = F.unix_micros("received_at")
    midnight_micros = changed_micros - F.pmod(changed_micros, _MICROS_PER_DAY)
    change_date = F.date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))
    return (
        skew_join(updates, zone_lookup, "block_id", "left")
        .groupBy(change_date.alias("change_date"))
        .agg(
            F.count("*").alias("updates"),
            F.count_if("removed").alias("removals"),
            F.count_if(received_micros - changed_micros > _MICROS_PER_DAY).alias(
                "late_updates"
            ),
            F.count_if(~F.col("removed") & F.col("taz").isNull()).alias("unplaced"),
        )
    )
