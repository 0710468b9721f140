"""Working space in the folder that the cluster shares, `spark.checkpoint.dir`."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from zonecast.errors import SettingsError
from zonecast.sources.files import child, delete_at_exit
from zonecast.sources.parquet import write_table


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to its warehouse directory.

    The default warehouse is local to the driver, so it is rejected on a cluster.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    is_default = warehouse.startswith("file:") and warehouse.rstrip("/").endswith(
        "spark-warehouse"
    )
    if is_default and not sc.master.startswith("local"):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return warehouse


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's scratch folder."""
    app_dir = f"zonecast-{spark.sparkContext.applicationId}"
    return child(shared_folder(spark), app_dir, f"{purpose}-{uuid.uuid4().hex}")


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, or a new scratch path if none was given."""
    return str(out_dir) if out_dir else new_scratch_path(spark, "output")


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the output path for a job with a single output."""
    return child(output_folder(spark, out_dir), name)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Materialize `rows` as a temporary table in the shared folder, deleted on exit.

    Downstream steps can then survive executor loss without recomputing it, and Spark has
    accurate size statistics for broadcast decisions. If `spark` is given, the result is bound to
    that session instead of the one that computed it. `compact` enables stronger compression
    (zstd), which is worthwhile for household-level tables.
    """
    scratch_path = new_scratch_path(spark or rows.sparkSession, "scratch")
    stored_df = write_table(rows, scratch_path, "zstd" if compact else None)
    delete_at_exit(rows.sparkSession, scratch_path)
    return (
        spark.read.schema(stored_df.schema).parquet(scratch_path)
        if spark
        else stored_df
    )
