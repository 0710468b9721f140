"""From raw documents to training tokens: filter, deduplicate, sanitise, mix and encode.

Every stage is a function of `(spark, docs, sf_dir)`. Its output is checkpointed to Parquet and
read back by the next stage, so losing an executor only recomputes the current stage.

All stages process texts without truncation, drop columns other than `COLUMNS`, and return an
empty DataFrame for empty input.
"""

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import start_session
from zonecast.llm.byte_bpe import BytePairCodec
from zonecast.llm.co_training import co_train
from zonecast.llm.jaccard_join import drop_near_duplicates
from zonecast.llm.jobs import read_table
from zonecast.llm.mixing import mix_sources
from zonecast.llm.sanitisation import sanitise
from zonecast.llm.support.tables import Workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on the `labels` table.

    Texts with no words are rejected. Duplicate rows get the same score, and null metadata is
    treated as empty. Long texts are scored in full, extra columns are dropped, and empty input
    returns no rows.
    """
    classifier = co_train(docs, read_table(spark, sf_dir, "labels"))
    return classifier.score(docs.select(COLUMNS)).filter("kept").select(COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest `doc_id` in each connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    Duplicate rows collapse to one, null IDs sort last, and all texts with no words are kept. Long
    texts are compared in full, extra columns are dropped, and empty input returns no rows.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask protected entities and the terms that disclose them, and update `n_chars`.

    No rows are dropped. Rows without entities, including those with null text, are unchanged.
    Duplicate rows are masked identically and long texts are masked in full. Extra columns are
    dropped, and empty input returns no rows.
    """
    sanitised_length = F.length("sanitised").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.size("spans") > 0, sanitised_length).otherwise(F.col("n_chars"))
    updated_columns = {"text": F.col("sanitised"), "n_chars": n_chars}
    return sanitise(docs.select(COLUMNS)).withColumns(updated_columns).select(COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, weighted by the square root of their size, and sort in mixture order.

    The mixture has as many blocks as the corpus, so large sources are downsampled and small ones
    oversampled. Null sources are grouped as one source, and duplicate rows count as separate
    documents. Texts are unchanged, including null and long ones. Extra columns are dropped, and
    empty input returns no rows.
    """
    mixed_df = mix_sources(docs.select(COLUMNS), temperature=2, when_exhausted="repeat")
    return mixed_df.filter("selected").orderBy("slot", "block_offset").select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `token_ids`, which are empty for null text.

    Sorting by `shard` and `position` restores the mixture order in which `docs` was written.
    Every row is tokenised in full, including duplicates and rows with null IDs. Extra columns are
    dropped, and empty input returns no rows.
    """
    positioned_df = docs.select(*COLUMNS, *_storage_order_columns(docs))
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    encoded_df = BytePairCodec(spark).encode(positioned_df)
    return encoded_df.select(
        "doc_id", "lang", "source", "shard", "position", n_tokens, "token_ids"
    )


def _storage_order_columns(docs: DataFrame) -> list[Column]:
    """Return `shard` and `position` columns from each row's part file number and row index.

    Spark reads the largest files first, so scan order differs from write order. Without file
    metadata, fall back to the partition ID and a monotonically increasing ID.
    """
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        shard, position = F.spark_partition_id(), F.monotonically_increasing_id()
    else:
        shard = F.regexp_extract(
            file_metadata["file_name"], r"^part-(\d+)", 1
        ).try_cast("int")
        position = file_metadata["row_index"]
    return [shard.alias("shard"), position.alias("position")]


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", hide_personal_data),
    ("source_mixing", balance_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input returns no rows."""
    workspace = Workspace(spark)
    docs = raw_docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs, previous_docs = workspace.store(stage(spark, docs, sf_dir)), docs
        if previous_docs is not raw_docs:
            workspace.release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the tokens to Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument("--out", required=True, help="new Parquet table for the tokens")
    args = parser.parse_args()
    run(start_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
