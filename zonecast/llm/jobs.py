"""Jobs that run each corpus operator on a full table in a data directory with standard settings.

The jobs report counts and digests, which are small enough to compare between runs. Call the
operators directly to get the texts, spans and tokens.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.byte_bpe import BytePairCodec
from zonecast.llm.co_training import co_train
from zonecast.llm.html_extraction import extract_main_text
from zonecast.llm.jaccard_join import cluster_similar_documents
from zonecast.llm.mixing import PLACE, mix_sources
from zonecast.llm.periodic_runs import collapse_runs, longest_run
from zonecast.llm.personal_data import ENTITY_TYPES
from zonecast.llm.quality_rules import apply_quality_rules
from zonecast.llm.sanitisation import sanitise
from zonecast.llm.shingle_sets import JaccardSimilarity
from zonecast.llm.spelling_variants import find_spelling_variants
from zonecast.llm.substring_dedup import remove_repeated_passages
from zonecast.llm.suffix_arrays import remove_repeated_strings
from zonecast.llm.support.expressions import coalesce_empty
from zonecast.llm.syncmers import with_fingerprints
from zonecast.llm.token_counts import TokenCounter
from zonecast.sources.files import child


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the Parquet table `table_name` from `data_dir`."""
    return spark.read.parquet(child(str(data_dir), f"{table_name}.parquet"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule a corpus-sized mixture that weights each source by the square root of its size.

    Large sources are downsampled and small ones upsampled, with one row per repetition.
    """
    mixture = mix_sources(
        read_table(spark, data_dir), temperature=2, when_exhausted="repeat"
    )
    return mixture.select("doc_id", "source", *PLACE, "selected")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of any 400-byte substring that is duplicated in the corpus."""
    return remove_repeated_strings(read_table(spark, data_dir)).select(
        "doc_id",
        F.octet_length(coalesce_empty("text")).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train a quality classifier on the labels, and score every document with it."""
    docs = read_table(spark, data_dir)
    scored = co_train(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored.select(
        "doc_id", "quality_score", "kept", "content_score", "metadata_score"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules to every document, using thresholds for its language and source."""
    docs = read_table(spark, data_dir).select("doc_id", "text", "lang", "source")
    return apply_quality_rules(docs, keep_text=False).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages across the corpus, keeping the first occurrence."""
    return remove_repeated_passages(read_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 90% Jaccard similarity of three-word shingles and count their links."""
    docs = read_table(spark, data_dir)
    clustered = cluster_similar_documents(
        docs, JaccardSimilarity(words=3, percent=90), count_links=True
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII entities in every document, along with the terms that disclose them."""

    def filter_spans(*entity_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*entity_names))

    def serialize_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.concat_ws(",", F.transform(spans, format_span))

    entity_names = [entity_type.name for entity_type in ENTITY_TYPES]
    return sanitise(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in entity_names
        ),
        F.sha2(serialize_spans(filter_spans(*entity_names)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    codec = BytePairCodec(spark)
    return codec.decode(codec.encode(read_table(spark, data_dir))).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(codec.packed(), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document by its closed syncmers."""
    return with_fingerprints(read_table(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periodic runs of at least 12 words in every document."""
    return build_run_report(read_table(spark, data_dir))


def build_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, longest run, and digests of its runs and collapsed text."""

    def format_run(run: Column) -> Column:
        return F.format_string("%s,%s,%s\n", run["start"], run["length"], run["period"])

    return (
        collapse_runs(docs.select("doc_id", "text"))
        .withColumn("longest", longest_run())
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
            F.sha2(F.concat_ws("", F.transform("runs", format_run)), 256).alias(
                "runs_sha256"
            ),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
            "n_words",
            "n_dropped",
        )
    )


def word_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to a much more frequent spelling at edit distance 1, if any."""
    return find_spelling_variants(read_table(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length `limit`."""
    return (
        TokenCounter(spark)
        .count(read_table(spark, data_dir))
        .select(
            "doc_id",
            F.octet_length(coalesce_empty("text")).cast("long").alias("n_bytes"),
            "n_tokens",
            (F.col("n_tokens") > limit).alias("over_limit"),
        )
    )
