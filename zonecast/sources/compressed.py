"""Decompress large, non-splittable text files so they can be read in parallel.

Otherwise, a single task handles line break detection, schema inference and parsing for such a
file, plus all work up to the first shuffle. Here that task only decompresses the file, once, into
the shared scratch directory. All later scans read the uncompressed copy in splits.
"""

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from zonecast.session import get_max_split_bytes, run_concurrently
from zonecast.sources import files
from zonecast.sources.scratch import new_scratch_path

# File extensions of non-splittable compression codecs.
_UNSPLITTABLE_EXTENSIONS = (".gz", ".deflate", ".lz4", ".snappy", ".zst")
# This many equally sized files provide enough parallelism without splitting.
MIN_PARALLEL_FILES = 64
# A table with part files up to this size is already sufficiently partitioned.
SMALL_PART_BYTES = 16 << 20


def decompress_large_files(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Decompress files that would bottleneck a table's scans, and map each path to its copy.

    A file qualifies if it exceeds both 1/8 of the split size (text compresses about 8:1) and the
    total compressed size divided by `MIN_PARALLEL_FILES`. Small part files, such as those a run
    writes, are skipped. The copies last for the lifetime of the application.
    """
    compressed_paths = [
        path for path in paths if path.lower().endswith(_UNSPLITTABLE_EXTENSIONS)
    ]
    if not compressed_paths:
        return {}
    files_df = spark.read.load(files.escape_globs(compressed_paths), "binaryFile")
    bytes_per_task = files_df.agg(F.sum("length") / MIN_PARALLEL_FILES).scalar()
    size_threshold = F.greatest(bytes_per_task, F.lit(get_max_split_bytes(spark) // 8))
    candidates = (
        files_df.filter(F.col("length") > size_threshold)
        .select("path", "length")
        .collect()
    )
    normalize_path = partial(files.identity, encoded=False)
    oversized = {
        normalize_path(path)
        for path, size in candidates
        if size > SMALL_PART_BYTES or not files.is_part_file(path)
    }
    large_paths = [
        path for path in compressed_paths if normalize_path(path) in oversized
    ]
    return dict(
        zip(
            large_paths,
            run_concurrently(
                spark, *(partial(_decompress, spark, path) for path in large_paths)
            ),
        )
    )


def _decompress(spark: SparkSession, path: str) -> str:
    """Decompress a file to a scratch path, preserving line order and carriage returns."""
    scratch_path = new_scratch_path(spark, "unpacked")
    lines_df = spark.read.text(files.escape_glob(path), lineSep="\n")
    lines_df.write.option("maxRecordsPerFile", 0).text(
        scratch_path, "none", lineSep="\n"
    )
    files.delete_at_exit(spark, scratch_path)
    (uri,) = spark.read.text(scratch_path).inputFiles()
    return unquote(uri)
