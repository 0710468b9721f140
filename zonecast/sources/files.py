"""File utilities for any Hadoop-compatible file system available to the Spark session."""

import posixpath
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import unquote

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_PART_NUMBER = re.compile(r"part-\d+(?=-[0-9a-f-]{36}[^/]*$)")
_COPY_BUFFER_BYTES = 1 << 20


def child(folder: str, *names: str) -> str:
    """Join path components onto `folder`."""
    return posixpath.join(folder, *names)


def resolve_path(folder: str, location: str) -> str:
    """Resolve `location` relative to `folder`, leaving absolute paths and URIs unchanged."""
    return location if ":/" in location else child(folder, location)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def escape_globs(paths: Iterable[str]) -> list[str]:
    """Apply `escape_glob` to each path."""
    return [escape_glob(str(path)) for path in paths]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, child(path, "_SUCCESS"))


def is_partially_written(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to `path` is in progress or was interrupted."""
    return exists(spark, child(path, "_temporary"))


def entries(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names, or a file's own name. A missing path gives an empty list."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def is_part_file(path: str) -> bool:
    """Return whether `path` follows Spark's part file naming convention."""
    return bool(_PART_NUMBER.search(path))


def group_by_write_job(uris: Iterable[str]) -> list[list[str]]:
    """Group file paths by the Spark job that wrote them. Files in a group share a schema."""
    groups = defaultdict(list)
    for uri in sorted(uris):
        groups[_PART_NUMBER.sub("part", uri)].append(unquote(uri))
    return list(groups.values())


def identity(uri: str, encoded: bool = True) -> str:
    """Normalize a file URI so that Spark's different representations of it compare equal."""
    return re.sub("/+", "/", unquote(uri) if encoded else uri)


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the path, size and modification time of all files under `paths` without reading them."""
    if not paths:
        return None
    files_df = spark.read.load(
        escape_globs(paths), "binaryFile", recursiveFileLookup=True
    )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


@contextmanager
def opened_lines(spark: SparkSession, path: str) -> Iterator[Iterator[str]]:
    """Open a plain or compressed text file and yield an iterator over its lines.

    Lines are fetched one at a time, so use this only to read the first few.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    with closing(fs.open(hadoop_path)) as raw_stream:
        codec = codec_factory.getCodec(hadoop_path)
        stream = codec.createInputStream(raw_stream) if codec else raw_stream
        reader = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        yield iter(reader.readLine, None)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def concatenate(
    spark: SparkSession, path: str, head: str, parts: Iterable[str]
) -> None:
    """Write `head` to a new file, then append the raw bytes of `parts` using a buffered copy.

    No checksum sidecar file is written, so other programs can safely edit the result.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    sc = spark.sparkContext
    if is_instance_of(sc._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
        fs = fs.getRawFileSystem()
    copy_bytes = sc._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(head.encode())
        for part in parts:
            with closing(fs.open(_get_fs_and_path(spark, part)[1])) as input_stream:
                copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, destination)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], hadoop_path
    ):
        raise OSError(f"cannot rename {source} to {destination}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def delete_scratch(spark: SparkSession, path: str) -> None:
    """Recursively delete a temporary table created by this application."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a temporary table created by this application for deletion on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
