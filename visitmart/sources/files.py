"""Helpers for folder listings and small marker files, using the Hadoop file systems configured in Spark.

Table data never passes through this module; executors read and write it.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _resolve_hadoop_path(spark: SparkSession, uri: str):
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _resolve_hadoop_path(spark, uri)
    return fs.exists(path)


def qualify_path(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _resolve_hadoop_path(spark, uri)
    return fs.makeQualified(path).toString()


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those hidden by Spark, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    fs, path = _resolve_hadoop_path(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return fs.makeQualified(path).toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it when the context exits."""
    folder = make_temporary_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to ``target``, which must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_marker(spark: SparkSession, uri: str, text: str = "") -> None:
    """Create a marker by writing a hidden temporary file and renaming it, so readers never see a partial write."""
    temp_uri = f"{uri.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, temp_uri)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_uri, uri)


def write_marker_file(spark: SparkSession, uri: str, line: str) -> None:
    """Write a single line to a marker file, overwriting any existing content."""
    fs, path = _resolve_hadoop_path(spark, uri)
    with closing(fs.create(path, True)) as stream:
        stream.write(f"{line}\n".encode())


def read_marker_file(spark: SparkSession, uri: str) -> str:
    """Return the line written by ``write_marker_file``, or an empty string if the file is missing or incomplete."""
    fs, path = _resolve_hadoop_path(spark, uri)
    if not fs.exists(path):
        return ""
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().rpartition(b"\n")[0].decode()


def containing_folder_name() -> Column:
    """Return the parent folder name of each row's source file. Requires a DataFrame read from files."""
    return unescape_path_name(
        F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
    )


def unescape_path_name(name: Column) -> Column:
    """Decode a percent-encoded path segment."""
    # Escape plus signs first, since url_decode assumes form encoding and would turn them into spaces.
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)
