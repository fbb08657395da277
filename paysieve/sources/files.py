"""File operations missing from the DataFrame API, built on Hadoop's FileSystem to support any shared storage."""

import json
import re
import uuid
from itertools import count

from pyspark.sql import SparkSession

# Metadata files and directories that Spark and Hadoop write alongside data files.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc")


def get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    fs, path = get_fs_and_path(spark, location)
    return sum(
        fs.getContentSummary(match.getPath()).getLength()
        for match in fs.globStatus(path)
    )


def list_visible_names(spark: SparkSession, directory: str) -> list[str]:
    """Return sorted entry names, excluding hidden marker and temporary files; empty if the directory does not exist."""
    fs, path = get_fs_and_path(spark, directory)
    names = (
        [entry.getPath().getName() for entry in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_matching_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return sorted entry names that match a glob pattern; empty if the directory does not exist."""
    fs, path = get_fs_and_path(spark, directory)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    entries = fs.listStatus(path, glob_filter) if fs.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def file_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Return the size in bytes of each non-hidden file directly under a directory."""
    fs, path = get_fs_and_path(spark, directory)
    entries = fs.listStatus(path) if fs.exists(path) else []
    sizes = {
        entry.getPath().getName(): entry.getLen() for entry in entries if entry.isFile()
    }
    return {
        name: size for name, size in sizes.items() if not name.startswith(("_", "."))
    }


def list_hidden_entries(spark: SparkSession, location: str) -> list[str]:
    """List non-metadata paths at or under ``location`` that Spark's readers skip due to a leading ``_`` or ``.``."""
    fs, path = get_fs_and_path(spark, location)
    hidden_paths = (
        [path]
        if is_file(spark, location) and path.getName().startswith(("_", "."))
        else []
    )
    for depth in count():
        level_glob = location + "/*" * depth
        if not fs.globStatus(get_fs_and_path(spark, level_glob)[1]):
            return sorted(
                entry.toString()
                for entry in hidden_paths
                if not _METADATA_FILE_PATTERN.fullmatch(entry.getName())
            )
        hidden_paths += [
            entry.getPath()
            for entry in fs.globStatus(get_fs_and_path(spark, f"{level_glob}/[_.]*")[1])
        ]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory; the target must not already exist."""
    fs, path = get_fs_and_path(spark, target)
    if fs.exists(path) or not fs.rename(get_fs_and_path(spark, source)[1], path):
        raise FileExistsError(target)


def create_file_atomically(
    spark: SparkSession, directory: str, name: str, content: bytes
) -> None:
    """Write a small file atomically, failing if it already exists."""
    temp_location = f"{directory}/_{name}.{uuid.uuid4().hex}"
    fs, path = get_fs_and_path(spark, temp_location)
    stream = fs.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_location, f"{directory}/{name}")


def read_bytes(spark: SparkSession, location: str) -> bytes:
    fs, path = get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, directory: str, name: str, value: object) -> None:
    create_file_atomically(spark, directory, name, json.dumps(value).encode())


def read_json(spark: SparkSession, location: str) -> dict | list:
    return json.loads(read_bytes(spark, location))
