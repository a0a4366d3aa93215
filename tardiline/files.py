"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import json
import re
from typing import Any
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# By default, the streaming file source silently skips files over a week older than the newest, such as restored files.
ANY_FILE_AGE = {"maxFileAge": "100000d"}


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, in the form Spark reports file paths."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString().rstrip("/")


def resolve_pyarrow_uri(spark: SparkSession, location: str) -> str:
    """Return a URI that tasks can open with PyArrow, resolving mount table paths to the underlying storage."""
    fs, path = get_fs_and_path(spark, location)
    ancestor, suffix = fs.makeQualified(path), ""
    while not fs.exists(ancestor):
        ancestor, suffix = ancestor.getParent(), f"/{quote(ancestor.getName())}{suffix}"
    resolved = fs.resolvePath(ancestor).toUri()
    scheme = resolved.getScheme().replace("s3a", "s3")
    return (
        f"{scheme}://{resolved.getAuthority() or ''}{quote(resolved.getPath())}{suffix}"
    )


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so the location is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", location)


def get_partition_path(
    spark: SparkSession, table_path: str, column: str, value: str
) -> str:
    """Return the table's partition directory for the given partition column and value."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return f"{table_path}/{catalog_utils.getPartitionPathString(column, value)}"


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's immediate children. A missing directory yields an empty list."""
    return [path.getName() for path in _glob(spark, directory, "*")]


def list_subdirs_with_file(
    spark: SparkSession, directory: str, file_name: str
) -> list[str]:
    """List the names of the immediate subdirectories that contain `file_name`."""
    return [
        path.getParent().getName() for path in _glob(spark, directory, f"*/{file_name}")
    ]


def get_marker_suffixes(
    spark: SparkSession, directory: str, prefix: str
) -> dict[str, str]:
    """Map each immediate subdirectory containing a `<prefix><suffix>` marker file to that suffix."""
    marker_paths = _glob(spark, directory, f"*/{prefix}*")
    return {
        path.getParent().getName(): path.getName().removeprefix(prefix)
        for path in marker_paths
    }


def contains_only_spark_output(spark: SparkSession, location: str) -> bool:
    """Return whether the location is missing or contains only Spark part files, partitions and marker files."""
    fs, path = get_fs_and_path(spark, location)
    if fs.isFile(path):
        return False
    # There may be many part files, so exclude them in the glob instead of listing them.
    other_paths = _glob(spark, location, "{[!_.p],p[!a],pa[!r],par[!t],part[!-]}*")
    return all("=" in other_path.getName() for other_path in other_paths)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    fs, path = get_fs_and_path(spark, location)
    fs.create(path, True).close()


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Write a small document, such as a report, to a single JSON file. Dates are serialized as ISO strings."""
    text = json.dumps(document, indent=2, default=str) + "\n"
    fs, path = get_fs_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a document written by `write_json`."""
    return json.loads(read_text(spark, location))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _glob(spark: SparkSession, directory: str, pattern: str) -> list[JavaObject]:
    fs, glob_path = get_fs_and_path(spark, f"{escape_glob(directory)}/{pattern}")
    return [status.getPath() for status in fs.globStatus(glob_path) or []]
