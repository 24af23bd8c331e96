"""Directory operations on any file system available through the session's Hadoop configuration."""

from urllib.parse import urlsplit
from uuid import uuid4

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_subpath(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether a fully qualified path is under `directory`, which may be unqualified."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    return path.startswith(f"{file_system.makeQualified(hadoop_path).toString()}/")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_temp_directory(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a randomly named directory that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def move_directory(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to `target`, which must not exist yet."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to an Arrow file system and path. Usable on executors."""
    if urlsplit(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(), uri.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_arrow_path(uri)
    return file_system.open_input_file(path)


def create_file(uri: str) -> NativeFile:
    """Open a new file for writing, creating any missing parent directories."""
    file_system, path = resolve_arrow_path(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None)
