"""File utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so every reader resolves it the same way."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the non-empty files that Spark would read at ``path`` (a file or flat folder), sorted by name."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    non_empty_files = (
        s.getPath()
        for s in file_system.listStatus(hadoop_path)
        if s.isFile() and s.getLen() > 0
    )
    return sorted(
        file.toString()
        for file in non_empty_files
        if not file.getName().startswith(("_", "."))
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    with drafted(spark, path) as staging_path:
        file_system, hadoop_path = resolve_hadoop_path(spark, staging_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


@contextmanager
def drafted(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path for a file or folder. On success, rename it to ``path``, which must not exist."""
    file_system, target = resolve_hadoop_path(spark, absolute(spark, path))
    staging_path = f"{target.getParent().toString()}/.{target.getName()}.{uuid4().hex}"
    yield staging_path
    if file_system.exists(target) or not file_system.rename(
        resolve_hadoop_path(spark, staging_path)[1], target
    ):
        raise FileExistsError(f"{path} was written by another job")
