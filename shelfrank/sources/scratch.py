"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfrank.session import configured, is_local
from shelfrank.sources.files import absolute, resolve_hadoop_path
from shelfrank.sources.tables import Table

# Once a result is materialized, its upstream shuffle files are no longer needed.
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_VECTORED_READS = "parquet.hadoop.vectored.io.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfrank-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def limit_read_buffers(spark: SparkSession) -> None:
    """Disable Parquet vectored reads if the shared folder is a ``file:`` path, unless explicitly configured.

    On such paths, vectored reads use a thread pool where each thread retains a column-chunk-sized off-heap buffer.
    """
    configured_value = spark.conf.get(
        _VECTORED_READS, spark._jsc.hadoopConfiguration().get(_VECTORED_READS)
    )
    if configured_value is None and absolute(
        spark, get_shared_folder(spark)
    ).startswith("file:"):
        spark.conf.set(_VECTORED_READS, "false")


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid4().hex}"


def new_scratch_table(spark: SparkSession, purpose: str) -> Table:
    """Return a handle to a new, unwritten table in the shared folder."""
    return Table(spark, new_scratch_folder(spark, purpose))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by writing them to the shared folder.

    Unlike a checkpoint, Parquet allows downstream column pruning and gives the planner accurate size statistics.
    """
    return _write_and_read(rows, new_scratch_folder(rows.sparkSession, "intermediate"))


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class Workspace:
    """Tracks a job's intermediate results and deletes them on release or when the ``with`` block exits.

    Only folders created by this workspace are ever deleted.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Like ``materialize``, for a result that is needed only inside the ``with`` block."""
        folder = new_scratch_folder(self._spark, "intermediate")
        with configured(rows.sparkSession, _DROP_SHUFFLE_FILES):
            stored_df = _write_and_read(rows, folder)
        self._folders[stored_df] = folder
        return stored_df

    def keep(self, stored_df: DataFrame) -> DataFrame:
        """Exclude a stored result from cleanup."""
        self._folders.pop(stored_df, None)
        return stored_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete results that are no longer needed. DataFrames not stored by this workspace are ignored."""
        for df in dfs:
            if folder := self._folders.pop(df, None):
                file_system, hadoop_path = resolve_hadoop_path(self._spark, folder)
                file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lineage is kept, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
