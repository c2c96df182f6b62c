"""Shared streaming utilities: file sources, checkpointing and exactly-once micro-batch processing."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfrank.session import configured, is_local
from shelfrank.sources.csv_files import LINE_OPTIONS
from shelfrank.sources.shop import SCHEMAS
from shelfrank.sources.tables import CommitMarker, Table

_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_OPEN = "open"


def read_table_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a shop table's Parquet files from ``folder`` using its declared schema."""
    return spark.readStream.load(
        folder, "parquet", SCHEMAS[table], **_batch_limit_options(files_per_batch)
    )


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files from ``folder``, one row per line."""
    return spark.readStream.load(
        folder,
        "text",
        "value string",
        **LINE_OPTIONS,
        **_batch_limit_options(files_per_batch),
    )


def _batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


class StreamJob:
    """Base class for streaming jobs that store tables and checkpoints in ``folder`` and resume from it on restart.

    ``every`` sets the trigger interval. By default, the job processes all available data and then stops.
    """

    def __init__(
        self, spark: SparkSession, folder: str, every: timedelta | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )

    def _to_files(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append a stream to the Parquet folder ``name``. The sink's metadata log ensures exactly-once writes."""
        return self._start(
            df.writeStream.format("parquet").option("path", f"{self.folder}/{name}"),
            name,
        )

    def _to_table(
        self,
        df: DataFrame,
        table: Table,
        write_batch: Callable[[DataFrame, CommitMarker], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch`` on each uncommitted micro-batch. Its last step must commit the marker to ``table``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # The query id is stored in the checkpoint, so markers are stable across restarts and unique to this job.
            marker = CommitMarker(
                f"stream {self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}",
                batch_id,
            )
            if table.has(marker):
                # The job stopped between the table commit and Spark's commit. Replay the batch to update the state.
                batch.write.format("noop").mode("append").save()
            else:
                write_batch(batch, marker)

        return self._start(
            df.writeStream.outputMode(mode).foreachBatch(process_batch), "main"
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        # No job relies on a watermark to emit rows, so no-data micro-batches are unnecessary.
        conf = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if not is_local(self.spark):
            # Default to RocksDB on a cluster, where the state is too large for the executor heap.
            conf[_STATE_STORE_KEY] = self.spark.conf.get(
                _STATE_STORE_KEY, _ROCKSDB_PROVIDER
            )
        with configured(self.spark, conf):
            return writer.trigger(**self._trigger).start(
                checkpointLocation=f"{self.folder}/checkpoints/{name}"
            )


def commit_final_and_open_rows(
    table: Table, df: DataFrame, is_final: Column, marker: CommitMarker
) -> None:
    """Atomically append the rows matching ``is_final`` and overwrite the open partition with the rest."""
    final_partition = f"final-{marker.number}"
    table.replace_partitions(
        df,
        when(is_final, final_partition).otherwise(_OPEN),
        [final_partition, _OPEN],
        marker,
    )


def read_open_rows(table: Table, like: DataFrame) -> DataFrame:
    """Read the rows left open by ``commit_final_and_open_rows``, selecting the columns of ``like``.

    Later batches may still update these rows.
    """
    if not table.exists():
        return like.limit(0)
    return table.read(lambda meta: meta["value"] == _OPEN).select(like.columns)
