"""Streaming ingestion jobs that load typed events from CSV files and populate the fact table."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.ingest.events import deduplicate_valid_events, parse_events, rejected
from shelfrank.operators.append_new import append_new_rows
from shelfrank.operators.checks import require_unique
from shelfrank.sources import csv_files
from shelfrank.sources.scratch import cached
from shelfrank.sources.tables import CommitMarker, Table
from shelfrank.streaming.job import StreamJob
from shelfrank.warehouse import marts
from shelfrank.warehouse.staging import EVENTS


class CsvIngest(StreamJob):
    """Parses CSV files into typed events and deduplicates by event id, keeping the first valid line.

    Files are expected to arrive in filename order.
    """

    @cached_property
    def events(self) -> Table:
        """Valid, deduplicated events."""
        return Table(self.spark, f"{self.folder}/events")

    @cached_property
    def quarantine(self) -> Table:
        """Rejected lines, with their source and rejection reason."""
        return Table(self.spark, f"{self.folder}/quarantine")

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream from ``read_line_stream``."""
        return [
            self._to_table(
                csv_files.with_file_metadata(lines), self.events, self._ingest
            )
        ]

    def _ingest(self, lines: DataFrame, marker: CommitMarker) -> None:
        with cached(parse_events(csv_files.with_line_ids(lines))) as parsed:
            self.quarantine.append(rejected(parsed), marker)
            append_new_rows(
                self.events, deduplicate_valid_events(parsed), "event_id", marker
            )


class FactStream(StreamJob):
    """Appends each event to the fact table exactly once, regardless of event time or arrival time."""

    @cached_property
    def table(self) -> Table:
        """Fact rows from all committed batches."""
        return Table(self.spark, f"{self.folder}/fact_events")

    def start(self, events: DataFrame, products: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of raw events and the staged product catalog."""
        require_unique(products, "product_id", "the catalog")

        def append_batch(batch: DataFrame, marker: CommitMarker) -> None:
            append_new_rows(
                self.table,
                marts.fact_events(batch.distinct(), products),
                "event_key",
                marker,
            )

        return [
            self._to_table(
                EVENTS.select(events).drop("session_id", "device"),
                self.table,
                append_batch,
            )
        ]
