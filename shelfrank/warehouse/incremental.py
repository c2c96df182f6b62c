"""Incremental loading of the fact table, without a full rebuild."""

from pyspark.sql import DataFrame

from shelfrank.operators.append_new import append_new_rows
from shelfrank.operators.checks import require_unique
from shelfrank.sources.tables import CommitMarker, Table
from shelfrank.warehouse import marts


class IncrementalFact:
    """A date-partitioned fact table with one row per event, even with duplicate or late-arriving data."""

    def __init__(self, table: Table, products: DataFrame):
        require_unique(products, "product_id", "the catalog")
        self.table = table
        self._products = products

    def merge(self, events: DataFrame, load_no: int) -> None:
        """Append the staged events that are not yet in the table. Loads already committed are skipped."""
        fact = marts.fact_events(
            events.drop("session_id", "device").distinct(), self._products
        )
        batch = marts.with_event_date(fact).selectExpr("*", f"{load_no:d} AS load_no")
        append_new_rows(
            self.table,
            batch,
            "event_key",
            CommitMarker(f"load {load_no}"),
            by="event_date",
        )

    def finished_loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return sorted(
            int(writer.removeprefix("load ")) for writer in self.table.marks()
        )
