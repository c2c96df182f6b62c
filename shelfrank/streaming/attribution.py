"""Streaming attribution of orders to recommendation requests.

A stream-stream join would pair each order of a hot user with all of that user's recent requests in one task,
and delay unmatched orders until both watermarks advance. Each micro-batch runs the linear as-of join instead.
"""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.expressions import all_not_null
from shelfrank.functions.times import seconds_between, timestamp
from shelfrank.operators.as_of import as_of_join
from shelfrank.settings import ATTRIBUTION_PERIOD
from shelfrank.sources.tables import CommitMarker, Table
from shelfrank.streaming.job import (
    StreamJob,
    read_open_rows,
    commit_final_and_open_rows,
)

_ORDER_COLUMNS = ["order_id", "user_id", "purchase_date"]
_REQUEST_COLUMNS = ["request_id", "user_id", "requested_at"]


class OrderAttribution(StreamJob):
    """Attributes each order to the user's latest request within the preceding ``period``, if there is one.

    Each stream arrives in event-time order, and either may run ahead of the other. An order is written immediately,
    then rematched in every micro-batch until both streams have advanced past its timestamp.
    """

    period = ATTRIBUTION_PERIOD

    @cached_property
    def table(self) -> Table:
        """The output table: order_id, user_id, purchase_date, request_id and delay_seconds."""
        return Table(self.spark, f"{self.folder}/orders")

    @cached_property
    def _requests(self) -> Table:
        return Table(self.spark, f"{self.folder}/requests")

    def start(self, orders: DataFrame, requests: DataFrame) -> list[StreamingQuery]:
        """Start the attribution query on the order and request streams."""
        valid_orders = orders.filter(all_not_null("user_id", "purchase_date")).select(
            _ORDER_COLUMNS
        )
        combined_stream = valid_orders.unionByName(
            requests.select(_REQUEST_COLUMNS), allowMissingColumns=True
        )
        return [self._to_table(combined_stream, self.table, self._match)]

    def requests_in_reach(
        self, min_order_ts: datetime, max_order_ts: datetime
    ) -> DataFrame:
        """Return the stored requests that could match an order in this time range. Later requests are pruned."""
        earliest = min_order_ts - min(self.period, min_order_ts - datetime.min)
        requests = self._requests.read(
            lambda note: note["since"] <= max_order_ts.isoformat()
            and earliest <= _parse_until(note)
        )
        return requests.filter(
            f"requested_at BETWEEN {timestamp(earliest)} AND {timestamp(max_order_ts)}"
        )

    def _match(self, batch: DataFrame, marker: CommitMarker) -> None:
        new_orders = batch.filter("purchase_date IS NOT NULL").select(_ORDER_COLUMNS)
        pending_orders = read_open_rows(self.table, like=new_orders)
        bounds = batch.unionByName(pending_orders, allowMissingColumns=True).selectExpr(
            "min(purchase_date)",
            "max(purchase_date)",
            "min(requested_at)",
            "max(requested_at)",
        )
        min_order_ts, max_order_ts, min_request_ts, max_request_ts = (
            ts or datetime.min for ts in bounds.first()
        )

        new_requests = batch.filter("requested_at IS NOT NULL").select(_REQUEST_COLUMNS)
        self._requests.append(
            new_requests,
            marker,
            note={
                "since": min_request_ts.isoformat(),
                "until": max_request_ts.isoformat(),
            },
        )
        candidates = self.requests_in_reach(min_order_ts, max_order_ts)
        orders = new_orders.union(pending_orders).distinct()
        matched = as_of_join(
            orders,
            candidates,
            ["user_id"],
            "purchase_date",
            "requested_at",
            self.period,
        ).selectExpr(
            *_ORDER_COLUMNS,
            "request_id",
            f"{seconds_between('requested_at', 'purchase_date')} AS delay_seconds",
        )
        watermark = min(max_order_ts, max(map(_parse_until, self._requests.notes())))
        commit_final_and_open_rows(
            self.table, matched, expr(f"purchase_date < {timestamp(watermark)}"), marker
        )


def _parse_until(note: dict) -> datetime:
    return datetime.fromisoformat(note["until"])
