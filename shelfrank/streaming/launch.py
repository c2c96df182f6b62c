"""Launch streaming jobs for a deployment, reading from a landing folder with one subfolder per table."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from shelfrank.deployment import Deployment
from shelfrank.streaming.attribution import OrderAttribution
from shelfrank.streaming.counters import (
    FeaturePush,
    PairStrengths,
    RecentCounts,
    UserActivity,
)
from shelfrank.streaming.ingest import CsvIngest, FactStream
from shelfrank.streaming.job import (
    StreamJob,
    read_line_stream,
    read_table_stream,
    await_queries,
)
from shelfrank.streaming.model_updates import ModelUpdates
from shelfrank.streaming.requests import RequestServing
from shelfrank.streaming.trending import TrendingProducts
from shelfrank.streaming.visits import Visits
from shelfrank.warehouse.staging import PRODUCTS

_CSV_EVENTS = "events_csv"

# Job name -> (job class, source subfolders, function returning additional inputs from the deployment).
STREAMS: dict[str, tuple[type[StreamJob], list[str], Callable[[Deployment], list]]] = {
    "csv-ingest": (CsvIngest, [_CSV_EVENTS], lambda env: []),
    "fact-events": (
        FactStream,
        ["shop_events"],
        lambda env: [PRODUCTS.select(env.raw.read("products"))],
    ),
    "user-activity": (UserActivity, ["shop_events"], lambda env: []),
    "recent-counts": (RecentCounts, ["shop_events"], lambda env: []),
    "pair-strengths": (PairStrengths, ["shop_events"], lambda env: []),
    "trending": (TrendingProducts, ["shop_events"], lambda env: []),
    "visits": (Visits, ["shop_events"], lambda env: []),
    "order-attribution": (
        OrderAttribution,
        ["shop_orders", "reco_requests"],
        lambda env: [],
    ),
    "feature-push": (
        FeaturePush,
        ["feature_history"],
        lambda env: [env.online_features],
    ),
    "serving": (RequestServing, ["reco_requests"], lambda env: [env.registry.served()]),
    "model-updates": (
        ModelUpdates,
        ["shop_events"],
        lambda env: [env.registry.last_trained(), env.registry],
    ),
}


def run_stream(
    env: Deployment,
    name: str,
    landing_dir: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a job from ``STREAMS`` on the available data, or until stopped if the trigger interval ``every`` is set."""
    job_cls, tables, get_inputs = STREAMS[name]

    def read_stream(table: str) -> DataFrame:
        if table == _CSV_EVENTS:
            return read_line_stream(
                env.spark, f"{landing_dir}/{table}", files_per_batch
            )
        return read_table_stream(
            env.spark, table, f"{landing_dir}/{table}", files_per_batch
        )

    await_queries(
        job_cls(env.spark, env.stream_folder(name), every).start(
            *map(read_stream, tables), *get_inputs(env)
        )
    )
