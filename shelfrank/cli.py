"""The recommender's jobs on the command line."""

import argparse
import inspect
import logging
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfrank.catalog import discover_queries
from shelfrank.deployment import Deployment
from shelfrank.features.snapshots import backfill
from shelfrank.functions.times import utc_now
from shelfrank.ingest.export import export_csv, export_delivery
from shelfrank.ingest.raw_load import MANIFEST, load_raw_tables
from shelfrank.plans import release
from shelfrank.plans.delivery import apply_delivery
from shelfrank.plans.refresh import refresh_recommendations
from shelfrank.plans.warehouse import build_warehouse, create_staging_views
from shelfrank.serving.service import (
    PLACEHOLDER_FALLBACK,
    serve_requests,
    serve_users,
    popular_fallback,
)
from shelfrank.session import get_session
from shelfrank.settings import LIVE_EXPERIMENT
from shelfrank.streaming.launch import STREAMS, run_stream
from shelfrank.training.als import DEFAULT_PARAMS, AlsParams
from shelfrank.training.experiments import ParameterSearch
from shelfrank.training.interactions import pair_strengths
from shelfrank.training.registry import Run
from shelfrank.training.run import train
from shelfrank.training.warm_start import continue_training
from shelfrank.warehouse.staging import PRODUCTS

log = logging.getLogger(__name__)


def _load(site: Deployment, args: Arguments) -> DataFrame:
    """Load a folder of delivered CSV files into the raw tables."""
    return load_raw_tables(args.folder, site.raw, multiline=args.multiline)


def _export(site: Deployment, args: Arguments) -> None:
    """Write the raw tables as a new folder of CSV files, which load --multiline reads whole."""
    names = (
        entry.table_name
        for entry in MANIFEST
        if site.raw.table(entry.table_name).exists()
    )
    export_delivery(
        site.spark, {name: site.raw.read(name) for name in names}, args.folder
    )


def _merge(site: Deployment, args: Arguments) -> DataFrame:
    """Merge a delivery of new and changed rows into the raw tables, and update the marts and online features."""
    return apply_delivery(
        args.folder, site.raw, site.analytics, site.online_features, args.as_of
    )


def _build(site: Deployment, args: Arguments) -> DataFrame:
    """Build the staging views and the marts from the raw tables."""
    return build_warehouse(site.raw, site.analytics, args.as_of, args.strict)


def _backfill(site: Deployment, args: Arguments) -> DataFrame:
    """Store a feature snapshot for each midnight of a range of dates."""
    users = site.analytics.read("dim_users")
    events = site.analytics.read("fact_events")
    return backfill(site.feature_snapshots, users, events, args.first, args.last)


def _materialize(site: Deployment, args: Arguments) -> DataFrame:
    """Push the stored feature snapshots that it still lacks into the online table."""
    if args.after:
        site.online_features.materialize(
            site.feature_snapshots.read(), args.as_of, args.after
        )
    else:
        site.online_features.follow(site.feature_snapshots, args.as_of)
    return site.online_features.unexpired(args.as_of)


def _train(site: Deployment, args: Arguments) -> DataFrame:
    """Train, evaluate and register a model on the fact table."""
    return train(
        site.analytics.read("fact_events"),
        site.registry,
        Run(args.experiment, _als_params(args)),
    )


def _search(site: Deployment, args: Arguments) -> DataFrame:
    """Compare every combination of some factorization settings on the fact table."""
    grid = [
        AlsParams(factors, weight, args.iterations)
        for factors in args.factors
        for weight in args.regularization
    ]
    return ParameterSearch(site.registry, args.experiment, grid).run(
        site.analytics.read("fact_events")
    )


def _continue_training(site: Deployment, args: Arguments) -> DataFrame:
    """Train the served model further on the fact table, and register the result."""
    pairs = pair_strengths(site.analytics.read("fact_events"))
    return continue_training(
        site.registry.served(), pairs, site.registry, args.sweeps, args.regularization
    )


def _release(site: Deployment, args: Arguments) -> DataFrame:
    """Train on the whole fact table, audit the stored model, and publish its lists, neighbors and audiences."""
    events = site.analytics.read("fact_events")
    catalog = PRODUCTS.select(site.raw.read("products"))
    return release.release_model(
        events, events, catalog, site.registry, site.analytics, _als_params(args)
    )


def _audit(site: Deployment, args: Arguments) -> DataFrame:
    """Report whether the served model's vectors, ids and seen lists fit together."""
    return release.audit(
        site.registry,
        site.registry.served(),
        PRODUCTS.select(site.raw.read("products")),
    )


def _fold_in(site: Deployment, args: Arguments) -> DataFrame:
    """Fit the users that the served model lacks, and publish everybody's lists."""
    events = site.analytics.read("fact_events")
    return release.publish_lists(
        site.registry.served(), events, site.analytics, args.regularization
    )


def _neighbors(site: Deployment, args: Arguments) -> DataFrame:
    """Publish each product's nearest others in the served model."""
    return release.publish_neighbors(site.registry.served(), site.analytics)


def _audiences(site: Deployment, args: Arguments) -> DataFrame:
    """Publish the users most likely to want each product, by the served model."""
    return release.publish_audiences(site.registry.served(), site.analytics)


def _serve(site: Deployment, args: Arguments) -> DataFrame:
    """Answer a Parquet table of requests, or a few users, from the newest finished model."""
    model = site.registry.served()
    fallback = PLACEHOLDER_FALLBACK
    if args.popular_fallback:
        fallback = popular_fallback(pair_strengths(site.analytics.read("fact_events")))
    if args.users:
        return serve_users(args.users, model, site.cache, args.as_of, fallback)
    requests = site.spark.read.parquet(args.requests)
    return site.analytics.store(
        "answers", serve_requests(requests, model, site.cache, args.as_of, fallback)
    )


def _refresh(site: Deployment, args: Arguments) -> DataFrame:
    """Run the whole chain, from the raw tables to published recommendations."""
    params = _als_params(args)
    return refresh_recommendations(
        site.raw,
        site.analytics,
        site.online_features,
        site.registry,
        args.as_of,
        params,
    )


def _sql(site: Deployment, args: Arguments) -> DataFrame:
    """Run a SQL query over the namespaces raw and analytics."""
    raw, analytics = site.raw, site.analytics
    if analytics.table("fact_events").exists():
        create_staging_views(raw, analytics)
    return site.spark.sql(args.statement)


def _stream(site: Deployment, args: Arguments) -> None:
    """Run a streaming job on the files that land in a folder."""
    every = timedelta(seconds=args.every) if args.every else None
    run_stream(site, args.job, args.landing, every, args.files_per_batch)


def _als_params(args: Arguments) -> AlsParams:
    return AlsParams(
        **{setting.name: getattr(args, setting.name) for setting in fields(AlsParams)}
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfrank", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    shown, rooted, timed, fitted, weighted = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    shown.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )
    shown.add_argument(
        "--csv", metavar="FOLDER", help="also export the whole result as CSV files"
    )
    rooted.add_argument(
        "--root", required=True, help="the folder that holds everything the jobs store"
    )
    timed.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="default: now, in UTC",
    )
    weighted.add_argument(
        "--regularization",
        type=float,
        default=DEFAULT_PARAMS.regularization,
        help="%(default)s",
    )
    for setting in fields(AlsParams):
        fitted.add_argument(
            f"--{setting.name}",
            type=setting.type,
            default=setting.default,
            help="%(default)s",
        )

    def job(
        run: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        summary = run.__doc__
        command = commands.add_parser(
            name, parents=[rooted, *options], help=summary, description=summary
        )
        command.set_defaults(
            run=lambda spark, args: run(Deployment(spark, args.root), args)
        )
        return command

    load = job(_load, shown)
    load.add_argument("folder")
    load.add_argument(
        "--multiline", action="store_true", help="let quoted fields hold line breaks"
    )
    job(_export).add_argument("folder")
    job(_merge, shown, timed).add_argument("folder")
    job(_build, shown, timed).add_argument(
        "--strict", action="store_true", help="fail on values that don't convert"
    )
    dated = job(_backfill, shown)
    dated.add_argument("first", type=date.fromisoformat)
    dated.add_argument("last", type=date.fromisoformat)
    job(_materialize, shown, timed).add_argument(
        "--from",
        dest="after",
        type=datetime.fromisoformat,
        help="push the snapshots after this time, even if done",
    )
    job(_train, shown, fitted).add_argument("--experiment", default=LIVE_EXPERIMENT)
    search = job(_search, shown)
    search.add_argument("--factors", type=int, nargs="+", required=True)
    search.add_argument(
        "--regularization",
        type=float,
        nargs="+",
        default=[DEFAULT_PARAMS.regularization],
    )
    search.add_argument("--iterations", type=int, default=DEFAULT_PARAMS.iterations)
    search.add_argument("--experiment", default="search")
    job(_continue_training, shown, weighted).add_argument(
        "--sweeps", type=int, default=5
    )
    job(_release, shown, fitted)
    job(_fold_in, shown, weighted)
    for plain in (_audit, _neighbors, _audiences):
        job(plain, shown)
    serve = job(_serve, shown, timed)
    asking = serve.add_mutually_exclusive_group(required=True)
    asking.add_argument(
        "requests", nargs="?", help="Parquet files with request_id and user_id"
    )
    asking.add_argument(
        "--users", type=int, nargs="+", metavar="ID", help="answer these users instead"
    )
    serve.add_argument(
        "--popular-fallback",
        action="store_true",
        help="give unknown users the most popular products",
    )
    job(_refresh, shown, timed, fitted)
    job(_sql, shown).add_argument("statement")
    stream = job(_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "landing", help="a folder with one subfolder per table, such as shop_events"
    )
    stream.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running; default: stop when caught up",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        metavar="COUNT",
        help="work off a backlog in smaller batches",
    )

    queries = discover_queries()
    query = commands.add_parser(
        "query",
        parents=[shown],
        help="Run a ready-made query on a folder of Parquet tables.",
        epilog="\n".join(
            f"{name:34}{inspect.getdoc(run)}" for name, run in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("data_dir")
    query.set_defaults(run=lambda spark, args: queries[args.name](spark, args.data_dir))
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command and print the start of its result."""
    args = _parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    try:
        result = args.run(spark or get_session(), args)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        raise SystemExit(f"shelfrank: {error}") from error
    if result is None:
        return
    if args.csv:
        export = export_csv(result, args.csv)
        log.info("exported to %s", *export.folders())
    result.show(args.show, truncate=60)
