"""Build the warehouse (three staging views and four mart tables) from the raw tables."""

from collections.abc import Callable
from datetime import datetime
from functools import reduce
from uuid import NAMESPACE_OID, uuid5

from pyspark.sql import DataFrame

from shelfrank.operators.checks import require_unique
from shelfrank.session import JobPool
from shelfrank.sources.namespace import Namespace
from shelfrank.sources.tables import Table
from shelfrank.warehouse import marts, staging
from shelfrank.warehouse.user_features import user_features

# Model name -> (materialization, user count SQL, event count SQL), used for the build report.
_MODELS = {
    "stg_events": ("view", "count(DISTINCT user_id)", "count(*)"),
    "stg_users": ("view", "count(user_id)", "NULL"),
    "stg_products": ("view", "NULL", "NULL"),
    "fact_events": ("table", "count(DISTINCT user_id)", "count(*)"),
    "user_product_interactions": ("table", "count(DISTINCT user_id)", "count(*)"),
    "dim_users": (
        "table",
        "count(user_id)",
        "coalesce(sum(total_lifetime_interactions), 0)",
    ),
    "mart_user_features": (
        "table",
        "count(user_id)",
        "coalesce(sum(count_interactions_last_7_days), 0)",
    ),
}
_CATALOG_HASH_SQL = (
    "bit_xor(xxhash64(to_json(struct(product_id, product_brand, category))))"
)


def build_warehouse(
    source: Namespace, target: Namespace, as_of: datetime, strict: bool = False
) -> DataFrame:
    """Build all models from the raw tables ``events``, ``users`` and ``products``, and return a report.

    The report is computed from the stored models and saved as the ``build_report`` table. To resume an
    interrupted build, call this again with the same arguments.
    """
    report_table = target.table("build_report")
    build_models(
        source, target, as_of, get_build_id(source, as_of, report_table), strict
    )
    model_stats = (
        target.read(name).selectExpr(
            f"'{name}' AS model_name",
            f"'{materialization}' AS materialization",
            "count(*) AS row_count",
            f"CAST({user_count_sql} AS BIGINT) AS user_count",
            f"CAST({event_count_sql} AS BIGINT) AS event_count",
        )
        for name, (materialization, user_count_sql, event_count_sql) in _MODELS.items()
    )
    return target.store("build_report", reduce(DataFrame.union, model_stats))


def get_build_id(source: Namespace, as_of: datetime, final_table: Table) -> str:
    """Return a build ID that is stable until ``final_table`` is written or the raw tables are reloaded."""
    raw_folders = [source.table(view.raw_table).folders() for view in staging.VIEWS]
    return uuid5(
        NAMESPACE_OID,
        f"{source.folder} {raw_folders} {as_of} {final_table.path} {final_table.folders()}",
    ).hex


def create_staging_views(source: Namespace, target: Namespace) -> None:
    """Create the staging views in the Spark catalog."""
    for view in staging.VIEWS:
        columns = ", ".join(view.select_list(source.read(view.raw_table)))
        target.create_view(
            view.name, f"SELECT {columns} FROM {source.qualified(view.raw_table)}"
        )


def build_models(
    source: Namespace,
    target: Namespace,
    as_of: datetime,
    build_id: str,
    strict: bool = False,
) -> None:
    """Create the staging views and write any mart tables not yet written for ``build_id``.

    Duplicate user or product IDs fail the build before any write. Raw values that can't be cast also fail it if
    ``strict`` is set; otherwise they are logged. Independent tables are written concurrently. If a write fails,
    its downstream tables are left unchanged. The two event-level marts are updated incrementally as long as the
    events are append-only and no brand or category has changed.
    """
    raw_dfs = {view: source.read(view.raw_table) for view in staging.VIEWS}
    events, users, products = (view.select(df) for view, df in raw_dfs.items())

    def write_if_needed(name: str, df: DataFrame) -> DataFrame:
        table = target.table(name)
        metadata = {"build": build_id}
        return (
            table.read()
            if table.notes() == [metadata]
            else target.store(name, df, metadata)
        )

    def enrich(raw_events: DataFrame) -> DataFrame:
        return marts.with_event_date(
            marts.fact_events(staging.EVENTS.select(raw_events), products)
        )

    def refresh_interactions_mart() -> None:
        _refresh_derived_table(
            target,
            "fact_events",
            target,
            "user_product_interactions",
            marts.keyless,
            build_id,
        )
        target.publish("user_product_interactions")

    with JobPool(target.spark) as pool:
        check_futures = [
            pool.submit(require_unique, users, "user_id", "the accounts"),
            pool.submit(require_unique, products, "product_id", "the catalog"),
            *(pool.submit(view.check, df, strict) for view, df in raw_dfs.items()),
        ]
        (catalog_hash,) = products.selectExpr(_CATALOG_HASH_SQL).first()
        for future in check_futures:
            future.result()
        views_future = pool.submit(create_staging_views, source, target.open())
        dim_users_future = pool.submit(
            write_if_needed, "dim_users", marts.dim_users(users, events)
        )
        fact_df = _refresh_derived_table(
            source,
            "events",
            target,
            "fact_events",
            enrich,
            build_id,
            catalog_hash,
            by="event_date",
        )
        futures = [
            views_future,
            pool.submit(target.publish, "fact_events"),
            pool.submit(refresh_interactions_mart),
        ]
        write_if_needed(
            "mart_user_features",
            user_features(fact_df, dim_users_future.result(), as_of),
        )
        for future in futures:
            future.result()


def _refresh_derived_table(
    source: Namespace,
    input_name: str,
    target: Namespace,
    output_name: str,
    transform: Callable[[DataFrame], DataFrame],
    build_id: str,
    lookup_hash: int | None = None,
    by: str | None = None,
) -> DataFrame:
    """Refresh a table derived by a row-wise ``transform``. ``lookup_hash`` is a hash of its other inputs."""
    upstream = source.table(input_name)
    table = target.table(output_name)
    metadata = {
        "build": build_id,
        "inputs": [upstream.path, lookup_hash],
        "version": upstream.version(),
    }
    *_, last_metadata = {}, *table.notes()
    if last_metadata.get("inputs") == metadata["inputs"] and upstream.only_grew_since(
        last_metadata["version"]
    ):
        if last_metadata["version"] < metadata["version"]:
            table.append(
                transform(upstream.written_since(last_metadata["version"])),
                note=metadata,
                by=by,
            )
    elif last_metadata.get("build") != build_id:
        return table.replace(
            transform(
                upstream.read() if upstream.exists() else source.read(input_name)
            ),
            metadata,
            by=by,
        )
    return table.read()
