"""Model release: train and audit a model, then publish the tables derived from the stored run."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from shelfrank.functions.expressions import exprs
from shelfrank.operators.checks import DataError
from shelfrank.serving import lists
from shelfrank.serving.reports import audit_models
from shelfrank.session import JobPool
from shelfrank.settings import LIVE_EXPERIMENT
from shelfrank.sources.namespace import Namespace
from shelfrank.training.als import DEFAULT_PARAMS, AlsParams, fold_in
from shelfrank.training.interactions import pair_strengths
from shelfrank.training.model import Model
from shelfrank.training.registry import Registry, Run
from shelfrank.training.run import train


def release_model(
    training_events: DataFrame,
    all_events: DataFrame,
    catalog: DataFrame,
    registry: Registry,
    target: Namespace,
    params: AlsParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Train on all pairs in ``training_events``, publish the run's tables to ``target``, and return an overview.

    A run that fails its audit is never served. Users who appear only in ``all_events`` are folded in.
    """

    def validate_model(model: Model) -> None:
        report = registry.artifact(model.run_id, "audit").replace(
            audit(registry, model, catalog).drop("status")
        )
        if violations := report.filter(
            "unmapped_products > 0 OR dangling_entries > 0"
        ).first():
            raise DataError(
                f"the stored model does not fit together: {violations.asDict()}"
            )

    train(
        training_events,
        registry,
        Run(LIVE_EXPERIMENT, params),
        train_percent=100,
        check=validate_model,
    )
    model = registry.served()
    with JobPool(target.spark) as pool:
        futures = [
            pool.submit(publish, model, target)
            for publish in (publish_neighbors, publish_audiences)
        ]
        publish_lists(model, all_events, target, params.regularization)
        for future in futures:
            future.result()
    return _build_overview(model, target)


def audit(registry: Registry, model: Model, catalog: DataFrame) -> DataFrame:
    """Report the size and integrity violations of a registered model."""
    users, products = (
        df.withColumn("run_id", lit(model.run_id))
        for df in (model.users, model.products)
    )
    return audit_models(registry.runs(), users, products, catalog)


def publish_lists(
    model: Model, events: DataFrame, target: Namespace, regularization: float
) -> DataFrame:
    """Write users missing from the model to ``folded_in_users`` and all users' recommendations to ``user_lists``."""
    new_users = target.store(
        "folded_in_users",
        fold_in(model, pair_strengths(events), regularization).narrowed().users,
    )
    return target.store(
        "user_lists",
        replace(model, users=model.users.unionByName(new_users)).recommend(),
    )


def publish_neighbors(model: Model, target: Namespace) -> DataFrame:
    """Write each product's nearest neighbors to ``product_neighbors``."""
    return target.store(
        "product_neighbors", lists.find_similar_products(model, with_zero_vectors=True)
    )


def publish_audiences(model: Model, target: Namespace) -> DataFrame:
    """Write each product's highest-scoring users to ``product_audiences``."""
    return target.store("product_audiences", lists.product_audiences(model))


def _build_overview(model: Model, target: Namespace) -> DataFrame:
    """Return one row per user, folded-in user and product, with its factors and published lists in rank order."""

    def collect_ids(
        table: str, key_col: str, rank_col: str, id_col: str, output_col: str
    ) -> DataFrame:
        ranked_ids = f"sort_array(collect_list(struct({rank_col}, {id_col}))).{id_col} AS {output_col}"
        return (
            target.read(table)
            .groupBy(col(key_col).alias("entity_id"))
            .agg(*exprs(ranked_ids))
        )

    def summarize_users(users: DataFrame, entity_type: str) -> DataFrame:
        count_expr = "CAST(size(seen_codes) AS BIGINT) AS pair_count"
        return users.selectExpr(
            f"'{entity_type}' AS entity", "user_id AS entity_id", count_expr, "factors"
        )

    user_overview = (
        summarize_users(model.users, "user")
        .union(summarize_users(target.read("folded_in_users"), "new_user"))
        .join(
            collect_ids(
                "user_lists", "user_id", "rec_rank", "product_id", "product_ids"
            ),
            "entity_id",
            "left",
        )
    )
    pair_counts = (
        model.users.selectExpr("explode(seen_codes) AS product_code")
        .groupBy("product_code")
        .count()
    )
    neighbors = collect_ids(
        "product_neighbors", "product_id", "neighbor_rank", "neighbor_id", "product_ids"
    )
    product_overview = (
        model.products.join(pair_counts, "product_code")
        .selectExpr(
            "'product' AS entity",
            "product_id AS entity_id",
            "count AS pair_count",
            "factors",
        )
        .join(neighbors, "entity_id", "left")
        .join(
            collect_ids(
                "product_audiences",
                "product_id",
                "audience_rank",
                "user_id",
                "user_ids",
            ),
            "entity_id",
            "left",
        )
        .withColumn("user_ids", coalesce("user_ids", array()))
    )
    return user_overview.unionByName(
        product_overview, allowMissingColumns=True
    ).selectExpr(
        "entity",
        "entity_id",
        "pair_count",
        "factors",
        "coalesce(product_ids, array()) AS product_ids",
        "user_ids",
    )
