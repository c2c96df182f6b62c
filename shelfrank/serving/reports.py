"""Reports on stored models: integrity checks, ranking quality and the impact of their recommendations."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.functions.expressions import all_not_null, exprs, is_zero_vector
from shelfrank.operators.as_of import as_of_join
from shelfrank.operators.skew import find_hot_keys, lookup_join
from shelfrank.operators.vector_search import VectorSearch
from shelfrank.settings import ATTRIBUTION_PERIOD, LIST_LENGTH
from shelfrank.training.evaluation import compute_ranking_metrics
from shelfrank.training.model import Model

# Use the first position of product_id in ``listed``, since two codes may map to the same product.
_BEST_RANK = "CAST(nullif(array_position(listed, product_id), 0) AS INT)"


def audit_models(
    runs: DataFrame, users: DataFrame, products: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Report each run's size and integrity issues: zero vectors, missing product ids and dangling seen codes."""
    is_zero = is_zero_vector("factors")
    user_stats = users.groupBy("run_id").agg(
        *exprs("count(*) AS n_users", f"count_if({is_zero}) AS zero_users")
    )
    product_stats = (
        products.join(
            catalog.selectExpr("product_id", "true AS listed"), "product_id", "left"
        )
        .groupBy("run_id")
        .agg(
            *exprs(
                "count(*) AS n_products",
                f"count_if({is_zero}) AS zero_products",
                "count_if(product_id IS NULL) AS unmapped_products",
                "count_if(product_id IS NOT NULL AND listed IS NULL) AS unlisted_products",
            )
        )
    )
    seen_stats = (
        users.selectExpr("run_id", "explode(seen_codes) AS product_code")
        .groupBy("run_id", "product_code")
        .count()
        .join(
            products.selectExpr("run_id", "product_code", "true AS known"),
            ["run_id", "product_code"],
            "left",
        )
        .selectExpr(
            "run_id", "count AS seen_entries", "IF(known, 0, count) AS dangling_entries"
        )
    )
    count_columns = (
        "n_users n_products zero_users zero_products unmapped_products unlisted_products seen_entries dangling_entries"
    ).split()
    return (
        user_stats.unionByName(product_stats, allowMissingColumns=True)
        .unionByName(seen_stats, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(*exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in count_columns)))
        .join(runs, "run_id", "left")
        .select("run_id", "status", *count_columns)
    )


def compute_metrics_per_run(
    users: DataFrame, products: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Evaluate all stored runs in one pass against users' interactions with previously unseen products."""
    search = VectorSearch(
        "user_id", "product_code", LIST_LENGTH, "rec_rank", within="run_id"
    )
    recommendations = search.best_lists(
        users.selectExpr("*", "seen_codes AS excluded"), products.drop("product_id")
    )
    evaluation_df = (
        interactions.join(
            products.select("run_id", "product_id", "product_code"), "product_id"
        )
        .repartition("user_id", "run_id")
        .groupBy("user_id", "run_id")
        .agg(*exprs("collect_list(product_code) AS touched"))
        .join(recommendations, ["user_id", "run_id"])
        .selectExpr(
            "run_id",
            "matches.product_code AS listed",
            "array_except(touched, seen_codes) AS targets",
        )
    )
    complete_runs = (
        users.select("run_id")
        .distinct()
        .join(products.select("run_id").distinct(), "run_id")
    )
    return (
        complete_runs.join(
            compute_ranking_metrics(evaluation_df, by=["run_id"]), "run_id", "left"
        )
        .fillna(0, ["tested_users", "hits"])
        .select(
            "run_id",
            "tested_users",
            "hits",
            "precision_at_10",
            "recall_at_10",
            "hit_rate",
        )
    )


def compute_version_overlap(old: Model, new: Model) -> DataFrame:
    """Compute the overlap between old and new recommendations for each user present in both models."""
    joined = (
        old.listed_ids()
        .toDF("user_id", "old")
        .join(new.listed_ids().toDF("user_id", "new"), "user_id")
    )
    return joined.selectExpr(
        "user_id",
        "size(array_compact(old)) AS old_size",
        "size(array_compact(new)) AS new_size",
        "size(array_compact(array_intersect(old, new))) AS shared_products",
        "coalesce(get(old, 0) = get(new, 0), false) AS same_first",
    )


def find_cold_start_users(
    requests: DataFrame, model: Model, users: DataFrame, events: DataFrame
) -> DataFrame:
    """Return requesting users missing from the model, and flag those that retraining would cover."""
    trainable_users = (
        events.filter(all_not_null("user_id", "product_id"))
        .select("user_id")
        .distinct()
    )
    return (
        requests.groupBy("user_id")
        .agg(
            *exprs(
                "count(*) AS request_count", "min(requested_at) AS first_requested_at"
            )
        )
        .join(model.users, "user_id", "anti")
        .join(users.selectExpr("user_id", "true AS is_registered"), "user_id", "left")
        .join(
            trainable_users.selectExpr("user_id", "true AS is_trainable"),
            "user_id",
            "left",
        )
        .fillna(False)
    )


def compute_exposure(
    model: Model, catalog: DataFrame, requests: DataFrame
) -> DataFrame:
    """Count the recommendation lists containing each catalog product, and the requests for those lists."""
    product_exposure = (
        model.listed_ids()
        .join(requests.groupBy("user_id").count(), "user_id", "left")
        .selectExpr("*", "explode(array_distinct(listed)) AS product_id")
        .withColumn("rec_rank", expr(_BEST_RANK))
        .groupBy("product_id")
        .agg(
            *exprs(
                "count(*) AS listed_users",
                "count_if(rec_rank = 1) AS first_place_users",
                "min(rec_rank) AS best_rank",
                "sum(count) AS impressions",
            )
        )
    )
    catalog_exposure = catalog.select("product_id", "category").join(
        product_exposure, "product_id", "left"
    )
    return catalog_exposure.fillna(
        0, ["listed_users", "first_place_users", "impressions"]
    )


def attribute_events(
    events: DataFrame,
    requests: DataFrame,
    model: Model,
    period: timedelta = ATTRIBUTION_PERIOD,
) -> DataFrame:
    """Attribute each click, add-to-cart and purchase to the latest prior request, with the product's rank."""
    actions = (
        events.filter("event_type IN ('click', 'add_to_cart', 'purchase')")
        .filter(all_not_null("user_id", "product_id", "event_timestamp"))
        .select("event_id", "user_id", "product_id", "event_type", "event_timestamp")
    )
    hot_keys = find_hot_keys(["user_id"], actions, requests)
    matched = as_of_join(
        actions.distinct(),
        requests,
        ["user_id"],
        "event_timestamp",
        "requested_at",
        period,
        hot=hot_keys,
    )
    return lookup_join(
        matched, model.listed_ids(), ["user_id"], hot=hot_keys
    ).selectExpr(
        "event_id",
        "user_id",
        "product_id",
        "event_type",
        "request_id",
        f"IF(request_id IS NULL, NULL, {_BEST_RANK}) AS rec_rank",
    )
