"""Additional model outputs: in-stock and approximate recommendations, product audiences and nearest neighbors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from shelfrank.functions.expressions import is_zero_vector
from shelfrank.functions.scoring import CosineScorer
from shelfrank.operators.baskets import per_user
from shelfrank.operators.cell_search import approximate_top_k, approximate_neighbors
from shelfrank.operators.overlap import find_jaccard_neighbors
from shelfrank.operators.vector_search import VectorSearch
from shelfrank.settings import LIST_LENGTH
from shelfrank.training.als import encode_products, drop_products_without_id
from shelfrank.training.model import Model


def build_in_stock_lists(
    model: Model, catalog: DataFrame, pairs: DataFrame, count: int = LIST_LENGTH
) -> DataFrame:
    """Recommend in-stock products, excluding those the user interacted with before or after training."""
    in_stock = catalog.filter("stock > 0").select("product_id", "category", "brand")
    seen_products = per_user(
        encode_products(pairs, model), "collect_list(product_code) AS touched"
    )
    users = model.users.join(seen_products, "user_id", "left").selectExpr(
        "user_id",
        "factors",
        "concat(seen_codes, coalesce(touched, array())) AS seen_codes",
    )
    return Model(users, model.products.join(in_stock, "product_id")).recommend(
        count, "category", "brand"
    )


def build_approximate_lists(
    model: Model, count: int = LIST_LENGTH, recall: float = 0.97
) -> DataFrame:
    """Approximate each user's top unseen products at the target ``recall``, scoring only a subset of candidates."""
    search = VectorSearch("user_id", "product_code", count, "rec_rank")
    top_products = approximate_top_k(
        search, model.queries, drop_products_without_id(model).products, recall
    )
    return top_products.select("user_id", "rec_rank", "product_id", "score")


def product_audiences(model: Model, count: int = 100) -> DataFrame:
    """For each product, return the highest-scoring users who haven't seen it."""
    search = VectorSearch("user_id", "product_code", count, "audience_rank")
    top_users = search.best_queries(
        model.queries, drop_products_without_id(model).products
    )
    return top_users.select(
        "product_code", "audience_rank", "product_id", "user_id", "score"
    )


def find_similar_products(
    model: Model, count: int = LIST_LENGTH, with_zero_vectors: bool = False
) -> DataFrame:
    """Find each product's nearest neighbors by cosine similarity. Zero vectors, excluded by default, score 0."""
    products = drop_products_without_id(model).products
    products = products if with_zero_vectors else _drop_zero_vectors(products)
    candidates = products.selectExpr(
        "product_code AS neighbor_code", "product_id AS neighbor_id", "factors"
    )
    search = VectorSearch(
        "product_code", "neighbor_code", count, "neighbor_rank", scorer=CosineScorer
    )
    neighbors = search.best_items(
        products.withColumn("excluded", array("product_code")), candidates
    )
    return neighbors.selectExpr(
        "product_code",
        "neighbor_rank",
        "product_id",
        "neighbor_id",
        "score AS similarity",
    )


def find_similar_users(
    model: Model, count: int = LIST_LENGTH, recall: float = 0.92
) -> DataFrame:
    """Find each user's approximate nearest neighbors by cosine similarity."""
    search = VectorSearch("user_id", "neighbor_id", count, "neighbor_rank")
    neighbors = approximate_neighbors(search, _drop_zero_vectors(model.users), recall)
    return neighbors.selectExpr(
        "user_id", "neighbor_rank", "neighbor_id", "score AS similarity"
    )


def find_co_interaction_neighbors(
    pairs: DataFrame, count: int = LIST_LENGTH, min_shared_users: int = 2
) -> DataFrame:
    """Find each product's nearest neighbors by Jaccard similarity of their user sets. No model is required."""
    return find_jaccard_neighbors(pairs, count, min_shared_users)


def _drop_zero_vectors(df: DataFrame) -> DataFrame:
    return df.filter(f"NOT {is_zero_vector('factors')}")
