"""Distributed alternating least squares (ALS) for implicit feedback.

The loss is the sum of ``c * (p - dot(x, y))^2`` over all users and products, plus ``lambda`` times the squared L2
norm of every factor vector. Observed pairs have p = 1 and confidence c = strength; all others have p = 0 and c = 1.

``pyspark.ml``'s ALS is unsuitable here. It scales lambda by each row's pair count, which changes the objective;
it cannot warm-start from saved factors; and it loads the vectors of all of a product's users into one task, which
runs out of memory for very popular products. Here, each task first pre-aggregates its pairs into partial normal
equations of bounded size per product.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.functions import least_squares as algebra
from shelfrank.functions.arrays import (
    flatten,
    from_matrix,
    parent_row_indices,
    to_matrix,
)
from shelfrank.functions.expressions import exprs, scale_to_min_magnitude
from shelfrank.operators.baskets import per_user
from shelfrank.operators.checks import DataError, collect_if_small
from shelfrank.operators.skew import find_hot_keys, lookup_join
from shelfrank.session import by_default, shuffle_partitions
from shelfrank.sources.scratch import Workspace, materialize

MAX_BROADCAST_PRODUCTS = 100_000
MIN_PAIRS_PER_TASK = 50_000
MAX_PAIRS_PER_TASK = 2_000_000
MAX_PAIRS_PER_SUMMARY = 16_000_000
MAX_USERS_PER_BLOCK = 20_000
MAX_PAIRS_PER_BLOCK = 250_000
# Measured in doubles: 128 MB, or the full normal equations of 7,800 products at rank 64.
MAX_HELD_EVIDENCE = 1 << 24
MAX_GRAM_COPIES = 1024
# Minimum magnitude. Prevents underflow in vectors that shrink every iteration, and is far too small to affect others.
_SHORTEST = 1e-100
_PRODUCTS_PER_CORE = 400
_MIN_BAND_SIZE = 4
# A normal-equation row takes 13 KB at rank 64, so a default-sized Arrow batch would hold a task's entire input.
_SMALL_BATCHES = "spark.sql.execution.arrow.maxBytesPerBatch", "1m"


class Factorization(ABC):
    """ALS training state. Vectors are exposed in a ``factors`` column as arrays of doubles."""

    @abstractmethod
    def fit_users(self) -> None:
        """Solve exactly for the user factors, holding the product factors fixed."""

    @abstractmethod
    def sweep(self) -> float:
        """Run one ALS iteration (users, then products) and return the loss."""

    @abstractmethod
    def users(self) -> DataFrame:
        """Return ``user_id``, the most recently fitted ``factors``, and the user's products as ``seen_codes``."""

    @abstractmethod
    def products(self) -> DataFrame:
        """Return ``product_code`` and the current ``factors``."""


def start_factorization(
    pairs: DataFrame,
    products: DataFrame,
    regularization: float,
    max_broadcast_products: int = MAX_BROADCAST_PRODUCTS,
    at_once: int = 1,
) -> Factorization:
    """Initialize a factorization of ``pairs`` (user_id, product_code, strength), with one row per pair.

    ``products`` (product_code, factors) must contain an initial vector for every product in ``pairs``.
    ``at_once`` is the number of factorizations running concurrently on the cluster. It only affects partitioning.
    """
    if regularization <= 0:
        raise ValueError("the regularization must be positive")
    pairs = pairs.selectExpr(
        "user_id", "product_code", "CAST(strength AS DOUBLE) AS strength"
    )
    products = products.select("product_code", "factors")
    collected_products = collect_if_small(products, max_broadcast_products)
    if collected_products is None:
        return _ShuffleJoinFactorization(pairs, products, regularization)
    return _BroadcastFactorization(pairs, collected_products, regularization, at_once)


def _compute_pair_stats(pairs: DataFrame) -> tuple[int, float]:
    """Return the pair count and the total strength, which equals the loss when all factors are zero."""
    num_pairs, total_strength, min_strength = pairs.selectExpr(
        "count(*)", "sum(strength)", "min(strength)"
    ).first()
    if num_pairs and min_strength < 1:
        raise DataError(
            f"a pair's strength is its confidence and must be at least 1, found {min_strength}"
        )
    return num_pairs, total_strength or 0.0


class _BroadcastFactorization(Factorization):
    """ALS for catalogs small enough to broadcast. Pairs are grouped by user once and never shuffled again.

    In each iteration, map tasks solve for their users and send partial normal equations to the reducers that solve
    for the products. The reducers also need the user Gram matrix. With few tasks, each sends its partial Gram matrix
    to every reducer, so the iteration runs as a single job. With many tasks, the map output is materialized and the
    partial Gram matrices are summed once.
    """

    def __init__(
        self, pairs: DataFrame, products: pa.Table, regularization: float, at_once: int
    ):
        self._spark = pairs.sparkSession
        self._regularization = regularization
        products = products.sort_by("product_code")
        self._codes = np.asarray(products["product_code"])
        self._vectors = to_matrix(products["factors"])
        self._seen_by_users = self._vectors
        num_pairs, self._total_strength = _compute_pair_stats(pairs)
        num_cores = self._spark.sparkContext.defaultParallelism
        num_products = len(self._codes)
        num_files = max(
            min(num_cores, 1 + num_pairs // MIN_PAIRS_PER_TASK),
            num_pairs // MAX_PAIRS_PER_TASK,
        )
        # Each task emits partial sums for the whole catalog, so use just enough tasks to keep the cores busy.
        self._tasks = num_tasks = min(
            num_files,
            max(
                min(num_cores, 1 + num_cores // at_once),
                num_pairs // MAX_PAIRS_PER_SUMMARY,
            ),
        )
        # Products are solved in bands (reduce partitions). More tasks produce more data to reduce, but each band
        # also adds one output row per task.
        self._bands = min(
            max(num_tasks, min(num_cores, num_products // _PRODUCTS_PER_CORE)),
            1 + num_products // _MIN_BAND_SIZE,
        )
        self._copies_grams = num_tasks * self._bands <= MAX_GRAM_COPIES
        # Products are unique within a basket, so its length is bounded by the catalog size, which was already checked.
        # Sorting makes the floating-point summation order deterministic.
        self._baskets = materialize(
            pairs.repartition(num_tasks * ceil(num_files / num_tasks), "user_id")
            .groupBy("user_id")
            .agg(
                *exprs(
                    "sort_array(collect_list(struct(product_code, strength))) AS basket"
                )
            )
            .selectExpr(
                "user_id",
                "basket.product_code AS seen_codes",
                "basket.strength AS strengths",
            )
            .sortWithinPartitions("user_id")
        )

    def fit_users(self) -> None:
        self._seen_by_users = self._vectors

    def sweep(self) -> float:
        self.fit_users()
        if not self._total_strength:
            self._vectors = np.zeros_like(self._vectors)
            return 0.0
        solver = self._user_solver()
        num_bands = self._bands
        rank = self._vectors.shape[1]
        shared_matrix = ridge = self._regularization * np.eye(rank)
        num_gram_copies = num_bands if self._copies_grams else 1
        equations = (
            self._baskets.coalesce(self._tasks)
            .mapInArrow(
                lambda batches: solver.evidence(batches, num_bands, num_gram_copies),
                f"{algebra.NORMAL_EQUATIONS_SCHEMA}, band int",
            )
            .selectExpr("*", "spark_partition_id() AS task")
        )
        with Workspace(self._spark) as workspace, by_default(
            self._spark, *_SMALL_BATCHES
        ):
            if not self._copies_grams:
                materialized = workspace.store(equations)
                partial_grams = materialized.filter("key IS NULL").select("gram")
                shared_matrix = ridge + _sum_batch_matrices(
                    partial_grams, rank, algebra.GramFormat(rank).total
                )
                equations = materialized.filter("key IS NOT NULL")
            solutions = (
                equations.repartitionById(num_bands, "band")
                .sortWithinPartitions("key", "task")
                .mapInArrow(
                    lambda batches: algebra.solve_normal_equations(
                        batches, shared_matrix
                    ),
                    algebra.SOLUTION_SCHEMA,
                )
                .withColumn("factors", scale_to_min_magnitude("factors", _SHORTEST))
                .toArrow()
            )
        solver.products.destroy()
        self._vectors = np.zeros_like(self._vectors)
        self._vectors[np.searchsorted(self._codes, solutions["key"])] = to_matrix(
            solutions["factors"]
        )
        user_squared_norm = solutions["shared_trace"][0].as_py() - ridge.trace()
        return float(
            self._total_strength
            - np.sum(solutions["explained"])
            + self._regularization * user_squared_norm
        )

    def users(self) -> DataFrame:
        solver = self._user_solver()
        schema = "user_id bigint, factors array<double>, seen_codes array<bigint>"
        return self._baskets.mapInArrow(lambda batches: solver.users(batches), schema)

    def products(self) -> DataFrame:
        columns = {"product_code": self._codes, "factors": from_matrix(self._vectors)}
        return self._spark.createDataFrame(pa.table(columns))

    def _user_solver(self) -> "_UserSolver":
        products = self._spark.sparkContext.broadcast(
            (self._codes, self._seen_by_users)
        )
        return _UserSolver(products, self._regularization)


class _UserSolver:
    """Solves for a task's user factors in bounded-size blocks, given sorted product codes and their vectors."""

    def __init__(self, products: Broadcast, regularization: float):
        self.products = products
        self._regularization = regularization

    def users(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        catalog_codes, product_factors = self.products.value
        solver = algebra.BasketSolver(product_factors, self._regularization)
        for block in _rebatch_into_blocks(batches):
            for batch in block.to_batches():
                (codes, sizes), (strengths, _) = flatten(batch["seen_codes"]), flatten(
                    batch["strengths"]
                )
                user_factors = from_matrix(
                    solver.solve(
                        sizes, np.searchsorted(catalog_codes, codes), strengths
                    )
                )
                yield batch.select(["user_id", "seen_codes"]).add_column(
                    1, "factors", user_factors
                )

    def evidence(
        self, batches: Iterable[pa.RecordBatch], num_bands: int, num_gram_copies: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial normal equations per product, followed by the partial user Gram matrix under a null key.

        Both are summed over the task's blocks, and the Gram matrix is replicated to the first ``num_gram_copies``
        bands. Sums in excess of ``MAX_HELD_EVIDENCE`` are flushed early, so a product may span several rows.
        """
        catalog_codes, product_factors = self.products.value
        solver = algebra.BasketSolver(product_factors, self._regularization)
        rank = product_factors.shape[1]
        product_acc = algebra.NormalEquationAccumulator(rank)
        gram_acc = algebra.NormalEquationAccumulator(rank)

        # Use a separate function so that each block's vectors are freed before the next block is solved.
        def accumulate_block(block: pa.Table) -> None:
            (codes, sizes), (strengths, _) = flatten(block["seen_codes"]), flatten(
                block["strengths"]
            )
            user_factors = solver.solve(
                sizes, np.searchsorted(catalog_codes, codes), strengths
            )
            gram_acc.add(None, np.zeros(rank), user_factors)
            product_acc.add_pairs(
                codes, user_factors, parent_row_indices(sizes), strengths
            )

        def flush(max_buffered: int) -> Iterator[pa.RecordBatch]:
            for batch in product_acc.release(max_buffered):
                yield batch.append_column(
                    "band",
                    pa.array(
                        np.searchsorted(catalog_codes, batch["key"]) % num_bands,
                        pa.int32(),
                    ),
                )

        for block in _rebatch_into_blocks(batches):
            accumulate_block(block)
            yield from flush(MAX_HELD_EVIDENCE)
        yield from flush(0)
        for batch in gram_acc.release():
            yield batch.take([0] * num_gram_copies).append_column(
                "band", pa.array(range(num_gram_copies), pa.int32())
            )


def _rebatch_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch baskets into bounded-size blocks to limit task memory usage.

    A block ends with the basket that reaches its limit, so block boundaries do not depend on input batch boundaries.
    """
    buffered, num_users, num_pairs = [], 0, 0
    for batch in batches:
        _, sizes = flatten(batch["seen_codes"])
        while len(sizes):
            pair_totals = num_pairs + np.cumsum(
                sizes[: MAX_USERS_PER_BLOCK - num_users]
            )
            end = min(
                len(pair_totals),
                1 + int(np.searchsorted(pair_totals, MAX_PAIRS_PER_BLOCK)),
            )
            buffered.append(batch[:end])
            batch = batch[end:]
            sizes = sizes[end:]
            num_users = num_users + end
            num_pairs = pair_totals[end - 1]
            if num_users >= MAX_USERS_PER_BLOCK or num_pairs >= MAX_PAIRS_PER_BLOCK:
                yield pa.Table.from_batches(buffered)
                buffered, num_users, num_pairs = [], 0, 0
    if num_pairs:
        yield pa.Table.from_batches(buffered)


def _gram(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix of a single-column DataFrame of vectors."""

    def compute_batch_gram(column: pa.Array) -> np.ndarray:
        matrix = to_matrix(column)
        return matrix.T @ matrix

    return _sum_batch_matrices(vectors, rank, compute_batch_gram)


def _sum_batch_matrices(
    df: DataFrame, rank: int, matrix_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Apply ``matrix_fn`` to each batch of a single-column DataFrame and sum the resulting matrices."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = sum(
            (matrix_fn(batch[0]) for batch in batches if batch.num_rows),
            np.zeros((rank, rank)),
        )
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    sums = (
        df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(sums[0], sums[1], rank * rank).reshape(rank, rank)


class _ShuffleJoinFactorization(Factorization):
    """ALS for catalogs of any size. Both factor tables stay distributed and are joined to the pairs with salting.

    Each iteration deletes the previous iteration's tables, so read the factors before calling ``sweep`` again.
    """

    def __init__(self, pairs: DataFrame, products: DataFrame, regularization: float):
        self._regularization = regularization
        self._work = Workspace(pairs.sparkSession)
        self._pairs, self._products = materialize(pairs), self._work.store(products)
        self._users = None
        self._rank = len(self._products.first().factors)
        _, self._total_strength = _compute_pair_stats(self._pairs)
        self._hot = {
            key: find_hot_keys([key], self._pairs)
            for key in ("user_id", "product_code")
        }

    def fit_users(self) -> None:
        self._work.release(self._users)
        gram = _gram(self._products.select("factors"), self._rank)
        self._users = self._solve("user_id", self._products, "product_code", gram)

    def sweep(self) -> float:
        self.fit_users()
        gram = _gram(self._users.select("factors"), self._rank)
        solutions = self._solve("product_code", self._users, "user_id", gram)
        (loss_reduction,) = solutions.selectExpr("coalesce(sum(explained), 0)").first()
        factors_or_zeros = (
            f"coalesce(factors, array_repeat(0D, {self._rank})) AS factors"
        )
        previous_products = self._products
        catalog = previous_products.select("product_code").join(
            solutions, "product_code", "left"
        )
        self._products = self._work.store(
            catalog.selectExpr("product_code", factors_or_zeros)
        )
        self._work.release(previous_products, solutions)
        return float(
            self._total_strength - loss_reduction + self._regularization * gram.trace()
        )

    def users(self) -> DataFrame:
        seen_products = per_user(
            self._pairs, "sort_array(collect_list(product_code)) AS seen_codes"
        )
        return self._users.drop("explained").join(seen_products, "user_id")

    def products(self) -> DataFrame:
        return self._products

    def _solve(
        self, key: str, fixed_factors: DataFrame, fixed_key: str, gram: np.ndarray
    ) -> DataFrame:
        shared_matrix = gram + self._regularization * np.eye(self._rank)

        def build_normal_equations(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = np.asarray(batch[key])
                strengths = np.asarray(batch["strength"])
                acc = algebra.NormalEquationAccumulator(len(shared_matrix))
                acc.add_pairs(
                    keys, to_matrix(batch["factors"]), np.arange(len(keys)), strengths
                )
                yield from acc.release()

        return self._work.store(
            lookup_join(
                self._pairs, fixed_factors, [fixed_key], "inner", self._hot[fixed_key]
            )
            .sortWithinPartitions(key)
            .mapInArrow(build_normal_equations, algebra.NORMAL_EQUATIONS_SCHEMA)
            .repartition(shuffle_partitions(fixed_factors.sparkSession), "key")
            .sortWithinPartitions("key")
            .mapInArrow(
                lambda batches: algebra.solve_normal_equations(batches, shared_matrix),
                algebra.SOLUTION_SCHEMA,
            )
            .select(
                col("key").alias(key),
                scale_to_min_magnitude("factors", _SHORTEST).alias("factors"),
                "explained",
            )
        )
