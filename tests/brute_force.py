"""Dense, single-machine reference implementations of the numerical jobs."""

import numpy as np


def solve_factors(
    strengths: np.ndarray, fixed: np.ndarray, regularization: float
) -> np.ndarray:
    """Solve for the ALS factors of each row of a dense interaction strength matrix, given the ``fixed`` factors."""
    ridge = regularization * np.eye(fixed.shape[1])
    return np.array(
        [
            np.linalg.solve(fixed.T * np.maximum(row, 1) @ fixed + ridge, row @ fixed)
            for row in strengths
        ]
    )


def sweep(
    strengths: np.ndarray, products: np.ndarray, regularization: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run one ALS iteration and return the user factors, product factors and loss."""
    users = solve_factors(strengths, products, regularization)
    products = solve_factors(strengths.T, users, regularization)
    errors = np.maximum(strengths, 1) * ((strengths > 0) - users @ products.T) ** 2
    return (
        users,
        products,
        errors.sum() + regularization * ((users**2).sum() + (products**2).sum()),
    )


def compute_stationary_distribution(
    adjacency: np.ndarray, teleport_prob: float = 0.15
) -> np.ndarray:
    """Return the stationary distribution (PageRank) over the products of a binary user-by-product matrix."""
    transition = (adjacency / adjacency.sum(axis=0)).T @ (
        adjacency / adjacency.sum(axis=1, keepdims=True)
    )
    size = len(transition)
    return np.linalg.solve(
        np.eye(size) - (1 - teleport_prob) * transition.T,
        np.full(size, teleport_prob / size),
    )


def simulate_cache(requests: list[tuple], ttl) -> list[tuple]:
    """Replay (request_id, user_id, requested_at) tuples against a per-user TTL cache.

    Returns (request_id, is_miss, computed_at) for each request.
    """
    last_miss, outcomes = {}, []
    for request_id, user_id, requested_at in sorted(
        requests, key=lambda request: (request[2], request[0])
    ):
        is_miss = user_id not in last_miss or requested_at - last_miss[user_id] >= ttl
        if is_miss:
            last_miss[user_id] = requested_at
        outcomes.append((request_id, is_miss, last_miss[user_id]))
    return sorted(outcomes)


def area_under_curve(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    return (np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() + 1) / 2
