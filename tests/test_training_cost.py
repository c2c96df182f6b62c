"""Training keeps per-task memory and data transfer bounded without changing its results."""

import tracemalloc
from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.functions.arrays import from_matrix
from shelfrank.operators import factorization
from shelfrank.session import configured
from shelfrank.training import experiments, queries
from shelfrank.training.als import AlsParams, fit
from shelfrank.training.interactions import pair_strengths, with_holdout
from shelfrank.training.matrix import InteractionMatrix
from shelfrank.training.model import Model
from shelfrank.training.run import _build_full_model
from tests import brute_force
from tests.helpers import collect_sorted, table

RANK = 64
FAST_ALS_PARAMS = AlsParams(factors=3, iterations=1)
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_user_solver(catalog_size: int):
    vectors = np.random.default_rng(0).normal(size=(catalog_size, RANK))
    return factorization._UserSolver(
        SimpleNamespace(value=(np.arange(catalog_size), vectors)), 0.1
    )


def make_interaction_batches(
    n_batches: int, batch_size: int, n_products: int
) -> list[pa.RecordBatch]:
    """Build batches where each user has the first ``n_products`` products: product 0 at strength 2, the rest at 1."""
    codes = np.tile(np.arange(n_products), (batch_size, 1))
    columns = {
        "seen_codes": from_matrix(codes),
        "strengths": from_matrix(1.0 + (codes == 0)),
    }
    return [
        pa.record_batch({"user_id": i * batch_size + np.arange(batch_size), **columns})
        for i in range(n_batches)
    ]


def measure_peak_bytes(batches) -> int:
    """Return the peak memory, in bytes, allocated while producing the batches."""
    tracemalloc.start()
    try:
        assert sum(batch.num_rows for batch in batches)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def init_factorization(spark, strengths, product_factors, **options):
    rows = [
        (int(user), int(code), int(strengths[user, code]))
        for user, code in np.argwhere(strengths)
    ]
    pairs_df = table(
        spark, "user_id bigint, product_code bigint, strength bigint", rows
    )
    initial_factors_df = table(
        spark,
        "product_code bigint, factors array<double>",
        enumerate(product_factors.tolist()),
    )
    return factorization.start_factorization(
        pairs_df, initial_factors_df, 0.1, **options
    )


def visits(spark):
    """Build events for twelve users who each interact with five of nine products, one per day."""
    rows = [
        (user, (user + 2 * day) % 9, datetime(2024, 1, day))
        for user in range(12)
        for day in range(1, 6)
    ]
    return table(
        spark, "user_id bigint, product_id bigint, event_timestamp timestamp_ntz", rows
    )


def count_python_operators(df, capsys) -> int:
    """Count the MapInArrow operators in the physical plan. Each needs its own Python worker."""
    df.explain()
    return capsys.readouterr().out.count("MapInArrow")


def test_sweep_memory_does_not_grow_with_user_count():
    small_peak, large_peak = (
        measure_peak_bytes(
            make_user_solver(5).evidence(make_interaction_batches(n, 10_000, 3), 1, 1)
        )
        for n in (6, 24)
    )
    assert large_peak < 1.2 * small_peak


def test_batch_of_long_user_histories_is_split_into_blocks():
    small_peak, large_peak = (
        measure_peak_bytes(
            make_user_solver(400).evidence(make_interaction_batches(1, n, 400), 1, 1)
        )
        for n in (2_000, 8_000)
    )
    assert large_peak < 1.2 * small_peak


def test_memory_to_read_user_factors_does_not_grow_with_user_count():
    small_peak, large_peak = (
        measure_peak_bytes(
            make_user_solver(5).users(make_interaction_batches(n, 10_000, 3))
        )
        for n in (6, 24)
    )
    assert large_peak < 1.2 * small_peak


@pytest.mark.parametrize("at_once", [1, 4])
def test_sweep_task_count_is_limited_to_its_share_of_cores(spark, at_once, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    call_count = spark.sparkContext.accumulator(0)
    original_evidence = factorization._UserSolver.evidence

    def spy_evidence(*args):
        call_count.add(1)
        return original_evidence(*args)

    monkeypatch.setattr(factorization._UserSolver, "evidence", spy_evidence)
    monkeypatch.setattr(factorization, "MAX_PAIRS_PER_TASK", 20)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        init_factorization(
            spark, np.full((30 * cores, 2), 2), np.eye(2), at_once=at_once
        ).sweep()
    assert call_count.value == min(cores, 1 + cores // at_once)


@pytest.mark.parametrize("held", [0, 100, 10_000])
def test_flushing_partial_aggregates_early_gives_same_factors(spark, held, monkeypatch):
    monkeypatch.setattr(factorization, "MAX_HELD_EVIDENCE", held)
    monkeypatch.setattr(factorization, "MAX_PAIRS_PER_BLOCK", 10)
    rng = np.random.default_rng(1)
    strengths = rng.integers(1, 4, (60, 12)) * (rng.random((60, 12)) < 0.3)
    product_factors = rng.normal(size=(12, 5))
    strengths[0], strengths[:, 0] = 500, 2
    als = init_factorization(spark, strengths, product_factors)
    for _ in range(2):
        _, product_factors, loss = brute_force.sweep(strengths, product_factors, 0.1)
        assert als.sweep() == pytest.approx(loss, rel=1e-9)
    assert np.array(
        [vector for _, vector in collect_sorted(als.products())]
    ) == pytest.approx(product_factors, abs=1e-9)


def test_task_sends_six_bytes_per_unique_gram_entry_regardless_of_user_count():
    output = pa.Table.from_batches(
        make_user_solver(1).evidence(make_interaction_batches(30, 10_000, 1), 1, 1)
    ).drop_null()
    assert output.num_rows == 1
    assert output.nbytes < 6 * RANK * (RANK + 1) / 2 + 8 * RANK + 64


def test_user_factors_are_downcast_before_join_without_changing_stored_values(
    spark, tmp_path
):
    matrix = InteractionMatrix(spark, str(tmp_path))
    matrix.write(
        table(
            spark,
            "user_id bigint, product_id bigint, strength bigint",
            [(n, 7, 1) for n in range(3)],
        )
    )
    users_df = table(
        spark,
        "user_id bigint, factors array<double>",
        [(0, [0.1, -1 / 3]), (1, [3e-90, -1e-90])],
    )
    fitted = Model(
        users_df,
        table(spark, "product_id bigint, factors array<double>", [(7, [1.0, 2.0])]),
    )
    full_model = _build_full_model(fitted, matrix, 2)
    assert dict(full_model.users.dtypes)["factors"] == "array<float>"
    assert collect_sorted(full_model.narrowed().users, "user_id", "factors") == [
        *collect_sorted(fitted.narrowed().users),
        (2, [0, 0]),
    ]


def test_sweep_keeps_single_copy_of_block_factors_in_memory():
    block_bytes = 8 * RANK * factorization.MAX_USERS_PER_BLOCK
    assert (
        measure_peak_bytes(
            make_user_solver(5).evidence(make_interaction_batches(6, 10_000, 3), 1, 1)
        )
        < 2 * block_bytes
    )


@pytest.mark.parametrize("batches, users", [(1, 36), (4, 9), (36, 1)])
@pytest.mark.parametrize(
    "size, expected", [(2, [10, 10, 10, 6]), (4, [8, 8, 8, 8, 4]), (31, [1] * 36)]
)
def test_block_ends_with_row_that_reaches_size_limit(
    batches, users, size, expected, monkeypatch
):
    monkeypatch.setattr(factorization, "MAX_USERS_PER_BLOCK", 10)
    monkeypatch.setattr(factorization, "MAX_PAIRS_PER_BLOCK", 30)
    blocks = list(
        factorization._rebatch_into_blocks(
            make_interaction_batches(batches, users, size)
        )
    )
    assert [block.num_rows for block in blocks] == expected
    assert pa.concat_tables(blocks) == pa.Table.from_batches(
        make_interaction_batches(1, 36, size)
    )


def test_task_emits_partial_aggregates_in_small_batches():
    (batch,) = make_interaction_batches(1, 40, 600)
    high_strength_batch = batch.set_column(
        2, "strengths", from_matrix(np.full((40, 600), 2.0))
    )
    output_batches = list(make_user_solver(600).evidence([high_strength_batch], 1, 1))
    assert sum(batch.num_rows for batch in output_batches) == 601
    assert max(batch.nbytes for batch in output_batches) < 1 << 20


def test_holdout_metrics_use_one_python_worker_per_task(spark, capsys):
    assert (
        count_python_operators(
            experiments.compute_holdout_metrics(visits(spark), FAST_ALS_PARAMS), capsys
        )
        == 1
    )


@pytest.fixture
def no_batch_size(spark):
    with configured(spark, {ARROW_BATCH_BYTES_KEY: "64m"}):
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
        yield


def test_sweep_sends_small_arrow_batches_to_python(spark, no_batch_size, monkeypatch):
    total_bytes = spark.sparkContext.accumulator(0)
    oversized_count = spark.sparkContext.accumulator(0)
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def record_batch_size(batch):
        total_bytes.add(batch.nbytes)
        oversized_count.add(int(batch.nbytes > 2 << 20))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    init_factorization(
        spark, np.full((33, 300), 2), np.random.default_rng(2).normal(size=(300, RANK))
    ).sweep()
    assert total_bytes.value > 3 << 20
    assert oversized_count.value == 0
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


def test_sweep_preserves_session_arrow_batch_size(spark):
    with configured(spark, {ARROW_BATCH_BYTES_KEY: "5m"}):
        init_factorization(spark, np.full((3, 2), 2), np.eye(2)).sweep()
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "5m"


def test_holdout_recommendations_use_one_python_worker_per_task_and_match_fitted_model(
    spark, capsys
):
    recommendations_df = experiments.build_holdout_recommendations(
        visits(spark), FAST_ALS_PARAMS
    )
    assert count_python_operators(recommendations_df, capsys) == 1
    fitted = fit(
        with_holdout(pair_strengths(visits(spark))).filter("NOT is_held_out"),
        FAST_ALS_PARAMS,
    )
    assert np.array(collect_sorted(recommendations_df.drop("is_hit"))) == pytest.approx(
        np.array(collect_sorted(fitted.recommend())), abs=1e-12
    )


def test_backtest_recommendations_use_one_python_worker_per_task(spark, capsys):
    assert (
        count_python_operators(
            experiments.run_time_backtest(
                visits(spark), datetime(2024, 1, 4), FAST_ALS_PARAMS
            ),
            capsys,
        )
        == 1
    )


def test_fold_in_recommendations_use_one_python_worker_per_task(
    spark, odd_shop, capsys
):
    assert count_python_operators(queries.als_fold_in(spark, odd_shop), capsys) == 1
