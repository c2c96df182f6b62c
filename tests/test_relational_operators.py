"""Check that skew-aware operators match naive reference implementations, with and without hot-key splitting."""

import random
from datetime import timedelta

import pytest

from shelfrank.operators.append_new import append_new_rows
from shelfrank.operators.as_of import as_of_join
from shelfrank.operators.checks import DataError, collect_if_small, require_unique
from shelfrank.operators.ranking import add_row_numbers
from shelfrank.operators.skew import HotKeys, find_hot_keys, lookup_join
from shelfrank.session import configured
from shelfrank.sources.tables import CommitMarker, Table
from tests.helpers import at, sort_rows, collect_sorted, table

START = at("2024-03-31 01:50")
STATIC_SHUFFLE_CONFIG = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

parametrize_skew_handling = pytest.mark.parametrize(
    "hot", [None, HotKeys(("user",), ())], ids=["split", "whole"]
)


def generate_timeline(
    seed: int, count: int, users: list, span_seconds: int
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            n,
            rng.choice(users),
            START + timedelta(seconds=5 * rng.randrange(span_seconds // 5)),
        )
        for n in range(count)
    ]


def make_skewed_df(spark, interval_seconds=1):
    """Build a DataFrame in which 90% of the rows belong to user 0."""
    time_expr = (
        f"TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL {interval_seconds} SECOND AS time"
    )
    return spark.range(100_000).selectExpr(
        "id", "IF(id % 10 = 0, id, 0) AS user", time_expr
    )


@parametrize_skew_handling
@pytest.mark.parametrize("slices", [None, 200])
def test_as_of_join_matches_latest_row_within_tolerance(
    spark, eager_splitting, hot, slices
):
    users = [1, 1, 1, 1, 2, 3, None]
    tolerance = timedelta(minutes=3)
    left_rows = [*generate_timeline(1, 300, users, 3600), (300, 1, None)]
    right_rows = [
        *generate_timeline(2, 60, users, 3600),
        (60, 1, None),
        (61, 1, START),
        (62, 1, START),
    ]

    def find_expected_match(user, time):
        candidates = [
            (t, n)
            for n, u, t in right_rows
            if user and time and t and u == user and time - tolerance <= t <= time
        ]
        return max(candidates, default=(None, None))[1]

    joined_df = as_of_join(
        table(spark, "id bigint, user bigint, time timestamp_ntz", left_rows),
        table(spark, "offer bigint, user bigint, since timestamp_ntz", right_rows),
        ["user"],
        "time",
        "since",
        tolerance,
        hot=hot,
        hot_slices=slices,
    )
    assert collect_sorted(joined_df, "id", "offer") == [
        (n, find_expected_match(user, time)) for n, user, time in left_rows
    ]


def test_find_hot_keys_detects_only_skewed_keys(spark):
    df = make_skewed_df(spark)
    assert collect_sorted(
        df.filter(find_hot_keys(["user"], df).condition).select("user").distinct()
    ) == [(0,)]
    assert not find_hot_keys(["id"], df)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, eager_splitting, how):
    df = table(
        spark,
        "user bigint, id bigint",
        [(user, n) for n, user in enumerate([1] * 40 + [None] * 30 + [2, 3])],
    )
    lookup_df = table(
        spark, "user int, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert collect_sorted(lookup_join(df, lookup_df, ["user"], how)) == collect_sorted(
        df.join(lookup_df, "user", how)
    )


def test_rows_are_numbered_across_partitions(spark):
    ids = random.Random(4).sample(range(-(2**40), 2**40), 500)
    with configured(spark, STATIC_SHUFFLE_CONFIG):
        numbered_df, count = add_row_numbers(
            table(spark, "id bigint", zip(ids)), ["id"], "number", first=1
        )
    assert count == 500
    assert collect_sorted(numbered_df, "number", "id") == list(
        enumerate(sorted(ids), start=1)
    )


def test_append_new_rows_keeps_first_row_per_key(spark, tmp_path):
    target_table = Table(spark, str(tmp_path))
    for batch_id, keys in enumerate([[1, 5], [], [5, 9], [20], [0, 1, 20]]):
        batch_df = table(
            spark, "key bigint, load int", [(key, batch_id) for key in keys]
        )
        append_new_rows(target_table, batch_df, "key", CommitMarker("load", batch_id))
    assert collect_sorted(target_table.read()) == sort_rows(
        [(1, 0), (5, 0), (9, 2), (20, 3), (0, 4)]
    )


def test_uniqueness_and_collect_limit_checks(spark):
    require_unique(table(spark, "id int", [(1,), (None,), (None,)]), "id", "the ids")
    with pytest.raises(DataError, match="id is not unique in the ids, for example: 7"):
        require_unique(table(spark, "id int", [(7,), (7,)]), "id", "the ids")
    assert collect_if_small(spark.range(3), 3).num_rows == 3
    assert collect_if_small(spark.range(4), 3) is None
