"""Tests that state lookups are pruned to the candidates in the current micro-batch."""

import random

import pytest

from scorehall import keys
from scorehall.sources import layouts
from scorehall.streaming.runner import state_table, lookup_state
from tests.builders import create_df, new_store
from tests.comparison import collect_sorted_rows

TYPES = {"exam_id": "bigint", "user_id": "bigint", "value": "string"}
STATE = state_table("state", TYPES, keys.SITTING_KEY)
N_USERS = 600_000


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Store state for one large exam, using tiny row groups to simulate a much larger table."""
    store = new_store(spark, tmp_path_factory.mktemp("state"), {})
    state_df = spark.range(N_USERS).selectExpr(
        "1 AS exam_id", "id AS user_id", "'old' AS value"
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layouts, "_SMALL_ROW_GROUPS", {"parquet.block.size": 1})
        store.upsert(STATE, state_df)
    return store


def create_keys_df(spark, user_ids):
    return create_df(spark, STATE, [(1, user_id) for user_id in user_ids]).select(
        keys.SITTING_KEY
    )


def count_scanned_rows(df):
    """Collect the DataFrame and return the total number of rows output by its Parquet scans."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
    return total


@pytest.mark.parametrize("n_users", [1, 500, 501, 1000])
def test_lookup_prunes_files_for_contiguous_user_ids(spark, store, n_users):
    matched_df = lookup_state(
        store, STATE, create_keys_df(spark, range(7000, 7000 + n_users))
    )
    assert matched_df.count() == n_users
    assert len(matched_df.inputFiles()) <= 0.1 * len(store.read(STATE).inputFiles())


def test_lookup_prunes_row_groups_for_random_user_ids(spark, store, configure):
    configure({"spark.sql.adaptive.enabled": False})
    user_ids = random.Random(1).sample(range(N_USERS), 1000)
    matched_df = lookup_state(store, STATE, create_keys_df(spark, user_ids))
    assert collect_sorted_rows(matched_df, "user_id") == [
        (user_id,) for user_id in sorted(user_ids)
    ]
    assert 1000 <= count_scanned_rows(matched_df) < 0.25 * N_USERS


def test_lookup_reflects_upserts_of_any_size_and_handles_edge_case_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layouts, "_ROWS_PER_USER_FOLDER", 4)
    user_ids = [None, 0, -1, 5, 5 + layouts.USER_BUCKETS, 9000, 2**63 - 1, -(2**63)]
    sitting_keys = [
        (exam_id, user_id) for exam_id in (None, 1, 3) for user_id in user_ids
    ]
    store, rng, expected_state = new_store(spark, tmp_path, {}), random.Random(2), {}
    for size in (20, 2, 9):
        updates = dict.fromkeys(rng.sample(sitting_keys, size), f"of {size}")
        store.upsert(
            STATE,
            create_df(spark, STATE, [(*key, value) for key, value in updates.items()]),
        )
        expected_state |= updates
    for lookup_keys in (
        sitting_keys,
        sitting_keys[:3],
        rng.sample(sitting_keys, 5),
        [],
    ):
        matched_df = lookup_state(
            store, STATE, create_df(spark, STATE, lookup_keys).select(keys.SITTING_KEY)
        )
        expected_rows = [
            (*key, expected_state[key]) for key in lookup_keys if key in expected_state
        ]
        assert collect_sorted_rows(matched_df) == collect_sorted_rows(
            create_df(spark, STATE, expected_rows)
        )
