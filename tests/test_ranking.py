"""Compare distributed ranking against a sequential reference implementation."""

import random
from bisect import bisect_left
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from scorehall.analysis.replay import replay_refresh_ranks
from scorehall.functions.numbers import stable_sum
from scorehall.operators.ranking import (
    rank_candidates,
    filter_top_ranked,
    with_ranks,
    with_shared_rank,
)
from scorehall.sources.tables import REFRESH_REQUESTS, Table
from tests.builders import create_df
from tests.comparison import collect_sorted_rows

TOTALS = Table("totals", {"exam_id": "bigint", "user_id": "bigint", "total": "double"})
EXTREME_TOTALS = [
    None,
    0.0,
    -0.0,
    5e-324,
    -5e-324,
    1.7e308,
    -1.7e308,
    1000.0,
    1000.0000000000001,
]


@pytest.fixture(scope="module")
def totals():
    """Generate totals where about a third are tied and others include near-ties and outliers."""
    rng = random.Random(1)
    samplers = [
        lambda: 500.0,
        lambda: rng.choice([rng.choice(EXTREME_TOTALS), 500 + rng.random() * 1e-9]),
        lambda: round(rng.uniform(-50, 1000), 1),
    ]
    user_ids = rng.sample(range(-(10**12), 10**12), 6000)
    return [
        (rng.choice([1, 1, 1, 2]), user_id, rng.choice(samplers)())
        for user_id in user_ids
    ]


def expected_ranks(rows):
    def sort_key(total):
        return (1, 0) if total is None else (0, -total)

    keys_by_exam = {
        exam_id: sorted(sort_key(t) for e, _, t in rows if e == exam_id)
        for exam_id in (1, 2)
    }
    return {(e, u): bisect_left(keys_by_exam[e], sort_key(t)) + 1 for e, u, t in rows}


def test_shared_ranks_match_reference(spark, totals):
    ranked = with_shared_rank(
        create_df(spark, TOTALS, totals), ["exam_id"], col("total"), "rank"
    )
    assert {(r.exam_id, r.user_id): r.rank for r in ranked.collect()} == expected_ranks(
        totals
    )


def test_unique_ranks_are_consecutive_and_follow_shared_rank_order(spark, totals):
    ranked = with_ranks(create_df(spark, TOTALS, totals), col("total")).collect()
    assert {(r.exam_id, r.user_id): r.shared_rank for r in ranked} == expected_ranks(
        totals
    )
    for exam_id in (1, 2):
        ranks = sorted(
            (r.shared_rank, r.unique_rank) for r in ranked if r.exam_id == exam_id
        )
        assert [unique_rank for _, unique_rank in ranks] == list(
            range(1, len(ranks) + 1)
        )


def test_ranks_do_not_depend_on_row_order_or_partitioning(spark, totals):
    baseline = rank_candidates(create_df(spark, TOTALS, totals))
    reordered = rank_candidates(create_df(spark, TOTALS, totals[::-1]).repartition(7))
    assert collect_sorted_rows(baseline, "user_id", "rank_no") == collect_sorted_rows(
        reordered, "user_id", "rank_no"
    )


def test_filter_top_ranked_includes_ties_at_cutoff(spark):
    rows = [(1, user_id, total) for user_id, total in enumerate([9, 9, 8, 7, 7, 7, 6])]
    top_ranked = filter_top_ranked(
        create_df(spark, TOTALS, rows), ["exam_id"], 4, "rank"
    )
    assert collect_sorted_rows(top_ranked, "user_id", "rank") == list(
        enumerate([1, 1, 3, 4, 4, 4])
    )


def test_stable_sum_is_order_independent(spark):
    rng = random.Random(2)
    points = [rng.uniform(0.5, 200) for _ in range(150)]
    rows = [
        (permutation_id, 0, value)
        for permutation_id in range(40)
        for value in rng.sample(points, len(points))
    ]
    sums = create_df(spark, TOTALS, rows).groupBy("exam_id")
    sums = sums.agg(
        stable_sum(col("total")).alias("stable"), F.sum("total").alias("plain")
    )
    assert len(set(collect_sorted_rows(sums, "plain"))) > 1
    assert list(set(collect_sorted_rows(sums, "stable"))) == [
        (pytest.approx(sum(points), rel=1e-14),)
    ]


def test_replayed_ranks_match_sequential_request_processing(spark):
    rng = random.Random(4)
    start = datetime(2026, 5, 1, tzinfo=timezone.utc)
    new_totals = {user_id: rng.randrange(300) / 2 for user_id in range(300)}
    stored_totals = [
        (1, rng.randrange(400), rng.choice([None, *range(150)])) for _ in range(500)
    ]
    request_events = [(rng.randrange(320), rng.randrange(900)) for _ in range(800)]

    current_totals, expected = [
        (user_id, total) for _, user_id, total in stored_totals if total is not None
    ], []
    for second in sorted({second for _, second in request_events}):
        user_ids = {
            user_id
            for user_id, offset in request_events
            if offset == second and user_id in new_totals
        }
        current_totals = [row for row in current_totals if row[0] not in user_ids] + [
            (u, new_totals[u]) for u in user_ids
        ]
        expected += [
            (u, second, 1 + sum(t > new_totals[u] for _, t in current_totals))
            for u in user_ids
        ]

    requests = [
        (1, user_id, start + timedelta(seconds=second))
        for user_id, second in request_events
    ]
    replayed = replay_refresh_ranks(
        create_df(spark, REFRESH_REQUESTS, requests),
        create_df(
            spark,
            TOTALS,
            [(1, user_id, total) for user_id, total in new_totals.items()],
        ),
        create_df(spark, TOTALS, stored_totals),
    ).withColumn("second", unix_seconds("requested_at") - int(start.timestamp()))
    assert collect_sorted_rows(replayed, "user_id", "second", "rank_no") == sorted(
        expected
    )
