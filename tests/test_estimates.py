"""Compare approximate aggregates with exact results on exams of widely varying size."""

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, timestamp_seconds

from scorehall.analysis import estimates
from scorehall.queries import standings
from scorehall.sources.tables import RANKINGS, REFRESH_REQUESTS
from tests.builders import write_tables
from tests.comparison import assert_matches_sql, open_tables


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    rng = np.random.default_rng(3)
    rankings = [
        (size, user_id, "", "", 500.0 if user_id % 3 == 2 else total)
        for size in (1, 2, 3, 10, 99, 100, 101, 399, 401, 2500, 120_000)
        for user_id, total in enumerate(rng.normal(450, 150, size).round(2).tolist())
    ]
    rows = {
        RANKINGS: rankings,
        REFRESH_REQUESTS: [row[:2] for row in rankings[:20_000]],
    }
    return write_tables(tmp_path_factory.mktemp("large"), rows)


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_sorted_totals(data_dir):
    totals = open_tables(data_dir).sql(standings.SCORED_TOTALS_SQL).df()
    return {
        exam_id: np.sort(group.total) for exam_id, group in totals.groupby("exam_id")
    }


def test_cutoffs_are_observed_totals_within_half_a_percentile(spark, data_dir):
    totals_by_exam = read_sorted_totals(data_dir)
    cutoffs = standings.approx_score_cutoffs(spark, data_dir).collect()
    assert len(cutoffs) == len(totals_by_exam) * len(estimates.CUTOFF_PERCENTILES)
    for row in cutoffs:
        totals = totals_by_exam[row.exam_id]
        assert row.n_candidates == len(totals)
        assert row.cutoff in totals
        assert 100 * (totals < row.cutoff).mean() <= row.pct + 0.5
        assert 100 * (totals <= row.cutoff).mean() >= row.pct - 0.5


def test_estimated_ranks_are_monotonic_and_within_one_percent(spark, data_dir):
    totals_by_exam = read_sorted_totals(data_dir)
    estimated_df = standings.approx_candidate_ranks(spark, data_dir)
    requesters_sql = f"""SELECT * FROM ({standings.SCORED_TOTALS_SQL})
        SEMI JOIN refresh_requests USING (exam_id, user_id)"""
    assert_matches_sql(
        estimated_df.select("exam_id", "user_id", "total"), requesters_sql, data_dir
    )
    for exam_id, rows in (
        estimated_df.toPandas().sort_values("total").groupby("exam_id")
    ):
        n = len(totals_by_exam[exam_id])
        exact_ranks = (
            1 + n - np.searchsorted(totals_by_exam[exam_id], rows.total, side="right")
        )
        assert np.abs(rows.estimated_rank - exact_ranks).max() <= np.ceil(n / 100)
        assert (rows.n_candidates.eq(n) & rows.estimated_rank.between(1, n)).all()
        assert rows.estimated_rank.is_monotonic_decreasing


def test_approx_distinct_count_is_exact_at_low_cardinality(spark, odd_dir):
    expected_sql = """
        SELECT ['exam_day', 'exam', 'day', 'all'][grouping(exam_id, save_date) + 1] AS grain,
            exam_id, save_date, count(*) AS n_saves, count(DISTINCT user_id) AS n_candidates
        FROM (SELECT *, saved_at::DATE AS save_date FROM submissions)
        WHERE exam_id IS NOT NULL AND user_id IS NOT NULL AND saved_at IS NOT NULL
        GROUP BY CUBE (exam_id, save_date)"""
    assert_matches_sql(
        standings.approx_distinct_candidates(spark, odd_dir), expected_sql, odd_dir
    )


def test_approx_distinct_count_is_within_three_percent_at_high_cardinality(spark):
    submissions_df = spark.range(600_000).select(
        (col("id") % 200_000).alias("user_id"),
        (col("id") % 2).alias("exam_id"),
        timestamp_seconds(floor(col("id") / 100_000) * 86_400).alias("saved_at"),
    )
    exact_counts = {"exam_day": 50_000, "exam": 100_000, "day": 100_000, "all": 200_000}
    for row in estimates.count_distinct_candidates(submissions_df).collect():
        assert row.n_candidates == pytest.approx(exact_counts[row.grain], rel=0.03)
