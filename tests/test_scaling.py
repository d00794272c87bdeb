"""Test physical plan properties that only show at scale, such as skew, shuffles and pushdown."""

import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from scorehall import keys
from scorehall.operators import scope
from scorehall.operators.joins import join_hot_keys, skew_join_members, join_null_safe
from scorehall.operators.ranking import with_ranks, with_shared_rank
from scorehall.operators.refresh import read_versioned_cells
from scorehall.operators.schemes import with_scheme
from scorehall.operators.tracks import filter_to_track
from scorehall.operators.versions import latest_submissions, with_new_ids
from scorehall.queries.catalog import discover_queries
from scorehall.queries.inputs import read_table
from scorehall.sources.readers import ParquetSource
from scorehall.sources.tables import (
    ANSWER_LOG,
    CANDIDATES,
    EXAMS,
    QUESTIONS,
    RANKINGS,
    REFRESH_REQUESTS,
    SUBMISSIONS,
    Table,
)
from tests.builders import create_df, new_store, payload, write_tables
from tests.comparison import collect_sorted_rows

QUERIES = discover_queries()
N_ROWS = 300_000
N_EXAMS = 100_001


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_rows(spark, configure):
    """Return one exam's scores, a third of them tied, with AQE thresholds lowered to kilobytes."""
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    return spark.range(0, N_ROWS, numPartitions=16).selectExpr(
        "id DIV 1000000 AS exam_id",
        "id AS user_id",
        "IF(id % 3 = 0, 500D, id % 9973 / 10D) AS total",
    )


def largest_task_share(df):
    partition_stats = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [size for _, size, _ in partition_stats.collect()]
    return max(sizes) / sum(sizes)


def test_ranking_avoids_skew_from_large_exams_and_ties(hot_rows):
    assert largest_task_share(with_ranks(hot_rows, col("total"))) < 0.1
    assert (
        largest_task_share(
            with_shared_rank(hot_rows, ["exam_id"], col("total"), "rank")
        )
        < 0.1
    )


@pytest.mark.parametrize("join", [join_hot_keys, join_null_safe])
def test_skew_join_splits_hot_key_unlike_plain_join(hot_rows, join):
    counts = hot_rows.groupBy(col("total").cast("int").alias("key")).count()
    df = hot_rows.withColumn("key", col("total").cast("int"))
    assert largest_task_share(df.join(counts, "key")) > 0.3
    assert largest_task_share(join(df, counts, ["key"], "inner")) < 0.1


def test_large_group_self_join_is_distributed_across_tasks(hot_rows):
    group = hot_rows.where("user_id < 2000").select("exam_id", "user_id")
    pairs = skew_join_members(
        group, group.withColumnRenamed("user_id", "partner"), ["exam_id"]
    )
    assert pairs.count() == 2000**2
    assert largest_task_share(pairs) < 0.2


def test_track_filter_avoids_skew_from_hot_user_id(hot_rows):
    answers = hot_rows.selectExpr(
        "exam_id",
        "xxhash64(user_id) AS answer_id",
        "IF(user_id % 3 = 0, -1, user_id DIV 30) AS user_id",
        "IF(user_id % 2 = 0, 'Saintek', 'Soshum') AS track",
    )
    track_answers = filter_to_track(answers)
    assert collect_sorted_rows(track_answers.groupBy("track").count()) == [
        ("Soshum", N_ROWS // 2)
    ]
    assert largest_task_share(track_answers) < 0.15


def test_large_exam_is_written_by_many_tasks(spark, tmp_path, hot_rows):
    table = Table("totals", dict(hot_rows.dtypes), by_exam=True)
    store = new_store(spark, tmp_path, {})
    store.replace_all(table, hot_rows)
    assert len(store.read(table).inputFiles()) >= 8
    assert store.read(table).count() == N_ROWS


@pytest.mark.parametrize(
    "name", ["latest_submissions", "latest_answers", "score_incremental"]
)
def test_superseded_versions_are_dropped_before_shuffle(spark, odd_dir, plan_of, name):
    assert "row_number(), 1, Partial" in plan_of(QUERIES[name].run(spark, odd_dir))


@pytest.mark.parametrize(
    "name",
    [
        "explode_answers",
        "explode_candidate_answers",
        "invalid_payloads",
        "score_incremental",
        "reconcile_correct_counts",
        "answer_log_drift",
        "sitting_completion",
    ],
)
def test_payloads_are_parsed_once_without_python_udfs(spark, odd_dir, plan_of, name):
    plan = plan_of(QUERIES[name].run(spark, odd_dir))
    assert plan.count('[{"seal":"') == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["score_civil_service", "stale_refreshes", "orphan_audit"]
)
def test_unused_payload_column_is_pruned(spark, odd_dir, plan_of, name):
    assert "payload" not in plan_of(QUERIES[name].run(spark, odd_dir))


@pytest.mark.parametrize(
    "name", ["score_tka", "score_um_ugm", "score_simak_ui", "payload_stats"]
)
def test_exam_filter_is_pushed_down_to_versioned_table_scan(
    spark, odd_dir, plan_of, name
):
    scan_pattern = r"PushedFilters: (.*)\nReadSchema: struct<(?:answer|submission)_id"
    (pushed_filters,) = re.findall(
        scan_pattern, plan_of(QUERIES[name].run(spark, odd_dir))
    )
    assert re.search(r"(In|EqualTo)\(exam_id,", pushed_filters)


def test_exam_filter_is_pushed_down_for_large_request_sets(spark, odd_dir, plan_of):
    requests = create_df(
        spark, REFRESH_REQUESTS, [(1, user_id) for user_id in range(1, 2000)]
    )
    submissions = read_table(spark, odd_dir, SUBMISSIONS)
    requested = scope.filter_by_requests(submissions, requests)
    assert "EqualTo(exam_id,1)" in plan_of(requested)
    expected = submissions.where("exam_id = 1 AND user_id BETWEEN 1 AND 1999")
    assert collect_sorted_rows(requested) == collect_sorted_rows(expected)


def test_new_ids_are_unique_and_ordered_with_bounded_gaps(hot_rows):
    df = hot_rows.withColumn("key", col("user_id") % 10_000)
    numbered = with_new_ids(df, "new_id", 70, ["key"], ["user_id"]).toPandas()
    assert numbered.new_id.is_unique
    assert numbered.new_id.between(71, 2 * N_ROWS).all()
    assert (
        numbered.sort_values("user_id")
        .groupby("key")
        .new_id.is_monotonic_increasing.all()
    )


def test_assigning_ids_to_latest_versions_adds_no_shuffle(spark, odd_dir, plan_of):
    latest = QUERIES["latest_answers"].run(spark, odd_dir)
    assert (
        plan_of(with_new_ids(latest, "review_id", 0, keys.ANSWER_KEY_COLUMNS)).count(
            ") Exchange"
        )
        == 1
    )


def test_exam_and_single_candidate_filters_are_pushed_down(spark, odd_dir, plan_of):
    assert "In(exam_id, [1,2])" in plan_of(
        ParquetSource(spark, odd_dir).read(ANSWER_LOG, [1, 2])
    )
    request = create_df(spark, REFRESH_REQUESTS, [(1, 9)])
    plan = plan_of(
        scope.filter_by_requests(read_table(spark, odd_dir, SUBMISSIONS), request)
    )
    assert "EqualTo(user_id,9)" in plan
    assert "EqualTo(exam_id,1)" in plan


def test_materializing_exams_of_unknown_size_avoids_answer_shuffle(
    spark, plan_of, monkeypatch
):
    exams, exam_ids = scope.materialize_exams(
        spark.createDataFrame([(3, None)], EXAMS.schema)
    )
    answers = spark.range(10**12).withColumnRenamed("id", "exam_id")
    assert list(exam_ids) == [3]
    assert "Exchange" not in plan_of(with_scheme(answers, exams))
    monkeypatch.setattr(scope, "MAX_LISTED_IDS", 0)
    assert "BroadcastHashJoin" in plan_of(with_scheme(answers, exams))


def test_read_versioned_cells_avoids_skew_from_hot_user_id(hot_rows):
    submissions = hot_rows.where("user_id < 30000").selectExpr(
        "exam_id",
        "user_id AS submission_id",
        "user_id AS subject_id",
        "IF(user_id % 3 = 0, -1, user_id DIV 9) AS user_id",
        "'' AS track",
        "IF(user_id % 2 = 0, '[]', to_json(array(struct(user_id AS id_mapel, 1 AS no_soal))))"
        " AS payload",
    )
    assert (
        largest_task_share(read_versioned_cells(latest_submissions(submissions))) < 0.1
    )


@pytest.fixture(scope="module")
def many_exams_dir(tmp_path_factory):
    """Write tables for N_EXAMS exams, each with one correct answer from one of 1,000 candidates."""
    exam_ids = range(1, N_EXAMS + 1)
    saved_at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    payload_json = payload(1, "1:A:benar")
    rows_by_table = {
        EXAMS: [(n, "tka") for n in exam_ids],
        QUESTIONS: [(n, 1, 1) for n in exam_ids],
        CANDIDATES: [(n,) for n in range(1000)],
        SUBMISSIONS: [
            (n, n % 1000, n, 1, payload_json, "", 0, 0, 1, saved_at) for n in exam_ids
        ],
        ANSWER_LOG: [(n, n % 1000, n, 1, 1, "benar") for n in exam_ids],
        RANKINGS: [(n, n % 1000, "", "", 5.0) for n in exam_ids],
    }
    return write_tables(tmp_path_factory.mktemp("many_exams"), rows_by_table)


@pytest.mark.parametrize(
    ("name", "counted"),
    [
        ("score_tka", "total / 5"),
        ("season_ratings", "n_exams"),
        ("publish_results", "total / 5"),
        ("stream_ingest_answers", "item_no"),
        ("stream_sitting_sessions", "n_subjects"),
    ],
)
def test_results_are_complete_with_many_exams(spark, many_exams_dir, name, counted):
    result = QUERIES[name].run(spark, many_exams_dir)
    assert result.selectExpr(f"sum({counted})").first()[0] == N_EXAMS


def test_large_exam_scope_pushes_down_range_filter(spark, odd_dir, plan_of):
    source = ParquetSource(spark, odd_dir)
    df = source.read(ANSWER_LOG, range(2, 2000, 2))
    assert "LessThanOrEqual(exam_id,1998)" in plan_of(df)
    expected = source.read(ANSWER_LOG).where(
        "exam_id BETWEEN 2 AND 1998 AND exam_id % 2 = 0"
    )
    assert collect_sorted_rows(df) == collect_sorted_rows(expected) != []
