"""Tests for shuffle counts and per-task row limits in jobs that process sheets and answers."""

import io
import re
from contextlib import redirect_stdout
from datetime import datetime, timezone
from threading import Lock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from scorehall.operators import versions
from scorehall.operators.refresh import read_numbered_cells
from scorehall.plans import deliver, export, ingest, load, refresh, review
from scorehall.queries.catalog import discover_queries
from scorehall.sources import dense, tables
from scorehall.sources.locations import Location
from scorehall.sources.readers import ParquetSource
from tests.builders import (
    create_df,
    new_store,
    payload,
    build_worked_exam,
    write_file,
    write_tables,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows

QUERIES = discover_queries()
N_FILES = 40


def build_exam_rows():
    """Build the worked exam's rows, plus answer log rows and a refresh request per candidate."""
    requested_at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    return build_worked_exam({1: "tka"}) | {
        tables.ANSWER_LOG: [
            (n, n % 2, 1, 1, n % 3, "benar", "A", "Saintek") for n in range(9)
        ],
        tables.REFRESH_REQUESTS: [
            (1, user_id, requested_at) for user_id in range(1, 10)
        ],
    }


@pytest.fixture
def store(spark, tmp_path):
    return new_store(spark, tmp_path, build_exam_rows())


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    captured_plans = []
    lock = Lock()
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def capture_plan_on_write(df: DataFrame):
        with lock, redirect_stdout(io.StringIO()) as buffer:
            df.explain("formatted")
        captured_plans.append(buffer.getvalue())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan_on_write))
    return captured_plans


def run(spark, query_name, source):
    QUERIES[query_name].run(spark, source).write.format("noop").mode("append").save()


def count_column_shuffles(column, plans):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in exchange_inputs)


def test_refresh_on_save_shuffles_payloads_once_per_layout(spark, store, plans):
    run(spark, "stream_refresh_candidates", store.source)
    assert count_column_shuffles("payload", plans) == 2
    assert (
        count_column_shuffles("answer_id", plans)
        == count_column_shuffles("review_id", plans)
        == 0
    )


def test_skewed_answer_key_is_deduplicated_before_range_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(versions, "ANSWERS_PER_RANGE", 50)
    rows = [(n, None, 1, 1, max(n, 400)) for n in range(600)]
    partitioned_df = versions.range_partition_answers(
        create_df(spark, tables.ANSWER_LOG, rows)
    ).rows
    assert (
        partitioned_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 50
    )
    latest_df = versions.latest_answers(partitioned_df).select("answer_id")
    assert collect_sorted_rows(latest_df) == [(n,) for n in range(400, 600)]


def test_load_shuffles_payloads_only_for_partitioned_write(spark, tmp_path, plans):
    payloads = {
        n: "\n".join(["[]"] * (200 if n % 100 == 70 else 1)) for n in range(300)
    }
    records = "".join(f'{n},1,1,1,"{text}",,,,,\n' for n, text in payloads.items())
    (tmp_path / "saves.csv").write_text(
        ",".join(tables.SUBMISSIONS.columns) + "\n" + records
    )
    store = new_store(spark, tmp_path, {})
    load.load_submission_export(store, str(tmp_path / "saves.csv"))
    stored_df = store.read(tables.SUBMISSIONS).select("submission_id", "payload")
    assert collect_sorted_rows(stored_df) == list(payloads.items())
    assert count_column_shuffles("line", plans[:1]) == 0


def test_refresh_delivery_does_not_shuffle_answers(store, tmp_path, plans):
    requests = store.read(tables.REFRESH_REQUESTS)
    refresh.refresh_candidates(store, requests, store.read(tables.EXAMS))
    plans.clear()
    targets = {tables.ANSWER_LOG: Location(str(tmp_path / "site"))}
    assert deliver.deliver_candidate_refresh(store, requests, targets).count() == 3
    assert count_column_shuffles("status", plans) == 0


def test_reconciliation_deduplicates_items_without_grouping_by_item(
    spark, tmp_path, plans
):
    duplicate_payload = payload(1, "2:B:benar 1:A:benar 2:C:salah 3:A:salah 3:C:benar")
    dirty_payload = duplicate_payload.replace(
        '"no_soal": 2', '"no_soal": " 2.5"', 1
    ).replace("[", "[null, {}, ")
    submissions = [(1, 1, 1, 1, duplicate_payload), (2, 2, 1, 1, dirty_payload)]
    source = write_tables(
        tmp_path, build_exam_rows() | {tables.SUBMISSIONS: submissions}
    )
    counts = (
        QUERIES["reconcile_correct_counts"]
        .run(spark, source)
        .select("by_status", "by_key")
    )
    assert collect_sorted_rows(counts) == [(2, 2), (2, 2)]
    run(spark, "reconcile_correct_counts", source)
    assert not re.search(r"Keys \[\d+\]: \[submission_id.*item_no", plans[-1])


def test_publish_shuffles_answers_only_for_deduplication(spark, store, plans):
    run(spark, "publish_results", store.source)
    assert count_column_shuffles("status", plans) == 1


def test_snapshot_export_does_not_shuffle_answers(store, tmp_path, plans):
    review.snapshot_review_answers(store, [1])
    plans.clear()
    targets = {tables.REVIEW_ANSWERS: Location(str(tmp_path / "site"))}
    assert (
        export.export_results(store, store.read(tables.EXAMS), targets).first().n_rows
        == 6
    )
    assert count_column_shuffles("status", plans) == 0


def test_ingest_and_delivery_do_not_shuffle_answers(store, tmp_path, plans):
    exams = store.read(tables.EXAMS)
    n_inserted = ingest.ingest_answers(store, exams).first().inserted
    report = deliver.deliver_flat_answers(
        store, exams, Location(str(tmp_path / "site"))
    )
    assert report.first().n_rows == n_inserted > 0
    assert count_column_shuffles("status", plans) == 0


def test_streaming_ingest_shuffles_sheets_once_and_no_answers(spark, store, plans):
    run(spark, "stream_ingest_answers", store.source)
    assert (
        count_column_shuffles("elements", plans),
        count_column_shuffles("status", plans),
    ) == (1, 0)


def test_refresh_stores_sheets_and_answers_without_a_shuffle(store, plans):
    requests = store.read(tables.REFRESH_REQUESTS)
    exams = store.read(tables.EXAMS)
    assessment = refresh.assess_requests(store, requests, exams)
    plans.clear()
    refresh.apply_assessment(store, assessment, 2026)
    assert (
        count_column_shuffles("payload", plans)
        == count_column_shuffles("status", plans)
        == 0
    )


def test_ingest_preview_partitions_scale_with_sheet_count(
    spark, store, plans, monkeypatch
):
    monkeypatch.setattr(versions, "SHEETS_PER_RANGE", 2)
    run(spark, "batch_refresh_disagreement", store.source)
    assert re.search(r"rangepartitioning\(exam_id.*, 6\)", "".join(plans))


def test_upserted_answers_are_not_shuffled_for_partitioned_write(spark, store, plans):
    run(spark, "upsert_candidate_answers", store.source)
    assert (
        count_column_shuffles("answer_id", plans)
        == count_column_shuffles("review_id", plans)
        == 0
    )


def test_processing_shuffles_sheets_and_answers_once(spark, store, plans):
    run(spark, "process_exams", store.source)
    assert (
        count_column_shuffles("payload", plans)
        == count_column_shuffles("status", plans)
        == 1
    )


@pytest.fixture
def many_splits(tmp_path, monkeypatch):
    """Write source tables and lower the split size so no split spans multiple answer log files."""
    monkeypatch.setattr(dense, "SPLIT_BYTES", 4000)
    for user_id in range(N_FILES):
        rows = [
            (9 * user_id + n, user_id, 1, 1, n % 5, "benar", "A", "Soshum")
            for n in range(9)
        ]
        write_file(tmp_path, tables.ANSWER_LOG, rows)
    return write_tables(tmp_path, {tables.EXAMS: [(1, "tka")]})


def test_large_table_is_read_in_small_splits_without_changing_session_conf(
    spark, many_splits
):
    original_conf = spark.conf.getAll
    answers = ParquetSource(spark, many_splits).read(tables.ANSWER_LOG)
    assert answers.rdd.getNumPartitions() >= N_FILES
    assert answers.sparkSession is spark
    assert spark.conf.getAll == original_conf
    query = QUERIES["filter_to_track"]
    assert_matches_sql(query.run(spark, many_splits), query.sql, many_splits)


def test_each_task_sorts_at_most_one_split_of_answers(spark, many_splits):
    answers = ParquetSource(spark, many_splits).read(tables.ANSWER_LOG)
    latest_df = versions.latest_answers(
        answers.withColumn("task", spark_partition_id())
    )
    assert collect_sorted_rows(
        latest_df.groupBy("task").count().select("count").distinct()
    ) == [(5,)]


def test_scoring_does_not_hash_partition_by_item(spark, store, plans):
    run(spark, "upsert_candidate_rankings", store.source)
    assert not re.search(r"hashpartitioning\(.*item_no", "".join(plans))


def test_drift_partitions_scale_with_sheet_count(spark, store, plans, monkeypatch):
    monkeypatch.setattr(versions, "SHEETS_PER_RANGE", 2)
    run(spark, "answer_log_drift", store.source)
    assert re.search(r"rangepartitioning\(exam_id.*, 6\)", plans[-1])


def test_imported_tables_use_zstd_compression(store):
    source_location = Location(f"{store.source.path}/submissions.parquet")
    load.import_tables(store, {tables.SUBMISSIONS: source_location})
    (file,) = store.read(tables.SUBMISSIONS).inputFiles()
    assert file.endswith(".zstd.parquet")


def test_snapshot_partitions_scale_with_answer_count(
    spark, many_splits, plans, monkeypatch
):
    monkeypatch.setattr(versions, "ANSWERS_PER_RANGE", 50)
    query = QUERIES["snapshot_review_answers"]
    assert_matches_sql(query.run(spark, many_splits), query.sql, many_splits)
    assert re.search(r"rangepartitioning\(exam_id.*, 8\)", "".join(plans))


def test_review_document_export_shuffles_once(store, tmp_path, plans):
    assert (
        review.export_review_documents(store, [1], str(tmp_path / "documents")).count()
        == 2
    )
    assert plans[-1].count(") Exchange") == 1


@pytest.mark.parametrize("name", ["stream_refresh_candidates", "stream_ingest_answers"])
def test_streaming_queries_match_sql_with_small_splits(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(dense, "SPLIT_BYTES", 700)
    source = write_tables(tmp_path, build_exam_rows())
    query = QUERIES[name]
    assert_matches_sql(query.run(spark, source), query.sql, source)


def test_upserting_answers_shuffles_payloads_once(spark, store, plans):
    run(spark, "upsert_candidate_answers", store.source)
    assert count_column_shuffles("payload", plans) == 1


@pytest.mark.parametrize("n_users", [1, 60])
def test_sheets_are_numbered_in_order_with_bounded_partition_size(
    spark, monkeypatch, n_users
):
    monkeypatch.setattr(versions, "SHEETS_PER_RANGE", 50)
    sheet = payload(1, "1:A:benar 1:B:salah")
    submissions = [(n, n % n_users, 1, -(n % 300), sheet) for n in range(600)]
    cells = read_numbered_cells(create_df(spark, tables.SUBMISSIONS, submissions))
    cells = cells.withColumn("task", spark_partition_id()).toPandas()
    cells = cells.sort_values(["submission_id", "element_no"])
    assert list(cells.submission_id) == sorted(2 * [*range(300, 600)])
    assert cells.version_no.is_unique
    assert cells.groupby("user_id").version_no.is_monotonic_increasing.all()
    assert cells.groupby("task").submission_id.nunique().max() <= 50


def test_read_skips_anti_join_for_latest_upsert(spark, store, plans):
    for rows in ([(20, 0, 1), (21, 7, 1)], [(22, 7, 1)]):
        store.upsert(tables.ANSWER_LOG, create_df(spark, tables.ANSWER_LOG, rows))
    answers = store.read(tables.ANSWER_LOG)
    assert collect_sorted_rows(answers, "answer_id") == list(zip([1, 3, 5, 7, 20, 22]))
    answers.write.format("noop").mode("append").save()
    n_scans = plans[-1].count("ReadSchema: struct<answer_id")
    assert (n_scans, plans[-1].count("Join type: LeftAnti")) == (3, 2)


@pytest.mark.parametrize("n_users", [40, 160])
def test_latest_answers_partitions_scale_with_log_size(
    spark, tmp_path, monkeypatch, n_users
):
    monkeypatch.setattr(versions, "ANSWERS_PER_RANGE", 50)
    rows = [
        (n, n // 9 or None, 1, 1, n % 5 or None, "benar", str(n))
        for n in range(9 * n_users)
    ]
    source = write_tables(tmp_path, {tables.ANSWER_LOG: rows})
    query = QUERIES["latest_answers"]
    latest_df = query.run(spark, source)
    assert_matches_sql(latest_df, query.sql, source)
    assert (
        latest_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 50
    )


def test_snapshot_splits_oversized_sheet_across_partitions(
    spark, tmp_path, plans, monkeypatch
):
    monkeypatch.setattr(versions, "ANSWERS_PER_RANGE", 50)
    skewed_rows = [
        (n, None, 1, 1, n if n % 3 == 0 else None, "benar", str(n)) for n in range(200)
    ]
    regular_rows = [
        (n, n // 9, 1, 1, n % 5 or None, "salah", str(n)) for n in range(200, 500)
    ]
    source = write_tables(
        tmp_path,
        {tables.EXAMS: [(1, "tka")], tables.ANSWER_LOG: skewed_rows + regular_rows},
    )
    query = QUERIES["snapshot_review_answers"]
    assert_matches_sql(query.run(spark, source), query.sql, source)
    assert count_column_shuffles("status", plans) == 1
    assert re.search(r"rangepartitioning\(exam_id.*item_no.*, 11\)", "".join(plans))
