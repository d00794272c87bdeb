"""Maintain the answer and sheet snapshots that candidates review after an exam."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from scorehall import keys
from scorehall.concurrency import run_concurrently
from scorehall.operators.scope import ExamIds, ExamScope
from scorehall.operators.versions import (
    range_partition_answers,
    latest_answers,
    latest_submissions,
    range_partition_sheets,
    filter_known_questions,
    rebase_ids,
    with_new_ids,
)
from scorehall.sources.delivery import Destination
from scorehall.sources.locations import Location
from scorehall.sources.readers import Source
from scorehall.sources.scratch import job_scratch, materialize
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import (
    ANSWER_LOG,
    QUESTIONS,
    REVIEW_ANSWERS,
    REVIEW_SUBMISSIONS,
    SUBJECTS,
    SUBMISSIONS,
    Table,
)

REVIEW_DOCUMENTS = Table(
    "review_documents",
    {
        "exam_id": "bigint",
        "user_id": "bigint",
        "subject_id": "bigint",
        "subject_name": "string",
        "entries": "array<struct<item_no:int,answer_key:string,answer:string,status:string>>",
    },
)


def snapshot_review_answers(store: ResultStore, exam_ids: ExamIds) -> None:
    """Replace the exams' review answers with each candidate's latest answers."""
    with store.transaction():
        partitioned = range_partition_answers(store.read(ANSWER_LOG, exam_ids))
        latest = latest_answers(partitioned)
        n_partitions = partitioned.n_partitions
        id_offset = store.reserve_ids(REVIEW_ANSWERS)
        snapshot = with_new_ids(
            latest,
            "review_id",
            id_offset,
            keys.ANSWER_KEY_COLUMNS,
            n_partitions=n_partitions,
        )
        store.replace_exams(REVIEW_ANSWERS, snapshot, exam_ids, grouped=True)


def snapshot_review_submissions(store: ResultStore, exam_ids: ExamIds) -> None:
    """Replace the exams' review sheets with each candidate's latest sheets, valid or not."""
    latest = latest_submissions(
        range_partition_sheets(store.read(SUBMISSIONS, exam_ids)).rows
    )
    store.replace_exams(REVIEW_SUBMISSIONS, latest, exam_ids, grouped=True)


def snapshot_reviews(store: ResultStore, exam_ids: ExamIds) -> None:
    """Atomically replace the exams' rows in both review tables."""
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: snapshot_review_answers(store, exam_ids),
            lambda: snapshot_review_submissions(store, exam_ids),
        )


def append_review_answers(store: ResultStore, exam_ids: ExamIds) -> None:
    """Append every stored version of the exams' answers. Not idempotent: reruns add duplicates.

    Review ids are the answer ids rebased above all existing ids, which preserves version order.
    """
    with store.transaction():
        answers = store.read(ANSWER_LOG, exam_ids).withColumnRenamed(
            "answer_id", "review_id"
        )
        rebased_answers = rebase_ids(
            answers, "review_id", store.reserve_ids(REVIEW_ANSWERS)
        )
        store.append(REVIEW_ANSWERS, rebased_answers)


def delete_review_answers(store: ResultStore, exam_ids: ExamIds) -> None:
    """Delete the exams' review answers, leaving their review sheets unchanged."""
    store.delete_exams(REVIEW_ANSWERS, exam_ids)


def export_review_documents(
    tables: Source, exam_ids: ExamIds, output_dir: str
) -> DataFrame:
    """Export one JSON document per candidate and subject with their answers and the answer keys.

    Each exam is always written to the `<output_dir>/exam_id=<id>` partition, overwriting any
    previous export. Returns the documents read back from that location.
    """
    exams = ExamScope.of(exam_ids)
    target = Destination(tables.spark, REVIEW_DOCUMENTS, Location(output_dir, "json"))
    with job_scratch(tables.spark):
        questions = tables.read(QUESTIONS, exams)
        matched_answers = filter_known_questions(
            tables.read(ANSWER_LOG, exams), questions
        )
        answers = latest_answers(range_partition_answers(matched_answers))
        papers = materialize(_build_papers(questions, tables.read(SUBJECTS)))
        target.replace_exams(_build_documents(answers, papers), exams, grouped=True)
    return exams.keep(target.read())


def _build_papers(questions: DataFrame, subjects: DataFrame) -> DataFrame:
    sorted_items = sort_array(collect_list(struct("item_no", "answer_key"))).alias(
        "paper"
    )
    return (
        questions.groupBy(keys.SUBJECT_KEY)
        .agg(sorted_items)
        .join(subjects, "subject_id", "left")
    )


def _build_documents(answers: DataFrame, papers: DataFrame) -> DataFrame:
    """Attach answers to each paper's questions. A candidate's group has at most one per item."""
    response_entry = struct("item_no", struct("answer", "status"))
    responses_by_item = map_from_entries(collect_list(response_entry)).alias("replies")

    def build_entry(question):
        response = try_element_at("replies", question["item_no"])
        return question.withField("answer", response["answer"]).withField(
            "status", response["status"]
        )

    sheets = answers.groupBy(keys.SHEET_KEY).agg(responses_by_item)
    return sheets.join(papers, keys.SUBJECT_KEY).withColumn(
        "entries", transform("paper", build_entry)
    )
