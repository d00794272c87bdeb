"""Test per-job result delivery to a destination that has its own columns, edits and new rows."""

import itertools
import json
import uuid
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import lit

from scorehall.plans import deliver, ingest, process, refresh
from scorehall.sources import swaps
from scorehall.sources.delivery import Destination
from scorehall.sources.files import Folder
from scorehall.sources.locations import CATALOG, Location
from scorehall.sources.tables import (
    ANSWER_LOG,
    CANDIDATES,
    EXAMS,
    QUESTIONS,
    RANKINGS,
    REFRESH_REQUESTS,
    RESULT_TABLES,
    REVIEW_ANSWERS,
    REVIEW_SUBMISSIONS,
    SUBJECTS,
    SUBMISSIONS,
)
from scorehall.streaming.results import refresh_on_save
from tests.builders import create_df, new_store, payload, write_tables
from tests.comparison import collect_sorted_rows

COLUMN_MAPPING = {
    "exam_id": "test",
    "answer_id": "id",
    "review_id": "id",
    "weight": "points.given",
}
# Each config is (format, whether the table is partitioned by exam).
DESTINATION_CONFIGS = list(itertools.product(["parquet", CATALOG], [True, False]))
parametrize_destinations = pytest.mark.parametrize(
    "place", DESTINATION_CONFIGS, ids=str
)


class DestinationFixture:
    """A synthetic destination table with an extra `exam_id` column whose name collides with ours."""

    def __init__(self, spark, folder, table, rows, config=("parquet", True)):
        self.spark = spark
        self.table = table
        self.folder = f"{folder}/site/{table.name}"
        table_format, by_exam = config
        path = f"site_{uuid.uuid4().hex}" if table_format == CATALOG else self.folder
        self.location = Location(
            path,
            table_format,
            {c: COLUMN_MAPPING[c] for c in table.columns if c in COLUMN_MAPPING},
        )
        self.layout = ["test"] if by_exam else []
        self.gain(rows)

    def gain(self, rows):
        renamed_df = self.location.renamed(
            self.table, create_df(self.spark, self.table, rows)
        )
        writer = (
            renamed_df.withColumn("exam_id", lit("own"))
            .coalesce(1)
            .write.mode("append")
        )
        if self.location.format == CATALOG:
            writer.saveAsTable(
                self.location.path, partitionBy=self.layout, path=self.folder
            )
        else:
            writer.save(self.folder, self.location.format, partitionBy=self.layout)

    def rows(self, columns):
        """Read the files with DuckDB as an external consumer would, with the extra column last."""
        select_clause = f"SELECT {columns}, exam_id FROM"
        file_rows = duckdb.sql(
            f"{select_clause} '{self.folder}/**/*.parquet' ORDER BY ALL NULLS FIRST"
        )
        if self.location.format == CATALOG:
            catalog_df = self.spark.sql(
                f"{select_clause} {self.location.path}".replace('"', "`")
            )
            assert collect_sorted_rows(catalog_df) == file_rows.fetchall()
        return file_rows.fetchall()


def kill_at_rename(patch, n_renames):
    """Simulate a crash: allow `n_renames` serial renames, then fail the rest, including rollback."""
    original_move = Folder.move
    rename_counter = itertools.count()

    def move_or_interrupt(folder, name, new_name):
        if folder.exists(name) and next(rename_counter) >= n_renames:
            raise InterruptedError
        original_move(folder, name, new_name)

    patch.setattr(swaps, "_CONCURRENT_RENAMES", 1)
    patch.setattr(Folder, "move", move_or_interrupt)


@parametrize_destinations
def test_updates_only_weights_of_reweighted_exams(spark, tmp_path, place):
    source_rows = [
        (1, 1, 1, "A", 3.0),
        (1, 1, 2, "B"),
        (2, 1, 1, "A", 4.0),
        (3, 1, 1, "A"),
    ]
    store = new_store(
        spark, tmp_path, {EXAMS: [(1,), (2,), (4,)], QUESTIONS: source_rows}
    )
    process.update_question_weights(store, store.read(EXAMS))
    edited_rows = [
        (1, 1, 1, "E", 3.0),
        (1, 1, 9, "C", -1.0),
        (2, 1, 1, "A", 0.0),
        (3, 1, 1),
        (None,),
    ]
    destination = DestinationFixture(spark, tmp_path, QUESTIONS, edited_rows, place)
    for _ in range(2):
        report = deliver.deliver_question_weights(
            store, store.read(EXAMS), destination.location
        )
        assert collect_sorted_rows(report) == [(1, 2, 1, 1), (2, 1, 0, 0), (4, 0, 0, 0)]
        assert destination.rows('test, item_no, answer_key, "points.given"') == [
            (None, None, None, None, "own"),
            (1, 1, "E", 4.875, "own"),
            (1, 9, "C", -1.0, "own"),
            (2, 1, "A", 0.0, "own"),
            (3, 1, None, None, "own"),
        ]


def test_manual_weight_set_after_run_is_not_overwritten(spark, tmp_path):
    store = new_store(
        spark, tmp_path, {EXAMS: [(1,)], QUESTIONS: [(1, 1, 1), (1, 1, 2)]}
    )
    process.update_question_weights(store, store.read(EXAMS))
    edited_rows = [(1, 1, 1), (1, 1, 2, None, 7.0)]
    store.source.path = write_tables(
        tmp_path / "edited", {EXAMS: [(1,)], QUESTIONS: edited_rows}
    )
    destination = DestinationFixture(spark, tmp_path, QUESTIONS, edited_rows)
    deliver.deliver_question_weights(store, store.read(EXAMS), destination.location)
    assert destination.rows('"points.given"') == [(4.875, "own"), (7.0, "own")]


def test_update_preserves_merged_parquet_schema(spark, tmp_path):
    folder = str(tmp_path / "site")
    common_columns = "1.5F AS weight, 1S AS exam_id, 1 AS subject_id, 'A' AS answer_key, map(1, 2) AS hints"
    spark.sql(f"SELECT {common_columns}, 1L AS item_no").write.parquet(folder)
    spark.sql(f"SELECT {common_columns}, 2L AS item_no, 'x' AS picture").write.parquet(
        folder, "append"
    )
    original_schema = spark.read.parquet(folder, mergeSchema=True).schema
    weights = create_df(spark, QUESTIONS, [(1, 1, 2, None, 2.25)]).drop("answer_key")
    Destination(spark, QUESTIONS, Location(folder)).update(weights, weights.columns[:3])
    updated_df = spark.read.parquet(folder)
    assert updated_df.schema == original_schema
    actual = collect_sorted_rows(updated_df, "item_no", "weight", "picture", "hints")
    assert actual == [(1, 1.5, None, {1: 2}), (2, 2.25, "x", {1: 2})]


def test_json_update_preserves_mixed_type_fields(spark, tmp_path):
    question = {"exam_id": 1, "subject_id": 1, "answer_key": "A", "weight": None}
    extras = [{"a": [1, "b"]}, "text", 7]
    rows = [question | {"item_no": n, "extra": extra} for n, extra in enumerate(extras)]
    (tmp_path / "site").mkdir()
    (tmp_path / "site/a.json").write_text("\n".join(map(json.dumps, rows)))
    weights = create_df(spark, QUESTIONS, [(1, 1, 0, None, 2.25)]).drop("answer_key")
    destination = Destination(
        spark, QUESTIONS, Location(str(tmp_path / "site"), "json")
    )
    destination.update(weights, weights.columns[:3])
    lines = "".join(
        file.read_text() for file in tmp_path.glob("site/*.json")
    ).splitlines()
    actual = sorted(map(json.loads, lines), key=lambda row: row["item_no"])
    assert actual == [rows[0] | {"weight": 2.25}, *rows[1:]]


# Exam 2's payload is empty and exam 3's is deliberately truncated. Exam 5 is not in EXAMS.
OLD_ANSWERS = [
    (n, 8, exam_id, 1, 1, "", "old") for n, exam_id in enumerate([1, 2, 3, 4, 5, None])
]
INGEST_SOURCE_ROWS = {
    EXAMS: [(1,), (2,), (3,), (4,)],
    SUBMISSIONS: [
        (1, 1, 1, 1, payload(1, "1:A:salah 2:B:benar 1:C:benar")),
        (2, 1, 2, 1, "[]"),
        (3, 1, 3, 1, "[{"),
        (4, 1, 4, 1, payload(1, "1:D:salah")),
    ],
    ANSWER_LOG: OLD_ANSWERS,
}
EXPECTED_DELIVERED_ROWS = [
    (None, "old", "own"),
    *[(1, answer, None) for answer in "ABC"],
    (3, "old", "own"),
    (4, "D", None),
    (5, "old", "own"),
]


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    store = new_store(spark, tmp_path_factory.mktemp("ingested"), INGEST_SOURCE_ROWS)
    ingest.ingest_answers(store, store.read(EXAMS))
    return store


def deliver_answers(store, destination):
    return deliver.deliver_flat_answers(store, store.read(EXAMS), destination.location)


@parametrize_destinations
def test_delivered_answer_ids_exceed_current_destination_max_id(
    spark, tmp_path, ingested, place
):
    destination = DestinationFixture(spark, tmp_path, ANSWER_LOG, OLD_ANSWERS, place)
    destination.gain([(900, 9, 1, 1, 1, "", "gained")])
    max_id = 900
    for _ in range(2):
        report = deliver_answers(ingested, destination)
        assert collect_sorted_rows(report) == [
            (1, True, 3),
            (2, True, 0),
            (3, False, 1),
            (4, True, 1),
        ]
        assert destination.rows("test, answer") == EXPECTED_DELIVERED_ROWS
        rows = destination.rows("id, answer")
        assert [answer for _, answer, _ in rows if answer in "ABC"] == list("ABC")
        ids = [row[0] for row in rows]
        assert ids[:3] == [2, 4, 5] and len(set(ids)) == 7
        assert max_id < ids[3] < ids[-1] < max_id + 100
        max_id = ids[-1]


@pytest.mark.parametrize(
    ("by_exam", "n_renames"), [(False, 1), (True, 1), (True, 2), (True, 4)]
)
def test_interrupted_delivery_is_atomic_per_exam_after_recovery_and_completes_on_retry(
    spark, tmp_path, monkeypatch, ingested, by_exam, n_renames
):
    destination = DestinationFixture(
        spark, tmp_path, ANSWER_LOG, OLD_ANSWERS, ("parquet", by_exam)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        kill_at_rename(patch, n_renames)
        deliver_answers(ingested, destination)
    Destination(spark, ANSWER_LOG, destination.location)
    for exam_id in (1, 2, 3, 4):
        actual = [row for row in destination.rows("test, answer") if row[0] == exam_id]
        assert actual in (
            [(exam_id, "old", "own")],
            [row for row in EXPECTED_DELIVERED_ROWS if row[0] == exam_id],
        )
    deliver_answers(ingested, destination)
    assert destination.rows("test, answer") == EXPECTED_DELIVERED_ROWS


@parametrize_destinations
def test_failed_rename_rolls_back_delivery(
    spark, tmp_path, monkeypatch, ingested, place
):
    destination = DestinationFixture(spark, tmp_path, ANSWER_LOG, OLD_ANSWERS, place)
    original_move = Folder.move
    original_rows = destination.rows("id, test")

    def fail_on_staged_files(folder, name, new_name):
        if "/new/" in name and folder.exists(name):
            raise OSError("over quota")
        original_move(folder, name, new_name)

    monkeypatch.setattr(Folder, "move", fail_on_staged_files)
    with pytest.raises(OSError, match="over quota"):
        deliver.deliver_flat_answers(
            ingested, ingested.read(EXAMS, [1, 4]), destination.location
        )
    assert destination.rows("id, test") == original_rows


def test_preserves_external_writes_during_and_after_aborted_delivery(
    spark, tmp_path, monkeypatch
):
    destination = DestinationFixture(spark, tmp_path, RANKINGS, [(1, 1), (1, 2)])
    updates_df = create_df(spark, RANKINGS, [(1, 1)])

    def replace_rows():
        Destination(spark, RANKINGS, destination.location).replace_keys(
            updates_df, updates_df["exam_id", "user_id"]
        )

    def read_then_append(*args, as_stored=Destination._as_stored, **kwargs):
        rows = as_stored(*args, **kwargs)
        destination.gain([(1, 3)])
        return rows

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="during the delivery"
    ):
        patch.setattr(Destination, "_as_stored", read_then_append)
        replace_rows()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        kill_at_rename(patch, 1)
        replace_rows()
    destination.gain([(1, 4)])
    replace_rows()
    assert destination.rows("user_id") == [
        (1, None),
        (2, "own"),
        (3, "own"),
        (4, "own"),
    ]


# User 3's payload is deliberately truncated, so their refresh is rejected.
REFRESH_SOURCE_ROWS = {
    EXAMS: [(1, "tka")],
    SUBJECTS: [(1,)],
    QUESTIONS: [(1, 1, 1), (1, 1, 2)],
    CANDIDATES: [(1,), (2,), (3,)],
    SUBMISSIONS: [
        (11, 1, 1, 1, payload(1, "2:A:salah 1:B:salah"), "", 0, 2, -4),
        (12, 1, 1, 0, payload(1, "1:C:benar 2:D:benar")),
        (13, 2, 1, 1, payload(1, "1:E:benar")),
        (14, 3, 1, 1, "[{"),
    ],
    REFRESH_REQUESTS: [(1, 1), (1, 1), (1, 2), (1, 3), (None, 1)],
}
SITTINGS = [(1, 1), (1, 1), (1, 3), (1, None), (2, 1)]


def create_result_destinations(spark, folder, configs):
    existing_rows = [
        (n, user_id, exam_id, 1) for n, (exam_id, user_id) in enumerate(SITTINGS)
    ]
    return {
        table: DestinationFixture(
            spark,
            folder,
            table,
            SITTINGS if table is RANKINGS else existing_rows,
            config,
        )
        for table, config in zip(RESULT_TABLES, configs)
    }


def deliver_refresh(store, requests, destinations):
    locations = {
        table: destination.location for table, destination in destinations.items()
    }
    return deliver.deliver_candidate_refresh(store, requests, locations)


def test_refresh_preserves_other_candidates_rows_in_all_result_tables(spark, tmp_path):
    store = new_store(spark, tmp_path, REFRESH_SOURCE_ROWS)
    requests = store.read(REFRESH_REQUESTS)
    for request_batch in (
        requests.filter("user_id = 1"),
        requests.filter("user_id > 1"),
    ):
        refresh.refresh_candidates(store, request_batch, store.read(EXAMS))
    destinations = create_result_destinations(spark, tmp_path, DESTINATION_CONFIGS)
    destinations[ANSWER_LOG].gain([(70, 5, 1, 1, 1, "", "gained")])
    other_exam_files = sorted(Path(destinations[ANSWER_LOG].folder, "test=2").iterdir())

    first_report, second_report = (
        collect_sorted_rows(deliver_refresh(store, requests, destinations))
        for _ in range(2)
    )
    assert first_report == second_report
    assert [row for row in first_report if row[1:3] == (1, 1)] == [
        ("answer_log", 1, 1, 4, 0, 6, None),
        ("review_answers", 1, 1, 4, 0, 6, None),
        ("review_submissions", 1, 1, 2, 0, 4, None),
        ("stored_rankings", 1, 1, 1, 0, 10, 1),
    ]
    assert [row[3:5] for row in first_report if row[1:3] not in [(1, 1), (1, 2)]] == [
        (1, 1)
    ] * 13
    for table, max_id in ((ANSWER_LOG, 70), (REVIEW_ANSWERS, 4)):
        delivered_rows = [
            row for row in destinations[table].rows("id, answer") if row[-1] is None
        ]
        assert [row[1] for row in delivered_rows] == list("ABCDE") and delivered_rows[
            0
        ][0] > max_id
    submissions = destinations[REVIEW_SUBMISSIONS].rows("submission_id")
    assert submissions == [
        (2, "own"),
        (3, "own"),
        (4, "own"),
        (11, None),
        (12, None),
        (13, None),
    ]
    assert (
        sorted(Path(destinations[ANSWER_LOG].folder, "test=2").iterdir())
        == other_exam_files
    )


def test_streamed_refresh_is_delivered_on_request_and_requires_compatible_schema(
    spark, tmp_path
):
    store = new_store(spark, tmp_path, REFRESH_SOURCE_ROWS)
    refresh_on_save(
        store, store.stream(SUBMISSIONS), store.read(EXAMS)
    ).awaitTermination()
    destinations = create_result_destinations(spark, tmp_path, [("parquet", True)] * 4)
    request = create_df(spark, REFRESH_REQUESTS, [(1, 2)])
    original_rows = destinations[ANSWER_LOG].rows("id")

    invalid_location = Location(
        destinations[RANKINGS].folder, columns={"exam_id": "test", "total": "sum"}
    )
    with pytest.raises(ValueError, match="lacks"):
        locations = {
            ANSWER_LOG: destinations[ANSWER_LOG].location,
            RANKINGS: invalid_location,
        }
        deliver.deliver_candidate_refresh(store, request, locations)
    assert destinations[ANSWER_LOG].rows("id") == original_rows

    changed_df = deliver_refresh(store, request, destinations).filter(
        "kept_rows < n_rows"
    )
    assert collect_sorted_rows(changed_df, "user_id", "n_rows") == [(2, 1)] * 4
