"""Tests for exporting results to the target tables that a site reads."""

import pytest
from pyspark.sql.functions import concat, lit

from scorehall.plans.export import export_results
from scorehall.sources.files import Folder
from scorehall.sources.locations import CATALOG, Location
from scorehall.sources.tables import EXAMS, QUESTIONS, RANKINGS, REVIEW_ANSWERS
from tests.builders import create_df, new_store
from tests.comparison import collect_sorted_rows

COLUMN_MAPPING = {"exam_id": "test", "user_id": "person"}
RESULTS = {
    EXAMS: [(1,), (2,), (4,)],
    RANKINGS: [(1, 5, None, "", -3.0), (1, 5), (3, 9)],
}


@pytest.mark.parametrize("layout", [[], ["test"]])
@pytest.mark.parametrize("in_catalog", [False, True])
def test_export_retried_after_interruption_overwrites_only_selected_exams(
    spark, tmp_path, monkeypatch, layout, in_catalog
):
    store = new_store(spark, tmp_path, RESULTS)
    target_dir = str(tmp_path / "site")
    target = Location(target_dir, columns=COLUMN_MAPPING)
    existing_df = target.renamed(
        RANKINGS, create_df(spark, RANKINGS, [(1, 1), (2, 2), (3, 3), (None, 4)])
    )
    writer = existing_df.withColumn("note", lit("theirs")).write.partitionBy(layout)
    if in_catalog:
        target = Location(f"site_{len(layout)}", CATALOG, COLUMN_MAPPING)
        writer.saveAsTable(target.path, path=target_dir)
    else:
        writer.parquet(target_dir)

    def run_export():
        return export_results(store, store.read(EXAMS), {RANKINGS: target})

    def move_then_interrupt(*args, original_move=Folder.move):
        original_move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_then_interrupt)
        run_export()
    run_export()
    assert [row[1:] for row in collect_sorted_rows(run_export())] == [
        (None, False, 1, 1, 1, 0),
        (1, True, 2, 2, 1, 3),
        (2, True, 0, 0, 0, 0),
        (3, False, 1, 1, 1, 0),
        (4, True, 0, 0, 0, 0),
    ]
    exported_df = (
        spark.table(target.path) if in_catalog else spark.read.parquet(target_dir)
    )
    expected = [(None, 4, "theirs"), (1, 5, None), (1, 5, None), (3, 3, "theirs")]
    assert collect_sorted_rows(exported_df, "test", "person", "note") == expected


def test_schema_mismatch_leaves_target_unchanged(spark, tmp_path):
    store = new_store(spark, tmp_path, RESULTS)
    target_dir = str(tmp_path / "site")
    spark.range(3).write.parquet(target_dir)
    with pytest.raises(ValueError, match="lacks"):
        export_results(store, store.read(EXAMS), {RANKINGS: Location(target_dir)})
    assert spark.read.parquet(target_dir).count() == 3


@pytest.mark.parametrize("layout", [[], ["test"]])
def test_export_preserves_target_only_columns_for_existing_questions(
    spark, tmp_path, layout
):
    results = {EXAMS: [(1,)], QUESTIONS: [(1, 1, 1, "A", 2.5), (1, 1, 2, "B", 7.0)]}
    store = new_store(spark, tmp_path, results)
    target_dir = str(tmp_path / "site")
    target = Location(target_dir, columns={"exam_id": "test"})
    existing_df = target.renamed(
        QUESTIONS, create_df(spark, QUESTIONS, [(1, 1, 1, "A"), (2, 1, 1, "C")])
    )
    existing_df.withColumn("wording", concat(lit("of "), "test")).write.parquet(
        target_dir, None, layout
    )
    for _ in range(2):
        export_results(store, store.read(EXAMS), {QUESTIONS: target})
        exported_rows = collect_sorted_rows(
            spark.read.parquet(target_dir), "test", "item_no", "weight", "wording"
        )
        assert exported_rows == [
            (1, 1, 2.5, "of 1"),
            (1, 2, 7.0, None),
            (2, 1, None, "of 2"),
        ]


def test_export_handles_mixed_int_and_long_exam_ids_and_continues_target_id_sequence(
    spark, tmp_path
):
    large_exam_id = 3_000_000_000
    answers = [(2**62, 5, 1), (1, 5, large_exam_id), (2, 6, large_exam_id)]
    results = {EXAMS: [(1,), (large_exam_id,)], REVIEW_ANSWERS: answers}
    store = new_store(spark, tmp_path, results)
    target_dir = str(tmp_path / "site")
    for exam_id in (1, large_exam_id, large_exam_id):
        export_results(
            store, store.read(EXAMS, [exam_id]), {REVIEW_ANSWERS: Location(target_dir)}
        )
    exported_rows = collect_sorted_rows(
        spark.read.parquet(target_dir), "review_id", "exam_id"
    )
    assert exported_rows == [(1, 1), (2, large_exam_id), (3, large_exam_id)]
