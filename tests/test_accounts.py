"""Test school name resolution, practice recommendations and account purging with synthetic names."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scorehall.analysis import practice
from scorehall.analysis.practice import recommend_practice_questions
from scorehall.analysis.schools import resolve_institutions
from scorehall.plans import process, purge
from scorehall.queries import accounts
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import (
    ANSWER_LOG,
    CANDIDATES,
    EXAMS,
    PROFILES,
    QUESTIONS,
    RANKINGS,
)
from tests.builders import create_df, new_store, write_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows


def test_school_typos_merge_transitively_except_for_different_digits_and_short_names(
    spark,
):
    long_name = "x" * 50_000
    variants_by_school = {
        "SMA Harapan": [
            "SMA Harapan",
            " sma  harapan",
            "sma harapam",
            "ma harapam",
            "m😀a harapam",
        ],
        "SMA Harapan 1": ["SMA Harapan 1", "SMA Harapan 1."],
        "SMA Harapan 2": ["SMA Harapan 2"],
        "SMA Hraapan": ["SMA Hraapan"],
        "SMA Abc": ["SMA Abc", "sma abc"],
        "SMA Abcd": ["SMA Abcd"],
        long_name: [long_name, f"{long_name}y"],
    }
    expected = {
        name: school for school, names in variants_by_school.items() for name in names
    }
    rows = [(1, name) for name in [*expected, *expected, None, "  ", " - "]] + [
        (None, "sma abc")
    ]
    resolved = resolve_institutions(
        create_df(spark, PROFILES, [*rows, (2, "SMA Harapan")])
    )
    assert dict(collect_sorted_rows(resolved, "institution", "school_name")) == expected
    assert collect_sorted_rows(resolved.filter("institution = 'ma harapam'"))[0][
        2:
    ] == (1, 2)


def test_recommends_weakest_subject_questions_from_exams_not_taken(spark):
    answers = [
        *[
            (1, 1, 7, 1, "benar"),
            (1, 1, 8, 1, "benar"),
            (1, 1, 8, 2, "salah"),
            (1, 2, None, None),
        ],
        *[(2, 2, 8, 1, "benar"), (3, 2, 8, 1, "salah")],
        *[(2, 3, 8, 1, "benar"), (2, 3, 8, 2, "salah")],
        *[(2, 4, 8, 1, "benar"), (3, 4, 8, 1, "salah")],
    ]
    answer_log = create_df(
        spark, ANSWER_LOG, [(n, *row) for n, row in enumerate(answers)]
    )
    question_rows = [(e, s, n) for e in range(1, 6) for s in (7, 8) for n in (1, 2)]
    input_dfs = create_df(spark, QUESTIONS, question_rows), create_df(
        spark, CANDIDATES, [(1,)]
    )
    assert collect_sorted_rows(
        recommend_practice_questions(answer_log, *input_dfs, n_questions=2)
    ) == [
        (1, 1, 4, 8, 1, 0.5, 0.5),
        (1, 2, 3, 8, 1, 0.5, 0.0),
    ]


def test_null_user_answers_affect_difficulty_but_not_question_eligibility(spark):
    answers = [(1, 1, 8, 1, "salah"), (None, 2, 8, 1, "benar")]
    answers += [(None, 2, 8, 2, "benar"), (9, 2, 8, 2, "salah")]
    answer_log = create_df(
        spark, ANSWER_LOG, [(n, *row) for n, row in enumerate(answers)]
    )
    questions = create_df(spark, QUESTIONS, [(1, 8, 1), (2, 8, 1), (2, 8, 2)])
    recommendations = recommend_practice_questions(
        answer_log, questions, create_df(spark, CANDIDATES, [(1,)])
    )
    assert collect_sorted_rows(recommendations) == [(1, 1, 2, 8, 2, 0.0, 0.5)]


@pytest.mark.parametrize("decimals", [9, 1])
def test_recommendations_match_brute_force_sql_on_large_question_bank(
    spark, tmp_path, monkeypatch, decimals
):
    monkeypatch.setattr(practice, "_DISTANCE_DECIMALS", decimals)
    monkeypatch.setattr(practice, "_ALMOST_EQUAL", 2 * 10.0**-decimals)
    rng = random.Random(3)
    question_rows = [(e, 1, n) for e in range(80) for n in range(4)]
    sittings = [
        (user_id, exam_id)
        for user_id in range(300)
        for exam_id in rng.sample(range(80), user_id % 5)
    ]
    sittings += [(300, exam_id) for exam_id in range(79)]
    answers = [
        (*key, 1, n, rng.choice(["benar", "salah"]))
        for key in sittings
        for n in range(4)
    ]
    rows = {
        QUESTIONS: question_rows,
        CANDIDATES: [(user_id,) for user_id in range(301)],
        ANSWER_LOG: [(n, *row) for n, row in enumerate(answers)],
    }
    data_dir = write_tables(tmp_path, rows)
    sql = accounts.RECOMMEND_PRACTICE_QUESTIONS_SQL.replace("), 9)", f"), {decimals})")
    assert_matches_sql(
        accounts.recommend_practice_questions(spark, data_dir), sql, data_dir
    )


def test_purged_store_files_contain_no_deleted_accounts(spark, tmp_path):
    profiles = [(0,), (1,), (None,), (9,), (9,)]
    rows = {CANDIDATES: [(1,)], PROFILES: profiles, ANSWER_LOG: [(1, 9, 4)]}
    store = new_store(spark, tmp_path, rows)
    store.upsert(RANKINGS, create_df(spark, RANKINGS, [(4, 1), (4, 9)]))
    purged, purged_twice = (
        ResultStore(str(tmp_path / name), store.source) for name in ("purged", "again")
    )
    assert collect_sorted_rows(purge.purge_deleted_accounts(store, purged)) == [
        ("answer_log", 4, 1, 1, 0, 0),
        ("candidate_profiles", None, 3, 2, 2, 1),
        ("stored_rankings", 4, 1, 1, 1, 1),
    ]
    for table in purge.PERSONAL_TABLES:
        for file in Path(purged.root.path, table.name).rglob("*.parquet"):
            assert set(pq.ParquetFile(file).read()["user_id"].to_pylist()) <= {1, None}
    assert purged.read(ANSWER_LOG).isEmpty()
    assert set(
        collect_sorted_rows(
            purge.purge_deleted_accounts(purged, purged_twice), "rows_removed"
        )
    ) == {(0,)}
    with pytest.raises(ValueError, match="new store"):
        purge.purge_deleted_accounts(store, store)


def test_purge_keeps_manual_and_computed_weights_separate(spark, tmp_path):
    store = new_store(spark, tmp_path, {EXAMS: [(1,)]})
    store.replace_all(
        QUESTIONS, create_df(spark, QUESTIONS, [(1, 1, 1, "A", 3.0), (1, 1, 2, "B")])
    )
    process.update_question_weights(store, store.read(EXAMS))
    purged = ResultStore(str(tmp_path / "purged"), store.source)
    purge.purge_deleted_accounts(store, purged)
    assert collect_sorted_rows(purged.read(QUESTIONS), "weight") == [(4.875,), (4.875,)]
    process.reset_weights(purged, [1])
    assert collect_sorted_rows(purged.read(QUESTIONS), "item_no", "weight") == [
        (1, 3.0),
        (2, None),
    ]
