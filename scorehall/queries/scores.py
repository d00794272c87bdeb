"""Queries that score candidates using the batch rules, one per marking scheme."""

from pyspark.sql import DataFrame, SparkSession

from scorehall import rules
from scorehall.operators import ranking, scoring, tracks, versions
from scorehall.operators.schemes import select_exams_by_scheme
from scorehall.operators.scope import filter_by_exams, filter_known_users
from scorehall.plans.preview import preview_scores, preview_weighted_scores
from scorehall.queries.inputs import SourceLike, open_source, read_table, read_tables
from scorehall.queries.sheets import (
    LATEST_ANSWERS_SQL,
    LATEST_SUBMISSIONS_SQL,
    latest_answers,
)
from scorehall.queries.weights import CLASSIFY_EXAMS_SQL, UPDATE_QUESTION_WEIGHTS_SQL
from scorehall.sources.scratch import materialize
from scorehall.sources.tables import (
    ANSWER_LOG,
    CANDIDATES,
    EXAMS,
    QUESTIONS,
    SUBJECTS,
    SUBMISSIONS,
)

GREATEST_TRACK_SQL = (
    "first(track ORDER BY lower(track) DESC, track DESC) FILTER (track <> '')"
)
WEIGHTED_POINTS_SQL = "coalesce(sum(weight * 100) FILTER (lower(status) = 'benar'), 0)"
APTITUDE_SQL = (
    "(subject_id = 51 OR lower(trim(subject_name)) IS NOT DISTINCT FROM 'tpa')"
)
MARKS_SQL = f"""
CASE WHEN lower(answer) = lower(answer_key) THEN if({APTITUDE_SQL}, 1, 4)
    WHEN answer <> '' AND NOT {APTITUDE_SQL} THEN -1 ELSE 0 END
"""


def resolve_tracks(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Resolve one study track per candidate and exam, handling conflicting or missing values."""
    return tracks.resolve_tracks(latest_answers(spark, data))


RESOLVE_TRACKS_SQL = f"""
SELECT exam_id, user_id, coalesce({GREATEST_TRACK_SQL}, 'Saintek') AS track,
    {GREATEST_TRACK_SQL} IS NULL AS defaulted
FROM ({LATEST_ANSWERS_SQL}) WHERE exam_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY exam_id, user_id
"""


def filter_to_track(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Filter the latest answers to each candidate's resolved track."""
    return tracks.filter_to_track(latest_answers(spark, data))


FILTER_TO_TRACK_SQL = f"""
SELECT answers.* FROM ({LATEST_ANSWERS_SQL}) AS answers
JOIN ({RESOLVE_TRACKS_SQL}) AS resolved USING (exam_id, user_id)
WHERE lower(answers.track) = lower(resolved.track)
"""


def mark_answers(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Mark the latest answers against the key, with negative marking in non-aptitude subjects."""
    lookup_tables = read_tables(spark, data, QUESTIONS, SUBJECTS)
    return scoring.mark_answers(latest_answers(spark, data), *lookup_tables).select(
        "answer_id", "exam_id", "user_id", "subject_id", "item_no", "aptitude", "marks"
    )


MARK_ANSWERS_SQL = f"""
SELECT answer_id, exam_id, user_id, subject_id, item_no,
    {APTITUDE_SQL} AS aptitude, {MARKS_SQL} AS marks
FROM ({LATEST_ANSWERS_SQL})
JOIN questions USING (exam_id, subject_id, item_no) JOIN subjects USING (subject_id)
"""


def _read_exams_by_scheme(
    spark: SparkSession, data: SourceLike, scheme: str
) -> DataFrame:
    return select_exams_by_scheme(read_table(spark, data, EXAMS), [scheme])


def _scores_sql(
    scheme: str, rows: str, total: str, default_track: str = "Saintek"
) -> str:
    return f"""
    SELECT exam_id, user_id, coalesce({GREATEST_TRACK_SQL}, '{default_track}') AS track,
        ({total})::DOUBLE AS total
    FROM ({rows}) JOIN ({CLASSIFY_EXAMS_SQL}) USING (exam_id) JOIN candidates USING (user_id)
    WHERE scheme = '{scheme}' GROUP BY exam_id, user_id
    """


WEIGHTED_ANSWERS_SQL = f"""
SELECT * FROM ({LATEST_ANSWERS_SQL})
JOIN ({UPDATE_QUESTION_WEIGHTS_SQL}) USING (exam_id, subject_id, item_no)
"""


def score_weighted(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Score default-scheme exams using the difficulty weights of the correct answers."""
    exams = _read_exams_by_scheme(spark, data, rules.WEIGHTED)
    return preview_weighted_scores(open_source(spark, data), exams)


SCORE_WEIGHTED_SQL = _scores_sql(
    "weighted", WEIGHTED_ANSWERS_SQL, f"{WEIGHTED_POINTS_SQL} / 7"
)


def score_umptkin(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Score UMPTKIN exams by averaging weighted points over the subjects each candidate took."""
    exams = _read_exams_by_scheme(spark, data, rules.UMPTKIN)
    return preview_weighted_scores(open_source(spark, data), exams)


SCORE_UMPTKIN_SQL = _scores_sql(
    "umptkin",
    WEIGHTED_ANSWERS_SQL,
    f"{WEIGHTED_POINTS_SQL} / count(DISTINCT subject_id)",
)


def score_tka(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Score TKA exams at five points per correct answer."""
    answer_log, questions, candidates = read_tables(
        spark, data, ANSWER_LOG, QUESTIONS, CANDIDATES
    )
    exams = _read_exams_by_scheme(spark, data, rules.TKA)
    answers = versions.latest_answers(filter_by_exams(answer_log, exams))
    return filter_known_users(
        scoring.score_by_status(answers, exams, questions), candidates
    )


SCORE_TKA_SQL = _scores_sql(
    "tka", WEIGHTED_ANSWERS_SQL, "5 * count(*) FILTER (lower(status) = 'benar')"
)


def score_um_ugm(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Score UM UGM exams against the answer key, counting only each candidate's resolved track."""
    questions, subjects, candidates = read_tables(
        spark, data, QUESTIONS, SUBJECTS, CANDIDATES
    )
    exams = _read_exams_by_scheme(spark, data, rules.UM_UGM)
    answers = versions.latest_answers(
        filter_by_exams(read_table(spark, data, ANSWER_LOG), exams)
    )
    return filter_known_users(
        scoring.score_by_key(answers, exams, questions, subjects), candidates
    )


SCORE_UM_UGM_SQL = _scores_sql(
    "um_ugm",
    f"""SELECT * FROM ({MARK_ANSWERS_SQL}) JOIN ({RESOLVE_TRACKS_SQL}) USING (exam_id, user_id)
    WHERE answer_id IN (SELECT answer_id FROM ({FILTER_TO_TRACK_SQL}))""",
    "sum(marks) / 360 * 1000",
)


def _score_by_counters(spark: SparkSession, data: SourceLike, scheme: str) -> DataFrame:
    submissions, candidates = read_tables(spark, data, SUBMISSIONS, CANDIDATES)
    exams = _read_exams_by_scheme(spark, data, scheme)
    latest_submissions = versions.latest_submissions(
        filter_by_exams(submissions, exams)
    )
    return filter_known_users(
        scoring.score_by_counters(latest_submissions, exams), candidates
    )


def score_civil_service(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Score civil service exams from the counters reported with each submission."""
    return _score_by_counters(spark, data, rules.CIVIL_SERVICE)


SCORE_CIVIL_SERVICE_SQL = _scores_sql(
    "civil_service",
    LATEST_SUBMISSIONS_SQL,
    "coalesce(sum(n_correct::BIGINT * if(subject_id = 69, 1, 5)), 0)",
    default_track="ipc",
)


def score_simak_ui(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Score SIMAK UI exams from counters with negative marking, scaled and clamped to [0, 1000]."""
    return _score_by_counters(spark, data, rules.SIMAK_UI)


SCORE_SIMAK_UI_SQL = _scores_sql(
    "simak_ui",
    f"SELECT * REPLACE ('ipc' AS track) FROM ({LATEST_SUBMISSIONS_SQL})",
    """least(greatest(
        (4 * coalesce(sum(n_correct), 0) - coalesce(sum(n_wrong), 0)) / 420 * 1000, 0), 1000)""",
)

ALL_SCORES_SQL = " UNION ALL ".join(
    (
        SCORE_WEIGHTED_SQL,
        SCORE_UMPTKIN_SQL,
        SCORE_TKA_SQL,
        SCORE_UM_UGM_SQL,
        SCORE_CIVIL_SERVICE_SQL,
        SCORE_SIMAK_UI_SQL,
    )
)
TIE_ORDER_SQL = "(user_id % 1021 + 1021) % 1021, user_id"


def rank_candidates(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute totals and ranks for all listed exams as a dry run, without storing results."""
    source = open_source(spark, data)
    return ranking.rank_candidates(
        materialize(preview_scores(source, source.read(EXAMS)))
    )


RANK_CANDIDATES_SQL = f"""
SELECT *, row_number() OVER (
    PARTITION BY exam_id ORDER BY round(total, 4) DESC, {TIE_ORDER_SQL}) AS rank_no
FROM ({ALL_SCORES_SQL})
"""
