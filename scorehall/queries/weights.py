"""Queries that classify exams and weight their questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorehall.operators import schemes, weights
from scorehall.operators.versions import get_latest_verdicts
from scorehall.plans import process
from scorehall.queries.inputs import SourceLike, read_table, read_tables, scratch_store
from scorehall.queries.sheets import LATEST_ANSWERS_SQL
from scorehall.sources.tables import ANSWER_LOG, EXAMS, QUESTIONS


def classify_exams(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Map each listed exam's free-text type to a marking scheme."""
    return schemes.classify_exams(read_table(spark, data, EXAMS)).drop("exam_type")


CLASSIFY_EXAMS_SQL = r"""
SELECT exam_id,
    regexp_replace(lower(coalesce(exam_type, '')),
        '^[\s\v\pZ\x{FEFF}]+|[\s\v\pZ\x{FEFF}]+$', '', 'g') AS normalized_type,
    CASE WHEN normalized_type IN ('kedinasan', 'cpns', 'skd') THEN 'civil_service'
        WHEN normalized_type IN ('simak ui', 'um ugm', 'tka', 'umptkin')
        THEN replace(normalized_type, ' ', '_') ELSE 'weighted' END AS scheme
FROM exams
"""


def question_counts(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Count total and weighted questions per exam and subject."""
    return weights.question_counts(read_table(spark, data, QUESTIONS))


QUESTION_COUNTS_SQL = """
SELECT exam_id, subject_id, count(*) AS n_questions, count(*) FILTER (weight > 0) AS n_weighted
FROM questions GROUP BY ALL
"""


def question_difficulty(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute each question's difficulty as the fraction of incorrect attempts."""
    questions, answer_log = read_tables(spark, data, QUESTIONS, ANSWER_LOG)
    counts = weights.count_attempts(get_latest_verdicts(answer_log))
    return weights.question_difficulty(questions, counts)


QUESTION_DIFFICULTY_SQL = f"""
SELECT *, if(attempts = 0, 5e-1, 1 - correct / attempts) AS difficulty FROM (
    SELECT exam_id, subject_id, item_no,
        count(*) FILTER (lower(status) = 'benar') AS correct,
        count(*) FILTER (lower(status) IN ('benar', 'salah')) AS attempts
    FROM questions LEFT JOIN ({LATEST_ANSWERS_SQL}) USING (exam_id, subject_id, item_no)
    GROUP BY ALL)
"""


def subject_budgets(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute the point budget per exam and subject. Harder subjects get a larger budget."""
    return weights.compute_subject_budgets(question_difficulty(spark, data))


SUBJECT_BUDGETS_SQL = f"""
SELECT exam_id, subject_id, count(*) AS n_questions, avg(difficulty) AS mean_difficulty,
    sum(difficulty) AS sum_difficulty, 9.5 + 0.5 * avg(difficulty) AS budget
FROM ({QUESTION_DIFFICULTY_SQL}) GROUP BY ALL
"""


def question_weights(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute each question's weight from its observed difficulty, ignoring any stored weight."""
    questions, answer_log = read_tables(spark, data, QUESTIONS, ANSWER_LOG)
    return weights.compute_question_weights(questions, get_latest_verdicts(answer_log))


QUESTION_WEIGHTS_SQL = f"""
SELECT exam_id, subject_id, item_no,
    if(sum_difficulty = 0, budget / n_questions, budget * difficulty / sum_difficulty) AS weight
FROM ({QUESTION_DIFFICULTY_SQL}) JOIN ({SUBJECT_BUDGETS_SQL}) USING (exam_id, subject_id)
"""


def weighting_report(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Report each listed exam's automatic weighting status, skip reason and update counts."""
    return weights.build_weighting_report(*read_tables(spark, data, EXAMS, QUESTIONS))


WEIGHTING_REPORT_SQL = f"""
SELECT exam_id, n_questions, n_weighted, fully_weighted, reason IS NOT NULL AS skipped, reason,
    if(skipped, 0, n_subjects) AS subjects_processed,
    if(skipped, 0, n_questions) AS questions_updated
FROM (
    SELECT *, n_questions > 0 AND n_questions = n_weighted AS fully_weighted,
        CASE WHEN scheme = 'civil_service' THEN 'not_required_for_kedinasan'
            WHEN scheme = 'simak_ui' THEN 'not_required_for_simak_ui'
            WHEN fully_weighted THEN 'all_soal_already_weighted' END AS reason
    FROM (
        SELECT exam_id, scheme, count(item_no) AS n_questions,
            count(*) FILTER (weight > 0) AS n_weighted, count(DISTINCT subject_id) AS n_subjects
        FROM ({CLASSIFY_EXAMS_SQL}) LEFT JOIN questions USING (exam_id) GROUP BY ALL))
"""


def update_question_weights(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Reweight the listed exams that need it and return the stored question table."""
    store = scratch_store(spark, data)
    report = process.update_question_weights(store, store.read(EXAMS))
    stored = store.read(QUESTIONS).join(report, "exam_id", "left")
    return stored.select(
        *QUESTIONS.columns, col("skipped").eqNullSafe(False).alias("reweighted")
    )


UPDATE_QUESTION_WEIGHTS_SQL = f"""
SELECT exam_id, subject_id, item_no, answer_key,
    if(skipped IS FALSE, computed.weight, questions.weight) AS weight,
    skipped IS FALSE AS reweighted
FROM questions
JOIN ({QUESTION_WEIGHTS_SQL}) AS computed USING (exam_id, subject_id, item_no)
LEFT JOIN ({WEIGHTING_REPORT_SQL}) USING (exam_id)
"""
