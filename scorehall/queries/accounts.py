"""Candidate account queries: school name resolution, practice recommendations and data purging."""

from pyspark.sql import DataFrame, SparkSession

from scorehall.analysis import practice, schools
from scorehall.plans import purge
from scorehall.queries.inputs import SourceLike, read_table, read_tables, scratch_store
from scorehall.queries.items import KNOWN_ANSWERS_SQL
from scorehall.queries.weights import QUESTION_DIFFICULTY_SQL
from scorehall.sources.tables import ANSWER_LOG, CANDIDATES, PROFILES, QUESTIONS


def resolve_institutions(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Map each spelling of a school name to its canonical name, using fuzzy matching for typos."""
    return schools.resolve_institutions(read_table(spark, data, PROFILES))


# DuckDB's edit distance counts bytes, so test for a single edit at each character position instead.
RESOLVE_INSTITUTIONS_SQL = """
WITH RECURSIVE entries AS (
    SELECT institution, user_id,
        regexp_replace(trim(lower(institution), ' '), ' +', ' ', 'g') AS name
    FROM candidate_profiles WHERE name NOT IN ('', '-')),
names AS MATERIALIZED (
    SELECT DISTINCT name, length(name) AS size, regexp_replace(name, '[^0-9]', '', 'g') AS digits
    FROM entries),
slips AS MATERIALIZED (
    SELECT a.name AS longer, b.name AS shorter FROM names a JOIN names b USING (digits)
    WHERE CASE WHEN b.size >= 8 AND a.size - b.size IN (0, 1) AND a.name <> b.name
        THEN list_bool_or(list_transform(range(a.size), lambda place:
            left(a.name, place) = left(b.name, place)
            AND right(a.name, a.size - place - 1) = right(b.name, a.size - place - 1))) END),
reach AS (
    SELECT name, name AS reached FROM names
    UNION SELECT name, if(reached = longer, shorter, longer)
    FROM reach JOIN slips ON reached IN (longer, shorter)),
placed AS (
    FROM entries JOIN (SELECT name, min(reached) AS school FROM reach GROUP BY name) USING (name))
SELECT institution,
    first(institution) OVER (
        PARTITION BY school ORDER BY n_users DESC, length(institution), institution) AS school_name,
    n_users, school_users
FROM (SELECT school, institution, count(DISTINCT user_id) AS n_users FROM placed GROUP BY ALL)
JOIN (SELECT school, count(DISTINCT user_id) AS school_users FROM placed GROUP BY ALL)
    USING (school)
"""


def recommend_practice_questions(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Recommend five unseen questions from each candidate's weakest subject, at their level."""
    tables = read_tables(spark, data, ANSWER_LOG, QUESTIONS, CANDIDATES)
    return practice.recommend_practice_questions(*tables)


RECOMMEND_PRACTICE_QUESTIONS_SQL = f"""
WITH attempted AS MATERIALIZED (
    FROM ({KNOWN_ANSWERS_SQL}) WHERE user_id IS NOT NULL AND lower(status) IN ('benar', 'salah')),
weakest AS (
    SELECT user_id, subject_id, sum(point) / count(*) AS accuracy
    FROM attempted SEMI JOIN candidates USING (user_id) GROUP BY user_id, subject_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY accuracy, subject_id) = 1)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id
        ORDER BY round(abs(difficulty - accuracy), 9), exam_id, item_no))::INT AS place,
    exam_id, subject_id, item_no, accuracy, difficulty
FROM weakest JOIN ({QUESTION_DIFFICULTY_SQL}) USING (subject_id)
SEMI JOIN attempted USING (exam_id, subject_id, item_no)
ANTI JOIN answer_log USING (user_id, exam_id)
QUALIFY place <= 5
"""


def purge_deleted_accounts(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Copy personal data without deleted accounts; return removed and retained counts per exam."""
    store = scratch_store(spark, data)
    return purge.purge_deleted_accounts(store.source, store)


_PERSONAL_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, user_id,
        {"exam_id" if "exam_id" in table.types else "NULL"} AS exam_id FROM {table.name}"""
    for table in purge.PERSONAL_TABLES
)
PURGE_DELETED_ACCOUNTS_SQL = f"""
SELECT table_name, exam_id,
    count(*) FILTER (NOT is_kept) AS rows_removed,
    count(DISTINCT user_id) FILTER (NOT is_kept) AS accounts_removed,
    count(*) FILTER (is_kept) AS rows_kept,
    count(DISTINCT user_id) FILTER (is_kept) AS accounts_kept
FROM (
    SELECT *, user_id IS NULL OR user_id IN (SELECT user_id FROM candidates) AS is_kept
    FROM ({_PERSONAL_ROWS_SQL}))
GROUP BY table_name, exam_id
"""
