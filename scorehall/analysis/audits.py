"""Data quality audits that detect inconsistencies between tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from scorehall import keys, rules
from scorehall.functions.marking import is_correct, matches_key
from scorehall.functions.text import lower_or_empty
from scorehall.operators.joins import join_hot_keys
from scorehall.operators.scope import filter_by_exams, is_valid_request
from scorehall.operators.sheets import (
    explode_cells,
    explode_answers,
    parse_answers,
    with_answer_count,
    deduplicate_items,
)
from scorehall.operators.versions import latest_submissions, range_partition_sheets
from scorehall.sources import tables
from scorehall.sources.readers import Source
from scorehall.sources.scratch import materialize

# Each entry is (referencing table, referenced table, join columns).
FOREIGN_KEYS = (
    (tables.SUBMISSIONS, tables.CANDIDATES, ["user_id"]),
    (tables.ANSWER_LOG, tables.CANDIDATES, ["user_id"]),
    (tables.RANKINGS, tables.CANDIDATES, ["user_id"]),
    (tables.PROFILES, tables.CANDIDATES, ["user_id"]),
    (tables.SUBMISSIONS, tables.SUBJECTS, ["subject_id"]),
    (tables.QUESTIONS, tables.SUBJECTS, ["subject_id"]),
    (tables.RANKINGS, tables.PROVINCES, ["province_id"]),
    (tables.PROFILES, tables.PROVINCES, ["province_id"]),
    (tables.ANSWER_LOG, tables.QUESTIONS, keys.QUESTION_KEY),
)


def reconcile_correct_counts(
    latest_sheets: DataFrame, questions: DataFrame
) -> DataFrame:
    """Reconcile each sheet's `n_correct` with the counts from its statuses and the answer key.

    Items are deduplicated within each sheet, so a task holds aggregation state per sheet rather
    than per answer. Grouping by the sheet key reuses the input partitioning.
    """
    sheet_columns = ["submission_id", "exam_id", "user_id", "subject_id", "n_correct"]
    is_answer = col("item_no").isNotNull()
    is_points_subject = col("subject_id").eqNullSafe(rules.POINTS_SUBJECT_ID)
    finding = (
        when(col("n_answers") == 0, "no_answers")
        .when(col("n_correct").isNull(), "counter_missing")
        .when(
            (col("n_correct") != col("by_status")) & ~is_points_subject,
            "counter_differs",
        )
        .when(col("by_status") != col("by_key"), "key_differs")
        .otherwise("consistent")
    )
    return (
        explode_cells(deduplicate_items(parse_answers(latest_sheets)))
        .join(questions.dropDuplicates(keys.QUESTION_KEY), keys.QUESTION_KEY, "left")
        .groupBy(sheet_columns)
        .agg(
            count_if(is_answer).alias("n_answers"),
            count_if(is_answer & is_correct()).alias("by_status"),
            count_if(matches_key()).alias("by_key"),
        )
        .select(*sheet_columns, "by_status", "by_key", finding.alias("finding"))
    )


def answer_log_drift(
    exams: DataFrame, submissions: DataFrame, answer_log: DataFrame
) -> DataFrame:
    """Count the differences between the answer log and the latest sheets for each exam.

    `in_step` is true if there are none. Both sides are hashed to 64-bit digests and compared in a
    single aggregation, so no answer text is shuffled.
    """

    def hash_answers(answers: DataFrame, version_col: str) -> DataFrame:
        digest = xxhash64(
            lower_or_empty("status"), lower_or_empty("answer"), lower_or_empty("track")
        )
        return answers.select(
            *keys.ANSWER_KEY_COLUMNS, version_col, digest.alias("digest")
        )

    saves = range_partition_sheets(filter_by_exams(submissions, exams)).rows
    sheet_answers = explode_answers(latest_submissions(saves))
    log_digest = col("stored")
    sheet_digest = col("sent")
    counts = (
        hash_answers(filter_by_exams(answer_log, exams), "answer_id")
        .unionByName(
            hash_answers(sheet_answers, "element_no"), allowMissingColumns=True
        )
        .groupBy(keys.ANSWER_KEY_COLUMNS)
        .agg(
            max_by("digest", "answer_id").alias("stored"),
            max_by("digest", "element_no").alias("sent"),
        )
        .groupBy("exam_id")
        .agg(
            count_if(sheet_digest.isNull()).alias("only_stored"),
            count_if(log_digest.isNull()).alias("only_sheets"),
            count_if(log_digest == sheet_digest).alias("n_same"),
            count_if(log_digest != sheet_digest).alias("n_different"),
        )
    )
    is_in_sync = greatest("only_stored", "only_sheets", "n_different") == 0
    per_exam = exams.select("exam_id").join(counts, "exam_id", "left").fillna(0)
    return per_exam.withColumn("in_step", is_in_sync)


def orphan_audit(source: Source) -> DataFrame:
    """For each foreign key, count the rows whose key is null or missing from the target table."""
    counts = (
        _count_orphans(source.read(table), source.read(target), key_columns).select(
            lit(table.name).alias("source_table"),
            lit(target.name).alias("target_table"),
            "*",
        )
        for table, target, key_columns in FOREIGN_KEYS
    )
    return reduce(lambda acc, df: acc.union(df), counts)


def recover_hidden_sheets(submissions: DataFrame) -> DataFrame:
    """Find sheets whose latest save has no answers, and the last earlier save that has some.

    Most sheets are saved only once and have nothing to recover, so only resaved sheets are parsed.
    """
    save_counts = (
        submissions.dropna(subset=keys.SHEET_KEY).groupBy(keys.SHEET_KEY).count()
    )
    resaved = materialize(save_counts.filter("count > 1"))
    saves = with_answer_count(
        join_hot_keys(submissions, resaved, keys.SHEET_KEY, "left_semi")
    )
    saves = materialize(saves.select(*keys.SHEET_KEY, "submission_id", "n_answers"))
    non_empty_save_id = when(col("n_answers") > 0, col("submission_id"))
    blanked_sheets = (
        saves.groupBy("exam_id", "user_id", "subject_id")
        .agg(
            F.max("submission_id").alias("latest_id"),
            F.max(non_empty_save_id).alias("restore_id"),
            max_by("n_answers", non_empty_save_id).alias("n_answers"),
        )
        .filter(col("restore_id") < col("latest_id"))
    )
    save_history = join_hot_keys(
        saves.drop("n_answers"), blanked_sheets, keys.SHEET_KEY
    )
    skipped_saves = save_history.filter(col("submission_id") > col("restore_id"))
    return skipped_saves.groupBy(blanked_sheets.columns).agg(
        count("*").alias("saves_skipped")
    )


def overwritten_saves(submissions: DataFrame) -> DataFrame:
    """Find sheets whose highest-id save has an earlier client timestamp than another of its saves.

    A delayed or retried save gets a higher id and therefore overwrites newer work. `newest_id` is
    the save with the latest client timestamp.
    """
    event_time_key = when(
        col("saved_at").isNotNull(), struct("saved_at", "submission_id")
    )
    return (
        submissions.dropna(subset=keys.SHEET_KEY)
        .groupBy("exam_id", "user_id", "subject_id")
        .agg(
            F.max("submission_id").alias("latest_id"),
            max_by("saved_at", "submission_id").alias("latest_saved_at"),
            F.max(event_time_key)["submission_id"].alias("newest_id"),
            F.max("saved_at").alias("newest_saved_at"),
        )
        .filter(col("latest_saved_at") < col("newest_saved_at"))
    )


def stale_refreshes(requests: DataFrame, submissions: DataFrame) -> DataFrame:
    """Find candidates who saved again after their last result request.

    `seen_submission_id` is their latest submission as of that request.
    """
    last_requests = (
        requests.filter(is_valid_request())
        .groupBy("exam_id", "user_id")
        .agg(F.max("requested_at").alias("last_requested_at"))
    )
    is_after_request = col("saved_at") > col("last_requested_at")
    return (
        join_hot_keys(submissions, last_requests, keys.SITTING_KEY)
        .groupBy(last_requests.columns)
        .agg(
            F.max(when(~is_after_request, col("submission_id"))).alias(
                "seen_submission_id"
            ),
            count_if(is_after_request).alias("later_saves"),
            count_distinct(when(is_after_request, col("subject_id"))).alias(
                "later_subjects"
            ),
        )
        .filter(col("later_saves") > 0)
    )


def _count_orphans(
    source_df: DataFrame, target_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Count null-key and orphan rows, pre-aggregating by key so a hot key is joined only once."""
    is_key_non_null = reduce(
        lambda a, b: a & b, (col(column).isNotNull() for column in key_columns)
    )
    is_orphan = is_key_non_null & col("found").isNull()

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return (
        source_df.groupBy(key_columns)
        .count()
        .join(
            target_df.select(*key_columns, lit(True).alias("found")),
            key_columns,
            "left",
        )
        .agg(
            count_rows_where(lit(True)).alias("n_rows"),
            count_rows_where(~is_key_non_null).alias("null_rows"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
