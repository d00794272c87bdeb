"""Export results to the fixed destination tables that a site reads."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from scorehall import keys
from scorehall.concurrency import run_concurrently
from scorehall.operators.scope import materialize_exams
from scorehall.operators.versions import rebase_ids
from scorehall.sources.delivery import Destination
from scorehall.sources.locations import Location
from scorehall.sources.readers import Source
from scorehall.sources.scratch import materialize
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import (
    QUESTIONS,
    RANKINGS,
    REVIEW_ANSWERS,
    REVIEW_SUBMISSIONS,
    Table,
)

# Exportable tables, each mapped to the column summed for its control total.
CONTROL_COLUMNS = {
    RANKINGS: "total",
    QUESTIONS: "weight",
    REVIEW_ANSWERS: "item_no",
    REVIEW_SUBMISSIONS: "n_correct",
}
# Merge keys that match incoming rows to existing destination rows.
_MERGE_KEYS = {
    RANKINGS: keys.SITTING_KEY,
    QUESTIONS: keys.QUESTION_KEY,
    REVIEW_ANSWERS: keys.ANSWER_KEY_COLUMNS,
    REVIEW_SUBMISSIONS: ["submission_id"],
}


def export_results(
    source: Source, exams: DataFrame, destinations: Mapping[Table, Location]
) -> DataFrame:
    """Overwrite the exams' rows in each destination with those in `source` and return a report.

    Destination-only columns, such as question text, are preserved for the matching question,
    candidate, answer or sheet. Review answer ids start above the highest id retained in the
    destination. Question rows are fully replaced; `deliver_question_weights` updates only weights.

    The report is computed from the destinations. It has one row per table and exam that is
    requested or present there: whether it was `replaced`, its `old_rows`, and its post-export
    `n_rows`, distinct `n_users` and `control_total` (sum of absolute values). Rerun an interrupted
    export to complete it.
    """
    if unsupported := [
        table.name for table in destinations if table not in CONTROL_COLUMNS
    ]:
        raise ValueError(f"the tables {unsupported} hold no results for a site")
    exams, exam_ids = materialize_exams(exams)

    def export_table(target: Destination) -> DataFrame:
        old_counts = materialize(
            target.read().groupBy("exam_id").agg(count("*").alias("old_rows"))
        )
        df = source.read(target.table, exam_ids)
        if target.table.id_column:
            df = rebase_ids(
                df, target.table.id_column, target.highest_id(outside=exam_ids)
            )
        is_stored = isinstance(source, ResultStore) and bool(
            source.paths(target.table, exam_ids)
        )
        grouped = is_stored and target.table.by_exam
        target.replace_exams(df, exam_ids, _MERGE_KEYS[target.table], grouped)
        return materialize(
            _build_export_report(target.table, exams, old_counts, target.read())
        )

    targets = [
        Destination(source.spark, table, location)
        for table, location in destinations.items()
    ]
    run_concurrently(source.spark, *(target.read for target in targets))
    reports = run_concurrently(
        source.spark, *(partial(export_table, target) for target in targets)
    )
    return reduce(DataFrame.union, reports)


def _build_export_report(
    table: Table, exams: DataFrame, old_counts: DataFrame, df: DataFrame
) -> DataFrame:
    user_id = col("user_id") if "user_id" in table.types else lit(None)
    new_stats = df.groupBy("exam_id").agg(
        count("*").alias("n_rows"),
        count_distinct(user_id).alias("n_users"),
        F.sum(F.abs(col(CONTROL_COLUMNS[table]).cast("double"))).alias("control_total"),
    )
    replaced_exams = exams.select("exam_id", lit(True).alias("replaced"))
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    combined = reduce(union_by_name, [replaced_exams, old_counts, new_stats])
    sums = (
        F.sum(name).alias(name)
        for name in ("old_rows", "n_rows", "n_users", "control_total")
    )
    report = combined.groupBy("exam_id").agg(
        (count("replaced") > 0).alias("replaced"), *sums
    )
    return report.fillna(0, report.columns[2:]).select(
        lit(table.name).alias("table_name"), "*"
    )
