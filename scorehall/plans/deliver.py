"""Write a single job's results back to a site's tables, updating only what the job changed.

The site's tables may have been edited or appended to since the job ran. Unmapped columns and all
other rows are preserved, and new answers get ids from the site's sequence, not the store's. Each
delivery is safe to rerun, and an interrupted one is completed by rerunning it.
"""

import operator
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from scorehall import keys
from scorehall.concurrency import run_concurrently
from scorehall.operators import refresh, sheets
from scorehall.operators.scope import (
    get_exam_scope,
    filter_by_requests,
    materialize_exams,
)
from scorehall.operators.versions import rebase_ids
from scorehall.plans.ingest import INGEST_REPORT
from scorehall.plans.refresh import LAST_OUTCOMES
from scorehall.sources.delivery import Destination, get_unmapped_columns
from scorehall.sources.locations import Location, named
from scorehall.sources.scratch import job_scratch, materialize, materialize_result
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import (
    ANSWER_LOG,
    QUESTIONS,
    RANKINGS,
    REVIEW_ANSWERS,
    REVIEW_SUBMISSIONS,
    Table,
)

# Maps each table that a refresh updates to the column summed for its control total.
REFRESHED_TABLES = {
    ANSWER_LOG: "item_no",
    REVIEW_ANSWERS: "item_no",
    REVIEW_SUBMISSIONS: "n_correct",
    RANKINGS: "total",
}


def deliver_question_weights(
    store: ResultStore, exams: DataFrame, location: Location
) -> DataFrame:
    """Write the exams' computed weights to the site's question table, changing nothing else.

    Questions without a computed weight are unchanged, and unmatched weights aren't inserted.
    Returns one row per exam with the site's `n_questions`, the number of `questions_updated`, and
    `weights_unmatched`, the number of weights with no matching question at the site.
    """
    exams, exam_ids = materialize_exams(exams)
    site = Destination(store.spark, QUESTIONS, location)

    def deliver() -> DataFrame:
        weights = materialize(store.computed_weights(exam_ids))
        site.update(weights, keys.QUESTION_KEY)
        site_questions = exam_ids.keep(site.read()).select(
            *keys.QUESTION_KEY, lit(True).alias("is_there")
        )
        per_exam = site_questions.join(weights, keys.QUESTION_KEY, "full").groupBy(
            "exam_id"
        )
        counts = per_exam.agg(
            count("is_there").alias("n_questions"),
            count_if(col("is_there") & col("weight").isNotNull()).alias(
                "questions_updated"
            ),
            count_if(col("is_there").isNull()).alias("weights_unmatched"),
        )
        return (
            exams.select("exam_id")
            .join(counts, "exam_id", "left")
            .fillna(0, counts.columns[1:])
        )

    return materialize_result(store.spark, deliver)


def deliver_flat_answers(
    store: ResultStore, exams: DataFrame, location: Location
) -> DataFrame:
    """Overwrite the site's answers for each exam whose last ingest succeeded, even with no rows.

    New rows get ids above the site's maximum id, in version order, so the site resolves the same
    latest answers. Returns one row per exam with whether it was `replaced`, and `n_rows`, its row
    count at the site after the write.
    """
    exams, exam_ids = materialize_exams(exams)
    site = Destination(store.spark, ANSWER_LOG, location)

    def deliver() -> DataFrame:
        succeeded = store.read(INGEST_REPORT, exam_ids).filter(
            col("outcome") == sheets.OK
        )
        ingested_exams = get_exam_scope(succeeded)
        answers = _assign_site_ids(site, store.read(ANSWER_LOG, ingested_exams))
        site.replace_exams(answers, ingested_exams, grouped=True)
        counts = exam_ids.keep(site.read()).groupBy("exam_id").count()
        report = exams.join(succeeded, "exam_id", "left").join(
            counts, "exam_id", "left"
        )
        return report.selectExpr(
            "exam_id", "outcome IS NOT NULL AS replaced", "coalesce(count, 0) AS n_rows"
        )

    return materialize_result(store.spark, deliver)


def deliver_candidate_refresh(
    store: ResultStore, requests: DataFrame, destinations: Mapping[Table, Location]
) -> DataFrame:
    """Replace the site's rows for each requested (exam, user) whose last refresh succeeded.

    Nothing is written unless every destination has the mapped columns. Rankings are written last,
    so a new total is never visible before its underlying answers.

    The returned report reads the site's tables lazily, so filtering it by exam is cheap. It has one
    row per table, exam and user at the site, with `n_rows`, `kept_rows` (rows with a value in an
    unmapped column), a `control_total` of absolute values, and the best `rank_no`.
    """
    if unsupported := [
        table.name for table in destinations if table not in REFRESHED_TABLES
    ]:
        raise ValueError(f"a refresh doesn't change the tables {unsupported}")
    sites = [
        Destination(store.spark, table, location)
        for table, location in destinations.items()
    ]
    run_concurrently(store.spark, *(site.read for site in sites))

    with job_scratch(store.spark):
        outcomes = filter_by_requests(store.read(LAST_OUTCOMES), requests)
        sittings = materialize(
            refresh.filter_accepted(outcomes).select(keys.SITTING_KEY)
        )
        exam_ids = get_exam_scope(sittings)

        def deliver(site: Destination) -> None:
            rows = filter_by_requests(
                store.read(site.table, exam_ids), sittings, exam_ids
            )
            site.replace_keys(_assign_site_ids(site, rows), sittings, grouped=True)

        for is_rankings_batch in (False, True):
            batch = [
                site for site in sites if (site.table is RANKINGS) == is_rankings_batch
            ]
            run_concurrently(store.spark, *(partial(deliver, site) for site in batch))
    return reduce(DataFrame.union, map(_summarize_site_sittings, sites))


def _assign_site_ids(site: Destination, rows: DataFrame) -> DataFrame:
    id_column = site.table.id_column
    return rebase_ids(rows, id_column, site.highest_id()) if id_column else rows


def _summarize_site_sittings(site: Destination) -> DataFrame:
    rows = site.read_whole()
    has_unmapped_value = reduce(
        operator.or_,
        (named(c).isNotNull() for c in get_unmapped_columns(rows)),
        lit(False),
    )
    control_value = F.abs(
        coalesce(col(REFRESHED_TABLES[site.table]).cast("double"), lit(0.0))
    )
    rank = col("rank_no") if site.table is RANKINGS else lit(None)
    sitting_key = (
        col(column).cast("bigint").alias(column) for column in ("exam_id", "user_id")
    )
    return rows.groupBy(lit(site.table.name).alias("table_name"), *sitting_key).agg(
        count("*").alias("n_rows"),
        count_if(has_unmapped_value).alias("kept_rows"),
        F.sum(control_value).alias("control_total"),
        F.min(rank.cast("bigint")).alias("rank_no"),
    )
