"""Incrementally update candidates' results from streams of saves and refresh requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from scorehall import keys, rules
from scorehall.concurrency import run_concurrently
from scorehall.functions.numbers import round_for_ranking
from scorehall.operators.joins import join_null_safe
from scorehall.operators.ranking import filter_top_ranked, with_shared_rank
from scorehall.operators.refresh import filter_accepted, filter_rejected
from scorehall.operators.schemes import filter_by_schemes
from scorehall.operators.scope import (
    get_exam_scope,
    is_valid_request,
    filter_known_users,
)
from scorehall.operators.scoring import score_by_counters
from scorehall.operators.versions import latest_submissions, range_partition_sheets
from scorehall.plans import refresh
from scorehall.plans.refresh import LAST_OUTCOMES
from scorehall.sources.layouts import user_bucket
from scorehall.sources.scratch import materialize, materialize_dense
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import (
    CANDIDATES,
    RANKINGS,
    REFRESH_REQUESTS,
    SHEET_TYPES,
    Table,
)
from scorehall.streaming.runner import (
    filter_newer_than_stored,
    start_stream,
    state_table,
    lookup_state,
)

LATEST_SHEETS = state_table(
    "latest_sheets", SHEET_TYPES, id_column="submission_id", key=keys.SHEET_KEY
)
SERVED_REQUESTS = state_table(
    "served_requests",
    {
        "exam_id": "bigint",
        "user_id": "bigint",
        "outcome": "string",
        "total": "double",
        "n_requests": "bigint",
        "last_requested_at": "timestamp",
    },
    key=keys.SITTING_KEY,
)
SEEN_REQUESTS = state_table(
    "seen_requests", REFRESH_REQUESTS.types, key=keys.SITTING_KEY
)
REJECTED_REQUESTS = Table(
    "rejected_requests", {**REFRESH_REQUESTS.types, "outcome": "string"}
)
SHEET_COUNTERS = state_table(
    "sheet_counters",
    {column: dtype for column, dtype in SHEET_TYPES.items() if column != "payload"},
    id_column="submission_id",
    key=keys.SHEET_KEY,
)
LIVE_TOTALS = Table(
    "live_totals",
    {"exam_id": "bigint", "user_id": "bigint", "total": "double"},
    key=keys.SITTING_KEY,
    by_exam=True,
)
LIVE_TOP = Table(
    "live_top",
    {
        "exam_id": "bigint",
        "user_id": "bigint",
        "username": "string",
        "total": "double",
        "rank_no": "bigint",
    },
)


def refresh_on_save(
    store: ResultStore,
    saves: DataFrame,
    exams: DataFrame,
    interval: str | None = None,
    exam_year: int = rules.EXAM_YEAR,
) -> StreamingQuery:
    """Recompute a candidate's results from all their sheets whenever one of their saves arrives.

    A rejected refresh leaves the candidate's rows unchanged. `LAST_OUTCOMES` records which stored
    results are still valid, and `get_current_results` returns them.
    """

    def apply_batch(batch: DataFrame) -> None:
        partitioned = range_partition_sheets(
            batch.withColumn("bucket", user_bucket()), "bucket"
        ).rows
        latest = materialize_dense(
            LATEST_SHEETS.conform(latest_submissions(partitioned, ["bucket"]))
        )
        valid_sheets = latest.filter(is_valid_request())
        # With no stored state, no join repartitions the batch, and it already holds every sheet.
        is_initial_load = not store.paths(LATEST_SHEETS)
        updates = filter_newer_than_stored(store, LATEST_SHEETS, valid_sheets)
        store.upsert(LATEST_SHEETS, updates, grouped=is_initial_load)

        sittings = latest.select(keys.SITTING_KEY)
        sheets = (
            valid_sheets
            if is_initial_load
            else lookup_state(store, LATEST_SHEETS, sittings)
        )
        assessment = refresh.assess_requests(store, sittings, exams, sheets)
        refresh.apply_assessment(store, assessment, exam_year)

    return start_stream(store, "refresh_on_save", saves, apply_batch, interval)


def get_current_results(store: ResultStore) -> DataFrame:
    """Return the `refresh_on_save` results whose last refresh succeeded, with recomputed ranks."""
    accepted = filter_accepted(store.read(LAST_OUTCOMES))
    rankings = store.read(RANKINGS).join(accepted, keys.SITTING_KEY, "left_semi")
    scores = rankings.select("exam_id", "user_id", "track", "total")
    return with_shared_rank(scores, ["exam_id"], round_for_ranking("total"), "rank_no")


def serve_requests(
    store: ResultStore,
    requests: DataFrame,
    exams: DataFrame,
    interval: str | None = None,
    exam_year: int = rules.EXAM_YEAR,
) -> StreamingQuery:
    """Upsert each requesting candidate's ranking row and record the request in `SERVED_REQUESTS`.

    A candidate who polls is scored once per micro-batch, and duplicate requests are counted once.
    Requests that can't be served are logged in `REJECTED_REQUESTS`.
    """

    def apply_batch(batch: DataFrame) -> None:
        deduped = materialize(batch.distinct())
        seen = lookup_state(store, SEEN_REQUESTS, deduped)
        new_requests = materialize(
            join_null_safe(deduped, seen, deduped.columns, "left_anti")
        )
        results = materialize(refresh.score_requests(store, new_requests, exams))
        rejected = join_null_safe(
            new_requests, filter_rejected(results), keys.SITTING_KEY, "inner"
        )
        counts = _accumulate_request_counts(
            new_requests,
            lookup_state(store, SERVED_REQUESTS, results[keys.SITTING_KEY]),
        )
        served = join_null_safe(counts, results, keys.SITTING_KEY, "inner")
        run_concurrently(
            store.spark,
            lambda: refresh.upsert_rankings(store, filter_accepted(results), exam_year),
            lambda: store.append(SEEN_REQUESTS, new_requests),
            lambda: store.append(REJECTED_REQUESTS, rejected),
            lambda: store.upsert(SERVED_REQUESTS, served, results),
        )

    return start_stream(store, "serve_requests", requests, apply_batch, interval)


def track_top_candidates(
    store: ResultStore,
    saves: DataFrame,
    exams: DataFrame,
    interval: str | None = None,
    places: int = 10,
) -> StreamingQuery:
    """Maintain a leaderboard in `LIVE_TOP` for each exam that is scored from sheet counters.

    Totals are stored for all candidates, because a new save can lower a top candidate's total and
    move someone else onto the leaderboard.
    """

    def apply_batch(batch: DataFrame) -> None:
        updates = filter_newer_than_stored(
            store, SHEET_COUNTERS, materialize(latest_submissions(batch))
        )
        store.upsert(SHEET_COUNTERS, updates)
        sittings = updates.select(keys.SITTING_KEY)
        totals = score_by_counters(lookup_state(store, SHEET_COUNTERS, sittings), exams)
        store.upsert(LIVE_TOTALS, totals, sittings.distinct())

        exam_ids = get_exam_scope(updates)
        candidates = store.read(CANDIDATES)
        candidate_totals = filter_known_users(
            store.read(LIVE_TOTALS, exam_ids), candidates
        )
        top_ranked = filter_top_ranked(candidate_totals, ["exam_id"], places, "rank_no")
        store.replace_exams(LIVE_TOP, top_ranked.join(candidates, "user_id"), exam_ids)

    eligible_saves = filter_by_schemes(
        saves.dropna(subset="user_id"), exams, rules.SCORED_BY_COUNTERS
    )
    counters = eligible_saves.select(SHEET_COUNTERS.columns)
    return start_stream(store, "track_top_candidates", counters, apply_batch, interval)


def _accumulate_request_counts(
    requests: DataFrame, stored_counts: DataFrame
) -> DataFrame:
    columns = [*keys.SITTING_KEY, "n_requests", "last_requested_at"]
    combined = stored_counts[columns].union(
        requests.select(*keys.SITTING_KEY, lit(1), "requested_at")
    )
    return combined.groupBy(keys.SITTING_KEY).agg(
        F.sum("n_requests").alias("n_requests"),
        F.max("last_requested_at").alias("last_requested_at"),
    )
