"""Monitor incoming saves: hourly payload quality metrics and candidate sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    sequence,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from scorehall import keys
from scorehall.functions import json_values
from scorehall.functions.numbers import MINUTE_MICROS, period_number, utc_hour
from scorehall.operators.joins import join_hot_keys
from scorehall.operators.sheets import parse_sheets
from scorehall.sources.scratch import materialize
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import Table
from scorehall.streaming.runner import start_stream, state_table, lookup_state

_KIND_COUNTS = {
    "n_missing": json_values.MISSING,
    "n_malformed": json_values.MALFORMED,
    "n_arrays": json_values.ARRAY,
    "n_other": json_values.OTHER_JSON,
}

PAYLOAD_HEALTH = Table(
    "payload_health",
    {
        "exam_id": "bigint",
        "hour_start": "timestamp",
        **dict.fromkeys(["n_saves", *_KIND_COUNTS], "bigint"),
    },
    key=["exam_id", "hour_start"],
)
SESSIONS = state_table(
    "sitting_sessions",
    {
        "exam_id": "bigint",
        "user_id": "bigint",
        "first_saved_at": "timestamp",
        "last_saved_at": "timestamp",
        "n_saves": "bigint",
        "n_subjects": "bigint",
    },
    key=keys.SITTING_KEY,
)
# The subjects a candidate saved in each period, a tumbling window as long as the session gap.
# A period never overlaps two sessions.
SUBJECT_PERIODS = state_table(
    "subject_periods",
    dict.fromkeys([*keys.SHEET_KEY, "period"], "bigint"),
    key=keys.SITTING_KEY,
)


def monitor_payloads(
    store: ResultStore, saves: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain save counts by payload kind for each exam and UTC hour in `PAYLOAD_HEALTH`."""
    kind_counts = (
        count_if(col("payload_kind") == k).alias(n) for n, k in _KIND_COUNTS.items()
    )
    counts = (
        parse_sheets(saves)
        .groupBy("exam_id", utc_hour("saved_at").alias("hour_start"))
        .agg(count("*").alias("n_saves"), *kind_counts)
    )

    def apply_batch(updated_counts: DataFrame) -> None:
        store.upsert(PAYLOAD_HEALTH, materialize(updated_counts))

    return start_stream(store, "monitor_payloads", counts, apply_batch, interval)


def track_sessions(
    store: ResultStore,
    saves: DataFrame,
    interval: str | None = None,
    gap_minutes: int = 60,
) -> StreamingQuery:
    """Sessionize each candidate's saves into `SESSIONS`, splitting on gaps over `gap_minutes`.

    Spark's session windows need a watermark to emit incremental output, which would drop late
    saves. Instead, new saves are merged with each candidate's stored sessions.
    """
    gap = gap_minutes * MINUTE_MICROS

    def apply_batch(batch: DataFrame) -> None:
        spans = materialize(_aggregate_saves_to_spans(batch, gap))
        sittings = spans.select(keys.SITTING_KEY).distinct()
        stored_sessions = lookup_state(store, SESSIONS, sittings)
        sessions = materialize(
            _sessionize_spans(_aggregate_spans(spans, "period"), stored_sessions, gap)
        )

        stored_periods = lookup_state(store, SUBJECT_PERIODS, sittings)
        batch_periods = SUBJECT_PERIODS.conform(spans).dropna(subset="subject_id")
        store.upsert(
            SESSIONS,
            _count_subjects(sessions, stored_periods.union(batch_periods), gap),
            sittings,
        )
        store.append(SUBJECT_PERIODS, batch_periods.subtract(stored_periods))

    events = saves.dropna(subset=[*keys.SITTING_KEY, "saved_at"]).select(
        *keys.SHEET_KEY, "saved_at"
    )
    return start_stream(store, "track_sessions", events, apply_batch, interval)


def _aggregate_saves_to_spans(saves: DataFrame, gap: int) -> DataFrame:
    """Aggregate saves per sheet and period of length `gap`, which can't contain a session break."""
    per_period = saves.groupBy(
        *keys.SHEET_KEY, period_number("saved_at", gap).alias("period")
    )
    return per_period.agg(
        F.min("saved_at").alias("first_saved_at"),
        F.max("saved_at").alias("last_saved_at"),
        count("*").alias("n_saves"),
    )


def _aggregate_spans(spans: DataFrame, group_column: str) -> DataFrame:
    """Merge spans into one per sitting and `group_column` value."""
    merged = spans.groupBy(*keys.SITTING_KEY, group_column).agg(
        F.min("first_saved_at").alias("first_saved_at"),
        F.max("last_saved_at").alias("last_saved_at"),
        F.sum("n_saves").alias("n_saves"),
    )
    return merged.drop(group_column)


def _sessionize_spans(spans: DataFrame, sessions: DataFrame, gap: int) -> DataFrame:
    """Merge a candidate's spans and sessions that overlap or are at most `gap` apart."""
    window = Window.partitionBy(keys.SITTING_KEY).orderBy("first_saved_at")
    previous_end = F.max("last_saved_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_time = unix_micros("first_saved_at") - unix_micros(previous_end)
    combined = spans.union(sessions.select(spans.columns)).withColumn(
        "after_pause", idle_time > gap
    )
    numbered = combined.withColumn("session_no", count_if("after_pause").over(window))
    return _aggregate_spans(numbered, "session_no")


def _count_subjects(
    sessions: DataFrame, subject_periods: DataFrame, gap: int
) -> DataFrame:
    session_key = [*keys.SITTING_KEY, "first_saved_at"]
    period_range = sequence(
        period_number("first_saved_at", gap), period_number("last_saved_at", gap)
    )
    periods = sessions.select(*session_key, explode(period_range).alias("period"))
    by_session = join_hot_keys(
        subject_periods, periods, [*keys.SITTING_KEY, "period"]
    ).groupBy(session_key)
    counts = by_session.agg(count_distinct("subject_id").alias("n_subjects"))
    return sessions.join(counts, session_key, "left").fillna(0, "n_subjects")
