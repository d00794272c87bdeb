"""Resolve a single track (field of study) per candidate and exam when their answers conflict."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower

from scorehall import keys, rules
from scorehall.functions.text import max_non_empty_text, is_non_empty
from scorehall.operators.joins import join_hot_keys
from scorehall.sources.scratch import materialize


def resolve_tracks(latest_answers: DataFrame) -> DataFrame:
    """Return each candidate's track per exam, and whether it fell back to the default.

    The alphabetically last non-empty track is selected, which may not be the most frequent.
    """
    max_track = max_non_empty_text("track")
    track = coalesce(max_track, lit(rules.DEFAULT_TRACK))
    sittings = latest_answers.dropna(subset=keys.SITTING_KEY).groupBy(
        "exam_id", "user_id"
    )
    return sittings.agg(track.alias("track"), max_track.isNull().alias("defaulted"))


def filter_to_track(latest_answers: DataFrame) -> DataFrame:
    """Filter to answers that match their candidate's resolved track, dropping those with no track.

    Answers to unknown questions are included, so the row count per candidate is unbounded. The
    track is aggregated and joined back because a window would send all those rows to one task.
    """
    answers_with_track = materialize(latest_answers.filter(is_non_empty("track")))
    distinct_tracks = answers_with_track.select(*keys.SITTING_KEY, "track").distinct()
    resolved = resolve_tracks(distinct_tracks).select(
        *keys.SITTING_KEY, lower("track").alias("resolved")
    )
    joined = join_hot_keys(answers_with_track, materialize(resolved), keys.SITTING_KEY)
    return joined.filter(lower("track") == col("resolved")).drop("resolved")
