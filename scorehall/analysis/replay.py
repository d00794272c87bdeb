"""Compute the rank each refresh request would get if requests were processed in timestamp order.

Processing a request replaces the candidate's stored rows with one row holding the new total. The
ranking table at any point in time is therefore a sum of +1/-1 deltas keyed by total and timestamp,
and a rank comes from summing the deltas with a higher total at or before the request. Joining every
request to every delta would be quadratic in the size of an exam.

Instead, each exam's distinct totals are indexed in descending order. One index is less than another
exactly when it has a 0 at their most significant differing bit. For each bit position and prefix of
higher bits, the deltas with a 0 bit are accumulated over time, and a request adds that running sum
for each of its 1 bits. This needs O(n log n) rows and only running sums, which are bucketed by time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    floor,
    getbit,
    length,
    lit,
    sequence,
    unix_micros,
    when,
)

from scorehall import keys
from scorehall.functions.numbers import MINUTE_MICROS, round_for_ranking
from scorehall.operators.joins import join_hot_keys
from scorehall.operators.ranking import with_running_sum, compute_score_positions
from scorehall.sources.scratch import materialize

_BEFORE_ALL_REQUESTS = -(2**62)
_EVENT_KEY = ["exam_id", "score", "micros"]
_PREFIX_KEY = ["exam_id", "bit_no", "prefix"]


def replay_refresh_ranks(
    requests: DataFrame, scores: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Return the total and `rank_no` for each distinct request from a candidate in `scores`.

    Requests with the same timestamp see each other's updates.
    """
    scored_requests = requests.distinct().join(
        scores.select(*keys.SITTING_KEY, "total"), keys.SITTING_KEY
    )
    scored_requests = materialize(scored_requests)
    higher_counts = _count_higher_scores(
        materialize(_compute_ranking_deltas(scored_requests, rankings))
    )
    event_columns = {
        "score": round_for_ranking("total"),
        "micros": unix_micros("requested_at"),
    }
    rank_no = (coalesce("n_higher", lit(0)) + 1).alias("rank_no")
    joined = scored_requests.withColumns(event_columns).join(
        higher_counts, _EVENT_KEY, "left"
    )
    return joined.select("exam_id", "user_id", "requested_at", "total", rank_no)


def _compute_ranking_deltas(
    scored_requests: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Compute the net `change` in ranking row count per event key, flagging requests as `asked`."""

    def to_events(df: DataFrame, micros: Column, delta: int) -> DataFrame:
        score = round_for_ranking("total").alias("score")
        return df.select(
            "exam_id", score, micros.alias("micros"), lit(delta).alias("change")
        )

    stored = rankings.dropna(subset="total")
    upserts = scored_requests.groupBy(*keys.SITTING_KEY, "total").agg(
        F.min("requested_at").alias("served_at")
    )
    replaced = join_hot_keys(stored, upserts.drop("total"), keys.SITTING_KEY)
    return (
        to_events(stored, lit(_BEFORE_ALL_REQUESTS), 1)
        .union(to_events(replaced, unix_micros("served_at"), -1))
        .union(to_events(upserts, unix_micros("served_at"), 1))
        .union(to_events(scored_requests, unix_micros("requested_at"), 0))
        .groupBy(_EVENT_KEY)
        .agg(
            F.sum("change").alias("change"), bool_or(col("change") == 0).alias("asked")
        )
    )


def _count_higher_scores(deltas: DataFrame) -> DataFrame:
    """Compute `n_higher`, the sum of deltas with a higher score as of each request event."""
    scores = deltas.select("exam_id", "score").distinct()
    score_indexes = compute_score_positions(scores, ["exam_id"], "score").select(
        "exam_id",
        "score",
        col("ahead").alias("number"),
        length(F.bin("field_size")).alias("n_bits"),
    )
    bits = (
        deltas.join(materialize(score_indexes), ["exam_id", "score"])
        .withColumn("bit_no", explode(sequence(lit(0), col("n_bits") - 1)))
        .withColumn("prefix", expr("shiftright(number, bit_no + 1)"))
        .withColumn("is_one", getbit("number", "bit_no") == 1)
    )
    zero_bit_sum = F.sum(when(col("is_one"), 0).otherwise(col("change"))).alias("added")
    timeline = bits.groupBy(*_PREFIX_KEY, "micros").agg(zero_bit_sum)
    minute_bucket = floor(col("micros") / MINUTE_MICROS)
    running_sums = with_running_sum(
        timeline, _PREFIX_KEY, ["micros"], minute_bucket, "added"
    )
    return (
        bits.filter(col("asked") & col("is_one"))
        .join(running_sums, [*_PREFIX_KEY, "micros"])
        .groupBy(_EVENT_KEY)
        .agg(F.sum(col("ahead") + col("added")).alias("n_higher"))
    )
