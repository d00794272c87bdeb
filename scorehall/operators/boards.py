"""Build ranking rows from scores, and leaderboards from ranking rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct

from scorehall import keys, rules
from scorehall.functions.numbers import round_for_ranking
from scorehall.operators.joins import join_hot_keys
from scorehall.operators.ranking import with_shared_rank
from scorehall.sources.scratch import materialize


def get_max_totals(rankings: DataFrame) -> DataFrame:
    """Return the maximum stored total per exam and user, or null if they have none."""
    return rankings.groupBy("exam_id", "user_id").agg(F.max("total").alias("total"))


def get_non_null_max_totals(rankings: DataFrame) -> DataFrame:
    """Return the maximum stored total for each exam and user with a non-null total."""
    return get_max_totals(rankings.dropna(subset="total"))


def attach_profiles(
    ranked: DataFrame,
    candidates: DataFrame,
    profiles: DataFrame,
    exam_year: int = rules.EXAM_YEAR,
) -> DataFrame:
    """Build the ranking rows of a full run: one per profile of each ranked candidate, at least one.

    Profiles are joined after ranking, so multiple profiles for a user don't affect the ranks.
    """
    usernames = candidates.select("user_id", "username")
    # Add a null profile for users without one. This allows an inner join, which AQE can split on skew.
    unmatched_users = usernames.join(
        profiles.select("user_id").distinct(), "user_id", "left_anti"
    )
    all_profiles = profiles.unionByName(
        unmatched_users.select("user_id"), allowMissingColumns=True
    )
    joined = join_hot_keys(all_profiles, ranked.join(usernames, "user_id"), ["user_id"])
    return joined.withColumn("exam_year", lit(exam_year))


def lookup_profiles(
    df: DataFrame, candidates: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the rows of known users, enriched with the username and a single profile.

    Profiles are deduplicated by taking the maximum, which is deterministic and prefers populated
    ones. An empty institution and province 0 denote missing values and are converted to null.
    """
    profile = struct(
        nullif("institution", lit("")).alias("institution"),
        nullif("province_id", lit(0)).alias("province_id"),
    )
    deduplicated_profiles = profiles.groupBy("user_id").agg(
        F.max(profile).alias("profile")
    )
    usernames = candidates.select(
        "user_id", coalesce("username", lit("")).alias("username")
    )
    joined = df.join(usernames, "user_id").join(
        deduplicated_profiles, "user_id", "left"
    )
    return joined.select(*df.columns, "username", "profile.*")


def rank_refreshed_scores(scores: DataFrame, rankings: DataFrame) -> DataFrame:
    """Add each new score's `rank_no` among the other new scores and all other users' stored rows."""
    other_rankings = rankings.join(scores, keys.SITTING_KEY, "left_anti")
    return with_shared_rank(
        scores,
        ["exam_id"],
        round_for_ranking("total"),
        "rank_no",
        rivals=other_rankings,
    )


def build_leaderboard(
    rankings: DataFrame, candidates: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Return the ranking rows of known users with current usernames, images and province names.

    `sort_place` is the leaderboard order, based on the stored totals rather than the stored ranks.
    A null total is displayed as 0 but sorts last.
    """
    user_rankings = materialize(rankings.drop("username").join(candidates, "user_id"))
    ranked = with_shared_rank(user_rankings, ["exam_id"], col("total"), "sort_place")
    return ranked.join(provinces, "province_id", "left").select(
        "exam_id",
        "user_id",
        "username",
        "track",
        coalesce("total", lit(0.0)).alias("total"),
        coalesce("institution", lit("-")).alias("institution"),
        coalesce("province_id", lit(0)).alias("province_id"),
        "rank_no",
        "province_name",
        "image",
        "sort_place",
    )
