"""Cluster candidates into segments by their accuracy in each subject."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from scorehall import keys
from scorehall.operators.versions import get_latest_verdicts
from scorehall.sources.scratch import materialize
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import ANSWER_LOG, SUBJECTS, Table

CANDIDATE_SEGMENTS = Table(
    "candidate_segments", {"user_id": "bigint", "attempts": "bigint", "segment": "int"}
)
SEGMENT_PROFILES = Table(
    "segment_profiles",
    {
        "segment": "int",
        "subject_id": "bigint",
        "n_users": "bigint",
        "mean_accuracy": "double",
    },
)


def cluster_candidates(
    store: ResultStore, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Store and return each user's k-means `segment`, and store each segment's size and profile."""
    with store.transaction():
        profiles = materialize(
            build_accuracy_profiles(store.read(ANSWER_LOG), store.read(SUBJECTS))
        )
        assignments = _assign_segments(profiles, n_segments, seed)
        segment_profiles = (
            assignments.select("segment", inline("profile"))
            .groupBy("segment", "subject_id")
            .agg(count("*").alias("n_users"), avg("accuracy").alias("mean_accuracy"))
        )
        store.replace_all(CANDIDATE_SEGMENTS, assignments)
        store.replace_all(SEGMENT_PROFILES, segment_profiles)
    return store.read(CANDIDATE_SEGMENTS)


def build_accuracy_profiles(answer_log: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return each user's `attempts` count and `profile` of per-subject accuracy.

    A profile has one entry per known subject that anyone attempted. Subjects the user did not
    attempt are imputed with the mean accuracy of the users who did.
    """
    known_answers = answer_log.dropna(subset=keys.ANSWER_KEY_COLUMNS).join(
        subjects, "subject_id", "left_semi"
    )
    accuracies = materialize(
        get_latest_verdicts(known_answers)
        .dropna(subset="verdict")
        .groupBy("user_id", "subject_id")
        .agg(
            count("*").alias("attempts"),
            avg(col("verdict").cast("int")).alias("accuracy"),
        )
    )
    entries = collect_list(struct("subject_id", "accuracy"))
    subject_means = accuracies.groupBy("subject_id").agg(
        avg("accuracy").alias("accuracy")
    )
    mean_profile = subject_means.agg(sort_array(entries)).scalar()
    users = accuracies.groupBy("user_id").agg(
        F.sum("attempts").alias("attempts"), map_from_entries(entries).alias("own")
    )

    def impute_accuracy(entry):
        user_accuracy = try_element_at("own", entry["subject_id"])
        return entry.withField("accuracy", coalesce(user_accuracy, entry["accuracy"]))

    profile = transform("mean_profile", impute_accuracy).alias("profile")
    return users.withColumn("mean_profile", mean_profile).select(
        "user_id", "attempts", profile
    )


def _assign_segments(profiles: DataFrame, n_segments: int, seed: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features = profiles.withColumn("features", array_to_vector(col("profile.accuracy")))
    # Every k-means iteration lowers the cost, so it converges without an iteration limit.
    k_means = KMeans(
        k=n_segments, seed=seed, maxIter=2**31 - 1, tol=2e-3, predictionCol="segment"
    )
    return k_means.fit(features).transform(features)
