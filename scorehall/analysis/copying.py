"""Cheating detection based on answer revisions, person fit and shared wrong answers.

A *mistake* is a non-empty latest answer whose status is wrong. It is represented by a 64-bit hash
of its subject, item and lower-cased text, so long answers are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lower,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from scorehall import keys
from scorehall.functions.marking import verdict
from scorehall.functions.minhash import minhash_bands
from scorehall.functions.numbers import clamp, snap_to_zero, stddev_or_null
from scorehall.functions.text import lower_or_empty, is_non_empty
from scorehall.operators.components import connected_components
from scorehall.operators.joins import join_hot_keys, skew_join_members
from scorehall.operators.versions import (
    get_latest_answer_attributes,
    get_latest_verdicts,
)
from scorehall.operators.weights import count_attempts, question_difficulty
from scorehall.sources.scratch import materialize

_FINGERPRINT_COLUMNS = ["n_mistakes", "low_bits", "high_bits"]
_PATTERN_KEY = ["exam_id", "pattern"]


def count_answer_revisions(
    answer_log: DataFrame, ids_per_block: int = 2**20
) -> DataFrame:
    """Count answer revisions per candidate and exam, in total and by right/wrong transition.

    Most answers never change, so an aggregation first finds those that do, and only their versions
    are sorted.
    """
    versions = answer_log.dropna(subset=keys.ANSWER_KEY_COLUMNS).select(
        *keys.ANSWER_KEY_COLUMNS,
        "answer_id",
        xxhash64(lower_or_empty("answer")).alias("text"),
        verdict().alias("verdict"),
    )
    has_changed = (F.min("text") < F.max("text")).alias("has_changed")
    answers = materialize(versions.groupBy(keys.ANSWER_KEY_COLUMNS).agg(has_changed))
    changed_versions = join_hot_keys(
        versions, materialize(answers.filter("has_changed")), keys.ANSWER_KEY_COLUMNS
    )
    item_counts = answers.groupBy("exam_id", "user_id").agg(count("*").alias("n_items"))
    revisions = _count_revisions(changed_versions, ids_per_block)
    return item_counts.join(revisions, ["exam_id", "user_id"], "left").fillna(0)


def compute_person_fit(
    answer_log: DataFrame, questions: DataFrame, min_per_outcome: int = 10
) -> DataFrame:
    """Measure how well each candidate's wrong answers in an exam track question difficulty.

    `fit` is the correlation, over their attempts, between being wrong and the question's
    difficulty; it is null if either is constant. A negative fit (solving hard questions rather than
    easy ones) suggests guessing or prior knowledge of the answers. It is `flagged` if the candidate
    has at least `min_per_outcome` correct and as many wrong attempts. Hard questions carry the most
    weight, so this pattern inflates scores.
    """
    attempts = materialize(get_latest_verdicts(answer_log).dropna(subset="verdict"))
    difficulties = materialize(question_difficulty(questions, count_attempts(attempts)))
    stddev_product = stddev_or_null("wrong") * stddev_or_null("difficulty")
    correlation = clamp(
        try_divide(covar_pop("wrong", "difficulty"), stddev_product), -1, 1
    )
    has_enough_data = col("fit").isNotNull() & (
        least("n_correct", "n_wrong") >= min_per_outcome
    )
    return (
        attempts.dropna(subset="user_id")
        .join(difficulties, keys.QUESTION_KEY)
        .withColumn("wrong", (~col("verdict")).cast("double"))
        .groupBy("exam_id", "user_id")
        .agg(
            count_if("verdict").alias("n_correct"),
            count_if(~col("verdict")).alias("n_wrong"),
            snap_to_zero(correlation).alias("fit"),
        )
        .withColumn("flagged", has_enough_data & (col("fit") < 0))
    )


def find_similar_answer_sheets(
    answer_log: DataFrame, min_mistakes: int = 15, min_similarity: float = 0.7
) -> DataFrame:
    """Find pairs of candidates in an exam whose mistake sets have a high Jaccard similarity.

    Identical sets are deduplicated into one *pattern*, and only patterns are compared. MinHash LSH
    proposes pairs and each is then verified exactly, so there are no false positives. Identical
    sets are always found; a pair exactly at the threshold has a 0.1% false negative rate.
    """
    mistakes = materialize(
        _get_wrong_answers(answer_log).select(*keys.SITTING_KEY, "mistake")
    )
    sheets = _with_pattern_ids(
        _fingerprint_mistakes(mistakes, keys.SITTING_KEY, min_mistakes)
    )
    pairs = materialize(_find_similar_patterns(sheets, mistakes, min_similarity))
    for side in "ab":
        pattern_users = _select_with_suffix(sheets, side, "pattern", "user_id")
        pairs = skew_join_members(pairs, pattern_users, ["exam_id", f"pattern_{side}"])
    # Joining a pattern to itself produces self-pairs and both orderings of each user pair.
    is_cross_pattern = col("pattern_a") != col("pattern_b")
    return pairs.filter(
        is_cross_pattern | (col("user_id_a") < col("user_id_b"))
    ).select(
        "exam_id",
        least("user_id_a", "user_id_b").alias("user_a"),
        greatest("user_id_a", "user_id_b").alias("user_b"),
        "n_shared",
        "similarity",
    )


def find_copying_rings(answer_log: DataFrame, min_mistakes: int = 8) -> DataFrame:
    """Cluster users who are connected, across exams, by identical mistakes in a whole subject.

    Mistake sets are compared by a 128-bit fingerprint. Each user is linked only to the lowest user
    id with the same fingerprint, so the number of edges is linear in the number of copies rather
    than quadratic.
    """
    fingerprint_key = [*keys.SUBJECT_KEY, *_FINGERPRINT_COLUMNS]
    sheets = _fingerprint_mistakes(
        _get_wrong_answers(answer_log), keys.SHEET_KEY, min_mistakes
    )
    shared_fingerprints = (
        sheets.groupBy(fingerprint_key)
        .agg(F.min("user_id").alias("first_user"), count("*").alias("n_users"))
        .filter(col("n_users") > 1)
    )
    edges = materialize(
        join_hot_keys(sheets, shared_fingerprints, fingerprint_key).select(
            "user_id", "first_user"
        )
    )
    rings = connected_components(edges.toDF("a", "b")).toDF("user_id", "ring_id")
    ring_sizes = rings.groupBy("ring_id").agg(count("*").alias("ring_size"))
    match_counts = edges.groupBy("user_id").agg(count("*").alias("matched_sheets"))
    members = join_hot_keys(rings, ring_sizes, ["ring_id"]).join(
        match_counts, "user_id"
    )
    return members.select("user_id", "ring_id", "ring_size", "matched_sheets")


def _count_revisions(versions: DataFrame, ids_per_block: int) -> DataFrame:
    """Count revisions within blocks of answer ids, then across block boundaries.

    This mitigates skew: an answer with very many versions is still split across tasks.
    """
    block = floor(col("answer_id") / ids_per_block)
    within_block_window = Window.partitionBy(*keys.ANSWER_KEY_COLUMNS, "block").orderBy(
        "answer_id"
    )
    cross_block_window = Window.partitionBy(keys.ANSWER_KEY_COLUMNS).orderBy("block")
    flags = _revision_flags(col("previous"), col("version"))
    return (
        versions.withColumns({"block": block, "version": struct("text", "verdict")})
        .withColumn("previous", lag("version").over(within_block_window))
        .groupBy(*keys.ANSWER_KEY_COLUMNS, "block")
        .agg(
            min_by("version", "answer_id").alias("version"),
            max_by("version", "answer_id").alias("last_version"),
            *(count_if(flag).alias(name) for name, flag in flags.items()),
        )
        .withColumn("previous", lag("last_version").over(cross_block_window))
        .groupBy(keys.SITTING_KEY)
        .agg(
            *(
                (F.sum(name) + count_if(flag)).alias(name)
                for name, flag in flags.items()
            )
        )
    )


def _revision_flags(previous: Column, current: Column) -> dict[str, Column]:
    changed = previous["text"] != current["text"]
    was_right = previous["verdict"]
    is_right = current["verdict"]
    return {
        "n_revisions": changed,
        "wrong_to_right": changed & ~was_right & is_right,
        "right_to_wrong": changed & was_right & ~is_right,
        "wrong_to_wrong": changed & ~was_right & ~is_right,
    }


def _get_wrong_answers(answer_log: DataFrame) -> DataFrame:
    digest = xxhash64("subject_id", "item_no", lower("answer"))
    mistake = when(~verdict() & is_non_empty("answer"), digest)
    latest = get_latest_answer_attributes(
        answer_log.dropna(subset=keys.ANSWER_KEY_COLUMNS), mistake=mistake
    )
    return latest.dropna(subset="mistake")


def _fingerprint_mistakes(
    mistakes: DataFrame, key_columns: list[str], min_mistakes: int
) -> DataFrame:
    """Return the mistake count and a 128-bit set fingerprint for each key with enough mistakes."""
    fingerprints = mistakes.groupBy(key_columns).agg(
        count("*").alias("n_mistakes"),
        bit_xor("mistake").alias("low_bits"),
        bit_xor(xxhash64("mistake")).alias("high_bits"),
    )
    return materialize(fingerprints.filter(col("n_mistakes") >= min_mistakes))


def _with_pattern_ids(fingerprints: DataFrame) -> DataFrame:
    """Add `pattern`, the lowest user id with the same mistake set in the exam, and `is_shared`."""
    fingerprint_key = ["exam_id", *_FINGERPRINT_COLUMNS]
    patterns = fingerprints.groupBy(fingerprint_key).agg(
        F.min("user_id").alias("pattern"), (count("*") > 1).alias("is_shared")
    )
    return materialize(join_hot_keys(fingerprints, patterns, fingerprint_key))


def _find_similar_patterns(
    sheets: DataFrame, mistakes: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the pattern pairs that reach `min_similarity`. A shared pattern also matches itself."""
    patterns = sheets.filter(col("user_id") == col("pattern"))
    mistakes = mistakes.withColumnRenamed("user_id", "pattern")
    pairs = _find_lsh_candidate_pairs(patterns, mistakes, min_similarity)
    mistakes_a, mistakes_b = (
        mistakes.withColumnRenamed("pattern", f"pattern_{side}") for side in "ab"
    )
    pair_mistakes = join_hot_keys(mistakes_a, pairs, ["exam_id", "pattern_a"])
    shared_mistakes = join_hot_keys(
        pair_mistakes, mistakes_b, ["exam_id", "pattern_b", "mistake"], "left_semi"
    )

    self_pairs = patterns.filter("is_shared").select(
        *_PATTERN_KEY, "pattern", "n_mistakes"
    )
    overlaps = (
        shared_mistakes.groupBy(pairs.columns)
        .agg(count("*").alias("n_shared"))
        .union(self_pairs)
    )
    for side in "ab":
        set_sizes = _select_with_suffix(patterns, side, "pattern", "n_mistakes")
        overlaps = join_hot_keys(overlaps, set_sizes, ["exam_id", f"pattern_{side}"])
    similarity = expr("n_shared / (n_mistakes_a + n_mistakes_b - n_shared)")
    return overlaps.withColumn("similarity", similarity).filter(
        similarity >= min_similarity
    )


def _find_lsh_candidate_pairs(
    patterns: DataFrame, mistakes: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the pattern pairs within an exam that collide in at least one MinHash band.

    The banding depends on the size of each exam. Nearly all buckets hold a single pattern and are
    dropped before the self-join. To avoid duplicates, a pair is emitted only for its lowest shared
    band.
    """
    exam_sizes = patterns.groupBy("exam_id").agg(count("*").alias("n_sets"))
    patterns_with_sizes = join_hot_keys(patterns, exam_sizes, ["exam_id"])
    members = join_hot_keys(mistakes, patterns_with_sizes, _PATTERN_KEY)
    members = members.withColumnsRenamed(
        {"mistake": "member", "n_mistakes": "set_size"}
    )
    signatures = materialize(minhash_bands(members, _PATTERN_KEY, min_similarity))

    bucket_key = ["exam_id", "band"]
    bands = signatures.select(*_PATTERN_KEY, explode("bands").alias("band"))
    collision_buckets = bands.groupBy(bucket_key).count().filter("count > 1")
    collisions_by_pattern = join_hot_keys(
        bands, collision_buckets, bucket_key, "left_semi"
    ).groupBy(_PATTERN_KEY)
    colliding_patterns = materialize(
        collisions_by_pattern.agg(collect_list("band").alias("bands"))
    )
    bands_a, bands_b = (
        _select_with_suffix(colliding_patterns, side, "pattern", "bands").withColumn(
            "band", explode(f"bands_{side}")
        )
        for side in "ab"
    )
    is_canonical_pair = (
        "pattern_a < pattern_b AND band = array_min(array_intersect(bands_a, bands_b))"
    )
    pairs = skew_join_members(bands_a, bands_b, bucket_key).filter(is_canonical_pair)
    return materialize(pairs.select("exam_id", "pattern_a", "pattern_b"))


def _select_with_suffix(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.select(
        "exam_id", *(col(column).alias(f"{column}_{suffix}") for column in columns)
    )
