"""Entity resolution for free-text school names.

Two names are within edit distance 1 if they share a prefix and a suffix with at most one code point
in between. Names are therefore grouped by the prefix and suffix around each position and linked to
the smallest node ID in each group. This avoids pairwise comparisons, so the work is linear in the
total length of the names.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lower,
    md5,
    min_by,
    posexplode,
    regexp_replace,
    split,
    struct,
    trim,
    xxhash64,
)

from scorehall.operators.components import connected_components
from scorehall.operators.joins import join_hot_keys
from scorehall.sources.scratch import materialize


def resolve_institutions(profiles: DataFrame, min_length: int = 8) -> DataFrame:
    """Map each spelling to a canonical school name, with user counts per spelling and per school.

    Case and spacing are normalised. Names with at least `min_length` code points and the same
    digits are also matched transitively through single insertions, deletions or substitutions.
    Null, empty and "-" names are excluded. The canonical name is the most frequent spelling, with
    ties broken by shortest length and then by code point order.
    """
    normalized_name = regexp_replace(trim(lower("institution")), " +", " ")
    valid_profiles = profiles.filter(~normalized_name.isin("", "-")).select(
        "institution", "user_id"
    )
    valid_profiles = materialize(valid_profiles.distinct())
    spelling_counts = valid_profiles.groupBy("institution").agg(
        count("user_id").alias("n_users")
    )
    spellings = materialize(
        spelling_counts.withColumns(
            {"name": normalized_name, "node": md5(normalized_name)}
        )
    )

    names = (
        spellings.filter(F.length("name") >= min_length)
        .select("node", "name")
        .distinct()
    )
    clustered = join_hot_keys(
        spellings, connected_components(_find_typo_links(names)), ["node"], "left"
    )
    school_id = coalesce("component", "node").alias("school")
    clustered = materialize(clustered.select("institution", "n_users", school_id))

    sort_key = struct(-col("n_users"), F.length("institution"), "institution")
    canonical_names = clustered.groupBy("school").agg(
        min_by("institution", sort_key).alias("school_name")
    )
    users_by_school = join_hot_keys(valid_profiles, clustered, ["institution"]).groupBy(
        "school"
    )
    school_sizes = users_by_school.agg(count_distinct("user_id").alias("school_users"))
    resolved = join_hot_keys(
        clustered, canonical_names.join(school_sizes, "school"), ["school"]
    )
    return resolved.select("institution", "school_name", "n_users", "school_users")


def _find_typo_links(names: DataFrame) -> DataFrame:
    """Return edges (a, b) connecting all names within edit distance 1 that have the same digits.

    Prefix characters are hashed with their offset from the start, and suffix characters with their
    offset from the end, so the prefix and suffix hashes are independent running XORs.
    """
    position, length = col("place"), col("length")
    characters = names.select(
        "node",
        F.length("name").alias("length"),
        xxhash64(regexp_replace("name", "[^0-9]", "")).alias("digits"),
        array_append(split("name", ""), "").alias("letters"),
    ).select("node", "length", "digits", posexplode("letters").alias("place", "letter"))
    forward_hash = xxhash64("letter", position)
    reverse_hash = xxhash64("letter", length - position)
    name_window = Window.partitionBy("node")
    hashed = characters.withColumns(
        {
            "before": bit_xor(forward_hash)
            .over(name_window.orderBy(position))
            .bitwiseXOR(forward_hash),
            "rest": bit_xor(reverse_hash).over(name_window.orderBy(position.desc())),
        }
    )
    suffix_hash = explode(array("rest", col("rest").bitwiseXOR(reverse_hash))).alias(
        "after"
    )
    signatures = materialize(hashed.select("node", "digits", "before", suffix_hash))

    match_key = ["digits", "before", "after"]
    groups = signatures.groupBy(match_key).agg(
        F.min("node").alias("first"), count("*").alias("n")
    )
    matches = join_hot_keys(signatures, groups.filter("n > 1"), match_key)
    return matches.selectExpr("node AS a", "first AS b")
