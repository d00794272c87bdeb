"""Join helpers for nullable keys, skewed keys and many-to-many keys with high fan-out.

None of them forces a broadcast. Spark chooses one when it has seen that a side is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Target number of members per salt bucket (tile) in `skew_join_members`.
_MEMBERS_PER_TILE = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str, *conditions: str
) -> DataFrame:
    """Join on `key` using null-safe equality, and on any additional SQL `conditions`.

    Hot keys are split as in `join_hot_keys`.
    """
    return _join_on_conditions(
        left, right, key, [*(f"{c} <=> right_{c}" for c in key), *conditions], how
    )


def join_hot_keys(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `key` so that skewed keys in `rows` are split across tasks.

    Adaptive query execution (AQE) splits a skewed join only if the join has its own shuffle. It
    can't when an upstream or downstream aggregation on the same key shares that shuffle. Adding the
    key's hash to the condition forces separate shuffles without changing the result.
    """
    left_keys = ", ".join(key)
    right_keys = ", ".join(f"right_{column}" for column in key)
    hash_condition = f"xxhash64({left_keys}) = xxhash64({right_keys})"
    return _join_on_conditions(
        rows, lookup, key, [hash_condition, *(f"{c} = right_{c}" for c in key)], how
    )


def skew_join_members(
    rows: DataFrame, members: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Perform a salted inner join that spreads keys with very many members across tasks.

    Spark splits a skewed join by input size, but here the skew is in the output. Each key's members
    are therefore hashed into salt buckets (`tile`), and each row is replicated to all its key's buckets.
    """
    bucket_counts = members.groupBy(*key).agg(
        ceil(count("*") / _MEMBERS_PER_TILE).alias("n_tiles")
    )
    member_salt = pmod(xxhash64(*members.columns), "n_tiles").alias("tile")
    all_salts = explode(sequence(lit(0), col("n_tiles") - 1)).alias("tile")
    salted_members = join_hot_keys(members, bucket_counts, key).select(
        *members.columns, member_salt
    )
    replicated_rows = join_hot_keys(rows, bucket_counts, key).select(
        *rows.columns, all_salts
    )
    return replicated_rows.join(salted_members.hint("merge"), [*key, "tile"]).drop(
        "tile"
    )


def _join_on_conditions(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    conditions: Sequence[str],
    how: str,
) -> DataFrame:
    """Rename the right join keys to `right_<name>`, join on `conditions`, then drop those keys."""
    rename_map = {column: f"right_{column}" for column in key}
    joined = left.join(
        right.withColumnsRenamed(rename_map), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*rename_map.values())
