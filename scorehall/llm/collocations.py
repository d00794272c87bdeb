"""Mine collocations per language: phrases whose parts rarely occur separately.

Phrases are counted with the `stripes` pattern, in one pass over the texts per phrase length. A
merged stripe holds everything needed about its prefix: the count, the frequent extensions, and the
most frequent extension, which may subsume the prefix.

A phrase can only be frequent if its subphrases are (the Apriori property). Each pass therefore
builds a Bloom filter of frequent phrases, which the next uses to prune nearly all rare ones before
the shuffle. The filter size is capped. If it saturates, the shuffle grows but counts stay exact.
"""

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    concat_ws,
    desc,
    explode,
    instr,
    lit,
    nullif,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    substr,
    when,
    xxhash64,
)

from scorehall.llm import stripes
from scorehall.llm.batches import (
    Batches,
    iter_groups,
    rebatch,
    map_batches,
    sanitize_text,
)
from scorehall.llm.language import UNDETERMINED
from scorehall.operators.joins import join_hot_keys
from scorehall.sources.scratch import materialize, materialize_result

# 32 MB: enough for tens of millions of frequent phrases of a given length.
MAX_FILTER_CELLS = 4 << 20
_PHRASES_PER_CELL = 4
# Amount of text pre-aggregated into one set of stripes before it is emitted to the shuffle.
_COUNTED_BYTES, _COUNTED_ROWS = 8 << 20, 1_000_000
_TEXT_BYTES_PER_BUCKET = 8 << 20
# Hot prefixes that exceed one part of a bucket are split to limit skew. Their number is capped.
_PARTS_PER_BUCKET = 16
_MAX_HOT_PREFIXES = 1_000_000
# Rank each language's phrases within this many hash buckets first, so no task sorts them all.
_RANKING_PARTS = 256
_SCORE_SCALE = 1_000_000
_PHRASE = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumed_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return each language's `top` phrases by the Dice coefficient of their weakest split.

    Texts are lowercased (A to Z only), split into segments at `.,;:!?` and line breaks, and then
    into words at spaces and tabs. A phrase is a sequence of 2 to `max_words` words within a segment
    that occurs at least `min_count` times. It is dropped if a longer phrase containing it has at
    least `subsumed_percent` of its count.

    Returns `lang`, 1-based `rank`, `phrase`, its count `a`, the counts `l` and `r` of its left and
    right parts, the language's word count `n`, and `score` in millionths. Ties between splits go to
    the first; ties between phrases are broken by descending count, then byte order.

    A null `lang` is treated as `und` and a null `text` as empty. Texts are not truncated and rows
    are not deduplicated. Other columns are ignored, and empty input returns no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2, and min_count at least 1")
    lang = when(col("lang").isNull(), UNDETERMINED).otherwise(sanitize_text("lang"))
    texts = docs.select(lang.alias("lang"), sanitize_text("text").alias("text"))

    def compute() -> DataFrame:
        merged = count_phrases(texts, min_count, max_words)
        by_prefix = merged.groupBy("lang", col("prefix").alias("phrase"))
        counts = by_prefix.agg(
            F.sum("total").alias("total"), F.max("strongest").alias("strongest")
        )
        counts = materialize(counts)
        candidates = _explode_extensions(merged.where("prefix != ''"))
        phrases = _drop_subsumed_phrases(candidates, counts, subsumed_percent)
        word_totals = counts.where("phrase = ''").select(
            "lang", col("total").alias("n")
        )
        ranked = _first(_with_weakest_split(phrases, counts), top).join(
            word_totals, "lang"
        )
        return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

    return materialize_result(docs.sparkSession, compute)


def count_phrases(texts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Return merged stripes for the empty prefix and frequent prefixes under `max_words` words."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(n_bytes // _TEXT_BYTES_PER_BUCKET, n_cores)
    levels = [_build_merged_stripes(texts, stripes.PrefixConfig(n_buckets), min_count)]
    while len(levels) < max_words:
        prefix_config = _next_prefixes(levels[-1], n_buckets, len(levels))
        levels.append(_build_merged_stripes(texts, prefix_config, min_count))
    return reduce(DataFrame.union, levels)


def _build_merged_stripes(
    texts: DataFrame, prefix_config: stripes.PrefixConfig, min_count: int
) -> DataFrame:
    def count_batches(batches: Batches) -> Batches:
        for docs in rebatch(batches, _COUNTED_BYTES, _COUNTED_ROWS):
            yield stripes.count_stripes(docs, prefix_config)

    def merge_buckets(batches: Batches) -> Batches:
        for bucket in iter_groups(batches, "bucket"):
            yield stripes.merge_stripes(bucket, min_count)

    partial_stripes = map_batches(texts, count_batches, stripes.MESSAGE_SCHEMA)
    partitioned = partial_stripes.repartition("bucket").sortWithinPartitions("bucket")
    return materialize(map_batches(partitioned, merge_buckets, stripes.MERGED_SCHEMA))


def _explode_extensions(merged: DataFrame) -> DataFrame:
    """Return one row per frequent extension, with its `lang`, `phrase` and count `a`."""
    phrase = concat_ws(" ", nullif("prefix", lit("")), "word").alias("phrase")
    words = merged.select("lang", "prefix", explode("extensions").alias("word", "a"))
    return words.select("lang", phrase, "a")


def _next_prefixes(
    merged: DataFrame, n_buckets: int, length: int
) -> stripes.PrefixConfig:
    """Build the next pass's prefix config from this pass's frequent extensions."""
    totals = merged.agg(F.sum(size("extensions")), F.sum("total")).first()
    n_phrases, n_occurrences = (total or 0 for total in totals)
    n_cells = min(n_phrases // _PHRASES_PER_CELL + 1, MAX_FILTER_CELLS)

    def compute_bloom_bits(batches: Batches) -> Batches:
        for batch in batches:
            cell, bits = stripes.bloom_filter_bits(
                stripes.phrase_keys(batch, length), n_cells
            )
            yield pa.record_batch({"cell": cell, "bits": bits.view(np.int64)})

    bloom_bits = map_batches(
        _explode_extensions(merged), compute_bloom_bits, "cell bigint, bits bigint"
    )
    bits_by_cell = (
        bloom_bits.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[bits_by_cell["cell"].to_numpy()] = bits_by_cell["bits"].to_numpy()

    part_size = (
        n_occurrences // min(n_buckets * _PARTS_PER_BUCKET, _MAX_HOT_PREFIXES) + 1
    )
    hot_prefixes = _explode_extensions(merged).where(col("a") > part_size).toArrow()
    counts = (
        pd.Series(hot_prefixes["a"].to_numpy())
        .groupby(stripes.phrase_keys(hot_prefixes, length))
        .sum()
    )
    return stripes.PrefixConfig(
        n_buckets, length, bloom_filter.view(np.uint64), -(-counts // part_size)
    )


def _widen_count(column_name: str) -> Column:
    """Cast a count column to decimal to avoid overflow in multiplication."""
    return col(column_name).cast("decimal(20, 0)")


def _drop_subsumed_phrases(
    candidates: DataFrame, counts: DataFrame, percent: int
) -> DataFrame:
    """Drop candidates subsumed by a longer phrase. Checking phrases one word longer is enough."""
    suffix = substr("phrase", instr("phrase", " ") + 1)
    extension_counts = counts.select(*_PHRASE, "strongest").union(
        candidates.select("lang", suffix, "a")
    )
    by_phrase = extension_counts.where("strongest > 0").groupBy(_PHRASE)
    joined = candidates.join(
        by_phrase.agg(F.max("strongest").alias("strongest")), _PHRASE, "left"
    )
    is_subsumed = _widen_count("strongest") * 100 >= _widen_count("a") * percent
    return joined.where(~is_subsumed.eqNullSafe(True)).drop("strongest")


def _with_weakest_split(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    n_words = size(split("phrase", " "))
    splits = candidates.withColumn("k", explode(sequence(lit(1), n_words - 1)))
    for name, split_index in (("l", col("k")), ("r", col("k") - n_words)):
        side = call_function("substring_index", col("phrase"), lit(" "), split_index)
        totals = counts.select(
            "lang", col("phrase").alias("side"), col("total").alias(name)
        )
        splits = join_hot_keys(
            splits.withColumn("side", side), totals, ["lang", "side"]
        )
    score = call_function(
        "div",
        _widen_count("a") * (2 * _SCORE_SCALE),
        _widen_count("l") + _widen_count("r"),
    )
    weakest = F.min(struct(score.alias("score"), "k", "l", "r")).alias("weakest")
    return splits.groupBy(*_PHRASE, "a").agg(weakest).select(*_PHRASE, "a", "weakest.*")


def _first(scored: DataFrame, top: int) -> DataFrame:
    for partition_keys in (
        ["lang", pmod(xxhash64("phrase"), lit(_RANKING_PARTS))],
        ["lang"],
    ):
        window = Window.partitionBy(*partition_keys).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        ranked = scored.withColumn("rank", row_number().over(window).cast("bigint"))
        scored = ranked.where(col("rank") <= top)
    return scored
