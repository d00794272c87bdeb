"""Find near-duplicate texts by weighted MinHash over their TF-IDF shingles.

Two texts match if they collide in an LSH band and their exact weighted Jaccard similarity meets the
threshold. A duplicate class is a connected component of the resulting match graph.

Pairs within a band are never materialised. Texts are grouped by their centre, the most central text
they share a band with, and split into small tiles. Comparing texts within each tile and against its
centre resolves most groups in linear time. Bands that still span multiple classes are then resolved
from smallest to largest, after pruning by a weight bound that loses no match that could change a
class. Pages that share only a template are pruned, however many there are.

Pages that also share a few teaser snippets pass the bound. In hot bands with many such texts, they
are blocked by their rarest shingles instead, an exact prefix filter (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). A page is then compared only with pages that
share one of its snippets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    max_by,
    octet_length,
    pmod,
    sha1,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from scorehall.llm.batches import (
    Batches,
    flatten_lists,
    map_batches,
    map_groups,
    run_offsets,
    to_lists,
)
from scorehall.llm.frames import broadcast_if_small, deduplicate_by_id
from scorehall.llm.hashing import mix64
from scorehall.llm.shingles import find_shared_shingles
from scorehall.llm.weighted_sampling import (
    band_keys,
    weighted_intersection,
    weighted_samples,
)
from scorehall.operators.components import connected_components
from scorehall.operators.joins import join_hot_keys
from scorehall.sources.scratch import materialize, materialize_result

# Relative tolerance on bounds, so that floating-point summation order can't rule out a match.
_ROUNDING = 1e-9
# Hot bands whose sizes differ by up to this factor are resolved in the same iteration.
_CROWD_SPREAD = 16


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity for a match.
        shingle_words: Words per shingle. Words are split on whitespace, and case is ignored.
        n_bands: LSH bands per signature. With the defaults, a pair exactly at the threshold has a
            false negative rate of 1 in 13,000.
        band_samples: MinHash samples per band.
        tile_size: Approximate maximum texts per tile. Affects only how the work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 24
    band_samples: int = 5
    tile_size: int = 64

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")


def near_duplicate_classes(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each `doc_id` with its `class_id` (the smallest id in its class) and a `kept` flag.

    Identical texts always share a class and count once towards document frequencies. Texts without
    words match only identical texts. Null texts never match, nor do rows with a null id, whose
    class is null. Rows with the same id are deduplicated, keeping the greatest text. Other columns
    are ignored, and empty input gives empty output. Texts are never truncated.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", col("text"))
    duplicates = _find_duplicates(docs, matching)
    return docs.join(duplicates, "doc_id", "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        duplicates["class_id"].isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one unchanged row per class: the one `near_duplicate_classes` marks as `kept`."""
    docs = deduplicate_by_id(docs, "doc_id", col("text"))
    duplicates = _find_duplicates(docs, matching)
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _find_duplicates(docs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return `doc_id` and `class_id` for all documents except the lowest id in each class."""

    def compute_duplicates() -> DataFrame:
        texts = docs.select(col("doc_id").cast("bigint"), "text").dropna()
        exact_duplicates, n_texts, n_bytes = _find_exact_duplicates(texts)
        duplicate_ids = broadcast_if_small(
            exact_duplicates.select("doc_id"), exact_duplicates.count()
        )
        distinct_texts = texts.join(duplicate_ids, "doc_id", "left_anti")
        shingle_words = matching.shingle_words
        threshold = matching.threshold
        sets = find_shared_shingles(
            distinct_texts, n_texts, n_bytes, shingle_words, threshold
        )
        near_classes = _cluster_near_duplicates(
            materialize(_add_bands(sets, matching), compression="zstd"), matching
        )
        exact_classes = join_hot_keys(
            exact_duplicates,
            near_classes.toDF("original", "class_id"),
            ["original"],
            "left",
        )
        exact_classes = exact_classes.select("doc_id", coalesce("class_id", "original"))
        return near_classes.filter("doc_id != class_id").union(exact_classes)

    duplicates = materialize_result(docs.sparkSession, compute_duplicates)
    return broadcast_if_small(duplicates, duplicates.count())


def _find_exact_duplicates(texts: DataFrame) -> tuple[DataFrame, int, int]:
    """Return exact duplicates (`doc_id`, `original`) and the distinct texts' count and bytes."""
    digest = unhex(sha1("text"))
    size = octet_length("text")
    digests = materialize(
        texts.select("doc_id", digest.alias("digest"), size.alias("size"))
    )
    groups = digests.groupBy("digest", "size").agg(
        F.min("doc_id").alias("original"), count("*").alias("n")
    )
    n_texts, n_bytes = groups.agg(count("*"), F.sum("size")).first()
    duplicates = join_hot_keys(digests, groups.filter("n > 1"), ["digest", "size"])
    duplicates = duplicates.filter("doc_id != original").select("doc_id", "original")
    return materialize(duplicates), n_texts, n_bytes or 0


def _add_bands(sets: DataFrame, matching: MatchConfig) -> DataFrame:
    """Add a `bands` column with each text's LSH band keys.

    Shingles unique to a text are sampled as a single element with their combined weight, which
    leaves its collision probability with any other text exactly the same.
    """
    n_bands = matching.n_bands
    n_samples = matching.n_bands * matching.band_samples

    def compute_band_keys(batches: Batches) -> Batches:
        for batch in batches:
            unique_elements = mix64(batch["doc_id"].to_numpy().view(np.uint64)).view(
                np.int64
            )
            unique_weights = batch["total"].to_numpy() - batch["shared"].to_numpy()
            keys = []
            for (elements, weights), element, weight in zip(
                _unpack_shingle_sets(batch), unique_elements, unique_weights
            ):
                if weight > 0:
                    elements = np.append(elements, element)
                    weights = np.append(weights, weight)
                keys.append(
                    band_keys(weighted_samples(elements, weights, n_samples), n_bands)
                )
            bands = to_lists(np.concatenate(keys), np.arange(len(batch) + 1) * n_bands)
            yield batch.append_column("bands", bands)

    return map_batches(
        sets, compute_band_keys, f"{sets.schema.toDDL()}, bands array<bigint>"
    )


def _unpack_shingle_sets(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    (shingles, offsets), (weights, _) = flatten_lists(batch["shingles"]), flatten_lists(
        batch["weights"]
    )
    return list(
        zip(np.split(shingles, offsets[1:-1]), np.split(weights, offsets[1:-1]))
    )


def _cluster_near_duplicates(sets: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the `doc_id` and `class_id` of every text with at least one match."""
    tiles = materialize(
        _assign_tiles(_with_centres(sets), ["centre"], matching.tile_size)
    )
    with_centres = tiles.selectExpr(
        "tile AS task", "explode(array(doc_id, centre)) AS doc_id"
    )
    initial_tasks = with_centres.distinct().withColumn("class_id", col("doc_id"))
    classes = connected_components(_verify(initial_tasks, sets, matching))

    members = _find_unresolved_band_members(
        _with_class_ids(tiles, classes).withColumn("band", explode("bands"))
    )
    while min_size := members.agg(F.min("band_size")).first()[0]:
        is_hot = min_size > matching.tile_size
        max_size = min_size * _CROWD_SPREAD if is_hot else matching.tile_size
        selected = members.filter(col("band_size") <= max_size)
        tasks = (
            _build_hot_band_tasks(selected, sets, matching)
            if is_hot
            else _build_band_tasks(selected, matching)
        )
        edges = materialize(_verify(tasks, sets, matching))
        if not edges.isEmpty():
            classes = connected_components(edges.union(classes))
        members = _find_unresolved_band_members(
            _with_class_ids(members.filter(col("band_size") > max_size), classes)
        )
    return classes.toDF("doc_id", "class_id")


def _centrality() -> Column:
    """Return a sort key on the fraction of shared weight, which ranks originals above variants."""
    shared_fraction = col("shared") / col("total")
    return struct(
        shared_fraction.alias("share"), bitwise_not("doc_id").alias("inverted_id")
    )


def _with_centres(sets: DataFrame) -> DataFrame:
    """Return texts that share a band, with the most central text in their `bands` as `centre`."""
    texts = sets.select(
        "doc_id", "bands", "shared", "total", _centrality().alias("centrality")
    )
    members = texts.select("doc_id", "centrality", explode("bands").alias("band"))
    centres = members.groupBy("band").agg(
        F.max("centrality").alias("best"), count("*").alias("n")
    )
    candidates_by_doc = join_hot_keys(
        members, centres.filter("n > 1"), ["band"]
    ).groupBy("doc_id")
    centre = bitwise_not(F.max("best")["inverted_id"])
    return materialize(
        candidates_by_doc.agg(centre.alias("centre")).join(texts, "doc_id")
    )


def _assign_tiles(texts: DataFrame, key: list[str], tile_size: int) -> DataFrame:
    """Add a `tile` column that hashes texts with the same `key` into buckets of about `tile_size`."""
    tile_counts = texts.groupBy(key).agg(ceil(count("*") / tile_size).alias("n_tiles"))
    tile = xxhash64(*key, pmod(xxhash64("doc_id"), "n_tiles"))
    return (
        join_hot_keys(texts, tile_counts, key).withColumn("tile", tile).drop("n_tiles")
    )


def _with_class_ids(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Set each text's `class_id`, defaulting to its own `doc_id` if it has no match."""
    joined = texts.join(classes.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("component", "doc_id")).drop(
        "component"
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) < F.max(column)


def _find_unresolved_band_members(members: DataFrame) -> DataFrame:
    """Return members of bands that span multiple classes and tiles, with their `band_size`.

    `is_outsider` flags members that are not in the class of the band's most central text.
    """
    band_stats = members.groupBy("band").agg(
        max_by("class_id", "centrality").alias("main_class"),
        (_has_multiple_values("class_id") & _has_multiple_values("tile")).alias(
            "is_open"
        ),
        count("*").alias("band_size"),
    )
    unresolved = join_hot_keys(
        members.drop("band_size"), band_stats.filter("is_open"), ["band"]
    )
    flagged = unresolved.withColumn("is_outsider", col("class_id") != col("main_class"))
    return materialize(flagged.drop("bands", "main_class", "is_open"))


def _build_band_tasks(members: DataFrame, matching: MatchConfig) -> DataFrame:
    """Build one task per distinct set of texts sharing a band. The caller must bound band sizes."""
    texts = sort_array(collect_list(struct("doc_id", "class_id"))).alias("texts")
    by_band = _filter_by_weight_bound(members, matching.threshold).groupBy("band")
    candidate_groups = by_band.agg(
        texts, _has_multiple_values("class_id").alias("is_open")
    ).filter("is_open")
    return (
        candidate_groups[["texts"]]
        .distinct()
        .selectExpr("xxhash64(texts) AS task", "inline(texts)")
    )


def _build_hot_band_tasks(
    members: DataFrame, sets: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Build tasks that cover every possible cross-class match in hot bands.

    If few members are outside a band's main class, comparing them with the whole band takes linear
    time. With many it doesn't, so the band is split by prefix filtering.
    """
    members = materialize(
        _filter_by_weight_bound(
            _tighten_shared_weights(members, sets), matching.threshold
        )
    )
    needs_split = (count_if("is_outsider") > matching.tile_size).alias("is_contested")
    band_flags = members.groupBy("band").agg(needs_split)
    if band_flags.filter("is_contested").isEmpty():
        return _build_tile_pair_tasks(members, matching)

    members = join_hot_keys(members, band_flags, ["band"])
    texts = members.filter("is_contested").select(
        "doc_id", "class_id", "centrality", "tile"
    )
    blocks = _block_by_rare_shingles(
        materialize(texts.distinct()), sets, matching.threshold
    )
    is_small = col("band_size") <= matching.tile_size
    large_blocks = blocks.filter(~is_small)
    centres = large_blocks.groupBy("doc_id").agg(F.min("band").alias("centre"))
    columns = ["band", "doc_id", "class_id", "centre", "is_anchor", "is_outsider"]
    hot_members = large_blocks.join(centres, "doc_id")[columns].union(
        members.filter("NOT is_contested")[columns]
    )
    tasks = _build_band_tasks(blocks.filter(is_small), matching)
    return tasks.union(_build_tile_pair_tasks(materialize(hot_members), matching))


def _block_by_rare_shingles(
    texts: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Block texts by prefix, with one `band` per shingle that could be the rarest in a match.

    All texts sort their shingles in the same order, rarest first. The overlap of two texts is at
    most either one's suffix weight from their first common shingle, so `shared` is set to that.
    """

    def extract_prefixes(batches: Batches) -> Batches:
        for batch in batches:
            frequencies, offsets = flatten_lists(batch["commonness"])
            min_overlap = threshold * batch["total"].to_numpy() * (1 - _ROUNDING)
            prefixes = []
            for row, (shingles, weights) in enumerate(_unpack_shingle_sets(batch)):
                order = np.argsort(
                    frequencies[offsets[row] : offsets[row + 1]], kind="stable"
                )[::-1]
                suffix_weights = np.cumsum(weights[order], dtype=float)
                prefix_idx = np.flatnonzero(suffix_weights >= min_overlap[row])
                prefixes.append(
                    (
                        np.full_like(prefix_idx, row),
                        shingles[order[prefix_idx]],
                        suffix_weights[prefix_idx],
                    )
                )
            rows, bands, shared = (
                pa.array(np.concatenate(parts)) for parts in zip(*prefixes)
            )
            doc_rows = batch.select(["doc_id", "total"]).take(rows)
            yield doc_rows.append_column("band", bands).append_column("shared", shared)

    candidate_sets = sets.drop("bands").join(texts, "doc_id", "left_semi")
    schema = "doc_id bigint, total double, band bigint, shared double"
    members = materialize(map_batches(candidate_sets, extract_prefixes, schema))
    return _find_unresolved_band_members(
        materialize(_filter_by_weight_bound(members, threshold).join(texts, "doc_id"))
    )


def _build_tile_pair_tasks(members: DataFrame, matching: MatchConfig) -> DataFrame:
    """Build one task per pair of tiles that may contain a cross-class match in a hot band.

    Any such match includes a text flagged `is_outsider` and a text flagged `is_anchor`. Only tiles
    that together cover both flags are paired, so a resolved group adds no work.
    """
    texts = members.groupBy("doc_id", "class_id").agg(
        F.min("centre").alias("centre"),
        *(bool_or(name).alias(name) for name in ("is_anchor", "is_outsider")),
    )
    tile_key = ["centre", "is_anchor", "is_outsider"]
    tiles = materialize(_assign_tiles(texts, tile_key, matching.tile_size))

    tiled_members = members.drop("tile").join(tiles.select("doc_id", "tile"), "doc_id")
    query_tiles = tiled_members.filter("is_outsider").selectExpr(
        "band", "NOT is_anchor AS as_anchor", "tile"
    )
    query_tiles = query_tiles.withColumnRenamed("tile", "other").distinct()
    candidate_tiles = tiled_members.selectExpr(
        "band", "explode(array(false, is_anchor)) AS as_anchor", "tile"
    )
    joined = join_hot_keys(
        candidate_tiles.distinct(), query_tiles, ["band", "as_anchor"]
    )
    pairs = joined.selectExpr(
        "array_distinct(sort_array(array(tile, other))) AS pair"
    ).distinct()
    tasks = pairs.select(xxhash64("pair").alias("task"), explode("pair").alias("tile"))
    return join_hot_keys(tasks, tiles, ["tile"]).select("task", "doc_id", "class_id")


def _tighten_shared_weights(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Cap each member's `shared` weight at what its class shares with members of other classes.

    The cap is the total weight of the class's shingles minus those unique to that class.
    """
    texts = sets.join(members.select("doc_id", "class_id").distinct(), "doc_id")
    class_shingles = _collect_class_shingles(
        texts.select("class_id", "shingles", "weights")
    )
    shingle_stats = class_shingles.groupBy("shingle").agg(
        count("*").alias("n"),
        *(F.min(name).alias(name) for name in ("class_id", "weight")),
    )
    negated_unique_weights = shingle_stats.filter("n = 1").select(
        "class_id", -col("weight")
    )
    weights_by_class = (
        class_shingles.select("class_id", "weight")
        .union(negated_unique_weights)
        .groupBy("class_id")
    )
    cross_class_weights = materialize(
        weights_by_class.agg(F.sum("weight").alias("crossing"))
    )
    joined = join_hot_keys(members, cross_class_weights, ["class_id"])
    return joined.withColumn("shared", least("shared", "crossing")).drop("crossing")


def _collect_class_shingles(texts: DataFrame) -> DataFrame:
    """Return the maximum `weight` per class and `shingle`, pre-aggregating within each batch."""
    key = ["class_id", "shingle"]

    def pre_aggregate(batches: Batches) -> Batches:
        for batch in batches:
            class_ids = batch["class_id"].take(batch["shingles"].value_parent_indices())
            columns = [
                class_ids,
                batch["shingles"].flatten(),
                batch["weights"].flatten(),
            ]
            postings = pa.table(columns, [*key, "weight"]).group_by(
                key, use_threads=False
            )
            yield from postings.aggregate([("weight", "max")]).to_batches()

    partial_maxima = map_batches(
        texts, pre_aggregate, "class_id bigint, shingle bigint, weight_max float"
    )
    return partial_maxima.groupBy(key).agg(F.max("weight_max").alias("weight"))


def _filter_by_weight_bound(members: DataFrame, threshold: float) -> DataFrame:
    """Keep members whose weights allow a match in their band, and add an `is_anchor` flag.

    At threshold t, matching texts overlap by at least t / (1 + t) of their combined weight. A text's
    shared weight therefore gives an upper bound, `reach`, on the total weight of any text it matches.
    An *anchor* has `total <= reach`, which must hold for the lower-weight text of any matching pair.
    """
    total = col("total")
    max_match_weight = col("reach")
    max_pair_weight = col("shared") * (1 + 1 / threshold) * (1 + _ROUNDING)
    is_anchor = total <= max_match_weight
    members = members.withColumn("reach", max_pair_weight - total).withColumn(
        "is_anchor", is_anchor
    )
    anchors = members.filter("is_anchor").groupBy("band")
    band_bounds = anchors.agg(
        F.min(total).alias("lightest"), F.max(max_match_weight).alias("furthest")
    )
    joined = join_hot_keys(members, band_bounds, ["band"])
    return joined.filter("lightest <= reach AND total <= furthest").drop(
        "lightest", "furthest"
    )


def _verify(tasks: DataFrame, sets: DataFrame, matching: MatchConfig) -> DataFrame:
    """Verify the candidates in each task and return edges (a, b) connecting all matching classes."""
    n_bands = matching.n_bands
    threshold = matching.threshold

    def find_edges(batch: pa.RecordBatch) -> Batches:
        texts = _TextGroup(
            _unpack_shingle_sets(batch),
            flatten_lists(batch["bands"])[0].reshape(-1, n_bands),
            *(batch[name].to_numpy() for name in ("shared", "total", "class_id")),
        )
        edges = set()
        for start, end in pairwise(run_offsets(batch["task"].to_numpy())):
            edges.update(
                _merge_matching_classes(
                    _TextGroup(*(field[start:end] for field in texts)), threshold
                )
            )
        yield pa.record_batch(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    task_sets = join_hot_keys(tasks, sets.drop("commonness"), ["doc_id"])
    return map_groups(task_sets, "task", find_edges, "a bigint, b bigint")


class _TextGroup(NamedTuple):
    sets: list[tuple[np.ndarray, np.ndarray]]
    bands: np.ndarray
    shared: np.ndarray
    total: np.ndarray
    class_id: np.ndarray


def _merge_matching_classes(
    texts: _TextGroup, threshold: float
) -> Iterator[tuple[int, int]]:
    """Merge the classes of matching texts and return (old, new) class id pairs.

    Only compares texts that share a band, are in different classes and have enough shared weight.
    """

    def is_similar(overlap: np.ndarray, i: int, j: int | slice) -> np.ndarray:
        return overlap >= threshold * (texts.total[i] + texts.total[j] - overlap)

    classes = texts.class_id.copy()
    for i in range(1, len(classes)):
        preceding = slice(i)
        is_candidate = (
            (classes[preceding] != classes[i])
            & (texts.bands[preceding] == texts.bands[i]).any(axis=1)
            & is_similar(
                np.minimum(texts.shared[preceding], texts.shared[i]), i, preceding
            )
        )
        for j in np.flatnonzero(is_candidate).tolist():
            min_id, max_id = sorted((classes[i], classes[j]))
            if min_id < max_id:
                overlap = weighted_intersection(texts.sets[i], texts.sets[j])
                if is_similar(overlap, i, j):
                    classes[classes == max_id] = min_id
    has_changed = classes != texts.class_id
    return zip(texts.class_id[has_changed].tolist(), classes[has_changed].tolist())
