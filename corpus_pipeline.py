"""Pipeline that converts raw documents into packed training sequences.

Each stage is materialized to shared storage before the next one reads it, so losing an executor
recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from scorehall.llm import language, minhash, packing, quality
from scorehall.llm.queries import read_table
from scorehall.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and keep confidently classified texts.

    A text is dropped if its most likely language has a probability below 0.65, as in a two-way tie.
    Null and empty texts, and texts without letters, are also dropped. Rows without an id or a label
    are scored like any other, and duplicate rows are kept.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail a quality rule.

    Null and empty texts are dropped as too short. Only the text is checked, so rows without an id
    and duplicate rows are kept.
    """
    return quality.filter_by_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Empty texts are duplicates of each other, and duplicate rows are reduced to one. Null texts and
    rows without an id never match, so they are kept.
    """
    return minhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and return their chunks with their positions in 1024-token sequences.

    Every row is packed, including duplicates and rows without an id. A null or empty text produces
    only the end-of-text token.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("minhash_near_dedup", keep_one_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in the directory `sf_dir`.

    The first stage drops null and empty texts and texts without letters; the third drops duplicate
    rows. Long texts are not truncated. Until the last stage, all other columns pass through
    unchanged, even if they are null or share a name with an operator's output column. An empty
    table produces no rows.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
