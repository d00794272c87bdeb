"""Synthetic texts and tables for testing the corpus operators. None of it is real language."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "the and ing ion th er wh sh ly ed ea ou".split(),
    "de": "sch ung keit ein ich ver ge pf tz ä ö ü".split(),
    "es": "ción que ado mente ll rr ñ os ar ue ja ez".split(),
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "a",
        "123 456",
        "\0",
        "  two  spaces ",
        "\t\r\n\x0b\x0c",
        "▁x",
    ),
    *("é    ﻿", "😀 日本語のテキスト", "<s></s><|endoftext|>", "x" * 3000),
]

# Column names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "row result key_0 part count n index length digest payload tile band cell language sums block"
    " score kept shard slot row_number row_number_part class_id piece_ids predicted fingerprint"
).split()


def prose(seed: int, n_words: int = 120, language: str = "en") -> str:
    """Generate sentences of random pseudo-words from the language's syllables."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words, each with one of the text's first three words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(words[:3])
    return " ".join(words)


def create_docs_table(
    texts: Sequence, ids: Sequence | None = None, langs: Sequence | None = None
):
    """Create an Arrow table of documents. By default ids start at 0 and the language is English."""
    return pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(
                ["en"] * len(texts) if langs is None else langs, pa.string()
            ),
        }
    )


def create_docs_df(spark: SparkSession, *columns: Sequence | None) -> DataFrame:
    """Create a DataFrame from `create_docs_table`, with extra columns to expose name collisions."""
    return with_clashing_columns(spark.createDataFrame(create_docs_table(*columns)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of `CLASHING_NAMES`, with the column name as its value."""
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def write_table(data_dir: Path, name: str, table: pa.Table) -> str:
    """Write a corpus table to `data_dir` as Parquet and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_sample(data_dir: str, name: str):
    """Read a corpus table into a pandas DataFrame."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pandas()


def has_python_step(df: DataFrame, capsys) -> bool:
    """Return whether the physical plan contains an operator that runs Python."""
    df.explain()
    plan = capsys.readouterr().out
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
