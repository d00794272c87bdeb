"""Split CSV files into records in parallel, with one task per file block.

Quoted fields may contain line breaks, so Spark's built-in reader uses one task per multiline file.
However, a line starts inside quotes if and only if an odd number of preceding lines *toggle* the
quote state, i.e. contain an odd number of quotes. This prefix sum can be computed per block.
It is taken over *runs* of 64 lines, each encoded as a bitmask, to avoid shuffling the lines.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
)

from scorehall.operators.joins import join_hot_keys
from scorehall.sources.scratch import materialize, materialize_dense

# Matches a line of correctly quoted fields. The last field may continue on the next line.
_FIELD = r'(?:"(?:[^"]++|"")*+(?:"|\z)|[^",]*+)'
_WELL_QUOTED = rf"\A\uFEFF?+{_FIELD}(?:,{_FIELD})*+\z"
_RUN_KEY = ["file", "block", "run"]


class CsvRecords(NamedTuple):
    """Records and per-file metadata from a set of CSV files.

    Attributes:
        files: Each `file` with its `header`, and the first `broken_line` if its quoting is invalid.
        records: The `file`, `header` and raw text of each `record` in the valid files.
        n_empty: Number of empty files (no header), which are not included in `files`.
    """

    files: DataFrame
    records: DataFrame
    n_empty: int


def split_records(spark: SparkSession, path: str, line_sep: str) -> CsvRecords:
    """Validate quoting in the files at `path` and split them into records, skipping blank lines."""
    text = spark.read.text(path, lineSep=line_sep)
    lines = _index_lines(text)
    headers = lines.filter("block = 0 AND line_no = 1").select(
        "file", col("line").alias("header")
    )
    files = materialize(headers.join(_find_malformed_lines(lines), "file"))

    valid_files = files.filter("broken_line IS NULL").drop("broken_line")
    body = join_hot_keys(lines.filter("line_no > 1"), valid_files, ["file"])
    is_complete = expr("toggles = 0 AND n_toggled % 2 = 0")
    complete = body.filter(is_complete & (col("line") != "")).select(
        "file", "header", "line"
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    parts = body.filter(~is_complete).groupBy("file", "header", expr("n_toggled DIV 2"))
    merged = parts.agg(array_join(sorted_lines, line_sep).alias("line")).select(
        complete.columns
    )
    n_empty = len(text.inputFiles()) - files.count()
    return CsvRecords(
        files, complete.union(merged).withColumnRenamed("line", "record"), n_empty
    )


def _index_lines(text: DataFrame) -> DataFrame:
    """Return each `line` with its `line_no`, `toggles` flag and prior toggle count `n_toggled`.

    For runs entirely outside quotes, `n_toggled` only needs to be even, so it is set to 0.
    """
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    lines = text.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
        (n_quotes % 2).alias("toggles"),
    )
    lines = materialize_dense(lines).selectExpr(
        "*", "place DIV 64 AS run", "int(place % 64) AS at"
    )

    window = Window.partitionBy("file").orderBy("block")
    aggs = {"lines": count("*"), "toggles": F.sum("toggles")}
    block_offsets = lines.groupBy("file", "block").agg(
        F.min("place").alias("first_place"),
        *(
            (F.sum(agg).over(window) - agg).alias(f"earlier_{name}")
            for name, agg in aggs.items()
        ),
    )
    lines = lines.join(materialize(block_offsets), ["file", "block"])
    return lines.join(
        materialize(_find_multiline_runs(lines)), _RUN_KEY, "left"
    ).selectExpr(
        *("file", "block", "line", "toggles"),
        "earlier_lines + place - first_place + 1 AS line_no",
        "coalesce(before_run + bit_count(toggling & ~shiftleft(-1L, at)), 0) AS n_toggled",
    )


def _find_multiline_runs(lines: DataFrame) -> DataFrame:
    """Return the runs that overlap a multiline record, with a bitmask of their `toggling` lines."""
    toggle_mask = bit_or(expr("shiftleft(bigint(toggles), at)")).alias("toggling")
    window = Window.partitionBy("file", "block").orderBy("run")
    n_toggles = col("n_toggles")
    toggles_before_run = (
        col("earlier_toggles") + F.sum(n_toggles).over(window) - n_toggles
    )
    return (
        lines.groupBy(*_RUN_KEY, "earlier_toggles")
        .agg(toggle_mask, F.sum("toggles").alias("n_toggles"))
        .select(*_RUN_KEY, "toggling", toggles_before_run.alias("before_run"))
        .filter("toggling != 0 OR before_run % 2 = 1")
    )


def _find_malformed_lines(lines: DataFrame) -> DataFrame:
    quote_prefix = when(col("n_toggled") % 2 == 1, '"').otherwise("")
    is_malformed = ~concat(quote_prefix, "line").rlike(_WELL_QUOTED)
    unclosed_quote_line = when(F.sum("toggles") % 2 == 1, F.max("line_no"))
    first_malformed = coalesce(
        F.min(when(is_malformed, col("line_no"))), unclosed_quote_line
    )
    return lines.groupBy("file").agg(first_malformed.alias("broken_line"))
