"""Score individual candidates on demand, directly from their answer sheets.

These rules intentionally differ from those of a full run: each element specifies its own subject,
the subject must be known in every scheme, UM UGM counts all tracks, UMPTKIN is divided like a
weighted exam, and missing weights aren't computed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from scorehall import keys, rules
from scorehall.functions import marking
from scorehall.functions.numbers import stable_sum
from scorehall.functions.text import max_non_empty_text
from scorehall.operators.joins import join_hot_keys
from scorehall.operators.schemes import with_scheme
from scorehall.operators.scope import is_valid_request, filter_known_users
from scorehall.operators.scoring import mark_answers
from scorehall.operators.sheets import is_first_cell, read_candidate_cells
from scorehall.operators.versions import get_sorted_latest_submissions
from scorehall.sources.scratch import materialize

# Outcomes of a request.
OK = "ok"
INVALID_REQUEST = "invalid_request"
INVALID_DATA = "invalid_data"
NOT_ATTEMPTED = "not_attempted"
USER_NOT_FOUND = "user_not_found"


def read_versioned_cells(latest_sheets: DataFrame) -> DataFrame:
    """Return the result of `read_candidate_cells` with each item's latest version flagged.

    Among elements for the same item, `is_latest` marks the last one in the newest sheet. An element
    may reference another sheet's subject, so sheets are parsed on the map side and only the
    versions of each item are co-located.
    """
    return _flag_latest_cells(read_candidate_cells(latest_sheets))


def read_numbered_cells(submissions: DataFrame) -> DataFrame:
    """Return cells and payloads of the latest `submissions`, grouped by exam, with a `version_no`.

    Within a sitting, `version_no` increases with sheet and element. Each task reads a bounded range
    of sheets, assigns ids from a range sized by `PARTITION_BITS`, and is deterministic on retry.
    """
    cells = read_candidate_cells(
        get_sorted_latest_submissions(submissions), keep_payload=True
    )
    return cells.withColumn("version_no", monotonically_increasing_id())


def with_latest_flag(stored_cells: DataFrame) -> DataFrame:
    """Add the `is_latest` flag to materialized cells, as `read_versioned_cells` does.

    Most items occur once. A bitmap with one bit per item identifies exactly which blocks of a
    candidate's items contain duplicates, and only the cells of these blocks are shuffled.
    """
    block_key = [*keys.SHEET_KEY, "item_block"]
    cells = stored_cells.withColumn("item_block", _item_block())
    n_distinct = bit_count(bit_or(F.expr("shiftleft(1L, item_no & 63)")))
    blocks = (
        cells.dropna(subset=block_key)
        .groupBy(block_key)
        .agg((count("*") > n_distinct).alias("again"))
    )
    blocks_with_duplicates = materialize(blocks.filter("again").select(block_key))
    unique_cells = join_hot_keys(cells, blocks_with_duplicates, block_key, "left_anti")
    flagged_cells = _flag_latest_cells(
        join_hot_keys(cells, blocks_with_duplicates, block_key, "left_semi")
    )
    return (
        unique_cells.withColumn("is_latest", lit(True))
        .unionByName(flagged_cells)
        .drop("item_block")
    )


def score_incremental(
    requests: DataFrame,
    cells: DataFrame,
    exams: DataFrame,
    questions: DataFrame,
    subjects: DataFrame,
    candidates: DataFrame,
) -> DataFrame:
    """Compute the `scheme`, `outcome`, `track` and `total` of each requested exam and user.

    All four come from one pass over the versioned `cells` of the requesters' latest sheets. Track
    and total are null unless the outcome is ok.
    """
    marked_cells = mark_answers(
        with_scheme(cells, exams), questions, subjects, keep_unknown=True
    )
    sittings = requests.select(keys.SITTING_KEY).distinct()
    accounts = filter_known_users(candidates, sittings).selectExpr(
        "user_id", "true AS has_account"
    )
    total = (
        when(_is_scored_by_counters(), marking.counter_total())
        .when(col("scheme").isin(*rules.SCORED_BY_KEY), marking.key_total())
        .otherwise(marking.status_total("n_correct", "points", average_umptkin=False))
    )
    is_ok = col("outcome") == OK
    return (
        with_scheme(sittings, exams)
        .join(_aggregate_sittings(marked_cells), keys.SITTING_KEY, "left")
        .join(accounts, "user_id", "left")
        .withColumn("outcome", _outcome_expr())
        .withColumns(
            {"track": when(is_ok, marking.display_track()), "total": when(is_ok, total)}
        )
        .select("exam_id", "user_id", "scheme", "outcome", "track", "total")
    )


def filter_accepted(outcomes: DataFrame) -> DataFrame:
    """Return the rows whose outcome is ok, dropping the `outcome` column."""
    return outcomes.filter(col("outcome") == OK).drop("outcome")


def filter_rejected(outcomes: DataFrame) -> DataFrame:
    """Return the rows whose outcome is not ok."""
    return outcomes.filter(col("outcome") != OK)


def _item_block() -> Column:
    """Return the index of the 64-item block that a cell belongs to."""
    return shiftright("item_no", 6)


def _flag_latest_cells(cells: DataFrame) -> DataFrame:
    """Add `is_latest`, partitioning cells with a null item key by sheet to avoid candidate skew.

    Adjacent items are shuffled together, which greatly improves compression.
    """
    has_null_key = col("subject_id").isNull() | col("item_no").isNull()
    block_expr = when(has_null_key, col("submission_id")).otherwise(_item_block())
    version_window = Window.partitionBy(*keys.SHEET_KEY, "block").orderBy(
        "item_no", "submission_id", "element_no"
    )
    is_latest = (
        ~lead("item_no").over(version_window).eqNullSafe(col("item_no")) | has_null_key
    )
    return (
        cells.withColumn("block", block_expr)
        .withColumn("is_latest", is_latest)
        .drop("block")
    )


def _aggregate_sittings(marked_cells: DataFrame) -> DataFrame:
    """Aggregate the metrics needed for any scheme's outcome and total, per candidate and exam."""
    is_scored = col("is_latest") & col("marks").isNotNull()
    is_correct = is_scored & marking.is_correct()
    sheet_points = when(is_first_cell(), marking.counter_points("sheet_subject_id"))
    aggregations = {
        "n_elements": count("element_no"),
        "n_usable": count_if(
            col("subject_id").isNotNull() & col("item_no").isNotNull()
        ),
        "n_faulty": count("reason"),
        "n_scorable": count("marks"),
        "n_correct": count_if(is_correct),
        "marks": F.sum(when(is_scored, col("marks"))),
        "counter_points": F.sum(sheet_points),
    }
    track = when(_is_scored_by_counters(), col("sheet_track")).when(
        is_scored, col("track")
    )
    per_track = marked_cells.groupBy(*keys.SITTING_KEY, track.alias("track")).agg(
        marking.weighted_points(is_correct).alias("points"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    return per_track.groupBy(keys.SITTING_KEY).agg(
        max_non_empty_text("track").alias("track"),
        stable_sum(col("points")).alias("points"),
        *(F.sum(name).alias(name) for name in aggregations),
    )


def _outcome_expr() -> Column:
    """Return the first rejection reason, or ok. Malformed sheets are ignored if valid ones exist."""
    has_no_elements = coalesce("n_elements", lit(0)) == 0
    return (
        when(~is_valid_request(), INVALID_REQUEST)
        .when(has_no_elements & (col("n_faulty") > 0), INVALID_DATA)
        .when(has_no_elements, NOT_ATTEMPTED)
        .when(col("n_usable") < col("n_elements"), INVALID_DATA)
        .when(~_is_scored_by_counters() & (col("n_scorable") == 0), NOT_ATTEMPTED)
        .when(col("has_account").isNull(), USER_NOT_FOUND)
        .otherwise(OK)
    )


def _is_scored_by_counters() -> Column:
    return col("scheme").isin(*rules.SCORED_BY_COUNTERS)
