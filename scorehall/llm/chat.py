"""Format conversations as training windows within a token budget, using only built-in functions.

Each turn is rendered as `<turn>role<text>content</turn>` followed by a newline. If a role or text
contains one of the three markers, a backslash is inserted after its `<`; `unescape` reverses this.

Window boundaries come from prefix sums of the per-turn token counts. Each later window repeats the
system turn and some recent history, but its loss mask excludes the repeated turns, so a model is
trained on each assistant message exactly once.

Long conversations are distributed across tasks, which compute a candidate window for every turn.
The actual sequence of windows is then selected by pointer doubling.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from scorehall.llm.frames import broadcast_if_small, add_row_numbers
from scorehall.operators.joins import join_hot_keys, join_null_safe
from scorehall.operators.ranking import with_running_sum
from scorehall.sources.scratch import iterate, materialize

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
_AFTER_BRACKET = r"(?=\\*(?:turn|text|/turn)>)"

# Conversations with more turns than this are distributed across tasks. Does not affect results.
BLOCK_TURNS = 256
# Each block covers the prefix sums of roughly this many windows. Does not affect results.
BLOCK_WINDOWS = 32


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total tokens and on the turns and tokens of history it repeats."""

    tokens: int = 2048
    history_turns: int = 4
    history_tokens: int = 512

    def __post_init__(self):
        if not 0 < self.tokens < 2**30 or self.history_turns < 0:
            raise ValueError(
                "tokens must lie between 0 and 2^30, and history_turns be at least 0"
            )


def escape(text: Column) -> Column:
    """Escape turn markers in `text`. Text with no marker-like sequences is unchanged."""
    return regexp_replace(text, f"<{_AFTER_BRACKET}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return regexp_replace(text, rf"<\\{_AFTER_BRACKET}", "<")


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn as it appears in a window, so a tokenizer can count its tokens."""
    role, text = (escape(coalesce(part, lit(""))) for part in (role, text))
    return concat(lit(TURN_START), role, lit(TEXT_START), text, lit(TURN_END))


def format_chats(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokens: Column | None = None,
) -> DataFrame:
    """Split conversations into windows of whole turns and render each with its loss mask.

    Returns one row per window: `conv_id`; `first_turn`, the zero-based index of its first new turn;
    `n_repeated`, the number of leading turns repeated from earlier windows; `n_tokens`; `text`; and
    `loss_spans`, the zero-based `start` and `length` in code points of each new assistant message.

    A system turn is pinned to every window only if it is the conversation's first turn. Text is
    never truncated: an oversized turn gets a window without history, with `n_tokens` over budget.

    A null role or text is treated as empty, null turn numbers sort last, and null `conv_id`s form
    one conversation. Ties are broken by role and text, and duplicate rows are kept as separate
    turns. Other columns are ignored, and empty input returns no rows.

    Args:
        turns: DataFrame with `conv_id`, `turn`, `role` and `text` columns.
        budget: Per-window token and history limits.
        tokens: Exact token count of each row's `render_turn` output, clamped to at least 1. If
            omitted or null, falls back to byte length, an upper bound for any byte-level tokenizer.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    n_tokens = coalesce(lit(tokens), octet_length(render_turn(role, text))).cast(
        "bigint"
    )
    turns = turns.select("conv_id", "turn", role, text, greatest(n_tokens, lit(1)))
    turns = turns.toDF("conv_id", "turn", "role", "text", "tokens")

    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.filter(col("count") > BLOCK_TURNS).select("conv_id")
    )
    if not (n_long_convs := long_conv_ids.count()):
        return _render_windows(_window_short_conversations(turns, budget))
    long_conv_ids = broadcast_if_small(long_conv_ids, n_long_convs)
    short_convs = join_null_safe(turns, long_conv_ids, ["conv_id"], "left_anti")
    long_convs = join_null_safe(turns, long_conv_ids, ["conv_id"], "left_semi")
    return _render_windows(_window_short_conversations(short_convs, budget)).union(
        _render_windows(_window_long_conversations(long_convs, budget))
    )


def parse_turns(text: Column) -> Column:
    """Parse a rendered window into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, TEXT_START, 1), TURN_START, -1)
        content = substring_index(turn, TEXT_START, -1)
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def extract_loss_targets(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each of a window's loss spans."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(text, span["start"] + 1, span["length"])),
    )


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation, reconstructed from its windows.

    Use these to verify formatted data against its source. `turns_sha256` covers each turn's role
    and text, each followed by a newline, and `loss_sha256` covers all text in the loss spans.
    Partial SHA-256 digests can't be merged, so unlike formatting, this check holds each entire
    conversation in memory.
    """
    parsed_turns = parse_turns(col("text"))
    new_turns = F.filter(parsed_turns, lambda _, index: index >= col("n_repeated"))
    lines = transform(
        new_turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    targets = extract_loss_targets(col("text"), col("loss_spans"))
    parsed_window = struct("first_turn", lines.alias("lines"), targets.alias("targets"))
    conversations = windows.groupBy("conv_id").agg(
        sort_array(collect_list(parsed_window)).alias("windows"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = flatten("windows.lines")
    loss_text = array_join(flatten("windows.targets"), "")
    return conversations.select(
        "conv_id",
        size(turns).cast("bigint").alias("n_turns"),
        sha2(array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        size("windows").cast("bigint").alias("n_windows"),
    )


def _turn_order() -> list[Column]:
    return [col("turn").isNull(), *map(col, ("turn", "role", "text", "tokens"))]


def _prefix_sums(values: Column) -> Column:
    """Return an array whose element i is the sum of the first i values."""
    initial = array(lit(0).cast("bigint"))
    return aggregate(
        values, initial, lambda acc, x: array_append(acc, array_max(acc) + x)
    )


def _window_span(first: Column, budget: WindowBudget) -> Column:
    """Compute a window's `start` and `end` as indices into `sums`, given its `first` new turn.

    Reads the columns `sums` (token prefix sums), `pinned` (token count of the pinned system turn)
    and `earliest` (lowest index at which history may start).
    """

    def tokens_between(start: Column, end: Column) -> Column:
        return get("sums", end) - get("sums", start)

    def fits_budget(start: Column, end: Column) -> Column:
        return col("pinned") + tokens_between(start, end) <= budget.tokens

    def is_valid_start(start: Column) -> Column:
        return (tokens_between(start, first) <= budget.history_tokens) & fits_budget(
            start, first + 1
        )

    def extend_span(span: Column, step: Column) -> Column:
        end = span["end"] + step
        return when(
            fits_budget(span["start"], end), span.withField("end", end)
        ).otherwise(span)

    latest_start = greatest(first, "earliest")
    candidate_starts = sequence(
        greatest(first - budget.history_turns, "earliest"), latest_start
    )
    start = coalesce(
        array_min(F.filter(candidate_starts, is_valid_start)), latest_start
    )
    initial_span = struct(
        start.alias("start"), first.alias("first"), (first + 1).alias("end")
    )
    binary_search_steps = [
        1 << bit for bit in reversed(range(budget.tokens.bit_length()))
    ]
    return aggregate(lit(binary_search_steps), initial_span, extend_span)


def _window_short_conversations(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per window with its `turns`, collecting each conversation into one array."""
    all_turns = col("turns")
    sums = col("sums")
    earliest = col("earliest")

    def add_turn(spans: Column, index: Column) -> Column:
        is_covered = index < try_element_at(spans, lit(-1))["end"]
        return when(is_covered, spans).otherwise(
            array_append(spans, _window_span(index, budget))
        )

    def build_window(span: Column) -> Column:
        start = span["start"]
        first = span["first"]
        end = span["end"]
        turn_slices = F.slice(all_turns, 1, earliest), F.slice(
            all_turns, start + 1, end - start
        )
        return struct(
            first.alias("first_turn"),
            (earliest + first - start).alias("n_repeated"),
            (col("pinned") + sums[end] - sums[start]).alias("n_tokens"),
            concat(*turn_slices).alias("turns"),
        )

    sorted_turns = sort_array(collect_list(struct(*_turn_order())))
    n_pinned = (all_turns[0]["role"] == "system").cast("int")
    conversations = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    with_prefix_sums = conversations.select(
        "*",
        _prefix_sums(all_turns["tokens"]).alias("sums"),
        n_pinned.alias("earliest"),
        (n_pinned * all_turns[0]["tokens"]).alias("pinned"),
    )
    empty_spans = array().cast("array<struct<start: int, first: int, end: int>>")
    spans = aggregate(sequence(lit(0), size(all_turns) - 1), empty_spans, add_turn)
    return with_prefix_sums.select("conv_id", inline(transform(spans, build_window)))


def _window_long_conversations(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Build the same windows as `_window_short_conversations`, distributing each conversation."""
    numbered_turns, _ = add_row_numbers(
        turns, [col("conv_id"), *_turn_order()], "number"
    )
    spans = materialize(_compute_turn_spans(numbered_turns, budget))
    window_turn_numbers = spans.join(_find_window_starts(spans), "first").selectExpr(
        "first - opening AS first_turn",
        "IF(pinned > 0, 1, 0) + first - start AS n_repeated",
        "explode(concat(IF(pinned > 0, array(opening), array()),"
        " IF(start < end, sequence(start, end - 1), array()))) AS number",
    )
    window_turns = join_hot_keys(window_turn_numbers, numbered_turns, ["number"])
    return window_turns.groupBy("conv_id", "first_turn", "n_repeated").agg(
        F.sum("tokens").alias("n_tokens"),
        sort_array(collect_list(struct("number", "role", "text"))).alias("turns"),
    )


def _compute_turn_spans(numbered_turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Compute each turn's candidate `_window_span`, as row numbers from `opening` to `closing`.

    Each block holds a range of a conversation's prefix sums, plus an overlap of one token budget
    on either side.
    """
    conv_cols = ["opening", "closing", "pinned"]
    block_tokens = BLOCK_WINDOWS * budget.tokens
    conv_bounds = numbered_turns.groupBy("conv_id").agg(
        F.min("number").alias("opening"),
        (F.max("number") + 1).alias("closing"),
        min_by(expr("IF(role = 'system', tokens, 0)"), "number").alias("pinned"),
    )
    token_counts = join_null_safe(
        numbered_turns["conv_id", "number", "tokens"], conv_bounds, ["conv_id"], "inner"
    )
    bucket = expr("(number - opening) DIV ceil(sqrt(closing - opening))")
    prefix_sums = with_running_sum(
        token_counts, ["opening"], ["number"], bucket, "tokens"
    ).selectExpr(
        *conv_cols,
        "number",
        "posexplode(IF(number + 1 = closing, array(ahead, field_size), array(ahead)))"
        " AS (past, sum)",
    )
    block_bound_exprs = (
        f"(sum {sign} {budget.tokens}) DIV {block_tokens}" for sign in "-+"
    )
    replicated_sums = prefix_sums.withColumn(
        "block", explode(sequence(*map(expr, block_bound_exprs)))
    )
    blocks = replicated_sums.groupBy(*conv_cols, "block").agg(
        expr("min(number + past) AS base"),
        sort_array(collect_list("sum")).alias("sums"),
    )
    belongs_to_block = (
        f"sums[place] DIV {block_tokens} = block AND base + place < closing"
    )
    indices = expr(f"filter(sequence(0, size(sums) - 1), place -> {belongs_to_block})")
    earliest = expr("int(greatest(opening + IF(pinned > 0, 1, 0) - base, 0))")
    spans = inline(transform(indices, lambda index: _window_span(index, budget)))
    block_spans = blocks.withColumn("earliest", earliest).select(
        *conv_cols, "base", spans
    )
    return block_spans.selectExpr(
        *conv_cols, *(f"base + {c} AS {c}" for c in block_spans.columns[-3:])
    )


def _find_window_starts(spans: DataFrame) -> DataFrame:
    """Return the `first` turn of each window reachable from the start of its conversation.

    Uses pointer doubling: each turn points to the first turn of the next window, and each iteration
    marks the targets of marked turns and doubles the jump distance. Pointers past the end get a
    unique negative sentinel to avoid skew on the join key.
    """

    def double_pointers(turns: DataFrame) -> DataFrame | None:
        reached = turns.filter("opens AND next >= 0").selectExpr(
            "next AS first", "true AS reached"
        )
        if reached.isEmpty():
            return None
        successors = turns.selectExpr("first AS next", "next AS after_next")
        joined = turns.join(reached, "first", "left").join(successors, "next", "left")
        return joined.selectExpr(
            "first",
            "coalesce(after_next, -1 - first) AS next",
            "coalesce(reached, opens) AS opens",
        )

    pointer_exprs = (
        "IF(end < closing, end, -1 - first) AS next",
        "first = opening AS opens",
    )
    return (
        iterate(spans.selectExpr("first", *pointer_exprs), double_pointers)
        .filter("opens")
        .select("first")
    )


def _render_windows(windows: DataFrame) -> DataFrame:
    def build_loss_span(turn: Column, index: Column) -> Column:
        start = col("ends")[index] + len(f"{TURN_START}assistant{TEXT_START}")
        length = col("ends")[index + 1] - len(TURN_END) - start
        span = struct(
            start.cast("int").alias("start"), length.cast("int").alias("length")
        )
        return when((turn["role"] == "assistant") & (index >= col("n_repeated")), span)

    rendered_turns = transform(
        "turns", lambda turn: render_turn(turn["role"], turn["text"])
    )
    # Wrap in explode so the optimizer doesn't recompute the prefix sums for each turn.
    offsets = explode(
        array(_prefix_sums(transform("parts", lambda part: F.length(part))))
    )
    rendered_windows = windows.withColumn("parts", rendered_turns).withColumn(
        "ends", offsets
    )
    return rendered_windows.select(
        "conv_id",
        col("first_turn").cast("bigint"),
        col("n_repeated").cast("int"),
        "n_tokens",
        array_join("parts", "").alias("text"),
        array_compact(transform("turns", build_loss_span)).alias("loss_spans"),
    )
