"""Test chat windowing against a pure-Python reference. All conversations are synthetic."""

import random
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

from scorehall.llm import chat
from scorehall.llm.queries import read_table
from scorehall.llm.vocabularies import BYTE_TOKENIZER, resolve_tokenizer_path
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, has_python_step, with_clashing_columns

BUDGET = chat.WindowBudget(tokens=120, history_turns=3, history_tokens=50)
CONTROL_PARTS = ["<", "\\", "turn>", "<turn>", "<text>", "</turn>\n", "<\\/turn>", "$1"]
SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def create_turns_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_clashing_columns(spark.createDataFrame(table))


def expected_windows(turns):
    """Return (first new turn index, token count, included turn indices) for each window."""
    pinned = [0] if turns[0][0] == "system" else []

    def count_tokens(indices):
        return sum(len(turns[i][0]) + len(turns[i][1]) + 3 for i in indices)

    windows = []
    for i in range(len(turns)):
        if i and count_tokens([*windows[-1][1], i]) <= BUDGET.tokens:
            windows[-1][1].append(i)
            continue
        history = list(range(max(i - BUDGET.history_turns, len(pinned)), i))
        while history and (
            count_tokens(history) > BUDGET.history_tokens
            or count_tokens([*pinned, *history, i]) > BUDGET.tokens
        ):
            history.pop(0)
        windows.append((i, sorted({*pinned, *history, i})))
    return [
        (first_turn, count_tokens(indices), indices) for first_turn, indices in windows
    ]


def compute_digests(turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    targets = "".join(text for role, text in turns if role == "assistant")
    hashes = [sha256(text.encode()).hexdigest() for text in (transcript, targets)]
    return len(turns), hashes[0], len(targets), hashes[1]


@pytest.mark.parametrize(
    ("block_turns", "block_windows"), [(1000, 1), (256, 32), (6, 3), (0, 1)]
)
def test_windows_match_reference_for_any_block_size(
    spark, monkeypatch, capsys, block_turns, block_windows
):
    monkeypatch.setattr(chat, "BLOCK_TURNS", block_turns)
    monkeypatch.setattr(chat, "BLOCK_WINDOWS", block_windows)
    rng = random.Random(4)
    roles = ["system", "user", "assistant", "assistant"]
    conversations = [
        [
            (rng.choice(roles), "😀" * rng.choice([0, 3, 9, 20, 40, 130]))
            for _ in range(n + 1)
        ]
        for n in [*range(40), 255, 256, 400]
    ]
    conversations += [
        [("system", "😀" * size), *[("user", "")] * 300] for size in (1, 900)
    ]
    rows = [
        (conv_id, i * i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    token_count = length("role") + length("text") + 3
    windows_df = chat.format_chats(
        create_turns_df(spark, rng.sample(rows, len(rows))), BUDGET, token_count
    )
    parsed_df = windows_df.select(
        *("conv_id", "first_turn", "n_tokens", "n_repeated"),
        chat.parse_turns(col("text")),
        chat.extract_loss_targets(col("text"), col("loss_spans")),
    )
    assert not has_python_step(parsed_df, capsys)
    assert collect_sorted_rows(parsed_df) == [
        (
            *(conv_id, first_turn, n_tokens, indices.index(first_turn)),
            [turns[i] for i in indices],
            [
                turns[i][1]
                for i in indices
                if i >= first_turn and turns[i][0] == "assistant"
            ],
        )
        for conv_id, turns in enumerate(conversations)
        for first_turn, n_tokens, indices in expected_windows(turns)
    ]


def test_template_marks_turns_and_escapes_only_markers(spark):
    rows = [(1, 0, "user", "a < b \\ </turn>"), (1, 1, "assistant", "ok")]
    (window,) = chat.format_chats(create_turns_df(spark, rows)).collect()
    user_turn = "<turn>user<text>a < b \\ <\\/turn></turn>\n"
    assistant_prefix = "<turn>assistant<text>"
    assert window.text == f"{user_turn}{assistant_prefix}ok</turn>\n"
    assert window.loss_spans == [(len(user_turn + assistant_prefix), 2)]


def test_control_strings_and_edge_case_rows_round_trip(spark):
    control_texts = list(map("".join, product(CONTROL_PARTS, repeat=3)))
    long_chat = [
        ("assistant", text)
        for text in [*control_texts, *EDGE_CASE_TEXTS[1:], "long " * 200_000]
    ]
    long_chat += [(text, "as a role") for text in control_texts[:80]]
    edge_cases = [
        (2, None, "user", "last"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 1, None, None),
    ]
    rows = [(None, i, *turn) for i, turn in enumerate(long_chat)]
    rows += edge_cases + [(2, 5, "assistant", "c")] * 2
    sorted_turns = [
        ("", ""),
        *[("assistant", "c")] * 2,
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    actual = collect_sorted_rows(
        chat.digest_conversations(chat.format_chats(create_turns_df(spark, rows)))
    )
    assert [row[:5] for row in actual] == [
        (None, *compute_digests(long_chat)),
        (2, *compute_digests(sorted_turns)),
    ]


@pytest.mark.parametrize("n_turns", [chat.BLOCK_TURNS, chat.BLOCK_TURNS + 1])
def test_tied_turns_with_common_prefix_sort_by_full_text_in_one_window(spark, n_turns):
    texts = [f"{'the same beginning ' * 9}{i}" for i in range(n_turns)]
    turns_df = create_turns_df(spark, [(1, 0, "user", text) for text in texts])
    windows_df = chat.format_chats(turns_df, chat.WindowBudget(tokens=100_000))
    assert collect_sorted_rows(
        windows_df.select(chat.parse_turns(col("text"))["text"])
    ) == [(sorted(texts),)]


def test_windows_with_multiple_new_turns_stay_within_token_budget(spark, sample_dir):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(None, BYTE_TOKENIZER)))
    windows = chat.format_chats(
        read_table(spark, sample_dir, "conversations")
    ).collect()
    assert any(window.n_repeated for window in windows)
    for window in windows:
        assert len(tokenizer.encode(window.text).ids) <= window.n_tokens
        n_new_turns = window.text.count(chat.TURN_END) - window.n_repeated
        assert window.n_tokens <= chat.WindowBudget().tokens or n_new_turns == 1


def test_empty_input_returns_no_windows(spark):
    assert chat.format_chats(create_turns_df(spark, [])).collect() == []
