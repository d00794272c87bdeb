"""Tests for the three answer sheet parsing modes. All payloads, valid or malformed, are synthetic."""

import json
import random
import re
from decimal import Decimal

import pytest

from scorehall.operators import sheets
from scorehall.operators.scoring import mark_answers
from scorehall.sources.tables import QUESTIONS, SUBJECTS, SUBMISSIONS
from tests.builders import create_df
from tests.comparison import collect_sorted_rows

SHEET_SUBJECT, SHEET_TRACK = 7, '"Own"'
COLUMNS = (
    "submission_id",
    "element_no",
    "subject_id",
    "item_no",
    "status",
    "answer",
    "track",
)
FIELDS = ("id_mapel", "no_soal", "status", "jawaban", "peminatan")

PAYLOADS_BY_KIND = {
    "missing": [None, ""],
    "array": [
        "[]",
        " [ 1 , null ]\n",
        "[[]]",
        '[{"seal":"1"}]',
        '[{"a":1,"a":2}]',
        '["\\\\"]',
    ],
    "other": [
        "null",
        "5",
        '""',
        '"[]"',
        "true",
        '{"no_soal":1}',
        '"[{\\"no_soal\\":1}]"',
    ],
    "malformed": [
        *(
            " ",
            "[",
            '[{"no_soal":1',
            "[{'no_soal':1}]",
            "[1] x",
            "[][]",
            "[],[]",
            "[]]",
            "1,2",
        ),
        *(
            "[1,]",
            '[{"a":1,}]',
            "[NaN]",
            "[01]",
            "[.5]",
            "[+1]",
            "[{a:1}]",
            "[/**/]",
            "undefined",
        ),
        *("[{1:2}]", "[1.]", "[-]", "[1e]", "[1 2]", '[{"a":2.5x}]', '["a"1]'),
        *(
            '["a\tb"]',
            '[{"a":"b\nc"}]',
            '["\\x"]',
            '[{"a":"\\x"}]',
            '[],[{"seal":"0"}]',
        ),
        "\N{ZERO WIDTH NO-BREAK SPACE}[]",
    ],
}
VALUES = [
    *(
        "0",
        "-0",
        "0.0",
        "1",
        "3",
        "2.6",
        "-0.5",
        "2.0",
        "2147483647",
        "2147483648",
        "-2147483648",
    ),
    *("9007199254740993", "true", "false", "null", "[]", '["A"]', '{"no_soal":1}'),
    *map(
        json.dumps, ["", " ", "0", "3", " 4 ", "2.9", "1e1", "0x1", "1d", "NaN", "n/a"]
    ),
    *(
        "0.0005",
        "12345678.5",
        "1e400",
        "1.50",
        "1E2",
        "25e-1",
        "0e9",
        "2.99999999999999999999",
    ),
    *map(json.dumps, ["_", "_1", "$1", "#0"]),
    *map(json.dumps, ["2.99999999999999999999", "\x013", "+.4e1", "3.", "."]),
    *map(
        json.dumps,
        ["true", "false", "null", "[]", "{}", '"A"', '"', "\\", "é\n", "a: 0", "😀"],
    ),
]


def create_submissions_df(spark, payloads):
    rows = [
        (i, 1, 1, SHEET_SUBJECT, payload, SHEET_TRACK)
        for i, payload in enumerate(payloads)
    ]
    return create_df(spark, SUBMISSIONS, rows)


def random_payloads(count):
    rng = random.Random(3)

    def generate_element():
        if rng.random() < 0.08:
            return rng.choice(VALUES)
        names = [name for name in FIELDS for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))]
        values = VALUES if rng.random() < 0.4 else [v for v in VALUES if v[0] in '"123']
        return (
            "{" + ",".join(f'"{name}" : {rng.choice(values)}' for name in names) + "}"
        )

    valid_payloads = [
        "[" + ",".join(generate_element() for _ in range(rng.randrange(4))) + "]"
        for _ in range(count)
    ]
    return valid_payloads + [
        payload[: rng.randrange(len(payload))] for payload in valid_payloads[:200]
    ]


class RawJsonNumber(str):
    """A JSON number stored as its original source text."""


def parse_elements(payload):
    try:
        document = json.loads(
            payload, parse_int=RawJsonNumber, parse_float=RawJsonNumber
        )
    except ValueError:
        return []
    return document if isinstance(document, list) else []


def reference_number(element, field, bits, lenient):
    value = element.get(field, [])
    if lenient and (
        value is None or isinstance(value, bool) or str(value).strip() == ""
    ):
        return int(value is True)
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?\.?\d[\d.]*([eE]-?\d+)? *", value
    ):
        if -(2 ** (bits - 1)) <= int(Decimal(value)) < 2 ** (bits - 1):
            return int(Decimal(value))
    return None


def reference_texts(element, lenient):
    def extract_text(field):
        value = element.get(field)
        is_zero = value is False or (
            isinstance(value, RawJsonNumber) and Decimal(value) == 0
        )
        if value is None or isinstance(value, (list, dict)) or (lenient and is_zero):
            return ""
        return value if isinstance(value, str) else json.dumps(value)

    texts = (
        extract_text("status"),
        extract_text("jawaban"),
        extract_text("peminatan") or SHEET_TRACK,
    )
    return tuple(value.replace('"', "") for value in texts)


@pytest.mark.parametrize("kind", PAYLOADS_BY_KIND)
def test_payloads_are_classified_by_kind(spark, kind):
    submissions_df = create_submissions_df(spark, PAYLOADS_BY_KIND[kind])
    for parsed_df in (
        sheets.parse_sheets(submissions_df),
        sheets.read_candidate_cells(submissions_df),
    ):
        actual = dict(collect_sorted_rows(parsed_df, "submission_id", "payload_kind"))
        assert {
            PAYLOADS_BY_KIND[kind][i]: k for i, k in actual.items()
        } == dict.fromkeys(PAYLOADS_BY_KIND[kind], kind)


@pytest.mark.parametrize("lenient", [False, True])
def test_answers_match_reference_parser(spark, lenient):
    payloads = random_payloads(3000)
    expected = [
        (
            submission_id,
            element_no,
            SHEET_SUBJECT,
            item_no,
            *reference_texts(element, lenient),
        )
        for submission_id, payload in enumerate(payloads)
        for element_no, element in enumerate(parse_elements(payload))
        if isinstance(element, dict)
        and (item_no := reference_number(element, "no_soal", 32, lenient)) is not None
    ]
    actual_df = sheets.explode_answers(create_submissions_df(spark, payloads), lenient)
    assert collect_sorted_rows(actual_df, *COLUMNS) == expected


def test_candidate_answers_match_reference_parser(spark):
    payloads = random_payloads(3000)
    expected = []
    for submission_id, payload in enumerate(payloads):
        for element_no, element in enumerate(parse_elements(payload)):
            if element is None:
                break
            fields = element if isinstance(element, dict) else {}
            subject_id = reference_number(fields, "id_mapel", 64, lenient=True)
            item_no = reference_number(fields, "no_soal", 32, lenient=True)
            expected.append(
                (
                    submission_id,
                    element_no,
                    subject_id,
                    item_no,
                    *reference_texts(fields, True),
                )
            )
    actual_df = sheets.explode_candidate_answers(create_submissions_df(spark, payloads))
    assert collect_sorted_rows(actual_df, *COLUMNS) == expected


def test_answer_count_matches_exploded_row_count(spark):
    submissions_df = create_submissions_df(spark, random_payloads(500))
    actual_df = sheets.with_answer_count(submissions_df).filter("n_answers > 0")
    expected_df = (
        sheets.explode_answers(submissions_df).groupBy("submission_id").count()
    )
    assert collect_sorted_rows(
        actual_df, "submission_id", "n_answers"
    ) == collect_sorted_rows(expected_df)


def test_only_malformed_payloads_and_null_elements_are_invalid(spark):
    payloads = [
        '[{},{"a":null},null,{}]',
        "[null]",
        "[1",
        " ",
        None,
        "",
        "null",
        "[[null]]",
        "[7]",
    ]
    invalid_df = sheets.invalid_payloads(create_submissions_df(spark, payloads))
    assert collect_sorted_rows(
        invalid_df, "submission_id", "reason", "elements_read"
    ) == [
        (0, "null_element", 2),
        (1, "null_element", 0),
        (2, "malformed_json", 0),
        (3, "malformed_json", 0),
    ]


@pytest.mark.parametrize("odd_element", [{}, 7])
def test_very_long_sheets_and_answers_are_not_truncated(spark, odd_element):
    long_answer = "a\\\n" * 200_000
    elements = [odd_element, *({"no_soal": n} for n in range(20_000))]
    elements.append({"no_soal": -1, "jawaban": long_answer})
    answers_df = sheets.explode_answers(
        create_submissions_df(spark, [json.dumps(elements)])
    )
    assert collect_sorted_rows(answers_df, "item_no", "answer") == [
        (-1, long_answer)
    ] + [(n, "") for n in range(20_000)]


def test_long_unterminated_string_with_escaped_quotes_is_rejected_in_linear_time(spark):
    double_encoded = json.dumps(json.dumps([{"no_soal": "1"}] * 200_000))
    invalid_df = sheets.invalid_payloads(
        create_submissions_df(spark, [double_encoded[:-1]])
    )
    assert collect_sorted_rows(invalid_df, "reason") == [("malformed_json",)]


def test_decimal_answer_matches_answer_key(spark):
    answers_df = sheets.explode_answers(
        create_submissions_df(spark, ['[{"no_soal":1,"jawaban":0.0005}]'])
    )
    questions_df = create_df(spark, QUESTIONS, [(1, SHEET_SUBJECT, 1, "0.0005")])
    marked_df = mark_answers(
        answers_df, questions_df, create_df(spark, SUBJECTS, [(SHEET_SUBJECT,)])
    )
    assert collect_sorted_rows(marked_df, "answer", "marks") == [("0.0005", 4)]


@pytest.mark.parametrize(("quote", "length"), [('"', 20_000_001), ("", 1_100)])
def test_huge_strings_and_numbers_are_valid(spark, quote, length):
    payload = (
        f'[{{"no_soal":1,"jawaban":{quote}{"7" * length}{quote}}},{{"no_soal":2}}]'
    )
    answers_df = sheets.explode_answers(create_submissions_df(spark, [payload]))
    assert collect_sorted_rows(answers_df.selectExpr("item_no", "length(answer)")) == [
        (1, length),
        (2, 0),
    ]
