"""Generate random edge-case tables. All values, including malformed payloads, are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone

from scorehall.sources import tables
from scorehall.sources.tables import Table

_EXAM_TYPES = {
    1: None,
    2: " CPNS\t",
    3: "Simak UI\N{NO-BREAK SPACE}",
    4: "um ugm",
    5: "\N{ZERO WIDTH NO-BREAK SPACE}tka",
    6: "UMPTKIN",
    -7: "um_ugm",
    2**40: "umptkin",
    8: "without questions",
    9: "without sheets",
}
_MANUALLY_WEIGHTED_EXAMS = (-7, 2**40)
_EXAMS_WITH_QUESTIONS = [1, 2, 3, 4, 5, 6, -7, 2**40, 9, 77]
_EXAMS = [1, 2, 3, 4, 5, 6, -7, 2**40, 8, 77, 0, None]
_KNOWN_USERS = [*range(1, 14), 0, -5, 1022, 2**62]
_USERS = [*_KNOWN_USERS, 99, None]
_SUBJECTS = [1, 2, 51, 58, 69, 70]
_STATUSES = ["benar", "salah"] * 5 + [
    "BENAR",
    "Salah",
    "benar ",
    "bénar",
    "kosong",
    "",
    None,
]
_ANSWERS = [*"AAABBCDEab", "A ", "É", "é", "", "0", "blank", "x" * 3000, None]
_TRACKS = ["Saintek"] * 3 + ["Soshum"] * 3 + ["SOSHUM", "saintek", '"ipc"', "", None]
_SCHOOLS = ["North", " north ", "NORTH", "South", "Sóuth", "-", "", None]
_PROVINCES = [1, 1, 2, 3, 0, 88, None]
_TOTALS = [0.0, -0.0, -3.0, 5.0, 50.0, 49.99999, 50.00001, 1000.0, 1e9, 1e-9, None]
_EDGE_CASE_NUMBERS = [
    "2",
    " 3 ",
    2.6,
    -0.5,
    "1e0",
    "",
    None,
    True,
    False,
    "n/a",
    4_000_000_000,
    [1],
]
_EDGE_CASE_TEXTS = [
    0,
    "0",
    2,
    1.5,
    True,
    False,
    "false",
    [],
    {"pick": "A"},
    "[A]",
    '"A"',
    '"',
]
_EDGE_CASE_ELEMENTS = [None, 7, "skip", [], {}]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "[]",
    "null",
    "17",
    "{}",
    "[1] x",
    "[{'no_soal':1}]",
    "[{},]",
]


def generate_edge_case_rows(seed: int = 7) -> dict[Table, list[tuple]]:
    """Generate rows for every source table, honoring only the unique and non-null ID constraints."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_ids(count):
        return rng.sample(range(-count, 5_000_000), count)

    def make_timestamp():
        start = datetime(2026, 3, 1, 21, tzinfo=timezone.utc)
        return start + timedelta(
            minutes=30 * rng.randrange(12), microseconds=choice([0, 0, 1])
        )

    def make_payload_element(subject_id):
        if rng.random() < 0.01:
            return choice(_EDGE_CASE_ELEMENTS)
        fields = {
            "id_mapel": subject_id if rng.random() < 0.9 else choice(_SUBJECTS),
            "no_soal": rng.randrange(5),
            "status": choice(_STATUSES),
            "jawaban": choice(_ANSWERS),
            "peminatan": choice(_TRACKS),
        }
        if rng.random() < 0.1:
            name = choice(list(fields))
            fields[name] = choice(
                _EDGE_CASE_NUMBERS
                if name in ("id_mapel", "no_soal")
                else _EDGE_CASE_TEXTS
            )
        return {name: value for name, value in fields.items() if rng.random() > 0.003}

    def make_submission(submission_id):
        subject_id = choice([*_SUBJECTS, None])
        payload = json.dumps(
            [make_payload_element(subject_id) for _ in range(rng.randrange(6))]
        )
        if rng.random() < 0.2:
            payload = choice(
                [*_MALFORMED_PAYLOADS, payload[:-1], payload * 2, json.dumps(payload)]
            )
        counters = (choice([0, 1, 5, 30, 120, -2, 2**31 - 1, None]) for _ in range(3))
        key = (choice(_USERS), choice(_EXAMS), subject_id)
        return (submission_id, *key, payload, choice(_TRACKS), *counters)

    def make_answer(answer_id):
        key = (
            choice(_USERS),
            choice(_EXAMS),
            choice([*_SUBJECTS, None]),
            choice([1, 2, 3, 4, None]),
        )
        return (answer_id, *key, choice(_STATUSES), choice(_ANSWERS), choice(_TRACKS))

    def make_ranking():
        key = (choice(_EXAMS[:-1]), choice(_USERS[:-1]))
        total = choice([choice(_TOTALS), round(rng.uniform(-20, 400), 2)])
        profile_fields = (choice(_SCHOOLS), choice(_PROVINCES))
        return (
            *key,
            "old name",
            choice(_TRACKS),
            total,
            *profile_fields,
            choice([1, 0, None]),
            2025,
        )

    def make_weight(exam_id):
        return choice(
            [0.25, 1.5, 0.1]
            + ([] if exam_id in _MANUALLY_WEIGHTED_EXAMS else [0, -1, None])
        )

    requests = [(choice(_EXAMS), choice(_USERS), make_timestamp()) for _ in range(400)]
    rankings = [make_ranking() for _ in range(220)]
    profiles = [
        (choice(_USERS), choice(_SCHOOLS), choice(_PROVINCES)) for _ in range(20)
    ]
    return {
        tables.EXAMS: list(_EXAM_TYPES.items()),
        tables.SUBJECTS: [
            (1, "Algebra"),
            (2, None),
            (51, "Logic"),
            (58, " Tpa "),
            (69, "TPA 2"),
        ],
        tables.PROVINCES: [(1, "Coast"), (2, None), (3, "Coast")],
        tables.QUESTIONS: [
            (
                exam_id,
                subject_id,
                item_no,
                choice([*"AABb", "É", "A ", "", None]),
                make_weight(exam_id),
            )
            for exam_id in _EXAMS_WITH_QUESTIONS
            for subject_id in _SUBJECTS
            for item_no in range(1, choice([2, 4, 4, 4]))
        ],
        tables.CANDIDATES: [
            (u, choice([f"user {u}", "", None]), None) for u in _KNOWN_USERS
        ],
        tables.PROFILES: profiles + profiles[:3],
        tables.SUBMISSIONS: [
            (*make_submission(i), choice([make_timestamp()] * 9 + [None]))
            for i in sample_ids(900)
        ],
        tables.REVIEW_SUBMISSIONS: [make_submission(i) for i in sample_ids(40)],
        tables.ANSWER_LOG: [make_answer(i) for i in sample_ids(5000)]
        + _generate_copied_answers(rng),
        tables.REVIEW_ANSWERS: [make_answer(i) for i in sample_ids(200)],
        tables.RANKINGS: rankings + rankings[:20],
        tables.REFRESH_REQUESTS: requests + requests[:40],
    }


def _generate_copied_answers(rng: random.Random) -> list[tuple]:
    """Generate long runs of wrong answers: identical for users 1-4, near duplicates for users 5-6."""
    rows = []
    for exam_id, user_ids in ((1, (1, 2, 3, 5, 6)), (77, (3, 4))):
        for user_id in user_ids:
            for item_no in range(10, 30):
                answer = (
                    rng.choice("cC") if user_id < 5 or item_no % 10 != user_id else "D"
                )
                rows.append(
                    (
                        9_000_000 + len(rows),
                        user_id,
                        exam_id,
                        5,
                        item_no,
                        "salah",
                        answer,
                    )
                )
    return rows
