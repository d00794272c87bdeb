"""Table definitions and schemas for the results service."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scorehall import keys


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        name: The name of the table, and of its file or folder.
        types: The Spark SQL type of each column, in column order.
        id_column: A column of unique, monotonically increasing ids.
        key: The columns that an upsert matches on.
        by_exam: Whether the table is partitioned by exam, so that reads can prune other exams.
        by_user: Whether the table is partitioned by user bucket instead, for selective lookups.
        sorted_by: The sort columns for an exam's rows within each file.
    """

    name: str
    types: Mapping[str, str]
    id_column: str | None = None
    key: Sequence[str] = ("exam_id",)
    by_exam: bool = False
    by_user: bool = False
    sorted_by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.types.items())
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        nulls = (
            f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in self.types.items()
        )
        return spark.range(1).selectExpr(*nulls).filter("false")


ANSWER_TYPES = {
    "user_id": "bigint",
    "exam_id": "bigint",
    "subject_id": "bigint",
    "item_no": "int",
    "status": "string",
    "answer": "string",
    "track": "string",
}
SHEET_TYPES = {
    "submission_id": "bigint",
    "user_id": "bigint",
    "exam_id": "bigint",
    "subject_id": "bigint",
    "payload": "string",
    "track": "string",
    "n_blank": "int",
    "n_wrong": "int",
    "n_correct": "int",
}

EXAMS = Table("exams", {"exam_id": "bigint", "exam_type": "string"})
QUESTIONS = Table(
    "questions",
    {
        "exam_id": "bigint",
        "subject_id": "bigint",
        "item_no": "int",
        "answer_key": "string",
        "weight": "double",
    },
)
# Each computed weight, along with the question's given weight at the time of computation.
COMPUTED_WEIGHTS = Table(
    "computed_weights",
    {
        **{
            column: QUESTIONS.types[column] for column in [*keys.QUESTION_KEY, "weight"]
        },
        "given_weight": "double",
    },
)
SUBJECTS = Table("subjects", {"subject_id": "bigint", "subject_name": "string"})
PROVINCES = Table("provinces", {"province_id": "bigint", "province_name": "string"})
CANDIDATES = Table(
    "candidates", {"user_id": "bigint", "username": "string", "image": "string"}
)
PROFILES = Table(
    "candidate_profiles",
    {"user_id": "bigint", "institution": "string", "province_id": "bigint"},
)
SUBMISSIONS = Table(
    "submissions",
    {**SHEET_TYPES, "saved_at": "timestamp"},
    id_column="submission_id",
    by_exam=True,
)
ANSWER_LOG = Table(
    "answer_log",
    {"answer_id": "bigint", **ANSWER_TYPES},
    id_column="answer_id",
    key=keys.SITTING_KEY,
    by_exam=True,
)
RANKINGS = Table(
    "stored_rankings",
    {
        "exam_id": "bigint",
        "user_id": "bigint",
        "username": "string",
        "track": "string",
        "total": "double",
        "institution": "string",
        "province_id": "bigint",
        "rank_no": "bigint",
        "exam_year": "int",
    },
    key=keys.SITTING_KEY,
    by_exam=True,
)
REVIEW_ANSWERS = Table(
    "review_answers",
    {"review_id": "bigint", **ANSWER_TYPES},
    id_column="review_id",
    key=keys.SITTING_KEY,
    by_exam=True,
)
REVIEW_SUBMISSIONS = Table(
    "review_submissions", SHEET_TYPES, key=keys.SITTING_KEY, by_exam=True
)
REFRESH_REQUESTS = Table(
    "refresh_requests",
    {"exam_id": "bigint", "user_id": "bigint", "requested_at": "timestamp"},
    by_exam=True,
)

# The tables that hold results. A new installation starts with these empty.
RESULT_TABLES = (ANSWER_LOG, RANKINGS, REVIEW_ANSWERS, REVIEW_SUBMISSIONS)

# All tables provided by a source. Reports and other outputs are declared alongside their jobs.
SOURCE_TABLES = (
    EXAMS,
    QUESTIONS,
    SUBJECTS,
    PROVINCES,
    CANDIDATES,
    PROFILES,
    SUBMISSIONS,
    REFRESH_REQUESTS,
    *RESULT_TABLES,
)
