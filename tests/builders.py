"""Builders for small test tables. Each row is a tuple in its table's column order."""

import json
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scorehall.sources import tables
from scorehall.sources.readers import ParquetSource
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import Table

Rows = Mapping[Table, Sequence[tuple]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_arrow(table: Table, rows: Sequence[tuple]) -> pa.Table:
    """Convert rows to an Arrow table, filling missing trailing columns with nulls."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in table.types.items()
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def create_df(spark: SparkSession, table: Table, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the table's schema."""
    return spark.createDataFrame(to_arrow(table, rows))


def write_file(data_dir: Path, table: Table, rows: Sequence[tuple]) -> None:
    """Append rows to a table in `data_dir` as a new Parquet file."""
    path = Path(data_dir, f"{table.name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(table, rows), path / f"{len(list(path.iterdir()))}.parquet")


def write_tables(data_dir: Path, rows_by_table: Rows) -> str:
    """Write every source table, empty if no rows are given, and return the directory path."""
    for table in tables.SOURCE_TABLES:
        write_file(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)


def new_store(spark: SparkSession, base_dir: Path, rows_by_table: Rows) -> ResultStore:
    """Create a store backed by a Parquet source with the given rows, both under `base_dir`."""
    source = ParquetSource(spark, write_tables(base_dir / "source", rows_by_table))
    return ResultStore(str(base_dir / "store"), source)


def reopen_store(store: ResultStore) -> ResultStore:
    """Reopen the store from its persisted state, as another process would."""
    return ResultStore(store.root.path, store.source)


def payload(subject_id: int, elements: str) -> str:
    """Build a JSON payload from space-separated `item:answer:status` elements."""
    triples = (element.split(":") for element in elements.split())
    return json.dumps(
        [
            {
                "id_mapel": subject_id,
                "no_soal": int(item_no),
                "status": status,
                "jawaban": answer,
            }
            for item_no, answer, status in triples
        ]
    )


def build_worked_exam(exam_types: Mapping[int, str | None]) -> dict[Table, list[tuple]]:
    """Build a small exam with hand-computed results, repeated for each given exam id and type.

    All names are fictional. User 9 has no account, and user 4's payload is deliberately truncated.
    """
    submissions = [
        (1, 1, payload(1, "1:C:salah 2:C:salah"), "Saintek", 1, 2, 0),
        (1, 1, payload(1, "1:A:benar 2:B:benar"), "Saintek", 1, 0, 2),
        (1, 51, payload(51, "1:A:benar 2:B:salah"), "Saintek", 0, 1, 1),
        (1, 69, payload(69, "1:E:benar"), "Saintek", 0, 0, 35),
        (2, 1, payload(1, "1:a:benar 2:C:salah 3::kosong"), "Soshum", 1, 1, 1),
        (2, 51, payload(51, "1:A:benar 2:D:benar"), "Saintek", 0, 0, 2),
        (3, 1, payload(1, "1:B:salah 2:A:salah"), "", 1, 2, 0),
        (4, 1, '[{"no_soal":1', "Saintek", None, None, None),
        (9, 1, payload(1, "1:A:benar 2:D:salah"), "Saintek", 1, 1, 1),
        (2, 52, payload(52, "1:C:salah"), "Soshum", 0, 1, 0),
    ]
    answer_keys = {1: "ABC", 51: "AD", 52: "B", 69: "E"}
    return {
        tables.EXAMS: list(exam_types.items()),
        tables.SUBJECTS: [
            (1, "Matematika"),
            (51, "Potensi"),
            (52, " tpa "),
            (69, "TKP"),
        ],
        tables.CANDIDATES: [
            (1, "ani"),
            (2, "budi"),
            (3, "citra"),
            (4, "dewi"),
            (5, "eko"),
        ],
        tables.PROFILES: [(1, "SMA 1", 31), (2, "", 0), (4, "SMA 4", 99)],
        tables.PROVINCES: [(31, "DKI Jakarta")],
        tables.QUESTIONS: [
            (exam_id, subject_id, item_no, key)
            for exam_id in exam_types
            for subject_id, letters in answer_keys.items()
            for item_no, key in enumerate(letters, 1)
        ],
        tables.SUBMISSIONS: [
            (100 * exam_id + submission_no, user_id, exam_id, *rest)
            for exam_id in exam_types
            for submission_no, (user_id, *rest) in enumerate(submissions, 1)
        ],
    }
