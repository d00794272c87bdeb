"""Transactional store for job output, in which each job's changes are committed atomically.

Overwriting Parquet in place is unsafe: a job that fails midway leaves an exam without rows. Jobs
therefore write only their changes, to new folders, and commit by publishing a small manifest:

    <root>/<table>/rows/write=<n>/             new rows, as ordinary Spark output
    <root>/<table>/replaced_exams/write=<n>/   tombstones: exams whose older rows are replaced
    <root>/<table>/replaced_keys/write=<n>/    tombstones: keys whose older rows are replaced
    <root>/manifests/<n>.json                  the highest number is the current version

Once an exam or key is replaced or deleted, the store overrides the source for it: rows added to the
source for it later are not visible. All other rows are still read from the source.

Files are never deleted or overwritten, so readers are isolated from running jobs.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from scorehall.concurrency import run_concurrently
from scorehall.keys import QUESTION_KEY
from scorehall.operators.joins import join_null_safe
from scorehall.operators.scope import (
    ExamIds,
    ExamScope,
    get_exam_scope,
    create_exam_ids_df,
    isin_null_safe,
)
from scorehall.sources import layouts
from scorehall.sources.dense import read_in_small_splits
from scorehall.sources.files import Folder
from scorehall.sources.readers import Source
from scorehall.sources.scratch import job_scratch, materialize
from scorehall.sources.tables import COMPUTED_WEIGHTS, QUESTIONS, SOURCE_TABLES, Table

# When a table has more changes than this, the recent ones are merged to keep reads cheap.
MAX_CHANGES = 16

_ROWS, _EXAMS, _KEYS = _PARTS = ("rows", "replaced_exams", "replaced_keys")
_LARGEST_ID = 2**63 - 1
_STILL_GIVEN = "weight <=> given_weight"


@dataclass
class _Change:
    """Metadata for one write: its folders for each part and their total size.

    A small set of replaced exams is inlined in `exam_ids` instead of being written to a tombstone
    table, so that scans can prune them.
    """

    write: str
    folders: dict[str, list[str]] = field(default_factory=dict)
    n_bytes: int = 0
    exam_ids: list[int | None] = field(default_factory=list)


@dataclass
class _TableEntry:
    """A table's change log, oldest first, and its id allocation state.

    `highest_id` is the high-water mark for ids in the first `ids_seen` writes. Ids above
    `source_id_limit` are reserved for rows created by the store.
    """

    writes: int = 0
    changes: list[_Change] = field(default_factory=list)
    hides_source: bool = False
    highest_id: int = 0
    ids_seen: int = 0
    source_id_limit: int | None = None


@dataclass
class _Manifest:
    """A snapshot of every table's state and the progress of resumable jobs."""

    number: int = 0
    tables: dict[str, _TableEntry] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


class ResultStore(Source):
    """A merge-on-read store that overlays changes under `root` on a read-only source that may grow.

    Rows that no job has replaced are still read from the source, so only changed rows are written.
    The store supports a single writer; if two jobs overlap, the second to commit fails.

    Args:
        root: A folder accessible to all executors.
        source: The source of the base tables.
        start_empty: Tables that start empty instead of being read from the source.
    """

    def __init__(self, root: str, source: Source, start_empty: Collection[Table] = ()):
        super().__init__(source.spark)
        self.root = Folder(self.spark, root)
        self.source = source
        self._from_source = set(SOURCE_TABLES) - set(start_empty)
        self._draft: ContextVar[_Manifest | None] = ContextVar("draft", default=None)
        versions = (
            int(name.removesuffix(".json")) for name in self.root.names("manifests")
        )
        self._published = max(versions, default=0)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes if it exits without an error.

        Uncommitted changes are visible only inside the block. Nested blocks join the outer one.
        """
        if self._draft.get():
            yield
            return
        draft = self._manifest()
        draft.number += 1
        token = self._draft.set(draft)
        try:
            with job_scratch(self.spark):
                yield
            self.root.create_text(
                _manifest_name(draft.number), json.dumps(asdict(draft))
            )
        finally:
            self._draft.reset(token)

    @property
    def version(self) -> int:
        """The latest committed version, or the pending version inside a transaction."""
        return self._manifest().number

    @property
    def progress(self) -> dict[str, Any]:
        """The progress of resumable jobs. Updates are committed with the transaction."""
        return self._manifest().progress

    def stream(self, table: Table) -> DataFrame:
        """Read the source table as a stream."""
        return self.source.stream(table)

    def read_user_buckets(self, table: Table, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets of a table partitioned by user, pruning all others."""
        return self._apply(table, self._entry(table).changes, buckets=sorted(buckets))

    def paths(self, table: Table, exam_ids: ExamIds | None = None) -> list[str]:
        """Return the table's change folders. They match the table exactly only after `compact`."""
        exams = None if exam_ids is None else ExamScope.of(exam_ids)
        folders = _select_change_folders(
            table, _ROWS, self._entry(table).changes, exams
        )
        return [self.root.child(f"{table.name}/{_ROWS}/{folder}") for folder in folders]

    def unused_paths(self, versions_kept: int = 2) -> list[str]:
        """List folders not referenced by the last `versions_kept` versions, for a retention policy.

        Nothing is deleted. Folders that a running job may still commit are never included.
        """
        latest = self._manifest()
        prior_versions = range(max(latest.number - versions_kept, 0) + 1, latest.number)
        manifests = [latest, *map(self._read_manifest, prior_versions)]
        entries = [
            entry for manifest in manifests for entry in manifest.tables.values()
        ]
        referenced_writes = {
            change.write for entry in entries for change in entry.changes
        }
        return [
            self.root.child(f"{name}/{part}/{write}")
            for name, latest_entry in latest.tables.items()
            for part in _PARTS
            for write in self.root.names(f"{name}/{part}")
            if write not in referenced_writes
            and write < _write_prefix(latest_entry.writes + 1)
        ]

    def highest_id(self, table: Table) -> int:
        """Return an upper bound on the table's ids, including rows newly added to the source.

        Row groups with no id above the previous high-water mark are skipped.
        """
        entry = self._entry(table)
        id_col = col(table.id_column)
        new_changes = [
            c for c in entry.changes if c.write > _write_prefix(entry.ids_seen + 1)
        ]
        ids = self._scan(table, _ROWS, new_changes).select(
            id_col, lit(False).alias("in_source")
        )
        if self._has_source(table):
            high_water_mark = min(
                entry.highest_id, entry.source_id_limit or _LARGEST_ID
            )
            new_source_rows = self.source.read(table).filter(id_col > high_water_mark)
            ids = ids.union(new_source_rows.select(id_col, lit(True)))
        max_ids = ids.agg(F.max(id_col), F.max(when(col("in_source"), id_col))).first()
        max_id, max_source_id = (value or 0 for value in max_ids)
        if max_source_id > (entry.source_id_limit or _LARGEST_ID):
            raise ValueError(
                f"{table.name} of the source has reached {table.id_column} {max_source_id}, but ids"
                f" above {entry.source_id_limit} belong to {self.root.path}; start a new store"
            )
        entry.highest_id, entry.ids_seen = max(entry.highest_id, max_id), entry.writes
        return entry.highest_id

    def reserve_ids(self, table: Table) -> int:
        """Return the offset above which the open transaction may assign ids to new rows.

        The source keeps assigning its own ids, so the first call splits the unused id range in half
        and leaves the lower half to the source. A source id in the upper half raises an error.
        """
        entry = self._entry(table)
        max_id = self.highest_id(table)
        if self._has_source(table) and entry.source_id_limit is None:
            entry.source_id_limit = (max_id + _LARGEST_ID) // 2
        return max(max_id, entry.source_id_limit or 0)

    def replace_all(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`."""
        with self.transaction():
            entry = self._entry(table)
            entry.changes, entry.hides_source = [], True
            self._record(table, rows)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append `rows` to the table."""
        self._record(table, rows)

    def replace_exams(
        self, table: Table, rows: DataFrame, exam_ids: ExamIds, grouped: bool = False
    ) -> None:
        """Overwrite the given exams with `rows`. An exam with no new rows ends up empty.

        Set `grouped` to skip the shuffle if `rows` is already partitioned by the table's layout.
        """
        self._record(table, rows, exam_ids, grouped=grouped)

    def delete_exams(self, table: Table, exam_ids: ExamIds) -> None:
        """Logically delete the given exams, without writing any data rows."""
        self._record(table, None, exam_ids)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        keys: DataFrame | None = None,
        grouped: bool = False,
    ) -> None:
        """Replace all rows matching the distinct `keys` (by default those in `rows`) with `rows`.

        Set `grouped` to skip the shuffle if `rows` is already partitioned by the table's layout.
        """
        keys = (rows if keys is None else keys).select(*table.key)
        self._record(table, rows, keys=keys, grouped=grouped)

    def replace_weights(self, weights: DataFrame, exam_ids: ExamIds) -> None:
        """Store computed weights that override each question's given weight until it changes.

        Questions are still read from the source, so new questions and answer key corrections apply.
        """
        questions = self.given_questions(exam_ids).withColumnRenamed(
            "weight", "given_weight"
        )
        self.replace_exams(
            COMPUTED_WEIGHTS, weights.join(questions, QUESTION_KEY), exam_ids
        )

    def given_questions(self, exam_ids: ExamIds | None = None) -> DataFrame:
        """Return the questions without computed weights applied, optionally filtered by exam."""
        exams = None if exam_ids is None else ExamScope.of(exam_ids)
        questions = self._current(QUESTIONS, exams)
        return questions if exams is None else exams.keep(questions)

    def computed_weights(self, exam_ids: ExamIds) -> DataFrame:
        """Return the exams' computed weights whose given weight has not changed since."""
        computed = self.read(COMPUTED_WEIGHTS, exam_ids).withColumnRenamed(
            "weight", "computed"
        )
        questions = self.given_questions(exam_ids)
        active = join_null_safe(
            computed, questions, QUESTION_KEY, "left_semi", _STILL_GIVEN
        )
        return active.select(*QUESTION_KEY, col("computed").alias("weight"))

    def compact(self, table: Table) -> None:
        """Fully rewrite a changed table so that its folders contain exactly its current rows."""
        entry = self._entry(table)
        if len(entry.changes) > 1 or (entry.changes and self._has_source(table)):
            self.replace_all(table, self._current(table, None))

    def _open(self, table: Table, exams: ExamScope | None) -> DataFrame:
        rows = self._current(table, exams)
        if table is QUESTIONS and self.paths(COMPUTED_WEIGHTS, exams):
            # Materialize so Spark knows the questions' size and can join without shuffling answers.
            return materialize(
                _with_computed_weights(rows, self.read(COMPUTED_WEIGHTS, exams))
            )
        return rows

    def _current(self, table: Table, exams: ExamScope | None) -> DataFrame:
        return self._apply(
            table, self._entry(table).changes, exams, self._has_source(table)
        )

    def _has_source(self, table: Table) -> bool:
        return table in self._from_source and not self._entry(table).hides_source

    def _apply(
        self,
        table: Table,
        changes: Sequence[_Change],
        exams: ExamScope | None = None,
        include_source: bool = False,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Merge the changes, and optionally the source, dropping rows superseded by a later change.

        Only rows older than an exam or key tombstone table are joined with the tombstones, so the
        newest rows are never shuffled.
        """
        replaced_ids = frozenset()
        needs_anti_join = False
        change_groups = defaultdict(list)
        for change in reversed(changes):
            change_groups[replaced_ids, needs_anti_join].append(change)
            replaced_ids = replaced_ids.union(change.exam_ids)
            needs_anti_join = needs_anti_join or any(
                map(change.folders.get, (_EXAMS, _KEYS))
            )
        live_dfs, older_dfs = [], []
        for (excluded_ids, needs_anti_join), group in change_groups.items():
            scope = exams and exams.without(excluded_ids)
            if _select_change_folders(table, _ROWS, group, scope, buckets):
                df = self._scan(table, _ROWS, group, scope, buckets)
                (older_dfs if needs_anti_join else live_dfs).append(
                    _exclude_exams(df, excluded_ids)
                )
        scope = exams and exams.without(replaced_ids)
        if include_source and not (
            replaced_ids and scope and scope.listed == frozenset()
        ):
            source_rows = _exclude_exams(self.source.read(table, scope), replaced_ids)
            older_dfs.append(source_rows.withColumn("write", lit("")))
        if older_dfs:
            older_rows = reduce(DataFrame.unionByName, older_dfs)
            live_dfs.append(self._without_replaced(table, older_rows, changes, buckets))
        if not live_dfs:
            return table.empty(self.spark)
        return reduce(DataFrame.unionByName, live_dfs).select(table.columns)

    def _without_replaced(
        self,
        table: Table,
        rows: DataFrame,
        changes: Sequence[_Change],
        buckets: Sequence[int] | None,
    ) -> DataFrame:
        """Drop rows whose exam or key has a tombstone newer than the row's `write`."""
        for part in (_EXAMS, _KEYS):
            if _select_change_folders(table, part, changes, buckets=buckets):
                keys = self._scan(table, part, changes, buckets=buckets)
                join_columns = keys.columns[:-1]
                keys = keys.withColumnRenamed("write", "newer")
                rows = join_null_safe(
                    rows, keys, join_columns, "left_anti", "write < newer"
                )
        return rows

    def _record(
        self,
        table: Table,
        rows: DataFrame | None,
        exam_ids: ExamIds = (),
        keys: DataFrame | None = None,
        grouped: bool = False,
    ) -> None:
        """Write and log a change. Tombstones are omitted if there is no older data to replace."""
        with self.transaction():
            entry = self._entry(table)
            exams = ExamScope.of(exam_ids)
            entry.writes += 1
            entry.hides_source = not self._has_source(table)
            change = _Change(f"{_write_prefix(entry.writes)}-{uuid.uuid4().hex[:12]}")
            parts = {_ROWS: rows}
            if entry.changes or not entry.hides_source:
                change.exam_ids = list(exams.listed or ())
                parts |= {_EXAMS: exams.rows, _KEYS: keys}
            parts = {part: df for part, df in parts.items() if df is not None}
            write = partial(self._write_rows, table, change.write, grouped)
            folders = run_concurrently(
                self.spark, *(partial(write, *part) for part in parts.items())
            )
            change.folders = dict(zip(parts, folders))
            change.n_bytes = sum(
                self.root.size(f"{table.name}/{p}/{change.write}") for p in parts
            )
            entry.changes.append(change)
            if len(entry.changes) > MAX_CHANGES:
                self._merge_recent(table, entry)

    def _merge_recent(self, table: Table, entry: _TableEntry) -> None:
        """Compact recent changes, skipping older ones until the later changes total their size."""
        sizes = [change.n_bytes for change in entry.changes]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start = min([*eligible_indices, len(sizes) - 2])
        entry.changes, recent = entry.changes[:start], entry.changes[start:]
        inline_ids = create_exam_ids_df(
            self.spark, {exam for change in recent for exam in change.exam_ids}
        )
        exams = get_exam_scope(
            inline_ids.union(self._scan(table, _EXAMS, recent).drop("write"))
        )
        key_folders = _select_change_folders(table, _KEYS, recent)
        keys = (
            self._scan(table, _KEYS, recent).drop("write").distinct()
            if key_folders
            else None
        )
        self._record(table, self._apply(table, recent), exams, keys)

    def _entry(self, table: Table) -> _TableEntry:
        return self._manifest().tables.setdefault(table.name, _TableEntry())

    def _manifest(self) -> _Manifest:
        """Return the open transaction's manifest, or else the latest committed one."""
        if draft := self._draft.get():
            return draft
        version = self._published
        while self.root.has_file(_manifest_name(version + 1)):
            version += 1
        self._published = version
        return self._read_manifest(version) if version else _Manifest()

    def _read_manifest(self, version: int) -> _Manifest:
        manifest = _Manifest(**json.loads(self.root.read_text(_manifest_name(version))))
        for name, entry in manifest.tables.items():
            changes = [_Change(**change) for change in entry.pop("changes")]
            manifest.tables[name] = _TableEntry(changes=changes, **entry)
        return manifest

    def _write_rows(
        self, table: Table, write: str, grouped: bool, part: str, rows: DataFrame
    ) -> list[str]:
        """Write one part of a change and return its folder names."""
        folder = f"{table.name}/{part}/{write}"
        part_table = _get_part_table(table, part)
        layouts.write_rows(
            part_table, rows, self.root.child(folder), grouped and part == _ROWS
        )
        if part_table.by_exam or part_table.by_user:
            return [f"{write}/{bucket}" for bucket in self.root.names(folder)]
        return [write]

    def _scan(
        self,
        table: Table,
        part: str,
        changes: Sequence[_Change],
        exams: ExamScope | None = None,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the rows that the changes wrote to one part, including the `write` column."""
        base = self.root.child(f"{table.name}/{part}")
        part_table = _get_part_table(table, part)
        if not (
            folders := _select_change_folders(table, part, changes, exams, buckets)
        ):
            return part_table.empty(self.spark).withColumn("write", lit(""))

        def read(session: SparkSession) -> DataFrame:
            reader = session.read.schema(
                f"{part_table.schema}, user_bucket int, write string"
            )
            return reader.option("basePath", base).parquet(
                *(f"{base}/{name}" for name in folders)
            )

        n_bytes = sum(change.n_bytes for change in changes) if part == _ROWS else 0
        rows = read_in_small_splits(self.spark, n_bytes, read)
        if part_table.by_user and buckets is not None:
            rows = rows.filter(isin_null_safe("user_bucket", buckets))
        return rows.selectExpr(*part_table.columns, "write")


def _manifest_name(version: int) -> str:
    return f"manifests/{version:012d}.json"


def _write_prefix(write_number: int) -> str:
    return f"write={write_number:012d}"


def _get_part_table(table: Table, part: str) -> Table:
    """Return the schema and layout of one part of the table's changes."""
    if part == _EXAMS:
        return Table(part, {"exam_id": "bigint"})
    if part == _KEYS:
        return Table(
            part, {name: table.types[name] for name in table.key}, by_user=table.by_user
        )
    return table


def _select_change_folders(
    table: Table,
    part: str,
    changes: Sequence[_Change],
    exams: ExamScope | None = None,
    buckets: Sequence[int] | None = None,
) -> list[str]:
    folders = [name for change in changes for name in change.folders.get(part, ())]
    return folders and layouts.select_partition_folders(
        _get_part_table(table, part), folders, exams, buckets
    )


def _exclude_exams(rows: DataFrame, exam_ids: Collection[int | None]) -> DataFrame:
    return ExamScope.of(exam_ids).drop(rows) if exam_ids else rows


def _with_computed_weights(questions: DataFrame, computed: DataFrame) -> DataFrame:
    computed = computed.withColumnRenamed("weight", "computed")
    joined = join_null_safe(questions, computed, QUESTION_KEY, "left", _STILL_GIVEN)
    return QUESTIONS.conform(
        joined.withColumn("weight", coalesce("computed", "weight"))
    )
