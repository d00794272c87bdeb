"""Test ResultStore writes, transactions and read isolation."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from scorehall.operators import scope
from scorehall.sources import layouts
from scorehall.sources import store as store_module
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import ANSWER_LOG, RANKINGS, Table
from tests.builders import create_df, new_store, reopen_store, write_file
from tests.comparison import collect_sorted_rows

TYPES = {"exam_id": "bigint", "user_id": "bigint", "value": "string"}
SOURCE_ROWS = {
    RANKINGS: [(1, 1), (1, 2), (2, 1), (3, 1)],
    ANSWER_LOG: [(40, 1, 1), (7, 1, None)],
}


@pytest.fixture
def store(spark, tmp_path):
    return new_store(spark, tmp_path, SOURCE_ROWS)


def read_sittings(store):
    return collect_sorted_rows(store.read(RANKINGS), "exam_id", "user_id")


def append_to_source(store, table, rows):
    write_file(Path(store.source.path), table, rows)


@pytest.mark.parametrize(
    ("table", "n_listed"),
    [
        (RANKINGS, 500),
        (RANKINGS, 2),
        (RANKINGS, 0),
        (Table("plain", TYPES, key=["exam_id", "user_id"]), 500),
        (Table("by_user", TYPES, key=["exam_id", "user_id"], by_user=True), 1),
    ],
    ids=lambda value: getattr(value, "name", value),
)
def test_random_writes_match_in_memory_model(
    spark, store, monkeypatch, table, n_listed
):
    monkeypatch.setattr(store_module, "MAX_CHANGES", 3)
    monkeypatch.setattr(layouts, "EXAM_BUCKETS", 5)
    monkeypatch.setattr(layouts, "_ROWS_PER_USER_FOLDER", 3)
    monkeypatch.setattr(scope, "MAX_LISTED_IDS", n_listed)
    rng, expected = random.Random(5), list(SOURCE_ROWS.get(table, []))
    ids, overridden_exam_ids, overridden_keys = [1, 2, -3, None], [], []
    for step, operation in enumerate("uuaururuduuau"):
        rows = [
            (rng.choice(ids), rng.choice(ids), f"{step}")
            for _ in range(rng.choice([0, 4, 9]))
        ]
        exam_ids, keys = [], []
        if operation == "u":
            keys = [row[:2] for row in rows] + [(rng.choice(ids), rng.choice(ids))]
            store.upsert(
                table, create_df(spark, table, rows), create_df(spark, table, keys)
            )
        elif operation == "a":
            store.append(table, create_df(spark, table, rows))
        elif operation == "r":
            exam_ids, rows = [1, -3], [row for row in rows if row[0] == 1]
            store.replace_exams(table, create_df(spark, table, rows), exam_ids)
        else:
            exam_ids, rows = [2], []
            store.delete_exams(table, exam_ids)
        expected = [
            row for row in expected if row[0] not in exam_ids and row[:2] not in keys
        ] + rows
        overridden_exam_ids, overridden_keys = (
            overridden_exam_ids + exam_ids,
            overridden_keys + keys,
        )

        if table in SOURCE_ROWS:
            new_source_rows = [
                (exam_id, rng.choice([*ids, 10 + step]), "gained")
                for exam_id in [*ids, 3]
            ]
            append_to_source(store, table, new_source_rows)
            expected += [
                r
                for r in new_source_rows
                if r[0] not in overridden_exam_ids and r[:2] not in overridden_keys
            ]
        assert collect_sorted_rows(
            reopen_store(store).read(table)
        ) == collect_sorted_rows(create_df(spark, table, expected))


@pytest.mark.parametrize("n_exams", [scope.MAX_LISTED_IDS, scope.MAX_LISTED_IDS + 1])
def test_exam_deletes_persist_at_and_above_max_listed_ids(
    spark, store, monkeypatch, n_exams
):
    monkeypatch.setattr(store_module, "MAX_CHANGES", 2)
    store.delete_exams(RANKINGS, range(1, n_exams + 1))
    append_to_source(store, RANKINGS, [(1, 1), (1, 77), (9000, 1)])
    assert read_sittings(store) == [(9000, 1)]
    for exam_id in (7000, 8000):
        store.replace_exams(
            RANKINGS, create_df(spark, RANKINGS, [(exam_id, 5)]), [exam_id]
        )
    append_to_source(store, RANKINGS, [(1, 78), (7000, 78)])
    assert read_sittings(reopen_store(store)) == [(7000, 5), (8000, 5), (9000, 1)]
    assert collect_sorted_rows(store.read(RANKINGS, [1, 7000]), "user_id") == [(5,)]


def test_deleting_all_exams_preserves_schema_and_source(store):
    store.delete_exams(RANKINGS, [1, 2, 3, 4])
    assert read_sittings(store) == []
    assert store.read(RANKINGS).dtypes == list(RANKINGS.types.items())
    assert read_sittings(store.source) == SOURCE_ROWS[RANKINGS]


def test_replacing_one_exam_does_not_rewrite_other_partitions(spark, store):
    store.replace_all(RANKINGS, store.read(RANKINGS))
    files_before = store.read(RANKINGS, [1]).inputFiles()
    store.replace_exams(RANKINGS, create_df(spark, RANKINGS, [(2, 5)]), [2])
    assert store.read(RANKINGS, [1]).inputFiles() == files_before
    assert all("exam_bucket=1" in path for path in files_before)


def test_initial_writes_copy_no_source_rows_and_replaced_exam_skips_source_scan(
    spark, store
):
    store.delete_exams(RANKINGS, [3])
    assert store.paths(RANKINGS) == []
    store.replace_exams(RANKINGS, create_df(spark, RANKINGS, [(2, 5)]), [2])
    assert spark.read.parquet(*store.paths(RANKINGS)).count() == 1
    assert not any(
        "/source/" in path for path in store.read(RANKINGS, [2]).inputFiles()
    )
    assert read_sittings(store) == [(1, 1), (1, 2), (2, 5)]


def test_many_small_upserts_do_not_rewrite_large_exam(spark, store):
    large_exam_rows = [(1, user_id, str(hash((user_id,)))) for user_id in range(20_000)]
    store.replace_all(RANKINGS, create_df(spark, RANKINGS, large_exam_rows))
    paths_before = store.paths(RANKINGS)
    for user_id in range(20):
        store.upsert(RANKINGS, create_df(spark, RANKINGS, [(1, user_id, "new")]))
    assert store.paths(RANKINGS)[:1] == paths_before
    assert len(store.paths(RANKINGS)) <= store_module.MAX_CHANGES
    update_counts = store.read(RANKINGS).groupBy(col("username") == "new").count()
    assert collect_sorted_rows(update_counts) == [(False, 19_980), (True, 20)]


def test_upsert_writes_only_new_rows_until_compaction(spark, store):
    store.delete_exams(RANKINGS, [3])
    paths_before = set(store.paths(RANKINGS))
    store.upsert(RANKINGS, create_df(spark, RANKINGS, [(1, 2, "new")]))
    assert spark.read.parquet(*set(store.paths(RANKINGS)) - paths_before).count() == 1
    store.compact(RANKINGS)
    compacted = spark.read.parquet(*store.paths(RANKINGS, [1]))
    assert collect_sorted_rows(compacted, "user_id", "username") == [
        (1, None),
        (2, "new"),
    ]


def test_transaction_is_invisible_to_other_readers_until_commit(store):
    with store.transaction():
        store.delete_exams(RANKINGS, [1])
        store.delete_exams(ANSWER_LOG, [1])
        assert read_sittings(store) == [(2, 1), (3, 1)]
        assert read_sittings(reopen_store(store)) == SOURCE_ROWS[RANKINGS]
    assert read_sittings(reopen_store(store)) == [(2, 1), (3, 1)]
    assert collect_sorted_rows(reopen_store(store).read(ANSWER_LOG), "answer_id") == [
        (7,)
    ]


def test_failed_write_rolls_back_transaction(store):
    failing_df = store.read(ANSWER_LOG).withColumn(
        "status", raise_error(lit("disk is full"))
    )
    with pytest.raises(Exception, match="disk is full"), store.transaction():
        store.delete_exams(RANKINGS, [1])
        store.progress["job"] = 1
        store.replace_all(ANSWER_LOG, failing_df)
    assert read_sittings(store) == SOURCE_ROWS[RANKINGS]
    assert store.progress == {}


def test_concurrent_writers_conflict_on_second_commit(store):
    with pytest.raises(FileExistsError), store.transaction():
        store.delete_exams(RANKINGS, [1])
        reopen_store(store).delete_exams(RANKINGS, [2])
    assert read_sittings(store) == [(1, 1), (1, 2), (3, 1)]


def test_read_snapshot_is_isolated_from_later_writes(store):
    store.delete_exams(RANKINGS, [3])
    snapshot = store.read(RANKINGS)
    store.delete_exams(RANKINGS, [1, 2])
    assert snapshot.count() == 3


def test_highest_id_tracks_writes_and_never_decreases(spark, store):
    with store.transaction():
        assert store.highest_id(ANSWER_LOG) == 40
        store.append(ANSWER_LOG, create_df(spark, ANSWER_LOG, [(90, 1, 2)]))
    with store.transaction():
        assert store.highest_id(ANSWER_LOG) == 90
        store.delete_exams(ANSWER_LOG, [2])
    assert reopen_store(store).highest_id(ANSWER_LOG) == 90


def test_reserved_ids_do_not_collide_with_new_source_ids(spark, store):
    def append_with_reserved_id():
        with store.transaction():
            new_id = store.reserve_ids(ANSWER_LOG) + 1
            store.append(ANSWER_LOG, create_df(spark, ANSWER_LOG, [(new_id, 1, 2)]))
        return new_id

    first_id = append_with_reserved_id()
    append_to_source(store, ANSWER_LOG, [(41,), (42,), (10**18,)])
    second_id = append_with_reserved_id()
    ids = [
        answer_id
        for (answer_id,) in collect_sorted_rows(store.read(ANSWER_LOG), "answer_id")
    ]
    assert (
        ids == [7, 40, 41, 42, 10**18, first_id, first_id + 1]
        and second_id == first_id + 1
    )

    append_to_source(store, ANSWER_LOG, [(first_id,)])
    with pytest.raises(ValueError, match="start a new store"):
        append_with_reserved_id()


def test_fully_replaced_table_reserves_ids_from_its_own_highest_id(store):
    store.replace_all(ANSWER_LOG, store.read(ANSWER_LOG))
    append_to_source(store, ANSWER_LOG, [(41,)])
    assert store.reserve_ids(ANSWER_LOG) == 40


def test_missing_source_table_raises_unless_in_start_empty(store, tmp_path):
    store.source.path = str(Path(tmp_path, "elsewhere"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        store.read(RANKINGS)
    assert (
        read_sittings(
            ResultStore(store.root.path, store.source, start_empty=[RANKINGS])
        )
        == []
    )


def test_unused_paths_lists_paths_unreferenced_by_retained_versions(spark, store):
    def overwrite_rankings():
        store.replace_all(RANKINGS, create_df(spark, RANKINGS, [(2, 5)]))
        return [str(Path(path).parent) for path in store.paths(RANKINGS)]

    assert store.unused_paths() == []
    first_paths = overwrite_rankings()
    second_paths = overwrite_rankings()
    assert store.unused_paths() == []
    overwrite_rankings()
    assert store.unused_paths() == first_paths
    assert store.unused_paths(versions_kept=1) == first_paths + second_paths
    assert all(Path(path).exists() for path in first_paths + second_paths)


def test_uncommitted_path_is_unused_only_after_later_commit(spark, store):
    store.delete_exams(RANKINGS, [3])
    with pytest.raises(InterruptedError), store.transaction():
        store.append(RANKINGS, create_df(spark, RANKINGS, [(4, 1)]))
        uncommitted_paths = [
            str(Path(path).parent) for path in store.paths(RANKINGS, [4])
        ]
        assert reopen_store(store).unused_paths(versions_kept=1) == []
        raise InterruptedError
    store.upsert(RANKINGS, create_df(spark, RANKINGS, [(1, 1)]))
    assert store.unused_paths(versions_kept=1) == uncommitted_paths
