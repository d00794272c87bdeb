"""Test copy detection on long chains, large duplicate groups and heavily revised answers."""

import random

import numpy as np
import pyarrow as pa
import pytest

from scorehall.analysis.copying import count_answer_revisions, compute_person_fit
from scorehall.functions import minhash
from scorehall.operators.components import connected_components
from scorehall.queries import copying
from scorehall.queries.inputs import read_table
from scorehall.sources.tables import ANSWER_LOG, QUESTIONS, Table
from tests.builders import create_df, write_tables
from tests.comparison import assert_matches_sql, open_tables, collect_sorted_rows

LINKS = Table("links", {"a": "bigint", "b": "bigint"})


@pytest.fixture(scope="module")
def copied_dir(tmp_path_factory):
    """Write answers for 450 synthetic candidates: 150 copy one sheet and 150 copy in small groups."""
    rng = random.Random(8)

    def make_random_sheet():
        return [rng.choice("ABCD") for _ in range(rng.randrange(14, 40))]

    def make_near_duplicate(sheet):
        return [answer if rng.random() < 0.9 else "E" for answer in sheet]

    originals = [make_random_sheet() + ["A"] * 2 for _ in range(15)]
    sheets = [originals[0]] * 150 + [
        make_near_duplicate(sheet) for sheet in originals * 10
    ]
    sheets += [make_random_sheet() for _ in range(150)]
    rng.shuffle(sheets)
    rows = [
        (100 * user_id + item_no, user_id, 1, 1, item_no, "salah", answer)
        for user_id, sheet in enumerate(sheets)
        for item_no, answer in enumerate(sheet)
    ]
    return write_tables(tmp_path_factory.mktemp("copied"), {ANSWER_LOG: rows})


@pytest.mark.parametrize("part_size", [minhash.MEMBERS_PER_PART, 20])
def test_similar_sheet_search_has_perfect_precision_and_high_recall(
    spark, copied_dir, monkeypatch, part_size
):
    monkeypatch.setattr(minhash, "MEMBERS_PER_PART", part_size)
    expected = set(
        open_tables(copied_dir).sql(copying.SIMILAR_ANSWER_SHEETS_SQL).fetchall()
    )
    actual = collect_sorted_rows(copying.similar_answer_sheets(spark, copied_dir))
    false_negatives = expected - set(actual)
    assert len(actual) == len(set(actual) & expected) > 150 * 149 / 2
    assert all(similarity < 1 for *_, similarity in false_negatives)
    assert len(false_negatives) <= 0.02 * sum(
        similarity < 1 for *_, similarity in expected
    )


def test_copying_rings_match_sql_for_large_duplicate_group(spark, copied_dir):
    rings = copying.copying_rings(spark, copied_dir)
    assert_matches_sql(rings, copying.COPYING_RINGS_SQL, copied_dir)


@pytest.mark.parametrize("n_sets", [0, 1, 500, 10**6, 10**9])
def test_lsh_bands_maintain_recall_and_selectivity_at_scale(n_sets):
    n_bands, hashes_per_band = minhash.choose_band_shape(n_sets, 0.7)
    assert (1 - 0.7**hashes_per_band) ** n_bands <= 0.001
    assert n_sets * 0.2**hashes_per_band <= 1


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(9).sample(range(-100, 200), 300)
    edges = list(zip(chain, chain[1:]))
    edges += [(5000, leaf) for leaf in range(1000, 1500)]
    edges += [(7000, 7001), (7001, 7002), (7002, 7000), (7001, 7000), (7001, 7001)]
    expected = dict.fromkeys(chain, -100) | dict.fromkeys(
        [*range(1000, 1500), 5000], 1000
    )
    expected |= dict.fromkeys(range(7000, 7003), 7000)
    assert collect_sorted_rows(
        connected_components(create_df(spark, LINKS, edges))
    ) == sorted(expected.items())


@pytest.mark.parametrize("ids_per_block", [1, 7, 10**9])
def test_revision_counts_are_independent_of_block_boundaries(
    spark, tmp_path, ids_per_block
):
    rng = random.Random(10)
    versions = [
        (
            n,
            1,
            1,
            1,
            rng.randrange(2),
            rng.choice(["benar", "salah", None]),
            rng.choice("AaB"),
        )
        for n in range(-200, 200)
    ]
    data_dir = write_tables(tmp_path, {ANSWER_LOG: versions})
    revision_counts = count_answer_revisions(
        read_table(spark, data_dir, ANSWER_LOG), ids_per_block
    )
    assert_matches_sql(revision_counts, copying.ANSWER_REVISIONS_SQL, data_dir)


def test_person_fit_flags_candidate_who_solves_only_hard_questions(spark):
    items = range(30)
    correct_items = {user_id: items[: user_id + 5] for user_id in range(26)}
    correct_items |= {98: items[-12:], 99: items[-3:]}
    answers = [
        (
            100 * user_id + n,
            user_id,
            1,
            1,
            n,
            "benar" if n in correct_items[user_id] else "salah",
        )
        for user_id in correct_items
        for n in items
    ]
    questions = create_df(spark, QUESTIONS, [(1, 1, n) for n in items])
    person_fit = compute_person_fit(create_df(spark, ANSWER_LOG, answers), questions)
    assert collect_sorted_rows(person_fit.filter("fit < 0"), "user_id", "flagged") == [
        (98, True),
        (99, False),
    ]
    assert collect_sorted_rows(
        person_fit.filter("fit IS NULL"), "n_wrong", "flagged"
    ) == [(0, False)]


@pytest.mark.parametrize("n_sets", [100, 10**5, 10**7])
def test_signature_output_batch_size_is_bounded(n_sets):
    members = np.random.default_rng(0).integers(-(2**63), 2**63, (3000, 5))
    columns = {
        "id": np.arange(3000),
        "n_sets": [n_sets] * 3000,
        "members": list(members),
    }
    batches = list(
        minhash._compute_signature_batches([pa.record_batch(columns)], ["id"], 0.7)
    )
    assert (
        max(len(batch["minima"].flatten()) for batch in batches)
        <= minhash.MINIMA_PER_BATCH
    )
    signatures = pa.Table.from_batches(batches)
    assert signatures["id"].to_pylist() == list(range(3000))
    (single_row_batch,) = minhash._compute_signature_batches(
        [pa.record_batch(columns).slice(2999)], ["id"], 0.7
    )
    assert signatures.slice(2999).to_pylist() == single_row_batch.to_pylist()
