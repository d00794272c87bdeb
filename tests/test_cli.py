"""Test CLI commands run in sequence against the same store."""

import json

import pytest

from scorehall import cli
from tests.builders import build_worked_exam, write_tables
from tests.comparison import collect_sorted_rows


@pytest.fixture
def command(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its output DataFrame, if any."""
    source_dir = write_tables(
        tmp_path / "source", build_worked_exam({1: "tka", 2: "tka"})
    )

    def run(*args):
        output_dir = tmp_path / f"output-{len(list(tmp_path.glob('output-*')))}"
        path_args = [
            "--source",
            source_dir,
            "--store",
            str(tmp_path / "store"),
            "--output",
            str(output_dir),
        ]
        cli.run(spark, cli.build_parser().parse_args([*args, *path_args]))
        return spark.read.parquet(str(output_dir)) if output_dir.exists() else None

    return run


def test_exam_option_selects_exams_and_overrides_their_type(command):
    leaderboard = command("publish", "--exam", "1", "--exam", "2=SKD", "--exam", "3")
    assert collect_sorted_rows(
        leaderboard.filter("user_id = 1"), "exam_id", "total"
    ) == [(1, 20), (2, 50)]
    assert command("leaderboard", "--exam", "2").count() == 4
    assert command("query", "rank_stored_totals").count() == 7


@pytest.mark.parametrize(
    "name", ["score_tka", "question_difficulty", "stream_payload_health"]
)
def test_single_exam_query_matches_filtered_full_result(command, name):
    command("ingest")
    expected = collect_sorted_rows(command("query", name).filter("exam_id = 2"))
    assert collect_sorted_rows(command("query", name, "--exam", "2")) == expected != []


def test_refreshes_single_candidate(command):
    assert collect_sorted_rows(command("refresh", "--candidate", "1:2")) == [
        (1, 2, "ok", 15, 1)
    ]
    report = command("refresh", "--candidate", "1:1", "--exam", "1=cpns")
    assert collect_sorted_rows(report) == [(1, 1, "ok", 50, 1)]


def test_stream_processes_available_data_and_stops(command, tmp_path):
    command("stream", "payloads")
    assert list(tmp_path.glob("store/payload_health/rows/*/*.parquet"))


def test_review_export_is_partitioned_by_exam(command, tmp_path):
    command("ingest", "--exam", "1")
    command("export-review", str(tmp_path / "documents"))
    assert [path.name for path in (tmp_path / "documents").iterdir()] == ["exam_id=1"]


def test_exported_table_can_be_reimported_and_purged(command, tmp_path):
    location = {"path": str(tmp_path / "site"), "columns": {"item_no": "number"}}
    locations_file = tmp_path / "locations.json"
    locations_file.write_text(json.dumps({"questions": location}))
    assert collect_sorted_rows(
        command("export", str(locations_file), "--exam", "2"), "n_rows"
    ) == [(7,)]
    assert set(
        collect_sorted_rows(command("import", str(locations_file)), "n_rows")
    ) == {(7,)}
    removed = collect_sorted_rows(
        command("purge", str(tmp_path / "purged")), "table_name", "rows_removed"
    )
    assert removed == [
        ("candidate_profiles", 0),
        ("submissions", 1),
        ("submissions", 1),
    ]
    assert list(tmp_path.glob("purged/questions/rows/*/*.parquet"))


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["query", "nothing", "--source", "a", "--store", "b"]
        )
    assert "invalid choice" in capsys.readouterr().err


def test_fit_writes_report_to_store(command, tmp_path):
    command("ingest")
    assert command("fit", "segments").count() == 4
    assert list(tmp_path.glob("store/segment_profiles/rows/*/*.parquet"))


def test_compaction_writes_plain_parquet_and_leaves_old_directories_unused(
    spark, command, capsys
):
    for _ in range(2):
        command("refresh", "--candidate", "1:2")
    command("compact")
    current_paths = capsys.readouterr().out.split()
    rankings = spark.read.parquet(
        *(path for path in current_paths if "/stored_rankings/" in path)
    )
    assert collect_sorted_rows(rankings, "user_id", "total") == [(2, 15)]
    command("list-unused", "--keep", "1")
    unused_paths = tuple(capsys.readouterr().out.split())
    assert sum("/stored_rankings/rows/" in path for path in unused_paths) == 2
    assert not any(path.startswith(unused_paths) for path in current_paths)


def test_delivery_commands_share_locations_file(spark, command, tmp_path):
    table_names = ("questions", "answer_log", "stored_rankings")
    locations_file = tmp_path / "locations.json"
    locations_file.write_text(
        json.dumps({name: {"path": f"{tmp_path}/site/{name}"} for name in table_names})
    )
    command("export", str(locations_file))
    command("ingest", "--exam", "1")
    command("weigh", "--exam", "1")
    command("refresh", "--candidate", "2:3")
    assert collect_sorted_rows(command("deliver-weights", str(locations_file))) == [
        (1, 7, 7, 0),
        (2, 7, 0, 0),
    ]
    assert collect_sorted_rows(command("deliver-answers", str(locations_file))) == [
        (1, True, 15),
        (2, False, 0),
    ]
    report = command("deliver-refresh", str(locations_file), "--candidate", "2:3")
    assert collect_sorted_rows(report, "table_name", "n_rows") == [
        ("answer_log", 2),
        ("stored_rankings", 1),
    ]
