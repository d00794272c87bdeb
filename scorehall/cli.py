"""Score, rank and analyse practice exams from the command line."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from scorehall import rules
from scorehall.analysis import estimates
from scorehall.models import forecasts, segments
from scorehall.operators.scope import ExamIds, get_exam_scope
from scorehall.plans import (
    deliver,
    export,
    ingest,
    load,
    process,
    publish,
    purge,
    refresh,
    review,
)
from scorehall.queries.catalog import discover_queries
from scorehall.session import build_session
from scorehall.sources.locations import Location, read_locations
from scorehall.sources.readers import (
    CatalogSource,
    ExamFilteredSource,
    JdbcSource,
    ParquetSource,
    Source,
)
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import (
    ANSWER_LOG,
    EXAMS,
    QUESTIONS,
    REFRESH_REQUESTS,
    RESULT_TABLES,
    SOURCE_TABLES,
    SUBMISSIONS,
    Table,
)
from scorehall.streaming import answers, monitors, results

Command = Callable[[ResultStore, argparse.Namespace], DataFrame | None]

# Stream name -> (start function, source table, whether it needs the exams DataFrame).
_STREAMS = {
    "answers": (answers.ingest_saves, SUBMISSIONS, False),
    "weights": (answers.track_question_weights, ANSWER_LOG, False),
    "results": (results.refresh_on_save, SUBMISSIONS, True),
    "requests": (results.serve_requests, REFRESH_REQUESTS, True),
    "leaders": (results.track_top_candidates, SUBMISSIONS, True),
    "payloads": (monitors.monitor_payloads, SUBMISSIONS, False),
    "sessions": (monitors.track_sessions, SUBMISSIONS, False),
}

# Models that write their results or holdout error metrics to the store.
_MODELS = {
    "segments": segments.cluster_candidates,
    "answer-forecast": forecasts.predict_answer_correctness,
    "standing-forecast": forecasts.predict_next_standing,
    "score-summaries": estimates.summarize_scores,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a new Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("scorehall").setLevel(logging.INFO)
    with build_session(f"scorehall {args.command}", args.local) as spark:
        run(spark, args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, and write or show its result if it has one."""
    start_empty = [table for table in SOURCE_TABLES if table.name in args.start_empty]
    result = args.handler(
        ResultStore(args.store, _create_source(spark, args), start_empty), args
    )
    if result is not None and args.output:
        result.write.save(args.output, args.format, header=True)
    elif result is not None:
        result.show(args.rows)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="scorehall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, takes_exams: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        _add_common_options(subparser)
        if takes_exams:
            subparser.add_argument(
                "--exam",
                action="append",
                default=[],
                type=_parse_exam_option,
                metavar="ID[=TYPE]",
                help="an exam, and its type if not the listed one (default: all listed exams)",
            )
        return subparser

    load_parser = add_command("load", _load, takes_exams=False)
    load_parser.add_argument("export", help="a folder of CSV files")
    load_parser.add_argument(
        "--column",
        action="append",
        default=[],
        metavar="OURS=THEIRS",
        help="a name in the header",
    )
    transfer_parsers = [
        add_command("import", _import_tables, takes_exams=False),
        add_command("export", _export_results),
        add_command("deliver-weights", _export_weights),
        add_command("deliver-answers", _export_answers),
        add_command("deliver-refresh", _export_refreshed_results),
    ]
    for subparser in transfer_parsers:
        subparser.add_argument(
            "locations", type=Path, help="a JSON file of places and column names"
        )
    add_command("purge", _purge_deleted_accounts, takes_exams=False).add_argument(
        "new_store", help="a folder not yet used"
    )
    add_command("ingest", _ingest).add_argument(
        "--lenient", action="store_true", help="coerce loosely"
    )
    add_command("reset-weights", _reset_weights)
    add_command("weigh", _compute_weights)
    ranking_parsers = [
        add_command("process", _process),
        add_command("publish", _publish),
        add_command("refresh", _refresh),
    ]
    for subparser in ranking_parsers:
        subparser.add_argument(
            "--year", type=int, default=rules.EXAM_YEAR, help="for ranking rows"
        )
    for subparser in (ranking_parsers[-1], transfer_parsers[-1]):
        subparser.add_argument(
            "--candidate",
            action="append",
            default=[],
            type=_parse_candidate_option,
            metavar="EXAM:USER",
            help="a candidate in an exam (default: everyone in refresh_requests)",
        )
    add_command("leaderboard", _read_leaderboards)
    add_command("snapshot-review", _snapshot_review)
    add_command("append-review", _append_review)
    add_command("delete-review", _delete_review)
    add_command("export-review", _export_review).add_argument(
        "folder", help="gets a folder per exam"
    )
    stream_parser = add_command("stream", _run_stream, takes_exams=False)
    stream_parser.add_argument("name", choices=list(_STREAMS))
    stream_parser.add_argument(
        "--interval", help='such as "30 seconds" (default: catch up and stop)'
    )
    add_command("fit", _fit_model, takes_exams=False).add_argument(
        "name", choices=list(_MODELS)
    )
    add_command("compact", _compact, takes_exams=False)
    list_unused_parser = add_command(
        "list-unused", _list_unused_folders, takes_exams=False
    )
    list_unused_parser.add_argument(
        "--keep", type=int, default=2, help="how many states readers may still use"
    )
    query_parser = add_command("query", _run_query, takes_exams=False)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--exam", action="append", type=int, metavar="ID", help="default: all exams"
    )
    return parser


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--source",
        required=True,
        help="a folder of Parquet tables, catalog:NAME or a JDBC URL",
    )
    add("--store", required=True, help="the folder that holds all results")
    add(
        "--jdbc-config",
        type=Path,
        help="a JSON file with `options` and `relations` for JDBC",
    )
    add(
        "--start-empty",
        action="append",
        default=[],
        choices=[table.name for table in SOURCE_TABLES],
        metavar="TABLE",
        help="a table that the source doesn't have",
    )
    add(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine and not by spark-submit",
    )
    add("--output", help="write the command's whole result to this new folder")
    add(
        "--format",
        default="parquet",
        choices=["parquet", "json", "csv"],
        help="of the output",
    )
    add(
        "--rows",
        type=int,
        default=50,
        help="how many rows to show when there is no output",
    )


def _parse_exam_option(text: str) -> dict[str, int | str | None]:
    exam_id, has_type, exam_type = text.partition("=")
    return {"exam_id": int(exam_id), "given_type": exam_type if has_type else None}


def _parse_candidate_option(text: str) -> dict[str, int]:
    exam_id, user_id = text.split(":")
    return {"exam_id": int(exam_id), "user_id": int(user_id)}


def _create_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.source.startswith("jdbc:"):
        config = json.loads(args.jdbc_config.read_text()) if args.jdbc_config else {}
        return JdbcSource(spark, args.source, **config)
    if args.source.startswith("catalog:"):
        return CatalogSource(spark, args.source.removeprefix("catalog:"))
    return ParquetSource(spark, args.source)


def _resolve_exams(store: ResultStore, options: list[dict]) -> DataFrame:
    """Return the requested exams (default: all), keeping the last option for each exam ID."""
    if not options:
        return store.read(EXAMS)
    options = list({option["exam_id"]: option for option in options}.values())
    schema = "exam_id bigint, given_type string"
    requested_exams = store.spark.createDataFrame(pa.Table.from_pylist(options), schema)
    if all(option["given_type"] is not None for option in options):
        return requested_exams.toDF(*EXAMS.columns)
    exam_type = coalesce("given_type", "exam_type").alias("exam_type")
    return requested_exams.join(store.read(EXAMS), "exam_id", "left").select(
        "exam_id", exam_type
    )


def _resolve_exam_ids(store: ResultStore, args: argparse.Namespace) -> ExamIds:
    return _get_requested_exam_ids(args) or get_exam_scope(store.read(EXAMS))


def _get_requested_exam_ids(args: argparse.Namespace) -> ExamIds | None:
    return {option["exam_id"] for option in args.exam} if args.exam else None


def _read_refresh_requests(store: ResultStore, args: argparse.Namespace) -> DataFrame:
    if args.candidate:
        return store.spark.createDataFrame(pa.Table.from_pylist(args.candidate))
    return store.read(REFRESH_REQUESTS, _get_requested_exam_ids(args))


def _load_table_locations(
    args: argparse.Namespace, *tables: Table
) -> dict[Table, Location]:
    """Return the locations configured for the given tables. Raise ValueError if there are none."""
    configured = read_locations(args.locations)
    if not (
        locations := {
            table: configured[table] for table in tables if table in configured
        }
    ):
        raise ValueError(
            f"{args.locations} has no place for {[table.name for table in tables]}"
        )
    return locations


def _print_paths(paths: Sequence[str]) -> None:
    for path in paths:
        print(path)


def _load(store: ResultStore, args: argparse.Namespace) -> DataFrame:
    """Load a CSV export of submissions and list the quarantined malformed records."""
    column_mapping = dict(option.split("=", 1) for option in args.column)
    load.load_submission_export(store, args.export, columns=column_mapping)
    return store.read(load.MALFORMED_RECORDS)


def _import_tables(store: ResultStore, args: argparse.Namespace) -> DataFrame:
    """Import full external tables using column mappings, and report on each column."""
    return load.import_tables(store, read_locations(args.locations))


def _export_results(store: ResultStore, args: argparse.Namespace) -> DataFrame:
    """Export the exams' rankings, weights and review rows to a site's tables."""
    destinations = _load_table_locations(args, *export.CONTROL_COLUMNS)
    return export.export_results(store, _resolve_exams(store, args.exam), destinations)


def _export_weights(store: ResultStore, args: argparse.Namespace) -> DataFrame:
    """Update only the exams' computed weights in a site's question table."""
    location = _load_table_locations(args, QUESTIONS)[QUESTIONS]
    return deliver.deliver_question_weights(
        store, _resolve_exams(store, args.exam), location
    )


def _export_answers(store: ResultStore, args: argparse.Namespace) -> DataFrame:
    """Replace the ingested exams' rows in a site's answer table."""
    location = _load_table_locations(args, ANSWER_LOG)[ANSWER_LOG]
    return deliver.deliver_flat_answers(
        store, _resolve_exams(store, args.exam), location
    )


def _export_refreshed_results(
    store: ResultStore, args: argparse.Namespace
) -> DataFrame:
    """Replace the refreshed candidates' rows in a site's tables, and report on their exams."""
    requests = _read_refresh_requests(store, args)
    destinations = _load_table_locations(args, *deliver.REFRESHED_TABLES)
    report = deliver.deliver_candidate_refresh(store, requests, destinations)
    return get_exam_scope(requests).keep(report)


def _purge_deleted_accounts(store: ResultStore, args: argparse.Namespace) -> DataFrame:
    """Copy the data to a new store, excluding rows that belong to deleted accounts."""
    return purge.purge_deleted_accounts(
        store, ResultStore(args.new_store, store.source)
    )


def _ingest(store: ResultStore, args: argparse.Namespace) -> DataFrame:
    """Flatten the exams' latest answer sheets into the stored answers."""
    return ingest.ingest_answers(store, _resolve_exams(store, args.exam), args.lenient)


def _reset_weights(store: ResultStore, args: argparse.Namespace) -> None:
    """Clear the exams' computed weights so that the next run recomputes them."""
    process.reset_weights(store, _resolve_exam_ids(store, args))


def _compute_weights(store: ResultStore, args: argparse.Namespace) -> DataFrame:
    """Compute question weights for the exams that need them."""
    return process.update_question_weights(store, _resolve_exams(store, args.exam))


def _process(store: ResultStore, args: argparse.Namespace) -> DataFrame:
    """Weight, score, rank and snapshot the exams from their stored answers."""
    return process.process_exams(store, _resolve_exams(store, args.exam), args.year)


def _publish(store: ResultStore, args: argparse.Namespace) -> DataFrame:
    """Ingest and process the exams, and store their leaderboards."""
    return publish.publish_results(store, _resolve_exams(store, args.exam), args.year)


def _refresh(store: ResultStore, args: argparse.Namespace) -> DataFrame:
    """Rescore individual candidates directly from their answer sheets."""
    candidate_exams = [
        _parse_exam_option(str(option["exam_id"])) for option in args.candidate
    ]
    exams = _resolve_exams(store, candidate_exams + args.exam)
    return refresh.refresh_candidates(
        store, _read_refresh_requests(store, args), exams, args.year
    )


def _read_leaderboards(store: ResultStore, args: argparse.Namespace) -> DataFrame:
    """Read the leaderboards for the requested exams (default: all exams with rankings)."""
    return publish.read_leaderboards(store, _get_requested_exam_ids(args))


def _snapshot_review(store: ResultStore, args: argparse.Namespace) -> None:
    """Replace the exams' review answers and review sheets with the latest ones."""
    review.snapshot_reviews(store, _resolve_exam_ids(store, args))


def _append_review(store: ResultStore, args: argparse.Namespace) -> None:
    """Append all stored answers of the exams to the review answers."""
    review.append_review_answers(store, _resolve_exam_ids(store, args))


def _delete_review(store: ResultStore, args: argparse.Namespace) -> None:
    """Delete the exams' review answers."""
    review.delete_review_answers(store, _resolve_exam_ids(store, args))


def _export_review(store: ResultStore, args: argparse.Namespace) -> None:
    """Export the exams' review documents as JSON, overwriting any previous export of them."""
    review.export_review_documents(store, _resolve_exam_ids(store, args), args.folder)


def _run_stream(store: ResultStore, args: argparse.Namespace) -> None:
    """Run a streaming query that updates stored tables as new source files arrive."""
    start, table, needs_exams = _STREAMS[args.name]
    exam_kwargs = {"exams": store.read(EXAMS)} if needs_exams else {}
    start(
        store, store.stream(table), interval=args.interval, **exam_kwargs
    ).awaitTermination()


def _fit_model(store: ResultStore, args: argparse.Namespace) -> DataFrame:
    """Fit a model to the store's current tables and save its report."""
    return _MODELS[args.name](store)


def _compact(store: ResultStore, args: argparse.Namespace) -> None:
    """Compact modified result tables to drop superseded rows, and print their paths."""
    with store.transaction():
        for table in RESULT_TABLES:
            store.compact(table)
    for table in RESULT_TABLES:
        _print_paths(store.paths(table))


def _list_unused_folders(store: ResultStore, args: argparse.Namespace) -> None:
    """Print the store's folders that hold only outdated rows. Nothing is deleted."""
    _print_paths(store.unused_paths(args.keep))


def _run_query(store: ResultStore, args: argparse.Namespace) -> DataFrame:
    """Run a named read-only query on the store's current tables."""
    source = ExamFilteredSource(store, args.exam) if args.exam else store
    return discover_queries()[args.name].run(store.spark, source)
