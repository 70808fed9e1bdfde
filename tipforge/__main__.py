"""Command-line interface. Run ``python -m tipforge --help`` for usage."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tipforge.plans.jobs import DEFAULT_JOB, JOBS, run_job
from tipforge.plans.services import STREAMS, score_logged_requests, start_stream
from tipforge.plans.settings import Settings
from tipforge.queries.catalogue import discover_queries
from tipforge.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    match args.command:
        case "jobs":
            for name, stages in JOBS.items():
                print(f"{name}: {', '.join(stages)}")
        case "queries":
            for name, query in discover_queries().items():
                print(f"{name}: {query.__doc__}")
        case _:
            _run_spark_command(args)


def _run_spark_command(args: argparse.Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tipforge").setLevel(logging.INFO)
    settings = _resolve_settings(args)
    spark = (
        SparkSession.builder.appName("tipforge")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    workspace = Workspace(spark, args.workspace, settings.keep_versions)
    match args.command:
        case "run":
            run_job(workspace, settings, args.job, args.resume, args.from_stage)
        case "query":
            result_df = discover_queries()[args.query](spark, args.data_dir)
            workspace.write_table(args.query, result_df).show()
        case "where" if args.unused:
            print(*workspace.unused_paths(args.output), sep="\n")
        case "where":
            print(workspace.path(args.output))
        case "answer":
            score_logged_requests(workspace, args.requests)
        case "stream":
            stream_name, input_dir = args.stream, args.inbox
            start_stream(
                workspace, settings, stream_name, input_dir, args.catch_up
            ).awaitTermination()


def _resolve_settings(args: argparse.Namespace) -> Settings:
    settings = Settings.from_file(args.settings) if args.settings else Settings()
    path_overrides = {"raw_folder": args.raw_folder, "zone_file": args.zone_file}
    return settings.updated(
        **{name: path for name, path in path_overrides.items() if path}
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--workspace", required=True, help="folder that holds all outputs"
    )
    common_parser.add_argument(
        "--settings", help="YAML or JSON file that overrides default settings"
    )
    common_parser.add_argument("--raw-folder", help="folder of monthly trip files")
    common_parser.add_argument("--zone-file", help="CSV file of the zone lookup")

    parser = argparse.ArgumentParser(
        prog="tipforge", description="Tip prediction on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs and their stages")
    subparsers.add_parser(
        "queries", help="list the ready-made analyses and what they return"
    )

    run_parser = subparsers.add_parser("run", parents=[common_parser], help="run a job")
    run_parser.add_argument(
        "job", nargs="?", default=DEFAULT_JOB, choices=JOBS, metavar="job"
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="reuse the stages that finished"
    )
    run_parser.add_argument("--from-stage", help="start at this stage of the job")

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="run and store one analysis"
    )
    query_parser.add_argument("query", choices=discover_queries(), metavar="query")
    query_parser.add_argument(
        "--data-dir", required=True, help="folder with one Parquet table per name"
    )

    where_parser = subparsers.add_parser(
        "where", parents=[common_parser], help="print the folder of an output"
    )
    where_parser.add_argument("output", help="such as drift_report or predictions")
    where_parser.add_argument(
        "--unused", action="store_true", help="print its obsolete folders instead"
    )

    answer_parser = subparsers.add_parser(
        "answer", parents=[common_parser], help="answer logged requests"
    )
    answer_parser.add_argument(
        "requests", help="Parquet with request_id, received_at and body"
    )

    stream_parser = subparsers.add_parser(
        "stream", parents=[common_parser], help="run a streaming job"
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--catch-up", action="store_true", help="stop when nothing is waiting"
    )
    return parser


if __name__ == "__main__":
    main()
