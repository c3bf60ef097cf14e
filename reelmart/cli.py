"""Build and query a movie analytics warehouse on Spark."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import date

from reelmart.directory import QUERIES, TOPICS
from reelmart.functions.dates import epoch_seconds
from reelmart.operators.events import filter_by_arrival_time, get_affected_months
from reelmart.plans.build import STAGE_NAMES, Build, StageFailed
from reelmart.plans.incremental import MergedFact, PartitionedFact
from reelmart.plans.views import Views
from reelmart.plans.warehouse import WORKING_STARS, CsvWarehouse, Warehouse
from reelmart.schemas import RAW_SCHEMAS, Star
from reelmart.session import get_or_create_session
from reelmart.settings import DEFAULT_MIN_RELEASE_YEAR, BuildSettings, PruneRules
from reelmart.sources.raw import RawInputs
from reelmart.sources.stored import StoredTable
from reelmart.streaming.details import LatestDetailsJob
from reelmart.streaming.landing import DeduplicateRatingsJob, TaggedRatingsJob
from reelmart.streaming.qualification import MovieQualificationJob
from reelmart.streaming.rollups import (
    GenreActivityJob,
    MonthCloseJob,
    MonthlyFactJob,
    TrendingMoviesJob,
)
from reelmart.streaming.sessions import UserSessionsJob

STREAMS = {
    "fact_movie_month": MonthlyFactJob,
    "dedupe_ratings": DeduplicateRatingsJob,
    "genre_activity": GenreActivityJob,
    "month_close": MonthCloseJob,
    "trending_movies": TrendingMoviesJob,
    "user_sessions": UserSessionsJob,
    "tagged_ratings": TaggedRatingsJob,
    "detail_upsert": LatestDetailsJob,
    "movie_qualification": MovieQualificationJob,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report as JSON, and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        report = options.command(options)
    except (StageFailed, FileNotFoundError, ValueError) as error:
        print(error, file=sys.stderr)
        return 1
    if report is not None:
        print(json.dumps(report, indent=2))
    return 0


def _run_build(options: argparse.Namespace) -> dict:
    spark = get_or_create_session()
    rules = PruneRules(
        options.min_ratings, options.min_months, options.min_release_year
    )
    settings = BuildSettings(
        rules,
        options.force_refresh,
        options.single_file,
        options.staging_csv,
        options.load,
    )
    warehouse = (CsvWarehouse if options.working_csv else Warehouse)(
        spark, options.output
    )
    build = Build(
        RawInputs(spark, options.input, dict(options.source)), warehouse, settings
    )
    return (
        build.run_stage(options.stage) if options.stage else build.run(options.resume)
    )


def _run_query(options: argparse.Namespace) -> dict:
    spark = get_or_create_session()
    query = QUERIES[options.name]
    needs_output_dir = "output_dir" in inspect.signature(query).parameters
    result_df = query(
        spark, options.input, *([options.output] if needs_output_dir else [])
    )
    table = StoredTable(spark, f"{options.output}/results/{options.name}")
    return {**table.replace(result_df), "folder": table.versions.live()[0].folder}


def _stream(options: argparse.Namespace) -> None:
    spark = get_or_create_session()
    job_class = STREAMS[options.name]
    static_inputs = {}
    if "movies" in inspect.signature(job_class).parameters:
        static_inputs["movies"] = RawInputs(spark, options.catalog or options.inbox)[
            "movies"
        ]
    job_class(spark, options.output, **static_inputs).start(
        options.inbox, options.every
    ).awaitTermination()


def _run_merge(options: argparse.Namespace) -> dict:
    spark = get_or_create_session()
    fact = MergedFact(spark, options.output)
    events = Views(spark, options.input).events
    return {"load": options.load, "merged": fact.merge(options.load, events)}


def _run_restate(options: argparse.Namespace) -> dict:
    spark = get_or_create_session()
    events = Views(spark, options.input).events
    months = None
    if options.landed_since:
        months = get_affected_months(
            filter_by_arrival_time(events, epoch_seconds(options.landed_since), None)
        )
    is_partial_rebuild = PartitionedFact(spark, options.output).rebuild(events, months)
    return {"rebuilt_months": months if is_partial_rebuild else "all"}


def _run_reload(options: argparse.Namespace) -> dict | None:
    warehouse = Warehouse(get_or_create_session(), options.output)
    warehouse.adopt_export(options.table, options.csv, options.state)
    return warehouse.reports.latest(f"reloaded_{options.table}")


def _list_queries(options: argparse.Namespace) -> None:
    for topic, queries in TOPICS.items():
        print(f"\n{topic}")
        for name, query in queries.items():
            print(f"  {name:28}{inspect.getdoc(query).splitlines()[0]}")


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in RAW_SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with one of {', '.join(RAW_SCHEMAS)}"
        )
    return name, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    build = subparsers.add_parser(
        "build", help="build the warehouse, or run one of its stages"
    )
    build.set_defaults(command=_run_build)
    build.add_argument("--input", required=True, help="folder of raw inputs")
    build.add_argument("--output", required=True, help="folder of the warehouse")
    build.add_argument(
        "--source",
        action="append",
        default=[],
        type=_parse_named_path,
        metavar="NAME=PATH",
        help="read one input from another place",
    )
    run_mode_group = build.add_mutually_exclusive_group()
    run_mode_group.add_argument(
        "--stage", choices=STAGE_NAMES, help="run only this stage"
    )
    run_mode_group.add_argument(
        "--resume", action="store_true", help="skip stages that are up to date"
    )
    build.add_argument(
        "--min-ratings",
        type=int,
        default=PruneRules.min_total_ratings,
        help="ratings that a movie needs to stay (default: %(default)s)",
    )
    build.add_argument(
        "--min-months",
        type=int,
        default=PruneRules.min_active_months,
        help="active months that a movie needs to stay (default: %(default)s)",
    )
    build.add_argument(
        "--min-release-year",
        type=int,
        nargs="?",
        const=DEFAULT_MIN_RELEASE_YEAR,
        help="drop older and undated movies (without a year: %(const)s)",
    )
    build.add_argument(
        "--force-refresh", action="store_true", help="prefer newly fetched details"
    )
    build.add_argument(
        "--single-file", action="store_true", help="one CSV file per export"
    )
    build.add_argument(
        "--staging-csv", action="store_true", help="export staging tables too"
    )
    build.add_argument(
        "--working-csv", action="store_true", help="hand the star on as CSV"
    )
    build.add_argument(
        "--load", type=int, help="add the events, once, to those of earlier loads"
    )

    query = subparsers.add_parser(
        "query", help="run a query and store its result as Parquet"
    )
    query.set_defaults(command=_run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument("--input", required=True, help="folder of raw inputs")
    query.add_argument(
        "--output", required=True, help="folder for the result and side tables"
    )

    stream = subparsers.add_parser("stream", help="keep a table current as files land")
    stream.set_defaults(command=_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder with one subfolder per input"
    )
    stream.add_argument(
        "--output", required=True, help="folder for this job's tables and progress"
    )
    stream.add_argument(
        "--catalog", help="folder that holds the movies (default: the inbox)"
    )
    stream.add_argument(
        "--every", help="interval such as '1 hour' (default: catch up and stop)"
    )

    merge = subparsers.add_parser(
        "merge", help="add one load of events to a stored fact"
    )
    merge.set_defaults(command=_run_merge)
    merge.add_argument(
        "load", type=int, help="the load's number; a number counts only once"
    )
    merge.add_argument(
        "--input", required=True, help="folder of this load's ratings and tags"
    )
    merge.add_argument("--output", required=True, help="folder of the fact")

    restate = subparsers.add_parser(
        "restate", help="rebuild months of a fact stored by month"
    )
    restate.set_defaults(command=_run_restate)
    restate.add_argument(
        "--input", required=True, help="folder of all ratings and tags"
    )
    restate.add_argument(
        "--output", required=True, help="folder of the fact and its months"
    )
    restate.add_argument(
        "--landed-since",
        type=date.fromisoformat,
        metavar="DATE",
        help="rebuild only the months of events that landed from this UTC date on",
    )

    reload = subparsers.add_parser("reload", help="make a CSV export a working table")
    reload.set_defaults(command=_run_reload)
    reload.add_argument("table", choices=Star._fields)
    reload.add_argument("--csv", required=True, help="the exported file or folder")
    reload.add_argument(
        "--state",
        choices=WORKING_STARS,
        default="detailed",
        help="how far the table has come (default: %(default)s, ready to be published)",
    )
    reload.add_argument("--output", required=True, help="folder of the warehouse")

    subparsers.add_parser("list", help="name and describe every query").set_defaults(
        command=_list_queries
    )
    return parser
