"""Merge film catalogue and rating site data into a validated model, update it incrementally and analyse it."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from filmlake.analysis.stored import ANALYSES
from filmlake.plans.campaigns import find_campaign_accounts, purge_accounts
from filmlake.plans.dashboard import Dashboard
from filmlake.plans.live_model import IncrementalModel
from filmlake.plans.rating_archive import RatingArchive
from filmlake.plans.rating_ledger import RatingLedger
from filmlake.plans.refresh import refresh_model
from filmlake.plans.title_changes import TitleCatalogue, list_delivery_dates
from filmlake.quality.checks import QualityError
from filmlake.registry import discover_queries
from filmlake.session import build_session
from filmlake.sources.batch_table import compute_content_label
from filmlake.sources.delimited import (
    REQUIRED_COLUMNS,
    SITE_CSV,
    MissingColumns,
    read_delimited_sources,
    peek,
    read_delimited,
)
from filmlake.sources.model_store import (
    DEFAULT_NUM_RANGES,
    ModelStore,
    UnfinishedRefresh,
)
from filmlake.sources.tables import (
    SCHEMAS,
    Sources,
    parse_column_names,
    read_parquet_sources,
    write_parquet_sources,
)
from filmlake.streaming.ratings import (
    CurrentRatings,
    DailyFilmRatings,
    GenreTrends,
    RatingBlend,
)
from filmlake.streaming.sessions import RatingSessions
from filmlake.streaming.tags import TagRatingPairs, UserTagIngest

log = logging.getLogger("filmlake")

STREAM_JOBS = {
    "rating-blend": RatingBlend,
    "usertag-ingest": UserTagIngest,
    "current-ratings": CurrentRatings,
    "daily-film-ratings": DailyFilmRatings,
    "genre-trends": GenreTrends,
    "rating-sessions": RatingSessions,
    "tag-rating-pairs": TagRatingPairs,
}


class UsageError(ValueError):
    """Raised when the arguments parse correctly but are invalid for the job."""


def preview(args: argparse.Namespace) -> None:
    """Show the columns and first rows of a .tsv.gz or .csv file without a full scan."""
    peek(build_session(), args.file, args.show).show(args.show, truncate=False)


def refresh(args: argparse.Namespace) -> None:
    """Rebuild the model from the eleven source files, validate it and overwrite the stored model."""
    if args.ranges < 1:
        raise UsageError("--ranges must be at least 1.")
    refresh_model(
        _delivery(args),
        ModelStore(build_session(), args.output, args.ranges),
        one_scale=args.one_scale,
    )


def convert(args: argparse.Namespace) -> None:
    """Convert the eleven source files to the Parquet tables that the other commands read."""
    write_parquet_sources(build_session(), _delivery(args), args.output)


def merge_ratings(args: argparse.Namespace) -> None:
    """Merge new rating files into the stored totals and blended ratings, skipping content already merged."""
    spark = build_session()
    ledger = RatingLedger(spark, args.output)
    ledger.open(read_parquet_sources(spark, args.tables))
    for path in args.files:
        ratings = read_delimited(
            spark, path, SITE_CSV, REQUIRED_COLUMNS["site_ratings"]
        )
        was_merged = ledger.merge(compute_content_label(ratings), ratings)
        log.info(
            "%s %s",
            "Merged" if was_merged else "Skipped, as it was merged before:",
            path,
        )


def merge_titles(args: argparse.Namespace) -> None:
    """Merge the deliveries in title_updates into the stored catalogue, skipping those already merged."""
    spark = build_session()
    sources = read_parquet_sources(spark, args.tables)
    catalogue = TitleCatalogue(spark, args.output)
    catalogue.open(sources["title_basics"])
    catalogue.merge_deliveries(sources["title_updates"])


def update_model(args: argparse.Namespace) -> None:
    """Apply the deliveries in title_updates and new rating files to the stored movie and genre tables."""
    spark = build_session()
    sources = read_parquet_sources(spark, args.tables)
    model = IncrementalModel(spark, args.output)
    model.open(sources)
    updates = sources["title_updates"]
    empty_ratings = sources["site_ratings"].limit(0)
    for day in list_delivery_dates(updates):
        model.apply(
            day.isoformat(), updates.filter(updates["delivered"] == day), empty_ratings
        )
    for path in args.files:
        ratings = read_delimited(
            spark, path, SITE_CSV, REQUIRED_COLUMNS["site_ratings"]
        )
        model.apply(compute_content_label(ratings), updates.limit(0), ratings)


def archive_ratings(args: argparse.Namespace) -> None:
    """Append new ratings to the day-partitioned archive, skipping content already ingested, then compact it."""
    spark = build_session()
    archive = RatingArchive(spark, args.archive)
    for path in args.files:
        ratings = read_delimited(
            spark, path, SITE_CSV, parse_column_names(SCHEMAS["site_ratings"])
        )
        archive.append(compute_content_label(ratings), ratings)
    archive.compact()


def purge_campaigns(args: argparse.Namespace) -> None:
    """Delete vote-manipulation accounts from the archive and restate the corresponding rating ledger."""
    spark = build_session()
    archive = RatingArchive(spark, args.archive)
    archive.finish_stopped_rewrite()
    purge_accounts(
        find_campaign_accounts(archive.read()),
        archive,
        RatingLedger(spark, args.ledger),
    )


def publish_dashboard(args: argparse.Namespace) -> None:
    """Publish daily rating activity by genre from the archive, for all days or a single day."""
    spark = build_session()
    dashboard = Dashboard(spark, args.output)
    archive = RatingArchive(spark, args.archive)
    if args.tables:
        dashboard.use_genres(read_parquet_sources(spark, args.tables))
    if args.day:
        dashboard.publish_day(archive, args.day)
    else:
        dashboard.publish_all(archive.read())


def stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the files in the inbox directory, resuming from its checkpoint."""
    spark = build_session()
    job_class = STREAM_JOBS[args.job]
    job_kwargs = {}
    if "sources" in inspect.signature(job_class).parameters:
        if not args.tables:
            raise UsageError(f"{args.job} needs --tables.")
        job_kwargs["sources"] = read_parquet_sources(spark, args.tables)
    job_class(spark, args.output, **job_kwargs).start(
        args.inbox, args.every
    ).awaitTermination()


def sql(args: argparse.Namespace) -> None:
    """Run Spark SQL over the stored model's six tables."""
    _output_result(ModelStore(build_session(), args.model).sql(args.statement), args)


def analyse(args: argparse.Namespace) -> None:
    """Run a named analysis using only the stored model."""
    analysis_fn = ANALYSES[args.name]
    _output_result(
        analysis_fn(
            ModelStore(build_session(), args.model), **_parameters(analysis_fn, args)
        ),
        args,
    )


def query(args: argparse.Namespace) -> None:
    """Run a named query on a directory of source tables."""
    query_fn = discover_queries().get(args.name)
    if query_fn is None:
        raise UsageError(f"There is no query {args.name}; see 'filmlake queries'.")
    kwargs = _parameters(query_fn, args)
    _output_result(query_fn(build_session(), args.tables, **kwargs), args)


def queries(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:28} {inspect.getdoc(query_fn).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filmlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    jobs = (
        merge_ratings,
        merge_titles,
        update_model,
        archive_ratings,
        purge_campaigns,
        publish_dashboard,
        stream,
    )
    for cmd in (preview, refresh, convert, *jobs, sql, analyse, query, queries):
        commands[cmd] = subparsers.add_parser(
            cmd.__name__.replace("_", "-"), help=cmd.__doc__, description=cmd.__doc__
        )
        commands[cmd].set_defaults(run=cmd)

    for cmd in (refresh, convert):
        commands[cmd].add_argument(
            "--catalogue", required=True, help="folder with the five .tsv.gz files"
        )
        commands[cmd].add_argument(
            "--site", required=True, help="folder with the six .csv files"
        )
        commands[cmd].add_argument(
            "--backslash-quoting",
            action="store_true",
            help="read Spark's default quoting",
        )
    for cmd in (merge_ratings, merge_titles, update_model, stream, query):
        commands[cmd].add_argument(
            "--tables",
            required=cmd is not stream,
            help="folder of Parquet source tables",
        )
    for cmd in (
        refresh,
        convert,
        merge_ratings,
        merge_titles,
        update_model,
        publish_dashboard,
        stream,
    ):
        commands[cmd].add_argument(
            "--output", required=True, help="folder that the job keeps its tables in"
        )
    for cmd in (archive_ratings, purge_campaigns, publish_dashboard):
        commands[cmd].add_argument(
            "--archive", required=True, help="folder of the rating log by day"
        )
    for cmd in (merge_ratings, update_model, archive_ratings):
        commands[cmd].add_argument(
            "files", nargs="*", help="comma-separated rating files, in order"
        )
    for cmd in (sql, analyse):
        commands[cmd].add_argument(
            "--model", required=True, help="folder that refresh wrote"
        )
    for cmd in (analyse, query):
        commands[cmd].add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="set a parameter",
        )
    for cmd in (sql, analyse, query):
        commands[cmd].add_argument(
            "--save",
            help="write all rows to this new Parquet folder instead of showing some",
        )
        commands[cmd].add_argument(
            "--show", type=int, default=100, help="how many rows to show"
        )

    commands[preview].add_argument("file")
    commands[preview].add_argument(
        "--show", type=int, default=10, help="how many rows to show"
    )
    commands[refresh].add_argument(
        "--ranges", type=int, default=DEFAULT_NUM_RANGES, help="key ranges per table"
    )
    commands[refresh].add_argument(
        "--one-scale", action="store_true", help="put site-only ratings on ten points"
    )
    commands[purge_campaigns].add_argument(
        "--ledger", required=True, help="folder that merge-ratings keeps"
    )
    commands[publish_dashboard].add_argument(
        "--tables", help="source tables to take the genres from; needed once"
    )
    commands[publish_dashboard].add_argument(
        "--day", type=date.fromisoformat, help="publish only this YYYY-MM-DD"
    )
    commands[stream].add_argument("job", choices=STREAM_JOBS)
    commands[stream].add_argument(
        "--inbox", required=True, help="folder with site_ratings/ and site_tags/"
    )
    commands[stream].add_argument(
        "--every", help="keep running, with a batch this often, such as '1 minute'"
    )
    commands[sql].add_argument("statement")
    commands[query].add_argument("name")
    commands[analyse].add_argument("name", choices=ANALYSES)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. On a data or usage error, print one line to stderr and return exit status 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except (
        QualityError,
        MissingColumns,
        UnfinishedRefresh,
        UsageError,
        AnalysisException,
    ) as error:
        print(f"filmlake: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


def _delivery(args: argparse.Namespace) -> Sources:
    return read_delimited_sources(
        build_session(),
        args.catalogue,
        args.site,
        backslash_quoting=args.backslash_quoting,
    )


def _parameters(fn: Callable[..., DataFrame], args: argparse.Namespace) -> dict:
    """Parse the --set values, casting each to the type of the function's matching optional parameter."""
    optional_params = {
        name: p
        for name, p in inspect.signature(fn).parameters.items()
        if p.default is not p.empty
    }
    kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in optional_params:
            raise UsageError(
                f"{args.name} has no parameter {name}; it takes {', '.join(optional_params) or 'none'}."
            )
        param_type = next(
            t
            for t in (str, int, float)
            if issubclass(t, optional_params[name].annotation)
        )
        try:
            kwargs[name] = param_type(raw_value)
        except ValueError:
            raise UsageError(f"{name} takes a number, not {raw_value!r}.") from None
    return kwargs


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
