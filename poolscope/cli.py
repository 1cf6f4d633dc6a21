"""Poll a liquidity-pool listing, keep its history, and analyse fee yields."""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from poolscope.catalogue import QUERIES
from poolscope.plans import analysis, archiving, maintenance, refresh
from poolscope.schemas import PAIR_HISTORY
from poolscope.session import build_session
from poolscope.sources.archive import Archive
from poolscope.sources.fetching import HttpTransport, LiveSource, PagingPolicy
from poolscope.sources.listing import LandingZone
from poolscope.sources.store import Store
from poolscope.sources.tables import open_archive
from poolscope.streaming.base import EVERY_MINUTE, UNTIL_CAUGHT_UP
from poolscope.streaming.ingestion import Archiver, LandingRefresh, Poller

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("poolscope").setLevel(logging.INFO)
    options.command(build_session(options.master), options)


def _poll(spark: SparkSession, options: Namespace) -> None:
    """Poll the remote listing every minute and write its raw pages to the landing zone."""
    policy = PagingPolicy(
        **{
            field.name: getattr(options, field.name)
            for field in dataclasses.fields(PagingPolicy)
        }
    )
    poller = Poller(
        LandingZone(spark, options.folder),
        LiveSource(HttpTransport(options.url)),
        policy,
        options.poller_id,
    )
    if options.once:
        poller.poll()
    else:
        poller.start(poller.ticks()).awaitTermination()


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Load new pages from the landing zone and rebuild the analysis every minute."""
    landing = LandingZone(spark, options.folder)
    trigger = UNTIL_CAUGHT_UP if options.once else EVERY_MINUTE
    loader = LandingRefresh(Store(spark, options.folder, options.database), landing)
    streams = [loader.start(loader.ticks(), trigger)]
    if options.archive:
        archiver = Archiver(
            open_archive(spark, options.folder), f"{options.folder}/archive_stream"
        )
        streams.append(archiver.start(landing.stream(), trigger))
    # Poll each stream with a short timeout so that a failure in either is raised promptly.
    while streams:
        streams = [
            stream for stream in streams if not stream.awaitTermination(timeout=1)
        ]


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Load all pending pages from the landing zone in one batch and rebuild the analysis."""
    archive = open_archive(spark, options.folder) if options.archive else None
    refresh.refresh_landed(
        _create_store(spark, options),
        LandingZone(spark, options.folder),
        archive,
        options.strict,
    )


def _import(spark: SparkSession, options: Namespace) -> None:
    """Import tokens, pairs and history from another data folder into a new store and build the analysis."""
    refresh.rebuild_analysis(
        _create_store(spark, options).import_tables(options.source)
    )


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the store and its analysis from an archive."""
    store = _create_store(spark, options)
    archiving.replay_archive(
        store, Archive(spark, options.source).lines(options.day), options.exact
    )
    refresh.rebuild_analysis(store)


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Backfill the store's missing minutes from an archive and show reconciliation counts."""
    store = _create_store(spark, options)
    archiving.repair_history_gaps(
        store, Archive(spark, options.source).lines(options.day)
    ).groupBy("action").count().show()
    refresh.rebuild_analysis(store)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact fragmented daily history partitions into a few files each and remove duplicate rows."""
    maintenance.compact_store(_create_store(spark, options))


def _downsample(spark: SparkSession, options: Namespace) -> None:
    """Downsample history before the last day to one row per pair and hour."""
    maintenance.downsample_store(_create_store(spark, options))


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the analysis for the full history, partitioned by day."""
    analysis.backfill_metrics(
        _create_store(spark, options).read(PAIR_HISTORY),
        f"{options.folder}/analysis_backfill",
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a query on the folder's tables and either show the first rows or write the full result."""
    result_df = QUERIES[options.name](spark, options.folder)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _create_store(spark: SparkSession, options: Namespace) -> Store:
    return Store(spark, options.folder, options.database).create()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="poolscope", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name one"
    )
    parser.add_argument(
        "--database", help="the catalog database to register the store's tables in"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("folder", help="the data folder")
        subparser.set_defaults(command=command)
        return subparser

    poll = add_command("poll", _poll)
    poll.add_argument(
        "url", help="the listing's address, without the page and limit parameters"
    )
    poll.add_argument("--once", action="store_true", help="land one poll and stop")
    poll.add_argument(
        "--poller-id",
        type=int,
        default=0,
        help="tells apart pollers that share the folder",
    )
    for field in dataclasses.fields(PagingPolicy):
        flag = f"--{field.name.replace('_', '-')}"
        arg_type = float if isinstance(field.default, float) else int
        poll.add_argument(
            flag, type=arg_type, default=field.default, help="default: %(default)s"
        )

    follow = add_command("follow", _follow)
    follow.add_argument(
        "--archive", action="store_true", help="also archive the raw pages"
    )
    follow.add_argument(
        "--once", action="store_true", help="stop when no landed page is left"
    )

    batch = add_command("refresh", _refresh)
    batch.add_argument(
        "--archive", action="store_true", help="also archive the raw pages"
    )
    batch.add_argument(
        "--strict",
        action="store_true",
        help="fail on a missing value, a bad name or a disputed symbol",
    )

    add_command("import", _import).add_argument(
        "source", help="the data folder to copy from"
    )
    replay = add_command("replay", _replay)
    replay.add_argument(
        "--exact",
        action="store_true",
        help="keep the poll ids and seconds that the lines record",
    )
    for command_parser in (replay, add_command("repair", _repair)):
        command_parser.add_argument("source", help="the archive's folder")
        command_parser.add_argument(
            "--day",
            type=datetime.date.fromisoformat,
            action="append",
            help="read only these days",
        )
    add_command("compact", _compact)
    add_command("thin", _downsample)
    add_command("backfill", _backfill)

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {function.__doc__.splitlines()[0]}"
        for name, function in QUERIES.items()
    )
    return parser
