"""Ingest article feeds, rank their tags and follow what is trending."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Row, SparkSession

from tagtide.operators import feed, leaderboard, snapshots, trending
from tagtide.plans import exchange, store
from tagtide.plans.ingest import FeedIngest
from tagtide.plans.migration import migrate_store
from tagtide.plans.popularity import (
    analyse_popularity,
    backfill_history,
    read_dashboard,
)
from tagtide.queries import REPORTS
from tagtide.session import build_session
from tagtide.sources.readers import ExternalStore
from tagtide.sources.tables import list_superseded_folders
from tagtide.streaming import archive, chains, firsts, live, relay, totals, windows
from tagtide.streaming.ingest import FeedIngestJob
from tagtide.streaming.job import Schedule
from tagtide.streaming.matching import DetailMatchJob
from tagtide.streaming.trending import BatchMonitorJob, TrendingJob

# Batch jobs that take only paths, with their arguments listed in positional order.
BATCH_JOBS = {
    "import-json": (store.import_documents, ["export", "store", "quarantine"]),
    "merge-log": (store.merge_message_log, ["log", "store", "quarantine"]),
    "enrich": (store.enrich_with_details, ["responses", "store", "missing"]),
    "screen": (store.screen_message_log, ["log", "accepted", "rejected"]),
    "tag-history": (store.build_tag_history, ["store", "log", "output"]),
    "tag-index": (store.build_tag_index, ["store", "output"]),
    "fold-typos": (store.fold_typos, ["store", "output"]),
    "backfill": (backfill_history, ["store", "output"]),
    "export-csv": (exchange.export_ranking, ["store", "output"]),
    "import-csv": (exchange.import_rankings, ["lines", "output", "quarantine"]),
}

# Streaming jobs that take their sources, listed in positional order, and one output.
STREAM_JOBS = {
    "feed-to-leaderboard": (chains.FeedToLeaderboard, ["pages"]),
    "messages-to-leaderboard": (chains.MessagesToLeaderboard, ["topic"]),
    "expiring-leaderboard": (live.ExpiringLeaderboardJob, ["topic"]),
    "monitor": (BatchMonitorJob, ["topic"]),
    "running-totals": (totals.RunningTotalsJob, ["topic"]),
    "current-counts": (totals.CurrentCountsJob, ["topic"]),
    "decayed-scores": (totals.DecayedScoresJob, ["topic"]),
    "hourly-counts": (windows.HourlyCountsJob, ["topic"]),
    "sliding-trending": (windows.SlidingTrendingJob, ["topic"]),
    "burst-alerts": (windows.BurstAlertsJob, ["topic"]),
    "sessions": (windows.SessionsJob, ["topic"]),
    "first-seen": (firsts.FirstSeenJob, ["topic"]),
    "new-tag-alerts": (firsts.NewTagAlertsJob, ["topic", "store"]),
    "match-details": (DetailMatchJob, ["topic", "responses"]),
    "archive-articles": (archive.ArticleArchiveJob, ["topic"]),
    "archive-counts": (archive.CountArchiveJob, ["topic"]),
    "relay": (relay.KafkaRelayJob, ["topic"]),
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tagtide").setLevel(logging.INFO)
    args.command(spark or build_session(), args)


def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Merge landed feed pages into the store and publish their records."""
    ingest = FeedIngest(spark, args.store, args.topic, args.quarantine, args.seed)
    ingest.run(args.pages, args.limit)


def _run_ingest_stream(spark: SparkSession, args: Arguments) -> None:
    """Continuously ingest fetch runs as they land."""
    ingest = FeedIngest(spark, args.store, args.topic, args.quarantine, args.seed)
    FeedIngestJob(ingest, args.pages, args.limit).run(_build_schedule(args))


def _run_analysis(spark: SparkSession, args: Arguments) -> None:
    """Rank all tags in the store, save the snapshot and print the top 100."""
    report = analyse_popularity(
        spark,
        _resolve_store(args, "store"),
        args.snapshots,
        args.as_of,
        args.seed,
        args.entries_per_row,
    )
    print(f"{report.n_articles} articles")
    _print_ranking(report.top_tags)


def _show_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Print the top 20 tags from the latest snapshot."""
    top_tags_df = read_dashboard(spark, args.snapshots, args.type)
    top_tags_df.orderBy("rank").show(snapshots.DASHBOARD_SIZE, truncate=False)


def _run_batch_job(spark: SparkSession, args: Arguments) -> None:
    job, path_args = BATCH_JOBS[args.name]
    job(spark, *[getattr(args, name) for name in path_args])


def _run_trending(spark: SparkSession, args: Arguments) -> None:
    """Publish the trending tags of each batch of article messages."""
    job = TrendingJob(
        spark, args.topic, args.count_topic, args.output, args.top, args.dedupe
    )
    job.run(_build_schedule(args))


def _run_leaderboard(spark: SparkSession, args: Arguments) -> None:
    """Maintain the latest published count per tag and the live chart payload."""
    live.LeaderboardJob(spark, args.topic, args.output, args.entries_per_row).run(
        _build_schedule(args)
    )


def _show_live_leaderboard(spark: SparkSession, args: Arguments) -> None:
    """Print the latest top ten tags and totals written by a leaderboard job."""
    payload = live.read_payload(spark, args.view).filter("first_position = 1").first()
    print(f"{payload.total_tags} tags, {payload.total_occurrences} occurrences")
    _print_ranking(payload.top_tags)


def _run_stream_job(spark: SparkSession, args: Arguments) -> None:
    job_cls, sources = STREAM_JOBS[args.name]
    job_cls(spark, *[getattr(args, name) for name in sources], args.output).run(
        _build_schedule(args)
    )


def _run_report(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in report on a data folder and save the full result or print its first rows."""
    report_df = REPORTS[args.report](spark, args.data)
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(args.rows, truncate=60)


def _run_migration(spark: SparkSession, args: Arguments) -> None:
    """Copy the article store to another format and validate the analysis on the copy."""
    migrate_store(spark, _resolve_store(args, "store"), _resolve_store(args, "target"))


def _list_superseded(spark: SparkSession, args: Arguments) -> None:
    """List the folders of a table that a retention job may remove."""
    for folder in list_superseded_folders(spark, args.table):
        print(folder)


def _print_ranking(entries: Sequence[Row]) -> None:
    for rank, entry in enumerate(entries, 1):
        print(f"{rank:>4}. {entry['tag']!r}: {entry['count']}")


def _build_schedule(args: Arguments) -> Schedule:
    schedule_args = args.drain, args.interval, args.max_files, args.from_latest
    return Schedule(args.progress, *schedule_args, args.kafka_options)


def _resolve_store(args: Arguments, arg_name: str) -> str | ExternalStore:
    """Return an `ExternalStore` if `arg_name` has format options, else the native store path."""
    path, store_format, options, has_tag_arrays = (
        getattr(args, arg_name + suffix)
        for suffix in ("", "_format", "_options", "_tag_arrays")
    )
    is_external = store_format or options or has_tag_arrays
    return (
        ExternalStore(path, store_format or "parquet", options, has_tag_arrays)
        if is_external
        else path
    )


def _read_options_file(path: str) -> dict[str, str]:
    """Read `name=value` options from a file, which keeps credentials off the command line."""
    entries = [
        line.partition("=")
        for line in map(str.strip, Path(path).read_text().splitlines())
    ]
    return {
        name.strip(): value.strip()
        for name, _, value in entries
        if name and name[0] != "#"
    }


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str, doc: str = ""
    ) -> argparse.ArgumentParser:
        summary = (doc or handler.__doc__).splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(command=handler)
        for path_arg in path_args:
            command.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        if "progress" in path_args:
            command.add_argument(
                "--drain", action="store_true", help="stop once caught up"
            )
            command.add_argument(
                "--interval", help='how often to look for input, as "5 seconds"'
            )
            command.add_argument(
                "--max-files", type=int, help="the most files per trigger"
            )
            command.add_argument(
                "--from-latest", action="store_true", help="skip old messages"
            )
            add_options_arg(command, "kafka", "the Kafka connector")
        return command

    def add_options_arg(
        command: argparse.ArgumentParser, prefix: str, component: str
    ) -> None:
        help_text = f"a file of name=value lines for {component}"
        command.add_argument(
            f"--{prefix}-options",
            type=_read_options_file,
            default={},
            metavar="FILE",
            help=help_text,
        )

    def add_format_args(
        command: argparse.ArgumentParser, prefix: str, default: str | None = None
    ) -> None:
        command.add_argument(
            f"--{prefix}-format", default=default, help="json, orc and so on"
        )
        command.add_argument(
            f"--{prefix}-tag-arrays", action="store_true", help="tags is an array"
        )
        add_options_arg(command, prefix, "that format")

    def add_entries_per_row_arg(command: argparse.ArgumentParser, default: int) -> None:
        help_text = "the most tags that one stored row holds"
        command.add_argument(
            "--entries-per-row", type=int, default=default, help=help_text
        )

    sinks = ("store", "topic", "quarantine")
    for command in (
        add_command("ingest", _run_ingest, "pages", *sinks),
        add_command("ingest-stream", _run_ingest_stream, "pages", *sinks, "progress"),
    ):
        command.add_argument(
            "--seed", metavar="PATH", help="articles that a new store starts with"
        )
        command.add_argument(
            "--limit", type=int, default=feed.RECORD_LIMIT, help="records per run"
        )

    command = add_command("analyse", _run_analysis, "store", "snapshots")
    command.add_argument(
        "--seed", metavar="PATH", help="snapshots that a new table starts with"
    )
    command.add_argument(
        "--as-of", type=_parse_utc_time, default=datetime.now(UTC), help="ISO time"
    )
    add_format_args(command, "store")
    add_entries_per_row_arg(command, snapshots.ENTRIES_PER_ROW)

    command = add_command("migrate", _run_migration, "store", "target")
    add_format_args(command, "store")
    add_format_args(command, "target", "parquet")

    command = add_command("dashboard", _show_dashboard, "snapshots")
    command.add_argument(
        "--type", default=snapshots.POPULARITY_ANALYSIS_TYPE, help="the analysis type"
    )

    for name, (job, path_args) in BATCH_JOBS.items():
        add_command(name, _run_batch_job, *path_args, doc=job.__doc__)

    command = add_command(
        "trending", _run_trending, "topic", "count-topic", "output", "progress"
    )
    command.add_argument(
        "--top", type=int, default=trending.TRENDING_SIZE, help="tags per batch"
    )
    command.add_argument(
        "--dedupe", action="store_true", help="count a tag once per message"
    )

    for name, (job_cls, sources) in STREAM_JOBS.items():
        add_command(
            name, _run_stream_job, *sources, "output", "progress", doc=job_cls.__doc__
        )

    command = add_command(
        "leaderboard", _run_leaderboard, "topic", "output", "progress"
    )
    add_entries_per_row_arg(command, leaderboard.ENTRIES_PER_ROW)
    add_command("live", _show_live_leaderboard, "view")

    command = add_command("report", _run_report, "data")
    command.add_argument(
        "report", choices=sorted(REPORTS), metavar="REPORT", help="%(choices)s"
    )
    command.add_argument(
        "--output", metavar="PATH", help="a new folder for the result as Parquet"
    )
    command.add_argument("--rows", type=int, default=20, help="how many rows to print")

    add_command("superseded", _list_superseded, "table")
    return parser
