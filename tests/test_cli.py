"""End-to-end CLI tests, from feed page ingestion to the dashboard and live leaderboard."""

import json
from inspect import signature
from pathlib import Path

import pytest

from tagtide import cli
from tagtide.sources.ranking_csv import read_ranking
from tests.compare import assert_same_rows
from tests.corpus import START, Page


@pytest.fixture
def run(spark, out, capsys):
    """Run a CLI command and return its stdout. Keyword arguments map options to test directories."""

    def run_command(*args, **dirs):
        options = [
            f"--{option.replace('_', '-')}={out(name)}" for option, name in dirs.items()
        ]
        cli.main([*args, *options], spark)
        return capsys.readouterr().out

    return run_command


def test_pipeline_populates_dashboard_and_leaderboard(spark, land, out, run):
    records = [{"id": 1, "tags": "spark, sql"}, {"id": 2, "tags": "spark"}]
    pages = land("feed_pages", Page(1, 1, 200, START, json.dumps(records)))
    run(
        "ingest",
        "--pages",
        pages,
        store="store",
        topic="articles",
        quarantine="rejected",
    )

    analysis_output = run(
        "analyse", "--as-of=2025-07-08", store="store", snapshots="snapshots"
    )
    assert "'spark': 2" in analysis_output
    assert "2025-07-08 00:00:00 UTC" in run("dashboard", snapshots="snapshots")

    run(
        "trending",
        "--drain",
        topic="articles",
        count_topic="counts",
        output="a",
        progress="pa",
    )
    run("leaderboard", "--drain", topic="counts", output="live", progress="pb")
    live_lines = run("live", view="live").splitlines()
    assert live_lines == ["2 tags, 3 occurrences", "   1. 'spark': 2", "   2. 'sql': 1"]

    # The table version preceding the latest commit is retained so a writer can retry a step.
    options_file = Path(out("options.txt"))
    options_file.write_text("# for the copy\ncompression = gzip\n")
    target_args = (
        "--target-format=json",
        "--target-tag-arrays",
        f"--target-options={options_file}",
    )
    run("migrate", *target_args, store="store", target="copy")
    assert list(Path(out("copy")).glob("*.json.gz"))
    for expected_superseded in ("", f"{out('snapshots')}/commit-000000000\n"):
        source_args = "--store-format=json", "--store-tag-arrays"
        assert (
            run("analyse", *source_args, store="copy", snapshots="snapshots")
            == analysis_output
        )
        assert run("superseded", table="snapshots") == expected_superseded

    run("export-csv", store="store", output="csv")
    assert_same_rows(read_ranking(spark, out("csv")), [("spark", 2), ("sql", 1)])


def test_report_is_printed_or_saved(spark, corpus, corpus_dir, out, run):
    assert "spark" in run("report", "top_tags", "--data", corpus_dir)
    run("report", "article_store_scan", "--data", corpus_dir, output="scan")
    assert spark.read.parquet(out("scan")).count() == len(corpus.articles)


def test_registered_jobs_accept_declared_path_arguments():
    for job, paths in cli.BATCH_JOBS.values():
        signature(job).bind("spark", *paths)
    for job, sources in cli.STREAM_JOBS.values():
        signature(job).bind("spark", *sources, "output")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {*cli.BATCH_JOBS, *cli.STREAM_JOBS} <= set(capsys.readouterr().out.split())
