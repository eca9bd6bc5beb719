"""Run one step of preparing training data, from one Parquet folder into a new one."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tagtide.llm import (
    block_naming,
    bpe,
    chosen_path,
    html_text,
    language,
    packing,
    sharding,
    warc,
)
from tagtide.session import build_session
from tagtide.workspace import scratch_scope, stage

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand in the given Spark session or a new one, then clean up scratch tables."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        args.command(spark, args)


def _write_warc(spark: SparkSession, args: Arguments) -> None:
    """Write pages as web archives."""
    warc.write_archives(_read_input(spark, args), args.output)


def _read_warc(spark: SparkSession, args: Arguments) -> None:
    """Read the responses of web archives as pages, and list the damaged bytes in a quarantine."""
    records = stage(warc.read_archives(spark, args.input).drop("fields"))
    warc.quarantine(records).write.parquet(args.quarantine)
    warc.as_pages(records).write.parquet(args.output)


def _extract_text(spark: SparkSession, args: Arguments) -> None:
    """Turn pages into documents that hold their main text."""
    labelled_blocks = (
        spark.read.parquet(args.labels)
        if args.labels
        else html_text.load_labelled_blocks(spark)
    )
    texts = html_text.extract_text(
        _read_input(spark, args), html_text.train(labelled_blocks)
    )
    texts.withColumnRenamed("page_id", "doc_id").write.parquet(args.output)


def _filter_by_language(spark: SparkSession, args: Arguments) -> None:
    """Keep the documents in which a language of the labelled examples prevails."""
    model = language.train(spark.read.parquet(args.examples))
    language.filter_by_language_score(_read_input(spark, args), model).write.parquet(
        args.output
    )


def _drop_exact_duplicates(spark: SparkSession, args: Arguments) -> None:
    """Keep one document of each group of exact copies."""
    block_naming.drop_exact_duplicates(_read_input(spark, args)).write.parquet(
        args.output
    )


def _drop_near_duplicates(spark: SparkSession, args: Arguments) -> None:
    """Keep one document of each group of near copies."""
    settings = chosen_path.Settings(threshold=args.threshold)
    chosen_path.drop_near_duplicates(_read_input(spark, args), settings).write.parquet(
        args.output
    )


def _pack(spark: SparkSession, args: Arguments) -> None:
    """Tokenise documents and write their sequences, in a folder per length."""
    encoded_docs = bpe.encode(
        _read_input(spark, args), bpe.load_tokenizer(args.tokenizer, ".")
    )
    sequences = packing.decompose(encoded_docs, args.end_id, args.max_length)
    sequences.write.partitionBy("length").parquet(args.output)


def _shard(spark: SparkSession, args: Arguments) -> None:
    """Write documents in shards of nearly equal size, in a folder per shard."""
    sharded_docs = sharding.assign_shards(
        _read_input(spark, args), args.shards, sharding.record_size()
    )
    sharding.write_shards(sharded_docs, args.output)


def _read_input(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.parquet(args.input)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagtide.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(command=handler)
        for option in ("input", "output", *path_options):
            command.add_argument(f"--{option}", required=True, metavar="PATH")
        return command

    add_command("write-warc", _write_warc)
    add_command("read-warc", _read_warc, "quarantine")
    command = add_command("extract-text", _extract_text)
    command.add_argument(
        "--labels", metavar="PATH", help="labelled blocks to learn from"
    )
    add_command("filter-language", _filter_by_language, "examples")
    add_command("drop-copies", _drop_exact_duplicates)
    command = add_command("drop-near-copies", _drop_near_duplicates)
    command.add_argument(
        "--threshold", type=float, default=chosen_path.Settings.threshold
    )
    command = add_command("pack", _pack, "tokenizer")
    command.add_argument(
        "--end-id", type=int, required=True, help="the id after each document"
    )
    command.add_argument("--max-length", type=int, default=packing.MAX_LENGTH)
    add_command("shard", _shard).add_argument("--shards", type=int, required=True)
    return parser
