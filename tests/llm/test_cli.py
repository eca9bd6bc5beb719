"""End-to-end CLI test, from WARC archives to packed sequences and shards."""

import os
import random

from tagtide.llm import cli, queries
from tests.llm.support import sort_rows, replace_random_words, generate_words, pages


def test_pipeline_converts_pages_to_sequences_and_shards(spark, out):
    def run_cli(command: str, source: str, target: str, *options: str):
        cli.main(
            [command, f"--input={out(source)}", f"--output={out(target)}", *options],
            spark,
        )

    rng = random.Random(1)
    words_a, words_b = (generate_words(rng, 100) for _ in range(2))
    texts = [
        " ".join(words)
        for words in (
            words_a,
            words_a,
            replace_random_words(rng, words_a, 1),
            words_b,
            ["404"],
        )
    ]
    page_rows = [
        (n, "s://a/", f"<nav>{n}</nav><article>{text}") for n, text in enumerate(texts)
    ]
    pages(spark, page_rows).write.parquet(out("crawl"))
    spark.createDataFrame([("xx", texts[0])], "lang string, text string").write.parquet(
        out("xx")
    )

    run_cli("write-warc", "crawl", "archives")
    run_cli("read-warc", "archives", "pages", f"--quarantine={out('damage')}")
    run_cli("extract-text", "pages", "texts")
    run_cli("filter-language", "texts", "known", f"--examples={out('xx')}")
    run_cli("drop-copies", "known", "distinct")
    run_cli("drop-near-copies", "distinct", "unique")
    run_cli("shard", "unique", "shards", "--shards=2")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    run_cli(
        "pack",
        "unique",
        "sequences",
        f"--tokenizer={tokenizer_path}",
        "--end-id=1",
        "--max-length=64",
    )

    assert spark.read.parquet(out("damage")).isEmpty()
    shards_df = spark.read.parquet(out("shards")).select("doc_id", "text", "shard")
    assert sort_rows(shards_df.collect()) == [(1, texts[1], 0), (3, texts[3], 1)]
    first_chunks_df = (
        spark.read.parquet(out("sequences"))
        .filter("start = 0")
        .select("doc_id", "length")
    )
    assert sort_rows(first_chunks_df.collect()) == [(1, 64), (3, 64)]
