"""Predefined reports on `documents` and `pages`; each takes a SparkSession and a data folder.

Each report runs one operator over a full table with production settings and summarises large
outputs as digests. The `<REPORT>_SQL` constants hold equivalent DuckDB queries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    split,
    substring_index,
    to_json,
    transform_values,
    when,
)

from tagtide.llm import (
    block_naming,
    bpe,
    chosen_path,
    html_text,
    language,
    packing,
    sharding,
    url_filter,
    warc,
)
from tagtide.llm.columns import or_empty
from tagtide.llm.url_filter import ALLOW, BLOCK, Rule
from tagtide.workspace import new_temp_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048
N_SHARDS = 40
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Gambling, adult and drug spam keywords. A URL is labelled bad if its hostname contains one.
SPAM_HOST_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's languages, excluding the `held_out` third from training."""
    docs = read_table(spark, folder, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.identify_languages(
        docs, language.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        to_json(transform_values("mixture", lambda _, x: F.round(x, 3))).alias(
            "mixture"
        ),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents (five-word shingles, Jaccard similarity of at least 0.75)."""
    return chosen_path.find_near_duplicates(
        read_table(spark, folder, "documents")
    ).drop("record_key")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded text."""
    tokenizer = bpe.load_tokenizer(TOKENIZER)
    encoded = bpe.encode(read_table(spark, folder, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    tree = html_text.train(html_text.load_labelled_blocks(spark))
    texts = html_text.extract_text(read_table(spark, folder, "pages"), tree)
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in a temporary directory and read back the valid records."""
    path = new_temp_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.filter_valid_records(warc.read_archives(spark, path)).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each URL using templates learned from rule verdicts and spam hostnames."""
    urls = url_filter.apply_rules(read_table(spark, folder, "pages"), URL_RULES)
    is_spam = arrays_overlap(split("host", "[^a-z]+"), lit(list(SPAM_HOST_WORDS)))
    is_bad = coalesce(col("rule_verdict") == BLOCK, when(is_spam, True))
    return url_filter.classify_urls(urls, url_filter.learn_templates(urls, is_bad))


EXACT_DUPLICATE_GROUPS_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY content)
"""


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the highest `doc_id` as kept."""
    return block_naming.find_exact_duplicates(
        read_table(spark, folder, "documents")
    ).drop("record_key")


def training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenise and pack `docs`, returning each sequence's position, checksum, batch and tokens."""
    encoded = bpe.encode(docs, bpe.load_tokenizer(TOKENIZER))
    return packing.decompose(encoded, END_OF_DOCUMENT, SEQUENCE_LENGTH).select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id"),
        # Each sequence holds a single document chunk, so the offset is always 0.
        lit(0).cast("bigint").alias("offset"),
        *("batch", "ids"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence layout for all documents, without the token IDs."""
    return training_sequences(read_table(spark, folder, "documents")).drop("ids")


DOCUMENT_SHARDS_SQL = f"""
WITH sized AS (
    SELECT doc_id, strlen(coalesce(text, '')) + {sharding.RECORD_OVERHEAD_BYTES} AS size FROM documents
), cut AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id NULLS FIRST, size ROWS UNBOUNDED PRECEDING)
                - size) * {N_SHARDS} // (2 * sum(size) OVER ()))::INT AS shard
    FROM sized
)
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id NULLS FIRST, size) - 1 AS slot
FROM cut
"""


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to size-balanced shards. The SQL version covers size, shard and slot."""
    manifest = read_table(spark, folder, "documents").select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(or_empty("text")).alias("text_crc32"),
    )
    return sharding.assign_shards(
        manifest, N_SHARDS, col("size"), manifest.columns
    ).select(
        *manifest.columns,
        lit("bytes").alias("law"),
        *("shard", "slot"),
        # Adding a shard shifts every boundary, so no assignment is guaranteed after resharding.
        lit(None).cast("int").alias("grown_shard"),
    )
