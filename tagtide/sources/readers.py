"""Batch and stream readers with explicit schemas.

A path may be a Parquet file, a folder of Parquet files or a table written by this library.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.functions import article, jsontext
from tagtide.sources import schemas
from tagtide.sources.filesystem import Location
from tagtide.sources.tables import KeyedTable, Table, by_hash, by_id, list_commits

_ROW_GROUP_BYTES = 128 * 1024 * 1024
# By default Spark ignores files over a week older than the latest one, which would skip backfills.
_MAX_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class ExternalStore:
    """An article store in any Spark data source `format`, read with that source's `options`.

    With `tags_as_array`, the `tags` column is an array instead of a comma-separated string.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    tags_as_array: bool = False


def article_store(
    spark: SparkSession, path: str, seed: str | None = None
) -> KeyedTable:
    """Return the writable article store at `path`, optionally seeded from the articles at `seed`.

    Only the seed's ids and documents are trusted; the other columns are derived from those.
    """
    articles = None
    if seed:
        derived_columns = article.store_columns(jsontext.parse(col("doc")))
        articles = read_documents(spark, seed).withColumns(derived_columns)
    return KeyedTable(spark, path, schemas.ARTICLES, ["id"], by_id(), articles)


def snapshot_table(
    spark: SparkSession, path: str, seed: str | None = None
) -> KeyedTable:
    """Return the writable snapshot table at `path`. An upsert replaces a whole analysis type."""
    snapshots = read_snapshots(spark, seed) if seed else None
    key = "analysis_type"
    return KeyedTable(spark, path, schemas.SNAPSHOTS, [key], by_hash(key), snapshots)


def read_articles(spark: SparkSession, store: str | ExternalStore) -> DataFrame:
    """Read the article store from a path or an external data source."""
    if isinstance(store, str):
        return _read_parquet(Table(spark, store, schemas.ARTICLES))
    schema = (
        schemas.ARTICLES_WITH_TAG_ARRAYS if store.tags_as_array else schemas.ARTICLES
    )
    return spark.read.load(store.path, store.format, schema, **store.options)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the article store, repartitioned as needed for jobs that parse every document."""
    return repartition_for_parsing(read_articles(spark, path), path, "id")


def read_archived_articles(spark: SparkSession, path: str) -> DataFrame:
    """Read full articles that predate the store, used to train topic models and tag vectors."""
    return repartition_for_parsing(
        _read_parquet(Table(spark, path, schemas.ARCHIVED_ARTICLES)), path, "id"
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read stored ranking snapshots."""
    return _read_parquet(Table(spark, path, schemas.SNAPSHOTS))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read raw feed pages."""
    return repartition_for_parsing(
        _read_parquet(Table(spark, path, schemas.FEED_PAGES)), path
    )


def read_details(spark: SparkSession, path: str) -> DataFrame:
    """Read raw article detail responses."""
    return repartition_for_parsing(
        _read_parquet(Table(spark, path, schemas.ARTICLE_DETAILS)), path
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the article topic as a batch DataFrame."""
    return repartition_for_parsing(
        _read_parquet(Table(spark, path, schemas.ARTICLE_MESSAGES)), path, "msg_offset"
    )


def read_count_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the count topic as a batch DataFrame."""
    return _read_parquet(Table(spark, path, schemas.COUNT_MESSAGES))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the numbered lines of CSV ranking exports."""
    return _read_parquet(Table(spark, path, schemas.RANKING_CSV_LINES))


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream every Parquet file at or below `path`, oldest first and with no file age limit."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    reader = reader.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not Location(spark, path).is_file():
        return reader.parquet(path)
    # The file source only accepts folders and globs, so match a single file with a glob.
    folder, separator, file_name = path.rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{file_name}}}")


def repartition_for_parsing(df: DataFrame, path: str, *unique_key: str) -> DataFrame:
    """Repartition `df` if its source has too few row groups to parse on all cores.

    Uses hash partitioning on `unique_key` if given, which avoids the sort that round-robin
    partitioning requires. Falls back to round-robin otherwise.
    """
    source = Location(df.sparkSession, path)
    if not source.exists():
        return df
    parallelism, (n_files, n_bytes) = (
        df.sparkSession.sparkContext.defaultParallelism,
        source.extent(),
    )
    has_enough_splits = max(n_files, n_bytes // _ROW_GROUP_BYTES) >= parallelism
    return df if has_enough_splits else df.repartition(parallelism, *unique_key)


def _read_parquet(table: Table) -> DataFrame:
    if list_commits(table.spark, table.path):
        return table.read()
    return (
        table.spark.read.schema(table.schema).parquet(table.path).select(*table.columns)
    )
