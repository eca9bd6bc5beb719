"""All-time tag popularity reports, from tag extraction through to the dashboard."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from tagtide.functions import tags
from tagtide.operators import popularity, snapshots
from tagtide.plans.exchange import export_ranking, import_rankings
from tagtide.plans.incremental import IncrementalTagCounts
from tagtide.plans.popularity import analyse_popularity, refresh_dashboard
from tagtide.queries import sql
from tagtide.queries.inputs import Inputs
from tagtide.sources import readers
from tagtide.workspace import new_temp_path

# Default timestamp for new snapshots, fixed so that reports are reproducible.
AS_OF = datetime(2025, 7, 8, tzinfo=UTC)


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each article's comma-separated tags into rows, including empty tokens."""
    tag_col = explode(tags.split_tags(col("tags"))).alias("tag")
    return Inputs(spark, data_dir).articles().select("id", tag_col)


EXPLODE_TAGS_SQL = f"WITH {sql.RAW_TAGS} SELECT id, tag FROM pieces"


def drop_empty_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's non-empty tags. Whitespace-only tags are kept."""
    return popularity.explode_raw_tags(Inputs(spark, data_dir).articles()).select(
        "id", "tag"
    )


DROP_EMPTY_TAGS_SQL = f"WITH {sql.RAW_TAGS} SELECT id, tag FROM written"


def split_tags_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's raw tags with their positions."""
    return popularity.explode_raw_tags(Inputs(spark, data_dir).articles())


SPLIT_TAGS_BATCH_SQL = f"""WITH {sql.RAW_TAGS}
SELECT id, row_number() OVER (PARTITION BY id ORDER BY place) - 1 AS pos, tag FROM written"""


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each tag in the store."""
    return popularity.tag_counts(Inputs(spark, data_dir).articles())


TAG_COUNTS_SQL = f"WITH {sql.RAW_TAGS} SELECT tag, count FROM popularity"


def tag_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tags in the store by descending count."""
    return popularity.rank_tags(tag_counts(spark, data_dir)).select(
        "rank", "tag", "count"
    )


TAG_RANKING_SQL = f"WITH {sql.RAW_TAGS} SELECT * FROM popularity"


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent tags in the store."""
    return popularity.top_tags(tag_counts(spark, data_dir))


TOP_TAGS_SQL = f"WITH {sql.RAW_TAGS} SELECT * FROM popularity WHERE rank <= 100"


def tag_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag frequency distribution with the cumulative share of occurrences."""
    return popularity.compute_concentration(tag_counts(spark, data_dir))


TAG_CONCENTRATION_SQL = f"""WITH {sql.RAW_TAGS}
SELECT count, count(*) AS n_tags, max(rank) AS cumulative_tags,
       sum(sum(count)) OVER (ORDER BY count DESC) / sum(sum(count)) OVER () AS cumulative_share
FROM popularity GROUP BY count"""


def tag_popularity_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    entries_per_row: int = snapshots.ENTRIES_PER_ROW,
) -> DataFrame:
    """Build a snapshot of the full ranking and return one row per entry."""
    ranking = popularity.rank_tags(tag_counts(spark, data_dir))
    snapshot = snapshots.nest_ranking(ranking, as_of, entries_per_row=entries_per_row)
    return snapshots.explode_snapshots(snapshot).drop("snapshot_id")


def snapshot_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the analysis, replacing existing popularity snapshots, and summarise the table."""
    inputs = Inputs(spark, data_dir)
    output_path = new_temp_path(spark, "snapshots")
    seed_path = inputs.path("tag_snapshots")
    analyse_popularity(spark, inputs.path("articles"), output_path, as_of, seed_path)
    return snapshots.summarize_snapshots(
        readers.snapshot_table(spark, output_path, seed_path).read()
    )


def tag_popularity_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    entries_per_row: int = snapshots.ENTRIES_PER_ROW,
) -> DataFrame:
    """Run the analysis and return the entries of the snapshot it wrote."""
    inputs = Inputs(spark, data_dir)
    output_path = new_temp_path(spark, "snapshots")
    store_path = inputs.path("articles")
    seed_path = inputs.path("tag_snapshots")
    report = analyse_popularity(
        spark, store_path, output_path, as_of, seed_path, entries_per_row
    )
    all_snapshots = readers.snapshot_table(spark, output_path, seed_path).read()
    new_snapshot = all_snapshots.filter(col("snapshot_id") == lit(report.snapshot_id))
    return snapshots.explode_snapshots(new_snapshot).select(
        "rank",
        "tag",
        "count",
        "analysis_date",
        "total_tags",
        lit(report.n_articles).cast("bigint").alias("n_articles"),
        all_snapshots.agg(count("*")).scalar().alias("n_snapshots"),
    )


TAG_POPULARITY_JOB_SQL = f"""WITH {sql.RAW_TAGS}, {sql.DOCUMENT_FIELDS}
SELECT *, TIMESTAMPTZ '{AS_OF}' AS analysis_date, count(*) OVER () AS total_tags,
       (SELECT count(*) FROM articles) AS n_articles,
       (SELECT count(*) + 1 FROM tag_snapshots WHERE analysis_type <> 'tag_popularity')
           AS n_snapshots
FROM popularity WHERE EXISTS (SELECT 1 FROM fields WHERE has_tags)"""


def feed_to_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the batch pipeline: ingest the feed, analyse the store and return the top 20 tags."""
    inputs = Inputs(spark, data_dir)
    output_path = new_temp_path(spark, "dashboard")
    pages_path = inputs.path("feed_pages")
    seed_path = inputs.path("articles")
    return refresh_dashboard(spark, pages_path, output_path, as_of, seed_path)


def tag_counts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full ranking as CSV and read it back."""
    store_path = Inputs(spark, data_dir).path("articles")
    return export_ranking(spark, store_path, new_temp_path(spark, "ranking-csv"))


TAG_COUNTS_CSV_SQL = TAG_COUNTS_SQL


def ranking_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import CSV rankings into a typed table and return each line's validation result."""
    lines_path = Inputs(spark, data_dir).path("ranking_csv_lines")
    output_path = new_temp_path(spark, "import")
    return import_rankings(
        spark, lines_path, f"{output_path}/rankings", f"{output_path}/invalid"
    )


RANKING_CSV_IMPORT_SQL = r"""
WITH lines AS (
    SELECT DISTINCT export_id, line_no,
           regexp_replace(CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '')
                               ELSE line_text END, '\r$', '') AS line
    FROM ranking_csv_lines),
fields AS (
    SELECT export_id, line_no,
           [CASE WHEN starts_with(part, '"') THEN replace(part[2:-2], '""', '"') ELSE part END
            FOR part IN [regexp_extract(line, '^([^,"]*|"(?:[^"]|"")*"),([^,"]*|"[^,"]*")$', 1),
                         regexp_extract(line, ',([^,"]*|"[^,"]*")$', 1)]] AS parts
    FROM lines WHERE line <> '' AND NOT (line_no = 1 AND line = 'Tag,Count'))
SELECT export_id, line_no,
       parts[1] <> '' AND regexp_full_match(parts[2], '[0-9]{1,18}') AS is_valid,
       CASE WHEN is_valid THEN parts[1] END AS tag,
       CASE WHEN is_valid THEN parts[2]::BIGINT END AS count
FROM fields"""


def incremental_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update tag counts from the message log and return the per-tag deltas."""
    inputs = Inputs(spark, data_dir)
    job = IncrementalTagCounts(
        spark, inputs.path("articles"), new_temp_path(spark, "tag-counts")
    )
    job.initialize()
    old_counts = job.counts.read().toDF("tag", "old_count")
    deltas = job.refresh(inputs.path("article_messages"))
    new_counts = job.counts.read().toDF("tag", "new_count")
    return (
        old_counts.join(deltas, "tag", "full").join(new_counts, "tag", "left").fillna(0)
    )


INCREMENTAL_TAG_COUNTS_SQL = rf"""WITH {sql.MESSAGE_TAGS},
versions AS (SELECT * FROM edits UNION ALL SELECT id, NULL, tags FROM articles),
sides AS (
    SELECT id, tags, false AS is_new FROM articles
    UNION ALL
    SELECT id, tags, true FROM versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC NULLS LAST) = 1),
moves AS (
    SELECT tag, count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS new
    FROM (SELECT *, unnest(regexp_split_to_array(tags, ',[ \t\n\x0B\f\r]*')) AS tag FROM sides)
    WHERE tag <> '' GROUP BY id, tag)
SELECT tag, sum(old)::BIGINT AS old_count, sum(greatest(new - old, 0))::BIGINT AS added,
       sum(greatest(old - new, 0))::BIGINT AS removed, sum(new)::BIGINT AS new_count
FROM moves GROUP BY tag"""
