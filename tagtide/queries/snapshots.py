"""Reports on stored snapshots of the tag ranking."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import reconciliation, snapshots
from tagtide.plans.popularity import upsert_latest_snapshots, read_dashboard
from tagtide.queries import sql
from tagtide.queries.inputs import Inputs
from tagtide.workspace import new_temp_path


def dashboard_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest popularity snapshot's top 20 tags, with its timestamp and tag total."""
    return read_dashboard(spark, Inputs(spark, data_dir).path("tag_snapshots"))


DASHBOARD_TOP_TAGS_SQL = f"""WITH {sql.SNAPSHOT_ENTRIES}
SELECT row_number() OVER (ORDER BY count DESC, tag) AS rank, tag, count,
       {sql.LAST_UPDATED} AS last_updated, total_tags
FROM entries JOIN newest USING (snapshot_id)
WHERE tag IS NOT NULL AND count IS NOT NULL ORDER BY 1 LIMIT 20"""


def snapshot_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's top tags without the snapshot metadata."""
    latest = snapshots.get_latest_snapshot(Inputs(spark, data_dir).snapshots())
    return snapshots.get_top_entries(latest).select("rank", "tag", "count")


SNAPSHOT_TOP_TAGS_SQL = f"SELECT rank, tag, count FROM ({DASHBOARD_TOP_TAGS_SQL})"


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's formatted timestamp, reported tag total and entry count."""
    return snapshots.summarize_snapshots(Inputs(spark, data_dir).snapshots())


_SUMMARY = f"""analysis_type, snapshot_id, {sql.LAST_UPDATED} AS last_updated, total_tags,
       coalesce(len(tag_counts), 0) AS n_entries"""

SNAPSHOT_SUMMARY_SQL = f"SELECT {_SUMMARY} FROM tag_snapshots"


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest snapshot per analysis type and summarise the result."""
    source_path = Inputs(spark, data_dir).path("tag_snapshots")
    return upsert_latest_snapshots(
        spark, source_path, new_temp_path(spark, "snapshots")
    )


LATEST_SNAPSHOT_SQL = f"""
SELECT {_SUMMARY}, count(*) OVER (PARTITION BY analysis_type) - 1 AS n_replaced
FROM tag_snapshots
QUALIFY row_number() OVER (
    PARTITION BY analysis_type ORDER BY analysis_date DESC, snapshot_id DESC) = 1"""


def unnest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each snapshot's nested ranking into rows, ranked by stored position."""
    return snapshots.explode_snapshots(Inputs(spark, data_dir).snapshots()).drop(
        "total_tags"
    )


UNNEST_SNAPSHOT_SQL = (
    f"WITH {sql.SNAPSHOT_ENTRIES} SELECT * EXCLUDE (total_tags) FROM entries"
)


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each snapshot: correct total, descending counts, no nulls and no duplicate tags."""
    return snapshots.audit_snapshots(Inputs(spark, data_dir).snapshots())


SNAPSHOT_AUDIT_SQL = f"""WITH {sql.SNAPSHOT_ENTRIES},
good AS (
    SELECT snapshot_id, tag,
           count > lag(count) OVER (PARTITION BY snapshot_id ORDER BY rank) AS rises
    FROM entries WHERE tag <> '' AND count >= 1)
SELECT snapshot_id, n_entries, n_entries - count(tag) AS n_bad,
       count(tag) - count(DISTINCT tag) AS n_repeats, count(*) FILTER (rises) = 0 AS is_sorted,
       total_tags IS NOT DISTINCT FROM n_entries AS total_matches,
       n_bad = 0 AND n_repeats = 0 AND is_sorted AND total_matches AS is_valid
FROM (SELECT snapshot_id, total_tags, coalesce(len(tag_counts), 0) AS n_entries FROM tag_snapshots)
LEFT JOIN good USING (snapshot_id) GROUP BY snapshot_id, n_entries, total_tags"""


def snapshot_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag entries, exits and rank changes between consecutive snapshots of each type."""
    return snapshots.compute_rank_changes(Inputs(spark, data_dir).snapshots())


SNAPSHOT_RANK_CHANGES_SQL = f"""WITH {sql.SNAPSHOT_ENTRIES},
links AS (
    SELECT snapshot_id, lag(snapshot_id) OVER (
               PARTITION BY analysis_type ORDER BY analysis_date, snapshot_id) AS previous_id
    FROM tag_snapshots QUALIFY previous_id IS NOT NULL),
ranked AS (
    SELECT snapshot_id AS owner, tag, max(count) AS count,
           row_number() OVER (PARTITION BY snapshot_id ORDER BY max(count) DESC, tag) AS rank
    FROM entries WHERE tag IS NOT NULL AND count IS NOT NULL GROUP BY snapshot_id, tag)
SELECT snapshot_id, previous_id, tag, now.rank, now.count,
       earlier.rank AS previous_rank, earlier.count AS previous_count,
       CASE WHEN earlier.rank IS NULL THEN 'entered' WHEN now.rank IS NULL THEN 'left'
            WHEN now.rank < earlier.rank THEN 'up' WHEN now.rank > earlier.rank THEN 'down'
            ELSE 'same' END AS movement
FROM (SELECT * FROM links JOIN ranked ON owner = snapshot_id) now
FULL JOIN (SELECT * FROM links JOIN ranked ON owner = previous_id) earlier
    USING (snapshot_id, previous_id, tag)"""


def snapshot_plus_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot with tag counts from new articles streamed after it."""
    inputs = Inputs(spark, data_dir)
    latest = snapshots.get_latest_snapshot(inputs.snapshots())
    return reconciliation.merge_snapshot_with_stream(
        latest, inputs.messages(), inputs.articles()
    )


SNAPSHOT_PLUS_STREAM_COUNTS_SQL = f"""WITH {sql.SNAPSHOT_ENTRIES}, {sql.MESSAGE_TAGS},
stored AS (
    SELECT {sql.normalize_tag("tag")} AS tag, sum(count)::BIGINT AS n
    FROM entries JOIN newest USING (snapshot_id) WHERE count IS NOT NULL GROUP BY 1),
streamed AS (
    SELECT tag, count(DISTINCT id) AS n
    FROM (SELECT * FROM uses WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM articles)
          QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY id))
    WHERE coalesce(sent_at > (SELECT taken_at FROM newest), true) GROUP BY tag)
SELECT row_number() OVER (ORDER BY count DESC, tag) AS rank, *
FROM (SELECT tag, coalesce(stored.n, 0) AS snapshot_count, coalesce(streamed.n, 0) AS stream_count,
             snapshot_count + stream_count AS count
      FROM stored FULL JOIN streamed USING (tag) WHERE tag <> '')"""
