"""Build, read, validate and compare rankings stored as nested snapshots.

A snapshot is normally one row. To bound the row size, a ranking with more than `ENTRIES_PER_ROW`
tags is split into chunks, stored as separate rows with the same `snapshot_id`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tagtide.functions import utc
from tagtide.operators.ordering import (
    RowFrame,
    RunningAggregate,
    ranking_order,
    top_k,
    with_rank,
    with_running,
)

# The analysis type of the all-time ranking, and how many of its tags a dashboard shows.
POPULARITY_ANALYSIS_TYPE = "tag_popularity"
DASHBOARD_SIZE = 20

ENTRIES_PER_ROW = 100_000

_HEADER_COLUMNS = ["snapshot_id", "analysis_type", "analysis_date", "total_tags"]


def nest_ranking(
    ranking: DataFrame,
    as_of: datetime,
    analysis_type: str = POPULARITY_ANALYSIS_TYPE,
    snapshot_id: int = 1,
    entries_per_row: int = ENTRIES_PER_ROW,
) -> DataFrame:
    """Nest `rank, tag, count, total_tags` rows into a snapshot; empty input gives an empty one."""
    rank = col("rank")
    chunked_entries = ranking.select(
        (rank - (rank - 1) % entries_per_row).alias("first_rank"),
        "total_tags",
        struct("rank", "tag", "count").alias("entry"),
    )
    placeholder_chunk = ranking.sparkSession.range(1, 2).toDF("first_rank")
    sorted_entries = sort_array(collect_list("entry"))
    tag_counts = transform(sorted_entries, lambda entry: entry.dropFields("rank"))
    return (
        chunked_entries.unionByName(placeholder_chunk, allowMissingColumns=True)
        .groupBy("first_rank")
        .agg(
            zeroifnull(F.max("total_tags")).alias("total_tags"),
            tag_counts.alias("tag_counts"),
        )
        .select(
            lit(snapshot_id).cast("bigint").alias("snapshot_id"),
            lit(analysis_type).alias("analysis_type"),
            lit(as_of).alias("analysis_date"),
            "total_tags",
            "tag_counts",
            "first_rank",
        )
    )


def headers(snapshots: DataFrame) -> DataFrame:
    """Return one header row per snapshot, without its ranking."""
    return snapshots.filter(_first_rank() == 1).select(*_HEADER_COLUMNS)


def explode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per entry, with the snapshot header and the entry's position as `rank`."""
    entries = snapshots.select("*", posexplode("tag_counts").alias("index", "entry"))
    rank = (_first_rank() + col("index")).alias("rank")
    return entries.select(*_HEADER_COLUMNS, rank, "entry.tag", "entry.count")


def get_latest_per_type(snapshots: DataFrame) -> DataFrame:
    """Return all rows of the latest snapshot for each analysis type."""
    latest_ids = snapshots.groupBy("analysis_type").agg(
        _latest_snapshot_id().alias("snapshot_id")
    )
    return snapshots.join(latest_ids.select("snapshot_id"), "snapshot_id", "left_semi")


def filter_newer_than(snapshots: DataFrame, baseline: DataFrame) -> DataFrame:
    """Keep the snapshots that are newer than every `baseline` snapshot of the same type."""
    version = struct("analysis_date", "snapshot_id")
    latest_versions = baseline.groupBy("analysis_type").agg(F.max(version).alias("bar"))
    joined = snapshots.join(latest_versions, "analysis_type", "left")
    return joined.filter(col("bar").isNull() | (version > col("bar"))).drop("bar")


def get_latest_snapshot(
    snapshots: DataFrame, analysis_type: str = POPULARITY_ANALYSIS_TYPE
) -> DataFrame:
    """Return the latest snapshot of the given type, if any, without unpacking other rankings."""
    matching = snapshots.filter(col("analysis_type") == analysis_type)
    return matching.filter(
        col("snapshot_id") == matching.agg(_latest_snapshot_id()).scalar()
    )


def summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's formatted timestamp, reported total and actual entry count."""
    return (
        snapshots.groupBy(*_HEADER_COLUMNS)
        .agg(zeroifnull(F.sum(array_size("tag_counts"))).alias("n_entries"))
        .withColumn("last_updated", utc.format_timestamp(col("analysis_date")))
        .select(
            "analysis_type", "snapshot_id", "last_updated", "total_tags", "n_entries"
        )
    )


def get_top_entries(snapshot: DataFrame, k: int = DASHBOARD_SIZE) -> DataFrame:
    """Return the top `k` entries of one snapshot, regardless of their stored order."""
    entries = explode_snapshots(snapshot).dropna(subset=["tag", "count"])
    top_entries = top_k(entries, k, ranking_order())
    last_updated = utc.format_timestamp(col("analysis_date")).alias("last_updated")
    return top_entries.select("rank", "tag", "count", last_updated, "total_tags")


def audit_snapshots(snapshots: DataFrame) -> DataFrame:
    """Check each snapshot for invalid entries, duplicate tags, unsorted counts or a wrong total."""
    valid_entries = F.filter(
        "tag_counts", lambda entry: (entry["tag"] != "") & (entry["count"] >= 1)
    )
    chunks = snapshots.withColumn("good", valid_entries)
    distinct_counts = (
        chunks.select("snapshot_id", explode("good.tag").alias("tag"))
        .groupBy("snapshot_id")
        .agg(count_distinct("tag").alias("n_distinct"))
    )

    counts = col("good.count")
    chunk_stats = chunks.select(
        "snapshot_id",
        "total_tags",
        "first_rank",
        zeroifnull(array_size("tag_counts")).alias("n_entries"),
        zeroifnull(array_size("good")).alias("n_good"),
        (counts != sort_array(counts, asc=False)).alias("rises_within"),
        array_max(counts).alias("highest"),
        array_min(counts).alias("lowest"),
    )
    preceding_window = (
        Window.partitionBy("snapshot_id")
        .orderBy("first_rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_unsorted = col("rises_within") | (
        col("highest") > F.min("lowest").over(preceding_window)
    )
    snapshot_stats = (
        chunk_stats.withColumn("rises", is_unsorted)
        .groupBy("snapshot_id")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            F.sum("n_good").alias("n_good"),
            (count_if("rises") == 0).alias("is_sorted"),
            F.max("total_tags").eqNullSafe(F.sum("n_entries")).alias("total_matches"),
        )
    )
    audit_results = snapshot_stats.join(distinct_counts, "snapshot_id", "left").select(
        "snapshot_id",
        "n_entries",
        (col("n_entries") - col("n_good")).alias("n_bad"),
        (col("n_good") - zeroifnull("n_distinct")).alias("n_repeats"),
        "is_sorted",
        "total_matches",
    )
    is_clean = (col("n_bad") == 0) & (col("n_repeats") == 0)
    return audit_results.withColumn(
        "is_valid", is_clean & col("is_sorted") & col("total_matches")
    )


def compute_rank_changes(snapshots: DataFrame) -> DataFrame:
    """Classify each tag's rank change between consecutive snapshots of the same type."""
    headers_with_previous = with_running(
        headers(snapshots),
        order_by=["analysis_date", "snapshot_id"],
        group_by=["analysis_type"],
        previous=RunningAggregate(
            F.max, struct("analysis_date", "snapshot_id"), RowFrame.BEFORE
        ),
    )
    snapshot_pairs = headers_with_previous.select(
        "snapshot_id", col("previous.snapshot_id").alias("previous_id")
    )
    snapshot_pairs = snapshot_pairs.dropna()

    counts = (
        explode_snapshots(snapshots)
        .dropna(subset=["tag", "count"])
        .groupBy("snapshot_id", "tag")
        .agg(F.max("count").alias("count"))
    )
    ranked = with_rank(counts, ranking_order(), ["snapshot_id"])
    previous_ranked = ranked.withColumnsRenamed(
        {
            "snapshot_id": "previous_id",
            "rank": "previous_rank",
            "count": "previous_count",
        }
    )
    join_keys = ["snapshot_id", "previous_id", "tag"]
    current = ranked.join(snapshot_pairs, "snapshot_id")
    previous = previous_ranked.join(snapshot_pairs, "previous_id")

    rank = col("rank")
    previous_rank = col("previous_rank")
    movement = (
        when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return current.join(previous, join_keys, "full").select(
        *join_keys,
        rank,
        "count",
        previous_rank,
        "previous_count",
        movement.alias("movement"),
    )


def _first_rank() -> Column:
    return coalesce("first_rank", lit(1))


def _latest_snapshot_id() -> Column:
    return max_by("snapshot_id", struct("analysis_date", "snapshot_id"))
