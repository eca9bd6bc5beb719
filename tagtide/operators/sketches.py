"""Approximate aggregations using bounded-size sketches to avoid large shuffles."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from tagtide.functions import article, utc
from tagtide.operators import activity, catalog, messages
from tagtide.operators.ordering import ranking_order, top_k

# 2^14 registers or entries give distinct counts a standard error below 1%.
PRECISION_BITS = 14
# Counters per day in the frequent-items sketch; count error is below 0.1% of the daily total.
TRACKED_TAGS = 4096
# With these dimensions, the count-min sketch overestimates by more than 0.01% of all occurrences
# for fewer than 1 in 10,000 tags.
COUNT_MIN_DEPTH = 5
COUNT_MIN_WIDTH = 1 << 16
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_hourly_summaries(log: DataFrame) -> DataFrame:
    """Count tag occurrences and build mergeable sketches of articles and tags for each hour."""
    return (
        messages.explode_tag_occurrences(
            messages.with_tags(log), activity.sent_hour(), "id"
        )
        .groupBy("hour_start")
        .agg(
            count("*").alias("n_occurrences"),
            hll_sketch_agg("id", PRECISION_BITS).alias("articles"),
            hll_sketch_agg("tag", PRECISION_BITS).alias("tags"),
        )
    )


def estimate_distinct_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate distinct articles and tags per hour and per day from hourly summaries alone."""
    hour = col("hour_start")
    periods = create_map(lit("hour"), hour, lit("day"), utc.truncate(hour, utc.DAY))
    return (
        summaries.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_occurrences").alias("n_occurrences"),
            hll_sketch_estimate(hll_union_agg("articles")).alias("approx_articles"),
            hll_sketch_estimate(hll_union_agg("tags")).alias("approx_tags"),
        )
    )


def estimate_tag_reach(log: DataFrame) -> DataFrame:
    """Count each tag's occurrences and estimate its distinct articles and authors.

    The HyperLogLog estimates use only register maxima. Unlike those of `hll_sketch_agg`, they
    depend only on the set of values, so input order and duplicates do not affect them.
    """
    author = article.author_id(col(messages.DOC)).alias("user_id")
    occurrences = messages.explode_tag_occurrences(
        messages.with_tags(log), "id", author
    )
    values = occurrences.select(
        "tag", posexplode(array("id", "user_id")).alias("kind", "value")
    )
    n_registers = 1 << PRECISION_BITS
    hashed = when(isnotnull("value"), xxhash64("value"))
    leading_zeros = (
        64 - PRECISION_BITS - length(F.bin(shiftrightunsigned(hashed, PRECISION_BITS)))
    )
    registers = values.groupBy(
        "tag", "kind", pmod(hashed, n_registers).alias("register")
    ).agg(count("*").alias("uses"), F.max(leading_zeros + 1).alias("height"))

    def estimate_distinct(kind: int) -> Column:
        register_value = when(col("kind") == kind, col("height"))
        n_empty = n_registers - count(register_value)
        harmonic_mean = n_registers / (
            n_empty + zeroifnull(F.sum(F.pow(0.5, register_value)))
        )
        raw_estimate = n_registers * harmonic_mean / (2 * math.log(2))
        linear_counting = n_registers * F.log(try_divide(lit(n_registers), n_empty))
        estimate = when(
            (raw_estimate <= 2.5 * n_registers) & (n_empty > 0), linear_counting
        ).otherwise(raw_estimate)
        return F.round(estimate).cast("bigint")

    return registers.groupBy("tag").agg(
        F.sum(when(col("kind") == 0, col("uses"))).alias("count"),
        estimate_distinct(0).alias("approx_articles"),
        estimate_distinct(1).alias("approx_authors"),
    )


def find_heavy_hitters(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the tags that account for at least `min_share` of each day's occurrences.

    The result may include less frequent tags, but none below half of `min_share`.
    """
    occurrences = messages.explode_tag_occurrences(
        messages.with_tags(log), _sent_date()
    )
    max_candidates = int(2 / min_share) + 1
    max_tracked = max(TRACKED_TAGS, 20 * max_candidates)
    frequent_tags = call_function(
        "approx_top_k", "tag", lit(max_candidates), lit(max_tracked)
    )
    daily_stats = occurrences.groupBy("sent_date").agg(
        frequent_tags.alias("top"), count("*").alias("n_occurrences")
    )
    candidates = daily_stats.select(
        "sent_date", inline("top").alias("tag", "approx_count"), "n_occurrences"
    )
    return candidates.filter(
        col("approx_count") >= 0.75 * min_share * col("n_occurrences")
    )


def build_count_min_sketch(log: DataFrame) -> DataFrame:
    """Build a count-min sketch of tags as `depth, cell, count` rows, omitting empty cells."""
    occurrences = messages.with_tags(log).select(explode("tags").alias("tag"))
    return occurrences.select(_hash_to_cells("tag")).groupBy("depth", "cell").count()


def estimate_counts(sketch: DataFrame, query_tags: DataFrame) -> DataFrame:
    """Return an upper bound on each queried tag's count from `build_count_min_sketch` output."""
    n_occurrences = (
        sketch.filter(col("depth") == 0).agg(zeroifnull(F.sum("count"))).scalar()
    )
    # Safe to broadcast: the sketch has at most depth * width rows of three numbers for any input.
    probes = query_tags.select("tag", _hash_to_cells("tag")).join(
        broadcast(sketch), ["depth", "cell"], "left"
    )
    estimates = probes.groupBy("tag").agg(
        F.min(zeroifnull("count")).alias("approx_count")
    )
    return estimates.withColumn("n_occurrences", n_occurrences)


def estimate_publish_lag_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily quantiles of the lag, in seconds, from article publication to `sent_at`."""
    published_time = article.published_time(col(messages.DOC))
    lag = utc.interval_index(col("sent_at"), utc.SECOND) - unix_seconds(published_time)
    quantiles = percentile_approx(
        lag, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    daily_stats = (
        messages.parse_messages(log)
        .groupBy(_sent_date())
        .agg(count(lag).alias("n_messages"), quantiles.alias("lags"))
    )
    lag_by_percentile = map_from_arrays(lit(list(percentiles)), "lags")
    return daily_stats.select(
        "*", explode(lag_by_percentile).alias("quantile_percent", "lag_seconds")
    ).select("sent_date", "quantile_percent", "n_messages", "lag_seconds")


def estimate_author_overlap(articles: DataFrame, k: int = 20) -> DataFrame:
    """Estimate the author intersection and union sizes for each pair of the top `k` tags."""
    top_tags = top_k(
        catalog.count_articles_per_tag(articles), k, ranking_order("n_articles")
    ).select("tag")
    sketches = (
        catalog.extract_features(articles)
        .select(explode("tags").alias("tag"), "user_id")
        .join(broadcast(top_tags), "tag")
        .groupBy("tag")
        .agg(theta_sketch_agg("user_id", PRECISION_BITS).alias("authors"))
    )
    # Build pairs from the `k` fixed-size sketches rather than from individual author rows.
    collected_sketches = sketches.agg(
        sort_array(collect_list(struct("tag", "authors"))).alias("all")
    )
    pairs = collected_sketches.select(
        "all", posexplode("all").alias("index", "a")
    ).select("a", explode(F.slice("all", col("index") + 2, k)).alias("b"))
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.authors", "b.authors")
    )
    union_size = theta_sketch_estimate(
        theta_union("a.authors", "b.authors", PRECISION_BITS)
    )
    return pairs.select(
        col("a.tag").alias("tag_a"),
        col("b.tag").alias("tag_b"),
        least(intersection_size, union_size).alias("approx_both"),
        union_size.alias("approx_either"),
    )


def _sent_date() -> Column:
    return utc.to_date(col("sent_at")).alias("sent_date")


def _hash_to_cells(tag_col: str) -> Column:
    hashes = [xxhash64(lit(depth), tag_col) for depth in range(COUNT_MIN_DEPTH)]
    cells = [pmod(value, lit(COUNT_MIN_WIDTH)).cast("int") for value in hashes]
    return posexplode(array(*cells)).alias("depth", "cell")
