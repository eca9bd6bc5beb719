"""Tag popularity by publication time, without tag normalisation.

Only articles with a valid publication time are included. Counts are aggregated before windowing,
so a tag's window partition has at most one row per calendar day, however popular the tag.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    datediff,
    explode,
    explode_outer,
    inline,
    lag,
    lead,
    lit,
    min_by,
    struct,
    trunc,
    try_divide,
    unix_date,
    zeroifnull,
)

from tagtide.functions import tags, utc
from tagtide.operators.ordering import (
    RowFrame,
    RunningAggregate,
    ranking_order,
    top_k,
    with_rank,
    with_running,
)
from tagtide.workspace import checkpoint_eagerly

GRAINS = ("month", "quarter", "year")


def published_date() -> Column:
    """Return the UTC date of `published_at`, or null if it is not a valid timestamp."""
    return utc.to_date(utc.parse_instant(col("published_at")))


def count_daily_tags(articles: DataFrame) -> DataFrame:
    """Count occurrences per tag and publication date."""
    return (
        _explode_dated_tags(articles).dropna().groupBy("tag", "published_date").count()
    )


def rank_by_period(articles: DataFrame) -> DataFrame:
    """Rank all tags per month, quarter and year, with each tag's share of the period total."""
    periods = [
        struct(
            lit(grain).alias("grain"), trunc("month_start", grain).alias("period_start")
        )
        for grain in GRAINS
    ]
    counts = (
        _count_monthly_tags(articles)
        .dropna()
        .select(inline(array(*periods)), "tag", "count")
        .groupBy("grain", "period_start", "tag")
        .agg(F.sum("count").alias("count"))
    )
    ranked = with_running(
        counts,
        order_by=ranking_order(),
        group_by=["grain", "period_start"],
        rank=RunningAggregate(F.sum, lit(1)),
        above=RunningAggregate(F.sum, col("count")),
        below=RunningAggregate(F.sum, col("count"), RowFrame.AFTER),
    )
    share = col("count") / (col("above") + zeroifnull("below"))
    return ranked.select(
        "grain", "period_start", "rank", "tag", "count", share.alias("share")
    )


def compute_cumulative_rankings(articles: DataFrame) -> DataFrame:
    """Rank tags by cumulative count as of the end of each month that has an article."""
    monthly_counts = checkpoint_eagerly(_count_monthly_tags(articles))
    # Years have four digits, so this list cannot exceed 120,000 dates.
    months = monthly_counts.agg(collect_set("month_start")).scalar()
    month_window = Window.partitionBy("tag").orderBy("month_start")
    cumulative_counts = monthly_counts.dropna().select(
        "tag",
        F.sum("count").over(month_window).alias("count"),
        col("month_start").alias("since"),
        lead("month_start").over(month_window).alias("until"),
    )

    def is_in_valid_range(month: Column) -> Column:
        return (month >= col("since")) & (
            col("until").isNull() | (month < col("until"))
        )

    forward_filled = cumulative_counts.withColumn("months", months).select(
        explode(F.filter("months", is_in_valid_range)).alias("month_start"),
        "tag",
        "count",
    )
    ranked = with_rank(
        forward_filled, ranking_order(), ["month_start"], total="total_tags"
    )
    return ranked.select("month_start", "rank", "tag", "count", "total_tags")


def compute_rolling_counts(articles: DataFrame) -> DataFrame:
    """Return daily tag counts with rolling sums over 7 and 28 calendar days and a running total."""
    day_window = Window.partitionBy("tag").orderBy(unix_date("published_date"))
    return count_daily_tags(articles).withColumns(
        {
            "count_7d": F.sum("count").over(day_window.rangeBetween(-6, 0)),
            "count_28d": F.sum("count").over(day_window.rangeBetween(-27, 0)),
            "running_total": F.sum("count").over(day_window),
        }
    )


def rising_tags(articles: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` tags with the largest week-over-week gain in each calendar week."""
    week = utc.week_start(col("published_date")).alias("week_start")
    weekly_counts = _explode_dated_tags(articles).dropna().groupBy("tag", week).count()
    prev_week_window = (
        Window.partitionBy("tag").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    gains = (
        weekly_counts.withColumn(
            "previous_count", zeroifnull(F.sum("count").over(prev_week_window))
        )
        .withColumn("gain", col("count") - col("previous_count"))
        .filter(col("gain") > 0)
    )
    growth = try_divide("gain", "previous_count").alias("growth")
    return top_k(gains, k, ranking_order("gain"), ["week_start"]).select(
        "week_start", "rank", "tag", "count", "previous_count", "gain", growth
    )


def compute_tag_lifecycle(articles: DataFrame) -> DataFrame:
    """Compute each tag's first and last use, usage totals, longest gap and peak month."""
    day = col("published_date")
    month = trunc("published_date", "month")
    previous_day = lag(day).over(Window.partitionBy("tag").orderBy(day))
    daily_counts = count_daily_tags(articles).withColumn(
        "gap", datediff(day, previous_day) - 1
    )
    monthly_stats = daily_counts.groupBy("tag", month.alias("month")).agg(
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        count("*").alias("active_days"),
        F.sum("count").alias("uses"),
        F.max("gap").alias("gap"),
    )
    return monthly_stats.groupBy("tag").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("active_days").alias("active_days"),
        F.sum("uses").alias("count"),
        zeroifnull(F.max("gap")).cast("bigint").alias("longest_gap_days"),
        min_by("month", struct(-col("uses"), "month")).alias("peak_month"),
        F.max("uses").alias("peak_count"),
    )


def _explode_dated_tags(articles: DataFrame) -> DataFrame:
    """Explode dated articles to one row per tag occurrence, or one null-tag row if untagged."""
    dated = articles.select(published_date().alias("published_date"), "tags")
    return dated.dropna(subset="published_date").select(
        "published_date", explode_outer(tags.as_written(col("tags"))).alias("tag")
    )


def _count_monthly_tags(articles: DataFrame) -> DataFrame:
    month = trunc("published_date", "month").alias("month_start")
    return _explode_dated_tags(articles).groupBy(month, "tag").count()
