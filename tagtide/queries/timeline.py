"""Reports on tag popularity by publication date."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import timeline
from tagtide.plans.popularity import backfill_history
from tagtide.queries import sql
from tagtide.queries.inputs import Inputs
from tagtide.workspace import new_temp_path


def tag_ranking_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tags within each month, quarter and year."""
    return timeline.rank_by_period(Inputs(spark, data_dir).articles())


TAG_RANKING_BY_PERIOD_SQL = f"""WITH {sql.RAW_TAGS},
counted AS (
    SELECT grain, date_trunc(grain, published_date)::DATE AS period_start, tag, count(*) AS count
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM dated) GROUP BY ALL)
SELECT grain, period_start, row_number() OVER (period ORDER BY count DESC, tag) AS rank, tag,
       count, count / sum(count) OVER period AS share
FROM counted WINDOW period AS (PARTITION BY grain, period_start)"""


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill popularity history with the cumulative ranking as of each month end."""
    store_path = Inputs(spark, data_dir).path("articles")
    return backfill_history(spark, store_path, new_temp_path(spark, "history"))


SNAPSHOT_BACKFILL_SQL = f"""WITH {sql.RAW_TAGS},
months AS (
    SELECT DISTINCT date_trunc('month', {sql.parse_timestamp("published_at")})::DATE AS month_start
    FROM articles)
SELECT month_start, row_number() OVER (month ORDER BY count(*) DESC, tag) AS rank, tag,
       count(*) AS count, count(*) OVER month AS total_tags
FROM months JOIN dated ON date_trunc('month', published_date) <= month_start
GROUP BY month_start, tag WINDOW month AS (PARTITION BY month_start)"""


def tag_rolling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per tag, with 7-day and 28-day rolling counts and a running total."""
    return timeline.compute_rolling_counts(Inputs(spark, data_dir).articles())


TAG_ROLLING_COUNTS_SQL = f"""WITH {sql.RAW_TAGS}
SELECT tag, published_date, count(*) AS count,
       (sum(count(*)) OVER (days RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS count_7d,
       (sum(count(*)) OVER (days RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS count_28d,
       (sum(count(*)) OVER days)::BIGINT AS running_total
FROM dated GROUP BY tag, published_date WINDOW days AS (PARTITION BY tag ORDER BY published_date)"""


def rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 10 tags by week-over-week increase in count."""
    return timeline.rising_tags(Inputs(spark, data_dir).articles())


RISING_TAGS_SQL = f"""WITH {sql.RAW_TAGS},
weekly AS (
    SELECT date_trunc('week', published_date)::DATE AS week_start, tag, count(*) AS count
    FROM dated GROUP BY ALL),
gains AS (
    SELECT now.*, coalesce(earlier.count, 0) AS previous_count, now.count - previous_count AS gain
    FROM weekly now
    LEFT JOIN weekly earlier ON earlier.tag = now.tag AND earlier.week_start = now.week_start - 7)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, tag) AS rank,
       tag, count, previous_count, gain, gain / nullif(previous_count, 0) AS growth
FROM gains WHERE gain > 0 QUALIFY rank <= 10"""


def tag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's first and last seen dates, peak month and longest inactivity gap."""
    return timeline.compute_tag_lifecycle(Inputs(spark, data_dir).articles())


TAG_LIFECYCLE_SQL = f"""WITH {sql.RAW_TAGS},
peaks AS (
    SELECT tag, date_trunc('month', published_date)::DATE AS peak_month, count(*) AS peak_count
    FROM dated GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY peak_count DESC, peak_month) = 1),
gaps AS (
    SELECT tag, published_date AS day,
           day - lag(day) OVER (PARTITION BY tag ORDER BY day) - 1 AS gap
    FROM dated)
SELECT tag, min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS active_days,
       count(*) AS count, greatest(max(gap), 0) AS longest_gap_days, peak_month, peak_count
FROM gaps JOIN peaks USING (tag) GROUP BY ALL"""
