"""Approximate reports computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import catalog, sketches
from tagtide.plans import summaries
from tagtide.queries.inputs import Inputs
from tagtide.workspace import new_temp_path


def approx_distinct_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stream's distinct articles and tags per hour and day from hourly sketches."""
    sketch_path = new_temp_path(spark, "hourly-sketches")
    summaries.summarize_hours(
        spark, Inputs(spark, data_dir).path("article_messages"), sketch_path
    )
    return summaries.estimate_distinct(spark, sketch_path)


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct articles and authors per tag in the stream."""
    return sketches.estimate_tag_reach(Inputs(spark, data_dir).messages())


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: tags with at least 1% of a day's occurrences in the stream."""
    return sketches.find_heavy_hitters(Inputs(spark, data_dir).messages())


def approx_tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stream frequency of each stored tag from a persisted count-min sketch."""
    inputs = Inputs(spark, data_dir)
    sketch_path = new_temp_path(spark, "count-min")
    summaries.summarize_frequencies(spark, inputs.path("article_messages"), sketch_path)
    stored_tags = catalog.explode_article_tags(inputs.articles()).distinct()
    return summaries.estimate_frequencies(sketch_path, stored_tags)


def approx_publish_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the lag between article publication and arrival on the topic."""
    return sketches.estimate_publish_lag_quantiles(Inputs(spark, data_dir).messages())


def approx_tag_author_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared authors for each pair of the top 20 tags."""
    return sketches.estimate_author_overlap(Inputs(spark, data_dir).documents())
