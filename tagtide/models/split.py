"""Train/test split by publication time, shared by all supervised models."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit

from tagtide.operators.ordering import ranking_order


def split_at(features: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split articles into a training set published before `cutoff` and a test set of the rest."""
    is_training = coalesce(col("published_time") < cutoff, lit(False))
    return features.filter(is_training), features.filter(~is_training)


def get_top_tags(features: DataFrame, k: int) -> dict[str, int]:
    """Return the `k` most frequent tags and their article counts, in rank order."""
    tag_counts = features.select(explode("tags").alias("tag")).groupBy("tag").count()
    return dict(tag_counts.orderBy(*ranking_order()).limit(k).collect())
