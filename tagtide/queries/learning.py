"""Reports from models trained on the article store."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tagtide.models import embeddings, forecast, recommendation, topics
from tagtide.models.split import split_at
from tagtide.operators import catalog
from tagtide.plans import training
from tagtide.queries.inputs import Inputs
from tagtide.workspace import new_temp_path

# By default, models are trained on articles published before these cutoffs.
TRAINING_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)
FORECAST_ORIGIN = date(2025, 6, 2)


def suggest_article_tags(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Suggest three tags for each article after the training cutoff, using only its title."""
    store_path = Inputs(spark, data_dir).path("articles")
    return training.suggest_tags(
        spark, store_path, new_temp_path(spark, "tag-model"), cutoff
    )


def recommend_author_tags(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five niche tags that each author has not used but similar authors have."""
    train_df, _ = split_at(
        catalog.extract_features(Inputs(spark, data_dir).documents()), cutoff
    )
    return recommendation.recommend_tags(train_df)


def predict_article_reactions(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict ln(1 + reactions) for each article after the training cutoff."""
    store_path = Inputs(spark, data_dir).path("articles")
    output = new_temp_path(spark, "reaction-model")
    return training.predict_reactions(
        spark, store_path, f"{output}/model", f"{output}/errors", cutoff
    )


def forecast_tag_volume(
    spark: SparkSession, data_dir: str, origin: date = FORECAST_ORIGIN
) -> DataFrame:
    """Forecast four weeks of daily article counts for each established tag."""
    return forecast.forecast_volume(Inputs(spark, data_dir).articles(), origin)


def tag_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each tag and find the nearest more popular tag that rarely co-occurs with it."""
    return embeddings.embed_tags(Inputs(spark, data_dir).articles())


def article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the full texts, listing each topic's tags and flagging coverage gaps."""
    inputs = Inputs(spark, data_dir)
    return topics.discover_topics(
        topics.get_latest_texts(inputs.details(), inputs.articles())
    )
