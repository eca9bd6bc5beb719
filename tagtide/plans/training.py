"""Jobs that train a model on older articles, save it and score newer articles."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tagtide.models import reactions
from tagtide.models.split import split_at
from tagtide.models.tagging import TagSuggester
from tagtide.operators import catalog
from tagtide.sources import readers
from tagtide.sources.tables import Table
from tagtide.workspace import checkpoint_eagerly

MODEL_ERRORS_SCHEMA = "n_labelled bigint, model_rmse double, constant_rmse double"

logger = logging.getLogger(__name__)


def suggest_tags(
    spark: SparkSession, store: str, model_path: str, cutoff: datetime
) -> DataFrame:
    """Train on titles published before `cutoff` and suggest tags for the remaining articles."""
    features = catalog.extract_features(readers.read_documents(spark, store))
    titles = checkpoint_eagerly(
        features.select("id", "published_time", "title", "tags")
    )
    training, holdout = split_at(titles, cutoff)
    TagSuggester.train(training).save(model_path)
    return TagSuggester.load(spark, model_path).suggest(holdout.select("id", "title"))


def predict_reactions(
    spark: SparkSession,
    store: str,
    model_path: str,
    metrics_path: str,
    cutoff: datetime,
) -> DataFrame:
    """Train on articles published before `cutoff` and predict reactions for the rest.

    Writes the holdout RMSE of the model and of a constant baseline to `metrics_path`.
    """
    training, holdout = split_at(
        catalog.extract_features(readers.read_documents(spark, store)), cutoff
    )
    model = reactions.ReactionModel.train(training)
    model.save(model_path)
    scored = checkpoint_eagerly(model.score(holdout))
    metrics_table = Table(spark, metrics_path, MODEL_ERRORS_SCHEMA)
    metrics_table.replace(reactions.compute_rmse(scored))
    logger.info("reaction model: %s", metrics_table.read().first().asDict())
    return scored.select("id", reactions.PREDICTION)
