"""Predict an article's reactions from its tags, author and reading time.

The model is a ridge regression of ln(1 + reactions) on hashed features, so its size is fixed
regardless of the number of tags and authors.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    floor,
    lit,
    log1p,
    sqrt,
    transform,
    when,
    zeroifnull,
)

from tagtide.workspace import checkpoint_eagerly

PREDICTION = "predicted_log_reactions"
# The mean training label, used as the baseline prediction in evaluation.
BASELINE = "mean_log_reactions"


@dataclass(frozen=True)
class ReactionModel:
    """A Spark ML pipeline fitted on the output of `catalog.extract_features`."""

    pipeline: PipelineModel

    @classmethod
    def train(
        cls, training: DataFrame, n_features: int = 1 << 16, shrinkage: float = 10.0
    ) -> "ReactionModel":
        """Fit on the labelled rows. A feature seen in `shrinkage` articles is shrunk by half."""
        # Rebalance: examples are much smaller than documents, so iterations need far fewer tasks.
        examples = checkpoint_eagerly(
            _build_training_examples(training).dropna(subset="label").hint("rebalance")
        )
        n_examples, mean = examples.agg(count("*"), zeroifnull(avg("label"))).first()
        stages = [_constant_transformer(BASELINE, mean)]
        if n_examples < 2:
            stages.append(_constant_transformer(PREDICTION, mean))
        else:
            stages.append(
                HashingTF(
                    inputCol="terms", outputCol="features", numFeatures=n_features
                )
            )
            stages.append(
                LinearRegression(
                    predictionCol=PREDICTION,
                    regParam=shrinkage / n_examples,
                    standardization=False,
                    solver="l-bfgs",
                    tol=1e-4,
                )
            )
        return cls(Pipeline(stages=stages).fit(examples))

    @classmethod
    def load(cls, path: str) -> "ReactionModel":
        """Load a saved model."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to `path`, which must not already exist."""
        self.pipeline.save(path)

    def score(self, features: DataFrame) -> DataFrame:
        """Return each article's prediction, the baseline and its true `label`, if any."""
        scored = self.pipeline.transform(_build_training_examples(features))
        return scored.select("id", PREDICTION, BASELINE, "label")


def compute_rmse(scored: DataFrame) -> DataFrame:
    """Return one row with the root mean squared errors of the model and the constant baseline."""
    return scored.agg(
        count("label").alias("n_labelled"),
        sqrt(avg(F.pow(col(PREDICTION) - col("label"), 2))).alias("model_rmse"),
        sqrt(avg(F.pow(col(BASELINE) - col("label"), 2))).alias("constant_rmse"),
    )


def _build_training_examples(features: DataFrame) -> DataFrame:
    minutes = col("reading_minutes")
    reactions = col("reactions")
    length_bucket = when(minutes >= 0, floor(3 * log1p(minutes)))
    terms = concat(
        transform("tags", lambda tag: concat(lit("tag:"), tag)),
        array(concat_ws(":", lit("author"), "user_id")),
        array(concat_ws(":", lit("length"), length_bucket)),
    )
    label = when(reactions >= 0, log1p(reactions))
    return features.select("id", terms.alias("terms"), label.alias("label"))


def _constant_transformer(name: str, value: float) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, CAST({value!r} AS DOUBLE) AS {name} FROM __THIS__"
    )
