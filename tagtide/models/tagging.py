"""Suggest tags for an article from its title.

The model is one naive Bayes classifier per candidate tag. All are trained in a single aggregation
over title words and stored as one table, so the vocabulary never has to fit on one machine.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_union,
    col,
    collect_list,
    explode,
    explode_outer,
    lit,
    log,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from tagtide.functions import tags
from tagtide.models.split import get_top_tags
from tagtide.operators.joins import lookup
from tagtide.sources.tables import Table, empty_frame

# Empty token added to every training title. Its row holds the prior log odds and the candidates.
_BIAS_TERM = ""
_SCHEMA = "word string, log_odds array<double>, candidates array<string>"
_SUGGESTIONS_SCHEMA = "id bigint, rank bigint, tag string, score double"


@dataclass(frozen=True)
class TagSuggester:
    """A naive Bayes model storing each title word's log-odds contribution per candidate tag."""

    weights: DataFrame

    @classmethod
    def train(
        cls, training: DataFrame, n_candidates: int = 50, smoothing: float = 30.0
    ) -> "TagSuggester":
        """Fit on `title, tags` rows. A word seen `smoothing` times is shrunk 50% to the prior."""
        tagged = training.filter(size("tags") > 0)
        tag_counts = get_top_tags(tagged, n_candidates)
        if not tag_counts:
            return cls(empty_frame(training.sparkSession, _SCHEMA))
        n_tagged = tagged.count()
        priors = lit([(count + 0.5) / (n_tagged + 1) for count in tag_counts.values()])
        candidates = lit(list(tag_counts))

        # Slot 0 counts all articles with the word; slot i counts those with the i-th candidate too.
        slots = transform("tags", lambda tag: array_position(candidates, tag))
        word_counts = (
            tagged.select("title", array_union(slots, lit([0])).alias("slots"))
            .select(
                explode(
                    array_append(_extract_distinct_words("title"), _BIAS_TERM)
                ).alias("word"),
                "slots",
            )
            .select("word", explode("slots").alias("slot"))
            .groupBy("word", "slot")
            .count()
            .groupBy("word")
            .agg(
                map_from_entries(collect_list(struct("slot", "count"))).alias("counts")
            )
        )
        is_bias = col("word") == _BIAS_TERM

        def log_odds(prior: Column, index: Column) -> Column:
            joint_count = zeroifnull(try_element_at("counts", index + 1))
            posterior = (joint_count + smoothing * prior) / (
                col("counts")[0] + smoothing
            )
            return when(is_bias, _logit(prior)).otherwise(
                _logit(posterior) - _logit(prior)
            )

        return cls(
            word_counts.select(
                "word",
                transform(priors, log_odds).alias("log_odds"),
                when(is_bias, candidates).alias("candidates"),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TagSuggester":
        """Load a saved model."""
        return cls(Table(spark, path, _SCHEMA).read())

    def save(self, path: str) -> None:
        """Save the model to `path`, overwriting any existing model."""
        Table(self.weights.sparkSession, path, _SCHEMA).replace(self.weights)

    def suggest(self, articles: DataFrame, k: int = 3) -> DataFrame:
        """Return the `k` most likely tags per `id, title` row, with their log odds as `score`."""
        bias = self.weights.filter(col("word") == _BIAS_TERM).first()
        if bias is None:
            return empty_frame(articles.sparkSession, _SUGGESTIONS_SCHEMA)
        candidate_costs = [
            struct(
                (-prior - zeroifnull(F.sum(col("log_odds")[index]))).alias("cost"),
                lit(tag).alias("tag"),
            )
            for index, (tag, prior) in enumerate(zip(bias.candidates, bias.log_odds))
        ]
        words = articles.select(
            "id", explode_outer(_extract_distinct_words("title")).alias("word")
        )
        return (
            lookup(words, self.weights.drop("candidates"), ["word"], "left")
            .groupBy("id")
            .agg(F.slice(sort_array(array(*candidate_costs)), 1, k).alias("best"))
            .select("id", posexplode("best").alias("index", "choice"))
            .select(
                "id",
                (col("index") + 1).cast("bigint").alias("rank"),
                "choice.tag",
                (-col("choice.cost")).alias("score"),
            )
        )


def _extract_distinct_words(title_col: str) -> Column:
    words = regexp_extract_all(lower(title_col), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(tags.or_empty(words))


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))
