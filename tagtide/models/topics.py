"""Topic modelling of full article texts, with tag coverage per topic."""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from tagtide.functions import article, jsontext, tags
from tagtide.operators import details, store
from tagtide.operators.ordering import ranking_order, top_k
from tagtide.sources.tables import empty_frame
from tagtide.workspace import checkpoint_eagerly, stage

# A topic is uncovered if no tag reaches this F1 score as a label for its articles.
MIN_COVERAGE = 0.2

_WORD = r"[\p{L}\p{M}]{2,}"
_SCHEMA = (
    "topic int, n_articles bigint, top_words string, top_tags string, "
    "coverage double, is_uncovered boolean"
)
_TERMS_SHOWN = 10
_TAGS_SHOWN = 5


def get_latest_texts(responses: DataFrame, articles: DataFrame) -> DataFrame:
    """Return each fetched article's latest `body_text`, preferring stored over fetched `tags`."""
    doc = col(store.DOC)
    fetched = store.parse_documents(details.get_latest_responses(responses)).select(
        "id",
        article.body_text(doc).alias("body_text"),
        article.tags_text(doc).alias("own_tags"),
    )
    tagged = fetched.join(articles.select("id", "tags"), "id", "left")
    return tagged.select("id", coalesce("tags", "own_tags").alias("tags"), "body_text")


def discover_topics(
    articles: DataFrame,
    n_topics: int = 30,
    n_features: int = 1 << 13,
    max_doc_freq: float = 0.4,
    max_iter: int = 20,
) -> DataFrame:
    """Return one row per topic with its article count, top words and most representative tags.

    Topics are learned by latent Dirichlet allocation from the full texts of `articles` (`id`,
    `tags`, `body_text`), such as the archive or the output of `get_latest_texts`. Each iteration
    uses the full corpus, with words hashed into `n_features` buckets. Only words whose relative
    document frequency exceeds `max_doc_freq` are removed, as stop words. Each article with at least
    one word is assigned to its dominant topic. `n_topics` is an upper bound: topics with no
    assigned articles are omitted.
    """
    texts = checkpoint_eagerly(_word_sets(articles))
    doc_counts = texts.select(explode("words").alias("word")).groupBy("word").count()
    # Safe to collect: at most `1 / max_doc_freq` times the average number of words per text.
    frequent_words = doc_counts.filter(col("count") > max_doc_freq * texts.count())
    stop_words = [row.word for row in frequent_words.collect()]
    remover = StopWordsRemover(
        inputCol="words", outputCol="telling", stopWords=stop_words, caseSensitive=True
    )
    filtered = remover.transform(texts).select("id", "tags", "telling")
    if filtered.filter(size("telling") > 0).isEmpty():
        return empty_frame(articles.sparkSession, _SCHEMA)

    # Binary term frequencies keep a few very long texts from dominating the topics.
    hasher = HashingTF(
        numFeatures=n_features, binary=True, inputCol="telling", outputCol="features"
    )
    # Inference is slow per row, so use all cores even for a small corpus. Sort for reproducibility.
    n_partitions = _task_count(texts)
    corpus = checkpoint_eagerly(
        hasher.transform(filtered)
        .repartition(n_partitions, "id")
        .sortWithinPartitions("id")
    )
    lda = LDA(
        k=n_topics, maxIter=max_iter, subsamplingRate=1.0, learningOffset=1.0, seed=1
    )

    mixture = vector_to_array("topicDistribution")
    top_topic = (
        (array_position(mixture, array_max(mixture)) - 1).cast("int").alias("topic")
    )
    assigned = checkpoint_eagerly(
        lda.fit(corpus).transform(corpus).select(top_topic, "tags", "telling")
    )
    topics = checkpoint_eagerly(
        assigned.groupBy("topic").agg(count("*").alias("n_articles"))
    )
    top_words = _best_labels(assigned, col("telling"), topics, _TERMS_SHOWN)
    top_tags = _best_labels(assigned, tags.tag_set(col("tags")), topics, _TAGS_SHOWN)
    coverage = zeroifnull("best_f1")
    return (
        topics.join(
            top_words.select("topic", col("labels").alias("words")), "topic", "left"
        )
        .join(top_tags, "topic", "left")
        .select(
            "topic",
            "n_articles",
            concat_ws(" ", "words").alias("top_words"),
            concat_ws(",", "labels").alias("top_tags"),
            coverage.alias("coverage"),
            (coverage < MIN_COVERAGE).alias("is_uncovered"),
        )
    )


def _task_count(texts: DataFrame) -> int:
    """Round the partition count of `texts` to the nearest positive multiple of the core count.

    Each iteration waits for its last task, so one extra task would leave all other cores idle.
    """
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, round(texts.rdd.getNumPartitions() / cores))


def _best_labels(
    assigned: DataFrame, labels: Column, topics: DataFrame, k: int
) -> DataFrame:
    """Return each topic's top `k` `labels` by F1 score on its articles, and the `best_f1`."""
    topic_labels = assigned.select("topic", explode(labels).alias("label"))
    joint_counts = stage(topic_labels.groupBy("topic", "label").count())
    label_counts = joint_counts.groupBy("label").agg(F.sum("count").alias("label_size"))
    scored = (
        joint_counts.join(label_counts, "label")
        .join(broadcast(topics), "topic")
        .withColumn("f1", 2 * col("count") / (col("label_size") + col("n_articles")))
    )
    sorted_labels = sort_array(collect_list(struct("rank", "label")))
    top_labels = top_k(scored, k, ranking_order("f1", "label"), ["topic"]).groupBy(
        "topic"
    )
    return top_labels.agg(
        sorted_labels["label"].alias("labels"), F.max("f1").alias("best_f1")
    )


def _word_sets(articles: DataFrame) -> DataFrame:
    words = array_distinct(regexp_extract_all(lower("body_text"), lit(_WORD), 0))
    texts = articles.select("id", "tags", jsontext.evaluate_once(words).alias("words"))
    return texts.filter(size("words") > 0)
