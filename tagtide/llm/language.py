"""Language identification for multilingual documents using a mixture model.

A document is modelled as words drawn from several languages in unknown proportions, and a word's
likelihood in a language is computed from its byte n-grams. Expectation-maximisation estimates the
proportions, and a per-language penalty determines which languages are selected (based on Lui, Lau
and Baldwin, 2014). Training and inference take one scan each, and only n-gram counts are
shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tagtide.llm import batches
from tagtide.llm.columns import sanitize_utf8

UNDETERMINED = "und"
# The model stores one float per language and n-gram bucket, so this caps the broadcast at 128 MiB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_ORDERS = (2, 3, 4)
_SMOOTHING_MASS = 1e-3
# Cap on a word's log-likelihood ratio, in nats. Each additional language must improve the fit by
# more than twice this cap, so a single loanword or name does not make a text multilingual.
_WORD_EVIDENCE = 8.0
_LANGUAGE_PENALTY = 2 * _WORD_EVIDENCE
_FIRST_FIT_STEPS = 8
_REFIT_STEPS = 3
_RESULT_SCHEMA = "lang_pred string, score double, mixture map<string, double>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities, with one row per language and one column per hash bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train(examples: DataFrame) -> LanguageModel:
    """Train a model by counting n-grams per `lang` over the full `text` of each example.

    Rows with a null `lang` or no letters in the text are ignored. If no rows remain, the model has
    no languages and predicts `und` for every text.
    """
    labelled = examples.select(
        col("lang").cast("string"), sanitize_utf8("text").alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    partial_counts = batches.map_batches(
        labelled, _count_ngrams, "lang string, bucket int, uses bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), _BUCKETS), np.float32)
    lang_idx = pc.index_in(totals["lang"], languages).to_numpy()
    counts[lang_idx, totals["bucket"].to_numpy()] = totals["uses"].to_numpy()
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - _SMOOTHING_MASS) * frequencies + _SMOOTHING_MASS / _BUCKETS
    return LanguageModel(tuple(languages.to_pylist()), np.log(smoothed))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `mixture` for each row of `docs`.

    `mixture` maps each selected language to its proportion of the words, and `lang_pred` is the
    top language, with ties broken alphabetically. `score` is its proportion in the fit over all
    languages, so it is low both for an even mix and for text that matches no known language.
    Null text or text without letters gets `und`, 0 and an empty map. Texts are never truncated,
    duplicate rows get identical predictions, and all other columns are ignored.
    """
    predictions = docs.select(
        "doc_id", _prediction_column(docs.sparkSession, model).alias("judgement")
    )
    return predictions.select("doc_id", "judgement.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Filter `docs` to rows whose `identify_languages` score is at least `min_score`.

    A model with no languages cannot score texts, so it only drops those without letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        _prediction_column(docs.sparkSession, model)["score"] >= min_score
    )


def infer_mixtures(
    likelihoods: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each document's mixture weights over its selected languages and over all languages.

    `likelihoods` has one row per language and one column per word. `lengths` holds each document's
    word count, which must be positive. Languages are added in descending order of weight, and the
    subset with the highest penalised likelihood is selected.
    """
    n_languages = len(likelihoods)
    uniform = np.ones((n_languages, len(lengths)), np.float32)
    unrestricted, upper_bound = _run_em(likelihoods, lengths, uniform, _FIRST_FIT_STEPS)
    rank = np.argsort(np.argsort(-unrestricted, axis=0, kind="stable"), axis=0)
    penalty = _LANGUAGE_PENALTY + np.log(lengths) / 2
    selected = np.zeros_like(unrestricted)
    best_score = np.full(len(lengths), -np.inf)
    for size in range(1, n_languages + 1):
        # No subset fits better than the full mixture, so most searches stop after one iteration.
        active = upper_bound - size * penalty > best_score
        if not active.any():
            break
        init_weights = np.where(rank < size, unrestricted, 0)[:, active]
        active_likelihoods = likelihoods.compress(np.repeat(active, lengths), axis=1)
        weights, log_lik = _run_em(
            active_likelihoods,
            lengths[active],
            init_weights,
            _REFIT_STEPS if size > 1 else 0,
        )
        score = log_lik - size * penalty[active]
        improved = score > best_score[active]
        improved_idx = np.flatnonzero(active)[improved]
        selected[:, improved_idx], best_score[improved_idx] = (
            weights[:, improved],
            score[improved],
        )
    return selected, unrestricted


def _run_em(
    likelihoods: np.ndarray, lengths: np.ndarray, init_weights: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation; return the mixture weights and their log-likelihoods."""
    doc_offsets = batches.lengths_to_offsets(lengths)[:-1]
    weights = init_weights / init_weights.sum(axis=0)
    for _ in range(steps):
        posterior = np.repeat(weights, lengths, axis=1) * likelihoods
        posterior /= posterior.sum(axis=0)
        weights = np.add.reduceat(posterior, doc_offsets, axis=1)
        weights /= weights.sum(axis=0)
    marginal = (np.repeat(weights, lengths, axis=1) * likelihoods).sum(axis=0)
    return weights, np.add.reduceat(np.log(marginal), doc_offsets, dtype=np.float64)


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    batches.prepare_workers(spark)
    bc_model = spark.sparkContext.broadcast(model)
    # Memory usage scales with words * languages, so use smaller slices for larger models.
    max_bytes = batches.SLICE_BYTES * 4 // max(4, len(model.languages))

    @arrow_udf(_RESULT_SCHEMA)
    def language_mixture(incoming: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with batches.task_memory():
            for texts in incoming:
                chunks = batches.slice_by_bytes(texts, max_bytes)
                yield pa.concat_arrays(
                    [
                        _predict_languages(texts[chunk], bc_model.value)
                        for chunk in chunks
                    ]
                )

    return language_mixture(sanitize_utf8("text"))


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    words = _extract_normalized_words(texts)
    lengths = np.diff(words.offsets)
    labels = pa.array([*model.languages, UNDETERMINED])
    pred_idx = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    mixtures = np.zeros((len(texts), len(model.languages)))
    if model.languages and len(words.codes):
        has_words = lengths > 0
        likelihoods = _word_likelihoods(words.vocabulary, model).take(
            words.codes, axis=1
        )
        selected, unrestricted = infer_mixtures(likelihoods, lengths[has_words])
        mixtures[has_words], pred_idx[has_words] = selected.T, selected.argmax(axis=0)
        score[has_words] = unrestricted[pred_idx[has_words], np.arange(has_words.sum())]
    present = mixtures > 0
    offsets = batches.lengths_to_offsets(present.sum(axis=1)).astype(np.int32)
    mixture = pa.MapArray.from_arrays(
        offsets, labels.take(present.nonzero()[1]), mixtures[present]
    )
    return pa.StructArray.from_arrays(
        [labels.take(pred_idx), pa.array(score.clip(0, 1)), mixture],
        ["lang_pred", "score", "mixture"],
    )


def _word_likelihoods(vocabulary: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return each word's likelihood per language, relative to its most likely language."""
    scores = np.zeros((len(model.languages), len(vocabulary)), np.float32)
    for buckets, ngrams_per_word in _hash_ngrams(vocabulary):
        offsets = batches.lengths_to_offsets(ngrams_per_word)[:-1]
        scores += np.add.reduceat(
            model.log_probabilities.take(buckets, axis=1), offsets, axis=1
        )
    # All n-gram orders cover the same characters, so average their log-likelihoods.
    return np.exp(
        np.maximum((scores - scores.max(axis=0)) / len(_ORDERS), -_WORD_EVIDENCE)
    )


def _count_ngrams(incoming: batches.Batches) -> batches.Batches:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_BUCKETS))
    for batch in batches.split_batches(incoming, "text"):
        for language in batch["lang"].unique().to_pylist():
            words = _extract_normalized_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            for buckets, ngrams_per_word in _hash_ngrams(words.vocabulary):
                totals[language] += np.bincount(
                    buckets, np.repeat(counts, ngrams_per_word), _BUCKETS
                )
    for language, counts in totals.items():
        bucket_ids = np.flatnonzero(counts).astype(np.int32)
        columns = [
            pa.repeat(language, len(bucket_ids)),
            bucket_ids,
            counts[bucket_ids].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "bucket", "uses"])


def _extract_normalized_words(texts: pa.Array) -> batches.TokenizedTexts:
    """Return words with letters, lowercased and space-padded, replacing non-letters with spaces."""
    words = batches.split_words(texts)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL")
    lowercased = pc.utf8_lower(words.vocabulary.filter(has_letter)).cast(pa.string())
    normalized = pc.ascii_trim_whitespace(
        pc.replace_substring_regex(lowercased, r"[^\pL\pM]+", " ")
    )
    vocab_mask = has_letter.to_numpy(zero_copy_only=False)
    token_mask = vocab_mask[words.codes]
    return batches.TokenizedTexts(
        pc.binary_join_element_wise("", normalized, "", " "),
        batches.lengths_to_offsets(vocab_mask)[words.codes[token_mask]],
        batches.lengths_to_offsets(token_mask)[words.offsets],
    )


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the hash buckets in word order and the n-gram count per word.

    An n-gram starts at every byte except a word's last, and is padded if it runs past the word.
    """
    content, offsets = batches.to_bytes(vocabulary)
    is_last = np.zeros(len(content), bool)
    is_last[offsets[1:] - 1] = True
    ngrams = content.astype(np.uint32)
    next_bytes = content
    for order in _ORDERS:
        next_bytes = np.where(is_last, 0, np.roll(next_bytes, -1))
        ngrams = ngrams << 8 | next_bytes
        hashes = (
            ngrams[~is_last] * np.uint32(0x9E3779B1) ^ np.uint32(order)
        ) * np.uint32(0x85EBCA6B)
        yield hashes >> (32 - _BUCKET_BITS), np.diff(offsets) - 1
