"""Toxicity classification using non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Moderators confirm toxic documents but rarely clean ones, so the classifier trains on confirmed positives and
unlabelled text with a known toxic fraction (the class prior). The negative (clean) risk is estimated as the risk
on unlabelled text minus the prior-weighted risk on positives. An estimate below zero indicates overfitting, in
which case the optimiser takes a gradient ascent step on it.

The full corpus is used as unlabelled data. It is hash-partitioned into shards, one classifier is fitted per shard
against the positives, and their weights are averaged. Exact duplicates count once in the class prior, in term
selection and in the risk, so duplicating a text does not affect any score.

The model is trained on the density of discriminative terms and scores each text by its highest-scoring passage.
This keeps scattered terms from accumulating over a long clean text, and clean text from diluting a toxic passage.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.llm.arrays import (
    HashIndex,
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    unique_per_row,
    to_lists,
)
from rampwise.llm.batches import (
    make_arrow_udf,
    broadcast_object,
    record,
    split_batch,
    sanitized_text,
    with_struct_fields,
)
from rampwise.llm.training import (
    sample_by_hash,
    get_valid_labels,
    load_parameters,
    save_parameters,
    join_texts,
)
from rampwise.llm.words import NOT_ALPHANUMERIC, Words
from rampwise.model.trees import sigmoid
from rampwise.operators.keyed import attach, broadcast_if_small
from rampwise.operators.ordering import first_per_group
from rampwise.storage import materialize, staged

TOXICITY_THRESHOLD = 0.5
STEM_BYTES = (5, 7)
PASSAGE_WORDS = 400
_WEIGHT_STEPS = 1 << 24
_MODEL_TYPE = "toxicity classifier"


@dataclass(frozen=True)
class PuSettings:
    """Hyperparameters for positive sampling, vocabulary selection and optimisation.

    Candidates are the ``max_candidates`` terms with the highest document frequency among positives. To enter the
    vocabulary, a term needs a lift of ``min_lift`` over the corpus and a log-likelihood ratio of ``min_evidence``.
    The top ``min_terms`` are exempt from the log-likelihood threshold.
    """

    max_confirmed: int = 5_000
    texts_per_lane: int = 20_000
    max_candidates: int = 200_000
    min_terms: int = 96
    max_terms: int = 4_096
    min_lift: float = 3.0
    min_evidence: float = 5.0
    l2_penalty: float = 0.003
    learning_rate: float = 0.1
    steps: int = 300


@dataclass(frozen=True)
class _Terms:
    """Hashed lowercase words and stems for a batch of texts. ``word`` holds each term's source word index."""

    hashes: np.ndarray
    word: np.ndarray
    offsets: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Terms":
        words = Words.of(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
        term_mask = (words.ends - words.starts)[:, None] >= (0, *STEM_BYTES)
        hashes = np.column_stack([words.hashes(), *map(words.stems, STEM_BYTES)])
        word_idx = np.flatnonzero(term_mask) // term_mask.shape[1]
        return cls(
            hashes[term_mask],
            word_idx,
            np.searchsorted(word_idx, words.offsets),
            words.counts,
        )

    def occurrences(
        self, vocabulary: HashIndex
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text, word and vocabulary indices of each in-vocabulary term, in text order."""
        match_idx, term_idx = vocabulary.matches(self.hashes)
        return (
            offsets_to_row_indices(np.searchsorted(match_idx, self.offsets)),
            self.word[match_idx],
            term_idx,
        )

    def counted(
        self, vocabulary: HashIndex
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term counts in CSR form: vocabulary indices, counts and row offsets."""
        text_idx, _, term_idx = self.occurrences(vocabulary)
        pairs, counts = np.unique(text_idx << 32 | term_idx, return_counts=True)
        return (
            pairs & 0xFFFFFFFF,
            counts,
            np.searchsorted(pairs >> 32, np.arange(len(self.offsets))),
        )


def _term_density(count: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return occurrences per 200 words, smoothed so that a single term cannot dominate a very short text."""
    return count * 200 / (n_words + 100)


@dataclass(frozen=True)
class TermRows:
    """A sparse document-term matrix of term densities."""

    texts: np.ndarray
    terms: np.ndarray
    densities: np.ndarray
    n_texts: int

    @classmethod
    def of(
        cls,
        term_idx: np.ndarray,
        offsets: np.ndarray,
        n_words: np.ndarray,
        counts: np.ndarray | int = 1,
    ) -> "TermRows":
        """Build the matrix from each text's distinct vocabulary indices and their counts."""
        text_idx = offsets_to_row_indices(offsets)
        return cls(
            text_idx, term_idx, _term_density(counts, n_words[text_idx]), len(n_words)
        )

    def chances(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's predicted probability. ``weights`` holds one weight per term, then the intercept."""
        return sigmoid(
            np.bincount(self.texts, weights[self.terms] * self.densities, self.n_texts)
            + weights[-1]
        )

    def mean_chance(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating every text as negative (clean)."""
        probs = self.chances(weights)
        logit_grads = probs * (1 - probs) / len(probs)
        term_grads = np.bincount(
            self.terms, logit_grads[self.texts] * self.densities, len(weights) - 1
        )
        return probs.mean(), np.append(term_grads, logit_grads.sum())


def fit_weights(
    positives: TermRows,
    unlabelled: TermRows,
    n_terms: int,
    prior: float,
    settings: PuSettings,
) -> np.ndarray:
    """Minimise the nnPU risk with Adam, constraining term weights to be non-negative."""
    weights = np.append(np.zeros(n_terms), np.log(prior / (1 - prior)))
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(1, settings.steps + 1):
        positive_loss, positive_grad = positives.mean_chance(weights)
        unlabelled_loss, unlabelled_grad = unlabelled.mean_chance(weights)
        negative_risk = unlabelled_loss - prior * positive_loss
        negative_grad = unlabelled_grad - prior * positive_grad
        gradient = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        )
        gradient[:-1] += settings.l2_penalty / unlabelled.n_texts * weights[:-1]
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights -= (
            settings.learning_rate
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over hashed terms. ``weights`` holds one weight per term, then the intercept."""

    vocabulary: HashIndex
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file."""
        save_parameters(
            spark, path, _MODEL_TYPE, terms=self.vocabulary.keys, weights=self.weights
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        parameters = load_parameters(spark, path, _MODEL_TYPE)
        return cls(
            HashIndex(np.array(parameters["terms"], np.uint64)),
            np.array(parameters["weights"]),
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximum score over sliding windows of ``PASSAGE_WORDS`` words (fewer for short texts)."""
        terms = _Terms.of(texts)
        text_idx, word_idx, term_idx = terms.occurrences(self.vocabulary)
        # Gaps stop windows from spanning texts. Fixed-point weights keep each sum independent of the other texts.
        positions = word_idx + text_idx * PASSAGE_WORDS
        prefix_sums = lengths_to_offsets(
            np.rint(self.weights[term_idx] * _WEIGHT_STEPS).astype(np.int64)
        )
        max_sums = np.zeros(len(texts), np.int64)
        np.maximum.at(
            max_sums,
            text_idx,
            prefix_sums[np.searchsorted(positions, positions + PASSAGE_WORDS)]
            - prefix_sums[:-1],
        )
        density = _term_density(
            max_sums / _WEIGHT_STEPS, np.minimum(terms.n_words, PASSAGE_WORDS)
        )
        return pa.array(sigmoid(density + self.weights[-1]))


def _dedup_key() -> Column:
    """Return the SHA-256 digest of the full text, so that only exact duplicates share a key."""
    return F.unhex(F.sha2(sanitized_text(), 256))


def _select_dedup_keys(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", _dedup_key().alias("copy_key"))


def _extract_deduplicated_features(
    docs: DataFrame, feature_fn: Callable[[_Terms], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """Return one row per distinct text, with ``copy_key``, ``n_words`` and the columns from ``feature_fn``."""

    def extract_features(texts: pa.Array) -> pa.StructArray:
        terms = _Terms.of(texts)
        return record(n_words=terms.n_words, **feature_fn(terms))

    features_col = make_arrow_udf(extract_features, f"n_words bigint, {schema}")("text")
    features_df = with_struct_fields(
        docs.select("text", _dedup_key().alias("copy_key")), features_col
    ).drop("text")
    return first_per_group(
        features_df, ["copy_key"], features_df.drop("copy_key").columns
    )


def _extract_term_sets(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its unique term hashes in ``terms``."""

    def get_unique_terms(terms: _Terms) -> dict[str, pa.Array]:
        return {
            "terms": to_lists(
                *unique_per_row(terms.hashes.view(np.int64), terms.offsets)
            )
        }

    return _extract_deduplicated_features(docs, get_unique_terms, "terms array<bigint>")


def _extract_term_counts(docs: DataFrame, vocabulary: HashIndex) -> DataFrame:
    """Return one row per distinct text, with vocabulary indices in ``terms`` and their frequencies in ``counts``."""

    def count_terms(terms: _Terms) -> dict[str, pa.Array]:
        term_idx, counts, offsets = terms.counted(vocabulary)
        return {
            "terms": to_lists(term_idx, offsets),
            "counts": to_lists(counts, offsets),
        }

    return _extract_deduplicated_features(
        docs, count_terms, "terms array<bigint>, counts array<bigint>"
    )


def _with_dedup_weights(docs: DataFrame, dedup_keys: DataFrame) -> DataFrame:
    """Weight each ``text`` by ``share`` = 1 / occurrences, so sums give distinct counts without shuffling texts."""
    duplicate_counts = materialize(
        dedup_keys.groupBy("copy_key").count().filter("count > 1")
    )
    joined_df = attach(
        docs.withColumn("copy_key", _dedup_key()),
        broadcast_if_small(duplicate_counts),
        ["copy_key"],
    )
    return joined_df.select("text", (1 / F.coalesce("count", F.lit(1))).alias("share"))


def _compute_corpus_stats(
    docs: DataFrame, candidates: np.ndarray
) -> tuple[np.ndarray, int, int]:
    """Return candidate document frequencies, the text count and the word count, all weighted by ``share``."""
    broadcast_index = broadcast_object(docs.sparkSession, HashIndex(candidates))
    n_counters = len(candidates) + 2

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters)
        for rows in (chunk for batch in batches for chunk in split_batch(batch)):
            terms = _Terms.of(rows["text"])
            dedup_weights = rows["share"].to_numpy()
            term_idx, _, offsets = terms.counted(broadcast_index.value)
            counts += np.bincount(
                term_idx, dedup_weights[offsets_to_row_indices(offsets)], n_counters
            )
            counts[-2:] += dedup_weights.sum(), (dedup_weights * terms.n_words).sum()
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select("text", "share").mapInArrow(
        count_partition, "place bigint, count double"
    )
    totals = (
        partial_counts.groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.rint(
        np.bincount(totals["place"].to_numpy(), totals["count"].to_numpy(), n_counters)
    )
    return counts[:-2], int(counts[-2]), int(counts[-1])


def _select_discriminative_terms(
    positives: DataFrame, docs: DataFrame, prior: float, settings: PuSettings
) -> tuple[np.ndarray, int]:
    """Return the hashes of terms overrepresented in positives relative to the corpus, and the corpus size."""
    top_terms = (
        positives.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .filter("count > 1")
    )
    top_terms = (
        top_terms.orderBy(F.desc("count"), "term")
        .limit(settings.max_candidates)
        .toArrow()
    )
    candidates = top_terms["term"].to_numpy().view(np.uint64)
    observed = top_terms["count"].to_numpy()
    if not len(candidates):
        return candidates, 0
    corpus_freqs, n_texts, n_words = _compute_corpus_stats(docs, candidates)
    n_positives, n_positive_words = positives.agg(
        F.count("*"), F.sum("n_words")
    ).first()
    # A term occurs in the corpus at least as often as in its toxic subset. This lower bound also caps the lift.
    expected = np.maximum(
        corpus_freqs * max(n_positive_words / n_words, n_positives / n_texts),
        prior * observed,
    )
    high_lift_idx = np.flatnonzero(
        observed > expected * min(settings.min_lift, prior**-0.5)
    )
    log_likelihood_ratio = (observed * (np.log(observed / expected) - 1) + expected)[
        high_lift_idx
    ]
    n_terms = np.clip(
        (log_likelihood_ratio >= settings.min_evidence).sum(),
        settings.min_terms,
        settings.max_terms,
    )
    return (
        candidates[
            high_lift_idx[np.argsort(-log_likelihood_ratio, kind="stable")[:n_terms]]
        ],
        n_texts,
    )


def _to_term_matrix(table: pa.Table) -> TermRows:
    table = table.sort_by("copy_key")
    (term_idx, offsets), (counts, _) = (
        from_lists(table[name].combine_chunks()) for name in ("terms", "counts")
    )
    return TermRows.of(term_idx, offsets, table["n_words"].to_numpy(), counts)


def _train(
    docs: DataFrame,
    dedup_keys: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    settings: PuSettings,
) -> ToxicityModel:
    # Deduplicate before sampling so that one heavily duplicated text cannot dominate the sample.
    canonical_ids = (
        dedup_keys.join(positive_ids, "doc_id", "semi")
        .groupBy("copy_key")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    examples = materialize(
        join_texts(
            sample_by_hash(
                canonical_ids.select("doc_id").distinct(), settings.max_confirmed
            ),
            docs,
        )
    )
    corpus = docs.select(sanitized_text().alias("text"))
    hashes, n_texts = _select_discriminative_terms(
        materialize(_extract_term_sets(examples)),
        _with_dedup_weights(corpus, dedup_keys),
        prior,
        settings,
    )
    vocabulary = HashIndex(hashes)
    n_terms = len(hashes)
    if not n_terms:
        return ToxicityModel(vocabulary, np.log([prior / (1 - prior)]))
    positives = _to_term_matrix(_extract_term_counts(examples, vocabulary).toArrow())

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = fit_weights(
            positives, _to_term_matrix(shard), n_terms, prior, settings
        )
        return pa.table({"place": np.arange(n_terms + 1), "weight": weights})

    n_shards = math.ceil(n_texts / settings.texts_per_lane)
    shards = _extract_term_counts(corpus, vocabulary).groupBy(
        F.pmod(F.xxhash64("copy_key"), n_shards)
    )
    shard_weights = shards.applyInArrow(fit_shard, "place bigint, weight double")
    mean_weights = (
        shard_weights.groupBy("place")
        .agg(F.avg("weight").alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return ToxicityModel(vocabulary, mean_weights["weight"].to_numpy())


def train_toxicity(
    docs: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    settings: PuSettings = PuSettings(),
) -> ToxicityModel:
    """Train with the ``doc_id`` values in ``positive_ids`` as positives and all of ``docs`` as unlabelled data.

    ``prior`` is the fraction of distinct texts in ``docs`` that are toxic. If the positives share no
    discriminative terms, every text's score equals the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("the class prior must lie between 0 and 1")
    with staged(docs.sparkSession, _select_dedup_keys(docs)) as dedup_keys:
        return _train(docs, dedup_keys, positive_ids, prior, settings)


def train_from_labels(
    docs: DataFrame, labels: DataFrame, settings: PuSettings = PuSettings()
) -> ToxicityModel:
    """Train from a labelled random sample with ``doc_id`` and ``toxic``. Negative labels only inform the prior.

    Duplicate texts count once, as toxic if any is labelled toxic. Labels with no matching document are ignored.
    """
    valid_labels = get_valid_labels(labels, "toxic")
    with staged(docs.sparkSession, _select_dedup_keys(docs)) as dedup_keys:
        text_labels = (
            dedup_keys.join(valid_labels, "doc_id")
            .groupBy("copy_key")
            .agg(F.max("label").alias("label"))
        )
        n_toxic, n_total = text_labels.agg(
            F.count_if(F.col("label") == 1), F.count("*")
        ).first()
        return _train(
            docs,
            dedup_keys,
            valid_labels.filter("label = 1"),
            (n_toxic + 0.1) / (n_total + 1),
            settings,
        )


def _score_column(model: ToxicityModel) -> Column:
    return make_arrow_udf(model.scores, "double")(sanitized_text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column in [0, 1] without a shuffle. Null or empty texts get the model's minimum score."""
    return docs.withColumn("score", _score_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, with all columns unchanged."""
    return docs.filter(_score_column(model) < threshold)
