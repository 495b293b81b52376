"""Document quality scoring with a conditional random field (CRF) over lines.

Features describe the composition of each line and of its previous and next lines. They use no word lists,
so they are language-independent. The CRF labels lines as good or bad, and a document's score is the
length-weighted mean probability that its lines are good.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rampwise.llm.arrays import (
    from_binary,
    from_lists,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    to_lists,
)
from rampwise.llm.batches import (
    make_arrow_udf,
    record,
    sanitized_text,
    with_struct_fields,
)
from rampwise.llm.crf import ChainCrf, fit_crf
from rampwise.llm.training import sample_by_hash, get_valid_labels, join_texts
from rampwise.llm.words import WHITE_SPACE, Words, rolling_hashes
from rampwise.storage import staged

QUALITY_THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 6_000
MAX_TRAINING_LINES = 60_000
L2_PENALTY = 0.01

_SENTENCE_ENDS = b".?\"')"
# Byte classes used for ratio features. Unlisted bytes count as symbols; non-ASCII bytes count as letters.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    WHITE_SPACE,
    b".,;:?'\"()-",
    b"/@+_=",
)
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if code in members),
        len(_BYTE_CLASSES),
    )
    for code in range(256)
)
_NUM_RATIO_FEATURES = len(_BYTE_CLASSES) + 1 + 7
_NUM_FEATURES = 3 * _NUM_RATIO_FEATURES + 5
# The prior penalises symbols and consecutive repeated words; training labels can override it.
_SUSPICIOUS_SHARES = [len(_BYTE_CLASSES), len(_BYTE_CLASSES) + 1]
_SUSPICION = -8.0


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


@dataclass(frozen=True)
class Lines:
    """The non-blank lines in a batch of texts, with zero-based line numbers within each text."""

    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split texts on line feeds and extract features for each line."""
        split = pc.split_pattern(texts.fill_null(""), "\n")
        line_counts = split.value_lengths().to_numpy()
        trimmed = pc.ascii_trim_whitespace(split.flatten())
        non_blank = pc.binary_length(trimmed).to_numpy() > 0
        lines = trimmed.filter(non_blank)
        offsets = lengths_to_offsets(
            row_sums(non_blank, lengths_to_offsets(line_counts))
        )
        lengths = pc.utf8_length(lines).to_numpy()
        return cls(
            concat_ranges(0, line_counts)[non_blank],
            lengths,
            _extract_line_features(lines, offsets_to_row_indices(offsets)),
            offsets,
        )


def _extract_line_features(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    data, offsets = from_binary(lines)
    sizes = np.diff(offsets)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8)
    byte_ratios = [
        row_sums(byte_classes == class_id, offsets, np.int32) / sizes
        for class_id in range(len(_BYTE_CLASSES) + 1)
    ]

    words = Words.of(lines, WHITE_SPACE)
    hashes = words.hashes()
    line_indices = offsets_to_row_indices(words.offsets)
    word_lengths = words.ends - words.starts
    line_word_keys = hashes + mix64(line_indices.view(np.uint64))
    text_word_keys = np.pad(
        hashes + mix64(text_indices[line_indices].view(np.uint64)), (2, 0)
    )
    is_symbol = np.frombuffer(
        words.data.translate(_BYTE_CLASS_LOOKUP), np.uint8
    ) == len(_BYTE_CLASSES)
    word_flags = (
        np.diff(line_word_keys, prepend=np.uint64(0)) == 0,
        _duplicate_mask(line_word_keys),
        _duplicate_mask(rolling_hashes(text_word_keys, 3)),
        word_lengths <= 3,
        word_lengths > 20,
        is_symbol[words.starts],
        is_symbol[words.ends - 1],
    )
    ratios = np.column_stack(
        byte_ratios
        + [row_sums(flag, words.offsets) / words.counts for flag in word_flags]
    )
    # The same ratio is stronger evidence in a long line than in a short one.
    weight = np.log1p(words.counts) / 4
    ends_sentence = np.isin(data[offsets[1:] - 1], list(_SENTENCE_ENDS))
    extra_features = [
        np.ones(len(sizes)),
        weight,
        np.log1p(sizes) / 6,
        ends_sentence,
        byte_classes[offsets[:-1]] == 1,
    ]
    return np.column_stack(
        [ratios, np.sqrt(ratios), ratios * weight[:, None], *extra_features]
    ).astype(np.float32)


def _shift_line_values(
    values: np.ndarray, offsets: np.ndarray, step: int
) -> np.ndarray:
    """Return the previous (-1) or next (1) line's values for each line, with zeros at text boundaries."""
    shifted = np.roll(values, -step, axis=0)
    non_empty = np.diff(offsets) > 0
    shifted[offsets[:-1][non_empty] if step < 0 else offsets[1:][non_empty] - 1] = 0
    return shifted


def _predict_line_probabilities(model: ChainCrf, lines: Lines) -> np.ndarray:
    current_scores, previous_scores, next_scores = (
        model.weights.reshape(3, -1) @ lines.features.T
    )
    emissions = (
        current_scores
        + _shift_line_values(previous_scores, lines.offsets, -1)
        + _shift_line_values(next_scores, lines.offsets, 1)
    )
    return model.marginals(emissions, lines.offsets)


def fit_line_crf(
    features: np.ndarray, offsets: np.ndarray, is_good: np.ndarray
) -> ChainCrf:
    """Fit the CRF, using each document's label for all of its lines.

    These sequences have no label changes, so every other pair of documents is concatenated into one sequence.
    This lets the model learn that transitions between good and bad passages occur, and how to recognise them.
    """
    labels = is_good[offsets_to_row_indices(offsets)].astype(np.int64)
    chain_offsets = np.append(np.delete(offsets[:-1], np.s_[1::4]), offsets[-1])
    context = np.hstack(
        [
            features,
            *(_shift_line_values(features, chain_offsets, step) for step in (-1, 1)),
        ],
        dtype=float,
    )
    prior_weights = np.zeros(context.shape[1])
    prior_weights[_SUSPICIOUS_SHARES] = _SUSPICION
    return fit_crf(context, labels, chain_offsets, prior_weights, L2_PENALTY)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> ChainCrf:
    """Train the quality model on documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Training uses a sample of at most ``max_documents`` whole documents, with at most ``max_lines`` lines in total.
    If there are no labelled lines, ordinary prose scores about 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.ListArray:
        lines = Lines.of(texts)
        return to_lists(lines.features.ravel(), lines.offsets * _NUM_FEATURES)

    sample = join_texts(
        sample_by_hash(get_valid_labels(labels, "quality"), max_documents), docs
    )
    features_df = sample.select(
        "doc_id",
        "label",
        make_arrow_udf(extract_features, "array<float>")("text").alias("features"),
    )
    with staged(
        docs.sparkSession,
        features_df.withColumn("lines", F.size("features") / _NUM_FEATURES),
    ) as staged_df:
        # This unpartitioned window is bounded by the sample size.
        cumulative_lines = F.sum("lines").over(
            Window.orderBy(F.xxhash64("doc_id"), "doc_id")
        )
        selected_ids = sample_by_hash(
            staged_df.filter(F.col("lines") <= max_lines).select("doc_id", "lines"),
            max_documents,
        )
        selected_ids = selected_ids.select(
            "doc_id", cumulative_lines.alias("so_far")
        ).filter(F.col("so_far") <= max_lines)
        training_data = (
            staged_df.filter("lines > 0")
            .join(F.broadcast(selected_ids), "doc_id")
            .toArrow()
            .sort_by("so_far")
        )
    features, offsets = from_lists(training_data["features"].combine_chunks())
    return fit_line_crf(
        features.reshape(-1, _NUM_FEATURES),
        offsets // _NUM_FEATURES,
        training_data["label"].to_numpy(),
    )


def _quality_struct(model: ChainCrf) -> Column:
    def score_batch(texts: pa.Array) -> pa.StructArray:
        lines = Lines.of(texts)
        good_probs = _predict_line_probabilities(model, lines)
        total_lengths = np.maximum(row_sums(lines.lengths, lines.offsets), 1)
        bad_lines = lines.numbers[good_probs < 0.5].astype(np.int32)
        return record(
            score=np.clip(
                row_sums(good_probs * lines.lengths, lines.offsets, float)
                / total_lengths,
                0,
                1,
            ),
            n_lines=np.diff(lines.offsets),
            bad_lines=to_lists(
                bad_lines, lengths_to_offsets(row_sums(good_probs < 0.5, lines.offsets))
            ),
        )

    return make_arrow_udf(
        score_batch, "score double, n_lines bigint, bad_lines array<int>"
    )(sanitized_text())


def score_quality(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_lines`` and ``bad_lines`` (zero-based line numbers) without a shuffle.

    Blank lines are included in the numbering but are not counted or scored. Null or blank text scores 0.
    """
    return with_struct_fields(docs, _quality_struct(model))


def drop_low_quality(
    docs: DataFrame, model: ChainCrf, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``min_score``, with all columns unchanged."""
    return docs.filter(_quality_struct(model)["score"] >= min_score)
