"""Quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each text is a bag of passages. Passages are encoded from stylistic features and weighted by gated attention, and
the weighted mean of the encodings is scored. All three stages are trained on document-level labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobscope.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    splitmix64_hash,
)
from jobscope.llm.batches import filter_texts, map_texts
from jobscope.llm.training import (
    Adam,
    TrainingSample,
    Weights,
    sample_labelled_documents,
    random_weights,
    sigmoid,
)
from jobscope.llm.words import CHAR_CLASSES, VISIBLE_CLASSES, TokenizedTexts, hash_spans

PASSAGE_WORDS = 48

_CHARACTER_BITS = 6
_LONG_WORD = 24
_PHRASE_WORDS = 4
_NUM_FEATURES = len(CHAR_CLASSES) ** 2 + (1 << _CHARACTER_BITS) + _LONG_WORD + 4
_ENCODING, _ATTENTION = 32, 16
_STEPS = 600
_TEXTS_PER_STEP = 64
_RATE = 0.01
_DECAY = 0.001


class Passages:
    """Texts split into passages of roughly equal length. A text without words has one empty passage."""

    def __init__(self, texts: Sequence[str]):
        self.words = words = TokenizedTexts(texts, VISIBLE_CLASSES)
        word_counts = np.diff(words.offsets)
        passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
        self.offsets = lengths_to_offsets(passage_counts)
        text_indices = offsets_to_row_indices(self.offsets)
        first_words = (
            words.offsets[text_indices]
            + concat_ranges(0, passage_counts)
            * word_counts[text_indices]
            // passage_counts[text_indices]
        )
        self.word_offsets = np.append(first_words, len(words.starts))

    def features(self) -> np.ndarray:
        """Return a [passage, feature] matrix of character and word-length histograms, repetition rates and length."""
        words = self.words
        num_passages = self.offsets[-1]
        word_counts = np.diff(self.word_offsets)
        char_offsets = np.append(words.starts, len(words.kinds))[self.word_offsets]
        char_offsets[self.offsets] = words.text_starts
        word_to_passage = offsets_to_row_indices(self.word_offsets)
        char_to_passage = offsets_to_row_indices(char_offsets)

        def compute_histograms(
            passage_indices: np.ndarray, values: np.ndarray, bins: int
        ) -> np.ndarray:
            counts = np.bincount(
                passage_indices * bins + values, minlength=num_passages * bins
            ).reshape(num_passages, bins)
            return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

        ngram_starts = np.arange(len(words.hashes))
        ngram_ends = np.minimum(
            ngram_starts + _PHRASE_WORDS, words.offsets[words.owners + 1]
        )
        ngram_hashes = hash_spans(words.hashes, ngram_starts, ngram_ends)
        passage_word_hashes = words.hashes ^ splitmix64_hash(word_to_passage)
        repeat_masks = [
            np.diff(passage_word_hashes, prepend=np.uint64(0)) == 0,
            _is_repeated(passage_word_hashes),
            _is_repeated(ngram_hashes ^ splitmix64_hash(words.owners)),
        ]
        char_buckets = (words.symbols[1:] >> np.uint64(64 - _CHARACTER_BITS)).view(
            np.int64
        )
        columns = [
            compute_histograms(
                char_to_passage,
                words.kinds[:-1] * len(CHAR_CLASSES) + words.kinds[1:],
                len(CHAR_CLASSES) ** 2,
            ),
            compute_histograms(char_to_passage, char_buckets, 1 << _CHARACTER_BITS),
            compute_histograms(
                word_to_passage,
                np.minimum(words.ends - words.starts, _LONG_WORD) - 1,
                _LONG_WORD,
            ),
            *(
                np.bincount(word_to_passage, is_repeat, num_passages)
                / np.maximum(word_counts, 1)
                for is_repeat in repeat_masks
            ),
            word_counts / PASSAGE_WORDS,
        ]
        return np.sqrt(np.column_stack(columns), dtype=np.float32)


def _is_repeated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


class AttentionPooling:
    """Forward pass over bags of passages, computing `attention` per passage and `logits` per bag."""

    def __init__(self, weights: Weights, features: np.ndarray, offsets: np.ndarray):
        self._weights = weights
        self._features = features
        self._owners = offsets_to_row_indices(offsets)
        self._encoded = np.maximum(
            features @ weights["encoder"].T + weights["encoder_bias"], 0
        )
        self._content = np.tanh(self._encoded @ weights["content"].T)
        self._gate = sigmoid(self._encoded @ weights["gate"].T)
        scores = (self._content * self._gate) @ weights["relevance"]
        exp_scores = np.exp(
            scores - np.maximum.reduceat(scores, offsets[:-1])[self._owners]
        )
        self.attention = (
            exp_scores / np.add.reduceat(exp_scores, offsets[:-1])[self._owners]
        )
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, offsets[:-1]
        )
        self.logits = self._pooled @ weights["output"] + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> Weights:
        weights = self._weights
        grad_passage_logits = grad_logits[self._owners] * self.attention
        grad_scores = grad_passage_logits * (
            (self._encoded - self._pooled[self._owners]) @ weights["output"]
        )
        grad_product = np.outer(grad_scores, weights["relevance"])
        grad_content = grad_product * self._gate * (1 - self._content**2)
        grad_gate = grad_product * self._content * self._gate * (1 - self._gate)
        grad_encoded = (
            np.outer(grad_passage_logits, weights["output"])
            + grad_content @ weights["content"]
            + grad_gate @ weights["gate"]
        )
        grad_encoded *= self._encoded > 0
        return {
            "encoder": grad_encoded.T @ self._features,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": grad_content.T @ self._encoded,
            "gate": grad_gate.T @ self._encoded,
            "relevance": grad_scores @ (self._content * self._gate),
            "output": grad_logits @ self._pooled,
            "output_bias": grad_logits.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    def score(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return each text's score and the start and end offsets of its highest-attention passage."""
        passages = Passages(texts)
        pooling = AttentionPooling(self.weights, passages.features(), passages.offsets)
        has_words = np.diff(passages.words.offsets) > 0
        top_passages = np.lexsort(
            (-pooling.attention, offsets_to_row_indices(passages.offsets))
        )[passages.offsets[:-1]][has_words]
        spans = np.zeros((2, len(texts)), np.int64)
        spans[:, has_words] = passages.words.span(
            passages.word_offsets[top_passages],
            passages.word_offsets[top_passages + 1] - 1,
        )
        return [sigmoid(pooling.logits.astype(np.float64)) * has_words, *spans]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 4000,
    max_chars: int = 16_000_000,
) -> QualityModel:
    """Train on `documents` (doc_id, text) and `labels` (doc_id, quality), ignoring labels other than 0 and 1.

    The model is fitted on a sample of at most `max_rows` texts and `max_chars` characters, which is class-balanced
    if both labels have enough examples. Without labels, every text with words scores 0.5.
    """
    valid_labels_df = labels.select(
        "doc_id", col("quality").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    return fit_quality_model(
        sample_labelled_documents(documents, valid_labels_df, max_rows, max_chars)
    )


def fit_quality_model(sample: TrainingSample) -> QualityModel:
    """Minimise the log loss, drawing mini-batches that match the label distribution of the full dataset."""
    rng = np.random.default_rng(0)
    weights = {
        "encoder": random_weights(rng, _ENCODING, _NUM_FEATURES),
        "encoder_bias": np.zeros(_ENCODING, np.float32),
        "content": random_weights(rng, _ATTENTION, _ENCODING),
        "gate": random_weights(rng, _ATTENTION, _ENCODING),
        "relevance": random_weights(rng, _ATTENTION),
        "output": np.zeros(_ENCODING, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }
    if not sample.texts:
        return QualityModel(weights)

    feature_batches = (
        (passages.features(), np.diff(passages.offsets))
        for passages in map(Passages, batched(sample.texts, 100))
    )
    features, passage_counts = map(np.concatenate, zip(*feature_batches))
    offsets = lengths_to_offsets(passage_counts)
    labels = np.array(sample.labels, np.float32)
    sampling_weights = (
        np.array([sample.totals[label] for label in sample.labels])
        / np.bincount(sample.labels)[sample.labels]
    )
    optimizer = Adam(weights, dict.fromkeys(weights, _RATE), _STEPS, _DECAY)
    for batch_indices in rng.choice(
        len(labels),
        (_STEPS, _TEXTS_PER_STEP),
        p=sampling_weights / sampling_weights.sum(),
    ):
        pooling = AttentionPooling(
            weights,
            features[
                concat_ranges(offsets[batch_indices], passage_counts[batch_indices])
            ],
            lengths_to_offsets(passage_counts[batch_indices]),
        )
        optimizer.step(
            pooling.gradients(sigmoid(pooling.logits) - labels[batch_indices])
        )
    return QualityModel(weights)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return (doc_id, score, key_start, key_end) for every row of `documents` (doc_id, text), including duplicates.

    `score` is the probability that quality is 1. [`key_start`, `key_end`) is the code point range of the passage
    with the highest attention, or the first such passage on a tie. Null, empty and blank texts get 0 for all three.
    """
    return map_texts(
        documents, model.score, "score double, key_start long, key_end long"
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep the rows of `documents` whose `score_quality` score is at least `threshold`, with all their columns."""
    return filter_texts(documents, lambda texts: model.score(texts)[0] >= threshold)
