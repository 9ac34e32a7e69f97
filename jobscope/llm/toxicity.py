"""Toxicity scoring with a bidirectional GRU over sliding windows of words.

Each word's input concatenates its word embedding with a subword embedding of its character n-grams and affixes, so
inflected and misspelt forms are recognised too. A text's score is the maximum over its windows. Max pooling keeps
a single insult from being diluted in a long text, and lets the network train on document-level labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobscope.llm.arrays import (
    find_sorted_indices,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from jobscope.llm.batches import map_texts
from jobscope.llm.recurrent import GruForwardPass, init_weights
from jobscope.llm.spelling import NUM_BUCKETS, Spellings, extract_subword_features
from jobscope.llm.training import (
    Adam,
    TrainingSample,
    Weights,
    sample_labelled_documents,
    sigmoid,
)
from jobscope.llm.words import TokenizedTexts

WINDOW_WORDS, WINDOW_STRIDE = 32, 24

_NGRAMS, _AFFIXES = (4,), (4, 5, 6, 7)
_WORD_DIMENSIONS = 6
_SPELLING_DIMENSIONS = 4
_HIDDEN = 12
_VOCABULARY_MIN_TEXTS = 2
_WINDOWS_PER_BATCH = 256
_STEPS, _TEXTS_PER_STEP = 500, 32
_NETWORK_RATE = 0.02
_EMBEDDING_RATES = {"words": 2e-4, "spelling": 3e-5}
# For `_toxic_feature_probability`: prior log-odds that a feature is toxic, and its relative rate in clean texts if so.
_PRIOR_LOG_ODDS, _STRAY_SHARE = -6, 0.02


class SlidingWindows:
    """Overlapping windows that cover every word in a batch of texts. A text without words has one empty window."""

    def __init__(self, word_offsets: np.ndarray):
        counts = (
            1
            + np.maximum(np.diff(word_offsets) - WINDOW_WORDS + WINDOW_STRIDE - 1, 0)
            // WINDOW_STRIDE
        )
        self.offsets = lengths_to_offsets(counts)
        self.owners = offsets_to_row_indices(self.offsets)
        self.starts = word_offsets[self.owners] + WINDOW_STRIDE * concat_ranges(
            0, counts
        )
        self.ends = np.minimum(
            self.starts + WINDOW_WORDS, word_offsets[self.owners + 1]
        )

    def read(
        self, window_indices: np.ndarray, weights: Weights, embeddings: np.ndarray
    ) -> GruForwardPass:
        """Run the forward pass over the selected windows, given the input embedding of every word."""
        word_indices, is_word = self.positions(window_indices)
        inputs = (
            embeddings.take(word_indices, axis=0, mode="clip")
            if len(embeddings)
            else np.zeros((*word_indices.shape, embeddings.shape[1]))
        )
        inputs[~is_word] = 0
        return GruForwardPass(weights, inputs.astype(np.float32, copy=False), is_word)

    def positions(self, window_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word indices and a mask that is False for padding, each with shape [position, window]."""
        word_indices = self.starts[window_indices] + np.arange(WINDOW_WORDS)[:, None]
        return word_indices, word_indices < self.ends[window_indices]

    def worst(
        self, weights: Weights, embeddings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and logit of each text's highest-scoring window, taking the first on a tie."""
        batches = np.array_split(
            np.arange(len(self.starts)), 1 + len(self.starts) // _WINDOWS_PER_BATCH
        )
        logits = np.concatenate(
            [self.read(batch, weights, embeddings).logits for batch in batches]
        )
        top_windows = np.lexsort((-logits, self.owners))[self.offsets[:-1]]
        return top_windows, logits[top_windows]


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. `vocabulary` holds sorted word hashes; out-of-vocabulary words share the last embedding."""

    vocabulary: np.ndarray
    weights: Weights

    def vectors(
        self, vocab_indices: np.ndarray, subword_features: Spellings
    ) -> np.ndarray:
        """Concatenate word and subword embeddings to form the network input."""
        return np.hstack(
            [
                self.weights["words"].take(vocab_indices, axis=0),
                subword_features.embed(self.weights["spelling"]),
            ]
        )

    def score(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return each text's score and the start and end offsets of its highest-scoring window."""
        words = TokenizedTexts(texts)
        hashes, word_ids, subword_features = extract_subword_features(
            words, _NGRAMS, _AFFIXES
        )
        windows = SlidingWindows(words.offsets)
        embeddings = self.vectors(
            find_sorted_indices(self.vocabulary, hashes), subword_features
        ).take(word_ids, axis=0)
        top_windows, logits = windows.worst(self.weights, embeddings)
        spans = np.zeros((2, len(texts)), np.int64)
        has_words = np.diff(words.offsets) > 0
        spans[:, has_words] = words.span(
            windows.starts[top_windows[has_words]],
            windows.ends[top_windows[has_words]] - 1,
        )
        return [sigmoid(logits.astype(np.float64)) * has_words, *spans]


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 4000,
    max_chars: int = 6_000_000,
) -> ToxicityModel:
    """Train on `documents` (doc_id, text) and `labels` (doc_id, toxic), ignoring labels other than 0 and 1.

    The model is fitted on a sample of at most `max_rows` texts and `max_chars` characters. The sample is
    class-balanced if both classes have enough rows.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    return fit_toxicity_model(
        sample_labelled_documents(documents, valid_labels, max_rows, max_chars)
    )


def fit_toxicity_model(sample: TrainingSample) -> ToxicityModel:
    """Fit the model by minimising the log loss of each text's highest-scoring window."""
    words = TokenizedTexts(sample.texts)
    hashes, word_ids, subword_features = extract_subword_features(
        words, _NGRAMS, _AFFIXES
    )
    labels = np.array(sample.labels, np.float32)
    lengths = np.diff(words.offsets)
    word_doc_freq = np.zeros((2, len(hashes)))
    subword_doc_freq = np.zeros((2, NUM_BUCKETS))
    for label, (start, end) in zip(sample.labels, pairwise(words.offsets)):
        word_doc_freq[label, word_ids[start:end]] += 1
        subword_doc_freq[label, subword_features.take(word_ids[start:end]).buckets] += 1
    in_vocab = word_doc_freq.sum(axis=0) >= _VOCABULARY_MIN_TEXTS

    rng = np.random.default_rng(0)
    weights = init_weights(rng, _WORD_DIMENSIONS + _SPELLING_DIMENSIONS, _HIDDEN)
    learning_rates = dict.fromkeys(weights, _NETWORK_RATE) | _EMBEDDING_RATES
    weights["words"] = np.zeros((in_vocab.sum() + 1, _WORD_DIMENSIONS), np.float32)
    weights["words"][:-1, 0] = _toxic_feature_probability(*word_doc_freq)[in_vocab]
    weights["spelling"] = np.zeros((_SPELLING_DIMENSIONS, NUM_BUCKETS), np.float32)
    weights["spelling"][0] = _toxic_feature_probability(*subword_doc_freq) / 2
    weights["output_bias"] -= 2
    model = ToxicityModel(hashes[in_vocab], weights)
    if not len(hashes):
        return model

    vocab_indices = find_sorted_indices(model.vocabulary, hashes)
    optimizer = Adam(weights, learning_rates, _STEPS)
    sampling_weights = 1 / np.bincount(sample.labels)[sample.labels]
    for text_indices in rng.choice(
        len(labels),
        (_STEPS, _TEXTS_PER_STEP),
        p=sampling_weights / sampling_weights.sum(),
    ):
        windows = SlidingWindows(lengths_to_offsets(lengths[text_indices]))
        batch_word_ids = word_ids[
            concat_ranges(words.offsets[text_indices], lengths[text_indices])
        ]
        unique_ids, inverse = np.unique(batch_word_ids, return_inverse=True)
        embeddings = model.vectors(
            vocab_indices[unique_ids], subword_features.take(unique_ids)
        ).take(inverse, axis=0)
        top_windows, logits = windows.worst(weights, embeddings)
        gradients, input_grads = windows.read(
            top_windows, weights, embeddings
        ).gradients(sigmoid(logits) - labels[text_indices])

        word_indices, is_word = windows.positions(top_windows)
        window_word_ids = batch_word_ids[word_indices[is_word]]
        word_grads, subword_grads = np.hsplit(input_grads[is_word], [_WORD_DIMENSIONS])
        gradients["words"] = np.zeros_like(weights["words"])
        np.add.at(gradients["words"], vocab_indices[window_word_ids], word_grads)
        gradients["spelling"] = subword_features.take(window_word_ids).table_gradient(
            subword_grads
        )
        optimizer.step(gradients)
    # Training used class-balanced sampling, so adjust the bias to restore the true class prior.
    weights["output_bias"] += np.log(
        (sample.totals.get(1, 0) + 1) / (sample.totals.get(0, 0) + 1)
    )
    return model


def _toxic_feature_probability(
    clean_doc_freq: np.ndarray, toxic_doc_freq: np.ndarray
) -> np.ndarray:
    """Return the posterior probability that each feature is toxic, given its document frequency in each class.

    Initialising one embedding dimension with this helps early training steps select the right windows in long texts.
    """
    base_rate = (toxic_doc_freq.sum() + 1) / (
        toxic_doc_freq.sum() + clean_doc_freq.sum() + 2
    )
    rate_if_toxic = 1 - _STRAY_SHARE * (1 - base_rate)
    return sigmoid(
        _PRIOR_LOG_ODDS
        + toxic_doc_freq * np.log(rate_if_toxic / base_rate)
        + clean_doc_freq * np.log(_STRAY_SHARE)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score, worst_start, worst_end) for every row of `documents` (doc_id, text), duplicates included.

    `score` is the probability that the text's highest-scoring window is toxic. That window, the first on a tie,
    spans the code points [`worst_start`, `worst_end`). A text that is null or has no words gets 0 for all three.
    """
    return map_texts(
        documents,
        model.score,
        "score double, worst_start long, worst_end long",
        chunk_bytes=1 << 20,
    )
