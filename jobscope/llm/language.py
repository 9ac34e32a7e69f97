"""Language identification for code-switched text using a linear-chain conditional random field (CRF).

Each word's emission scores come from its affixes, character n-grams and lexicon memberships. Learned transition
weights score staying in a language versus switching, and the forward-backward algorithm computes each word's
marginal probabilities given the whole text (Lafferty, McCallum and Pereira, 2001).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobscope.llm.arrays import (
    find_sorted_indices,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_struct_lists,
)
from jobscope.llm.batches import map_texts
from jobscope.llm.spelling import NUM_BUCKETS, Spellings, extract_subword_features
from jobscope.llm.training import (
    Adam,
    TrainingSample,
    Weights,
    sample_labelled_documents,
)
from jobscope.llm.words import LETTER_CLASSES, MARK, TokenizedTexts

UNDETERMINED = "und"

_NGRAMS, _AFFIXES = (2, 3), (3, 4)
_LEXICON_MIN_TEXTS = 3
_STEPS = 240
_SEQUENCES_PER_STEP = 48
_FRAGMENTS_PER_SEQUENCE = 3
_MAX_FRAGMENT_WORDS = 30
_LEARNING_RATES = {"spelling": 0.004, "lexicon": 0.02, "transition": 0.05}

_OUTPUT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    `lexicon` holds sorted word hashes. `memberships` has one row per hash, plus a final row for
    out-of-vocabulary words.
    """

    languages: list[str]
    lexicon: np.ndarray
    memberships: np.ndarray
    weights: Weights

    def emissions(
        self, subword_features: Spellings, memberships: np.ndarray
    ) -> np.ndarray:
        """Return context-independent emission scores with shape [word, language]."""
        return (
            subword_features.embed(self.weights["spelling"])
            + memberships @ self.weights["lexicon"]
        )

    def label(self, texts: Sequence[str]) -> list[pa.Array]:
        """Predict the `lang_pred`, `score` and `spans` columns of `identify_languages` for `texts`."""
        words = TokenizedTexts(texts, LETTER_CLASSES)
        vocab_hashes, word_ids, subword_features = extract_subword_features(
            words, _NGRAMS, _AFFIXES
        )
        emissions = self.emissions(
            subword_features,
            self.memberships[find_sorted_indices(self.lexicon, vocab_hashes)],
        ).take(word_ids, axis=0)
        marginals = ForwardBackward(
            emissions, words.offsets, self.weights["transition"]
        ).marginals()

        expected_counts = np.stack(
            [np.bincount(words.owners, column, len(texts)) for column in marginals.T],
            axis=1,
        )
        proportions = expected_counts / np.maximum(
            expected_counts.sum(axis=1, keepdims=True), 1e-9
        )
        has_letter = np.logical_or.reduceat(
            np.isin(words.kinds, [*{*LETTER_CLASSES} - {MARK}]), words.text_starts[:-1]
        )
        is_identifiable = has_letter & (self.languages != [UNDETERMINED])

        word_labels = marginals.argmax(axis=1)
        run_keys = words.owners * len(self.languages) + word_labels
        first_words, last_words = (
            np.flatnonzero((key_diff != 0) & is_identifiable[words.owners])
            for key_diff in (
                np.diff(run_keys, prepend=-1),
                np.diff(run_keys, append=-1),
            )
        )
        start, end = words.span(first_words, last_words)
        label_names = pa.array([*self.languages, UNDETERMINED])
        return [
            label_names.take(
                np.where(
                    is_identifiable, proportions.argmax(axis=1), len(self.languages)
                )
            ),
            pa.array(proportions.max(axis=1) * is_identifiable),
            to_struct_lists(
                np.searchsorted(first_words, words.offsets),
                start=start,
                end=end,
                lang=label_names.take(word_labels[first_words]),
            ),
        ]


class ForwardBackward:
    """Batched forward-backward algorithm over sequences whose [word, label] `emissions` are concatenated."""

    def __init__(
        self, emissions: np.ndarray, offsets: np.ndarray, transition: np.ndarray
    ):
        self._steps = np.exp(transition - transition.max())
        self._ones = np.ones_like(self._steps)
        self._own = np.exp(
            np.maximum(emissions - np.maximum.reduce([*emissions.T])[:, None], -30)
        )

        # Pack sequences longest first, so those active at each position are a prefix of those at the previous one.
        lengths = np.diff(offsets)
        sequence_ids = offsets_to_row_indices(offsets)
        length_ranks = np.argsort(np.argsort(-lengths))[sequence_ids]
        positions = concat_ranges(0, lengths)
        step_offsets = lengths_to_offsets(np.bincount(positions))
        self._from_left = self._sweep(
            step_offsets[positions] + length_ranks, step_offsets, self._steps
        )
        self._from_right = self._sweep(
            step_offsets[lengths[sequence_ids] - 1 - positions] + length_ranks,
            step_offsets,
            self._steps.T.copy(),
        )

    def _sweep(
        self,
        packed_indices: np.ndarray,
        step_offsets: np.ndarray,
        transition_potentials: np.ndarray,
    ) -> np.ndarray:
        """Compute each word's incoming message in one direction, advancing all sequences one position at a time."""
        order = np.empty_like(packed_indices)
        order[packed_indices] = np.arange(len(packed_indices))
        emission_potentials = self._own.take(order, axis=0)
        messages = np.ones_like(emission_potentials)
        for (previous_start, _), (start, end) in pairwise(
            pairwise(step_offsets.tolist())
        ):
            previous = slice(previous_start, previous_start + end - start)
            belief = messages[previous] * emission_potentials[previous]
            np.dot(
                belief / belief.dot(self._ones),
                transition_potentials,
                out=messages[start:end],
            )
        return messages.take(packed_indices, axis=0)

    def marginals(self) -> np.ndarray:
        """Return the [word, label] marginal probabilities, conditioned on each word's full sequence."""
        beliefs = self._from_left * self._own * self._from_right
        return beliefs / (beliefs @ self._ones)

    def expected_transitions(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the expected [label, next label] transition counts from the given words to their successors."""
        forward = (self._from_left * self._own)[word_indices]
        backward = (self._own * self._from_right)[word_indices + 1]
        return self._steps * (
            (forward / ((forward @ self._steps * backward) @ self._ones)).T @ backward
        )


def train_language_model(
    documents: DataFrame, *, max_rows: int = 2000, max_chars: int = 2_000_000
) -> LanguageModel:
    """Train a model on `documents` (doc_id, text, lang), ignoring rows with a null `lang`.

    The model is fitted on a sample of at most `max_rows` texts and `max_chars` characters, balanced across
    languages. If there are no labelled words, the model predicts `und` for every text.
    """
    labels_df = documents.select("doc_id", col("lang").cast("string").alias("label"))
    return fit_language_model(
        sample_labelled_documents(documents, labels_df, max_rows, max_chars)
    )


def fit_language_model(sample: TrainingSample) -> LanguageModel:
    """Fit the CRF by maximising the likelihood of the word labels.

    Each text has a single label, so fragments are spliced together to synthesise language switches.
    """
    words = TokenizedTexts(sample.texts, LETTER_CLASSES)
    texts_by_language: dict[str, list[int]] = {}
    for text_index in np.flatnonzero(np.diff(words.offsets)):
        texts_by_language.setdefault(sample.labels[text_index], []).append(text_index)
    languages = sorted(texts_by_language) or [UNDETERMINED]
    one_hot_labels = np.array(
        [[label == language for language in languages] for label in sample.labels],
        np.float32,
    )
    one_hot_labels = one_hot_labels.reshape(len(sample.texts), len(languages))

    vocab_hashes, word_ids, subword_features = extract_subword_features(
        words, _NGRAMS, _AFFIXES
    )
    text_index, vocab_index = np.divmod(
        np.unique(words.owners * len(vocab_hashes) + word_ids),
        max(len(vocab_hashes), 1),
    )
    doc_frequencies = np.stack(
        [
            np.bincount(vocab_index, column[text_index], len(vocab_hashes) + 1)
            for column in one_hot_labels.T
        ],
        axis=1,
    )
    memberships = (doc_frequencies >= _LEXICON_MIN_TEXTS).astype(np.float32)
    lexicon_indices = np.flatnonzero(memberships.any(axis=1))
    weight_dims = {
        "spelling": NUM_BUCKETS,
        "lexicon": len(languages),
        "transition": len(languages),
    }
    weights = {
        name: np.zeros((len(languages), dim), np.float32)
        for name, dim in weight_dims.items()
    }
    model = LanguageModel(
        languages,
        vocab_hashes[lexicon_indices],
        memberships[[*lexicon_indices, -1]],
        weights,
    )
    if len(languages) == 1:
        return model

    rng = np.random.default_rng(0)
    optimizer = Adam(weights, _LEARNING_RATES, _STEPS)
    for _ in range(_STEPS):
        batch_indices, offsets = _splice_fragments(
            words, [texts_by_language[language] for language in languages], rng
        )
        targets = one_hot_labels[words.owners[batch_indices]]
        batch_features = subword_features.take(word_ids[batch_indices])
        batch_memberships = memberships[word_ids[batch_indices]]
        forward_backward = ForwardBackward(
            model.emissions(batch_features, batch_memberships),
            offsets,
            weights["transition"],
        )
        error = forward_backward.marginals() - targets
        non_final_indices = np.delete(np.arange(len(batch_indices)), offsets[1:] - 1)
        optimizer.step(
            {
                "spelling": batch_features.table_gradient(error),
                "lexicon": batch_memberships.T @ error,
                "transition": forward_backward.expected_transitions(non_final_indices)
                - targets[non_final_indices].T @ targets[non_final_indices + 1],
            }
        )
    return model


def _splice_fragments(
    words: TokenizedTexts, texts_by_language: list[list[int]], rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Build training sequences from random fragments in random languages, returning word indices and offsets."""
    language_ids = rng.integers(
        len(texts_by_language), size=_SEQUENCES_PER_STEP * _FRAGMENTS_PER_SEQUENCE
    )
    text_indices = np.array(
        [
            (candidates := texts_by_language[language_id])[
                rng.integers(len(candidates))
            ]
            for language_id in language_ids
        ]
    )
    text_lengths = np.diff(words.offsets)[text_indices]
    fragment_lengths = np.minimum(
        rng.integers(1, _MAX_FRAGMENT_WORDS, len(text_indices), endpoint=True),
        text_lengths,
    )
    fragment_starts = words.offsets[text_indices] + rng.integers(
        0, text_lengths - fragment_lengths, endpoint=True
    )
    return (
        concat_ranges(fragment_starts, fragment_lengths),
        lengths_to_offsets(fragment_lengths)[::_FRAGMENTS_PER_SEQUENCE],
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score, spans) for every row of `documents` (doc_id, text), including duplicates.

    `lang_pred` is the language with the highest expected proportion of the text's words, with ties broken
    alphabetically, and `score` is that proportion. `spans` lists runs of consecutive words with the same most likely
    language, as end-exclusive code point offsets. Null texts and texts without letters get `und`, score 0 and no spans.
    """
    return map_texts(documents, model.label, _OUTPUT_SCHEMA, chunk_bytes=1 << 21)
