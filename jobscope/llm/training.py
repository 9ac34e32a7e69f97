"""Shared classifier training utilities: bounded stratified sampling of labelled texts, and an Adam optimizer."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, length, xxhash64

from jobscope.llm.batches import text_or_empty

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingSample:
    """Untruncated texts with their labels. `totals` holds the row count per label in the source table."""

    texts: list[str]
    labels: list
    totals: dict


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_chars: int
) -> TrainingSample:
    """Collect a stratified sample of at most `max_rows` `documents` (doc_id, text) that have `labels` (doc_id, label).

    Each label gets roughly the same number of rows, where available, and an equal share of `max_chars`; a label
    over budget has its longest texts dropped. Sampling is hash-based, so it is independent of row order and
    partitioning. Null ids and labels are dropped, null texts are treated as empty, and rows are deduplicated.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    label_counts = (
        valid_labels.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(max_rows)
        .toArrow()
    )
    if not label_counts.num_rows:
        return TrainingSample([], [], {})
    # Scaling a uniform hash by the label's row count approximates each row's rank within its label without a sort.
    approx_rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("count")
    sampled_labels = (
        valid_labels.join(
            broadcast(labels.sparkSession.createDataFrame(label_counts)), "label"
        )
        .select(approx_rank.alias("rank"), "doc_id", "label")
        .filter(col("rank") <= max_rows)
        .orderBy("rank", "doc_id", "label")
        .limit(max_rows)
    )
    length_window = Window.partitionBy("label").orderBy(
        length("text"), "doc_id", "text"
    )
    rows = (
        documents.select("doc_id", text_or_empty())
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
        .withColumn("chars", F.sum(length("text")).over(length_window))
        .filter(col("chars") <= max_chars // label_counts.num_rows)
        .select("rank", "label", "text")
        .collect()
    )
    rows.sort()
    return TrainingSample(
        [row.text for row in rows],
        [row.label for row in rows],
        dict(zip(*label_counts.to_pydict().values())),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return LeCun normal initial weights, which preserve input variance. The last axis is the fan-in."""
    return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)


class Adam:
    """Adam with decoupled `weight_decay`. Updates `weights` in place; learning rates decay to zero over `num_steps`.

    The second moment is tracked per array rather than per weight, so rare features get smaller updates than
    frequent ones. Otherwise sparse text features overfit the training texts.
    """

    def __init__(
        self,
        weights: Weights,
        learning_rates: dict[str, float],
        num_steps: int,
        weight_decay: float = 0.0,
    ):
        self._weights = weights
        self._rates = learning_rates
        self._steps = num_steps
        self._decay = weight_decay
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = dict.fromkeys(weights, 0.0)
        self._taken = 0

    def step(self, gradients: Weights) -> None:
        lr_scale = 1 - self._taken / self._steps
        self._taken += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (
                float(np.square(gradient).mean()) - self._squares[name]
            )
            grad_rms = math.sqrt(self._squares[name] / (1 - 0.99**self._taken)) + 1e-12
            step_size = self._rates[name] * lr_scale / (1 - 0.9**self._taken) / grad_rms
            self._weights[name] *= 1 - self._decay * lr_scale
            self._weights[name] -= step_size * self._means[name]
