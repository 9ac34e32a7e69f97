"""Helpers for building small test corpora. All texts, insults and credentials in this directory are synthetic."""

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "pu", "ha", "we", "ki"],
    "bb": ["sch", "ung", "ei", "ch", "ber", "ö", "tz", "en"],
    "cc": ["за", "ли", "мо", "ры", "ще", "ну", "ка", "ев"],
}

# Output and intermediate column names that may also appear in an input DataFrame.
CONFLICTING_COLUMNS = "score spans start end length shard slot block text_key class_id seeds version item_id findings own".split()


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int, language: str = "aa") -> str:
    return " ".join(words(rng, count, language))


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns whose names conflict with those the operators use."""
    df = make_df(
        spark,
        "doc_id long, text string",
        enumerate(texts) if ids is None else zip(ids, texts),
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build null, empty and blank texts (ids 0-2), symbols (3), a very long word (4), a duplicate (5) and a null id."""
    texts = [
        None,
        "",
        " \n\t",
        "12 + 3 = 🙂",
        "ka" * 100_000,
        "kalo mina",
        "kalo mina",
        "puha weki",
    ]
    return make_documents_df(spark, texts, [0, 1, 2, 3, 4, 5, 5, None])


def collect_by_doc_id(df: DataFrame) -> dict[int | None, Row]:
    return {row.doc_id: row for row in df.collect()}


def assert_gradient_matches_numeric(
    loss_fn, params: np.ndarray, gradient: np.ndarray
) -> None:
    """Check `gradient` against a central finite difference of `loss_fn()`, perturbing `params` in a random direction."""
    step = 1e-6 * np.random.default_rng(0).normal(size=params.shape)
    params += step
    loss_plus = loss_fn()
    params -= 2 * step
    loss_minus = loss_fn()
    params += step
    np.testing.assert_allclose(
        (loss_plus - loss_minus) / 2, (gradient * step).sum(), rtol=1e-4
    )
