"""Route questions to lookup tools with a text classifier trained on labelled questions."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    zip_with,
)

from jobscope.answering.tagging import QUOTED_PATTERN
from jobscope.functions.times import timestamp_literal
from jobscope.operators.partitioning import repartition_evenly
from jobscope.storage import files, save_step

NO_TOOL = "none"

_HASH_BUCKETS = 1 << 14


def train_router(examples: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression to (question, tool) rows, regularised to tolerate label noise."""
    stages = [
        StringIndexer(
            inputCol="tool", outputCol="label", stringOrderType="alphabetAsc"
        ),
        LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=20
        ),
    ]
    return Pipeline(stages=stages).fit(_with_features(examples))


def route_questions(model: PipelineModel, questions: DataFrame) -> DataFrame:
    """Return (request_id, predicted_tool, confidence) for every question."""
    indexer, classifier = model.stages
    # Recent questions are concentrated in a few input files, so repartition first to parallelise scoring.
    return classifier.transform(
        _with_features(repartition_evenly(questions, "request_id"))
    ).select(
        "request_id",
        get(lit(indexer.labels), col("prediction").cast("int")).alias("predicted_tool"),
        F.round(array_max(vector_to_array("probability")), 4).alias("confidence"),
    )


def train_and_route(
    questions: DataFrame, labels: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on questions asked before `cutoff`, save the model, and route the rest with the reloaded model.

    Each run saves its model to a new versioned directory under `model_path`, so earlier versions stay usable.
    """
    is_before_cutoff = coalesce(col("asked_at") < timestamp_literal(cutoff), lit(False))
    train_df = save_step(
        labels.join(questions.filter(is_before_cutoff), "request_id").select(
            "question", "tool"
        )
    )
    test_df = questions.filter(~is_before_cutoff)
    if train_df.isEmpty():
        return test_df.select(
            "request_id",
            lit(NO_TOOL).alias("predicted_tool"),
            lit(0.0).alias("confidence"),
        )
    existing_paths = files.glob(questions.sparkSession, f"{model_path}/version-[0-9]*")
    version = 1 + max(
        (int(path.rpartition("-")[2]) for path in existing_paths), default=0
    )
    train_router(train_df).save(version_path := f"{model_path}/version-{version:05d}")
    return route_questions(PipelineModel.load(version_path), test_df)


def _with_features(questions: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram features, masking quoted names and numbers as they do not predict the tool."""
    text = lower(coalesce("question", lit("")))
    masked = regexp_replace(
        regexp_replace(text, QUOTED_PATTERN, " _name "), r"\d+", "0"
    )
    words = col("words")
    bigrams = zip_with(
        array_prepend(words, "^"),
        words,
        lambda first, second: concat_ws(" ", first, second),
    )
    terms = questions.withColumn(
        "words", regexp_extract_all(masked, lit(r"([\p{L}\d_]+)"))
    ).withColumn("terms", concat(words, bigrams))
    hashed = HashingTF(
        inputCol="terms", outputCol="present", numFeatures=_HASH_BUCKETS, binary=True
    ).transform(terms)
    return Normalizer(inputCol="present", outputCol="features").transform(hashed)
