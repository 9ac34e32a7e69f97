"""Pipeline that transforms raw documents into packed training sequences.

Each stage is a function of (spark, documents, data directory). Its output is checkpointed as Parquet in the shared
checkpoint directory and read back as the next stage's input, so losing an executor never recomputes an earlier stage.
All stages except the last preserve their input columns. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from jobscope.llm.decontamination import drop_contaminated
from jobscope.llm.near_duplicates import drop_near_duplicates
from jobscope.llm.packing import bucket_chunks
from jobscope.llm.quality import filter_by_quality
from jobscope.llm.queries import (
    DECISION_THRESHOLD,
    build_document_chunks,
    build_quality_model,
    read_table,
)
from jobscope.llm.secret_scan import redact_secrets
from jobscope.storage import save_step


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    return filter_by_quality(
        docs, build_quality_model(spark, sf_dir), DECISION_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated rows, exact duplicates and near-duplicates, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` if present. No rows are dropped, and null text stays null."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Convert each row to token id sequences with power-of-two lengths. Null text is treated as empty."""
    return bucket_chunks(build_document_chunks(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the training sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir))
    return docs
