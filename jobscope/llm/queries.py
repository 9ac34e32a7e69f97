"""Corpus operators configured with their production parameters, each a function of (spark, data_dir).

The data directory contains `<table>.parquet` for documents, labels, benchmark and embeddings. Each classifier holds
out one fold of the documents, selected by a checksum of the id, so its accuracy can be computed from its own output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from jobscope.llm.batches import text_or_empty
from jobscope.llm.decontamination import flag_contaminated
from jobscope.llm.language import identify_languages, train_language_model
from jobscope.llm.near_duplicates import cluster_near_duplicates
from jobscope.llm.packing import bucket_chunks, chunk_documents
from jobscope.llm.quality import QualityModel, score_quality, train_quality_model
from jobscope.llm.secret_scan import RULES, scan_secrets
from jobscope.llm.sharding import assign_shards, build_uniform_tree, shard_column
from jobscope.llm.top_k import quantize, top_k_inner_product
from jobscope.llm.toxicity import score_toxicity, train_toxicity_model

# Scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.3

SHARDS, ROW_OVERHEAD_BYTES = 40, 16
NEIGHBOURS = 20
QUERY_EVERY = 20
QUANTIZATION_SCALE = 64
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1

# Brute-force DuckDB equivalent of `find_nearest_vectors`.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False)
    ).alias("held_out")


def _with_prediction(scores_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", held_out, "score", predicted, *scores_df.columns[2:]
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and of each word span within it."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions_df = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions_df.select("doc_id", held_out, "lang_pred", "score", "spans")


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the span of its most toxic passage."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _with_prediction(score_toxicity(documents, model), held_out)


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and the span of its highest-attention passage."""
    scores_df = score_quality(
        read_table(spark, data_dir, "documents"), build_quality_model(spark, data_dir)
    )
    return _with_prediction(scores_df, _in_fold(0, 5))


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, by inner product after quantization."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings.select(
        "vec_id", quantize("embedding", QUANTIZATION_SCALE).alias("vector")
    )
    return top_k_inner_product(
        vectors_df.filter(col("vec_id") % QUERY_EVERY == 0), vectors_df, NEIGHBOURS
    )


def build_document_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Chunk `documents` and add a checksum of each chunk's token ids. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = chunk_documents(documents, tokenizer_path, END_OF_DOCUMENT)
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def build_packing_manifest(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk to a training sequence, with a checksum in place of its token ids."""
    return bucket_chunks(
        build_document_chunks(
            read_table(spark, data_dir, "documents"), tokenizer_dir
        ).drop("ids")
    )


def build_contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a passage from the benchmark."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def build_secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, along with the spans of all its secrets."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    plaintext_findings = F.filter("findings", lambda finding: finding["layers"] == "")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(plaintext_findings, lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, RULES),
        sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        (size("findings") - size(plaintext_findings)).cast("long").alias("n_encoded"),
    )


def build_shard_manifest(
    spark: SparkSession, data_dir: str, *, shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot, and the shard it would map to if one more shard were added."""
    assigned_df = assign_shards(
        read_table(spark, data_dir, "documents"),
        build_uniform_tree(shards),
        size=octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES,
        text_crc32=crc32(text_or_empty()),
        grown_shard=shard_column("doc_id", build_uniform_tree(shards + 1)),
    )
    return assigned_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def find_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))
