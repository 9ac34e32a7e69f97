"""Test the on-disk size of a long reply repeated across many requests, using synthetic text."""

from pyspark.sql.functions import col, expr, when

from jobscope.answering import calls
from tests.estate import period
from tests.support import make_df, rows, settings


def test_repeated_chunks_compress_when_reply_exceeds_parquet_dictionary_size(
    spark, tmp_path
):
    replies = make_df(
        spark,
        "request_id long, call string, piece string",
        [(n, "list", "heading") for n in range(300)],
    )
    chunk_numbers = make_df(
        spark, "call string, piece_no long", [("list", n) for n in range(1, 1001)]
    )
    chunks = chunk_numbers.selectExpr("*", "sha2(string(piece_no), 512) AS piece")
    folder = tmp_path / "replies"
    calls.append_remaining_chunks(replies, chunks).write.option(
        "parquet.dictionary.page.size", 100_000
    ).parquet(str(folder))

    written_df = spark.read.parquet(str(folder))
    expected = when(col("piece_no") == 0, "heading").otherwise(
        expr("sha2(string(piece_no), 512)")
    )
    assert (
        written_df.count()
        == written_df.filter(col("piece") == expected).distinct().count()
        == 300 * 1001
    )
    assert (
        sum(path.stat().st_size for path in folder.glob("*.parquet")) < 5 * 300 * 1001
    )


def test_repeated_chunks_compress_when_reply_exceeds_dictionaries_of_all_shuffle_partitions(
    spark, tmp_path
):
    replies = make_df(
        spark,
        "request_id long, call string, piece string",
        [(n, "list", "heading") for n in range(256)],
    )
    text_expr = "concat(repeat('failed ', 70), id)"
    chunks = spark.range(1, 6001).selectExpr(
        "'list' AS call", "id AS piece_no", f"{text_expr} AS piece"
    )
    folder = tmp_path / "replies"
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        calls.append_remaining_chunks(replies, chunks).write.parquet(str(folder))

    written_df = spark.read.parquet(str(folder)).withColumnRenamed("piece_no", "id")
    valid_df = written_df.filter(f"piece = if(id = 0, 'heading', {text_expr})").select(
        "request_id", "id"
    )
    assert written_df.count() == valid_df.distinct().count() == 256 * 6001
    assert (
        sum(path.stat().st_size for path in folder.glob("*.parquet")) < 0.5 * 256 * 6001
    )
