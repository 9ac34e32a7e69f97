"""Deduplicated storage for complete replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from jobscope.answering import calls, tools
from jobscope.answering.answers import Answers
from jobscope.operators.joins import lookup_join
from jobscope.storage import KeyedTable, materialize


class ReplyStore:
    """Store replies in two tables. `pieces` holds the chunks of each distinct reply, keyed by the lowest request_id
    that received it, and `index` maps each request to that `stored_under` key. Errors have no reply. Saving again
    overwrites existing rows.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.index = KeyedTable(spark, f"{base_path}/index", ["request_id"])
        self.pieces = KeyedTable(
            spark, f"{base_path}/pieces", ["stored_under", "piece_no"]
        )

    def save(self, answers: Answers) -> None:
        """Deduplicate and upsert replies. Lists are compared by call, not content, as their headers encode the call."""
        is_list = (col("status") == tools.OK) & col("call.tool").isin(*tools.LIST_TOOLS)
        columns = (
            "request_id",
            "status",
            "call.hours",
            "answer",
            when(is_list, col("call")).alias("call"),
        )
        answered = materialize(answers.answered.select(*columns))
        replies = answered.filter("answer IS NOT NULL").groupBy("answer", "call")
        replies = materialize(replies.agg(F.min("request_id").alias("stored_under")))
        items = lookup_join(
            answers.lists.filter("piece_no > 0"),
            replies.filter("call IS NOT NULL"),
            ["call"],
            "inner",
        )
        first_chunks = replies.select("stored_under", lit(0), "answer")
        chunks = items.select("stored_under", "piece_no", "piece").union(first_chunks)
        self.pieces.replace_groups(chunks, ["stored_under"])
        self.index.upsert(
            lookup_join(answered, replies, ["answer", "call"]).drop("answer", "call")
        )

    def contents(self) -> DataFrame:
        """Return the first reply chunk for every request, and all chunks for each canonical (`stored_under`) request."""
        index = self.index.read()
        canonical_requests = index.filter("request_id = stored_under")
        remaining_chunks = lookup_join(
            self.pieces.read().filter("piece_no > 0"),
            canonical_requests,
            ["stored_under"],
            "inner",
        )
        chunks = remaining_chunks.unionByName(
            self._with_first_piece(index).withColumn("piece_no", lit(0))
        )
        return chunks.select(
            "request_id", "piece_no", "status", "hours", "stored_under", "piece"
        )

    def replies(self, requests: DataFrame) -> DataFrame:
        """Return the complete reply to each request as sorted (request_id, piece_no, piece) rows."""
        first_chunks = self._with_first_piece(
            self.index.read(matching=requests.select("request_id"))
        )
        chunks = calls.append_remaining_chunks(
            first_chunks, self.pieces.read(), "stored_under"
        )
        return chunks.select("request_id", "piece_no", "piece").orderBy(
            "request_id", "piece_no"
        )

    def _with_first_piece(self, index: DataFrame) -> DataFrame:
        return lookup_join(
            index,
            self.pieces.read().filter("piece_no = 0").drop("piece_no"),
            ["stored_under"],
        )
