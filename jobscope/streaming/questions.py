"""Streaming jobs that answer and sessionize incoming questions."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, isnotnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from jobscope.answering import calls, reports, tools
from jobscope.answering.answers import AnswerStore, answers_from, as_requests
from jobscope.answering.facts import MaterializedFacts
from jobscope.answering.requests import prepare_requests, get_thread_state
from jobscope.functions.text import thread_or_default
from jobscope.functions.times import HOUR, floor_time, utc_now
from jobscope.operators.joins import lookup_join
from jobscope.session import run_concurrently
from jobscope.sources import Sources
from jobscope.storage import KeyedTable, materialize
from jobscope.streaming.job import StreamingJob, UpsertingJob


class AnswerStream(StreamingJob):
    """Answer questions arriving in request_id order, matching the batch job regardless of micro-batch boundaries.

    Each thread's current job is kept in a state table that never expires. A batch reads the snapshot that
    precedes it, so a replay after a crash gives the same answers. `clock` supplies each batch's current time.
    Facts are rebuilt from the metadata tables once `refresh_every` has elapsed, rather than for every batch.
    Between refreshes each list reply is built and stored once, or once per clock value for failed-job lists.
    """

    inputs = ("questions",)

    def __init__(
        self,
        sources: Sources,
        folder: str,
        clock: Callable[[], datetime] = utc_now,
        refresh_every: timedelta = HOUR,
    ):
        super().__init__(sources.spark, folder)
        sources.check_metadata()
        self.store = AnswerStore(sources.spark, folder)
        self._memory = KeyedTable(
            sources.spark, f"{folder}/thread_memory", ["thread_id"]
        )
        self._clock = clock
        self._refresh_every = refresh_every
        self._facts = MaterializedFacts(sources)
        self._refreshed_at = clock()

    def read(self) -> DataFrame:
        return self.store.read().rows

    def _writer(self, questions_df: DataFrame) -> DataStreamWriter:
        return questions_df.writeStream.foreachBatch(self._answer)

    def _answer(self, batch_df: DataFrame, batch_id: int) -> None:
        now = self._clock()
        if now - self._refreshed_at >= self._refresh_every:
            self._facts, self._refreshed_at = (
                MaterializedFacts(self._facts.sources.reopened()),
                now,
            )
        threads_df = batch_df.select(thread_or_default().alias("thread_id"))
        state_df = (
            self._memory.read(before=batch_id, matching=threads_df)
            if self._memory.exists(before=batch_id)
            else None
        )
        requests_df = calls.with_call(
            prepare_requests(as_requests(batch_df), self._facts.directory, state_df)
        )

        as_of_time = when(col("call.tool") == tools.FAILED_JOBS, now.isoformat())
        cache_version = concat_ws(" ", lit(self._facts.edition), as_of_time)
        cached_df = self.store.headings(requests_df, cache_version, before=batch_id)
        uncached_df = (
            requests_df
            if cached_df is None
            else lookup_join(requests_df, cached_df, ["call"], "anti")
        )
        answers = answers_from(
            requests_df,
            calls.build_reply_chunks(
                uncached_df, reports.get_report_builders(now), self._facts
            ),
            cached_df,
        )
        run_concurrently(
            self.spark,
            lambda: self.store.save(answers, batch_id, cache_version),
            lambda: self._memory.upsert(get_thread_state(requests_df), batch_id),
        )


class ThreadSessions(UpsertingJob):
    """Sessionize each thread's questions, starting a new session after more than `gap` of inactivity.

    Each micro-batch is pre-aggregated to one row per thread and time bucket of length `gap`, which bounds
    skew from the shared default thread to one row per bucket. These rows are merged with the thread's stored
    sessions, so a late-arriving question can extend a session or merge two.
    """

    inputs = ("questions",)
    keys = ("thread_id", "first_asked_at")
    _output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self._gap = gap

    def _changes(self, questions_df: DataFrame) -> DataFrame:
        return questions_df.filter(isnotnull("asked_at")).select(
            thread_or_default().alias("thread_id"),
            col("asked_at").alias("first_asked_at"),
            col("asked_at").alias("last_asked_at"),
            lit(1).alias("question_count"),
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        spans_df = _merge_spans(
            batch_df.withColumn("group", floor_time(col("first_asked_at"), self._gap))
        )
        if self.table.exists(before=batch_id):
            spans_df = spans_df.unionByName(
                self.table.read(before=batch_id, matching=batch_df.select("thread_id"))
            )
        thread_window = Window.partitionBy("thread_id").orderBy("first_asked_at")
        previous_end = F.max("last_asked_at").over(
            thread_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = spans_df.withColumn(
            "follows_pause", col("first_asked_at") > previous_end + self._gap
        )
        sessions_df = _merge_spans(
            flagged_df.withColumn(
                "group", count_if("follows_pause").over(thread_window)
            )
        )
        self.table.replace_groups(materialize(sessions_df), ["thread_id"], batch_id)


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge time spans into one per thread and `group`."""
    merged_df = spans_df.groupBy("thread_id", "group").agg(
        F.min("first_asked_at").alias("first_asked_at"),
        F.max("last_asked_at").alias("last_asked_at"),
        F.sum("question_count").alias("question_count"),
    )
    return merged_df.drop("group")
