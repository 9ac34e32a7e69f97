"""What answers are made from: the lookups over all jobs, as they stand at one moment."""

import uuid
from collections import defaultdict
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from jobscope.analytics import lookups, views
from jobscope.answering import tools
from jobscope.functions.states import is_failure
from jobscope.operators.joins import lookup_join
from jobscope.sources import Sources
from jobscope.storage import save_step

# Up to this many job ids are given to a scan as a filter, so that it can skip files.
_MAX_FILTER_IDS = 1000


def _once(build: Callable[["Facts"], DataFrame]) -> property:
    """A property that is built on first use, by one thread, while any others wait for it."""

    def get(facts: "Facts") -> DataFrame:
        with facts._locks[build.__name__]:
            if build.__name__ not in facts._built:
                facts._built[build.__name__] = build(facts)
            return facts._built[build.__name__]

    return property(get)


class Facts:
    """The lookups as plans over the source tables. Each of them scans its tables anew."""

    def __init__(self, sources: Sources):
        self.sources = sources
        self._built: dict[str, DataFrame] = {}
        self._locks = defaultdict(Lock)

    def for_batch(self) -> "Facts":
        """The same facts, arranged so that all lookups of one batch share their scans."""
        return _BatchFacts(
            self.sources,
            save_step(views.get_latest_edits_and_tombstones(self.sources.jobs)),
        )

    def for_calls(self, calls: DataFrame) -> "Facts":
        """Facts that suffice for these (tool, job_id, n) calls."""
        return self

    @_once
    def directory(self) -> DataFrame:
        return self._keep(views.build_name_index(self._jobs))

    @_once
    def creators(self) -> DataFrame:
        return self._keep(lookups.job_creator(self._jobs))

    @_once
    def statuses(self) -> DataFrame:
        return self._keep(lookups.job_status(self._newest_periods))

    @_once
    def failures(self) -> DataFrame:
        return self._keep(
            lookups.build_failure_log(
                self.sources.timeline.filter(is_failure()), self._jobs
            )
        )

    @_once
    def last_finished(self) -> DataFrame:
        return self._keep(lookups.last_finished(self._newest_periods))

    @_once
    def tasks(self) -> DataFrame:
        return self._keep(lookups.job_task_list(self.sources.tasks))

    @_once
    def schedules(self) -> DataFrame:
        return self._keep(lookups.job_schedule(self._jobs))

    @_once
    def edges(self) -> DataFrame:
        return self._keep(lookups.build_lineage_edges(self.sources.lineage))

    def history(self, asked: DataFrame) -> DataFrame:
        """The last n runs for each (job_id, n)."""
        return _get_run_history(self._periods, asked)

    @property
    def _jobs(self) -> DataFrame:
        return self.sources.jobs

    @property
    def _periods(self) -> DataFrame:
        return self.sources.timeline

    @property
    def _newest_periods(self) -> DataFrame:
        return self._periods

    def _keep(self, lookup: DataFrame) -> DataFrame:
        return lookup


class _BatchFacts(Facts):
    """Facts from the saved newest `versions` of the jobs, and from the newest periods of those that `calls` name."""

    def __init__(
        self, sources: Sources, versions: DataFrame, calls: DataFrame | None = None
    ):
        super().__init__(sources)
        self._versions, self._calls = versions, calls

    def for_batch(self) -> Facts:
        return self

    def for_calls(self, calls: DataFrame) -> Facts:
        return _BatchFacts(self.sources, self._versions, calls)

    @property
    def _jobs(self) -> DataFrame:
        return self._versions

    @_once
    def _periods(self) -> DataFrame:
        if self._calls is None:
            return self.sources.timeline
        about_runs = self._calls.filter(
            col("tool").isin(tools.STATUS, tools.SLA, tools.HISTORY)
        )
        wanted = _with_max_n(
            self.sources.timeline, about_runs.withColumn("n", greatest("n", lit(1)))
        )
        return save_step(
            views.get_latest_periods(wanted, col("greatest_n")).drop("greatest_n")
        )


class MaterializedFacts(Facts):
    """The lookups computed once and saved, for answering batch after batch without rescanning the sources.

    Only a request for a history of more than `history_length` runs goes back to the timeline. `edition` tells
    these facts from those of any other moment.
    """

    def __init__(self, sources: Sources, history_length: int = 100):
        super().__init__(sources)
        self.edition = uuid.uuid4().hex
        self._history_length = history_length

    def for_batch(self) -> Facts:
        return self

    def history(self, asked: DataFrame) -> DataFrame:
        is_long = col("n") > self._history_length
        stored = super().history(asked.filter(~is_long))
        job_ids = [
            row.job_id
            for row in asked.filter(is_long).select("job_id").take(_MAX_FILTER_IDS + 1)
        ]
        if not job_ids:
            return stored
        timeline = self.sources.timeline
        if len(job_ids) <= _MAX_FILTER_IDS:
            timeline = timeline.filter(col("job_id").isin(job_ids))
        return stored.union(_get_run_history(timeline, asked.filter(is_long)))

    @_once
    def _jobs(self) -> DataFrame:
        return self._keep(views.get_latest_edits_and_tombstones(self.sources.jobs))

    @_once
    def _periods(self) -> DataFrame:
        return self._keep(
            views.get_latest_periods(
                self.sources.timeline, max(self._history_length, 1)
            )
        )

    @property
    def _newest_periods(self) -> DataFrame:
        return self._periods.filter("recency = 1")

    def _keep(self, lookup: DataFrame) -> DataFrame:
        return save_step(lookup)


def _get_run_history(timeline: DataFrame, asked: DataFrame) -> DataFrame:
    """A job's runs are ranked once, as far as its greatest n."""
    ranked = lookups.job_run_history(_with_max_n(timeline, asked), col("greatest_n"))
    return lookup_join(ranked, asked, ["job_id"], "inner").filter("run_rank <= n")


def _with_max_n(timeline: DataFrame, asked: DataFrame) -> DataFrame:
    return lookup_join(
        timeline,
        asked.groupBy("job_id").agg(F.max("n").alias("greatest_n")),
        ["job_id"],
        "inner",
    )
