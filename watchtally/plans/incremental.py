"""Update the daily aggregates incrementally, so cost scales with batch size rather than history.

Each batch looks up previous versions of its own events only, in raw files sorted by event time.
New and superseded versions become signed deltas to four count tables: per user and day, per movie
and day, per day and cohort age, and each user's first view start. Cohorts are recomputed only for
users in the batch.
"""

from collections.abc import Collection
from contextlib import ExitStack
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally.functions.times import is_in_days
from watchtally.operators import activity
from watchtally.operators.activity import COUNT_EXPRESSIONS, RETENTION_HORIZON
from watchtally.operators.hot_keys import prefilter_by_keys
from watchtally.operators.ranking import most_viewed
from watchtally.operators.time_ranges import TimeRanges
from watchtally.operators.versions import (
    current_events,
    version_changes,
    with_event_date,
)
from watchtally.plans.aggregation import serve_days, build_timestamped_aggregates
from watchtally.schemas import EVENT_KEY, RAW_EVENT, TOP_MOVIES
from watchtally.session import run_concurrently
from watchtally.sources.erasures import ErasureLog
from watchtally.sources.ledger import Counts, TransactionalCountStore
from watchtally.sources.partitioned import PartitionedTable
from watchtally.sources.scratch import materialized
from watchtally.sources.serving import ServingStore
from watchtally.sources.tables import aggregate_tables

USER_BUCKETS = 32
# Number of batches after which the appended deltas are compacted into sums.
BATCHES_PER_FOLD = 32


class IncrementalAggregates:
    """Maintains the three aggregate tables and their raw event history under ``root``.

    Event versions already in ``raw`` do not change any counts, so replaying a batch is idempotent.
    After a failure, retry the interrupted batch, as a streaming query does.
    """

    def __init__(
        self, spark: SparkSession, root: str, serving: ServingStore | None = None
    ):
        self.spark = spark
        self.raw = PartitionedTable(
            spark, f"{root}/raw", RAW_EVENT, "event_date", ["event_time"]
        )
        self.tables = aggregate_tables(spark, f"{root}/aggregates")
        self.serving = serving
        self._ledger = TransactionalCountStore(spark, f"{root}/counts")
        counts = partial(Counts, self._ledger)
        self._users = counts(
            "users", "active_date DATE, user_id STRING", COUNT_EXPRESSIONS
        )
        self._movies = counts(
            "movies", "active_date DATE, movie_id STRING", ["events", "starts"]
        )
        totals_key_schema = "year INT, active_date DATE, day_number INT"
        self._totals = counts(
            "totals", totals_key_schema, ["users", *COUNT_EXPRESSIONS]
        )
        self._cohorts = counts(
            "cohorts", "bucket INT, user_id STRING, cohort_date DATE", ["users"]
        )

    def refresh(self, batch: DataFrame, now: datetime) -> set[date]:
        """Ingest a batch of event versions and return the days that were restated."""
        events = ErasureLog(self.raw).admitted(
            with_event_date(batch).select(*self.raw.columns)
        )
        time_ranges = TimeRanges.of(events, "event_time")
        if not (changed_days := time_ranges.days()):
            return set()
        batch_hash = str(
            events.agg(F.sum(F.xxhash64(*events.columns).cast("decimal(38)"))).first()[
                0
            ]
        )
        if self._ledger.notes().get("batch") != batch_hash:
            self.raw.prepare()
            existing = self.raw.read(changed_days).filter(
                time_ranges.may_hold("event_time")
            )
            changes = version_changes(
                prefilter_by_keys(existing, events, *EVENT_KEY), events
            )
            self._take_in(activity.count_deltas(changes), changed_days, batch_hash)
        if self._ledger.notes()["pending"]:
            self.raw.append(events)
            self._ledger.commit({}, pending=False)
        if self._ledger.notes()["batches"] >= BATCHES_PER_FOLD:
            self._fold()
        return self._publish(changed_days, now)

    def restate(self, changed_days: Collection[date], now: datetime) -> set[date]:
        """Update the aggregates after a direct change to ``raw`` partitions, such as an erasure.

        The count tables are compacted afterwards, which removes an erased user's daily rows.
        """
        events = current_events(self.raw.read(changed_days), "progress_seconds")
        counts = activity.count_deltas(events.withColumn("sign", F.lit(1)))
        user_deltas = self._users.net(
            counts.filter("user_id IS NOT NULL"), self._users.read(changed_days)
        )
        movie_deltas = self._movies.net(
            counts.filter("movie_id != ''"), self._movies.read(changed_days)
        )
        self._take_in(
            user_deltas.unionByName(movie_deltas, allowMissingColumns=True),
            set(changed_days),
            None,
        )
        self._fold()
        return self._publish(changed_days, now)

    def first_starts(self) -> DataFrame:
        """Return each viewer's ``cohort_date``, so a recompute can skip scanning earlier days."""
        self._cohorts.table.existing()
        return self._cohorts.read().select("user_id", "cohort_date")

    def _take_in(
        self, deltas: DataFrame, changed_days: set[date], batch_hash: str | None
    ) -> None:
        """Commit daily user and movie count deltas, along with the resulting cohort changes."""
        metadata = self._ledger.notes()
        if metadata.get("pending"):
            raise RuntimeError(
                "a batch was interrupted; take it in again before anything else"
            )
        with ExitStack() as stack:
            deltas = stack.enter_context(materialized(deltas))
            user_deltas = _with_bucket(deltas.filter("user_id IS NOT NULL"))
            cohorts = self._cohorts.read(
                self._cohorts.table.partitions_of(user_deltas), among=user_deltas
            )
            affected_days, input_days = self._reach(
                user_deltas.join(cohorts, "user_id", "left"), changed_days
            )
            before = activity.user_days_with_first_starts(
                self._users.read(input_days, among=user_deltas), cohorts, input_days
            )
            before = stack.enter_context(materialized(before))
            after = self._users.net(
                before.unionByName(user_deltas.select(*before.columns))
            )
            if batch_hash is None:
                # The previous run may have failed before publishing its affected days.
                affected_days |= _parse_dates(metadata.get("days", []))
            self._ledger.commit(
                {
                    self._users: user_deltas,
                    self._movies: deltas.filter("movie_id != ''"),
                    self._totals: self._totals.net(
                        _day_totals(after), _day_totals(before)
                    ),
                    self._cohorts: self._cohorts.net(
                        _cohort_memberships(after), _cohort_memberships(before)
                    ),
                },
                batch=batch_hash,
                pending=batch_hash is not None,
                days=sorted(map(str, affected_days)),
                batches=metadata.get("batches", 0) + 1,
                unfolded=sorted(
                    {*metadata.get("unfolded", []), *map(str, changed_days)}
                ),
            )

    def _reach(
        self, user_deltas: DataFrame, changed_days: set[date]
    ) -> tuple[set[date], set[date]]:
        """Return the days whose aggregates may change and the activity days needed to update them.

        A user changes cohort only when an earlier view start is added or their first one is
        removed, which also reassigns a week of their activity. Only a removal can move them to an
        arbitrary later cohort.
        """
        may_change_cohort = (
            "starts != 0 AND active_date <= nvl(cohort_date, active_date)"
        )
        in_retention_window = (
            f"datediff(active_date, cohort_date) BETWEEN 0 AND {RETENTION_HORIZON}"
        )
        new_cohorts, old_cohorts, active_cohorts, earliest_removal = (
            user_deltas.selectExpr(
                f"collect_set(active_date) FILTER (WHERE {may_change_cohort})",
                f"collect_set(cohort_date) FILTER (WHERE {may_change_cohort})",
                f"collect_set(cohort_date) FILTER (WHERE {in_retention_window})",
                f"min(cohort_date) FILTER (WHERE {may_change_cohort} AND starts < 0)",
            ).first()
        )
        later_days = {
            day
            for day in self._users.table.partitions()
            if day >= (earliest_removal or date.max)
        }
        affected_days = changed_days | later_days | {*old_cohorts, *active_cohorts}
        return affected_days, changed_days | later_days | activity.retention_days(
            [*new_cohorts, *old_cohorts]
        )

    def _fold(self) -> None:
        days = _parse_dates(self._ledger.notes()["unfolded"])
        daily_compactions = partial(self._users.fold, days), partial(
            self._movies.fold, days
        )
        run_concurrently(
            self.spark, [*daily_compactions, self._totals.fold, self._cohorts.fold]
        )
        self._ledger.commit({}, batches=0, unfolded=[])

    def _publish(self, changed_days: Collection[date], now: datetime) -> set[date]:
        """Write the aggregates for the days affected by the last commit and return those days."""
        affected_days = _parse_dates(self._ledger.notes()["days"])
        input_days = activity.retention_days(affected_days)
        totals = self._totals.read({day.year for day in input_days})
        views = self._movies.read(changed_days).toDF(
            "metric_date", "movie_id", "events", "views"
        )
        aggregates = build_timestamped_aggregates(
            totals.filter(is_in_days("active_date", input_days)),
            most_viewed(views),
            now,
            affected_days,
        )
        partitions = dict.fromkeys(aggregates, affected_days) | {
            TOP_MOVIES: changed_days
        }
        writes = [
            partial(self.tables[s].replace, aggregates[s], partitions[s])
            for s in aggregates
        ]
        run_concurrently(self.spark, writes)
        if self.serving:
            serve_days(self.tables, self.serving, affected_days)
        return affected_days


def _parse_dates(iso_dates: Collection[str]) -> set[date]:
    return set(map(date.fromisoformat, iso_dates))


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.hash("user_id"), F.lit(USER_BUCKETS)))


def _day_totals(user_days: DataFrame) -> DataFrame:
    return activity.day_totals(user_days).withColumn("year", F.year("active_date"))


def _cohort_memberships(user_days: DataFrame) -> DataFrame:
    return _with_bucket(activity.first_starts(user_days)).withColumn("users", F.lit(1))
