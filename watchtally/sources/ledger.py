"""Counts stored as appended deltas, so an update writes only what changed."""

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally.operators.hot_keys import prefilter_by_keys
from watchtally.schemas import parse_schema_fields
from watchtally.session import run_concurrently
from watchtally.sources.files import Folder
from watchtally.sources.partitioned import Partition, PartitionedTable

RUNS_FILE = "runs.json"


class TransactionalCountStore:
    """A set of count tables to which each run's deltas are committed atomically.

    Every appended row is tagged with its run ID, and readers skip uncommitted runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.folder = Folder(spark, root)

    def commit(self, deltas: Mapping["Counts", DataFrame], **notes) -> None:
        """Append ``deltas``, then atomically make them visible and update ``notes`` metadata."""
        state = self._state()
        run_id = state["last"] = state["last"] + 1
        pending_state = state | {"unfinished": [*state["unfinished"], run_id]}
        self.folder.write_text(RUNS_FILE, json.dumps(pending_state))
        tagged = {
            counts: df.withColumn("run", F.lit(run_id)) for counts, df in deltas.items()
        }
        run_concurrently(
            self.folder.spark, (partial(c.table.append, tagged[c]) for c in tagged)
        )
        self.folder.write_text(
            RUNS_FILE, json.dumps(state | {"notes": state["notes"] | notes})
        )

    def notes(self) -> dict:
        return self._state()["notes"]

    def unfinished_runs(self) -> list[int]:
        return self._state()["unfinished"]

    def _state(self) -> dict:
        text = self.folder.read_text(RUNS_FILE)
        return json.loads(text) if text else {"last": 0, "unfinished": [], "notes": {}}


class Counts:
    """A table in a count store, partitioned by the first of ``keys`` and sorted by the second."""

    def __init__(
        self,
        store: TransactionalCountStore,
        name: str,
        keys: str,
        count_cols: Sequence[str],
    ):
        self._ledger = store
        self._keys = list(parse_schema_fields(keys))
        self._counts = list(count_cols)
        schema = ", ".join(
            [keys, *(f"{column} BIGINT" for column in count_cols), "run INT"]
        )
        path = f"{store.folder.path}/{name}"
        partition_col, sort_col, *_ = self._keys
        self.table = PartitionedTable(
            store.folder.spark, path, schema, partition_col, [sort_col]
        )

    def read(
        self,
        partitions: Iterable[Partition] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return the committed counts, optionally prefiltered by ``among`` on the second key.

        The prefilter is approximate, so some non-matching rows may remain.
        """
        self.table.prepare()
        df = self.table.read(partitions)
        df = df.filter(~F.col("run").isin(self._ledger.unfinished_runs()))
        return self.net(
            df if among is None else prefilter_by_keys(df, among, self._keys[1])
        )

    def net(self, added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
        """Sum ``added`` minus ``removed`` per key, dropping keys whose counts are all zero."""
        deltas = added.select(*self._keys, *self._counts)
        if removed is not None:
            deltas = deltas.union(
                removed.select(*self._keys, *(-F.col(c) for c in self._counts))
            )
        totals = deltas.groupBy(*self._keys).agg(
            *(F.sum(c).alias(c) for c in self._counts)
        )
        return totals.filter(" OR ".join(f"{column} != 0" for column in self._counts))

    def fold(self, partitions: Collection[Partition] | None = None) -> None:
        """Compact the deltas in ``partitions`` (all by default) into per-key totals."""
        existing = self.table.partitions()
        to_compact = existing if partitions is None else existing & set(partitions)
        self.table.rewrite(
            self.read(to_compact).withColumn("run", F.lit(0)), to_compact
        )
