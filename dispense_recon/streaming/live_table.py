"""Base class for live tables: reads the feeds, runs the streaming query and replays history."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial, reduce
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dispense_recon.functions.times import timestamp_ntz_literal
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.session import run_concurrently
from dispense_recon.sources.schemas import SOURCE_TABLES, to_ddl
from dispense_recon.sources.store import TableLayout
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import Folder, new_scratch_path
from dispense_recon.streaming.cells import Sharding

log = logging.getLogger(__name__)

Batch = Mapping[str, DataFrame]


class LiveTable(ABC):
    """A stored table updated incrementally from Parquet files arriving in `<inbox>/<feed>/`.

    The table is written to the output folder, with its journals and the streaming checkpoint under
    `state/`. These must stay in sync: a new checkpoint requires a new output folder.

    Args:
        tables: Source of the static (non-streamed) tables, such as the roster.
    """

    feeds: ClassVar[tuple[str, ...]]
    layout: ClassVar[TableLayout]
    # Columns used only to partition the stored table.
    storage_columns: ClassVar[tuple[str, ...]] = ()

    def __init__(
        self,
        tables: SourceTables,
        output: str,
        rules: Rules = DEFAULT_RULES,
        sharding: Sharding = Sharding(),
    ) -> None:
        if rules.cancel_horizon_hours is None:
            raise ValueError(
                "a live table needs a horizon, or any batch could change every day"
            )
        self.spark = tables.spark
        self.tables = tables
        self.rules = rules
        self.sharding = sharding
        self.output = output
        self.table = self.layout.at(self.spark, output)
        self.state_folder = f"{output}/state/{self.layout.name}"

    @abstractmethod
    def apply(self, batch: Batch, batch_id: int) -> None:
        """Process the new rows of each feed. Must be idempotent if the latest batch is retried."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read().drop(*self.storage_columns)

    def start(
        self,
        inbox: str,
        every: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        Args:
            every: Trigger interval, such as `"15 minutes"`. If omitted, the query processes the
                files currently available and then stops.
            max_files_per_batch: Maximum number of files per feed in each micro-batch.
        """
        self._fix_sharding()
        streams = (
            self._read_feed(inbox, feed, max_files_per_batch) for feed in self.feeds
        )
        combined_stream = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), streams
        )
        return (
            combined_stream.writeStream.foreachBatch(self._apply_arrivals)
            .option("checkpointLocation", f"{self.state_folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def replay(self, inbox: str, num_loads: int = 3) -> DataFrame:
        """Backfill a new table from the source's history and return it.

        The history is written to a new inbox in `num_loads` loads of similar size, in `received_ts`
        order. A stream started later on the same inbox resumes where the replay ended.
        """
        for load_index, load_filter in enumerate(self._cut_history(num_loads)):
            # Replaying into an inbox that is already in use would double-count its log rows.
            mode = "append" if load_index else "errorifexists"
            write_tasks = (
                partial(
                    self.tables[feed].where(load_filter).write.parquet,
                    f"{inbox}/{feed}",
                    mode,
                )
                for feed in self.feeds
            )
            run_concurrently(self.spark, *write_tasks)
            self.start(inbox).awaitTermination()
        return self.read()

    @classmethod
    def replayed(cls, spark: SparkSession, source: str) -> DataFrame:
        """Replay a source's full history into a scratch folder and return the resulting table."""
        output = new_scratch_path(spark, cls.layout.name)
        return cls(SourceTables(spark, source), output).replay(f"{output}/inbox")

    def _fix_sharding(self) -> None:
        """Persist the sharding config, or raise if the table was created with a different one."""
        config = ",".join(
            f"{name}={value}" for name, value in vars(self.sharding).items()
        )
        if (
            stored := Folder(self.spark, self.state_folder).note_once(
                "sharding", config
            )
        ) != config:
            raise ValueError(
                f"{self.table.path} was begun with {stored}, which cannot be changed"
            )

    def _read_feed(self, inbox: str, feed: str, max_files: int | None) -> DataFrame:
        # By default Spark ignores files that are more than a week older than the newest file.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        stream = reader.schema(to_ddl(SOURCE_TABLES[feed])).parquet(f"{inbox}/{feed}")
        return stream.withColumn("feed", F.lit(feed))

    def _apply_arrivals(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = {
            feed: batch_df.where(f"feed = '{feed}'").selectExpr(*SOURCE_TABLES[feed])
            for feed in self.feeds
        }
        # Cache the micro-batch, or every action on it would re-read the files of all feeds.
        batch_df.persist()
        try:
            self.apply(batch, batch_id)
        finally:
            batch_df.unpersist()
        log.info("applied batch %d to %s", batch_id, self.table.path)

    def _cut_history(self, num_loads: int) -> list[Column]:
        """Return `received_ts` range filters in time order. Every row matches exactly one."""
        received = F.col("received_ts")
        times = reduce(
            DataFrame.union, (self.tables[feed].select(received) for feed in self.feeds)
        )
        quantiles = [i / num_loads for i in range(1, num_loads + 1)]
        cutoffs = (
            times.agg(F.percentile_approx(received, quantiles, 100)).first()[0] or []
        )
        cumulative = [
            F.lit(False),
            *(received <= timestamp_ntz_literal(ts) for ts in cutoffs[:-1]),
            F.lit(True),
        ]
        return [current & ~previous for previous, current in pairwise(cumulative)]
