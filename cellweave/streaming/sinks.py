"""Streaming query startup and a Parquet sink for micro-batch upserts."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cellweave.bounds import create_local_df
from cellweave.sources.folders import find
from cellweave.sources.tables import write_table
from cellweave.workspace import join_path

STREAM_STATE = "stream_state"

_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamTrigger:
    """Trigger settings: process available files and stop, or run indefinitely at an `interval`."""

    interval: str | None = None
    max_files_per_batch: int | None = None


def start(
    spark: SparkSession, writer: DataStreamWriter, out_dir: str, trigger: StreamTrigger
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint in `out_dir` if there is one.

    Late and duplicate rows can arrive at any time, so state cannot be expired by a watermark. It
    is therefore kept in RocksDB rather than on the heap, unless the session sets its own provider.
    """
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = writer.option(
        "checkpointLocation", join_path(out_dir, STREAM_STATE)
    ).trigger(**trigger_options)
    if spark.conf.get(_STATE_STORE_CONF_KEY, None):
        return writer.start()
    spark.conf.set(_STATE_STORE_CONF_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_CONF_KEY)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, stored as micro-batch deltas.

    Each batch writes only its changed rows to its own directory, so a retry overwrites its own
    output. A full snapshot is written every `snapshot_every` batches, which limits the number
    of deltas a reader has to merge.
    """

    folder: str
    keys: Sequence[str]
    schema: StructType
    snapshot_every: int = 32

    def upsert(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a micro-batch's new and changed rows, and return the rows written."""
        if batch_id and batch_id % self.snapshot_every == 0:
            previous = self._versions(changes.sparkSession, before=batch_id)
            versioned_changes = changes.withColumn("batch", lit(batch_id))
            changes = self._latest(previous.unionByName(versioned_changes))
        return write_table(changes, self.folder, f"batch={batch_id}")

    def add(self, increments: DataFrame, batch_id: int) -> DataFrame:
        """Add a micro-batch's increments to the stored totals and write the totals for all keys."""
        previous = self._latest(
            self._versions(increments.sparkSession, before=batch_id)
        )
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return self.upsert(
            increments.unionByName(previous).groupBy(*self.keys).agg(*sums), batch_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key as of the last committed batch."""
        return self._latest(self._versions(spark))

    def _versions(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        markers = find(spark, self.folder, "batch=*/_SUCCESS")
        batch_ids = [int(re.match(r"batch=(\d+)", marker)[1]) for marker in markers]
        batch_ids = [batch for batch in batch_ids if before is None or batch < before]
        schema = StructType(list(self.schema)).add("batch", "long")
        if not batch_ids:
            return create_local_df(spark, [], schema.toDDL())
        snapshot_id = max(
            (batch for batch in batch_ids if batch % self.snapshot_every == 0),
            default=0,
        )
        paths = [
            join_path(self.folder, f"batch={batch}")
            for batch in batch_ids
            if batch >= snapshot_id
        ]
        return spark.read.schema(schema).option("basePath", self.folder).parquet(*paths)

    def _latest(self, versions: DataFrame) -> DataFrame:
        values = struct(*[name for name in self.schema.names if name not in self.keys])
        latest = versions.groupBy(*self.keys).agg(
            max_by(values, "batch").alias("_values")
        )
        return latest.select(*self.keys, "_values.*")
