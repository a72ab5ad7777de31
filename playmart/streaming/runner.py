"""Run streaming queries whose checkpoints and output are stored in a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playmart.operators.ranking import max_row_per_key
from playmart.session import session_settings
from playmart.storage import StoragePath, scratch_scope
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import Table

# Applied to each query unless already set on the session.
STREAM_DEFAULTS = {
    # Keep state on disk rather than on the heap, and checkpoint only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge session windows within each partition before the shuffle to reduce skew from very active users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # No result waits for the watermark, so no-data micro-batches would only add overhead.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamRunner:
    """Starts named streaming queries. Each resumes from the checkpoint stored under its name in the warehouse.

    With a trigger ``interval`` such as ``"1 minute"``, queries run until they are stopped. Without one
    they process the available data and terminate, which suits scheduled runs.
    """

    def __init__(self, warehouse: Warehouse, interval: str | None = None) -> None:
        self.warehouse = warehouse
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._queries: list[StreamingQuery] = []

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table exactly once."""
        writer = df.writeStream.format("parquet").option(
            "path", self.warehouse.sink_folder(table)
        )
        self._start(
            table.name,
            writer.partitionBy(table.partition_key) if table.partition_key else writer,
        )

    def for_each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, int], object]
    ) -> None:
        """Pass each micro-batch's new or updated rows to ``handler``. The last batch may be replayed after a restart."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.warehouse.spark):
                handler(batch_df, batch_id)

        self._start(
            name, df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def upsert(
        self, table: Table, df: DataFrame, keys: Sequence[str], keep: str = "true"
    ) -> None:
        """Upsert rows by key into a small table, deleting keys whose latest row fails the SQL condition ``keep``."""
        value_columns = [column for column in table.columns if column not in keys]

        def merge_batch(batch_df: DataFrame, _: int) -> None:
            existing = self.warehouse.read_or_empty(table).withColumn(
                "is_new", lit(False)
            )
            combined = existing.unionByName(batch_df.withColumn("is_new", lit(True)))
            self.replace(
                table,
                max_row_per_key(combined, keys, ["is_new", *value_columns]).filter(
                    keep
                ),
            )

        self.for_each_batch(table.name, df, merge_batch)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table from within a micro-batch, and clean up superseded versions so they do not accumulate."""
        stored = self.warehouse.replace(table, df)
        self.warehouse.free_superseded(table)
        return stored

    def wait(self) -> None:
        """Wait for all started queries to terminate. If one fails, the others are stopped."""
        try:
            while running := [
                query for query in self._queries if not query.awaitTermination(0.01)
            ]:
                running[0].awaitTermination(1)
        finally:
            self.stop()

    def stop(self) -> None:
        while self._queries:
            self._queries.pop().stop()

    def read_state(self, name: str) -> DataFrame | None:
        """Read a query's state store as of its last batch, or return ``None`` if no batch has committed."""
        if not (self._checkpoint(name) / "commits").names():
            return None
        return self.warehouse.spark.read.format("statestore").load(
            self._checkpoint(name).uri
        )

    def _checkpoint(self, name: str) -> StoragePath:
        return self.warehouse.root / "_streams" / name

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        spark = self.warehouse.spark
        defaults = {
            key: value
            for key, value in STREAM_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        }
        with session_settings(spark, defaults):
            query = (
                writer.option("checkpointLocation", self._checkpoint(name).uri)
                .trigger(**self._trigger)
                .start()
            )
        self._queries.append(query)
