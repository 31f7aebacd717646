"""Exactly-once streaming sink that writes micro-batches to a warehouse."""

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from spikeyard.runtime import configured
from spikeyard.sources.files import Folder
from spikeyard.sources.warehouse import Change, Snapshot, Warehouse, empty_dataframe
from spikeyard.streaming.feeds import read_table_stream

# With state timeouts, Spark would otherwise run no-data micro-batches forever and never terminate.
_NO_IDLE_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@dataclass(frozen=True)
class WarehouseStream:
    """Streams `tables` through `transform` and writes each micro-batch with `stage`.

    Each batch is committed together with its ID, so replays after a restart are idempotent.
    The checkpoint is stored in the warehouse under `name`, which keeps it in sync with the data.
    `elsewhere` overrides, per table, the data folder passed to `run`.
    """

    warehouse: Warehouse
    name: str
    tables: Sequence[str]
    stage: Callable[[Change, DataFrame], None]
    transform: Callable[..., DataFrame] = lambda df: df
    output_mode: str = "append"
    elsewhere: Mapping[str, str] = field(default_factory=dict)

    def run(self, data_dir: str, every_seconds: float | None = None) -> Snapshot:
        """Process all available data once, or poll forever with `every_seconds` between runs."""
        while every_seconds:
            self._catch_up(data_dir)
            time.sleep(every_seconds)
        return self._catch_up(data_dir)

    def _catch_up(self, data_dir: str) -> Snapshot:
        spark = self.warehouse.spark
        root = self.warehouse.root
        bookmarks = Folder(spark, f"{root}/_bookmarks/{self.name}")
        source_dirs = dict.fromkeys(self.tables, data_dir) | dict(self.elsewhere)
        stream_df = self.transform(
            *(
                read_table_stream(spark, source_dirs[name], name, bookmarks)
                for name in source_dirs
            )
        )
        with configured(spark, _NO_IDLE_BATCHES):
            query = (
                stream_df.writeStream.foreachBatch(self._commit_batch)
                .outputMode(self.output_mode)
                .option("checkpointLocation", f"{root}/_checkpoints/{self.name}")
                .trigger(availableNow=True)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

        # If no data has ever arrived, stage an empty batch so the caller has empty tables to read.
        change = self.warehouse.begin()
        if self.name not in change.batches:
            self.stage(change, empty_dataframe(spark, stream_df.schema))
            change.batches[self.name] = -1
        return change.commit()

    def _commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # count() materialises the batch, which even a replay needs to update the state store. The
        # global temp view exposes it to the main session, where adaptive execution is not disabled.
        spark = self.warehouse.spark
        view_name = f"batch_{uuid.uuid4().hex}"
        batch_df.persist().createGlobalTempView(view_name)
        try:
            n_rows = batch_df.count()
            change = self.warehouse.begin()
            if n_rows and batch_id > change.batches.get(self.name, -1):
                self.stage(change, spark.table(f"global_temp.{view_name}"))
                change.batches[self.name] = batch_id
                change.commit()
        finally:
            batch_df.unpersist()
            spark.catalog.dropGlobalTempView(view_name)
