"""Read incoming files as streams and commit each micro-batch to a table store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmart.session import settings_applied
from reelmart.sources.deliveries import LANDED_FILES, LANDED_FILES_SCHEMA
from reelmart.sources.feeds import get_feed_schema
from reelmart.storage.tables import Transaction, TableStore

# For state that grows with key cardinality: keep it on disk and checkpoint only each batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_streams(
    spark: SparkSession,
    landing_dir: str,
    *tables: str,
    files_per_batch: int | None = None,
) -> dict[str, DataFrame]:
    """Return a stream per table that reads Parquet files under ``<landing_dir>/<table>`` with the declared schema."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    # By default the file source ignores files modified more than a week before the newest one.
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
        **rate_limit_options,
    }
    return {
        table: spark.readStream.schema(
            LANDED_FILES_SCHEMA if table == LANDED_FILES else get_feed_schema(table)
        )
        .options(**options)
        .parquet(f"{landing_dir}/{table}")
        for table in tables
    }


@dataclass(frozen=True)
class Sink:
    """A table store that one stream writes to, with the stream's checkpoint stored alongside its tables.

    With a trigger ``interval`` such as ``"1 minute"`` the stream keeps running; without one, it stops after
    processing all available data. In both cases, a restart resumes from the checkpoint.
    """

    store: TableStore
    interval: str | None = None

    def start(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], object],
        output_mode: str = "append",
        state_on_disk: bool = False,
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch, committing its writes and the batch ID atomically."""

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            with self.store.change() as txn:
                last_batch_id = txn.properties.get(name, -1)
                if batch_id < last_batch_id:
                    raise RuntimeError(
                        f"the checkpoint of {name} is older than its tables"
                    )
                if batch_id == last_batch_id:
                    # The stream stopped between the table commit and its checkpoint commit. The replayed batch
                    # must still be evaluated to update the state store.
                    batch.write.format("noop").mode("append").save()
                else:
                    process_batch(txn, batch)
                    txn.properties[name] = batch_id

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .trigger(**trigger)
        )
        with settings_applied(
            stream.sparkSession, ROCKSDB_STATE_SETTINGS if state_on_disk else {}
        ):
            return writer.start(
                checkpointLocation=self.store.root.path(f"_checkpoints/{name}")
            )
