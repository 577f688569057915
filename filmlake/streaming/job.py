"""Base class and helpers for streaming jobs: input streams, checkpointing and replay of stored logs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from filmlake.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_capped_partition_count,
    settings,
    get_shuffle_partitions,
    run_concurrently,
)
from filmlake.sources.files import Folder
from filmlake.sources.tables import SCHEMAS, Sources
from filmlake.workspace import create_scratch_folder

# State retained for arbitrarily late data outgrows the heap, so use RocksDB with changelog checkpointing.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
INPUT_BYTES_PER_PARTITION = 8 * 2**20


class StreamJob(ABC):
    """Base class for a streaming job that stores its output tables and checkpoint in one folder.

    After a stop or failure at any point, a new job on the same folder resumes from the checkpoint with
    exactly-once semantics.
    """

    inputs: tuple[str, ...] = ("site_ratings",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer from one streaming DataFrame per input table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start streaming Parquet files from ``<input_dir>/<table>``, reading at most ``max_files`` per batch.

        The query runs a batch every ``trigger_interval``, such as ``"1 minute"``. Without an interval, it processes
        all available data and stops. ``partitions`` sets the number of state partitions, which is fixed on the
        first run and defaults to the session's shuffle partition count.
        """
        streams = [
            self.spark.readStream.schema(SCHEMAS[table])
            .options(
                recursiveFileLookup="true",
                **({"maxFilesPerTrigger": max_files} if max_files else {}),
            )
            .parquet(f"{input_dir}/{table}")
            for table in self.inputs
        ]
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        # A query copies the session config on start, so the overrides only need to be set for that call.
        query_config = {
            SHUFFLE_PARTITIONS_KEY: str(
                partitions or get_shuffle_partitions(self.spark)
            )
        }
        with settings(self.spark, STATE_STORE_CONFIG | query_config):
            return writer.start()


def foreach_labelled_batch(
    stream_df: DataFrame, process_batch: Callable[[str, DataFrame], object]
) -> DataStreamWriter:
    """Call ``process_batch`` on each micro-batch with a label that is stable across retries."""
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(f"batch {batch_id}", batch_df)
    )


def replay(job: StreamJob, sources: Sources, num_deliveries: int = 3) -> DataFrame:
    """Replay stored logs through a new job and return its result.

    Rows are randomly split into deliveries, so most arrive out of event-time order. The job stops after each
    delivery and resumes from its checkpoint for the next.
    """
    scratch_dir = Folder(job.spark, create_scratch_folder(job.spark, "replay"))
    pending_dir = scratch_dir.child("pending")
    input_dir = scratch_dir.child("inbox")

    def stage_deliveries(table: str) -> None:
        deliveries_df = sources[table].withColumn(
            "delivery", F.floor(F.rand(job.inputs.index(table)) * num_deliveries)
        )
        deliveries_df.write.partitionBy("delivery").parquet(
            pending_dir.child(table).path
        )

    run_concurrently(job.spark, stage_deliveries, job.inputs)
    num_partitions = get_capped_partition_count(
        job.spark, pending_dir.size() / INPUT_BYTES_PER_PARTITION
    )
    for delivery in range(num_deliveries):
        for table in job.inputs:
            delivery_dir = pending_dir.child(f"{table}/delivery={delivery}").create()
            delivery_dir.move_to(input_dir.child(table).create().child(str(delivery)))
        job.start(input_dir.path, partitions=num_partitions).awaitTermination()
    return job.result()
