"""Streaming file source for submissions, with exactly-once append and upsert sinks."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from yearloom.errors import DataError
from yearloom.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    get_partition_count,
    register_pickle_by_value,
)
from yearloom.sources.datasets import VersionedDirectory
from yearloom.sources.files import Location
from yearloom.sources.schemas import TABLE_SCHEMAS
from yearloom.sources.scratch import staged
from yearloom.sources.tables import Workspace

register_pickle_by_value(__name__)

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3
BATCHES_PER_COMPACTION = 500

BatchTransform = Callable[[DataFrame], DataFrame]

# State grows without bound when there is no watermark, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by submission ID before the shuffle.

    Streaming deduplication has no map-side step, so a burst of redeliveries would otherwise all be shuffled to one task.
    """
    for batch in batches:
        yield batch.take(np.unique(batch["submission_id"], return_index=True)[1])


class StreamJob:
    """A named streaming job over submissions that stores its checkpoint and result in the output directory.

    ``inbox`` is the directory where Parquet files of submissions arrive. By default, the job processes all available
    files and returns. If ``every`` is set, it polls for new files at that interval in seconds until the query is stopped.
    A restart with the same output directory resumes from the checkpoint, regardless of how the previous query ended.

    Without an inbox, the job replays the ``submissions`` table from the input directory. A replay reflects the current
    table contents, so it restarts from the beginning whenever the submissions, the tables named in ``lookups`` or the
    job's ``settings`` change.
    """

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        inbox: str | None,
        every: int,
        lookups: Sequence[str] = (),
        **settings: object,
    ):
        self.work = Workspace(spark, data_dir, output_dir)
        self._dataset = self.work.dataset(name)
        self._trigger = (
            {"processingTime": f"{every} seconds"} if every else {"availableNow": True}
        )
        self._checkpoint = name
        self._folder = inbox
        self._files_per_batch = FILES_PER_BATCH
        if not inbox:
            replay_dir = self._replay(name, lookups, settings)
            self._checkpoint = (
                f"{name}-replay-{replay_dir.current().name.partition('=')[2]}"
            )
            self._folder = str(replay_dir.current())
            self._files_per_batch = replay_dir.marker()["files_per_batch"]

    def submissions(self) -> DataFrame:
        """Return the raw submissions stream, including duplicates."""
        reader = self.work.spark.readStream.schema(TABLE_SCHEMAS["submissions"])
        return reader.options(
            maxFilesPerTrigger=self._files_per_batch, maxFileAge="36500d"
        ).parquet(self._folder)

    def first_deliveries(self) -> DataFrame:
        """Return the stream deduplicated by submission ID. The state store holds one ID per submission."""
        locally_deduplicated = self.submissions().mapInArrow(
            _deduplicate_locally, TABLE_SCHEMAS["submissions"]
        )
        return locally_deduplicated.dropDuplicates(["submission_id"])

    def append(
        self,
        rows: DataFrame,
        transform: BatchTransform,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to each micro-batch, append the result to the output dataset, and return the dataset."""

        def append_batch(batch_df: DataFrame, /, **metadata: object) -> None:
            self._dataset.append(transform(batch_df), partition_by, **metadata)

        return self._run(rows, "append", transform, append_batch, partition_by)

    def upsert(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        transform: BatchTransform = lambda batch_df: batch_df,
    ) -> DataFrame:
        """Upsert a streaming aggregate into the output dataset, and return the dataset.

        Each micro-batch holds the new state of the ``keys`` that changed. The output of ``transform`` replaces their rows.
        """

        def upsert_batch(batch_df: DataFrame, /, **metadata: object) -> None:
            self._dataset.upsert(
                transform(batch_df), batch_df.select(*keys), **metadata
            )

        return self._run(updates, "update", transform, upsert_batch)

    def _run(
        self,
        stream: DataFrame,
        output_mode: str,
        transform: BatchTransform,
        write_incremental: Callable[..., None],
        partition_by: str | None = None,
    ) -> DataFrame:
        """Run the query, initializing the dataset from the first micro-batch and passing the rest to ``write_incremental``.

        Writes are idempotent: a retried micro-batch is stored only once.
        """
        spark, dataset = self.work.spark, self._dataset

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            metadata = {"checkpoint": self._checkpoint, "batch": batch_id}
            # The streaming query's session cannot split skewed join keys, so process the batch in the job's session.
            with staged(spark, batch_df) as staged_df:
                if batch_id == 0:
                    dataset.write(transform(staged_df), partition_by, **metadata)
                elif not self._owns_dataset():
                    raise DataError(
                        f"{dataset.location} does not hold the earlier batches of {self._checkpoint}"
                    )
                elif batch_id > dataset.marker()["batch"]:
                    write_incremental(staged_df, **metadata)
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                dataset.compact()

        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**self._trigger)
        )
        with default_settings(
            spark,
            {**_STATE_STORE_CONF, SHUFFLE_PARTITIONS: str(get_partition_count(spark))},
        ):
            query = writer.start(
                checkpointLocation=str(
                    self.work.output / "checkpoints" / self._checkpoint
                )
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return (
            dataset.read()
            if self._owns_dataset()
            else transform(spark.createDataFrame([], stream.schema))
        )

    def _owns_dataset(self) -> bool:
        return (self._dataset.marker() or {}).get("checkpoint") == self._checkpoint

    def _replay(
        self, name: str, lookups: Sequence[str], settings: dict
    ) -> VersionedDirectory:
        """Split the submissions table into files for replay, publishing a new version whenever an input has changed."""
        inputs = {
            table: self.work.fingerprint(table) for table in ("submissions", *lookups)
        } | settings

        def write_replay_files(version_dir: Location) -> dict:
            submissions = self.work.table("submissions")
            rows_per_file = math.ceil(submissions.count() / REPLAY_BATCHES)
            submissions.write.option("maxRecordsPerFile", rows_per_file).parquet(
                str(version_dir)
            )
            files_per_batch = max(1, version_dir.file_count() // REPLAY_BATCHES)
            return {
                "inputs": inputs,
                "files_per_batch": min(files_per_batch, FILES_PER_BATCH),
            }

        replay_dir = VersionedDirectory(
            self.work.spark, self.work.output / "replayed_submissions" / name
        )
        if (replay_dir.marker() or {}).get("inputs") != inputs:
            replay_dir.publish(write_replay_files)
        return replay_dir
