"""Read a table's files as a stream and process them in micro-batches."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from gymfold.session import defaults_within
from gymfold.sources.database import Database
from gymfold.sources.files import SharedPath
from gymfold.sources.scratch import sized, staging_scope
from gymfold.sources.store import Store

# Number of patches a stream writes to a table before compaction is triggered.
STREAM_MAX_PATCHES = 16

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """The input path, rate limit and trigger interval of a file stream.

    By default a job reads the table's own files, processes all available data in one batch, and
    returns. Set ``every`` to a trigger interval such as ``"1 minute"`` to poll for new files until
    the query is stopped.
    """

    inbox: str | os.PathLike | None = None
    files_per_batch: int | None = None
    every: str | None = None

    def read(self, db: Database, table: str) -> DataFrame:
        reader = db.spark.readStream.schema(db.version.tables[table].ddl)
        # By default Spark skips late-arriving files more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(os.fspath(self.inbox or _table_file_glob(db, table)))

    def run(
        self,
        stream_df: DataFrame,
        store: Store,
        table: str,
        process_batch: Callable[[DataFrame, int], object],
        on_poll: Callable[[], object] = lambda: None,
    ) -> Database:
        """Call ``process_batch`` with each micro-batch and its id, and return the final snapshot.

        ``table`` is the target table. If no data arrives, it is created from an empty batch.
        ``on_poll`` is called about once a second between batches, even if no files arrive.
        """
        write_lock = Lock()

        def process_with_staging(batch_df: DataFrame, batch_id: int) -> None:
            with write_lock, staging_scope(store.spark):
                process_batch(sized(batch_df, store.spark), batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            process_with_staging
        )
        checkpoint = f"{store.folder}/_streams/{table}"
        with defaults_within(store.spark, _ROCKSDB_STATE_CONF):
            query = writer.trigger(**trigger).start(checkpointLocation=checkpoint)
        try:
            while not query.awaitTermination(1):
                with write_lock:
                    on_poll()
        finally:
            query.stop()
        if table not in store.current():
            process_with_staging(store.spark.createDataFrame([], stream_df.schema), -1)
        return store.current()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    This is ``dropDuplicates`` written as an aggregate, so partial aggregation combines duplicates
    before the shuffle. A row resent millions of times therefore does not skew its state partition.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def _table_file_glob(db: Database, table: str) -> str:
    files = db.version.tables[table]
    if len(files.paths) != 1 or files.patches:
        raise ValueError(
            f"{table} is spread over several folders; name an inbox to stream from."
        )
    (path,) = files.paths
    if not SharedPath(db.spark, path).is_file():
        return path
    # The file source requires a directory or a glob, so match a single file with a glob.
    folder, _, filename = path.rpartition("/")
    return f"{folder}/{{{filename}}}"
