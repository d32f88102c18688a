"""Reading the landing folder as a stream, and per-batch output stores."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.sources.tables import ACTIVITY_LOG

BATCH = "batch_id"
ATTEMPT = "attempt"


def read_log_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 8, fmt: str = "parquet"
) -> DataFrame:
    """The activity log as a stream of files below ``landing_dir``, read
    with the declared schema, ``files_per_batch`` files per micro-batch,
    oldest files first."""
    return (
        spark.readStream.schema(ACTIVITY_LOG)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .format(fmt)
        .load(landing_dir)
    )


def run_until_caught_up(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_dir: str
) -> None:
    """Process every file not yet processed, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class BatchStore:
    """Outputs of micro-batches, written exactly once per batch.

    Each attempt at a batch writes to its own folder
    ``data/batch_id=<id>/attempt=<attempt>/``; a one-row commit record then names
    the attempt that counts. A batch retried after its commit is skipped; an
    attempt that failed before committing is ignored by readers. Nothing is ever
    deleted or overwritten.

    Commit records lie in groups of ``GROUP`` batches. When a group is full, a
    manifest lists all batches so far, so a new run reads the newest manifest and
    the records after it, however many batches there were. During a run the list is
    kept in memory, and readers open just the folders that it names.
    """

    GROUP = 64

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._attempts: dict[int, str] | None = None
        self._schemas: dict[int, StructType] = {}

    def _read(self, *paths: str) -> DataFrame | None:
        try:
            return self.spark.read.option("basePath", self.root).parquet(*paths)
        except AnalysisException as err:  # nothing stored there yet; other errors are real
            if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _records(self, rows: DataFrame | None) -> dict[int, str]:
        return {r[BATCH]: r[ATTEMPT] for r in rows.select(BATCH, ATTEMPT).collect()} if rows is not None else {}

    @property
    def attempts(self) -> dict[int, str]:
        """The attempt that counts for each committed batch."""
        if self._attempts is None:
            manifests = self._read(f"{self.root}/manifests")
            group = -1 if manifests is None else manifests.agg(F.max("group")).first()[0]
            found = {} if manifests is None else self._records(manifests.where(F.col("group") == group))
            while (more := self._read(f"{self.root}/commits/group={(group := group + 1)}")) is not None:
                found |= self._records(more)
            self._attempts = found
        return self._attempts

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/data/{BATCH}={batch_id}/{ATTEMPT}={self.attempts[batch_id]}"

    def committed(self, batch_id: int) -> bool:
        return batch_id in self.attempts

    def write(self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = (), gather: bool = True) -> None:
        """Write one batch's output unless that batch is already committed.

        Rows are first gathered by ``partition_by``, for few files in each of many
        folders; without ``gather`` they are written where they are, which moves
        nothing and suits wide rows in few folders."""
        if self.committed(batch_id):
            return
        attempt = "a" + uuid.uuid4().hex
        if not partition_by:
            self._schemas = {batch_id: df.schema}  # spares the next reader a look into the files
        if partition_by and gather:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.partitionBy(*partition_by)
        writer.mode("errorifexists").parquet(f"{self.root}/data/{BATCH}={batch_id}/{ATTEMPT}={attempt}")
        group = batch_id // self.GROUP
        record = self.spark.range(0, 1, 1, 1).select(F.lit(attempt).alias(ATTEMPT))
        try:
            record.write.mode("errorifexists").parquet(f"{self.root}/commits/group={group}/{BATCH}={batch_id}")
            self.attempts[batch_id] = attempt
        except AnalysisException as err:
            # Another attempt has committed this batch first; this one is then ignored.
            if err.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            self._attempts = None
        if batch_id % self.GROUP == self.GROUP - 1:
            rows = self.spark.createDataFrame(list(self.attempts.items()), f"{BATCH} int, {ATTEMPT} string")
            rows.coalesce(1).write.mode("ignore").parquet(f"{self.root}/manifests/group={group}")

    def read(self, before: int | None = None) -> DataFrame | None:
        """The committed outputs of all batches (optionally of batches before
        ``before``), with their ``batch_id``; None when nothing is committed."""
        chosen = [b for b in self.attempts if before is None or b < before]
        found = self._read(*map(self._folder, chosen)) if chosen else None
        return None if found is None else found.drop(ATTEMPT)

    def version(self, batch_id: int) -> DataFrame:
        """The committed output of one batch, without its id."""
        reader = self.spark.read.schema(self._schemas[batch_id]) if batch_id in self._schemas else self.spark.read
        return reader.parquet(self._folder(batch_id))

    def version_before(self, batch_id: int) -> DataFrame | None:
        """The newest version committed before ``batch_id``."""
        newest = max((b for b in self.attempts if b < batch_id), default=None)
        return None if newest is None else self.version(newest)

    def latest_version(self) -> DataFrame | None:
        """The output of the newest committed batch, without its id."""
        return self.version(max(self.attempts)) if self.attempts else None
