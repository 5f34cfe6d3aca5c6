"""A keyed table kept current by a streaming query.

Stateful streaming queries in update mode emit, per micro-batch, the new value of
every key the batch touched. ``KeyedSink`` stores each micro-batch's rows in a
folder of its own, ``updates/epoch=E/attempt=U``, and reads the table as the row
of the latest epoch per key. Nothing is ever rewritten: a micro-batch that is
replayed after a failure (same epoch, same rows, since the engine replays the
same input against the same state version) writes a second attempt folder with
identical rows, which the reader collapses.

Only attempts whose write committed (the ``_SUCCESS`` marker that Spark's file
committer writes last) are read, so a write cut short by a lost driver is never
seen; its micro-batch is replayed into a new attempt.

Every ``compact_every`` epochs the current table is also written as a snapshot,
``snapshots/epoch=E/attempt=U``; the reader starts from the newest committed
snapshot and adds only the updates of later epochs, so reading the table costs
one snapshot plus at most ``compact_every`` micro-batches of updates however long
the stream has run. Reading is one aggregation per key (``max_by`` on the epoch),
with partial aggregation before the shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPACT_EVERY = 20


def committed_attempts(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """(epoch, path) of every ``folder/epoch=E/attempt=U`` whose write committed."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/epoch=*/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    if found is None:
        return []
    attempts = []
    for status in found:
        attempt = status.getPath().getParent()
        epoch = int(attempt.getParent().getName().split("=", 1)[1])
        attempts.append((epoch, attempt.toString()))
    return attempts


class KeyedSink:
    """Micro-batch updates of a table keyed by ``keys``, written under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        schema: T.StructType,
        compact_every: int = COMPACT_EVERY,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every

    @property
    def updates(self) -> str:
        return f"{self.root}/updates"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Store one micro-batch's rows; every ``compact_every`` epochs also snapshot the table."""
        self._write(rows, self.updates, epoch)
        if self.compact_every and epoch > 0 and epoch % self.compact_every == 0:
            self._write(self.table(), self.snapshots, epoch)

    def _write(self, rows: DataFrame, folder: str, epoch: int) -> None:
        path = f"{folder}/epoch={epoch}/attempt={uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(path)

    def _read(self, folder: str, paths: list[str]) -> DataFrame:
        with_epoch = T.StructType([*self.schema.fields, T.StructField("epoch", T.LongType())])
        return (
            self.spark.read.schema(with_epoch).option("basePath", folder).parquet(*paths)
            .select(*with_epoch.fieldNames())
        )

    def table(self, before: int | None = None) -> DataFrame:
        """The current table: per key, the row written by the latest epoch.

        With ``before``, the table as it stood before that epoch: a micro-batch that
        merges its rows into the table reads it so, and a replay of the micro-batch
        after a failure reads the same table as the first attempt did.
        """
        def wanted(epoch: int) -> bool:
            return before is None or epoch < before

        snapshots = [(e, p) for e, p in committed_attempts(self.spark, self.snapshots) if wanted(e)]
        base_epoch = max((e for e, _ in snapshots), default=-1)
        parts = []
        if base_epoch >= 0:
            parts.append(self._read(self.snapshots, [p for e, p in snapshots if e == base_epoch][:1]))
        newer = [
            p for e, p in committed_attempts(self.spark, self.updates) if e > base_epoch and wanted(e)
        ]
        if newer:
            parts.append(self._read(self.updates, newer))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        raw = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        if not values:
            return raw.select(*self.keys).distinct()
        latest = raw.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
        return latest.select(*self.keys, *[F.col("_v").getField(c).alias(c) for c in values])


def run_until_caught_up(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
) -> None:
    """Process everything the source holds now, then stop; a later call resumes.

    The checkpoint records source offsets and operator state, so a restart after
    a stop neither loses nor repeats input, and stateful operators keep their
    totals across runs.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
