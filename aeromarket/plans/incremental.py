"""Applying delivered batches incrementally, each exactly once, in load order.

Batches are the rows of ``load_batches`` and any other batch id found in the market
lines, applied in ``loaded_at`` order with ties broken by ``batch_id``; a batch's lines
are the market lines carrying its id. A state folder holds:

* ``data/run=R/group=G``: what each group of batches adds, written for all
  pending groups in one pass over the lines, under a run name no other run uses;
* ``bases/upto=N/run=U``: optional compactions, everything applied up to group
  N folded into one table; readers start from the newest and add later groups;
* ``commits/run=U/``: the ledger entries of one run, one small file listing
  every batch the run applied, its group number ``seq`` (consecutive across
  runs, in load order), what it added and the data folder that holds it. The
  file is written in one job after the data, however many groups the run holds.

A group counts as applied once its ledger entry exists; a ledger folder counts
once its write has committed. A run that stops before committing leaves data
that no ledger entry names, which readers never see; the next run finds those
batches still pending and applies them again under a new run name. Batches
already in the ledger are skipped, so a batch delivered again is not applied
twice.

The batch list is small next to the lines: at most a few files per carrier and
month over a fixed time span. It is numbered in load order (range-partitioned,
so no single task holds the whole list), cut into groups of ``group_size``
batches, and broadcast (after a size check) to the one scan that tags every
pending line with its group. A group's lines never need a scan of their own: a
run costs one pass over the lines, plus a read of two columns for the counts per
batch, however many groups it holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeromarket.operators.joins import checked_broadcast
from aeromarket.operators.sequence import number_in_order
from aeromarket.sources.storage import path_exists, shared_root, spread_for

LEDGER = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("loaded_rows", T.LongType()),
    T.StructField("loaded_passengers", T.LongType()),
    T.StructField("data_path", T.StringType()),
])
LEDGER_ENTRY = T.StructType([*LEDGER.fields, T.StructField("seq", T.IntegerType())])

#: Batches of one group: the usual number, and one that puts all pending batches in the same group.
GROUP_SIZE, ONE_GROUP = 1000, 1 << 62


class BatchLedger:
    """The committed groups of a state folder."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.commits = f"{self.state_dir}/commits"

    def committed_runs(self) -> list[str]:
        """Ledger folders whose write finished (Spark writes ``_SUCCESS`` last)."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.commits}/run=*/_SUCCESS")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(pattern) or []
        return sorted(status.getPath().getParent().toString() for status in found)

    def entries(self) -> DataFrame:
        """One row per applied batch, with the group number ``seq`` that applied it."""
        runs = self.committed_runs()
        if not runs:
            return self.spark.createDataFrame([], LEDGER_ENTRY)
        return self.spark.read.schema(LEDGER_ENTRY).parquet(*runs)

    def next_seq(self) -> int:
        last = self.entries().agg(F.max("seq")).first()[0]
        return 0 if last is None else last + 1

    def data_paths(self, after: int = -1) -> list[str]:
        """The data folders of applied groups with ``seq`` above ``after``; one per group."""
        rows = (
            self.entries().where(F.col("seq") > after)
            .select("data_path").distinct().orderBy("data_path").collect()
        )
        return [r[0] for r in rows]

    @property
    def bases(self) -> str:
        return f"{self.state_dir}/bases"

    def latest_base(self) -> tuple[int, str] | None:
        """(last group folded in, folder) of the newest committed base, if any."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.bases}/upto=*/run=*/_SUCCESS")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = []
        for status in fs.globStatus(pattern) or []:
            folder = status.getPath().getParent()
            found.append((int(folder.getParent().getName().split("=", 1)[1]), folder.toString()))
        return max(found) if found else None

    def commit(self, rows: DataFrame) -> None:
        """Record the entries of one run's groups (each row carries its group's ``seq``).

        The entries go to one new file, so the run's groups become visible together
        when the write commits; the rows are one per batch, small next to the lines.
        """
        path = f"{self.commits}/run={uuid.uuid4().hex}"
        rows.select(*LEDGER_ENTRY.fieldNames()).coalesce(1).write.mode("errorifexists").parquet(path)


def apply_batches(
    spark: SparkSession,
    lines: DataFrame,
    batches: DataFrame,
    state_dir: str,
    build: Callable[[DataFrame], DataFrame],
    group_size: int = GROUP_SIZE,
    max_groups: int | None = None,
) -> BatchLedger:
    """Apply every pending batch, a group at a time in load order; returns the ledger.

    A batch that the list lacks is applied as of its latest line, and isn't applied again
    when it is listed later. Lines without a batch_id are such a batch of their own.

    ``build`` turns lines tagged with their ``group`` into what is stored for the
    groups (the lines themselves, or an aggregate that keeps ``group`` among its
    keys). ``max_groups`` applies only that many groups, as a scheduled run with a
    time budget would; the next call resumes with the rest.
    """
    shared_root(spark)
    ledger = BatchLedger(spark, state_dir)
    done = ledger.entries().select(F.col("batch_id").alias("done"))
    found = lines.groupBy("batch_id").agg(
        F.max("loaded_at").alias("last_line"),
        F.count(F.lit(1)).alias("loaded_rows"),
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("loaded_passengers"),
    )
    pending = (
        batches.where("batch_id is not null").select("batch_id", "loaded_at").dropDuplicates(["batch_id"])
        .join(found, "batch_id", "full_outer")
        .join(done, F.col("batch_id").eqNullSafe(F.col("done")), "left_anti")
        .select(
            "batch_id",
            F.coalesce("loaded_at", "last_line").alias("loaded_at"),
            F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"),
            F.coalesce("loaded_passengers", F.lit(0)).alias("loaded_passengers"),
        )
    )
    numbered = number_in_order(pending, ["loaded_at", "batch_id"], "position").withColumn(
        "group", F.floor((F.col("position") - 1) / group_size).cast("int")
    ).drop("position")
    if max_groups is not None:
        numbered = numbered.where(F.col("group") < max_groups)
    numbered = numbered.checkpoint()
    if numbered.isEmpty():
        return ledger

    run = f"{ledger.state_dir}/data/run={uuid.uuid4().hex}"
    if max_groups is None and not ledger.committed_runs() and numbered.agg(F.max("group")).first()[0] == 0:
        # Every line is in the one group, so none needs its batch looked up or its folder's rows brought together.
        built = build(lines.withColumn("group", F.lit(0)))
        built.drop("group").write.mode("errorifexists").parquet(f"{run}/group=0")
    else:
        tags = checked_broadcast(numbered.select(F.col("batch_id").alias("tagged"), "group"))
        tagged = lines.join(tags, F.col("batch_id").eqNullSafe(F.col("tagged"))).drop("tagged")
        spread_for(build(tagged), ["group"]).write.mode("errorifexists").partitionBy("group").parquet(run)

    first = ledger.next_seq()
    ledger.commit(numbered.select(
        "*",
        F.concat(F.lit(f"{run}/group="), F.col("group").cast("string")).alias("data_path"),
        (F.col("group") + F.lit(first)).cast("int").alias("seq"),
    ))
    return ledger


def applied_folders(ledger: BatchLedger) -> list[str]:
    """The newest base written by ``compact`` and the data folders of the groups applied after it.

    Their number stays bounded however many runs have been applied.
    """
    base = ledger.latest_base()
    upto, base_path = base if base else (-1, None)
    # A group whose batches have no lines writes no folder.
    groups = [p for p in ledger.data_paths(after=upto) if path_exists(ledger.spark, p)]
    return ([base_path] if base_path else []) + groups


def read_applied(ledger: BatchLedger, schema: T.StructType) -> DataFrame:
    """What the applied groups stored, with the columns of ``schema`` (``group`` dropped)."""
    stored = T.StructType([f for f in schema.fields if f.name != "group"])
    paths = applied_folders(ledger)
    if not paths:
        return ledger.spark.createDataFrame([], stored)
    return ledger.spark.read.schema(stored).parquet(*paths)


def compact(
    ledger: BatchLedger,
    schema: T.StructType,
    fold: Callable[[DataFrame], DataFrame],
    min_groups: int = 64,
) -> bool:
    """Fold everything applied into a new base once ``min_groups`` groups follow the last one.

    ``fold`` turns what ``read_applied`` returns into an equivalent, smaller table
    with the same columns (deltas of one key summed into one row, say). The base is
    written to ``bases/upto=N/run=U``, N being the last group it holds; readers take
    the newest committed base, so a compaction cut short is never seen, and groups
    are never removed. Returns whether a base was written.
    """
    base = ledger.latest_base()
    upto = base[0] if base else -1
    newer = ledger.entries().where(F.col("seq") > upto).agg(
        F.count_distinct("seq").alias("n"), F.max("seq").alias("last")
    ).first()
    if newer["n"] < min_groups:
        return False
    current = read_applied(ledger, schema)
    path = f"{ledger.bases}/upto={newer['last']}/run={uuid.uuid4().hex}"
    fold(current).select(*current.columns).write.mode("errorifexists").parquet(path)
    return True


def batch_report(ledger: BatchLedger, batches: DataFrame) -> DataFrame:
    """What each applied batch of the list added: batch_id, loaded_at, loaded_rows, loaded_passengers."""
    applied = ledger.entries().select("batch_id", "loaded_at", "loaded_rows", "loaded_passengers")
    return applied.join(batches.select("batch_id"), "batch_id", "left_semi")


# Route volume kept current ----------------------------------------------------------

ROUTE_KEY = ("year", "quarter", "origin_airport_id", "dest_airport_id", "airline_id", "class")


def route_volume_delta(lines: DataFrame, key: Sequence[str] = ROUTE_KEY) -> DataFrame:
    """Each group's contribution to the route table: only the keys its lines touch.

    Lines without a ``group`` column count as one group.
    """
    group = F.col("group") if "group" in lines.columns else F.lit(0).alias("group")
    return lines.groupBy(group, *key).agg(
        F.sum("passengers").alias("passengers"),
        F.count(F.lit(1)).alias("lines"),
        F.max(F.struct("loaded_at", "batch_id")).alias("last"),
    )


def route_volume_fold(deltas: DataFrame, key: Sequence[str] = ROUTE_KEY) -> DataFrame:
    """Deltas of the same key folded into one delta row, for ``compact``."""
    return deltas.groupBy(*key).agg(
        F.sum("passengers").alias("passengers"),
        F.sum("lines").alias("lines"),
        F.max("last").alias("last"),
    )


def route_volume_table(deltas: DataFrame, key: Sequence[str] = ROUTE_KEY, folded: bool = False) -> DataFrame:
    """The route table as of the last applied group: deltas folded per key.

    Sums add, line counts add and the latest batch wins, so folding the deltas in
    any order gives the table that upserting them one by one would leave. NULL key
    values form keys of their own; passengers stay NULL while every line is NULL.
    Deltas that are ``folded``, as those of a single folder are, have one row per key
    and aren't shuffled again.
    """
    rows = deltas if folded else route_volume_fold(deltas, key)
    return rows.select(*key, "passengers", "lines", F.col("last.batch_id").alias("last_batch_id"))
