"""Where jobs write tables, checkpoints and streaming state.

Everything a job writes goes below the shared folder that the cluster names in
``spark.checkpoint.dir``, so that lost executors, restarted drivers and later
stages all see the same files. Only a local session without that setting gets a
folder of its own; on a cluster a missing setting is an error, because a
machine-local folder would not survive the loss of the machine.

Jobs never delete or overwrite: each run writes into a fresh folder that it
creates, and readers are handed that folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this application's files, from the session's settings."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aeromarket-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the session's Hadoop settings name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name that no earlier run has used, below the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/{job}-{stamp}-{uuid.uuid4().hex[:12]}"


def spread_for(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of one partition folder brought together, so that few files hold them.

    Adaptive execution splits large partitions again, so no task gets a whole hot one.
    """
    return df.hint("rebalance", *partition_by)


def versions(spark: SparkSession, target: str) -> list[str]:
    """Folders of the completely written versions of the table at ``target``, oldest first."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/version=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getParent().toString() for s in fs.globStatus(pattern) or [])


def new_version_dir(target: str) -> str:
    """A folder for the next version of the table at ``target``; later versions sort last.

    Readers take the last version that was written completely (``versions``), so a rerun
    replaces the table and a stopped run leaves the previous one in place.
    """
    return f"{target.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def write_table(
    df: DataFrame,
    path: str,
    name: str | None = None,
    partition_by: list[str] | None = None,
    rows_per_file: int = 0,
) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and return it read back.

    The write fails if the path exists, so a table is never appended to twice.
    When ``name`` is given the table is also published as a temporary view.
    ``rows_per_file`` limits the rows that a reader holds at a time, for rows of megabytes.
    Reading the written files back cuts the lineage: later stages start from the
    table, not from a recomputation of its plan.
    """
    if partition_by:
        spread_for(df, partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(path)
    spark = df.sparkSession
    table = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    if name:
        table.createOrReplaceTempView(name)
    return table


def materialize(df: DataFrame, job: str, rows_per_file: int = 0) -> DataFrame:
    """Write an intermediate result to the shared folder and continue from it."""
    return write_table(df, new_run_dir(df.sparkSession, job), rows_per_file=rows_per_file)
