"""Readers for the market tables, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromarket.sources.schemas import SCHEMAS, check_schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder, checked against its declared schema.

    The declared columns are selected in declared order, so column pruning and
    filter pushdown reach the Parquet scan exactly as for a plain read.
    """
    declared = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(df.schema, declared, name)
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market fact table: one row per reported line, with no key."""
    return read_table(spark, data_dir, "domestic_market")


def market_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Market lines read as a stream of Parquet files with the declared schema.

    ``path`` is a delivery folder, a glob of delivered files, or one table file;
    files that appear there later are picked up by the next micro-batch. A large backlog
    is read in micro-batches of ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(SCHEMAS["domestic_market"])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
