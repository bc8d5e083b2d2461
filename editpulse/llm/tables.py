"""Readers for corpus tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.sources.scratch import stored_bytes

_REPARTITION_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table without enforcing a schema."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for costly row-wise work, repartitioning if too small for one split per core."""
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if stored_bytes(df) < cores * _REPARTITION_BYTES_PER_CORE
        else df
    )
