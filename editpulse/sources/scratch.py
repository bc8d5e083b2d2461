"""Scratch storage in the cluster's shared directory, which survives executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from editpulse.sources.files import FileSystem

_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


def scratch_folder(spark: SparkSession) -> str:
    """A new folder below ``spark.checkpoint.dir``, kept until its scope or the application ends."""
    scratch_dir = FileSystem(spark).scratch_folder()
    _scope.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so streams do not accumulate them."""
    scratch_dirs: list[str] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            FileSystem(spark).discard(scratch_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to truncate its lineage."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_bytes(df: DataFrame) -> int | None:
    """Return the source files' size in bytes, or None unless the plan only scans and projects."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return (
        plan.relation().sizeInBytes() if plan.nodeName() == "LogicalRelation" else None
    )
