"""Utilities for running this package's Python code inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import editpulse
from editpulse.sources.files import FileSystem

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 << 20
_ROWS_PER_SLICE = 256

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


class BoundedCache(dict):
    """A size-limited cache that memoizes ``function``, computing each result on first lookup.

    On reaching ``entries`` results it evicts the newer half. Frequent keys tend to appear early, so
    this retains them without the per-hit bookkeeping that makes an LRU cache twice as slow and large.
    """

    def __init__(self, function: Callable[[Any], Any], entries: int) -> None:
        self._function, self._entries = function, entries

    def __missing__(self, key: Any) -> Any:
        if len(self) >= self._entries:
            while len(self) > self._entries // 2:
                self.popitem()
        result = self[key] = self._function(key)
        return result


def prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size to bound memory use, and ship this package to the executors.

    Spark's default batch of 10,000 rows is tens of megabytes of documents, with several copies held
    in the JVM and in Python. A byte limit already set on the session is left unchanged.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to current and future executors, so it need not be installed on them."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package = Path(editpulse.__file__).parent
    # A package imported from an archive has already been submitted with the application.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        fs = FileSystem(spark)
        path = f"{fs.unique_path(fs.scratch_folder(), 'editpulse-')}.zip"
        fs.create_file(path, buffer.getvalue())
        sc.addPyFile(path)
    _contexts_with_package.add(sc)


def make_scalar_udf(
    spark: SparkSession, function: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF like :func:`make_batch_udf`, from a function that takes a single value."""
    return make_batch_udf(spark, partial(map, function), return_type)


def make_batch_udf(
    spark: SparkSession, function: Callable[[list], Iterable], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to one list of values at a time.

    The function, typically a method of a model of bounded size, is broadcast. Each Python worker
    deserializes it once, so any state it builds or caches is reused across that worker's tasks.
    """
    prepare_workers(spark)
    broadcast_fn = spark.sparkContext.broadcast(function)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        results = [
            pa.array(broadcast_fn.value(chunk), arrow_type)
            for chunk in iter_slices(values)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply, spark_type)


def iter_slices(values: pa.Array) -> Iterator[list]:
    """Yield the values in small lists, because Python objects use far more memory than Arrow."""
    for start in range(0, len(values), _ROWS_PER_SLICE):
        yield values.slice(start, _ROWS_PER_SLICE).to_pylist()


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Flatten ``struct`` into top-level columns, replacing existing columns of the same name."""
    temp_col = f"_{uuid.uuid4().hex}"
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def map_groups(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, ...]]],
    columns: list[str],
) -> DataFrame:
    """Group rows by the non-null integer ``keys`` and apply ``function`` to each group.

    ``function`` yields one integer array for each of ``columns``. The caller must bound group size.
    Unlike ``applyInArrow``, this sends many groups per batch, which suits millions of small groups.
    """
    prepare_workers(rows.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches, keys):
            if results := [result for group in groups for result in function(group)]:
                arrays = [
                    np.concatenate(chunks).astype(np.int64) for chunks in zip(*results)
                ]
                yield pa.record_batch(arrays, names=columns)

    schema = ", ".join(f"{name} bigint" for name in columns)
    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(map_partition, schema)
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[list[pa.RecordBatch]]:
    """Yield the complete groups in each sorted batch, carrying its last group over to the next."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        is_boundary = np.zeros(len(batch) - 1, bool)
        for key in keys:
            is_boundary |= np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
        starts = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
        yield [
            batch.slice(start, end - start) for start, end in zip(starts, starts[1:])
        ]
        pending = batch.slice(starts[-1])
    if pending is not None:
        yield [pending]
