"""Parquet tables that support appends, upserts and partition drops without a table format.

Overwriting Parquet in place loses rows if the job fails midway. Instead, each commit writes new
files and then publishes a small JSON manifest of the table's data folders, so commits are atomic
for readers. A table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from editpulse.functions.times import HOUR, duration_to_micros, to_epoch_micros
from editpulse.session import cached
from editpulse.sources.files import FileSystem

UNPARTITIONED = "0"
MAX_FOLDERS = 32
SORT_SETTING = "spark.editpulse.sortBytes"

_DEFAULT_SORT_BYTES = 256 << 20
_MIN_FILE_ROWS = 100_000
_BYTES_PER_FIELD = 8

# Maps data folder names, oldest first, to a selection of their partitions.
PartitionsByFolder = dict[str, list[int]]


def partition_by_time(time_col: str, interval: timedelta = HOUR) -> str:
    """Return a SQL expression that partitions a timestamp column into epoch-aligned intervals."""
    return f"(unix_micros({time_col}) - pmod(unix_micros({time_col}), {duration_to_micros(interval)})) div {duration_to_micros(interval)}"


def get_time_partition(timestamp: datetime, interval: timedelta = HOUR) -> int:
    """Return the partition that :func:`partition_by_time` assigns to ``timestamp``."""
    return to_epoch_micros(timestamp) // duration_to_micros(interval)


def partition_by_hash(*keys: str, buckets: int) -> str:
    """Return a SQL expression that hash-partitions rows by ``keys``.

    More buckets reduce the data rewritten per upsert. Each bucket may contain many files.
    """
    return f"pmod(xxhash64({', '.join(keys)}), {buckets})"


class Table:
    """A Parquet table partitioned by the integer SQL expression ``partitioning``.

    An existing table keeps the partitioning it was created with. If ``schema`` is given, the table
    reads as empty before its first commit. A write may include a streaming ``batch_id``, which
    makes replays idempotent, and ``notes``, small metadata values committed with the rows.

    By default, writes shuffle each partition into a few files. Disable ``gathers`` to skip the
    shuffle when each task already writes to only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: str = UNPARTITIONED,
        schema: str | None = None,
        gathers: bool = True,
    ) -> None:
        self.spark = spark
        self._gathers = gathers
        self._schema_when_new = schema
        self.path = str(path).rstrip("/")
        self._files = FileSystem(spark)
        if version := self._latest_version():
            manifest_json = self._files.read_text(
                f"{self.path}/{_manifest_path(version)}"
            )
            self._listing = json.loads(manifest_json)
        else:
            self._listing = {
                "version": 0,
                "partitioning": partitioning,
                "schema": None,
                "folders": {},
                "replaced": [],
                "batch_id": -1,
                "notes": {},
            }

    @property
    def exists(self) -> bool:
        return self._listing["version"] > 0

    @property
    def parts(self) -> set[int]:
        """The IDs of the non-empty partitions."""
        return {part for parts in self._listing["folders"].values() for part in parts}

    @property
    def notes(self) -> Mapping[str, Any]:
        return self._listing["notes"]

    def has_batch(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self._listing["batch_id"]

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the partitions that ``rows`` would be written to."""
        return {part for (part,) in rows.select(self._part()).distinct().collect()}

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self._read(self._held(parts))

    def create(self, rows: DataFrame) -> "Table":
        """Create the table from ``rows`` if it does not exist."""
        if not self.exists:
            self.append(rows)
        return self

    def append(
        self, rows: DataFrame, batch_id: int | None = None, **notes: Any
    ) -> None:
        """Append ``rows`` without modifying existing data."""
        self.replace(rows, (), batch_id, **notes)

    def overwrite(
        self, rows: DataFrame, batch_id: int | None = None, **notes: Any
    ) -> None:
        """Overwrite the whole table with ``rows``."""
        self.replace(rows, self.parts, batch_id, **notes)

    def unseen(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Return rows whose keys are not in the table. Equal keys must share a partition."""
        if not self.parts:
            return rows
        return rows.join(self.read(self.parts_of(rows)), keys, "left_anti").select(
            rows.columns
        )

    def upsert(
        self,
        rows: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the affected partitions as ``merge(existing, rows)``. Expects one row per key."""
        if not self.parts or self.has_batch(batch_id):
            self.append(rows, batch_id)
            return
        with cached(rows):
            parts = self.parts_of(rows)
            if parts:
                self.replace(merge(self.read(parts), rows), parts, batch_id)

    def replace(
        self,
        rows: DataFrame,
        parts: Collection[int],
        batch_id: int | None = None,
        **notes: Any,
    ) -> None:
        """Atomically drop the partitions in ``parts`` and append ``rows``."""
        if not self.has_batch(batch_id):
            self._commit(
                rows,
                self._write(self._parted(rows)),
                self._held(parts),
                batch_id,
                notes,
            )

    def drop(self, parts: Collection[int]) -> None:
        """Drop whole partitions without running a Spark job."""
        self._commit(self.read(()), {}, self._held(parts), None, {})

    def fold(
        self,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        max_folders: int = MAX_FOLDERS,
    ) -> None:
        """Compact the newest folders with ``combine`` once there are more than ``max_folders``.

        An older folder is included only if it is not much larger than the newer ones combined, so
        each row is rewritten a logarithmic number of times as the table grows.
        """
        folders = self._listing["folders"]
        if len(folders) <= max_folders:
            return
        to_compact, total_bytes = {}, 0
        for folder, folder_parts in reversed(folders.items()):
            folder_bytes = sum(
                map(self._files.size, self._paths({folder: folder_parts}))
            )
            if len(to_compact) > 1 and folder_bytes > 2 * total_bytes:
                break
            to_compact[folder], total_bytes = folder_parts, total_bytes + folder_bytes
        rows = combine(self._read(to_compact))
        self._commit(rows, self._write(self._parted(rows)), to_compact, None, {})

    def sort_parts(
        self, parts: Collection[int], sort_cols: Sequence[str], rows_per_file: int
    ) -> None:
        """Sort and atomically rewrite the given partitions that changed since their last sort.

        Files hold consecutive ranges of ``sort_cols``, with one file per partition plus one per
        ``rows_per_file`` rows. Each task sorts one range, so ranges are split further when their
        uncompressed size would exceed ``spark.editpulse.sortBytes``, down to 100,000 rows each.
        """
        sorted_folders = self.notes.get("sorted", [])
        selected = self._held(parts)
        unsorted = self._held(
            {
                part
                for folder in selected.keys() - sorted_folders
                for part in selected[folder]
            }
        )
        if not unsorted:
            return
        rows = self._read(unsorted)
        written = self._write(
            rows.withColumn("part", self._part())
            .repartitionByRange(
                _range_partition_count(rows, rows_per_file), "part", *sort_cols
            )
            .sortWithinPartitions("part", *sort_cols)
        )
        sorted_folders = [*(self._listing["folders"].keys() & sorted_folders), *written]
        self._commit(rows, written, unsorted, None, {"sorted": sorted_folders})

    def vacuum(self) -> None:
        """Delete the files replaced by the last commit, if this process wrote them."""
        for name in self._listing["replaced"]:
            self._files.discard(f"{self.path}/{name}")

    def unused_folders(self) -> list[str]:
        """List folders the manifest does not reference. Purge them only when no writer is active."""
        on_disk = {
            f"{self.path}/data/{folder}/{name}"
            for folder in self._files.names(f"{self.path}/data")
            for name in self._files.names(f"{self.path}/data/{folder}")
            if name != "_SUCCESS"
        }
        return sorted(on_disk - set(self._paths(self._held(None))))

    def _commit(
        self,
        rows: DataFrame,
        written: PartitionsByFolder,
        dropped: PartitionsByFolder,
        batch_id: int | None,
        notes: Mapping[str, Any],
    ) -> None:
        old_manifest = self._listing
        folders = {
            folder: sorted(set(folder_parts) - set(dropped.get(folder, ())))
            for folder, folder_parts in {**old_manifest["folders"], **written}.items()
        }
        new_manifest = {
            **old_manifest,
            "version": old_manifest["version"] + 1,
            "schema": self._widened_schema(rows),
            "folders": {
                folder: folder_parts
                for folder, folder_parts in folders.items()
                if folder_parts
            },
            "replaced": [
                *_partition_paths(dropped),
                *(
                    f"data/{folder}"
                    for folder, folder_parts in folders.items()
                    if not folder_parts
                ),
                _manifest_path(old_manifest["version"]),
            ],
            "batch_id": old_manifest["batch_id"] if batch_id is None else batch_id,
            "notes": {**old_manifest["notes"], **notes},
        }
        if self._latest_version() != old_manifest["version"]:
            raise FileExistsError(
                f"another writer has changed the table at {self.path}"
            )
        # Replaced files are retained for one more commit so that in-flight reads can finish.
        self.vacuum()
        self._files.create_text(
            f"{self.path}/{_manifest_path(new_manifest['version'])}",
            json.dumps(new_manifest),
        )
        self._listing = new_manifest

    def _parted(self, rows: DataFrame) -> DataFrame:
        partitioned = rows.withColumn("part", self._part())
        if self._gathers and self._listing["partitioning"] != UNPARTITIONED:
            # Rebalance to write few files per partition while splitting large ones across tasks.
            return partitioned.hint("rebalance", "part")
        return partitioned

    def _write(self, partitioned: DataFrame) -> PartitionsByFolder:
        path = self._files.unique_path(f"{self.path}/data")
        partitioned.write.partitionBy("part").parquet(path)
        names = [
            name
            for name in self._files.adopt_contents(path)
            if name.startswith("part=")
        ]
        return {
            path.rpartition("/")[2]: [int(name.removeprefix("part=")) for name in names]
        }

    def _widened_schema(self, rows: DataFrame) -> str:
        """Return the table schema plus any new columns in ``rows``, which are null in older rows."""
        existing = self.read(()).dtypes if self.exists else []
        return ", ".join(
            f"`{name}` {dtype}" for name, dtype in dict(existing + rows.dtypes).items()
        )

    def _part(self) -> Column:
        return F.expr(self._listing["partitioning"])

    def _held(self, parts: Collection[int] | None) -> PartitionsByFolder:
        return {
            folder: selected
            for folder, folder_parts in self._listing["folders"].items()
            if (
                selected := [
                    part for part in folder_parts if parts is None or part in parts
                ]
            )
        }

    def _read(self, folders: PartitionsByFolder) -> DataFrame:
        schema = self._listing["schema"] or self._schema_when_new
        if schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self.spark.read.schema(schema).parquet(*self._paths(folders))

    def _paths(self, folders: PartitionsByFolder) -> list[str]:
        return [f"{self.path}/{name}" for name in _partition_paths(folders)]

    def _latest_version(self) -> int:
        names = self._files.names(f"{self.path}/versions")
        return max(
            (int(name.removesuffix(".json")) for name in names if name[0] != "_"),
            default=0,
        )


def _range_partition_count(rows: DataFrame, rows_per_file: int) -> int:
    """Return the number of range partitions to use when sorting ``rows``.

    The size is estimated from the rows themselves, since their files may be much smaller.
    """
    lengths = [
        F.coalesce(F.octet_length(rows[index].cast("string")), F.lit(0))
        for index, field in enumerate(rows.schema)
        if not isinstance(field.dataType, (BooleanType, DatetimeType, NumericType))
    ]
    row_bytes = sum(lengths, F.lit(_BYTES_PER_FIELD * len(rows.columns)))
    row_count, total_bytes = rows.agg(F.count("*"), F.sum(row_bytes)).first()
    max_bytes = int(rows.sparkSession.conf.get(SORT_SETTING, str(_DEFAULT_SORT_BYTES)))
    return 1 + max(
        row_count // rows_per_file,
        min((total_bytes or 0) // max_bytes, row_count // _MIN_FILE_ROWS),
    )


def _manifest_path(version: int) -> str:
    return f"versions/{version:012d}.json"


def _partition_paths(folders: PartitionsByFolder) -> list[str]:
    return [
        f"data/{folder}/part={part}"
        for folder, parts in folders.items()
        for part in parts
    ]
