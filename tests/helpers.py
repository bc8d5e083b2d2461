"""Helpers for building small test inputs and comparing results."""

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from editpulse.functions.events import with_defaults
from editpulse.operators.skew import BROADCAST_SETTING
from editpulse.sources.inputs import SCHEMAS

START = datetime(2025, 4, 13, 12, 0, tzinfo=timezone.utc)
NO_BROADCASTS = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), _arrow_schema(name))


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def append_input_file(data_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to an input table."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / f"_{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(name, rows), temp_path)
    temp_path.rename(table_dir / temp_path.name[1:])


def read_table_rows(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_change(
    seconds: float, site="en", user="ann", new=None, old=None, **overrides
) -> dict:
    return {
        "event_time": at(seconds),
        "partition_no": 0,
        "change_type": "edit",
        "server_name": site,
        "user_name": user,
        "page_length": {"new_len": new, "old_len": old},
        **overrides,
    }


def with_sequence_numbers(
    rows: Iterable[Mapping], column: str = "seq", start: int = 1
) -> list[dict]:
    return [{column: seq, **row} for seq, row in enumerate(rows, start)]


def events(spark: SparkSession, changes: Iterable[Mapping]) -> DataFrame:
    return with_defaults(make_df(spark, "wiki_changes", with_sequence_numbers(changes)))


def make_record(
    offset: int, seconds: float, value: Mapping | str | None = "{}", partition=0
) -> dict:
    payload = json.dumps(value) if isinstance(value, Mapping) else value
    return {
        "record_offset": offset,
        "partition_no": partition,
        "record_time": at(seconds),
        "record_value": payload,
    }


def make_line(line_id: int, seconds: float, text: str | None) -> dict:
    return {
        "line_id": line_id,
        "connection_id": 1,
        "received_at": at(seconds),
        "line_text": text,
    }


def make_message(
    message_id: int, seconds: float, value, channel="stats", deployment=1
) -> dict:
    return {
        "message_id": message_id,
        "deployment_id": deployment,
        "channel": channel,
        "record_time": at(seconds),
        "record_value": json.dumps(value) if isinstance(value, (dict, list)) else value,
    }


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(tuple(row.values()) for row in collect_dicts(selected_df))


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    actual_rows, expected_rows = (
        _sort_rows(tuple(row.values()) for row in table.to_pylist())
        for table in (actual_table, expected_table)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (type(value).__name__, 0 if value is None else value)
            for value in floats_last
        ]

    return sorted(rows, key=sort_key)


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
