"""Helpers for building small test inputs and comparing results."""

import importlib
import inspect
import json
import math
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wakeline import schema

TABLE_SCHEMAS = {
    "state_history": schema.HISTORY,
    "state_messages": schema.MESSAGES,
    "state_snapshots": schema.SNAPSHOTS,
    "send_receipts": schema.RECEIPTS,
    "viewer_requests": schema.REQUESTS,
    "watch_boxes": schema.BOXES,
}
NAN, INF = float("nan"), float("inf")


def at(epoch_seconds: float) -> datetime:
    """Convert epoch seconds to a timezone-naive datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def make_arrow_table(spark_schema, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(spark, spark_schema, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(spark_schema, rows), spark_schema)


def report(icao24, time, lat=37.0, lon=127.0, **fields) -> dict:
    """Build a history row that uses ``time`` as its position, last contact and ingestion time."""
    timestamps = {
        "time_position": time,
        "last_contact": time,
        "ingest_ts": at(time or 0),
    }
    return {"icao24": icao24, "latitude": lat, "longitude": lon, **timestamps, **fields}


def make_history_df(spark, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schema.HISTORY, rows)


def message(sequence_no: int, payload, **overrides) -> dict:
    """Build a message log row. Dict payloads are serialized to JSON; strings are used as is."""
    if isinstance(payload, dict):
        overrides.setdefault("partition_key", str(payload.get("icao24")))
        payload = json.dumps(
            {name: value for name, value in payload.items() if name != "ingest_ts"}
        )
    defaults = {"publish_id": 1, "arrived_at": at(0), "partition_key": "k"}
    return {**defaults, "sequence_no": sequence_no, "payload": payload, **overrides}


def make_messages_df(spark, payloads: Iterable, first: int = 0) -> DataFrame:
    return make_df(
        spark,
        schema.MESSAGES,
        (message(seq_no, payload) for seq_no, payload in enumerate(payloads, first)),
    )


def make_fetch_row(snapshot_id: int, body, **overrides) -> dict:
    """Build a snapshot row for a successful fetch. Dict bodies are serialized to JSON; strings are used as is."""
    body = json.dumps(body) if isinstance(body, dict) else body
    defaults = {"feed_id": 1, "fetched_at": at(1000 + snapshot_id), "http_status": 200}
    return {**defaults, "snapshot_id": snapshot_id, "body": body, **overrides}


def vector(row: dict) -> list:
    return [row.get(name) for name in schema.STATE_COLUMNS]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values before floats so that rounding errors cannot misalign the rows being compared."""
    exact_values = [
        value
        for value in row
        if value is not None and not isinstance(value, (float, list))
    ]
    rounded_floats = [
        f"{round(value, 7) + 0.0:.7g}" for value in row if isinstance(value, float)
    ]
    return [value is None for value in row], exact_values, rounded_floats


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic ascending order, with null-free rows first."""
    return sorted(
        _to_tuples((df.select(*columns) if columns else df).toArrow()), key=_sort_key
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-10,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_sort_key)
    )
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert left == right or _values_match(
            left, right, tolerance
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def shuffle_files(spark) -> Iterator[dict[Path, int]]:
    """Yield a dict that tracks the size of each shuffle file a local session writes during the block."""
    local_dirs = [
        Path(path)
        for path in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ]
    file_sizes, stop_event = {}, threading.Event()

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def record_sizes() -> None:
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size

    def poll_sizes() -> None:
        while not stop_event.wait(0.05):
            record_sizes()

    existing_files = list_shuffle_files()
    poll_thread = threading.Thread(target=poll_sizes)
    poll_thread.start()
    try:
        yield file_sizes
    finally:
        stop_event.set()
        poll_thread.join()
        record_sizes()


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query after loading the tables it references from ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if name in sql:
                connection.execute(
                    f"CREATE TABLE {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
                )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: Path | str, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, sql))


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)

    def get_dtypes(table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"{get_dtypes(actual)} != {get_dtypes(expected)}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def queries_with_sql(*modules: str) -> dict[str, tuple]:
    """Return ``{name: (query, sql)}`` for queries in these plan modules that have a SQL statement of the same name."""
    queries = {}
    for module in modules:
        plans, statements = (
            importlib.import_module(f"wakeline.plans.{module}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, query in inspect.getmembers(plans, inspect.isfunction):
            if query.__module__ == plans.__name__ and hasattr(statements, name.upper()):
                queries[name] = query, getattr(statements, name.upper())
    return queries
