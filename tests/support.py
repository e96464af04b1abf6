"""Helpers for building test tables and comparing results."""

import json
import math
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from chatweir.plans.sql import load_statement
from chatweir.sources.landed import SCHEMAS

NOON = datetime(2025, 3, 30, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def after_noon(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``, the reference time for test data."""
    return NOON + timedelta(seconds=seconds)


def make_record(
    offset: int,
    seconds: float,
    channel: str = "lofi",
    nickname: str = "kim",
    msg: str = "gg",
) -> tuple:
    """Build a synthetic topic record published ``seconds`` after noon."""
    payload = {
        "channelName": channel,
        "chat_type": "채팅",
        "nickname": nickname,
        "msg": msg,
    }
    return offset, 0, after_noon(seconds), json.dumps(payload).encode()


def make_frame(
    frame_id: int, seconds: float, channel: str = "c", shard: int = 0, items: int = 1
) -> tuple:
    """Build a synthetic chat frame with one message per sender, sent and received ``seconds`` after noon."""
    sent_ms = int(after_noon(seconds).timestamp() * 1000)
    body = [
        {
            "uid": f"u{n}",
            "profile": '{"nickname": "kim"}',
            "msg": "gg",
            "msgTime": sent_ms,
        }
        for n in range(items)
    ]
    return (
        frame_id,
        channel,
        shard,
        after_noon(seconds),
        json.dumps({"cmd": 93101, "bdy": body}),
    )


def lookup(
    lookup_id: int, seconds: float, channel: str = "c", name: str = "lofi"
) -> tuple:
    """Build a synthetic row for a successful channel name lookup."""
    return (
        lookup_id,
        channel,
        after_noon(seconds),
        200,
        json.dumps({"content": {"channelName": name}}),
    )


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in (column_def.split() for column_def in schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of a landed table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def append_landed_file(data_dir: Path, table: str, rows: Iterable[tuple]) -> None:
    """Atomically append a Parquet file to a landed table, so a running stream never reads a partial file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"part-{len(list_files_recursively(table_dir)):04d}.parquet"
    )


def list_files_recursively(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


def get_query_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving row order and converting timestamps to UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    ]


def run_sql(data_dir: str | Path, sql: str, *extra_tables: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the landed tables and any ``extra_tables`` in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in (*SCHEMAS, *extra_tables):
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""

    def sort_key(row: tuple) -> str:
        return repr(
            [
                round(value, 6) + 0.0 if isinstance(value, float) else value
                for value in row
            ]
        )

    def values_match(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, abs_tol=1e-12) if both_floats else left == right
        )

    rows = actual if isinstance(actual, list) else collect_rows(actual)
    for row, expected_row in zip(
        sorted(rows, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"


def assert_matches_statement(df: DataFrame, data_dir: str | Path, name: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of the SQL statement ``name``."""

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [(field.name, field.type.id) for field in table.schema]

    actual = df.toArrow()
    expected = run_sql(data_dir, load_statement(name))
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def run_concurrently(
    calls: dict[Hashable, Callable[[], object]],
) -> dict[Hashable, Future]:
    """Run ``calls`` in a thread pool, since small jobs spend most of their time in single-threaded query planning."""
    with ThreadPoolExecutor(7) as pool:
        return {key: pool.submit(call) for key, call in calls.items()}


def selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the ``name`` parameter of each test in this session that uses the requesting fixture."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
