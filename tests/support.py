"""Building small input tables, and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import uuid
import zlib
from collections import Counter
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

from dealmeter.definitions import render_sql_definition
from dealmeter.relational import ordered
from dealmeter.senders import Rejected, Request, Sender
from dealmeter.sources.schemas import SCHEMAS

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

_LINES_SCHEMA = "array<struct<line_id: string, product_id: string>>"
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,6)": pa.decimal128(18, 6),
    "array<string>": pa.list_(pa.string()),
    "lines": pa.list_(pa.struct({"line_id": pa.string(), "product_id": pa.string()})),
}


def timestamp_at(seconds: float = 0, *, days: int = 0) -> dt.datetime:
    """An instant relative to the start of 2025."""
    return START + dt.timedelta(days=days, seconds=seconds)


def make_webhook(message_id: int, opportunity_id: str, seconds: float = 0) -> tuple:
    """A row of api_message that asks for a deal to be provisioned."""
    payload = json.dumps({"body": json.dumps({"Opportunity_Id": opportunity_id})})
    return (message_id, "webhook", timestamp_at(seconds), payload)


def append_parquet_file(folder: Path, table: str, records: list[tuple]) -> None:
    """Add one Parquet file to a folder. Columns that a tuple leaves off at its end are null."""
    columns = (
        column.split()
        for column in SCHEMAS[table].replace(_LINES_SCHEMA, "lines").split(", ")
    )
    schema = pa.schema({name: _ARROW_TYPES[kind] for name, kind in columns})
    content = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )
    folder.mkdir(parents=True, exist_ok=True)
    # A running stream ignores the hidden name, so it never sees half a file.
    pq.write_table(content, folder / "_landing")
    (folder / "_landing").rename(folder / f"{uuid.uuid4().hex}.parquet")


def write_tables(folder: Path, **tables: list[tuple]) -> Path:
    """Write every input table under ``folder``, the longer ones in several files."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        records = tables.get(name, [])
        n_files = 3 if len(records) > 50 else 1
        for number in range(n_files):
            append_parquet_file(
                folder / f"{name}.parquet", name, records[number::n_files]
            )
    return folder


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """The rows as tuples, sorted with nulls first, and with timestamps in UTC."""
    records = _to_tuples((frame.select(*columns) if columns else frame).toArrow())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(source: Path, statement: str) -> pa.Table:
    """Run DuckDB SQL over a folder of input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = source / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement).arrow())


def get_sql_definition_rows(source: Path, name: str, *columns: str) -> list[tuple]:
    """The rows of one of the library's SQL definitions as tuples, in no order."""
    table = run_sql(source, render_sql_definition(name))
    return _to_tuples(table.select(columns) if columns else table)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Check for the same column names and the same rows, repeats included."""
    assert actual.column_names == expected.column_names, actual.column_names
    found = Counter(_to_tuples(actual))
    wanted = Counter(_to_tuples(expected))
    extra = list(found - wanted)
    missing = list(wanted - found)
    assert not extra and not missing, f"extra: {extra[:5]}, missing: {missing[:5]}"


def physical_plan(frame: DataFrame) -> str:
    """The plan as text; once the frame has been collected, as it was finally run."""
    return frame._jdf.queryExecution().executedPlan().toString()


class Scan(NamedTuple):
    """One pass over Parquet files: where they are, the columns they hold, and those it reads."""

    path: str
    held: set[str]
    read: set[str]


def get_plan_scans(frame: DataFrame) -> list[Scan]:
    """The scans in a frame's plan."""
    leaves = frame._jdf.queryExecution().sparkPlan().collectLeaves()
    return [
        Scan(
            leaf.relation().location().rootPaths().mkString(" "),
            set(leaf.relation().dataSchema().fieldNames()),
            set(leaf.requiredSchema().fieldNames()),
        )
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]


def capture_scans(monkeypatch) -> list[Scan]:
    """A list that from now on gains the scans of every frame that is written."""
    write, scans = DataFrameWriter.parquet, []

    def watching(self, path):
        scans.extend(get_plan_scans(self._df))
        write(self, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", watching)
    return scans


def use_tiny_slices(monkeypatch) -> None:
    """Have even small groups cut into slices, as only very large ones normally are."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 3)
    monkeypatch.setattr(ordered, "SAMPLES_PER_SLICE", 2)


class FakeRemote:
    """Stands in for the remote systems, and records in a folder the calls that tasks make."""

    def __init__(self, folder: Path) -> None:
        self._folder = folder
        self._reported: set[Path] = set()
        folder.mkdir()

    def sender(self, *rejects: str) -> Sender:
        """A sender that rejects the keys with the given prefixes, and accepts the others."""
        folder = self._folder

        def send(request: Request) -> int:
            (folder / uuid.uuid4().hex).write_text(json.dumps(request))
            if request.request_key.startswith(rejects):
                raise Rejected("not today")
            return zlib.crc32(request.request_key.encode())

        return send

    def new_calls(self) -> list[Request]:
        """The calls since this was last asked."""
        files = set(self._folder.iterdir()) - self._reported
        self._reported |= files
        return sorted(Request(*json.loads(file.read_text())) for file in files)

    def new_keys(self) -> list[str]:
        """The request keys of the calls since this was last asked."""
        return [call.request_key for call in self.new_calls()]


def created_id(request_key: str) -> int:
    """The id that ``Remote`` gives to an accepted request."""
    return zlib.crc32(request_key.encode())


class InjectedFailure(Exception):
    """Raised by a test to cut a job short."""


def inject_failure(
    monkeypatch, owner: type, method: str, when=lambda *arguments: True
) -> None:
    """Make the first call of a method whose arguments meet ``when`` raise ``Stop``."""
    original = getattr(owner, method)

    def stopping(self, *arguments):
        if when(*arguments):
            monkeypatch.setattr(owner, method, original)
            raise InjectedFailure
        return original(self, *arguments)

    monkeypatch.setattr(owner, method, stopping)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
