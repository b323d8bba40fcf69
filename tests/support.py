"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from daybook import schemas
from daybook.sources.feeds import FEED_SCHEMAS

SAVED_AT = datetime(2026, 3, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

Record = Mapping | Sequence


def get_dataset_dir(scale: str) -> str:
    """Return the directory of the generated dataset for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(records: Iterable[Record], schema: schemas.Schema) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from dictionaries that may omit columns."""
    row_dicts = [
        (
            record
            if isinstance(record, Mapping)
            else dict(zip(schema, record, strict=True))
        )
        for record in records
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in schema.items()}),
    )


def frame(
    spark: SparkSession, records: Iterable[Record], schema: schemas.Schema
) -> DataFrame:
    """Create a small DataFrame from records and a schema."""
    return spark.createDataFrame(
        make_arrow_table(records, schema), schemas.to_ddl(schema)
    )


def make_note(
    path: str, text: str, person_id: int = 1, saved_at: datetime = SAVED_AT
) -> dict:
    """Build one record for the notes feed."""
    return {
        "person_id": person_id,
        "note_path": path,
        "saved_at": saved_at,
        "note_text": text,
    }


def make_front_matter(**entries: object) -> str:
    """Build note text containing only the given front matter entries."""
    return "".join(
        ["---\n", *(f"{key}: {value}\n" for key, value in entries.items()), "---\n"]
    )


def make_notes_df(spark: SparkSession, text_by_path: Mapping[str, str]) -> DataFrame:
    """Create a journal notes DataFrame for one person from a mapping of paths to note text."""
    return frame(
        spark,
        [make_note(path, text) for path, text in text_by_path.items()],
        schemas.JOURNAL_NOTES,
    )


def write_feeds(folder: Path, **records_by_feed: Iterable[Record] | None) -> str:
    """Write the input feeds as Parquet. Omitted feeds are written empty; feeds passed as ``None`` are skipped."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed, schema in FEED_SCHEMAS.items():
        if (records := records_by_feed.get(feed, [])) is not None:
            pq.write_table(
                make_arrow_table(records, schema), folder / f"{feed}.parquet"
            )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the feeds registered as views."""
    with duckdb.connect() as connection:
        for feed in FEED_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{feed}.parquet").create_view(feed)
        return connection.sql(sql).to_arrow_table()


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of row tuples."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    column_values = (
        arrow_table[column].to_pylist()
        for column in columns or arrow_table.column_names
    )
    return sort_rows(zip(*column_values, strict=True))


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot change the order. Nulls sort last."""

    def sort_key(record: tuple) -> tuple:
        non_float_key = [
            (True, 0) if value is None or isinstance(value, float) else (False, value)
            for value in record
        ]
        return non_float_key, [
            value if isinstance(value, float) else math.inf for value in record
        ]

    return sorted(records, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the table has the same columns, types and rows as the SQL result."""
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows(actual), rows(expected))


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
