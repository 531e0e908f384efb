"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quayside.frames import local_frame
from quayside.sources.records import record_types
from quayside.sources.store import Store
from quayside.spec import FeedSpec

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2026-01-01."""
    return date(2026, 1, 1) + timedelta(days=day_number - 1)


def midnight(day_number: int) -> datetime:
    return datetime.combine(day(day_number), datetime.min.time())


def create_df(spark, schema: str, rows) -> DataFrame:
    """``columns`` reads like "id string, amount decimal(18,4)"."""
    # Pass timestamps as strings to avoid time zone conversion.
    rows = [
        tuple(
            value.isoformat() if isinstance(value, datetime) else value for value in row
        )
        for row in rows
    ]
    return local_frame(
        spark, rows, dict(column.split() for column in schema.split(", "))
    )


def records(spark, spec: FeedSpec, rows, first_id: int = 1) -> DataFrame:
    """Create feed records from rows of a day number followed by string fields. IDs are assigned in input order."""
    rows_with_ids = [
        (n, day(row[0]), "web.csv", *row[1:])
        for n, row in enumerate(rows, start=first_id)
    ]
    return local_frame(spark, rows_with_ids, record_types(spec))


def make_sale(
    day_number: int,
    ticket: str,
    quantity="1",
    product="p",
    client="c",
    sold_at="2026-01-01 10:00:00",
) -> tuple:
    """Build a sale row for ``records`` with a cost of 1 and a price of 2."""
    return day_number, ticket, product, sold_at, client, quantity, "1", "2"


def table(spark, spec: FeedSpec, rows) -> DataFrame:
    """Create a feed table DataFrame from rows of business values, load day number and, for dimensions, active flag."""
    num_fields = len(spec.fields)
    table_rows = [
        (
            *row[:num_fields],
            "old.csv",
            midnight(row[num_fields]),
            *row[num_fields + 1 :],
            spec.name,
        )
        for row in rows
    ]
    return local_frame(spark, table_rows, spec.table_types)


def deliver(
    root: Path,
    spec: FeedSpec,
    day_number: int,
    *lines: str,
    sender: str = "SHOP",
    header: str | None = None,
):
    """Write a feed file to the directory for the given day."""
    path = (
        root
        / f"{day(day_number):%Y%m%d}"
        / f"{sender}_{day(day_number):%Y%m%d}_{spec.name}.csv"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    header = spec.delimiter.join(spec.columns).upper() if header is None else header
    path.write_bytes("\n".join([header, *lines]).encode())
    return path


def write_table(output_dir: Path, name: str, types: dict[str, str], rows) -> None:
    schema = pa.schema({column: ARROW_TYPES[dtype] for column, dtype in types.items()})
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], schema),
        output_dir / f"{name}.parquet",
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def versions(store: Store, spec: FeedSpec) -> list[tuple]:
    """Return a dimension's rows as tuples of key, load day of month, attributes and active flag."""
    rows = collect_sorted_rows(
        store.read(spec.table),
        *spec.key,
        "dt_insertion",
        *spec.attributes,
        "bl_ligne_active",
    )
    return [
        tuple(value.day if isinstance(value, datetime) else value for value in row)
        for row in rows
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once ``df`` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_equals_sql(
    result: pa.Table, sql: str, data_dir: Path, ignored_columns: tuple[str, ...] = ()
) -> None:
    """Assert that ``result`` and the DuckDB query are equal as multisets of rows.

    ``ignored_columns`` are the result columns that the SQL omits.
    """

    def count_rows(rows) -> Counter:
        return Counter(
            tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
            for row in rows
        )

    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        relation = connection.sql(sql)
        columns = relation.columns
        expected = count_rows(relation.fetchall())
    assert [
        column for column in result.column_names if column not in ignored_columns
    ] == columns
    actual = count_rows(zip(*(result[column].to_pylist() for column in columns)))
    assert (list(expected - actual)[:5], list(actual - expected)[:5]) == ([], [])
