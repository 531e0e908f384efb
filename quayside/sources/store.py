"""A directory of Parquet tables with atomic multi-table commits.

Spark writes every change to a new directory, called a *part*. A small versioned JSON manifest, written
last, lists the parts of each table. Readers use the latest manifest, so they never see a partial
write, and a failed run leaves only unreferenced directories. Nothing is overwritten, and a run
deletes only directories that it wrote itself. Only one process may write to a store at a time.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when

from quayside.filesystem import FileSystem, glob_escape
from quayside.frames import conform_to_schema, ddl, empty_frame
from quayside.session import map_concurrently

# Path prefix for parts managed by the store. These paths are relative so that the store can be moved.
_INTERNAL_PREFIX = "<store>/"
_TABLE_COLUMN = "part_table"
_LABEL_COLUMN = "part_label"


@dataclass(frozen=True)
class Part:
    """A subset of a table's rows. The optional label identifies the partition, such as a batch or a month."""

    table: str
    path: str
    label: str = ""


@dataclass(frozen=True)
class Change:
    """Parts to add and remove across tables, and progress markers to set. A marker set to None is cleared."""

    add: Sequence[Part] = ()
    remove: Sequence[Part] = ()
    marks: Mapping[str, Any] = field(default_factory=dict)


class Store:
    """A snapshot of the tables under ``root``, taken when opened and updated by this instance's commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._lock = threading.RLock()
        latest_manifest = self._files.last_match(f"{self.root}/commits", "[0-9]*.json")
        self._version = (
            int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
        )
        state = (
            json.loads(self._files.read_text(self._commit_path(self._version)))
            if latest_manifest
            else {}
        )
        self._types: dict[str, dict[str, str]] = state.get("types", {})
        self._parts = [Part(**part) for part in state.get("parts", [])]
        self._marks: dict[str, Any] = state.get("marks", {})

    @property
    def tables(self) -> list[str]:
        return list(self._types)

    @property
    def marks(self) -> Mapping[str, Any]:
        """Progress markers that jobs committed with their data, such as the batches already loaded."""
        return self._marks

    def parts(self, *tables: str, labels: Iterable[str] | None = None) -> list[Part]:
        label_filter = None if labels is None else set(labels)
        return [
            part
            for part in self._parts
            if part.table in tables
            and (label_filter is None or part.label in label_filter)
        ]

    def read(self, table: str, parts: Iterable[Part] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given parts."""
        if table not in self._types:
            raise LookupError(f"the store at {self.root} has no table {table}")
        return self.read_parts(
            self.parts(table) if parts is None else parts, self._types[table]
        )

    def read_parts(self, parts: Iterable[Part], schema: Mapping[str, str]) -> DataFrame:
        """Read parts from any tables using the given schema."""
        if paths := [glob_escape(self._locate(part.path)) for part in parts]:
            return self.spark.read.schema(ddl(schema)).parquet(*paths)
        return empty_frame(self.spark, schema)

    def location(self, part: Part) -> str:
        return self._files.absolute(self._locate(part.path))

    def can_read(self, part: Part) -> bool:
        """Return whether a part's directory still exists, even if no table references it."""
        return self._files.exists(self._locate(part.path))

    def create_views(self) -> None:
        """Register the current snapshot of each table as a Spark SQL temporary view."""
        for table in self.tables:
            self.read(table).createOrReplaceTempView(table)

    def create(
        self,
        schemas: Mapping[str, Mapping[str, str]],
        existing: Mapping[str, str] | None = None,
    ) -> None:
        """Create empty tables from their schemas, replacing any tables with the same names.

        A table listed in ``existing`` starts with the Parquet data at that path. The data is read
        in place, so registering a large table never copies or modifies it.
        """
        with self._lock:
            self._types.update(
                {table: dict(schema) for table, schema in schemas.items()}
            )
            external_parts = [
                Part(table, path) for table, path in (existing or {}).items()
            ]
            self.commit(Change(add=external_parts, remove=self.parts(*schemas)))

    def declare(self, table: str, schema: Mapping[str, str]) -> None:
        """Register an empty table if it does not exist. The schema is persisted with the next commit."""
        with self._lock:
            self._types.setdefault(table, dict(schema))

    def new_part(self, table: str, schema: Mapping[str, str], label: str) -> Part:
        """Allocate a part for the caller to write at its ``location``."""
        self.declare(table, schema)
        return Part(table, self._new_path(table), label)

    def write(
        self, table: str, rows: DataFrame, by: Column | None = None, prefix: str = ""
    ) -> list[Part]:
        """Stage rows as parts, which are not visible to readers until committed.

        Writes a single part, or one per value of ``by``, labelled with ``prefix`` and that value. Columns
        outside the table's schema are also written, but are only accessible through ``read_parts``.
        """
        self.declare(table, dict(rows.dtypes))
        schema = self._types[table]
        conformed_df = conform_to_schema(
            rows,
            schema,
            keep=[column for column in rows.columns if column not in schema],
        )
        path = self._new_path(table)
        if by is None:
            conformed_df.write.parquet(self._locate(path))
            return [Part(table, path)]
        conformed_df.withColumn(_LABEL_COLUMN, by).write.partitionBy(
            _LABEL_COLUMN
        ).parquet(self._locate(path))
        return [
            Part(table, directory, prefix + label)
            for label, directory in self._partitions(path).items()
        ]

    def route(
        self,
        rows: DataFrame,
        conditions: Mapping[str, Column],
        by: Column | None = None,
        prefix: str = "",
    ) -> list[Part]:
        """Like ``write``, but route each row to the first matching table in ``conditions``, in a single pass.

        A new table takes the schema of ``rows``. An existing table's schema must be a subset of it.
        """
        for table in conditions:
            self.declare(table, dict(rows.dtypes))
            if missing_columns := self._types[table].items() - set(rows.dtypes):
                raise ValueError(
                    f"the rows for {table} lack the columns {sorted(missing_columns)}"
                )
        table_names = list(conditions)
        path = self._new_path(next(iter(conditions)))
        # The writer sorts by the partition columns, and integers sort several times faster than strings.
        table_index = coalesce(
            *(when(conditions[name], i) for i, name in enumerate(table_names)), lit(-1)
        )
        partition_columns = (
            {_TABLE_COLUMN: table_index}
            if by is None
            else {_TABLE_COLUMN: table_index, _LABEL_COLUMN: by}
        )
        rows.withColumns(partition_columns).write.partitionBy(
            *partition_columns
        ).parquet(self._locate(path))

        table_dirs = self._partitions(path)
        if "-1" in table_dirs:
            raise ValueError(f"some rows belong to none of the tables {table_names}")
        return [
            Part(table_names[int(i)], directory, prefix + label)
            for i, table_dir in table_dirs.items()
            for label, directory in (
                {"": table_dir} if by is None else self._partitions(table_dir)
            ).items()
        ]

    def commit(self, *changes: Change) -> None:
        """Commit the changes atomically."""
        with self._lock:
            parts, markers = self._parts, self._marks
            for change in changes:
                removed = set(change.remove)
                parts = [part for part in parts if part not in removed] + list(
                    change.add
                )
                markers = {
                    name: value
                    for name, value in {**markers, **change.marks}.items()
                    if value is not None
                }
            state = {
                "types": self._types,
                "parts": [asdict(part) for part in parts],
                "marks": markers,
            }
            self._files.write_text(
                self._commit_path(self._version + 1), json.dumps(state)
            )
            self._version, self._parts, self._marks = self._version + 1, parts, markers

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them as written."""
        parts = self.write(table, rows)
        self.commit(Change(add=parts))
        return self.read(table, parts)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace a table's contents and return the result. ``rows`` may be derived from the same table."""
        self.replace_all({table: rows})
        return self.read(table)

    def split(
        self,
        rows: DataFrame,
        conditions: Mapping[str, Column],
        by: Column | None = None,
    ) -> DataFrame:
        """Replace each table with the rows that ``route`` assigns to it, and return all rows as written."""
        parts = self.route(rows, conditions, by)
        self.commit(Change(add=parts, remove=self.parts(*conditions)))
        return self.read_parts(parts, dict(rows.dtypes))

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[Part]:
        """Write one part per table concurrently."""
        parts_per_table = map_concurrently(
            self.spark, lambda table: self.write(table, tables[table]), tables
        )
        return [part for parts in parts_per_table for part in parts]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables in one commit."""
        self.commit(Change(add=self.write_all(tables), remove=self.parts(*tables)))

    def leftovers(self, *tables: str) -> list[str]:
        """List unreferenced directories of the given tables (default: all): replaced, purged, or from a failed run.

        They are safe to delete when no job is running and the summary tables are up to date.
        """
        referenced_paths = {self._locate(part.path) for part in self._parts}
        ancestor_paths = {
            path.rsplit("/", depth)[0] for path in referenced_paths for depth in (1, 2)
        }

        def find_unreferenced(directory: str) -> Iterator[str]:
            for path in (
                f"{directory}/{name}" for name in self._files.names(directory)
            ):
                if path in ancestor_paths:
                    yield from find_unreferenced(path)
                elif path not in referenced_paths:
                    yield path

        return [
            path
            for table in tables or self._types
            for path in find_unreferenced(f"{self.root}/{table}")
        ]

    def free(self, *tables: str) -> tuple[int, int]:
        """Delete the unreferenced directories that this instance wrote.

        Return the number of bytes freed and the number of unreferenced data files remaining.
        """
        freed_bytes = 0
        for directory in filter(self._files.is_own, self.leftovers(*tables)):
            freed_bytes += sum(self._files.data_files(directory))
            self._files.remove(directory)
        return freed_bytes, sum(
            len(self._files.data_files(directory))
            for directory in self.leftovers(*tables)
        )

    def _partitions(self, path: str) -> dict[str, str]:
        """Return the partition directories under ``path``, keyed by partition value."""
        return {
            unquote(name.partition("=")[2]): f"{path}/{name}"
            for name in self._files.names(self._locate(path))
        }

    def _new_path(self, table: str) -> str:
        return _INTERNAL_PREFIX + self._files.new_folder(
            f"{self.root}/{table}/"
        ).removeprefix(f"{self.root}/")

    def _locate(self, path: str) -> str:
        return (
            f"{self.root}/{path.removeprefix(_INTERNAL_PREFIX)}"
            if path.startswith(_INTERNAL_PREFIX)
            else path
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"
