"""Read and write relational database tables over JDBC.

Executors transfer rows directly to and from the database. The driver's connection only runs SQL statements.
Spark's JDBC writer commits once per task, and a task may run twice, so rows are never written directly to the
target table. They are staged, counted, and then copied with a single ``INSERT ... SELECT``. Timestamps are
read and written as strings, because JDBC would convert them using each process's time zone.

Every table has two extra indexed columns: ``key_digest``, a hash of the key that compares exactly under any
collation, and ``read_slot``, the partition column that distributes rows evenly across read tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quayside.frames import conform_to_schema
from quayside.scratch import materialize, scratch_scope
from quayside.sources.dialects import dialect_of
from quayside.spec import FeedSpec

SETTINGS_PREFIX = "spark.quayside.jdbc."

_READ_SLOTS = 1024
_STAGING_ATTEMPTS = 5
_SLOT_COLUMN = '"READ_SLOT"'
_DIGEST_COLUMN = '"KEY_DIGEST"'
_DIGEST_TYPE = "VARCHAR(64)"
_ACTIVE_FLAG_COLUMN = '"BL_LIGNE_ACTIVE"'
_SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "DECIMAL(19,0)",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
}


@dataclass(frozen=True)
class Table:
    """Table definition. ``optional`` columns are nullable, and ``unbounded`` columns hold text of any length."""

    name: str
    types: Mapping[str, str]
    key: Sequence[str]
    optional: Collection[str] = ()
    unbounded: Collection[str] = ()

    @classmethod
    def of(cls, table: Table | FeedSpec) -> Table:
        if isinstance(table, Table):
            return table
        nullable_columns = [f.name for f in table.fields if not f.required]
        unbounded_columns = [
            f.name for f in table.fields if f.is_text and f.max_length is None
        ]
        return cls(
            table.table,
            table.table_types,
            table.key,
            nullable_columns,
            unbounded_columns,
        )

    @property
    def has_flag(self) -> bool:
        return "bl_ligne_active" in self.types


@dataclass(frozen=True)
class Database:
    """JDBC client. ``connections`` limits concurrent tasks, and ``properties`` are passed to JDBC unchanged.

    Strings with a declared max length use columns of ``text_length`` bytes. Longer values raise, never truncate.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_length: int = 4000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create a client from ``spark.quayside.jdbc.url`` and the other settings under that prefix.

        A local session with no URL falls back to an embedded in-memory database, visible only to its own process.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = settings.pop("url", None) or _create_embedded_db_url(spark)
        connections = int(settings.pop("connections", cls.connections))
        text_length = int(settings.pop("textLength", cls.text_length))
        return cls(spark, url, settings, connections, text_length)

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], int]]:
        """Yield a function that runs a statement and returns its affected row count. Roll back if the block raises."""
        with self._connection() as connection:
            yield lambda statement: connection.createStatement().executeLargeUpdate(
                statement
            )

    def execute(self, *statements: str) -> list[int]:
        """Run the statements in a single transaction and return the affected row count of each."""
        with self.transaction() as execute_update:
            return [execute_update(statement) for statement in statements]

    def first_row(self, query: str) -> list[str | None]:
        """Return the query's first row as strings, in the database's own format."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return [
                result_set.getString(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]

    def count(self, table: Table | FeedSpec) -> tuple[int, int | None]:
        """Count total and active rows in the database. The active count is None if the table has no active flag."""
        table = Table.of(table)
        active_count_sql = (
            f"COUNT(CASE WHEN {_ACTIVE_FLAG_COLUMN} = 1 THEN 1 END)"
            if table.has_flag
            else "0"
        )
        total_count, active_count = map(
            int,
            self.first_row(f"SELECT COUNT(*), {active_count_sql} FROM {table.name}"),
        )
        return total_count, active_count if table.has_flag else None

    def create_table(
        self, table: Table | FeedSpec, df: DataFrame | None = None
    ) -> None:
        """Create a table and load ``df`` into it, if given. The table must not already exist."""
        table = Table.of(table)
        columns = ", ".join(
            f"{_quote_identifier(name)} {self._sql_type(table, name)}"
            for name in table.types
        )
        create_sql = f"CREATE TABLE {table.name} ({columns}, {_DIGEST_COLUMN} {_DIGEST_TYPE}, {_SLOT_COLUMN} INTEGER)"
        indexes = {"by_key": _DIGEST_COLUMN, "by_slot": _SLOT_COLUMN}
        index_ddl = [
            f"CREATE INDEX {table.name}_{name} ON {table.name} ({column})"
            for name, column in indexes.items()
        ]
        if df is None:
            self.execute(create_sql, *index_ddl)
            return
        with self.staged(table, df) as staging_table:
            self.execute(
                create_sql, self.insert_statement(table, staging_table), *index_ddl
            )

    def read_table(
        self,
        table: Table | FeedSpec,
        columns: Sequence[str] | None = None,
        active_only: bool = False,
    ) -> DataFrame:
        """Read the selected columns with one task per connection. Filters are pushed down to the database."""
        table = Table.of(table)
        return self._read(
            table, columns or list(table.types), f"{table.name} t", "t", active_only
        )

    def read_keys(
        self, table: Table | FeedSpec, keys_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Read the selected columns of active rows that match ``keys_df``. Only matching rows are fetched."""
        table = Table.of(table)
        distinct_keys_df = keys_df.select(*table.key).dropna().distinct()
        with self.staged(
            Table(table.name, {}, table.key), distinct_keys_df
        ) as staging_table:
            source = f"{staging_table} k JOIN {table.name} t ON t.{_DIGEST_COLUMN} = k.{_DIGEST_COLUMN}"
            return materialize(self._read(table, columns, source, "k", table.has_flag))

    @contextmanager
    def staged(self, table: Table | FeedSpec, df: DataFrame) -> Iterator[str]:
        """Bulk-load ``df``, including any ``step`` column, into a staging table. Yield its name and drop it on exit."""
        table = Table.of(table)
        with scratch_scope(self.spark):
            prepared_df = materialize(self._prepared(table, df))
            staging_table = self._stage_once(table, prepared_df)
        try:
            yield staging_table
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def insert_statement(
        self, table: Table | FeedSpec, staging_table: str, step: int | None = None
    ) -> str:
        """Build the INSERT that copies staged rows into the target table, optionally filtered by ``step``."""
        table = Table.of(table)

        def cast_column(name: str) -> str:
            if table.types[name] == "timestamp_ntz":
                return dialect_of(self.url).time_from_text.format(
                    f"CAST({_quote_identifier(name)} AS VARCHAR(32))"
                )
            if name in table.unbounded:
                return _quote_identifier(name)
            return f"CAST({_quote_identifier(name)} AS {self._sql_type(table, name)})"

        columns = ", ".join(
            [*map(_quote_identifier, table.types), _DIGEST_COLUMN, _SLOT_COLUMN]
        )
        values = ", ".join(
            [*map(cast_column, table.types), _DIGEST_COLUMN, _SLOT_COLUMN]
        )
        return f"INSERT INTO {table.name} ({columns}) SELECT {values} FROM {staging_table}{_step_where_clause(step)}"

    def expire_statement(self, spec: FeedSpec, staging_table: str, step: int) -> str:
        """Build the UPDATE that expires active rows whose keys are staged for ``step``."""
        keys_sql = (
            f"SELECT {_DIGEST_COLUMN} FROM {staging_table}{_step_where_clause(step)}"
        )
        return f"UPDATE {spec.table} SET {_ACTIVE_FLAG_COLUMN} = 0 WHERE {_ACTIVE_FLAG_COLUMN} <> 0 AND {_DIGEST_COLUMN} IN ({keys_sql})"

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        if driver_class := self.properties.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _read(
        self,
        table: Table,
        columns: Sequence[str],
        source: str,
        slot_table_alias: str,
        active_only: bool,
    ) -> DataFrame:
        types = {name: table.types[name] for name in columns}
        to_text_sql = dialect_of(self.url).time_as_text
        select_list = ", ".join(
            f"{(to_text_sql if dtype == 'timestamp_ntz' else '{0}').format(f't.{_quote_identifier(name)}')} AS {_quote_identifier(name)}"
            for name, dtype in types.items()
        )
        where_clause = f" WHERE t.{_ACTIVE_FLAG_COLUMN} = 1" if active_only else ""
        reader = self.spark.read.format("jdbc").options(**self.properties)
        df = reader.load(
            url=self.url,
            dbtable=f"(SELECT {select_list}, {slot_table_alias}.{_SLOT_COLUMN} FROM {source}{where_clause}) chosen",
            partitionColumn="read_slot",
            lowerBound=0,
            upperBound=_READ_SLOTS,
            numPartitions=self.connections,
            fetchsize=10_000,
        )
        return conform_to_schema(df, types)

    def _prepared(self, table: Table, df: DataFrame) -> DataFrame:
        """Cast timestamps to strings, validate string lengths, and add the key digest and read slot for staging."""

        def build_column_expr(name: str, dtype: str) -> str:
            if dtype != "string" or name in table.unbounded:
                return f"string(`{name}`)" if dtype == "timestamp_ntz" else f"`{name}`"
            error_message = f"{table.name}.{name} has text of over {self.text_length} bytes; raise textLength"
            return f"IF(octet_length(`{name}`) > {self.text_length}, raise_error('{error_message}'), `{name}`)"

        key_fields = ", ".join(f"string(`{name}`) AS `{name}`" for name in table.key)
        return df.selectExpr(
            *(
                f"{build_column_expr(name, dtype)} AS {name.upper()}"
                for name, dtype in table.types.items()
            ),
            *(["step AS STEP"] if "step" in df.columns else []),
            f"sha2(to_json(struct({key_fields})), 256) AS KEY_DIGEST",
            f"pmod(hash(monotonically_increasing_id()), {_READ_SLOTS}) AS READ_SLOT",
        )

    def _stage_once(self, table: Table, prepared_df: DataFrame) -> str:
        """Stage each row exactly once in a new table. Retry the whole load if the row count shows a task ran twice."""
        expected_count = prepared_df.count()
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = f"stage_{uuid4().hex[:20]}"
            self._send(table, prepared_df, staging_table)
            if (
                int(self.first_row(f"SELECT COUNT(*) FROM {staging_table}")[0])
                == expected_count
            ):
                return staging_table
            self.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"{table.name}: tasks kept running twice while the rows were staged"
        )

    def _send(self, table: Table, prepared_df: DataFrame, staging_table: str) -> None:
        # Nullable strings keep the dialect's default text type: some databases reject Spark's nulls for other types.
        text_columns = [
            name
            for name, dtype in table.types.items()
            if dtype in ("string", "timestamp_ntz")
        ]
        varchar_columns = [
            name.upper()
            for name in text_columns
            if name not in (*table.optional, *table.unbounded)
        ]
        types = [
            *(f"{name} VARCHAR({self.text_length})" for name in varchar_columns),
            f"KEY_DIGEST {_DIGEST_TYPE}",
        ]
        prepared_df.write.format("jdbc").options(**self.properties).save(
            url=self.url,
            dbtable=staging_table,
            createTableColumnTypes=", ".join(types),
            numPartitions=self.connections,
            batchsize=10_000,
        )

    def _sql_type(self, table: Table, column: str) -> str:
        dtype = table.types[column]
        dialect = dialect_of(self.url)
        if dtype == "string":
            return (
                dialect.long_text
                if column in table.unbounded
                else f"VARCHAR({self.text_length})"
            )
        return (
            dialect.time
            if dtype == "timestamp_ntz"
            else _SQL_TYPES.get(dtype, dtype.upper())
        )


def _quote_identifier(column: str) -> str:
    return f'"{column.upper()}"'


def _step_where_clause(step: int | None) -> str:
    return "" if step is None else f" WHERE {_quote_identifier('step')} = {step}"


def _create_embedded_db_url(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url: executors cannot reach an embedded database"
        )
    # Prevent Derby from leaving a log file in the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid4().hex};create=true"
