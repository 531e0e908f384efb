"""Access to the input tables used by the built-in jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.filesystem import glob_escape
from quayside.frames import ddl, union_all
from quayside.operators.duplicates import clean_records
from quayside.operators.history import get_current_rows
from quayside.operators.parents import known_keys
from quayside.operators.rejects import REJECT_TABLE, REJECT_TYPES
from quayside.plans.ledger import get_table_schemas
from quayside.plans.maintenance import import_tables
from quayside.retail import CLIENT, FEEDS, PRODUCT, SALE
from quayside.scratch import scratch_folder
from quayside.session import map_concurrently
from quayside.sources.archive import ARCHIVE_TYPES, restore_files
from quayside.sources.records import record_types
from quayside.sources.store import Store
from quayside.spec import FeedSpec

# The feeds that the web shop delivers as tables of records, in load order.
WEB_FEEDS = (CLIENT, PRODUCT, SALE)


@dataclass(frozen=True)
class Dataset:
    """A folder of ``<table>.parquet`` tables for the store (``ods_*``) and for pending deliveries.

    ``feed_lines`` is the archive of the shops' files, and the ``feed_<feed>`` tables hold the web shop's records.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def read(
        self, table: str, column_types: Mapping[str, str] | None = None
    ) -> DataFrame:
        reader = (
            self.spark.read
            if column_types is None
            else self.spark.read.schema(ddl(column_types))
        )
        return reader.parquet(glob_escape(self.path(table)))

    def stored(self, spec: FeedSpec) -> DataFrame:
        return self.read(spec.table, spec.table_types)

    def stored_tables(self) -> dict[str, DataFrame]:
        """Return the feed tables and the reject log, keyed by table name."""
        return {
            table: self.read(table, column_types)
            for table, column_types in get_table_schemas(FEEDS).items()
        }

    def current(self, spec: FeedSpec) -> DataFrame:
        return get_current_rows(self.stored(spec), spec)

    def parents(self, spec: FeedSpec) -> dict[str, DataFrame]:
        """Return the known keys from each parent feed's stored table, keyed by feed name."""
        return {
            parent.name: known_keys(self.stored(parent), parent)
            for parent in spec.parents
        }

    def reject_log(self) -> DataFrame:
        return self.read(REJECT_TABLE, REJECT_TYPES)

    def archive(self) -> DataFrame:
        return self.read("feed_lines", ARCHIVE_TYPES)

    def records(self, spec: FeedSpec) -> DataFrame:
        return self.read(f"feed_{spec.name.lower()}", record_types(spec))

    def clean(self, spec: FeedSpec) -> DataFrame:
        return clean_records(self.records(spec), spec)

    def delivery_folder(self, feeds: Sequence[FeedSpec] = FEEDS) -> str:
        """Restore the feeds' archived files to dated folders and return their root folder."""
        root = f"{scratch_folder(self.spark, 'deliveries')}/data"
        restore_files(self.archive(), feeds, root)
        return root

    def new_store(self) -> Store:
        """Create a scratch store with no tables."""
        return Store(self.spark, scratch_folder(self.spark, "store"))

    def working_store(self) -> Store:
        """Create a store initialized from the dataset's tables that writes all changes to a scratch folder."""
        store = self.new_store()
        import_tables(store, FEEDS, self.folder)
        return store

    def for_each_feed(
        self, feeds: Sequence[FeedSpec], build_df: Callable[[FeedSpec], DataFrame]
    ) -> DataFrame:
        """Call ``build_df`` for each feed concurrently and union the results, with ``feed`` as the first column."""
        feed_dfs = map_concurrently(self.spark, build_df, feeds)
        return union_all(
            df.selectExpr(f"'{spec.name}' AS feed", "*")
            for spec, df in zip(feeds, feed_dfs)
        )
