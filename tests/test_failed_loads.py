import time
from threading import Event

import pytest
from pyspark.sql.functions import udf

from quayside.plans.load import load_records
from quayside.retail import CATEGORY, CLIENT_TYPE, SUBCATEGORY
from quayside.sources.store import Store
from tests.helpers import records


def test_failed_feed_cancels_later_feeds_and_preserves_earlier_feeds(spark, store):
    write_started, completed_tables = Event(), []

    class FailingStore(Store):
        def write(self, table, rows, by=None, prefix=""):
            if table == CLIENT_TYPE.table:
                write_started.wait(60)
                raise OSError("disk full")
            if table == SUBCATEGORY.table:
                write_started.set()
                spark.range(0, 1, 1, 1).select(
                    udf(lambda _: time.sleep(60))("id")
                ).collect()
                completed_tables.append(table)
            return super().write(table, rows, by, prefix)

    row_by_feed = {
        CATEGORY: (1, "K", "A"),
        CLIENT_TYPE: (1, "T", "A"),
        SUBCATEGORY: (1, "S", "A", "K"),
    }
    feed_dfs = {spec: records(spark, spec, [row]) for spec, row in row_by_feed.items()}
    with pytest.raises(OSError, match="disk full"):
        load_records(FailingStore(spark, store.root), feed_dfs, "web")
    assert write_started.is_set() and completed_tables == []

    reopened_store = Store(spark, store.root)
    assert [
        load.spec for load in load_records(reopened_store, feed_dfs, "web").feeds
    ] == [CLIENT_TYPE, SUBCATEGORY]
    assert [reopened_store.read(spec.table).count() for spec in row_by_feed] == [
        1,
        1,
        1,
    ]
