"""Streaming load of a feed into its target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.load import load_records
from quayside.scratch import materialize
from quayside.sources.store import Change, Store
from quayside.spec import FeedSpec
from quayside.streaming.runtime import read_records, start


def start_loading(
    store: Store, spec: FeedSpec, inbox: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Load batches as they arrive in ``inbox``, with the same rules and results as the nightly load.

    The target tables hold the state: a key can reappear at any time, so no watermark could safely
    evict it. The load commits its own record of loaded batches, which makes micro-batch retries idempotent.
    Records that arrive for an already loaded batch are merged as a separate late batch.
    """

    def load_batch(batch_df: DataFrame) -> Change:
        load_records(store, {spec: materialize(batch_df, reader=store.spark)}, inbox)
        return Change()

    return [
        start(
            read_records(store.spark, inbox, spec),
            store,
            f"load_{spec.name.lower()}",
            load_batch,
            interval,
        )
    ]
