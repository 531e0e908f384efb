import itertools
import os

import pytest
from pyspark.errors import StreamingQueryException

from quayside.operators.rejects import REJECT_TABLE
from quayside.retail import CATEGORY, CLIENT, PRODUCT, SALE
from quayside.sources.store import Store
from quayside.streaming import intake, waiting
from quayside.streaming.loading import start_loading
from quayside.streaming.runtime import STREAM_SETTINGS, await_queries
from quayside.streaming.sales import (
    DISTINCT_SALES,
    HOURLY_SALES,
    quarantine_table_name,
    start_deduplication,
    start_hourly_totals,
)
from tests.helpers import (
    day,
    deliver,
    records,
    collect_sorted_rows,
    make_sale,
    versions,
)


@pytest.fixture
def send(spark, tmp_path):
    """Provide a function that writes records to a feed's input directory and returns its path."""
    delivery_counter = itertools.count(1)

    def write_records(spec, *rows):
        input_dir = tmp_path / spec.name
        delivery_id = next(delivery_counter)
        input_dir.mkdir(exist_ok=True)
        if rows:
            records(spark, spec, rows, first_id=100 * delivery_id).coalesce(
                1
            ).write.parquet(str(input_dir / str(delivery_id)))
        return str(input_dir)

    return write_records


@pytest.fixture(autouse=True)
def two_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 2})


def test_future_dated_sale_stays_in_state_without_making_other_sales_late(store, send):
    future_timestamp = "2026-12-01 00:00:00"
    deliveries = [
        [
            make_sale(1, "ahead", sold_at=future_timestamp),
            make_sale(1, "usual"),
            make_sale(1, "usual", "+1"),
        ],
        [
            make_sale(31, "usual"),
            make_sale(31, "last day"),
            make_sale(32, "too late"),
            make_sale(32, "bad", "x"),
        ],
        [make_sale(100, "spring", sold_at="2026-04-09 10:00:00")],
        [make_sale(101, "ahead", sold_at=future_timestamp)],
    ]
    for delivery in deliveries:
        queries = start_deduplication(store, send(SALE, *delivery))
        await_queries(queries)

    assert collect_sorted_rows(store.read(DISTINCT_SALES), "id_vente") == [
        ("ahead",),
        ("last day",),
        ("spring",),
        ("usual",),
    ]
    quarantined_df = store.read(quarantine_table_name(DISTINCT_SALES))
    assert collect_sorted_rows(quarantined_df, "id_vente", "qte_vente", "defect") == [
        ("bad", "x", "BAD_TYPE"),
        ("too late", "1", "TOO_LATE"),
    ]
    # January's sales have been evicted from the state store.
    state_metrics = queries[0].lastProgress.stateOperators[0]
    assert state_metrics.numRowsTotal == 2
    assert "rocksdbPutCount" in state_metrics.customMetrics
    assert not any(store.spark.conf.get(setting, None) for setting in STREAM_SETTINGS)


def test_micro_batch_replay_after_crash_is_idempotent(spark, shop, send):
    class CrashAfterCommitStore(Store):
        def commit(self, *changes):
            super().commit(*changes)
            raise ConnectionError("lost before the checkpoint")

    input_dir = send(SALE, make_sale(1, "t1"), make_sale(1, "t2", client="nobody"))
    with pytest.raises(StreamingQueryException):
        await_queries(
            start_hourly_totals(CrashAfterCommitStore(spark, shop.root), input_dir)
        )

    # A later delivery contains more rows for batch 1, and batch 2 resends a sale.
    send(SALE, make_sale(1, "t1"), make_sale(1, "t3", "3"), make_sale(2, "t1"))
    restarted_store = Store(spark, shop.root)
    await_queries(start_hourly_totals(restarted_store, input_dir))
    totals = collect_sorted_rows(
        HOURLY_SALES.read(restarted_store),
        "cd_type_client",
        "line_count",
        "quantity",
        "revenue",
    )
    assert totals == [("UNKNOWN", 1, 1, 2), ("k", 3, 5, 10)]


@pytest.mark.parametrize("order", ["SSCC", "CCSS", "SCSC"])
def test_late_client_matching_is_independent_of_stream_interleaving(shop, send, order):
    def make_client(batch_number, code, surname="n"):
        return batch_number, code, surname, "g", None, "t", "p", "r", "k"

    sales = [
        [make_sale(1, code, client=code) for code in ("c", "in time", "late", "never")],
        [
            make_sale(2, "now in time", client="late"),
            make_sale(9, "after", client="in time"),
            make_sale(9, "open", client="never"),
        ],
    ]
    clients = [
        [make_client(1, "late", None), make_client(3, "in time")],
        [make_client(4, "late"), make_client(4, "in time")],
    ]
    input_dirs = send(SALE), send(CLIENT)
    for stream in order:
        send(SALE, *sales.pop(0)) if stream == "S" else send(CLIENT, *clients.pop(0))
        await_queries(waiting.start_late_client_matching(shop, *input_dirs))

    matched_rows = collect_sorted_rows(
        shop.read(waiting.MATCHED_SALES), "id_vente", "wait_days"
    )
    assert matched_rows == [("after", 0), ("in time", 2), ("now in time", 2)]
    assert collect_sorted_rows(shop.read(waiting.ORPHAN_SALES), "id_vente") == [
        ("late",),
        ("never",),
    ]
    assert collect_sorted_rows(shop.read(waiting.PENDING_SALES), "id_vente") == [
        ("open",)
    ]
    waiting.expire_pending_sales(shop)
    assert (
        shop.read(waiting.ORPHAN_SALES).count(),
        shop.parts(waiting.PENDING_SALES),
    ) == (3, [])


def test_running_stream_loads_each_batch_on_arrival(store, send):
    (query,) = start_loading(store, CATEGORY, send(CATEGORY), interval="1 second")
    try:
        for batch in ([(1, "K", "A"), (1, "", "bad")], [(2, "K", "B")]):
            send(CATEGORY, *batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert versions(store, CATEGORY) == [("K", 1, "A", 0), ("K", 2, "B", 1)]
    assert store.read(REJECT_TABLE).count() == 1


def test_files_are_ingested_exactly_once_in_any_order(store, tmp_path):
    landing_dir = tmp_path / "landing"
    deliver(landing_dir, PRODUCT, 2, "p|name|1.5|2|s", "q|name|x|2|s")
    await_queries(intake.start_intake(store, [CATEGORY, PRODUCT], str(landing_dir)))
    deliver(landing_dir, PRODUCT, 1, "p;name", header="WRONG")
    deliver(landing_dir, CLIENT, 1, "a feed that is not watched")
    await_queries(intake.start_intake(store, [CATEGORY, PRODUCT], str(landing_dir)))

    assert collect_sorted_rows(
        intake.build_intake_report(store), "refused", "bad_type", "valid_records"
    ) == [(False, 1, 1), (True, 0, 0)]
    assert collect_sorted_rows(
        store.read(intake.valid_table_name(PRODUCT)), "num_ligne", "prix_achat_produit"
    ) == [(1, 1.5)]
    assert collect_sorted_rows(
        store.read(intake.QUARANTINED_RECORDS), "num_ligne_rejet", "cd_motif"
    ) == [(2, "BAD_TYPE")]
    assert collect_sorted_rows(store.read(intake.QUARANTINED_FILES), "file_name") == [
        ("SHOP_20260101_PRODUIT.csv",)
    ]


def test_multipart_file_spanning_two_micro_batches_is_ingested_once(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(intake, "FILES_PER_BATCH", 1)
    parts_dir = tmp_path / "landing" / "20260101" / "SHOP_20260101_CATEGORIE.csv"
    parts_dir.mkdir(parents=True)
    (parts_dir / "part-0").write_text("CD_CATEGORIE|LB_CATEGORIE\nK|A\n")
    (parts_dir / "part-1").write_text("L|B\n")
    await_queries(intake.start_intake(store, [CATEGORY], str(tmp_path / "landing")))
    assert collect_sorted_rows(
        store.read(intake.valid_table_name(CATEGORY)), "num_ligne", "cd_categorie"
    ) == [(1, "K"), (2, "L")]


def test_old_files_are_ingested_and_empty_files_are_quarantined(store, tmp_path):
    landing_dir = tmp_path / "landing"
    deliver(landing_dir, CATEGORY, 1, "K|A")
    await_queries(intake.start_intake(store, [CATEGORY], str(landing_dir)))
    os.utime(deliver(landing_dir, CATEGORY, 1, "L|B", sender="ANCIENT"), (0, 0))
    await_queries(intake.start_intake(store, [CATEGORY], str(landing_dir)))
    deliver(landing_dir, CATEGORY, 1, sender="VOID", header="")
    await_queries(intake.start_intake(store, [CATEGORY], str(landing_dir)))
    assert collect_sorted_rows(
        store.read(intake.valid_table_name(CATEGORY)), "cd_categorie"
    ) == [("K",), ("L",)]
    quarantined_df = store.read(intake.QUARANTINED_FILES)
    assert collect_sorted_rows(quarantined_df, "file_name", "status") == [
        ("VOID_20260101_CATEGORIE.csv", "EMPTY")
    ]


def test_batch_split_across_two_deliveries_is_fully_loaded(store, send):
    for delivery in (
        [(1, "K", "A"), (1, "", "bad")],
        [(1, "L", "B"), (1, "", "worse"), (1, "K", "C")],
    ):
        await_queries(start_loading(store, CATEGORY, send(CATEGORY, *delivery)))
    assert versions(store, CATEGORY) == [
        ("K", 1, "A", 0),
        ("K", 1, "C", 1),
        ("L", 1, "B", 1),
    ]
    assert collect_sorted_rows(store.read(REJECT_TABLE), "num_ligne_rejet") == [
        (2,),
        (4,),
    ]


@pytest.mark.parametrize(
    ("start", "output", "days"),
    [
        (start_hourly_totals, HOURLY_SALES.table, (3, 4, 2)),
        (start_deduplication, DISTINCT_SALES, (50, 51, 2)),
    ],
)
def test_batch_behind_watermark_is_quarantined(shop, send, start, output, days):
    for day_number in days:
        await_queries(
            start(
                shop,
                send(
                    SALE,
                    make_sale(
                        day_number,
                        f"t{day_number}",
                        sold_at=f"{day(day_number)} 10:00:00",
                    ),
                ),
            )
        )
    assert shop.read(output).count() == 2
    assert collect_sorted_rows(
        shop.read(quarantine_table_name(output)), "id_vente", "defect"
    ) == [("t2", "OUT_OF_ORDER")]
