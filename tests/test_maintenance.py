from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from quayside.operators import history
from quayside.operators.hot_keys import GROUP_ROWS_SETTING
from quayside.operators.rejects import REJECT_TABLE
from quayside.plans import ledger, maintenance
from quayside.plans.load import load_records
from quayside.plans.orphans import (
    hold_early_records,
    holding_table,
    released_table,
    replay_orphans,
    unreadable_table,
)
from quayside.plans.warehouse import DAILY_SALES, build_star, refresh_daily_sales
from quayside.retail import CATEGORY, CLIENT, CLIENT_TYPE, FEEDS, PRODUCT, SALE
from quayside.sources.store import Store
from tests.helpers import (
    day,
    midnight,
    records,
    collect_sorted_rows,
    make_sale,
    table,
    versions,
)


def test_batch_can_be_reloaded_after_purge(spark, store):
    batch = {CATEGORY: records(spark, CATEGORY, [(1, "K", "A"), (1, None, "B")])}
    load_records(store, batch, "web")
    report_df = maintenance.purge_tables(store, FEEDS)
    purged_df = report_df.filter("deleted_rows > 0 OR freed_bytes > 0").drop(
        "freed_bytes"
    )
    assert collect_sorted_rows(purged_df) == [
        ("ods_categorie", 1, 0, 0),
        ("ods_rejet", 1, 0, 0),
    ]
    assert (
        dict(Store(spark, store.root).read(CATEGORY.table).dtypes)
        == CATEGORY.table_types
    )
    load_records(store, batch, "web")
    assert versions(store, CATEGORY) == [("K", 1, "A", 1)]


def test_purge_deletes_only_files_written_by_current_run(spark, tmp_path):
    source_dir = tmp_path / "given"
    table(spark, CATEGORY, [("K", "A", -5, 1)]).write.parquet(
        str(source_dir / "ods_categorie.parquet")
    )
    previous_store = Store(spark, str(tmp_path / "store"))
    maintenance.import_tables(previous_store, FEEDS, str(source_dir))
    previous_store.append(
        CLIENT_TYPE.table, table(spark, CLIENT_TYPE, [("k", "kind", -5, 1)])
    )
    existing_files = set(tmp_path.rglob("part-*.parquet"))

    store = Store(spark, previous_store.root)
    for batch_number in (1, 2):
        batch_df = records(
            spark,
            CATEGORY,
            [(batch_number, "K", str(batch_number)), (batch_number, "", "x")],
        )
        load_records(store, {CATEGORY: batch_df}, "web")
    new_files = list(Path(store.root).glob("*_categorie/**/part-*.parquet"))
    size = sum(path.stat().st_size for path in new_files)
    for expected in (
        [("ods_categorie", 3, 0, 0, size), (1, 0, 1, 0)],
        [("ods_categorie", 0, 0, 0, 0), (0, 0, 1, 0)],
    ):
        report_df = maintenance.purge_tables(
            store, FEEDS, [CATEGORY.table, CLIENT_TYPE.table]
        )
        report = {row[0]: row for row in collect_sorted_rows(report_df)}
        assert [report[CATEGORY.table], report[CLIENT_TYPE.table][1:]] == expected
        assert report[REJECT_TABLE][1:] == (0, 2, 0, 0)
    assert (
        new_files
        and not any(map(Path.exists, new_files))
        and all(map(Path.exists, existing_files))
    )


def test_repair_leaves_one_active_row_per_key_and_reports_changes(spark, store):
    rows = [
        ("none", "A", 1, 0),
        ("none", "B", 2, 0),
        *[("twins", "A", 1, 1)] * 3,
        ("fine", "A", 1, 1),
    ]
    store.replace(CATEGORY.table, table(spark, CATEGORY, rows))
    for expected_changes in (
        {"activated": 1, "expired": 2},
        {"activated": 0, "expired": 0},
    ):
        maintenance.repair_flags(store, CATEGORY)
        assert store.marks["repaired/CATEGORIE"] == expected_changes
        assert [row[-1] for row in versions(store, CATEGORY)] == [1, 0, 1, 0, 0, 1]


def test_compaction_merges_consecutive_identical_versions_across_slices(
    spark, configure
):
    configure({GROUP_ROWS_SETTING: 40})
    rows = [("hot", "AB"[n // 50 % 2], n, int(n == 70)) for n in range(150)] + [
        ("hot", "A", 0, 0)
    ]
    compacted_df = history.compact(table(spark, CATEGORY, rows), CATEGORY)
    assert collect_sorted_rows(
        compacted_df, "dt_insertion", "lb_categorie", "bl_ligne_active", "merged_rows"
    ) == [
        (midnight(0), "A", 0, 51),
        (midnight(50), "B", 1, 50),
        (midnight(100), "A", 0, 50),
    ]


def test_rolled_back_batches_can_be_reloaded(spark, shop):
    batches = {
        CATEGORY: records(
            spark, CATEGORY, [(1, "K", "A"), (2, "K", "B"), (2, "", "bad")]
        ),
        SALE: records(spark, SALE, [make_sale(1, "t1"), make_sale(2, "t2")]),
    }
    load_records(shop, batches, "web")
    for _ in range(2):
        maintenance.roll_back_tables(shop, [CATEGORY, SALE], midnight(2))
        assert versions(shop, CATEGORY) == [("K", 1, "A", 1)]
        assert collect_sorted_rows(shop.read(SALE.table), "id_vente") == [("t1",)]
    assert shop.read(REJECT_TABLE).count() == 0

    load_records(shop, batches, "web")
    assert versions(shop, CATEGORY) == [("K", 1, "A", 0), ("K", 2, "B", 1)]
    assert (shop.read(SALE.table).count(), shop.read(REJECT_TABLE).count()) == (2, 1)


def test_batch_can_be_replaced_after_table_rewrite(spark, shop):
    load_records(
        shop,
        {SALE: records(spark, SALE, [make_sale(1, "t1"), make_sale(2, "wrong")])},
        "web",
    )
    maintenance.deduplicate_table(shop, SALE)
    load_records(
        shop, {SALE: records(spark, SALE, [make_sale(2, "right")])}, "web", replace=True
    )
    assert collect_sorted_rows(shop.read(SALE.table), "id_vente") == [
        ("right",),
        ("t1",),
    ]


def test_orphans_are_replayed_once_their_client_exists(spark, shop, caplog):
    orphans = [
        make_sale(1, "t1", client="late"),
        make_sale(2, "t1", "+1", client="late"),
        make_sale(1, "t2", client="never"),
    ]
    load_records(shop, {SALE: records(spark, SALE, orphans)}, "web")
    # Add a synthetic reject log row with a truncated JSON payload.
    shop.append(
        REJECT_TABLE,
        shop.read(REJECT_TABLE).limit(1).withColumn("lb_ligne_rejet", lit('{"id_ven')),
    )
    shop.append(
        CLIENT.table, shop.read(CLIENT.table).withColumn("id_client", lit("late"))
    )

    now = datetime(2026, 3, 29, 2, 30)
    assert collect_sorted_rows(
        replay_orphans(shop, SALE, now), "id_vente", "dt_insertion"
    ) == [("t1", now)]
    assert replay_orphans(shop, SALE, now).count() == 0
    assert (
        shop.read(SALE.table).count() == shop.read(unreadable_table(SALE)).count() == 1
    )
    assert "1 logged orphans cannot be read" in caplog.text


def test_early_arriving_sales_are_partitioned_by_release_date(spark, shop):
    shop.replace(CLIENT_TYPE.table, table(spark, CLIENT_TYPE, [("k", "kind", -5, 1)]))
    sales = [
        make_sale(1, "now"),
        make_sale(1, "soon", client="late"),
        make_sale(1, "stuck", client="never"),
    ]
    batches = {
        SALE: records(spark, SALE, sales),
        CLIENT: records(
            spark, CLIENT, [(4, "late", "n", "g", None, "t", "p", "r", "k")]
        ),
        PRODUCT: records(spark, PRODUCT, []),
    }
    hold_early_records(shop, SALE, batches)
    released_parts = shop.parts(released_table(SALE), labels=[day(4).isoformat()])
    assert collect_sorted_rows(
        shop.read(released_table(SALE), released_parts), "id_vente", "wait_days"
    ) == [("soon", 3)]
    assert collect_sorted_rows(shop.read(holding_table(SALE)), "id_vente") == [
        ("stuck",)
    ]


def test_held_sales_are_released_in_a_later_run(spark, shop):
    def run_nightly_job(sales=(), clients=()):
        incoming = {
            SALE: sales,
            CLIENT: [
                (n, code, "n", "g", None, "t", "p", "r", "k") for n, code in clients
            ],
        }
        tables = {
            spec: records(spark, spec, incoming.get(spec, []))
            for spec in (SALE, *SALE.parents)
        }
        hold_early_records(shop, SALE, tables)
        released = collect_sorted_rows(
            shop.read(released_table(SALE)), "id_vente", "release_date"
        )
        return released, collect_sorted_rows(shop.read(holding_table(SALE)), "id_vente")

    shop.replace(CLIENT_TYPE.table, table(spark, CLIENT_TYPE, [("k", "kind", -5, 1)]))
    early_sales = [
        make_sale(1, "sent", client="sent"),
        make_sale(1, "stored", client="stored"),
    ]
    assert run_nightly_job(early_sales) == ([], [("sent",), ("stored",)])
    assert run_nightly_job(clients=[(3, "sent")]) == ([("sent", day(3))], [("stored",)])
    shop.append(
        CLIENT.table, shop.read(CLIENT.table).withColumn("id_client", lit("stored"))
    )
    assert run_nightly_job(early_sales) == ([("sent", day(3)), ("stored", day(4))], [])


def test_daily_summary_reflects_loads_and_replacements(spark, shop):
    def refresh_summary():
        return collect_sorted_rows(
            refresh_daily_sales(shop), "sale_date", "line_count", "quantity", "revenue"
        )

    old_sale = make_sale(1, "t0", sold_at="2025-12-01 09:00:00")
    load_records(
        shop,
        {
            SALE: records(
                spark, SALE, [old_sale, make_sale(1, "t1"), make_sale(2, "t2", "5")]
            )
        },
        "web",
    )
    assert refresh_summary() == [(day(-30), 1, 1, 2), (day(1), 2, 6, 12)]
    initial_parts = shop.parts(DAILY_SALES.table)
    assert refresh_summary() and shop.parts(DAILY_SALES.table) == initial_parts

    corrected_df = records(
        spark, SALE, [make_sale(2, "t2", sold_at="2026-01-02 09:00:00")]
    )
    load_records(shop, {SALE: corrected_df}, "web", replace=True)
    assert refresh_summary() == [
        (day(-30), 1, 1, 2),
        (day(1), 1, 1, 2),
        (day(2), 1, 1, 2),
    ]
    assert [
        part.label for part in shop.parts(DAILY_SALES.table) if part in initial_parts
    ] == ["2025-12-01"]

    maintenance.purge_tables(shop, FEEDS)
    assert refresh_summary() == [] and ledger.loaded_dates(shop, SALE) == set()


def test_star_schema_has_one_dimension_row_per_version(spark, shop, tmp_path):
    load_records(
        shop,
        {
            SALE: records(
                spark,
                SALE,
                [make_sale(1, "t1"), make_sale(1, "t0", sold_at="2020-01-01 00:00:00")],
            )
        },
        "w",
    )
    warehouse = Store(spark, str(tmp_path / "warehouse"))
    fact_rows = collect_sorted_rows(
        build_star(shop, warehouse),
        "id_vente",
        "client_version",
        "product_version",
        "margin",
    )
    assert fact_rows == [("t0", 0, 0, 1), ("t1", 1, 1, 1)]
    assert collect_sorted_rows(
        warehouse.read("dim_product"),
        "cd_produit",
        "version_number",
        "nom_produit",
        "is_current",
    ) == [
        ("gone", 1, "name", False),
        ("p", 1, "other", True),
    ]


def test_replay_orphans_raises_for_dimension_feeds(store):
    with pytest.raises(ValueError, match="dimension"):
        replay_orphans(store, CLIENT, midnight(1))
