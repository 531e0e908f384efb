from dataclasses import replace
from decimal import Decimal

import pytest

from quayside.operators.rejects import REJECT_TABLE
from quayside.plans import ledger
from quayside.plans.clean import clean_files
from quayside.plans.deliveries import DELIVERY_LOG
from quayside.plans.load import load_files, load_records
from quayside.plans.report import batch_inventory, record_outcomes, write_report
from quayside.retail import CATEGORY, CLIENT_TYPE, PRODUCT, SALE, SUBCATEGORY
from quayside.sources.store import Store
from tests.helpers import (
    day,
    deliver,
    midnight,
    records,
    collect_sorted_rows,
    make_sale,
    table,
    versions,
)


def test_load_keeps_valid_records_and_reports_rejects(store, tmp_path, caplog):
    deliver(
        tmp_path,
        CATEGORY,
        1,
        "K1|Garden",
        "K2|Kitchn",
        "|No key",
        "K2|Kitchen",
        "K3|" + "x" * 101,
    )
    deliver(
        tmp_path,
        SUBCATEGORY,
        1,
        "S1|Hoses|K1",
        "S1||",
        "S2|Pans|K",
        "S1|Hoses|K1",
        "S3|Lamps|K3",
        "S4|Pots",
    )
    deliver(tmp_path, SUBCATEGORY, 1, "S5;Lost;K1", sender="OLD", header="CD;LB;PARENT")

    report_df = write_report(
        store, load_files(store, str(tmp_path), [CATEGORY, SUBCATEGORY, CLIENT_TYPE])
    )

    assert collect_sorted_rows(store.read(CATEGORY.table), *CATEGORY.columns) == [
        ("K1", "Garden"),
        ("K2", "Kitchen"),
    ]
    assert collect_sorted_rows(store.read(SUBCATEGORY.table)) == [
        (
            "S1",
            "Hoses",
            "K1",
            "SHOP_20260101_SOUS_CATEGORIE.csv",
            midnight(1),
            1,
            "SOUS_CATEGORIE",
        )
    ]
    rejects_df = store.read(REJECT_TABLE)
    assert collect_sorted_rows(
        rejects_df, "lb_nom_flux", "num_ligne_rejet", "cd_motif"
    ) == [
        ("CATEGORIE", 2, "KEY_CONFLICT"),
        ("CATEGORIE", 3, "NULL_VALUE"),
        ("CATEGORIE", 5, "TOO_LONG"),
        ("SOUS_CATEGORIE", 2, "NULL_VALUE"),
        ("SOUS_CATEGORIE", 3, "ORPHAN"),
        ("SOUS_CATEGORIE", 4, "DUPLICATE"),
        ("SOUS_CATEGORIE", 5, "ORPHAN"),
        ("SOUS_CATEGORIE", 6, "MALFORMED"),
    ]
    assert collect_sorted_rows(rejects_df.filter("cd_motif = 'ORPHAN'"))[1] == (
        f"{tmp_path}/20260101/",
        "SHOP_20260101_SOUS_CATEGORIE.csv",
        5,
        '{"cd_sous_categorie":"S3","lb_sous_categorie":"Lamps","cd_categorie":"K3"}',
        "La valeur K3 du champs CD_CATEGORIE n'est pas présent dans la table d'origine CATEGORIE.",
        "SOUS_CATEGORIE",
        midnight(1),
        "SOUS_CATEGORIE",
        "ORPHAN",
    )
    assert collect_sorted_rows(
        report_df, "feed", "files", "refused_files", "records", "orphan", "new_rows"
    ) == [
        ("CATEGORIE", 1, 0, 5, 0, 2),
        ("SOUS_CATEGORIE", 2, 1, 6, 2, 1),
    ]
    assert all(
        0 < seconds <= store.marks["last_run_seconds"]
        for (seconds,) in collect_sorted_rows(report_df, "elapsed_seconds")
    )
    assert collect_sorted_rows(
        store.read(DELIVERY_LOG).filter("status != 'OK'"), "feed", "status"
    ) == [
        ("SOUS_CATEGORIE", "WRONG_HEADER"),
        ("TYPE_CLIENT", "ABSENT"),
    ]
    assert "WRONG_HEADER OLD_20260101_SOUS_CATEGORIE.csv" in caplog.text


def test_rerun_and_header_only_file_leave_tables_unchanged(store, tmp_path):
    deliver(tmp_path, CATEGORY, 1, "K|A", "|bad")
    load_files(store, str(tmp_path), [CATEGORY])
    rows_before = collect_sorted_rows(store.read(CATEGORY.table)), collect_sorted_rows(
        store.read(REJECT_TABLE)
    )

    assert (
        record_outcomes(store, load_files(store, str(tmp_path), [CATEGORY])).count()
        == 0
    )
    deliver(tmp_path, CATEGORY, 2)
    load_files(store, str(tmp_path), [CATEGORY])
    assert (
        collect_sorted_rows(store.read(CATEGORY.table)),
        collect_sorted_rows(store.read(REJECT_TABLE)),
    ) == rows_before
    assert ledger.loaded_dates(store, CATEGORY) == {day(1), day(2)}


def test_sales_are_inserted_once_and_never_updated(spark, shop):
    incoming = [
        make_sale(1, "t1"),
        make_sale(1, "t1", "01"),
        make_sale(1, "t1", "2"),
        make_sale(1, "t2", product="gone", client="nobody"),
        make_sale(1, "t3", client="nobody"),
        make_sale(1, "t4", "x"),
        make_sale(2, "t1", "3"),
        make_sale(2, "t3"),
    ]
    run = load_records(shop, {SALE: records(spark, SALE, incoming)}, "web")

    assert collect_sorted_rows(
        shop.read(SALE.table), "id_vente", "qte_vente", "prix_vente", "dt_insertion"
    ) == [
        ("t1", 1, Decimal(2), midnight(1)),
        ("t1", 2, Decimal(2), midnight(1)),
        ("t3", 1, Decimal(2), midnight(2)),
    ]
    reject_rows = collect_sorted_rows(
        shop.read(REJECT_TABLE), "num_ligne_rejet", "lb_message_rejet"
    )
    assert [
        (line_number, message.split()[-1]) for line_number, message in reject_rows
    ] == [
        (2, "doublons"),
        (4, "PRODUIT."),
        (5, "CLIENT."),
        (6, "déclaré"),
    ]
    ignored_df = shop.read(ledger.unloaded_table(SALE)).filter("outcome = 'UNCHANGED'")
    assert collect_sorted_rows(ignored_df, "id_vente", "qte_vente", "dt_insertion") == [
        ("t1", 3, midnight(2))
    ]
    assert collect_sorted_rows(
        write_report(shop, run),
        "batch_date",
        "files",
        "records",
        "new_rows",
        "unchanged_rows",
    ) == [
        (day(1), 1, 6, 2, 0),
        (day(2), 1, 2, 1, 1),
    ]


def test_corrected_sales_batch_replaces_only_its_own_rows_and_rejects(spark, shop):
    faulty_rows = [
        make_sale(1, "t1"),
        make_sale(1, "t0", ""),
        make_sale(2, "t2", "99"),
        make_sale(2, "t3", ""),
    ]
    load_records(shop, {SALE: records(spark, SALE, faulty_rows)}, "web")
    first_day_parts = ledger.get_batch_exclusive_parts(shop, SALE, [day(1)])

    load_records(
        shop,
        {
            SALE: records(
                spark,
                SALE,
                [make_sale(2, "t2"), make_sale(2, "t3"), make_sale(2, "t1")],
            )
        },
        "web",
        replace=True,
    )
    assert collect_sorted_rows(shop.read(SALE.table), "id_vente", "qte_vente") == [
        ("t1", 1),
        ("t2", 1),
        ("t3", 1),
    ]
    assert collect_sorted_rows(batch_inventory(shop, [SALE])) == [
        ("VENTE", day(1), 1, None, 1),
        ("VENTE", day(2), 2, None, 0),
    ]
    assert ledger.get_batch_exclusive_parts(shop, SALE, [day(1)]) == first_day_parts


def test_corrected_dimension_batch_restores_versions_expired_by_faulty_batch(
    spark, store
):
    store.replace(CATEGORY.table, table(spark, CATEGORY, [("retired", "old", -5, 0)]))
    faulty_rows = [
        (1, "K", "A"),
        (2, "K", "typo"),
        (2, "retired", "typo"),
        (2, "stray", "typo"),
    ]
    load_records(store, {CATEGORY: records(spark, CATEGORY, faulty_rows)}, "web")
    with pytest.raises(ValueError, match="build on"):
        load_records(
            store,
            {CATEGORY: records(spark, CATEGORY, [(1, "K", "B")])},
            "web",
            replace=True,
        )

    load_records(
        store,
        {CATEGORY: records(spark, CATEGORY, [(2, "L", "B")])},
        "web",
        replace=True,
    )
    assert versions(store, CATEGORY) == [
        ("K", 1, "A", 1),
        ("L", 2, "B", 1),
        ("retired", 26, "old", 0),
    ]


def test_restart_validates_foreign_keys_as_of_batch_date(spark, store, tmp_path):
    store.replace(
        CATEGORY.table,
        table(spark, CATEGORY, [("always", "old", -5, 1), ("revived", "old", -5, 0)]),
    )
    deliver(tmp_path, CATEGORY, 2, "always|new", "revived|new", "fresh|new")
    for day_number in (1, 2):
        deliver(
            tmp_path, SUBCATEGORY, day_number, "a|x|always", "r|x|revived", "f|x|fresh"
        )

    class DiskFullStore(Store):
        def write(self, name, *args, **options):
            if name == SUBCATEGORY.table:
                raise OSError("no space left")
            return super().write(name, *args, **options)

    with pytest.raises(OSError, match="no space"):
        load_files(
            DiskFullStore(spark, store.root), str(tmp_path), [CATEGORY, SUBCATEGORY]
        )
    reopened_store = Store(spark, store.root)
    assert (
        reopened_store.read(SUBCATEGORY.table).count()
        == reopened_store.read(REJECT_TABLE).count()
        == 0
    )

    run = load_files(reopened_store, str(tmp_path), [CATEGORY, SUBCATEGORY])
    assert [load.spec for load in run.feeds] == [SUBCATEGORY]
    assert [row[:2] for row in versions(reopened_store, SUBCATEGORY)] == [
        ("a", 1),
        ("f", 2),
        ("r", 2),
    ]
    assert collect_sorted_rows(
        reopened_store.read(REJECT_TABLE), "dt_rejet", "num_ligne_rejet"
    ) == [(midnight(1), 2), (midnight(1), 3)]


def test_child_feed_cannot_be_listed_before_parent_feed(store, tmp_path):
    with pytest.raises(ValueError, match="after its parents"):
        load_files(store, str(tmp_path), [SUBCATEGORY, CATEGORY])


def test_only_tracked_column_changes_create_new_version(spark, store):
    spec = replace(SUBCATEGORY, parents=(), tracked=("cd_categorie",))
    incoming = [
        (1, "s", "label", "K1"),
        (2, "s", "reworded", "K1"),
        (3, "s", "reworded", "K2"),
    ]
    load_records(store, {spec: records(spark, spec, incoming)}, "web")
    assert versions(store, spec) == [
        ("s", 1, "label", "K1", 0),
        ("s", 3, "reworded", "K2", 1),
    ]


def test_load_does_not_rewrite_expired_rows(spark, store):
    load_records(
        store,
        {CATEGORY: records(spark, CATEGORY, [(1, "K", "A"), (2, "K", "B")])},
        "web",
    )
    (expired_part,) = set(store.parts(CATEGORY.table)) - set(
        ledger.live_parts(store, CATEGORY)
    )
    load_records(store, {CATEGORY: records(spark, CATEGORY, [(3, "K", "A")])}, "web")
    assert expired_part in store.parts(CATEGORY.table)
    assert versions(store, CATEGORY) == [
        ("K", 1, "A", 0),
        ("K", 2, "B", 0),
        ("K", 3, "A", 1),
    ]


def test_clean_files_overwrites_staging_table_without_modifying_target(store, tmp_path):
    deliver(tmp_path, PRODUCT, 1, "p1|old|1|2|s")
    deliver(tmp_path, PRODUCT, 2, "p2|new|1.5|2|s", "p2|new|1.50|2|s", "p2|rival|1|2|s")
    for day_number in (1, 2):
        clean_files(store, str(tmp_path), PRODUCT, day(day_number), day(day_number))

    staging_df = store.read("staging_produit")
    assert staging_df.dtypes == store.read(PRODUCT.table).dtypes
    assert collect_sorted_rows(staging_df, "nom_produit") == [("new",), ("rival",)]
    assert collect_sorted_rows(
        store.read("staging_produit_rejects"), "num_ligne_rejet", "cd_motif"
    ) == [(2, "DUPLICATE")]
    assert store.read(PRODUCT.table).count() == 0
