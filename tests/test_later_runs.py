"""Test that incremental loads handle late, duplicate, modified or missing deliveries and avoid unnecessary work."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest

from quayside.operators import history, merge
from quayside.operators.profiling import check_files
from quayside.operators.rejects import REJECT_TABLE
from quayside.plans import ledger, maintenance
from quayside.plans.deliveries import DELIVERY_LOG, DeliveryChangedError
from quayside.plans.fact_keys import keys_table
from quayside.plans.load import load_date_by_date, load_files, load_records
from quayside.plans.report import file_inventory, write_report
from quayside.retail import CATEGORY, SALE, SUBCATEGORY
from quayside.scratch import scratch_scope
from quayside.sources.files import read_folder
from quayside.sources.store import Store
from tests.helpers import (
    day,
    deliver,
    midnight,
    get_physical_plan,
    records,
    collect_sorted_rows,
    make_sale,
    table,
    versions,
)


def test_late_arriving_file_is_merged_after_previously_loaded_batches(store, tmp_path):
    deliver(tmp_path, CATEGORY, 1, "K|first", "|bad")
    deliver(tmp_path, CATEGORY, 3, "K|third", "L|third")
    deliver(tmp_path, SUBCATEGORY, 3)
    load_files(store, str(tmp_path), [CATEGORY, SUBCATEGORY])
    deliver(tmp_path, CATEGORY, 1, "K|late", "|bad", sender="LATE")
    deliver(tmp_path, CATEGORY, 2, "K|later")
    deliver(tmp_path, SUBCATEGORY, 2, "S|its parent came on day 3|L")
    load_files(store, str(tmp_path), [CATEGORY, SUBCATEGORY])

    periods_df = history.build_validity_periods(
        store.read(CATEGORY.table), CATEGORY
    ).filter("cd_categorie = 'K'")
    assert collect_sorted_rows(
        periods_df, "valid_from", "lb_categorie", "is_current"
    ) == [
        (midnight(1), "first", False),
        (midnight(3), "third", False),
        (midnight(3) + timedelta(seconds=1), "late", False),
        (midnight(3) + timedelta(seconds=2), "later", True),
    ]
    assert store.read(SUBCATEGORY.table).count() == 1
    assert [
        row[3:] for row in collect_sorted_rows(file_inventory(store, [CATEGORY]))
    ] == [
        (True, False, 1, 0, 1),
        (False, False, 1, 0, 1),
        (True, False, 1, 1, 0),
        (False, False, 2, 1, 0),
    ]
    with pytest.raises(ValueError, match="came late"):
        maintenance.roll_back_tables(store, [CATEGORY], midnight(3))


def test_loaded_file_is_skipped_if_unchanged_and_rejected_if_modified(
    spark, store, tmp_path
):
    path = deliver(tmp_path, CATEGORY, 1, "K|A", "|bad")
    deliver(tmp_path, CATEGORY, 1, "L;B", sender="OLD", header="WRONG")
    load_files(store, str(tmp_path), [CATEGORY])
    commits = os.listdir(f"{store.root}/commits")
    for mtime in (path.stat().st_mtime, 0):
        os.utime(path, (mtime, mtime))
        assert load_files(store, str(tmp_path), [CATEGORY]).feeds == []
    assert os.listdir(f"{store.root}/commits") == commits

    deliver(tmp_path, CATEGORY, 1, "L|B", sender="OLD")
    load_files(store, str(tmp_path), [CATEGORY])
    assert versions(store, CATEGORY) == [("K", 1, "A", 1), ("L", 1, "B", 1)]

    deliver(tmp_path, CATEGORY, 1, "K|C", "M|bad")
    with pytest.raises(
        DeliveryChangedError, match="SHOP_20260101_CATEGORIE.csv differs"
    ):
        load_files(store, str(tmp_path), [CATEGORY])
    load_files(store, str(tmp_path), [CATEGORY], replace=True)
    assert [row[2] for row in versions(store, CATEGORY)] == [
        "C",
        "B",
        "bad",
    ] and store.read(REJECT_TABLE).isEmpty()


def test_reloading_record_table_loads_only_appended_records(spark, store):
    rows = [(1, "K", "A"), (1, "", "bad"), (1, "", "worse"), (2, "K", "B")]
    for incoming in (rows[:2], rows, rows):
        load_records(store, {CATEGORY: records(spark, CATEGORY, incoming)}, "web")
    assert versions(store, CATEGORY) == [("K", 1, "A", 0), ("K", 2, "B", 1)]
    assert collect_sorted_rows(store.read(REJECT_TABLE), "num_ligne_rejet") == [
        (2,),
        (3,),
    ]
    with pytest.raises(DeliveryChangedError):
        load_records(
            store,
            {CATEGORY: records(spark, CATEGORY, [(1, "K", "other"), *rows[1:]])},
            "web",
        )


def test_sales_batch_cannot_be_replaced_without_its_dependent_batches(spark, shop):
    load_records(
        shop,
        {SALE: records(spark, SALE, [make_sale(1, "t1"), make_sale(2, "t1", "2")])},
        "web",
    )
    with pytest.raises(ValueError, match="build on"):
        load_records(
            shop,
            {SALE: records(spark, SALE, [make_sale(1, "t0")])},
            "web",
            replace=True,
        )
    load_records(
        shop,
        {SALE: records(spark, SALE, [make_sale(1, "t0"), make_sale(2, "t1", "2")])},
        "web",
        replace=True,
    )
    assert collect_sorted_rows(shop.read(SALE.table), "id_vente", "qte_vente") == [
        ("t0", 1),
        ("t1", 2),
    ]


def test_all_rejected_files_and_missing_dates_are_reported(store, tmp_path, caplog):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        load_files(store, str(tmp_path / "mistyped"), [CATEGORY])
    for shop_id in range(60):
        deliver(tmp_path, CATEGORY, 2, sender=f"SHOP{shop_id}", header="WRONG")
    load_files(store, str(tmp_path), [CATEGORY], day(1), day(3))
    counts_df = store.read(DELIVERY_LOG).groupBy("batch_date", "status").count()
    assert collect_sorted_rows(counts_df) == [
        (day(1), "ABSENT", 1),
        (day(2), "WRONG_HEADER", 60),
        (day(3), "ABSENT", 1),
    ]
    assert (caplog.text.count("WRONG_HEADER"), caplog.text.count("ABSENT")) == (60, 2)


def test_bom_only_first_line_is_flagged_as_wrong_header(spark, tmp_path):
    header = "CD_CATEGORIE|LB_CATEGORIE"
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    prefixes = {
        "A": f"{bom}\n",
        "B": f"{bom} \r\n",
        "C": bom,
        "D": "\n",
        "E": "  \r\n\n",
    }
    for sender, prefix in prefixes.items():
        deliver(
            tmp_path,
            CATEGORY,
            1,
            "K|é",
            *[""] * (sender < "B"),
            sender=sender,
            header=prefix + header,
        )
    check_results_df = check_files(read_folder(spark, str(tmp_path), [CATEGORY]))
    assert [
        status
        for _, status in collect_sorted_rows(check_results_df, "file_name", "status")
    ] == ["WRONG_HEADER"] * 2 + ["OK"] * 3


def test_slow_batch_does_not_inflate_elapsed_time_of_other_batches(
    spark, store, tmp_path
):
    class SlowSecondBatchStore(Store):
        def write(self, name, *args, **options):
            if name == CATEGORY.table and ledger.loaded_dates(self, CATEGORY) == {
                day(1)
            }:
                time.sleep(delay_seconds)
            return super().write(name, *args, **options)

    for day_number, num_records in ((1, 200), (2, 1), (3, 200)):
        deliver(
            tmp_path,
            CATEGORY,
            day_number,
            *(f"K{key}|{day_number}" for key in range(num_records)),
        )
    delay_seconds = (
        2
        + 2 * load_files(store, str(tmp_path), [CATEGORY], last=day(1)).feeds[0].seconds
    )
    slow_store = SlowSecondBatchStore(spark, store.root)
    report_df = write_report(
        slow_store, load_date_by_date(slow_store, str(tmp_path), [CATEGORY])
    )
    elapsed_by_date = dict(
        collect_sorted_rows(report_df, "batch_date", "elapsed_seconds")
    )
    assert (
        elapsed_by_date[day(3)]
        < delay_seconds
        < elapsed_by_date[day(2)]
        < slow_store.marks["last_run_seconds"]
    )


def test_load_rewrites_only_parts_with_changed_keys(spark, store, configure):
    configure({ledger.PART_BYTES_SETTING: 1000})
    store.replace(
        CATEGORY.table,
        table(
            spark, CATEGORY, [(f"K{key}", "A", -5, 1) for key in range(100)]
        ).coalesce(1),
    )
    maintenance.repair_flags(store, CATEGORY)
    parts = set(store.parts(CATEGORY.table))
    load_records(
        store,
        {CATEGORY: records(spark, CATEGORY, [(1, "K1", "A"), (1, "", "bad")])},
        "web",
    )
    assert len(parts) > 2 and set(store.parts(CATEGORY.table)) == parts
    load_records(
        store,
        {CATEGORY: records(spark, CATEGORY, [(2, "K1", "B"), (2, "K2", "A")])},
        "web",
    )
    assert len(parts - set(store.parts(CATEGORY.table))) == 1
    counts_df = (
        store.read(CATEGORY.table).groupBy("lb_categorie", "bl_ligne_active").count()
    )
    assert collect_sorted_rows(counts_df) == [("A", 0, 1), ("A", 1, 99), ("B", 1, 1)]


def test_large_sales_load_does_not_shuffle_stored_keys(
    spark, shop, configure, monkeypatch
):
    def capture_plan_and_write(store, spec, classified_df):
        plans.append(get_physical_plan(classified_df))
        return original_write_facts(store, spec, classified_df)

    plans = []
    original_write_facts = ledger.write_facts
    monkeypatch.setattr(ledger, "write_facts", capture_plan_and_write)
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 1)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    load_records(shop, {SALE: records(spark, SALE, [make_sale(1, "small")])}, "web")
    load_records(
        shop,
        {SALE: records(spark, SALE, [make_sale(2, "small"), make_sale(2, "large")])},
        "web",
    )
    key_parts = shop.parts(keys_table(SALE))
    configure({"spark.sql.shuffle.partitions": 20})
    reopened_store = Store(spark, shop.root)
    load_records(
        reopened_store,
        {
            SALE: records(
                spark,
                SALE,
                [make_sale(3, "small"), make_sale(3, "large"), make_sale(3, "new")],
            )
        },
        "web",
    )

    stored_rows = collect_sorted_rows(
        reopened_store.read(SALE.table), "dt_insertion", "id_vente"
    )
    assert stored_rows == [
        (midnight(1), "small"),
        (midnight(2), "large"),
        (midnight(3), "new"),
    ]
    assert reopened_store.parts(keys_table(SALE))[:-1] == key_parts
    assert all(
        catalog_table.isTemporary for catalog_table in spark.catalog.listTables()
    )
    # The stored side of the join is the plan's last branch, the only one printed without leading colons.
    stored_side = [
        line for line in plans[-1].splitlines() if line.lstrip().startswith("+-")
    ]
    assert "Bucketed: true" in stored_side[-1] and not any(
        "Exchange" in line for line in stored_side
    )


def test_load_restores_spark_conf_and_removes_scratch_tables(spark, store, tmp_path):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    conf_before = spark.conf.getAll
    paths_before = set(scratch_dir.iterdir())
    deliver(tmp_path, CATEGORY, 1, "K|A")
    with scratch_scope(spark):
        load_files(store, str(tmp_path), [CATEGORY])
    assert (set(scratch_dir.iterdir()), spark.conf.getAll) == (
        paths_before,
        conf_before,
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
