"""Test built-in jobs on small inputs against hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from quayside.operators.rejects import REJECT_TABLE, REJECT_TYPES
from quayside.queries.catalog import get_builtin_jobs
from quayside.queries.dataset import WEB_FEEDS
from quayside.retail import (
    CATEGORY,
    CLIENT,
    CLIENT_TYPE,
    FEEDS,
    PRODUCT,
    SALE,
    SUBCATEGORY,
)
from quayside.sources.archive import ARCHIVE_TYPES
from quayside.sources.records import record_types
from tests.helpers import day, midnight, collect_sorted_rows, make_sale, write_table

ADDRESS = ("town", "land", "region", "k")
PARENT_ROWS = {
    CLIENT_TYPE: [("k", "kind", -5, 1)],
    SUBCATEGORY: [("s", "sub", "K", -5, 1)],
    CLIENT: [("c", "ab", "c", None, *ADDRESS, -5, 1)],
    PRODUCT: [("p", "name", 1, 2, "s", -5, 1)],
}
DUPLICATE_ACTIVE_PRODUCTS = [
    ("p", "name", 1, 2, "s", -5, 1),
    ("p", "name", 1, 3, "s", -4, 1),
    ("gone", "name", 1, 2, "s", -5, 0),
]


def make_stored_sale(
    sale_id, quantity=1, product="p", client="c", sale_day=1, loaded=-5
):
    return (
        sale_id,
        product,
        midnight(sale_day).replace(hour=10),
        client,
        quantity,
        1,
        2,
        loaded,
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the input tables, runs a job and collects its sorted rows.

    The inputs are ``stored`` table rows, ``web`` feed records, the lines of ``files`` keyed by
    (feed, day, sender), and reject ``log`` rows.
    """

    def run_job(name, stored=None, web=None, files=None, log=()):
        for spec in FEEDS:
            num_fields, stored_rows = len(spec.fields), (
                PARENT_ROWS | (stored or {})
            ).get(spec, [])
            rows = [
                (
                    *row[:num_fields],
                    f"{row[num_fields]}.csv",
                    midnight(row[num_fields]),
                    *row[num_fields + 1 :],
                    "job",
                )
                for row in stored_rows
            ]
            write_table(tmp_path, spec.table, spec.table_types, rows)
        for spec in WEB_FEEDS:
            rows = [
                (n, day(row[0]), "web.csv", *row[1:])
                for n, row in enumerate((web or {}).get(spec, []), start=1)
            ]
            write_table(tmp_path, f"feed_{spec.name.lower()}", record_types(spec), rows)
        lines = [
            (
                day(day_number),
                spec.name,
                f"{sender}_{day(day_number):%Y%m%d}_{spec.name}.csv",
                line,
            )
            for (spec, day_number, sender), file_lines in (files or {}).items()
            for line in (
                ["|".join(spec.columns).upper(), *file_lines]
                if file_lines
                else ["WRONG"]
            )
        ]
        write_table(
            tmp_path,
            "feed_lines",
            ARCHIVE_TYPES,
            [(n, *line) for n, line in enumerate(lines)],
        )
        write_table(tmp_path, REJECT_TABLE, REJECT_TYPES, log)
        return collect_sorted_rows(get_builtin_jobs()[name](spark, str(tmp_path)))

    return run_job


def test_new_rows_vs_snapshot(run):
    stored = {CLIENT: [("expired", "n", "g", None, *ADDRESS, -5, 0)]}
    incoming = [
        (1, "expired"),
        (1, "expired "),
        (1, "new"),
        (1, "new"),
        (2, "new"),
        (2, "NA"),
    ]
    web = {CLIENT: [(*row, "n", "g", "NULL", *ADDRESS) for row in incoming]}
    assert run("new_rows_vs_snapshot", stored, web) == [
        (2, day(1), "expired ", "n", "g", None, *ADDRESS),
        (3, day(1), "new", "n", "g", None, *ADDRESS),
        (5, day(2), "new", "n", "g", None, *ADDRESS),
    ]


def test_compare_side_by_side(run):
    incoming = [("p", "sent", "1.5"), ("gone", "name", "1"), ("p", "bad", "x")]
    web = {PRODUCT: [(1, *row, "2", "x") for row in incoming]}
    assert run(
        "compare_side_by_side",
        {PRODUCT: [DUPLICATE_ACTIVE_PRODUCTS[0], *DUPLICATE_ACTIVE_PRODUCTS]},
        web,
    ) == [
        (1, "p", "sent", Decimal("1.5"), 2, "x", "name", 1, price, "s")
        for price in (2, 2, 3)
    ]


def test_changed_rows_by_mask(run):
    stored = {PRODUCT: [*DUPLICATE_ACTIVE_PRODUCTS, ("q", "name", 1, 2, "s", -5, 1)]}
    incoming = [
        (1, "q", "2.00"),
        (2, "q", "2"),
        (2, "q", "5"),
        (1, "p", "9"),
        (1, "gone", "9"),
    ]
    web = {
        PRODUCT: [
            (day_number, code, "renamed", "1", price, "s")
            for day_number, code, price in incoming
        ]
    }
    assert run("changed_rows_by_mask", stored, web) == [
        (2, day(2), "q", "renamed", 1, 2, "s"),
        (3, day(2), "q", "renamed", 1, 5, "s"),
        (4, day(1), "p", "renamed", 1, 9, "s"),
    ]


def test_plan_dimension_merge(run):
    stored = {
        CLIENT: [
            *PARENT_ROWS[CLIENT],
            *(("d", "n", "g", code, *ADDRESS, -5, 1) for code in (None, None, "01")),
        ]
    }
    incoming = [
        (1, "c", "a", "bc"),
        (2, "c", "x", "y"),
        (2, "c", "ab", "c"),
        (1, "d", "n", "g"),
        (1, "e", "n", "g"),
    ]
    web = {
        CLIENT: [
            *((*row, None, *ADDRESS) for row in incoming),
            (1, "f", "n", "g", None, "t", "l", "r", "no such type"),
        ]
    }
    assert run("plan_dimension_merge", stored, web) == [
        (1, day(1), "c", "CHANGED", "nom_client,pren_client", 1),
        (3, day(2), "c", "UNCHANGED", "", 0),
        (4, day(1), "d", "CHANGED", "cd_postal_client", 3),
        (5, day(1), "e", "NEW", "", 0),
    ]


def test_retired_product_versions(run):
    stored = {
        PRODUCT: [
            *DUPLICATE_ACTIVE_PRODUCTS,
            ("q", "name", 1, 2, "s", -5, 1),
            ("r", "name", 1, 2, "s", -5, 1),
        ]
    }
    incoming = [
        (1, "p", "2"),
        (1, "q", "2"),
        (2, "q", "7"),
        (3, "q", "8"),
        (1, "r", "2.0"),
        (1, "gone", "9"),
    ]
    web = {
        PRODUCT: [
            (day_number, code, "name", "1", price, "s")
            for day_number, code, price in incoming
        ]
    }
    assert run("retired_product_versions", stored, web) == [
        ("p", "name", 1, 2, "s", midnight(-5), day(1), "web.csv"),
        ("p", "name", 1, 3, "s", midnight(-4), day(1), "web.csv"),
        ("q", "name", 1, 2, "s", midnight(-5), day(2), "web.csv"),
    ]


def test_reconcile_sales_totals(run):
    incoming = [
        make_sale(1, "old", "4"),
        make_sale(1, "t", "3"),
        make_sale(1, "t", "-1"),
        make_sale(1, "t", "03"),
        make_sale(1, "u", "x"),
    ]
    incoming += [
        make_sale(1, "v", "5", client="nobody"),
        make_sale(2, "t", "7"),
        make_sale(2, "v"),
    ]
    assert run(
        "reconcile_sales_totals", {SALE: [make_stored_sale("old")]}, {SALE: incoming}
    ) == [
        (day(1), "BAD_TYPE", 1, None, None),
        (day(1), "DUPLICATE", 1, 3, 6),
        (day(1), "NEW", 2, 2, 4),
        (day(1), "ORPHAN", 1, 5, 10),
        (day(1), "UNCHANGED", 1, 4, 8),
        (day(2), "NEW", 1, 1, 2),
        (day(2), "UNCHANGED", 1, 7, 14),
    ]


def test_ignored_sale_corrections(run):
    stored = {SALE: [make_stored_sale("t", 1), make_stored_sale("t", 5, loaded=-4)]}
    incoming = [
        make_sale(1, "t", "1"),
        make_sale(1, "t", "2", client="other"),
        make_sale(1, "t", "5", client="other"),
        make_sale(1, "new"),
    ]
    assert run("ignored_sale_corrections", stored, {SALE: incoming}) == [
        (2, "t", "p", "id_client,qte_vente", -6),
        (3, "t", "p", "id_client", 0),
    ]


def test_keys_absent_from_feed(run):
    stored = {
        PRODUCT: [
            *DUPLICATE_ACTIVE_PRODUCTS,
            ("p", "name", 1, 2, "s", -1, 0),
            ("q", "name", 1, 2, "s", -5, 1),
        ]
    }
    web = {
        PRODUCT: [
            (1, "p", "", "1", "2", "s"),
            (2, "p", "name", "x", "2", "s"),
            (1, "q", "name", "1", "2", "none"),
        ]
    }
    assert run("keys_absent_from_feed", stored, web) == [
        ("CLIENT", "c", 0, midnight(-5)),
        ("PRODUIT", "p", 2, midnight(-4)),
    ]


def test_batch_quality_gate(run):
    quantities_by_day = {1: "x11111", 2: "xx1111", 3: "xxx11"}
    incoming = [
        make_sale(day_number, f"t{n}", quantity)
        for day_number, quantities in quantities_by_day.items()
        for n, quantity in enumerate(quantities)
    ]
    assert run("batch_quality_gate", web={SALE: incoming}) == [
        ("VENTE", day(1), 6, 1, 1 / 6, None, False),
        ("VENTE", day(2), 6, 2, 2 / 6, 1 / 6, False),
        ("VENTE", day(3), 5, 3, 3 / 5, 3 / 12, True),
    ]


def test_late_sales_report(run):
    incoming = [
        make_sale(3, "t"),
        make_sale(3, "t"),
        make_sale(3, "t", "-4", "q"),
        make_sale(5, "t"),
    ]
    incoming.append(make_sale(3, "u", sold_at="2026-01-04 00:00:00"))
    assert run("late_sales_report", web={SALE: incoming}) == [
        (day(3), day(1), 2, 2, 1, -6),
        (day(3), day(4), -1, 1, 1, 2),
        (day(5), day(1), 4, 1, 1, 2),
    ]


def test_top_missing_parents(run):
    incoming = [
        make_sale(2, "t", "3", "gone", "z"),
        make_sale(1, "u", client="z"),
        make_sale(1, "u", client="z"),
    ]
    incoming += [make_sale(3, "v", client=f"a{n:02d}") for n in range(25)]
    assert run(
        "top_missing_parents", {PRODUCT: DUPLICATE_ACTIVE_PRODUCTS}, {SALE: incoming}
    ) == [
        ("CLIENT", 1, "z", 2, 8, day(1)),
        *(("CLIENT", n + 2, f"a{n:02d}", 1, 2, day(3)) for n in range(19)),
        ("PRODUIT", 1, "gone", 1, 6, day(2)),
    ]


def test_suggest_orphan_code_fixes(run):
    stored = {
        PRODUCT: [
            *DUPLICATE_ACTIVE_PRODUCTS,
            *((code, "name", 1, 2, "s", -5, 1) for code in ("ab", "AB", "é")),
        ]
    }
    incoming = [
        make_sale(1, "t", product=" P", client="C "),
        *(make_sale(1, "t", product=code) for code in ("Ab", "É", "GONE", "p")),
    ]
    assert run("suggest_orphan_code_fixes", stored, {SALE: incoming}) == [
        (1, "CLIENT", "C ", 1, "c"),
        (1, "PRODUIT", " P", 1, "p"),
        (2, "PRODUIT", "Ab", 2, None),
        (3, "PRODUIT", "É", 0, None),
        (4, "PRODUIT", "GONE", 0, None),
    ]


def test_orphan_root_causes(run):
    sales = [
        ("deep", "nobody"),
        ("deep", "c"),
        ("p", "nobody"),
        ("tomorrow", "c"),
        ("p", "c"),
    ]
    files = {
        (CATEGORY, 1, "A"): ["root|"],
        (SUBCATEGORY, 1, "A"): ["middle|label|root"],
        (PRODUCT, 2, "A"): ["deep|name|1|2|middle"],
        (PRODUCT, 3, "A"): ["tomorrow|name|1|2|s"],
        (SALE, 2, "A"): [
            f"t|{product}|2026-01-01 10:00:00|{client}|1|1|2"
            for product, client in sales
        ],
    }
    assert run("orphan_root_causes", files=files) == [
        ("CATEGORIE", "root", "NULL_VALUE", 2),
        ("CLIENT", "nobody", "NOT_DELIVERED", 1),
        ("PRODUIT", "tomorrow", "NOT_DELIVERED", 1),
    ]


def test_reject_log_summary(run):
    null_message = "La valeur a des valeurs nulles"
    rejects = [
        ("a", 1, null_message, 1, 0),
        ("a", 1, null_message, 1, 23),
        ("b", 1, null_message, 1, 5),
        ("a", 2, "des doublons", 1, 0),
    ]
    rejects += [("a", 1, "La valeur x", 2, 0), ("a", 3, "autre", 2, 0)]
    log = [
        ("in/", *location, "{}", message, "VENTE", midnight(n).replace(hour=h), "job")
        for *location, message, n, h in rejects
    ]
    assert run("reject_log_summary", log=log) == [
        (day(1), "VENTE", "DUPLICATE", 1, 1, 1),
        (day(1), "VENTE", "NULL_VALUE", 3, 2, 2),
        (day(2), "VENTE", "ORPHAN", 1, 1, 1),
        (day(2), "VENTE", "OTHER", 1, 1, 1),
    ]


def test_audit_primary_keys(run):
    stored = {
        PRODUCT: [*DUPLICATE_ACTIVE_PRODUCTS, ("gone", "name", 1, 2, "s", -4, 1)],
        CLIENT: [("c", "n", "g", None, *ADDRESS, loaded, 1) for loaded in (-5, -4)],
        SALE: [
            make_stored_sale("t"),
            make_stored_sale("t", loaded=-4),
            make_stored_sale("t", 2),
            make_stored_sale("t", product="q"),
        ],
    }
    assert run("audit_primary_keys", stored) == [
        ("ods_client", "c", "", 2, 1),
        ("ods_produit", "p", "", 2, 2),
        ("ods_vente", "t", "p", 3, 2),
    ]


def test_client_change_log(run):
    history = [
        ("n", None, -9, 0),
        ("z", "02", -8, 0),
        ("N", "01", -8, 1),
        ("N", "01", -7, 0),
        ("N", None, -6, 0),
    ]
    stored = {
        CLIENT: [
            ("c", surname, "g", code, *ADDRESS, loaded, active_flag)
            for surname, code, loaded, active_flag in history
        ]
    }
    assert run("client_change_log", stored) == [
        ("c", midnight(-8), "cd_postal_client", None, "01", "-8.csv"),
        ("c", midnight(-8), "nom_client", "n", "N", "-8.csv"),
        ("c", midnight(-6), "cd_postal_client", "01", None, "-6.csv"),
    ]


def test_products_at_month_ends(run):
    history = [
        ("p", "first", 5, 0),
        ("p", "last day", 31, 0),
        ("p", "spring", 60, 0),
        ("q", "new", 90, 1),
    ]
    stored = {
        PRODUCT: [
            (code, name, 1, 2, "s", loaded, active_flag)
            for code, name, loaded, active_flag in history
        ]
    }
    assert run("products_at_month_ends", stored) == [
        (date(2026, 1, 31), "p", "last day", 1, 2, "s"),
        (date(2026, 2, 28), "p", "last day", 1, 2, "s"),
        (date(2026, 3, 31), "p", "spring", 1, 2, "s"),
        (date(2026, 3, 31), "q", "new", 1, 2, "s"),
    ]


def test_mend_postal_codes(run):
    codes = ["4120.0", "75001.0", "nan", "04120", "4120", "41.5", None]
    stored = {
        CLIENT: [
            (f"c{n}", "n", "g", code, *ADDRESS, -5, n % 2)
            for n, code in enumerate(codes)
        ]
    }
    assert run("mend_postal_codes", stored) == [
        ("c0", midnight(-5), 0, "4120.0", "04120"),
        ("c1", midnight(-5), 1, "75001.0", "75001"),
        ("c2", midnight(-5), 0, "nan", None),
    ]


def test_profile_feed_senders(run):
    files = {
        (CATEGORY, 1, "NORTH_1"): ["K|A", "K|A", "|no key", "too|many|fields"],
        (CATEGORY, 2, "NORTH_1"): None,
        (CLIENT_TYPE, 1, "SOUTH"): None,
    }
    assert run("profile_feed_senders", files=files) == [
        ("NORTH_1", "CATEGORIE", 2, 1, 4, 2, 0.5),
        ("SOUTH", "TYPE_CLIENT", 1, 1, 0, 0, None),
    ]


def test_split_incomplete_records(run):
    incoming = [
        (1, "c", "n", "g", ""),
        (1, "d", "N/A", "g", "01"),
        (2, "e", " ", "g", "01"),
    ]
    clients = [(*row, *ADDRESS) for row in incoming]
    assert run(
        "split_incomplete_records",
        web={CLIENT: clients, SALE: [make_sale(1, "t", "x"), make_sale(1, "u", None)]},
    ) == [
        ("CLIENT", 1, day(1), True),
        ("CLIENT", 2, day(1), False),
        ("CLIENT", 3, day(2), True),
        ("VENTE", 1, day(1), True),
        ("VENTE", 2, day(1), False),
    ]
