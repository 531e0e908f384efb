import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from quayside.frames import local_frame
from quayside.operators import profiling
from quayside.operators.quality import valid_records
from quayside.retail import CATEGORY, SUBCATEGORY
from quayside.sources.archive import ARCHIVE_TYPES, restore_files
from quayside.sources.export import export_files
from quayside.sources.files import read_folder
from quayside.sources.lines import BYTE_ORDER_MARK
from quayside.spec import FeedSpec, Field
from tests.helpers import (
    day,
    deliver,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 4096,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    rng = random.Random(4)
    for sender, num_records in (("A", 6000), ("B", 7), ("C", 900)):
        lines = [
            line
            for n in range(1, num_records + 1)
            for line in [f"{n}|{sender}", *rng.choice([[], [], ["", "  "]])]
        ]
        # Pad with blank lines so that the header starts several input splits into the file.
        deliver(
            tmp_path,
            CATEGORY,
            1,
            *lines,
            sender=sender,
            header=" \n" * 5000 + "CD_CATEGORIE|LB_CATEGORIE",
        )

    records_df = read_folder(spark, str(tmp_path), [CATEGORY]).records(CATEGORY)
    rows = records_df.collect()
    assert len(rows) == 6907
    assert all(
        (str(row.num_ligne), row.file_name[0]) == (row.cd_categorie, row.lb_categorie)
        for row in rows
    )
    assert (
        "hashpartitioning"
        not in get_physical_plan(records_df).partition("== Initial Plan ==")[0]
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    deliver(
        tmp_path,
        CATEGORY,
        1,
        "c1|one\r",
        '"c2"|"t|""o"\r',
        "\r",
        sender="A",
        header="CD_CATEGORIE|LB_CATEGORIE\r",
    )
    reordered_header = BYTE_ORDER_MARK + '"LB_CATEGORIE"|CD_CATEGORIE'
    deliver(
        tmp_path, CATEGORY, 1, "three|c3", "four", sender="B", header=reordered_header
    )
    deliver(tmp_path, SUBCATEGORY, 1, "s1|other feed|c1")
    deliver(tmp_path, CATEGORY, 2, "c9|other day")

    records_df = read_folder(spark, str(tmp_path), [CATEGORY], last=day(1)).records(
        CATEGORY
    )
    assert collect_sorted_rows(
        records_df, "cd_categorie", "lb_categorie", "num_ligne", "defect", "line_text"
    ) == [
        (None, None, 2, "MALFORMED", "four"),
        ("c1", "one", 1, None, None),
        ("c2", 't|"o', 2, None, None),
        ("c3", "three", 1, None, None),
    ]


def test_non_utf8_line_is_flagged_as_malformed(spark, tmp_path):
    # The Latin-1 line is synthetic test data, deliberately invalid as UTF-8.
    path = deliver(tmp_path, CATEGORY, 1, "c1|thé", "")
    path.write_bytes(path.read_bytes() + "c2|café".encode("latin-1"))
    records_df = read_folder(spark, str(tmp_path), [CATEGORY]).records(CATEGORY)
    assert collect_sorted_rows(
        records_df, "num_ligne", "lb_categorie", "defect", "line_text"
    ) == [
        (1, "thé", None, None),
        (2, None, "MALFORMED", "c2|caf\N{REPLACEMENT CHARACTER}"),
    ]


def test_every_file_gets_a_status_and_invalid_headers_yield_no_records(spark, tmp_path):
    headers = {
        "blank": "  \n",
        "broken": '"CD_CATEGORIE|LB_CATEGORIE',
        "lower": "cd_categorie|LB_CATEGORIE",
        "nothing": "",
        "only": "CD_CATEGORIE|LB_CATEGORIE",
        "twice": "CD_CATEGORIE|LB_CATEGORIE|CD_CATEGORIE\nc|l|c",
        "_uploading": "CD_CATEGORIE|LB_CATEGORIE\nc|l",
    }
    for sender, header in headers.items():
        deliver(tmp_path, CATEGORY, 1, sender=sender, header=header)

    source = read_folder(spark, str(tmp_path), [CATEGORY, SUBCATEGORY])
    check_results = collect_sorted_rows(
        profiling.check_files(source),
        "file_name",
        "status",
        "missing_columns",
        "extra_columns",
    )
    assert [(name.partition("_")[0], *result) for name, *result in check_results] == [
        ("", "ABSENT", None, None),
        ("blank", "EMPTY", 2, 0),
        ("broken", "WRONG_HEADER", 2, 1),
        ("lower", "WRONG_HEADER", 1, 1),
        ("nothing", "EMPTY", 2, 0),
        ("only", "NO_RECORDS", 0, 0),
        ("twice", "WRONG_HEADER", 0, 1),
    ]
    assert source.records(CATEGORY).count() == source.records(SUBCATEGORY).count() == 0


def test_read_fails_if_file_changes_between_scans(spark, tmp_path):
    deliver(tmp_path, CATEGORY, 1, "c1|a long label")
    source = read_folder(spark, str(tmp_path), [CATEGORY])
    deliver(tmp_path, CATEGORY, 1, "c1|a", "c2|b", "c3|c")
    with pytest.raises(PySparkException, match="changed while it was being read"):
        source.records(CATEGORY).collect()


def test_large_archived_file_is_restored_as_part_files_and_read_as_one(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = ["CD_CATEGORIE|LB_CATEGORIE", *(f"{n}|x" for n in range(1, 400))]
    archive_rows = [
        (7 * n, day(1), "CATEGORIE", "A_20260101_CATEGORIE.csv", line)
        for n, line in enumerate(lines)
    ]
    restore_files(
        local_frame(spark, archive_rows[::-1], ARCHIVE_TYPES), [CATEGORY], str(tmp_path)
    )

    assert [path.name for path in tmp_path.iterdir()] == ["20260101"]
    assert (
        len(list((tmp_path / "20260101" / "A_20260101_CATEGORIE.csv").glob("part-*")))
        > 1
    )
    restored_df = read_folder(spark, str(tmp_path), [CATEGORY]).records(CATEGORY)
    assert collect_sorted_rows(restored_df, "num_ligne", "cd_categorie") == [
        (n, str(n)) for n in range(1, 400)
    ]


def test_restore_rejects_path_traversal_in_file_name(spark, tmp_path):
    archive_df = local_frame(
        spark, [(1, day(1), "CATEGORIE", "../escaped.csv", "x")], ARCHIVE_TYPES
    )
    with pytest.raises(ValueError, match="cannot be the name"):
        restore_files(archive_df, [CATEGORY], str(tmp_path / "data"))


def test_exported_rows_round_trip(spark, tmp_path):
    fields = (
        Field("code"),
        Field("note", required=False),
        Field("price", "decimal(18,4)"),
        Field("seen", "timestamp_ntz", format="dd/MM/yyyy HH:mm"),
    )
    spec = FeedSpec("OFFER", fields, key=("code",), delimiter=";")
    notes = [None, ' "quoted" ', "a;b", "#\\"]
    rows = [
        (f"c{n}", note, Decimal("-0.0001"), datetime(2026, 3, 29, 2, n))
        for n, note in enumerate(notes)
    ]
    offers_df = create_df(
        spark, "code string, note string, price decimal(18,4), seen timestamp_ntz", rows
    )

    export_files(offers_df.repartition(3), spec, str(tmp_path), day(1))
    exported_paths = list((tmp_path / "20260101").glob("EXPORT*_20260101_OFFER.csv"))
    assert len(exported_paths) > 1 and all(
        path.read_text().startswith("CODE;NOTE;PRICE;SEEN\n") for path in exported_paths
    )
    assert (
        collect_sorted_rows(
            valid_records(
                read_folder(spark, str(tmp_path), [spec]).records(spec), spec
            ),
            *spec.columns,
        )
        == rows
    )
