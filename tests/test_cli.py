import json
import shlex

import pytest

from quayside.cli import main
from quayside.sources.database import SETTINGS_PREFIX, Database
from quayside.sources.store import Store
from quayside.spec import build_feed_specs
from tests.helpers import deliver, records, collect_sorted_rows, versions

TOWN_FEED_CONFIG = {
    "name": "TOWN",
    "fields": [{"name": "town_id", "type": "int"}, {"name": "label", "max_length": 10}],
    "key": ["town_id"],
    "delimiter": ";",
}
(TOWN,) = build_feed_specs([TOWN_FEED_CONFIG])


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner for the TOWN feed that expands ``~`` to ``tmp_path`` and returns stdout without spaces."""
    (tmp_path / "feeds.json").write_text(json.dumps([TOWN_FEED_CONFIG]))
    deliver(tmp_path / "data", TOWN, 1, "1;Alpha", "x;Beta")
    deliver(tmp_path / "data", TOWN, 2, "01;Gamma")

    def run_command(command):
        main(
            [
                arg.replace("~", str(tmp_path))
                for arg in shlex.split(f"{command} --declare ~/feeds.json")
            ]
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_files_can_be_inspected_without_a_store(run):
    assert run("check --input ~/data").count("|OK|") == 2
    assert "|1|01;Gamma|" in run("preview --input ~/data --date 2026-01-02")
    assert "_TOWN.csv|2|2|0|0|" in run(
        "profile --input ~/data --feeds TOWN --to 2026-01-01"
    )
    assert "|town_id|integer|1|0|" in run(
        "profile --input ~/data --from 2026-01-02 --by-column"
    )
    assert "|BAD_TYPE|1|" in run("clean --input ~/data --store ~/staging --feed TOWN")


def test_invalid_records_are_listed_with_their_locations(run, tmp_path):
    deliver(tmp_path / "data", TOWN, 3, "2;Fine", "malformed", "x;")
    assert "_TOWN.csv|2|label|true|" in run(
        "incomplete --input ~/data --feed TOWN --date 2026-01-03"
    )
    output = run("faults --input ~/data --feed TOWN --date 2026-01-03")
    assert (
        output.count("_TOWN.csv") == 2
        and "|3|town_id|BAD_TYPE|x|" in output
        and "|3|label|NULL_VALUE|" in output
    )


def test_store_lifecycle_from_create_to_purge(spark, run, tmp_path):
    assert "|ods_town|0|" in run("create --store ~/a")
    assert "|TOWN|2026-01-01|1|0|2|" in run("load --input ~/data --store ~/a")
    assert "|1|Gamma|" in run(
        "scan --store ~/a --feed TOWN --columns town_id label --active"
    )
    assert "|Alpha|" in run(
        "sql --store ~/a 'SELECT label FROM ODS_TOWN WHERE bl_ligne_active = 0'"
    )
    store = Store(spark, str(tmp_path / "a"))
    assert "|1|" not in run("audit --store ~/a --feed TOWN")
    store.append(TOWN.table, store.read(TOWN.table).filter("bl_ligne_active = 1"))
    assert "|1|2|1|" in run("audit --store ~/a --feed TOWN")
    assert "|1|1|1|" in run("repair --store ~/a --feed TOWN")
    assert "|ods_town|2|" in run("compact --store ~/a --feed TOWN")

    run("export --store ~/a --feed TOWN --target ~/out --date 2026-01-09")
    run("create --store ~/b")
    run("load --input ~/out --store ~/b")
    assert versions(Store(spark, str(tmp_path / "b")), TOWN) == [(1, 9, "Gamma", 1)]

    assert "|ods_town|1|" in run("roll-back --store ~/a --cutoff 2026-01-02")
    records(spark, TOWN, [(5, "2", "Delta"), (6, "2", "Echo")]).write.parquet(
        str(tmp_path / "backlog")
    )
    run("load-records --input ~/backlog --store ~/a --feed TOWN --latest-only")
    assert "|ods_town|2|0|" in run("purge --store ~/a")
    assert "/a/ods_town/" in run("leftovers --store ~/a")


def test_tables_can_be_stored_in_a_database(spark, run, configure):
    configure({f"{SETTINGS_PREFIX}url": Database.from_settings(spark).url})
    run("create --store ~/a")
    assert "|ods_town|0|" in run("create-database --store ~/a")
    assert "|ods_town|1|" in run("load-database --input ~/data --date 2026-01-01")
    assert "|ods_rejet|1|NULL|" in run("count-database")
    assert "|1|Alpha|" in run(
        "scan-database --table ODS_TOWN --columns town_id label --active"
    )
    assert "|ods_town|1|1|1|2026-01-0100:00:00|1|0|" in run(
        "unload-database --store ~/saved"
    )


def test_existing_retail_tables_can_be_imported_audited_and_published(
    spark, data_root, tmp_path, capsys
):
    def run_on_store(command):
        main([*command.split(), "--store", str(tmp_path / "store")])
        return capsys.readouterr().out.replace(" ", "")

    assert "|ods_categorie|12|" in run_on_store(
        f"create --existing {data_root}/sf0.001"
    )
    assert "|ods_sous_categorie|ods_categorie|64|" in run_on_store(
        "links --feeds SOUS_CATEGORIE"
    )
    assert "|VENTE|" in run_on_store("rejects")
    assert "|fact_sales|" in run_on_store(f"publish --warehouse {tmp_path}/warehouse")


def test_builtin_job_writes_output(spark, run, data_root, tmp_path):
    run(f"run count_store_tables --data {data_root}/sf0.001 --output ~/result")
    assert len(collect_sorted_rows(spark.read.parquet(str(tmp_path / "result")))) == 7


def test_unknown_feed_raises_usage_error(run):
    with pytest.raises(SystemExit):
        run("load --input ~/data --store ~/a --feeds VILLAGE")
