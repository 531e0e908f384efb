import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from quayside.scratch import materialize, scratch_folder, scratch_scope
from quayside.sources.store import Change, Store
from tests.helpers import create_df, collect_sorted_rows


def numbers(spark, *values):
    return create_df(spark, "n int", zip(values))


def test_writes_are_not_visible_until_committed(spark, store):
    store.replace("t", numbers(spark, 1))
    change = Change(
        add=store.write("t", numbers(spark, 2)),
        remove=store.parts("t"),
        marks={"done": True},
    )
    before_commit = Store(spark, store.root)
    store.commit(change)
    after_commit = Store(spark, store.root)
    assert (collect_sorted_rows(before_commit.read("t")), before_commit.marks) == (
        [(1,)],
        {},
    )
    assert (collect_sorted_rows(after_commit.read("t")), after_commit.marks) == (
        [(2,)],
        {"done": True},
    )


def test_replace_all_is_atomic_on_write_failure(spark, store):
    store.replace_all({"a": numbers(spark, 1), "b": numbers(spark, 1)})
    failing_df = store.read("b").selectExpr("int(raise_error('lost')) AS n")
    with pytest.raises(Exception, match="lost"):
        store.replace_all({"a": numbers(spark, 2), "b": failing_df})
    assert collect_sorted_rows(Store(spark, store.root).read("a")) == [(1,)]


def test_concurrent_writer_is_rejected(spark, store):
    concurrent_store = Store(spark, store.root)
    store.append("t", numbers(spark, 1))
    with pytest.raises(FileExistsError):
        concurrent_store.append("t", numbers(spark, 2))


def test_existing_data_is_read_in_place_and_not_modified(spark, store, tmp_path):
    existing_dir = tmp_path / "old [1]"
    numbers(spark, 1, 2).write.parquet(str(existing_dir))
    original_contents = {path: path.read_bytes() for path in existing_dir.iterdir()}
    store.create(
        {"t": {"n": "int", "added": "string"}}, existing={"t": str(existing_dir)}
    )
    assert collect_sorted_rows(store.replace("t", store.read("t").filter("n = 2"))) == [
        (2, None)
    ]
    assert {
        path: path.read_bytes() for path in existing_dir.iterdir()
    } == original_contents


def test_parts_can_be_filtered_by_label_in_copied_store(spark, store, tmp_path):
    store.commit(
        Change(
            add=store.write(
                "t", numbers(spark, 1, 2, 3), by=col("n") > 1, prefix="big_"
            )
        )
    )
    copied_store = Store(spark, str(shutil.copytree(store.root, tmp_path / "copy")))
    filtered_df = copied_store.read("t", copied_store.parts("t", labels=["big_true"]))
    assert collect_sorted_rows(filtered_df) == [(2,), (3,)]
    assert all("/copy/" in path for path in filtered_df.inputFiles())


def test_split_routes_rows_to_tables_with_different_schemas(spark, store):
    store.create({"small": {"n": "int"}})
    df = numbers(spark, 1, 2, 30, None).withColumn("note", lit("x"))
    table_conditions = {
        "small": col("n") < 10,
        "huge": col("n") > 1000,
        "rest": lit(True),
    }
    for _ in range(2):
        assert store.split(df, table_conditions, by=col("n") % 2).count() == 4
    assert collect_sorted_rows(
        store.read("small", store.parts("small", labels=["1"]))
    ) == [(1,)]
    assert (
        collect_sorted_rows(store.read("huge")),
        collect_sorted_rows(store.read("rest")),
    ) == ([], [(None, "x"), (30, "x")])


def test_split_raises_on_unmatched_rows_or_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="none of the tables"):
        store.split(numbers(spark, 1, None), {"some": col("n") > 0})
    store.create({"wide": {"n": "bigint"}})
    with pytest.raises(ValueError, match="lack the columns"):
        store.split(numbers(spark, 1), {"wide": lit(True)})


def test_deleting_unreferenced_files_keeps_only_current_rows(spark, store):
    store.replace("t", numbers(spark, 1))
    odd_part, even_part = sorted(
        store.write("t", numbers(spark, 2, 3), by=col("n") % 2 == 0),
        key=lambda part: part.label,
    )
    store.commit(
        Change(add=[odd_part, even_part], remove=store.parts("t")),
        Change(remove=[even_part]),
    )
    store.write("t", numbers(spark, 4))

    for unreferenced_dir in store.leftovers():
        shutil.rmtree(unreferenced_dir)
    on_disk_df = spark.read.parquet(f"{store.root}/t", recursiveFileLookup=True)
    assert (
        collect_sorted_rows(store.read("t"))
        == collect_sorted_rows(on_disk_df)
        == [(3,)]
    )


def test_reading_unknown_table_raises_with_table_name(store):
    with pytest.raises(LookupError, match="no table nothing"):
        store.read("nothing")


def test_scratch_scope_cleans_up_only_files_written_in_scope(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_data_dir(materialize(numbers(spark, 1)))
    with scratch_scope(spark):
        scoped_dir = get_data_dir(materialize(numbers(spark, 2)))
    assert unscoped_dir.exists() and not scoped_dir.exists()
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
