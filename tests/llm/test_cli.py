"""Tests for the corpus CLI commands, chained as a pipeline. All texts and chat turns are synthetic."""

import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from quayside.llm.cli import main
from quayside.llm.queries import TOKENIZER_FILE
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpora import collect_row_counts, create_corpus, generate_text


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command and reads its output.

    The first command reads the ``input`` directory; each later one reads the previous command's output.
    """
    data_dirs = [tmp_path / "input"]

    def run_command(command, *options):
        data_dirs.append(tmp_path / command)
        main(
            [
                command,
                *map(
                    str, ("--input", data_dirs[-2], "--output", data_dirs[-1], *options)
                ),
            ]
        )
        return spark.read.parquet(str(data_dirs[-1]))

    return run_command


def ids(df):
    return sorted(row.doc_id for row in df.collect())


def test_each_cleaning_command_removes_only_targeted_content(spark, tmp_path, run):
    texts = [
        generate_text(0, 200),
        *(f"{generate_text(n, 200)}\nA footer" for n in (1, 2)),
    ]
    texts += [
        "too short",
        f"{generate_text(4, 200)} you nitwit",
        f"{texts[0]} more",
        f" {texts[0]}",
    ]
    create_corpus(spark, list(enumerate(texts))).write.parquet(str(tmp_path / "input"))
    create_df(spark, "doc_id bigint, toxic int", [(0, 0)]).write.parquet(
        str(tmp_path / "labels")
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    initial_entries = set(os.listdir(checkpoint_dir))

    assert ids(run("drop-copies")) == [1, 2, 3, 4, 5, 6]
    assert ids(run("drop-near-duplicates", "--threshold", 0.9)) == [1, 2, 3, 4, 5]
    assert ids(
        run("drop-toxic", "--labels", tmp_path / "labels", "--terms", "nitwit")
    ) == [1, 2, 3, 5]
    assert ids(run("drop-low-quality")) == [1, 2, 5]
    cleaned_df = run("drop-repeated-lines", "--min-documents", 2, "--min-length", 8)
    assert ids(cleaned_df.filter("text LIKE '%footer'")) == [2]
    assert set(os.listdir(checkpoint_dir)) == initial_entries


def test_score_mix_shard_and_pack_pipeline(spark, tmp_path, run):
    rows = [
        (n, generate_text(n, 50), "en", ("web", "books", "forum")[n % 3])
        for n in range(12)
    ]
    create_corpus(spark, rows).write.parquet(str(tmp_path / "input"))
    assert (
        run("score", "--training", tmp_path / "input")
        .filter("bits_per_byte < 8")
        .count()
        == 12
    )
    assert collect_row_counts(
        run("mix", "--weights", "web=2", "books=1"), "source"
    ) == {("web",): 8, ("books",): 4}
    sharded_df = run("shard", "--shards", 2)
    assert collect_sorted_rows(sharded_df.filter("slot = 0"), "shard") == [(0,), (1,)]

    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed_df = run(
        "pack",
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        1,
        "--window",
        64,
        "--proportions",
        "web=0.75",
    )
    pieces_df = packed_df.selectExpr("sequence_id", "inline(pieces)")
    assert collect_sorted_rows(
        pieces_df.filter("sequence_id = 0").groupBy("source").sum("length")
    ) == [("books", 16), ("web", 48)]
    assert collect_row_counts(pieces_df.filter("start = 0"), "doc_id") == Counter(
        (doc_id,) for doc_id in ids(sharded_df)
    )


def test_formats_chats_and_fails_if_output_exists(spark, tmp_path, run):
    turns = [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi")]
    create_df(
        spark, "conv_id bigint, turn int, role string, text string", turns
    ).write.parquet(str(tmp_path / "input"))
    assert collect_sorted_rows(run("format-chats", "--plain-turns"), "text") == [
        ("<s>[INST]Hi[/INST][ANSWER]Hello</s>",)
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(
            [
                "format-chats",
                "--plain-turns",
                f"--input={tmp_path}/input",
                f"--output={tmp_path}/format-chats",
            ]
        )
