import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from quayside.llm import exact_dedup
from quayside.llm.exact_dedup import drop_copies, find_exact_duplicates
from quayside.llm.line_dedup import drop_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_corpus,
    lower,
    split_words,
)

FOOTER = "All rights are reserved here"
RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_line_dedup(rows):
    def normalize(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalize(line)].add(-(2**63) if doc_id is None else doc_id)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if len(normalize(x)) < 20
            or len(ids_by_line[normalize(x)]) < 3
            or max(ids_by_line[normalize(x)]) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for members in map(sorted, groups.values()):
        yield from (
            (doc_id, members[0][2], len(members), rank == 0)
            for rank, (_, _, doc_id) in enumerate(members)
        )


def test_line_dedup_keeps_repeated_line_only_for_max_doc_id(spark):
    rows = [
        (1, f"first\n  {FOOTER.upper()}\r\n\n{FOOTER}"),
        (2, FOOTER),
        (3, f"{FOOTER}\nthird\n{FOOTER}"),
        (4, "Été is not été, and this is long\nnineteen characters"),
        (5, "été is not été, and this is long\nnineteen characters"),
        (6, "été is not été, and this is long\nnineteen characters\n" * 2),
    ]
    assert sorted(
        drop_repeated_lines(create_corpus(spark, rows))
        .select("doc_id", "text", "n_dropped")
        .collect()
    ) == [
        (1, "first\n", 2),
        (2, "", 1),
        *((doc_id, text, 0) for doc_id, text in rows[2:]),
    ]


def test_line_dedup_matches_reference_on_skewed_lines(spark):
    rng = random.Random(1)
    pool = (
        [FOOTER] * 60
        + [f"line number {n} of the made-up pool" for n in range(120)]
        + ["", "short"]
    )
    rows = [
        (doc_id, "\n".join(rng.choices(pool, k=rng.randrange(6))))
        for doc_id in [*range(150), 7, None, None]
    ]
    deduped_df = drop_repeated_lines(create_corpus(spark, rows))
    assert collect_row_counts(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == Counter(reference_line_dedup(rows))


def test_line_dedup_splits_long_text_once_with_downstream_filter(spark):
    long_text = "\n".join(f"{n}\n{FOOTER}" for n in range(100_000))
    deduped_df = drop_repeated_lines(
        create_corpus(spark, [(1, long_text), (2, FOOTER), (3, FOOTER)])
    ).filter("text LIKE '0%'")
    assert deduped_df.select("text").collect() == [
        ("\n".join(map(str, range(100_000))),)
    ]


def test_line_dedup_handles_edge_case_and_empty_corpora(odd, empty):
    deduped_df = drop_repeated_lines(odd)
    assert collect_row_counts(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == Counter(reference_line_dedup(EDGE_CASE_ROWS))
    assert collect_row_counts(deduped_df, "row", "lines", "`a.b`") == {
        ("mine",) * 3: len(EDGE_CASE_ROWS)
    }
    assert drop_repeated_lines(empty).isEmpty()


def test_exact_dedup_keeps_longest_text_and_breaks_ties_by_min_doc_id(spark):
    rows = [
        (1, "ab c"),
        (2, "a  bc"),
        (3, "a\tb\nc"),
        (4, "AB C"),
        (5, None),
        (6, " "),
        (7, "ab c"),
    ]
    assert sorted(
        find_exact_duplicates(create_corpus(spark, rows))
        .select(*RESULT_COLUMNS)
        .collect()
    ) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
        (7, 7, 1, True),
    ]


@pytest.mark.parametrize("most_digests", [0, 100], ids=["by join", "by broadcast"])
def test_exact_dedup_handles_hash_collisions_and_salted_hot_key(
    spark, configure, monkeypatch, most_digests
):
    monkeypatch.setattr(exact_dedup, "_MAX_BROADCAST_DIGESTS", most_digests)
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    rng = random.Random(2)
    rows = [
        (n, "hot text" if n % 3 else "".join(rng.choices("ab ", k=rng.randrange(6))))
        for n in range(300)
    ]
    rows += [(1, "hot text"), (1, "hot text"), (999, "the only long text")]
    result_df = find_exact_duplicates(create_corpus(spark, rows), digest=length)
    assert collect_row_counts(result_df, *RESULT_COLUMNS) == Counter(
        reference_exact_dedup(rows)
    )


def test_exact_dedup_handles_edge_case_and_empty_corpora(odd, empty):
    expected = Counter(reference_exact_dedup(EDGE_CASE_ROWS))
    assert collect_row_counts(find_exact_duplicates(odd), *RESULT_COLUMNS) == expected
    deduped_df = drop_copies(odd)
    assert deduped_df.columns == odd.columns
    assert collect_row_counts(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id, *_, is_kept in expected.elements() if is_kept
    )
    assert find_exact_duplicates(empty).isEmpty()
