"""Compare multi-batch loads against a reference implementation that loads one record at a time."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from quayside.operators import merge
from quayside.operators.hot_keys import GROUP_ROWS_SETTING
from quayside.operators.rejects import REJECT_TABLE
from quayside.plans.ledger import PART_BYTES_SETTING, get_table_schemas
from quayside.plans.load import load_records
from quayside.scratch import scratch_folder
from quayside.sources.store import Store
from quayside.spec import FACT, FeedSpec, Field
from tests.helpers import midnight, records, table

SHELF = FeedSpec(
    "SHELF",
    fields=(
        Field("aisle"),
        Field("place"),
        Field("label"),
        Field("note", required=False),
    ),
    key=("aisle", "place"),
)
PICK = FeedSpec(
    "PICK",
    fields=(
        Field("ticket"),
        Field("aisle"),
        Field("place", required=False),
        Field("amount"),
    ),
    key=("ticket",),
    kind=FACT,
    parents=(SHELF,),
)


def reference_load(spec, batch, batch_number, rows, parent_rows):
    """Apply one batch of ``(id, values)`` to ``rows`` in place and return each record's outcome by ID."""
    key_length = len(spec.key)
    outcomes = {}
    seen = set()
    candidates_by_key = {}
    active_parents = {tuple(row[:2]) for row in parent_rows if row[-1]}
    for record_id, values in batch:
        if any(
            value is None and field.required
            for value, field in zip(values, spec.fields)
        ):
            outcomes[record_id] = "NULL_VALUE"
        elif values in seen:
            outcomes[record_id] = "DUPLICATE"
        elif (
            spec.parents and values[2] is not None and values[1:3] not in active_parents
        ):
            outcomes[record_id] = "ORPHAN"
        else:
            outcomes[record_id] = "KEY_CONFLICT"
            candidates_by_key.setdefault(values[:key_length], []).append(
                (record_id, values)
            )
        seen.add(values)

    for key, group in candidates_by_key.items():
        unique = group if len(group) == 1 else []
        winners = {
            "first": group[:1],
            "last": group[-1:],
            "reject_all": unique,
            "keep_all": group,
        }[spec.conflict_policy]
        stored = [
            row
            for row in rows
            if tuple(row[:key_length]) == key and (row[-1] or not spec.is_dimension)
        ]
        for record_id, values in winners:
            changed = spec.is_dimension and any(
                tuple(row[:4]) != values for row in stored
            )
            outcomes[record_id] = (
                "CHANGED" if changed else "UNCHANGED" if stored else "NEW"
            )
            for row in stored if changed else []:
                row[-1] = 0
            if changed or not stored:
                rows.append(
                    [*values, batch_number, *([1] if spec.is_dimension else [])]
                )
    return outcomes


@pytest.mark.parametrize(
    ("shelf_policy", "pick_policy"),
    [("last", "keep_all"), ("first", "reject_all"), ("reject_all", "last")],
)
@pytest.mark.parametrize("group_rows", [4, 10_000], ids=["many hot keys", "no hot key"])
def test_multi_batch_load_matches_sequential_load(
    spark, configure, group_rows, shelf_policy, pick_policy
):
    configure({GROUP_ROWS_SETTING: group_rows})
    rng = random.Random(shelf_policy)
    shelf = replace(SHELF, on_conflict=shelf_policy)
    pick = replace(PICK, on_conflict=pick_policy, parents=(shelf,))
    aisles = ["a", "ab", "x", "y", "z"]
    places = ["bc", "c", *"defghijk", None]
    pools = {
        shelf: [aisles, places, ["a", "ab"], ["bc", "c", None]],
        pick: [
            [f"t{n}" for n in range(150)],
            aisles,
            places[-3:],
            ["1", "1", "2", None],
        ],
    }
    rows, incoming = {}, {}
    for spec, pool in pools.items():
        values = [tuple(map(rng.choice, pool)) for _ in range(180)]
        incoming[spec] = [(rng.randint(1, 5), *rng.choice(values)) for _ in range(300)]
        seed_rows = [
            row for row in rng.choices(values, k=60) if None not in (row[1], row[3])
        ]
        rows[spec] = [
            [*row, -3, *([rng.randint(0, 1)] if spec.is_dimension else [])]
            for row in seed_rows
        ]

    store = Store(spark, scratch_folder(spark, "store"))
    store.create(get_table_schemas([shelf, pick]))
    store.replace_all({spec.table: table(spark, spec, rows[spec]) for spec in pools})
    outcomes = {shelf: {}, pick: {}}
    for date_filter in ("batch_date <= '2026-01-02'", "batch_date > '2026-01-02'"):
        tables = {
            spec: records(spark, spec, incoming[spec]).filter(date_filter)
            for spec in pools
        }
        for load in load_records(store, tables, "web").feeds:
            outcomes[load.spec] |= dict(
                load.records.select("record_id", "outcome").collect()
            )

    expected = {shelf: {}, pick: {}}
    for batch_number in range(1, 6):
        for spec in pools:
            batch = [
                (n, row[1:])
                for n, row in enumerate(incoming[spec], start=1)
                if row[0] == batch_number
            ]
            expected[spec] |= reference_load(
                spec, batch, batch_number, rows[spec], rows[shelf]
            )

    assert outcomes == expected
    for spec in pools:
        stored_df = (
            store.read(spec.table).drop("lb_nom_fichier", "lb_job_name").collect()
        )
        assert Counter(map(tuple, stored_df)) == Counter(
            (*row[:4], midnight(row[4]), *row[5:]) for row in rows[spec]
        )
    outcome_counts = Counter(
        outcome
        for feed_outcomes in expected.values()
        for outcome in feed_outcomes.values()
    )
    reject_counts = {
        reason: n
        for reason, n in outcome_counts.items()
        if reason not in ("NEW", "CHANGED", "UNCHANGED")
    }
    assert (
        dict(store.read(REJECT_TABLE).groupBy("cd_motif").count().collect())
        == reject_counts
    )
    assert len(outcome_counts) == 7


@pytest.mark.parametrize(
    "most_keys", [0, 1000], ids=["bucketed keys", "narrowed table"]
)
def test_late_and_replaced_batches_match_reference_or_raise(
    spark, configure, monkeypatch, most_keys
):
    configure({PART_BYTES_SETTING: 1000})
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", most_keys)
    rng = random.Random(most_keys)
    pools = {
        SHELF: ["abc", "xyz", "12", ["n", None]],
        PICK: [[f"t{n}" for n in range(30)], "abcd", "xyz", "12"],
    }
    store = Store(spark, scratch_folder(spark, "store"))
    store.create(get_table_schemas(list(pools)))

    # Load two dates in order, replace the later one, backfill a date in between, then run two more replacements.
    first, middle, last = sorted(rng.sample(range(1, 20), 3))
    loaded, failed_loads = {}, 0
    for days in (
        [first, last],
        [last],
        [middle],
        [rng.choice([first, last])],
        [middle, last],
    ):
        incoming = {
            n: {
                spec: [tuple(map(rng.choice, pools[spec])) for _ in range(12)]
                for spec in pools
            }
            for n in days
        }
        tables = {
            spec: records(
                spark, spec, [(n, *row) for n in incoming for row in incoming[n][spec]]
            )
            for spec in pools
        }
        try:
            load_records(store, tables, "web", replace=True)
            loaded = {
                n: batch for n, batch in loaded.items() if n not in incoming
            } | incoming
        except ValueError:
            failed_loads += 1

        rows, reject_count = {spec: [] for spec in pools}, 0
        for n, batch in loaded.items():
            for spec in pools:
                outcomes = reference_load(
                    spec, enumerate(batch[spec]), n, rows[spec], rows[SHELF]
                ).values()
                reject_count += sum(
                    outcome not in ("NEW", "CHANGED", "UNCHANGED")
                    for outcome in outcomes
                )
        assert store.read(REJECT_TABLE).count() == reject_count
        for spec in pools:
            stored_df = (
                store.read(spec.table)
                .sort("dt_insertion")
                .drop("lb_nom_fichier", "lb_job_name", "dt_insertion")
            )
            # For a dimension, sorting by load timestamp must return each key's versions in load order.
            sort_key = (lambda row: row[:2]) if spec.is_dimension else None
            expected = [(*row[:4], *row[5:]) for row in rows[spec]]
            assert sorted(map(tuple, stored_df.collect()), key=sort_key) == sorted(
                expected, key=sort_key
            )
    assert failed_loads == 1
