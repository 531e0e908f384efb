"""Check approximate aggregates and samples against exact counts."""

import bisect
import random
from collections import Counter
from decimal import Decimal

import pytest

from quayside.frames import local_frame
from quayside.operators import sketches
from quayside.operators.rejects import REJECT_TYPES, sample_log
from quayside.queries import estimates, rejects
from quayside.queries.dataset import WEB_FEEDS
from quayside.retail import CATEGORY, SALE
from quayside.sources.records import record_types
from tests.helpers import day, midnight, records, collect_sorted_rows, write_table

LARGE_DECIMAL = Decimal("99999999999000.0001")


@pytest.fixture(scope="module")
def sales():
    """Return valid sales with skewed values and costs beyond double precision, plus a last batch missing client IDs."""
    rng = random.Random(7)
    return [
        (
            n,
            day(1 + n // 15_000),
            "web.csv",
            f"t{rng.randrange(40_000)}",
            "p",
            "2026-01-01 10:00:00",
            (
                rng.choice([" ", "c", "C", f"c{n}"])
                if n < 30_000
                else rng.choice(["NA", "", None])
            ),
            str(int(rng.expovariate(0.3)) - 1),
            str(LARGE_DECIMAL + rng.randrange(999)),
            f"{rng.lognormvariate(3, 2):.2f}",
        )
        for n in range(30_050)
    ]


@pytest.fixture(scope="module")
def data_dir(sales, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sketches")
    for spec in WEB_FEEDS:
        write_table(
            folder,
            f"feed_{spec.name.lower()}",
            record_types(spec),
            sales if spec == SALE else [],
        )
    stored = [
        (f"t{n}", "p", midnight(0), "c", 1, 1, 1, "f", midnight(0), "VENTE")
        for n in range(0, 40_000, 3)
    ]
    write_table(folder, SALE.table, SALE.table_types, stored)
    return str(folder)


def test_distinct_counts_are_within_five_percent(spark, sales, data_dir):
    profile = estimates.approx_distinct_profile(spark, data_dir).collect()
    assert len(profile) == 3 * len(SALE.columns)
    for _, batch_date, column, batch_estimate, cumulative_estimate in profile:
        column_index = 3 + SALE.columns.index(column)
        for estimate, start_date in (
            (batch_estimate, batch_date),
            (cumulative_estimate, day(1)),
        ):
            exact = len(
                {
                    row[column_index]
                    for row in sales
                    if start_date <= row[1] <= batch_date
                }
                - {"NA", "", None}
            )
            assert abs(estimate - exact) <= 0.05 * exact


def test_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, sales, data_dir
):
    quantiles = estimates.approx_value_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 2 * 3 * 5
    for batch_date, column, percentile, count, estimate in quantiles:
        values = sorted(
            Decimal(row[3 + SALE.columns.index(column)])
            for row in sales
            if row[1] == batch_date
        )
        lower_rank = bisect.bisect_left(values, estimate)
        upper_rank = bisect.bisect_right(values, estimate)
        assert count == len(values) and lower_rank < upper_rank
        assert (
            lower_rank <= (percentile + 0.5) * count / 100
            and upper_rank >= (percentile - 0.5) * count / 100
        )


def test_known_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, sales, data_dir
):
    results = estimates.approx_known_key_screen(spark, data_dir).collect()
    valid_sales = [row for row in sales if row[6] not in ("NA", "", None)]
    assert {row.id_vente: row.records for row in results} == Counter(
        row[3] for row in valid_sales
    )
    confusion_matrix = Counter(
        (int(row.id_vente[1:]) % 3 == 0, row.maybe_known) for row in results
    )
    assert confusion_matrix[True, False] == 0 < confusion_matrix[True, True]
    assert confusion_matrix[False, True] < 0.01 * confusion_matrix[False, False]


def test_finds_frequent_value_in_mostly_null_column(spark):
    codes = [None] * 20_000 + ["hot"] * 11 + ["warm"] * 4 + [str(n) for n in range(985)]
    random.Random(8).shuffle(codes)
    incoming_df = records(spark, CATEGORY, [(1, code, "NA") for code in codes])
    frequent_df = sketches.find_frequent_values(
        incoming_df, CATEGORY, CATEGORY.columns, 100
    )
    assert collect_sorted_rows(frequent_df) == [("cd_categorie", "hot", 11, 1000)]


def make_reject_log_row(line_number, message="doublons"):
    return (
        "data/",
        "f.csv",
        line_number,
        "{}",
        message,
        "VENTE",
        midnight(1),
        "VENTE",
        None,
    )


def test_reject_sample_is_deterministic_and_includes_small_groups_in_full(
    spark, tmp_path
):
    rows = [make_reject_log_row(n % 100) for n in range(300)] + [
        make_reject_log_row(n, "autre") for n in (1, 2, 2)
    ]
    samples = []
    for ordered_rows in (rows, rows[::-1]):
        write_table(tmp_path, "ods_rejet", REJECT_TYPES, ordered_rows)
        samples.append(
            collect_sorted_rows(rejects.sample_rejects_for_review(spark, str(tmp_path)))
        )
    assert samples[0] == samples[1]
    assert Counter(row[1:3] for row in set(samples[0])) == {
        ("DUPLICATE", 100): 25,
        ("OTHER", 2): 2,
    }


def test_reject_sample_is_not_biased_by_duplicate_log_rows(spark):
    rows = [
        make_reject_log_row(n)
        for n in range(2000)
        for _ in range(10 if n < 1000 else 1)
    ]
    sample_df = sample_log(local_frame(spark, rows, REJECT_TYPES), 400)
    assert 170 <= sample_df.filter("num_ligne_rejet < 1000").count() <= 230
