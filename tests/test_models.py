import random
import statistics
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from quayside.models.labels import suggest_from_names, train_word_votes
from quayside.models.prices import predict_prices, fit_price_regressions
from quayside.models.volume import backtest
from quayside.queries import estimates
from quayside.queries.dataset import Dataset
from quayside.retail import PRODUCT, SALE
from quayside.sources.records import record_types
from tests.helpers import day, create_df, midnight, collect_sorted_rows, write_table

PRICE_SCHEMA = "cd_sous_categorie string, prix_achat_produit decimal(18,4), prix_vente_produit decimal(18,4)"


def reference_predicted_price(points, cost):
    costs, prices = ([Fraction(value) for value in values] for values in zip(*points))
    mean_cost = statistics.mean(costs)
    mean_price = statistics.mean(prices)
    if not (sum_of_squares := sum((x - mean_cost) ** 2 for x in costs)):
        return None
    slope = (
        sum((x - mean_cost) * (y - mean_price) for x, y in zip(costs, prices))
        / sum_of_squares
    )
    return float(mean_price + slope * (Fraction(cost) - mean_cost))


def test_price_regressions_match_exact_arithmetic(spark):
    groups = {
        "plain": [("1", "2.5"), ("2", "3.9"), ("2", "3.9"), ("7.1234", "15")],
        "close": [("1000000.01", "5"), ("1000000.02", "6"), ("1000000.04", "9")],
        "wide": [
            ("1", "2"),
            ("1.5", "-1"),
            ("99999999999999.9999", "99999999999999.9999"),
        ],
        "flat": [("0.1", "1"), ("0.1", "2"), ("0.1", "4")],
    }
    rows = [
        (code, Decimal(x), Decimal(y))
        for code, points in groups.items()
        for x, y in points
    ]
    regressions = fit_price_regressions(create_df(spark, PRICE_SCHEMA, rows))
    predictions = predict_prices(
        create_df(spark, PRICE_SCHEMA, [*rows, ("unseen", Decimal(1), Decimal(1))]),
        regressions,
    ).collect()
    for code, cost, _, training_rows, predicted in predictions:
        points = groups.get(code, [])
        assert training_rows == len(points)
        # A double has about 15 significant digits, so scale the tolerance to the group's largest price.
        tolerance = 1e-15 * max((float(price) for _, price in points), default=0)
        exact = reference_predicted_price(points, cost) if points else None
        assert predicted == (
            None if exact is None else pytest.approx(exact, rel=1e-8, abs=tolerance)
        )


def create_loads_df(spark, volumes):
    timestamps = [
        (midnight(n),) for n, row_count in volumes.items() for _ in range(row_count)
    ]
    return create_df(spark, "dt_insertion timestamp_ntz", timestamps)


def test_forecast_learns_weekly_seasonality_and_trend_despite_outages(spark):
    baseline = {
        n: int((100 + n) * [0.5, 1, 1, 1, 1, 2, 0][day(n).weekday()])
        for n in range(1, 141)
    }
    volumes = baseline | {50: 0, 51: baseline[50] + baseline[51], 132: 0}
    forecast = backtest(create_loads_df(spark, volumes), 28).collect()
    assert {row.load_date: row.actual_rows for row in forecast} == {
        day(n): volumes[n] for n in range(113, 141)
    }
    expected = {day(n): baseline[n] for n in range(113, 141)}
    assert {row.load_date: row.expected_rows for row in forecast} == pytest.approx(
        expected, rel=0.05
    )


@pytest.mark.parametrize(
    ("volumes", "rows"),
    [({}, 0), ({1: 3, 28: 1}, 0), ({1: 3, 29: 1}, 28), ({1: 3, 200: 1}, 28)],
)
def test_forecast_handles_empty_or_sparse_history(spark, volumes, rows):
    forecast = backtest(create_loads_df(spark, volumes), 28).collect()
    assert len(forecast) == rows and all(
        0 <= row.expected_rows <= 3 for row in forecast
    )


def test_forecast_beats_mean_baseline_on_held_out_days(spark, data_root):
    forecast = estimates.forecast_load_volume(spark, str(data_root / "sf0.1")).collect()
    cutoff_date = min(row.load_date for row in forecast)
    training_df = (
        Dataset(spark, str(data_root / "sf0.1"))
        .stored(SALE)
        .filter(f"dt_insertion < '{cutoff_date}'")
    )
    mean = training_df.selectExpr(
        f"count(*) / datediff('{cutoff_date}', min(dt_insertion))"
    ).first()[0]
    error = sum(abs(row.actual_rows - row.expected_rows) for row in forecast)
    assert error < 0.4 * sum(abs(row.actual_rows - mean) for row in forecast)


def test_classifier_uses_discriminative_words_and_falls_back_to_majority_class(spark):
    training = [(f"Hose {size} green", "garden") for size in "SML" * 2] + [
        (f"Pan {size}", "kitchen") for size in "SML"
    ]
    votes_df = train_word_votes(
        create_df(spark, "name string, code string", training), "name", "code"
    )
    expected = {
        "PAN, M": "kitchen",
        "x " * 5000 + "pan": "kitchen",
        " ": "garden",
        "?!": "garden",
        "Unheard": "garden",
    }
    names_df = create_df(spark, "name string", zip([*expected, "PAN, M"]))
    suggestions = suggest_from_names(names_df, "name", votes_df).collect()
    assert (
        len(suggestions) == 6
        and {row.name: row.suggested_code for row in suggestions} == expected
    )
    assert all(0 < row.confidence <= 1 for row in suggestions)
    assert set(
        collect_sorted_rows(
            suggest_from_names(names_df, "name", votes_df.limit(0)).drop("name")
        )
    ) == {(None, None)}


def test_subcategory_accuracy_on_unseen_products_exceeds_threshold(spark, data_root):
    dataset = Dataset(spark, str(data_root / "sf0.1"))
    held_out_df = (
        estimates.suggest_product_subcategory(spark, dataset.folder)
        .join(dataset.records(PRODUCT), "record_id")
        .join(dataset.stored(PRODUCT), "cd_produit", "left_anti")
        .join(dataset.current(PRODUCT), "cd_sous_categorie", "left_semi")
    )
    row_count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(suggested_code = cd_sous_categorie))"
    ).first()
    assert row_count > 100 and accuracy > 0.8


def test_injected_anomalies_rank_highest_with_correct_reasons(spark, tmp_path):
    rng = random.Random(9)
    prices = {"cheap": 2, "dear": 200}
    stored = [
        (
            f"t{n}",
            code,
            sold_at,
            "c",
            rng.randint(1, 3),
            price // 2,
            price,
            "f",
            sold_at + timedelta(1),
            "VENTE",
        )
        for n, (code, price) in enumerate(rng.choices(list(prices.items()), k=5000))
        for sold_at in [datetime(2025, 6, 1, rng.randint(9, 18))]
    ]
    base_sale = dict(
        zip(SALE.columns, ["usual", "cheap", "2026-01-01 12:00:00", "c", "2", "1", "2"])
    )
    incoming = [
        base_sale,
        base_sale
        | {
            "id_vente": "also usual",
            "cd_produit": "dear",
            "prix_achat": "100",
            "prix_vente": "200",
        },
        base_sale | {"id_vente": "new product", "cd_produit": "unheard"},
        base_sale | {"id_vente": "invalid", "qte_vente": "9999999999"},
        base_sale | {"id_vente": "cents", "prix_vente": "200"},
        base_sale | {"id_vente": "bulk", "qte_vente": "-2147483648"},
        base_sale | {"id_vente": "night", "dt_vente": "2026-01-01 03:00:00"},
        base_sale | {"id_vente": "clock", "dt_vente": "2000-01-01 12:00:00"},
    ]
    write_table(tmp_path, SALE.table, SALE.table_types, stored)
    rows = [(n, day(2), "f", *fields.values()) for n, fields in enumerate(incoming)]
    write_table(tmp_path, "feed_vente", record_types(SALE), rows)

    anomalies = collect_sorted_rows(
        estimates.score_suspect_sales(spark, str(tmp_path)),
        "place",
        "id_vente",
        "reason",
    )
    assert anomalies[0] == (1, "cents", "price") and [row[0] for row in anomalies] == [
        1,
        2,
        3,
        4,
    ]
    assert {row[1:] for row in anomalies[1:]} == {
        ("bulk", "quantity"),
        ("night", "hour"),
        ("clock", "delay"),
    }


def test_obvious_anomalies_are_flagged_with_few_false_positives(spark, data_root):
    dataset = Dataset(spark, str(data_root / "sf0.01"))
    ranks_df = estimates.score_suspect_sales(spark, dataset.folder).select(
        "record_id", "place"
    )
    is_anomaly = "qte_vente <= 0 OR prix_vente > 50 * prix_achat OR datediff(batch_date, dt_vente) NOT BETWEEN 0 AND 365"
    sales_df = dataset.clean(SALE).join(ranks_df, "record_id", "left")
    flag_rates = dict(
        sales_df.selectExpr(f"{is_anomaly} AS wrong", "int(place IS NOT NULL)")
        .groupBy("wrong")
        .avg()
        .collect()
    )
    assert flag_rates[True] > 0.99 and flag_rates[False] < 0.02
