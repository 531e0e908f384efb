"""Sketches, fuzzy matching and models for detecting data quality issues that exact rules miss."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from quayside.models.keys import KeyFilter
from quayside.models.labels import (
    measure_accuracy,
    suggest_from_names,
    train_word_votes,
)
from quayside.models.prices import predict_prices, fit_price_regressions
from quayside.models.suspects import SalesBaseline, rank_suspects
from quayside.models.volume import backtest
from quayside.operators import sketches
from quayside.operators.compare import find_missing_from_snapshot
from quayside.operators.matching import cluster_ids, find_pairs_within_one_edit
from quayside.operators.quality import valid_records, normalize_nulls
from quayside.queries.dataset import WEB_FEEDS, Dataset
from quayside.retail import CLIENT, PRODUCT, SALE
from quayside.scratch import materialize
from quayside.sources.store import Change

log = logging.getLogger(__name__)

PERCENTS = (1, 25, 50, 75, 99)
HOT_KEY_ONE_IN = 100
HELD_OUT_DAYS = 28

# Default anomaly score threshold: flags sales whose pattern is about 300 times rarer than the most common one.
SUSPECT_SCORE = 2.5

_LOWER_CASE_NAMES = (
    "lower(nom_client) AS nom_client",
    "lower(pren_client) AS pren_client",
)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts for each web feed's columns.

    A sudden drop or spike indicates a blanked or shifted column. The relative error is about one
    percent.
    """
    data = Dataset(spark, data_dir)
    return data.for_each_feed(
        WEB_FEEDS,
        lambda spec: sketches.estimate_distinct_counts(data.records(spec), spec),
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantity and price quantiles for each sales batch to detect scaling errors.

    Each estimate is an actual value from the batch, with a rank very close to the requested one.
    """
    valid_df = valid_records(Dataset(spark, data_dir).records(SALE), SALE)
    return sketches.estimate_batch_quantiles(
        valid_df, ["qte_vente", "prix_achat", "prix_vente"], PERCENTS
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sale, product and client ids that account for at least 1% of the incoming sales records.

    These hot keys are mostly catch-all accounts, which distort reports and cause join skew.
    """
    records_df = Dataset(spark, data_dir).records(SALE)
    return sketches.find_frequent_values(
        records_df, SALE, ["id_vente", "cd_produit", "id_client"], HOT_KEY_ONE_IN
    )


def approx_known_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the stored sale keys and test each incoming key for membership.

    There are no false negatives, so only the few possible matches need a lookup in the full sales history.
    """
    data = Dataset(spark, data_dir)
    keys_df = (
        valid_records(data.records(SALE), SALE)
        .groupBy(*SALE.key)
        .agg(count("*").alias("records"))
    )
    return KeyFilter.learn(data.stored(SALE), SALE, data.new_store()).screen(keys_df)


def near_duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of current clients with the same postal code and given name, and surnames within edit distance 1.

    Such ids probably belong to one person whose name was mistyped. Name matching is case-insensitive.
    """
    clients_df = (
        Dataset(spark, data_dir).current(CLIENT).filter("cd_postal_client IS NOT NULL")
    )
    names_df = clients_df.selectExpr(
        "id_client", "cd_postal_client", *_LOWER_CASE_NAMES
    )
    return find_pairs_within_one_edit(
        names_df, "id_client", ["cd_postal_client", "pren_client"], "nom_client"
    ).selectExpr(
        "id_a AS id_client_a",
        "id_b AS id_client_b",
        "cd_postal_client",
        "distance AS surname_distance",
    )


def cluster_duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate client ids, linking two ids if any of their versions share a name and postal code.

    Links are transitive, so clusters span address and name changes. Each cluster is identified by its
    minimum id.
    """
    names_df = (
        Dataset(spark, data_dir)
        .stored(CLIENT)
        .selectExpr("id_client", "cd_postal_client", *_LOWER_CASE_NAMES)
    )
    return cluster_ids(
        names_df, "id_client", ["cd_postal_client", "nom_client", "pren_client"]
    )


def suggest_product_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sub-category for each incoming product name, using a model trained on the current products.

    The model is saved with its accuracy, measured on the incoming products that have never been loaded.
    """
    data = Dataset(spark, data_dir)
    model_store = data.new_store()
    table = "subcategory_votes"
    training_df = data.current(PRODUCT)
    votes_df = model_store.replace(
        table, train_word_votes(training_df, "nom_produit", "cd_sous_categorie")
    )
    products_df = normalize_nulls(data.records(PRODUCT), PRODUCT).filter(
        "nom_produit IS NOT NULL"
    )
    predictions_df = materialize(
        suggest_from_names(products_df, "nom_produit", votes_df)
    )

    holdout_df = find_missing_from_snapshot(
        predictions_df, PRODUCT, data.stored(PRODUCT)
    )
    record_count, accuracy = measure_accuracy(
        holdout_df, "cd_sous_categorie", training_df
    )
    log.info(
        "the sub-category model has an accuracy of %s on %d records of new products",
        accuracy,
        record_count,
    )
    model_store.commit(Change(marks={f"{table}/accuracy": accuracy}))
    return predictions_df.select(
        "record_id", "nom_produit", "suggested_code", "confidence"
    )


def fit_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming list price alongside its expected price, to detect data entry errors.

    The expected price comes from a least-squares regression on cost, fitted to the sub-category's current products.
    """
    data = Dataset(spark, data_dir)
    predictions_df = predict_prices(
        valid_records(data.records(PRODUCT), PRODUCT),
        fit_price_regressions(data.current(PRODUCT)),
    )
    return predictions_df.select(
        "record_id",
        "cd_sous_categorie",
        "prix_vente_produit",
        "training_rows",
        "expected_price",
    )


def forecast_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last four weeks of nightly sales row counts with a forecast based on earlier loads.

    A count well below its forecast probably indicates a missing delivery.
    """
    return backtest(Dataset(spark, data_dir).stored(SALE), HELD_OUT_DAYS)


def score_suspect_sales(
    spark: SparkSession, data_dir: str, least_score: float = SUSPECT_SCORE
) -> DataFrame:
    """Return clean sales whose quantity, price or time is rare among stored sales, highest anomaly score first.

    These outliers pass every validation rule. ``reason`` names the most anomalous feature. The score is the
    log10 of how much rarer the sale's pattern is than the most common one, and ``least_score`` is the threshold.
    """
    data = Dataset(spark, data_dir)
    baseline = SalesBaseline.learn(data.stored(SALE), data.new_store())
    anomalies_df = rank_suspects(
        baseline.score(valid_records(data.records(SALE), SALE)), least_score
    )
    return anomalies_df.select(
        "place", "record_id", "batch_date", *SALE.columns, "score", "reason"
    )
