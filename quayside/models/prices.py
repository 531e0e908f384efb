"""Predict a product's list price from its cost and sub-category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_slope, when

from quayside.operators.joins import lookup_join


def fit_price_regressions(products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of list price on cost per sub-category, in a single aggregation.

    Each regression is stored as its slope and the two means, which loses less precision than storing an
    intercept. The slope is null unless the sub-category has at least two distinct costs.
    """
    cost = col("prix_achat_produit")
    price = col("prix_vente_produit")
    return products.groupBy("cd_sous_categorie").agg(
        count("*").alias("training_rows"),
        avg(cost.cast("double")).alias("mean_cost"),
        avg(price.cast("double")).alias("mean_price"),
        when(F.min(cost) < F.max(cost), regr_slope(price, cost)).alias("slope"),
    )


def predict_prices(products: DataFrame, regressions: DataFrame) -> DataFrame:
    """Add the ``expected_price`` predicted from each product's cost, and the regression's ``training_rows``."""
    return lookup_join(products, regressions, ["cd_sous_categorie"]).selectExpr(
        *products.columns,
        "coalesce(training_rows, 0) AS training_rows",
        "mean_price + slope * (double(prix_achat_produit) - mean_cost) AS expected_price",
    )
