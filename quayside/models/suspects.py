"""Histogram-based anomaly scoring of a sale's quantity, price and time against stored sales.

Each sale is described by a few integer-binned features, such as the magnitude of its quantity or the
ratio of its price to the product's median. The model is one histogram per feature. A bin's *surprisal*
is how many orders of magnitude rarer it is than the modal bin. Nearly empty bins score higher the
farther they are from the mode. The score is the L2 norm of the surprisals, so one extreme anomaly
outweighs several mild ones.

Stored sales include bad data. Invalid sales are excluded from training, the remaining outliers are
rare, and the baseline prices are medians.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    floor,
    greatest,
    hour,
    least,
    lit,
    log2,
    percentile_approx,
    signum,
    sqrt,
    try_divide,
    when,
)

from quayside.functions.planning import evaluated_once
from quayside.operators.batches import delivery_order
from quayside.operators.duplicates import deduplicate_records
from quayside.operators.hot_keys import find_hot_keys
from quayside.operators.joins import salted_lookup
from quayside.operators.ordering import with_running_columns, position
from quayside.scratch import materialize
from quayside.sources.store import Change, Store

_USUAL_PRICES = "model_usual_prices"
_HISTOGRAMS = "model_sale_histograms"

_MEASURED_COLUMNS = (
    "qte_vente",
    "prix_achat",
    "prix_vente",
    "dt_vente",
    "dt_insertion",
)
_VALID_SALE_CONDITION = "qte_vente > 0 AND prix_vente > 0 AND prix_achat > 0 AND date(dt_vente) <= date(dt_insertion)"

# Sentinel bin for a zero or negative price or cost, far from the bin of any real ratio.
_NON_POSITIVE_BIN = -1000
# Noise floor relative to the modal bin. A bin this rare may hold only errors, so it scores about like an empty one.
_NOISE = 0.001
# At this distance from the modal bin or beyond, an empty bin's surprisal is doubled.
_MAX_BIN_DISTANCE = 10


def _magnitude(value: Column, bits: int = 1) -> Column:
    """Return the signed digit count in base ``2**bits``: with one bit, 1, 2, 3 ... for 1, 2-3, 4-7 ..."""
    return signum(value) * ceil(log2(F.abs(value.cast("double")) + 0.5) / bits)


def _log2_ratio_bin(amount_column: str, baseline_column: str) -> Column:
    ratio = try_divide(col(amount_column).cast("double"), col(baseline_column))
    return when(col(amount_column) > 0, floor(log2(ratio) + 0.5)).otherwise(
        _NON_POSITIVE_BIN
    )


def _bins(load_date: Column) -> dict[str, Column]:
    """Return the bin expression for each feature.

    Bins are logarithmic or cyclic, so the column types bound their number. A null bin carries no signal.
    """
    bins = {
        "quantity": _magnitude(col("qte_vente")),
        "price": _log2_ratio_bin("prix_vente", "usual_price"),
        "cost": _log2_ratio_bin("prix_achat", "usual_cost"),
        "markup": _log2_ratio_bin("prix_vente", "prix_achat"),
        "hour": hour("dt_vente"),
        "delay": _magnitude(datediff(load_date, col("dt_vente").cast("date")), bits=3),
    }
    return {feature: bin_expr.cast("int") for feature, bin_expr in bins.items()}


@dataclass(frozen=True)
class SalesBaseline:
    """Baseline statistics of stored sales: median price and cost per product, and a histogram per feature."""

    usual_prices: DataFrame
    histograms: DataFrame

    @classmethod
    def learn(cls, stored_sales: DataFrame, model_store: Store) -> SalesBaseline:
        """Fit the baseline on stored sales and save it to ``model_store``."""
        sales = stored_sales.select("cd_produit", *_MEASURED_COLUMNS).filter(
            _VALID_SALE_CONDITION
        )
        medians = sales.groupBy("cd_produit").agg(
            percentile_approx(col("prix_vente").cast("double"), 0.5, 100).alias(
                "usual_price"
            ),
            percentile_approx(col("prix_achat").cast("double"), 0.5, 100).alias(
                "usual_cost"
            ),
        )
        price_parts = model_store.write(_USUAL_PRICES, medians)
        bins = _bins(col("dt_insertion").cast("date"))
        histograms = (
            _with_usual_prices(sales, model_store.read(_USUAL_PRICES, price_parts))
            .withColumns(bins)
            .unpivot([], list(bins), "trait", "bin")
            .filter("bin IS NOT NULL")
            .groupBy("trait", "bin")
            .count()
        )
        old_parts = model_store.parts(_USUAL_PRICES, _HISTOGRAMS)
        model_store.commit(
            Change(
                add=price_parts + model_store.write(_HISTOGRAMS, histograms),
                remove=old_parts,
            )
        )
        return cls.load(model_store)

    @classmethod
    def load(cls, model_store: Store) -> SalesBaseline:
        return cls(model_store.read(_USUAL_PRICES), model_store.read(_HISTOGRAMS))

    def score(self, records: DataFrame) -> DataFrame:
        """Add the anomaly ``score`` and its top contributing feature, ``reason``, to typed sale records."""
        counts: dict[str, dict[int, int]] = {}
        for feature, bin_id, count in self.histograms.collect():
            counts.setdefault(feature, {})[bin_id] = count
        bins = _bins(col("batch_date"))
        surprisals = {
            f"_{feature}": _surprisal(feature, expr, counts.get(feature, {}))
            for feature, expr in bins.items()
        }
        top_feature = greatest(
            *(
                F.expr(f"named_struct('surprise', _{feature}, 'trait', '{feature}')")
                for feature in bins
            )
        )
        scored = _with_usual_prices(
            records, self.usual_prices, delivery_order(records)
        ).withColumns(surprisals)
        l2_norm = evaluated_once(
            sqrt(F.expr(" + ".join(f"{name} * {name}" for name in surprisals)))
        )
        return scored.select(
            *records.columns,
            l2_norm.alias("score"),
            top_feature["trait"].alias("reason"),
        )


def _with_usual_prices(
    sales: DataFrame, prices: DataFrame, identity: Sequence[str] = ()
) -> DataFrame:
    (hot_keys,) = find_hot_keys(sales, ["cd_produit"], identity=identity)
    return salted_lookup(sales, prices, ["cd_produit"], hot_keys)


def _surprisal(feature: str, bin_expr: Column, counts: dict[int, int]) -> Column:
    """Look up the surprisal of ``bin_expr`` in a precomputed array covering the observed bins plus a margin."""
    if not counts:
        return lit(0.0)
    max_count, modal_bin = max((count, bin_id) for bin_id, count in counts.items())
    noise = max(max_count * _NOISE, 1)

    def compute_surprisal(bin_id: int) -> float:
        smoothed_count = counts.get(bin_id, 0) + noise
        # Hours are cyclic, so they get no distance penalty.
        distance = (
            0 if feature == "hour" else min(abs(bin_id - modal_bin), _MAX_BIN_DISTANCE)
        )
        return math.log10((max_count + noise) / smoothed_count) * (
            1 + noise / smoothed_count * distance / _MAX_BIN_DISTANCE
        )

    min_bin = min(counts) - _MAX_BIN_DISTANCE
    max_bin = max(counts) + _MAX_BIN_DISTANCE
    lookup = F.expr(
        f"array({', '.join(f'{compute_surprisal(bin_id)}D' for bin_id in range(min_bin, max_bin + 1))})"
    )
    return lookup[
        least(greatest(coalesce(bin_expr, lit(modal_bin)), lit(min_bin)), lit(max_bin))
        - min_bin
    ]


def rank_suspects(scored: DataFrame, min_score: float) -> DataFrame:
    """Return deduplicated sales scoring at least ``min_score``, with their rank by descending score as ``place``."""
    suspects = materialize(
        deduplicate_records(scored.filter(col("score") >= min_score))
    )
    sortable = suspects.withColumns(
        {"_all": col("score").isNotNull(), "_descending": -col("score")}
    )
    return with_running_columns(
        sortable, ["_all"], ["_descending", "record_id"], {"place": position()}
    ).drop("_all", "_descending")
