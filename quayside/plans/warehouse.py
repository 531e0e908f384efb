"""Analytics tables built from the retail store."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, trunc, when

from quayside.frames import union_all
from quayside.functions.money import AMOUNT_TYPE, margin, revenue
from quayside.operators.as_of import as_of_join
from quayside.operators.history import (
    PERIOD_COLUMNS,
    get_current_rows,
    build_validity_periods,
)
from quayside.operators.hot_keys import find_hot_keys
from quayside.operators.joins import lookup_join, salted_lookup
from quayside.plans.totals import SummaryTable
from quayside.retail import CATEGORY, CLIENT, PRODUCT, SALE, SUBCATEGORY
from quayside.scratch import materialize
from quayside.sources.store import Change, Part, Store

FLAT_PRODUCTS = "dim_product_flat"
SALES_FACT = "fact_sales"

# Maps each versioned dimension to its table and the fact column that references its version number.
STAR_DIMENSIONS = {
    CLIENT: ("dim_client", "client_version"),
    PRODUCT: ("dim_product", "product_version"),
}

SALES_MEASURES = {"quantity": "bigint", "revenue": AMOUNT_TYPE}
DAILY_SALES = SummaryTable(
    "daily_sales", {"sale_date": "date", "cd_produit": "string"}, SALES_MEASURES
)

UNKNOWN = "UNKNOWN"
ALL = "ALL"


def flatten_products(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Join each current product to its current sub-category and category, where they exist."""
    hierarchy = lookup_join(
        get_current_rows(subcategories, SUBCATEGORY).select(*SUBCATEGORY.columns),
        get_current_rows(categories, CATEGORY).select(*CATEGORY.columns),
        CATEGORY.key,
    )
    return lookup_join(
        get_current_rows(products, PRODUCT).select(*PRODUCT.columns),
        hierarchy,
        SUBCATEGORY.key,
    )


def with_list_prices(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``list_price`` in effect at the time of each sale, its ``version_from`` and the ``price_gap``."""
    prices = materialize(
        build_validity_periods(products, PRODUCT).select(
            *PRODUCT.key, *PERIOD_COLUMNS, "prix_vente_produit"
        )
    )
    return as_of_join(sales, prices, PRODUCT.key, at="dt_vente").selectExpr(
        *sales.columns,
        "valid_from AS version_from",
        "prix_vente_produit AS list_price",
        "prix_vente - prix_vente_produit AS price_gap",
    )


def margin_rollup(
    sales: DataFrame, products: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Aggregate monthly quantity, revenue, margin and distinct buyers by sub-category, by category and in total."""
    product_categories = lookup_join(
        get_current_rows(products, PRODUCT).select("cd_produit", "cd_sous_categorie"),
        get_current_rows(subcategories, SUBCATEGORY).select(
            "cd_sous_categorie", "cd_categorie"
        ),
        SUBCATEGORY.key,
    )
    (hot_keys,) = find_hot_keys(sales, PRODUCT.key)
    levels = ["sale_month", "cd_categorie", "cd_sous_categorie"]
    # Pre-aggregate per buyer so that the three grouping sets expand the aggregates instead of the raw sales.
    per_buyer = (
        salted_lookup(
            sales.select(*SALE.attributes, *PRODUCT.key),
            product_categories,
            PRODUCT.key,
            hot_keys,
        )
        .fillna(UNKNOWN, levels[1:])
        .withColumn("sale_month", trunc(col("dt_vente").cast("date"), "month"))
        .groupBy(*levels, "id_client")
        .agg(
            F.sum("qte_vente").alias("quantity"),
            F.sum(revenue()).alias("revenue"),
            F.sum(margin()).alias("margin"),
        )
    )
    totals = per_buyer.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        *(
            F.sum(measure).alias(measure)
            for measure in ("quantity", "revenue", "margin")
        ),
        count_distinct("id_client").alias("buyers"),
    )
    level = (
        when(col("cd_categorie").isNull(), "TOTAL")
        .when(col("cd_sous_categorie").isNull(), "CATEGORY")
        .otherwise("SUBCATEGORY")
    )
    return totals.select(
        "sale_month", level.alias("level"), *totals.columns[1:]
    ).fillna(ALL, levels[1:])


def build_star(store: Store, warehouse: Store) -> DataFrame:
    """Rebuild the versioned dimensions and the sales fact table in ``warehouse``, and return the fact table.

    Each sale references the dimension versions in effect at the time of sale, or 0 if none existed yet. The
    three tables are published atomically, and only if every referenced version exists.
    """
    dimensions = {
        table: build_validity_periods(store.read(spec.table), spec)
        for spec, (table, _) in STAR_DIMENSIONS.items()
    }
    parts = {part.table: part for part in warehouse.write_all(dimensions)}
    periods = {
        spec: warehouse.read(table, [parts[table]]).select(*spec.key, *PERIOD_COLUMNS)
        for spec, (table, _) in STAR_DIMENSIONS.items()
    }

    sales = store.read(SALE.table)
    fact = sales.select(*SALE.columns).distinct()
    for spec, (_, version_column) in STAR_DIMENSIONS.items():
        joined = as_of_join(
            fact, periods[spec], spec.key, at="dt_vente", sized_by=sales
        )
        fact = joined.selectExpr(
            *fact.columns, f"coalesce(version_number, 0) AS {version_column}"
        )
    (parts[SALES_FACT],) = warehouse.write(
        SALES_FACT, fact.withColumns({"revenue": revenue(), "margin": margin()})
    )

    written_fact = warehouse.read(SALES_FACT, [parts[SALES_FACT]])
    unmatched_versions = union_all(
        written_fact.filter(col(version_column) > 0)
        .groupBy(*spec.key, col(version_column).alias("version_number"))
        .count()
        .join(periods[spec], [*spec.key, "version_number"], "left_anti")
        .select("count")
        for spec, (_, version_column) in STAR_DIMENSIONS.items()
    )
    if missing_count := unmatched_versions.count():
        raise RuntimeError(
            f"the sales fact names {missing_count} versions that its dimensions lack"
        )
    warehouse.commit(Change(add=list(parts.values()), remove=warehouse.parts(*parts)))
    return written_fact


def refresh_daily_sales(store: Store) -> DataFrame:
    """Incrementally refresh and return the daily sales per product.

    A checkpoint tracks which parts of the sales table have been aggregated. New parts are added, removed
    parts are subtracted, and no others are read. Nothing is written if there are no changes. If a
    removed part has been deleted from storage, the summary is fully rebuilt.
    """
    checkpoint_key = f"summarized/{DAILY_SALES.table}"
    processed = {Part(**part) for part in store.marks.get(checkpoint_key, [])}
    current = set(store.parts(SALE.table))
    if not all(map(store.can_read, processed - current)):
        store.commit(
            Change(remove=store.parts(DAILY_SALES.table), marks={checkpoint_key: None})
        )
        processed = set()
    parts_by_sign = {1: current - processed, -1: processed - current}
    if any(parts_by_sign.values()):
        deltas = union_all(
            store.read(SALE.table, parts).select(
                col("dt_vente").cast("date").alias("sale_date"),
                "cd_produit",
                lit(sign).alias("line_count"),
                (col("qte_vente").cast("bigint") * sign).alias("quantity"),
                (revenue() if sign > 0 else -revenue()).alias("revenue"),
            )
            for sign, parts in parts_by_sign.items()
        )
        store.commit(
            DAILY_SALES.add(store, deltas),
            Change(marks={checkpoint_key: [asdict(part) for part in current]}),
        )
    return DAILY_SALES.read(store)
