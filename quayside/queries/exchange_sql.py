"""DuckDB SQL for data exported to downstream systems."""

from quayside.queries.sql_parts import (
    COST,
    REVENUE,
    current,
    each,
    file_load_ctes,
    format_list,
    versions,
    web_load_ctes,
)
from quayside.retail import CATEGORY, CLIENT, FEEDS, PRODUCT, SALE, SUBCATEGORY

DATABASE_ROUND_TRIP_SQL = "SELECT * FROM ods_client"

MERGE_INTO_DATABASE_SQL = f"WITH {web_load_ctes(PRODUCT)} SELECT * FROM produit_final"


def _lineage_sql(table_template: str) -> str:
    """Build SQL selecting the source file, active flag and load time from each feed's table and the reject log.

    ``table_template`` is a format string that maps a feed name to its table name.
    """
    feeds_sql = each(
        FEEDS,
        lambda spec, feed_name: f"""
        SELECT '{spec.table}' AS table_name, lb_nom_fichier, dt_insertion AS loaded,
               ({"bl_ligne_active = 1" if spec.is_dimension else "NULL"})::INTEGER AS active FROM {table_template.format(feed_name)}""",
    )
    return f"{feeds_sql} UNION ALL SELECT 'ods_rejet', lb_nom_fichier, dt_rejet, NULL FROM ods_rejet"


_NEW_REJECTS = each(
    FEEDS,
    lambda _, feed_name: f"SELECT 'ods_rejet', file_name, batch_date, NULL FROM {feed_name}_checked WHERE defect IS NOT NULL",
)

LOAD_FEEDS_INTO_DATABASE_SQL = f"""
WITH {file_load_ctes(*FEEDS)}
SELECT table_name, lb_nom_fichier, count(*) AS row_count, sum(active)::BIGINT AS active_rows, max(loaded) AS last_loaded
FROM ({_lineage_sql("{}_final")} UNION ALL {_NEW_REJECTS}) GROUP BY ALL
"""

UNLOAD_AND_PURGE_DATABASE_SQL = f"""
SELECT table_name, count(loaded) AS row_count, IF(has_flag, count(*) FILTER (active = 1), NULL) AS active_rows,
       row_count AS saved_rows, max(loaded) AS last_loaded, row_count AS deleted_rows, 0::BIGINT AS remaining_rows
FROM ({each(FEEDS, lambda spec, _: f"SELECT '{spec.table}' AS table_name, {spec.is_dimension} AS has_flag")}
      UNION ALL SELECT 'ods_rejet', false)
LEFT JOIN ({_lineage_sql("ods_{}")}) USING (table_name) GROUP BY table_name, has_flag
"""

_EXPORTED_FIELD = """CASE WHEN regexp_matches({0}::VARCHAR, '[|"]')
    THEN '"' || replace({0}::VARCHAR, '"', '""') || '"' ELSE {0}::VARCHAR END"""

EXPORT_ACTIVE_PRODUCTS_SQL = rf"""
SELECT cd_produit,
       regexp_replace(concat_ws('|', {format_list(PRODUCT.columns, _EXPORTED_FIELD)}), '[\r\n]', ' ', 'g') AS line_text
FROM {current(PRODUCT)}
"""

FLATTEN_PRODUCT_HIERARCHY_SQL = f"""
SELECT {format_list(PRODUCT.columns)}, lb_sous_categorie, cd_categorie, lb_categorie
FROM {current(PRODUCT)}
LEFT JOIN {current(SUBCATEGORY)} USING (cd_sous_categorie)
LEFT JOIN {current(CATEGORY)} USING (cd_categorie)
"""

SALES_WITH_PRODUCT_VERSION_SQL = f"""
SELECT id_vente, s.cd_produit, dt_vente, prix_vente, p.dt_insertion AS version_from, prix_vente_produit AS list_price,
       (prix_vente::DECIMAL(19,4) - prix_vente_produit)::DECIMAL(19,4) AS price_gap
FROM ods_vente s
ASOF LEFT JOIN {versions(PRODUCT)} p ON p.cd_produit = s.cd_produit AND p.dt_insertion <= s.dt_vente
"""

LOAD_SALES_WAREHOUSE_SQL = f"""
WITH clients AS (
    SELECT *, row_number() OVER (PARTITION BY id_client ORDER BY dt_insertion) AS number FROM {versions(CLIENT)}),
products AS (
    SELECT *, row_number() OVER (PARTITION BY cd_produit ORDER BY dt_insertion) AS number FROM {versions(PRODUCT)})
SELECT s.*, coalesce(c.number, 0) AS client_version, coalesce(p.number, 0) AS product_version,
       {REVENUE} AS revenue, {REVENUE} - {COST} AS margin
FROM (SELECT DISTINCT {format_list(SALE.columns)} FROM ods_vente) s
ASOF LEFT JOIN clients c ON c.id_client = s.id_client AND c.dt_insertion <= s.dt_vente
ASOF LEFT JOIN products p ON p.cd_produit = s.cd_produit AND p.dt_insertion <= s.dt_vente
"""

_MEASURES = f"""sum(qte_vente)::BIGINT AS quantity, sum({REVENUE}) AS revenue, sum({REVENUE}) - sum({COST}) AS margin,
    count(DISTINCT id_client) AS buyers"""

SALES_MARGIN_ROLLUP_SQL = f"""
WITH sales AS (
    SELECT s.*, date_trunc('month', dt_vente)::DATE AS sale_month, coalesce(c.cd_categorie, 'UNKNOWN') AS cd_categorie,
           coalesce(p.cd_sous_categorie, 'UNKNOWN') AS cd_sous_categorie
    FROM ods_vente s
    LEFT JOIN {current(PRODUCT)} p USING (cd_produit)
    LEFT JOIN {current(SUBCATEGORY)} c ON c.cd_sous_categorie = p.cd_sous_categorie)
SELECT sale_month, 'SUBCATEGORY' AS level, cd_categorie, cd_sous_categorie, {_MEASURES} FROM sales GROUP BY ALL
UNION ALL SELECT sale_month, 'CATEGORY', cd_categorie, 'ALL', {_MEASURES} FROM sales GROUP BY ALL
UNION ALL SELECT sale_month, 'TOTAL', 'ALL', 'ALL', {_MEASURES} FROM sales GROUP BY ALL
"""

REFRESH_DAILY_SALES_SUMMARY_SQL = f"""
WITH {web_load_ctes(SALE)}
SELECT dt_vente::DATE AS sale_date, cd_produit, count(*) AS line_count, sum(qte_vente)::BIGINT AS quantity,
       sum({REVENUE}) AS revenue
FROM vente_final
GROUP BY ALL
"""
