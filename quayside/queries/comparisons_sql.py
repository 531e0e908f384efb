"""DuckDB SQL for comparing incoming feeds with the store."""

from quayside.queries.sql_parts import (
    REVENUE,
    active,
    integrity_check_ctes,
    each,
    latest_first_order,
    format_list,
    same,
    web_load_ctes,
    web_screening_ctes,
)
from quayside.retail import CLIENT, PRODUCT, SALE

NEW_ROWS_VS_SNAPSHOT_SQL = f"""
WITH {web_screening_ctes(CLIENT)}
SELECT record_id, batch_date, {format_list(CLIENT.columns)} FROM client_clean
WHERE id_client NOT IN (SELECT id_client FROM ods_client)
"""

COMPARE_SIDE_BY_SIDE_SQL = f"""
WITH {web_screening_ctes(PRODUCT)}
SELECT record_id, cd_produit,
       {format_list(PRODUCT.attributes, "r.{0} AS {0}_fichier")}, {format_list(PRODUCT.attributes, "t.{0} AS {0}_table")}
FROM produit_clean r JOIN {active(PRODUCT)} t USING (cd_produit)
"""

CHANGED_ROWS_BY_MASK_SQL = f"""
WITH {web_screening_ctes(PRODUCT)},
repriced AS (
    SELECT DISTINCT batch_date, cd_produit FROM produit_clean r JOIN {active(PRODUCT)} t USING (cd_produit)
    WHERE r.prix_vente_produit <> t.prix_vente_produit)
SELECT record_id, batch_date, {format_list(PRODUCT.columns)} FROM produit_clean JOIN repriced USING (batch_date, cd_produit)
"""

_DIFFERS_FROM_ANY = "CASE WHEN bool_or(t.id_client IS NOT NULL AND r.{0} IS DISTINCT FROM t.{0}) THEN '{0}' END"

PLAN_DIMENSION_MERGE_SQL = f"""
WITH {web_screening_ctes(CLIENT)}, {integrity_check_ctes(CLIENT)},
compared AS (
    SELECT record_id, batch_date, r.id_client, count(t.id_client) AS active_rows,
           concat_ws(',', {format_list(CLIENT.attributes, _DIFFERS_FROM_ANY)}) AS changed_columns
    FROM client_checked r LEFT JOIN {active(CLIENT)} t ON t.id_client = r.id_client
    WHERE defect IS NULL GROUP BY record_id, batch_date, r.id_client)
SELECT record_id, batch_date, id_client,
       CASE WHEN active_rows = 0 THEN 'NEW' WHEN changed_columns <> '' THEN 'CHANGED' ELSE 'UNCHANGED' END AS action,
       changed_columns, CASE WHEN changed_columns <> '' THEN active_rows ELSE 0 END AS rows_to_expire
FROM compared
"""

RETIRED_PRODUCT_VERSIONS_SQL = f"""
WITH {web_load_ctes(PRODUCT)},
successors AS (
    SELECT cd_produit, dt_insertion::DATE AS expired_on, lb_nom_fichier AS expired_by FROM produit_appended
    QUALIFY row_number() OVER (PARTITION BY cd_produit ORDER BY dt_insertion) = 1)
SELECT {format_list(PRODUCT.columns)}, dt_insertion, expired_on, expired_by
FROM {active(PRODUCT)} JOIN successors USING (cd_produit)
"""

RECONCILE_SALES_TOTALS_SQL = f"""
WITH {web_load_ctes(SALE)}
SELECT batch_date, outcome, count(*) AS records,
       (sum(qte_vente) FILTER (outcome NOT IN ('NULL_VALUE', 'BAD_TYPE', 'TOO_LONG')))::BIGINT AS quantity,
       sum({REVENUE}) FILTER (outcome NOT IN ('NULL_VALUE', 'BAD_TYPE', 'TOO_LONG')) AS revenue
FROM vente_judged
GROUP BY ALL
"""

IGNORED_SALE_CORRECTIONS_SQL = f"""
WITH {web_screening_ctes(SALE)},
last_rows AS (
    SELECT *, {REVENUE} AS revenue FROM ods_vente
    QUALIFY row_number() OVER (PARTITION BY id_vente, cd_produit ORDER BY {latest_first_order(SALE)}) = 1)
SELECT record_id, id_vente, cd_produit,
       concat_ws(',', {format_list(SALE.attributes, "CASE WHEN r.{0} <> l.{0} THEN '{0}' END")}) AS changed_columns,
       r.revenue - l.revenue AS revenue_change
FROM (SELECT *, {REVENUE} AS revenue FROM vente_clean) r JOIN last_rows l USING (id_vente, cd_produit)
WHERE NOT EXISTS (SELECT 1 FROM ods_vente t WHERE {same(SALE.columns, "t", "r")})
"""

_NOT_DELIVERED = each(
    [CLIENT, PRODUCT],
    lambda spec, feed_name: f"""
    SELECT '{spec.name}' AS feed, code AS business_key,
           (SELECT count(*) FROM feed_{feed_name} WHERE {spec.key[0]} = code) AS invalid_records, last_loaded
    FROM (SELECT {spec.key[0]} AS code, max(dt_insertion) AS last_loaded FROM {active(spec)} GROUP BY ALL)
    WHERE code NOT IN (SELECT {spec.key[0]} FROM {feed_name}_valid)""",
)

KEYS_ABSENT_FROM_FEED_SQL = (
    f"WITH {web_screening_ctes(CLIENT, PRODUCT)} SELECT * FROM ({_NOT_DELIVERED})"
)
