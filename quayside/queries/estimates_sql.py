"""DuckDB SQL for the matching and model queries that have exact results."""

from quayside.queries.sql_parts import MISSING_TOKENS_SQL, current, web_screening_ctes
from quayside.retail import CLIENT, PRODUCT

APPROX_HOT_KEYS_SQL = f"""
SELECT column_name, key_value, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS filled_rows
FROM (UNPIVOT feed_vente ON id_vente, cd_produit, id_client INTO NAME column_name VALUE key_value)
WHERE key_value NOT IN {MISSING_TOKENS_SQL}
GROUP BY column_name, key_value
QUALIFY 100 * estimated_rows >= filled_rows
"""

# DuckDB's built-in edit distance counts bytes, so the single-edit check is implemented explicitly on code points.
NEAR_DUPLICATE_CLIENTS_SQL = f"""
WITH people AS (
    SELECT id_client, cd_postal_client, lower(pren_client) AS given, lower(nom_client) AS surname,
           [surname[:cut - 1] || surname[cut + 1:] FOR cut IN generate_series(1, length(surname))] AS shortened
    FROM {current(CLIENT)})
SELECT a.id_client AS id_client_a, b.id_client AS id_client_b, cd_postal_client,
       (a.surname <> b.surname)::INTEGER AS surname_distance
FROM people a JOIN people b USING (cd_postal_client, given)
WHERE a.id_client < b.id_client
  AND (a.surname = b.surname OR a.surname IN b.shortened OR b.surname IN a.shortened
       OR len([1 FOR pair IN list_zip(a.shortened, b.shortened) IF pair[1] = pair[2]]) > 0)
"""

CLUSTER_DUPLICATE_CLIENTS_SQL = """
WITH RECURSIVE signed AS (
    SELECT DISTINCT id_client, cd_postal_client, lower(nom_client) AS surname, lower(pren_client) AS given
    FROM ods_client),
links AS (
    SELECT DISTINCT a.id_client AS here, b.id_client AS there
    FROM signed a JOIN signed b USING (cd_postal_client, surname, given)),
reached(id_client, here) AS (
    SELECT id_client, id_client FROM ods_client
    UNION SELECT id_client, there FROM reached JOIN links USING (here))
SELECT id_client, min(here) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id_client
"""

FIT_PRICE_CHECK_SQL = f"""
WITH {web_screening_ctes(PRODUCT)},
fitted AS (
    SELECT cd_sous_categorie, count(*) AS training_rows, count(DISTINCT prix_achat_produit) AS costs,
           regr_slope(prix_vente_produit, prix_achat_produit) AS slope,
           regr_intercept(prix_vente_produit, prix_achat_produit) AS intercept
    FROM {current(PRODUCT)} GROUP BY ALL)
SELECT record_id, cd_sous_categorie, prix_vente_produit, coalesce(training_rows, 0) AS training_rows,
       CASE WHEN costs > 1 THEN intercept + slope * prix_achat_produit END AS expected_price
FROM produit_valid LEFT JOIN fitted USING (cd_sous_categorie)
"""
