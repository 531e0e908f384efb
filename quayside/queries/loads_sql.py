"""Expected load results in DuckDB SQL. Durations and scratch paths are non-deterministic and are omitted."""

from quayside.outcomes import DEFECTS
from quayside.queries.sql_parts import (
    active,
    integrity_check_ctes,
    each,
    file_load_ctes,
    file_screening_ctes,
    final_dimension_ctes,
    format_list,
    orphan_message,
    same,
    web_load_ctes,
    web_screening_ctes,
)
from quayside.retail import (
    CATEGORY,
    CLIENT,
    CLIENT_TYPE,
    FEEDS,
    PRODUCT,
    SALE,
    SUBCATEGORY,
)

LOAD_CATEGORY_FEED_SQL = (
    f"WITH {file_load_ctes(CATEGORY)} SELECT * FROM categorie_final"
)
LOAD_SUBCATEGORY_FEED_SQL = (
    f"WITH {file_load_ctes(SUBCATEGORY)} SELECT * FROM sous_categorie_final"
)
LOAD_CLIENT_TYPE_FEED_SQL = (
    f"WITH {file_load_ctes(CLIENT_TYPE)} SELECT * FROM type_client_final"
)
LOAD_CLIENT_FEED_SQL = f"WITH {file_load_ctes(CLIENT)} SELECT * FROM client_final"
LOAD_PRODUCT_FEED_SQL = f"WITH {file_load_ctes(PRODUCT)} SELECT * FROM produit_final"
LOAD_SALES_FEED_SQL = f"WITH {file_load_ctes(SALE)} SELECT * FROM vente_final"
LOAD_WEB_FEEDS_SQL = (
    f"WITH {web_load_ctes(CLIENT, PRODUCT, SALE)} SELECT * FROM vente_appended"
)

_OUTCOMES = each(
    FEEDS,
    lambda spec, prefix: f"SELECT '{spec.name}' AS feed, batch_date, file_name, num_ligne, outcome FROM {prefix}_judged",
)

LOAD_ALL_FEEDS_SQL = f"WITH {file_load_ctes(*FEEDS)} SELECT * FROM ({_OUTCOMES})"

LOAD_REPORT_SQL = f"""
WITH {file_load_ctes(*FEEDS)},
batches AS (
    SELECT feed, batch_date, count(*) AS files, count(*) FILTER (NOT is_right) AS refused_files
    FROM files GROUP BY ALL)
SELECT feed, batch_date, files, refused_files, count(outcome) AS records,
       {", ".join(f"count(*) FILTER (outcome = '{defect}') AS {defect.lower()}" for defect in DEFECTS)},
       count(*) FILTER (outcome = 'NEW') AS new_rows,
       count(*) FILTER (outcome = 'CHANGED') AS changed_rows,
       count(*) FILTER (outcome = 'UNCHANGED') AS unchanged_rows
FROM batches LEFT JOIN ({_OUTCOMES}) USING (feed, batch_date)
GROUP BY ALL
"""

_EMPTY_TABLES = format_list(
    (spec.table for spec in FEEDS), "{0} AS (SELECT * FROM main.{0} LIMIT 0)"
)
_FINAL_ROWS = each(
    FEEDS,
    lambda spec, prefix: f"""
    SELECT '{spec.name}' AS feed, concat_ws('|', {format_list(spec.key)}) AS business_key, lb_nom_fichier, dt_insertion,
           {"bl_ligne_active" if spec.is_dimension else "NULL::INTEGER"} AS bl_ligne_active
    FROM {prefix}_final""",
)

FIRST_LOAD_INTO_EMPTY_STORE_SQL = (
    f"WITH {_EMPTY_TABLES}, {file_load_ctes(*FEEDS)} SELECT * FROM ({_FINAL_ROWS})"
)

_REJECTS = each(
    FEEDS,
    lambda spec, prefix: f"""
    SELECT '{spec.name}' AS feed, batch_date, file_name, num_ligne, defect, failed_parent, failed_value,
           CASE WHEN malformed THEN line_text
                ELSE json_object({format_list(spec.columns, "'{0}', text_{0}")})::VARCHAR END AS content
    FROM {prefix}_checked WHERE defect IS NOT NULL""",
)

WRITE_REJECT_LOG_SQL = f"""
WITH {file_screening_ctes(*FEEDS)}, {integrity_check_ctes(*FEEDS)}
SELECT file_name AS lb_nom_fichier, num_ligne AS num_ligne_rejet, content AS lb_ligne_rejet,
       CASE defect
           WHEN 'MALFORMED' THEN 'Ligne mal formée : encodage, guillemets ou nombre de champs incorrects'
           WHEN 'NULL_VALUE' THEN 'Données qui contiennent des valeurs nulles'
           WHEN 'BAD_TYPE' THEN 'Données dont le format ne correspond pas au type déclaré'
           WHEN 'TOO_LONG' THEN 'Données qui dépassent la longueur déclarée'
           WHEN 'DUPLICATE' THEN 'Données qui contiennent des doublons'
           WHEN 'KEY_CONFLICT' THEN 'Données en conflit avec une autre ligne de même clé dans le lot'
           ELSE {orphan_message("failed_value", "failed_parent")} END AS lb_message_rejet,
       feed AS lb_nom_flux, batch_date::TIMESTAMP AS dt_rejet, feed AS lb_job_name, defect AS cd_motif
FROM ({_REJECTS})
"""

_SOURCE = "file_name AS lb_nom_fichier, batch_date::TIMESTAMP AS dt_insertion"

CLEAN_CLIENT_FILES_SQL = f"""
WITH {file_screening_ctes(CLIENT)}
SELECT num_ligne, {format_list(CLIENT.columns)}, {_SOURCE}, 1 AS bl_ligne_active, 'CLIENT' AS lb_job_name
FROM client_clean
"""

CLEAN_SALES_FILES_SQL = f"""
WITH {file_screening_ctes(SALE)}
SELECT num_ligne, {format_list(SALE.columns, "CASE WHEN defect IS NULL THEN {0} END AS {0}")},
       {_SOURCE}, 'VENTE' AS lb_job_name, defect AS cd_motif
FROM vente_screened
"""

STAGE_PRODUCT_FILES_SQL = f"""
WITH {file_screening_ctes(PRODUCT)}
SELECT {format_list(PRODUCT.columns)}, {_SOURCE}, 1 AS bl_ligne_active, 'PRODUIT' AS lb_job_name FROM produit_clean
"""

MERGE_CLIENT_BACKLOG_SQL = f"""
WITH {web_screening_ctes(CLIENT)}, {integrity_check_ctes(CLIENT)},
latest AS (
    SELECT * FROM client_checked WHERE defect IS NULL
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY id_client)),
client_appended AS (
    SELECT {format_list(CLIENT.columns)}, {_SOURCE}, 1, 'CLIENT' FROM latest r
    WHERE id_client NOT IN (SELECT id_client FROM {active(CLIENT)})
       OR EXISTS (SELECT 1 FROM {active(CLIENT)} t
                  WHERE t.id_client = r.id_client AND NOT ({same(CLIENT.attributes, "t", "r")}))),
{final_dimension_ctes(CLIENT)}
SELECT * FROM client_final
"""

LOAD_DECLARED_FEED_SQL = """
WITH firsts AS (
    SELECT *, ts::DATE AS day FROM events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND NOT isnan(value)
    QUALIFY row_number() OVER (PARTITION BY day, user_id, event_type, value ORDER BY ts, event_id) = 1),
winners AS (
    SELECT * FROM firsts
    QUALIFY row_number() OVER (PARTITION BY day, user_id, event_type ORDER BY ts DESC, event_id DESC, value DESC) = 1),
changes AS (
    SELECT * FROM winners
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY user_id, event_type ORDER BY day))
SELECT user_id, event_type, value, day::TIMESTAMP AS dt_insertion,
       (day = max(day) OVER (PARTITION BY user_id, event_type))::INTEGER AS bl_ligne_active
FROM changes
"""
