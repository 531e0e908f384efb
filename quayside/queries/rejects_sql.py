"""Expected reject and orphan reports in DuckDB SQL. The replay timestamp is non-deterministic and is omitted."""

from quayside.queries.sql_parts import (
    LOGGED_REASON,
    REVENUE,
    active,
    integrity_check_ctes,
    each,
    file_screening_ctes,
    format_list,
    orphan_message,
    screening_ctes,
    web_screening_ctes,
)
from quayside.retail import CLIENT, FEEDS, PRODUCT, SALE

CHECK_PARENT_CHAIN_SQL = f"""
WITH {web_screening_ctes(SALE)}, {integrity_check_ctes(SALE)}
SELECT record_id, failed_parent, failed_value, {orphan_message("failed_value", "failed_parent")} AS message
FROM vente_linked WHERE defect IS NULL OR defect = 'ORPHAN'
"""

_UNKNOWN_CODES = each(
    SALE.parents,
    lambda parent, _: f"""
    SELECT record_id, batch_date, '{parent.name}' AS parent, {parent.key[0]} AS code, {REVENUE} AS revenue
    FROM vente_clean WHERE {parent.key[0]} NOT IN (SELECT {parent.key[0]} FROM {active(parent)})""",
)

TOP_MISSING_PARENTS_SQL = f"""
WITH {web_screening_ctes(SALE)}
SELECT parent, (row_number() OVER (PARTITION BY parent ORDER BY count(*) DESC, code))::INTEGER AS place, code,
       count(*) AS blocked_records, sum(revenue) AS blocked_revenue, min(batch_date) AS first_batch
FROM ({_UNKNOWN_CODES})
GROUP BY parent, code
QUALIFY place <= 20
"""

_ACTIVE_KEYS = each(
    SALE.parents,
    lambda parent, _: f"SELECT DISTINCT '{parent.name}' AS parent, {parent.key[0]} AS stored FROM {active(parent)}",
)
_NORMALIZED_CODE = "translate(trim({}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

SUGGEST_ORPHAN_CODE_FIXES_SQL = f"""
WITH {web_screening_ctes(SALE)}
SELECT record_id, u.parent, code, count(stored) AS candidates,
       CASE WHEN count(stored) = 1 THEN min(stored) END AS suggested_code
FROM ({_UNKNOWN_CODES}) u
LEFT JOIN ({_ACTIVE_KEYS}) k ON k.parent = u.parent AND {_NORMALIZED_CODE.format("stored")} = {_NORMALIZED_CODE.format("code")}
GROUP BY record_id, u.parent, code
"""

_DIMENSION_RECORDS = each(
    (spec for spec in FEEDS if spec.is_dimension),
    lambda spec, prefix: f"""
    SELECT '{spec.name}' AS feed, {spec.key[0]} AS code, batch_date, defect, failed_parent, failed_value
    FROM {prefix}_checked WHERE coalesce(defect, '') NOT IN ('MALFORMED', 'DUPLICATE')
    QUALIFY row_number() OVER (PARTITION BY code, batch_date ORDER BY file_name DESC, num_ligne DESC) = 1""",
)
_PARENT_CAUSE = """
    SELECT c.failed_parent AS root_feed, c.failed_value AS root_key, coalesce(p.defect, 'NOT_DELIVERED') AS defect,
           p.batch_date, p.failed_parent, p.failed_value
    FROM (SELECT * FROM {} WHERE defect = 'ORPHAN') c
    ASOF LEFT JOIN last_records p
      ON p.feed = c.failed_parent AND p.code = c.failed_value AND p.batch_date <= c.batch_date"""

ORPHAN_ROOT_CAUSES_SQL = f"""
WITH {file_screening_ctes(*FEEDS)}, {integrity_check_ctes(*FEEDS)},
last_records AS ({_DIMENSION_RECORDS}),
parents AS ({_PARENT_CAUSE.format("vente_checked")}),
grandparents AS ({_PARENT_CAUSE.format("parents")}),
great_grandparents AS ({_PARENT_CAUSE.format("grandparents")})
SELECT root_feed, root_key, defect AS cause, count(*) AS orphan_sales
FROM (FROM parents UNION ALL FROM grandparents UNION ALL FROM great_grandparents)
WHERE defect <> 'ORPHAN'
GROUP BY ALL
"""

REPLAY_ORPHAN_SALES_SQL = f"""
WITH logged AS (
    SELECT lb_nom_fichier, CASE WHEN json_valid(lb_ligne_rejet) THEN lb_ligne_rejet::JSON END AS record
    FROM ods_rejet WHERE lb_nom_flux = 'VENTE' AND {LOGGED_REASON} = 'ORPHAN'),
vente_raw AS (
    SELECT lb_nom_fichier AS file_name, NULL AS batch_date, NULL AS num_ligne, false AS malformed,
           {format_list(SALE.columns, "json_extract_string(record, '$.{0}') AS {0}")}
    FROM logged
    WHERE json_type(record) = 'OBJECT' AND list_has_all(['VARCHAR', 'NULL'], json_type(record, '$.*'))),
{screening_ctes(SALE)}
SELECT {format_list(SALE.columns)}, min(file_name) AS lb_nom_fichier, 'VENTE' AS lb_job_name
FROM vente_valid
SEMI JOIN {active(PRODUCT)} USING (cd_produit)
SEMI JOIN {active(CLIENT)} USING (id_client)
ANTI JOIN ods_vente USING (id_vente, cd_produit)
GROUP BY {format_list(SALE.columns)}
"""

_KNOWN_FROM = each(
    SALE.parents,
    lambda parent, prefix: f"""
    SELECT '{parent.name}' AS parent, code, min(day) AS known_from
    FROM (SELECT {parent.key[0]} AS code, DATE '0001-01-01' AS day FROM {active(parent)}
          UNION ALL SELECT {parent.key[0]}, batch_date FROM {prefix}_linked WHERE defect IS NULL)
    GROUP BY code""",
)

RETRY_ORPHANS_WITH_LATE_PARENTS_SQL = f"""
WITH {web_screening_ctes(CLIENT, PRODUCT, SALE)}, {integrity_check_ctes(CLIENT, PRODUCT)},
known AS ({_KNOWN_FROM}),
dated AS (
    SELECT record_id, batch_date, cd_produit, id_client,
           CASE WHEN p.known_from >= c.known_from THEN p.known_from
                WHEN p.known_from < c.known_from THEN c.known_from END AS release_date
    FROM vente_clean
    LEFT JOIN known p ON p.parent = 'PRODUIT' AND p.code = cd_produit
    LEFT JOIN known c ON c.parent = 'CLIENT' AND c.code = id_client)
SELECT *, (release_date - batch_date)::INTEGER AS wait_days FROM dated
WHERE release_date IS NULL OR release_date > batch_date
"""

REJECT_LOG_SUMMARY_SQL = f"""
SELECT dt_rejet::DATE AS reject_date, lb_nom_flux, {LOGGED_REASON} AS reason, count(*) AS log_rows,
       count(DISTINCT (lb_nom_fichier, num_ligne_rejet)) AS rejected_records, count(DISTINCT lb_nom_fichier) AS files
FROM ods_rejet
GROUP BY ALL
"""
