"""DuckDB SQL for the delivery inspection queries."""

from quayside.queries.dataset import WEB_FEEDS
from quayside.queries.sql_parts import (
    FILE_CTES,
    MISSING_TOKENS_SQL,
    REVENUE,
    each,
    file_screening_ctes,
    format_list,
    typed_value,
    web_screening_ctes,
)
from quayside.retail import CLIENT, FEEDS, PRODUCT, SALE

READ_FEED_FILES_SQL = f"""
WITH {file_screening_ctes(PRODUCT)}
SELECT batch_date, file_name, num_ligne, {format_list(PRODUCT.columns, "text_{0} AS {0}")}, malformed FROM produit_typed
"""

CHECK_DELIVERIES_SQL = f"""
WITH {FILE_CTES},
sizes AS (SELECT feed, batch_date, file_name, count(*) AS size FROM records GROUP BY ALL)
SELECT feed, batch_date, file_name,
       CASE WHEN header IS NULL THEN 'EMPTY' WHEN NOT is_right THEN 'WRONG_HEADER'
            WHEN size IS NULL THEN 'NO_RECORDS' ELSE 'OK' END AS status,
       (len(expected) - len(list_intersect(expected, names)))::INTEGER AS missing_columns,
       (list_count(names) - len(list_intersect(expected, names)))::INTEGER AS extra_columns
FROM files LEFT JOIN sizes USING (feed, batch_date, file_name)
UNION ALL
SELECT feed, batch_date, '', 'ABSENT', NULL, NULL
FROM (SELECT unnest((SELECT list(feed) FROM declared)) AS feed, batch_date FROM files
      EXCEPT SELECT feed, batch_date FROM files)
"""

PREVIEW_FEED_FILES_SQL = f"""
WITH {FILE_CTES} SELECT feed, batch_date, file_name, num_ligne, line_text FROM records WHERE num_ligne <= 5
"""

PROFILE_FEED_FILES_SQL = f"""
WITH {FILE_CTES}
SELECT feed, batch_date, file_name, len(expected)::INTEGER AS column_count, count(num_ligne) AS records,
       count(num_ligne) FILTER (fields IS NULL) AS malformed_records,
       count(*) FILTER (len([field FOR field IN fields IF field IN {MISSING_TOKENS_SQL}]) > 0) AS incomplete_records
FROM files LEFT JOIN records USING (feed, batch_date, file_name)
WHERE is_right
GROUP BY ALL
"""

PROFILE_FEED_COLUMNS_SQL = rf"""
WITH {FILE_CTES},
cells AS (
    SELECT feed, batch_date, file_name, lower(unnest(names)) AS column_name, unnest(fields) AS field
    FROM records WHERE fields IS NOT NULL)
SELECT feed, batch_date, file_name, column_name,
       CASE WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(field IN {MISSING_TOKENS_SQL} OR regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'float'
            ELSE 'text' END AS inferred_type,
       count(*) FILTER (field NOT IN {MISSING_TOKENS_SQL}) AS filled_count,
       count(*) FILTER (field IN {MISSING_TOKENS_SQL}) AS missing_count
FROM cells
GROUP BY ALL
"""

_DEFECTS = each(
    FEEDS,
    lambda spec, feed_name: f"SELECT '{spec.name}' AS feed, batch_date, file_name, num_ligne, defect FROM {feed_name}_typed",
)

PROFILE_FEED_SENDERS_SQL = f"""
WITH {file_screening_ctes(*FEEDS)}
SELECT file_name[:-length('_yyyymmdd_' || feed || '.csv') - 1] AS sender, feed,
       count(DISTINCT (batch_date, file_name)) AS files, count(*) FILTER (NOT is_right) AS refused_files,
       count(num_ligne) AS records, count(defect) AS invalid_records,
       count(defect) / nullif(count(num_ligne), 0) AS invalid_rate
FROM files LEFT JOIN ({_DEFECTS}) USING (feed, batch_date, file_name)
GROUP BY ALL
"""

NUMBER_FEED_ROWS_SQL = f"WITH {web_screening_ctes(SALE)} SELECT record_id, batch_date, file_name, num_ligne FROM vente_raw"

_INCOMPLETE = each(
    WEB_FEEDS,
    lambda spec, feed_name: f"""
    SELECT '{spec.name}' AS feed, record_id, batch_date, file_name, num_ligne - 1 AS row_index,
           concat_ws(',', {format_list(spec.columns, "CASE WHEN text_{0} IS NULL THEN '{0}' END")}) AS missing_columns
    FROM {feed_name}_typed""",
)

LIST_INCOMPLETE_ROWS_SQL = f"""
WITH {web_screening_ctes(*WEB_FEEDS)}
SELECT * EXCLUDE (batch_date), missing_columns <> 'cd_postal_client' AS rejected
FROM ({_INCOMPLETE}) WHERE missing_columns <> ''
"""

SPLIT_INCOMPLETE_RECORDS_SQL = f"""
WITH {web_screening_ctes(*WEB_FEEDS)}
SELECT feed, record_id, batch_date, missing_columns IN ('', 'cd_postal_client') AS complete FROM ({_INCOMPLETE})
"""

_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{spec.name}' AS feed, record_id, '{field.name}' AS column_name,
        CASE WHEN coalesce({field.name}, '') IN {MISSING_TOKENS_SQL} THEN {"'NULL_VALUE'" if field.required else "NULL"}
             WHEN {typed_value(field, field.name)} IS NULL THEN 'BAD_TYPE'
             WHEN length({field.name}) > {field.max_length or "NULL"} THEN 'TOO_LONG' END AS violation,
        {field.name} AS raw_value
    FROM feed_{spec.name.lower()}""" for spec in WEB_FEEDS for field in spec.fields
)

CHECK_CONSTRAINTS_SQL = f"SELECT * FROM ({_VIOLATIONS}) WHERE violation IS NOT NULL"

SPLIT_DUPLICATES_SQL = f"""
WITH {web_screening_ctes(SALE)}
SELECT record_id, batch_date, first_value(record_id) OVER copies AS first_record_id,
       row_number() OVER copies AS copy_number
FROM vente_valid
WINDOW copies AS (PARTITION BY batch_date, {format_list(SALE.columns)} ORDER BY file_name, record_id)
"""

RESOLVE_KEY_CONFLICTS_SQL = f"""
WITH {web_screening_ctes(CLIENT)},
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY batch_date, id_client) AS variants,
           row_number() OVER (PARTITION BY batch_date, id_client ORDER BY file_name, record_id) AS place
    FROM client_clean)
SELECT record_id, batch_date, id_client, variants,
       place = 1 AS kept_by_first, place = variants AS kept_by_last, variants = 1 AS kept_by_reject_all
FROM ranked
"""

_BATCH_REJECTS = each(
    WEB_FEEDS,
    lambda spec, feed_name: f"""
    SELECT '{spec.name}' AS feed, batch_date, count(*) AS records, count(defect) AS rejected
    FROM {feed_name}_screened GROUP BY batch_date""",
)

BATCH_QUALITY_GATE_SQL = f"""
WITH {web_screening_ctes(*WEB_FEEDS)}
SELECT *, rejected / records AS reject_rate, sum(rejected) OVER earlier / sum(records) OVER earlier AS earlier_rate,
       coalesce(rejected * sum(records) OVER earlier > 2 * records * sum(rejected) OVER earlier, false) AS flagged
FROM ({_BATCH_REJECTS})
WINDOW earlier AS (PARTITION BY feed ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

LATE_SALES_REPORT_SQL = f"""
WITH {web_screening_ctes(SALE)}
SELECT batch_date, dt_vente::DATE AS sale_date, (batch_date - dt_vente::DATE)::INTEGER AS lag_days,
       count(*) AS records, count(DISTINCT id_vente) AS tickets, sum({REVENUE}) AS revenue
FROM vente_clean
GROUP BY ALL
"""
