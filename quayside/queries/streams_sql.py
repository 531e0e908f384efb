"""Expected output of the streaming jobs once all deliveries have arrived, in DuckDB SQL."""

from quayside.outcomes import RECORD_DEFECTS
from quayside.queries.sql_parts import (
    REVENUE,
    active,
    current,
    each,
    file_screening_ctes,
    format_list,
    web_load_ctes,
    web_screening_ctes,
)
from quayside.retail import CLIENT, FEEDS, SALE

_DEFECTS = each(
    FEEDS,
    lambda spec, prefix: f"SELECT '{spec.name}' AS feed, batch_date, file_name, num_ligne, defect FROM {prefix}_typed",
)

STREAM_FEED_FILES_SQL = f"""
WITH {file_screening_ctes(*FEEDS)}
SELECT feed, batch_date, file_name, NOT is_right AS refused,
       {", ".join(f"count(*) FILTER (defect = '{defect}') AS {defect.lower()}" for defect in RECORD_DEFECTS)},
       count(num_ligne) FILTER (defect IS NULL) AS valid_records
FROM files LEFT JOIN ({_DEFECTS}) USING (feed, batch_date, file_name)
GROUP BY ALL
"""

STREAM_CLIENT_HISTORY_SQL = f"WITH {web_load_ctes(CLIENT)} SELECT * FROM client_final"

STREAM_SALES_MERGE_SQL = f"WITH {web_load_ctes(SALE)} SELECT * FROM vente_appended"

STREAM_SALES_DEDUPLICATION_SQL = f"""
WITH {web_screening_ctes(SALE)}
SELECT DISTINCT {format_list(SALE.columns)} FROM vente_valid WHERE batch_date - dt_vente::DATE <= 30
"""

STREAM_HOURLY_SALES_SQL = f"""
WITH {web_screening_ctes(SALE)}
SELECT date_trunc('hour', dt_vente) AS hour_start, coalesce(cd_type_client, 'UNKNOWN') AS cd_type_client,
       count(*) AS line_count, sum(qte_vente)::BIGINT AS quantity, sum({REVENUE}) AS revenue
FROM vente_clean LEFT JOIN {current(CLIENT)} USING (id_client)
WHERE batch_date - dt_vente::DATE <= 7
GROUP BY ALL
"""

STREAM_SALES_AWAIT_CLIENT_SQL = f"""
WITH {web_screening_ctes(CLIENT, SALE)},
firsts AS (
    SELECT * FROM client_valid
    QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY batch_date, file_name, record_id) = 1)
SELECT s.record_id, s.id_client, c.record_id AS client_record_id,
       CASE WHEN c.record_id IS NOT NULL THEN greatest(c.batch_date - s.batch_date, 0)::INTEGER END AS wait_days
FROM vente_valid s LEFT JOIN firsts c ON c.id_client = s.id_client AND c.batch_date <= s.batch_date + 2
WHERE s.id_client NOT IN (SELECT id_client FROM {active(CLIENT)})
"""
