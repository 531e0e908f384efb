"""Expected result of the recovery scenario in DuckDB SQL: the row counts of a single uninterrupted run."""

from quayside.queries.sql_parts import web_load_ctes
from quayside.retail import CLIENT

RERUN_LATEST_BATCH_SQL = f"""
WITH {web_load_ctes(CLIENT)}
SELECT batch_date, count(*) FILTER (outcome IN ('NEW', 'CHANGED')) AS versions,
       (SELECT count(*) FROM client_appended
        WHERE dt_insertion = batch_date AND bl_ligne_active = 1) AS active_versions,
       count(defect) AS rejects
FROM client_judged
GROUP BY batch_date
"""
