"""Expected results of the table scans, audits and repairs in DuckDB SQL."""

from quayside.plans.ledger import get_table_schemas
from quayside.queries.sql_parts import (
    active,
    each,
    latest_first_order,
    format_list,
    versions,
    web_load_ctes,
)
from quayside.retail import CLIENT, FEEDS, PRODUCT, SALE

CREATE_STORE_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_position, '{data_type}' AS data_type,
               count({"NULL" if column == "cd_motif" else column}) AS filled_rows FROM {table}"""
    for table, schema in get_table_schemas(FEEDS).items()
    for position, (column, data_type) in enumerate(schema.items(), start=1)
)

COUNT_STORE_TABLES_SQL = format_list(
    get_table_schemas(FEEDS),
    "SELECT '{0}' AS table_name, count(*) AS row_count FROM {0}",
    "\nUNION ALL\n",
)

PURGE_STORE_TABLES_SQL = f"""
SELECT table_name, row_count AS deleted_rows, 0::BIGINT AS remaining_rows FROM ({COUNT_STORE_TABLES_SQL})
"""

FREE_PURGED_STORAGE_SQL = f"""
WITH {web_load_ctes(CLIENT)},
purged(table_name, deleted_rows) AS (
    SELECT 'ods_client', count(*) FROM client_final
    UNION ALL SELECT 'ods_rejet', count(defect) + (SELECT count(*) FROM ods_rejet) FROM client_checked)
SELECT table_name, coalesce(deleted_rows, 0) AS deleted_rows, IF(deleted_rows IS NULL, row_count, 0) AS remaining_rows,
       0::BIGINT AS leftover_files
FROM ({COUNT_STORE_TABLES_SQL}) LEFT JOIN purged USING (table_name)
"""

SCAN_ACTIVE_CLIENTS_SQL = (
    f"SELECT {format_list(CLIENT.columns)} FROM ods_client WHERE bl_ligne_active = 1"
)

SCAN_PRODUCT_HISTORY_SQL = """
SELECT cd_produit, prix_achat_produit, prix_vente_produit, dt_insertion, bl_ligne_active FROM ods_produit
"""

AUDIT_PRIMARY_KEYS_SQL = each(
    FEEDS,
    lambda spec, _: f"""
    SELECT '{spec.table}' AS table_name, {spec.key[0]} AS key_1, {"''" if spec.is_dimension else spec.key[1]} AS key_2,
           count(*) AS row_count, count(DISTINCT ({format_list(spec.columns)})) AS variants
    FROM {active(spec) if spec.is_dimension else spec.table}
    GROUP BY {format_list(spec.key)} HAVING count(*) > 1""",
)

AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child.table}' AS child_table, '{parent.table}' AS parent_table, count(*) AS child_rows,
               count(*) FILTER (NOT is_stored) AS unknown_rows,
               count(*) FILTER (is_stored AND NOT is_active) AS expired_rows,
               count(DISTINCT {key}) FILTER (NOT is_active) AS orphan_codes
        FROM (SELECT {key}, {key} IN (SELECT {key} FROM {parent.table}) AS is_stored,
                     {key} IN (SELECT {key} FROM {active(parent)}) AS is_active FROM {child.table})"""
    for child in FEEDS
    for parent in child.parents
    for key in parent.key
)

CLIENT_VALIDITY_PERIODS_SQL = f"""
SELECT {format_list(CLIENT.columns)}, row_number() OVER history AS version_number, dt_insertion AS valid_from,
       lead(dt_insertion) OVER history AS valid_to,
       lead(dt_insertion) OVER history IS NULL AND bl_ligne_active = 1 AS is_current
FROM {versions(CLIENT)}
WINDOW history AS (PARTITION BY id_client ORDER BY dt_insertion)
"""

_ATTRIBUTE_CHANGES = """(
    SELECT id_client, dt_insertion AS changed_at, '{0}' AS column_name, lag({0}) OVER history AS old_value,
           {0} AS new_value, lb_nom_fichier
    FROM kept
    WINDOW history AS (PARTITION BY id_client ORDER BY dt_insertion)
    QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value)"""

CLIENT_CHANGE_LOG_SQL = f"""
WITH kept AS {versions(CLIENT)} SELECT * FROM ({format_list(CLIENT.attributes, _ATTRIBUTE_CHANGES, " UNION ALL ")})
"""

PRODUCTS_AT_MONTH_ENDS_SQL = f"""
WITH carried AS (
    SELECT *, last_day(unnest(generate_series(date_trunc('month', dt_insertion)::TIMESTAMP,
                                              (SELECT max(dt_insertion) FROM ods_produit),
                                              INTERVAL 1 MONTH))) AS month_end
    FROM ods_produit)
SELECT month_end, {format_list(PRODUCT.columns)} FROM carried
QUALIFY row_number() OVER (PARTITION BY month_end, cd_produit ORDER BY {latest_first_order(PRODUCT)}) = 1
"""

REPAIR_ACTIVE_FLAGS_SQL = f"""
SELECT * REPLACE (
           (row_number() OVER (PARTITION BY id_client ORDER BY {latest_first_order(CLIENT)}) = 1)::INTEGER AS bl_ligne_active),
       bl_ligne_active AS previous_flag
FROM ods_client
"""

COMPACT_HISTORY_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY cd_produit ORDER BY {format_list(PRODUCT.version_order)}) AS place
    FROM ods_produit),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY {format_list(PRODUCT.columns)} ORDER BY place) AS run FROM placed)
SELECT {format_list(PRODUCT.columns)}, arg_min(lb_nom_fichier, place) AS lb_nom_fichier, min(dt_insertion) AS dt_insertion,
       max(bl_ligne_active) AS bl_ligne_active, arg_min(lb_job_name, place) AS lb_job_name, count(*) AS merged_rows
FROM runs
GROUP BY {format_list(PRODUCT.columns)}, run
"""

DEDUPLICATE_STORED_SALES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY {format_list(SALE.columns)}) AS copies FROM ods_vente
QUALIFY row_number() OVER (PARTITION BY {format_list(SALE.columns)} ORDER BY dt_insertion, lb_nom_fichier, lb_job_name) = 1
"""

MEND_POSTAL_CODES_SQL = r"""
SELECT id_client, dt_insertion, bl_ligne_active, cd_postal_client AS stored_code,
       CASE WHEN stored_code <> 'nan'
            THEN repeat('0', greatest(7 - length(stored_code), 0)) || stored_code[:-3] END AS cd_postal_client
FROM ods_client
WHERE regexp_full_match(ods_client.cd_postal_client, 'nan|[0-9]+\.0')
"""

_RESTORED_DIMENSIONS = each(
    [CLIENT, PRODUCT],
    lambda spec, _: f"""
    SELECT '{spec.name}' AS feed, {spec.key[0]} AS business_key, lb_nom_fichier, dt_insertion,
           CASE WHEN {spec.key[0]} IN (SELECT {spec.key[0]} FROM {spec.table} WHERE dt_insertion >= '2025-12-01')
                THEN (row_number() OVER (PARTITION BY {spec.key[0]} ORDER BY {latest_first_order(spec)}) = 1)::INTEGER
                ELSE bl_ligne_active END AS bl_ligne_active
    FROM {spec.table} WHERE dt_insertion < '2025-12-01'""",
)

ROLL_BACK_LOADS_SQL = f"""
{_RESTORED_DIMENSIONS}
UNION ALL
SELECT 'VENTE', id_vente || '|' || cd_produit, lb_nom_fichier, dt_insertion, NULL
FROM ods_vente WHERE dt_insertion < '2025-12-01'
"""
