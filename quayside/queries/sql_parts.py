"""Common table expressions that implement the loading rules in DuckDB SQL.

They are written for clarity on small data, with plain windows and correlated subqueries, and share
no logic with the Spark operators. For a feed with prefix ``x``, each CTE builds on the previous ones:

* ``x_raw``: the numbered records as text;
* ``x_typed``, ``x_valid``: typed values, their source text as ``text_<column>``, and the record-level ``defect``;
* ``x_screened``, ``x_clean``: after duplicate detection;
* ``x_linked``: after orphan detection; ``x_checked``: after key conflict detection;
* ``x_judged``: with the ``outcome``; ``x_appended``: the new table rows; ``x_final``: the table after the load.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from quayside.retail import FEEDS
from quayside.spec import MISSING_TOKENS, FeedSpec, Field

MISSING_TOKENS_SQL = "(" + ", ".join(f"'{token}'" for token in MISSING_TOKENS) + ")"
REVENUE = "(qte_vente * prix_vente::DECIMAL(28,4))::DECIMAL(38,4)"
COST = "(qte_vente * prix_achat::DECIMAL(28,4))::DECIMAL(38,4)"

LOGGED_REASON = """CASE WHEN lb_message_rejet LIKE '%valeurs nulles' THEN 'NULL_VALUE'
    WHEN lb_message_rejet LIKE '%doublons' THEN 'DUPLICATE'
    WHEN lb_message_rejet LIKE 'La valeur%' THEN 'ORPHAN' ELSE 'OTHER' END"""

_TYPE_PATTERNS = {
    "int": (r"[+-]?[0-9]+", "INTEGER"),
    "decimal(18,4)": (r"[+-]?[0-9]+(\.[0-9]+)?", "DECIMAL(18,4)"),
    "timestamp_ntz": (
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
        "TIMESTAMP",
    ),
}


def format_list(
    columns: Iterable[str], template: str = "{0}", separator: str = ", "
) -> str:
    return separator.join(template.format(column) for column in columns)


def same(columns: Iterable[str], left_alias: str, right_alias: str) -> str:
    return format_list(
        columns, f"{left_alias}.{{0}} IS NOT DISTINCT FROM {right_alias}.{{0}}", " AND "
    )


def each(
    feeds: Iterable[FeedSpec], build_select: Callable[[FeedSpec, str], str]
) -> str:
    """Return the UNION ALL of one SELECT per feed, built from its spec and CTE prefix (the lower-case feed name)."""
    return "\nUNION ALL\n".join(
        f"({build_select(spec, spec.name.lower())})" for spec in feeds
    )


def latest_first_order(spec: FeedSpec) -> str:
    return format_list(spec.version_order, "{0} DESC NULLS LAST")


def active(spec: FeedSpec) -> str:
    return f"(SELECT * FROM {spec.table} WHERE bl_ligne_active = 1)"


def current(spec: FeedSpec) -> str:
    return f"""(SELECT * FROM {active(spec)}
    QUALIFY row_number() OVER (PARTITION BY {format_list(spec.key)} ORDER BY {latest_first_order(spec)}) = 1)"""


def versions(spec: FeedSpec) -> str:
    return f"""(SELECT * FROM {spec.table}
    QUALIFY row_number() OVER (PARTITION BY {format_list(spec.key)}, dt_insertion ORDER BY {latest_first_order(spec)}) = 1)"""


def orphan_message(value_expr: str, parent_expr: str) -> str:
    key_column_cases = " ".join(
        f"WHEN '{spec.name}' THEN '{spec.key[0].upper()}'" for spec in FEEDS
    )
    return f"""'La valeur ' || {value_expr} || ' du champs ' || CASE {parent_expr} {key_column_cases} END
    || ' n''est pas présent dans la table d''origine ' || {parent_expr} || '.'"""


_EXPECTED_HEADERS = ", ".join(
    f"('{spec.name}', {[column.upper() for column in spec.columns]})" for spec in FEEDS
)
_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^"|][^|]*|)\|'

# Defines ``files`` (header ``names`` and the header validity flag ``is_right``) and ``records`` (parsed ``fields``).
FILE_CTES = rf"""
declared(feed, expected) AS (VALUES {_EXPECTED_HEADERS}),
counted_lines AS (
    SELECT *, row_number() OVER (PARTITION BY feed, batch_date, file_name ORDER BY line_id) - 1 AS num_ligne
    FROM feed_lines WHERE NOT regexp_full_match(line_text, ' *')),
cut_lines AS (
    SELECT *, CASE WHEN regexp_full_match(body, '(?:{_FIELD_PATTERN})+') THEN
        [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
         FOR f IN regexp_extract_all(body, '{_FIELD_PATTERN}', 1)] END AS fields
    FROM (SELECT *, CASE WHEN num_ligne = 0 THEN regexp_replace(line_text, '^\x{{FEFF}}', '')
                         ELSE line_text END || '|' AS body FROM counted_lines)),
files AS (
    SELECT feed, batch_date, file_name, expected, line_text AS header, coalesce(fields, [line_text]) AS names,
           coalesce(list_sort(fields) = list_sort(expected), false) AS is_right
    FROM (SELECT DISTINCT feed, batch_date, file_name FROM feed_lines)
    JOIN declared USING (feed)
    LEFT JOIN (SELECT * FROM cut_lines WHERE num_ligne = 0) USING (feed, batch_date, file_name)),
records AS (
    SELECT feed, batch_date, file_name, num_ligne, line_id AS record_id, line_text, names,
           CASE WHEN len(fields) = len(names) THEN fields END AS fields
    FROM cut_lines JOIN files USING (feed, batch_date, file_name) WHERE is_right AND num_ligne > 0)"""


def _raw_from_files(spec: FeedSpec) -> str:
    field_exprs = ", ".join(
        f"fields[list_position(names, '{column.upper()}')] AS {column}"
        for column in spec.columns
    )
    return f"""{spec.name.lower()}_raw AS (
    SELECT batch_date, file_name, num_ligne, record_id, line_text, fields IS NULL AS malformed, {field_exprs}
    FROM records WHERE feed = '{spec.name}')"""


def _raw_from_table(spec: FeedSpec) -> str:
    return f"""{spec.name.lower()}_raw AS (
    SELECT *, row_number() OVER (PARTITION BY batch_date, file_name ORDER BY record_id) AS num_ligne, false AS malformed
    FROM feed_{spec.name.lower()})"""


def typed_value(field: Field, text_expr: str) -> str:
    if field.is_text:
        return text_expr
    pattern, sql_type = _TYPE_PATTERNS[field.type]
    range_check = (
        f" AND {text_expr} NOT LIKE '0000%'" if sql_type == "TIMESTAMP" else ""
    )
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}'){range_check} THEN TRY_CAST({text_expr} AS {sql_type}) END"


def screening_ctes(spec: FeedSpec) -> str:
    """Build the CTEs that validate and deduplicate ``x_raw`` into ``x_clean``."""
    prefix = spec.name.lower()
    text_exprs = format_list(
        spec.columns,
        f"CASE WHEN {{0}} NOT IN {MISSING_TOKENS_SQL} THEN {{0}} END AS text_{{0}}",
    )
    typed_exprs = ", ".join(
        f"{typed_value(field, f'text_{field.name}')} AS {field.name}"
        for field in spec.fields
    )
    is_missing = format_list(
        (f.name for f in spec.fields if f.required), "text_{0} IS NULL", " OR "
    )
    has_bad_type = format_list(
        spec.columns, "(text_{0} IS NOT NULL AND {0} IS NULL)", " OR "
    )
    is_too_long = " OR ".join(
        f"length({f.name}) > {f.max_length}" for f in spec.fields if f.max_length
    )
    return f"""{prefix}_typed AS (
    SELECT *, CASE WHEN malformed THEN 'MALFORMED' WHEN {is_missing} THEN 'NULL_VALUE'
                   WHEN {has_bad_type} THEN 'BAD_TYPE' WHEN {is_too_long} THEN 'TOO_LONG' END AS defect
    FROM (SELECT *, {typed_exprs} FROM (SELECT * EXCLUDE ({format_list(spec.columns)}), {text_exprs} FROM {prefix}_raw))),
{prefix}_valid AS (SELECT * FROM {prefix}_typed WHERE defect IS NULL),
{prefix}_screened AS (
    SELECT * REPLACE (coalesce(defect, CASE WHEN 1 < row_number() OVER (
        PARTITION BY batch_date, defect, {format_list(spec.columns)} ORDER BY file_name, num_ligne)
        THEN 'DUPLICATE' END) AS defect)
    FROM {prefix}_typed),
{prefix}_clean AS (SELECT * FROM {prefix}_screened WHERE defect IS NULL)"""


def _feed_check_ctes(spec: FeedSpec, loaded_feeds: Sequence[FeedSpec]) -> str:
    prefix = spec.name.lower()

    def build_orphan_condition(parent: FeedSpec) -> str:
        join_condition = same(parent.key, "p", "r")
        delivered_clause = f"""OR EXISTS (SELECT 1 FROM {parent.name.lower()}_checked p
            WHERE {join_condition} AND p.defect IS NULL AND p.batch_date <= r.batch_date)"""
        return f"NOT (EXISTS (SELECT 1 FROM {active(parent)} p WHERE {join_condition}) {delivered_clause if parent in loaded_feeds else ''})"

    failure_cases = "".join(
        f"WHEN {build_orphan_condition(parent)} THEN ['{parent.name}', {parent.key[0]}] "
        for parent in spec.parents
    )
    is_superseded = f"""1 < row_number() OVER (
        PARTITION BY batch_date, defect, {format_list(spec.key)} ORDER BY file_name DESC, num_ligne DESC)"""
    return f"""{prefix}_linked AS (
    SELECT * REPLACE (coalesce(defect, CASE WHEN failure IS NOT NULL THEN 'ORPHAN' END) AS defect),
           failure[1] AS failed_parent, failure[2] AS failed_value
    FROM (SELECT *, CASE WHEN false THEN [''] {failure_cases} END AS failure FROM {prefix}_screened r)),
{prefix}_checked AS (
    SELECT * REPLACE (
        coalesce(defect, CASE WHEN {is_superseded if spec.is_dimension else "false"} THEN 'KEY_CONFLICT' END) AS defect)
    FROM {prefix}_linked)"""


def _merge_ctes(spec: FeedSpec) -> str:
    prefix = spec.name.lower()
    join_condition = same(spec.key, "t", "r")
    lineage_template = f"file_name AS lb_nom_fichier, batch_date::TIMESTAMP AS dt_insertion, {{}} '{spec.name}' AS lb_job_name"
    if not spec.is_dimension:
        return f"""{prefix}_judged AS (
    SELECT *, coalesce(defect, CASE WHEN EXISTS (SELECT 1 FROM {spec.table} t WHERE {join_condition})
        OR EXISTS (SELECT 1 FROM {prefix}_checked t WHERE {join_condition} AND t.defect IS NULL AND t.batch_date < r.batch_date)
        THEN 'UNCHANGED' ELSE 'NEW' END) AS outcome
    FROM {prefix}_checked r),
{prefix}_appended AS (SELECT {format_list(spec.columns)}, {lineage_template.format("")} FROM {prefix}_judged WHERE outcome = 'NEW'),
{prefix}_final AS (SELECT * FROM {spec.table} UNION ALL SELECT * FROM {prefix}_appended)"""

    active_flag_expr = f"(batch_date = max(batch_date) OVER (PARTITION BY {format_list(spec.key)}))::INTEGER AS bl_ligne_active,"
    return f"""{prefix}_judged AS (
    SELECT *, coalesce(defect, CASE
        WHEN row_number() OVER earlier > 1 THEN CASE
            WHEN {format_list(spec.attributes, "{0} IS DISTINCT FROM lag({0}) OVER earlier", " OR ")}
            THEN 'CHANGED' ELSE 'UNCHANGED' END
        WHEN NOT EXISTS (SELECT 1 FROM {active(spec)} t WHERE {join_condition}) THEN 'NEW'
        WHEN EXISTS (SELECT 1 FROM {active(spec)} t WHERE {join_condition} AND NOT ({same(spec.attributes, "t", "r")}))
        THEN 'CHANGED' ELSE 'UNCHANGED' END) AS outcome
    FROM {prefix}_checked r WINDOW earlier AS (PARTITION BY defect, {format_list(spec.key)} ORDER BY batch_date)),
{prefix}_appended AS (
    SELECT {format_list(spec.columns)}, {lineage_template.format(active_flag_expr)} FROM {prefix}_judged WHERE outcome IN ('NEW', 'CHANGED')),
{final_dimension_ctes(spec)}"""


def final_dimension_ctes(spec: FeedSpec) -> str:
    """Build the ``x_final`` CTE, which expires superseded rows and adds the versions in ``x_appended``."""
    prefix = spec.name.lower()
    return f"""{prefix}_final AS (
    SELECT * REPLACE (CASE WHEN EXISTS (SELECT 1 FROM {prefix}_appended r WHERE {same(spec.key, "t", "r")})
                           THEN 0 ELSE bl_ligne_active END AS bl_ligne_active)
    FROM {spec.table} t UNION ALL SELECT * FROM {prefix}_appended)"""


def file_screening_ctes(*feeds: FeedSpec) -> str:
    return ",\n".join(
        [
            FILE_CTES,
            *(f"{_raw_from_files(spec)},\n{screening_ctes(spec)}" for spec in feeds),
        ]
    )


def web_screening_ctes(*feeds: FeedSpec) -> str:
    return ",\n".join(
        f"{_raw_from_table(spec)},\n{screening_ctes(spec)}" for spec in feeds
    )


def integrity_check_ctes(*feeds: FeedSpec) -> str:
    """Build the CTEs that derive ``x_checked`` from ``x_screened``. Only parents in ``feeds`` count as delivered."""
    return ",\n".join(_feed_check_ctes(spec, feeds) for spec in feeds)


def file_load_ctes(*feeds: FeedSpec) -> str:
    return ",\n".join(
        [
            file_screening_ctes(*feeds),
            integrity_check_ctes(*feeds),
            *map(_merge_ctes, feeds),
        ]
    )


def web_load_ctes(*feeds: FeedSpec) -> str:
    return ",\n".join(
        [
            web_screening_ctes(*feeds),
            integrity_check_ctes(*feeds),
            *map(_merge_ctes, feeds),
        ]
    )
