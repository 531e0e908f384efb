"""Build and summarize the reject log, and parse logged records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    format_string,
    from_json,
    lit,
    row_number,
    when,
    xxhash64,
)

from quayside.frames import ddl
from quayside.functions.fields import fully_matches
from quayside.operators.parents import key_text
from quayside.operators.quality import text_column
from quayside.outcomes import (
    BAD_TYPE,
    DUPLICATE,
    KEY_CONFLICT,
    MALFORMED,
    NULL_VALUE,
    ORPHAN,
    TOO_LONG,
)
from quayside.spec import FeedSpec

REJECT_TABLE = "ods_rejet"

# Legacy logs lack the last column (the reason code), so it is read as null.
REJECT_TYPES = {
    "lb_chemin_fichier": "string",
    "lb_nom_fichier": "string",
    "num_ligne_rejet": "bigint",
    "lb_ligne_rejet": "string",
    "lb_message_rejet": "string",
    "lb_nom_flux": "string",
    "dt_rejet": "timestamp_ntz",
    "lb_job_name": "string",
    "cd_motif": "string",
}

# Reject log messages. Those for nulls, duplicates and orphans must match legacy rows exactly.
MESSAGES = {
    MALFORMED: "Ligne mal formée : encodage, guillemets ou nombre de champs incorrects",
    NULL_VALUE: "Données qui contiennent des valeurs nulles",
    BAD_TYPE: "Données dont le format ne correspond pas au type déclaré",
    TOO_LONG: "Données qui dépassent la longueur déclarée",
    DUPLICATE: "Données qui contiennent des doublons",
    KEY_CONFLICT: "Données en conflit avec une autre ligne de même clé dans le lot",
}
ORPHAN_MESSAGE = "La valeur %s du champs {column} n'est pas présent dans la table d'origine {parent}."

# Matches a single JSON object with string or null values. Spark's parser alone would also accept numbers,
# single quotes and trailing text.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_MEMBER = rf"{_JSON_STRING}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}(?:{_JSON_STRING}|null){_JSON_WHITESPACE}"
_FLAT_JSON_OBJECT = rf"{_JSON_WHITESPACE}\{{{_JSON_WHITESPACE}(?:{_JSON_MEMBER}(?:,{_JSON_WHITESPACE}{_JSON_MEMBER})*+)?\}}{_JSON_WHITESPACE}"


def orphan_message(spec: FeedSpec) -> Column:
    """Build a message naming the key value, column and parent for ``failed_parent``, or null if none failed."""
    messages = [
        when(
            col("failed_parent") == parent.name,
            format_string(
                ORPHAN_MESSAGE.format(
                    column="|".join(parent.key).upper(), parent=parent.name
                ),
                key_text(parent),
            ),
        )
        for parent in spec.parents
    ]
    return coalesce(*messages, lit(None).cast("string"))


def build_reject_log_rows(
    records: DataFrame, spec: FeedSpec, folder: Column
) -> DataFrame:
    """Return a reject log row for each validated record that has a ``defect``."""
    return with_log_columns(
        records.filter("defect IS NOT NULL"), spec, folder
    ).selectExpr(*REJECT_TYPES)


def with_log_columns(records: DataFrame, spec: FeedSpec, folder: Column) -> DataFrame:
    """Add the reject log columns to validated records. Content and message are null without a ``defect``.

    Each record is logged as a JSON object of its raw field values, or as its raw line if
    the line could not be split into fields.
    """
    fields = ", ".join(
        f"`{text_column(field)}` AS `{field.name}`" for field in spec.fields
    )
    content = f"IF(defect IS NULL, NULL, to_json(struct({fields}), map('ignoreNullFields', 'false')))"
    if "line_text" in records.columns:
        content = f"coalesce(line_text, {content})"
    message = expr(
        f"CASE defect {' '.join(f'WHEN {code!r} THEN {text!r}' for code, text in MESSAGES.items())} END"
    )
    if "failed_parent" in records.columns:
        message = coalesce(message, orphan_message(spec))
    return records.withColumns(
        {"lb_chemin_fichier": folder, "lb_message_rejet": message}
    ).selectExpr(
        "*",
        "file_name AS lb_nom_fichier",
        "bigint(num_ligne) AS num_ligne_rejet",
        f"{content} AS lb_ligne_rejet",
        f"'{spec.name}' AS lb_nom_flux",
        "CAST(batch_date AS timestamp_ntz) AS dt_rejet",
        f"'{spec.name}' AS lb_job_name",
        "defect AS cd_motif",
    )


def with_reason(log: DataFrame) -> DataFrame:
    """Add ``reason`` from the reason code, or infer it from the message for legacy rows without one."""
    message = col("lb_message_rejet")
    inferred_reason = (
        when(message.endswith("valeurs nulles"), NULL_VALUE)
        .when(message.endswith("doublons"), DUPLICATE)
        .when(message.startswith("La valeur"), ORPHAN)
        .otherwise("OTHER")
    )
    return log.withColumn("reason", coalesce("cd_motif", inferred_reason))


def summarize_log(log: DataFrame) -> DataFrame:
    """Count log rows, distinct rejected records and files per day, feed and reason."""
    group_cols = ["reject_date", "lb_nom_flux", "reason"]
    per_file = (
        with_reason(log)
        .withColumn("reject_date", col("dt_rejet").cast("date"))
        .groupBy(*group_cols, "lb_nom_fichier")
        .agg(
            count("*").alias("log_rows"),
            count_distinct("num_ligne_rejet").alias("records"),
        )
    )
    return per_file.groupBy(*group_cols).agg(
        F.sum("log_rows").alias("log_rows"),
        F.sum("records").alias("rejected_records"),
        count("*").alias("files"),
    )


def sample_log(log: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return a uniform sample of up to ``size`` distinct rejects per feed and reason.

    Sampling takes the smallest hashes, so it is independent of the log's storage layout. Spark keeps
    only ``size`` rows per group and task before the ranking shuffle.
    """
    group_cols = ["lb_nom_flux", "reason"]
    reject_cols = ["lb_nom_fichier", "num_ligne_rejet", "lb_ligne_rejet"]
    rejects = with_reason(log).select(*group_cols, *reject_cols).distinct()
    window = Window.partitionBy(*group_cols).orderBy(
        xxhash64(lit(seed), *group_cols, *reject_cols), *reject_cols
    )
    sampled = rejects.withColumn("_place", row_number().over(window)).filter(
        col("_place") <= size
    )
    group_sizes = rejects.groupBy(*group_cols).agg(count("*").alias("group_size"))
    return sampled.join(group_sizes, group_cols).select(
        *group_cols, "group_size", *reject_cols
    )


def parse_logged_records(log: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add the feed's logged fields as strings, and ``readable`` (true if the content is a valid flat JSON object)."""
    record = from_json("lb_ligne_rejet", ddl(dict.fromkeys(spec.columns, "string")))
    parsed = log.withColumns(
        {
            "readable": fully_matches(col("lb_ligne_rejet"), _FLAT_JSON_OBJECT),
            "_record": record,
        }
    )
    return parsed.select(*log.columns, "readable", "_record.*")
