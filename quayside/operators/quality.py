"""Row-level data quality checks: required values, types and lengths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, nanvl

from quayside.functions.fields import missing_as_null, parse
from quayside.functions.logic import all_labels, any_of
from quayside.functions.planning import evaluated_once
from quayside.outcomes import BAD_TYPE, NULL_VALUE, TOO_LONG
from quayside.spec import FeedSpec, Field


def normalize_nulls(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Replace the feed's missing-value tokens, and NaN in floating-point columns, with null."""
    types = dict(records.dtypes)
    string_cols = {
        c: missing_as_null(col(c), spec.missing_tokens)
        for c in spec.columns
        if types[c] == "string"
    }
    float_cols = {
        c: nanvl(c, lit(None)) for c in spec.columns if types[c] in ("float", "double")
    }
    return records.withColumns(string_cols | float_cols)


def cast_to_schema(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Cast the business columns to their declared types. Missing or unparseable values become null.

    The raw text of each converted field is kept in ``text_column(field)`` for the reject log.
    """
    types = dict(records.dtypes)
    converted = {
        text_column(f): expr(f"string(`{f.name}`)")
        for f in spec.fields
        if not f.is_text
    }
    for field in spec.fields:
        if types[field.name] != field.type:
            value = col(field.name)
            converted[field.name] = (
                parse(value, field)
                if types[field.name] == "string"
                else value.try_cast(field.type)
            )
    return normalize_nulls(records, spec).withColumns(converted)


def validate(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Cast records to the schema and set ``defect`` (null if valid), preserving any defect set by the source."""
    checks = [
        _violation_conditions(field, f"`{text_column(field)}`", f"`{field.name}`")
        for field in spec.fields
    ]
    cases = (
        ["WHEN defect IS NOT NULL THEN defect"] if "defect" in records.columns else []
    )
    for reason in (NULL_VALUE, BAD_TYPE, TOO_LONG):
        cases += [
            f"WHEN {conditions[reason]} THEN '{reason}'"
            for conditions in checks
            if reason in conditions
        ]
    return cast_to_schema(records, spec).withColumn(
        "defect", evaluated_once(expr(f"CASE {' '.join(cases)} END"))
    )


def text_column(field: Field) -> str:
    """Return the name of the column that holds the field's raw text after validation."""
    return field.name if field.is_text else f"_text_{field.name}"


def clear_valid_raw_text(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Null out the raw text of converted fields in valid records, since only the reject log needs it."""
    raw_cols = [text_column(field) for field in spec.fields if not field.is_text]
    return records.withColumns(
        {column: expr(f"IF(defect IS NULL, NULL, `{column}`)") for column in raw_cols}
    )


def _violation_conditions(field: Field, raw_col: str, typed_col: str) -> dict[str, str]:
    """Map each applicable reason code to a SQL condition on the field's raw text and typed value."""
    conditions = {}
    if field.required:
        conditions[NULL_VALUE] = f"{raw_col} IS NULL"
    if not field.is_text:
        conditions[BAD_TYPE] = f"({raw_col} IS NOT NULL AND {typed_col} IS NULL)"
    if field.max_length is not None:
        # Check the byte length first: it is a cheap upper bound on the number of code points.
        conditions[TOO_LONG] = (
            f"(octet_length({raw_col}) > {field.max_length} AND length({raw_col}) > {field.max_length})"
        )
    return conditions


def valid_records(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the typed records that pass ``validate``, including duplicates."""
    return validate(records, spec).filter("defect IS NULL").select(*records.columns)


def field_violations(
    records: DataFrame, spec: FeedSpec, id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per raw field that violates its spec; ``validate`` reports only a record's first violation."""
    raw_cols = {
        f"_text_{f.name}": missing_as_null(col(f.name), spec.missing_tokens)
        for f in spec.fields
    }
    typed_cols = {
        f"_value_{f.name}": parse(col(f"_text_{f.name}"), f)
        for f in spec.fields
        if not f.is_text
    }

    def build_violation_sql(field: Field) -> str:
        conditions = _violation_conditions(
            field, f"_text_{field.name}", f"_value_{field.name}"
        )
        cases = (
            f"WHEN {condition} THEN named_struct("
            f"'column_name', '{field.name}', 'violation', '{reason}', 'raw_value', `{field.name}`)"
            for reason, condition in conditions.items()
        )
        return f"CASE {' '.join(cases)} END" if conditions else "NULL"

    return (
        records.withColumns(raw_cols)
        .withColumns(typed_cols)
        .selectExpr(
            *id_cols,
            f"explode(array({', '.join(map(build_violation_sql, spec.fields))})) AS found",
        )
        .filter("found IS NOT NULL")
        .select(*id_cols, "found.*")
    )


def mark_missing(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add ``missing_columns`` (comma-separated) and ``rejected`` (true if a required value is missing)."""
    null_checks = {field: col(field.name).isNull() for field in spec.fields}
    return normalize_nulls(records, spec).withColumns(
        {
            "missing_columns": all_labels(
                {field.name: condition for field, condition in null_checks.items()}
            ),
            "rejected": any_of(
                condition for field, condition in null_checks.items() if field.required
            ),
        }
    )
