import itertools
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from quayside.functions.delimited import join_fields, split_line
from quayside.functions.fields import parse
from quayside.spec import Field
from tests.helpers import create_df


def reference_split(line: str, delimiter: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if character == delimiter and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and character != '"':
            return None
        else:
            fields[-1] += character
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


@pytest.mark.parametrize("delimiter", "|;\t^]x")
def test_split_line_matches_reference_for_all_short_lines(spark, delimiter):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('é"' + delimiter, repeat=length)
    ]
    split_df = create_df(spark, "line string", zip(lines)).select(
        "line", split_line(col("line"), delimiter)
    )
    assert dict(split_df.collect()) == {
        line: reference_split(line, delimiter) for line in lines
    }


def test_large_field_with_quotes_round_trips_through_join_and_split(spark):
    fields = ['a"|' * 200_000, "", " x "]
    line = join_fields(map(col, "abc"), "|")
    assert (
        create_df(spark, "a string, b string, c string", [fields])
        .select(split_line(line, "|"))
        .first()[0]
        == fields
    )


def test_join_fields_uses_minimal_quoting_and_replaces_line_breaks(spark):
    df = create_df(
        spark, "a string, b string, c string, d string", [("x\r\ny", None, 'q"', "#")]
    )
    assert df.select(join_fields(map(col, "abcd"), "|")).first()[0] == 'x  y||"q"""|#'


@pytest.mark.parametrize(
    ("field", "read", "refused"),
    [
        (
            Field("x", "int"),
            {"+07": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", " 1", "1\n", "٣"],
        ),
        (Field("x", "bigint"), {"2147483648": 2**31}, ["9" * 19]),
        (
            Field("x", "decimal(18,4)"),
            {
                "1.00005": Decimal("1.0001"),
                "-1.00005": Decimal("-1.0001"),
                "0." + "1" * 90: Decimal("0.1111"),
            },
            ["12,50", ".5", "5.", "1e3", "99999999999999.99995"],
        ),
        (Field("x", "double"), {"1e3": 1000.0, "-0.5": -0.5}, ["1d", "Infinity"]),
        (
            Field("x", "date"),
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-2-1", "2025"],
        ),
        (
            Field("x", "timestamp_ntz"),
            {"2026-03-29T02:30:00": datetime(2026, 3, 29, 2, 30)},
            [
                "0000-01-01 00:00:00",
                "2026-01-01 24:00:00",
                "2026-01-01 10:00",
                "2026-01-01 10:00:00+01:00",
            ],
        ),
        (
            Field("x", "timestamp_ntz", format="dd/MM/yyyy HH:mm"),
            {"29/03/2026 02:30": datetime(2026, 3, 29, 2, 30)},
            [
                "30/02/2026 10:00",
                "2026-03-29 02:30:00",
                "1/3/2026 2:30",
                "29/03/26 02:30",
            ],
        ),
        (
            Field("x", "date", format="yyyyMMdd"),
            {"20260131": date(2026, 1, 31)},
            ["20260132"],
        ),
    ],
)
def test_parse_casts_only_values_matching_declared_type_and_format(
    spark, field, read, refused
):
    input_df = create_df(spark, "text string", zip([*read, *refused]))
    assert dict(
        input_df.select("text", parse(col("text"), field)).collect()
    ) == read | dict.fromkeys(refused)
