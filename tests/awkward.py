"""The sample tables extended with edge-case rows.

All data is synthetic, including the deliberately corrupted lines and log entries. Values are drawn
from small pools to produce frequent key collisions, duplicate rows and tied load times.
"""

from __future__ import annotations

import json
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.queries.dataset import WEB_FEEDS
from quayside.retail import FEEDS, SALE
from quayside.sources.lines import BYTE_ORDER_MARK
from quayside.spec import FeedSpec, Field
from tests.helpers import day, midnight

CODES = [
    "a",
    "A",
    "a ",
    " a",
    "b",
    "é",
    "e\u0301",
    "\U0001f600" * 50,
    "\uffee",
    "x|y",
    'q"q',
    "ALL",
    "UNKNOWN",
    "%s",
]
TEXTS = [
    "ab",
    "a",
    "bc",
    "c",
    "Ab",
    "Éb",
    "éb",
    "a\U0001f600",
    " ",
    '"',
    "|",
    "x\ty",
    "x\ry",
    "\\",
    "01000",
]
FLOAT_CODES = ["4120.0", "0.0", "1234567.0", "nan", "4120.00", ".0", "1.0 "]
VALID_VALUES = {
    "int": ["1", "+1", "01", "2", "0", "-0", "-3", "2147483647", "-2147483648"],
    "decimal(18,4)": [
        "1.5",
        "1.50",
        "+1.5",
        "1.00005",
        "-1.00005",
        "1.000049",
        "0",
        "-0.00001",
        "99999999999999.9999",
    ],
    "timestamp_ntz": [
        "2026-01-01 10:00:00",
        "2026-01-01T10:00:00",
        "2025-12-03 23:59:59",
        "2025-12-26 00:00:00",
        "2025-06-01 00:00:00",
        "2026-03-29 02:30:00",
        "1582-10-10 12:00:00",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ],
}
INVALID_VALUES = {
    "string": ["z" * 51, "z" * 101, "\U0001f600" * 51, "z" * 5000],
    "int": ["1.0", "2147483648", " 1", "1 ", "1e2", "\uff11", "+", "1\r"],
    "decimal(18,4)": [
        "12,50",
        ".5",
        "5.",
        "1e3",
        "99999999999999.99995",
        "1" * 60,
        "Infinity",
        "1.5d",
    ],
    "timestamp_ntz": [
        "2026-02-30 10:00:00",
        "2026-01-01 24:00:00",
        "2026-01-01 10:00:60",
        "0000-01-01 00:00:00",
        "2026-01-01",
        "2026-01-01 10:00:00.5",
        "2026-01-01 10:00:00Z",
    ],
}
MISSING_VALUES = ["", "NA", "null", "#N/A N/A"]
LOAD_TIMES = [
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 6, 1),
    datetime(2025, 10, 26, 2, 30, 0, 999_999),
    datetime(2025, 11, 30, 23, 59, 59, 999_999),
    datetime(2025, 12, 1),
]


def write_edge_case_tables(sample_dir: Path, output_dir: Path, seed: int = 0) -> None:
    generator = _EdgeCaseGenerator(seed)
    rows_by_table = {
        "feed_lines": generator.lines(),
        "ods_rejet": generator.logged_orphans(),
        "events": generator.events(),
        **{
            f"feed_{spec.name.lower()}": generator.web_records(spec)
            for spec in WEB_FEEDS
        },
        **{spec.table: generator.stored_rows(spec) for spec in FEEDS},
    }
    for name, rows in rows_by_table.items():
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        all_rows = sample.to_pylist() + [
            dict(zip(sample.column_names, row)) for row in rows
        ]
        generator.shuffle(all_rows)
        pq.write_table(
            pa.Table.from_pylist(all_rows, sample.schema),
            output_dir / f"{name}.parquet",
        )


class _EdgeCaseGenerator(random.Random):
    def good_text(self, field: Field) -> str:
        if not field.is_text:
            return self.choice(VALID_VALUES[field.type])
        if field.name == "cd_postal_client" and self.random() < 0.2:
            return self.choice(FLOAT_CODES)
        pool = CODES if field.name.startswith(("cd_", "id_")) else TEXTS
        return self.choice(pool[:2] if self.random() < 0.5 else pool)

    def fields(self, spec: FeedSpec, num_rows: int) -> list[list[str]]:
        rows: list[list[str]] = []
        for _ in range(num_rows):
            row = (
                list(self.choice(rows))
                if rows and self.random() < 0.3
                else list(map(self.good_text, spec.fields))
            )
            if self.random() < 0.5:
                index = self.randrange(len(row))
                field = spec.fields[index]
                row[index] = self.choice(
                    [
                        self.choice(INVALID_VALUES[field.type]),
                        self.choice(MISSING_VALUES),
                        self.good_text(field),
                    ]
                )
            rows.append(row)
        return rows

    def stored_rows(self, spec: FeedSpec) -> list[tuple]:
        parsers = {"string": str, "int": int, "timestamp_ntz": datetime.fromisoformat}
        rows: list[tuple] = []
        # Missing-value markers and line breaks are ordinary text once stored.
        keys = [*CODES[:2], *self.sample(CODES[2:], 6), "NA", "two\nlines"]
        for _ in range(60):
            values = [
                (
                    parsers.get(
                        field.type,
                        lambda text: Decimal(text).quantize(Decimal("0.0001")),
                    )(self.good_text(field))
                    if field.required or self.random() < 0.8
                    else None
                )
                for field in spec.fields
            ]
            values[0] = self.choice(keys)
            if rows and self.random() < 0.4:
                values = self.choice(rows)[: len(values)]
            active_flag = [self.choice([0, 0, 1])] if spec.is_dimension else []
            rows += [
                (
                    *values,
                    self.choice(["f", "g"]),
                    self.choice(LOAD_TIMES),
                    *active_flag,
                    spec.name,
                )
            ] * self.randint(1, 2)
        return rows

    def web_records(self, spec: FeedSpec) -> list[tuple]:
        rows = self.fields(spec, 400 if spec == SALE else 90)
        ids = self.sample([*range(-300, 300), -(2**63), 2**63 - 1, 2**40], len(rows))
        return [
            (n, day(self.choice([1, 2, 5, 9, 40])), self.choice("AZé"), *row)
            for n, row in zip(ids, rows)
        ]

    def line(self, fields: list[str]) -> str:
        def format_field(text: str) -> str:
            needs_quotes = "|" in text or text.startswith('"')
            return (
                '"' + text.replace('"', '""') + '"'
                if needs_quotes or self.random() < 0.2
                else text
            )

        return "|".join(map(format_field, fields))

    def file(self, spec: FeedSpec) -> list[str]:
        column_order = self.sample(range(len(spec.fields)), len(spec.fields))
        header = self.line([spec.columns[i].upper() for i in column_order])
        lines = [
            self.line([row[i] for i in column_order])
            for row in self.fields(spec, 40 if spec == SALE else 7)
        ]
        for corrupt in (
            lambda line: line + "|",
            lambda line: '"' + line,
            lambda line: '"a"b' + line,
            lambda _: "\t",
        ):
            if self.random() < 0.3:
                lines.insert(self.randrange(len(lines)), corrupt(self.choice(lines)))
        lines.insert(self.randrange(len(lines)), self.choice(["", "   ", header]))
        if self.random() < 0.25:
            bad_headers = [
                header.lower(),
                header + "|",
                header + "|" + header,
                '"' + header + "x",
                " " + header,
                "\t",
            ]
            return self.choice(
                [[self.choice(bad_headers), *lines], [header], ["", " "]]
            )
        return [
            *self.choice([[], [], ["", "  "]]),
            self.choice(["", BYTE_ORDER_MARK]) + header,
            *lines,
        ]

    def lines(self) -> list[tuple]:
        files = [
            (spec, day(n), sender)
            for spec in FEEDS
            for n in (1, 3, 6)
            for sender in ("A b+%20[1]", "Zé{x}")
        ]
        self.shuffle(files)
        rows = [
            (date, spec.name, f"{sender}_{date:%Y%m%d}_{spec.name}.csv", text)
            for spec, date, sender in files[1:]
            for text in self.file(spec)
        ]
        return [(3 * index - 1000, *row) for index, row in enumerate(rows)]

    def logged_orphans(self) -> list[tuple]:
        rows = []
        for index, fields in enumerate(self.fields(SALE, 200)):
            record = dict(zip(SALE.columns, fields))
            payload = json.dumps(
                record, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
            )
            mutated_payloads = [
                payload[:-1],
                payload + "x",
                payload + payload,
                f"[{payload}]",
                payload.replace('"', "'"),
                json.dumps({**record, "qte_vente": 1}),
                json.dumps({**record, "extra": {}}),
                json.dumps({**record, "extra": None}),
                json.dumps({name.upper(): value for name, value in record.items()}),
                f" {payload}\n",
                "",
            ]
            payload = self.choice(mutated_payloads) if self.random() < 0.4 else payload
            message = self.choice(
                ["La valeur x", "La valeur x", "La valeur des doublons", "autre"]
            )
            rows.append(
                (
                    "data/",
                    self.choice("fg"),
                    index % 70,
                    payload,
                    message,
                    "VENTE",
                    midnight(-9),
                    "VENTE",
                )
            )
        return rows

    def events(self) -> list[tuple]:
        timestamps = [
            None,
            *(
                datetime(2024, 1, day_number, hour)
                for day_number in (1, 2, 3)
                for hour in (0, 23)
            ),
        ]
        values = [None, float("nan"), float("inf"), 0.0, 1.0, 1.0, 2.5, 2.5]
        pools = [
            range(5),
            timestamps,
            [None, -1, -1, -2],
            [None, "", "NA", "click", "Click"],
            values,
            ["{}"],
        ]
        return [tuple(map(self.choice, pools)) for _ in range(300)]
