"""Feed specifications: the schema, keys and load settings that operators need for a feed."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

# Strings that spreadsheets and DataFrame libraries write to represent null.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

DIMENSION = "dimension"
FACT = "fact"

# Conflict policies: which records to keep when a batch has different records for the same key.
KEEP_FIRST = "first"
KEEP_LAST = "last"
REJECT_ALL = "reject_all"
KEEP_ALL = "keep_all"

# Column names that the library adds alongside a feed's business columns.
RESERVED_COLUMNS = frozenset("""
    feed batch_date file_name num_ligne record_id line_text defect failed_parent outcome variants known_from
    lb_nom_fichier dt_insertion bl_ligne_active lb_job_name version_number valid_from valid_to
    part_table part_label row_id key_digest read_slot step
    """.split())

_FIELD_TYPE_PATTERN = re.compile(
    r"string|int|bigint|float|double|date|timestamp_ntz|decimal\(\d+,\d+\)"
)


@dataclass(frozen=True)
class Field:
    """A business column.

    ``max_length`` is measured in code points. ``format`` is a Spark datetime pattern for parsing
    non-ISO dates and timestamps.
    """

    name: str
    type: str = "string"
    max_length: int | None = None
    required: bool = True
    format: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"column name {self.name!r} is not a lower-case identifier"
            )
        if self.name in RESERVED_COLUMNS:
            raise ValueError(f"column name {self.name!r} is reserved")
        if not _FIELD_TYPE_PATTERN.fullmatch(self.type):
            raise ValueError(
                f"column {self.name} has the unsupported type {self.type!r}"
            )
        if self.max_length is not None and not self.is_text:
            raise ValueError(f"column {self.name} is not text, so it takes no length")
        if self.format is not None and self.type not in ("date", "timestamp_ntz"):
            raise ValueError(
                f"column {self.name} is not a date or time, so it takes no format"
            )

    @property
    def is_text(self) -> bool:
        return self.type == "string"


@dataclass(frozen=True)
class FeedSpec:
    """Specification of a feed and its target table.

    A dimension (SCD Type 2) gets a new version of a key whenever a ``tracked`` column changes (by
    default, any non-key column). A fact is insert-only. Each of the ``parents`` is referenced by
    foreign key columns with the same names as its key. Parents are checked in the order given.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    kind: str = DIMENSION
    parents: tuple[FeedSpec, ...] = ()
    tracked: tuple[str, ...] | None = None
    on_conflict: str | None = None
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    delimiter: str = "|"
    file_pattern: str = "*_{date}_{feed}.csv"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Z][A-Z0-9_]*", self.name):
            raise ValueError(f"feed name {self.name!r} is not an upper-case identifier")
        if self.kind not in (DIMENSION, FACT):
            raise ValueError(f"{self.name}: unknown kind {self.kind!r}")
        if not self.key or len(set(self.columns)) < len(self.columns):
            raise ValueError(
                f"{self.name}: a feed needs a key and distinct column names"
            )
        foreign_keys = [column for parent in self.parents for column in parent.key]
        if unknown_columns := {*self.key, *self.tracked_columns, *foreign_keys} - set(
            self.columns
        ):
            raise ValueError(
                f"{self.name}: undeclared columns {sorted(unknown_columns)}"
            )
        if any(
            self.types[column] != parent.types[column]
            for parent in self.parents
            for column in parent.key
        ):
            raise ValueError(
                f"{self.name}: a link must have the type of its parent's key"
            )
        if not all(parent.is_dimension for parent in self.parents):
            raise ValueError(f"{self.name}: only a dimension can be a parent")
        if any(field.name in self.key and not field.required for field in self.fields):
            raise ValueError(f"{self.name}: key columns must be required")
        if self.conflict_policy not in (KEEP_FIRST, KEEP_LAST, REJECT_ALL, KEEP_ALL):
            raise ValueError(
                f"{self.name}: unknown conflict policy {self.on_conflict!r}"
            )
        if self.is_dimension and self.conflict_policy == KEEP_ALL:
            raise ValueError(
                f"{self.name}: a dimension cannot keep several records of one key"
            )
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(
                f"{self.name}: {self.delimiter!r} cannot serve as a delimiter"
            )

    @property
    def is_dimension(self) -> bool:
        return self.kind == DIMENSION

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def attributes(self) -> list[str]:
        """The non-key business columns."""
        return [column for column in self.columns if column not in self.key]

    @property
    def tracked_columns(self) -> list[str]:
        return self.attributes if self.tracked is None else list(self.tracked)

    @property
    def conflict_policy(self) -> str:
        return self.on_conflict or (KEEP_LAST if self.is_dimension else KEEP_ALL)

    @property
    def table(self) -> str:
        return f"ods_{self.name.lower()}"

    @property
    def table_types(self) -> dict[str, str]:
        """The target table's schema: business columns followed by lineage columns."""
        active_flag = {"bl_ligne_active": "int"} if self.is_dimension else {}
        return {
            **self.types,
            "lb_nom_fichier": "string",
            "dt_insertion": "timestamp_ntz",
            **active_flag,
            "lb_job_name": "string",
        }

    @property
    def table_columns(self) -> list[str]:
        return list(self.table_types)

    @property
    def version_order(self) -> list[str]:
        """The sort columns for a key's stored versions. Only exact duplicates tie."""
        leading_columns = (
            ["dt_insertion", "bl_ligne_active"]
            if self.is_dimension
            else ["dt_insertion"]
        )
        return leading_columns + [
            column
            for column in self.table_columns
            if column not in (*leading_columns, *self.key)
        ]


def validate_load_order(feeds: Sequence[FeedSpec]) -> None:
    """Raise ``ValueError`` if a feed comes before any of its parents, which would orphan its records."""
    for index, spec in enumerate(feeds):
        if later_parents := {parent.name for parent in spec.parents} & {
            other.name for other in feeds[index:]
        }:
            raise ValueError(
                f"{spec.name} must be loaded after its parents {sorted(later_parents)}"
            )


def build_feed_specs(configs: Iterable[Mapping[str, Any]]) -> list[FeedSpec]:
    """Build feed specs from mappings such as parsed JSON. Parents are referenced by name and must come first."""
    feeds: dict[str, FeedSpec] = {}
    for config in configs:
        options = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in config.items()
        }
        if unknown_parents := set(options.get("parents", ())) - set(feeds):
            raise ValueError(
                f"{options['name']}: parents {sorted(unknown_parents)} must be declared before it"
            )
        options["fields"] = tuple(Field(**field) for field in options["fields"])
        options["parents"] = tuple(feeds[name] for name in options.get("parents", ()))
        feeds[options["name"]] = FeedSpec(**options)
    return list(feeds.values())
