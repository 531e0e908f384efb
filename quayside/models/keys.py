"""A blocked Bloom filter over a table's keys, which identifies most new keys without scanning the table.

All bits for a key fall in one 64-bit word, so the filter is a regular table that is built with an
aggregation and probed with a join. Unlike Spark's built-in Bloom filter, it does not have to fit
on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, xxhash64

from quayside.operators.joins import lookup_join
from quayside.sources.store import Change, Store
from quayside.spec import FeedSpec

# Four keys per word and five bits per key give a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of ``words`` 64-bit words. ``table`` holds the ``word`` index and ``bits`` of each nonzero one."""

    key: Sequence[str]
    table: DataFrame
    words: int

    @classmethod
    def learn(
        cls, stored_df: DataFrame, spec: FeedSpec, model_store: Store
    ) -> KeyFilter:
        """Build a filter from the keys of the stored rows and save it in ``model_store``."""
        name = _table_name(spec)
        num_words = stored_df.count() // _KEYS_PER_WORD + 1
        filter_df = stored_df.groupBy(_word(spec.key, num_words).alias("word")).agg(
            bit_or(_bits(spec.key)).alias("bits")
        )
        model_store.commit(
            Change(
                add=model_store.write(name, filter_df),
                remove=model_store.parts(name),
                marks={f"{name}/words": num_words},
            )
        )
        return cls.load(spec, model_store)

    @classmethod
    def load(cls, spec: FeedSpec, model_store: Store) -> KeyFilter:
        return cls(
            spec.key,
            model_store.read(_table_name(spec)),
            model_store.marks[f"{_table_name(spec)}/words"],
        )

    def screen(self, df: DataFrame) -> DataFrame:
        """Add ``maybe_known``, which is false only for keys that are definitely not stored."""
        probes_df = df.withColumns(
            {"word": _word(self.key, self.words), "_wanted": _bits(self.key)}
        )
        joined_df = lookup_join(probes_df, self.table, ["word"])
        return joined_df.select(
            *df.columns, expr("(coalesce(bits, 0) & _wanted) = _wanted AS maybe_known")
        )


def _table_name(spec: FeedSpec) -> str:
    return f"model_keys_{spec.name.lower()}"


def _word(key_cols: Sequence[str], num_words: int) -> Column:
    return pmod(xxhash64(*key_cols), lit(num_words))


def _bits(key_cols: Sequence[str]) -> Column:
    # Each 6-bit group of a second hash selects one bit of the word.
    digest = f"xxhash64(1, {', '.join(f'`{column}`' for column in key_cols)})"
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({digest}, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
    )
