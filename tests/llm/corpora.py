"""Small synthetic corpora and pure-Python reference implementations of the shared text rules."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from quayside.frames import local_frame

CORPUS_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "score",
    "hits",
    "key",
    "part",
    "lines",
    "id_hash",
    "N_LINES",
    "copies",
    "a.b",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zu".split()
_WORDS = [
    a + b + c for c in ("", *_SYLLABLES) for b in ("", *_SYLLABLES) for a in _SYLLABLES
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(_WORDS) + 1)]


def generate_text(seed, num_words):
    """Generate Zipf-distributed words with random sentence and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ". ", ".\n"], [36, 3, 1], k=num_words)
    return "".join(
        word + sep
        for word, sep in zip(
            rng.choices(_WORDS, _ZIPF_WEIGHTS, k=num_words), separators
        )
    ).strip()


def create_corpus(spark, rows, partitions=3):
    """Create a corpus DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return local_frame(spark, padded_rows, CORPUS_TYPES).coalesce(partitions)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def collect_row_counts(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "one", None, "web"),
    (5, generate_text(5, 60), "en", "web"),
    (5, generate_text(5, 60), "en", "web"),
    (5, generate_text(6, 60), "en", "books"),
    (None, generate_text(7, 60), "en", "books"),
    (None, generate_text(5, 60), "fr", "web"),
    (-8, "É é 😀 \x00 İ <|endoftext|> \x1c\x85 " + generate_text(8, 30), "fr", "Web"),
    (9, generate_text(9, 400_000), "en", "books"),
    (10, "x" * 5_000, "en", "web"),
]
