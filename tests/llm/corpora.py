"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa

_DOCUMENTS = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "identity row others copies weight score length size rank before fingerprint leader language "
    "count position dropped lines origin target shard slot _range _cell with.dot"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def generate_text(
    seed, n_words=80, syllables=("ka", "lo", "mi", "ne", "ru", "sa", "té", "vo")
):
    rng = Random(seed)
    lengths = rng.choices((1, 2, 3, 4), k=n_words)
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows or texts numbered from 0."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [
        {"lang": "en", "source": "web", **dict(zip(_DOCUMENTS.names, row))}
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, _DOCUMENTS))


def count_rows(df, *columns):
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\n\x0b\x0c\r", "en", "web"),
    (4, "One", "en", "Web"),
    (5, "Two  WORDS\n", None, "web"),
    (6, "İstanbul É\u00a0é \x00 \x1c 漢字 🙂\u2003x\n\nÉ", "zh", ""),
    (7, generate_text(7), "en", "web"),
    (7, generate_text(7), "en", "web"),
    (7, generate_text(8), "en", None),
    (None, generate_text(9), "en", "web"),
    (None, generate_text(10), None, "web"),
    (None, generate_text(7), "en", "web"),
    (-(2**63), generate_text(11), "en", "web"),
    (
        2**63 - 1,
        "\n".join(generate_text(line, 50) for line in range(4000)),
        "en",
        "books",
    ),
    (8, "x" * 5000, "en", "web"),
]
