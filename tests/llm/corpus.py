"""Small test corpora built entirely from synthetic text."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vel",
    "on",
    "dri",
    "pé",
    "üs",
    "gor",
    "an",
    "ith",
]

# Names that collide with the operators' internal columns or need special handling in any query plan.
CONFLICTING_COLUMN_NAMES = [
    "_key",
    "_found",
    "_result",
    "_row",
    "_parts",
    "_rare",
    "_spans",
    "_cutoffs",
    "key",
    "label",
    "count",
    "content",
    "start",
    "spans",
    "anchor",
    "group",
    "token",
    "term",
    "position",
    "text_key",
    "stratum",
    "site",
    "shard",
    "sketch",
    "weight",
    "payload",
    "sha1",
    "capture",
    "original",
    "a.b",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic random text that shares no long passage with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long text, null IDs, duplicate IDs and rows, and unusual characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (None, generate_text(9004, 60)),
        (None, None),
        (9005, generate_text(9005, 70)),
        (9005, generate_text(9005, 70)),
        (9006, generate_text(9006, 50)),
        (9006, generate_text(9007, 50)),
        (
            -9008,
            "ÉCOLE İstanbul \u212a STRASSE\u00a0non\u2028breaking\x85\x1c\x00 😀😀 漢字、かな。 <|endoftext|> it's",
        ),
        (9009, "Word"),
        (2**62, generate_text(9010, 60_000)),
    ]


def create_documents_df(spark, rows) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def assert_columns_pass_through(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def to_multiset(rows, *columns: str) -> Counter:
    """Return a multiset of the selected column values for order-independent comparison."""
    return Counter(tuple(row[name] for name in columns) for row in rows)
