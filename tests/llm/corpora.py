"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "one",
    "Two words",
    " \tpadded\r\nlines\n\n",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}here\x1c\x85 but\x0bthere",
    "ÄÖÜ İstanbul ß ǅ \U0001f9ca\U0001f9ca 雪が降る e\N{COMBINING ACUTE ACCENT}",
    "nul\0inside nul\0 nul \0",
    "#*$%&|<> <*> it's they'll 1,024.5 <|endoftext|> WARC/1.1",
    "x" * 5_000,
    "echo " * 300,
]

# Names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMN_NAMES = [
    "row",
    "block",
    "key",
    "size",
    "shard",
    "line",
    "leaf",
    "_salt",
    "n_words",
    "kept",
    "score",
    "a.b",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 100_000) -> str:
    """Return a text of lowercase words sampled uniformly from a vocabulary of the given size."""
    digits_to_letters = str.maketrans("0123456789", "aeioulmnrs")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [
                [generate_text(rng, 1)],
                [words[i], generate_text(rng, 1)],
                words[i : len(words) == 1],
            ]
        )
    return " ".join(words)


def with_edge_case_rows(texts: Iterable[str | None]) -> list[Document]:
    """Assign sparse IDs to ``texts`` and the edge-case texts, then append a duplicate row and two null-ID rows."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    ids = random.Random(len(texts)).sample(
        range(-10 * len(texts), 10 * len(texts)), len(texts) - 2
    )
    rows = list(zip([*ids, -(2**63), 2**63 - 1], texts))
    return [*rows, rows[0], (None, texts[0]), (None, None)]


def documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with operator columns."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    return docs.select(
        "*", *(lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    ).repartition(partitions)


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
