"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "two  words\n"),
    (9007, "École İstanbul ΣΑΣ 日本語 😀 a\u00a0b\x1cc\u0085d\x00e"),
    (9008, "école İstanbul ΣΑΣ 日本語 😀 A\u00a0B\x1cC\u0085D\x00E"),
    (9009, "a row that is there twice"),
    (9009, "a row that is there twice"),
    (9009, "another text under the same id"),
    (None, "a text without an id"),
    (None, "one"),
    (None, None),
    (-5, "x" * 30_000),
    (9010, " ".join(f"w{n % 977}" for n in range(60_000))),
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "row_key",
    "kept",
    "score",
    "label",
    "count",
    "lane",
    "slot",
    "spans",
    "a.b",
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_text(rng: random.Random, words: int, vocabulary: int = 3000) -> str:
    """Generate text with Zipf-like word frequencies, as in natural language."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(words))


def make_documents(
    spark: SparkSession, rows: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def equivalence_classes(
    nodes: Iterable[Hashable], links: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component, given the edges in `links`."""
    components = {node: {node} for node in nodes}
    for a, b in links:
        if components[a] is not components[b]:
            small, large = sorted((components[a], components[b]), key=len)
            large |= small
            components.update(dict.fromkeys(small, large))
    return components
