"""Test documents and pure Python reference implementations of shared operator logic.

All words and texts are synthetic.
"""

import random
import string
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORDS = [
    "".join(parts)
    for parts in product(["ba", "ke", "lo", "mi", "nu", "sé", "ta"], repeat=3)
]
INSULTS = ["grumbleworm", "snarf", "blort"]

# Names that operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """_slices _salt _key_hash copies count document draw keep_id kept key kind length level
    merit name node position rank root row seed size spans start target value"""

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    sentences = (
        " ".join(rng.choices(WORDS, k=10)).capitalize() for _ in range(words // 10)
    )
    return ". ".join(sentences) + "."


def make_toxic_text(seed: int, words: int = 60) -> str:
    return f"{make_prose(seed, words)} {INSULTS[seed % len(INSULTS)]}!"


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and long texts, duplicates, and an ID with two texts."""
    long_text = make_prose(1, 30_000)
    return [
        *[
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (4, "Äb C"),
            (5, "äb c"),
            (6, "ÄB c"),
            (7, "😀\x00"),
        ],
        *[
            (8, long_text),
            (9, long_text.upper().replace("É", "é")),
            (10, long_text + "!"),
        ],
        *[(11, make_prose(2))] * 3,
        *[
            (12, make_prose(3)),
            (12, make_prose(4)),
            (None, make_prose(4)),
            (None, make_prose(5)),
            (-5, make_prose(2)),
        ],
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples and add the conflicting columns."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, "doc_id bigint, text string, source string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = (
        name for name in CONFLICTING_COLUMNS.split() if name not in df.columns
    )
    return df.withColumns({name: lit("own") for name in missing_columns})


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def reference_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components
