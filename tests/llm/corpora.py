"""Small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.sources.literals import create_literal_df
from tests.support import data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "1 2 3 !!! ...",
    "nul\x00byte and\x1fcontrol",
    "É é İ ß ǅ   no-break space \u0085 next",
    "日本語のテキスト 🙂🙂 𐐀𐐁",
    "y" * 300 + " " + "y" * 299 + "z",
    "again " * 90,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "kept",
    "count",
    "rank",
    "score",
    "repeats",
    "matches",
    "length",
    "offset",
    "root",
    "n_words",
    "rejected",
    "contaminated",
    "aside",
    "digest",
    "_salt",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with multiple partitions."""
    return create_literal_df(spark, list(rows), "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column to ``df`` for each name in :data:`CONFLICTING_COLUMN_NAMES`."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_random_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    """Generate ``count`` random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    edited_words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        edited_words[position] = f"edit{rng.randrange(10**9)}"
    return edited_words


def load_sample_rows(table: str, scale_factor: str = "sf0.01") -> list[dict]:
    """Load the rows of a sample table as dictionaries."""
    return pq.read_table(f"{data_dir(scale_factor)}/{table}.parquet").to_pylist()


def load_sample_texts(scale_factor: str = "sf0.01") -> dict[int, str | None]:
    """Load the sample document texts, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row["text"]
        for row in load_sample_rows("documents", scale_factor)
    }


def write_input_tables(folder: object, **tables: DataFrame) -> str:
    """Write tables to ``folder`` in the layout the built-in jobs expect and return its path."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[name] for name in columns) for row in rows}
