"""Referential integrity audits: find keys in a main table that are missing from a check table.

Rows are counted per key before any join, so a hot key reaches the join as a single row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallydock.functions.columns import to_column

# Warehouse keys are named dw...id. The prefix is case-insensitive; the suffix must be lower case.
KEY_PREFIX = "dw"
KEY_SUFFIX = "id"


def get_shared_keys(
    main_df: DataFrame,
    check_df: DataFrame,
    prefix: str = KEY_PREFIX,
    suffix: str = KEY_SUFFIX,
) -> list[str]:
    """Return the warehouse key columns that have exactly the same name in both tables."""
    return [
        name
        for name in main_df.columns
        if name.lower().startswith(prefix.lower()) and name.endswith(suffix)
        if name in check_df.columns
    ]


def to_comparable_key(key: str, *tables: DataFrame) -> Column:
    """Return the key column, cast to string if only some of ``tables`` store it as a string."""
    is_string_flags = {
        isinstance(table.schema[key].dataType, StringType) for table in tables
    }
    return to_column(key).cast("string") if len(is_string_flags) > 1 else to_column(key)


def orphan_keys(main_df: DataFrame, check_df: DataFrame, key: str) -> DataFrame:
    """Return each non-null ``key`` in ``main_df`` but not ``check_df``, with row count ``n``."""
    join_key = to_comparable_key(key, main_df, check_df)
    known_keys = check_df.select(join_key.alias("_known")).distinct()
    return (
        main_df.filter(to_column(key).isNotNull())
        .groupBy(to_column(key))
        .agg(F.count("*").alias("_rows"))
        .join(known_keys, join_key == F.col("_known"), "left_anti")
        .withColumnRenamed("_rows", "n")
    )


def audit_keys(
    main_df: DataFrame,
    check_df: DataFrame,
    keys: Sequence[str] | None = None,
    prefix: str = KEY_PREFIX,
    suffix: str = KEY_SUFFIX,
) -> DataFrame:
    """Find orphan values in ``keys``, or in all shared warehouse keys by default.

    Returns ``key_column, key_value, n``. Raises ``ValueError`` if a requested key is not a shared
    warehouse key or the tables share none.
    """
    shared_keys = get_shared_keys(main_df, check_df, prefix, suffix)
    if not shared_keys:
        raise ValueError(f"The tables share no column named {prefix}...{suffix}")
    invalid_keys = [key for key in keys or () if key not in shared_keys]
    if invalid_keys:
        raise ValueError(
            f"{invalid_keys} not among the shared warehouse keys {shared_keys}"
        )
    orphan_dfs = (
        orphan_keys(main_df, check_df, key).select(
            F.lit(key).alias("key_column"),
            to_column(key).cast("string").alias("key_value"),
            "n",
        )
        for key in dict.fromkeys(keys or shared_keys)
    )
    return reduce(DataFrame.union, orphan_dfs)


def compute_key_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise the integrity audit for every ordered pair of tables and each key they share.

    Each key column is read and shuffled once, regardless of how many pairs use it.
    """
    pairs_by_key: dict[str, list[tuple[str, str]]] = {}
    for main_table, check_table in permutations(tables, 2):
        for key in get_shared_keys(tables[main_table], tables[check_table]):
            pairs_by_key.setdefault(key, []).append((main_table, check_table))
    if not pairs_by_key:
        raise ValueError(
            f"No two tables share a column named {KEY_PREFIX}...{KEY_SUFFIX}"
        )
    summaries = (
        _compute_coverage_for_key(key, pairs, tables)
        for key, pairs in pairs_by_key.items()
    )
    return reduce(DataFrame.union, summaries)


def find_missing_ranges(df: DataFrame, key: str) -> DataFrame:
    """Find the ranges of missing values between the minimum and maximum of a sequential key.

    To avoid a global sort, gaps are found within blocks of 65,536 numbers, then between blocks
    within each group of 65,536 blocks, and so on until all 64 bits are covered.
    """
    number = to_column(key).cast("long")
    spans = df.filter(number.isNotNull()).select(
        number.alias("low"), number.alias("high")
    )
    adjacent_bounds = []
    for bits in (16, 32, 48, 64):
        block_key = [F.shiftright("low", bits)] if bits < 64 else []
        blocks = spans.groupBy(*block_key).agg(
            *(
                F.sort_array(F.collect_set(bound)).alias(bound)
                for bound in spans.columns
            )
        )
        next_low = F.slice("low", 2, F.size("low")).alias("next_low")
        adjacent_bounds.append(blocks.select(F.inline(F.arrays_zip("high", next_low))))
        spans = blocks.select(
            F.array_min("low").alias("low"), F.array_max("high").alias("high")
        )
    high = F.col("high")
    gap_end = F.col("next_low") - 1
    return (
        reduce(DataFrame.union, adjacent_bounds)
        .filter(gap_end > high)
        .select((high + 1).alias("first_missing"), gap_end.alias("last_missing"))
    )


def _compute_coverage_for_key(
    key: str, pairs: Sequence[tuple[str, str]], tables: Mapping[str, DataFrame]
) -> DataFrame:
    names = list(dict.fromkeys(main_table for main_table, _ in pairs))
    key_value = to_comparable_key(key, *(tables[name] for name in names)).alias("value")
    tagged_dfs = (
        tables[name].select(key_value, F.lit(i).alias("origin"))
        for i, name in enumerate(names)
    )
    counts = (
        F.count_if(F.col("origin") == i).alias(f"rows_{i}") for i in range(len(names))
    )
    counts_per_value = reduce(DataFrame.union, tagged_dfs).groupBy("value").agg(*counts)

    def build_summary(main_table: str, check_table: str) -> Column:
        main_rows, check_rows = (
            F.col(f"rows_{names.index(name)}") for name in (main_table, check_table)
        )
        is_null = F.col("value").isNull()
        is_main_key = ~is_null & (main_rows > 0)
        is_orphan = is_main_key & (check_rows == 0)
        return F.struct(
            F.lit(main_table).alias("main_table"),
            F.lit(check_table).alias("check_table"),
            F.lit(key).alias("key_column"),
            F.count_if(is_main_key).alias("main_keys"),
            F.count_if(is_orphan).alias("orphan_keys"),
            F.zeroifnull(F.sum(F.when(is_orphan, main_rows))).alias("orphan_rows"),
            F.zeroifnull(F.sum(F.when(is_null, main_rows))).alias("null_rows"),
        )

    summaries = counts_per_value.agg(
        F.array(*(build_summary(*pair) for pair in pairs)).alias("pairs")
    )
    return summaries.select(F.inline("pairs"))
