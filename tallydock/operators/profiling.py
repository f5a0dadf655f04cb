"""Exact data profiling to identify columns that need auditing and candidate keys."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallydock.functions.columns import to_column, columns
from tallydock.parallel import together
from tallydock.session import get_shuffle_partitions
from tallydock.skew import join_skew_metadata, hot_keys
from tallydock.sources.folders import materialize
from tallydock.sources.literals import create_literal_df

# Generic key tokens, ignored when comparing column names because they do not identify an entity.
_KEY_NAME_TOKENS = ["dw", "id", "key"]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, distinct and duplicated value counts and the top frequency for each column.

    Each column is aggregated separately, so a columnar source is still read once in total and
    every shuffle carries a single column in its native type.
    """
    return reduce(DataFrame.union, (_profile_column(df, name) for name in df.columns))


def evaluate_candidate_keys(df: DataFrame, max_columns: int = 3) -> DataFrame:
    """Measure the uniqueness of each set of up to ``max_columns`` columns over the distinct rows.

    ``duplicate_values`` counts the value combinations that occur in more than one row, and
    ``surplus_rows`` the rows beyond one per combination. Both are 0 for a unique key.

    Each candidate's leading column is the one with the highest cardinality. Candidates with the
    same leading column share a shuffle, so rows are shuffled once per column, not per candidate.
    """
    spark = df.sparkSession
    distinct_df = materialize(df.distinct(), "different-rows")
    row_count, *cardinalities = distinct_df.agg(
        F.count("*"),
        *(F.approx_count_distinct(column, 0.2) for column in columns(df.columns)),
    ).first()
    names = [name for _, name in sorted(zip(cardinalities, df.columns), reverse=True)]
    candidates = [
        key for size in range(max_columns) for key in combinations(names, size + 1)
    ]
    hot_key_dfs = together(
        spark, *(partial(hot_keys, distinct_df, [name], row_count) for name in names)
    )
    duplicate_dfs = [
        _count_duplicate_combinations(subset_df, candidates)
        for i in range(len(names))
        for subset_df in _partition_by_leading_column(
            distinct_df.select(*columns(names[i:])), hot_key_dfs[i]
        )
    ]
    # A group of size 1 affects no count and keeps candidates without duplicates in the output.
    seed_df = create_literal_df(
        spark, [(i, 1) for i in range(len(candidates))], "_set int, _rows bigint"
    )
    label = F.get(F.lit([",".join(sorted(key)) for key in candidates]), "_set")
    group_size = F.col("_rows")
    return (
        reduce(DataFrame.union, duplicate_dfs, seed_df)
        .groupBy("_set")
        .agg(
            F.count_if(group_size > 1).alias("duplicate_values"),
            F.sum(group_size - 1).alias("surplus_rows"),
        )
        .select(label.alias("key_columns"), "duplicate_values", "surplus_rows")
    )


def find_foreign_key_candidates(
    tables: Mapping[str, DataFrame],
    min_containment: float = 0.9,
    min_uniqueness: float = 0.9,
) -> DataFrame:
    """Find likely foreign key relationships between integer columns, regardless of their names.

    At least ``min_containment`` of the child's distinct values must occur in the parent, and the
    parent's ratio of distinct values to non-null rows must be at least ``min_uniqueness``.
    Containment alone is weak evidence, since a long range of sequential IDs contains a shorter one.

    ``score``, from 0 to 1, therefore penalizes a dense parent unless the child's values span its
    range, as real references do. A token shared by the column names contributes a quarter of the
    score. ``rank`` orders each child's parents by score.

    One shuffle finds the set of columns containing each value; only those sets expand into pairs.
    """
    integer_columns = [
        (table, field.name)
        for table, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, IntegralType)
    ]
    if not integer_columns:
        raise ValueError("The tables have no integer columns")
    child = F.col("child")
    parent = F.col("parent")
    shared_values = F.col("shared_values")
    child_values = F.col("child_values")
    parent_values = F.col("parent_values")

    def get_column_metric(metric: Column, side: Column) -> Column:
        return F.max(F.when(child == parent, metric)).over(Window.partitionBy(side))

    labels = {
        f"{side}_{part}": F.get(F.lit(list(names)), side)
        for side in ("child", "parent")
        for part, names in zip(("table", "column"), zip(*integer_columns))
    }
    metrics = {
        "shared_values": F.sum("values"),
        "rows": F.sum(F.get("rows", parent)),
        "mean": F.sum("total") / F.sum("values"),
        "width": F.max("highest") - F.min("lowest") + 1,
    }
    parent_metrics = {
        f"parent_{name}": get_column_metric(F.col(name), parent)
        for name in ("rows", "mean", "width")
    }
    rank_window = Window.partitionBy(child).orderBy(
        F.desc("score"), "parent_table", "parent_column"
    )
    return (
        _count_values_by_column_set(
            [tables[table].select(to_column(name)) for table, name in integer_columns]
        )
        .withColumn("child", F.explode("places"))
        .withColumn("parent", F.explode("places"))
        .groupBy(child, parent)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("child_values", get_column_metric(shared_values, child))
        .withColumns(
            {
                "parent_values": get_column_metric(shared_values, parent),
                **parent_metrics,
                **labels,
            }
        )
        .filter(child != parent)
        .filter(shared_values / child_values >= min_containment)
        .filter(parent_values / F.col("parent_rows") >= min_uniqueness)
        .withColumn("score", _foreign_key_score())
        .withColumn("rank", F.row_number().over(rank_window))
        .select(*labels, child_values, parent_values, shared_values, "score", "rank")
    )


def _foreign_key_score() -> Column:
    def tokenize(name: str) -> Column:
        return F.array_except(F.split(F.lower(name), "_"), F.lit(_KEY_NAME_TOKENS))

    parent_range = F.col("parent_width").cast("double")
    mean_offset = (
        2 * F.abs(F.col("mean") - F.col("parent_mean")).cast("double") / parent_range
    )
    coverage = F.greatest(
        F.least(F.col("width") / parent_range, 1 - mean_offset), F.lit(0.0)
    )
    distribution_score = 1 - F.col("parent_values") / parent_range * (1 - coverage)
    name_match = F.arrays_overlap(
        tokenize("child_column"), tokenize("parent_column")
    ).cast("int")
    containment = F.col("shared_values") / F.col("child_values")
    return F.round(containment * (0.75 * distribution_score + 0.25 * name_match), 3)


def _partition_by_leading_column(
    df: DataFrame, hot_keys_df: DataFrame | None
) -> Iterator[DataFrame]:
    """Repartition by the first column, dropping rows whose value in that column is unique.

    Rows matching ``hot_keys_df`` are yielded separately, without repartitioning, to be counted by
    a regular aggregation.
    """
    leading_column = to_column(df.columns[0])
    if hot_keys_df is not None:
        flagged_df = join_skew_metadata(df, hot_keys_df, df.columns[:1])
        yield flagged_df.filter(F.col("_ways").isNotNull()).drop("_ways")
        df = flagged_df.filter(F.col("_ways").isNull()).drop("_ways")
    # Each row is about to be exploded once per candidate key, so partitions must not be coalesced.
    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), leading_column
    )
    group_size = F.count("*").over(Window.partitionBy(leading_column))
    yield partitioned_df.withColumn("_peers", group_size).filter(
        F.col("_peers") > 1
    ).drop("_peers")


def _count_duplicate_combinations(
    df: DataFrame, candidates: Sequence[Sequence[str]]
) -> DataFrame:
    """Return ``_set, _rows`` per duplicated value of candidates starting with the first column."""
    leading_column, *other_columns = df.columns
    candidate_ids = [i for i, key in enumerate(candidates) if key[0] == leading_column]
    masked_columns = (
        F.when(
            F.col("_set").isin([i for i in candidate_ids if name in candidates[i]]),
            to_column(name),
        )
        for name in other_columns
    )
    return (
        df.withColumn("_set", F.explode(F.lit(candidate_ids)))
        .groupBy("_set", to_column(leading_column), *masked_columns)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
        .select("_set", "_rows")
    )


def _count_values_by_column_set(column_dfs: Sequence[DataFrame]) -> DataFrame:
    """Count distinct ``values`` and ``rows`` by the exact column set (``places``) they occur in."""
    indices = range(len(column_dfs))
    indexed_dfs = (
        column_dfs[i].toDF("value").withColumn("place", F.lit(i)) for i in indices
    )
    row_counts = [F.col(f"rows_{i}") for i in indices]
    decimal_value = F.col("value").cast("decimal(22, 0)")
    column_set = F.array_compact(
        F.array(*(F.when(row_counts[i] > 0, i) for i in indices))
    )
    return (
        reduce(DataFrame.union, indexed_dfs)
        .dropna()
        .groupBy("value")
        .agg(*(F.count_if(F.col("place") == i).alias(f"rows_{i}") for i in indices))
        .groupBy(column_set.alias("places"))
        .agg(
            F.count("*").alias("values"),
            F.array(*map(F.sum, row_counts)).alias("rows"),
            F.sum(decimal_value).alias("total"),
            F.min(decimal_value).alias("lowest"),
            F.max(decimal_value).alias("highest"),
        )
    )


def _profile_column(df: DataFrame, name: str) -> DataFrame:
    row_count = F.col("rows")
    is_not_null = F.col("value").isNotNull()

    def sum_or_zero(column: Column) -> Column:
        return F.zeroifnull(F.sum(column))

    return (
        df.groupBy(to_column(name).alias("value"))
        .agg(F.count("*").alias("rows"))
        .agg(
            F.lit(name).alias("column_name"),
            sum_or_zero(row_count).alias("n_rows"),
            sum_or_zero(F.when(~is_not_null, row_count)).alias("n_null"),
            F.count_if(is_not_null).alias("n_distinct"),
            F.count_if(is_not_null & (row_count > 1)).alias("n_duplicated"),
            F.zeroifnull(F.max(F.when(is_not_null, row_count))).alias("top_rows"),
        )
    )
