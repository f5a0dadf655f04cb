"""Kneser-Ney character models stored as DataFrames, for n-gram sets too large for one process.

Uses the same arithmetic, operation order and precision as
:class:`~tallydock.llm.kneser_ney.CharacterModel`, so both produce identical probabilities.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.kneser_ney import DISCOUNT_RANGE, ORDER, SYMBOL_BITS


@dataclass(frozen=True)
class ModelTables:
    """Parameters of ``count`` zero-indexed models, one table per n-gram order, lowest first."""

    count: int
    levels: list[DataFrame]

    @classmethod
    def estimate(
        cls, counts: DataFrame, count: int, store: Callable[[DataFrame], DataFrame]
    ) -> ModelTables:
        """Estimate the models from n-gram counts with columns ``model, gram, n``.

        ``store`` persists each table and determines its lifetime.
        """
        levels = []
        for length in range(ORDER, 0, -1):
            levels.insert(0, store(_estimate_level(counts)))
            by_suffix = levels[0].groupBy(
                "model", _ngram_suffix(length - 1).alias("gram")
            )
            counts = by_suffix.agg(F.count("*").alias("n"))
        return cls(count, levels)

    def probabilities(self, ngrams: DataFrame, length: int = ORDER) -> DataFrame:
        """Compute each model's probability for the last symbol of each distinct n-gram.

        Returns ``gram`` and a ``probabilities`` array indexed by model. Each order is joined to
        the next lower one, which limits skew: rows per join key are bounded by the alphabet size.
        """
        if length == 1:
            uniform = F.array_repeat(F.lit(0.5**SYMBOL_BITS), self.count)
            ngrams = ngrams.withColumn("shorter", uniform)
        else:
            suffix = _ngram_suffix(length - 1)
            lower_order = self.probabilities(
                ngrams.select(suffix.alias("gram")).distinct(), length - 1
            )
            ngrams = ngrams.withColumn("ending", suffix)
            ngrams = ngrams.join(lower_order.toDF("ending", "shorter"), "ending")
        ngrams = ngrams.withColumn("context", _ngram_context())
        for join_key, value_col in (("context", "leftover"), ("gram", "share")):
            by_model = F.map_from_entries(
                F.collect_set(F.struct("model", value_col))
            ).alias(value_col)
            ngrams = ngrams.join(
                self.levels[length - 1].groupBy(join_key).agg(by_model),
                join_key,
                "left",
            )
        return ngrams.select(
            "gram",
            F.transform("shorter", _interpolate_probability).alias("probabilities"),
        )


def _estimate_level(counts: DataFrame) -> DataFrame:
    n1, n2 = (F.count_if(F.col("n") == frequency) + 1 for frequency in (1, 2))
    min_discount, max_discount = map(F.lit, DISCOUNT_RANGE)
    discount = F.least(F.greatest(n1 / (n1 + 2 * n2), min_discount), max_discount)
    discounts = counts.groupBy("model").agg(discount.alias("discount"))
    counts = counts.withColumn("context", _ngram_context())
    context_stats = counts.groupBy("model", "context").agg(
        F.sum("n").alias("total"), F.count("*").alias("followers")
    )
    joined = counts.join(context_stats, ["model", "context"]).join(
        F.broadcast(discounts), "model"
    )
    return joined.selectExpr(
        "model",
        "gram",
        "context",
        "float((n - discount) / total) AS share",
        "float(discount * followers / total) AS leftover",
    )


def _interpolate_probability(shorter: Column, model: Column) -> Column:
    backoff_weight, discounted_prob = (
        F.coalesce(F.try_element_at(col_name, model).cast("double"), F.lit(default))
        for col_name, default in (("leftover", 1.0), ("share", 0.0))
    )
    return shorter * backoff_weight + discounted_prob


def _ngram_suffix(length: int) -> Column:
    return F.col("gram").bitwiseAND((1 << SYMBOL_BITS * length) - 1)


def _ngram_context() -> Column:
    return F.shiftrightunsigned("gram", SYMBOL_BITS)
