"""Predict trip durations, to impute missing or invalid values.

Log duration is modelled as a global mean plus a ride-type effect plus a start-station effect.
Effects are shrunk towards zero, and are zero for unseen levels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.columns import columns, sort_key
from tallydock.functions.dates import is_weekend, utc_date
from tallydock.skew import Lookup
from tallydock.sources.folders import materialize

# Shrinkage strength: the number of zero-effect pseudo-observations added to each level.
_PRIOR_ROWS = 2.0

# Fallback prediction when there is no training data.
_DEFAULT_DURATION_SECONDS = 600


@dataclass(frozen=True)
class DurationModel:
    """An additive model of log duration: a global mean and a table of effects for each factor."""

    mean: float
    effects: Sequence[Lookup] = ()

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit the model on trips with a positive duration, scanning the input once."""
        row_count = F.col("rows")
        log_sum = F.col("log_sum")
        group_stats = materialize(
            trips.filter(F.col("duration_sec") > 0)
            .withColumns(_factors())
            .groupBy(*_factors())
            .agg(
                F.count("*").alias("rows"),
                F.sum(F.log("duration_sec")).alias("log_sum"),
            ),
            "duration-cells",
        )
        mean = group_stats.agg(F.sum(log_sum) / F.sum(row_count)).first()[0]
        model = cls(math.log(_DEFAULT_DURATION_SECONDS) if mean is None else mean)
        for factor in _factors():
            residual_sum = F.sum(log_sum - row_count * F.col("_log_seconds"))
            effect = (residual_sum / (F.sum(row_count) + _PRIOR_ROWS)).alias("_effect")
            effects = model._with_log_seconds(group_stats).groupBy(factor).agg(effect)
            model = cls(model.mean, [*model.effects, Lookup.of(effects, [factor])])
        return model

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_sec``, computed without using the trip's duration or end time."""
        scored = self._with_log_seconds(trips.withColumns(_factors()))
        return scored.select(
            *columns(trips.columns), F.exp("_log_seconds").alias("predicted_sec")
        )

    def _with_log_seconds(self, df: DataFrame) -> DataFrame:
        scored = df.withColumn("_log_seconds", F.lit(self.mean))
        adjusted = F.col("_log_seconds") + F.zeroifnull("_effect")
        for effect_lookup in self.effects:
            joined = effect_lookup.attach(scored, keyed_like=df)
            scored = joined.withColumn("_log_seconds", adjusted).drop("_effect")
        return scored


def _factors() -> dict[str, Column]:
    """Return each factor as a struct, so that null is treated as its own level."""
    weekend = is_weekend(utc_date(F.col("start_date")))
    is_round_trip = F.col("start_station_id") == F.col("end_station_id")
    return {
        "_ride": sort_key(["rider_type", weekend, is_round_trip]),
        "_station": sort_key(["start_station_id"]),
    }
