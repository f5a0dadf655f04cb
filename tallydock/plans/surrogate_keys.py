"""Assign sequential surrogate keys that are stable across loads, and apply them to fact tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.columns import to_column
from tallydock.operators.duplicates import find_duplicate_keys
from tallydock.operators.integrity import orphan_keys
from tallydock.operators.ordered import KeyOrder, running_sum
from tallydock.skew import Lookup
from tallydock.sources.folders import materialize
from tallydock.sources.literals import create_literal_df
from tallydock.sources.tables import Table


@dataclass(frozen=True)
class SurrogateKeys:
    """A table mapping each ``natural`` string id to its surrogate ``key`` and its ``first_load``.

    The null id maps to key 0 from load 0, so that every fact row has a key.
    """

    table: Table
    natural: str
    key: str

    def extend(self, ids: DataFrame, load_id: int) -> None:
        """Assign the next keys to new values in the single-column ``ids``. A replay is a no-op."""
        self.table.recover()
        if not self.table.exists():
            seed_row = create_literal_df(
                self.table.spark, [(None, 0, 0)], "a string, b bigint, c int"
            )
            self.table.replace(seed_row.toDF(self.natural, self.key, "first_load"))
        stored = self.table.read()
        new_ids = (
            ids.toDF(self.natural)
            .dropna()
            .distinct()
            .join(stored, self.natural, "left_anti")
        )
        new_ids = materialize(
            new_ids.withColumn("first_load", F.lit(load_id)), "new-ids"
        )
        if new_ids.isEmpty():
            return
        # All new ids fall in one group, so number them in slices to avoid a single-task bottleneck.
        order = KeyOrder.fit(new_ids, ["first_load"], [self.natural])
        numbered = order.scan(new_ids, **{self.key: running_sum(F.lit(1))})
        max_key = stored.agg(F.max(to_column(self.key))).first()[0]
        new_mappings = numbered.withColumn(self.key, to_column(self.key) + max_key)
        self.table.replace(stored.unionByName(new_mappings))

    def substitute(self, df: DataFrame, id_col: str) -> DataFrame:
        """Replace ``id_col`` with the surrogate key. Ids that were never loaded map to null."""
        mapping = self.table.read().select(
            to_column(self.natural).alias(id_col), to_column(self.key)
        )
        key = F.when(to_column(id_col).isNull(), 0).otherwise(to_column(self.key))
        return (
            Lookup.of(mapping, [id_col])
            .attach(df)
            .withColumn(self.key, key)
            .drop(id_col)
        )

    def verify(self, fact: DataFrame) -> None:
        """Raise unless ids and keys are unique and every row of ``fact`` references a known key."""
        stored = self.table.read()
        checks = {
            "repeats a key": find_duplicate_keys(stored, [self.key]),
            "repeats an id": find_duplicate_keys(stored, [self.natural]),
            "lacks a key of the fact": orphan_keys(
                fact.fillna({self.key: -1}), stored, self.key
            ),
        }
        for message, violations in checks.items():
            if not violations.isEmpty():
                raise RuntimeError(f"{self.table.name} {message}")
