"""Small DataFrames built from job parameters, such as run dates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], ddl: str
) -> DataFrame:
    """Return ``rows`` as a local relation in the query plan, which needs no Python worker to read."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def build_calendar(spark: SparkSession, run_dates: Iterable[date]) -> DataFrame:
    """Return a DataFrame with one ``run_date`` row per distinct date."""
    return create_literal_df(
        spark, [(day,) for day in sorted(set(run_dates))], "run_date date"
    )
