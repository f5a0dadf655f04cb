"""Tables partitioned by the date of a timestamp column, so reads can prune by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.functions.columns import columns
from tallydock.functions.dates import column_to_date
from tallydock.sources.schemas import Schema, conform_to_schema
from tallydock.sources.tables import Table

PARTITION_DATE = "partition_date"


def day_table(spark: SparkSession, name: str) -> Table:
    """Return the named table, partitioned by ``partition_date``."""
    return Table(spark, name, (PARTITION_DATE,))


def with_partition_date(df: DataFrame, time_column: str) -> DataFrame:
    """Add ``partition_date``, the date of ``time_column``. Null timestamps give a null date."""
    return df.withColumn(PARTITION_DATE, column_to_date(df, time_column))


def create_partitioned(
    df: DataFrame, table: Table, schema: Schema, time_column: str
) -> None:
    """Create or replace ``table`` with ``df`` conformed to ``schema`` and partitioned by date."""
    table.salted().replace(
        with_partition_date(conform_to_schema(df, schema), time_column)
    )


def insert_partitioned(df: DataFrame, table: Table, time_column: str) -> None:
    """Append ``df`` to an existing date-partitioned table, selecting only the table's columns."""
    table.recover()
    aligned_df = with_partition_date(df, time_column).select(
        *columns(table.read().columns)
    )
    table.salted().append(aligned_df)
