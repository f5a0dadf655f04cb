"""Parallel JDBC reads from an operational database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tallydock.functions.columns import quote
from tallydock.sources.csv_files import export_csv


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options``, including credentials, go to Spark's JDBC source."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


def read_table(
    spark: SparkSession, database: Database, table: str, split_column: str | None = None
) -> DataFrame:
    """Read a table over JDBC. Filters and projections are pushed down to the database.

    ``split_column`` is a numeric, date or timestamp column used to range-partition the read. The
    outer ranges are unbounded and the first includes nulls, so every row is read exactly once.
    Names are interpolated as SQL in the database's dialect and must come from a trusted caller.
    """

    def read_jdbc(dbtable: str, **partitioning: object) -> DataFrame:
        options = {
            "fetchsize": "10000",
            **database.options,
            "url": database.url,
            **partitioning,
        }
        return spark.read.format("jdbc").options(**options, dbtable=dbtable).load()

    if split_column is None:
        return read_jdbc(table)
    bounds = read_jdbc(
        f"(SELECT MIN({split_column}) lo, MAX({split_column}) hi FROM {table}) bounds"
    )
    bound_type = (
        "long" if isinstance(bounds.schema[0].dataType, NumericType) else "string"
    )
    lower, upper = bounds.select(
        bounds[0].cast(bound_type), bounds[1].cast(bound_type)
    ).first()
    if lower is None:
        return read_jdbc(table)
    return read_jdbc(
        table,
        partitionColumn=split_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=database.connections,
    )


def read_query(
    spark: SparkSession, database: Database, query: str, split_column: str | None = None
) -> DataFrame:
    """Read the result of a SELECT, partitioned as in :func:`read_table`."""
    return read_table(spark, database, f"({query.strip().rstrip(';')}) q", split_column)


def query_table_copies(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SELECT in Spark SQL against copies of its ``tables`` when no database is available."""
    ctes = ", ".join(
        f"{quote(name)} AS (FROM {{table_{i}}})" for i, name in enumerate(tables)
    )
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    table_args = {f"table_{i}": df for i, df in enumerate(tables.values())}
    statement = f"WITH {ctes} SELECT * FROM ({escaped_query}\n)"
    return spark.sql(statement, **table_args) if tables else spark.sql(query)


def export_query(
    spark: SparkSession,
    database: Database,
    query: str,
    folder: str,
    split_column: str | None = None,
) -> None:
    """Export the result of a SELECT as headerless CSV, overwriting any previous export."""
    export_csv(read_query(spark, database, query, split_column), folder)
