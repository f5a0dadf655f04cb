"""Declarative data sources, defined by kind, location and schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallydock.sources import jdbc
from tallydock.sources.csv_files import read_csv
from tallydock.sources.schemas import Schema, conform_to_schema


@dataclass(frozen=True)
class Source:
    """A data source with a declared schema.

    ``location`` is a SELECT statement, a headerless CSV or Parquet path, or a catalog table name.
    Queries run on ``database``, partitioned by ``split_column``. Without a database they run in
    Spark SQL against the catalog and ``copies``, which maps table names to Parquet paths.
    """

    kind: Literal["query", "csv", "parquet", "table"]
    location: str
    schema: Schema
    database: jdbc.Database | None = None
    split_column: str | None = None
    copies: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source and return exactly the declared fields.

        A missing field raises immediately. A value that cannot be cast to its declared type, or a
        null in a required field, fails the job at execution time.
        """
        return conform_to_schema(self._open(spark), self.schema)

    def _open(self, spark: SparkSession) -> DataFrame:
        match self.kind:
            case "query" if self.database:
                return jdbc.read_query(
                    spark, self.database, self.location, self.split_column
                )
            case "query":
                tables = {
                    name: spark.read.parquet(path) for name, path in self.copies.items()
                }
                return jdbc.query_table_copies(spark, self.location, tables)
            case "csv":
                return read_csv(spark, self.location, self.schema)
            case "parquet":
                return spark.read.parquet(self.location)
            case "table":
                return spark.table(self.location)
        raise ValueError(f"Unknown kind of source: {self.kind!r}")
