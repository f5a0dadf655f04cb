"""Parquet catalog tables whose writes can be retried after a failure.

Each table supports one writer at a time. Multi-step writes track their progress in auxiliary
tables named ``<table>__next_*``, ``<table>__previous`` and ``<table>__pending``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any, Literal
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydock.functions.columns import to_column, columns, quote
from tallydock.skew import salted_rebalance
from tallydock.sources.folders import folder_exists, create_scratch_folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OVERWRITE_OPTION = "partitionOverwriteMode"
_OVERWRITE_SETTING = "spark.sql.sources.partitionOverwriteMode"
_CATALOG_SETTING = "spark.sql.catalogImplementation"
_COVERED_PARTITIONS = "tallydock.coveredPartitions"

# Writing up to this many files per task is cheaper than a shuffle.
_SMALL_PARTITION_COUNT = 4


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist. Its tables are stored under ``location``."""
    location_clause = f" LOCATION {_to_sql_literal(location)}" if location else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(name)}{location_clause}"
    )


def create_scratch_namespace(spark: SparkSession, prefix: str) -> str:
    """Create an empty namespace in scratch space and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    create_namespace(spark, name, create_scratch_folder(spark, prefix))
    return name


@dataclass(frozen=True)
class Table:
    """A catalog table named ``namespace.table``. The first write creates it and its namespace.

    Methods that take or return partition values refer to the first column of ``partition_by``.
    Values are returned as strings, with ``None`` for the null partition.

    Rows are rebalanced before a partitioned write, so that a small partition becomes one file and
    a large one is split across tasks. :meth:`unshuffled` and :meth:`salted` change this strategy.
    """

    spark: SparkSession
    name: str
    partition_by: tuple[str, ...] = ()
    shuffle: Literal["adaptive", "salted", "none"] = "adaptive"

    def unshuffled(self) -> Table:
        """Return a handle that skips the pre-write shuffle, for when tasks write few partitions."""
        return replace(self, shuffle="none")

    def salted(self) -> Table:
        """Return a handle that salts writes, for possibly skewed data that is cheap to sample."""
        return replace(self, shuffle="salted")

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self._sql_name)

    def read(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self._sql_name)
        return self.spark.table(self._sql_name)

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions, pruning the rest."""
        return self.in_partitions(self.read(), values)

    def in_partitions(self, df: DataFrame, values: Iterable[object]) -> DataFrame:
        """Filter ``df`` to the rows in the given partitions."""
        return df.filter(self._within(df, _to_strings(values)))

    def partitions(self) -> set[str | None]:
        """Return the partition values registered in the catalog."""
        if not self.exists():
            return set()
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self._sql_name}").collect()
        values = {
            unquote(row[0].split("/")[0].partition("=")[2]) for row in partition_rows
        }
        return {None if value == _NULL_PARTITION else value for value in values}

    def partitions_of(self, df: DataFrame) -> set[str | None]:
        """Return the distinct partition values in ``df``."""
        partition_column = to_column(self.partition_by[0])
        values_df = (
            df.select(partition_column)
            .distinct()
            .select(partition_column.cast("string"))
        )
        return {row[0] for row in values_df.collect()}

    def properties(self) -> dict[str, str]:
        """Return the table properties, or an empty dict if the table does not exist."""
        if not self.exists():
            return {}
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._sql_name}").collect())

    def location(self) -> str:
        """Return the table's storage location."""
        return self._describe()["location"]

    def prepare(
        self, schema: StructType, properties: Mapping[str, str] | None = None
    ) -> None:
        """Recover from any interrupted write, then create the table if it does not exist."""
        self.recover()
        if not self.exists():
            self._create(schema, properties or {})

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name. No rows are merged or deleted."""
        self.prepare(df.schema)
        self._insert(df, overwrite=False)

    def replace(
        self, df: DataFrame, properties: Mapping[str, str] | None = None
    ) -> None:
        """Replace the table's data, schema and properties; ``df`` may read from the table itself.

        Data is written to a staging table that is then renamed, so a failed job leaves the old
        table intact. A staging table orphaned by a killed process is not cleaned up, since only
        its name would identify it as one.
        """
        self.recover()
        # A unique name keeps straggler tasks from an earlier job out of the staging folder.
        staging_table = self._sibling(f"next_{uuid.uuid4().hex[:8]}")
        backup_table = self._sibling("previous")
        staging_table._create(df.schema, properties or {})
        try:
            self._require_room_for(staging_table)
            staging_table._insert(df, overwrite=False)
            if self.exists():
                self._rename(backup_table)
            staging_table._rename(self)
        except Exception:
            staging_table._drop()
            raise
        backup_table._drop()

    def replace_partitions(
        self, df: DataFrame, values: Iterable[object] | None = None
    ) -> None:
        """Overwrite partitions on job commit, without reading or modifying the others.

        By default, the partitions present in ``df`` are overwritten. If ``values`` is given,
        exactly those are: rows outside them are ignored, and any that get no rows are dropped.
        """
        self.prepare(df.schema)
        if values is None:
            self._overwrite(df, set())
        else:
            target_partitions = _to_strings(values)
            self._overwrite(
                df.filter(self._within(df, target_partitions)), target_partitions
            )

    def rewrite_partitions(
        self,
        df: DataFrame,
        values: Iterable[object],
        may_empty: bool = True,
        repartition: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite the partitions in ``values`` with a ``df`` derived from their current data.

        The overwrite destroys its own input, so the rows are staged first and :meth:`recover` can
        finish an interrupted write. If every partition is known to keep at least one row, pass
        ``may_empty=False`` to skip the empty-partition check. ``repartition`` distributes the rows
        across the write tasks, replacing the default shuffle.
        """
        self.prepare(df.schema)
        self._require_partition_overwrite()
        target_partitions = _to_strings(values)
        writer = (
            self.unshuffled()
            if repartition or len(target_partitions) <= _SMALL_PARTITION_COUNT
            else self
        )
        if target_partitions & self.partitions():
            drop_if_empty = list(target_partitions) if may_empty else []
            self._pending.replace(df, {_COVERED_PARTITIONS: json.dumps(drop_if_empty)})
            writer._apply_pending(repartition)
        else:
            writer._overwrite(repartition(df) if repartition else df, set())

    def recover(self) -> None:
        """Roll back a partial :meth:`replace` and complete a partial :meth:`rewrite_partitions`."""
        backup_table = self._sibling("previous")
        if backup_table.exists():
            if self.exists():
                backup_table._drop()
            else:
                backup_table._rename(self)
        if self.partition_by and self._pending.exists():
            self._apply_pending()

    def drop_partitions(self, values: Iterable[object]) -> None:
        """Drop the given partitions if they exist."""
        key = quote(self.partition_by[0])
        existing = _to_strings(values) & self.partitions()
        if existing:
            specs = ", ".join(
                f"PARTITION ({key} = {_to_sql_literal(value)})" for value in existing
            )
            self.spark.sql(f"ALTER TABLE {self._sql_name} DROP IF EXISTS {specs}")

    @property
    def _sql_name(self) -> str:
        return _quote_identifier(self.name)

    @property
    def _pending(self) -> Table:
        return Table(self.spark, f"{self.name}__pending")

    def _sibling(self, suffix: str) -> Table:
        return replace(self, name=f"{self.name}__{suffix}")

    def _within(self, df: DataFrame, values: set[str | None]) -> Column:
        name = self.partition_by[0]
        data_type = df.schema[name].dataType
        predicate = to_column(name).isin(
            [F.lit(value).cast(data_type) for value in sorted(values - {None})]
        )
        return predicate | to_column(name).isNull() if None in values else predicate

    def _create(self, schema: StructType, properties: Mapping[str, str]) -> None:
        namespace = self.name.rpartition(".")[0]
        if namespace:
            create_namespace(self.spark, namespace)
        statement = f"CREATE TABLE {self._sql_name} ({schema.toNullable().toDDL()}) USING parquet"
        if self.partition_by:
            statement += f" OPTIONS ({_OVERWRITE_OPTION} = 'dynamic')"
            statement += f" PARTITIONED BY ({', '.join(map(quote, self.partition_by))})"
        if properties:
            pairs = (
                f"{_to_sql_literal(key)} = {_to_sql_literal(value)}"
                for key, value in properties.items()
            )
            statement += f" TBLPROPERTIES ({', '.join(pairs)})"
        self.spark.sql(statement)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        table_columns = self.spark.table(self._sql_name).columns
        if sorted(table_columns) != sorted(df.columns):
            raise ValueError(
                f"{self.name} has the columns {table_columns}, not {df.columns}"
            )
        output_df = df.select(*columns(table_columns))
        if self.partition_by and self.shuffle == "salted":
            output_df = salted_rebalance(output_df, self.partition_by)
        elif self.partition_by and self.shuffle == "adaptive":
            output_df = output_df.hint("rebalance", *columns(self.partition_by))
        output_df.write.insertInto(self._sql_name, overwrite=overwrite)

    def _overwrite(self, df: DataFrame, drop_if_empty: set[str | None]) -> None:
        self._require_partition_overwrite()
        existing = drop_if_empty & self.partitions() if drop_if_empty else set()
        files_before = self._first_files(existing)
        self._insert(df, overwrite=True)
        # Every write generates new file names, so a partition with unchanged files got no rows.
        files_after = self._first_files(existing)
        if stale := [
            value
            for value in existing
            if files_before.get(value) == files_after.get(value)
        ]:
            self.drop_partitions(stale)

    def _first_files(self, values: set[str | None]) -> dict[str | None, str]:
        """Return the minimum file name in each given partition, without reading data columns."""
        if not values:
            return {}
        by_partition = self.read_partitions(values).groupBy(
            to_column(self.partition_by[0])
        )
        files_df = by_partition.agg(F.min("_metadata.file_name").alias("_file"))
        return dict(files_df.select(files_df[0].cast("string"), files_df[1]).collect())

    def _describe(self) -> dict[str, Any]:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self._sql_name} AS JSON").first()[0]
        )

    def _require_room_for(self, staging_table: Table) -> None:
        """Raise if the staging table would be renamed onto files the catalog does not manage."""
        if self.exists():
            if self._describe()["type"] != "MANAGED":
                raise ValueError(
                    f"{self.name} is not a managed table, so it cannot be replaced"
                )
            return
        folder = staging_table.location().rpartition("__next_")[0]
        if folder_exists(self.spark, folder):
            raise FileExistsError(
                f"{folder} exists, but the catalog has no table {self.name}"
            )

    def _require_partition_overwrite(self) -> None:
        """Validate partitioning and dynamic overwrite mode, so other partitions are not deleted."""
        metadata = self._describe()
        actual = tuple(metadata.get("partition_columns", ()))
        if not actual or actual != self.partition_by:
            raise ValueError(
                f"{self.name} is partitioned by {actual}, not {self.partition_by}"
            )
        mode = metadata.get("storage_properties", {}).get(_OVERWRITE_OPTION)
        if (mode or self.spark.conf.get(_OVERWRITE_SETTING)).lower() != "dynamic":
            raise ValueError(
                f"Set {_OVERWRITE_SETTING} to dynamic to replace parts of {self.name}"
            )

    def _apply_pending(
        self, repartition: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        drop_if_empty = json.loads(self._pending.properties()[_COVERED_PARTITIONS])
        staged_df = self._pending.read()
        self._overwrite(
            repartition(staged_df) if repartition else staged_df, set(drop_if_empty)
        )
        self._pending._drop()

    def _rename(self, target: Table) -> None:
        self.spark.sql(f"ALTER TABLE {self._sql_name} RENAME TO {target._sql_name}")
        if self.partition_by and self.spark.conf.get(_CATALOG_SETTING) == "in-memory":
            # The in-memory catalog can leave partitions pointing at the old location. They would
            # read as empty, and dropping them would delete the files of the next table stored there.
            self.spark.sql(f"REPAIR TABLE {target._sql_name} SYNC PARTITIONS")

    def _drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._sql_name}")


def _quote_identifier(name: str) -> str:
    return ".".join(quote(part) for part in name.split("."))


def _to_sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _to_strings(values: Iterable[object]) -> set[str | None]:
    return {None if value is None else str(value) for value in values}
