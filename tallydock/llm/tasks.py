"""Helpers for running NumPy code in Spark tasks on slices of bounded size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock.functions.columns import to_column
from tallydock.llm.workers import working_on
from tallydock.sources.folders import create_scratch_folder, write_bytes

# Sized so that the arrays built from one text slice fit in the CPU cache.
SLICE_BYTES = 1 << 20

# One array per output column, in schema order.
Columns = Iterable[np.ndarray | pa.Array | list]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on every executor, including those added later."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    # If the library was imported from an archive, it has already been distributed.
    if package.is_dir():
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        zip_path = (
            f"{create_scratch_folder(spark, 'library')}/{package.name}-modules.zip"
        )
        write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns matching ``ddl``."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)
    step_id = temp_column_name()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with working_on(step_id):
            for arrays in func(batch for batch in batches if batch.num_rows):
                yield _to_record_batch(arrays, arrow_schema)

    return df.mapInArrow(run, schema)


def with_text_fields(
    docs: DataFrame,
    func: Callable[..., Columns],
    ddl: str,
    *extra_columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``ddl`` by applying ``func`` to slices of ``text`` and ``extra_columns``.

    Columns with the same names are replaced. All others stay in the JVM, and nothing is shuffled.
    """
    ship_library(docs.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)
    step_id = temp_column_name()

    def run(*inputs: pa.Array) -> pa.Array:
        with working_on(step_id):
            results = [
                _to_record_batch(
                    func(*(values[start:end] for values in inputs)), arrow_schema
                )
                for start, end in split_by_weight(_byte_lengths(inputs[0]), slice_bytes)
            ]
        return pa.concat_batches(results).to_struct_array()

    # The optimizer would evaluate a deterministic UDF twice: in a filter and in the projection.
    udf = F.arrow_udf(run, schema).asNondeterministic()
    result_column = temp_column_name()
    result_df = docs.withColumn(
        result_column, udf(F.col("text").cast("string"), *extra_columns)
    )
    return (
        result_df.drop(*schema.names)
        .select("*", f"{result_column}.*")
        .drop(result_column)
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect."""
    return docs.select(
        to_column("doc_id").cast("long"), to_column("text").cast("string")
    ).toDF("doc_id", "text")


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        for start, end in split_by_weight(_byte_lengths(batch["text"]), slice_bytes):
            yield batch[start:end]


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose weight, excluding the last item, is below ``limit``."""
    chunk_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(weights)]
    )


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def _to_record_batch(arrays: Columns, schema: pa.Schema) -> pa.RecordBatch:
    typed_arrays = [
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(arrays, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_arrays, schema=schema)
