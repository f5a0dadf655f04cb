"""Parse CSV lines and validate each against a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.columns import to_column, columns
from tallydock.functions.records import (
    cast_valid,
    unquote_field,
    split_record,
    split_valid_record,
    strict_cast,
)
from tallydock.sources.schemas import Schema, as_schema

LOADED = "loaded"


def validate_records(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse ``line_text`` into typed fields and a validation ``verdict``, in batch or streaming.

    The verdict is ``bad_shape`` for invalid quoting or a wrong number of fields, ``bad_<field>``
    for the first field that violates its type or nullability, and ``loaded`` otherwise. The fields
    are null for invalid lines.
    """
    schema, input_columns = as_schema(schema), columns(lines.columns)
    indices = range(len(schema))
    raw_values = [F.col(f"_text_{i}") for i in indices]
    typed_values = [F.col(f"_value_{i}") for i in indices]
    parsed_df = (
        lines.withColumn("_fields", split_record(F.col("line_text")))
        .withColumns(
            {f"_text_{i}": unquote_field(F.get("_fields", i)) for i in indices}
        )
        .withColumns(
            {
                f"_value_{i}": strict_cast(raw_values[i], schema[i].dataType)
                for i in indices
            }
        )
    )
    verdict = F.when(~F.array_size("_fields").eqNullSafe(len(schema)), "bad_shape")
    for field, raw_value, value in zip(schema, raw_values, typed_values):
        is_invalid = (
            value.isNull() & raw_value.isNotNull() if field.nullable else value.isNull()
        )
        verdict = verdict.when(is_invalid, f"bad_{field.name}")
    record = F.struct(
        verdict.otherwise(LOADED).alias("verdict"),
        *(value.alias(field.name) for field, value in zip(schema, typed_values)),
    )
    # The generator blocks predicate pushdown, which would repeat the whole parse for each filter.
    validated_df = parsed_df.select(*input_columns, F.inline(F.array(record)))
    return validated_df.withColumns(
        {name: F.when(is_loaded(), to_column(name)) for name in schema.names}
    )


def is_loaded() -> Column:
    """Return a predicate matching the lines that passed :func:`validate_records`."""
    return F.col("verdict") == LOADED


def parse_valid_records(lines: DataFrame, schema: Schema) -> DataFrame:
    """Validate lines against ``schema`` and return the typed fields of the valid ones."""
    schema = as_schema(schema)
    return (
        validate_records(lines, schema)
        .filter(is_loaded())
        .select(*columns(schema.names))
    )


def parse_records(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse lines already known to match ``schema`` into typed fields, without revalidating."""
    fields_df = lines.select(split_valid_record(F.col("line_text")).alias("fields"))
    typed_values = (
        cast_valid(unquote_field(F.get("fields", i)), field.dataType).alias(field.name)
        for i, field in enumerate(as_schema(schema))
    )
    return fields_df.select(*typed_values)
