"""Schema parsing and enforcement. Types are always declared, never inferred from the data."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallydock.functions.columns import to_column, columns

Schema = StructType | str | Sequence[Mapping[str, str]]

# Type names and modes supported in a JSON field list.
_SPARK_TYPES_BY_NAME = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "INT64": LongType(),
    "FLOAT": DoubleType(),
    "FLOAT64": DoubleType(),
    "NUMERIC": DecimalType(38, 9),
    "BOOLEAN": BooleanType(),
    "BOOL": BooleanType(),
    "DATE": DateType(),
    "DATETIME": TimestampNTZType(),
    "TIMESTAMP": TimestampType(),
}
_NULLABLE_BY_MODE = {"NULLABLE": True, "REQUIRED": False}


def as_schema(schema: Schema) -> StructType:
    """Convert a schema declaration to a ``StructType``.

    Accepts a ``StructType``, a DDL string, or a list of ``{name, type, mode}`` fields or its JSON.
    """
    if isinstance(schema, StructType):
        return schema
    if isinstance(schema, str):
        if not schema.lstrip().startswith("["):
            return StructType.fromDDL(schema)
        schema = json.loads(schema)
    return StructType([_parse_field(spec) for spec in schema])


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the columns in ``schema`` and cast them to their declared types.

    A value that cannot be cast, or a null in a required field, fails the job at execution time.
    """
    schema = as_schema(schema)
    source_schema = df.select(*columns(schema.names)).schema
    typed_df = df.select(
        *(
            _cast_field(field, source.dataType)
            for field, source in zip(schema, source_schema)
        )
    )
    return require_non_null(typed_df, get_required_fields(schema))


def to_field_list_json(schema: Schema) -> str:
    """Serialize a schema to the JSON list of ``{name, type, mode}`` read by :func:`as_schema`."""
    type_names = {
        data_type: name for name, data_type in reversed(_SPARK_TYPES_BY_NAME.items())
    }
    modes = {nullable: mode for mode, nullable in _NULLABLE_BY_MODE.items()}
    fields = [
        {
            "name": field.name,
            "type": type_names[field.dataType],
            "mode": modes[field.nullable],
        }
        for field in as_schema(schema)
    ]
    return json.dumps(fields)


def get_required_fields(schema: StructType) -> list[str]:
    """Return the names of the non-nullable fields."""
    return [field.name for field in schema if not field.nullable]


def require_non_null(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Enforce NOT NULL on the named columns at execution time, as Spark's file readers do not."""

    def raise_if_null(name: str) -> Column:
        return F.coalesce(
            to_column(name), F.raise_error(f"Required field {name} is null")
        )

    return (
        df.withColumns({name: raise_if_null(name) for name in names}) if names else df
    )


def _cast_field(field: StructField, source_type: DataType) -> Column:
    value = to_column(field.name)
    if source_type == field.dataType:
        return value.alias(field.name)
    cast_value = value.try_cast(field.dataType)
    if isinstance(source_type, FractionalType) and isinstance(
        field.dataType, IntegralType
    ):
        cast_value = F.when(cast_value == value, cast_value)
    cast_error = F.raise_error(
        f"A value of {field.name} is not {field.dataType.simpleString()}"
    )
    return F.when(value.isNotNull(), F.coalesce(cast_value, cast_error)).alias(
        field.name
    )


def _parse_field(spec: Mapping[str, str]) -> StructField:
    try:
        nullable = _NULLABLE_BY_MODE[spec.get("mode", "NULLABLE").upper()]
        return StructField(
            spec["name"], _SPARK_TYPES_BY_NAME[spec["type"].upper()], nullable
        )
    except KeyError as error:
        raise ValueError(f"Unsupported field declaration: {dict(spec)}") from error
