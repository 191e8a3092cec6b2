"""Handle schema drift across monthly files: added, missing, respelled and retyped columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NullType,
    StructField,
    StructType,
)

from tripwell.errors import SchemaConflictError
from tripwell.functions.names import quoted, snake_case
from tripwell.functions.numbers import cast_or_null

_MAX_DECIMAL_DIGITS = 38


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to type names."""
    return ", ".join(
        f"{quoted(name)} {type_name}" for name, type_name in columns.items()
    )


def normalize_names(
    raw_names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Convert one file's column names to snake case, raising on a name collision."""
    seen = {name: f"the added column {name}" for name in reserved}
    names = []
    for raw_name in raw_names:
        name = snake_case(raw_name)
        if name in seen:
            raise SchemaConflictError(
                f"{seen[name]} and {raw_name} would both be named {name}"
            )
        seen[name] = raw_name
        names.append(name)
    return names


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake case."""
    return df.toDF(*normalize_names(df.columns))


def common_type(column: str, left: DataType, right: DataType) -> DataType:
    """Widen two types to a common type. Incompatible types, such as string and numeric, raise."""
    if left.simpleString() == right.simpleString() or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return LongType()
    if all(
        isinstance(dtype, (IntegralType, FloatType, DoubleType))
        for dtype in (left, right)
    ):
        return DoubleType()
    if isinstance(left, DecimalType) and isinstance(right, DecimalType):
        scale = max(left.scale, right.scale)
        precision = scale + max(
            left.precision - left.scale, right.precision - right.scale
        )
        if precision <= _MAX_DECIMAL_DIGITS:
            return DecimalType(precision, scale)
    raise SchemaConflictError(
        f"column {column} is both {left.simpleString()} and {right.simpleString()}; "
        "give its type in column_types"
    )


def unify_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge `schemas` into one, ordering columns by first appearance."""
    types: dict[str, DataType] = {}
    for schema in schemas:
        for column in schema:
            current_type = types.get(column.name, column.dataType)
            types[column.name] = common_type(column.name, current_type, column.dataType)
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def align(df: DataFrame, schema: StructType) -> DataFrame:
    """Project `df` onto `schema`, casting mismatched types and adding missing columns as null."""
    source_types = dict(df.dtypes)
    target_types = {column.name: column.dataType.simpleString() for column in schema}
    if list(source_types.items()) == list(target_types.items()):
        return df
    casts = {
        column.name: (
            df[column.name] if column.name in source_types else lit(None)
        ).cast(column.dataType)
        for column in schema
        if source_types.get(column.name) != target_types[column.name]
    }
    return df.withColumns(casts).selectExpr(*map(quoted, schema.names))


def union_partitions(
    dfs: Sequence[DataFrame], schema: StructType | None = None
) -> DataFrame:
    """Union `dfs` by column name, widening types as needed."""
    schema = schema or unify_schemas(df.schema for df in dfs)
    return reduce(DataFrame.union, (align(df, schema) for df in dfs))


def with_column_types(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the listed columns, if present, to the given types. Failed casts become null."""
    casts = {
        column.name: cast_or_null(
            df[column.name],
            column.dataType,
            DataType.fromDDL(column_types[column.name]),
        )
        for column in df.schema
        if column.name in column_types
    }
    return df.withColumns(casts) if casts else df
