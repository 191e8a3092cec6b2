"""Record models that declare required fields, and operators to validate or cast rows to them."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nanvl, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripwell.errors import InvalidRequestError
from tripwell.functions.names import quoted
from tripwell.functions.numbers import cast_or_null, is_whole_number

VIOLATIONS = "violations"


class Rule(Enum):
    """A validation rule for a field. The enum value is the field's storage type."""

    POSITIVE_NUMBER = DoubleType()
    POSITIVE_INTEGER = LongType()
    TIME = TimestampNTZType()


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()


def find_column(schema: StructType, field: str) -> StructField | None:
    """Return the column matching `field`, ignoring case and underscores, or None."""
    return next(
        (
            column
            for column in schema
            if _normalize_name(column.name) == _normalize_name(field)
        ),
        None,
    )


@dataclass(frozen=True)
class RecordModel:
    """Required fields and their validation rules. Output uses the field names declared here."""

    rules: Mapping[str, Rule]

    def only(self, fields: Iterable[str]) -> "RecordModel":
        """Return a model restricted to `fields`, using the names as the caller spells them."""
        declared = {_normalize_name(name): rule for name, rule in self.rules.items()}
        fields = list(fields)
        if unknown := [
            name for name in fields if _normalize_name(name) not in declared
        ]:
            raise InvalidRequestError(f"the record model does not declare {unknown}")
        return RecordModel({name: declared[_normalize_name(name)] for name in fields})

    def respelled(self, rename: Callable[[str], str]) -> "RecordModel":
        return RecordModel({rename(name): rule for name, rule in self.rules.items()})

    def accepts(self, schema: StructType, field: str) -> Column:
        """Return a non-null boolean column that is true where `field` satisfies its rule."""
        rule = self.rules[field]
        if rule is Rule.TIME:
            return _try_cast_field(schema, field, rule.value).isNotNull()
        number = _try_cast_field(schema, field, DoubleType())
        # Spark treats NaN as greater than any other number.
        is_positive = nanvl(number, lit(0.0)) > 0
        if rule is Rule.POSITIVE_INTEGER:
            is_positive &= is_whole_number(number)
        return coalesce(is_positive, lit(False))


def _try_cast_field(schema: StructType, field: str, dtype: DataType) -> Column:
    """Cast `field` to `dtype`, returning null if the column is missing or the cast fails."""
    column = find_column(schema, field)
    if column is None:
        return lit(None).cast(dtype)
    return cast_or_null(col(quoted(column.name)), column.dataType, dtype)


def validate_records(df: DataFrame, model: RecordModel) -> DataFrame:
    """Add `violations`, a sorted, comma-separated list of the fields that fail validation.

    Valid rows get an empty string. All other columns are unchanged.
    """
    violations = [
        when(~model.accepts(df.schema, name), name) for name in sorted(model.rules)
    ]
    return df.withColumn(VIOLATIONS, concat_ws(",", *violations))


def split_valid(df: DataFrame, model: RecordModel) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and invalid rows, adding `violations` to the invalid ones."""
    is_valid = reduce(
        and_, (model.accepts(df.schema, name) for name in model.rules), lit(True)
    )
    return df.where(is_valid), validate_records(df.where(~is_valid), model)


def conform_schema(
    df: DataFrame, model: RecordModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Select `keep`, then the model's fields cast to their declared types. No rows are dropped."""
    fields = (
        _try_cast_field(df.schema, name, rule.value).alias(name)
        for name, rule in model.rules.items()
    )
    return df.select(*(name for name in keep if name not in model.rules), *fields)
