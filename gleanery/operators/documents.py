"""Parse JSON documents against a declared schema and report invalid values."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    json_object_keys,
    lit,
    posexplode_outer,
    struct,
    when,
)

from gleanery.functions import json_values as J
from gleanery.functions.binding import built_once, evaluate_once


@dataclass(frozen=True)
class FieldType:
    """A field type and its parser. A `checked` type rejects invalid values by parsing them as null."""

    name: str
    read: Callable[[Column], Column]
    checked: bool = True


TEXT = FieldType("text", J.as_text, checked=False)
NAME = FieldType("name", J.as_name, checked=False)
ID = FieldType("id", J.as_id)
INT = FieldType("int", J.as_int)
EPOCH = FieldType("epoch", J.as_epoch)
NUMBER = FieldType("number", J.as_number)


class DocumentSchema:
    """The field names and types of a JSON object.

    Methods read a struct of untyped values, either passed in or taken from the `values` column.
    Expressions on that column are large and never change, so they are cached.
    """

    def __init__(self, **field_types: FieldType):
        self.kinds = field_types
        self._checked = [
            name for name, field_type in field_types.items() if field_type.checked
        ]

    def read(self, values: Column, name: str) -> Column:
        """Return a field as a typed column, which is null if the value is missing, JSON null or invalid."""
        return self.kinds[name].read(values[name])

    def accepts(self, values: Column) -> Column:
        """Return whether all fields are valid. An object with no fields is valid."""
        return ~reduce(
            or_, (self._is_bad(values, name) for name in self._checked), lit(False)
        )

    def typed(self, *names: str) -> list[Column]:
        """Return the named fields (all fields by default) as typed columns."""
        return [self._typed(name) for name in names or self.kinds]

    @built_once
    def is_valid(self) -> Column:
        return self.accepts(col("values"))

    @built_once
    def faults(self) -> Column:
        """Return an array with the `field`, `kind` and `value` of each invalid field."""
        values = col("values")
        errors = [
            when(
                self._is_bad(values, name),
                field_error(name, self.kinds[name].name, values[name]),
            )
            for name in self._checked
        ]
        return array_compact(array(*errors))

    @built_once
    def _typed(self, name: str) -> Column:
        return self.read(col("values"), name).alias(name)

    def _is_bad(self, values: Column, name: str) -> Column:
        return values[name].isNotNull() & self.read(values, name).isNull()


def field_error(field: str, type_name: str, value: Column) -> Column:
    return struct(
        lit(field).alias("field"), lit(type_name).alias("kind"), value.alias("value")
    )


def parse_documents(
    df: DataFrame,
    document: Column,
    schema: DocumentSchema,
    list_field: str | None = None,
) -> DataFrame:
    """Parse a guarded document once per row into the `values` struct.

    A document that is null, invalid JSON or not an object has no fields. If `list_field` is given,
    its value is added as the `list` column: '[]' if it is missing and null if it is JSON null.
    """
    field_names = [*schema.kinds, list_field] if list_field else schema.kinds
    parsed_df = df.select(
        "*",
        evaluate_once(
            J.parse_strict(document, J.build_struct_schema(field_names))
        ).alias("values"),
    )
    if not list_field:
        return parsed_df
    values = col("values")
    is_missing = values.isNull() | ~array_contains(
        json_object_keys(document), list_field
    )
    return parsed_df.withColumn(
        "list", coalesce(values[list_field], when(is_missing, "[]"))
    )


def valid_elements(schema: DocumentSchema) -> Column:
    """Return an array of the valid elements in the `list` column, or null if the list is malformed.

    A list is malformed unless it is an array containing only objects.
    """
    return F.filter(J.parse_object_array(col("list"), schema.kinds), schema.accepts)


def explode_elements(
    parsed_df: DataFrame, schema: DocumentSchema, *keep_columns: str
) -> DataFrame:
    """Explode the `list` column into one row per element, with `keep_columns`, a 1-based `position` and `values`.

    A malformed list produces one row with position 0, null values and the raw list in `bad_list`.
    An empty list produces one row with a null position.
    """
    elements = evaluate_once(J.parse_object_array(col("list"), schema.kinds)).alias(
        "elements"
    )
    is_malformed = col("elements").isNull()
    position = when(col("is_bad"), 0).otherwise(col("at") + 1)
    return (
        parsed_df.select(*keep_columns, "list", elements)
        .withColumns(
            {"is_bad": is_malformed, "bad_list": when(is_malformed, col("list"))}
        )
        .select(
            *keep_columns,
            "is_bad",
            "bad_list",
            posexplode_outer("elements").alias("at", "values")
        )
        .select(*keep_columns, position.alias("position"), "values", "bad_list")
    )
