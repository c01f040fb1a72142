"""Column builders that turn scraped JSON values into text and arrays.

Scraped values arrive as ``VARIANT`` (see :mod:`marquee.sources.records`): a
string in one record may be a list of strings in the next, and a JSON null
is kept apart from an absent key.  These helpers normalise such values with
built-in expressions only, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def kind(value: Column) -> Column:
    """JSON kind of a variant value: string, array, null, number, boolean or object.

    An absent value (SQL null) gives SQL null.
    """
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def json_text(value: Column) -> Column:
    """Compact JSON text of a variant value (JSON null is the text ``null``)."""
    return F.to_json(value)


def string_value(value: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def string_list(value: Column) -> Column:
    """The value as ``ARRAY<STRING>`` when it is a JSON array, else null."""
    return F.try_variant_get(value, "$", "array<string>")


def joined_text(value: Column, sep: str = " ") -> Column:
    """Text of a value: a string as is, a list joined with ``sep``.

    Absent keys and JSON null give null; any other JSON value gives its JSON
    text, which none of the text parsers recognise.
    """
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == "STRING", F.variant_get(value, "$", "string"))
        .when(schema == "VOID", F.lit(None).cast("string"))
        .when(schema.startswith("ARRAY"), F.array_join(string_list(value), sep))
        .otherwise(F.to_json(value))
    )


def as_array(value: Column) -> Column:
    """A string as a one-element array, a list as its strings in order, else null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == "STRING", F.array(F.variant_get(value, "$", "string")))
        .when(schema.startswith("ARRAY"), string_list(value))
    )


# A "name" entry of a list-of-dict text written Python style, quoted either way:
# {'name': 'Drama'} or {'name': "Children's"}.
_NAME_SINGLE = r"""'name':\s*'((?:[^'\\]|\\.)*)'"""
_NAME_DOUBLE = r"""'name':\s*"((?:[^"\\]|\\.)*)\""""


def listed_names(text: Column) -> Column:
    """The ``name`` values of list-of-dict text such as ``[{'id': 18, 'name': 'Drama'}]``.

    Names quoted with double quotes come after those quoted with single
    quotes; null text gives null.
    """
    return F.when(
        text.isNotNull(),
        F.concat(
            F.regexp_extract_all(text, F.lit(_NAME_SINGLE), 1),
            F.regexp_extract_all(text, F.lit(_NAME_DOUBLE), 1),
        ),
    )
