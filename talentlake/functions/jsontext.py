"""JSON text fields read through Spark's variant type.

``try_parse_json`` turns text into a variant (NULL when the text is not one
JSON value); fields are then read by path and kept only when they hold the
expected JSON type, so a number never passes for text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Closes the array that a text is read in; no input is expected to hold it.
_END = "end-of-text-7d1f"


def _row(text: Column) -> Column:
    """The text as the first element of an array whose second and last element
    is a marker: the parser ignores what follows a value."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def _only_value(row: Column) -> Column:
    whole = (F.try_variant_get(row, "$[1]", "string") == F.lit(_END)) & F.try_variant_get(row, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(row, "$[0]", "variant"))


def parse(text: Column) -> Column:
    """Variant of one JSON value, or NULL when the text is not exactly one."""
    return _only_value(_row(text))


def with_parsed(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add column ``name`` with the variant of ``text``, parsed once per row: the
    optimizer copies a plain expression into every filter and field that uses it,
    but not one behind a generator."""
    rows = df.select("*", F.explode(F.array(_row(text))).alias("_row"))
    return rows.select(*df.columns, _only_value(F.col("_row")).alias(name))


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object; NULL variant gives False."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def text_field(v: Column, path: str) -> Column:
    """The field at ``path`` when it is JSON text, else NULL."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == F.lit("STRING"), F.try_variant_get(v, path, "string"))


def number_field(v: Column, path: str) -> Column:
    """The field at ``path`` as a double when it is a JSON number, else NULL."""
    field = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(field)
    numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, path, "double"))
