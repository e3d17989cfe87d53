"""JSON texts compared and read by value, with Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object(c) -> Column:
    """The top-level keys of a JSON object with their values, as map<string, variant>.

    Null for null, for invalid text (a repeated key is invalid too) and for anything but
    one object. The brackets keep the parser from overlooking text after the object."""
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), _col(c), F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(whole) == 1, F.try_variant_get(F.get(whole, F.lit(0)), "$", "map<string,variant>"))


def json_text(value: Column) -> Column:
    """One text for equal JSON values: keys in order, and numbers without needless zeros; a missing value is null.

    Strings, which the pattern takes whole, stay as they are."""
    return F.coalesce(F.regexp_replace(F.to_json(value), r'("(?:[^"\\]|\\.)*+")|(?<=\d)\.0(?=[,}\]]|\z)', "$1"), F.lit("null"))


def changed_keys(before: Column, after: Column) -> Column:
    """Names of the top-level keys whose values differ between two json_object maps, in code-point order."""
    keys = F.array_union(F.map_keys(before), F.map_keys(after))
    return F.array_sort(F.filter(keys, lambda k: json_text(F.try_element_at(before, k)) != json_text(F.try_element_at(after, k))))


def json_number(value: Column, kind: str) -> Column:
    """A JSON number rounded half-up to a decimal type; null for other values and for numbers too large for it."""
    text = F.to_json(value)
    return F.when(text.rlike(r"^-?\d"), text.try_cast(kind))
