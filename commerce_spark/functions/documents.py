"""Expressions over catalog documents held as JSON text.

Two readings of each document are used together: a parsed Variant for JSON
types (is this a number, a string, an array?) and the raw text for values
"as written" (numbers like ``1.50`` or ``1e2`` and the key order of nested
objects, which the Variant encoding normalizes away).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands around numbers while JSON functions, which would reformat them, handle them as
# strings. Unicode reserves it for use inside a program, so texts do not hold it.
_MARK = "\ufdd0"
_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'


def json_type(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path`` of Variant ``v``:
    'string', 'integer', 'number' (non-integer), 'boolean', 'array', 'object',
    'null' for JSON null, and null when the path is absent."""
    # The type name is bound once through a one-element array, so the classification
    # below does not re-derive it in every branch.
    def classify(t: Column) -> Column:
        return (F.when(t.isNull(), F.lit(None).cast("string"))
                .when(t == "STRING", "string")
                .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
                .when(t.startswith("DECIMAL(") & t.endswith(",0)"), "integer_like")
                .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "number")
                .when(t == "BOOLEAN", "boolean")
                .when(t.startswith("ARRAY"), "array")
                .when(t.startswith("OBJECT"), "object")
                .when(t == "VOID", "null")
                .otherwise(F.lower(t)))
    name = F.schema_of_variant(F.variant_get(v, path, "variant"))
    return F.transform(F.array(name), classify)[0]


def is_number(kind: Column) -> Column:
    return kind.isin("integer", "integer_like", "number")


def typed(v: Column, path: str, kind: str, spark_type: str) -> Column:
    """The value at ``path`` as ``spark_type`` when its JSON type is ``kind``, else null.

    ``kind`` is 'string', 'integer', 'number' (any JSON number) or 'boolean'."""
    k = json_type(v, path)
    match = is_number(k) if kind == "number" else (k == kind)
    return F.when(match, F.try_variant_get(v, path, spark_type))


def mark_numbers(doc: Column) -> Column:
    """JSON text with every number turned into a marked string. Strings are matched too, so
    that digits inside them stay as they are."""
    found = F.regexp_replace(doc, _STRING_OR_NUMBER, f"$1{_MARK}$2{_MARK}")
    return F.regexp_replace(F.replace(found, F.lit(_MARK * 2), F.lit("")), f"{_MARK}([^{_MARK}]+){_MARK}", f'"{_MARK}$1{_MARK}"')


def unmark_numbers(value: Column) -> Column:
    return F.regexp_replace(value, f'"?{_MARK}"?', "")


def as_written(doc: Column, path: str) -> Column:
    """Text of the value at ``path`` of the JSON text ``doc``: strings without quotes,
    numbers as they stand there, booleans, arrays and objects as compact JSON; null for
    JSON null/absent."""
    return unmark_numbers(F.get_json_object(mark_numbers(doc), path))


def elements_as_written(doc: Column, path: str) -> Column:
    """Elements of the array at ``path``, each as written."""
    return F.transform(F.from_json(F.get_json_object(mark_numbers(doc), path), "array<string>"), unmark_numbers)


def spec_map(doc: Column) -> Column:
    """The ``specs`` object as a map of field -> value as written (JSON null -> null);
    null unless specs is an object."""
    fields = F.from_json(F.get_json_object(mark_numbers(doc), "$.specs"), "map<string,string>")
    return F.transform_values(fields, lambda _, value: unmark_numbers(value))
