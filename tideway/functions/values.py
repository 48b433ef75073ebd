"""Typed values from field text, driven by catalog type names.

Catalog types map to Spark types as follows (DECIMAL carries precision
only in the catalog, so every DECIMAL column is ``decimal(38,10)``):

    VARCHAR, NVARCHAR -> string
    INTEGER           -> int
    BIGINT            -> bigint
    DECIMAL           -> decimal(38,10)
    TIMESTAMP         -> timestamp, written as yyyyMMddHHmmss (UTC)

Typed parsing is strict: numbers are an optional minus sign and ASCII
digits (plus an optional ``.digits`` fraction for decimals), with no
spaces; ints must fit 32 bits; timestamps must be 14 digits forming a real
date-time. An empty field of a non-string type is NULL, not an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideway.functions.times import parse_compact_ts

DECIMAL_TYPE = "decimal(38,10)"

SPARK_TYPES = {
    "VARCHAR": "string",
    "NVARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DECIMAL": DECIMAL_TYPE,
    "TIMESTAMP": "timestamp",
}

CHARACTER_TYPES = frozenset({"VARCHAR", "NVARCHAR"})

# The end is \\z: a dollar sign would also match before a final line break.
_INTEGER_TEXT = "^-?[0-9]+\\z"
_DECIMAL_TEXT = "^-?[0-9]+(\\.[0-9]+)?\\z"
# Legacy numeric text: optional sign, digits, optional fraction.
_LEGACY_NUMBER = "^[+-]?[0-9]+(\\.[0-9]*)?\\z"


def spark_type(type_name: str) -> str:
    """Spark SQL type for a catalog type name; raises for unsupported ones."""
    try:
        return SPARK_TYPES[type_name.upper()]
    except KeyError:
        raise ValueError(f"unsupported catalog type {type_name!r}") from None


def is_character(type_name: str) -> bool:
    return type_name.upper() in CHARACTER_TYPES


def typed_value(text: Column, type_name: str) -> tuple[Column, Column]:
    """``(value, ok)`` for field ``text`` of catalog type ``type_name``.

    ``ok`` is false only for a non-empty, non-NULL field that does not parse;
    its value is then NULL.
    """
    kind = type_name.upper()
    if kind in CHARACTER_TYPES:
        return text, F.lit(True)
    if kind == "INTEGER":
        value = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))
    elif kind == "BIGINT":
        value = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
    elif kind == "DECIMAL":
        value = F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(DECIMAL_TYPE))
    elif kind == "TIMESTAMP":
        value = parse_compact_ts(text)
    else:
        raise ValueError(f"unsupported catalog type {type_name!r}")
    blank = text.isNull() | (text == "")
    ok = blank | value.isNotNull()
    return F.when(~blank, value), ok


def legacy_int(text: Column) -> Column:
    """The lossy 32-bit integer coercion of the legacy decoder.

    After trimming spaces, an optional sign, digits and an optional fraction
    give the value truncated toward zero when it fits 32 bits; anything
    else (exponents, hex, letters, empty, the NULL marker) is NULL.
    """
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(_LEGACY_NUMBER),
        F.substring_index(trimmed, ".", 1).try_cast("int"),
    )
