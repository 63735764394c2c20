"""Reading fields of JSON log text.

Logs are parsed once into Spark's VARIANT type, which keeps each value's JSON
type. That lets us tell a JSON integer ``"ts": 17`` from a quoted ``"ts": "17"``
(only the first is a valid timestamp) and read fields case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names that hold a JSON integer no wider than 64 bits.
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Characters JSON treats as white space around a value.
JSON_WHITESPACE = " \t\n\r"


def json_object(text: Column | str) -> Column:
    """VARIANT of `text` when it is exactly one JSON object (surrounding white
    space allowed), otherwise null. Bad or truncated JSON, arrays, strings,
    numbers, ``null``, an object with more text after it and one that repeats a
    field name all give null.

    A parser stops at the end of the first value, so the text is parsed as the
    first element of an array whose second element is the text's own hash: any
    text after the object moves or removes that element."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.btrim(text, F.lit(JSON_WHITESPACE))
    check = F.xxhash64(trimmed)
    pair = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(","), check.cast("string"), F.lit("]")))
    whole = F.transform(F.array(pair), lambda p: F.when(
        F.try_variant_get(p, "$[1]", "bigint") == check, F.variant_get(p, "$[0]", "variant")))
    return F.when(trimmed.startswith("{") & trimmed.endswith("}"), F.get(whole, F.lit(0)))


def with_json_object(df: DataFrame, text: str, alias: str, *keep: str) -> DataFrame:
    """`keep` columns of `df` plus `alias`, the parsed object of column `text`.

    The parse is evaluated once per row: it sits under a Generate (explode
    of a one-element array), through which Catalyst neither pushes filters
    nor inlines expressions, so later field reads and filters reuse it."""
    return df.select(*keep, F.explode(F.array(json_object(text))).alias(alias))


def _field(obj: Column, name: str) -> Column:
    return F.variant_get(obj, f"$.{name}", "variant")


def json_is_integer(obj: Column, name: str) -> Column:
    """True when field `name` of the object is a JSON integer that fits a bigint."""
    return F.coalesce(F.schema_of_variant(_field(obj, name)).isin(_INTEGER_TYPES), F.lit(False))


def json_bigint(obj: Column, name: str) -> Column:
    """Field `name` as bigint when it is a JSON integer, else null (quoted
    numbers, decimals and other types are not accepted)."""
    return F.when(json_is_integer(obj, name), F.variant_get(obj, f"$.{name}", "bigint"))


def json_text(obj: Column, name: str) -> Column:
    """Field `name` as text: strings as sent, numbers as their decimal text,
    absent or JSON null as null."""
    return F.variant_get(obj, f"$.{name}", "string")
