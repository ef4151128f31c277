"""JSON decoding of price messages with strict field types.

A message value is parsed once into a struct of VARIANT fields, which keeps
each field's JSON type.  That lets us reject quoted numbers or numbers in text
fields exactly, while still accepting NaN as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.schemas import PRICE_FIELDS, PRICE_JSON_TYPES, PRICE_JSON_VARIANTS

_INTEGER = ("BIGINT", "INT", "SMALLINT", "TINYINT")


# One JSON object of price fields only, each of its own type, in any order.  Texts
# have few escapes and numbers few digits, and prices no sign; others are left to
# the full check.
_TEXT = r'"[^"\\\x00-\x1f]*+(?:\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4}[^"\\\x00-\x1f]*+){0,8}+"'
_FIELD = (r'"(?:timestamp": ?(?:-?(?:0|[1-9]\d{0,17})|null)|(?:product_id|competitor_id|platform)": ?(?:' + _TEXT
          + r'|null)|competitor_price": ?(?:(?:0|[1-9]\d{0,14})(?:\.\d{1,15})?|null))')
_USUAL = r"^\{" + _FIELD + "(?:, ?" + _FIELD + r"){0,7}\}\z"


def is_usual_json(value: Column) -> Column:
    """Whether the text of a message alone shows that it decodes, as for nearly all."""
    return F.coalesce(value.rlike(_USUAL), F.lit(False))


def parse_usual_json(value: Column) -> Column:
    """The typed fields of a message that ``is_usual_json``; null for any other,
    which ``parse_price_json`` has to check."""
    return F.when(is_usual_json(value), F.from_json(value, PRICE_JSON_TYPES))


def parse_price_json(value: Column) -> Column:
    """Array of the message with one VARIANT per price field, and of a mark that
    follows it.  The mark is a digest of the message, which no message can hold
    itself, so one with more or less than one JSON value has other elements.
    Null when the value is not valid JSON."""
    return F.from_json(F.concat(F.lit("["), value, F.lit(',{"end":"'), F.md5(value), F.lit('"}]')), PRICE_JSON_VARIANTS,
                       {"allowSingleQuotes": "false"})


def json_type(field: Column) -> Column:
    """JSON type name of a VARIANT field: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID (JSON null), OBJECT<..>, ARRAY<..>; SQL NULL when missing."""
    return F.schema_of_variant(field)


def _is_integer(t: Column) -> Column:
    return t.isin(*_INTEGER)


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGER, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _absent(t: Column) -> Column:
    return t.isNull() | (t == F.lit("VOID"))


def bad_reason(value: Column, parsed: Column) -> Column:
    """Why a message cannot be decoded, or null when it can.

    'null' (no value), 'empty' (empty or only blanks), 'malformed' (not one
    JSON object), 'type' (a field of the wrong JSON type); first match wins.
    """
    types = {c: json_type(F.get(parsed, F.lit(0))[c]) for c in PRICE_FIELDS}
    type_ok = (
        (_absent(types["timestamp"]) | _is_integer(types["timestamp"]))
        & (_absent(types["competitor_price"]) | _is_number(types["competitor_price"]))
        & (_absent(types["product_id"]) | (types["product_id"] == "STRING"))
        & (_absent(types["competitor_id"]) | (types["competitor_id"] == "STRING"))
        & (_absent(types["platform"]) | (types["platform"] == "STRING"))
    )
    is_object = F.coalesce(value.rlike(r"^\s*\{") & (F.size(parsed) == 2) & F.get(parsed, F.lit(1))["end"].eqNullSafe(F.md5(value)), F.lit(False))
    return (F.when(value.isNull(), F.lit("null"))
            .when(value.rlike(r"^\s*$"), F.lit("empty"))
            .when(~is_object, F.lit("malformed"))
            .when(~type_ok, F.lit("type")))


def decoded_fields(parsed: Column) -> list[Column]:
    """The five typed fields of a decodable message (ts_seconds renamed); a field
    of the wrong type is null, as bad messages are decoded too."""
    return [
        F.try_variant_get(F.get(parsed, F.lit(0))["timestamp"], "$", "bigint").alias("ts_seconds"),
        F.try_variant_get(F.get(parsed, F.lit(0))["product_id"], "$", "string").alias("product_id"),
        F.try_variant_get(F.get(parsed, F.lit(0))["competitor_id"], "$", "string").alias("competitor_id"),
        F.try_variant_get(F.get(parsed, F.lit(0))["platform"], "$", "string").alias("platform"),
        F.try_variant_get(F.get(parsed, F.lit(0))["competitor_price"], "$", "double").alias("competitor_price"),
    ]
