"""JSON message fields with exact types, read by Spark's variant functions.

``try_parse_json`` keeps each value's JSON type, so a string field given as a
number, or a boolean given as text, can be told apart without a second parse.
It rejects the bare ``NaN`` and ``Infinity`` tokens that Python writers emit;
for such messages only, the tokens are read as null by the variant parse and
the numeric fields are read again by the lenient JSON reader.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bare NaN / Infinity token in value position (after ':' '[' or ','), outside
# strings: what follows it consists of whole strings and text without quotes.
_WHOLE_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NON_FINITE_TOKEN = (r"([:\[,]\s*+)-?(?:NaN|Infinity)(?=\s*[,}\]])"
                     rf'(?=[^"\\]*+(?:{_WHOLE_STRING}[^"\\]*+)*+\z)')
# A number as text. Casts to double would also read hexadecimal ones and type suffixes.
_NUMBER = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*\z"
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse(text: Column, non_finite: str = "null") -> Column:
    """Variant of the message text, or null when it is not one JSON value. Bare
    ``NaN`` and ``Infinity`` tokens are read as ``non_finite``. Of fields with one
    name the last counts, if the session allows them (``session.use_utc`` sees to that).

    The parser stops after the first value. The text is therefore read as the
    first element of an array whose second is a hash of the text: the hash is
    found there only if nothing but the value stands in the text.
    """
    mark = F.xxhash64(text)

    def whole(t: Column) -> Column:
        pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), mark.cast("string"), F.lit("]")))
        # inside transform the pair is parsed once, though used twice
        return F.transform(F.array(pair), lambda p: F.when(
            F.try_variant_get(p, "$[1]", "long") == mark, F.variant_get(p, "$[0]", "variant")))[0]

    return F.coalesce(whole(text), whole(F.regexp_replace(text, _NON_FINITE_TOKEN, f"$1{non_finite}")))


def needs_lenient(text: Column) -> Column:
    """True where only the lenient reading parses the text."""
    return F.try_parse_json(text).isNull()


def kind(v: Column, field: str | None = None) -> Column:
    """JSON type name of the whole value or of one top-level field:
    OBJECT..., ARRAY..., STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID
    (JSON null); SQL null when the field is absent."""
    target = v if field is None else F.variant_get(v, f"$.{field}", "variant")
    return F.schema_of_variant(target)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def present(v: Column, field: str) -> Column:
    """The field exists, possibly as JSON null."""
    return F.variant_get(v, f"$.{field}", "variant").isNotNull()


def string_field(v: Column, field: str) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(kind(v, field) == "STRING", F.variant_get(v, f"$.{field}", "string"))


def is_number(v: Column, field: str) -> Column:
    k = kind(v, field)
    return k.isin(*_NUMERIC_TYPES) | k.startswith("DECIMAL")


def number_field(v: Column, field: str, text: Column | None = None) -> Column:
    """A JSON number, or a number written as a JSON string, as a double.

    With ``text`` given, a non-finite bare token (read as null by ``parse``)
    is recovered from the lenient reading of the raw text.
    """
    k = kind(v, field)
    plain = (k == "STRING") & F.variant_get(v, f"$.{field}", "string").rlike(_NUMBER)
    value = F.when(is_number(v, field) | plain, F.try_variant_get(v, f"$.{field}", "double"))
    if text is None:
        return value
    lenient = F.from_json(text, f"`{field}` DOUBLE")[field]
    return F.when((k == "VOID") & needs_lenient(text), lenient).otherwise(value)


def boolean_field(v: Column, field: str) -> Column:
    return F.when(kind(v, field) == "BOOLEAN", F.variant_get(v, f"$.{field}", "boolean"))


def json_text(v: Column, field: str) -> Column:
    """The field's value as JSON text (a string keeps its quotes); null when
    absent or JSON null."""
    sub = F.variant_get(v, f"$.{field}", "variant")
    return F.when(sub.isNotNull() & ~F.is_variant_null(sub), F.to_json(sub))


def top_level_keys(text: Column) -> Column:
    """Keys of a JSON object message, null for anything else."""
    strict = F.json_object_keys(text)
    return F.coalesce(strict, F.json_object_keys(F.regexp_replace(text, _NON_FINITE_TOKEN, "$1null")))
