"""Strict JSON object parsing on top of Spark's variant type.

A message is usable when its text is exactly one JSON object (RFC 8259) with
optional surrounding white space.  ``try_parse_json`` already rejects bad
tokens, single quotes and ``NaN``, but it stops after the first complete value
and so accepts trailing text.  We parse the text wrapped as ``[text]``: a
second value or stray text after the object then breaks the array or gives it a
second element.  The one case the array wrapper cannot see, text that starts
with ``]`` after the object, is caught by also parsing ``{"k":text}``; that
second parse only runs for the rare messages containing a ``]``.

Field access goes through ``$[0].<name>`` on the wrapped variant, so each
message is parsed once per projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STARTS_WITH_OBJECT = r"^[ \t\n\r]*\{"


def parse_wrapped(text: Column) -> Column:
    """Variant of ``[text]``, or null when that does not parse."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def is_single_object(text: Column, wrapped: Column) -> Column:
    """True when ``text`` is exactly one JSON object; never null.

    ``wrapped`` must be :func:`parse_wrapped` of the same text.
    """
    one_object = (
        text.rlike(_STARTS_WITH_OBJECT)
        & wrapped.isNotNull()
        & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    )
    no_bracket_tail = F.when(F.instr(text, "]") == 0, F.lit(True)).otherwise(
        F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    )
    return F.coalesce(one_object & no_bracket_tail, F.lit(False))


def path(*names: str) -> str:
    """Variant path of a nested field inside the wrapped object."""
    return "$[0]" + "".join(f".{n}" for n in names)


def text_field(wrapped: Column, *names: str) -> Column:
    """A field as text: strings unchanged, numbers and booleans as their text.

    Null when absent or JSON null.
    """
    return F.try_variant_get(wrapped, path(*names), "string")


def text_fields(wrapped: Column, names, *parents: str) -> Column:
    """Several fields of one object as a struct of text, read in one pass.

    Same values as :func:`text_field` for each name (keys match
    case-sensitively); one cast of the object is much cheaper than one path
    lookup per field.
    """
    shape = "struct<" + ",".join(f"`{n}`:string" for n in names) + ">"
    return F.try_variant_get(wrapped, path(*parents), shape)


def variant_field(wrapped: Column, *names: str) -> Column:
    """A field as a variant (JSON null gives a variant null, absent gives SQL null)."""
    return F.try_variant_get(wrapped, path(*names), "variant")


def string_field(wrapped: Column, *names: str) -> Column:
    """A field only when it is a JSON string; null for other types."""
    value = variant_field(wrapped, *names)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def is_json_object(value: Column) -> Column:
    """True when a variant holds an object."""
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def whole_number(text: Column) -> Column:
    """Text of an integer (optional sign, digits) as a 64-bit integer; null otherwise."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
