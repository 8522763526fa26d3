"""Text helpers: byte decoding and white-space handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space stripped around configured entries and numbers.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD.

    Null stays null and empty stays empty; nothing is trimmed.
    """
    return F.make_valid_utf8(data.cast("string"))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes."""
    return text.cast("binary")


def key_bytes(product_id: Column) -> Column:
    """Message key for a product: its UTF-8 bytes, or null when missing or empty."""
    return F.nullif(product_id, F.lit("")).cast("binary")
