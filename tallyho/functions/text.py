"""Column expressions on text: JSON objects, integer text, blanks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def is_one_object(col: Column) -> Column:
    """True when nothing but white space follows the JSON object that the text begins with.

    JSON parsers stop at the end of an object, so they accept a line such as ``{"a":1} rest``.
    """
    alone = F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1
    return F.coalesce(alone & F.rtrim(F.translate(col, "\t\r\n", "   ")).endswith("}"), F.lit(False))


def is_json_object(col: Column) -> Column:
    """True when the text is one JSON object with double quotes; null is none."""
    parsed = F.from_json(col, "_corrupt STRING", {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"})
    return is_one_object(col) & F.coalesce(parsed.isNotNull() & parsed["_corrupt"].isNull(), F.lit(False))


def is_integer_text(col: Column) -> Column:
    """True when the text is a decimal integer with an optional sign."""
    return F.coalesce(col.rlike(INTEGER_TEXT), F.lit(False))


def integer_or_null(col: Column, type_name: str = "bigint") -> Column:
    """The decimal integer in the text, or null when it is not one or does not fit."""
    return F.when(is_integer_text(col), col.try_cast(type_name))


def epoch_ms_or_null(col: Column) -> Column:
    """Text of epoch milliseconds as a long, or null outside the years 1 to 9999."""
    millis = integer_or_null(col)
    return F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), millis)
