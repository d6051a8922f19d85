"""Reading money amounts from entity text.

Amounts are free text from a model.  Only plain decimal numbers count: an optional
sign, digits with an optional point, and an optional exponent, with surrounding
white space ignored.  Currency symbols, thousands separators, decimal commas,
units and special words (``Infinity``, ``0x1p3``, ``12f``) are unreadable.  A readable
text is rounded to a 32-bit float first and then widened to double, so
``473274.17`` becomes ``473274.15625``, as the stored reports always computed it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Plain decimal number: sign, digits, optional point and fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_EDGE_SPACE = r"^\s+|\s+$"


def strip_text(text: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def parse_float32(text: Column) -> Column:
    """32-bit float of a plain decimal text, widened to double; null when unreadable."""
    stripped = strip_text(text)
    return F.when(stripped.rlike(NUMBER_PATTERN), stripped.try_cast("float").cast("double"))


def report_amount(text: Column) -> Column:
    """Spend used by the category reports: unreadable or missing text counts as 0.0."""
    return F.coalesce(parse_float32(text), F.lit(0.0))


def training_amount(first_item: Column) -> Column:
    """Amount used to train the category model.

    ``first_item`` is the first element of the total list.  When it does not exist the
    amount is 0; a readable text gives its value, ``NaN`` gives NaN (the feature step
    later drops it) and any other text gives null.
    """
    text = first_item.getField("S")
    stripped = strip_text(text)
    return (
        F.when(first_item.isNull(), F.lit(0.0))
        .when(F.lower(stripped) == "nan", F.lit(float("nan")))
        .otherwise(parse_float32(text))
    )
