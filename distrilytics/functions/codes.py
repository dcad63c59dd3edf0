"""Reading the distributor dimension's text codes as the integers sales carry."""

from pyspark.sql import Column, functions as F

# A code is usable when, stripped of surrounding white space, it is an optional
# sign and digits with an optional '.' fraction.
CODE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_INTEGER_PART = r"^([+-]?[0-9]+)"
_SURROUNDING_SPACE = r"^\s+|\s+$"


def stripped(code: Column) -> Column:
    """The text with surrounding spaces, tabs and line breaks removed."""
    return F.regexp_replace(code, _SURROUNDING_SPACE, "")


def code_value(code: Column | str) -> Column:
    """The 32-bit integer a text code denotes, truncated toward zero, else NULL.

    ``'00123'``, ``' 123 '`` and ``'123.9'`` give 123; ``'X12'``, NULL and
    values outside the 32-bit range give NULL. Never raises under ANSI mode.
    """
    code = F.col(code) if isinstance(code, str) else code
    text = stripped(code)
    return F.when(text.rlike(CODE_PATTERN),
                  F.regexp_extract(text, _INTEGER_PART, 1).try_cast("int"))
