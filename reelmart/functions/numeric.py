"""Numeric parsing of loosely typed strings.

Spark's casts are both too strict and too lenient for this: they reject ``862.0`` as an integer but
accept ``1d`` as a double. Failed casts are also slow, so values are validated by regex first.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_INTEGER_PATTERN = r"r'\A-?\d{1,18}+(\.0*+)?\z'"
_NUMERIC_PATTERN = r"r'\A\s*+[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\s*+\z'"
_MAX_BIGINT_DIGITS = 19


def parse_bigint(text: str) -> Column:
    """Parse a string such as ``0042``, `` 42.0 `` or ``4.2e1`` as an exact 64-bit integer.

    Fractional and invalid values become null. A 64-bit integer has at most 19 significant digits,
    and any in-range value of that precision with magnitude 1 or more fits ``decimal(38, 19)``
    exactly, so rounding cannot hide a fractional part.
    """
    digits = f"btrim(regexp_replace({text}, '[eE].*|[^0-9]', ''), '0')"
    decimal_value = f"try_cast({text} AS decimal(38, {_MAX_BIGINT_DIGITS}))"
    return F.expr(f"""CASE
            WHEN {text} RLIKE {_PLAIN_INTEGER_PATTERN} THEN bigint(substring_index({text}, '.', 1))
            WHEN NOT {text} RLIKE {_NUMERIC_PATTERN} THEN NULL
            WHEN {digits} = '' THEN 0
            WHEN length({digits}) > {_MAX_BIGINT_DIGITS} THEN NULL
            WHEN abs(try_cast({text} AS double)) NOT BETWEEN 1 AND 1e19 THEN NULL
            WHEN {decimal_value} % 1 = 0 THEN try_cast({decimal_value} AS bigint)
        END""")


def parse_double(text: str) -> Column:
    """Parse a string as a finite double; return null for invalid input, NaN and infinities."""
    value = f"try_cast({text} AS double)"
    return F.expr(
        f"if({text} RLIKE {_NUMERIC_PATTERN} AND abs({value}) < double('infinity'), {value}, NULL)"
    )


def safe_cast(text: str, data_type: str) -> Column:
    """Cast a string to ``data_type``, returning null for invalid values."""
    if data_type == "bigint":
        return parse_bigint(text)
    if data_type == "double":
        return parse_double(text)
    return F.expr(f"try_cast({text} AS {data_type})")


def isin_integers(value: str, integers: Iterable[int]) -> Column:
    """Build a SQL ``IN`` predicate; ``Column.isin`` takes seconds for a few thousand values."""
    in_list = ", ".join(f"{integer:d}" for integer in sorted(integers))
    return F.expr(f"{value} IN ({in_list})" if in_list else "false")
