"""Strict numeric parsing of raw strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Spark's casts alone would also accept literals such as NaN, hexadecimal and type suffixes such as 1d.
# Limit the exponent's length, since a very long one would fail the job instead of returning null.
_DECIMAL_NOTATION = r"^\s*[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d{1,3})?\s*\z"
_DECIMAL_PARTS_PATTERN = r"^\s*[+-]?(\d*)\.?(\d*)[eE]?(\S*)"


def parse_number(text: str, sql_type: str) -> Column:
    """Parse a string expression as a number, returning null if it is malformed or does not fit ``sql_type``.

    Surrounding whitespace is allowed. ``7.0`` is a valid integer; ``7.5`` is not.
    """
    is_well_formed = f"{text} RLIKE r'{_DECIMAL_NOTATION}'"
    direct_cast = f"try_cast({text} AS {sql_type})"
    if sql_type == "double":
        return expr(
            f"IF({is_well_formed} AND abs({direct_cast}) < double('inf'), {direct_cast}, NULL)"
        )
    # A cast would round off a tiny fraction, so check that all fractional digits are 0 after applying the exponent.
    integer_part, fraction, exponent = (
        f"regexp_extract({text}, r'{_DECIMAL_PARTS_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    digit_count = f"length(trim(TRAILING '0' FROM concat({integer_part}, {fraction})))"
    is_integer = f"{digit_count} <= greatest(length({integer_part}) + coalesce(try_cast({exponent} AS int), 0), 0)"
    cast_via_decimal = f"try_cast(try_cast({text} AS decimal(38, 0)) AS {sql_type})"
    return expr(
        f"coalesce({direct_cast}, IF({is_well_formed} AND {is_integer}, {cast_via_decimal}, NULL))"
    )
