"""Strict parsers for numeric strings. Arguments and results are SQL strings."""

from __future__ import annotations

# Decimal notation only. A plain cast would also accept "NaN", "Infinity", "1d" and hexadecimal floats.
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_double(text: str) -> str:
    """Parse ``text`` as a double, returning null if it is invalid or not finite."""
    # x % Infinity is x for finite values, and NaN if the cast overflowed.
    finite_value = f"nanvl(try_cast({text} AS double) % double('Infinity'), NULL)"
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}', {finite_value}, NULL)"


def parse_integer(text: str, sql_type: str) -> str:
    """Parse ``text`` as an exact integer, returning null if it is invalid, fractional or overflows ``sql_type``."""
    exponent = (
        f"coalesce(try_cast(regexp_extract({text}, '[eE]([+-]?[0-9]+)') AS double), 0)"
    )
    decimal_places = f"nullif(length(regexp_extract({text}, '[.]([0-9]*[1-9])')), 0)"
    trailing_zeros = f"length(regexp_extract({text}, '^[^.eE]*[1-9](0*)'))"
    # Check the magnitude as a double first, because casting an extreme exponent to decimal is very slow.
    return rf"""CASE
        WHEN {text} RLIKE r'\A-?[0-9]{{1,20}}\z' THEN try_cast({text} AS {sql_type})
        WHEN NOT {text} RLIKE r'{_DECIMAL_PATTERN}' THEN NULL
        WHEN NOT {text} RLIKE '^[^eE]*[1-9]' THEN CAST(0 AS {sql_type})
        WHEN {exponent} >= coalesce({decimal_places}, -{trailing_zeros}) AND abs(try_cast({text} AS double)) < 1e38
            THEN try_cast(try_cast({text} AS decimal(38,0)) AS {sql_type})
    END"""
