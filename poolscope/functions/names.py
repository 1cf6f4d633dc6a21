"""Parse token symbols from pair names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def split_pair_name(name: str) -> tuple[Column, Column]:
    """Split a pair name on its last hyphen into X and Y symbols, without trimming whitespace.

    ``A-B-C`` returns ``A-B`` and ``C``. A name without a hyphen returns two nulls.
    """
    symbol_y = f"substring_index({name}, '-', -1)"
    symbol_x = f"left({name}, length({name}) - length({symbol_y}) - 1)"
    has_hyphen = f"contains({name}, '-')"
    return expr(f"if({has_hyphen}, {symbol_x}, NULL)"), expr(
        f"if({has_hyphen}, {symbol_y}, NULL)"
    )
