"""Exact decimal sums of integer amounts in minor units (drops, tinybars, stroops)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_in_units(minor: Column, decimals: int) -> Column:
    """``sum(minor) / 10^decimals`` as an exact ``decimal(38, decimals)``.

    The sum is held at 28 digits so that Spark's decimal division keeps every fractional
    digit (a 38-digit dividend would make it round the quotient to 6 places).
    """
    total = F.sum(minor.cast("decimal(28,0)")).cast("decimal(28,0)")
    return (total / F.lit(10 ** decimals).cast(f"decimal({decimals + 1},0)")).cast(f"decimal(38,{decimals})")
