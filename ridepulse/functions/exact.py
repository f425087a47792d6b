"""Sums of money amounts that are exact in any order of adding.

Amounts are stored as doubles, whose sums depend on their order: 0.1 + 0.2 is
not 0.3. Each amount is split into the decimal it is written as and a rest,
which is zero for every amount below a billion. Decimals are added, and only
the total becomes a double again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Room for every digit of a double, and for a billion amounts near the limit.
EXACT_TYPE = "decimal(36,18)"
EXACT_BELOW = 1e9


def exact_part(amount: Column) -> Column:
    """The amount as a decimal; zero where it is too large for one."""
    return F.when(F.abs(amount) < EXACT_BELOW, amount.cast(EXACT_TYPE)).otherwise(F.lit(0).cast(EXACT_TYPE))


def large_part(amount: Column) -> Column:
    """The amount where it is too large for a decimal, else zero."""
    return F.when(F.abs(amount) < EXACT_BELOW, F.lit(0.0)).otherwise(amount)


def exact_sum(name: str) -> Column:
    """Aggregate: the sum of a column of doubles without rounding in between."""
    return F.sum(exact_part(F.col(name))).cast("double") + F.sum(large_part(F.col(name)))
