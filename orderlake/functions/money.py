"""Money arithmetic: sum exactly in DECIMAL, round half-up, hand out DOUBLE at the edge.

Summing doubles depends on summation order, and engines round doubles differently at
half-cent ties. Money is therefore added as DECIMAL (exact, order independent) and cast
to DOUBLE only in the final projection of a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wide enough for sums of DECIMAL(12,2) over any realistic row count.
MONEY_SUM = T.DecimalType(32, 2)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c: str | Column) -> Column:
    """Exact cents of a money value; DOUBLE input is rounded half-up to the cent."""
    return _col(c).cast(MONEY_SUM)


def money_sum(c: str | Column) -> Column:
    """Exact sum of money values; NULLs skipped, NULL when all are NULL."""
    return F.sum(as_money(c))


def rounded(c: str | Column, places: int = 2) -> Column:
    """Half-up rounding of an exact value, returned as DOUBLE."""
    return F.round(_col(c), places).cast("double")


def to_double(c: str | Column) -> Column:
    return _col(c).cast("double")
