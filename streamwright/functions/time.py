"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def completed_years(birth: Column, as_of: Column) -> Column:
    """Whole calendar years from ``birth`` to ``as_of``.

    The year difference, minus one when ``as_of``'s month and day come before the birth
    month and day; a 29 February birth completes its year on 1 March in other years.
    """
    before = ((F.month(as_of) < F.month(birth))
              | ((F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth))))
    return (F.year(as_of) - F.year(birth) - F.when(before, 1).otherwise(0)).cast("int")
