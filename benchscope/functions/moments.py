"""Second moments from exact sums, safe for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def centred_sum(n: Column, products: Column, left: Column, right: Column) -> Column:
    """``n * products - left * right`` as a double.

    Exact while the products fit in 38 digits; beyond that each factor is
    rounded to double precision first.
    """
    exact = F.try_subtract(F.try_multiply(n.cast("decimal(20,0)"), products), F.try_multiply(left, right))
    as_double = (n.cast("double") * products.cast("double") - left.cast("double") * right.cast("double"))
    return F.coalesce(exact.cast("double"), as_double)
