"""Equal allocation of measures among a row's sellers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def equal_share(measure: Column | str, n: Column | str, precision: int = 20, scale: int = 2) -> Column:
    """``measure / n`` rounded half away from zero to ``scale`` decimals.

    Each share is rounded on its own; the remainder is not redistributed, so
    100.00 split three ways gives 33.33 per seller. NULL in either gives NULL.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    k = F.col(n) if isinstance(n, str) else n
    return F.round(m / k.cast(T.DecimalType(10, 0)), scale).cast(T.DecimalType(precision, scale))
