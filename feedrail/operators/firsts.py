"""One row per key: first by an ordering, or best by a descending ordering.

Both are a ``row_number`` window over the key filtered to the first row.
Spark plans this as a top-1 ``WindowGroupLimit`` that runs partially on the
map side before the shuffle and again after it, so a hot key holding a large
share of the rows is cut to one row per map task before anything moves;
only the winning rows are exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pick(df: DataFrame, key: Sequence[str], order: Sequence[Column], rank_col: str = "_first") -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per ``key``, the row that is smallest in ``order`` (ascending, NULL first)."""
    return _pick(df, key, [_as_col(o).asc_nulls_first() for o in order])


def best_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per ``key``, the row that is greatest in ``order`` (descending).

    NULL compares below every value, so a NULL ordering field loses.
    """
    return _pick(df, key, [_as_col(o).desc_nulls_last() for o in order])


def nulls_last_asc(c: Column | str) -> list[Column]:
    """Ordering fields that sort ``c`` ascending with NULLs after every value."""
    c = _as_col(c)
    return [c.isNull(), c]
