"""Keys for single rows of tables whose ids may be missing or repeated, and places of rows in an order."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrail.session import scratch_path

ROW = "row_number"
#: Type of the keys that sort rows by id: the id times ``_SPAN``, plus the row's number.
KEY = "decimal(38,0)"
_SPAN = Decimal(10**19)
#: Stands for a missing id, and is larger than all others.
_NO_ID = Decimal(2**63)


def stored(rows: DataFrame, name: str = "rows") -> DataFrame:
    """A copy in the shared scratch folder: later steps read it instead of computing ``rows`` again."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def numbered(documents: DataFrame) -> DataFrame:
    """A stored copy with a number for each row in column ``ROW``, so that all later reads see the same numbers."""
    return stored(documents.withColumn(ROW, F.monotonically_increasing_id()))


def placed(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """A stored copy with ``place``, each row's number in its group from 0, and ``members``, the group's rows.

    Rows are ascending in ``order``, NULL first; NULL groups are groups like any other. Rows are dealt out
    by ranges of group and order, so a group of any size is spread over many tasks; only the number of
    rows of each group in each range is summed up.
    """
    sorted_rows = rows.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    # The upper bits of these numbers are the range, the lower ones count its rows.
    own = stored(sorted_rows.withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.shiftright("at", 33)))
    group = Window.partitionBy(*(f"own_{g}" for g in groups))
    runs = own.groupBy(*(F.col(g).alias(f"own_{g}") for g in groups), F.col("range").alias("own_range")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(group.orderBy("own_range").rowsBetween(Window.unboundedPreceding, -1))
    runs = stored(runs.withColumn("before", F.coalesce(before, F.lit(0))).withColumn("members", F.sum("n").over(group)))
    same = reduce(Column.__and__, (own[g].eqNullSafe(runs[f"own_{g}"]) for g in groups), own["range"] == runs.own_range)
    return own.join(runs, same).select(*rows.columns, (F.col("at") - F.col("first") + F.col("before")).alias("place"),
                                       "members")


def row_key(id_column: str) -> Column:
    """Unique key of each numbered row, in the order of whole-number ids; rows without an id come last."""
    own = F.coalesce(F.col(id_column).cast("long").cast("decimal(19,0)"), F.lit(_NO_ID))
    return (own * F.lit(_SPAN) + F.col(ROW).cast("decimal(19,0)")).cast(KEY)


def id_of(key: str) -> Column:
    """The id in a key, or NULL if its row has none."""
    return F.expr(f"CASE WHEN {key} < {2**63 * 10**19}BD THEN ({key} - pmod({key}, {10**19}BD)) div {10**19}BD END")
