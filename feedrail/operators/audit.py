"""Key and duplicate audits over a row table.

All are aggregations on the audited columns; partial aggregation runs on the
map side, so a key repeated many times costs one combined row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_audit(df: DataFrame, key: Sequence[str], allow_null: bool = False) -> DataFrame:
    """Key values that repeat or have a NULL part (NULL parts group together).

    With ``allow_null`` keys containing a NULL part are not reported, which
    matches a unique index rather than a primary key.
    """
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    out = df.groupBy(*key).agg(F.count("*").alias("rows")).withColumn("has_null", has_null)
    bad = (F.col("rows") > 1) | F.col("has_null")
    if allow_null:
        bad = (F.col("rows") > 1) & ~F.col("has_null")
    return out.where(bad)


def value_columns(df: DataFrame, ignore: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in ignore]


def key_conflicts(df: DataFrame, key: Sequence[str], ignore: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """Keys delivered with two or more distinct value sets (exact copies are one).

    Repeated keys are found on the key columns alone; only their rows are read
    in full and compared.
    """
    complete = F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
    rows = df.where(complete)
    vals = [c for c in value_columns(rows, ignore) if c not in key]
    repeated = rows.groupBy(*key).agg(F.count("*").alias("_n")).where("_n > 1").select(*key)
    found = rows.join(repeated, list(key), "left_semi").groupBy(*key).agg(
        F.count_distinct(F.struct(*vals)).alias("versions"), F.count("*").alias("deliveries"),
        F.count_distinct(F.struct("file_id")).alias("files"))
    return found.where("versions > 1")


def exact_duplicates(df: DataFrame, ignore: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """Groups of two or more rows equal on every column but ``ignore``.

    NULLs compare equal. Reports the first (file_id, line_no) of the group,
    the group size and the number of distinct files.
    """
    vals = value_columns(df, ignore)
    groups = df.groupBy(*vals).agg(
        F.min(F.struct("file_id", "line_no")).alias("_first"), F.count("*").alias("copies"),
        F.count_distinct("file_id").alias("files"))
    return groups.where(F.col("copies") >= 2).select(
        F.col("_first.file_id").alias("first_file_id"), F.col("_first.line_no").alias("first_line_no"),
        *[c for c in vals], "copies", "files")
