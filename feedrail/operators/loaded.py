"""Loaded rows: the raw table as a keyed load leaves it.

A feed's row table holds every data line of every delivered file. Loading
keeps, per primary key, the line from the file that arrived first (then the
smaller relative path, then the earlier line), cuts text to its declared
width and never stores a row with a NULL key part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrail.functions.conform import cut_text
from feedrail.operators.firsts import first_per_key
from feedrail.specs import WEEKLY_SALES, FeedSpec

PROVENANCE = ("file_id", "line_no", "arrived_at", "rel_path")


def cut_to_widths(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Cut every declared text column to its width."""
    cols = []
    for name in df.columns:
        try:
            c = spec.col(name)
        except KeyError:
            cols.append(F.col(name))
            continue
        cols.append(cut_text(F.col(name), c.width).alias(name) if c.width else F.col(name))
    return df.select(*cols)


def key_is_complete(spec: FeedSpec) -> F.Column:
    cond = F.lit(True)
    for k in spec.key:
        cond = cond & F.col(k).isNotNull()
    return cond


def with_arrival(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each row's file arrival time and relative path.

    ``files`` has one row per file; the join lets the optimizer broadcast it
    only when its measured size is under the broadcast threshold.
    """
    f = files.select("file_id", "arrived_at", "rel_path")
    return rows.join(f, "file_id", "left")


def arrival_order() -> list[F.Column]:
    """Winner ordering: first arrival, then relative path, then line."""
    return [
        F.col("arrived_at").isNull(), F.col("arrived_at"),
        F.col("rel_path").isNull(), F.col("rel_path"),
        F.col("line_no"),
    ]


def loaded_rows(rows: DataFrame, files: DataFrame, spec: FeedSpec = WEEKLY_SALES,
                keep_provenance: bool = True, columns: list[str] | None = None,
                buckets: tuple[int, str] | None = None) -> DataFrame:
    """One row per complete key, the first delivered, text cut to widths.

    ``columns`` limits the non-key columns carried to the result; the
    winning row is packed into the aggregation buffer, so carrying only what
    the caller uses keeps both the scan and the shuffle narrow. ``buckets``, a
    number and a key column, deals the rows as a table in such buckets needs
    them, so that the result can be stored without another shuffle.
    """
    data_cols = [c.name for c in spec.columns if c.name in rows.columns
                 and (columns is None or c.name in columns or c.name in spec.key)]
    r = rows.where(key_is_complete(spec)).select("file_id", "line_no", *data_cols)
    r = cut_to_widths(r, spec)
    r = with_arrival(r, files)
    if buckets:
        r = r.repartition(*buckets)
    out = first_per_key(r, list(spec.key), arrival_order())
    if not keep_provenance:
        out = out.drop(*PROVENANCE)
    return out
