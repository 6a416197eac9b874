"""Jobs over the weekly sales feed: derived tables and per-row transforms.

Each ``*_job(spark, root)`` reads the tables of folder ``root`` and returns a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrail.functions.lists import (
    breadcrumb_level_ids,
    breadcrumb_path,
    first_element,
    token_count,
)
from feedrail.functions.money import equal_share
from feedrail.operators.loaded import loaded_rows
from feedrail.operators.sellers import explode_tokens
from feedrail.plans import derived
from feedrail.sources.tables import Tables
from feedrail.specs import MEASURES, WEEKLY_SALES


def loaded_sales(spark: SparkSession, root: str, keep_provenance: bool = False,
                 columns: list[str] | None = None) -> DataFrame:
    """Loaded weekly sales rows: one per complete sales key, first delivered wins.

    ``columns`` names the non-key columns the caller needs (default: all).
    """
    t = Tables(spark, root)
    return loaded_rows(t.weekly_estimates, t.feed_files, WEEKLY_SALES, keep_provenance=keep_provenance,
                       columns=columns)


def weekly_seller_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return derived.weekly_seller_fact(loaded_sales(spark, root, columns=derived.FACT_INPUT))


def product_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return derived.product_dimension(loaded_sales(spark, root, columns=derived.DIM_INPUT))


def product_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return derived.product_preview(loaded_sales(spark, root, columns=derived.DIM_INPUT))


def best_row_per_key_job(spark: SparkSession, root: str) -> DataFrame:
    best = derived.best_rows(loaded_sales(spark, root, columns=derived.BEST_INPUT), [])
    return best.select(
        "marketplace", "root_category_id", "asin", "year", "week", "start_date",
        "breadcrumb_path_category_ids", "seller_id_mode", "image_url",
    )


def _rows(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return Tables(spark, root).weekly_estimates.select("file_id", "line_no", *cols)


def explode_delimited_job(spark: SparkSession, root: str) -> DataFrame:
    rows = _rows(spark, root, "seller_id_mode")
    return explode_tokens(rows, "seller_id_mode", "token", "pos").select("file_id", "line_no", "pos", "token")


def token_count_job(spark: SparkSession, root: str) -> DataFrame:
    return _rows(spark, root, "seller_id_mode").select(
        "file_id", "line_no", token_count("seller_id_mode").alias("seller_num"))


def breadcrumb_path_job(spark: SparkSession, root: str) -> DataFrame:
    return _rows(spark, root, "breadcrumb_path_category_ids").select(
        "file_id", "line_no", breadcrumb_path("breadcrumb_path_category_ids").alias("category_path"))


def breadcrumb_levels_job(spark: SparkSession, root: str) -> DataFrame:
    bc = F.col("breadcrumb_path_category_ids")
    ids = breadcrumb_level_ids(bc)
    return _rows(spark, root, "breadcrumb_path_category_ids").select(
        "file_id", "line_no", first_element(bc).alias("category_name"),
        *[ids[k].alias(f"category_id{k}") for k in range(7)],
    )


def equal_allocation_job(spark: SparkSession, root: str) -> DataFrame:
    rows = _rows(spark, root, "seller_id_mode", *MEASURES)
    n = token_count("seller_id_mode")
    return rows.select(
        "file_id", "line_no", *[equal_share(m, n).alias(m) for m in MEASURES],
        F.col("revenue").alias("revenue_org"),
    )


def run_timestamp(ts: dt.datetime | None = None) -> dt.datetime:
    """The run's audit time: given, or now; whole seconds, no zone."""
    ts = ts or dt.datetime.now()
    return ts.replace(microsecond=0, tzinfo=None)


def stamp_audit(df: DataFrame, ts: dt.datetime) -> DataFrame:
    """Set ``created_datetime`` and ``modified_datetime`` to the run time."""
    lit = F.lit(run_timestamp(ts)).cast("timestamp_ntz")
    return df.withColumns({"created_datetime": lit, "modified_datetime": lit})


def column_defaults_job(spark: SparkSession, root: str, ts: dt.datetime | None = None) -> DataFrame:
    return stamp_audit(_rows(spark, root), run_timestamp(ts))
