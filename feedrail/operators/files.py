"""Manifest operators: discovery, pending files, header checks, gate, ledger.

All take a manifest DataFrame (see ``feedrail.sources.manifest``) and the
load ledger; none reads file contents. Per-feed results come from
aggregations that combine map-side, so their cost is one small shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrail.sources.manifest import (
    LEDGER_KEY,
    declared_path_keys,
    expected_columns,
    feed_list,
    header_names,
    is_csv,
    ledger_identity,
    with_path_columns,
)
from feedrail.specs import PATH_KEY_COLS


def discovered(manifest: DataFrame) -> DataFrame:
    """Files a load considers: names ending in exactly ``.csv``."""
    return with_path_columns(manifest.where(is_csv("rel_path")))


def stored_names(ledger: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns of the ledger, to be joined without a broadcast.

    File names and partition values compress well, so Spark takes a stored ledger for much smaller than it is, and
    would send the names of a million files through its driver.
    """
    return ledger.select(*columns).hint("merge")


def pending(manifest: DataFrame, ledger: DataFrame, match: str = "basename") -> DataFrame:
    """Discovered files the ledger does not list.

    ``match="basename"`` (default) treats a file as loaded when its feed's
    ledger has any row with the same base name, whatever the partition.
    ``match="identity"`` also requires the same partition values.
    """
    found = discovered(manifest)
    if match == "basename":
        name = ["table_name", "file_name"]
        return found.join(stored_names(ledger, name), name, "left_anti")
    found = ledger_identity(found)
    return found.join(stored_names(ledger, LEDGER_KEY), list(LEDGER_KEY), "left_anti")


def header_diff(pending_files: DataFrame) -> DataFrame:
    """Missing and extra header names per pending file.

    expected = the feed's declared columns minus the keys in the file's own
    path. Extra names include names given twice and path keys repeated in
    the header. Case-sensitive; order ignored; lists sorted.
    """
    names = header_names("header")
    path_keys = F.transform(F.col("pairs"), lambda p: p["k"])
    expected = F.array_except(expected_columns(), path_keys)
    repeated = F.filter(F.array_distinct(names), lambda x: F.size(F.filter(names, lambda y: y == x)) > 1)
    missing = F.array_sort(F.array_except(expected, names))
    extra = F.array_sort(F.array_union(F.array_except(names, expected), repeated))
    has_header = F.col("header").isNotNull()
    out = pending_files.select(
        "*",
        F.when(has_header, missing).alias("missing"),
        F.when(has_header, extra).alias("extra"),
    )
    return out.withColumn("ok", has_header & (F.size("missing") == 0) & (F.size("extra") == 0))


def table_gate(diffs: DataFrame, spark) -> DataFrame:
    """Per feed: passes when every pending file is ok (or none is pending).

    Adds one ``'ALL'`` row that passes only when every feed does.
    """
    per = diffs.groupBy("feed").agg(F.count_if(~F.col("ok")).alias("bad_files"))
    feeds = feed_list(spark).join(per, "feed", "left").select(
        "feed", F.coalesce("bad_files", F.lit(0)).cast("bigint").alias("bad_files"))
    feeds = feeds.withColumn("passed", F.col("bad_files") == 0)
    total = feeds.agg(F.lit("ALL").alias("feed"), F.sum("bad_files").cast("bigint").alias("bad_files"),
                      F.bool_and("passed").alias("passed"))
    return feeds.select("feed", "passed", "bad_files").unionByName(total.select("feed", "passed", "bad_files"))


def ingest_counts(manifest: DataFrame, ledger: DataFrame, spark) -> DataFrame:
    found = discovered(manifest).groupBy("feed").agg(F.count("*").alias("found"))
    pend = pending(manifest, ledger).groupBy("feed").agg(F.count("*").alias("pending"))
    led = ledger.groupBy("table_name").agg(F.count("*").alias("ledger_rows"))
    feeds = feed_list(spark).withColumn("table_name", F.concat(F.lit("tb_"), "feed"))
    out = feeds.join(found, "feed", "left").join(pend, "feed", "left").join(led, "table_name", "left")
    return out.select("feed", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                for c in ("found", "ledger_rows", "pending")])


def ledger_rows_for(files: DataFrame, ts: dt.datetime) -> DataFrame:
    """Ledger rows for loaded files: path values with the ledger's defaults."""
    stamp = F.lit(ts.replace(microsecond=0, tzinfo=None)).cast("timestamp_ntz")
    rows = ledger_identity(files).select(*LEDGER_KEY)
    return rows.withColumns({"created_datetime": stamp, "modified_datetime": stamp})


def record_loaded(ledger: DataFrame, loaded_files: DataFrame, ts: dt.datetime) -> DataFrame:
    """The ledger after recording ``loaded_files``: prior rows unchanged, one row per key."""
    new = ledger_rows_for(loaded_files, ts).dropDuplicates(list(LEDGER_KEY))
    new = new.join(stored_names(ledger, LEDGER_KEY), list(LEDGER_KEY), "left_anti")
    return ledger.unionByName(new.select(*ledger.columns))


_INT_RE = r"^[+-]?[0-9]+$"


def partition_path_errors(manifest: DataFrame) -> DataFrame:
    """Files whose directory segments cannot be read as the feed's partition keys."""
    from feedrail.sources.manifest import dir_segments

    segs = dir_segments("feed", "rel_path")
    pairs = F.col("pairs")
    declared = declared_path_keys()

    def bad_value(p):
        k, v = p["k"], p["v"]
        return (
            ((k == "root_category_id") | (k == "year")) & ~v.rlike(_INT_RE)
        ) | ((k == "week") & ((F.length(v) < 1) | (F.length(v) > 3))) | (
            (k == "marketplace") & (F.length(v) > PATH_KEY_COLS["marketplace"].width))

    codes = F.array_compact(F.array(
        F.when(F.size(pairs) == 0, F.lit("no_partition")),
        F.when(F.exists(pairs, lambda p: ~F.array_contains(declared, p["k"])), F.lit("unknown_key")),
        F.when(F.exists(pairs, bad_value), F.lit("bad_value")),
        F.when(F.exists(segs, lambda s: ~s.contains("=")), F.lit("extra_segment")),
        F.when(F.exists(segs, lambda s: F.size(F.split(s, "=", -1)) > 2), F.lit("double_equals")),
    ))
    out = with_path_columns(manifest).select("file_id", "rel_path", F.array_sort(codes).alias("problems"))
    return out.where(F.size("problems") > 0)
