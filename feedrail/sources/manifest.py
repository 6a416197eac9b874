"""The file manifest: one row per file in the store, with path-derived columns.

A manifest has at least ``feed`` and ``rel_path`` (relative to the store
root, ending in the file name); ``header``, ``arrived_at`` and ``file_id``
are used when present. It comes either from listing a store on disk
(``feedrail.sources.store.list_files``) or from a table that records the
store's files. Everything here is column expressions over that DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrail.specs import FEEDS, LEDGER_DEFAULTS, STORE_PREFIX

CSV_SUFFIX = ".csv"
BOM = "\ufeff"  # UTF-8 byte-order mark as read into text


def feed_root(feed: Column | str) -> Column:
    f = F.col(feed) if isinstance(feed, str) else feed
    return F.concat(F.lit(STORE_PREFIX), f, F.lit("/"))


def table_name(feed: Column | str) -> Column:
    """The raw table a feed loads into, as the ledger names it."""
    f = F.col(feed) if isinstance(feed, str) else feed
    return F.concat(F.lit("tb_"), f)


def file_name(rel_path: Column | str = "rel_path") -> Column:
    p = F.col(rel_path) if isinstance(rel_path, str) else rel_path
    return F.substring_index(p, "/", -1)


def is_csv(rel_path: Column | str = "rel_path") -> Column:
    """Case-sensitive ``.csv`` suffix: ``.CSV`` and ``.csv.gz`` do not count."""
    p = F.col(rel_path) if isinstance(rel_path, str) else rel_path
    return p.endswith(CSV_SUFFIX)


def below_root(feed: str = "feed", rel_path: str = "rel_path") -> Column:
    root = feed_root(feed)
    p = F.col(rel_path)
    return F.when(p.startswith(root), F.substring(p, F.length(root) + 1, F.lit(1 << 30)))


def dir_segments(feed: str = "feed", rel_path: str = "rel_path") -> Column:
    """Directory segments below the feed root (the file name excluded)."""
    parts = F.split(below_root(feed, rel_path), "/", -1)
    return F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))


def partition_pairs(feed: str = "feed", rel_path: str = "rel_path") -> Column:
    """``array<struct<k, v>>`` of the path's ``key=value`` segments, in path order.

    Segments without ``=`` are skipped; a segment splits at its first ``=``;
    values stay as written (no percent decoding).
    """
    segs = F.filter(dir_segments(feed, rel_path), lambda s: s.contains("="))
    return F.transform(
        segs,
        lambda s: F.struct(
            F.substring_index(s, "=", 1).alias("k"),
            F.substring(s, F.instr(s, "=") + 1, F.lit(1 << 30)).alias("v"),
        ),
    )


def pair_value(pairs: Column | str, key: str) -> Column:
    """Value of the first pair named ``key``, or NULL when the path lacks it."""
    p = F.col(pairs) if isinstance(pairs, str) else pairs
    return F.get(F.filter(p, lambda x: x["k"] == key), 0)["v"]


def with_path_columns(df: DataFrame, feed: str = "feed", rel_path: str = "rel_path") -> DataFrame:
    """Add ``file_name``, ``table_name`` and ``pairs`` to a manifest."""
    return df.withColumns({
        "file_name": file_name(rel_path),
        "table_name": table_name(feed),
        "pairs": partition_pairs(feed, rel_path),
    })


def ledger_identity(df: DataFrame, pairs: str = "pairs") -> DataFrame:
    """Add typed ledger partition values from the path, with the ledger's defaults."""
    return df.withColumns({
        "marketplace": F.coalesce(pair_value(pairs, "marketplace"), F.lit(LEDGER_DEFAULTS["marketplace"])),
        "root_category_id": F.coalesce(pair_value(pairs, "root_category_id").try_cast("bigint"),
                                       F.lit(LEDGER_DEFAULTS["root_category_id"]).cast("bigint")),
        "year": F.coalesce(pair_value(pairs, "year").try_cast("int"), F.lit(LEDGER_DEFAULTS["year"]).cast("int")),
        "week": F.coalesce(pair_value(pairs, "week"), F.lit(LEDGER_DEFAULTS["week"])),
    })


LEDGER_KEY = ("table_name", "marketplace", "root_category_id", "year", "week", "file_name")


def header_names(header: Column | str = "header") -> Column:
    """Header split on commas, a leading byte-order mark and a trailing CR removed."""
    h = F.col(header) if isinstance(header, str) else header
    clean = F.regexp_replace(F.regexp_replace(h, "^" + BOM, ""), "\r$", "")
    return F.split(clean, ",", -1)


def feed_case(values: dict[str, Column]) -> Column:
    """A column that takes ``values[feed]`` per row's feed (NULL for unknown feeds)."""
    out = None
    for name, v in values.items():
        out = F.when(F.col("feed") == name, v) if out is None else out.when(F.col("feed") == name, v)
    return out


def expected_columns() -> Column:
    """Per feed, every declared column of its raw table (path keys included)."""
    return feed_case({f.feed: F.array(*[F.lit(c.name) for c in f.columns]) for f in FEEDS})


def declared_path_keys() -> Column:
    return feed_case({f.feed: F.array(*[F.lit(k) for k in f.path_keys]) for f in FEEDS})


def feed_list(spark) -> DataFrame:
    """The declared feeds, one row each (a fixed, four-row configuration table)."""
    return spark.createDataFrame([(f.feed,) for f in FEEDS], "feed string")
