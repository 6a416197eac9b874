"""Jobs over the file manifest and the load ledger.

These answer questions about deliveries rather than about sales: which files
are pending, whether their headers fit, which partitions are incomplete or
late, and how the ledger lines up with the store. The manifest is the
``feed_files`` table of a table folder (one row per file in the store).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrail.operators import files as ops
from feedrail.sources.manifest import LEDGER_KEY, ledger_identity, pair_value, with_path_columns
from feedrail.sources.tables import Tables
from feedrail.specs import FEEDS, WEEKLY_SALES

# Time of the last load run recorded in the ledger of the given tables.
LAST_RUN = dt.datetime(2023, 12, 19, 0, 0, 0)


def _t(spark, root) -> Tables:
    return Tables(spark, root)


def pending_files_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.pending(t.feed_files, t.loaded_files).select("file_id", "feed", "rel_path")


def partition_values_job(spark: SparkSession, root: str) -> DataFrame:
    m = with_path_columns(_t(spark, root).feed_files)
    return m.select("file_id", F.posexplode("pairs").alias("pos", "p")).select(
        "file_id", F.col("pos").cast("int").alias("pos"), F.col("p.k").alias("key_name"), F.col("p.v").alias("value"))


def header_diff_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.header_diff(ops.pending(t.feed_files, t.loaded_files)).select(
        "rel_path", "feed", "missing", "extra", "ok")


def table_gate_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.table_gate(ops.header_diff(ops.pending(t.feed_files, t.loaded_files)), spark)


def ingest_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.ingest_counts(t.feed_files, t.loaded_files, spark)


def passing_pending(manifest: DataFrame, ledger: DataFrame, spark) -> DataFrame:
    """Pending files of feeds whose gate passes."""
    diffs = ops.header_diff(ops.pending(manifest, ledger))
    gate = ops.table_gate(diffs, spark).where("passed AND feed <> 'ALL'").select("feed")
    return diffs.join(gate, "feed", "left_semi")


def record_loaded_files_job(spark: SparkSession, root: str, ts: dt.datetime | None = None) -> DataFrame:
    t = _t(spark, root)
    files = passing_pending(t.feed_files, t.loaded_files, spark)
    out = ops.record_loaded(t.loaded_files, files, ts or dt.datetime.now())
    return out.select(*LEDGER_KEY, "created_datetime")


def partition_path_errors_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.partition_path_errors(_t(spark, root).feed_files)


def basename_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    """Base names shared across directories, or ledgered under other partitions.

    Distinct counts only: no per-name list is ever collected, so a base name
    repeated in every partition stays a cheap aggregation.
    """
    t = _t(spark, root)
    found = ledger_identity(ops.discovered(t.feed_files))
    led = t.loaded_files.select(*LEDGER_KEY)
    led_counts = led.groupBy("table_name", "file_name").agg(F.count("*").alias("ledger_rows"))
    identities = found.select(*LEDGER_KEY).unionByName(led).distinct()
    n_ids = identities.groupBy("table_name", "file_name").agg(F.count("*").alias("_ids"))
    own = found.join(led.distinct().withColumn("_own", F.lit(True)), list(LEDGER_KEY), "left")
    grp = own.groupBy("feed", "table_name", "file_name").agg(
        F.count_distinct("rel_path").alias("paths"),
        F.count_if(F.col("_own").isNull()).alias("_not_own"),
    )
    j = grp.join(led_counts, ["table_name", "file_name"], "left").join(n_ids, ["table_name", "file_name"], "left")
    ledger_rows = F.coalesce("ledger_rows", F.lit(0)).cast("bigint")
    in_ledger = ledger_rows > 0
    other = in_ledger & (F.col("_ids") >= 2)
    out = j.select(
        "feed", "file_name", F.col("paths").cast("bigint").alias("paths"), ledger_rows.alias("ledger_rows"),
        F.when(in_ledger, F.col("_not_own")).otherwise(0).cast("bigint").alias("skipped"),
        ((F.col("paths") >= 2) | other).alias("_keep"),
    )
    return out.where("_keep").drop("_keep")


def _row_counts(t: Tables) -> DataFrame:
    """Data lines per file, over the four feeds' row tables (combined map-side)."""
    parts = [t[f.row_table].select("file_id") for f in FEEDS]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return allrows.groupBy("file_id").agg(F.count("*").alias("lines"))


def partition_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    m = with_path_columns(t.feed_files)
    m = m.select("file_id", "feed", "header", "arrived_at",
                 *[pair_value("pairs", k).alias(k) for k in ("marketplace", "root_category_id", "year", "week")])
    m = m.join(_row_counts(t), "file_id", "left")
    key = ["feed", "marketplace", "root_category_id", "year", "week"]
    return m.groupBy(*key).agg(
        F.count("*").alias("files"),
        F.count_if(F.col("header").isNull()).alias("zero_byte"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


def iso_week_monday(year: F.Column, week: F.Column) -> F.Column:
    """Monday of ISO week ``week`` of ISO year ``year``."""
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    return F.date_add(F.date_sub(jan4, F.weekday(jan4)), (week - 1) * 7)


def late_file_report_job(spark: SparkSession, root: str, min_days: int = 7) -> DataFrame:
    m = with_path_columns(_t(spark, root).feed_files.where(F.col("feed") == WEEKLY_SALES.feed))
    m = m.select("file_id", "rel_path", "arrived_at",
                 pair_value("pairs", "year").try_cast("int").alias("year"),
                 pair_value("pairs", "week").try_cast("int").alias("week"))
    due = F.date_add(iso_week_monday(F.col("year"), F.col("week")), 7)
    m = m.where(F.col("year").isNotNull() & F.col("week").between(1, 53))
    out = m.withColumn("days_late", F.datediff(F.to_date("arrived_at"), due).cast("int"))
    return out.where(F.col("days_late") >= min_days).select("file_id", "rel_path", "year", "week", "arrived_at",
                                                            "days_late")


def missing_weeks_job(spark: SparkSession, root: str, first: tuple[int, int] = (2022, 1),
                      last: tuple[int, int] = (2023, 52)) -> DataFrame:
    """(marketplace, root) pairs and ISO weeks in ``[first, last]`` with no weekly file."""
    m = with_path_columns(_t(spark, root).feed_files.where(F.col("feed") == WEEKLY_SALES.feed))
    m = m.select(pair_value("pairs", "marketplace").alias("marketplace"),
                 pair_value("pairs", "root_category_id").try_cast("bigint").alias("root_category_id"),
                 pair_value("pairs", "year").try_cast("int").alias("year"),
                 pair_value("pairs", "week").try_cast("int").alias("week"))
    m = m.where(F.col("marketplace").isNotNull() & F.col("root_category_id").isNotNull())
    pairs = m.select("marketplace", "root_category_id").distinct()
    start = iso_week_monday(F.lit(first[0]), F.lit(first[1]))
    end = iso_week_monday(F.lit(last[0]), F.lit(last[1]))
    mondays = F.sequence(start, end, F.expr("INTERVAL 7 DAYS"))
    grid = pairs.select("*", F.explode(mondays).alias("monday")).select(
        "marketplace", "root_category_id",
        F.year(F.date_add("monday", 3)).alias("year"), F.weekofyear("monday").alias("week"))
    present = m.where(F.col("year").isNotNull() & F.col("week").isNotNull()).select(
        "marketplace", "root_category_id", "year", "week")
    return grid.join(present, ["marketplace", "root_category_id", "year", "week"], "left_anti")


def ledger_orphans_job(spark: SparkSession, root: str, last_run: dt.datetime = LAST_RUN) -> DataFrame:
    t = _t(spark, root)
    found = ledger_identity(ops.discovered(t.feed_files))
    led = t.loaded_files.select(*LEDGER_KEY)
    ledger_only = led.join(found.select(*LEDGER_KEY), list(LEDGER_KEY), "left_anti").distinct()
    file_only = found.where(F.col("arrived_at") < F.lit(last_run)).select(*LEDGER_KEY).join(
        led, list(LEDGER_KEY), "left_anti").distinct()
    return ledger_only.withColumn("side", F.lit("ledger_only")).unionByName(
        file_only.withColumn("side", F.lit("file_only")))


def header_variants_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    files = t.feed_files.where(F.col("header").isNotNull())
    pend = ops.pending(t.feed_files, t.loaded_files).select("file_id", F.lit(True).alias("_pending"))
    files = files.join(pend, "file_id", "left")
    files = files.withColumn("names", F.array_sort(F.split("header", ",", -1)))
    return files.groupBy("feed", "names").agg(
        F.count("*").alias("files"),
        F.count_if(F.coalesce("_pending", F.lit(False))).alias("pending"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )

