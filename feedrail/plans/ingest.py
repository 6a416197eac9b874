"""Validated, incremental loading of CSV feeds into keyed raw tables.

One load of one feed:

1. list the feed's ``.csv`` files;
2. drop files the ledger already lists (by base name, as the ledger does);
3. read only the header of each pending file and compare it with the
   declared columns (missing and extra names, case-sensitive, any order);
4. gate: one bad pending file blocks the whole feed; other feeds still load;
5. read the passing files' data lines, binding columns by header name, and
   convert cell text to the declared types (lenient rules);
6. quarantine lines whose key is NULL after conversion;
7. keep, per key, the earliest line by file path then line, skip keys the
   raw table already holds, and append the rest with the run's audit time;
8. only then record each loaded file in the ledger.

Several loads may run at once. Each reads its files on its own, but steps 7
and 8 are taken in turns: a load that gets its turn leaves out the files that
others have recorded since it listed them.

Because data is written before the ledger and step 7 skips stored keys, a
load stopped between steps 7 and 8 can simply be run again: nothing is
duplicated and the ledger ends with one row per file.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrail.functions.conform import conform
from feedrail.operators import files as fops
from feedrail.operators.firsts import first_per_key
from feedrail.operators.loaded import cut_to_widths, key_is_complete
from feedrail.plans.weekly import run_timestamp
from feedrail.sources.manifest import LEDGER_KEY, pair_value, with_path_columns
from feedrail.sources.store import list_files, read_headers, scan_csv
from feedrail.sources.turns import turn
from feedrail.specs import FEEDS, FeedSpec
from feedrail.sources.tables import read_stored

LEDGER_SCHEMA = ("table_name string, marketplace string, root_category_id bigint, year int, week string, "
                 "file_name string, created_datetime timestamp_ntz, modified_datetime timestamp_ntz")


def raw_schema(spec: FeedSpec) -> str:
    cols = [f"{c.name} {c.dtype}" for c in spec.columns]
    return ", ".join(cols + ["created_datetime timestamp_ntz", "modified_datetime timestamp_ntz"])


def apply_cells(rows: DataFrame, cells: DataFrame, spec: FeedSpec, mode: str = "lenient") -> DataFrame:
    """Replace values that were delivered as cell text with their conversion.

    ``cells`` holds (file_id, line_no, column_name, cell_text) for cells
    whose typed value is unknown; each is converted by the declared type.
    """
    names = [c.name for c in spec.columns if c.name in rows.columns]
    wide = cells.where(F.col("column_name").isin(*names)).groupBy("file_id", "line_no").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "cell_text"))).alias("_cells"))
    r = rows.join(wide, ["file_id", "line_no"], "left")
    out = []
    for c in rows.columns:
        if c in names:
            col = spec.col(c)
            text = F.try_element_at(F.col("_cells"), F.lit(c))
            out.append(F.when(text.isNotNull(), conform(text, col.dtype, col.width, mode)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return r.select(*out)


def header_checks(pending: DataFrame, store_root: str) -> DataFrame:
    """Per pending file: header names, read error, missing and extra names, ok."""
    heads = read_headers(pending, store_root)
    p = pending.join(heads.hint("merge"), "rel_path", "left")
    p = with_path_columns(p).withColumn("header", F.when(F.col("columns").isNotNull(),
                                                            F.array_join("columns", ",")))
    return fops.header_diff(p)


def problem_text() -> F.Column:
    miss = F.when(F.size("missing") > 0, F.concat(F.lit("missing: "), F.array_join("missing", ", ")))
    extra = F.when(F.size("extra") > 0, F.concat(F.lit("extra: "), F.array_join("extra", ", ")))
    return F.when(F.col("error").isNotNull() | F.col("header").isNull(), F.lit("unreadable")).when(
        ~F.col("ok"), F.concat_ws("; ", miss, extra))


def typed_lines(spark: SparkSession, store_root: str, files: DataFrame, spec: FeedSpec,
                mode: str = "lenient", bind: str = "name") -> DataFrame:
    """Data lines of passing files as typed rows with ``rel_path`` and ``line_no``.

    Path values come from each file's path; CSV values bind by name. Cell
    text is converted by the declared type and cut to its width.
    """
    text = scan_csv(spark, store_root, files.select("rel_path", "columns"), spec.csv_names, bind)
    text = with_path_columns(text.withColumn("feed", F.lit(spec.feed)))
    cols = []
    for c in spec.path_cols:
        cols.append(conform(pair_value("pairs", c.name), c.dtype, c.width, mode).alias(c.name))
    for c in spec.csv_cols:
        cols.append(conform(F.col(c.name), c.dtype, c.width, mode).alias(c.name))
    return text.select("rel_path", "line_no", *cols)


@dataclass
class FeedLoad:
    """The outcome of one feed load."""

    feed: str
    checks: DataFrame  # one row per pending file: rel_path, columns, error, missing, extra, ok
    passed: bool
    appended: DataFrame  # rows this run appended (read back from the raw table)
    rejects: DataFrame  # lines whose key is NULL after conversion
    files_found: int
    files_pending: int
    files_loaded: int
    rows_read: int


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    stored = read_stored(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def append_new(winners: DataFrame, spec: FeedSpec, raw_path: str, ts: dt.datetime, with_source: bool = False,
               weeks: list[dt.date] | None = None) -> None:
    """Append to the raw table the rows (one per key) whose key it lacks, with the run's audit time.

    ``weeks``: the different ``end_date`` of ``winners``, if known. Stored keys of other weeks are not read then: every
    load stores few weeks, so most files of the table are skipped by their statistics.
    """
    stamp = F.lit(ts).cast("timestamp_ntz")
    raw = _read_or_empty(winners.sparkSession, raw_path, raw_schema(spec))
    if weeks is not None:
        raw = raw.where(F.col("end_date").isin(weeks))
    new = winners.join(raw.select(*spec.key), list(spec.key), "left_anti")
    new.select(*[c.name for c in spec.columns], *(("rel_path", "line_no") if with_source else ())).withColumns(
        {"created_datetime": stamp, "modified_datetime": stamp}).write.mode("append").parquet(raw_path)


def record_files(files: DataFrame, ledger_path: str, ts: dt.datetime) -> None:
    """Append a ledger row for each loaded file that the ledger lacks."""
    ledger = _read_or_empty(files.sparkSession, ledger_path, LEDGER_SCHEMA)
    rows = fops.ledger_rows_for(files.select("feed", "table_name", "rel_path", "file_name", "pairs"), ts)
    rows = rows.dropDuplicates(list(LEDGER_KEY)).join(
        fops.stored_names(ledger, LEDGER_KEY), list(LEDGER_KEY), "left_anti")
    rows.select(*[c.split()[0] for c in LEDGER_SCHEMA.split(", ")]).write.mode("append").parquet(ledger_path)


@dataclass
class PendingFiles:
    """What a load found: the number of listed files, and the header checks of the pending ones."""

    checks: DataFrame
    files_found: int
    files_pending: int


def check_pending(spark: SparkSession, store_root: str, spec: FeedSpec, ledger_path: str, only: DataFrame | None = None,
                  files: DataFrame | None = None, match: str = "basename") -> PendingFiles:
    """List a feed's files and check the headers of those that the ledger lacks. See ``load_feed`` for the arguments."""
    ledger = _read_or_empty(spark, ledger_path, LEDGER_SCHEMA)
    found = (files if files is not None else list_files(spark, store_root, spec.feed, ranked=False)).cache()
    pend = fops.pending(found, ledger, match).select("feed", "rel_path", "file_name")
    if only is not None:
        pend = pend.join(only.select("rel_path"), "rel_path", "left_semi")
    checks = header_checks(pend, store_root).cache()
    return PendingFiles(checks, found.count(), checks.count())


def load_feed(spark: SparkSession, store_root: str, spec: FeedSpec, raw_path: str, ledger_path: str,
              ts: dt.datetime | None = None, write_ledger: bool = True, only: DataFrame | None = None,
              mode: str = "lenient", files: DataFrame | None = None,
              quarantine_path: str | None = None, bind: str = "name", match: str = "basename",
              with_source: bool = False, pending: PendingFiles | None = None) -> FeedLoad:
    """Load one feed's pending files into the raw table at ``raw_path``.

    ``only`` restricts the run to some pending files (by ``rel_path``).
    ``write_ledger=False`` stops after the data is appended, as an
    interrupted run would. ``files`` (feed, rel_path, file_name) replaces the
    listing, e.g. with the files a stream has just seen. Lines whose key is
    NULL after conversion never reach the raw table; with ``quarantine_path``
    they are appended there (path, line, key columns, run time) before the
    data append. ``bind="position"`` binds CSV fields by position instead of
    by header name. ``match="identity"`` takes a file for loaded only when its
    partition values are in the ledger too, not just its base name.
    ``with_source`` also stores each row's ``rel_path`` and ``line_no``.
    ``pending`` is what ``check_pending`` found earlier for the same arguments.
    """
    ts = run_timestamp(ts)
    stamp = F.lit(ts).cast("timestamp_ntz")
    found = pending or check_pending(spark, store_root, spec, ledger_path, only, files, match)
    checks = found.checks
    passed = checks.where(~F.col("ok")).isEmpty()
    raw = _read_or_empty(spark, raw_path, raw_schema(spec))
    empty_rejects = spark.createDataFrame([], "rel_path string, line_no int")
    if not passed or found.files_pending == 0:
        return FeedLoad(spec.feed, checks, passed, raw.where(F.lit(False)), empty_rejects, found.files_found,
                        found.files_pending, 0, 0)

    lines = typed_lines(spark, store_root, checks, spec, mode, bind).cache()
    rows_read = lines.count()
    rejects = lines.where(~key_is_complete(spec)).select("rel_path", "line_no", *spec.key)
    weeks = [r[0] for r in lines.select("end_date").where("end_date IS NOT NULL").distinct().collect()]
    with turn(spark, f"{ledger_path.rstrip('/')}-turns"):
        # Another load may have recorded some of these files meanwhile.
        ledger = _read_or_empty(spark, ledger_path, LEDGER_SCHEMA)
        own = fops.pending(checks.select("feed", "rel_path"), ledger, match).select(
            "feed", "table_name", "rel_path", "file_name", "pairs").cache()
        n_own = own.count()
        mine = lines if n_own == found.files_pending else lines.join(own.select("rel_path"), "rel_path", "left_semi")
        if quarantine_path:
            kept = _read_or_empty(spark, quarantine_path, "rel_path string, line_no int")
            # A stopped load that is run again meets the same lines.
            rejects.join(kept, ["rel_path", "line_no"], "left_anti").withColumn("rejected_at", stamp).write.mode(
                "append").parquet(quarantine_path)
        if n_own:
            complete = cut_to_widths(mine.where(key_is_complete(spec)), spec)
            winners = first_per_key(complete, list(spec.key), [F.col("rel_path"), F.col("line_no")])
            append_new(winners, spec, raw_path, ts, with_source, weeks)
            if write_ledger:
                record_files(own, ledger_path, ts)
        own.unpersist()
    appended = _read_or_empty(spark, raw_path, raw_schema(spec)).where(F.col("created_datetime") == stamp)
    lines.unpersist()
    return FeedLoad(spec.feed, checks, True, appended, rejects, found.files_found, found.files_pending, n_own, rows_read)


def load_all_feeds(spark: SparkSession, store_root: str, raw_paths: dict[str, str], ledger_path: str,
                   ts: dt.datetime | None = None, match: str = "basename") -> list[FeedLoad]:
    """Load every feed's pending files; a bad file blocks its own feed only. ``raw_paths`` is keyed by feed."""
    ts = run_timestamp(ts)
    return [load_feed(spark, store_root, spec, raw_paths[spec.feed], ledger_path, ts, match=match) for spec in FEEDS]


def recover_skipped_files(spark: SparkSession, store_root: str, spec: FeedSpec, raw_path: str, ledger_path: str,
                          ts: dt.datetime | None = None, quarantine_path: str | None = None) -> FeedLoad:
    """Load the files that never loaded because the ledger has their base name from another directory.

    They pass the same checks as any load and are then recorded under their own
    partition values, so a second run finds nothing to recover. Appended rows
    keep their ``rel_path`` and ``line_no``.
    """
    found = list_files(spark, store_root, spec.feed, ranked=False).cache()
    ledger = _read_or_empty(spark, ledger_path, LEDGER_SCHEMA)
    skipped = fops.pending(found, ledger, "identity").select("rel_path").join(
        fops.pending(found, ledger).select("rel_path"), "rel_path", "left_anti")
    return load_feed(spark, store_root, spec, raw_path, ledger_path, ts, only=skipped, files=found,
                     quarantine_path=quarantine_path, match="identity", with_source=True)


def ledger_from_table(spark: SparkSession, ledger: DataFrame, ledger_path: str) -> str:
    """Store an existing ledger table as the load ledger at ``ledger_path``."""
    ledger.select(*[c.split()[0] for c in LEDGER_SCHEMA.split(", ")]).write.parquet(ledger_path)
    return ledger_path


def ingest_report(loads: list[FeedLoad], spark: SparkSession) -> DataFrame:
    rows = [(x.feed, x.files_found, x.files_pending, x.passed, x.files_loaded, x.rows_read) for x in loads]
    return spark.createDataFrame(rows, "feed string, files_found bigint, files_pending bigint, passed boolean, "
                                       "files_loaded bigint, rows_read bigint")

