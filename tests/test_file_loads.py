"""Loads of small CSV stores; all file contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from feedrail.operators.files import pending
from feedrail.plans import ingest
from feedrail.sources.store import list_files, read_headers
from feedrail.specs import WEEKLY_SALES


def deliver(store, name, arrived, week="01", **cells):
    """A weekly file with one line, as if it had arrived at a given second."""
    folder = (store / "version=2/format=csv" / f"table={WEEKLY_SALES.feed}"
              / f"marketplace=us/root_category_id=1/year=2023/week={week}")
    folder.mkdir(parents=True, exist_ok=True)
    line = {"asin": "B001", "start_date": "2023-01-02", "end_date": "2023-01-08"} | cells
    names = WEEKLY_SALES.csv_names
    (folder / name).write_text(",".join(names) + "\n" + ",".join(line.get(n, "") for n in names) + "\n")
    os.utime(folder / name, (arrived, arrived))


def test_repeated_load_quarantines_a_line_once(spark, tmp_path):
    store, raw, ledger, quarantine = (str(tmp_path / n) for n in ("store", "raw", "ledger", "quarantine"))
    deliver(tmp_path / "store", "a.csv", 1_700_000_000, start_date="no date")
    for _ in range(2):
        ingest.load_feed(spark, store, WEEKLY_SALES, raw, ledger, write_ledger=False, quarantine_path=quarantine)
    assert spark.read.parquet(quarantine).count() == 1
    assert spark.read.parquet(raw).count() == 0


def test_loads_at_once_store_each_key_once(spark, tmp_path):
    """Both loads have listed the same files before either stores a row; a file that comes later is for the second."""
    store, raw, ledger = (str(tmp_path / n) for n in ("store", "raw", "ledger"))
    for i in range(4):
        deliver(tmp_path / "store", f"{i}.csv", 1_700_000_000, asin=f"B{i // 2}", revenue=f"{i}.00")
    first = ingest.check_pending(spark, store, WEEKLY_SALES, ledger)
    deliver(tmp_path / "store", "9.csv", 1_700_000_000, asin="B9")
    second = ingest.check_pending(spark, store, WEEKLY_SALES, ledger)
    with ThreadPoolExecutor(2) as pool:
        loads = [x.result() for x in [pool.submit(ingest.load_feed, spark, store, WEEKLY_SALES, raw, ledger, pending=p)
                                      for p in (first, second)]]
    assert sorted((r.asin, r.revenue) for r in spark.read.parquet(raw).collect() if r.asin != "B9") == [("B0", 0), ("B1", 2)]
    assert spark.read.parquet(raw).count() == 3
    assert sorted(r.file_name for r in spark.read.parquet(ledger).collect()) == ["0.csv", "1.csv", "2.csv", "3.csv", "9.csv"]
    assert sum(x.files_loaded for x in loads) == 5


def test_ledger_is_not_sent_through_sparks_driver(spark):
    """A small stored ledger can hold the names of very many files."""
    files = spark.createDataFrame([(WEEKLY_SALES.feed, "a/b.csv")], "feed string, rel_path string")
    ledger = spark.createDataFrame([], ingest.LEDGER_SCHEMA)
    for match in ("basename", "identity"):
        found = pending(files, ledger, match)
        assert found.count() == 1
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_path_values_need_no_second_pass_over_the_files(spark, tmp_path):
    deliver(tmp_path, "a.csv", 1_700_000_000, revenue="10.00")
    files = read_headers(list_files(spark, str(tmp_path), WEEKLY_SALES.feed, ranked=False), str(tmp_path))
    lines = ingest.typed_lines(spark, str(tmp_path), files, WEEKLY_SALES)
    assert "Join" not in lines._jdf.queryExecution().toString()
    assert [(r.marketplace, r.root_category_id, r.year, r.week) for r in lines.collect()] == [("us", 1, 2023, "01")]
