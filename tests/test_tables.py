"""Stored-table refreshes and backfills over two runs.

Products, sellers and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from feedrail.plans import derived

RAW = ("marketplace string, root_category_id bigint, year int, week string, start_date date, end_date date, "
       "asin string, is_available int, category_rank bigint, subcategory_rank bigint, brand string, name string, "
       "image_url string, price decimal(10,2), review_count bigint, ratings decimal(3,1), "
       "breadcrumb_path_category_ids string, first_date_available timestamp_ntz, revenue decimal(20,2), "
       "revenue_1p decimal(20,2), revenue_3p decimal(20,2), sales decimal(20,2), sales_1p decimal(20,2), "
       "sales_3p decimal(20,2), seller_id_mode string, seller_types string, created_datetime timestamp_ntz, "
       "modified_datetime timestamp_ntz")


def _raw(spark, rows, ts):
    out = []
    for week, start, bc, sellers, brand in rows:
        out.append(("us", 1, 2023, week, start, start + dt.timedelta(days=6), "P1", 1, 5, 2, brand, "n", "img",
                    Decimal("9.99"), 3, Decimal("4.5"), bc, None, Decimal("100.00"), None, None, Decimal("10.00"),
                    None, None, sellers, "FBA", ts, ts))
    return spark.createDataFrame(out, RAW)


def test_dimension_refresh_keeps_former_sellers_and_creation_time(spark):
    work = tempfile.mkdtemp(prefix="refresh-test-")
    t1, t2 = dt.datetime(2023, 1, 10), dt.datetime(2023, 2, 10)
    d1, d2 = dt.date(2023, 1, 2), dt.date(2023, 1, 9)
    first = _raw(spark, [("01", d1, "1|2", "A|B", "Acme")], t1)
    v1 = derived.refresh_stored(first, None, os.path.join(work, "v1"), table="dimension")
    assert {r.seller_id for r in v1.collect()} == {"A", "B"}
    # A better row (greater breadcrumb) now lists B and C and has no brand.
    second = first.unionByName(_raw(spark, [("02", d2, "1|3", "B|C", None)], t2))
    v2 = derived.refresh_stored(second, os.path.join(work, "v1"), os.path.join(work, "v2"), table="dimension")
    rows = {r.seller_id: r for r in v2.collect()}
    assert set(rows) == {"A", "B", "C"}
    assert rows["A"].brand == "Acme" and rows["A"].category_path == "1 > 2"
    assert rows["B"].brand is None and rows["B"].category_path == "1 > 3"
    assert rows["B"].created_datetime == t1 and rows["B"].modified_datetime == t2
    assert rows["C"].created_datetime == t2
    assert all(r.data_type == 0 for r in rows.values())


def test_audit_times_and_defaults(spark):
    from feedrail.plans import derived, weekly

    from .conftest import data_dir

    ts = dt.datetime(2023, 12, 26, 5, 6, 7, 890)
    stamped = weekly.column_defaults_job(spark, data_dir("sf0.001"), ts)
    whole = ts.replace(microsecond=0)
    assert stamped.dtypes[2:] == [("created_datetime", "timestamp_ntz"), ("modified_datetime", "timestamp_ntz")]
    assert [tuple(r) for r in stamped.select("created_datetime", "modified_datetime").distinct().collect()] == [(whole, whole)]
    loaded = weekly.loaded_sales(spark, data_dir("sf0.001")).where("seller_id_mode IS NULL")
    fact = derived.weekly_seller_fact(weekly.stamp_audit(loaded, ts), keep_audit=True)
    found = fact.select("seller_id", "created_datetime", "modified_datetime").distinct().collect()
    assert [tuple(r) for r in found] == [("", whole, whole)]


def test_record_loaded_files_is_idempotent(spark):
    from feedrail.operators import files as fops
    from feedrail.plans import files
    from feedrail.sources.manifest import LEDGER_KEY
    from feedrail.sources.tables import Tables

    from .conftest import data_dir

    root = data_dir("sf0.01")
    ts = dt.datetime(2023, 12, 26)
    t = Tables(spark, root)
    once = files.record_loaded_files_job(spark, root, ts)
    prior = t.loaded_files.select(*LEDGER_KEY, "created_datetime")
    assert prior.exceptAll(once).count() == 0
    assert once.groupBy(*LEDGER_KEY).count().where("count > 1").count() == 0
    new = once.exceptAll(prior)
    passing = files.passing_pending(t.feed_files, t.loaded_files, spark)
    assert new.count() == fops.ledger_rows_for(passing, ts).select(*LEDGER_KEY).distinct().join(
        prior.select(*LEDGER_KEY), list(LEDGER_KEY), "left_anti").count()
    ledger_after = once.withColumn("modified_datetime", F.col("created_datetime"))
    twice = fops.record_loaded(ledger_after, passing, ts).select(*LEDGER_KEY, "created_datetime")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    assert all(r.created_datetime == ts for r in new.collect())
