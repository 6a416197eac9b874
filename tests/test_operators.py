"""Operators on small, hand-built inputs: conversion, headers, merges, slices, graphs.

Seller ids, products and file paths below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedrail.functions.conform import conform
from feedrail.operators import files as fops
from feedrail.operators.audit import exact_duplicates, key_audit
from feedrail.operators.sellers import explode_distinct_sellers
from feedrail.sources.manifest import partition_pairs


def _one(spark, text, dtype, width=None, mode="lenient"):
    df = spark.createDataFrame([(text,)], "s string")
    return df.select(conform(F.col("s"), dtype, width, mode).alias("v")).first().v


@pytest.mark.parametrize("text,dtype,width,want", [
    ("", "bigint", None, 0),
    ("\\N", "bigint", None, None),
    ("NULL", "bigint", None, None),
    ("12abc", "bigint", None, 12),
    (" 42", "bigint", None, 42),
    ("1,234.56", "decimal(20,2)", None, Decimal("1.00")),
    ("1e3", "bigint", None, 1000),
    ("1.5", "int", None, 2),
    ("-1.5", "int", None, -2),
    ("2.45", "int", None, 2),
    ("4.4499", "decimal(3,1)", None, Decimal("4.4")),
    ("1.005", "decimal(10,2)", None, Decimal("1.01")),
    ("4.45", "decimal(3,1)", None, Decimal("4.5")),
    ("123.4", "decimal(3,1)", None, Decimal("99.9")),
    ("-123.4", "decimal(3,1)", None, Decimal("-99.9")),
    ("abcdefg", "string", 5, "abcde"),
    ("true", "boolean", None, True),
    ("FALSE", "boolean", None, False),
    ("yes", "boolean", None, None),
    ("junk", "date", None, None),
    ("2023-13-01", "date", None, None),
    ("2023-02-03", "date", None, dt.date(2023, 2, 3)),
    ("n/a", "decimal(10,2)", None, Decimal("0.00")),
])
def test_lenient_conversion(spark, text, dtype, width, want):
    assert _one(spark, text, dtype, width) == want


@pytest.mark.parametrize("text,dtype,want", [
    ("", "bigint", None), ("12abc", "bigint", None), ("123.4", "decimal(3,1)", None),
    ("4.45", "decimal(3,1)", Decimal("4.5")), ("7", "bigint", 7),
])
def test_strict_conversion(spark, text, dtype, want):
    assert _one(spark, text, dtype, mode="null") == want


SALES = ("start_date,end_date,asin,is_available,category_rank,subcategory_rank,brand,name,image_url,price,"
         "review_count,ratings,breadcrumb_path_category_ids,ranking_category_ids,first_date_available,revenue,"
         "revenue_1p,revenue_3p,sales,sales_1p,sales_3p,seller_ids,seller_id_mode,seller_types")
ROOT = "version=2/format=csv/table=sales_estimates_weekly_v2/"
PART = "marketplace=us/root_category_id=1/year=2023/week=05/"


def _diffs(spark, rows):
    df = spark.createDataFrame(rows, "rel_path string, header string").withColumn(
        "feed", F.lit("sales_estimates_weekly_v2"))
    from feedrail.sources.manifest import with_path_columns

    return {r.rel_path: r for r in fops.header_diff(with_path_columns(df)).collect()}


def test_header_diff_cases(spark):
    names = SALES.split(",")
    reordered = ",".join(reversed(names))
    no_price = ",".join(n for n in names if n != "price")
    upper = SALES.replace(",asin,", ",ASIN,")
    rows = [
        (ROOT + PART + "exact.csv", SALES),
        (ROOT + PART + "reordered.csv", reordered),
        (ROOT + PART + "noprice.csv", no_price),
        (ROOT + PART + "upper.csv", upper),
        (ROOT + PART + "year.csv", SALES + ",year"),
        (ROOT + "marketplace=us/root_category_id=1/week=05/yearless.csv", SALES + ",year"),
        (ROOT + PART + "audit.csv", SALES + ",created_datetime"),
        (ROOT + PART + "repeat.csv", SALES + ",brand"),
        (ROOT + PART + "zero.csv", None),
        (ROOT + PART + "bom.csv", "\ufeff" + SALES + "\r"),
    ]
    d = _diffs(spark, rows)
    ok = {k.rsplit("/", 1)[1]: v.ok for k, v in d.items()}
    assert ok == {"exact.csv": True, "reordered.csv": True, "noprice.csv": False, "upper.csv": False,
                  "year.csv": False, "yearless.csv": True, "audit.csv": False, "repeat.csv": False,
                  "zero.csv": False, "bom.csv": True}
    assert d[ROOT + PART + "noprice.csv"].missing == ["price"]
    up = d[ROOT + PART + "upper.csv"]
    assert up.missing == ["asin"] and up.extra == ["ASIN"]
    assert d[ROOT + PART + "year.csv"].extra == ["year"]
    assert d[ROOT + PART + "repeat.csv"].extra == ["brand"]
    assert d[ROOT + PART + "zero.csv"].missing is None


def test_gate_blocks_only_its_feed(spark):
    diffs = spark.createDataFrame([("sales_estimates_weekly_v2", True), ("sales_estimates_weekly_v2_latest", False),
                                   ("sales_estimates_weekly_v2_latest", True)], "feed string, ok boolean")
    g = {r.feed: (r.passed, r.bad_files) for r in fops.table_gate(diffs, spark).collect()}
    assert g["sales_estimates_weekly_v2"] == (True, 0)
    assert g["sales_estimates_weekly_v2_latest"] == (False, 1)
    assert g["category_tree_v2"] == (True, 0)
    assert g["ALL"] == (False, 1)


def test_partition_pairs(spark):
    df = spark.createDataFrame([("f", ROOT + "marketplace=us/retry/week=5/x=a=b/a%20b=c/file=1.csv")],
                               "feed string, rel_path string").withColumn("feed", F.lit("sales_estimates_weekly_v2"))
    pairs = df.select(partition_pairs().alias("p")).first().p
    assert [(p.k, p.v) for p in pairs] == [("marketplace", "us"), ("week", "5"), ("x", "a=b"), ("a%20b", "c")]


def test_key_audit_and_duplicates(spark):
    df = spark.createDataFrame([("a", 1, 1, "x"), ("a", 1, 2, "x"), (None, 2, 3, "y"), ("b", 3, 4, "z")],
                               "k1 string, k2 int, line_no int, v string").withColumn("file_id", F.lit(7))
    audit = {(r.k1, r.k2): (r.rows, r.has_null) for r in key_audit(df, ["k1", "k2"]).collect()}
    assert audit == {("a", 1): (2, False), (None, 2): (1, True)}
    assert key_audit(df, ["k1", "k2"], allow_null=True).count() == 1
    dups = exact_duplicates(df.drop("k2").withColumnRenamed("k1", "asin")).collect()
    assert [(d.first_line_no, d.copies, d.files) for d in dups] == [(1, 2, 1)]


def test_scan_binds_by_name_or_position(spark):
    import os
    import tempfile

    from feedrail.sources.store import scan_csv

    root = tempfile.mkdtemp(prefix="scan-test-")
    rel = "version=2/format=csv/table=t/x=1/f.csv"
    os.makedirs(os.path.join(root, os.path.dirname(rel)))
    # A reordered header: b before a.
    with open(os.path.join(root, rel), "w") as fh:
        fh.write('b,a\r\n"2",1\r\n"",\\N\r\n')
    files = spark.createDataFrame([(rel, ["b", "a"])], "rel_path string, columns array<string>")
    by_name = [(r.line_no, r.a, r.b) for r in scan_csv(spark, root, files, ["a", "b"]).orderBy("line_no").collect()]
    assert by_name == [(1, "1", "2"), (2, "\\N", "")]
    by_pos = [(r.line_no, r.a, r.b) for r in
              scan_csv(spark, root, files, ["a", "b"], bind="position").orderBy("line_no").collect()]
    assert by_pos == [(1, "2", "1"), (2, "", "\\N")]


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    from feedrail.sources.tables import read_stored

    assert read_stored(spark, str(tmp_path / "none"), "a long") is None
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.parquet").write_bytes(b"deliberately not a Parquet file")
    with pytest.raises(Exception, match="part-0"):
        read_stored(spark, str(tmp_path / "damaged"))


def test_long_seller_ids_stay_apart(spark):
    ids = ["x" * 120 + end for end in "ab"]
    rows = spark.createDataFrame([("|".join(ids),)], "seller_id_mode string")
    assert sorted(r.seller_id for r in explode_distinct_sellers(rows).collect()) == ids


def test_components_of_a_long_chain(spark):
    from feedrail.operators.graph import connected_components

    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7), (900, 900)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert dict(map(tuple, found)) == {i: 0 for i in range(201)} | {500: 500, 501: 500}
