"""Approximate, sampled and model jobs against brute-force answers.

Product names below are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from feedrail.functions.text import normalise_text
from feedrail.plans import reports, weekly_sql

from .conftest import data_dir, duck

LOADED = "WITH " + weekly_sql.LOADED_SALES_CTE
FACT = "WITH fact AS (" + weekly_sql.WEEKLY_SELLER_FACT_SQL + ")"


def _shingles(name: str) -> set[str]:
    w = normalise_text(name).split(" ")
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def test_stratified_sample_sizes_and_repeatability(spark):
    root = data_dir("sf0.01")
    first = reports.stratified_product_sample_job(spark, root).collect()
    again = reports.stratified_product_sample_job(spark, root).collect()
    assert sorted(first) == sorted(again)
    pop = dict(duck(root).execute(LOADED + """
        SELECT marketplace || '/' || root_category_id, count(DISTINCT asin) FROM loaded GROUP BY 1""").fetchall())
    per = {}
    for r in first:
        per.setdefault(f"{r.marketplace}/{r.root_category_id}", set()).add(r.asin)
    assert {k: len(v) for k, v in per.items()} == {k: min(20, n) for k, n in pop.items()}


def test_approx_price_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    got = reports.approx_price_quantiles_job(spark, root).collect()
    exact = {(m, r): sorted(float(p) for p in ps) for m, r, ps in duck(root).execute(LOADED + """
        SELECT marketplace, root_category_id, list(price) FROM loaded WHERE price IS NOT NULL GROUP BY ALL""").fetchall()}
    assert len(got) == len(exact)
    for row in got:
        values = exact[(row.marketplace, row.root_category_id)]
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (q, v)
            err = min(abs(r - target) for r in ranks)
            assert err <= (0 if n <= 100 else 0.01 * n)


def test_approx_distinct_sellers_error(spark):
    root = data_dir("sf0.01")
    got = {(r.marketplace, r.year, r.week): r.sellers_est
           for r in reports.approx_distinct_sellers_job(spark, root).collect()}
    exact = {(m, y, w): n for m, y, w, n in duck(root).execute(FACT + """
        SELECT marketplace, year, week, count(DISTINCT seller_id) FROM fact WHERE seller_id <> '' GROUP BY ALL
    """).fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 20:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark):
    root = data_dir("sf0.01")
    got = {(r.marketplace, r.seller_id): r.rows_est for r in reports.heavy_hitter_sellers_job(spark, root).collect()}
    rows = duck(root).execute(FACT + """
        , c AS (SELECT marketplace, seller_id, count(*) AS c FROM fact WHERE seller_id <> '' GROUP BY ALL)
        SELECT marketplace, seller_id, c, sum(c) OVER (PARTITION BY marketplace) AS n FROM c""").fetchall()
    for m, s, c, n in rows:
        if c >= 0.01 * n:
            assert (m, s) in got and abs(got[(m, s)] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert (m, s) not in got


def test_brand_spellings_unite(spark):
    """Brands differ in case, white space and Unicode form; the names are made up."""
    rows = [("Acme", "A1"), ("Acme", "A2"), (" ACME ", "A2"), ("Ａcme", "A3"), ("Bolt", "A1"), ("Bolt", "A4"),
            (None, "A5"), ("Two  Words", "A6"), ("two words", "A6")]
    df = spark.createDataFrame(rows, "brand string, asin string")
    assert sorted(map(tuple, reports.brand_variants(df).collect())) == [
        ("acme", 3, 3, "Acme"), ("two words", 2, 1, "Two  Words")]


def test_brand_shares_of_a_week(spark):
    """Spellings add up, a NULL brand is a group of its own, and a week without revenue has no shares."""
    week = ("us", 1, 2023, "01")
    rows = [(*week, "Acme", 30), (*week, "ACME", 20), (*week, "Bolt", 40), (*week, None, 10), (*week, "Bolt", None),
            ("us", 1, 2023, "02", "Acme", None)]
    df = spark.createDataFrame(
        rows, "marketplace string, root_category_id bigint, year int, week string, brand string, revenue int")
    df = df.withColumn("revenue", F.col("revenue").cast("decimal(20,2)"))
    got = {(r.week, r.brand_key): r.share for r in reports.brand_share_weekly(df).collect()}
    assert got == {("01", "acme"): 0.5, ("01", "bolt"): 0.4, ("01", None): 0.1, ("02", "acme"): None}
    top = reports.brand_concentration(df).collect()
    assert [(r.week, r.brands, r.top_brand) for r in top] == [("01", 3, "acme")]
    assert math.isclose(top[0].hhi, 0.42)
