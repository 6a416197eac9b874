"""Weekly-feed jobs against their reference SQL, plus hand-worked edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedrail.functions.lists import breadcrumb_level_ids, breadcrumb_path, first_element, token_count
from feedrail.functions.money import equal_share
from feedrail.operators.sellers import explode_distinct_sellers, explode_tokens
from feedrail.plans import weekly, weekly_sql
from feedrail.plans.derived import best_rows

from .conftest import assert_same, data_dir, duck

CASES = [
    ("weekly_seller_fact", weekly.weekly_seller_fact_job, weekly_sql.WEEKLY_SELLER_FACT_SQL),
    ("product_dimension", weekly.product_dimension_job, weekly_sql.PRODUCT_DIMENSION_SQL),
    ("best_row_per_key", weekly.best_row_per_key_job, weekly_sql.BEST_ROW_PER_KEY_SQL),
    ("token_count", weekly.token_count_job, weekly_sql.TOKEN_COUNT_SQL),
    ("breadcrumb_path", weekly.breadcrumb_path_job, weekly_sql.BREADCRUMB_PATH_SQL),
    ("breadcrumb_levels", weekly.breadcrumb_levels_job, weekly_sql.BREADCRUMB_LEVELS_SQL),
    ("explode_delimited", weekly.explode_delimited_job, weekly_sql.EXPLODE_DELIMITED_SQL),
    ("equal_allocation", weekly.equal_allocation_job, weekly_sql.EQUAL_ALLOCATION_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf, name, job, sql):
    root = data_dir(sf)
    assert_same(job(spark, root), duck(root), sql)


def test_seller_split_cases(spark):
    lists = ["A", "A|B|C", "", None, "A|B|", "A||B", "|A", "|", "A||", "A|A", "é|BC"]
    df = spark.createDataFrame([(i, s, Decimal("100.00")) for i, s in enumerate(lists)],
                               "id int, s string, revenue decimal(20,2)")
    n = {r.id: r.n for r in df.select("id", token_count("s").alias("n")).collect()}
    assert [n[i] for i in range(len(lists))] == [1, 3, 1, None, 3, 3, 2, 2, 3, 2, 2]
    sellers = {}
    for r in explode_distinct_sellers(df, "s").collect():
        sellers.setdefault(r.id, []).append(r.seller_id)
    assert sellers[0] == ["A"] and sellers[1] == ["A", "B", "C"] and sellers[2] == [""]
    assert sellers[3] == [""] and sellers[4] == ["A", "B"] and sellers[5] == ["A", "", "B"]
    assert sellers[6] == ["", "A"] and sellers[7] == [""] and sellers[8] == ["A", ""]
    assert sellers[9] == ["A"] and sellers[10] == ["é", "BC"]
    toks = {}
    for r in explode_tokens(df, "s", "tok", "pos").orderBy("id", "pos").collect():
        toks.setdefault(r.id, []).append((r.pos, r.tok))
    assert toks[3] == [(0, None)] and toks[9] == [(0, "A"), (1, "A")] and toks[7] == [(0, "")]
    share = {r.id: r.v for r in df.select("id", equal_share("revenue", token_count("s")).alias("v")).collect()}
    assert share[1] == Decimal("33.33") and share[3] is None and share[7] == Decimal("50.00")


def test_rounding(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("200.00"), 3)],
                               "m decimal(20,2), n int")
    got = [r.v for r in df.select(equal_share("m", "n").alias("v")).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("66.67")]


def test_breadcrumb_cases(spark):
    paths = ["1", "1|20|300", "1|2|3|4|5|6|7|8", "1||3", "", None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "id int, p string")
    ids = breadcrumb_level_ids(F.col("p"))
    rows = df.select("id", breadcrumb_path("p").alias("path"), first_element("p").alias("name"),
                     *[ids[k].alias(f"c{k}") for k in range(7)]).orderBy("id").collect()
    assert rows[1].path == "1 > 20 > 300" and [rows[1][f"c{k}"] for k in range(4)] == [1, 20, 300, None]
    assert [rows[2][f"c{k}"] for k in range(7)] == [1, 2, 3, 4, 5, 6, 7]
    assert rows[3].path == "1 >  > 3" and [rows[3][f"c{k}"] for k in range(3)] == [1, 0, 3]
    assert rows[4].name == "" and rows[4].c0 == 0 and rows[4].c1 is None
    assert rows[5].path is None and rows[5].c0 is None


def test_best_row_cases(spark):
    d1, d2 = dt.date(2023, 1, 2), dt.date(2023, 1, 9)
    rows = [
        ("P1", "01", d1, "9|1", "A", "a"), ("P1", "02", d2, "10|1", "Z", "z"),
        ("P2", "01", d1, "1", "A", "z"), ("P2", "02", d2, "1", "B", "a"),
        ("P3", "01", d1, "", "A", "a"), ("P3", "02", d2, None, "Z", "z"),
        ("P4", "01", d1, "1", "A", "a"), ("P4", "02", d2, "1", "A", "a"),
    ]
    df = spark.createDataFrame(
        [("us", 1, a, 2023, w, s, s, b, m, i) for a, w, s, b, m, i in rows],
        "marketplace string, root_category_id bigint, asin string, year int, week string, start_date date,"
        " end_date date, breadcrumb_path_category_ids string, seller_id_mode string, image_url string")
    got = {r.asin: r.week for r in best_rows(df, []).collect()}
    assert got == {"P1": "01", "P2": "02", "P3": "01", "P4": "02"}
