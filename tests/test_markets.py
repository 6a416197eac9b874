"""Market research jobs against their reference SQL and hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from feedrail.plans import markets, markets_sql

from .conftest import assert_same, data_dir, duck

CASES = [
    ("price_elasticity", markets.price_elasticity_job, markets_sql.PRICE_ELASTICITY_SQL),
    ("nowcast_recent_weeks", markets.nowcast_recent_weeks_job, markets_sql.NOWCAST_RECENT_WEEKS_SQL),
    ("niche_scorecard", markets.niche_scorecard_job, markets_sql.NICHE_SCORECARD_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf, name, job, sql):
    root = data_dir(sf)
    assert_same(job(spark, root), duck(root), sql)


def test_price_elasticity_ignores_levels(spark):
    """Units fall with the square of the price, whatever a product's usual price and units are."""
    rows = [("us", 1, asin, float(p * level), 3600.0 * units / p**2)
            for asin, level, units in (("A", 1, 1), ("B", 50, 9)) for p in (1, 2, 3)]
    rows += [("us", 1, "one price", 5.0, 7.0), ("us", 1, "one price", 5.0, 9.0), ("us", 1, "A", None, 4.0),
             ("us", 1, "A", 9.0, 0.0), ("uk", 1, "C", 5.0, 7.0)]
    sales = spark.createDataFrame(rows, "marketplace string, root_category_id bigint, asin string, price double, sales double")
    found = markets.price_elasticity(sales).collect()
    assert len(found) == 1 and (found[0].n, found[0].products) == (6, 2)
    assert math.isclose(found[0].elasticity, -2.0)


def test_nowcast_at_any_time_of_day(spark):
    """Half of the settled revenue arrives within 3.5 days, so a week of that age has half of its revenue."""
    def row(market, end, hours, revenue):
        due = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
        return market, end, due + dt.timedelta(hours=hours), revenue

    old, new = dt.date(2023, 1, 1), dt.date(2023, 12, 14)
    rows = [row("us", old, 83, Decimal(40)), row("us", old, 84, Decimal(40)), row("us", old, 1, None),
            row("us", new, 1, Decimal(10)), row("us", new, 84, Decimal(99)), row("uk", new, 1, Decimal(10))]
    sales = spark.createDataFrame(rows, "marketplace string, end_date date, arrived_at timestamp_ntz, revenue decimal(20,2)")
    found = markets.nowcast_recent_weeks(sales, dt.datetime(2023, 12, 18, 12)).collect()
    assert {r.marketplace: (r.end_date, r.known, r.share, r.estimate) for r in found} == {
        "us": (new, Decimal(10), 0.5, 20.0), "uk": (new, Decimal(10), None, None)}


def test_niche_scorecard_by_hand(spark):
    now, before = dt.date(2023, 12, 25), dt.date(2022, 12, 26)  # 364 days apart: the earlier one is outside
    rows = [("us", "A", now, "1|2", Decimal(60), "Acme", 10, "S|T"), ("us", "A", before, "1|2", Decimal(50), "Acme", 99, "U"),
            ("us", "B", now, "2", Decimal(30), " ACME", 20, "T||"), ("us", "C", now, "2|9", Decimal(10), None, None, None),
            ("us", "D", now, "9", Decimal(10), "Acme", 1, "V"), ("us", "E", before, "1", Decimal(10), "Acme", 1, "V")]
    sales = spark.createDataFrame(rows, f"marketplace string, asin string, start_date date, {markets.PATH} string,"
                                  " revenue decimal(20,2), brand string, review_count bigint, seller_id_mode string")
    tree = spark.createDataFrame([("t", "us", now, c, c, 1) for c in (1, 2)],
                                 "source string, marketplace string, start_date date, category_id bigint, line_no int, file_id int")
    starts = sales.groupBy("marketplace", "asin").agg({"start_date": "min"}).withColumnRenamed("min(start_date)", "first_start")
    starts = starts.join(sales.groupBy("asin").agg({"start_date": "max"}).withColumnRenamed("max(start_date)", "last_start"), "asin")
    found = markets.niche_scorecard(sales, markets.places_in_tree(sales.select("marketplace", markets.PATH).distinct(), tree), starts)
    assert [tuple(r) for r in found.collect()] == [("us", 2, Decimal(100), 1.0, 3, 2, 0.9, 0.4, 15.0)]
