"""Market research over loaded weekly sales: price response, late weeks and categories worth entering.

Rows are summed to products, weeks or spellings before anything else happens
to them, so what later steps move grows with the catalogue, not with sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrail.functions.lists import seller_tokens
from feedrail.functions.text import normalised_key
from feedrail.operators.loaded import cut_to_widths, key_is_complete
from feedrail.plans.categories import nodes
from feedrail.plans.weekly import loaded_sales
from feedrail.sources.tables import Tables
from feedrail.specs import WEEKLY_SALES

PATH = "breadcrumb_path_category_ids"
CATEGORY = ["marketplace", "category_id"]


def price_elasticity(rows: DataFrame) -> DataFrame:
    """Least-squares slope of ln(sales) on ln(price) within products, per marketplace and root category.

    Only products seen at two prices or more count. Each is reduced to its
    moments, which Spark merges stably, so no task holds a product's rows.
    """
    market = ["marketplace", "root_category_id"]
    x, y = F.ln(F.col("price").cast("double")), F.ln(F.col("sales").cast("double"))
    products = rows.where("price > 0 AND sales > 0").groupBy(*market, "asin").agg(
        F.count("*").alias("n"), F.covar_pop(x, y).alias("xy"), F.var_pop(x).alias("xx"),
        F.min("price").alias("lowest"), F.max("price").alias("highest")).where("lowest < highest")
    slope = F.sum(F.col("xy") * F.col("n")) / F.sum(F.col("xx") * F.col("n"))
    return products.groupBy(*market).agg(slope.alias("elasticity"), F.sum("n").alias("n"),
                                         F.count("*").alias("products"))


def price_elasticity_job(spark: SparkSession, root: str) -> DataFrame:
    return price_elasticity(loaded_sales(spark, root, columns=["price", "sales"]))


def nowcast_recent_weeks(rows: DataFrame, as_of: dt.datetime, settled_days: int = 182) -> DataFrame:
    """Final revenue of each week that is due but not settled, estimated from what is known at ``as_of``.

    A week is due the day after its ``end_date`` and settled ``settled_days``
    later. ``share`` is the part of the marketplace's settled revenue that had
    arrived when its weeks were as old as this one; it is NULL where none had.
    ``rows`` are loaded sales with ``arrived_at``.
    """
    now = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    time_of_day = F.lit(as_of - dt.datetime.combine(as_of.date(), dt.time()))
    due = F.date_add("end_date", 1)
    age = F.datediff(F.lit(as_of.date()), due)
    settled = due.cast("timestamp_ntz") <= now - F.lit(dt.timedelta(days=settled_days))
    # All ages at as_of end with the same time of day, so delays can be counted in whole days from there.
    delay = F.datediff(F.to_date(F.col("arrived_at") - time_of_day), due)
    known = rows.where((F.col("arrived_at") < now) & (age >= 0)).groupBy(
        "marketplace", F.when(~settled, F.col("end_date")).alias("end_date"),
        F.when(settled, delay).otherwise(age).alias("days")).agg(F.sum("revenue").alias("known"))
    # One row per open week and per day of delay: a few thousand a marketplace, however many sales there are.
    old = F.when(F.col("end_date").isNull(), F.col("known"))
    market = Window.partitionBy("marketplace")
    earlier = market.orderBy("days").rangeBetween(Window.unboundedPreceding, -1)
    total = F.sum(old).over(market).cast("double")
    shares = known.withColumn("share", F.when(total != 0, F.sum(old).over(earlier).cast("double") / total))
    return shares.where(F.col("end_date").isNotNull()).select(
        "marketplace", "end_date", F.col("known").cast("decimal(30,2)").alias("known"), "share",
        F.when(F.col("share") > 0, F.col("known").cast("double") / F.col("share")).alias("estimate"))


def nowcast_recent_weeks_job(spark: SparkSession, root: str,
                             as_of: dt.datetime = dt.datetime(2023, 12, 19)) -> DataFrame:
    return nowcast_recent_weeks(loaded_sales(spark, root, keep_provenance=True, columns=["revenue"]), as_of)


def places_in_tree(breadcrumbs: DataFrame, tree: DataFrame) -> DataFrame:
    """The last category of each distinct breadcrumb that the marketplace's tree holds."""
    ids = breadcrumbs.select("marketplace", PATH, F.posexplode(F.split(PATH, r"\|", -1)).alias("at", "id"))
    return ids.withColumn("category_id", F.col("id").try_cast("bigint")).join(
        nodes(tree).select(*CATEGORY), CATEGORY).groupBy("marketplace", PATH).agg(
        F.max_by("category_id", "at").alias("category_id"))


def niche_scorecard(sales: DataFrame, places: DataFrame, first_sales: DataFrame, days: int = 364) -> DataFrame:
    """Each category's last ``days`` of sales as a market to enter.

    ``first_sales`` has the ``first_start`` of every (marketplace, asin), and so
    tells which products are new. Rows without a place in the tree are left out.
    NULL values are skipped, a sum without values is NULL, and so is a ratio
    whose divisor isn't positive: a category without new products has no ``new_share``.
    """
    latest = first_sales.agg(F.max("last_start")).scalar()
    start = F.date_sub(latest, days)  # the window begins the day after
    now = F.col("start_date") > start
    before = ~now & (F.col("start_date") > F.date_sub(latest, 2 * days))
    lists = sales.join(places, ["marketplace", PATH]).groupBy(*CATEGORY, "asin", "brand", "seller_id_mode").agg(
        F.sum(F.when(now, F.col("revenue"))).alias("revenue"), F.sum(F.when(before, F.col("revenue"))).alias("former"),
        F.max(F.when(now, F.col("review_count"))).alias("reviews"), F.max(now).alias("active"))
    lists = lists.join(first_sales, ["marketplace", "asin"]).withColumn("is_new", F.col("first_start") > start)
    # The same sums by product, by brand and by list of sellers, from one pass over the sales.
    facets = lists.groupingSets(
        [[*CATEGORY, "asin", "is_new"], [*CATEGORY, "brand"], [*CATEGORY, "seller_id_mode"]],
        *CATEGORY, "asin", "is_new", "brand", "seller_id_mode").agg(
        F.when(F.grouping("asin") == 0, "product").when(F.grouping("brand") == 0, "brand").otherwise("seller").alias("by"),
        F.sum("revenue").alias("revenue"), F.sum("former").alias("former"), F.max("reviews").alias("reviews"),
        F.max("active").alias("active"))
    sellers = F.when(F.col("active"), F.array_distinct(seller_tokens("seller_id_mode")))
    items = facets.withColumn("brand", normalised_key("brand")).withColumn("seller", F.explode_outer(sellers)).groupBy(
        *CATEGORY, "by", "asin", "is_new", "brand", "seller").agg(
        F.sum("revenue").alias("revenue"), F.sum("former").alias("former"), F.max("reviews").alias("reviews"),
        F.max("active").alias("active"))
    product, number = F.col("by") == "product", F.col("revenue")
    out = items.groupBy(*CATEGORY).agg(
        F.sum(F.when(product, number)).alias("revenue"), F.sum(F.when(product, F.col("former"))).alias("former"),
        F.count_if(product & F.col("active")).alias("products"),
        F.count_if((F.col("by") == "seller") & (F.col("seller") != "")).alias("sellers"),
        F.max(F.when(F.col("by") == "brand", number)).alias("top_brand"),
        F.sum(F.when(product & F.col("is_new"), number)).alias("new"),
        F.median(F.when(product, F.col("reviews"))).alias("median_reviews")).where("products > 0")

    def ratio(part: str, whole: str) -> F.Column:
        return F.when(F.col(whole) > 0, F.col(part).cast("double") / F.col(whole).cast("double"))

    return out.select(*CATEGORY, F.col("revenue").cast("decimal(30,2)").alias("revenue"),
                      (ratio("revenue", "former") - 1).alias("growth"), "products", "sellers",
                      ratio("top_brand", "revenue").alias("top_brand_share"),
                      ratio("new", "revenue").alias("new_share"), "median_reviews")


def niche_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    newest = t.latest_categories.groupBy("marketplace").agg(F.max("start_date").alias("start_date"))
    tree = t.latest_categories.withColumn("source", F.lit("latest_categories")).join(
        newest, ["marketplace", "start_date"], "left_semi")
    # Every complete key has a loaded row, so its dates need no search for the first delivery.
    keyed = t.weekly_estimates.where(key_is_complete(WEEKLY_SALES))
    first_sales = cut_to_widths(keyed.select("marketplace", "asin", "start_date"), WEEKLY_SALES).groupBy(
        "marketplace", "asin").agg(F.min("start_date").alias("first_start"), F.max("start_date").alias("last_start"))
    breadcrumbs = cut_to_widths(keyed.select("marketplace", PATH), WEEKLY_SALES).distinct()
    sales = loaded_sales(spark, root, columns=[PATH, "revenue", "brand", "review_count", "seller_id_mode"])
    return niche_scorecard(sales, places_in_tree(breadcrumbs, tree), first_sales)
