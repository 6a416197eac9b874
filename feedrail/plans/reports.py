"""Sales reports over loaded weekly rows and the weekly seller fact.

Every report is one lazy plan. Aggregations combine map-side before their
shuffle, per-product windows are bounded by the number of weeks a product
appears, and no report forms pairs of rows within a group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrail.functions.lists import breadcrumb_level_ids, has_repeated_token, seller_tokens, token_count
from feedrail.functions.money import equal_share
from feedrail.functions.text import normalised_key
from feedrail.operators.firsts import best_per_key
from feedrail.operators.loaded import loaded_rows
from feedrail.plans import derived
from feedrail.plans.weekly import loaded_sales
from feedrail.sources.tables import Tables
from feedrail.specs import LATEST_SALES

PRODUCT = ["marketplace", "root_category_id", "asin"]
WEEK = ["marketplace", "year", "week"]


def _fact(spark, root) -> DataFrame:
    return derived.weekly_seller_fact(loaded_sales(spark, root, columns=derived.FACT_INPUT))


def _dec30(c) -> F.Column:
    return F.sum(c).cast("decimal(30,2)")


# ---------------------------------------------------------------- products


def newest_row_per_product_job(spark: SparkSession, root: str) -> DataFrame:
    rows = loaded_sales(spark, root, columns=["price", "revenue", "category_rank"]).select(
        *PRODUCT, "start_date", "week", "year", "end_date", "price", "revenue",
                                            "category_rank")
    best = best_per_key(rows, PRODUCT, [F.col("start_date"), F.col("week"), F.col("year"), F.col("end_date")])
    return best.select(*PRODUCT, "start_date", "price", "revenue", "category_rank")


def one_per_product_week(rows: DataFrame) -> DataFrame:
    """One row per product and start_date; the greater week text wins."""
    return best_per_key(rows, PRODUCT + ["start_date"], [F.col("week"), F.col("year"), F.col("end_date")])


def product_week_over_week_job(spark: SparkSession, root: str) -> DataFrame:
    rows = one_per_product_week(loaded_sales(spark, root, columns=["revenue"]).select(
        *PRODUCT, "start_date", "week", "year", "end_date", "revenue"))
    w = Window.partitionBy(*PRODUCT).orderBy("start_date")
    prev = rows.select("*", F.lag("start_date").over(w).alias("_ps"), F.lag("revenue").over(w).alias("prev_revenue"))
    prev = prev.where(F.col("_ps") == F.date_sub("start_date", 7))
    change = (F.col("revenue") - F.col("prev_revenue")).cast("decimal(21,2)")
    pct = F.when(F.col("prev_revenue") != 0, change.cast("double") / F.col("prev_revenue").cast("double"))
    return prev.select(*PRODUCT, "start_date", "revenue", "prev_revenue", change.alias("change"), pct.alias("pct"))


def product_lifespan_job(spark: SparkSession, root: str) -> DataFrame:
    rows = loaded_sales(spark, root, columns=["first_date_available"])
    out = rows.groupBy(*PRODUCT).agg(
        F.min("start_date").alias("first_start"), F.max("start_date").alias("last_start"),
        F.count_distinct("start_date").alias("weeks_present"), F.min("first_date_available").alias("launched"))
    span = (F.datediff("last_start", "first_start") / 7).cast("int") + 1
    return out.select(*PRODUCT, "first_start", "last_start", "weeks_present", span.cast("int").alias("weeks_span"),
                      "launched")


def availability_streaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive in-stock weeks (gaps-and-islands, no self-join)."""
    rows = one_per_product_week(loaded_sales(spark, root, columns=["is_available"]).select(
        *PRODUCT, "start_date", "week", "year", "end_date", "is_available"))
    avail = rows.where(F.col("is_available") == 1)
    w = Window.partitionBy(*PRODUCT).orderBy("start_date")
    island = F.date_sub("start_date", (F.row_number().over(w) * 7).cast("int"))
    runs = avail.select(*PRODUCT, "start_date", island.alias("_island")).groupBy(*PRODUCT, "_island").agg(
        F.count("*").alias("len"), F.min("start_date").alias("start"))
    best = runs.groupBy(*PRODUCT).agg(
        F.min(F.struct((-F.col("len")).alias("nl"), F.col("start").alias("s"))).alias("_b"),
        F.count("*").alias("streaks"))
    return best.select(*PRODUCT, (-F.col("_b.nl")).cast("int").alias("longest"), F.col("_b.s").alias("longest_start"),
                       F.col("streaks").cast("int").alias("streaks"))


def price_change_alerts_job(spark: SparkSession, root: str, threshold: str = "0.2") -> DataFrame:
    rows = loaded_sales(spark, root, columns=["price"]).where(F.col("price").isNotNull() & (F.col("price") > 0))
    rows = one_per_product_week(rows.select(*PRODUCT, "start_date", "week", "year", "end_date", "price"))
    w = Window.partitionBy(*PRODUCT).orderBy("start_date")
    r = rows.select(*PRODUCT, "start_date", "price", F.lag("start_date").over(w).alias("prev_start"),
                    F.lag("price").over(w).alias("prev_price"))
    moved = F.abs(F.col("price") - F.col("prev_price")) >= F.col("prev_price") * F.lit(threshold).cast("decimal(3,2)")
    pct = (F.col("price") - F.col("prev_price")).cast("double") / F.col("prev_price").cast("double")
    return r.where(F.col("prev_price").isNotNull() & moved).select(
        *PRODUCT, "start_date", "prev_start", "prev_price", "price", pct.alias("pct"))


def revenue_anomalies_job(spark: SparkSession, root: str, min_rows: int = 8, z_min: float = 3.0) -> DataFrame:
    rows = loaded_sales(spark, root, columns=["revenue"]).where(F.col("revenue").isNotNull())
    w = Window.partitionBy(*PRODUCT)
    x = F.col("revenue").cast("double")
    r = rows.select(*PRODUCT, "year", "week", "start_date", "end_date", "revenue",
                    F.count("*").over(w).alias("_n"), F.avg(x).over(w).alias("mean"),
                    F.stddev_pop(x).over(w).alias("std"))
    z = (x - F.col("mean")) / F.col("std")
    r = r.where((F.col("_n") >= min_rows) & (F.col("std") > 0)).withColumn("z", z)
    return r.where(F.abs("z") >= z_min).drop("_n")


#: Running counts of ranks are taken within ranges of this many ranks, so that no task gets a whole category.
RANKS_PER_RANGE = 10_000


def rank_percentiles(rows: DataFrame, ranks_per_range: int = RANKS_PER_RANGE) -> DataFrame:
    """Adds ``pct``: the share of the other rows of the same category week with a strictly smaller rank.

    0 for a row that is alone. Rows without a rank are left out. Rows are counted by rank first, and only these counts
    are sorted; a range of ranks then starts at the number of rows in the ranges before it.
    """
    group = ["marketplace", "root_category_id", "year", "week"]
    rows = rows.where(F.col("category_rank").isNotNull())
    ranks = rows.groupBy(*group, "category_rank").agg(F.count("*").alias("_rows")).withColumn(
        "_range", F.floor(F.col("category_rank") / ranks_per_range))
    everything = Window.partitionBy(*group)
    smaller = everything.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranks.groupBy(*group, "_range").agg(F.sum("_rows").alias("_rows")).select(
        *group, "_range", F.sum("_rows").over(smaller).alias("_start"), F.sum("_rows").over(everything).alias("_all"))
    within = Window.partitionBy(*group, "_range").orderBy("category_rank").rowsBetween(Window.unboundedPreceding, -1)
    below = ranks.withColumn("_below", F.sum("_rows").over(within)).join(ranges, [*group, "_range"])
    count = F.coalesce("_start", F.lit(0)) + F.coalesce("_below", F.lit(0))
    pct = F.when(F.col("_all") > 1, count / (F.col("_all") - 1)).otherwise(0.0)
    return rows.join(below.select(*group, "category_rank", pct.alias("pct")), [*group, "category_rank"])


def rank_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return rank_percentiles(loaded_sales(spark, root, columns=["category_rank"])).select(
        "marketplace", "root_category_id", "year", "week", "start_date", "end_date", "asin", "category_rank", "pct")


# ---------------------------------------------------------------- sellers


def seller_weekly_revenue(fact: DataFrame) -> DataFrame:
    f = fact.where(F.col("seller_id") != "")
    return f.groupBy(*WEEK, "seller_id").agg(
        _dec30("revenue").alias("revenue"), _dec30("sales").alias("sales"),
        F.count_distinct("root_category_id", "asin").alias("products"))


def seller_weekly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_weekly_revenue(_fact(spark, root))


def top_sellers_weekly_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    swr = seller_weekly_revenue(_fact(spark, root)).where(F.col("revenue").isNotNull())
    w = Window.partitionBy(*WEEK).orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
    ranked = swr.select(*WEEK, F.row_number().over(w).alias("rank"), "seller_id", "revenue")
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def seller_churn_job(spark: SparkSession, root: str) -> DataFrame:
    """Sellers joining, leaving and staying per product week, against 7 days earlier.

    A product week holds its sellers as one array, so the fact is never
    exploded; a window that reaches exactly 7 days back finds the other array.
    """
    rows = loaded_sales(spark, root, columns=["seller_id_mode"])
    sellers = F.filter(F.coalesce(seller_tokens("seller_id_mode"), F.array().cast("array<string>")), lambda x: x != "")
    weeks = rows.groupBy(*PRODUCT, "start_date").agg(
        F.array_distinct(F.flatten(F.collect_set(sellers))).alias("now"))
    week_before = Window.partitionBy(*PRODUCT).orderBy(F.unix_date("start_date")).rangeBetween(-7, -7)
    both = weeks.withColumn("before", F.first("now").over(week_before)).where(F.col("before").isNotNull())
    return both.select(
        *PRODUCT, "start_date", F.size(F.array_except("now", "before")).cast("bigint").alias("joined"),
        F.size(F.array_except("before", "now")).cast("bigint").alias("departed"),
        F.size(F.array_intersect("now", "before")).cast("bigint").alias("kept"))


def seller_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    """How many of each month's new sellers stay active in a marketplace, and what they earn.

    A seller belongs to the month of its first row in the marketplace. One row
    for each later month (or the same one) in which any seller of the cohort sells.
    """
    fact = _fact(spark, root).where(F.col("seller_id") != "")
    months = fact.groupBy("marketplace", "seller_id", F.trunc("start_date", "month").alias("month")).agg(
        F.sum("revenue").alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("marketplace", "seller_id"))
    active = months.withColumn("cohort", cohort).groupBy("marketplace", "cohort", "month").agg(
        F.count("*").alias("active"), _dec30("revenue").alias("revenue"))
    # Every seller of a cohort is active in the cohort's own month.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active"))).over(
        Window.partitionBy("marketplace", "cohort"))
    return active.withColumn("cohort_size", size).select(
        "marketplace", "cohort", "month", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"), "revenue")


def heavy_hitter_sellers_job(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Sellers on at least ``share`` of a marketplace's seller rows.

    Counts are exact: a per-(marketplace, seller) count is a map-side
    combined aggregation, as cheap as a sketch and with no error.
    """
    f = _fact(spark, root).where(F.col("seller_id") != "")
    per = f.groupBy("marketplace", "seller_id").agg(F.count("*").alias("rows_est"))
    n = per.groupBy("marketplace").agg(F.sum("rows_est").alias("_n"))
    return per.join(n, "marketplace").where(F.col("rows_est") >= F.col("_n") * share).select(
        "marketplace", "seller_id", "rows_est")


def approx_distinct_sellers_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active sellers per marketplace week.

    Counted in two steps: repeats of a seller collapse before the shuffle, and
    what is left of a week is spread over all tasks by seller. So the count is
    exact at the cost of an estimate, for small weeks too.
    """
    sellers = _fact(spark, root).where(F.col("seller_id") != "").select(*WEEK, "seller_id").distinct()
    return sellers.groupBy(*WEEK).agg(F.count(F.lit(1)).cast("double").alias("sellers_est"))


# ---------------------------------------------------------------- allocation


def _allocation_rows(spark, root) -> DataFrame:
    """Loaded rows with the total their seller shares add back to.

    Every distinct seller of a row receives the same rounded share, so the
    allocated total is that share times the number of distinct sellers; the
    fact need not be exploded to reconcile it.
    """
    rows = loaded_sales(spark, root, columns=["revenue", "seller_id_mode"])
    n = token_count("seller_id_mode")
    distinct = F.size(F.array_distinct(seller_tokens("seller_id_mode")))
    allocated = (equal_share("revenue", n) * distinct).cast("decimal(30,2)")
    return rows.select(
        "*", allocated.alias("allocated"),
        F.col("seller_id_mode").isNull().alias("_null_list"),
        F.col("seller_id_mode").endswith("|").alias("_trailing"),
        has_repeated_token("seller_id_mode").alias("_repeated"),
    )


def allocation_loss_report_job(spark: SparkSession, root: str) -> DataFrame:
    r = _allocation_rows(spark, root)
    out = r.groupBy(*WEEK).agg(
        _dec30("revenue").alias("revenue_in"), _dec30("allocated").alias("revenue_allocated"),
        F.count_if("_null_list").alias("null_lists"), F.count_if(F.coalesce("_trailing", F.lit(False))).alias("trailing"),
        F.count_if(F.coalesce("_repeated", F.lit(False))).alias("repeated"))
    # Without any seller list, nothing of the week is allocated: all of it is lost.
    lost = (F.col("revenue_in") - F.coalesce("revenue_allocated", F.lit(0))).cast("decimal(30,2)")
    return out.select(*WEEK, "revenue_in", "revenue_allocated", lost.alias("lost"), "null_lists", "trailing",
                      "repeated")


def allocation_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    r = _allocation_rows(spark, root).where(F.col("revenue").isNotNull())
    differs = F.col("allocated").isNull() | (F.col("allocated") != F.col("revenue"))
    cause = (F.when(F.col("_null_list"), "null_list").when(F.col("_trailing"), "trailing_empty")
             .when(F.col("_repeated"), "repeated_seller").otherwise("rounding"))
    return r.where(differs).select("marketplace", "root_category_id", "year", "week", "start_date", "end_date", "asin",
                                   "revenue", "allocated", cause.alias("cause"))


# ---------------------------------------------------------------- categories and brands


def category_revenue_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    rows = loaded_sales(spark, root, columns=["breadcrumb_path_category_ids", "revenue"]).where(
        F.col("breadcrumb_path_category_ids").isNotNull())
    ids = breadcrumb_level_ids(F.col("breadcrumb_path_category_ids"))
    lv = rows.select(*WEEK, "asin", "revenue", F.posexplode(F.array(*ids)).alias("level", "category_id"))
    lv = lv.where(F.col("category_id").isNotNull())
    return lv.groupBy(*WEEK, F.col("level").cast("int").alias("level"), "category_id").agg(
        _dec30("revenue").alias("revenue"), F.count_distinct("asin").alias("products"))


def brand_share_weekly(rows: DataFrame) -> DataFrame:
    """Revenue and share of each brand per root category and week.

    Rows are summed by raw spelling before spellings are normalised, so a
    popular brand shuffles as one partial sum per task.
    """
    grp = ["marketplace", "root_category_id", "year", "week"]
    spellings = rows.groupBy(*grp, "brand").agg(_dec30("revenue").alias("revenue"))
    agg = spellings.withColumn("brand_key", normalised_key("brand")).groupBy(*grp, "brand_key").agg(
        _dec30("revenue").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy(*grp))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return agg.select(*grp, "brand_key", "revenue", share.alias("share"))


def brand_share_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    return brand_share_weekly(loaded_sales(spark, root, columns=["brand", "revenue"]))


def brand_concentration(rows: DataFrame) -> DataFrame:
    """Herfindahl index of brands per root category and week, with the leading brand."""
    grp = ["marketplace", "root_category_id", "year", "week"]
    s = brand_share_weekly(rows).where(F.col("share").isNotNull())
    top = F.min(F.struct((-F.col("share")).alias("ns"), F.col("brand_key").isNull().alias("kn"),
                         F.col("brand_key").alias("k")))
    out = s.groupBy(*grp).agg(F.sum(F.col("share") * F.col("share")).alias("hhi"), F.count("*").alias("brands"),
                              top.alias("_t"))
    return out.select(*grp, "hhi", "brands", F.col("_t.k").alias("top_brand"))


def brand_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    return brand_concentration(loaded_sales(spark, root, columns=["brand", "revenue"]))


def brand_variants(rows: DataFrame) -> DataFrame:
    """Brands written in two or more ways, from rows with ``brand`` and ``asin``; a NULL brand is no brand."""
    pairs = rows.where(F.col("brand").isNotNull()).groupBy("brand", "asin").agg(F.count("*").alias("n"))
    pairs = pairs.withColumn("brand_key", normalised_key("brand"))
    # One pass counts both what is distinct by spelling and what is distinct by product.
    counted = pairs.groupingSets([["brand_key", "brand"], ["brand_key", "asin"]], "brand_key", "brand", "asin").agg(
        F.sum("n").alias("n"), F.grouping("brand").alias("by_product"))
    spelling = F.col("by_product") == 0
    out = counted.groupBy("brand_key").agg(
        F.count_if(spelling).alias("spellings"), F.count_if(~spelling).alias("products"),
        F.min(F.when(spelling, F.struct((-F.col("n")).alias("n"), "brand"))).alias("top"))
    return out.where("spellings >= 2").select("brand_key", "spellings", "products",
                                              F.col("top.brand").alias("top_spelling"))


def brand_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return brand_variants(Tables(spark, root).weekly_estimates.select("brand", "asin"))


def unknown_breadcrumb_ids_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = t.weekly_estimates.where(F.col("breadcrumb_path_category_ids").isNotNull())
    ids = F.array_distinct(F.filter(F.split("breadcrumb_path_category_ids", r"\|", -1), lambda x: x != ""))
    used = rows.select("file_id", "line_no", "marketplace", "asin", F.explode(ids).alias("category_id"))
    known = t.category_snapshots.select("marketplace", F.col("category_id").cast("string").alias("category_id")).union(
        t.latest_categories.select("marketplace", F.col("category_id").cast("string").alias("category_id")))
    unknown = used.join(known, ["marketplace", "category_id"], "left_anti")
    return unknown.groupBy("marketplace", "category_id").agg(
        F.count("*").alias("rows"), F.count_distinct("asin").alias("products"))


def revenue_1p_3p_mix_job(spark: SparkSession, root: str) -> DataFrame:
    r = loaded_sales(spark, root, columns=["revenue", "revenue_1p", "revenue_3p"])
    all3 = F.col("revenue").isNotNull() & F.col("revenue_1p").isNotNull() & F.col("revenue_3p").isNotNull()
    mism = all3 & ((F.col("revenue_1p") + F.col("revenue_3p")) != F.col("revenue"))
    out = r.groupBy(*WEEK).agg(_dec30("revenue_1p").alias("revenue_1p"), _dec30("revenue_3p").alias("revenue_3p"),
                               F.count_if(mism).alias("mismatched"))
    den = F.col("revenue_1p") + F.col("revenue_3p")
    share = F.when(den != 0, F.col("revenue_1p").cast("double") / den.cast("double"))
    return out.select(*WEEK, "revenue_1p", "revenue_3p", share.alias("share_1p"), "mismatched")


def fulfilment_mix_job(spark: SparkSession, root: str) -> DataFrame:
    r = loaded_sales(spark, root, columns=["seller_types", "revenue"]).where(F.col("seller_types").isNotNull())
    types = F.array_distinct(F.filter(F.split("seller_types", r"\|", -1), lambda x: x != ""))
    e = r.select(*WEEK, "revenue", F.explode(types).alias("seller_type"))
    return e.groupBy(*WEEK, "seller_type").agg(F.count("*").alias("rows"), _dec30("revenue").alias("revenue"))


def late_row_impact_job(spark: SparkSession, root: str, min_days: int = 7) -> DataFrame:
    r = loaded_sales(spark, root, keep_provenance=True, columns=["revenue"])
    due = F.date_add("end_date", 1).cast("timestamp_ntz")
    late = F.col("arrived_at") >= due + F.expr(f"INTERVAL {min_days} DAYS")
    out = r.groupBy(*WEEK).agg(
        F.count("*").alias("keys"), F.count_if(F.coalesce(late, F.lit(False))).alias("late_keys"),
        _dec30(F.when(late, F.col("revenue"))).alias("late_revenue"))
    return out


def latest_vs_history_job(spark: SparkSession, root: str, first: dt.date = dt.date(2023, 12, 4),
                          last: dt.date = dt.date(2023, 12, 25)) -> DataFrame:
    t = Tables(spark, root)
    key = list(LATEST_SALES.key)
    latest = loaded_rows(t.latest_estimates, t.feed_files, LATEST_SALES, keep_provenance=False)
    latest = latest.select(*key, F.col("revenue").alias("revenue_latest"), F.col("sales").alias("_sl"),
                           F.col("price").alias("_pl"))
    hist = loaded_sales(spark, root, columns=["revenue", "sales", "price"]).where(F.col("start_date").between(F.lit(first), F.lit(last)))
    hist = best_per_key(hist.select(*key, "week", "year", "revenue", "sales", "price"), key,
                        [F.col("week"), F.col("year")])
    hist = hist.select(*key, F.col("revenue").alias("revenue_history"), F.col("sales").alias("_sh"),
                       F.col("price").alias("_ph"), F.lit(True).alias("_h"))
    latest = latest.withColumn("_l", F.lit(True))
    j = latest.join(hist, key, "full")
    same = (F.col("revenue_latest").eqNullSafe(F.col("revenue_history")) & F.col("_sl").eqNullSafe(F.col("_sh"))
            & F.col("_pl").eqNullSafe(F.col("_ph")))
    status = (F.when(F.col("_h").isNull(), "latest_only").when(F.col("_l").isNull(), "history_only")
              .when(same, "same").otherwise("differ"))
    return j.select(*key, status.alias("status"), "revenue_latest", "revenue_history")


# ---------------------------------------------------------------- sampling and models


def stratified_product_sample_job(spark: SparkSession, root: str, k: int = 20, seed: int = 42) -> DataFrame:
    """``min(k, n)`` products per (marketplace, root), uniformly without replacement.

    Products are ranked by a seeded 64-bit hash of their key, a fixed
    pseudo-random permutation, and the first ``k`` of each stratum are kept.
    The top-k window is limited per partition before its shuffle.
    """
    pop = loaded_sales(spark, root, columns=[]).select(*PRODUCT).distinct()
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in PRODUCT])
    w = Window.partitionBy("marketplace", "root_category_id").orderBy(order, "asin")
    return pop.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def _training_rows(spark, root) -> DataFrame:
    rows = loaded_sales(spark, root, columns=["revenue", "category_rank"]).where(
        (F.col("revenue") > 0) & (F.col("category_rank") >= 1))
    return rows.withColumns({"_x": F.ln(F.col("category_rank").cast("double")),
                             "_y": F.ln(F.col("revenue").cast("double"))})


def rank_to_revenue_fits(train: DataFrame, min_rows: int = 10) -> DataFrame:
    """OLS of ln(revenue) on ln(rank) per (marketplace, root) from sufficient statistics."""
    fits = train.groupBy("marketplace", "root_category_id").agg(
        F.count("*").alias("n"), F.regr_intercept("_y", "_x").alias("a"), F.regr_slope("_y", "_x").alias("b"),
        F.regr_r2("_y", "_x").alias("r2"), F.var_pop("_x").alias("_vx"))
    return fits.where((F.col("n") >= min_rows) & (F.col("_vx") > 0)).drop("_vx")


def rank_to_revenue_model_job(spark: SparkSession, root: str) -> DataFrame:
    return rank_to_revenue_fits(_training_rows(spark, root)).select(
        "marketplace", "root_category_id", "n", "a", "b", F.col("r2").cast("double").alias("r2"))


def rank_model_residuals_job(spark: SparkSession, root: str, limit: float = 1.5) -> DataFrame:
    train = _training_rows(spark, root)
    fits = rank_to_revenue_fits(train).select("marketplace", "root_category_id", "a", "b")
    j = train.join(fits, ["marketplace", "root_category_id"])
    res = F.col("_y") - (F.col("a") + F.col("b") * F.col("_x"))
    return j.select("marketplace", "root_category_id", "year", "week", "start_date", "end_date", "asin",
                    "category_rank", "revenue", res.alias("residual")).where(F.abs("residual") >= limit)


def approx_price_quantiles_job(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile price per (marketplace, root category).

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error at most n / accuracy) and returns actual input values; groups
    smaller than the summary are answered exactly.
    """
    rows = loaded_sales(spark, root, columns=["price"]).where(F.col("price").isNotNull())
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("marketplace", "root_category_id").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select("marketplace", "root_category_id", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
