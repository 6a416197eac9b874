"""Category-tree jobs: ancestor chains, path checks, changes and history.

A snapshot is one delivered tree: (source table, marketplace, start_date).
Within a snapshot each category's parent is ``preceding_category_id``; an id
on several differing rows is represented by its row with the smallest line.

Ancestor chains are built by an iterative frontier join: each round extends
every open chain by one parent link. Rounds run until no chain is open, so
the number of rounds is the tree depth; every chain carries only its own ids
(bounded by that depth), and cycles end the chain. Each round's frontier is
checkpointed to the session's shared checkpoint folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrail.operators.firsts import first_per_key
from feedrail.operators.loaded import cut_to_widths
from feedrail.plans import derived
from feedrail.plans.weekly import loaded_sales
from feedrail.session import ensure_checkpoint_dir
from feedrail.sources.tables import Tables
from feedrail.specs import WEEKLY_SALES

SNAP = ["source", "marketplace", "start_date"]

_CATEGORY_COLS = [
    "file_id", "line_no", "marketplace", "end_date", "start_date", "category_id", "active", "category_name",
    "preceding_category_id", "root_category_id", "root_category_name", "path_by_id", "path_by_name",
    "path_by_id_array", "path_by_name_array", "category_tree_level", "subcategory_count", "updated_at",
]


def snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of both category tables, tagged with their source table."""
    t = Tables(spark, root)
    a = t.category_snapshots.select(F.lit("category_snapshots").alias("source"), *_CATEGORY_COLS)
    b = t.latest_categories.select(F.lit("latest_categories").alias("source"), *_CATEGORY_COLS)
    return a.unionByName(b)


def nodes(rows: DataFrame) -> DataFrame:
    """One row per (snapshot, category_id): the row with the smallest line."""
    return first_per_key(rows, SNAP + ["category_id"], [F.col("line_no"), F.col("file_id")])


def chains(spark: SparkSession, node: DataFrame) -> DataFrame:
    """Per (snapshot, category): the ``chain`` of ids from the category upwards.

    ``end`` tells why it stopped: 'root' (NULL parent), 'unknown' (the last id
    is absent from the snapshot; it stays on the chain) or 'cycle' (the next
    parent is already on the chain; ``closes`` holds that parent).
    """
    ensure_checkpoint_dir(spark)
    links = node.select(*SNAP, F.col("category_id").alias("_last"), F.col("preceding_category_id").alias("_p"),
                        F.lit(True).alias("_in"))
    frontier = node.select(*SNAP, "category_id", F.array(F.col("category_id")).alias("chain"))
    finished = []
    while True:  # every chain ends: its ids are distinct
        step = frontier.withColumn("_last", F.element_at("chain", -1)).join(links, SNAP + ["_last"], "left")
        end = (F.when(F.col("_in").isNull(), F.lit("unknown"))
               .when(F.col("_p").isNull(), F.lit("root"))
               .when(F.array_contains("chain", F.col("_p")), F.lit("cycle")))
        step = step.withColumn("end", end).checkpoint()
        finished.append(step.where(F.col("end").isNotNull()).select(
            *SNAP, "category_id", "chain", "end",
            F.when(F.col("end") == "cycle", F.col("_p")).alias("closes")))
        frontier = step.where(F.col("end").isNull()).select(
            *SNAP, "category_id", F.concat("chain", F.array(F.col("_p"))).alias("chain"))
        if frontier.isEmpty():
            break
    out = finished[0]
    for f in finished[1:]:
        out = out.unionByName(f)
    return out


def ancestors(ch: DataFrame) -> DataFrame:
    return ch.select(*SNAP, "category_id", F.posexplode("chain").alias("distance", "ancestor_id")).where(
        F.col("distance") >= 1).withColumn("distance", F.col("distance").cast("int"))


def category_ancestors_job(spark: SparkSession, root: str) -> DataFrame:
    ch = chains(spark, nodes(snapshot_rows(spark, root)))
    return ancestors(ch).select("marketplace", "start_date", "category_id", "distance", "ancestor_id")


def rebuilt_path(ch_end: str = "end") -> F.Column:
    ids = F.transform(F.reverse("chain"), lambda x: x.cast("string"))
    return F.when(F.col(ch_end) == "root", F.array_join(ids, "|"))


def category_path_rebuild_job(spark: SparkSession, root: str) -> DataFrame:
    node = nodes(snapshot_rows(spark, root))
    ch = chains(spark, node)
    j = ch.join(node.select(*SNAP, "category_id", F.col("path_by_id").alias("delivered")), SNAP + ["category_id"])
    return j.select("marketplace", "start_date", "category_id", rebuilt_path().alias("rebuilt"), "delivered",
                    F.coalesce(rebuilt_path() == F.col("delivered"), F.lit(False)).alias("matches"))


def category_tree_check_job(spark: SparkSession, root: str) -> DataFrame:
    rows = snapshot_rows(spark, root)
    node = nodes(rows)
    ch = chains(spark, node)
    # Ids on rows that differ (identical repeated rows count once).
    value_cols = [c for c in _CATEGORY_COLS if c not in ("file_id", "line_no")]
    dup = rows.select("source", *value_cols).distinct().groupBy(*SNAP, "category_id").agg(
        F.count("*").alias("_versions")).where(F.col("_versions") > 1).select(*SNAP, "category_id",
                                                                             F.lit(True).alias("_dup"))
    children = rows.where(F.col("preceding_category_id").isNotNull()).select(
        *SNAP, F.col("preceding_category_id").alias("category_id"), F.col("category_id").alias("_child")).distinct()
    kids = children.groupBy(*SNAP, "category_id").agg(F.count("*").alias("_kids"))
    present = node.select(*SNAP, F.col("category_id").alias("preceding_category_id"), F.lit(True).alias("_pin"))
    j = (node.join(ch, SNAP + ["category_id"]).join(dup, SNAP + ["category_id"], "left")
         .join(kids, SNAP + ["category_id"], "left").join(present, SNAP + ["preceding_category_id"], "left"))
    at_root = F.col("end") == "root"
    codes = F.array_compact(F.array(
        F.when(F.col("_dup"), F.lit("duplicate")),
        F.when(F.col("preceding_category_id").isNotNull() & F.col("_pin").isNull(), F.lit("orphan")),
        F.when((F.col("end") == "cycle") & (F.col("closes") == F.col("category_id")), F.lit("cycle")),
        F.when(at_root & (F.col("category_tree_level") != F.size("chain")), F.lit("level_mismatch")),
        F.when(at_root & ~F.col("path_by_id").eqNullSafe(rebuilt_path()), F.lit("path_mismatch")),
        F.when(~F.col("subcategory_count").eqNullSafe(F.coalesce("_kids", F.lit(0)).cast("int")),
               F.lit("count_mismatch")),
    ))
    out = j.select(*SNAP, "category_id", F.array_sort(codes).alias("problems"))
    return out.where(F.size("problems") > 0)


def snapshot_order(node: DataFrame) -> DataFrame:
    """Each marketplace's snapshots in start_date order, with their neighbours."""
    snaps = node.select("marketplace", "start_date").distinct()
    w = Window.partitionBy("marketplace").orderBy("start_date")
    return snaps.select("marketplace", "start_date", F.dense_rank().over(w).alias("idx"),
                        F.lag("start_date").over(w).alias("prev_start"),
                        F.lead("start_date").over(w).alias("next_start"))


def _per_marketplace_nodes(spark, root) -> DataFrame:
    """One row per (marketplace, start_date, category_id) across both tables."""
    rows = snapshot_rows(spark, root)
    return first_per_key(rows, ["marketplace", "start_date", "category_id"],
                         [F.col("source"), F.col("line_no"), F.col("file_id")])


def category_changes_job(spark: SparkSession, root: str) -> DataFrame:
    node = _per_marketplace_nodes(spark, root)
    order = snapshot_order(node)
    attrs = ["category_id", F.trim("category_name").alias("name"), F.col("preceding_category_id").alias("parent"),
             "active"]
    cur = node.join(order.where(F.col("prev_start").isNotNull()), ["marketplace", "start_date"]).select(
        "marketplace", "start_date", *attrs)
    prev = node.join(order.where(F.col("next_start").isNotNull()), ["marketplace", "start_date"]).select(
        "marketplace", F.col("next_start").alias("start_date"), *attrs)
    c = cur.select("marketplace", "start_date", "category_id", *[F.col(x).alias(f"n_{x}") for x in
                                                                  ("name", "parent", "active")],
                   F.lit(True).alias("_now"))
    p = prev.select("marketplace", "start_date", "category_id", *[F.col(x).alias(f"o_{x}") for x in
                                                                   ("name", "parent", "active")],
                    F.lit(True).alias("_before"))
    j = c.join(p, ["marketplace", "start_date", "category_id"], "full")
    both = F.col("_now").isNotNull() & F.col("_before").isNotNull()
    none = F.lit(None).cast("string")

    def change(cond, name, old=none, new=none):
        return F.when(cond, F.struct(F.lit(name).alias("change"), old.cast("string").alias("old_value"),
                                     new.cast("string").alias("new_value")))

    changes = F.array_compact(F.array(
        change(F.col("_before").isNull(), "added"),
        change(F.col("_now").isNull(), "removed"),
        change(both & (F.col("o_name") != F.col("n_name")), "renamed", F.col("o_name"), F.col("n_name")),
        change(both & ~F.col("o_parent").eqNullSafe(F.col("n_parent")), "moved", F.col("o_parent"), F.col("n_parent")),
        change(both & (F.col("o_active") == F.lit(True)) & (F.col("n_active") == F.lit(False)), "deactivated"),
        change(both & (F.col("o_active") == F.lit(False)) & (F.col("n_active") == F.lit(True)), "reactivated"),
    ))
    e = j.select("marketplace", "start_date", "category_id", F.explode(changes).alias("c"))
    return e.select("marketplace", "start_date", "category_id", F.col("c.change").alias("change"),
                    F.col("c.old_value").alias("old_value"), F.col("c.new_value").alias("new_value"))


def category_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals per category version (gaps-and-islands over snapshot index)."""
    node = _per_marketplace_nodes(spark, root)
    order = snapshot_order(node)
    r = node.join(order, ["marketplace", "start_date"]).select(
        "marketplace", "category_id", "start_date", "idx", F.trim("category_name").alias("category_name"),
        "preceding_category_id", "active")
    w = Window.partitionBy("marketplace", "category_id").orderBy("idx")
    same = ((F.lag("idx").over(w) == F.col("idx") - 1)
            & F.lag("category_name").over(w).eqNullSafe(F.col("category_name"))
            & F.lag("preceding_category_id").over(w).eqNullSafe(F.col("preceding_category_id"))
            & F.lag("active").over(w).eqNullSafe(F.col("active")))
    r = r.withColumn("_new", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    r = r.withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    v = r.groupBy("marketplace", "category_id", "_version").agg(
        F.min(F.struct("idx", "start_date", "category_name", "preceding_category_id", "active")).alias("_f"),
        F.max("idx").alias("_last"))
    nxt = order.select("marketplace", F.col("idx").alias("_last"), F.col("next_start").alias("valid_to"))
    v = v.join(nxt, ["marketplace", "_last"], "left")
    return v.select("marketplace", "category_id", F.col("_f.start_date").alias("valid_from"), "valid_to",
                    F.col("_f.category_name").alias("category_name"),
                    F.col("_f.preceding_category_id").alias("preceding_category_id"),
                    F.col("_f.active").alias("active"), F.col("valid_to").isNull().alias("is_current"))


def category_name_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    dim = derived.product_dimension(loaded_sales(spark, root, columns=derived.DIM_INPUT))
    leaf = F.coalesce(*[F.col(f"category_id{k}") for k in range(6, -1, -1)])
    d = dim.select("marketplace", "root_category_id", "asin", "seller_id", leaf.alias("leaf_id"))
    latest = first_per_key(Tables(spark, root).latest_categories.select(
        "marketplace", "category_id", "line_no", "file_id", F.trim("category_name").alias("name")),
        ["marketplace", "category_id"], [F.col("line_no"), F.col("file_id")]).select("marketplace", "category_id",
                                                                                     "name")
    leaf_names = latest.select("marketplace", F.col("category_id").alias("leaf_id"), F.col("name").alias("leaf_name"))
    root_names = latest.select("marketplace", F.col("category_id").alias("root_category_id"),
                               F.col("name").alias("root_name"))
    out = d.join(leaf_names, ["marketplace", "leaf_id"], "left").join(root_names, ["marketplace", "root_category_id"],
                                                                      "left")
    return out.select("marketplace", "root_category_id", "asin", "seller_id", "leaf_id", "leaf_name", "root_name")


def current_tree_revenue(sales: DataFrame, breadcrumbs: DataFrame, tree: DataFrame) -> DataFrame:
    """Weekly revenue of every category of today's tree, its descendants' revenue included.

    ``tree`` has the rows of each marketplace's newest tree and ``breadcrumbs``
    the distinct breadcrumbs of ``sales``. A sale belongs to the last category
    of its breadcrumb that the tree holds; without one it counts for category -1.
    """
    path = "breadcrumb_path_category_ids"
    node = nodes(tree)
    # A chain that ends at an unknown parent holds that parent's id as its last.
    known = F.when(F.col("end") == "unknown", F.slice("chain", 1, F.size("chain") - 1)).otherwise(F.col("chain"))
    above = chains(tree.sparkSession, node).select("marketplace", "category_id", known.alias("chain"))
    places = breadcrumbs.select("marketplace", path, F.posexplode(F.split(path, r"\|", -1)).alias("at", "id"))
    places = places.withColumn("category_id", F.col("id").try_cast("bigint")).join(
        above, ["marketplace", "category_id"]).groupBy("marketplace", path).agg(F.max_by("chain", "at").alias("chain"))
    placed = sales.join(places, ["marketplace", path], "left").select(
        "marketplace", "year", "week", "root_category_id", "asin", "revenue",
        F.explode(F.coalesce("chain", F.array(F.lit(-1).cast("bigint")))).alias("category_id"))
    totals = placed.groupBy("marketplace", "year", "week", "category_id").agg(
        F.sum("revenue").cast("decimal(30,2)").alias("revenue"),
        F.count_distinct("root_category_id", "asin").alias("products"))
    names = node.select("marketplace", "category_id",
                        F.regexp_replace("category_name", r"^\s+|\s+$", "").alias("category_name"))
    return totals.join(names, ["marketplace", "category_id"], "left").select(
        "marketplace", "year", "week", "category_id", "category_name", "revenue", "products")


def current_tree_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    path = "breadcrumb_path_category_ids"
    t = Tables(spark, root)
    newest = t.latest_categories.groupBy("marketplace").agg(F.max("start_date").alias("start_date"))
    tree = t.latest_categories.select(F.lit("latest_categories").alias("source"), *_CATEGORY_COLS).join(
        newest, ["marketplace", "start_date"], "left_semi")
    breadcrumbs = cut_to_widths(t.weekly_estimates.select("marketplace", path), WEEKLY_SALES).distinct()
    return current_tree_revenue(loaded_sales(spark, root, columns=[path, "revenue"]), breadcrumbs, tree)
