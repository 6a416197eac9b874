"""Declared tables: column types, text widths, keys and feed layouts.

Every feed is a tree of CSV files below ``version=2/format=csv/table=<feed>/``
with ``key=value`` directories. A ``FeedSpec`` names the feed, the raw table
it loads into, the partition keys its paths carry, the columns its CSV files
hold (in declaration order) and the raw table's primary key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

SEP = "|"
SEP_RE = r"\|"

# Feed roots live below this prefix in the store.
STORE_PREFIX = "version=2/format=csv/table="

AUDIT_COLUMNS = ("created_datetime", "modified_datetime")

# Default partition values recorded in the ledger when a path lacks a key.
LEDGER_DEFAULTS = {"marketplace": "0", "root_category_id": -1, "year": 0, "week": "0"}


@dataclass(frozen=True)
class Col:
    name: str
    dtype: str  # Spark SQL type name, e.g. "bigint", "decimal(10,2)", "string"
    width: int | None = None  # character width for text columns

    @property
    def spark_type(self) -> T.DataType:
        return T._parse_datatype_string(self.dtype)


@dataclass(frozen=True)
class FeedSpec:
    feed: str
    row_table: str
    path_keys: tuple[str, ...]
    path_cols: tuple[Col, ...]
    csv_cols: tuple[Col, ...]
    key: tuple[str, ...]
    extra: dict = field(default_factory=dict)

    @property
    def table_name(self) -> str:
        """Name of the raw table, as the ledger records it."""
        return "tb_" + self.feed

    @property
    def root(self) -> str:
        return f"{STORE_PREFIX}{self.feed}/"

    @property
    def columns(self) -> tuple[Col, ...]:
        return self.path_cols + self.csv_cols

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def csv_names(self) -> list[str]:
        return [c.name for c in self.csv_cols]


# Columns of a weekly sales file, in declaration order.
SALES_CSV = (
    Col("start_date", "date"),
    Col("end_date", "date"),
    Col("asin", "string", 40),
    Col("is_available", "int"),
    Col("category_rank", "bigint"),
    Col("subcategory_rank", "bigint"),
    Col("brand", "string", 1000),
    Col("name", "string", 1000),
    Col("image_url", "string", 1000),
    Col("price", "decimal(10,2)"),
    Col("review_count", "bigint"),
    Col("ratings", "decimal(3,1)"),
    Col("breadcrumb_path_category_ids", "string", 1000),
    Col("ranking_category_ids", "string", 1000),
    Col("first_date_available", "timestamp_ntz"),
    Col("revenue", "decimal(20,2)"),
    Col("revenue_1p", "decimal(20,2)"),
    Col("revenue_3p", "decimal(20,2)"),
    Col("sales", "decimal(20,2)"),
    Col("sales_1p", "decimal(20,2)"),
    Col("sales_3p", "decimal(20,2)"),
    Col("seller_ids", "string", 1000),
    Col("seller_id_mode", "string", 1000),
    Col("seller_types", "string", 100),
)

# Columns of a category-tree file, in declaration order.
CATEGORY_CSV = (
    Col("end_date", "date"),
    Col("start_date", "date"),
    Col("category_id", "bigint"),
    Col("active", "boolean"),
    Col("category_name", "string", 768),
    Col("preceding_category_id", "bigint"),
    Col("root_category_id", "bigint"),
    Col("root_category_name", "string", 768),
    Col("path_by_id", "string", 768),
    Col("path_by_name", "string", 768),
    Col("path_by_id_array", "string", 768),
    Col("path_by_name_array", "string", 768),
    Col("category_tree_level", "int"),
    Col("subcategory_count", "int"),
    Col("updated_at", "date"),
)

MARKETPLACE = Col("marketplace", "string", 5)
ROOT_CATEGORY = Col("root_category_id", "bigint")
YEAR = Col("year", "int")
WEEK = Col("week", "string", 3)

SALES_KEY = ("marketplace", "root_category_id", "year", "week", "start_date", "end_date", "asin")
LATEST_SALES_KEY = ("marketplace", "root_category_id", "start_date", "end_date", "asin")

WEEKLY_SALES = FeedSpec(
    feed="sales_estimates_weekly_v2",
    row_table="weekly_estimates",
    path_keys=("marketplace", "root_category_id", "year", "week"),
    path_cols=(MARKETPLACE, ROOT_CATEGORY, YEAR, WEEK),
    csv_cols=SALES_CSV,
    key=SALES_KEY,
)

LATEST_SALES = FeedSpec(
    feed="sales_estimates_weekly_v2_latest",
    row_table="latest_estimates",
    path_keys=("marketplace", "root_category_id"),
    path_cols=(MARKETPLACE, ROOT_CATEGORY),
    csv_cols=SALES_CSV,
    key=LATEST_SALES_KEY,
)

CATEGORY_TREE = FeedSpec(
    feed="category_tree_v2",
    row_table="category_snapshots",
    path_keys=("marketplace", "year", "week"),
    path_cols=(MARKETPLACE, YEAR, WEEK),
    csv_cols=CATEGORY_CSV,
    key=("marketplace", "year", "week", "end_date", "category_id"),
)

LATEST_CATEGORY_TREE = FeedSpec(
    feed="category_tree_v2_latest",
    row_table="latest_categories",
    path_keys=("marketplace",),
    path_cols=(MARKETPLACE,),
    csv_cols=CATEGORY_CSV,
    key=("marketplace", "end_date", "start_date", "category_id"),
)

FEEDS = (WEEKLY_SALES, LATEST_SALES, CATEGORY_TREE, LATEST_CATEGORY_TREE)
FEEDS_BY_NAME = {f.feed: f for f in FEEDS}

# Every key a feed path may carry, with its declared column.
PATH_KEY_COLS = {"marketplace": MARKETPLACE, "root_category_id": ROOT_CATEGORY, "year": YEAR, "week": WEEK}

MEASURES = ("revenue", "revenue_1p", "revenue_3p", "sales", "sales_1p", "sales_3p")

# Weekly seller fact: the raw sales key plus seller_id.
FACT_KEY = SALES_KEY + ("seller_id",)
FACT_COLUMNS = (
    list(SALES_KEY)
    + ["seller_id", "is_available", "category_rank", "subcategory_rank", "price", "review_count", "ratings"]
    + list(MEASURES)
    + [m + "_org" for m in MEASURES]
)

# Product dimension.
DIM_KEY = ("marketplace", "root_category_id", "asin", "seller_id")
DIM_COLUMNS = [
    "marketplace", "root_category_id", "asin", "seller_id", "brand", "name", "image_url",
    "category_name", "category_path",
    "category_id0", "category_id1", "category_id2", "category_id3",
    "category_id4", "category_id5", "category_id6",
    "first_date_available", "seller_num", "seller_types", "data_type",
]
