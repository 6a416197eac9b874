"""The two derived tables: the weekly seller fact and the product dimension.

Weekly seller fact
    Every loaded weekly product row becomes one row per distinct seller of
    its ``seller_id_mode`` list. The six revenue and unit measures are divided
    equally by the seller count (separators plus one, on the original text)
    and rounded per share; the undivided values are kept as ``*_org``. Other
    columns are copied.

Product dimension
    Per (marketplace, root_category_id, asin) the best weekly row is chosen by
    the greatest breadcrumb, then seller list, then image URL, compared as
    binary strings with NULL lowest; remaining ties go to the latest
    end_date, start_date, year, week. That row becomes one row per distinct
    seller with its breadcrumb flattened into seven category-level ids.

Both are single lazy plans over the whole raw table: one aggregation shuffle
for the first-delivered row per key, then narrow per-row work. The product
dimension adds one shuffle for the best row per product, which is combined
map-side, so a product holding a large share of the rows does not overload
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedrail.functions.lists import (
    breadcrumb_level_ids,
    breadcrumb_level_texts,
    breadcrumb_path,
    first_element,
    token_count,
)
from feedrail.functions.money import equal_share
from feedrail.operators.firsts import best_per_key
from feedrail.operators.sellers import explode_distinct_sellers, explode_tokens
from feedrail.specs import DIM_COLUMNS, FACT_COLUMNS, MEASURES, SALES_KEY
from feedrail.sources.tables import read_stored

PRODUCT_KEY = ("marketplace", "root_category_id", "asin")

WEEK_COPIED = ("is_available", "category_rank", "subcategory_rank", "price", "review_count", "ratings")

# Non-key input columns each derivation reads from the loaded rows.
FACT_INPUT = [*WEEK_COPIED, *MEASURES, "seller_id_mode"]
BEST_INPUT = ["breadcrumb_path_category_ids", "seller_id_mode", "image_url"]
DIM_INPUT = BEST_INPUT + ["brand", "name", "first_date_available", "seller_types"]


def allocate(df: DataFrame, n_col: str = "seller_num") -> DataFrame:
    """Replace each measure with its equal share, keeping the original as ``*_org``."""
    shares = {m: equal_share(m, n_col) for m in MEASURES}
    orgs = {m + "_org": F.col(m) for m in MEASURES}
    return df.withColumns(orgs).withColumns(shares)


def weekly_seller_fact(loaded: DataFrame, keep_audit: bool = False) -> DataFrame:
    """Weekly seller fact from loaded sales rows (one row per sales key)."""
    audit = [c for c in ("created_datetime", "modified_datetime") if keep_audit and c in loaded.columns]
    base = loaded.select(*SALES_KEY, *WEEK_COPIED, *MEASURES, "seller_id_mode", *audit)
    base = base.withColumn("seller_num", token_count("seller_id_mode"))
    exploded = explode_distinct_sellers(base)
    return allocate(exploded).select(*FACT_COLUMNS, *audit)


def best_row_order() -> list[F.Column]:
    return [
        F.col("breadcrumb_path_category_ids"), F.col("seller_id_mode"), F.col("image_url"),
        F.col("end_date"), F.col("start_date"), F.col("year"), F.col("week"),
    ]


def best_rows(loaded: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each product's best row (see module doc); ``columns`` limits the payload."""
    need = {"breadcrumb_path_category_ids", "seller_id_mode", "image_url", "end_date", "start_date", "year", "week"}
    if columns is not None:
        keep = list(PRODUCT_KEY) + [c for c in loaded.columns if (c in columns or c in need) and c not in PRODUCT_KEY]
        loaded = loaded.select(*keep)
    return best_per_key(loaded, list(PRODUCT_KEY), best_row_order())


_DIM_PAYLOAD = [
    "brand", "name", "image_url", "breadcrumb_path_category_ids", "seller_id_mode",
    "first_date_available", "seller_types",
]


def product_dimension(loaded: DataFrame, keep_audit: bool = False) -> DataFrame:
    """Product dimension from loaded sales rows."""
    audit = [c for c in ("created_datetime", "modified_datetime") if keep_audit and c in loaded.columns]
    best = best_rows(loaded, _DIM_PAYLOAD + audit)
    bc = F.col("breadcrumb_path_category_ids")
    ids = breadcrumb_level_ids(bc)
    flat = best.select(
        *PRODUCT_KEY, "brand", "name", "image_url", "first_date_available", "seller_types", "seller_id_mode",
        breadcrumb_path(bc).alias("category_path"),
        first_element(bc).alias("category_name"),
        *[ids[k].alias(f"category_id{k}") for k in range(7)],
        token_count("seller_id_mode").alias("seller_num"),
        F.lit(0).alias("data_type"),
        *audit,
    )
    return explode_distinct_sellers(flat).select(*DIM_COLUMNS, *audit)


def product_preview(loaded: DataFrame) -> DataFrame:
    """Read-only preview of the dimension: ids as text, every token kept.

    One row per token occurrence of the best row's seller list, in list
    order; a NULL list gives one NULL seller.
    """
    best = best_rows(loaded, ["brand", "name", "image_url", "seller_types"])
    bc = F.col("breadcrumb_path_category_ids")
    texts = breadcrumb_level_texts(bc)
    flat = best.select(
        *PRODUCT_KEY, "brand", "name", "image_url", "seller_types", "seller_id_mode",
        breadcrumb_path(bc).alias("category_path"),
        first_element(bc).alias("category"),
        first_element(bc).alias("category_id_0"),
        *[texts[k].alias(f"category_id_{k}") for k in range(1, 7)],
        token_count("seller_id_mode").alias("seller_num"),
    )
    out = explode_tokens(flat, "seller_id_mode", "seller_id", "_pos")
    return out.select(
        *PRODUCT_KEY, "seller_id", "brand", "name", "image_url", "category_path", "category",
        *[f"category_id_{k}" for k in range(7)], "seller_num", "seller_types",
    )


def _stored_or_empty(spark, path: str | None, schema) -> DataFrame:
    stored = read_stored(spark, path) if path else None
    return spark.createDataFrame([], schema) if stored is None else stored


def refresh_stored(raw: DataFrame, current_path: str | None, out_path: str, table: str = "fact",
                   computed: Observation | None = None) -> DataFrame:
    """Rebuild a derived table from the raw table and merge it into its stored version.

    ``raw`` is the loaded raw weekly table with its audit columns; derived
    rows copy those times. The merge inserts new keys, overwrites matched
    rows (NULLs included) while keeping their ``created_datetime``, and never
    deletes. Parquet cannot be updated in place, so the merged table is
    written to ``out_path``; readers then switch from ``current_path``.
    ``computed`` gets the number of ``rows`` that were computed from ``raw``.
    """
    from feedrail.operators.tables import upsert
    from feedrail.specs import DIM_KEY, FACT_KEY

    if table == "fact":
        fresh, key, cols = weekly_seller_fact(raw, keep_audit=True), FACT_KEY, FACT_COLUMNS
    else:
        fresh, key, cols = product_dimension(raw, keep_audit=True), DIM_KEY, DIM_COLUMNS
    current = _stored_or_empty(raw.sparkSession, current_path, fresh.schema)
    update = [c for c in cols if c not in key] + ["modified_datetime"]
    merged = upsert(current, fresh, key, update)
    if computed is not None:
        merged = merged.observe(computed, F.count_if("from_source").alias("rows"))
    merged.drop("from_source").write.parquet(out_path)
    return raw.sparkSession.read.parquet(out_path)
