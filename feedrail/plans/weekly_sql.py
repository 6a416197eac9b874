"""Reference SQL (DuckDB dialect) for the weekly-feed jobs.

Each constant states in plain SQL what the matching job in
``feedrail.plans.weekly`` returns, over views named after the tables. The
tests run both and compare the results row for row. Shares are computed in
integer cents, because DuckDB divides decimals as doubles.
"""

# Loaded sales rows: complete key, text cut to widths, first delivered wins.
LOADED_SALES_CTE = r"""
cut AS (
  SELECT file_id, line_no,
    left(marketplace, 5) AS marketplace, root_category_id, year, left(week, 3) AS week,
    start_date, end_date, left(asin, 40) AS asin, is_available, category_rank, subcategory_rank,
    left(brand, 1000) AS brand, left(name, 1000) AS name, left(image_url, 1000) AS image_url,
    price, review_count, ratings,
    left(breadcrumb_path_category_ids, 1000) AS breadcrumb_path_category_ids,
    left(ranking_category_ids, 1000) AS ranking_category_ids, first_date_available,
    revenue, revenue_1p, revenue_3p, sales, sales_1p, sales_3p,
    left(seller_ids, 1000) AS seller_ids, left(seller_id_mode, 1000) AS seller_id_mode,
    left(seller_types, 100) AS seller_types
  FROM weekly_estimates
  WHERE marketplace IS NOT NULL AND root_category_id IS NOT NULL AND year IS NOT NULL
    AND week IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND asin IS NOT NULL
),
src AS (
  SELECT c.*, f.arrived_at, f.rel_path FROM cut c LEFT JOIN feed_files f ON c.file_id = f.file_id
),
loaded AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY marketplace, root_category_id, year, week, start_date, end_date, asin
      ORDER BY arrived_at NULLS LAST, rel_path NULLS LAST, line_no) AS rn
    FROM src) WHERE rn = 1
)
"""


def _share(m: str) -> str:
    c = f"CAST({m} * 100 AS HUGEINT)"
    return (f"CAST(CAST(sign({c}) * ((2 * abs({c}) + seller_num) // (2 * seller_num)) AS DECIMAL(38,0)) * 0.01 "
            f"AS DECIMAL(20,2))")


_MEASURES = ("revenue", "revenue_1p", "revenue_3p", "sales", "sales_1p", "sales_3p")

# Weekly seller fact body over a CTE named ``loaded``: one row per sales key and distinct seller.
FACT_BODY = (
    r""",
base AS (
  SELECT *, CAST(length(seller_id_mode) - length(replace(seller_id_mode, '|', '')) + 1 AS INTEGER) AS seller_num,
    CASE WHEN seller_id_mode IS NULL THEN [''] ELSE
      list_distinct(string_split(regexp_replace(seller_id_mode, '\|$', ''), '|'))
    END AS sellers
  FROM loaded
)
SELECT marketplace, root_category_id, year, week, start_date, end_date, asin, seller_id,
  is_available, category_rank, subcategory_rank, price, review_count, ratings, """
    + ", ".join(f"{_share(m)} AS {m}" for m in _MEASURES)
    + ", "
    + ", ".join(f"{m} AS {m}_org" for m in _MEASURES)
    + """
FROM (SELECT *, unnest(sellers) AS seller_id FROM base)
"""
)

# Weekly seller fact over loaded sales rows.
WEEKLY_SELLER_FACT_SQL = "WITH " + LOADED_SALES_CTE + FACT_BODY

# Best row per product, by binary string order of breadcrumb, seller list, image URL.
BEST_ROW_CTE = r"""
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY marketplace, root_category_id, asin
      ORDER BY breadcrumb_path_category_ids DESC NULLS LAST, seller_id_mode DESC NULLS LAST,
               image_url DESC NULLS LAST, end_date DESC, start_date DESC, year DESC, week DESC) AS rn
    FROM loaded) WHERE rn = 1
)
"""

BEST_ROW_PER_KEY_SQL = (
    "WITH " + LOADED_SALES_CTE + ", " + BEST_ROW_CTE + """
SELECT marketplace, root_category_id, asin, year, week, start_date, breadcrumb_path_category_ids,
  seller_id_mode, image_url FROM best
"""
)


def _level_id(k: int) -> str:
    part = f"string_split(breadcrumb_path_category_ids, '|')[{k + 1}]"
    return (f"CASE WHEN len(string_split(breadcrumb_path_category_ids, '|')) > {k} THEN "
            f"COALESCE(TRY_CAST(NULLIF(regexp_extract({part}, '^[ \\t\\r\\n]*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) "
            f"END AS category_id{k}")



def product_dimension_sql(where: str = "TRUE") -> str:
    """Product dimension over the loaded sales rows that satisfy ``where``."""
    best = BEST_ROW_CTE.replace("FROM loaded) WHERE rn = 1", f"FROM loaded WHERE {where}) WHERE rn = 1")
    return (
        "WITH " + LOADED_SALES_CTE + ", " + best + r""",
base AS (
  SELECT *, CAST(length(seller_id_mode) - length(replace(seller_id_mode, '|', '')) + 1 AS INTEGER) AS seller_num,
    CASE WHEN seller_id_mode IS NULL THEN [''] ELSE
      list_distinct(string_split(regexp_replace(seller_id_mode, '\|$', ''), '|'))
    END AS sellers
  FROM best
)
SELECT marketplace, root_category_id, asin, seller_id, brand, name, image_url,
  split_part(breadcrumb_path_category_ids, '|', 1) AS category_name,
  replace(breadcrumb_path_category_ids, '|', ' > ') AS category_path, """
        + ", ".join(_level_id(k) for k in range(7))
        + """,
  first_date_available, seller_num, seller_types, 0 AS data_type
FROM (SELECT *, unnest(sellers) AS seller_id FROM base)
"""
    )


# Product dimension: best row, distinct sellers, flattened breadcrumb.
PRODUCT_DIMENSION_SQL = product_dimension_sql()

# Per-row seller count.
TOKEN_COUNT_SQL = """
SELECT file_id, line_no,
  CAST(length(seller_id_mode) - length(replace(seller_id_mode, '|', '')) + 1 AS INTEGER) AS seller_num
FROM weekly_estimates
"""

# Per-row display path.
BREADCRUMB_PATH_SQL = """
SELECT file_id, line_no, replace(breadcrumb_path_category_ids, '|', ' > ') AS category_path
FROM weekly_estimates
"""

# Per-row category levels.
BREADCRUMB_LEVELS_SQL = (
    """
SELECT file_id, line_no, split_part(breadcrumb_path_category_ids, '|', 1) AS category_name, """
    + ", ".join(_level_id(k) for k in range(7))
    + """
FROM weekly_estimates
"""
)

# Per-row token expansion with positions.
EXPLODE_DELIMITED_SQL = r"""
SELECT file_id, line_no, CAST(COALESCE(pos, 0) AS INTEGER) AS pos, token FROM (
  SELECT file_id, line_no, unnest(range(len(toks))) AS pos, unnest(toks) AS token
  FROM (SELECT file_id, line_no, string_split(regexp_replace(seller_id_mode, '\|$', ''), '|') AS toks
        FROM weekly_estimates WHERE seller_id_mode IS NOT NULL)
  UNION ALL
  SELECT file_id, line_no, 0, NULL FROM weekly_estimates WHERE seller_id_mode IS NULL
)
"""

# Per-row equal shares.
EQUAL_ALLOCATION_SQL = (
    """
SELECT file_id, line_no, """
    + ", ".join(f"{_share(m)} AS {m}" for m in _MEASURES)
    + """, revenue AS revenue_org
FROM (SELECT *, CAST(length(seller_id_mode) - length(replace(seller_id_mode, '|', '')) + 1 AS INTEGER) AS seller_num
      FROM weekly_estimates)
"""
)
