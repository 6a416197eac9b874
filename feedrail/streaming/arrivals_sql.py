"""Reference SQL (DuckDB dialect) for the stream results in ``arrivals.py``.

A stream's final result equals a batch computation over all delivered rows:
the first delivery of each key (or of each distinct line content) by
(arrived_at, rel_path, line_no).
"""

from feedrail.plans.weekly_sql import LOADED_SALES_CTE

# Weekly totals over first deliveries of each sales key.
STREAM_WEEKLY_TOTALS_SQL = "WITH " + LOADED_SALES_CTE + """
SELECT marketplace, year, week, CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue,
  count(DISTINCT (root_category_id, asin)) AS products
FROM loaded GROUP BY ALL
"""

# Each distinct line content once, at its first delivery.
STREAM_DEDUP_ROWS_SQL = """
WITH r AS (SELECT w.*, f.arrived_at, f.rel_path FROM weekly_estimates w JOIN feed_files f USING (file_id)),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY marketplace, root_category_id, year, week, start_date, end_date, asin, is_available, category_rank,
      subcategory_rank, brand, name, image_url, price, review_count, ratings, breadcrumb_path_category_ids,
      ranking_category_ids, first_date_available, revenue, revenue_1p, revenue_3p, sales, sales_1p, sales_3p,
      seller_ids, seller_id_mode, seller_types
    ORDER BY arrived_at, rel_path, line_no) AS rn
  FROM r
)
SELECT file_id, line_no, asin, revenue FROM ranked WHERE rn = 1
"""
