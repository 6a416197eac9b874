"""Reference SQL (DuckDB dialect) for the sales reports in ``reports.py``."""

from feedrail.plans.weekly_sql import LOADED_SALES_CTE, WEEKLY_SELLER_FACT_SQL

P = "marketplace, root_category_id, asin"
W = "marketplace, year, week"
L = "WITH " + LOADED_SALES_CTE

# One loaded row per product and start_date, the greater week text winning.
PRODUCT_WEEK_CTE = f"""
pw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {P}, start_date ORDER BY week DESC, year DESC, end_date DESC) AS rn
    FROM loaded) WHERE rn = 1
)
"""

FACT_CTE = "fact AS (" + WEEKLY_SELLER_FACT_SQL + ")"

NEWEST_ROW_PER_PRODUCT_SQL = L + f""",
r AS (SELECT *, row_number() OVER (PARTITION BY {P} ORDER BY start_date DESC, week DESC, year DESC, end_date DESC)
      AS rn FROM loaded)
SELECT {P}, start_date, price, revenue, category_rank FROM r WHERE rn = 1
"""

PRODUCT_LIFESPAN_SQL = L + f"""
SELECT {P}, min(start_date) AS first_start, max(start_date) AS last_start,
  count(DISTINCT start_date) AS weeks_present,
  CAST(date_diff('day', min(start_date), max(start_date)) // 7 + 1 AS INTEGER) AS weeks_span,
  min(first_date_available) AS launched
FROM loaded GROUP BY ALL
"""

PRODUCT_WEEK_OVER_WEEK_SQL = L + ", " + PRODUCT_WEEK_CTE + """
SELECT a.marketplace, a.root_category_id, a.asin, a.start_date, a.revenue, b.revenue AS prev_revenue,
  CAST(a.revenue - b.revenue AS DECIMAL(21,2)) AS change,
  CASE WHEN b.revenue <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS pct
FROM pw a JOIN pw b ON a.marketplace = b.marketplace AND a.root_category_id = b.root_category_id
  AND a.asin = b.asin AND b.start_date = a.start_date - 7
"""

AVAILABILITY_STREAKS_SQL = L + ", " + PRODUCT_WEEK_CTE + f""",
isl AS (
  SELECT {P}, start_date,
    start_date - CAST(7 * row_number() OVER (PARTITION BY {P} ORDER BY start_date) AS INTEGER) AS g
  FROM pw WHERE is_available = 1
),
runs AS (SELECT {P}, g, count(*) AS len, min(start_date) AS st FROM isl GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {P} ORDER BY len DESC, st) AS rk,
    count(*) OVER (PARTITION BY {P}) AS n FROM runs
)
SELECT {P}, CAST(len AS INTEGER) AS longest, st AS longest_start, CAST(n AS INTEGER) AS streaks
FROM ranked WHERE rk = 1
"""

PRICE_CHANGE_ALERTS_SQL = L + f""",
priced AS (SELECT * FROM loaded WHERE price IS NOT NULL AND price > 0),
pw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {P}, start_date ORDER BY week DESC, year DESC, end_date DESC) AS rn
    FROM priced) WHERE rn = 1
),
r AS (
  SELECT {P}, start_date, price, lag(start_date) OVER (PARTITION BY {P} ORDER BY start_date) AS prev_start,
    lag(price) OVER (PARTITION BY {P} ORDER BY start_date) AS prev_price
  FROM pw
)
SELECT {P}, start_date, prev_start, prev_price, price,
  CAST(price - prev_price AS DOUBLE) / CAST(prev_price AS DOUBLE) AS pct
FROM r WHERE prev_price IS NOT NULL AND abs(price - prev_price) >= prev_price * 0.2
"""

REVENUE_ANOMALIES_SQL = L + f""",
r AS (
  SELECT {P}, year, week, start_date, end_date, revenue,
    count(*) OVER (PARTITION BY {P}) AS n,
    avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY {P}) AS mean,
    stddev_pop(CAST(revenue AS DOUBLE)) OVER (PARTITION BY {P}) AS std
  FROM loaded WHERE revenue IS NOT NULL
)
SELECT {P}, year, week, start_date, end_date, revenue, mean, std, (CAST(revenue AS DOUBLE) - mean) / std AS z
FROM r WHERE n >= 8 AND std > 0 AND abs(CAST(revenue AS DOUBLE) - mean) / std >= 3
"""

RANK_PERCENTILES_SQL = L + """
SELECT marketplace, root_category_id, year, week, start_date, end_date, asin, category_rank,
  CAST(percent_rank() OVER (PARTITION BY marketplace, root_category_id, year, week ORDER BY category_rank) AS DOUBLE)
    AS pct
FROM loaded WHERE category_rank IS NOT NULL
"""

SELLER_WEEKLY_REVENUE_CTE = FACT_CTE + f""",
swr AS (
  SELECT {W}, seller_id, CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue, CAST(sum(sales) AS DECIMAL(30,2)) AS sales,
    count(DISTINCT (root_category_id, asin)) AS products
  FROM fact WHERE seller_id <> '' GROUP BY ALL
)
"""

SELLER_WEEKLY_REVENUE_SQL = "WITH " + SELLER_WEEKLY_REVENUE_CTE + "SELECT * FROM swr"

TOP_SELLERS_WEEKLY_SQL = "WITH " + SELLER_WEEKLY_REVENUE_CTE + f""",
r AS (SELECT *, row_number() OVER (PARTITION BY {W} ORDER BY revenue DESC, seller_id) AS rk
      FROM swr WHERE revenue IS NOT NULL)
SELECT {W}, CAST(rk AS INTEGER) AS rank, seller_id, revenue FROM r WHERE rk <= 10
"""

SELLER_CHURN_SQL = "WITH " + FACT_CTE + f""",
s AS (SELECT DISTINCT {P}, start_date, seller_id FROM fact WHERE seller_id <> ''),
pw AS (SELECT DISTINCT {P}, start_date FROM fact),
cur AS (
  SELECT a.* FROM pw a JOIN pw b ON a.marketplace = b.marketplace AND a.root_category_id = b.root_category_id
    AND a.asin = b.asin AND b.start_date = a.start_date - 7
),
now_s AS (SELECT s.* FROM s JOIN cur USING ({P}, start_date)),
before_s AS (SELECT s.marketplace, s.root_category_id, s.asin, cur.start_date, s.seller_id
             FROM s JOIN cur ON s.marketplace = cur.marketplace AND s.root_category_id = cur.root_category_id
               AND s.asin = cur.asin AND s.start_date = cur.start_date - 7),
counts AS (
  SELECT c.*,
    (SELECT count(*) FROM now_s n WHERE n.marketplace = c.marketplace AND n.root_category_id = c.root_category_id
       AND n.asin = c.asin AND n.start_date = c.start_date) AS n_now,
    (SELECT count(*) FROM before_s b WHERE b.marketplace = c.marketplace AND b.root_category_id = c.root_category_id
       AND b.asin = c.asin AND b.start_date = c.start_date) AS n_before,
    (SELECT count(*) FROM now_s n JOIN before_s b USING ({P}, start_date, seller_id)
     WHERE n.marketplace = c.marketplace AND n.root_category_id = c.root_category_id
       AND n.asin = c.asin AND n.start_date = c.start_date) AS n_kept
  FROM cur c
)
SELECT {P}, start_date, CAST(n_now - n_kept AS BIGINT) AS joined, CAST(n_before - n_kept AS BIGINT) AS departed,
  CAST(n_kept AS BIGINT) AS kept
FROM counts
"""

_TOKENS = r"string_split(regexp_replace(seller_id_mode, '\|$', ''), '|')"

ALLOCATION_CTE = FACT_CTE + f""",
alloc AS (
  SELECT marketplace, root_category_id, year, week, start_date, end_date, asin, sum(revenue) AS allocated
  FROM fact GROUP BY ALL
),
ra AS (
  SELECT l.*, CAST(a.allocated AS DECIMAL(30,2)) AS allocated,
    seller_id_mode IS NULL AS null_list, suffix(seller_id_mode, '|') AS trail,
    len(list_distinct({_TOKENS})) < len({_TOKENS}) AS repeated
  FROM loaded l LEFT JOIN alloc a USING (marketplace, root_category_id, year, week, start_date, end_date, asin)
)
"""

ALLOCATION_LOSS_REPORT_SQL = L + ", " + ALLOCATION_CTE + f"""
SELECT {W}, CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue_in, CAST(sum(allocated) AS DECIMAL(30,2))
    AS revenue_allocated,
  CAST(sum(revenue) - COALESCE(sum(allocated), 0) AS DECIMAL(30,2)) AS lost,
  count(*) FILTER (WHERE null_list) AS null_lists, count(*) FILTER (WHERE trail) AS "trailing",
  count(*) FILTER (WHERE repeated) AS repeated
FROM ra GROUP BY ALL
"""

ALLOCATION_RECONCILE_SQL = L + ", " + ALLOCATION_CTE + """
SELECT marketplace, root_category_id, year, week, start_date, end_date, asin, revenue, allocated,
  CASE WHEN null_list THEN 'null_list' WHEN trail THEN 'trailing_empty' WHEN repeated THEN 'repeated_seller'
       ELSE 'rounding' END AS cause
FROM ra WHERE revenue IS NOT NULL AND (allocated IS NULL OR allocated <> revenue)
"""

_LEVEL = ("CASE WHEN len(string_split(breadcrumb_path_category_ids, '|')) > k THEN "
          "COALESCE(TRY_CAST(NULLIF(regexp_extract(string_split(breadcrumb_path_category_ids, '|')[k + 1], "
          "'^[ \\t\\r\\n]*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END")

CATEGORY_REVENUE_ROLLUP_SQL = L + f""",
lv AS (SELECT {W}, asin, revenue, CAST(k AS INTEGER) AS level, {_LEVEL} AS category_id
       FROM loaded, range(7) t(k) WHERE breadcrumb_path_category_ids IS NOT NULL)
SELECT {W}, level, category_id, CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue, count(DISTINCT asin) AS products
FROM lv WHERE category_id IS NOT NULL GROUP BY ALL
"""

REVENUE_1P_3P_MIX_SQL = L + f"""
SELECT {W}, CAST(sum(revenue_1p) AS DECIMAL(30,2)) AS revenue_1p, CAST(sum(revenue_3p) AS DECIMAL(30,2)) AS revenue_3p,
  CASE WHEN sum(revenue_1p) + sum(revenue_3p) <> 0
       THEN CAST(sum(revenue_1p) AS DOUBLE) / CAST(sum(revenue_1p) + sum(revenue_3p) AS DOUBLE) END AS share_1p,
  count(*) FILTER (WHERE revenue IS NOT NULL AND revenue_1p IS NOT NULL AND revenue_3p IS NOT NULL
                   AND revenue_1p + revenue_3p <> revenue) AS mismatched
FROM loaded GROUP BY ALL
"""

FULFILMENT_MIX_SQL = L + f""",
t AS (SELECT {W}, revenue,
        unnest(list_distinct(list_filter(string_split(seller_types, '|'), lambda x: x <> ''))) AS seller_type
      FROM loaded WHERE seller_types IS NOT NULL)
SELECT {W}, seller_type, count(*) AS rows, CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue FROM t GROUP BY ALL
"""

LATE_ROW_IMPACT_SQL = L + f""",
r AS (SELECT *, arrived_at >= CAST(end_date + 1 AS TIMESTAMP) + INTERVAL 7 DAY AS late FROM loaded)
SELECT {W}, count(*) AS keys, count(*) FILTER (WHERE late) AS late_keys,
  CAST(sum(revenue) FILTER (WHERE late) AS DECIMAL(30,2)) AS late_revenue
FROM r GROUP BY ALL
"""

UNKNOWN_BREADCRUMB_IDS_SQL = """
WITH used AS (
  SELECT DISTINCT file_id, line_no, marketplace, asin, unnest(string_split(breadcrumb_path_category_ids, '|')) AS id
  FROM weekly_estimates WHERE breadcrumb_path_category_ids IS NOT NULL
),
known AS (
  SELECT DISTINCT marketplace, CAST(category_id AS VARCHAR) AS id FROM category_snapshots
  UNION SELECT DISTINCT marketplace, CAST(category_id AS VARCHAR) FROM latest_categories
)
SELECT marketplace, id AS category_id, count(*) AS rows, count(DISTINCT asin) AS products
FROM used u WHERE id <> '' AND NOT EXISTS (SELECT 1 FROM known k WHERE k.marketplace = u.marketplace AND k.id = u.id)
GROUP BY ALL
"""

TRAINING_CTE = """
train AS (
  SELECT *, ln(CAST(category_rank AS DOUBLE)) AS x, ln(CAST(revenue AS DOUBLE)) AS y
  FROM loaded WHERE revenue > 0 AND category_rank >= 1
),
fits AS (
  SELECT marketplace, root_category_id, count(*) AS n, regr_intercept(y, x) AS a, regr_slope(y, x) AS b,
    regr_r2(y, x) AS r2
  FROM train GROUP BY ALL HAVING count(*) >= 10 AND var_pop(x) > 0
)
"""

RANK_TO_REVENUE_MODEL_SQL = L + ", " + TRAINING_CTE + """
SELECT marketplace, root_category_id, n, a, b, CAST(r2 AS DOUBLE) AS r2 FROM fits
"""

RANK_MODEL_RESIDUALS_SQL = L + ", " + TRAINING_CTE + """
SELECT t.marketplace, t.root_category_id, t.year, t.week, t.start_date, t.end_date, t.asin, t.category_rank,
  t.revenue, t.y - (f.a + f.b * t.x) AS residual
FROM train t JOIN fits f USING (marketplace, root_category_id)
WHERE abs(t.y - (f.a + f.b * t.x)) >= 1.5
"""

LATEST_VS_HISTORY_SQL = r"""
WITH lcut AS (
  SELECT l.*, left(l.asin, 40) AS a40, f.arrived_at, f.rel_path
  FROM latest_estimates l LEFT JOIN feed_files f ON l.file_id = f.file_id
  WHERE l.marketplace IS NOT NULL AND l.root_category_id IS NOT NULL AND l.start_date IS NOT NULL
    AND l.end_date IS NOT NULL AND l.asin IS NOT NULL
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY marketplace, root_category_id, start_date, end_date, a40
                 ORDER BY arrived_at NULLS LAST, rel_path NULLS LAST, line_no) AS rn FROM lcut) WHERE rn = 1
), """ + LOADED_SALES_CTE + """,
hist AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY marketplace, root_category_id, start_date, end_date, asin
                 ORDER BY week DESC, year DESC) AS rn2
                 FROM loaded WHERE start_date BETWEEN DATE '2023-12-04' AND DATE '2023-12-25') WHERE rn2 = 1
)
SELECT coalesce(l.marketplace, h.marketplace) AS marketplace, coalesce(l.root_category_id, h.root_category_id)
    AS root_category_id, coalesce(l.start_date, h.start_date) AS start_date, coalesce(l.end_date, h.end_date)
    AS end_date, coalesce(l.a40, h.asin) AS asin,
  CASE WHEN h.asin IS NULL THEN 'latest_only' WHEN l.a40 IS NULL THEN 'history_only'
       WHEN l.revenue IS NOT DISTINCT FROM h.revenue AND l.sales IS NOT DISTINCT FROM h.sales
            AND l.price IS NOT DISTINCT FROM h.price THEN 'same' ELSE 'differ' END AS status,
  l.revenue AS revenue_latest, h.revenue AS revenue_history
FROM latest l FULL OUTER JOIN hist h ON l.marketplace = h.marketplace AND l.root_category_id = h.root_category_id
  AND l.start_date = h.start_date AND l.end_date = h.end_date AND l.a40 = h.asin
"""

PRODUCT_PREVIEW_SQL = L + r""",
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY marketplace, root_category_id, asin
      ORDER BY breadcrumb_path_category_ids DESC NULLS LAST, seller_id_mode DESC NULLS LAST,
               image_url DESC NULLS LAST, end_date DESC, start_date DESC, year DESC, week DESC) AS rn
    FROM loaded) WHERE rn = 1
),
b AS (
  SELECT *, string_split(breadcrumb_path_category_ids, '|') AS parts,
    CASE WHEN seller_id_mode IS NULL THEN [NULL::VARCHAR]
         ELSE string_split(regexp_replace(seller_id_mode, '\|$', ''), '|') END AS toks
  FROM best
)
SELECT marketplace, root_category_id, asin, unnest(toks) AS seller_id, brand, name, image_url,
  replace(breadcrumb_path_category_ids, '|', ' > ') AS category_path,
  split_part(breadcrumb_path_category_ids, '|', 1) AS category,
  split_part(breadcrumb_path_category_ids, '|', 1) AS category_id_0,
  CASE WHEN len(parts) > 1 THEN parts[2] END AS category_id_1,
  CASE WHEN len(parts) > 2 THEN parts[3] END AS category_id_2,
  CASE WHEN len(parts) > 3 THEN parts[4] END AS category_id_3,
  CASE WHEN len(parts) > 4 THEN parts[5] END AS category_id_4,
  CASE WHEN len(parts) > 5 THEN parts[6] END AS category_id_5,
  CASE WHEN len(parts) > 6 THEN parts[7] END AS category_id_6,
  CAST(length(seller_id_mode) - length(replace(seller_id_mode, '|', '')) + 1 AS INTEGER) AS seller_num,
  seller_types
FROM b
"""

SELLER_COHORTS_SQL = "WITH " + FACT_CTE + """,
m AS (SELECT marketplace, seller_id, CAST(date_trunc('month', start_date) AS DATE) AS month, revenue
      FROM fact WHERE seller_id <> ''),
c AS (SELECT marketplace, seller_id, min(month) AS cohort FROM m GROUP BY ALL),
sizes AS (SELECT marketplace, cohort, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT marketplace, cohort, month, any_value(cohort_size) AS cohort_size, count(DISTINCT seller_id) AS active,
  CAST(count(DISTINCT seller_id) AS DOUBLE) / any_value(cohort_size) AS retention,
  CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue
FROM m JOIN c USING (marketplace, seller_id) JOIN sizes USING (marketplace, cohort) GROUP BY marketplace, cohort, month
"""
