"""Reference SQL (DuckDB dialect) for the jobs in ``feedrail.plans.markets``."""

from feedrail.plans.weekly_sql import LOADED_SALES_CTE

PRICE_ELASTICITY_SQL = "WITH " + LOADED_SALES_CTE + """,
priced AS (
  SELECT marketplace, root_category_id, asin, price, ln(CAST(price AS DOUBLE)) AS x, ln(CAST(sales AS DOUBLE)) AS y
  FROM loaded WHERE price > 0 AND sales > 0),
centred AS (
  SELECT *, x - avg(x) OVER p AS dx, y - avg(y) OVER p AS dy, min(price) OVER p < max(price) OVER p AS moved
  FROM priced WINDOW p AS (PARTITION BY marketplace, root_category_id, asin))
SELECT marketplace, root_category_id, sum(dx * dy) / sum(dx * dx) AS elasticity, count(*) AS n,
  count(DISTINCT asin) AS products
FROM centred WHERE moved GROUP BY ALL
"""

NOWCAST_RECENT_WEEKS_SQL = "WITH " + LOADED_SALES_CTE + """,
known AS (
  SELECT marketplace, end_date, revenue, CAST(end_date + 1 AS TIMESTAMP) AS due, arrived_at,
    TIMESTAMP '2023-12-19' AS as_of
  FROM loaded WHERE arrived_at < TIMESTAMP '2023-12-19'),
settled AS (SELECT * FROM known WHERE due <= as_of - INTERVAL 182 DAYS),
recent AS (
  SELECT marketplace, end_date, as_of - due AS age, CAST(sum(revenue) AS DECIMAL(30,2)) AS known
  FROM known WHERE due <= as_of AND due > as_of - INTERVAL 182 DAYS GROUP BY ALL),
shares AS (
  SELECT r.marketplace, r.end_date, r.known,
    CAST(sum(s.revenue) FILTER (s.arrived_at - s.due < r.age) AS DOUBLE) / CAST(sum(s.revenue) AS DOUBLE) AS share
  FROM recent r LEFT JOIN settled s ON s.marketplace = r.marketplace GROUP BY ALL)
SELECT marketplace, end_date, known, share, CASE WHEN share > 0 THEN CAST(known AS DOUBLE) / share END AS estimate
FROM shares
"""

# Brand spellings are folded by case and white space only; DuckDB has no compatibility normalisation.
NICHE_SCORECARD_SQL = "WITH " + LOADED_SALES_CTE + r""",
tree AS (
  SELECT DISTINCT marketplace, category_id FROM latest_categories t
  WHERE start_date = (SELECT max(start_date) FROM latest_categories m WHERE m.marketplace = t.marketplace)),
crumbs AS (
  SELECT marketplace, b, unnest(string_split(b, '|')) AS id, generate_subscripts(string_split(b, '|'), 1) AS pos
  FROM (SELECT DISTINCT marketplace, breadcrumb_path_category_ids AS b FROM loaded)),
places AS (
  SELECT c.marketplace, b, arg_max(t.category_id, pos) AS category_id
  FROM crumbs c JOIN tree t ON t.marketplace = c.marketplace AND t.category_id = TRY_CAST(c.id AS BIGINT) GROUP BY ALL),
starts AS (SELECT marketplace, asin, min(start_date) AS first_start FROM loaded GROUP BY ALL),
placed AS (
  SELECT l.*, p.category_id, (SELECT max(start_date) FROM loaded) - l.start_date AS age,
    (SELECT max(start_date) FROM loaded) - s.first_start < 364 AS is_new,
    trim(regexp_replace(lower(brand), '\s+', ' ', 'g')) AS brand_key
  FROM loaded l JOIN places p ON p.marketplace = l.marketplace AND p.b = l.breadcrumb_path_category_ids
    JOIN starts s ON s.marketplace = l.marketplace AND s.asin = l.asin),
recent AS (SELECT * FROM placed WHERE age < 364),
totals AS (
  SELECT marketplace, category_id, sum(revenue) AS revenue, count(DISTINCT asin) AS products,
    sum(revenue) FILTER (is_new) AS new FROM recent GROUP BY ALL),
former AS (SELECT marketplace, category_id, sum(revenue) AS former FROM placed WHERE age >= 364 AND age < 728 GROUP BY ALL),
brands AS (
  SELECT marketplace, category_id, max(r) AS top FROM (
    SELECT marketplace, category_id, brand_key, sum(revenue) AS r FROM recent GROUP BY ALL) GROUP BY ALL),
sellers AS (
  SELECT marketplace, category_id, count(DISTINCT id) AS sellers FROM (
    SELECT marketplace, category_id, unnest(string_split(seller_id_mode, '|')) AS id FROM recent)
  WHERE id <> '' GROUP BY ALL),
reviews AS (
  SELECT marketplace, category_id, median(CAST(r AS DOUBLE)) AS median_reviews FROM (
    SELECT marketplace, category_id, asin, max(review_count) AS r FROM recent GROUP BY ALL) GROUP BY ALL)
SELECT t.marketplace, t.category_id, CAST(revenue AS DECIMAL(30,2)) AS revenue,
  CASE WHEN former > 0 THEN CAST(revenue AS DOUBLE) / CAST(former AS DOUBLE) - 1 END AS growth, products,
  COALESCE(sellers, 0) AS sellers,
  CASE WHEN revenue > 0 THEN CAST(top AS DOUBLE) / CAST(revenue AS DOUBLE) END AS top_brand_share,
  CASE WHEN revenue > 0 THEN CAST(new AS DOUBLE) / CAST(revenue AS DOUBLE) END AS new_share, median_reviews
FROM totals t LEFT JOIN former USING (marketplace, category_id) LEFT JOIN brands USING (marketplace, category_id)
  LEFT JOIN sellers USING (marketplace, category_id) LEFT JOIN reviews USING (marketplace, category_id)
"""
