"""Reference SQL (DuckDB dialect) for the category-tree jobs in ``categories.py``."""

from feedrail.plans.weekly_sql import LOADED_SALES_CTE, PRODUCT_DIMENSION_SQL

_COLS = ("file_id, line_no, marketplace, start_date, category_id, preceding_category_id, path_by_id, "
         "category_name, active")

# One row per (snapshot, category), then ancestor chains by recursion.
CHAIN_CTE = f"""
r AS (
  SELECT 'category_snapshots' AS source, {_COLS} FROM category_snapshots
  UNION ALL SELECT 'latest_categories', {_COLS} FROM latest_categories
),
node AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source, marketplace, start_date, category_id ORDER BY line_no, file_id)
      AS rn FROM r) WHERE rn = 1
),
chain(source, marketplace, start_date, category_id, distance, ancestor_id, path) AS (
  SELECT source, marketplace, start_date, category_id, 1, preceding_category_id,
    [category_id, preceding_category_id]
  FROM node WHERE preceding_category_id IS NOT NULL AND preceding_category_id <> category_id
  UNION ALL
  SELECT c.source, c.marketplace, c.start_date, c.category_id, c.distance + 1, n.preceding_category_id,
    list_append(c.path, n.preceding_category_id)
  FROM chain c JOIN node n ON n.source = c.source AND n.marketplace = c.marketplace
    AND n.start_date = c.start_date AND n.category_id = c.ancestor_id
  WHERE n.preceding_category_id IS NOT NULL AND NOT list_contains(c.path, n.preceding_category_id)
)
"""

CATEGORY_ANCESTORS_SQL = "WITH RECURSIVE " + CHAIN_CTE + """
SELECT marketplace, start_date, category_id, CAST(distance AS INTEGER) AS distance, ancestor_id FROM chain
"""

CATEGORY_PATH_REBUILD_SQL = "WITH RECURSIVE " + CHAIN_CTE + """,
lastc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, marketplace, start_date, category_id
                                              ORDER BY distance DESC) AS k FROM chain) WHERE k = 1
),
res AS (
  SELECT n.marketplace, n.start_date, n.category_id, n.path_by_id AS delivered,
    CASE WHEN n.preceding_category_id IS NULL THEN CAST(n.category_id AS VARCHAR)
         WHEN a.category_id IS NOT NULL AND a.preceding_category_id IS NULL
           THEN array_to_string(list_reverse(list_transform(l.path, lambda x: CAST(x AS VARCHAR))), '|')
    END AS rebuilt
  FROM node n
  LEFT JOIN lastc l ON l.source = n.source AND l.marketplace = n.marketplace AND l.start_date = n.start_date
    AND l.category_id = n.category_id
  LEFT JOIN node a ON a.source = n.source AND a.marketplace = n.marketplace AND a.start_date = n.start_date
    AND a.category_id = l.ancestor_id
)
SELECT marketplace, start_date, category_id, rebuilt, delivered, coalesce(rebuilt = delivered, false) AS matches
FROM res
"""

CATEGORY_NAME_LOOKUP_SQL = "WITH dim AS (" + PRODUCT_DIMENSION_SQL + """),
names AS (
  SELECT marketplace, category_id, trim(category_name) AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY marketplace, category_id ORDER BY line_no, file_id) AS rn
    FROM latest_categories) WHERE rn = 1
),
d AS (
  SELECT marketplace, root_category_id, asin, seller_id,
    coalesce(category_id6, category_id5, category_id4, category_id3, category_id2, category_id1, category_id0)
      AS leaf_id
  FROM dim
)
SELECT d.marketplace, d.root_category_id, d.asin, d.seller_id, d.leaf_id, l.name AS leaf_name, r.name AS root_name
FROM d LEFT JOIN names l ON l.marketplace = d.marketplace AND l.category_id = d.leaf_id
  LEFT JOIN names r ON r.marketplace = d.marketplace AND r.category_id = d.root_category_id
"""

# Both tables' rows, one per (marketplace, start_date, category), and each marketplace's snapshot order.
SNAPSHOT_CTE = f"""
r AS (
  SELECT 'category_snapshots' AS source, {_COLS} FROM category_snapshots
  UNION ALL SELECT 'latest_categories', {_COLS} FROM latest_categories
),
node AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY marketplace, start_date, category_id ORDER BY source, line_no, file_id)
      AS rn FROM r) WHERE rn = 1
),
ord AS (
  SELECT marketplace, start_date, dense_rank() OVER (PARTITION BY marketplace ORDER BY start_date) AS idx,
    lag(start_date) OVER (PARTITION BY marketplace ORDER BY start_date) AS prev_start,
    lead(start_date) OVER (PARTITION BY marketplace ORDER BY start_date) AS next_start
  FROM (SELECT DISTINCT marketplace, start_date FROM node)
)
"""

CATEGORY_CHANGES_SQL = "WITH " + SNAPSHOT_CTE + """,
cur AS (SELECT n.* FROM node n JOIN ord o USING (marketplace, start_date) WHERE o.prev_start IS NOT NULL),
prev AS (SELECT n.*, o.start_date AS cur_start FROM node n JOIN ord o
         ON o.marketplace = n.marketplace AND o.prev_start = n.start_date),
j AS (
  SELECT coalesce(c.marketplace, p.marketplace) AS marketplace, coalesce(c.start_date, p.cur_start) AS start_date,
    coalesce(c.category_id, p.category_id) AS category_id, c.category_id IS NOT NULL AS now_,
    p.category_id IS NOT NULL AS before_, trim(p.category_name) AS o_name, trim(c.category_name) AS n_name,
    p.preceding_category_id AS o_parent, c.preceding_category_id AS n_parent, p.active AS o_active,
    c.active AS n_active
  FROM cur c FULL OUTER JOIN prev p ON c.marketplace = p.marketplace AND c.start_date = p.cur_start
    AND c.category_id = p.category_id
)
SELECT marketplace, start_date, category_id, 'added' AS change, NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM j WHERE NOT before_
UNION ALL SELECT marketplace, start_date, category_id, 'removed', NULL, NULL FROM j WHERE NOT now_
UNION ALL SELECT marketplace, start_date, category_id, 'renamed', o_name, n_name FROM j
  WHERE now_ AND before_ AND o_name <> n_name
UNION ALL SELECT marketplace, start_date, category_id, 'moved', CAST(o_parent AS VARCHAR), CAST(n_parent AS VARCHAR)
  FROM j WHERE now_ AND before_ AND o_parent IS DISTINCT FROM n_parent
UNION ALL SELECT marketplace, start_date, category_id, 'deactivated', NULL, NULL FROM j
  WHERE now_ AND before_ AND o_active = true AND n_active = false
UNION ALL SELECT marketplace, start_date, category_id, 'reactivated', NULL, NULL FROM j
  WHERE now_ AND before_ AND o_active = false AND n_active = true
"""

CATEGORY_HISTORY_SQL = "WITH " + SNAPSHOT_CTE + """,
r2 AS (
  SELECT n.marketplace, n.category_id, n.start_date, o.idx, trim(n.category_name) AS nm,
    n.preceding_category_id AS par, n.active
  FROM node n JOIN ord o USING (marketplace, start_date)
),
g AS (
  SELECT *, CASE WHEN lag(idx) OVER w = idx - 1 AND lag(nm) OVER w IS NOT DISTINCT FROM nm
                  AND lag(par) OVER w IS NOT DISTINCT FROM par AND lag(active) OVER w IS NOT DISTINCT FROM active
                 THEN 0 ELSE 1 END AS newv
  FROM r2 WINDOW w AS (PARTITION BY marketplace, category_id ORDER BY idx)
),
v AS (SELECT *, sum(newv) OVER (PARTITION BY marketplace, category_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS ver
      FROM g),
agg AS (SELECT marketplace, category_id, ver, min(idx) AS first_idx, max(idx) AS last_idx FROM v GROUP BY ALL)
SELECT a.marketplace, a.category_id, f.start_date AS valid_from, o.next_start AS valid_to, f.nm AS category_name,
  f.par AS preceding_category_id, f.active, o.next_start IS NULL AS is_current
FROM agg a
JOIN v f ON f.marketplace = a.marketplace AND f.category_id = a.category_id AND f.idx = a.first_idx
JOIN ord o ON o.marketplace = a.marketplace AND o.idx = a.last_idx
"""

_ALL_COLS = ("file_id, line_no, marketplace, end_date, start_date, category_id, active, category_name, "
             "preceding_category_id, root_category_id, root_category_name, path_by_id, path_by_name, "
             "path_by_id_array, path_by_name_array, category_tree_level, subcategory_count, updated_at")

# Per category and snapshot: repeated ids, orphans, cycles, wrong levels, stale paths and child counts.
CATEGORY_TREE_CHECK_SQL = "WITH RECURSIVE " + CHAIN_CTE + f""",
full_rows AS (
  SELECT 'category_snapshots' AS source, {_ALL_COLS} FROM category_snapshots
  UNION ALL SELECT 'latest_categories', {_ALL_COLS} FROM latest_categories
),
full_node AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source, marketplace, start_date, category_id ORDER BY line_no, file_id)
      AS rn FROM full_rows) WHERE rn = 1
),
dup AS (
  SELECT source, marketplace, start_date, category_id FROM (
    SELECT DISTINCT * EXCLUDE (file_id, line_no) FROM full_rows)
  GROUP BY ALL HAVING count(*) > 1
),
kids AS (
  SELECT source, marketplace, start_date, preceding_category_id AS category_id, count(DISTINCT category_id) AS n
  FROM full_rows WHERE preceding_category_id IS NOT NULL GROUP BY ALL
),
lastc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, marketplace, start_date, category_id
                                              ORDER BY distance DESC) AS k FROM chain) WHERE k = 1
),
st AS (
  SELECT n.source, n.marketplace, n.start_date, n.category_id, n.preceding_category_id, n.category_tree_level,
    n.path_by_id, n.subcategory_count,
    CASE WHEN n.preceding_category_id IS NULL THEN [n.category_id] ELSE l.path END AS path,
    n.preceding_category_id IS NULL OR (a.category_id IS NOT NULL AND a.preceding_category_id IS NULL) AS at_root,
    n.preceding_category_id = n.category_id OR a.preceding_category_id = n.category_id AS to_self,
    n.preceding_category_id IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM node p WHERE p.source = n.source AND p.marketplace = n.marketplace
        AND p.start_date = n.start_date AND p.category_id = n.preceding_category_id) AS orphan
  FROM full_node n
  LEFT JOIN lastc l ON l.source = n.source AND l.marketplace = n.marketplace AND l.start_date = n.start_date
    AND l.category_id = n.category_id
  LEFT JOIN node a ON a.source = n.source AND a.marketplace = n.marketplace AND a.start_date = n.start_date
    AND a.category_id = l.ancestor_id
),
codes AS (
  SELECT st.source, st.marketplace, st.start_date, st.category_id, list_sort(list_filter([
    CASE WHEN d.category_id IS NOT NULL THEN 'duplicate' END,
    CASE WHEN orphan THEN 'orphan' END,
    CASE WHEN coalesce(to_self, false) THEN 'cycle' END,
    CASE WHEN at_root AND category_tree_level <> len(path) THEN 'level_mismatch' END,
    CASE WHEN at_root AND path_by_id IS DISTINCT FROM
      array_to_string(list_reverse(list_transform(path, lambda x: CAST(x AS VARCHAR))), '|') THEN 'path_mismatch' END,
    CASE WHEN subcategory_count IS DISTINCT FROM CAST(coalesce(k.n, 0) AS INTEGER) THEN 'count_mismatch' END
  ], lambda x: x IS NOT NULL)) AS problems
  FROM st
  LEFT JOIN dup d ON d.source = st.source AND d.marketplace = st.marketplace AND d.start_date = st.start_date
    AND d.category_id = st.category_id
  LEFT JOIN kids k ON k.source = st.source AND k.marketplace = st.marketplace AND k.start_date = st.start_date
    AND k.category_id = st.category_id
)
SELECT * FROM codes WHERE len(problems) > 0
"""

CURRENT_TREE_REVENUE_SQL = "WITH RECURSIVE " + LOADED_SALES_CTE + """,
tree AS (
  SELECT marketplace, category_id, preceding_category_id AS parent, trim(category_name, ' \t\n\r') AS category_name FROM (
    SELECT *, row_number() OVER (PARTITION BY marketplace, category_id ORDER BY line_no, file_id) AS rn
    FROM latest_categories t
    WHERE start_date = (SELECT max(start_date) FROM latest_categories m WHERE m.marketplace = t.marketplace))
  WHERE rn = 1),
up AS (
  SELECT marketplace, category_id, category_id AS above, [category_id] AS seen FROM tree
  UNION ALL
  SELECT u.marketplace, u.category_id, p.category_id, list_append(u.seen, p.category_id)
  FROM up u JOIN tree c ON c.marketplace = u.marketplace AND c.category_id = u.above
    JOIN tree p ON p.marketplace = u.marketplace AND p.category_id = c.parent
  WHERE NOT list_contains(u.seen, p.category_id)),
crumbs AS (
  SELECT marketplace, b, unnest(string_split(b, '|')) AS id, generate_subscripts(string_split(b, '|'), 1) AS pos
  FROM (SELECT DISTINCT marketplace, breadcrumb_path_category_ids AS b FROM loaded)),
places AS (
  SELECT c.marketplace, b, arg_max(t.category_id, pos) AS place
  FROM crumbs c JOIN tree t ON t.marketplace = c.marketplace AND t.category_id = TRY_CAST(c.id AS BIGINT) GROUP BY ALL),
placed AS (
  SELECT l.*, COALESCE(u.above, -1) AS category_id
  FROM loaded l LEFT JOIN places p ON p.marketplace = l.marketplace AND p.b = l.breadcrumb_path_category_ids
    LEFT JOIN up u ON u.marketplace = p.marketplace AND u.category_id = p.place)
SELECT p.marketplace, year, week, p.category_id, category_name, CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue,
  count(DISTINCT (root_category_id, asin)) AS products
FROM placed p LEFT JOIN tree t ON t.marketplace = p.marketplace AND t.category_id = p.category_id
GROUP BY ALL
"""
