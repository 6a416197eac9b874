"""Reference SQL (DuckDB dialect) for the jobs on re-delivered data in ``deliveries.py``."""

from feedrail.plans.weekly_sql import LOADED_SALES_CTE
from feedrail.specs import FEEDS, SALES_KEY, FeedSpec


def _fates(spec: FeedSpec) -> str:
    key = ", ".join(spec.key)
    values = ", ".join(f"{c.name} := {c.name}" for c in spec.columns)
    complete = " AND ".join(f"{k} IS NOT NULL" for k in spec.key)
    return f"""
  SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE ok AND rn = 1) AS stored,
    count(*) FILTER (WHERE ok AND rn > 1 AND v IS NOT DISTINCT FROM v1) AS repeated,
    count(*) FILTER (WHERE ok AND rn > 1 AND v IS DISTINCT FROM v1) AS conflicting,
    count(*) FILTER (WHERE NOT ok) AS rejected
  FROM (SELECT file_id, v, ok, row_number() OVER w AS rn, first_value(v) OVER w AS v1
        FROM (SELECT t.*, struct_pack({values}) AS v, {complete} AS ok, arrived_at, rel_path
              FROM {spec.row_table} t LEFT JOIN (SELECT file_id, arrived_at, rel_path FROM feed_files) USING (file_id))
        WINDOW w AS (PARTITION BY ok, {key} ORDER BY arrived_at NULLS LAST, rel_path NULLS LAST, line_no))
  GROUP BY file_id"""


DELIVERY_AUDIT_SQL = "WITH " + ", ".join(f"{s.row_table}_fates AS ({_fates(s)})" for s in FEEDS) + """
SELECT f.file_id, f.feed, f.rel_path, COALESCE(lines, 0) AS lines, COALESCE(stored, 0) AS stored,
  COALESCE(repeated, 0) AS repeated, COALESCE(conflicting, 0) AS conflicting, COALESCE(rejected, 0) AS rejected
FROM feed_files f LEFT JOIN (""" + " UNION ALL ".join(
    f"SELECT '{s.feed}' AS feed, * FROM {s.row_table}_fates" for s in FEEDS) + """
) x ON f.file_id = x.file_id AND f.feed = x.feed
"""

_K = ", ".join(SALES_KEY)

APPLY_RESTATEMENTS_SQL = "WITH " + LOADED_SALES_CTE + f""",
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_K}
      ORDER BY arrived_at DESC NULLS LAST, rel_path DESC NULLS LAST, line_no) AS rn FROM src) WHERE rn = 1),
n AS (SELECT * EXCLUDE (file_id, line_no, arrived_at, rel_path) FROM newest),
o AS (SELECT * EXCLUDE (file_id, line_no, arrived_at, rel_path) FROM loaded)
SELECT {_K}, n.price, n.revenue, n.sales, o.revenue AS previous_revenue, n IS DISTINCT FROM o AS restated
FROM n JOIN o USING ({_K})
"""
