"""Reference SQL (DuckDB dialect) for the audits and table jobs in ``maintenance.py``."""

from feedrail.plans.files_sql import MANIFEST_CTE, pair_value
from feedrail.plans.weekly_sql import FACT_BODY, WEEKLY_SELLER_FACT_SQL, product_dimension_sql

K = "marketplace, root_category_id, year, week, start_date, end_date, asin"
VALUES = ("is_available, category_rank, subcategory_rank, brand, name, image_url, price, review_count, ratings, "
          "breadcrumb_path_category_ids, ranking_category_ids, first_date_available, revenue, revenue_1p, revenue_3p, "
          "sales, sales_1p, sales_3p, seller_ids, seller_id_mode, seller_types")

# Sales keys that repeat or have a NULL part.
KEY_AUDIT_SQL = f"""
SELECT {K}, count(*) AS rows,
  (marketplace IS NULL OR root_category_id IS NULL OR year IS NULL OR week IS NULL OR start_date IS NULL
   OR end_date IS NULL OR asin IS NULL) AS has_null
FROM weekly_estimates GROUP BY ALL
HAVING count(*) > 1 OR (marketplace IS NULL OR root_category_id IS NULL OR year IS NULL OR week IS NULL
   OR start_date IS NULL OR end_date IS NULL OR asin IS NULL)
"""

# Complete keys delivered with two or more distinct value sets.
RAW_KEY_CONFLICTS_SQL = f"""
WITH r AS (
  SELECT * FROM weekly_estimates
  WHERE marketplace IS NOT NULL AND root_category_id IS NOT NULL AND year IS NOT NULL AND week IS NOT NULL
    AND start_date IS NOT NULL AND end_date IS NOT NULL AND asin IS NOT NULL
),
v AS (SELECT {K}, {VALUES}, count(*) AS n FROM r GROUP BY ALL),
k AS (SELECT {K}, count(*) AS versions, sum(n) AS deliveries FROM v GROUP BY ALL HAVING count(*) >= 2)
SELECT k.marketplace, k.root_category_id, k.year, k.week, k.start_date, k.end_date, k.asin, versions,
  CAST(deliveries AS BIGINT) AS deliveries,
  (SELECT count(DISTINCT file_id) FROM r WHERE r.marketplace = k.marketplace
     AND r.root_category_id = k.root_category_id AND r.year = k.year AND r.week = k.week
     AND r.start_date = k.start_date AND r.end_date = k.end_date AND r.asin = k.asin) AS files
FROM k
"""

# Groups of lines equal on every column but the line identity.
EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT min_by(file_id, (file_id, line_no)) AS first_file_id, min_by(line_no, (file_id, line_no)) AS first_line_no,
  asin, count(*) AS copies, count(DISTINCT file_id) AS files
FROM weekly_estimates
GROUP BY marketplace, root_category_id, year, week, start_date, end_date, asin, {VALUES}
HAVING count(*) >= 2
"""

# The raw table after appending new keys of unledgered files to the ledgered files' rows.
APPEND_IGNORE_DUPLICATES_SQL = "WITH " + MANIFEST_CTE + f""",
files AS (
  SELECT file_id, rel_path, arrived_at, suffix(rel_path, '.csv') AS is_csv,
    EXISTS (SELECT 1 FROM loaded_files l WHERE l.table_name = m.table_name
      AND l.marketplace = coalesce({pair_value('marketplace')}, '0')
      AND l.root_category_id = coalesce(TRY_CAST({pair_value('root_category_id')} AS BIGINT), -1)
      AND l.year = coalesce(TRY_CAST({pair_value('year')} AS INTEGER), 0)
      AND l.week = coalesce({pair_value('week')}, '0') AND l.file_name = m.file_name) AS ledgered
  FROM m WHERE feed = 'sales_estimates_weekly_v2'
),
rows AS (
  SELECT w.file_id, w.line_no, left(w.marketplace, 5) AS marketplace, w.root_category_id, w.year,
    left(w.week, 3) AS week, w.start_date, w.end_date, left(w.asin, 40) AS asin, f.rel_path, f.arrived_at,
    f.ledgered, f.is_csv
  FROM weekly_estimates w JOIN files f USING (file_id)
  WHERE w.marketplace IS NOT NULL AND w.root_category_id IS NOT NULL AND w.year IS NOT NULL AND w.week IS NOT NULL
    AND w.start_date IS NOT NULL AND w.end_date IS NOT NULL AND w.asin IS NOT NULL
),
target AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {K} ORDER BY arrived_at, rel_path, line_no) AS rn
                 FROM rows WHERE ledgered) WHERE rn = 1
),
source AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {K} ORDER BY rel_path, line_no) AS rn
                 FROM rows WHERE NOT ledgered AND is_csv) WHERE rn = 1
)
SELECT {K}, file_id, line_no FROM target
UNION ALL
SELECT {K}, file_id, line_no FROM source s
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.marketplace = s.marketplace AND t.root_category_id = s.root_category_id
  AND t.year = s.year AND t.week = s.week AND t.start_date = s.start_date AND t.end_date = s.end_date
  AND t.asin = s.asin)
"""

# Weekly seller fact rows of the default backfill range.
BACKFILL_WEEKS_SQL = "WITH fact AS (" + WEEKLY_SELLER_FACT_SQL + f""")
SELECT {K}, seller_id, revenue, sales FROM fact
WHERE start_date BETWEEN DATE '2023-01-02' AND DATE '2023-03-27'
"""


# Product dimension of weeks before 2023 merged with the dimension of all weeks.
UPSERT_SQL = (
    "WITH t AS (" + product_dimension_sql("start_date < DATE '2023-01-01'") + "), s AS (" + product_dimension_sql()
    + """)
SELECT coalesce(s.marketplace, t.marketplace) AS marketplace,
  coalesce(s.root_category_id, t.root_category_id) AS root_category_id, coalesce(s.asin, t.asin) AS asin,
  coalesce(s.seller_id, t.seller_id) AS seller_id,
  CASE WHEN s.asin IS NOT NULL THEN s.brand ELSE t.brand END AS brand,
  CASE WHEN s.asin IS NOT NULL THEN s.category_path ELSE t.category_path END AS category_path,
  CASE WHEN s.asin IS NOT NULL THEN s.seller_num ELSE t.seller_num END AS seller_num,
  CASE WHEN s.asin IS NOT NULL THEN s.data_type ELSE t.data_type END AS data_type,
  s.asin IS NOT NULL AS from_source
FROM t FULL OUTER JOIN s ON t.marketplace = s.marketplace AND t.root_category_id = s.root_category_id
  AND t.asin = s.asin AND t.seller_id = s.seller_id
"""
)

# Weekly seller fact of the raw table after the append of new keys.
_APPENDED_FACT = "WITH appended AS (" + APPEND_IGNORE_DUPLICATES_SQL + """),
loaded AS (
  SELECT a.marketplace, a.root_category_id, a.year, a.week, a.start_date, a.end_date, a.asin,
    w.is_available, w.category_rank, w.subcategory_rank, w.price, w.review_count, w.ratings,
    w.revenue, w.revenue_1p, w.revenue_3p, w.sales, w.sales_1p, w.sales_3p,
    left(w.seller_id_mode, 1000) AS seller_id_mode
  FROM appended a JOIN weekly_estimates w USING (file_id, line_no)
)""" + FACT_BODY

INCREMENTAL_WEEKLY_FACT_SQL = (
    "SELECT marketplace, root_category_id, year, week, start_date, end_date, asin, seller_id, revenue, revenue_org "
    "FROM (" + _APPENDED_FACT + ")"
)


_NUM = r"regexp_extract(cell_text, '^[ \t\r\n]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1)"
_NULL = "cell_text IS NULL OR cell_text IN ('\\N', 'NULL')"


def _lenient(dtype: str, width: int | None) -> str:
    """Lenient text-to-type rule for one declared type, rendered as text."""
    num = f"(CASE WHEN {_NUM} = '' THEN '0' ELSE {_NUM} END)"
    exact = f"coalesce(TRY_CAST({num} AS DECIMAL(38,16)), TRY_CAST(TRY_CAST({num} AS DOUBLE) AS DECIMAL(38,16)))"
    dbl = f"TRY_CAST({num} AS DOUBLE)"
    if dtype in ("bigint", "int"):
        lo, hi = (-(2**63), 2**63 - 1) if dtype == "bigint" else (-(2**31), 2**31 - 1)
        v = (f"CASE WHEN {dbl} >= {float(hi)} THEN {hi} WHEN {dbl} <= {float(lo)} THEN {lo} "
             f"ELSE CAST(round({exact}, 0) AS HUGEINT) END")
        return f"CAST({v} AS VARCHAR)"
    if dtype.startswith("decimal"):
        p, s = (int(x) for x in dtype[8:-1].split(","))
        bound = f"{'9' * (p - s)}.{'9' * s}" if s else "9" * p
        v = (f"CASE WHEN {dbl} > {bound} OR round({exact}, {s}) > {bound} THEN CAST({bound} AS DECIMAL({p},{s})) "
             f"WHEN {dbl} < -{bound} OR round({exact}, {s}) < -{bound} THEN CAST(-{bound} AS DECIMAL({p},{s})) "
             f"ELSE CAST(round({exact}, {s}) AS DECIMAL({p},{s})) END")
        return f"CAST({v} AS VARCHAR)"
    if dtype == "boolean":
        return ("CASE WHEN lower(trim(cell_text)) IN ('true', '1') THEN 'true' "
                "WHEN lower(trim(cell_text)) IN ('false', '0') THEN 'false' END")
    if dtype == "date":
        return ("CASE WHEN regexp_matches(trim(cell_text), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') "
                "THEN CAST(TRY_CAST(left(trim(cell_text), 10) AS DATE) AS VARCHAR) END")
    if dtype == "timestamp_ntz":
        return ("CASE WHEN regexp_matches(trim(cell_text), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9:.]+)?$') "
                "THEN CAST(TRY_CAST(trim(cell_text) AS TIMESTAMP) AS VARCHAR) END")
    return f"left(cell_text, {width})" if width else "cell_text"


def _conform_case() -> str:
    from feedrail.specs import FEEDS

    seen: dict[str, str] = {}
    for f in FEEDS:
        for c in f.columns:
            seen.setdefault(c.name, f"WHEN '{c.name}' THEN {_lenient(c.dtype, c.width)}")
    return f"CASE WHEN {_NULL} THEN NULL ELSE CASE column_name {' '.join(seen.values())} END END"


# Each raw cell converted by the lenient rules of its column's declared type.
CONFORM_TYPES_SQL = f"SELECT file_id, line_no, column_name, {_conform_case()} AS value FROM raw_cells"


def _rejects_sql() -> str:
    from feedrail.specs import WEEKLY_SALES

    order = ["start_date", "end_date", "asin", "marketplace", "root_category_id", "year", "week"]
    pivots = ", ".join(f"max(CASE WHEN column_name = '{c}' THEN cell_text END) AS raw_{c}" for c in order)
    bad = {}
    for c in order:
        col = WEEKLY_SALES.col(c)
        conv = _lenient(col.dtype, col.width).replace("cell_text", f"raw_{c}")
        nul = _NULL.replace("cell_text", f"raw_{c}")
        bad[c] = (f"(CASE WHEN raw_{c} IS NOT NULL THEN (CASE WHEN {nul} THEN NULL ELSE {conv} END) IS NULL "
                  f"ELSE w.{c} IS NULL END)")
    which = " ".join(f"WHEN {bad[c]} THEN '{c}'" for c in order)
    text = " ".join(f"WHEN {bad[c]} THEN raw_{c}" for c in order)
    return f"""
WITH cells AS (SELECT file_id, line_no, {pivots} FROM raw_cells GROUP BY file_id, line_no),
j AS (SELECT w.file_id, w.line_no, CASE {which} END AS column_name, CASE {text} END AS cell_text
      FROM weekly_estimates w LEFT JOIN cells USING (file_id, line_no))
SELECT * FROM j WHERE column_name IS NOT NULL
"""


# Weekly lines whose key is NULL after conversion: the first such key column and its text.
CONFORM_REJECTS_SQL = _rejects_sql()

# The weekly seller fact appended to an empty keyed table.
APPEND_ROWS_SQL = "WITH fact AS (" + WEEKLY_SELLER_FACT_SQL + f""")
SELECT {K}, seller_id, revenue FROM fact
"""
