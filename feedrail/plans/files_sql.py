"""Reference SQL (DuckDB dialect) for the manifest and ledger jobs in ``files.py``."""

# Manifest with base name, ledger table name and the key=value directory segments.
MANIFEST_CTE = r"""
m0 AS (
  SELECT *, regexp_extract(rel_path, '[^/]*$') AS file_name, 'tb_' || feed AS table_name,
    CASE WHEN starts_with(rel_path, 'version=2/format=csv/table=' || feed || '/')
         THEN substr(rel_path, length('version=2/format=csv/table=' || feed || '/') + 1) END AS below
  FROM feed_files
),
m1 AS (
  SELECT *, string_split(below, '/') AS segs FROM m0
),
m AS (
  SELECT *, list_filter(list_slice(segs, 1, len(segs) - 1), lambda x: contains(x, '=')) AS pairs FROM m1
)
"""

_PAIR = "list_filter(pairs, lambda x: split_part(x, '=', 1) = '{k}')[1]"


def pair_value(k: str) -> str:
    p = _PAIR.format(k=k)
    return f"substr({p}, strpos({p}, '=') + 1)"


PENDING_CTE = r"""
pending AS (
  SELECT * FROM m
  WHERE suffix(rel_path, '.csv')
    AND NOT EXISTS (SELECT 1 FROM loaded_files l WHERE l.table_name = m.table_name AND l.file_name = m.file_name)
)
"""

# Discovered files whose base name the feed's ledger does not hold.
PENDING_FILES_SQL = "WITH " + MANIFEST_CTE + ", " + PENDING_CTE + """
SELECT file_id, feed, rel_path FROM pending
"""

FEEDS_CTE = """
feeds(feed) AS (VALUES ('sales_estimates_weekly_v2'), ('sales_estimates_weekly_v2_latest'),
                       ('category_tree_v2'), ('category_tree_v2_latest'))
"""

# Per feed: discovered files, ledger rows and pending files.
INGEST_COUNTS_SQL = "WITH " + MANIFEST_CTE + ", " + PENDING_CTE + ", " + FEEDS_CTE + """
SELECT f.feed,
  CAST((SELECT count(*) FROM m WHERE m.feed = f.feed AND suffix(m.rel_path, '.csv')) AS BIGINT) AS found,
  CAST((SELECT count(*) FROM loaded_files l WHERE l.table_name = 'tb_' || f.feed) AS BIGINT) AS ledger_rows,
  CAST((SELECT count(*) FROM pending p WHERE p.feed = f.feed) AS BIGINT) AS pending
FROM feeds f
"""

# One row per file and key=value directory segment, in path order.
PARTITION_VALUES_SQL = "WITH " + MANIFEST_CTE + """
SELECT file_id, CAST(pos AS INTEGER) AS pos, split_part(seg, '=', 1) AS key_name,
  substr(seg, strpos(seg, '=') + 1) AS value
FROM (SELECT file_id, unnest(range(len(pairs))) AS pos, unnest(pairs) AS seg FROM m WHERE len(pairs) > 0)
"""

# Weekly files that arrived 7 or more days after the Monday following their ISO week.
LATE_FILE_REPORT_SQL = "WITH " + MANIFEST_CTE + f""",
w AS (
  SELECT file_id, rel_path, arrived_at, TRY_CAST({pair_value('year')} AS INTEGER) AS year,
    TRY_CAST({pair_value('week')} AS INTEGER) AS week
  FROM m WHERE feed = 'sales_estimates_weekly_v2'
),
d AS (
  SELECT *, make_date(year, 1, 4) - CAST(isodow(make_date(year, 1, 4)) - 1 AS INTEGER)
            + CAST(week * 7 AS INTEGER) AS due
  FROM w WHERE year IS NOT NULL AND week BETWEEN 1 AND 53
)
SELECT file_id, rel_path, year, week, arrived_at, CAST(date_diff('day', due, CAST(arrived_at AS DATE)) AS INTEGER)
  AS days_late
FROM d WHERE date_diff('day', due, CAST(arrived_at AS DATE)) >= 7
"""

# Header name lists per feed (sorted, repeats kept), with counts and arrival range.
HEADER_VARIANTS_SQL = "WITH " + MANIFEST_CTE + ", " + PENDING_CTE + """
SELECT feed, list_sort(string_split(header, ',')) AS names, count(*) AS files,
  count(*) FILTER (WHERE file_id IN (SELECT file_id FROM pending)) AS pending,
  min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM m WHERE header IS NOT NULL
GROUP BY feed, list_sort(string_split(header, ','))
"""

IDENTITY_CTE = f"""
ident AS (
  SELECT m.*, table_name AS t, coalesce({pair_value('marketplace')}, '0') AS mk,
    coalesce(TRY_CAST({pair_value('root_category_id')} AS BIGINT), -1) AS rc,
    coalesce(TRY_CAST({pair_value('year')} AS INTEGER), 0) AS yr,
    coalesce({pair_value('week')}, '0') AS wk
  FROM m WHERE suffix(rel_path, '.csv')
)
"""

# Ledger rows with no discovered file, and discovered files with no ledger row.
LEDGER_ORPHANS_SQL = "WITH " + MANIFEST_CTE + ", " + IDENTITY_CTE + """
SELECT DISTINCT table_name, marketplace, root_category_id, year, week, file_name, 'ledger_only' AS side
FROM loaded_files l
WHERE NOT EXISTS (SELECT 1 FROM ident i WHERE i.t = l.table_name AND i.mk = l.marketplace AND
  i.rc = l.root_category_id AND i.yr = l.year AND i.wk = l.week AND i.file_name = l.file_name)
UNION ALL
SELECT DISTINCT t, mk, rc, yr, wk, file_name, 'file_only'
FROM ident i
WHERE arrived_at < TIMESTAMP '2023-12-19 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM loaded_files l WHERE i.t = l.table_name AND i.mk = l.marketplace AND
  i.rc = l.root_category_id AND i.yr = l.year AND i.wk = l.week AND i.file_name = l.file_name)
"""

# Partition directories: files, zero-byte files, data lines and arrival range.
PARTITION_INVENTORY_SQL = "WITH " + MANIFEST_CTE + f""",
lines AS (
  SELECT file_id, count(*) AS n FROM (
    SELECT file_id FROM weekly_estimates UNION ALL SELECT file_id FROM latest_estimates
    UNION ALL SELECT file_id FROM category_snapshots UNION ALL SELECT file_id FROM latest_categories)
  GROUP BY file_id
)
SELECT feed, {pair_value('marketplace')} AS marketplace, {pair_value('root_category_id')} AS root_category_id,
  {pair_value('year')} AS year, {pair_value('week')} AS week, count(*) AS files,
  count(*) FILTER (WHERE header IS NULL) AS zero_byte, CAST(coalesce(sum(lines.n), 0) AS BIGINT) AS lines,
  min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM m LEFT JOIN lines USING (file_id)
GROUP BY ALL
"""

# ISO weeks 2022-W01..2023-W52 with no weekly file for a (marketplace, root) pair.
MISSING_WEEKS_SQL = "WITH " + MANIFEST_CTE + f""",
w AS (
  SELECT {pair_value('marketplace')} AS marketplace,
    TRY_CAST({pair_value('root_category_id')} AS BIGINT) AS root_category_id,
    TRY_CAST({pair_value('year')} AS INTEGER) AS year, TRY_CAST({pair_value('week')} AS INTEGER) AS week
  FROM m WHERE feed = 'sales_estimates_weekly_v2'
),
pairs AS (SELECT DISTINCT marketplace, root_category_id FROM w
          WHERE marketplace IS NOT NULL AND root_category_id IS NOT NULL),
mondays AS (SELECT unnest(generate_series(DATE '2022-01-03', DATE '2023-12-25', INTERVAL 7 DAY)) AS monday),
weeks AS (SELECT CAST(isoyear(monday) AS INTEGER) AS year, CAST(weekofyear(monday) AS INTEGER) AS week FROM mondays)
SELECT p.marketplace, p.root_category_id, k.year, k.week FROM pairs p, weeks k
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.marketplace = p.marketplace AND w.root_category_id = p.root_category_id
                  AND w.year = k.year AND w.week = k.week)
"""


def _declared_case() -> str:
    from feedrail.specs import FEEDS

    arms = " ".join(
        f"WHEN '{f.feed}' THEN [{', '.join(repr(c.name) for c in f.columns)}]" for f in FEEDS)
    return f"CASE feed {arms} END"


# Missing and extra header names per pending file.
HEADER_DIFF_CTE = "WITH " + MANIFEST_CTE + ", " + PENDING_CTE + f""",
e AS (
  SELECT *, {_declared_case()} AS declared, list_transform(pairs, lambda x: split_part(x, '=', 1)) AS pkeys,
    string_split(regexp_replace(regexp_replace(header, '^' || chr(65279), ''), '\\r$', ''), ',') AS names
  FROM pending
),
x AS (SELECT *, list_filter(declared, lambda c: NOT list_contains(coalesce(pkeys, []), c)) AS expected FROM e),
d AS (
  SELECT rel_path, feed, header,
    list_sort(list_distinct(list_filter(expected, lambda c: NOT list_contains(names, c)))) AS missing,
    list_sort(list_distinct(list_filter(names, lambda c: NOT list_contains(expected, c)
      OR len(list_filter(names, lambda y: y = c)) > 1))) AS extra
  FROM x
),
diffs AS (
  SELECT rel_path, feed, CASE WHEN header IS NOT NULL THEN missing END AS missing,
    CASE WHEN header IS NOT NULL THEN extra END AS extra,
    coalesce(header IS NOT NULL AND len(missing) = 0 AND len(extra) = 0, false) AS ok
  FROM d
)
"""

HEADER_DIFF_SQL = HEADER_DIFF_CTE + "SELECT rel_path, feed, missing, extra, ok FROM diffs"

# Per feed: passes when no pending file is bad; plus an overall row.
TABLE_GATE_SQL = HEADER_DIFF_CTE + ", " + FEEDS_CTE + """,
g AS (SELECT f.feed, CAST(count(d.rel_path) FILTER (WHERE NOT d.ok) AS BIGINT) AS bad_files
      FROM feeds f LEFT JOIN diffs d USING (feed) GROUP BY f.feed)
SELECT feed, bad_files = 0 AS passed, bad_files FROM g
UNION ALL
SELECT 'ALL', bool_and(bad_files = 0), CAST(sum(bad_files) AS BIGINT) FROM g
"""


def _declared_keys_case() -> str:
    from feedrail.specs import FEEDS

    arms = " ".join(f"WHEN '{f.feed}' THEN [{', '.join(repr(k) for k in f.path_keys)}]" for f in FEEDS)
    return f"CASE feed {arms} END"


# Files whose directory segments do not read as the feed's declared partition keys.
PARTITION_PATH_ERRORS_SQL = "WITH " + MANIFEST_CTE + f""",
x AS (
  SELECT file_id, rel_path, pairs, list_slice(segs, 1, len(segs) - 1) AS dirs, {_declared_keys_case()} AS declared
  FROM m
),
c AS (
  SELECT file_id, rel_path, list_sort(list_filter([
    CASE WHEN len(pairs) = 0 THEN 'no_partition' END,
    CASE WHEN len(list_filter(pairs, lambda p: NOT list_contains(declared, split_part(p, '=', 1)))) > 0
         THEN 'unknown_key' END,
    CASE WHEN len(list_filter(pairs, lambda p:
           (split_part(p, '=', 1) IN ('root_category_id', 'year')
              AND NOT regexp_full_match(substr(p, strpos(p, '=') + 1), '[+-]?[0-9]+'))
           OR (split_part(p, '=', 1) = 'week' AND (length(substr(p, strpos(p, '=') + 1)) < 1
                                                  OR length(substr(p, strpos(p, '=') + 1)) > 3))
           OR (split_part(p, '=', 1) = 'marketplace' AND length(substr(p, strpos(p, '=') + 1)) > 5))) > 0
         THEN 'bad_value' END,
    CASE WHEN len(list_filter(dirs, lambda s: NOT contains(s, '='))) > 0 THEN 'extra_segment' END,
    CASE WHEN len(list_filter(dirs, lambda s: len(string_split(s, '=')) > 2)) > 0 THEN 'double_equals' END
  ], lambda v: v IS NOT NULL)) AS problems
  FROM x
)
SELECT file_id, rel_path, problems FROM c WHERE len(problems) > 0
"""

# Base names shared by several paths, or ledgered under other partition values.
BASENAME_COLLISIONS_SQL = "WITH " + MANIFEST_CTE + ", " + IDENTITY_CTE + """,
names AS (SELECT DISTINCT feed, table_name, file_name FROM ident),
per AS (
  SELECT n.feed, n.file_name,
    (SELECT count(DISTINCT rel_path) FROM ident i WHERE i.feed = n.feed AND i.file_name = n.file_name) AS paths,
    (SELECT count(*) FROM loaded_files l WHERE l.table_name = n.table_name AND l.file_name = n.file_name)
      AS ledger_rows,
    (SELECT count(*) FROM ident i WHERE i.feed = n.feed AND i.file_name = n.file_name AND NOT EXISTS (
       SELECT 1 FROM loaded_files l WHERE l.table_name = i.t AND l.marketplace = i.mk AND l.root_category_id = i.rc
         AND l.year = i.yr AND l.week = i.wk AND l.file_name = i.file_name)) AS not_own,
    EXISTS (SELECT 1 FROM loaded_files l, ident i WHERE l.table_name = n.table_name AND l.file_name = n.file_name
       AND i.feed = n.feed AND i.file_name = n.file_name
       AND (l.marketplace, l.root_category_id, l.year, l.week) IS DISTINCT FROM (i.mk, i.rc, i.yr, i.wk)) AS other
  FROM names n
)
SELECT feed, file_name, paths, ledger_rows, CASE WHEN ledger_rows > 0 THEN not_own ELSE 0 END AS skipped
FROM per WHERE paths >= 2 OR other
"""
