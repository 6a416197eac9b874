"""Manifest, report and maintenance jobs against their reference SQL."""

from __future__ import annotations

import pytest

from feedrail.plans import (
    categories,
    categories_sql,
    files,
    reports,
)

from .conftest import assert_same, data_dir, duck


CATEGORY_CASES = [
    ("category_ancestors", categories.category_ancestors_job, categories_sql.CATEGORY_ANCESTORS_SQL),
    ("category_path_rebuild", categories.category_path_rebuild_job, categories_sql.CATEGORY_PATH_REBUILD_SQL),
    ("category_name_lookup", categories.category_name_lookup_job, categories_sql.CATEGORY_NAME_LOOKUP_SQL),
    ("category_changes", categories.category_changes_job, categories_sql.CATEGORY_CHANGES_SQL),
    ("category_history", categories.category_history_job, categories_sql.CATEGORY_HISTORY_SQL),
    ("current_tree_revenue", categories.current_tree_revenue_job, categories_sql.CURRENT_TREE_REVENUE_SQL),
    ("category_tree_check", categories.category_tree_check_job, categories_sql.CATEGORY_TREE_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CATEGORY_CASES, ids=[c[0] for c in CATEGORY_CASES])
def test_category_jobs_against_sql(spark, name, job, sql):
    root = data_dir("sf0.01")
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("ranks_per_range", [1, 3, 1000])
def test_rank_percentiles_do_not_depend_on_ranges(spark, ranks_per_range):
    """Ties, a missing rank and a category week with one row; the ranks are made up."""
    ranks = [7, 1, 7, 3, 7, 12, None, 2]
    rows = spark.createDataFrame([("us", 1, 2023, "01", r) for r in ranks] + [("us", 2, 2023, "01", 5)],
                                 "marketplace string, root_category_id bigint, year int, week string, category_rank bigint")
    known = [r for r in ranks if r is not None]
    want = [(1, r, sum(x < r for x in known) / (len(known) - 1)) for r in known] + [(2, 5, 0.0)]
    found = reports.rank_percentiles(rows, ranks_per_range).select("root_category_id", "category_rank", "pct").collect()
    assert sorted(map(tuple, found)) == sorted(want)
