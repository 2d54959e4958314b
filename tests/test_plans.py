"""Physical plan properties: pushed filters, pruned columns, hash aggregation."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from reviewlake.operators import dependencies
from reviewlake.plans import reports
from reviewlake.plans.feeds import table
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_lines(plan: str, table_file: str) -> list[str]:
    return [line for line in plan.split("\n") if table_file in line and "FileScan" in line]


def test_keyword_filter_reaches_the_review_scan(spark):
    plan = _plan(reports.liked_businesses_by_city(spark, data_dir("sf0.01")))
    (scan,) = _scan_lines(plan, "review_feed")
    assert "StringContains(text,love)" in scan and "StringContains(text,like)" in scan


def test_review_scan_reads_only_needed_columns(spark):
    plan = _plan(reports.liked_businesses_by_city(spark, data_dir("sf0.01")))
    (scan,) = _scan_lines(plan, "review_feed")
    read_schema = scan[scan.index("ReadSchema"):]
    assert "stars" not in read_schema and "useful" not in read_schema


def test_holiday_documents_are_filtered_at_the_scan(spark):
    plan = _plan(reports.holiday_checkins(spark, data_dir("sf0.01")))
    (scan,) = _scan_lines(plan, "checkin_feed")
    assert "StringContains(date,2016-02-14 )" in scan


def test_dependency_passes_aggregate_by_hashing(spark):
    review = dependencies.prepared(table(spark, data_dir("sf0.01"), "review"))
    plan = _plan(dependencies.broken_sets(review, list(combinations(review.columns, 2))[:6], review.columns))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    review.table.unpersist()
