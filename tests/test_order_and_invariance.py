"""Sorted outputs are sorted; results ignore time zone and partition count."""

from __future__ import annotations

from collections import Counter

import pytest

from reviewlake.plans import mining, reports
from tests.compare import bag
from tests.conftest import data_dir


def _non_increasing(values):
    return all(a >= b for a, b in zip(values, values[1:]))


def test_liked_businesses_sorted(spark):
    rows = reports.liked_businesses_by_city(spark, data_dir("sf0.01")).collect()
    assert _non_increasing([r.businesses for r in rows])


def test_holiday_checkins_sorted(spark):
    rows = reports.holiday_checkins(spark, data_dir("sf0.01")).collect()
    assert rows and _non_increasing([r.checkins for r in rows])


@pytest.mark.parametrize("job", [reports.category_rating_by_state, reports.category_rating_by_state_trimmed])
def test_category_rating_sorted_nulls_first(spark, job):
    values = [r.avg_stars for r in job(spark, data_dir("odd")).collect()]
    nulls = [v is None for v in values]
    assert nulls == sorted(nulls, reverse=True)
    assert _non_increasing([v for v in values if v is not None])


def test_frequent_items_sorted_by_category(spark):
    rows = mining.frequent_items(spark, data_dir("sf0.01")).collect()
    for segment in {r.segment for r in rows}:
        cats = [r.category for r in rows if r.segment == segment]
        assert cats == sorted(cats)


@pytest.mark.parametrize("job", [reports.holiday_checkins, reports.years_to_elite])
def test_session_time_zone_does_not_matter(spark, job):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        east = Counter(job(spark, folder).collect())
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Pago_Pago")
        west = Counter(job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert east == west


def test_partition_count_does_not_matter(spark):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = bag(mining.frequent_itemsets(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = bag(mining.frequent_itemsets(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_holiday_boundaries_and_identical_rows(spark):
    import datetime as dt

    from reviewlake.operators import analytics

    ts = dt.datetime
    # two made-up branches of one chain, with made-up check-ins around the holidays
    business = spark.createDataFrame(
        [("b1", "Twin Diner", "NV"), ("b2", "Twin Diner", "NV")], "business_id string, name string, state string")
    checkin = spark.createDataFrame([
        ("b1", ts(2016, 2, 14, 23, 59, 59)), ("b2", ts(2016, 2, 14, 23, 59, 59)),
        ("b1", ts(2016, 2, 15, 0, 0, 0)), ("b1", ts(2019, 2, 14, 12, 0, 0)),
        ("b2", ts(2016, 2, 13, 23, 59, 59)), ("b2", ts(2018, 12, 31, 23, 59, 59)),
        ("b2", ts(2019, 1, 1, 0, 0, 0)), ("b1", ts(2016, 2, 14, 0, 0, 0)),
    ], "business_id string, checkin_date timestamp_ntz")
    rows = sorted(tuple(r) for r in analytics.holiday_checkins(checkin, business).collect())
    assert rows == [("Twin Diner", "NV", 1, "14th February"), ("Twin Diner", "NV", 1, "31st December"),
                    ("Twin Diner", "NV", 2, "14th February")]


def test_votes_by_month_sorted(spark):
    months = [r.month for r in reports.votes_by_month(spark, data_dir("sf0.01")).collect()]
    assert months == sorted(months) and all(len(m) == 7 for m in months)
