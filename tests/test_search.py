"""The word index of reviews."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlake.plans import search
from reviewlake.plans.warehouse import Warehouse


def test_each_file_indexes_its_own_reviews_in_order_of_words(spark, monkeypatch):
    monkeypatch.setattr(search, "REVIEWS_PER_FILE", 50)
    rows = [(f"r{i:03}", f"b{i % 7}", f"2020-01-{day:02} 00:00:00", f"good w{chr(97 + i % 26)} good food") for i in range(300) for day in (1, 2)]
    review = spark.createDataFrame([*rows, ("r000", "b0", "2020-01-03 00:00:00", None), ("r900", "b1", "2020-01-03 00:00:00", "!")],
                                   "review_id string, business_id string, review_date string, review_text string")
    wh = Warehouse.fresh(spark, "search-test")
    search.build_index(review, wh)
    index = wh.read("search/words").withColumn("file", F.input_file_name())
    assert index.where("word = 'good' AND times = 2 AND length = 4").count() == 300
    files = {}
    for r in index.collect():
        files.setdefault(r.file, []).append((r.word or "", r.review_id))
    assert len(files) > 8 and all(words == sorted(words) for words in files.values())
    assert sum(len({review for _, review in words}) for words in files.values()) == 301
    assert wh.read("search/totals").first()["reviews"] == 301
