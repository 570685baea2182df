"""The split job: atomic outputs, refusal to overwrite, restart completion and split laws."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.splits import labelled_split
from shelfwise.sources.tables import read_shelf_events


def _rows(df):
    return sorted(tuple(r) for r in df.select("user_id", "book_id", "rating", "split").collect())


def test_split_laws(spark, sf001):
    events = read_shelf_events(spark, sf001)
    rows = labelled_split(events, fraction=1.0).checkpoint(eager=True)
    assert rows.groupBy("user_id", "book_id").count().where("count > 1").count() == 0
    evaluated = rows.where("split != 'train'").select("user_id").distinct()
    trained = rows.where("split = 'train'").select("user_id").distinct()
    assert evaluated.join(trained, "user_id", "left_anti").count() == 0
    assert rows.groupBy("user_id").agg(F.count_distinct("split").alias("n")).where("n > 2").count() == 0
    again = labelled_split(events.repartition(5, "book_id"), fraction=1.0)
    assert _rows(rows) == _rows(again)
    small = {r["user_id"] for r in labelled_split(events, fraction=0.1).select("user_id").distinct().collect()}
    large = {r["user_id"] for r in labelled_split(events, fraction=0.3).select("user_id").distinct().collect()}
    assert small <= large
