"""Coupon alert rules on small event sets (windows of 300 s sliding by 5 s)."""

import pytest
from pyspark.sql import functions as F
from shopflow.operators.parse import event_table, unique_rows
from tests.builders import event, messages

CASES = [
    ("three accounts", [event(10, "u1"), event(20, "u2"), event(30, "u3")], 56),
    ("two distinct accounts", [event(10, "u1"), event(20, "u1"), event(30, "u2")], 0),
    ("click in between", [event(10, "u1"), event(20, "u2"), event(25, "u9", "clickItem"), event(30, "u3")], 0),
    ("any other kind suppresses", [event(10, "u1"), event(20, "u2"), event(25, "u9", "addCart"), event(30, "u3")], 0),
    ("later click ends the run", [event(10, "u1"), event(20, "u2"), event(30, "u3"), event(100, "u9", "clickItem")], 14),
    ("window end is exclusive", [event(0, "u1"), event(150, "u2"), event(300, "u3")], 0),
    ("just inside", [event(0, "u1"), event(150, "u2"), event(299, "u3")], 1),
    ("one pane gives the maximum", [event(1, "u1"), event(2, "u2"), event(3, "u3")], 60),
    ("null account is not an account", [event(10, "u1"), event(20, "u2"), event(30, None)], 0),
    ("capitalised kind suppresses", [event(10, "u1"), event(20, "u2"), event(25, "u4", "Coupon"), event(30, "u3")], 0),
]


def _events(spark, values):
    return event_table(messages(spark, values), unique=False)


def test_copies_are_removed_without_shuffling_other_fields(spark):
    """The same rows as with whole rows compared, also for repeated positions and null fields."""
    values = [event(10, "u1"), event(10, "u2"), event(10, None, item="u1"), event(10, "u1", item=None), event(11, "u1"),
              event(10, "u1") | {"mid": "other"}, event(10, "u1") | {"pageId": "p"}, event(10, "u1") | {"nextPageId": "p"}]
    same_place = messages(spark, values).withColumn("kafka_offset", F.lit(100).cast("bigint"))
    no_place = same_place.withColumn("kafka_partition", F.lit(None).cast("int"))
    msgs = same_place.unionByName(same_place).unionByName(no_place).unionByName(messages(spark, values))
    rows = unique_rows(event_table(msgs, unique=False), "mid", "ts")
    expected = event_table(msgs).select(rows.columns)
    assert rows.count() == expected.count() == 3 * len(values)
    assert rows.exceptAll(expected).isEmpty()
    aggregate = next(line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line)
    assert "mid" in aggregate and "page_id" not in aggregate and "uid" not in aggregate
