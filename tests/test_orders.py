"""Change entries, the merged order table, order messages and the bounded read."""

import datetime as dt
import json
from decimal import Decimal

from shopflow.operators import cdc
from shopflow.schemas import ORDER_COLUMNS, ORDER_INFO
from shopflow.sources import bounded_query
from tests.builders import entries


def order(i, status="1001", amount="10.50", **over):
    values = {n: None for n, _ in ORDER_COLUMNS}
    values.update(id=i, consignee=f"c{i}", total_amount=amount, order_status=status,
                  create_time="2026-03-02 01:02:03")
    values.update(over)
    return values


def test_insert_filter_and_flatten(spark):
    e = entries(spark, [
        (1, 10, "order_info", "ROWDATA", "INSERT", [(None, order(1)), (None, order(2))]),
        (2, 20, "order_info", "ROWDATA", "UPDATE", [(order(1), order(1, "1002"))]),
        (3, 30, "order_detail", "ROWDATA", "INSERT", [(None, {"id": 5})]),
        (4, 40, "order_info", "ROWDATA", "INSERT", []),
        (5, 50, None, "TRANSACTIONEND", None, None),
        (6, 60, "ORDER_INFO", "ROWDATA", "INSERT", [(None, order(3))]),
    ])
    kept = cdc.kept_inserts(e)
    assert [(r.entry_id, r.n_rows) for r in cdc.insert_entries(e).collect()] == [(1, 2)]
    pairs = cdc.after_columns(kept, ["entry_id"]).collect()
    assert len(pairs) == 36 and {p.entry_id for p in pairs} == {1}
    assert {(p.row_index, p.col_index, p.name) for p in pairs if p.col_index == 0} == {(0, 0, "id"), (1, 0, "id")}
    nulls = [p for p in pairs if p.name == "tracking_no"]
    assert all(p.is_null and p.value == "" for p in nulls)


def test_merge_orders(spark):
    snap = spark.createDataFrame([
        (1, "old", None, Decimal("1.00"), "1001", None, None, None, None, None, None,
         dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), None, None, None, None, None, None),
        (9, "kept", None, Decimal("2.00"), "1001", None, None, None, None, None, None,
         dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), None, None, None, None, None, None),
        (7, "gone", None, Decimal("3.00"), "1001", None, None, None, None, None, None,
         dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), None, None, None, None, None, None),
    ], ORDER_INFO)
    e = entries(spark, [
        (1, 10, "order_info", "ROWDATA", "INSERT", [(None, order(2, amount="172.7"))]),
        (2, 20, "order_info", "ROWDATA", "UPDATE", [(order(1), order(1, "1002")), (order(2), order(2, "1003"))]),
        (3, 30, "order_info", "ROWDATA", "DELETE", [(order(7), None)]),
        # A redelivery of position 30 with other content is ignored.
        (4, 30, "order_info", "ROWDATA", "DELETE", [(order(9), None)]),
        (5, 50, "ORDER_INFO", "ROWDATA", "DELETE", [(order(1), None)]),
    ])
    merged = cdc.merge_orders(snap, e)
    got = {r.id: r for r in merged.collect()}
    assert set(got) == {1, 2, 9}
    assert got[1].order_status == "1002" and got[1].consignee == "c1"
    assert got[2].order_status == "1003" and got[2].total_amount == Decimal("10.50")
    millis = {r.id: r.ms for r in merged.selectExpr("id", "unix_millis(create_time) AS ms").collect()}
    assert millis[2] == 1772413323000
    again = cdc.merge_orders(merged, e)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_order_messages(spark):
    df = spark.createDataFrame([
        (5, "张三 🙂", None, Decimal("172.70"), "1001", "42", "1", " addr ", "", None, None,
         dt.datetime(2026, 3, 2, 1, 2, 3, tzinfo=dt.timezone.utc), None, None, None, None, None, "Beijing"),
    ], ORDER_INFO)
    r = cdc.order_messages(df).first()
    v = json.loads(r.value)
    assert r.topic == "canal" and v["id"] == 5 and v["total_amount"] == "172.70"
    assert v["create_time"] == 1772413323000 and "consignee_tel" not in v and v["order_comment"] == ""
    assert v["consignee"] == "张三 🙂" and v["delivery_address"] == " addr "


def test_bounded_query_ignores_partitioning(spark):
    t = spark.createDataFrame([(i, f"n{i}", i * 2) for i in range(10)], "id long, name string, x long")
    for parts in (1, 3, 7):
        got = bounded_query(t.repartition(parts), "id", lower=1)
        assert got.columns == ["id", "name"] and got.count() == 9
