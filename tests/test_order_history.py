"""Versions of orders, daily status counts, stored loads and live sales."""

import json
from decimal import Decimal

from shopflow.operators import order_history
from shopflow.schemas import ORDER_COLUMNS, ORDER_INFO
from shopflow.sinks.loads import add_load, read_latest
from shopflow.sinks.topics import read_published
from shopflow.streaming import sales
from shopflow.streaming.common import DRAIN, run_all
from tests.builders import at, entries

DAY = 86_400


def order(i, status="1001", amount="10.50"):
    return dict.fromkeys([n for n, _ in ORDER_COLUMNS]) | {
        "id": i, "order_status": status, "total_amount": amount, "create_time": "2026-03-02 01:02:03"}


def snapshot(spark, *orders):
    rows = [tuple({"id": i, "order_status": s}.get(n) for n, _ in ORDER_COLUMNS) for i, s in orders]
    return spark.createDataFrame(rows, ORDER_INFO)


def change(at_second, position, kind, *rows):
    return (at_second, position, "order_info", "ROWDATA", kind, list(rows))


def log(spark):
    """The entry id is also the entry's time in seconds."""
    return entries(spark, [
        change(10, 1, "UPDATE", (order(1), order(1, "1002"))),
        change(20, 1, "UPDATE", (order(1), order(1, "1002"))),  # redelivered
        change(30, 2, "INSERT", (None, order(3)), (None, order(4, None))),
        (DAY, 3, None, "TRANSACTIONEND", None, None),
        change(2 * DAY, 4, "DELETE", (order(1, "1002"), None)),
        change(2 * DAY + 1, 5, "INSERT", (None, order(1))),
        change(2 * DAY + 2, 6, "UPDATE", (order(3), order(3, "1002")), (order(3), order(3, "1004"))),
    ])


def test_versions(spark):
    got = order_history.order_versions(snapshot(spark, (1, "1001"), (2, "1005")), log(spark)).collect()
    seconds = {None: None} | {at(s).replace(tzinfo=None): s for s in (10, 30, 2 * DAY, 2 * DAY + 1, 2 * DAY + 2)}
    utc = {k and k.replace(microsecond=0): v for k, v in seconds.items()}
    states = {(r.id, r.version): (r.order_status, utc[r.valid_from], utc[r.valid_to]) for r in got}
    assert len(states) == len(got) and states == {
        (1, 1): ("1001", None, 10), (1, 2): ("1002", 10, 2 * DAY), (1, 3): ("1001", 2 * DAY + 1, None),
        (2, 1): ("1005", None, None), (4, 1): (None, 30, None),
        (3, 1): ("1001", 30, 2 * DAY + 2), (3, 2): ("1002", 2 * DAY + 2, 2 * DAY + 2), (3, 3): ("1004", 2 * DAY + 2, None)}


def test_status_by_day(spark):
    orders = snapshot(spark, (1, "1001"), (2, "1005"))
    got = sorted(map(tuple, order_history.orders_by_status_daily(orders, log(spark)).collect()), key=str)
    first = [("1001", 1), ("1002", 1), ("1005", 1), (None, 1)]
    third = [("1001", 1), ("1004", 1), ("1005", 1), (None, 1)]
    expected = [(d, *row) for d, rows in (("2024-01-01", first), ("2024-01-02", first), ("2024-01-03", third)) for row in rows]
    assert got == sorted(expected, key=str)
    assert order_history.orders_by_status_daily(orders, log(spark).limit(0)).collect() == []


def test_readers_take_the_latest_load(spark, scratch):
    add_load(spark.range(5), f"{scratch}/t")
    add_load(spark.range(2), f"{scratch}/t")
    assert sorted(r.id for r in read_latest(spark, f"{scratch}/t").collect()) == [0, 1]


def test_sales_survive_restart_and_redelivery(spark, scratch):
    first = [change(1, 1, "INSERT", (None, order(1)), (None, order(2, amount=None))), change(2, 2, "UPDATE", (order(1), order(1, "1003")))]
    again = [change(3, 1, "INSERT", (None, order(1)), (None, order(2, amount=None))), change(4, 3, "INSERT", (None, order(3, amount="0.25")))]
    for part in (first, again):
        entries(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_all(sales.sales_job(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", trigger=DRAIN))
    assert [tuple(r) for r in sales.read_hours(spark, f"{scratch}/out").collect()] == [("2026-03-02", "01", 3, Decimal("10.75"))]
    published = read_published(spark, f"{scratch}/out/published").collect()
    assert sorted((r.topic, json.loads(r.value)["id"]) for r in published) == [("canal", 1), ("canal", 2), ("canal", 3)]
