import pytest

from shopflow.operators.parse import startup_table
from shopflow.plans.activity import report_from_table
from shopflow.sinks import dau_table
from tests.builders import launch, messages

DAY = 86_400


def test_report_of_a_stored_table(spark, scratch):
    table = f"{scratch}/table"
    rows = [launch(10, "a"), launch(3600, "b"), launch(20, "a"), launch(DAY, "a"), launch(DAY + 7200, "c"), launch(3 * DAY, "b"),
            launch(0, "x") | {"ts": 1772495999999000000}]
    dau_table.backfill(startup_table(messages(spark, rows, "topic_start"), unique=False), table)
    got = [tuple(r) for r in report_from_table(spark, table).orderBy("log_date").collect()]
    assert got == [("2024-01-01", 2, 2, {"00": 1, "01": 1}, {}), ("2024-01-02", 2, 1, {"00": 1, "02": 1}, {"00": 1, "01": 1}),
                   ("2024-01-04", 1, 0, {"00": 1}, {})]
    assert [tuple(r) for r in report_from_table(spark, table, "2024-01-02").collect()] == [got[1]]
    assert [tuple(r) for r in report_from_table(spark, table, "2024-01-03").collect()] == [("2024-01-03", 0, 0, {}, got[1][3])]
    with pytest.raises(ValueError):
        report_from_table(spark, table, "2024-02-30")
