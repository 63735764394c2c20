"""Active devices and returning accounts from stored daily summaries."""

import pytest

from shopflow.operators import periods
from shopflow.plans import activity
from shopflow.sinks import device_days
from tests.compare import canon, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_and_returning_accounts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert canon(activity.active_periods_job(spark, root).collect()) == sql_rows(root, activity.ACTIVE_PERIODS_SQL)
    exact = {(a, b): (users, either) for a, b, users, either in sql_rows(root, activity.RETURNING_USERS_SQL)}
    got = {(r.first_date, r.second_date): r.users_est for r in activity.approx_returning_users(spark, root).collect()}
    assert got.keys() == exact.keys() and all(0 <= got[k] and abs(got[k] - users) <= 0.02 * either for k, (users, either) in exact.items())


def test_a_day_loaded_again_replaces_only_itself(spark, scratch):
    days = lambda *rows: spark.createDataFrame(rows, "log_date string, mid string")
    device_days.load_days(days(("2024-01-01", "a"), ("2024-01-01", "b"), ("2024-01-07", "a"), ("2024-01-08", "c")), scratch)
    device_days.load_days(days(("2024-01-01", "d"), ("2024-02-01", "a")), scratch)
    sets = device_days.read_days(spark, scratch)
    got = {(r.period, r.period_start): r.devices for r in periods.active_periods(sets).collect()}
    assert got == {("day", "2024-01-01"): 1, ("day", "2024-01-07"): 1, ("day", "2024-01-08"): 1, ("day", "2024-02-01"): 1,
                   ("week", "2024-01-01"): 2, ("week", "2024-01-08"): 1, ("week", "2024-01-29"): 1, ("month", "2024-01-01"): 3, ("month", "2024-02-01"): 1}
    between = lambda a, b: [tuple(r) for r in periods.active_between(sets, a, b).collect()]
    assert between("2024-01-07", "2024-02-01") == [("range", "2024-01-07", 2)] and between("2025-01-01", "2025-01-01") == [("range", "2025-01-01", 0)]
    for a, b in (("2024-01-02", "2024-01-01"), ("2024-13-01", "2024-12-01")):
        with pytest.raises(ValueError):
            between(a, b)


def test_sketches_stay_within_their_error(spark):
    users = spark.range(300_000).selectExpr("CAST(id AS STRING) AS uid", "'2024-01-01' AS log_date").unionByName(
        spark.range(200_000, 700_000).selectExpr("CAST(id AS STRING) AS uid", "'2024-01-02' AS log_date"))
    assert abs(periods.returning_users(periods.account_sketches(users)).first().users_est - 100_000) <= 0.02 * 700_000
