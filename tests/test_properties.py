"""Properties over generated inputs (kept small: each example runs Spark jobs)."""

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from shopflow.operators import activity, reports
from shopflow.operators.parse import event_table, startup_table
from tests.builders import launch, messages
from tests.compare import canon

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck),
                    phases=(Phase.explicit, Phase.reuse, Phase.generate))

launch_specs = st.lists(st.tuples(st.integers(0, 3 * 86_400), st.sampled_from(["m1", "m2", "m3"]),
                                  st.sampled_from(["u1", "u2", None])), min_size=1, max_size=25)


def from_profile(profile):
    """Alerts picked from the summaries of all windows."""
    return profile.where("NOT suppressed AND size(coupon_uids) >= 3").selectExpr(
        "mid", "coupon_uids AS uids", "coupon_items AS item_ids", "array_repeat('coupon', CAST(n_coupons AS INT)) AS events", "window_start", "window_end AS ts")


@SETTINGS
@given(launch_specs, st.randoms())
def test_first_launch_ignores_order_and_hours_sum_to_total(spark, specs, rnd):
    values = [launch(t, mid=m, uid=u) for t, m, u in specs]
    shuffled = list(values)
    rnd.shuffle(shuffled)
    a = activity.first_launch(startup_table(messages(spark, values, "topic_start")))
    b = activity.first_launch(startup_table(messages(spark, shuffled, "topic_start")))
    assert canon(a.collect()) == canon(b.collect())
    for day in ["2024-01-01", "2024-01-02"]:
        total = reports.dau_total(a, day).first().dau
        hours = sum(r.dau for r in reports.dau_hourly(a, day).collect())
        assert hours == total


coupon_specs = st.lists(st.tuples(st.integers(0, 900), st.sampled_from(["u1", "u2", "u3", "u4", None])),
                        min_size=3, max_size=12)


burst_specs = st.lists(st.tuples(st.integers(0, 1800), st.sampled_from(["u1", "u2", "u3", "u4", None]),
                                 st.sampled_from(["coupon", "coupon", "coupon", "clickItem", "addCart"]),
                                 st.sampled_from(["m1", "m2"])), min_size=3, max_size=20)
