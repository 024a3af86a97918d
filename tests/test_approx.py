"""Approximate distinct users stay within 5% of the exact counts."""

import datetime as dt
from collections import defaultdict

from eventlake.operators import activity
from eventlake.plans import event_jobs as J


def test_approx_event_activity_within_five_percent(spark, small_dir):
    exact = {r["event"]: (r["n_events"], r["n_users"]) for r in J.event_activity(spark, small_dir).collect()}
    approx = {r["event"]: (r["n_events"], r["n_users_approx"]) for r in J.approx_event_activity(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    for event, (n, users) in exact.items():
        assert approx[event][0] == n
        assert abs(approx[event][1] - users) <= 0.05 * max(users, 1)


def test_users_of_any_period_come_from_daily_sketches(spark, out_dir):
    first = dt.date(2026, 3, 1)
    # Made-up activity: 3,000 users, most on few days, one event type without a name.
    rows = [(e, (u * 37) % 3000, first + dt.timedelta(days=(u * d) % 40)) for u in range(6000) for d, e in ((1, "login"), (7, None)) if (u * d) % 40 != 5]
    rows += [("login", None, first), ("login", 1, None), ("rare", 5, first)]
    events = spark.createDataFrame(rows, "event string, user_id long, event_date date")
    late = events.where("user_id % 10 = 3")
    activity.store_user_sketches(events.where("user_id IS NULL OR user_id % 10 != 3"), out_dir, "one")
    for _ in range(2):
        activity.store_user_sketches(late, out_dir, "late")
    users = defaultdict(set)
    for event, user, day in rows:
        if user is not None and day is not None:
            for ahead in range(28):
                for n in (1, 7, 28):
                    if ahead < n and day + dt.timedelta(days=ahead) <= first + dt.timedelta(days=39):
                        users[day + dt.timedelta(days=ahead), event, n].add(user)
    got = {(r.event_date, r.event): (r.users_1d, r.users_7d, r.users_28d) for r in activity.active_users(spark, out_dir).collect()}
    assert got.keys() == {k[:2] for k in users}
    for (day, event), estimates in got.items():
        for n, estimate in zip((1, 7, 28), estimates):
            exact = len(users.get((day, event, n), ()))
            assert abs(estimate - exact) <= 0.05 * exact
