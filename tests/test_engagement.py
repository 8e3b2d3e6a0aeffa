"""Activity windows, sessions and version histories against walks over hand-made rows."""

import datetime as dt
import random

import pytest

from driftline.operators import engagement
from driftline.plans import silver as S
from tests.feeds import feed_frame, subscription

EVENT = "user_id string, workspace_id string, event_name string, event_ts timestamp"


def made_events(seed, count, days):
    r = random.Random(seed)
    start = dt.datetime(2026, 1, 30, 20)
    return [(f"U{r.randint(1, 4)}", r.choice(["W1", "W2", "w1 "]), r.choice(["publish", "login", None]),
             start + dt.timedelta(minutes=10 * r.randint(0, 144 * days))) for _ in range(count)]


@pytest.mark.parametrize("gap", [30, 200, 2000])
def test_sessions_equal_a_walk(spark, gap):
    events = made_events(gap, 300, 6)
    expected = []
    for user in {e[0] for e in events}:
        runs = []
        for event in sorted((e for e in events if e[0] == user), key=lambda e: e[3]):
            if not runs or event[3] - runs[-1][-1][3] > dt.timedelta(minutes=gap):
                runs.append([])
            runs[-1].append(event)
        expected += [(user, r[0][3], r[-1][3], int((r[-1][3] - r[0][3]).total_seconds()), len(r), len({e[1] for e in r}),
                      sum(e[2] == "publish" for e in r)) for r in runs]
    got = engagement.user_sessions(spark.createDataFrame([*events, ("U1", "W1", "login", None)], EVENT), gap).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_windows_equal_a_count_per_day(spark):
    active = {(e[3].date(), e[0], e[1]) for e in made_events(1, 45, 90)}
    got = engagement.rolling_active_users(spark.createDataFrame([*active, *active], "metric_date date, user_id string, workspace_id string")).collect()
    assert len(got) == len({day for day, _, _ in active})
    for row in got:
        of = lambda days, who: len({a[who] for a in active if 0 <= (row.metric_date - a[0]).days < days})
        assert tuple(row)[1:6] == (of(1, 1), of(7, 1), of(30, 1), of(7, 2), of(30, 2))


def test_empty_tables(spark):
    assert engagement.user_sessions(spark.createDataFrame([], EVENT)).isEmpty()
    assert engagement.rolling_active_users(spark.createDataFrame([], "metric_date date, user_id string, workspace_id string")).isEmpty()


def test_versions_follow_each_other(spark):
    times = [dt.datetime(2026, 3, day) for day in range(1, 7)]
    loads = [("pro", "100"), ("professional", "100"), ("professional", "200"), ("starter", "x"), ("professional", "200"), ("professional", "100")]
    rows = [subscription("S1", "W1", tier, mrr=mrr, landed=t, batch=str(t.date())) for (tier, mrr), t in zip(loads, times, strict=True)]
    bronze = S.stamp_drop(feed_frame(spark, "subscriptions", rows), S.contract("subscriptions"))
    got = S.version_history(bronze, "subscriptions").orderBy("valid_from").collect()
    # 'pro' and the revenue 'x' are invalid, and the last load restores old values
    assert [(r.monthly_recurring_revenue, r.valid_from, r.valid_to, r.is_current) for r in got] == [
        (100, times[1], times[2], False), (200, times[2], times[5], False), (100, times[5], None, True)]
